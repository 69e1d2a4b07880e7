"""Retail inputs as files: dataset folders of headerless part files, and a JSON registry.

``read_part_files`` gives one row per line (``dataset`` is the parent folder, ``file_name``
the file, ``line_no`` the 1-based line), the layout the converter takes; files are read in
ordinary splits (see ``text_lines``). ``read_registry_json`` turns a
registry file mapping each dataset to its ``[{column_name, data_type, column_position}]`` into
one row per entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.csv_fields import drop_trailing_cr
from tessera.sources.text_lines import numbered_lines

_REGISTRY_SCHEMA = ("map<string, array<struct<column_name: string, data_type: string, "
                    "column_position: int>>>")


def read_part_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return lines_of_files(spark, f"{base_dir.rstrip('/')}/*/*")


def lines_of_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The lines of the files at ``path``, each of which lies in its dataset's folder."""
    lines = numbered_lines(spark, path)
    return lines.select(F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1).alias("dataset"),
                        "file_name", "line_no", drop_trailing_cr(F.col("line")).alias("line"))


def read_registry_json(spark: SparkSession, path: str) -> DataFrame:
    text = spark.read.text(path, wholetext=True)
    entries = text.select(F.explode(F.from_json("value", _REGISTRY_SCHEMA)).alias("dataset", "cols"))
    return entries.select("dataset", F.explode("cols").alias("c")).select(
        "dataset", "c.column_name", "c.data_type", "c.column_position")
