"""Staging in a SQL database through JDBC.

The staging load can append its accepted rows to a database table, and the extract can read
the table back. Reads are split into parallel range queries on an integer column (or explicit
predicates), and the extract's window is passed to the database as a query so only the rows
past the mark leave it. Connection details are the caller's; nothing here names a database.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_DATE_ID = re.compile(r"DT[0-9]{5}")

# Column types for creating the staging table, in the database's own DDL words. Text columns get
# the database's type for text of any length.
STAGING_COLUMN_TYPES = (
    "line_no INTEGER, file_time TIMESTAMP, Revenue BIGINT, Units_Sold BIGINT, Day INTEGER, "
    "Month INTEGER, Year INTEGER")


def append_staging(rows: DataFrame, url: str, table: str, properties: dict[str, str],
                   batch_size: int = 10000) -> None:
    """Append staged rows; each task writes its own partition in batches."""
    (rows.write.format("jdbc").mode("append")
     .option("url", url).option("dbtable", table)
     .option("createTableColumnTypes", STAGING_COLUMN_TYPES)
     .option("batchsize", str(batch_size))
     .options(**properties).save())


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Read a table, split into ``partitions`` range queries on ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    return reader.load()


def read_window(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                lo: str | None, hi: str, predicates: list[str] | None = None) -> DataFrame:
    """Staged rows with Date_ID in ``(lo, hi]``, filtered inside the database. ``predicates``
    (disjoint conditions, e.g. one per source-file range) read the window in parallel."""
    for bound in (lo, hi):
        if bound is not None and not _DATE_ID.fullmatch(bound):
            raise ValueError(f"not a well-formed Date_ID: {bound!r}")
    lower = "" if lo is None else f" AND Date_ID > '{lo}'"
    window = f"(SELECT * FROM {table} WHERE Date_ID <= '{hi}'{lower}) AS window_rows"
    if predicates:
        return spark.read.jdbc(url, window, predicates=predicates, properties=properties)
    return spark.read.format("jdbc").option("url", url).option("dbtable", window).options(**properties).load()
