"""Typed staging of landed sales lines, with a quarantine for lines whose numbers are bad.

Input is one row per landed line: ``source_file``, ``line_no``, ``file_time`` and the file's
columns by header name, all still text. A file is staged once: copies of a line (a file that
landed twice) count once, and files already recorded as loaded are skipped.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import is_bad_number, parse_number
from tessera.operators.schemas import STAGING_COLUMNS

# Header name in the landed file -> staging column. Columns not named here (Product_Name,
# and any extra column a file carries) are not loaded.
HEADER_TO_STAGING = {
    "Branch_ID": "Branch_ID",
    "Dealer_ID": "Dealer_ID",
    "Model_ID": "Model_ID",
    "Revenue": "Revenue",
    "Units_Sold": "Units_Sold",
    "Date_ID": "Date_ID",
    "Day": "Day",
    "Month": "Month",
    "Year": "Year",
    "BranchName": "BranchName",
    "DealerName": "Dealer_name",
}
# Numeric staging columns and their types; a bad value in any of them rejects the line.
NUMERIC_COLUMNS = {"Revenue": "bigint", "Units_Sold": "bigint", "Day": "int", "Month": "int",
                   "Year": "int"}
LINE_KEY = ["source_file", "line_no"]


def distinct_lines(landed: DataFrame) -> DataFrame:
    """One row per (source_file, line_no). A repeated line is a copy from a file that landed
    twice: the same text, landed at the same or a later time, so the earliest landing is kept.

    Grouping by the line's key (not by every column) lets the optimizer drop columns a later
    step never uses, so the scan reads only those. Lines meet by key before they are grouped:
    copies are few, so combining them earlier would only sort each task's whole input.
    """
    others = [c for c in landed.columns if c not in (*LINE_KEY, "file_time")]
    return (landed.repartition(*LINE_KEY).groupBy(*LINE_KEY)
            .agg(F.min("file_time").alias("file_time"), *[F.first(c).alias(c) for c in others])
            .select(*landed.columns))


def first_landings(landed: DataFrame) -> DataFrame:
    """``distinct_lines`` for a load, which needs every column: copies are numbered and the earliest kept
    as it is, which takes less time than building each row anew in an aggregate."""
    copies = Window.partitionBy(*LINE_KEY).orderBy("file_time")
    return (landed.repartition(*LINE_KEY).withColumn("_copy", F.row_number().over(copies))
            .where(F.col("_copy") == 1).select(*landed.columns))


@cache
def _typed_fields() -> tuple[list[Column], Column]:
    """The typed and raw columns of a landed line, and the array of its bad fields. Made once, since
    making this many columns takes longer than parsing a small file."""
    typed = []
    for header, target in HEADER_TO_STAGING.items():
        raw = F.col(header)
        if target in NUMERIC_COLUMNS:
            typed.append(parse_number(raw, NUMERIC_COLUMNS[target]).alias(target))
        else:
            typed.append(raw.alias(target))
    keep_raw = [F.col(c).alias(f"_raw_{c}") for c in NUMERIC_COLUMNS]
    # Bad fields as an array without lambdas, so the projection stays code-generated; each
    # check reuses the parsed value instead of parsing again.
    bad_fields = F.array_compact(F.array(*[
        F.when(is_bad_number(F.col(f"_raw_{c}"), t, F.col(c)),
               F.struct(F.lit(c).alias("column_name"), F.col(f"_raw_{c}").alias("raw_value")))
        for c, t in NUMERIC_COLUMNS.items()]))
    return [*typed, *keep_raw], bad_fields


def parse_lines(landed: DataFrame) -> DataFrame:
    """Typed staging columns plus ``quarantined`` and ``bad_fields`` (column, raw text).

    ``landed`` must already hold one row per line.
    """
    fields, bad_fields = _typed_fields()
    return (landed.select("source_file", F.col("line_no").cast("int").alias("line_no"),
                          F.col("file_time").cast("timestamp_ntz").alias("file_time"), *fields)
            .withColumn("bad_fields", bad_fields)
            .withColumn("quarantined", F.size("bad_fields") > 0)
            .select(*STAGING_COLUMNS, "bad_fields", "quarantined"))


def staged_rows(parsed: DataFrame) -> DataFrame:
    """Accepted lines in the staging layout."""
    return parsed.where(~F.col("quarantined")).select(*STAGING_COLUMNS)


def rejected_fields(parsed: DataFrame) -> DataFrame:
    """One row per bad numeric field of a quarantined line, with its raw text."""
    return (parsed.where(F.col("quarantined"))
            .select("source_file", "line_no", F.explode("bad_fields").alias("b"))
            .select("source_file", "line_no", F.col("b.column_name").alias("column_name"),
                    F.col("b.raw_value").alias("raw_value")))


def stage(landed: DataFrame) -> DataFrame:
    """Landed lines -> parsed lines, copies removed (no writes)."""
    return parse_lines(distinct_lines(landed))


def new_files_only(landed: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Lines of files not yet recorded as loaded."""
    return landed.join(loaded_files.select("source_file"), "source_file", "left_anti")


def content_marks(landed: DataFrame) -> DataFrame:
    """Per landed file (``landing``, ``source_file``) a ``content`` that is equal for files with the
    same data lines equally often, in any order. Case, spaces and nulls count; names, numbers and
    times of lines do not.

    Two hashes of each line are added up in halves, which no number of lines up to two thousand
    million makes overflow.
    """
    values = [c for c in landed.columns if c not in (*LINE_KEY, "file_time", "landing")]
    fields = [f for c in values for f in (F.col(c), F.col(c).isNull())]  # hashing skips nulls, so they are marked
    hashes = [F.xxhash64(F.lit(seed), *fields) for seed in (1, 2)]
    low = F.lit((1 << 32) - 1)
    sums = [F.sum(part) for h in hashes for part in (h.bitwiseAND(low), F.shiftrightunsigned(h, 32))]
    return (landed.groupBy("landing", "source_file")
            .agg(F.concat_ws(":", F.count("*"), *sums).alias("content")))


def new_contents(landed: DataFrame, known: DataFrame) -> DataFrame:
    """``content``, and the ``landing`` that stands for it, of landed files that hold something not
    ``known``. Of several copies the one with the smallest path counts."""
    return (content_marks(landed).groupBy("content").agg(F.min("landing").alias("landing"))
            .join(known.select("content").distinct(), "content", "left_anti"))
