"""The high-water mark: the Date_ID up to which staged sales have been extracted.

The mark table keeps one row per completed extract (``last_load``, ``set_at``); the current mark
is the greatest ``last_load``. An extract takes the staged rows whose well-formed Date_ID lies in
``(mark, hi]``, where ``hi`` is the greatest well-formed Date_ID staged. Rows that arrive late,
at or below the mark, are never extracted by the regular run (see ``late_rows``); a backfill of
the window between the two newest marks picks them up.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.identifiers import is_well_formed_date_id


def current_mark_row(marks: DataFrame) -> DataFrame:
    """Exactly one row: the greatest ``last_load`` and the latest ``set_at`` among its rows;
    both null when the table is empty."""
    top = marks.agg(F.max(F.struct("last_load", "set_at")).alias("m"))
    return top.select(F.col("m.last_load").alias("last_load"), F.col("m.set_at").alias("set_at"))


def current_mark(marks: DataFrame) -> str | None:
    """The current mark as a value, for use as a literal bound (so it reaches the scan)."""
    return current_mark_row(marks).first()["last_load"]


def upper_bound(staged: DataFrame) -> str | None:
    """The greatest well-formed Date_ID among staged rows."""
    return (staged.where(is_well_formed_date_id(F.col("Date_ID")))
            .agg(F.max("Date_ID")).first()[0])


def in_window(staged: DataFrame, lo: str | None, hi: str | None) -> DataFrame:
    """Staged rows with a well-formed Date_ID in ``(lo, hi]``; no ``lo`` means no lower bound."""
    cond = is_well_formed_date_id(F.col("Date_ID"))
    if lo is not None:
        cond = cond & (F.col("Date_ID") > F.lit(lo))
    if hi is None:
        return staged.where(F.lit(False))
    return staged.where(cond & (F.col("Date_ID") <= F.lit(hi)))


def two_newest_marks(marks: DataFrame) -> tuple[str | None, str | None]:
    """(second greatest, greatest) distinct ``last_load``; missing ones are None."""
    rows = (marks.select("last_load").where(F.col("last_load").isNotNull()).distinct()
            .orderBy(F.col("last_load").desc()).limit(2).collect())
    values = [r[0] for r in rows]
    newest = values[0] if values else None
    second = values[1] if len(values) > 1 else None
    return second, newest


def advanced_marks(marks: DataFrame, batch_is_empty: bool, hi: str | None,
                   set_at: _dt.datetime | None = None) -> DataFrame:
    """The mark table after an extract: unchanged rows plus ``(hi, set_at)`` when the batch
    held rows."""
    if batch_is_empty or hi is None:
        return marks.select("last_load", "set_at")
    when = set_at or _dt.datetime.now(_dt.UTC).replace(tzinfo=None)
    new_row = marks.sparkSession.createDataFrame([(hi, when)], "last_load string, set_at timestamp_ntz")
    return marks.select("last_load", "set_at").unionByName(new_row)


def late_rows(staged: DataFrame, marks: DataFrame) -> DataFrame:
    """Staged rows whose date a mark had already passed when their file landed.

    A row is late for mark row k when its Date_ID is well-formed, at most k.last_load, and its
    file landed after k.set_at. ``passed_mark`` is the smallest such ``last_load``.

    Each date label has a short sorted list of the marks that can be its ``passed_mark``: later ones
    count only if they were set earlier. There are at most 100,000 labels, so these lists meet the rows
    by an equality join, and each row picks the first mark set before its file landed.
    """
    in_order = (marks.groupBy("last_load").agg(F.min("set_at").alias("set_at"))
               .agg(F.sort_array(F.collect_list(F.struct("last_load", "set_at"))).alias("marks")))
    label = F.format_string("DT%05d", "id")

    def add(kept: Column, mark: Column) -> Column:
        useful = (F.size(kept) == 0) | (mark["set_at"] < F.element_at(kept, -1)["set_at"])
        return F.when(useful, F.concat(kept, F.array(mark))).otherwise(kept)

    ahead = F.filter("marks", lambda mark: mark["last_load"] >= F.col("label"))
    none = F.array().cast("array<struct<last_load: string, set_at: timestamp_ntz>>")
    passing = (in_order.select("marks", F.explode(F.sequence(F.lit(0), F.lit(99_999))).alias("id"))
               .select(label.alias("label"), "marks")
               .select("label", F.aggregate(ahead, none, add).alias("passing")).where(F.size("passing") > 0))
    found = F.get(F.filter("passing", lambda mark: mark["set_at"] < F.col("file_time")), F.lit(0))["last_load"]
    return (staged.join(F.broadcast(passing), F.col("Date_ID") == F.col("label"))
            .select("source_file", "line_no", "file_time", "Date_ID", found.alias("passed_mark"), "Revenue")
            .where("passed_mark is not null"))
