"""Keyed upsert on plain Parquet, as an anti join and a union.

Rows of the target whose key equals a source row's key are replaced by that source row; other
source rows are inserted; nothing else changes. Keys compare null-safely, so a null key matches
a null key and rerunning the same source changes nothing. The source must hold each key once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class DuplicateSourceKey(ValueError):
    """The upsert source holds a key more than once, so the match would be ambiguous."""


def duplicate_keys(source: DataFrame, keys: list[str]) -> DataFrame:
    """Keys (null equal to null) that occur on more than one source row."""
    return source.groupBy(*keys).count().where(F.col("count") > 1)


def upsert(target: DataFrame, source: DataFrame, keys: list[str],
           check_unique: bool = True) -> DataFrame:
    """Target with source rows replacing same-key rows and the rest inserted."""
    if check_unique and duplicate_keys(source, keys).limit(1).count():
        raise DuplicateSourceKey(f"upsert source repeats a key of {keys}")
    src_keys = source.select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys])
    kept = target.join(src_keys, cond, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str],
                   columns: list[str]) -> DataFrame:
    """One row per key (null equal to null): the row greatest in ``order``, as one
    ``max(struct)`` aggregate, plus ``versions``, the number of rows of the key."""
    best = F.max(F.struct(*[F.col(c) for c in order],
                          *[F.col(c) for c in columns if c not in order]))
    agg = rows.groupBy(*keys).agg(best.alias("_m"), F.count(F.lit(1)).alias("versions"))
    return agg.select(*keys, *[F.col(f"_m.{c}").alias(c) for c in columns if c not in keys],
                      "versions")


def latest_rows(rows: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """``columns`` of the row that ``latest_per_key`` picks for each key, where nobody asks for the number
    of versions. Most keys have one row, so rows are sorted by a hash of the key, which rarely ties, and
    each task passes on one row per key."""
    newest_first = [F.col(c).desc() for c in [*order, *[c for c in columns if c not in (*keys, *order)]]]
    versions = Window.partitionBy("_hash", *keys).orderBy(*newest_first)
    return (rows.withColumn("_hash", F.xxhash64(*keys)).withColumn("_version", F.row_number().over(versions))
            .where(F.col("_version") == 1).select(*columns))
