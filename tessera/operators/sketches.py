"""Approximate aggregates that stay cheap at scale.

* distinct dealers per branch: HyperLogLog++ (``approx_count_distinct``), a fixed-size state
  per group however many rows it has;
* revenue-per-unit quantiles: ``percentile_approx``, whose rank error is at most n / accuracy;
* heavy-hitter models by units: a weighted Misra-Gries summary per partition (mergeable, at
  most ``capacity`` counters each), summed across partitions in one pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_dealers_by_branch(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (silver.where(F.col("Branch_ID").isNotNull()).groupBy("Branch_ID")
            .agg(F.approx_count_distinct("Dealer_ID", rsd).cast("bigint").alias("dealers_estimate")))


def approx_rev_per_unit_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("RevPerUnit", [0.5, 0.9], accuracy)
    return (silver.where(F.col("RevPerUnit").isNotNull()).groupBy("model_category")
            .agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
            .select("model_category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), "n"))


def _misra_gries_reduce(counts: pd.Series, capacity: int) -> pd.Series:
    """Keep at most ``capacity`` counters: subtract the (capacity+1)-th largest count from all
    and drop those that fall to zero. Each kept count undercounts by at most the total
    weight seen divided by capacity + 1."""
    if len(counts) <= capacity:
        return counts
    ordered = counts.sort_values(ascending=False)
    cut = max(ordered.iloc[capacity], 0)  # a negative cut would raise the other counts
    reduced = ordered.iloc[:capacity] - cut
    return reduced[reduced > 0]


def _summaries(capacity: int):
    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            total += int(pdf["Units_Sold"].sum())
            batch = pdf.groupby("Model_ID")["Units_Sold"].sum()
            counts = _misra_gries_reduce(counts.add(batch, fill_value=0).astype("int64"), capacity)
        out = pd.DataFrame({"Model_ID": counts.index.astype(object),
                            "weight": counts.values.astype("int64"),
                            "is_total": False})
        yield pd.concat([out, pd.DataFrame({"Model_ID": [None], "weight": [total],
                                            "is_total": [True]})], ignore_index=True)
    return per_partition


def approx_top_models_by_units(silver: DataFrame, share: float = 0.01,
                               capacity: int = 400) -> DataFrame:
    """Models holding at least ``share`` of all units, with undercounting estimates.

    Estimates are at most U / (capacity + 1) below the truth and never above it, so reporting
    estimates of at least ``share * U - U / (capacity + 1)`` finds every model at ``share`` or
    more and none below ``share - 2 / (capacity + 1)`` of U.
    """
    rows = silver.where(F.col("Model_ID").isNotNull() & F.col("Units_Sold").isNotNull()) \
        .select("Model_ID", "Units_Sold")
    summary = rows.mapInPandas(_summaries(capacity),
                               "Model_ID string, weight bigint, is_total boolean")
    merged = summary.groupBy("is_total", "Model_ID").agg(F.sum("weight").alias("weight"))
    # A window over one row per counter, so the summaries are computed once.
    total = F.sum(F.when(F.col("is_total"), F.col("weight"))).over(Window.partitionBy())
    merged = merged.withColumn("threshold", total * F.lit(share) - total / F.lit(capacity + 1))
    return (merged.where(~F.col("is_total") & (F.col("weight") >= F.col("threshold"))
                         & (F.col("weight") > 0))
            .select("Model_ID", F.col("weight").cast("bigint").alias("units_estimate")))
