"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from row_compare import data_dir
from tessera.operators import sketches
from tessera.operators.sketches import _misra_gries_reduce
from tessera.plans.sales_queries import silver_rows


def test_misra_gries_keeps_capacity_and_undercounts():
    counts = pd.Series({"a": 50, "b": 30, "c": 10, "d": 5, "e": 5})
    reduced = _misra_gries_reduce(counts, 2)
    assert list(reduced.index) == ["a", "b"] and list(reduced.values) == [40, 20]


def test_sketches_against_exact_answers(spark):
    silver = silver_rows(spark, data_dir("sf0.01")).cache()
    exact_dealers = {r.Branch_ID: r.n for r in silver.where(F.col("Branch_ID").isNotNull())
                     .groupBy("Branch_ID").agg(F.count_distinct("Dealer_ID").alias("n")).collect()}
    est = {r.Branch_ID: r.dealers_estimate
           for r in sketches.approx_distinct_dealers_by_branch(silver).collect()}
    assert set(est) == set(exact_dealers)
    for k, n in exact_dealers.items():
        assert abs(est[k] - n) <= 0.1 * n

    rows = silver.where(F.col("Model_ID").isNotNull() & F.col("Units_Sold").isNotNull())
    exact_units = {r.Model_ID: r.u for r in rows.groupBy("Model_ID").agg(F.sum("Units_Sold").alias("u")).collect()}
    total = sum(exact_units.values())
    top = {r.Model_ID: r.units_estimate for r in sketches.approx_top_models_by_units(silver).collect()}
    for m, u in exact_units.items():
        if u >= 0.01 * total:
            assert m in top
        if u < 0.005 * total:
            assert m not in top
    for m, e in top.items():
        assert exact_units[m] - 0.005 * total <= e <= exact_units[m] + 0.005 * total

    pdf = silver.where(F.col("RevPerUnit").isNotNull()).select("model_category", "RevPerUnit").toPandas()
    for r in sketches.approx_rev_per_unit_quantiles(silver).collect():
        values = sorted(pdf[pdf.model_category.isna()].RevPerUnit if r.model_category is None
                        else pdf[pdf.model_category == r.model_category].RevPerUnit)
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
    silver.unpersist()
