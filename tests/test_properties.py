"""Invariants over generated inputs: dense stable keys and a fact that keeps every sale."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import dimensions as dims
from tessera.operators.dimensions import ALL_DIMENSIONS, BRANCH
from tessera.operators.enrich import enrich
from tessera.operators.facts import build_fact

IDS = st.sampled_from(["BR1", "BR2", "br1", "BR1 ", "Ü", "BR10", "BR9", None])
NAMES = st.sampled_from(["North", "north", "South ", "", None])
DATES = st.integers(min_value=1, max_value=40).map(lambda d: f"DT{d:05d}")
ROWS = st.lists(st.tuples(IDS, NAMES, DATES, st.integers(min_value=0, max_value=9)),
                min_size=1, max_size=30)
SILVER_LIKE = "Branch_ID string, BranchName string, Date_ID string"

slow = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@slow
@given(first=ROWS, second=ROWS, parts=st.integers(min_value=1, max_value=6))
def test_keys_are_dense_unique_and_stable(spark, first, second, parts):
    a = spark.createDataFrame([r[:3] for r in first], SILVER_LIKE).repartition(parts)
    b = spark.createDataFrame([r[:3] for r in second], SILVER_LIKE)
    built = {r.Branch_ID: r.dim_branch_key for r in dims.build(a, BRANCH).collect()}
    ids = sorted({r[0] for r in first if r[0] is not None}, key=lambda s: s.encode())
    assert built == {k: i + 1 for i, k in enumerate(ids)}
    stored = dims.build(a, BRANCH)
    merged = {r.Branch_ID: r.dim_branch_key for r in dims.upsert(stored, b, BRANCH).collect()}
    assert all(merged[k] == v for k, v in built.items())
    assert sorted(merged.values()) == list(range(1, len(merged) + 1))
    again = {r.Branch_ID: r.dim_branch_key
             for r in dims.upsert(dims.upsert(stored, b, BRANCH), b, BRANCH).collect()}
    assert again == merged


@slow
@given(rows=ROWS)
def test_fact_keeps_every_silver_row_and_revenue(spark, rows):
    staged = spark.createDataFrame(
        [("f", i, None, r[0], r[0], f"M-{r[3]}", r[3] * 10, r[3], r[2], 1, 1, 2020, r[1], r[1])
         for i, r in enumerate(rows)],
        "source_file string, line_no int, file_time timestamp_ntz, Branch_ID string, "
        "Dealer_ID string, Model_ID string, Revenue bigint, Units_Sold bigint, Date_ID string, "
        "Day int, Month int, Year int, BranchName string, Dealer_name string")
    silver = enrich(staged)
    fact = build_fact(silver, {spec: dims.build(silver, spec) for spec in ALL_DIMENSIONS}).collect()
    assert len(fact) == len(rows)
    assert sum(r.Revenue for r in fact) == sum(r[3] * 10 for r in rows)
    assert sum(r.dim_branch_key is None for r in fact) == sum(r[0] is None for r in rows)
