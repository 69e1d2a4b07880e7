"""Dimension keys, attribute resolution and keyed upserts."""

from __future__ import annotations

import pytest
from tessera.operators import dimensions as dims
from tessera.operators.dimensions import BRANCH, DEALER
from tessera.operators.keys import assign_dense_keys
from tessera.operators.upsert import DuplicateSourceKey, latest_per_key, latest_rows, upsert

SILVER_LIKE = "Branch_ID string, BranchName string, Date_ID string"


def test_keys_are_dense_in_key_order_whatever_the_partitioning(spark):
    ids = [f"K{i:05d}" for i in range(2000)]
    base = spark.createDataFrame([(i,) for i in reversed(ids)], "k string")
    one = assign_dense_keys(base.coalesce(1), "k", "sk").orderBy("k").collect()
    seven = assign_dense_keys(base.repartition(7), "k", "sk").orderBy("k").collect()
    assert [r.sk for r in one] == list(range(1, 2001))
    assert [(r.k, r.sk) for r in one] == [(r.k, r.sk) for r in seven]


def test_keys_follow_code_point_order(spark):
    base = spark.createDataFrame([("b",), ("B",), ("é",), ("a ",), ("a",)], "k string")
    got = {r.k: r.sk for r in assign_dense_keys(base, "k", "sk").collect()}
    assert [k for k, _ in sorted(got.items(), key=lambda kv: kv[1])] == ["B", "a", "a ", "b", "é"]


def test_next_keys_start_after_the_stored_maximum(spark):
    empty = spark.createDataFrame([], "Branch_ID string, BranchName string, dim_branch_key bigint")
    rows = spark.createDataFrame([("BR2", "x", "DT00001"), ("BR1", "y", "DT00001")], SILVER_LIKE)
    first = {r.Branch_ID: r.dim_branch_key for r in dims.upsert(empty, rows, BRANCH).collect()}
    assert first == {"BR1": 1, "BR2": 2}
    stored = spark.createDataFrame([("BR0", "z", 7)], "Branch_ID string, BranchName string, dim_branch_key bigint")
    more = {r.Branch_ID: r.dim_branch_key for r in dims.upsert(stored, rows, BRANCH).collect()}
    assert more == {"BR0": 7, "BR1": 8, "BR2": 9}


def test_latest_name_wins_ties_to_greatest_and_null_ranks_lowest(spark):
    rows = spark.createDataFrame([
        ("BR1", "Old", "DT00001"), ("BR1", "New", "DT00002"),
        ("BR2", "Alpha", "DT00005"), ("BR2", "Beta", "DT00005"),
        ("BR3", None, "DT00009"), ("BR3", "Named", "DT00009"),
        ("BR4", None, "DT00009"), ("BR4", "Older", "DT00001"),
        (None, "No key", "DT00009"),
    ], SILVER_LIKE)
    got = {r.Branch_ID: (r.BranchName, r.dim_branch_key) for r in dims.build(rows, BRANCH).collect()}
    assert got == {"BR1": ("New", 1), "BR2": ("Beta", 2), "BR3": ("Named", 3), "BR4": (None, 4)}


def test_type1_upsert_replaces_attributes_and_keeps_keys(spark):
    stored = spark.createDataFrame([("D1", "One", 1), ("D2", "Two", 2)],
                                   "Dealer_ID string, Dealer_name string, dim_dealer_key bigint")
    rows = spark.createDataFrame([("D2", "Two renamed", "DT00003"), ("D3", "Three", "DT00003")],
                                 "Dealer_ID string, Dealer_name string, Date_ID string")
    got = {r.Dealer_ID: (r.Dealer_name, r.dim_dealer_key) for r in dims.upsert(stored, rows, DEALER).collect()}
    assert got == {"D1": ("One", 1), "D2": ("Two renamed", 2), "D3": ("Three", 3)}


def test_keeping_latest_ignores_late_rows_with_older_dates(spark):
    state = spark.createDataFrame([("BR1", "Current", 1, "DT00050")],
                                  "Branch_ID string, BranchName string, dim_branch_key bigint, _order string")
    late = spark.createDataFrame([("BR1", "Stale", "DT00010"), ("BR2", "Fresh", "DT00001")], SILVER_LIKE)
    got = {r.Branch_ID: (r.BranchName, r.dim_branch_key)
           for r in dims.upsert_keeping_latest(state, late, BRANCH).collect()}
    assert got == {"BR1": ("Current", 1), "BR2": ("Fresh", 2)}


def test_upsert_matches_null_safely_and_replaces(spark):
    ddl = "k1 bigint, k2 bigint, v long"
    target = spark.createDataFrame([(1, None, 10), (2, 2, 20)], ddl)
    source = spark.createDataFrame([(1, None, 11), (3, 3, 30)], ddl)
    once = upsert(target, source, ["k1", "k2"])
    twice = upsert(once, source, ["k1", "k2"])
    expected = {(1, None, 11), (2, 2, 20), (3, 3, 30)}
    assert {tuple(r) for r in once.collect()} == expected
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(expected, key=repr)


def test_upsert_refuses_duplicate_source_keys(spark):
    ddl = "k bigint, v long"
    with pytest.raises(DuplicateSourceKey):
        upsert(spark.createDataFrame([(1, 1)], ddl), spark.createDataFrame([(2, 1), (2, 2)], ddl), ["k"])


def test_latest_per_key_orders_by_time_file_line(spark):
    ddl = "g string, file_time string, source_file string, line_no int, v long"
    rows = spark.createDataFrame([
        ("a", "t1", "f2", 9, 1), ("a", "t2", "f1", 1, 2), ("a", "t2", "f1", 0, 3),
        (None, "t1", "f1", 1, 4), (None, "t1", "f1", 2, 5),
    ], ddl)
    got = {r.g: (r.v, r.versions) for r in latest_per_key(
        rows, ["g"], ["file_time", "source_file", "line_no"], ["g", "v"]).collect()}
    assert got == {"a": (2, 3), None: (5, 2)}


def test_attribute_conflicts_count_exact_names(spark):
    rows = spark.createDataFrame([
        ("BR1", "North", "DT00001"), ("BR1", "North ", "DT00002"), ("BR1", "NORTH", "DT00002"),
        ("BR2", "South", "DT00001"), ("BR2", None, "DT00003"),
    ], SILVER_LIKE)
    got = {r.business_key: (r.names, r.chosen) for r in dims.attribute_conflicts(rows, {"branch": BRANCH}).collect()}
    assert got == {"BR1": (3, "North ")}


def test_labels_that_are_no_dates_rank_as_text(spark):
    rows = spark.createDataFrame([
        ("BR1", "Date", "DT00002"), ("BR1", "Longer", "DT000021"), ("BR2", "Date", "DT99999"), ("BR2", "Word", "later"),
        ("BR3", "Date", "DT00001"), ("BR3", "None", None), ("BR4", "Only", None)], SILVER_LIKE)
    got = {r.Branch_ID: r.BranchName for r in dims.members(rows, BRANCH).collect()}
    assert got == {"BR1": "Longer", "BR2": "Word", "BR3": "Date", "BR4": "Only"}


def test_latest_rows_are_those_of_latest_per_key(spark):
    rows = spark.createDataFrame([
        ("a", None, 1, 5), ("a", None, 2, 3), (None, "a", 1, 7), ("a", "b", 1, None), ("a", "b", 1, 2), ("a", "b", None, 9)],
        "k string, l string, at int, v int")
    columns = ["k", "l", "at", "v"]
    expected = latest_per_key(rows, ["k", "l"], ["at"], columns).drop("versions").collect()
    got = latest_rows(rows, ["k", "l"], ["at"], columns).collect()
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert ("a", "b", 1, 2) in got
