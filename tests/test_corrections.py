"""Taking files out, loading windows again, versions, clean-up and named tables, on made-up sales."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import T0, feed, marks, sale
from tessera.operators import marks as mark_ops
from tessera.operators.changes import name_history, sale_changes
from tessera.operators.dimensions import BRANCH
from tessera.operators.facts import GRAIN, through_dimensions
from tessera.operators.schemas import FACT_DDL, schema_of
from tessera.operators.upsert import latest_per_key
from tessera.plans.warehouse import BatchWindow, Warehouse
from tessera.session import new_work_folder

LATER = T0 + dt.timedelta(days=1)


def _wh(spark):
    return Warehouse(spark, new_work_folder(spark, "t"), fresh=True)


def _sales(wh):
    rows = through_dimensions(wh.fact(), wh.dimensions()).collect()
    return sorted((r.Date_ID, r.Model_ID or "", r.Revenue) for r in rows)


def _two_files(spark):
    first = [sale(line=2, date="DT00001", revenue="10"), sale(line=3, date="DT00001", revenue="10"),
             sale(line=4, date="DT00002", model=None, revenue="20"), sale(line=5, date="DT00003", revenue="30")]
    wrong = [sale(file="wrong.csv", line=2, date="DT00001", revenue="11", landed=LATER),
             sale(file="wrong.csv", line=3, date="DT00002", model=None, revenue="21", landed=LATER),
             sale(file="wrong.csv", line=4, date="DT00003", revenue="31", landed=LATER),
             sale(file="wrong.csv", line=5, date="DT00003", model="New-1", revenue="oops", landed=LATER)]
    return first, wrong


def test_withdrawing_a_file_restores_what_it_revised(spark):
    first, wrong = _two_files(spark)
    without, wh = _wh(spark), _wh(spark)
    for target, rows in ((without, first), (wh, first + wrong)):
        target.load_staging(feed(spark, rows))
        target.load_window(BatchWindow(None, "DT00002"))
        target.load_window(BatchWindow("DT00002", "DT00003"), "upsert")
    assert _sales(wh) != _sales(without)
    keys = wh.dimension(BRANCH).collect()
    assert wh.withdraw_file("wrong.csv") > 0
    assert _sales(wh) == _sales(without)
    assert wh.rejects().count() == 0 and wh.dimension(BRANCH).collect() == keys
    assert wh.withdraw_file("wrong.csv") == 0
    corrected = [sale(file="wrong.csv", line=2, date="DT00003", revenue="32", landed=LATER)]
    assert wh.load_staging(feed(spark, corrected)) is not None


def test_an_older_window_loaded_again_keeps_newer_names(spark):
    wh = _wh(spark)
    wh.load_staging(feed(spark, [sale(line=2, date="DT00001", branch_name="Old"), sale(line=3, date="DT00002", branch_name="New")]))
    wh.load_window(BatchWindow(None, "DT00001"))
    wh.load_window(BatchWindow("DT00001", "DT00002"), "upsert")
    wh.backfill(None, "DT00001")
    assert [r.BranchName for r in wh.dimension(BRANCH).collect()] == ["New"]


def test_earlier_versions_can_be_read_until_the_clean_up(spark):
    first, wrong = _two_files(spark)
    wh = _wh(spark)
    wh.load_staging(feed(spark, first))
    wh.load_window(BatchWindow(None, "DT00003"))
    before, version = _sales(wh), wh.store.version()
    wh.load_staging(feed(spark, wrong))
    wh.backfill(None, "DT00003")
    after = _sales(wh)
    earlier = through_dimensions(wh.store.read_version("factsales", version, schema_of(FACT_DDL)), wh.dimensions())
    assert sorted((r.Date_ID, r.Model_ID or "", r.Revenue) for r in earlier.collect()) == before != after
    report = {r.table_name: r for r in wh.clean_up().collect()}
    assert report["factsales"].files_removed > 0 and all(r.files_unused == 0 for r in report.values())
    assert _sales(wh) == after and wh.marks().count() == 0 and wh.loaded_files().count() == 2
    assert all(r.files_removed == 0 for r in wh.clean_up().collect())
    assert Warehouse(spark, wh.root).fact().count() == len(after)


def test_loads_create_their_schemas_and_name_the_newest_rows(spark):
    wh = _wh(spark)
    for schema in ("staging", "silver", "gold"):
        spark.sql(f"DROP SCHEMA IF EXISTS {wh.namespace}_{schema} CASCADE")
    wh.load_staging(feed(spark, [sale(line=2, date="DT00001"), sale(line=3, date="DT00002")]))
    for n, (lo, hi) in enumerate([(None, "DT00001"), ("DT00001", "DT00002")], start=1):
        wh.load_window(BatchWindow(lo, hi))
        assert spark.table(wh.catalog_table("factsales")).count() == n
    other = _wh(spark)
    other.setup()
    assert spark.table(other.catalog_table("factsales")).count() == 0


@pytest.fixture
def silver(spark):
    wh = _wh(spark)
    names = [("DT00001", "A"), ("DT00002", " B "), ("DT00003", None), ("DT00004", "B"), ("DT00005", "A"), ("DT00005", "  ")]
    rows = [sale(line=i, date=d, branch_name=n, revenue=str(i)) for i, (d, n) in enumerate(names, start=2)]
    again = [sale(file="f2.csv", line=i, date="DT00001", revenue=r, landed=LATER) for i, r in enumerate(["2", "9", None, "2"], start=2)]
    wh.load_staging(feed(spark, rows + again))
    wh.load_window(BatchWindow(None, "DT00009"), dimensions=(), fact=False)
    return wh.silver()


def test_a_name_that_returns_is_a_new_version(silver):
    rows = sorted(name_history(silver.where("source_file = 'f1.csv'"), BRANCH).collect(), key=lambda r: r.valid_from)
    assert [(r.BranchName, r.valid_from, r.valid_until) for r in rows] == [
        ("A", "DT00001", "DT00002"), ("B", "DT00002", "DT00005"), ("A", "DT00005", None)]


def test_changes_of_two_runs_equal_those_of_one(silver):
    whole = sorted(map(tuple, sale_changes(silver).collect()), key=repr)
    first, second = silver.where("source_file = 'f1.csv'"), silver.where("source_file = 'f2.csv'")
    known = latest_per_key(first, GRAIN, ["file_time", "source_file", "line_no"], first.columns)
    assert sorted(map(tuple, [*sale_changes(first).collect(), *sale_changes(second, known).collect()]), key=repr) == whole
    assert [r[1] for r in whole if r[0] == "f2.csv"] == [3, 4, 5]


def test_late_rows_take_the_first_mark_that_was_set_before_they_landed(spark):
    day = dt.timedelta(days=1)
    wh = _wh(spark)
    wh.load_staging(feed(spark, [sale(file=f"f{i}.csv", date=d, landed=T0 + i * day) for i, d in
                                 enumerate(["DT00001", "DT00003", "DT00005", "DT00009", None, "DT5"])]))
    # The mark DT00004 was set again, and DT00006 before DT00005.
    kept = marks(spark, [("DT00002", T0 - day), ("DT00004", T0 + 5 * day), ("DT00005", T0 + 3 * day), ("DT00006", T0), ("DT00004", T0 + 4 * day)])
    found = mark_ops.late_rows(wh.staging(), kept)
    assert sorted((r.Date_ID, r.passed_mark) for r in found.collect()) == [
        ("DT00001", "DT00002"), ("DT00003", "DT00006"), ("DT00005", "DT00006")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert found.where(F.col("passed_mark").isNull()).count() == 0
