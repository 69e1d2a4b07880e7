"""Warehouse behaviour on hand-made landed lines: staging, marks, recovery and reruns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import T0, feed, marks, sale
from tessera.operators.dimensions import DEALER
from tessera.operators.facts import through_dimensions
from tessera.plans.warehouse import BatchWindow, RefreshStopped, Warehouse
from tessera.session import new_work_folder


def _wh(spark, name="t"):
    return Warehouse(spark, new_work_folder(spark, name), fresh=True)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_numbers_parse_truncate_or_reject(spark):
    wh = _wh(spark)
    wh.load_staging(feed(spark, [
        sale(line=2, revenue="12.7", units="0"),
        sale(line=3, revenue="abc", units="two"),
        sale(line=4, revenue=" 40 ", units="2"),
    ]))
    staged = {r.line_no: (r.Revenue, r.Units_Sold) for r in wh.staging().collect()}
    assert staged == {2: (12, 0), 4: (40, 2)}
    assert _rows(wh.rejects(), "line_no", "column_name", "raw_value") == [
        (3, "Revenue", "abc"), (3, "Units_Sold", "two")]


def test_a_file_is_staged_once(spark):
    wh = _wh(spark)
    rows = [sale(line=2), sale(line=3, revenue="7"), sale(line=2)]  # a repeated line
    assert wh.load_staging(feed(spark, rows)) is not None
    before = _rows(wh.staging(), "source_file", "line_no", "Revenue")
    assert wh.load_staging(feed(spark, rows)) is None
    assert _rows(wh.staging(), "source_file", "line_no", "Revenue") == before == [
        ("f1.csv", 2, 100), ("f1.csv", 3, 7)]


def test_extract_takes_rows_past_the_mark_only(spark):
    wh = _wh(spark)
    wh.seed_marks(marks(spark, [("DT00002", T0)]))
    wh.load_staging(feed(spark, [
        sale(line=2, date="DT00001"), sale(line=3, date="DT00002"), sale(line=4, date="DT00003"),
        sale(line=5, date=None), sale(line=6, date="DT3"),
    ]))
    report = {r.table_name: r.row_count for r in wh.refresh(feed(spark, [])).collect()}
    assert report["bronze"] == 1 and report["factsales"] == 1
    assert [r.Date_ID for r in wh.bronze().collect()] == ["DT00003"]
    assert _rows(wh.marks(), "last_load") == [("DT00002",), ("DT00003",)]
    again = {r.table_name: r.row_count for r in wh.refresh(feed(spark, [])).collect()}
    assert again == report
    assert wh.marks().count() == 2


def test_no_mark_means_everything_well_formed(spark):
    wh = _wh(spark)
    wh.refresh(feed(spark, [sale(line=2, date="DT00005"), sale(line=3, date="DT00009"),
                            sale(line=4, date="DT9")]))
    assert sorted(r.Date_ID for r in wh.silver().collect()) == ["DT00005", "DT00009"]
    assert [r.last_load for r in wh.marks().collect()] == ["DT00009"]


def test_null_business_keys_make_no_member_and_keep_the_fact_row(spark):
    wh = _wh(spark)
    wh.refresh(feed(spark, [sale(line=2, dealer=None), sale(line=3, dealer="DLR1")]))
    assert [r.Dealer_ID for r in wh.dimension(DEALER).collect()] == ["DLR1"]
    fact = wh.fact()
    assert fact.count() == 2
    assert fact.where(F.col("dim_dealer_key").isNull()).count() == 1


def test_restart_after_dimensions_equals_a_clean_run(spark):
    rows = [sale(line=i, branch=f"BR{i % 3}", dealer=f"D{i % 4}", model=f"M-{i % 5}",
                 date=f"DT{i:05d}", revenue=str(i)) for i in range(2, 40)]
    clean = _wh(spark, "clean")
    clean.refresh(feed(spark, rows))
    broken = _wh(spark, "broken")
    with pytest.raises(RefreshStopped):
        broken.refresh(feed(spark, rows), stop_after="dimensions")
    assert broken.marks().count() == 0
    broken.refresh(feed(spark, rows))
    cols = ["Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "Revenue", "Units_Sold", "RevPerUnit"]
    a = _rows(through_dimensions(clean.fact(), clean.dimensions()), *cols)
    b = _rows(through_dimensions(broken.fact(), broken.dimensions()), *cols)
    assert a == b and len(a) == 38
    for spec, dim in broken.dimensions().items():
        assert dim.count() == dim.select(spec.business_key).distinct().count()
    assert broken.marks().count() == 1
    assert broken.bronze().count() == 38


def test_second_load_upserts_the_fact_on_four_keys(spark):
    wh = _wh(spark)
    first = [sale(line=2, date="DT00001", revenue="10"), sale(line=3, date="DT00001", model="M-2")]
    wh.load_staging(feed(spark, first))
    wh.load_window(BatchWindow(None, "DT00001"), "build")
    resent = [sale(file="f2.csv", line=2, date="DT00002", revenue="5"),
              sale(file="f2.csv", line=3, date="DT00002", revenue="6"),
              sale(file="f3.csv", line=2, date="DT00002", revenue="9",
                   landed=T0 + dt.timedelta(hours=1))]
    wh.load_staging(feed(spark, resent))
    wh.load_window(BatchWindow("DT00001", "DT00002"), "upsert")
    got = sorted(r.Revenue for r in wh.fact().collect())
    assert got == [9, 10, 100]
    wh.load_window(BatchWindow("DT00001", "DT00002"), "upsert")
    assert sorted(r.Revenue for r in wh.fact().collect()) == [9, 10, 100]


def test_schema_setup_is_repeatable(spark):
    wh = _wh(spark)
    wh.setup()
    wh.setup()
    cols = [c.name for c in spark.catalog.listColumns(wh.catalog_table("factsales"))]
    assert cols == ["Revenue", "Units_Sold", "RevPerUnit", "dim_model_key", "dim_branch_key",
                    "dim_dealer_key", "dim_date_key"]


def test_fact_upsert_rewrites_only_parts_holding_a_matching_sale(spark):
    wh = _wh(spark)
    wh.load_staging(feed(spark, [sale(line=2, date="DT00001", revenue="10"),
                                 sale(line=3, date="DT00002", revenue="20")]))
    wh.load_window(BatchWindow(None, "DT00002"), "build")
    # A later file resends the DT00002 sale with a revised revenue; re-extract its window.
    wh.load_staging(feed(spark, [sale(file="f9.csv", line=2, date="DT00002", revenue="25",
                                      landed=T0 + dt.timedelta(days=1))]))
    wh.load_window(BatchWindow("DT00001", "DT00002"), "upsert")
    assert sorted(r.Revenue for r in wh.fact().collect()) == [10, 25]
    assert sorted(wh.store.part_names("factsales")) == ["lo=DT00001", "lo=none"]


def test_sql_over_committed_tables_and_full_mode(spark):
    wh = _wh(spark)
    wh.refresh(feed(spark, [sale(line=i, date=f"DT{i:05d}", revenue=str(i)) for i in range(2, 6)]),
               mode="full")
    names = wh.register_views()
    assert f"{wh.namespace}_silver" in names
    total = spark.sql(f"SELECT sum(Revenue) AS r FROM {wh.namespace}_factsales").first().r
    assert total == 2 + 3 + 4 + 5
    assert wh.sql_on_path("dim_date", "count(*) AS n").first().n == 4
    assert wh.store.part_names("factsales") == wh.store.part_names("silver")


HEADER = "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,BranchName,DealerName,Product_Name"


def _land(folder, name, *lines, header=HEADER):
    """Write a made-up landed file."""
    os.makedirs(os.path.join(folder, os.path.dirname(name)), exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write("".join(f"{line}\r\n" for line in (header, *lines)))
