"""Loads and conversions that are repeated, stopped or fed odd input must not lose or double rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import LINES_DDL, REGISTRY_DDL, T0, feed, sale
from row_compare import data_dir
from tessera.functions.csv_fields import split_doubled_quote
from tessera.functions.identifiers import is_well_formed_date_id
from tessera.functions.numbers import parse_number
from tessera.operators.convert import registry_columns
from tessera.operators.dimensions import DATE
from tessera.operators.facts import GRAIN
from tessera.operators.marks import two_newest_marks
from tessera.operators.schemas import FACT_DDL
from tessera.operators.upsert import latest_per_key
from tessera.plans import sales_queries
from tessera.plans.converter import convert_all, parse_together, read_converted, read_rejects
from tessera.plans.warehouse import RefreshStopped, Warehouse


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="tessera test ")  # the space is on purpose


def test_stop_then_rebuild_then_retry_keeps_each_sale_once(spark, folder):
    landed = feed(spark, [sale(line=2), sale(line=3, date="DT01001")])
    wh = Warehouse(spark, folder)
    with pytest.raises(RefreshStopped):
        wh.refresh(landed, stop_after="dimensions")
    wh.full_rebuild()
    wh.refresh(landed)
    assert wh.fact().count() == 2
    assert spark.table(wh.catalog_table("factsales")).count() == 2


@pytest.mark.parametrize("spelling", ["{}", "file://{}"])
def test_upsert_replaces_the_old_row_however_the_path_is_written(spark, folder, spelling):
    wh = Warehouse(spark, spelling.format(folder))
    old = spark.createDataFrame([(1, 1, 1.0, 1, 1, 1, 1)], FACT_DDL)
    new = spark.createDataFrame([(9, 1, 9.0, 1, 1, 1, 1)], FACT_DDL)
    wh.upsert_fact(old, "first")
    wh.upsert_fact(new, "second")
    assert [r.Revenue for r in wh.fact().select("Revenue").collect()] == [9]


def test_second_warehouse_takes_over_the_named_tables(spark, folder):
    Warehouse(spark, f"{folder}/a").refresh(feed(spark, [sale(), sale(line=3, date="DT01001")]))
    second = Warehouse(spark, f"{folder}/b")
    second.setup()
    assert spark.table(second.catalog_table("factsales")).count() == 0
    second.refresh(feed(spark, [sale()]))
    assert spark.table(second.catalog_table("factsales")).count() == 1
    second.refresh(feed(spark, [sale(file="f2.csv", date="DT01002")]))
    assert second.sql_on_path("silver", "count(*) AS n").first().n == 2


def test_one_bad_dataset_leaves_the_others_in_place(spark, folder):
    registry = spark.createDataFrame([("good", "at", "timestamp", 1), ("bad", "x", "string", 1), ("bad", "x", "string", 2)],
                                     REGISTRY_DDL)
    lines = spark.createDataFrame([(1, "good", "part-0", 1, "2024-01-01 10:00:00.123456"), (2, "good", "part-0", 2, "a,b"),
                                   (3, "bad", "part-0", 1, "a,b")], LINES_DDL)
    status = {r.dataset: r for r in convert_all(spark, lines, registry, f"{folder}/out").collect()}
    assert (status["good"].status, status["bad"].status) == ("converted", "failed")
    (row,) = read_converted(spark, f"{folder}/out", "good", registry_columns(registry)["good"]).collect()
    assert row["at"] == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert [r.reason for r in read_rejects(spark, f"{folder}/out").collect()] == ["field_count"]


def test_all_datasets_are_parsed_in_one_scan(spark, folder):
    registry = spark.createDataFrame([("a", "x", "string", 1), ("b", "y", "integer", 1)], REGISTRY_DDL)
    spark.createDataFrame([(1, "a", "part-0", 1, "v"), (2, "b", "part-0", 1, "7")], LINES_DDL).write.parquet(f"{folder}/lines")
    parsed = parse_together(spark.read.parquet(f"{folder}/lines"), registry_columns(registry), ["a", "b"], {})
    assert parsed._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {r.dataset: r.value for r in parsed.collect()} == {"a": '{"x":"v"}', "b": '{"y":7}'}


def test_csv_fields_of_odd_lines(spark):
    long = '"' + "x" * 20_000 + '""y"'
    lines = [long + ",2", '"ab"cd,"",e', "a,,"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string")
    got = [r.f for r in rows.select("i", split_doubled_quote(rows.line).alias("f")).orderBy("i").collect()]
    assert got == [["x" * 20_000 + '"y', "2"], ['"ab"cd', None, "e"], ["a", None, None]]


def test_a_line_break_after_a_value_is_not_ignored(spark):
    rows = spark.createDataFrame([("12\n", "DT01000\n"), ("12", "DT01000")], "n string, d string")
    got = rows.select(parse_number(rows.n, "int").alias("n"), is_well_formed_date_id(rows.d).alias("d")).collect()
    assert [tuple(r) for r in got] == [(None, False), (12, True)]


def test_backfill_brings_a_late_sale_into_the_fact_once(spark, folder):
    wh = Warehouse(spark, folder)
    wh.refresh(feed(spark, [sale(date="DT01000", revenue="1"), sale(line=3, date="DT01005", revenue="2")]))
    keys = {r.Date_ID: r.dim_date_key for r in wh.dimension(DATE).collect()}
    wh.load_staging(feed(spark, [sale(file="late.csv", date="DT01003", revenue="3"),
                                 sale(file="late.csv", line=3, date="DT01005", revenue="4", landed=T0 + dt.timedelta(days=1))]))
    for _ in range(2):
        wh.backfill("DT01000", "DT01005")
        assert sorted(r.Revenue for r in wh.fact().collect()) == [1, 3, 4]
        assert wh.silver().count() == wh.bronze().count() == 4
    assert keys.items() <= {r.Date_ID: r.dim_date_key for r in wh.dimension(DATE).collect()}.items()
    assert wh.marks().count() == 1


def test_stored_queries_agree_with_the_plain_ones(spark):
    small = data_dir("sf0.001")
    silver = sales_queries.silver_enrich(spark, small)
    stored = sales_queries.silver_sql_after_loads(spark, small)
    assert stored.columns == silver.columns
    assert stored.exceptAll(silver).count() == silver.exceptAll(stored).count() == 0
    star, fact = sales_queries.gold_tables_by_name(spark, small), sales_queries.fact_sales_incremental(spark, small)
    assert star.agg({"Revenue": "sum", "*": "count"}).first() == fact.agg({"Revenue": "sum", "*": "count"}).first()


def test_backfilled_window_has_one_row_per_sale(spark):
    small = data_dir("sf0.001")
    lo, hi = two_newest_marks(spark.read.parquet(f"{small}/load_marks.parquet"))
    window = f"Date_ID > '{lo}' and Date_ID <= '{hi}'"
    got = sales_queries.backfill_to_fact(spark, small).where(window)
    staged = sales_queries.sales_staging_load(spark, small).where(f"Date_ID rlike '^DT[0-9]{{5}}$' and {window}")
    latest = latest_per_key(staged, GRAIN, ["file_time", "source_file", "line_no"], staged.columns)
    columns = [*GRAIN, "Revenue", "Units_Sold"]
    assert got.select(columns).exceptAll(latest.select(columns)).count() == 0
    assert got.count() == latest.count() > 0


def test_the_log_of_loaded_files_stays_in_few_parts(spark, folder):
    wh = Warehouse(spark, folder, fresh=True)
    for i in range(3):
        wh.load_staging(feed(spark, [sale(file=f"f{i}.csv")]))
    rows = wh.loaded_files()
    for i in range(25):
        wh.store.commit(wh.store.write_log(rows.limit(1).withColumn("source_file", F.lit(f"g{i}.csv")), "loaded_files", f"run={i}", rows.schema))
    assert len(wh.store.part_names("loaded_files")) <= 20
    names = {r[0] for r in Warehouse(spark, folder).loaded_files().select("source_file").collect()}
    assert names == {f"f{i}.csv" for i in range(3)} | {f"g{i}.csv" for i in range(25)}
    assert wh.load_staging(feed(spark, [sale(file="f0.csv"), sale(file="g0.csv")])) is None
