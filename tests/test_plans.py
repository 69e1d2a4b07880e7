"""Physical plans: bounds reach the Parquet scan, hot paths stay on the JVM."""

from __future__ import annotations

from helpers import feed, marks, sale, T0
from tessera.operators import marks as mark_ops
from tessera.operators.facts import build_fact
from tessera.plans.warehouse import Warehouse
from tessera.session import new_work_folder


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _loaded(spark):
    wh = Warehouse(spark, new_work_folder(spark, "plans"), fresh=True)
    wh.seed_marks(marks(spark, [("DT00002", T0)]))
    wh.refresh(feed(spark, [sale(line=i, date=f"DT{i:05d}", branch=f"BR{i % 3}") for i in range(1, 9)]))
    return wh


def test_extract_bounds_are_pushed_into_the_scan(spark, capsys):
    wh = _loaded(spark)
    plan = _plan(mark_ops.in_window(wh.staging(), "DT00002", "DT00009"), capsys)
    assert "PushedFilters" in plan
    assert "GreaterThan(Date_ID,DT00002)" in plan and "LessThanOrEqual(Date_ID,DT00009)" in plan


def test_fact_build_has_no_python_and_no_cartesian_product(spark, capsys):
    wh = _loaded(spark)
    plan = _plan(build_fact(wh.silver(), wh.dimensions()), capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_staging_parse_stays_in_generated_code(spark, capsys):
    from tessera.operators.staging import stage
    plan = _plan(stage(feed(spark, [sale()])), capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Aggregate" in plan


def test_reports_read_only_the_columns_they_use(spark, capsys, tmp_path):
    from tessera.operators import reports
    from tessera.operators.enrich import enrich, well_formed
    from tessera.operators.staging import stage, staged_rows
    path = str(tmp_path / "feed")
    feed(spark, [sale()]).write.parquet(path)
    silver = enrich(well_formed(staged_rows(stage(spark.read.parquet(path)))))
    plan = _plan(reports.sales_by_month(silver), capsys)
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    for unused in ("BranchName", "DealerName", "Product_Name", "file_time"):
        assert unused not in schema


def test_a_first_load_shuffles_no_lines_to_look_for_loaded_files(spark, capsys):
    from tessera.operators.staging import new_files_only
    wh = Warehouse(spark, new_work_folder(spark, "plans"), fresh=True)
    new = new_files_only(feed(spark, [sale()]), wh.loaded_files())
    assert "Exchange" not in _plan(new, capsys)
    assert new.count() == 1


def test_the_folder_of_a_row_is_found_without_a_regular_expression(spark, capsys, tmp_path):
    from tessera.plans.warehouse import _folder_read
    spark.range(1).write.parquet(f"{tmp_path}/lo=none-1")
    folders = spark.read.parquet(f"{tmp_path}/lo=none-1").select(_folder_read().alias("folder"))
    assert [r.folder for r in folders.collect()] == ["lo=none-1"]
    assert "regexp" not in _plan(folders, capsys)


def test_a_load_keeps_the_earliest_landing_of_a_line_without_an_aggregate(spark, capsys):
    from datetime import timedelta

    from pyspark.sql import functions as F
    from tessera.operators.staging import first_landings
    landed = feed(spark, [sale(line=1), sale(line=2)])
    again = landed.where("line_no = 1").withColumn("file_time", F.col("file_time") + timedelta(days=1))
    kept = first_landings(again.unionByName(landed))
    assert "Aggregate" not in _plan(kept, capsys)
    assert sorted(kept.collect()) == sorted(landed.collect())


def test_members_are_grouped_by_hashing_and_silver_is_read_once(spark, capsys):
    from tessera.operators import dimensions as dims
    wh = _loaded(spark)
    assert "HashAggregate" in _plan(dims.members(wh.silver(), dims.BRANCH), capsys)
    merged = dims.upsert(wh.dimension(dims.BRANCH), wh.silver(), dims.BRANCH)
    assert "Scan parquet" not in _plan(merged, capsys)
    assert sorted(merged.collect()) == sorted(wh.dimension(dims.BRANCH).collect())
