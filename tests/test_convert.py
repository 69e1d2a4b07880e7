"""The converter on hand-made part files and registries."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from helpers import LINES_DDL, REGISTRY_DDL
from tessera.operators import convert as conv
from tessera.plans import converter
from tessera.session import new_work_folder

REGISTRY = [
    # Out of position order, with a blank type and a date declared as timestamp on purpose.
    ("items", "item_price", "float", 3), ("items", "item_id", "integer", 1),
    ("items", "item_name", "", 2), ("items", "item_date", "timestamp", 4),
    ("empty_ds", "x", "integer", 1),
]
LINES = [
    (1, "items", "part-00000", 1, '1,"Pole 3"" long",2.0,2020-01-02 03:04:05'),
    (2, "items", "part-00000", 2, '2,,NA,2020-01-02 03:04:05.5\r'),
    (3, "items", "part-00001", 1, '3,"é ",4.25,'),
    (4, "items", "part-00001", 2, '4,short,1.0'),
    (5, "items", "part-00001", 3, '5,long,1.0,2020-01-01 00:00:00,extra'),
    (6, "items", "part-00001", 4, '#6,typed,1.0,2020-01-01 00:00:00'),
    (7, "items", "temp.txt", 1, 'scratch file, not data'),
    (8, "unknown_ds", "part-00000", 1, '1,2'),
]


def _inputs(spark):
    return spark.createDataFrame(LINES, LINES_DDL), spark.createDataFrame(REGISTRY, REGISTRY_DDL)


def test_registry_orders_columns_by_position(spark):
    _, registry = _inputs(spark)
    cols = conv.registry_columns(registry)["items"]
    assert [c.name for c in cols] == ["item_id", "item_name", "item_price", "item_date"]
    assert [c.spark_type for c in cols] == ["bigint", "string", "double", "timestamp_ntz"]
    entries = {r.dataset: r for r in conv.registry_entries(registry).collect()}
    assert entries["items"].declared_types == ["integer", "", "float", "timestamp"]


def test_lines_are_typed_or_rejected_with_a_reason(spark):
    lines, registry = _inputs(spark)
    cols = conv.registry_columns(registry)["items"]
    parsed = conv.parse_dataset(lines.where(F.col("dataset") == "items"), cols)
    good = {r.item_id: r for r in conv.converted(parsed, cols).collect()}
    assert set(good) == {1, 3}
    assert good[1].item_name == 'Pole 3" long' and good[1].item_price == 2.0
    assert good[3].item_name == "é " and good[3].item_date is None
    bad = {(r.file_name, r.line_no): r.reason for r in conv.rejected(parsed).collect()}
    assert bad == {("part-00000", 2): "type", ("part-00001", 2): "field_count",
                   ("part-00001", 3): "field_count", ("part-00001", 4): "type"}


def test_inference_ignores_declared_types(spark):
    lines, registry = _inputs(spark)
    got = {r.column_name: r.inferred_type for r in conv.inferred_types(lines, registry).collect()}
    assert got == {"item_id": "string", "item_name": "string", "item_price": "string",
                   "item_date": "string"}
    clean = lines.where(~F.col("line").startswith("#") & ~F.col("line").contains("NA"))
    got = {r.column_name: r.inferred_type for r in conv.inferred_types(clean, registry).collect()}
    assert got["item_id"] == "bigint" and got["item_price"] == "double"


def test_convert_all_reports_each_dataset_and_writes_json_lines(spark):
    lines, registry = _inputs(spark)
    target = new_work_folder(spark, "convert-test")
    status = {r.dataset: (r.status, r.rows_written, r.rows_rejected)
              for r in converter.convert_all(spark, lines, registry, target).collect()}
    assert status == {"items": ("converted", 2, 4), "empty_ds": ("no_part_files", None, None),
                      "unknown_ds": ("unknown_dataset", None, None)}
    local = target[len("file:"):] if target.startswith("file:") else target
    folders = sorted(os.listdir(os.path.join(local, "dataset=items")))
    assert [f for f in folders if f.startswith("source_file=")] == [
        "source_file=part-00000", "source_file=part-00001"]
    assert not os.path.exists(os.path.join(local, "dataset=unknown_ds"))
    text = []
    for f in folders:
        if f.startswith("source_file="):
            for name in os.listdir(os.path.join(local, "dataset=items", f)):
                if name.startswith("part-"):
                    text += open(os.path.join(local, "dataset=items", f, name)).read().splitlines()
    records = [json.loads(t) for t in text]
    assert {"item_id": 3, "item_name": "é ", "item_price": 4.25, "item_date": None} in records
    rejects = converter.read_rejects(spark, target)
    assert rejects.count() == 4


def test_part_files_and_registry_read_from_folders(spark, tmp_path):
    base = tmp_path / "retail"
    (base / "items").mkdir(parents=True)
    (base / "items" / "part-00000").write_text('1,a\n2,"b, c"\r\n')
    (base / "items" / "temp.txt").write_text("scratch\n")
    (base / "schemas.json").write_text(
        '{"items": [{"column_name": "name", "data_type": "string", "column_position": 2},'
        ' {"column_name": "id", "data_type": "integer", "column_position": 1}]}')
    from tessera.sources.retail import read_part_files, read_registry_json
    lines = read_part_files(spark, str(base))
    got = sorted((r.dataset, r.file_name, r.line_no, r.line) for r in lines.collect())
    # A CRLF line end is a line end, so the stored line has no CR.
    assert got == [("items", "part-00000", 1, "1,a"), ("items", "part-00000", 2, '2,"b, c"'),
                   ("items", "temp.txt", 1, "scratch")]
    registry = read_registry_json(spark, str(base / "schemas.json"))
    cols = conv.registry_columns(registry)["items"]
    parsed = conv.parse_dataset(lines, cols)
    assert sorted(tuple(r) for r in conv.converted(parsed, cols).collect()) == [
        (1, "a", "part-00000"), (2, "b, c", "part-00000")]


def test_one_failing_dataset_does_not_stop_the_others(spark, monkeypatch):
    lines, registry = _inputs(spark)
    more = spark.createDataFrame([(9, "empty_ds", "part-00000", 1, "5")], LINES_DDL)
    real = converter.convert_dataset

    def fail_together(*args, **kwargs):
        raise RuntimeError("made-up failure of the combined job")

    def flaky(lines_, columns, dataset, target, types=None, rejects_written=None):
        if dataset == "empty_ds":
            raise RuntimeError("made-up failure of one dataset")
        return real(lines_, columns, dataset, target, types, rejects_written)

    monkeypatch.setattr(converter, "_write_rows_together", fail_together)
    monkeypatch.setattr(converter, "convert_dataset", flaky)
    status = {r.dataset: (r.status, r.rows_written)
              for r in converter.convert_all(spark, lines.unionByName(more), registry,
                                             new_work_folder(spark, "convert-fail")).collect()}
    assert status["items"] == ("converted", 2)
    assert status["empty_ds"][0] == "failed"
    assert status["unknown_ds"][0] == "unknown_dataset"
