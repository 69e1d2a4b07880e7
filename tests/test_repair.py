"""Rejected retail lines come back corrected, once, at their old place."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import LINES_DDL, REGISTRY_DDL
from tessera.operators import convert as conv
from tessera.plans import converter, repair
from tessera.session import new_work_folder

# Made up for the test: most lines are broken on purpose.
LINES = [
    (1, "items", "part-00000", 1, "1,a,2.5"),
    (2, "items", "part-00000", 2, "#2,b,NA,extra"),
    (3, "items", "part-00000", 3, "3,too short"),
    (4, "items", "part-00001", 1, "##4,c,1"),
    (5, "items", "part-00002", 1, '#,"NA",NA\r'),
]
REGISTRY = [("items", "id", "integer", 1), ("items", "name", "string", 2), ("items", "price", "float", 3)]


def _converted(spark):
    lines, registry = spark.createDataFrame(LINES, LINES_DDL), spark.createDataFrame(REGISTRY, REGISTRY_DDL)
    target, columns = new_work_folder(spark, "repair-test"), conv.registry_columns(registry)
    converter.convert_all(spark, lines, registry, target).collect()
    return target, columns


def _output(spark, target, columns):
    return sorted((tuple(r) for r in converter.read_converted(spark, target, "items", columns["items"]).collect()), key=str)


def _rejects(spark, target):
    return {(r.file_name, r.line_no): (r.reason, r.line) for r in converter.read_rejects(spark, target).collect()}


def test_repaired_lines_move_from_rejects_to_their_source_file_once(spark):
    target, columns = _converted(spark)
    correct = repair.usual_corrections(columns)
    assert repair.repair_rejects(spark, target, columns, correct) == 2
    rows = [(1, "a", 2.5, "part-00000"), (2, "b", None, "part-00000"), (None, "NA", None, "part-00002")]
    left = {("part-00000", 3): ("field_count", "3,too short"), ("part-00001", 1): ("type", "##4,c,1")}
    assert _output(spark, target, columns) == rows and _rejects(spark, target) == left
    assert repair.repair_rejects(spark, target, columns, correct) == 0
    assert _output(spark, target, columns) == rows and _rejects(spark, target) == left
    assert {r.line_id: r.fields for r in repair.read_repaired(spark, target).collect()} == {
        2: ["2", "b", None], 5: [None, "NA", None]}


def test_corrections_made_by_hand(spark):
    target, columns = _converted(spark)
    by_hand = spark.createDataFrame([("part-00000", 3, ["3", "too short", "9"])], "file_name string, line_no int, new array<string>")

    def correct(rejects):
        return (rejects.join(by_hand, ["file_name", "line_no"], "left")
                .withColumn("fields", F.coalesce("new", "fields")).drop("new"))

    assert repair.repair_rejects(spark, target, columns, correct) == 1
    assert (3, "too short", 9.0, "part-00000") in _output(spark, target, columns)
    assert len(_rejects(spark, target)) == 3


def test_a_repair_that_stopped_before_its_files_moved_is_finished_by_the_next(spark, monkeypatch):
    target, columns = _converted(spark)
    correct = repair.usual_corrections(columns)
    with monkeypatch.context() as patched:
        patched.setattr(repair, "_move_into_place", lambda *args: None)
        repair.repair_rejects(spark, target, columns, correct)
    assert len(_output(spark, target, columns)) == 1
    assert repair.repair_rejects(spark, target, columns, correct) == 0
    assert len(_output(spark, target, columns)) == 3 and len(_rejects(spark, target)) == 2
