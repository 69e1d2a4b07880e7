"""The mark history after one extract, checked against the input tables directly."""

from __future__ import annotations

from pyspark.sql import functions as F

from row_compare import data_dir
from tessera.operators.marks import current_mark_row
from tessera.plans.sales_queries import mark_advance, sales_staging_load
from tessera.sources.tables import read_table


def test_mark_advance_keeps_history_and_moves_to_the_upper_bound(spark):
    folder = data_dir("sf0.01")
    before = read_table(spark, folder, "load_marks")
    after = mark_advance(spark, folder)
    old = sorted(tuple(r) for r in before.collect())
    new = sorted(tuple(r) for r in after.collect())
    hi = (sales_staging_load(spark, folder).where(F.col("Date_ID").rlike(r"^DT[0-9]{5}$"))
          .agg(F.max("Date_ID")).first()[0])
    mark = before.agg(F.max("last_load")).first()[0]
    assert hi > mark
    added = [r for r in new if r not in old]
    assert len(new) == len(old) + 1 and [r[0] for r in added] == [hi]
    assert current_mark_row(after).first().last_load == hi
