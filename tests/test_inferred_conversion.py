"""Inferred-type conversion checked against a brute-force count with Python's csv module."""

from __future__ import annotations

import csv
import json
from collections import Counter

from row_compare import data_dir
from tessera.plans.retail_queries import convert_dataset_inferred
from tessera.sources.tables import read_table


def test_every_line_with_the_right_field_count_converts(spark):
    folder = data_dir("sf0.01")
    registry = read_table(spark, folder, "retail_registry").toPandas()
    columns = {ds: [n for _, n in sorted({(int(p), n) for p, n in zip(g.column_position, g.column_name)})]
               for ds, g in registry.groupby("dataset")}
    width = {ds: len({int(p) for p in g.column_position}) for ds, g in registry.groupby("dataset")}
    lines = read_table(spark, folder, "retail_part_files").toPandas()
    expected = Counter()
    for rec in lines.itertuples():
        if not rec.file_name.startswith("part-") or rec.dataset not in width:
            continue
        text = rec.line[:-1] if rec.line.endswith("\r") else rec.line
        fields = next(csv.reader([text], quotechar='"', doublequote=True))
        if len(fields) == width[rec.dataset]:
            expected[(rec.dataset, rec.file_name)] += 1
    out = convert_dataset_inferred(spark, folder).toPandas()
    got = Counter(zip(out.dataset, out.source_file))
    assert got == expected
    for ds, record in zip(out.dataset, out.record):
        assert list(json.loads(record)) == columns[ds]
