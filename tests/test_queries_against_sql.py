"""Every query that has DuckDB SQL returns the same rows as that SQL, at sf0.01."""

from __future__ import annotations

import pytest

from row_compare import assert_same_rows, data_dir, duckdb_result
from tessera.plans import expected_sql, retail_queries, sales_queries

SCALE = "sf0.01"


def _query(name):
    for module in (sales_queries, retail_queries):
        if hasattr(module, name):
            return getattr(module, name)
    raise AttributeError(name)


@pytest.mark.parametrize("name", expected_sql.available())
def test_query_matches_sql(spark, name):
    folder = data_dir(SCALE)
    expected = duckdb_result(folder, expected_sql.query_sql(name))
    assert_same_rows(_query(name)(spark, folder), expected)
