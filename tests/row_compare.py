"""Input folders, DuckDB results, and comparison of a Spark result with them."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["car_sales_feed", "load_marks", "retail_registry", "retail_part_files"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    """A sortable, comparable form of one value from either engine."""
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT or v is pd.NA:
        return (0, "")
    if isinstance(v, float):
        return (0, "") if math.isnan(v) else (1, float(v))
    if isinstance(v, bool):
        return (1, float(v))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return (1, tuple(_norm(x) for x in list(v)))
    if isinstance(v, dict):  # a struct
        return (1, tuple(_norm(x) for x in v.values()))
    if isinstance(v, tuple) and hasattr(v, "asDict"):
        return (1, tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        return (1, v.to_pydatetime().replace(tzinfo=None).isoformat())
    if hasattr(v, "isoformat"):
        return (1, v.isoformat())
    return (1, v)


def _sort_key(row: tuple) -> str:
    return repr(tuple((k, round(x, 4) if isinstance(x, float) else x) for k, x in row))


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = rows_of(actual, list(actual.columns))
    e = rows_of(expected, list(expected.columns))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x[1], float) and isinstance(y[1], float):
                assert math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)
