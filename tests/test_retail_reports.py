"""Joins over converted retail rows with broken links and repeated ids, and the plan of the converter."""

from __future__ import annotations

import json

from helpers import LINES_DDL, REGISTRY_DDL
from tessera.operators import convert, retail_reports
from tessera.plans import converter

ITEMS = "order_item_id long, order_item_order_id long, order_item_product_id long, order_item_quantity long, order_item_subtotal double"


def test_department_sales_neither_lose_nor_double_items(spark):
    items = spark.createDataFrame([(1, 1, 1, 2, 5.0), (2, 1, 9, None, None), (3, 8, 1, 1, 1.0), (4, None, None, 1, 2.0)], ITEMS)
    orders = spark.sql("SELECT * FROM VALUES (1L, timestamp_ntz'2020-02-03 00:00:00'), (1L, null) AS t(order_id, order_date)")
    products = spark.createDataFrame([(1, 5), (1, None), (1, 4)], "product_id long, product_categroy_id long")
    categories = spark.createDataFrame([(5, 7, "b"), (5, None, "c")], "category_id long, category_department_id long, category_name string")
    departments = spark.createDataFrame([(8, "x")], "department_id long, department_name string")
    rows = retail_reports.department_sales(items, orders, products, categories, departments).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([
        (2020, 2, 7, None, 5, "c", 1, 2, 5.0), (2020, 2, None, None, None, None, 1, 0, 0.0),
        (None, None, 7, None, 5, "c", 1, 1, 1.0), (None, None, None, None, None, None, 1, 1, 2.0)], key=repr)


def test_an_order_that_holds_one_product_twice_pairs_it_with_others_only(spark):
    items = spark.createDataFrame([(1, 1, 1, 1, 1.0), (2, 1, 1, 1, 1.0), (3, 1, 2, 1, 1.0), (4, 2, 1, 1, 1.0), (5, 3, 3, 1, 1.0)], ITEMS)
    assert list(map(tuple, retail_reports.bought_together(items).collect())) == [(1, 2, 1, 2, 1, 1.5)]


def test_each_line_is_split_once(spark):
    registry = spark.createDataFrame([(d, f"c{i}", t, i) for d in ("a", "b") for i, t in enumerate(["integer", "float", "string"], 1)], REGISTRY_DDL)
    lines = spark.createDataFrame([(i, "ab"[i % 2], "part-0", i, f'{i},1.5,"x, ""y"""' if i else "short") for i in range(4)], LINES_DDL)
    parsed = converter.parse_together(lines, convert.registry_columns(registry), ["a", "b"], {})
    good = parsed.where("reason is null")
    plan = good._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert [json.loads(r.value) for r in good.orderBy("line_no").collect()] == [
        {"c1": i, "c2": 1.5, "c3": 'x, "y"'} for i in range(1, 4)]
