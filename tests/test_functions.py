"""Column expressions: number parsing, ID rules and CSV field splitting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import feed, sale
from tessera.functions.csv_fields import drop_trailing_cr, split_backslash_escaped, split_doubled_quote
from tessera.functions.identifiers import is_well_formed_date_id, model_category, revenue_per_unit
from tessera.functions.numbers import is_bad_number, parse_number
from tessera.operators.staging import distinct_lines

NUMBER_CASES = [
    ("12", "bigint", 12, False), (" 63931 ", "bigint", 63931, False), ("12.7", "bigint", 12, False),
    ("-12.7", "bigint", -12, False), ("+5", "bigint", 5, False), ("0", "bigint", 0, False),
    ("abc", "bigint", None, True), ("1,250,000", "bigint", None, True), ("n/a", "bigint", None, True),
    ("", "bigint", None, False), ("   ", "bigint", None, False), (None, "bigint", None, False),
    ("99999999999999999999", "bigint", None, True), ("2147483648", "int", None, True),
    ("2147483647", "int", 2147483647, False), ("12.", "bigint", None, True), (".5", "bigint", None, True),
    ("1e5", "bigint", None, True), ("\t7", "bigint", None, True),
]


@pytest.mark.parametrize("raw,dtype,value,bad", NUMBER_CASES)
def test_parse_number(spark, raw, dtype, value, bad):
    row = (spark.createDataFrame([(raw,)], "v string")
           .select(parse_number(F.col("v"), dtype).alias("n"), is_bad_number(F.col("v"), dtype).alias("b"))
           .first())
    assert row.n == value
    assert row.b is bad


def test_lines_are_grouped_without_sorting_whole_inputs(spark):
    """Lines are sorted after the exchange only, so a task's memory follows a partition's size."""
    rows = distinct_lines(feed(spark, [sale(), sale(), sale(line=3)]))
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert rows.count() == 2
    prepared = rows._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)
    assert "Aggregate" in plan and len(prepared) == 2 and "Sort" not in prepared[1]


def test_plain_and_other_numerals_agree(spark):
    rows = spark.createDataFrame([("-5",), ("007",), ("-0",), ("+12",), ("7\t",), (" 8",), ("9.9",)], "v string")
    assert [r.n for r in rows.select(parse_number(F.col("v"), "int").alias("n")).collect()] == [-5, 7, 0, 12, None, 8, 9]


def test_model_category(spark):
    df = spark.createDataFrame([("Abc-M1",), ("ABCM1",), ("-M1",), ("",), (None,), ("a-b-c",)], "m string")
    got = [r[0] for r in df.select(model_category(F.col("m"))).collect()]
    assert got == ["Abc", "ABCM1", "", "", None, "a"]


def test_revenue_per_unit(spark):
    df = spark.createDataFrame([(10, 4), (10, 0), (None, 2), (7, None)], "r long, u long")
    got = [r[0] for r in df.select(revenue_per_unit(F.col("r"), F.col("u"))).collect()]
    assert got == [2.5, None, None, None]


def test_date_id_rule(spark):
    df = spark.createDataFrame([("DT01234",), ("DT1234",), ("DT012345",), ("dt01234",), (None,)], "d string")
    got = [r[0] for r in df.select(is_well_formed_date_id(F.col("d"))).collect()]
    assert got == [True, False, False, False, False]


def test_doubled_quote_split(spark):
    lines = ['1,"Pole 3"" long",,2.0', '"x ",NA,é', ",a", "", 'a,"b,c",d\r', '"",x']
    df = spark.createDataFrame([(x,) for x in lines], "l string")
    got = [r[0] for r in df.select(split_doubled_quote(drop_trailing_cr(F.col("l")))).collect()]
    assert got == [["1", 'Pole 3" long', None, "2.0"], ["x ", "NA", "é"], [None, "a"], [None],
                   ["a", "b,c", "d"], [None, "x"]]


def test_backslash_split(spark):
    lines = [r'"a\"b",,"c\\d"', r',"Üda, Motors",x', r'"edge ",""']
    df = spark.createDataFrame([(x,) for x in lines], "l string")
    got = [r[0] for r in df.select(split_backslash_escaped(F.col("l"))).collect()]
    assert got == [['a"b', None, "c\\d"], [None, "Üda, Motors", "x"], ["edge ", ""]]
