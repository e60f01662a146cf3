"""Text parsers: whole numbers, decimals, dates and text defaults."""

from decimal import Decimal
import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.functions.parse import (
    bad_decimal_cell,
    bad_integer_cell,
    clean_text,
    parse_date,
    parse_decimal,
    parse_int,
)


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


@pytest.mark.parametrize(
    "text, expected",
    [
        (" 7 ", 7), ("+3", 3), ("2.5", 3), ("-2.5", -3), ("2.4999", 2), ("-0.4", 0), ("\t12\n", 12),
        ("5.", None), (".5", None), ("1e3", None), ("1,000", None), ("1234567890123456", None),
        ("123456789012345", 123456789012345), ("abc", None), ("", None), (None, None), ("90+2", None),
        ("2.50000000000000000000000001", 3), ("007", 7), ("0", 0), ("\x015", None), ("1000000000000000", None),
    ],
)
def test_parse_int(spark, text, expected):
    assert _one(spark, [text], parse_int) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("5.", Decimal("5.00")), (".5", Decimal("0.50")), ("10.005", Decimal("10.01")), ("-10.005", None),
        ("1e3", None), ("1500,000", None), ("1500000.0", Decimal("1500000.00")), ("999999999999.994", Decimal("999999999999.99")),
        ("1000000000000", None), ("0", Decimal("0.00")), ("-0.00", Decimal("0.00")),
    ],
)
def test_parse_money(spark, text, expected):
    money = lambda c: parse_decimal(c, 2, 14, lo=0, hi=10**12, hi_inclusive=False)
    assert _one(spark, [text], money) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [("99.9", Decimal("99.9")), ("99.94", None), ("99.90000000000000000000001", None), ("26.35", Decimal("26.4")), ("25,4", None), ("120.0", None), ("NaN", None)],
)
def test_parse_age_checks_range_before_rounding(spark, text, expected):
    age = lambda c: parse_decimal(c, 1, 4, lo=0, hi="99.9")
    assert _one(spark, [text], age) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2021-03-05 10:00", dt.date(2021, 3, 5)), ("2021/03/05", dt.date(2021, 3, 5)), ("5/3/2021", dt.date(2021, 3, 5)),
        ("05-03-2021", dt.date(2021, 3, 5)), (" 17-8-2019 ", dt.date(2019, 8, 17)), ("2021-3-5", None), ("31/02/2021", None),
        ("05/13/2021", None), ("0000-01-01", None), ("1/1/0000", None), ("TBD", None), ("", None), (None, None),
    ],
)
def test_parse_date(spark, text, expected):
    assert _one(spark, [text], parse_date) == [expected]


def test_clean_text(spark):
    assert _one(spark, ["  a ", "   ", None, "\t"], clean_text) == ["a", "Desconocido", "Desconocido", "\t"]


def test_bad_cells_count_grammar_failures_only(spark):
    assert _one(spark, ["", " ", "abc", "40000", "2.5", None, "5."], bad_integer_cell) == [0, 0, 1, 0, 0, 0, 1]
    assert _one(spark, ["5.", ".5", "1e3", "n/a"], bad_decimal_cell) == [0, 0, 1, 1]


def test_a_whole_number_is_cut_by_one_pattern(spark):
    plan = spark.range(1).select(parse_int(F.col("id").cast("string")).alias("n"))._jdf.queryExecution().analyzed().toString()
    assert plan.lower().count("regexp_extract(") == 1 and "rlike" not in plan.lower()


@pytest.mark.parametrize("parse", [parse_int, parse_date, lambda c: parse_decimal(c, 2, 14, lo=0), bad_integer_cell, bad_decimal_cell])
def test_patterns_wait_for_cells_without_a_plain_form(spark, parse):
    plan = spark.range(1).select(parse(F.col("id").cast("string")).alias("v"))._jdf.queryExecution().analyzed().toString().lower()
    in_line, in_function = plan.split("lambdafunction(", 1)
    assert "regexp" not in in_line and "rlike" not in in_line
    assert "regexp" in in_function or "rlike" in in_function


def test_text_close_to_a_plain_form_follows_the_grammar(spark):
    numbers = ["0", "-7", "-0", "007", "7\x01", "-999999999999999", "1000000000000000", "9223372036854775807"]
    assert _one(spark, numbers, parse_int) == [0, -7, 0, 7, None, -999999999999999, None, None]
    days = ["2020-02-29", "2021-02-29", "2020-01-2 ", "0001-01-01", "10000-01-01", "-001-01-01"]
    assert _one(spark, days, parse_date) == [dt.date(2020, 2, 29), None, None, dt.date(1, 1, 1), None, None]
