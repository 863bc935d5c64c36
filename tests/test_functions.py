"""Cleaning rules on hand-made edge values, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.functions import dates, measures, numbers, text


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_integer_text(spark, ansi):
    values = [" 12 ", "12.5", "-1.0", "01", "+7", "1e2", "two", "", None, "99999999999", "12."]
    assert one_column(spark, values, numbers.to_integer) == [12, 12, -1, 1, 7, None, None, None, None, None, 12]


def test_decimal_text(spark, ansi):
    values = [" 10.50 ", ".12", "1,200.50", "12d", "1e5", "Infinity", "-3", None]
    assert one_column(spark, values, numbers.to_decimal) == [10.5, 0.12, None, None, None, None, -3.0, None]


def test_units_and_symbols(spark, ansi):
    assert one_column(spark, ["250g", "12.5g", "1kg", "250G"], lambda c: numbers.strip_unit(c, "g")) == [
        250, 12, None, None]
    assert one_column(spark, ["12,5", "1,200.5", "12 cm"], numbers.decimal_comma) == [12.5, None, None]
    assert one_column(spark, ["$10.50", "Rs.12"], numbers.strip_currency) == [10.5, None]
    assert one_column(spark, ["21%", "10"], numbers.strip_percent) == [21.0, 10.0]
    assert one_column(spark, ["tax 5", "Rs.12", "n/a", "Rs.12.34"], numbers.keep_numeric) == [5.0, 0.12, None, None]
    assert one_column(spark, ["Two", "two", "3"], lambda c: numbers.number_words(c, {"Two": 2})) == [2, None, 3]


def test_absolute_or_default(spark, ansi):
    df = spark.createDataFrame([(-4,), (None,), (7,), (-2147483648,)], "x int")
    assert [r[0] for r in df.select(numbers.absolute_or_default(F.col("x"))).collect()] == [4, 0, 7, 0]


def test_dates_and_times(spark, ansi):
    assert one_column(spark, ["02-08-2025", "31-02-2025", "bad", "", "2-8-2025"],
                      lambda c: dates.parse_date(c, "dd-MM-yyyy")) == [dt.date(2025, 8, 2), None, None, None, None]
    got = one_column(spark, ["2025-08-01 22:53:52", "01-08-2025 22:53", "soon", "2025-02-30 10:00:00",
                             "2025-08-01 22:53:60"],
                     lambda c: dates.parse_timestamp(c, ["yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm"]))
    assert got == [dt.datetime(2025, 8, 1, 22, 53, 52), dt.datetime(2025, 8, 1, 22, 53), None, None, None]


def test_labels(spark):
    df = spark.createDataFrame([("sATURDAY", 3, 2025, -31), (None, None, None, 5)], "d string, q int, y int, w int")
    rows = df.select(
        text.capitalize_first(F.col("d")), dates.quarter_label(F.col("q"), F.col("y")),
        dates.week_label(F.col("w"), F.col("y")),
    ).collect()
    assert [tuple(r) for r in rows] == [("Saturday", "Q3-2025", "Week31-2025"), (None, "", "")]


def test_whole_value_repairs(spark):
    mapping = {"BOOKS": "BKS", "Coton": "Cotton", "web": "Website"}
    got = one_column(spark, ["BOOKS", "books", "Coton", "coton", "web", "WEB", None],
                     lambda c: text.replace_values(c, mapping))
    assert got == ["BKS", "books", "Cotton", "coton", "Website", "WEB", None]
    assert one_column(spark, [" SAVE10 ", "  ", None], text.lower_code) == ["save10", "", None]


# Order lines made up for the test: (quantity, unit_price, discount_pct, tax_amount, currency)
# with the expected gross, discount, net and INR amounts.
AMOUNT_CASES = [
    ("Two", "$10.50", "10%", "$1.50", " usd ", 21.0, 3, 19.5, 1722),
    ("1", "100", "7%", "0", "INR", 100.0, 8, 92.0, 92),
    ("3", "20", "0", "tax 5", "GBP", 60.0, 0, 65.0, 7669),
    ("1", "50", "0%", "Rs.12", "INR", 50.0, 0, 50.12, 51),
    ("-1", "15", "10%", "0", "INR", -15.0, -1, -14.0, -14),
    ("1", "10", "0%", "0", "EUR", 10.0, 0, 10.0, None),
    ("1", "10", None, "0", "INR", 10.0, None, None, None),
    ("two", "10", "0%", "0", "INR", None, None, None, None),
    ("1", "$1,200.50", "0%", "0", "INR", None, None, None, None),
]


def test_amount_helpers_keep_double_rounding(spark):
    df = spark.createDataFrame([(1, 100.0, 7.0)], "q int, p double, d double")
    gross = measures.gross_amount(F.col("q"), F.col("p"))
    assert df.select(measures.discount_amount(gross, F.col("d"))).first()[0] == 8
