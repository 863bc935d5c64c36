"""Texts that look almost right: trailing line breaks, breaks inside CSV fields, encoded file names, tied scores."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from starforge.functions.dates import parse_timestamp
from starforge.functions.numbers import to_decimal, to_integer
from starforge.sources.feeds import BRANDS
from starforge.sources.landing import read_landing_csv


def test_a_trailing_line_break_is_not_a_number_or_time(spark):
    row = spark.createDataFrame([("12\n", "1.5\n", "2024-01-02 03:04:05\n")], "a string, b string, c string")
    assert tuple(row.select(to_integer(F.col("a")), to_decimal(F.col("b")), parse_timestamp(F.col("c"), ["yyyy-MM-dd HH:mm:ss"])).first()) == (None, None, None)


def test_quoted_line_breaks_and_encoded_file_names_survive(spark, scratch):
    os.makedirs(f"{scratch}/x y")
    # A brand line made up for the test.
    with open(f"{scratch}/x y/b+1 %.csv", "w") as out:
        out.write('brand_code,brand_name,category_code\nBR1,"two\nlines",TOY\n')
    row = read_landing_csv(spark, scratch, BRANDS).collect()
    assert [(r.brand_code, r.brand_name, r.feed_file) for r in row] == [("BR1", "two\nlines", "x y/b+1 %.csv")]
