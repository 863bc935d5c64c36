"""Silver layer: deduplicated, repaired and typed feeds.

Where a feed is deduplicated, that happens before its key is normalised (so
'bks' and 'BKS', or item sequences '1' and '01', stay distinct keys), and the
survivor of each key is fixed by a total order so reruns give the same rows.
All cleaning of one table is a single projection of native expressions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates, numbers, text
from ..operators.dedup import asc, desc, keep_first, keep_first_of_many
from ..operators.quality import drop_null_keys
from ..sources.feeds import ORDER_ITEMS
from .bronze import audit_timestamp

# Whole-value repairs of known long category codes on brands.
CATEGORY_CODE_REPAIRS = {"GROCERY": "GRCY", "BOOKS": "BKS", "TOYS": "TOY"}
# Whole-value repairs of known material misspellings on products.
MATERIAL_REPAIRS = {"Coton": "Cotton", "Alumium": "Aluminum", "Ruber": "Rubber"}
# Channel labels as published.
CHANNEL_LABELS = {"web": "Website", "app": "Mobile"}
# Quantity words the shop system sends.
QUANTITY_WORDS = {"Two": 2}
# Accepted order-time layouts, tried in this order.
ORDER_TS_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm")
ORDER_DAY_PATTERN = "yyyy-MM-dd"
CALENDAR_DAY_PATTERN = "dd-MM-yyyy"
PRICE_SYMBOLS = "$"
PHONE_DEFAULT = "Not Available"

# How each typed order-line field is cleaned from its raw text, in checking order.
ORDER_ITEM_PARSERS: dict[str, Callable[[Column], Column]] = {
    "dt": lambda c: dates.parse_date(c, ORDER_DAY_PATTERN),
    "order_ts": lambda c: dates.parse_timestamp(c, ORDER_TS_PATTERNS),
    "item_seq": numbers.to_integer,
    "quantity": lambda c: numbers.number_words(c, QUANTITY_WORDS),
    "unit_price": lambda c: numbers.strip_currency(c, PRICE_SYMBOLS),
    "discount_pct": numbers.strip_percent,
    "tax_amount": numbers.keep_numeric,
}

# Text fields that are repaired but stay text.
ORDER_ITEM_TEXT_REPAIRS: dict[str, Callable[[Column], Column]] = {
    "coupon_code": text.lower_code,
    "channel": lambda c: text.replace_values(c, CHANNEL_LABELS),
}


def order_item_survivor_order() -> list[Column]:
    """Latest landing first; ties by smallest source file, then the feed fields ascending."""
    return desc("landed_at") + asc("file_name", *ORDER_ITEMS.fields)


def dedup_order_items(bronze: DataFrame) -> DataFrame:
    """One row per raw (order_id, item_seq), nulls equal, chosen by the survivor order."""
    return keep_first_of_many(bronze, ["order_id", "item_seq"], order_item_survivor_order())


def clean_order_items(df: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """Type and repair the order-line fields in one projection; append processed_time."""
    fixes = {**ORDER_ITEM_PARSERS, **ORDER_ITEM_TEXT_REPAIRS}
    return df.select(
        *[fixes[c](F.col(c)).alias(c) if c in fixes else F.col(c) for c in df.columns],
        audit_timestamp(processed_at).alias("processed_time"),
    )


def silver_order_items(bronze: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """Deduplicate on the raw key, then clean."""
    return clean_order_items(dedup_order_items(bronze), processed_at)


def silver_products(bronze: DataFrame) -> DataFrame:
    """Type weight and length, upper-case codes, repair materials and rating counts."""
    fixes = {
        "weight_grams": numbers.strip_unit(F.col("weight_grams"), "g"),
        "length_cm": numbers.decimal_comma(F.col("length_cm"), "float"),
        "category_code": text.upper_code(F.col("category_code")),
        "brand_code": text.upper_code(F.col("brand_code")),
        "material": text.replace_values(F.col("material"), MATERIAL_REPAIRS),
        "rating_count": numbers.absolute_or_default(F.col("rating_count"), 0),
    }
    return bronze.select(*[fixes[c].alias(c) if c in fixes else F.col(c) for c in bronze.columns])


def silver_customers(bronze: DataFrame) -> DataFrame:
    """Drop rows without an id; a null phone becomes 'Not Available'."""
    return drop_null_keys(bronze, ["customer_id"]).fillna({"phone": PHONE_DEFAULT})


def silver_brands(bronze: DataFrame) -> DataFrame:
    """Trim brand names and repair long category codes."""
    fixes = {
        "brand_name": text.trim_text(F.col("brand_name")),
        "category_code": text.replace_values(F.col("category_code"), CATEGORY_CODE_REPAIRS),
    }
    return bronze.select(*[fixes[c].alias(c) if c in fixes else F.col(c) for c in bronze.columns])


def silver_categories(bronze: DataFrame) -> DataFrame:
    """One row per raw category code, then the code upper-cased."""
    survivors = keep_first(
        bronze, ["category_code"], desc("landed_at") + asc("category_name", "_source_file")
    )
    return survivors.withColumn("category_code", text.upper_code(F.col("category_code")))


def parsed_calendar_date(c: Column) -> Column:
    return dates.parse_date(c, CALENDAR_DAY_PATTERN)


def with_parsed_date(calendar: DataFrame) -> DataFrame:
    """The calendar with its date text read as a date."""
    return calendar.withColumn("date", parsed_calendar_date(F.col("date")))


def silver_calendar(bronze: DataFrame) -> DataFrame:
    """Parse dates, keep one row per parsed date, and build day, quarter and week labels."""
    parsed = with_parsed_date(bronze)
    survivors = keep_first(
        parsed, ["date"],
        desc("landed_at") + asc("year", "day_name", "quarter", "week_of_year", "_source_file"),
    )
    return survivors.select(
        "date",
        "year",
        text.capitalize_first(F.col("day_name")).alias("day_name"),
        dates.quarter_label(F.col("quarter"), F.col("year")).alias("quarter"),
        dates.week_label(F.col("week_of_year"), F.col("year")).alias("week"),
        "_ingested_at",
        "_source_file",
        "landed_at",
    )
