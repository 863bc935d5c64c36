"""Bronze layer: landed feed rows as sent, with file lineage and a load time.

Nothing is dropped, trimmed, typed beyond the declared schema or deduplicated.
The load time is one value for the whole run: ``current_timestamp()`` is folded
to a single constant per query, or the caller passes a fixed time for repeatable runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.feeds import BRANDS, CALENDAR, CATEGORIES, CUSTOMERS, FILE_COLUMN, LANDED_COLUMN, ORDER_ITEMS, PRODUCTS, Feed


def audit_timestamp(at: dt.datetime | None = None) -> Column:
    """The load or processing time: the query's current time, or a fixed one."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def bronze_feed(landing: DataFrame, feed: Feed, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Declared fields in order, then the feed's lineage columns in their published order."""
    lineage = {
        "file": F.col(FILE_COLUMN),
        "landed": F.col(LANDED_COLUMN),
        "loaded": audit_timestamp(loaded_at),
    }
    return landing.select(
        *[F.col(n) for n in feed.fields],
        *[lineage[role].alias(name) for role, name in feed.lineage],
    )


def bronze_brands(landing: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    return bronze_feed(landing, BRANDS, loaded_at)


def bronze_categories(landing: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    return bronze_feed(landing, CATEGORIES, loaded_at)


def bronze_products(landing: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    return bronze_feed(landing, PRODUCTS, loaded_at)


def bronze_customers(landing: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    return bronze_feed(landing, CUSTOMERS, loaded_at)


def bronze_calendar(landing: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    return bronze_feed(landing, CALENDAR, loaded_at)


def bronze_order_items(landing: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    return bronze_feed(landing, ORDER_ITEMS, loaded_at)
