"""Small feeds made up for the tests: order lines and master data with the faults that real ones have."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starforge.sources.feeds import CUSTOMERS, ORDER_ITEMS, PRODUCTS, Feed

LINE = {"dt": "2025-01-10", "order_ts": "2025-01-10 09:00:00", "customer_id": "C1", "order_id": "1", "item_seq": "1", "product_id": "P1",
        "quantity": "1", "unit_price_currency": "INR", "unit_price": "100", "discount_pct": "0%", "tax_amount": "0", "channel": "web", "coupon_code": None}


def at(day: str) -> dt.datetime:
    """Midnight of a day, or the time given behind it."""
    return dt.datetime.fromisoformat(day)


def feed_rows(spark: SparkSession, feed: Feed, rows: list[dict]) -> DataFrame:
    """A landing relation from rows that name what differs from null; each row needs ``file`` and ``landed``."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in feed.schema.fields) + ", feed_file string, landed_at timestamp_ntz"
    return spark.createDataFrame([(*[r.get(f) for f in feed.fields], r["file"], at(r["landed"])) for r in rows], schema)


def order_lines(spark: SparkSession, *rows: dict) -> DataFrame:
    return feed_rows(spark, ORDER_ITEMS, [LINE | r for r in rows])


def customers(spark: SparkSession, *rows: dict) -> DataFrame:
    return feed_rows(spark, CUSTOMERS, [{"file": f"customers/{r['landed'][:10]}.csv"} | r for r in rows])


def products(spark: SparkSession, *rows: dict) -> DataFrame:
    return feed_rows(spark, PRODUCTS, [{"file": f"products/{r['landed'][:10]}.csv"} | r for r in rows])


def write_feeds(folder: str, **feeds: DataFrame) -> None:
    """Store feeds as the exports that jobs read."""
    for name, df in feeds.items():
        df.write.parquet(f"{folder}/{name}.parquet")
