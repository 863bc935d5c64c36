"""Order lines with the master data that was valid when they were placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.as_of import as_of_join
from ..operators.dedup import keep_first
from ..operators.enrich import composite_lookup
from ..sources.feeds import CUSTOMERS, PRODUCTS
from ..sources.landing import read_feed_export
from ..sources.lookups import DEFAULT_REGION, region_lookup
from .history import latest_customer_first, latest_product_first
from .reports import UNKNOWN_REGION, fact_from_feeds
from .silver import silver_products


def order_lines_as_of_sale(fact: DataFrame, customer_feed: DataFrame, product_feed: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per fact row, with the customer's region and the product's attributes of that time.

    A snapshot counts from the moment it landed, so master data that lands after a sale never
    changes the sale's row. Of rows that landed together, the one that the current customer or
    product table would keep counts. Without a version, the region is 'Unknown' and the
    product's attributes are null.
    """
    placed = composite_lookup(
        keep_first(customer_feed, ["customer_id", "landed_at"], latest_customer_first()), regions, ["country", "state"],
        {"region": DEFAULT_REGION}).select("customer_id", F.col("landed_at").alias("customer_since"), "region")
    described = silver_products(keep_first(product_feed, ["product_id", "landed_at"], latest_product_first())).select(
        "product_id", F.col("landed_at").alias("product_since"), "category_code", "brand_code", "material")
    lines = fact.select("transaction_id", "seq_no", "transaction_ts", "customer_id", "product_id", "net_amount_inr")
    lines = as_of_join(lines, placed, "customer_id", "transaction_ts", "customer_since")
    lines = as_of_join(lines, described, "product_id", "transaction_ts", "product_since")
    return lines.withColumn("region", F.coalesce("region", F.lit(UNKNOWN_REGION)))


def run_order_lines_as_of_sale(spark: SparkSession, feed_dir: str) -> DataFrame:
    return order_lines_as_of_sale(fact_from_feeds(spark, feed_dir), read_feed_export(spark, feed_dir, CUSTOMERS),
                                  read_feed_export(spark, feed_dir, PRODUCTS), region_lookup(spark))
