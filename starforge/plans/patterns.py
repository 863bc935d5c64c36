"""Cheap estimates and relationship mining over orders and customers.

Approximate reports trade exactness for one pass and bounded memory, each with a
stated error. Identity clusters link customer ids through shared phone numbers;
co-purchase pairs count products bought together in one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..operators.sketches import approx_distinct, approx_quantiles, frequent_items
from ..sources.feeds import CUSTOMERS
from ..sources.landing import read_feed_export
from .reports import fact_from_feeds

QUANTILES = (0.5, 0.9, 0.99)
# Share of lines above which a product must be reported as a best seller.
TOP_SHARE = 0.01
MIN_ORDERS_TOGETHER = 3
PHONE_DIGITS = 10


def approx_distinct_customers_daily(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per day (three salted HyperLogLog++ sketches)."""
    return fact.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        approx_distinct("customer_id", relative_sd).alias("approx_customers"),
        F.count(F.lit(1)).alias("line_count"),
    )


def approx_line_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line INR value per channel, rank error 1/accuracy."""
    q = approx_quantiles("net_amount_inr", QUANTILES, accuracy)
    return fact.where(F.col("net_amount_inr").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("line_count"), q.alias("__q")
    ).select(
        "channel", "line_count",
        *[F.col("__q")[i].cast("double").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_top_products(fact: DataFrame, share: float = TOP_SHARE) -> DataFrame:
    """Products with at least ``share`` of all lines, from one pass with bounded memory.

    Products within a twentieth below the share are reported too, which is more than the
    estimates can be off, so no best seller is missed.
    """
    return frequent_items(fact, "product_id", 0.95 * share).select(
        F.col("item").alias("product_id"), F.col("estimate").cast("double").alias("est_lines"))


def phone_key(phone: F.Column, digits: int = PHONE_DIGITS) -> F.Column:
    """Last ``digits`` digits of the phone's digit characters; null when it has fewer."""
    only = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(only) >= digits, F.substring(only, -digits, digits))


def customer_identity_clusters(customer_feed: DataFrame) -> DataFrame:
    """Customer ids grouped into components that share a phone number, with component sizes."""
    rows = customer_feed.where(F.col("customer_id").isNotNull())
    links = rows.select(F.col("customer_id").alias("node"), phone_key(F.col("phone")).alias("link"))
    components = connected_components(rows.select(F.col("customer_id").alias("node")), links)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def product_co_purchase_pairs(fact: DataFrame, min_orders: int = MIN_ORDERS_TOGETHER) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders.

    A pair can only reach the threshold if both products do, so products in
    fewer orders are dropped before pairing (Apriori pruning); only the
    surviving products of an order are paired, and a very large order is split
    across tasks by adaptive skew-join handling.
    """
    baskets = fact.where(F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "transaction_id", "product_id"
    ).distinct()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = per_product.where(F.col("orders") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("transaction_id", F.col("product_id").alias("product_a"))
    b = kept.select("transaction_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "transaction_id").where(F.col("product_a") < F.col("product_b")).groupBy(
        "product_a", "product_b"
    ).agg(F.count(F.lit(1)).alias("orders_together")).where(F.col("orders_together") >= min_orders)
    oa = frequent.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    ob = frequent.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    return pairs.join(oa, "product_a").join(ob, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b"
    )


def product_recommendations(fact: DataFrame, most: int = 10, min_orders: int = MIN_ORDERS_TOGETHER) -> DataFrame:
    """Up to ``most`` products for each customer that go with their purchases and are new to them.

    A product's score is how often it was bought together with each of the customer's
    products, summed; ties go to the smaller id. Scores are summed before they are moved, so
    a customer with very many products costs one row per candidate. Customers without
    candidates, and lines without a customer or product, have no rows.
    """
    lines = fact.select("transaction_id", "customer_id", "product_id").where("product_id is not null").checkpoint()
    bought = lines.where("customer_id is not null").select("customer_id", "product_id").distinct()
    pairs = product_co_purchase_pairs(lines, min_orders).select("product_a", "product_b", "orders_together").checkpoint()
    ways = [pairs.select(F.col(a).alias("product_id"), F.col(b).alias("candidate"), "orders_together") for a, b in (("product_a", "product_b"), ("product_b", "product_a"))]
    scores = bought.join(ways[0].unionByName(ways[1]), "product_id").groupBy("customer_id", F.col("candidate").alias("product_id")).agg(F.sum("orders_together").alias("score"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    ranked = scores.join(bought, ["customer_id", "product_id"], "left_anti").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= most).select("customer_id", "rank", "product_id", "score")


def run_approx_distinct_customers_daily(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx_distinct_customers_daily(fact_from_feeds(spark, feed_dir))


def run_approx_line_value_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx_line_value_quantiles(fact_from_feeds(spark, feed_dir))


def run_approx_top_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx_top_products(fact_from_feeds(spark, feed_dir))


def run_customer_identity_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    return customer_identity_clusters(read_feed_export(spark, feed_dir, CUSTOMERS))


def run_product_co_purchase_pairs(spark: SparkSession, feed_dir: str) -> DataFrame:
    return product_co_purchase_pairs(fact_from_feeds(spark, feed_dir))


def run_product_recommendations(spark: SparkSession, feed_dir: str) -> DataFrame:
    return product_recommendations(fact_from_feeds(spark, feed_dir))
