"""One master record per person from the customer ids that share a phone number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.feeds import CUSTOMERS
from ..sources.landing import read_feed_export
from .patterns import customer_identity_clusters
from .reports import fact_from_feeds, inr_sum


def _latest_known(*fields: str) -> Column:
    """The fields of the row that landed last among those where none is missing; ties: the smallest texts."""
    known = F.lit(True)
    for field in fields:
        known = known & (F.trim(field) != "")
    earlier = -F.unix_micros(F.col("landed_at").cast("timestamp"))
    return F.min(F.when(known, F.struct(earlier.alias("earlier"), *fields)))


def customer_golden_records(clusters: DataFrame, customer_feed: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per cluster of customer ids: its members, best contact data and total sales.

    Each field comes from the latest snapshot row that has it, whichever member sent it; null
    and blank texts count as missing. Country and state are taken together. An order counts
    once, however many members it names.
    """
    members = clusters.select("customer_id", "cluster_id")
    contact = customer_feed.where(F.col("customer_id").isNotNull()).join(members, "customer_id").groupBy("cluster_id").agg(
        F.array_sort(F.collect_set("customer_id")).alias("member_ids"),
        _latest_known("phone").alias("reached"), _latest_known("country", "state").alias("lives"))
    # Sales are summed per customer and order first, so a frequent buyer's lines never travel together.
    orders = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "transaction_id").agg(inr_sum().alias("inr"))
    sales = orders.join(members, "customer_id").groupBy("cluster_id").agg(
        F.countDistinct("transaction_id").alias("order_count"), F.sum("inr").alias("revenue_inr"))
    return contact.join(sales, "cluster_id", "left").select(
        "cluster_id", "member_ids", "reached.phone", "lives.country", "lives.state",
        F.coalesce("order_count", F.lit(0)).alias("order_count"), F.coalesce("revenue_inr", F.lit(0)).alias("revenue_inr"))


def run_customer_golden_records(spark: SparkSession, feed_dir: str) -> DataFrame:
    customers = read_feed_export(spark, feed_dir, CUSTOMERS)
    return customer_golden_records(customer_identity_clusters(customers), customers, fact_from_feeds(spark, feed_dir))
