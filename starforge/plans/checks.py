"""Data-quality checks on the raw feeds and the published tables.

Checks return DataFrames (one row per finding or per measured item) rather than
printing, so they can be stored, compared over time and alerted on. Each check
is one or two aggregations over whole tables, computed with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import small_parts
from ..operators.quality import (
    distinct_values, duplicate_key_summary, duplicate_keys, null_counts, null_rows, preview_rows, table_profile,
)
from ..functions.dates import parse_date
from ..sources.feeds import ALL_FEEDS, CUSTOMERS, ORDER_ITEMS, PRODUCTS, Feed
from ..sources.lake import Lake
from ..sources.landing import feed_export_path, read_feed_export
from .gold import FACT_COLUMNS
from .pipeline import RetailPipeline
from .reports import fact_from_feeds
from .silver import ORDER_DAY_PATTERN, ORDER_ITEM_PARSERS, parsed_calendar_date, silver_brands, silver_products


def _raw_feed(spark: SparkSession, feed_dir: str, feed: Feed) -> DataFrame:
    """A feed export as stored, every column."""
    return spark.read.parquet(feed_export_path(feed_dir, feed))


def _feeds(spark: SparkSession, feed_dir: str) -> list[tuple[str, DataFrame]]:
    order = [ORDER_ITEMS, PRODUCTS, CUSTOMERS] + [f for f in ALL_FEEDS if f not in (ORDER_ITEMS, PRODUCTS, CUSTOMERS)]
    return [(f.name, _raw_feed(spark, feed_dir, f)) for f in order]


# ---------------------------------------------------------------- feed profiles

def feed_row_counts(feeds: list[tuple[str, DataFrame]]) -> DataFrame:
    """Rows, distinct rows and column count of each feed, one aggregation per feed."""
    out = None
    for name, df in feeds:
        one = small_parts(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n")).agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows",
                 F.lit(len(df.columns)).alias("column_count"))
        out = one if out is None else out.unionByName(one)
    return out


def feed_null_counts(feeds: list[tuple[str, DataFrame]]) -> DataFrame:
    """Null counts of every column of every feed, one aggregate pass per feed."""
    out = None
    for name, df in feeds:
        one = null_counts(df).select(F.lit(name).alias("table_name"), "column_name", "null_count", "row_count",
                                     "null_share")
        out = one if out is None else out.unionByName(one)
    return out


def code_repair_check(brand_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Distinct brand category codes and product materials before and after repair."""
    brands_after = silver_brands(brand_feed)
    products_after = silver_products(product_feed)
    parts = [
        ("brand.category_code", "before", brand_feed, "category_code"),
        ("brand.category_code", "after", brands_after, "category_code"),
        ("product.material", "before", product_feed, "material"),
        ("product.material", "after", products_after, "material"),
    ]
    out = None
    for column_name, stage, df, col in parts:
        one = distinct_values(df, col).select(
            F.lit(column_name).alias("column_name"), F.lit(stage).alias("stage"), "value", "row_count"
        )
        out = one if out is None else out.unionByName(one)
    return out


def duplicate_order_item_keys(order_item_feed: DataFrame) -> DataFrame:
    """Raw order-line keys sent more than once, with line, payload and file counts."""
    payload = [c for c in ORDER_ITEMS.fields if c not in ("order_id", "item_seq")]
    # Distinct counts repeat each row, so they only see the few keys that were sent again.
    again = duplicate_keys(order_item_feed, ["order_id", "item_seq"]).select(F.col("order_id").alias("o"), F.col("item_seq").alias("i"))
    rows = order_item_feed.join(again, F.col("order_id").eqNullSafe(F.col("o")) & F.col("item_seq").eqNullSafe(F.col("i")), "left_semi")
    # Distinct structs compare nulls as equal, so a null field is one payload value.
    return rows.groupBy("order_id", "item_seq").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct(F.struct(*payload)).alias("payload_count"),
        F.countDistinct("feed_file").alias("file_count"),
    )


def duplicate_key_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys and surplus rows per feed's natural key."""
    checks: list[tuple[str, DataFrame, list[Column]]] = [
        ("order_items", feeds["order_item_feed"], [F.col("order_id"), F.col("item_seq")]),
        ("products", feeds["product_feed"], [F.col("product_id")]),
        ("customers", feeds["customer_feed"].where(F.col("customer_id").isNotNull()), [F.col("customer_id")]),
        ("categories", feeds["category_feed"], [F.col("category_code")]),
        ("calendar", feeds["calendar_feed"], [parsed_calendar_date(F.col("date")).alias("date")]),
    ]
    out = None
    for name, df, keys in checks:
        one = duplicate_key_summary(df, keys).select(F.lit(name).alias("check_name"), "repeated_keys", "surplus_rows")
        out = one if out is None else out.unionByName(one)
    return out


def negative_rating_products(product_feed: DataFrame) -> DataFrame:
    return product_feed.where(F.col("rating_count") < 0).select("product_id", "rating_count", "feed_file")


def customers_missing_id(customer_feed: DataFrame) -> DataFrame:
    return null_rows(customer_feed, "customer_id").select(
        "phone", "country_code", "country", "state", "feed_file", "landed_at"
    )


# ---------------------------------------------------------------- order-line parsing

def _failed(raw: str) -> Column:
    return F.col(raw).isNotNull() & ORDER_ITEM_PARSERS[raw](F.col(raw)).isNull()


def parse_failure_scorecard(order_item_feed: DataFrame) -> DataFrame:
    """Per cleaned field: values sent, values that failed to parse, and the failure share."""
    fields = list(ORDER_ITEM_PARSERS)
    aggs = []
    for i, f in enumerate(fields):
        aggs += [F.count(f).alias(f"__s{i}"), F.count_if(_failed(f)).alias(f"__f{i}")]
    entries = F.array(*[
        F.struct(F.lit(f).alias("field_name"), F.col(f"__s{i}").alias("sent"), F.col(f"__f{i}").alias("failed"))
        for i, f in enumerate(fields)
    ])
    return order_item_feed.agg(*aggs).select(F.inline(entries)).withColumn(
        "failure_share", F.when(F.col("sent") > 0, F.col("failed") / F.col("sent"))
    )


def failed_fields(order_item_feed: DataFrame) -> DataFrame:
    """Each line with the names of its fields that failed to clean, in checking order."""
    names = F.filter(
        F.array(*[F.when(_failed(f), F.lit(f)) for f in ORDER_ITEM_PARSERS]), lambda x: x.isNotNull()
    )
    return order_item_feed.withColumn("failed_fields", names)


def landing_file_summary(order_item_feed: DataFrame) -> DataFrame:
    day = parse_date(F.col("dt"), ORDER_DAY_PATTERN)
    return order_item_feed.select("feed_file", "landed_at", "order_id", day.alias("__day")).groupBy("feed_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("order_id").alias("order_count"),
        F.min("__day").alias("first_order_day"),
        F.max("__day").alias("last_order_day"),
        F.count_if(F.datediff(F.to_date("landed_at"), F.col("__day")) > 1).alias("late_lines"),
        F.count_if(F.col("__day").isNull()).alias("bad_dt_lines"),
    )


def late_arriving_lines(order_item_feed: DataFrame) -> DataFrame:
    day = parse_date(F.col("dt"), ORDER_DAY_PATTERN)
    return order_item_feed.select(
        "order_id", "item_seq", "feed_file", day.alias("order_day"), "landed_at",
        F.datediff(F.to_date("landed_at"), day).alias("days_late"),
    ).where(F.col("days_late") > 1)


# ---------------------------------------------------------------- referential checks

def orphan_fact_products(fact: DataFrame, product_feed: DataFrame) -> DataFrame:
    known = product_feed.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    per_product = fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("net_amount_inr").alias("__inr")
    )
    return per_product.join(known, "product_id", "left_anti").select(
        "product_id", "line_count", F.coalesce(F.col("__inr"), F.lit(0)).cast("long").alias("revenue_inr")
    )


def orphan_fact_customers(fact: DataFrame, customer_feed: DataFrame) -> DataFrame:
    known = customer_feed.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    per_customer = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("net_amount_inr").alias("__inr")
    )
    return per_customer.join(known, "customer_id", "left_anti").select(
        "customer_id", "line_count", F.coalesce(F.col("__inr"), F.lit(0)).cast("long").alias("revenue_inr")
    )


def products_never_sold(product_feed: DataFrame, fact: DataFrame) -> DataFrame:
    sold = fact.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    products = product_feed.groupBy("product_id").agg(F.max("landed_at").alias("last_landed_at"))
    return products.join(sold, "product_id", "left_anti")


def customers_without_orders(customer_feed: DataFrame, fact: DataFrame) -> DataFrame:
    buyers = fact.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    customers = customer_feed.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("landed_at").alias("first_seen_at")
    )
    return customers.join(buyers, "customer_id", "left_anti")


def brands_without_category(silver_brands_df: DataFrame, silver_categories_df: DataFrame) -> DataFrame:
    codes = silver_categories_df.select("category_code").where(F.col("category_code").isNotNull()).distinct()
    return silver_brands_df.join(codes, "category_code", "left_anti").select(
        "brand_code", "brand_name", "category_code"
    )


def product_dimension_fanout(dim_product: DataFrame, product_feed: DataFrame) -> DataFrame:
    counts = dim_product.groupBy("product_id").agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
    sources = product_feed.groupBy("product_id").agg(F.count(F.lit(1)).alias("source_rows"))
    return counts.join(sources, "product_id", "left").select("product_id", "row_count", "source_rows")


def category_mismatch_products(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    bc = brands.select("brand_code", F.col("category_code").alias("brand_category")).join(
        categories.select(F.col("category_code").alias("brand_category"), "category_name"), "brand_category"
    )
    matched = products.select("product_id", F.col("category_code").alias("product_category"), "brand_code").join(
        bc, "brand_code"
    )
    return matched.where(
        F.col("product_category").isNull() | ~F.col("product_category").eqNullSafe(F.col("brand_category"))
    ).select("product_id", "product_category", "brand_code", "brand_category", "category_name")


def fact_table_profile(fact: DataFrame) -> DataFrame:
    return table_profile(fact.select(*FACT_COLUMNS))


def fact_preview_first_rows(fact: DataFrame, n: int = 10) -> DataFrame:
    others = [c for c in FACT_COLUMNS if c not in ("transaction_id", "seq_no")]
    order = [F.col(c).asc_nulls_last() for c in ["transaction_id", "seq_no", *others]]
    return preview_rows(fact.select(*FACT_COLUMNS), n, order)


# ---------------------------------------------------------------- runners

def run_feed_row_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    return feed_row_counts(_feeds(spark, feed_dir))


def run_feed_null_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    return feed_null_counts(_feeds(spark, feed_dir))


def run_code_repair_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    pipeline = RetailPipeline.from_feed_folder(spark, feed_dir)
    return code_repair_check(pipeline.table("brz_brand"), pipeline.table("brz_products"))


def run_duplicate_order_item_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    return duplicate_order_item_keys(_raw_feed(spark, feed_dir, ORDER_ITEMS))


def run_duplicate_key_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    return duplicate_key_counts({name: df for name, df in _feeds(spark, feed_dir)})


def run_negative_rating_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    return negative_rating_products(_raw_feed(spark, feed_dir, PRODUCTS))


def run_customers_missing_id(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows without a customer id, written to the quarantine layer and returned from there."""
    lake = Lake.in_work_dir(spark)
    lake.overwrite(customers_missing_id(_raw_feed(spark, feed_dir, CUSTOMERS)), "quarantine", "customers_missing_id")
    return lake.read("quarantine", "customers_missing_id")


def run_parse_failure_scorecard(spark: SparkSession, feed_dir: str) -> DataFrame:
    return parse_failure_scorecard(_raw_feed(spark, feed_dir, ORDER_ITEMS))


def run_quarantine_bad_order_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store all lines in two parts, failed and clean, in one write; return the failed ones."""
    lake = Lake.in_work_dir(spark)
    # A write in two parts sorts what a task holds.
    tagged = failed_fields(small_parts(read_feed_export(spark, feed_dir, ORDER_ITEMS))).withColumn("outcome", F.when(F.size("failed_fields") > 0, "failed").otherwise("clean"))
    lake.overwrite(tagged, "quarantine", "order_lines_checked", merge_schema=False, partition_by=["outcome"])
    return lake.read("quarantine", "order_lines_checked").where("outcome = 'failed'").select("order_id", "item_seq", "feed_file", "failed_fields")


def run_landing_file_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return landing_file_summary(_raw_feed(spark, feed_dir, ORDER_ITEMS))


def run_late_arriving_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    return late_arriving_lines(_raw_feed(spark, feed_dir, ORDER_ITEMS))


def run_orphan_fact_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    return orphan_fact_products(fact_from_feeds(spark, feed_dir), _raw_feed(spark, feed_dir, PRODUCTS))


def run_orphan_fact_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return orphan_fact_customers(fact_from_feeds(spark, feed_dir), _raw_feed(spark, feed_dir, CUSTOMERS))


def run_products_never_sold(spark: SparkSession, feed_dir: str) -> DataFrame:
    return products_never_sold(_raw_feed(spark, feed_dir, PRODUCTS), fact_from_feeds(spark, feed_dir))


def run_customers_without_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    return customers_without_orders(_raw_feed(spark, feed_dir, CUSTOMERS), fact_from_feeds(spark, feed_dir))


def run_brands_without_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    pipeline = RetailPipeline.from_feed_folder(spark, feed_dir)
    return brands_without_category(pipeline.table("slv_brands"), pipeline.table("slv_category"))


def run_product_dimension_fanout(spark: SparkSession, feed_dir: str) -> DataFrame:
    pipeline = RetailPipeline.from_feed_folder(spark, feed_dir)
    return product_dimension_fanout(pipeline.table("gold_dim_product"), _raw_feed(spark, feed_dir, PRODUCTS))


def run_category_mismatch_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    pipeline = RetailPipeline.from_feed_folder(spark, feed_dir)
    return category_mismatch_products(
        pipeline.table("slv_products"), pipeline.table("slv_brands"), pipeline.table("slv_category")
    )


def run_fact_table_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    return fact_table_profile(fact_from_feeds(spark, feed_dir))


def run_fact_preview_first_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    return fact_preview_first_rows(fact_from_feeds(spark, feed_dir))
