"""Sales reports over the order-line fact.

Each report is a function of DataFrames (the fact and, where needed, current
master data), so it runs on the published gold tables as well as on a lazily
composed fact. Reports that place lines by customer or product first aggregate
the fact per customer or product (partial aggregation collapses hot keys before
any shuffle) and only then join the much smaller per-key result.

``run_*`` functions take a session and a folder of feed exports and compose the
fact lazily. Removing repeated lines compares all fields of a line, so they read all
of them; over the stored fact, a report reads only its own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..operators.enrich import composite_lookup
from ..operators.sequence import global_row_number, previous_in_sequence
from ..sources.feeds import BRANDS, CUSTOMERS, PRODUCTS
from ..sources.landing import read_feed_export
from ..sources.lookups import DEFAULT_REGION, INR_RATES, region_lookup
from .history import customer_latest_snapshot, product_latest_version
from .pipeline import RetailPipeline

UNKNOWN_REGION = "Unknown"
RFM_AS_OF = "2026-01-01"
TOP_N = 100
# Channels that get their own column in the channel mix report, in column order.
PIVOT_CHANNELS = {"Website": "website_inr", "Mobile": "mobile_inr", "store": "store_inr",
                  "marketplace": "marketplace_inr"}


def inr_sum(col: str = "net_amount_inr") -> F.Column:
    """Sum of non-null INR values, 0 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def line_count() -> F.Column:
    return F.count(F.lit(1)).alias("line_count")


def fact_from_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The order-line fact composed lazily from the feed exports."""
    return RetailPipeline.from_feed_folder(spark, feed_dir).table("gld_fact_order_items")


# ---------------------------------------------------------------- time series

def daily_net_revenue_inr(fact: DataFrame) -> DataFrame:
    return fact.groupBy("transaction_date").agg(
        line_count(),
        F.countDistinct("transaction_id").alias("order_count"),
        inr_sum().alias("revenue_inr"),
        F.count_if(F.col("net_amount_inr").isNull()).alias("unconverted_lines"),
    )


def monthly_revenue_by_channel(fact: DataFrame) -> DataFrame:
    return fact.groupBy(month_start(F.col("transaction_date")).alias("month"), "channel").agg(
        line_count(), inr_sum().alias("revenue_inr")
    )


def channel_month_pivot(fact: DataFrame) -> DataFrame:
    """One row per month, one INR column per main channel, in one aggregation pass."""
    inr = F.col("net_amount_inr")
    main = list(PIVOT_CHANNELS)
    cells = [F.coalesce(F.sum(F.when(F.col("channel") == F.lit(ch), inr)), F.lit(0)).cast("long").alias(name)
             for ch, name in PIVOT_CHANNELS.items()]
    other = F.coalesce(
        F.sum(F.when(F.col("channel").isNull() | ~F.col("channel").isin(main), inr)), F.lit(0)
    ).cast("long").alias("other_inr")
    out = fact.where(F.col("transaction_date").isNotNull()).groupBy(
        F.date_format("transaction_date", "yyyy-MM").alias("month")
    ).agg(*cells, other)
    names = list(PIVOT_CHANNELS.values()) + ["other_inr"]
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return out.withColumn("total_inr", total.cast("long"))


def running_revenue_per_customer(fact: DataFrame) -> DataFrame:
    """Daily sales per customer with a running total; one window row per customer-day."""
    daily = fact.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()).groupBy(
        "customer_id", "transaction_date"
    ).agg(F.count(F.lit(1)).alias("day_lines"), inr_sum().alias("day_inr"))
    running = Window.partitionBy("customer_id").orderBy("transaction_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("cumulative_inr", F.sum("day_inr").over(running).cast("long"))


# ---------------------------------------------------------------- customers

def customer_order_summary(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("transaction_ts").alias("first_order_ts"),
        F.max("transaction_ts").alias("last_order_ts"),
        F.countDistinct("transaction_id").alias("order_count"),
        line_count(),
        inr_sum().alias("revenue_inr"),
        F.count_if(F.col("quantity") < 0).alias("returned_lines"),
    )


def basket_stats_per_order(fact: DataFrame) -> DataFrame:
    """Per order: lines, units, distinct products, coupon use, INR value, time and customer."""
    return fact.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("transaction_ts").alias("order_ts"),
        line_count(),
        F.sum("quantity").cast("long").alias("units"),
        F.countDistinct("product_id").alias("distinct_products"),
        F.max("coupon_flag").alias("has_coupon"),
        F.sum("net_amount_inr").cast("long").alias("order_inr"),
    ).select("transaction_id", "customer_id", "order_ts", "line_count", "units", "distinct_products",
             "has_coupon", "order_inr")


def star_order_lines(fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame,
                     dim_date: DataFrame) -> DataFrame:
    """Each fact line with product, customer and date attributes (left joins, matches multiply).

    Dimensions are cut to their key and the attributes used before joining;
    Spark broadcasts those under its size threshold and otherwise shuffles, with
    adaptive skew handling splitting a hot customer's lines over several tasks.
    """
    lines = fact.select("transaction_id", "seq_no", "date_id", "customer_id", "product_id", "net_amount_inr")
    return (
        lines.join(dim_product.select("product_id", "brand_name", "category_name"), "product_id", "left")
        .join(dim_customer.select("customer_id", "region"), "customer_id", "left")
        .join(dim_date.select("date_id", "month_name", "is_weekend"), "date_id", "left")
        .select("transaction_id", "seq_no", "date_id", "customer_id", "product_id", "net_amount_inr",
                "brand_name", "category_name", "region", "month_name", "is_weekend")
    )


def _customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with each customer's first month."""
    months = fact.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()).select(
        "customer_id", month_start(F.col("transaction_date")).alias("month")
    ).distinct()
    return months.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))


def monthly_active_customers(fact: DataFrame) -> DataFrame:
    return _customer_months(fact).groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
    )


def cohort_retention_monthly(fact: DataFrame) -> DataFrame:
    cm = _customer_months(fact).select(
        F.col("first_month").alias("cohort_month"),
        F.months_between("month", "first_month").cast("int").alias("months_since"),
    )
    cells = cm.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return cells.withColumn("cohort_size", size.cast("long")).withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )


def customer_rfm_scores(fact: DataFrame, as_of: str = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 by position among all customers.

    Positions come from a distributed global numbering, so no single task holds
    every customer.
    """
    per_customer = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("transaction_date")).alias("recency_days"),
        F.countDistinct("transaction_id").alias("frequency"),
        inr_sum().alias("monetary"),
    ).checkpoint(eager=True)
    n = F.lit(per_customer.count())
    scored = per_customer
    orders = {
        "r_score": [F.col("recency_days").desc_nulls_first(), F.col("customer_id").asc()],
        "f_score": [F.col("frequency").asc(), F.col("customer_id").asc()],
        "m_score": [F.col("monetary").asc(), F.col("customer_id").asc()],
    }
    for score, order in orders.items():
        scored = global_row_number(scored, order, "__p").withColumn(
            score, (F.lit(1) + F.floor(F.lit(5) * (F.col("__p") - 1) / n)).cast("int")
        ).drop("__p")
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def days_between_orders(fact: DataFrame) -> DataFrame:
    """Each order with the customer's previous order; hot customers are split by day."""
    orders = fact.where(
        F.col("customer_id").isNotNull() & F.col("transaction_id").isNotNull() & F.col("transaction_ts").isNotNull()
    ).groupBy("customer_id", "transaction_id").agg(F.min("transaction_ts").alias("order_ts"))
    prev = previous_in_sequence(
        orders, ["customer_id"], ["order_ts", "transaction_id"], F.to_date("order_ts"),
        ["transaction_id", "order_ts"],
    )
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_order_ts"), F.col("order_ts"))
    return prev.select(
        "customer_id", "transaction_id", "order_ts",
        F.col("prev_transaction_id"), F.col("prev_order_ts"),
        (gap / F.lit(86400 * 1_000_000.0)).alias("gap_days"),
    )


def top_customers_by_revenue(fact: DataFrame, n: int = TOP_N) -> DataFrame:
    per_customer = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        inr_sum().alias("revenue_inr"), F.countDistinct("transaction_id").alias("order_count"), line_count()
    )
    return _ranked_top(per_customer, "customer_id", n)


def _ranked_top(per_key: DataFrame, key: str, n: int) -> DataFrame:
    """Top ``n`` by revenue (ties by key) as a bounded top-n, then numbered."""
    order = [F.col("revenue_inr").desc(), F.col(key).asc()]
    top = per_key.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), *per_key.columns)


# ---------------------------------------------------------------- geography and products

def _customer_regions(current: DataFrame, regions: DataFrame) -> DataFrame:
    return composite_lookup(current, regions, ["country", "state"], {"region": DEFAULT_REGION})


def revenue_by_region(fact: DataFrame, current_customers: DataFrame, regions: DataFrame) -> DataFrame:
    per_customer = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_amount_inr").alias("inr")
    )
    placed = per_customer.join(
        _customer_regions(current_customers, regions).select("customer_id", "region"), "customer_id", "left"
    ).withColumn("region", F.coalesce(F.col("region"), F.lit(UNKNOWN_REGION)))
    return placed.groupBy("region").agg(
        F.sum("lines").cast("long").alias("line_count"),
        F.count("customer_id").alias("customer_count"),
        inr_sum("inr").alias("revenue_inr"),
    )


def revenue_rollup_country_state(fact: DataFrame, current_customers: DataFrame) -> DataFrame:
    per_customer = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_amount_inr").alias("inr")
    )
    placed = per_customer.join(
        current_customers.select("customer_id", "country", "state"), "customer_id", "left"
    )
    rolled = placed.rollup("country", "state").agg(
        F.sum("lines").cast("long").alias("line_count"),
        inr_sum("inr").alias("revenue_inr"),
        F.grouping_id().alias("__level"),
    )
    level = (F.when(F.col("__level") == 0, "state").when(F.col("__level") == 1, "country").otherwise("total"))
    return rolled.select(level.alias("level"), "country", "state", "line_count", "revenue_inr")


def _per_product(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("qty"), F.sum("net_amount_inr").alias("inr")
    )


def revenue_by_category(fact: DataFrame, latest_products: DataFrame) -> DataFrame:
    placed = _per_product(fact).join(
        latest_products.select("product_id", F.upper("category_code").alias("category_code")), "product_id", "left"
    )
    return placed.groupBy("category_code").agg(
        F.sum("lines").cast("long").alias("line_count"),
        F.sum("qty").cast("long").alias("units"),
        inr_sum("inr").alias("revenue_inr"),
    )


def revenue_by_brand(fact: DataFrame, latest_products: DataFrame, brand_feed: DataFrame) -> DataFrame:
    names = brand_feed.groupBy("brand_code").agg(F.min(F.trim("brand_name")).alias("brand_name"))
    placed = _per_product(fact).join(
        latest_products.select("product_id", F.upper("brand_code").alias("brand_code")), "product_id", "left"
    )
    per_brand = placed.groupBy("brand_code").agg(
        F.sum("lines").cast("long").alias("line_count"), inr_sum("inr").alias("revenue_inr")
    )
    return per_brand.join(names, "brand_code", "left").select("brand_code", "brand_name", "line_count", "revenue_inr")


def top_products_by_revenue(fact: DataFrame, n: int = TOP_N) -> DataFrame:
    per_product = fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        inr_sum().alias("revenue_inr"), F.sum("quantity").cast("long").alias("units"), line_count()
    )
    return _ranked_top(per_product, "product_id", n)


def returned_lines_by_product(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("quantity") < 0).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("return_lines"),
        F.sum(-F.col("quantity")).cast("long").alias("returned_units"),
        inr_sum().alias("refund_inr"),
    )


def product_price_changes(fact: DataFrame) -> DataFrame:
    """Sales where a product's unit price in a currency differs from its previous sale."""
    rows = fact.where(
        F.col("product_id").isNotNull() & F.col("transaction_ts").isNotNull() & F.col("unit_price").isNotNull()
    ).select(
        "product_id", F.upper(F.trim("unit_price_currency")).alias("currency"),
        "transaction_ts", "transaction_id", "seq_no", "unit_price",
    )
    prev = previous_in_sequence(
        rows, ["product_id", "currency"], ["transaction_ts", "transaction_id", "seq_no", "unit_price"],
        F.to_date("transaction_ts"), ["unit_price"], prefix="previous_",
    )
    return prev.where(F.col("previous_unit_price").isNotNull() & (F.col("previous_unit_price") != F.col("unit_price"))).select(
        "product_id", "currency", "transaction_ts", "transaction_id", "seq_no",
        F.col("previous_unit_price").alias("previous_price"), "unit_price",
    )


# ---------------------------------------------------------------- money and channels

def coupon_usage_by_channel(fact: DataFrame) -> DataFrame:
    return fact.groupBy("channel").agg(
        line_count(),
        F.sum("coupon_flag").cast("long").alias("coupon_lines"),
        (F.sum("coupon_flag") / F.count(F.lit(1))).alias("coupon_share"),
        F.coalesce(F.sum("discount_amount"), F.lit(0)).cast("long").alias("discount_total"),
        F.countDistinct("coupon_code").alias("distinct_coupons"),
    )


def weekend_vs_weekday_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    per_day = fact.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_amount_inr").alias("inr"),
        F.count("net_amount_inr").alias("priced"),
    )
    flagged = per_day.join(
        dim_date.where(F.col("date_id").isNotNull()).select("date_id", "is_weekend"), "date_id", "left"
    )
    out = flagged.groupBy("is_weekend").agg(
        F.sum("lines").cast("long").alias("line_count"),
        inr_sum("inr").alias("revenue_inr"),
        F.sum("inr").alias("__sum"), F.sum("priced").alias("__priced"),
    )
    return out.select(
        "is_weekend", "line_count", "revenue_inr",
        F.when(F.col("__priced") > 0, F.col("__sum").cast("double") / F.col("__priced")).alias("avg_line_inr"),
    )


def _currency() -> F.Column:
    return F.upper(F.trim("unit_price_currency"))


def revenue_by_currency(fact: DataFrame) -> DataFrame:
    return fact.groupBy(_currency().alias("currency")).agg(
        line_count(),
        F.sum("net_amount").alias("net_amount_total"),
        inr_sum().alias("revenue_inr"),
        F.count_if(F.col("net_amount_inr").isNull()).alias("unconverted_lines"),
    )


def unconverted_currency_lines(fact: DataFrame, rate_codes: list[str] | None = None) -> DataFrame:
    codes = list(rate_codes or INR_RATES)
    return fact.where(_currency().isNull() | ~_currency().isin(codes)).groupBy("unit_price_currency").agg(
        line_count(), F.sum("net_amount").alias("net_amount_total")
    )


# ---------------------------------------------------------------- runners

def run_daily_net_revenue_inr(spark: SparkSession, feed_dir: str) -> DataFrame:
    return daily_net_revenue_inr(fact_from_feeds(spark, feed_dir))


def run_monthly_revenue_by_channel(spark: SparkSession, feed_dir: str) -> DataFrame:
    return monthly_revenue_by_channel(fact_from_feeds(spark, feed_dir))


def run_channel_month_pivot(spark: SparkSession, feed_dir: str) -> DataFrame:
    return channel_month_pivot(fact_from_feeds(spark, feed_dir))


def run_running_revenue_per_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    return running_revenue_per_customer(fact_from_feeds(spark, feed_dir))


def run_basket_stats_per_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    return basket_stats_per_order(fact_from_feeds(spark, feed_dir))


def run_star_order_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    pipeline = RetailPipeline.from_feed_folder(spark, feed_dir)
    return star_order_lines(*(pipeline.table(t) for t in (
        "gld_fact_order_items", "gold_dim_product", "gld_dim_customers", "gld_dim_date")))


def run_customer_order_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return customer_order_summary(fact_from_feeds(spark, feed_dir))


def run_monthly_active_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return monthly_active_customers(fact_from_feeds(spark, feed_dir))


def run_cohort_retention_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    return cohort_retention_monthly(fact_from_feeds(spark, feed_dir))


def run_customer_rfm_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    return customer_rfm_scores(fact_from_feeds(spark, feed_dir))


def run_days_between_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    return days_between_orders(fact_from_feeds(spark, feed_dir))


def run_top_customers_by_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    return top_customers_by_revenue(fact_from_feeds(spark, feed_dir))


def run_top_products_by_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    return top_products_by_revenue(fact_from_feeds(spark, feed_dir))


def run_revenue_by_region(spark: SparkSession, feed_dir: str) -> DataFrame:
    current = customer_latest_snapshot(read_feed_export(spark, feed_dir, CUSTOMERS))
    return revenue_by_region(fact_from_feeds(spark, feed_dir), current, region_lookup(spark))


def run_revenue_rollup_country_state(spark: SparkSession, feed_dir: str) -> DataFrame:
    current = customer_latest_snapshot(read_feed_export(spark, feed_dir, CUSTOMERS))
    return revenue_rollup_country_state(fact_from_feeds(spark, feed_dir), current)


def run_revenue_by_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    latest = product_latest_version(read_feed_export(spark, feed_dir, PRODUCTS))
    return revenue_by_category(fact_from_feeds(spark, feed_dir), latest)


def run_revenue_by_brand(spark: SparkSession, feed_dir: str) -> DataFrame:
    latest = product_latest_version(read_feed_export(spark, feed_dir, PRODUCTS))
    brands = read_feed_export(spark, feed_dir, BRANDS)
    return revenue_by_brand(fact_from_feeds(spark, feed_dir), latest, brands)


def run_returned_lines_by_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    return returned_lines_by_product(fact_from_feeds(spark, feed_dir))


def run_product_price_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    return product_price_changes(fact_from_feeds(spark, feed_dir))


def run_coupon_usage_by_channel(spark: SparkSession, feed_dir: str) -> DataFrame:
    return coupon_usage_by_channel(fact_from_feeds(spark, feed_dir))


def run_weekend_vs_weekday_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    pipeline = RetailPipeline.from_feed_folder(spark, feed_dir)
    return weekend_vs_weekday_revenue(pipeline.table("gld_fact_order_items"), pipeline.table("gld_dim_date"))


def run_revenue_by_currency(spark: SparkSession, feed_dir: str) -> DataFrame:
    return revenue_by_currency(fact_from_feeds(spark, feed_dir))


def run_unconverted_currency_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    return unconverted_currency_lines(fact_from_feeds(spark, feed_dir))
