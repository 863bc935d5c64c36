"""Runnable table jobs: each takes a session, a folder of feed exports and a lake.

Every job builds its table and the tables it depends on, writes them to the lake and
returns the stored table; a rerun replaces the rows. Without a lake, the job writes to
a fresh one in the cluster's shared work folder (``spark.checkpoint.dir``).
``refresh_all_tables`` rebuilds all sixteen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..sources.lake import Lake
from .pipeline import QUALITY_REPORT, RetailPipeline


def _pipeline(spark: SparkSession, feed_dir: str, lake: Lake | None) -> RetailPipeline:
    return RetailPipeline.from_feed_folder(spark, feed_dir, lake or Lake.in_work_dir(spark))


def _named_lake(spark: SparkSession, lake: Lake | None) -> Lake:
    """A lake whose tables SQL can name."""
    if lake is not None and lake.database:
        return lake
    return Lake(spark, lake.root, database=f"retail_{uuid.uuid4().hex}") if lake else Lake.in_work_dir(spark, database=f"retail_{uuid.uuid4().hex}")


def build_bronze_brands(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    return _pipeline(spark, feed_dir, lake).table("brz_brand")


def build_bronze_categories(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    return _pipeline(spark, feed_dir, lake).table("brz_category")


def build_bronze_products(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    return _pipeline(spark, feed_dir, lake).table("brz_products")


def build_bronze_customers(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    return _pipeline(spark, feed_dir, lake).table("brz_customers")


def build_bronze_calendar(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    return _pipeline(spark, feed_dir, lake).table("brz_calendar")


def build_bronze_order_items(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    return _pipeline(spark, feed_dir, lake).table("brz_order_items")


def build_silver_brands(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    return _pipeline(spark, feed_dir, lake).table("slv_brands")


def build_silver_categories(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    """Silver categories; raw codes seen more than once are stored as a report."""
    return _pipeline(spark, feed_dir, lake).table("slv_category")


def build_silver_products(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    return _pipeline(spark, feed_dir, lake).table("slv_products")


def build_silver_customers(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    """Silver customers; the counts of null ids and phones are stored as a report."""
    return _pipeline(spark, feed_dir, lake).table("slv_customers")


def build_silver_calendar(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    """Silver calendar; parsed dates seen more than once are stored as a report."""
    return _pipeline(spark, feed_dir, lake).table("slv_calendar")


def build_silver_order_items(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    return _pipeline(spark, feed_dir, lake).table("slv_order_items")


def build_dim_product(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    return _pipeline(spark, feed_dir, lake).table("gold_dim_product")


def build_dim_customer(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    return _pipeline(spark, feed_dir, lake).table("gld_dim_customers")


def build_dim_date(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    return _pipeline(spark, feed_dir, lake).table("gld_dim_date")


def build_fact_order_items(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    """The published fact; its row count is in the lake's ``row_counts``."""
    return _pipeline(spark, feed_dir, lake).table("gld_fact_order_items")


def refresh_all_tables(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    """Rebuild all sixteen tables in dependency order; one row per table with its count."""
    return _pipeline(spark, feed_dir, lake).refresh_all()


def refresh_quality_report(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    """Rebuild all tables and return the quality report that the refresh stored beside them."""
    pipeline = _pipeline(spark, feed_dir, lake)
    pipeline.refresh_all()
    return pipeline.lake.read(*QUALITY_REPORT)


# How well each category is stocked and described, counted over current products.
CATALOG_BY_CATEGORY_SQL = """
SELECT category_code,
  count(DISTINCT product_id) AS products,
  count(DISTINCT brand_code) AS brands,
  count(DISTINCT CASE WHEN rating_count > 0 THEN product_id END) AS rated_products
FROM slv_products
GROUP BY category_code
"""


def build_catalog_by_category(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the catalog summary, a gold table that is defined in SQL over the silver products."""
    lake = _named_lake(spark, lake)
    _pipeline(spark, feed_dir, lake).table("slv_products")
    lake.write_query(CATALOG_BY_CATEGORY_SQL, "gold", "gold_catalog_by_category")
    return lake.read("gold", "gold_catalog_by_category")


# Sales of each calendar day, of its month and year so far, and of the same day a year earlier.
# Days that the date table lacks still count towards the spans, so sales are summed over a
# calendar of their own before the date table picks its days.
SALES_CALENDAR_SQL = """
WITH sales AS (
  SELECT transaction_date AS day, coalesce(sum(net_amount_inr), 0) AS inr
  FROM gld_fact_order_items WHERE transaction_date IS NOT NULL GROUP BY transaction_date
), days AS (
  SELECT day, sum(inr) AS inr, max(listed) AS listed FROM (
    SELECT day, inr, false AS listed FROM sales
    UNION ALL SELECT date, 0, true FROM gld_dim_date WHERE date IS NOT NULL)
  GROUP BY day
), spans AS (
  SELECT day, listed, inr,
    sum(inr) OVER (PARTITION BY year(day), month(day) ORDER BY day) AS month_to_date,
    sum(inr) OVER (PARTITION BY year(day) ORDER BY day) AS year_to_date
  FROM days
)
SELECT d.date_id, d.date, d.month_name, d.is_weekend,
  s.inr AS revenue_inr, s.month_to_date AS month_to_date_inr, s.year_to_date AS year_to_date_inr,
  CASE WHEN month(d.date) <> 2 OR day(d.date) <> 29 THEN coalesce(p.inr, 0) END AS prior_year_inr
FROM gld_dim_date d
JOIN spans s ON s.day = d.date AND s.listed
LEFT JOIN sales p ON p.day = add_months(d.date, -12)
"""


def build_sales_calendar(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the sales calendar, a gold table defined in SQL over the fact and the date dimension."""
    lake = _named_lake(spark, lake)
    pipeline = _pipeline(spark, feed_dir, lake)
    pipeline.table("gld_fact_order_items")
    pipeline.table("gld_dim_date")
    lake.write_query(SALES_CALENDAR_SQL, "gold", "gld_sales_calendar")
    return lake.sql("SELECT * FROM gld_sales_calendar")
