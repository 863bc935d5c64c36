"""The sixteen-table retail pipeline, wired in dependency order.

``RetailPipeline`` knows how each bronze, silver and gold table is built from
the tables before it. Materialised, it writes every table it builds to a
``Lake`` (replacing earlier rows) and the next table reads the stored one, which
also cuts the query lineage at each layer. Lazy, it composes the same steps into
one plan, which suits reports that run once over feeds: nothing is stored, and
Catalyst drops the cleaning of fields that a report does not need.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators.quality import duplicate_keys, null_counts
from ..sources import feeds as F_
from ..sources.lake import Lake
from ..sources.landing import read_feed_export, read_landing_csv
from ..sources.lookups import currency_rates, region_lookup
from . import bronze, gold, silver
from .refresh_quality import cleaning_figures


@dataclass(frozen=True)
class TableJob:
    layer: str
    table: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    merge_schema: bool = True  # False: a rebuild also replaces the stored columns
    findings: tuple[str, Callable[[DataFrame], DataFrame]] | None = None  # what the input's rows show, stored under that name


def _jobs(loaded_at: dt.datetime | None) -> list[TableJob]:
    def bronze_job(feed: F_.Feed) -> TableJob:
        return TableJob("bronze", feed.bronze_table, (feed.name,), lambda p, landing: bronze.bronze_feed(landing, feed, loaded_at))

    return [
        bronze_job(F_.BRANDS),
        bronze_job(F_.CATEGORIES),
        bronze_job(F_.PRODUCTS),
        bronze_job(F_.CUSTOMERS),
        bronze_job(F_.CALENDAR),
        bronze_job(F_.ORDER_ITEMS),
        TableJob("silver", "slv_brands", ("brz_brand",), lambda p, b: silver.silver_brands(b)),
        TableJob("silver", "slv_category", ("brz_category",), lambda p, b: silver.silver_categories(b),
                 findings=("category_duplicate_codes", lambda b: duplicate_keys(b, ["category_code"]))),
        TableJob("silver", "slv_products", ("brz_products",), lambda p, b: silver.silver_products(b)),
        TableJob("silver", "slv_customers", ("brz_customers",), lambda p, b: silver.silver_customers(b),
                 findings=("customer_null_counts", lambda b: null_counts(b, ["customer_id", "phone"]))),
        TableJob("silver", "slv_calendar", ("brz_calendar",), lambda p, b: silver.silver_calendar(b),
                 findings=("calendar_duplicate_dates", lambda b: duplicate_keys(silver.with_parsed_date(b), ["date"]))),
        TableJob("silver", "slv_order_items", ("brz_order_items",),
                 lambda p, b: silver.silver_order_items(b, loaded_at)),
        TableJob("gold", "gold_dim_product", ("slv_products", "slv_brands", "slv_category"),
                 lambda p, prod, br, cat: gold.dim_product(prod, br, cat), merge_schema=False),
        TableJob("gold", "gld_dim_customers", ("slv_customers",),
                 lambda p, c: gold.dim_customer(c, region_lookup(p.spark))),
        TableJob("gold", "gld_dim_date", ("slv_calendar",), lambda p, c: gold.dim_date(c)),
        TableJob("gold", "gld_fact_order_items", ("slv_order_items",),
                 lambda p, items: gold.fact_order_items(items, currency_rates(p.spark))),
    ]


REFRESH_SCHEMA = StructType([
    StructField("layer", StringType(), False),
    StructField("table_name", StringType(), False),
    StructField("row_count", LongType(), True),
])


#: Layer and name of the quality report that each full refresh stores beside its tables.
QUALITY_REPORT = ("quality", "refresh_quality_report")


class RefreshError(RuntimeError):
    """Some tables failed; their dependants were not written."""


class RetailPipeline:
    """Builds the retail tables from landing relations, writing them or not.

    ``landing`` maps a feed to its landing relation (fields, feed_file, landed_at).
    With a ``lake`` every built table is written and re-read; without one, tables
    are composed lazily. ``loaded_at`` pins load and processing times.
    """

    def __init__(self, spark: SparkSession, landing: Callable[[F_.Feed], DataFrame],
                 lake: Lake | None = None, loaded_at: dt.datetime | None = None):
        self.spark = spark
        self.landing = landing
        self.lake = lake
        self.jobs = {j.table: j for j in _jobs(loaded_at)}
        self._built: dict[str, DataFrame] = {}
        self.row_counts: dict[str, int] = {}

    @classmethod
    def from_feed_folder(cls, spark: SparkSession, folder: str, lake: Lake | None = None,
                         loaded_at: dt.datetime | None = None) -> RetailPipeline:
        """Landing relations read from ``<folder>/<feed>.parquet`` exports."""
        return cls(spark, lambda feed: read_feed_export(spark, folder, feed), lake, loaded_at)

    @classmethod
    def from_landing_folders(cls, spark: SparkSession, folders: dict[str, str], lake: Lake | None = None,
                             loaded_at: dt.datetime | None = None) -> RetailPipeline:
        """Landing relations read from CSV folders, one per feed name, searched recursively.

        Each row's ``feed_file`` is its file's path under the folder and
        ``landed_at`` the file's modification time.
        """
        return cls(spark, lambda feed: read_landing_csv(spark, folders[feed.name], feed), lake, loaded_at)

    def table(self, name: str) -> DataFrame:
        """The named table, building (and writing) what it depends on first."""
        if name in F_.FEEDS_BY_NAME:
            return self.landing(F_.FEEDS_BY_NAME[name])
        if name not in self._built:
            job = self.jobs[name]
            inputs = [self.table(i) for i in job.inputs]
            df = job.build(self, *inputs)
            if self.lake is not None:
                if job.findings:
                    self.lake.overwrite(job.findings[1](*inputs), "quality", job.findings[0], merge_schema=False)
                self.row_counts[name] = self.lake.overwrite(df, job.layer, job.table, merge_schema=job.merge_schema)
                df = self.lake.read(job.layer, job.table)
            self._built[name] = df
        return self._built[name]

    def refresh_all(self, parallel_jobs: int = 6) -> DataFrame:
        """Build all sixteen tables in dependency order; one row per table with its row count.

        Jobs of one layer depend only on the layer before, so they are submitted
        together (up to ``parallel_jobs`` at once) and Spark runs them side by
        side; small tables then overlap the order lines instead of waiting.
        A failed job stops only the jobs that depend on it; the others still run,
        and a ``RefreshError`` naming the failures is raised at the end.

        The refresh also stores what cleaning found and left in its tables, as QUALITY_REPORT.
        """
        if self.lake is None:
            raise ValueError("refresh_all needs a lake to write to")
        failed: dict[str, BaseException] = {}
        for layer in ("bronze", "silver", "gold"):
            runnable = []
            for name, job in self.jobs.items():
                if job.layer != layer:
                    continue
                blocked = [i for i in job.inputs if i in failed]
                if blocked:
                    failed[name] = RuntimeError(f"skipped: {', '.join(blocked)} failed")
                else:
                    runnable.append(name)
            with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
                outcomes = {name: pool.submit(self.table, name) for name in runnable}
                if layer == "gold" and not failed:
                    outcomes[QUALITY_REPORT[1]] = pool.submit(self.store_quality_report)
            for name, outcome in outcomes.items():
                if outcome.exception() is not None:
                    failed[name] = outcome.exception()
        if failed:
            raise RefreshError("; ".join(f"{k}: {v}" for k, v in failed.items()))
        rows = [(job.layer, name, self.row_counts[name]) for name, job in self.jobs.items()]
        return self.spark.createDataFrame(rows, REFRESH_SCHEMA)

    def store_quality_report(self) -> None:
        """Store the figures before and after cleaning, from this run's bronze and silver tables."""
        self.lake.overwrite(cleaning_figures(self.table), *QUALITY_REPORT, merge_schema=False)
