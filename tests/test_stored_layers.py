"""Stored tables: whole versions, names in SQL, quality figures, CSV loads and erasure."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import data_dir
from made_up import customers, order_lines, write_feeds
from pyspark.sql import functions as F

from starforge.plans import jobs
from starforge.plans.csv_load import load_landing_folder
from starforge.plans.erasure import CUSTOMER_TABLES, ORDER_TABLES, _marked, erase_customers, requested_ids
from starforge.plans.pipeline import RetailPipeline
from starforge.sources.feeds import BRANDS, CALENDAR, CATEGORIES, CUSTOMERS, ORDER_ITEMS, PRODUCTS
from starforge.sources.lake import Lake


def _feed_folder(spark, scratch: str, **feeds) -> str:
    """Exports of all six feeds; those not given are empty."""
    for feed in (BRANDS, CATEGORIES, PRODUCTS, CUSTOMERS, CALENDAR, ORDER_ITEMS):
        if feed.name not in feeds:
            fields = [f"{f.name} {f.dataType.simpleString()}" for f in feed.schema.fields]
            feeds[feed.name] = spark.createDataFrame([], ", ".join([*fields, "feed_file string", "landed_at timestamp_ntz"]))
    write_feeds(f"{scratch}/feeds", **feeds)
    return f"{scratch}/feeds"


def _file_bytes(root: str) -> bytes:
    """All texts stored below a folder; the tables are written uncompressed and without dictionaries of their own."""
    return b"".join(open(os.path.join(folder, name), "rb").read() for folder, _, names in os.walk(root) for name in names)


def test_a_failed_write_leaves_the_table_as_it_was(spark, scratch):
    lake = Lake(spark, scratch)
    lake.overwrite(spark.range(3), "silver", "t")
    with pytest.raises(Exception, match="no good"):
        lake.overwrite(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("no good"))).alias("id")), "silver", "t")
    assert lake.read("silver", "t").count() == 3
    lake.overwrite(lake.read("silver", "t").where("id > 0"), "silver", "t")  # from its own rows
    assert sorted(r.id for r in lake.read("silver", "t").collect()) == [1, 2]


def test_a_job_run_twice_on_one_lake_leaves_one_copy(spark, scratch):
    lake = Lake(spark, scratch)
    folder = os.path.join(data_dir(), "odd")
    first = jobs.build_silver_categories(spark, folder, lake).count()
    assert jobs.build_silver_categories(spark, folder, lake).count() == first
    assert lake.read("quality", "category_duplicate_codes").count() > 0


def test_tables_go_by_name(spark, scratch):
    lake = Lake(spark, scratch, database="test_shop")
    lake.overwrite(spark.range(3), "gold", "numbers")
    lake.write_query("SELECT id, id * 2 AS twice FROM numbers", "gold", "doubles")
    lake.write_query("SELECT id * 3 AS thrice FROM numbers", "gold", "doubles")
    assert [tuple(r) for r in spark.sql("SELECT * FROM test_shop.doubles ORDER BY 1").collect()] == [(0,), (3,), (6,)]
    assert spark.catalog.currentDatabase() == "default"


def test_sales_calendar_counts_days_that_the_calendar_lacks(spark, scratch):
    day = lambda date, **r: {"order_id": date, "dt": date, "file": "a", "landed": "2025-06-01"} | r
    lines = order_lines(spark, day("2024-02-29"), day("2024-03-01"), day("2025-02-28"), day("2025-03-02"), day("2025-03-04", quantity="2"), day("never"))
    calendar = spark.createDataFrame(
        [(text, 1999, "monday", 1, 1, "c", dt.datetime(2024, 1, 1)) for text in ("29-02-2024", "01-03-2025", "04-03-2025", "no date")],
        "date string, year int, day_name string, quarter int, week_of_year int, feed_file string, landed_at timestamp_ntz")
    folder = _feed_folder(spark, scratch, order_item_feed=lines, calendar_feed=calendar)
    got = jobs.build_sales_calendar(spark, folder).select("date_id", "revenue_inr", "month_to_date_inr", "year_to_date_inr", "prior_year_inr")
    assert sorted(map(tuple, got.collect())) == [
        (20240229, 100, 100, 100, None), (20250301, 0, 0, 100, 100), (20250304, 200, 300, 400, 0)]


def test_every_table_can_be_built_from_empty_feeds(spark, scratch):
    folder = _feed_folder(spark, scratch)
    assert {r.row_count for r in jobs.refresh_all_tables(spark, folder).collect()} == {0}
    assert {tuple(r)[2:] for r in jobs.refresh_quality_report(spark, folder).collect()} == {(0, 0)}
    assert jobs.build_sales_calendar(spark, folder).count() == 0


def test_csv_texts_come_back_as_sent(spark, scratch):
    # Coupon codes made up to look like markers, quotes and line ends.
    texts = [None, "", "\\N", "null", " x ", "a\rb", "a\r\nb", "a\nb", '5" x 7", gift', '"', "\\", '\\"', "é ", ",", "\t"]
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    os.makedirs(f"{scratch}/landing/day 1")
    for n, end in enumerate(("\n", "\r\n")):
        with open(f"{scratch}/landing/day 1/batch+{n}%.csv", "w", encoding="utf-8", newline="") as out:
            out.write(",".join(ORDER_ITEMS.fields) + end + "".join(f"{i},,," + "," * 9 + quoted(t) + end for i, t in enumerate(texts)))
    lake = Lake(spark, f"{scratch}/lake")
    for _ in range(2):
        rows = load_landing_folder(spark, f"{scratch}/landing", ORDER_ITEMS, lake).collect()
        assert sorted((r.file_name, int(r.dt), r.coupon_code) for r in rows) == [
            (f"day 1/batch+{n}%.csv", i, t.replace("\r\n", "\n") if n and t else t) for n in range(2) for i, t in enumerate(texts)]
        assert {r.order_ts for r in rows} == {None}


def test_erased_customers_are_in_no_stored_file(spark, scratch):
    lines = order_lines(spark, *[{"order_id": str(n), "customer_id": c, "file": "a", "landed": "2025-06-01"}
                                 for n, c in enumerate(["C777001", " C777001 ", "c777001", "C777002", None])])
    people = customers(spark, *[{"customer_id": c, "country": "India", "state": "MH", "landed": "2025-01-01"} for c in ("C777001", "C777001 ", "C777002", None)])
    lake = Lake(spark, f"{scratch}/lake")
    spark.conf.set("spark.sql.parquet.compression.codec", "uncompressed")
    try:
        pipeline = RetailPipeline.from_feed_folder(spark, _feed_folder(spark, scratch, order_item_feed=lines, customer_feed=people), lake)
        pipeline.refresh_all()
        # A write that was cut short left rows behind.
        lake.read("gold", "gld_fact_order_items").write.parquet(f"{lake.path('gold', 'gld_fact_order_items')}/v00000009-cut")
        os.remove(f"{lake.path('gold', 'gld_fact_order_items')}/v00000009-cut/_SUCCESS")
        sales = lake.read("gold", "gld_fact_order_items").agg(F.sum("net_amount_inr")).first()
        assert b"C777001" in _file_bytes(lake.root)
        asked = spark.createDataFrame([("C777001",), ("",), (None,), ("C9",)], "customer_id string")
        first = {r.table_name: tuple(r)[2:] for r in erase_customers(lake, asked).collect()}
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
    assert first == {"brz_customers": (4, 2, 0, 2), "slv_customers": (3, 2, 0, 1), "gld_dim_customers": (3, 2, 0, 1),
                     "brz_order_items": (5, 0, 2, 5), "slv_order_items": (5, 0, 2, 5), "gld_fact_order_items": (5, 0, 2, 5)}
    stored = _file_bytes(lake.root)
    assert b"C777001" not in stored and b"c777001" in stored and b"C777002" in stored
    assert lake.read("gold", "gld_fact_order_items").agg(F.sum("net_amount_inr")).first() == sales
    folders = {t: lake.versions(*t) for t in CUSTOMER_TABLES + ORDER_TABLES}
    again = erase_customers(lake, asked).collect()
    assert all(r.rows_deleted == r.rows_detached == 0 and r.rows_before == r.rows_after for r in again)
    assert folders == {t: lake.versions(*t) for t in folders}


def test_requested_ids_are_found_without_moving_the_lines(spark):
    lines = spark.range(1000).select(F.col("id").cast("string").alias("customer_id"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = _marked(lines, requested_ids(spark.createDataFrame([(" 7 ",), ("",), (None,)], "customer_id string")))
        assert "SortMergeJoin" not in marked._jdf.queryExecution().executedPlan().toString()
        assert [r.customer_id for r in marked.where("__erase").collect()] == ["7"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
