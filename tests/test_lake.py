"""Table writes: full replacement, schema merge, conflicts and reruns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from starforge.plans.pipeline import RetailPipeline
from starforge.sources.lake import Lake, SchemaConflictError


def test_overwrite_keeps_stored_columns_and_replaces_rows(spark, scratch):
    lake = Lake(spark, scratch)
    lake.overwrite(spark.createDataFrame([(1, "old")], "a int, b string"), "silver", "t")
    written = lake.overwrite(spark.createDataFrame([(2, "new"), (3, "newer")], "a int, c string"), "silver", "t")
    table = lake.read("silver", "t")
    assert written == 2
    assert table.columns == ["a", "b", "c"]
    assert sorted(tuple(r) for r in table.collect()) == [(2, None, "new"), (3, None, "newer")]


def test_overwrite_rejects_type_conflicts(spark, scratch):
    lake = Lake(spark, scratch)
    lake.overwrite(spark.createDataFrame([(1,)], "a int"), "silver", "t")
    with pytest.raises(SchemaConflictError):
        lake.overwrite(spark.createDataFrame([("x",)], "a string"), "silver", "t")


def test_empty_input_keeps_its_schema(spark, scratch):
    lake = Lake(spark, scratch)
    assert lake.overwrite(spark.createDataFrame([], "a int, b string"), "bronze", "empty") == 0
    assert lake.read("bronze", "empty").columns == ["a", "b"]


def test_refresh_twice_gives_the_same_counts(spark, scratch):
    feed_dir = os.path.join(data_dir(), "sf0.001")
    lake = Lake(spark, scratch)
    first = {r.table_name: r.row_count for r in RetailPipeline.from_feed_folder(spark, feed_dir, lake).refresh_all().collect()}
    second = {r.table_name: r.row_count for r in RetailPipeline.from_feed_folder(spark, feed_dir, lake).refresh_all().collect()}
    assert first == second
    assert len(first) == 16
    assert first["gld_fact_order_items"] == first["slv_order_items"]
    assert first["brz_order_items"] == spark.read.parquet(f"{feed_dir}/order_item_feed.parquet").count()


def test_failed_job_stops_its_dependants(spark, scratch):
    feed_dir = os.path.join(data_dir(), "sf0.001")
    lake = Lake(spark, scratch)
    pipeline = RetailPipeline.from_feed_folder(spark, feed_dir, lake)

    def broken(*_args):
        raise RuntimeError("bad feed")

    pipeline.jobs["slv_calendar"] = pipeline.jobs["slv_calendar"].__class__("silver", "slv_calendar", ("brz_calendar",), broken)
    with pytest.raises(Exception, match="gld_dim_date: skipped"):
        pipeline.refresh_all()
    assert lake.stored_schema("gold", "gld_dim_date") is None
    assert lake.stored_schema("gold", "gld_fact_order_items") is not None


def test_a_rebuilt_product_dimension_loses_stale_columns(spark, scratch):
    lake = Lake(spark, scratch)
    lake.overwrite(spark.range(1).withColumn("stale", F.lit(1)), "gold", "gold_dim_product")
    RetailPipeline.from_feed_folder(spark, os.path.join(data_dir(), "odd"), lake).table("gold_dim_product")
    assert "stale" not in lake.read("gold", "gold_dim_product").columns


def test_catalog_by_category_counts_current_products(spark):
    from starforge.plans.jobs import build_catalog_by_category

    folder = os.path.join(data_dir(), "odd")
    rows = build_catalog_by_category(spark, folder).collect()
    assert sum(r.products for r in rows) == RetailPipeline.from_feed_folder(spark, folder).table("slv_products").where("product_id is not null").select("category_code", "product_id").distinct().count()


def test_pipeline_reads_csv_landing_folders(spark, scratch):
    import datetime as dt

    # Brand lines made up for the test, one padded name and one missing name.
    folder = os.path.join(scratch, "brands")
    os.makedirs(os.path.join(folder, "2024"))
    path = os.path.join(folder, "2024", "brands_1.csv")
    with open(path, "w") as fh:
        fh.write('brand_code,brand_name,category_code\n"BR1"," Acme ","BOOKS"\n"BR2",,""\n')
    stamp = dt.datetime(2024, 1, 1, 6, tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))
    pipeline = RetailPipeline.from_landing_folders(spark, {"brand_feed": folder})
    rows = sorted(tuple(r) for r in pipeline.table("slv_brands").drop("ingested_at").collect())
    assert rows == [("BR1", "Acme", "BKS", "2024/brands_1.csv", dt.datetime(2024, 1, 1, 6)),
                    ("BR2", None, "", "2024/brands_1.csv", dt.datetime(2024, 1, 1, 6))]
