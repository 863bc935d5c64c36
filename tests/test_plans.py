"""Physical plans have the shape the design relies on."""

from __future__ import annotations

import os

from compare import data_dir
from starforge.operators import dedup
from starforge.plans import reports
from starforge.plans.pipeline import RetailPipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _feed_dir() -> str:
    return os.path.join(data_dir(), "sf0.001")


def test_fact_plan_stays_in_the_jvm_and_broadcasts_rates(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        fact = RetailPipeline.from_feed_folder(spark, _feed_dir()).table("gld_fact_order_items")
        plan = _plan(fact)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    # Deduplication is the only shuffle of the fact: one exchange on the raw key.
    assert plan.count("Exchange hashpartitioning") == 1


def test_reports_over_feeds_read_what_deduplication_compares(spark):
    fact = RetailPipeline.from_feed_folder(spark, _feed_dir()).table("gld_fact_order_items")
    plan = _plan(reports.channel_month_pivot(fact))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema" in scan
    assert "tax_amount" in scan and "coupon_code" in scan  # needed by the fact's survivor order
    summary = _plan(reports.customer_order_summary(fact))
    assert "PythonUDF" not in summary


def test_multi_file_feed_thins_repeated_keys_before_the_shuffle(spark, scratch):
    """With many input files (the large-scale case) the scan is not spread, and
    the deduplication keeps one row per key per task before the exchange."""
    feed = spark.read.parquet(os.path.join(_feed_dir(), "order_item_feed.parquet"))
    folder = os.path.join(scratch, "export")
    feed.repartition(16).write.parquet(os.path.join(folder, "order_item_feed.parquet"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(RetailPipeline.from_feed_folder(spark, folder).table("gld_fact_order_items"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("WindowGroupLimit") == 2
    assert "RoundRobinPartitioning" not in plan and "REPARTITION_BY_NUM" not in plan


def test_many_order_lines_are_dealt_before_they_are_sorted(spark, monkeypatch):
    """However many lines a feed has, a task sorts about as many as TASK_ROWS."""
    monkeypatch.setattr(dedup, "TASK_ROWS", 50)
    fact = RetailPipeline.from_feed_folder(spark, _feed_dir()).table("gld_fact_order_items")
    assert "REPARTITION_BY_NUM" in _plan(fact)


def test_many_checked_lines_are_stored_from_small_parts(spark, monkeypatch):
    from starforge.plans.checks import run_quarantine_bad_order_lines

    rows = sorted(map(str, run_quarantine_bad_order_lines(spark, _feed_dir()).collect()))
    monkeypatch.setattr(dedup, "TASK_ROWS", 50)
    parted = run_quarantine_bad_order_lines(spark, _feed_dir())
    assert sorted(map(str, parted.collect())) == rows
    assert len(parted.inputFiles()) > spark.sparkContext.defaultParallelism
