"""Erasing customers who asked for it from every stored layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.lake import Lake

# Tables about customers lose the erased customers' rows.
CUSTOMER_TABLES = [("bronze", "brz_customers"), ("silver", "slv_customers"), ("gold", "gld_dim_customers")]
# Order lines stay, without the customer, so that sales figures stay as they are.
ORDER_TABLES = [("bronze", "brz_order_items"), ("silver", "slv_order_items"), ("gold", "gld_fact_order_items")]

#: Up to so many requested ids are sent to every task, about 100 MB, so that no order line moves to find them.
SENT_IDS = 1_500_000

ERASURE_SCHEMA = "layer string, table_name string, rows_before long, rows_deleted long, rows_detached long, rows_after long"


class ErasureError(RuntimeError):
    """Requested customers are still in a stored table."""


def requested_ids(requests: DataFrame) -> DataFrame:
    """The distinct ids that are asked for, without spaces around them, as ``__asked``."""
    asked = requests.select(F.trim("customer_id").alias("__asked")).where("__asked != ''").distinct()
    return F.broadcast(asked) if asked.count() <= SENT_IDS else asked


def _marked(df: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows with ``__erase``, whether their customer is requested; spaces around an id don't matter."""
    return df.join(asked, F.trim("customer_id") == F.col("__asked"), "left").withColumn("__erase", F.col("__asked").isNotNull()).drop("__asked")


def _counts(df: DataFrame, asked: DataFrame) -> tuple[int, int]:
    return tuple(_marked(df.select("customer_id"), asked).agg(F.count(F.lit(1)), F.count_if("__erase")).first())


def erase_customers(lake: Lake, requests: DataFrame) -> DataFrame:
    """Erase the ``customer_id`` values of ``requests`` from the lake's six tables that hold customers.

    Returns one row per table with what was changed. Each table is written anew without the
    ids and then takes the place of the old one, whose files are cleared. An erasure that was
    cut short is finished by running it again; run again after that, it changes nothing. At
    the end every table is searched once more, and an ``ErasureError`` names those that still
    hold a requested id. Run it while nothing else writes to these tables.
    """
    asked = requested_ids(requests)
    done = []
    for layer, table in CUSTOMER_TABLES + ORDER_TABLES:
        stored = lake.read(layer, table)
        rows, affected = _counts(stored, asked)
        deletes = (layer, table) in CUSTOMER_TABLES
        if affected:
            marked = _marked(stored, asked)
            if deletes:
                kept = marked.where(~F.col("__erase"))
            else:
                kept = marked.withColumn("customer_id", F.when(~F.col("__erase"), F.col("customer_id")))
            lake.overwrite(kept.select(*stored.columns), layer, table, merge_schema=False)
        lake.clear_replaced(layer, table)
        done.append((layer, table, rows, affected if deletes else 0, 0 if deletes else affected))
    left = {(layer, table): _counts(lake.read(layer, table), asked) for layer, table, *_ in done}
    found = [table for (_, table), (_, affected) in left.items() if affected]
    if found:
        raise ErasureError(f"requested customers remain in {', '.join(found)}")
    report = [(*row, left[row[:2]][0]) for row in done]
    return lake.spark.createDataFrame(report, ERASURE_SCHEMA)
