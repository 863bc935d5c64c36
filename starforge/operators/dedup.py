"""Deterministic deduplication: one survivor per key under a stated order.

``row_number() == 1`` over a window keyed by the deduplication key takes one
shuffle on the key; Spark adds a per-partition group limit before the exchange,
so repeated keys are thinned out before they travel. Null keys compare equal.

That limit sorts what a task has read. Of a large table a task reads millions of rows, so
there ``keep_first_of_many`` deals the rows by key first and sorts them in small parts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__survivor_rank"
#: Rows that one task sorts or compares, about.
TASK_ROWS = 250_000
#: The same for tables that would come to more parts than a shuffle can write without sorting.
MOST_TASK_ROWS = 2_000_000


def asc(*names: str) -> list[Column]:
    """Ascending, nulls last, for each column name."""
    return [F.col(n).asc_nulls_last() for n in names]


def desc(*names: str) -> list[Column]:
    """Descending, nulls last, for each column name."""
    return [F.col(n).desc_nulls_last() for n in names]


def keep_first(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column]) -> DataFrame:
    """One row per distinct key: the first under ``order_by``.

    ``order_by`` must be a total order on the rows of one key for the result to
    be repeatable; callers end it with every remaining column.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def parts_for(rows: int, unsorted: int) -> int:
    """How many parts to deal rows to.

    A shuffle to at most ``unsorted`` parts writes each row straight to its part. One to more
    parts first holds and sorts all rows that a task reads, which takes far more memory than
    somewhat larger parts do. So there are more parts only where these would be too large.
    """
    return max(min(-(-rows // TASK_ROWS), unsorted), -(-rows // MOST_TASK_ROWS))


def many_tasks(df: DataFrame) -> int | None:
    """The parts for a large table, or None where Spark's own partitions are small enough.

    Counts the rows, which for a stored table reads no column.
    """
    context = df.sparkSession.sparkContext
    tasks = parts_for(df.count(), int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")))
    return tasks if tasks > context.defaultParallelism else None


def deal(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A table with equal keys in one partition, in parts that stay small however large the table is."""
    tasks = many_tasks(df)
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def small_parts(df: DataFrame) -> DataFrame:
    """The table in parts that a task can sort or compare in little memory; equal rows share one."""
    tasks = many_tasks(df)
    return df.repartition(tasks, *df.columns) if tasks else df


def keep_first_of_many(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """As ``keep_first``, with memory per task that doesn't grow with the table.

    Very many rows may lack a part of their key and so share one. These are thinned out
    before they travel.
    """
    tasks = many_tasks(df)
    if not tasks:
        return keep_first(df, keys, order_by)
    whole = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    return keep_first(df.where(whole).repartition(tasks, *keys), keys, order_by).unionByName(keep_first(df.where(~whole), keys, order_by))
