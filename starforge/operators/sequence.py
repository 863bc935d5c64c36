"""Order-dependent operators that stay parallel when one key is very hot.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a
key holding a third of all rows would make one task do a third of the work.
The operators here split each key's sequence into buckets (for example days),
compute within buckets in parallel, and stitch bucket boundaries together with a
small per-bucket table. Global ranks use range partitioning and per-partition
offsets instead of a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_last_key(*cols: str) -> Column:
    """A struct that orders like ``cols`` ascending with nulls last (for min/max)."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"{c}__isnull"), F.col(c).alias(c)]
    return F.struct(*parts)


def previous_in_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                         carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column: its value on the preceding row.

    Rows are ordered within each ``keys`` group by ``order`` ascending, nulls last.
    ``bucket`` must be monotone in that order (such as the day of the first order
    column). The window runs per (keys, bucket), so a hot key is spread over many
    tasks; the first row of each bucket takes the last row of the key's previous
    non-empty bucket, found with a window over one row per bucket.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    b = "__bucket"
    data = df.withColumn(b, bucket)
    sort_key = nulls_last_key(*order)
    within = Window.partitionBy(*keys, b).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    local = data.select(
        "*",
        F.row_number().over(within).alias("__pos"),
        *[F.lag(c).over(within).alias(prefix + c) for c in carry],
    )
    last_rows = data.groupBy(*keys, b).agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), sort_key).alias("__last")
    )
    across = Window.partitionBy(*keys).orderBy(b)
    boundary = last_rows.select(
        *[F.col(k).alias(f"__b_{k}") for k in keys], F.col(b).alias("__b_bucket"),
        F.lag("__last").over(across).alias("__before"),
    )
    # Null keys form one group, so the boundary join is null-safe.
    match = F.col(b) == F.col("__b_bucket")
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"__b_{k}"))
    joined = local.join(boundary, match, "left")
    first = F.col("__pos") == 1
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(first, F.col(f"__before.{c}")).otherwise(F.col(prefix + c)).alias(prefix + c) for c in carry],
    )


def global_row_number(df: DataFrame, order_by: Sequence[Column], name: str = "row_no",
                      partitions: int | None = None) -> DataFrame:
    """1-based position of each row under a total order, computed without one big task.

    Rows are range-partitioned by the order and sorted within partitions; each
    row's position is its partition's offset (a running count over one small row
    per partition) plus its index inside the partition. The sorted data is
    checkpointed so the count and the numbering see the same partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = ranged.select(
        "*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__id")
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    # One row per partition: a proven-small side, safe to broadcast.
    joined = tagged.join(F.broadcast(offsets), "__part")
    local_index = F.col("__id") - F.shiftleft(F.col("__part").cast("long"), 33)
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.coalesce(F.col("__off"), F.lit(0)) + local_index + 1).alias(name),
    )
