"""Approximate aggregates with stated error bounds, computed in one pass.

Distinct counts use Spark's HyperLogLog++, quantiles its Greenwald-Khanna sketch and
frequent items its own top-k sketch, all of them partial aggregates of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str, relative_sd: float = 0.01, sketches: int = 3) -> Column:
    """Distinct count of non-null values from several HyperLogLog++ sketches, as double.

    For small counts HyperLogLog counts empty registers, and two values sharing
    a register are counted once, so errors there only go down. Each extra
    sketch hashes a differently salted value, so its collisions are
    independent, and the largest estimate is taken. With rsd 0.01 (2^14
    registers, about 13 kB per sketch and group) a small group is off only when
    every sketch collides at once; large groups keep the sketch's ~1% error.
    """
    text = F.col(col).cast("string")
    estimates = [F.approx_count_distinct(col, rsd=relative_sd)] + [
        F.approx_count_distinct(F.concat(text, F.lit("\u0001" * i)), rsd=relative_sd) for i in range(1, sketches)
    ]
    return F.greatest(*estimates).cast("double")


def approx_quantiles(col: str, quantiles: Sequence[float], accuracy: int = 10_000) -> Column:
    """Values at the given quantiles; rank error at most 1/accuracy of the group size."""
    return F.percentile_approx(col, list(quantiles), accuracy)


def frequent_items(df: DataFrame, col: str, share: float, tracked: int = 10_000) -> DataFrame:
    """Values of ``col`` in about ``share`` of its non-null rows or more: ``item``, ``estimate`` and ``total``.

    ``total`` is the number of non-null rows. With ``tracked`` counters an estimate is off by
    at most 3.5 / ``tracked`` of it, so every value with clearly more than ``share`` is found.
    """
    most = int(2 / share)
    found = df.where(F.col(col).isNotNull()).agg(F.count(col).alias("total"), F.expr(f"approx_top_k(`{col}`, {most}, {tracked})").alias("top"))
    items = found.select("total", F.inline("top")).withColumnRenamed("count", "estimate")
    return items.where(F.col("estimate") >= share * F.col("total")).select("item", "estimate", "total")
