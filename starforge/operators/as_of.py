"""Joins that take, for each row, the version of a record that was valid at the row's own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(df: DataFrame, versions: DataFrame, key: str, moment: str, since: str) -> DataFrame:
    """Every row of ``df`` with the columns of its version: the last of its ``key`` with ``since`` not after ``moment``.

    ``versions`` holds one row per key and ``since``. Each version is given the time at which
    the next one replaces it, so a row meets one version at most, and rows without a key, a
    moment or a version get nulls. The join is on the key with a range beside it: Spark
    broadcasts few versions, and otherwise splits the rows of a key that many rows share.
    """
    in_time = Window.partitionBy(key).orderBy(since)
    known = versions.where(F.col(key).isNotNull()).withColumn("__until", F.lead(since).over(in_time))
    known = known.withColumnsRenamed({key: "__key", since: "__since"})
    valid = (F.col("__since") <= F.col(moment)) & (F.col("__until").isNull() | (F.col(moment) < F.col("__until")))
    return df.join(known, (F.col(key) == F.col("__key")) & valid, "left").drop("__key", "__since", "__until")
