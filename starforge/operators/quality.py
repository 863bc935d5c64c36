"""Data-quality checks that return DataFrames instead of printing.

Each check is one Spark job at most, computed with partial aggregation, so it
scales with the table and never collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.where(F.col(column).isNull())


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with every key present."""
    return df.dropna(subset=list(keys))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column with how many rows carry each; null is one value."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys seen more than once, with their row counts; null keys group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def duplicate_key_summary(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """One row: repeated_keys (keys with several rows) and surplus_rows (rows minus keys)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, 1).otherwise(0)), F.lit(0)).cast("long").alias("repeated_keys"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: column_name, null_count, row_count, null_share (null for an empty table).

    All counts come from a single aggregate over the table, unpivoted in place.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)
    ]
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
        for i, c in enumerate(columns)
    ])
    return (
        df.agg(*aggs)
        .select(F.inline(entries), F.col("__rows").alias("row_count"))
        .withColumn("null_share", F.try_divide("null_count", "row_count"))
    )


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, data_type, row_count, null_count."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    positions = {c: i + 1 for i, c in enumerate(df.columns)}
    return null_counts(df).select(
        F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(positions[c]))])[F.col("column_name")]
        .cast("int").alias("position"),
        "column_name",
        F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])[F.col("column_name")]
        .alias("data_type"),
        "row_count",
        "null_count",
    )


def preview_rows(df: DataFrame, n: int, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a top-n, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
