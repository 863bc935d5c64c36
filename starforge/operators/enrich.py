"""Joins that enrich rows with dimension attributes and lookups.

All are equi-joins: null keys never match and repeated right-hand keys multiply
rows. The side that is broadcast is left to Spark's size-based join selection and
adaptive execution; only the constant lookups of ``sources.lookups`` ask for it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import coalesce_default


def inner_join(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows with a match on both sides; a key column appears once."""
    return left.join(right, key, "inner")


def left_enrich(df: DataFrame, dim: DataFrame, key: str | Sequence[str],
                defaults: Mapping[str, str] | None = None) -> DataFrame:
    """Every row of ``df`` kept, with the dimension's columns; null attributes get defaults."""
    out = df.join(dim, key, "left")
    for column, default in (defaults or {}).items():
        out = out.withColumn(column, coalesce_default(F.col(column), default))
    return out


def composite_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str],
                     defaults: Mapping[str, str] | None = None) -> DataFrame:
    """Left join to a lookup on several columns."""
    return left_enrich(df, lookup, list(keys), defaults)


def normalized_lookup(df: DataFrame, column: str, lookup: DataFrame, key: str,
                      normalize: Callable[[Column], Column] = lambda c: F.upper(F.trim(c))) -> DataFrame:
    """Left join a lookup on a normalised form of ``column``.

    The lookup's columns other than ``key`` are added; ``column`` keeps its raw text.
    """
    lk = lookup.withColumnRenamed(key, "__lookup_key")
    return df.join(lk, normalize(F.col(column)) == F.col("__lookup_key"), "left").drop("__lookup_key")
