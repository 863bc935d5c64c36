"""Column expressions that repair text fields.

Every function maps Column to Column and stays a native Spark expression, so it
runs inside whole-stage code generation. Null in gives null out unless stated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_text(c: Column) -> Column:
    """Strip space characters (U+0020 only) from both ends; tabs stay."""
    return F.trim(c)


def upper_code(c: Column) -> Column:
    """Upper-case a code without trimming it."""
    return F.upper(c)


def lower_code(c: Column) -> Column:
    """Trim surrounding spaces, then lower-case (coupon codes)."""
    return F.lower(F.trim(c))


def capitalize_first(c: Column) -> Column:
    """First character upper-case, the rest lower-case: 'sATURDAY' -> 'Saturday'."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def replace_values(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole values that equal a key exactly (case-sensitive).

    Anything not in the mapping, null included, passes through unchanged. Used for
    long category codes, material misspellings and channel labels.
    """
    if not mapping:
        return c
    items = list(mapping.items())
    expr = F.when(c == F.lit(items[0][0]), F.lit(items[0][1]))
    for key, value in items[1:]:
        expr = expr.when(c == F.lit(key), F.lit(value))
    return expr.otherwise(c)


def coalesce_default(c: Column, default: str) -> Column:
    """Null becomes ``default``."""
    return F.coalesce(c, F.lit(default))
