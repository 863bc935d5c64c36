"""Column expressions that read numbers out of dirty text.

Bad text always yields null, never a failed job, whether or not ANSI mode is on:
values are validated with a regular expression before a ``try_cast``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional spaces, optional sign, digits, optional point and digits, optional
# spaces. Group 1 is the whole part.
INTEGER_TEXT = r"^ *([+-]?[0-9]+)(\.[0-9]*)? *\z"

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction such as '.12'. No exponent, no thousands separator.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def to_integer(c: Column) -> Column:
    """Whole part of an integer-like text as int; null when it does not match.

    ' 12 ' -> 12, '12.5' -> 12, '-1.0' -> -1, '01' -> 1, '1e2' -> null.
    """
    return F.when(c.rlike(INTEGER_TEXT), F.regexp_extract(c, INTEGER_TEXT, 1).try_cast("int"))


def to_decimal(c: Column, dtype: str = "double") -> Column:
    """Surrounding spaces ignored, read as a plain decimal number, else null."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(dtype))


def delete_chars(c: Column, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(c, chars, "")


def keep_numeric_chars(c: Column) -> Column:
    """Keep only digits, points and minus signs."""
    return F.regexp_replace(c, r"[^0-9.\-]", "")


def strip_unit(c: Column, unit: str) -> Column:
    """Delete every occurrence of ``unit`` (case-sensitive), then read the integer."""
    return to_integer(F.replace(c, F.lit(unit), F.lit("")))


def decimal_comma(c: Column, dtype: str = "float") -> Column:
    """Every comma becomes a point, then read as a number: '12,5' -> 12.5, '1,200.5' -> null."""
    return to_decimal(F.translate(c, ",", "."), dtype)


def strip_currency(c: Column, symbols: str = "$") -> Column:
    """Delete the currency symbols, then read the decimal: '$10.50' -> 10.5."""
    return to_decimal(delete_chars(c, symbols))


def strip_percent(c: Column) -> Column:
    """Delete every '%', then read the decimal: '21%' -> 21.0 (percent points)."""
    return to_decimal(delete_chars(c, "%"))


def keep_numeric(c: Column) -> Column:
    """Keep digits, points and minus signs, then read the decimal: 'tax 5' -> 5.0."""
    return to_decimal(keep_numeric_chars(c))


def number_words(c: Column, words: Mapping[str, int]) -> Column:
    """Exact number words first (for example 'Two' -> 2), otherwise ``to_integer``."""
    expr = to_integer(c)
    for word, value in reversed(list(words.items())):
        expr = F.when(c == F.lit(word), F.lit(value)).otherwise(expr)
    return expr


def absolute_value(c: Column) -> Column:
    """Absolute value that cannot overflow: the one unrepresentable int gives null."""
    return F.abs(c.cast("long")).try_cast("int")


def absolute_or_default(c: Column, default: int = 0) -> Column:
    """Sign dropped; null becomes ``default`` (rating counts)."""
    return F.coalesce(absolute_value(c), F.lit(default))
