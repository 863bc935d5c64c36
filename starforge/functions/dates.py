"""Column expressions for dates, times and calendar labels.

Parsing is strict and never fails a job, in ANSI mode or not: impossible dates
and junk give null. Times are read as wall-clock text in the session time zone,
as Spark's own ``to_timestamp`` does, but validated field by field first.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Datetime pattern letters understood by parse_timestamp, with their fixed width.
_FIELDS = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2}
# What a field counts as that a pattern lacks.
MISSING_FIELDS = {"yyyy": "1970", "MM": "01", "dd": "01", "HH": "00", "mm": "00", "ss": "00"}
# The layout that a cast to ``timestamp`` reads as it stands.
ISO_PATTERN = "yyyy-MM-dd HH:mm:ss"
_TOKEN = re.compile("|".join(sorted(_FIELDS, key=len, reverse=True)))


def parse_date(c: Column, pattern: str) -> Column:
    """Strict fixed-width date parse; null when the layout or the date is wrong.

    The layout is checked first, since Spark's own parser also takes years of more digits.
    """
    return F.when(c.rlike(_pattern_layout(pattern)[0]), F.try_to_date(c, pattern))


def _pattern_layout(pattern: str) -> tuple[str, dict[str, int]]:
    """An anchored regex for a fixed-width pattern, and the 1-based position of each field.

    'dd-MM-yyyy HH:mm' gives a regex of digits and literal separators, and
    positions {'dd': 1, 'MM': 4, 'yyyy': 7, 'HH': 12, 'mm': 15}.
    """
    parts, positions, pos, offset = ["^"], {}, 0, 1
    for m in _TOKEN.finditer(pattern):
        literal = pattern[pos:m.start()]
        parts.append(re.escape(literal) + "[0-9]{%d}" % _FIELDS[m.group()])
        offset += len(literal)
        positions[m.group()] = offset
        offset += _FIELDS[m.group()]
        pos = m.end()
    parts.append(re.escape(pattern[pos:]) + r"\z")
    return "".join(parts), positions


def parse_timestamp_with(c: Column, pattern: str) -> Column:
    """Strict fixed-width parse to ``timestamp``; impossible values give null.

    One regular-expression test checks the layout; the fields are then put in the order in
    which a cast reads them, and the cast rejects impossible dates and times.
    """
    regex, positions = _pattern_layout(pattern)
    if pattern == ISO_PATTERN:
        ordered = c
    else:
        parts = [F.substring(c, positions[name], width) if name in positions else F.lit(MISSING_FIELDS[name]) for name, width in _FIELDS.items()]
        ordered = F.format_string("%s-%s-%s %s:%s:%s", *parts)
    return F.when(c.rlike(regex), ordered).try_cast("timestamp")


def parse_timestamp(c: Column, patterns: Sequence[str]) -> Column:
    """First pattern that parses wins, else null."""
    return F.coalesce(*[parse_timestamp_with(c, p) for p in patterns])


def date_key(c: Column) -> Column:
    """Date as the integer yyyymmdd: 2025-08-01 -> 20250801; null stays null."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_name(c: Column) -> Column:
    """Full English month name: 'August'."""
    return F.date_format(c, "MMMM")


def quarter_label(quarter: Column, year: Column) -> Column:
    """'Q3-2025'; the empty string when either part is null."""
    return F.coalesce(
        F.concat(F.lit("Q"), quarter.cast("string"), F.lit("-"), year.cast("string")), F.lit("")
    )


def week_label(week: Column, year: Column) -> Column:
    """'Week31-2025' from the absolute week number, unpadded; empty if a part is null."""
    return F.coalesce(
        F.concat(F.lit("Week"), F.abs(week.cast("long")).cast("string"), F.lit("-"), year.cast("string")),
        F.lit(""),
    )


def month_start(c: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(c, "month")
