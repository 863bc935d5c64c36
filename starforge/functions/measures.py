"""Order-line amounts and flags.

Money is ``double`` and rounding is ``ceil`` in the published order of
operations, so 7% of 100 gives a discount of 8 (binary rounding), not 7.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def gross_amount(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price, as double."""
    return quantity * unit_price


def discount_amount(gross: Column, percent: Column) -> Column:
    """Smallest integer >= gross * (percent / 100), as bigint."""
    return F.ceil(gross * (percent / F.lit(100)))


def net_amount(gross: Column, discount: Column, tax: Column) -> Column:
    """(gross - discount) + tax, as double."""
    return (gross - discount) + tax


def convert_currency(amount: Column, rate: Column) -> Column:
    """Smallest integer >= amount * rate; null without a rate."""
    return F.ceil(amount * rate)


def presence_flag(c: Column) -> Column:
    """1 when the value is not null (an empty string counts), else 0."""
    return c.isNotNull().cast("int")


def membership_flag(c: Column, values: Iterable[str]) -> Column:
    """1 when the value is one of ``values``, else 0, also for null."""
    return F.when(c.isin(list(values)), F.lit(1)).otherwise(F.lit(0))
