"""What cleaning found and what remains: figures of the bronze and silver tables of one refresh."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.quality import duplicate_key_summary
from .silver import with_parsed_date

# Bronze table behind each silver table.
CLEANED_FROM = {
    "slv_brands": "brz_brand",
    "slv_category": "brz_category",
    "slv_products": "brz_products",
    "slv_customers": "brz_customers",
    "slv_calendar": "brz_calendar",
    "slv_order_items": "brz_order_items",
}

# Rows that a check counts, beside the row count of every table.
COUNTED_ROWS: dict[str, dict[str, Callable[[], Column]]] = {
    "slv_customers": {
        "null_ids": lambda: F.col("customer_id").isNull(),
        "null_phones": lambda: F.col("customer_id").isNotNull() & F.col("phone").isNull(),
    },
    "slv_products": {"negative_ratings": lambda: F.col("rating_count") < 0},
}

# Keys that cleaning leaves on one row each.
KEYS = {"slv_category": ["category_code"], "slv_calendar": ["date"], "slv_order_items": ["order_id", "item_seq"]}


def _figures(df: DataFrame, table: str, side: str) -> DataFrame:
    """(table_name, check_name, side, figure) rows of one table, nulls in keys being equal."""
    checks = {"row_count": F.count(F.lit(1))} | {name: F.count_if(rows()) for name, rows in COUNTED_ROWS.get(table, {}).items()}
    named = lambda values: F.inline(F.array(*[F.struct(F.lit(name).alias("check_name"), value.alias("figure")) for name, value in values.items()]))
    found = df.agg(*[value.alias(name) for name, value in checks.items()]).select(named({name: F.col(name) for name in checks}))
    if table in KEYS:
        repeated = duplicate_key_summary(df, KEYS[table]).select(named({"repeated_keys": F.col("repeated_keys")}))
        found = found.unionByName(repeated)
    return found.select(F.lit(table).alias("table_name"), "check_name", F.lit(side).alias("side"), "figure")


def cleaning_figures(table: Callable[[str], DataFrame]) -> DataFrame:
    """One row per silver table and check: its figure on the bronze table and on the silver table.

    ``table`` gives the stored table of a name. Keys are compared as they stand in each
    table; only the calendar's date texts are read as dates first.
    """
    parts = []
    for cleaned, raw in CLEANED_FROM.items():
        before = with_parsed_date(table(raw)) if cleaned == "slv_calendar" else table(raw)
        parts += [_figures(before, cleaned, "before"), _figures(table(cleaned), cleaned, "after")]
    figure = lambda side: F.max(F.when(F.col("side") == side, F.col("figure")))
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "check_name").agg(
        figure("before").alias("before_cleaning"), figure("after").alias("after_cleaning"))
