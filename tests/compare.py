"""Helpers that run the DuckDB statements and compare rows with Spark's."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEED_TABLES = ["order_item_feed", "product_feed", "customer_feed", "brand_feed", "category_feed", "calendar_feed"]

# Columns holding the run's clock time; they differ between any two runs.
CLOCK_COLUMNS = {"ingest_timestamp", "processed_time", "_ingested_at", "ingested_at"}


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 feed exports."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(feed_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feed_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(v):
    """Sort key that ignores float noise below six significant digits."""
    if isinstance(v, float):
        return ("f", "nan" if math.isnan(v) else f"{v:.6g}")
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("n", "") if v is None else ("v", str(v))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def normalized(names: list[str], rows, keep: list[str]) -> list[tuple]:
    idx = [names.index(c) for c in keep]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=_coarse)


def diff_rows(spark_names, spark_rows, duck_names, duck_rows) -> str | None:
    """None when both engines return the same multiset of rows (clock columns aside).

    Floats match within a relative 1e-9, since sums of doubles depend on the
    order in which partitions are added.
    """
    if list(spark_names) != list(duck_names):
        return f"columns differ: spark={list(spark_names)} duckdb={list(duck_names)}"
    keep = [c for c in spark_names if c not in CLOCK_COLUMNS]
    a = normalized(spark_names, [tuple(r) for r in spark_rows], keep)
    b = normalized(duck_names, duck_rows, keep)
    if len(a) != len(b):
        return f"{len(a)} vs {len(b)} rows"
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    if not bad:
        return None
    return f"{len(bad)} of {len(a)} rows differ; first: spark {bad[0][0]} duckdb {bad[0][1]}"
