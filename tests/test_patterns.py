"""Queries without an exact answer: estimates checked against exact values, models by held-out metrics."""

from __future__ import annotations

import math
import os

import pytest

from compare import data_dir, duckdb_rows
from starforge.plans import patterns
from starforge.plans.reference_sql import FACT_ORDER_ITEMS_SQL


def _dir(scale: str) -> str:
    return os.path.join(data_dir(), scale)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_customers_within_five_percent(spark, scale):
    got = {r.transaction_date: (r.approx_customers, r.line_count)
           for r in patterns.run_approx_distinct_customers_daily(spark, _dir(scale)).collect()}
    _, exact = duckdb_rows(_dir(scale), f"WITH f AS ({FACT_ORDER_ITEMS_SQL}) SELECT transaction_date, "
                                        "count(DISTINCT customer_id), count(*) FROM f "
                                        "WHERE transaction_date IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for day, customers, lines in exact:
        approx, n = got[day]
        assert n == lines
        assert abs(approx - customers) <= 0.05 * customers


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quantiles_within_rank_band(spark, scale):
    got = {r.channel: r for r in patterns.run_approx_line_value_quantiles(spark, _dir(scale)).collect()}
    _, groups = duckdb_rows(_dir(scale), f"WITH f AS ({FACT_ORDER_ITEMS_SQL}) SELECT channel, "
                                         "list(net_amount_inr ORDER BY net_amount_inr) FROM f "
                                         "WHERE net_amount_inr IS NOT NULL GROUP BY 1")
    assert len(got) == len(groups)
    for channel, values in groups:
        n, row = len(values), got[channel]
        assert row.line_count == n
        for q, v in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
            low = values[max(1, math.floor((q - 0.01) * n)) - 1]
            high = values[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert low <= v <= high and v in set(values)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_top_products_complete_and_close(spark, scale):
    got = {r.product_id: r.est_lines for r in patterns.run_approx_top_products(spark, _dir(scale)).collect()}
    _, counts = duckdb_rows(_dir(scale), f"WITH f AS ({FACT_ORDER_ITEMS_SQL}) SELECT product_id, count(*) "
                                         "FROM f WHERE product_id IS NOT NULL GROUP BY 1")
    n = sum(c for _, c in counts)
    exact = dict(counts)
    assert {p for p, c in counts if c >= 0.01 * n} <= set(got)
    for product, estimate in got.items():
        assert exact[product] >= 0.009 * n
        assert abs(estimate - exact[product]) <= 0.001 * n
