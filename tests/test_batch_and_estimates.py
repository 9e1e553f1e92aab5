"""Jobs that write tables, run given SQL or estimate, against exact counts from DuckDB."""

from __future__ import annotations

from collections import Counter

import pytest

from orderlens import jobs
from orderlens.plans import batch
from tests.compare import assert_same, duckdb_rows, spark_rows

DELIVERED_LINES = """
    SELECT strftime(o.order_date, '%Y-%m') AS month, o.order_id, o.customer_id, i.product_id, i.quantity, i.quantity * i.unit_price AS revenue
    FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM shop_orders) o USING (order_id)
    WHERE o.status = 'Delivered'
"""


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_given_sql_runs_over_the_shop_tables(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    assert_same(spark_rows(jobs.sql_over_tables(spark, folder)), duckdb_rows(folder, batch.SAMPLE_SQL))


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_estimated_buyers_are_near_the_exact_count(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    exact = dict(duckdb_rows(folder, f"SELECT month, COUNT(DISTINCT customer_id) FROM ({DELIVERED_LINES}) GROUP BY 1")[1])
    found = dict(map(tuple, jobs.approx_monthly_buyers(spark, folder).collect()))
    assert found.keys() == exact.keys()
    assert all(abs(found[m] - n) <= 0.1 * n for m, n in exact.items())


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_products_with_a_large_share_of_units_are_found(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    units = dict(duckdb_rows(folder, f"SELECT product_id, SUM(quantity) FROM ({DELIVERED_LINES}) WHERE quantity IS NOT NULL GROUP BY 1")[1])
    total = sum(units.values())
    found = dict(map(tuple, jobs.approx_top_products(spark, folder).collect()))
    assert {p for p, n in units.items() if n >= 0.02 * total} <= found.keys()
    assert all(units[p] >= 0.015 * total and abs(n - units[p]) <= 0.005 * total for p, n in found.items())


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_order_value_quantiles_are_near_their_rank(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    orders = duckdb_rows(folder, f"SELECT month, COALESCE(SUM(revenue), 0) FROM ({DELIVERED_LINES}) GROUP BY month, order_id")[1]
    found = jobs.approx_order_value_quantiles(spark, folder).collect()
    assert {r["month"]: r["orders"] for r in found} == Counter(month for month, _ in orders)
    for r in found:
        values = [v for month, v in orders if month == r["month"]]
        for share, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert sum(x <= v for x in values) >= (share - 0.01) * len(values)
            assert sum(x < v for x in values) <= (share + 0.01) * len(values)
