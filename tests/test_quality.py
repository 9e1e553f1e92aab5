"""Integrity checks: agreement with SQL, and injected faults on a small table set."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlens import jobs
from orderlens.model import CUSTOMERS_SCHEMA, ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA
from orderlens.operators import reference_sql
from tests.compare import assert_same, duckdb_rows, spark_rows


@pytest.mark.parametrize("name", ["check_primary_keys", "check_not_null", "check_foreign_keys"])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_check_matches_sql(spark, request, name, dataset):
    folder = request.getfixturevalue(dataset)
    result = getattr(jobs, name)(spark, folder)
    assert_same(spark_rows(result), duckdb_rows(folder, reference_sql(name)), ordered=True)


def small_tables(spark):
    d = dt.date(2024, 1, 5)
    customers = [(1, "C1", "DE", "Consumer", d), (2, "C2", "FR", "Business", d)]
    products = [(1, "Lamp", "Home", Decimal("10.00"), Decimal("4.00")), (2, "Atlas", "Books", Decimal("5.00"), Decimal("2.00"))]
    orders = [(10, 1, d, "Delivered"), (11, 2, d, "Returned")]
    items = [(100, 10, 1, 1, Decimal("10.00")), (101, 10, 2, 2, Decimal("5.00")), (102, 11, 2, 1, Decimal("5.00"))]
    return {
        "customers": customers,
        "products": products,
        "shop_orders": orders,
        "order_items": items,
    }


SCHEMAS = {
    "customers": CUSTOMERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "shop_orders": ORDERS_SCHEMA,
    "order_items": ORDER_ITEMS_SCHEMA,
}


def frames(spark, rows):
    return {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}


def violations(df):
    return {(r["table_name"], r["column_name"]): r["violations"] for r in df.collect()}
