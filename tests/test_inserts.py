"""All-or-none inserts into stored tables, on rows that are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from orderlens import jobs
from orderlens.model import SCHEMAS, SHOP_TABLES
from orderlens.sources import inserts

DAY = dt.date(2024, 5, 1)


def _tables(spark, customers=(), products=(), orders=(), lines=()) -> dict:
    rows = dict(zip(SHOP_TABLES, (customers, products, orders, lines), strict=True))
    return {name: spark.createDataFrame(list(rows[name]), SCHEMAS[name]) for name in SHOP_TABLES}


def _customer(key, name="Ann"):
    return key, name, "Spain", "Consumer", DAY


def _line(key, order, product):
    return key, order, product, 1, Decimal("2.00")


@pytest.fixture
def base(spark):
    product = (1, "Cup", "Home", Decimal("2.00"), Decimal("1.00"))
    return _tables(spark, [_customer(1), _customer(1), _customer(2)], [product], [(1, 1, DAY, "Delivered")], [_line(1, 1, 1)])


@pytest.fixture
def incoming(spark):
    return _tables(
        spark,
        # Stored already, twice; stored key; new, twice; two versions, one with a null; a null.
        [_customer(1), _customer(1), _customer(2, "Eve"), _customer(3), _customer(3), _customer(4), _customer(4, None), _customer(5, None)],
        [],
        # Parents: inserted, stored, rejected, none at all.
        [(2, 3, DAY, "Shipped"), (3, 2, DAY, "Shipped"), (4, 4, DAY, "Shipped"), (5, 99, DAY, "Shipped")],
        [_line(2, 2, 1), _line(3, 4, 1), _line(4, 1, 77), _line(1, 1, 1)],
    )


def _counts(result) -> dict:
    return {r["table_name"]: (r["rows_parsed"], r["duplicates"], r["rejected"], r["inserted"]) for r in result.collect()}


def test_rules_and_second_run(spark, base, incoming):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = _counts(inserts.insert_new_rows(spark, incoming, base, root))
    assert first == {"customers": (8, 3, 4, 1), "products": (0, 0, 0, 0), "shop_orders": (4, 0, 2, 2), "order_items": (4, 1, 2, 1)}
    stored = inserts.stored_tables(spark, base, root)
    assert {n: t.count() for n, t in stored.items()} == {"customers": 4, "products": 1, "shop_orders": 3, "order_items": 2}
    rules = {(r["table_name"], r["rule"]): r["count"] for r in inserts.rejected_rows(spark, root).groupBy("table_name", "rule").count().collect()}
    assert rules == {
        ("customers", "stored_key"): 1,
        ("customers", "conflicting_rows"): 1,
        ("customers", "null_column"): 2,
        ("shop_orders", "missing_parent"): 2,
        ("order_items", "missing_parent"): 2,
    }
    again = _counts(inserts.insert_new_rows(spark, incoming, base, root))
    assert all(n[3] == 0 for n in again.values())
    assert inserts.stored_tables(spark, base, root)["customers"].count() == 4


def test_a_stop_before_the_end_changes_nothing(spark, base, incoming, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def stop(*_):
        raise KeyboardInterrupt

    before = inserts.committed_loads
    seen = []
    monkeypatch.setattr(inserts, "committed_loads", lambda *a: seen.append(1) or (before(*a) if len(seen) == 1 else stop()))
    with pytest.raises(KeyboardInterrupt):
        inserts.insert_new_rows(spark, incoming, base, root)
    monkeypatch.undo()
    assert any(name.startswith("load-") for name in os.listdir(root))
    assert {n: t.count() for n, t in inserts.stored_tables(spark, base, root).items()} == {n: t.count() for n, t in base.items()}
    assert _counts(inserts.insert_new_rows(spark, incoming, base, root))["customers"][3] == 1


def test_stored_drops_add_up(spark, sf001):
    for r in jobs.landing_to_warehouse(spark, sf001).collect():
        assert r["inserted"] == r["rows_parsed"] - r["duplicates"] - r["rejected"] and r["rows_parsed"] > 0
