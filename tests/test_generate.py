"""Generated stand-in data: exact agreement with a plain Python re-computation of
the same hashed draws, independence from partitioning, and the shop's mixes."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from orderlens.model import read_table
from orderlens.operators import generate


def draw(seed, tag, key):
    return int(hashlib.md5(f"{seed}:{tag}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def pick(u, choices):
    cumulative = 0.0
    for value, weight in choices[:-1]:
        cumulative += weight
        if u < cumulative:
            return value
    return choices[-1][0]


def test_orders_match_python_draws(spark, sf0001):
    customers = read_table(spark, sf0001, "customers")
    got = {r["order_id"]: tuple(r) for r in generate.generate_orders(customers, attempts=500, seed=7).collect()}
    signups = {}
    for r in customers.collect():
        if r["customer_id"] is not None and r["signup_date"] is not None:
            signups[r["customer_id"]] = max(signups.get(r["customer_id"], r["signup_date"]), r["signup_date"])
    ids = sorted(signups)
    expected = {}
    for k in range(1, 501):
        cid = ids[int(draw(7, "customer", k) * len(ids))]
        day = signups[cid] + dt.timedelta(days=int(draw(7, "days", k) * 800) + 1)
        if day <= dt.date(2025, 11, 30):
            expected[k] = (k, cid, day, pick(draw(7, "status", k), generate.STATUS_WEIGHTS))
    assert got == expected


def test_items_match_python_draws_and_partitioning(spark, sf0001):
    orders = read_table(spark, sf0001, "shop_orders")
    products = read_table(spark, sf0001, "products")
    one = generate.generate_order_items(orders.repartition(1), products.repartition(1), seed=3)
    four = generate.generate_order_items(orders.repartition(4), products.repartition(3), seed=3)
    rows = sorted(tuple(r) for r in one.collect())
    assert rows == sorted(tuple(r) for r in four.collect())
    priced = sorted((r["product_id"], r["price"]) for r in products.collect() if r["price"] is not None)
    expected = []
    for oid in sorted({r["order_id"] for r in orders.collect()}):
        n = pick(draw(3, "lines", oid), generate.LINES_PER_ORDER_WEIGHTS)
        for p in range(n):
            lid = oid * 5 + p
            pid, price = priced[int(draw(3, "product", lid) * len(priced))]
            qty = pick(draw(3, "quantity", lid), generate.QUANTITY_WEIGHTS)
            factor = pick(draw(3, "discount", lid), generate.PRICE_FACTOR_WEIGHTS)
            expected.append((lid, oid, pid, qty, (price * factor).quantize(Decimal("0.01"), ROUND_HALF_UP)))
    assert rows == sorted(expected)


def test_mixes_follow_the_weights(spark, sf001):
    customers = read_table(spark, sf001, "customers")
    orders = generate.generate_orders(customers, attempts=20000, seed=42)
    shares = {r["status"]: r["count"] for r in orders.groupBy("status").count().collect()}
    total = sum(shares.values())
    assert total >= 10000
    for status, weight in generate.STATUS_WEIGHTS:
        assert abs(shares[status] / total - weight) < 0.015
    items = generate.generate_order_items(orders, read_table(spark, sf001, "products"), seed=42)
    per_order = items.groupBy("order_id").count()
    mean = per_order.agg(F.avg("count")).collect()[0][0]
    assert abs(mean - 2.1) < 0.05
    qty = Counter(r["quantity"] for r in items.select("quantity").collect())
    n = sum(qty.values())
    for value, weight in generate.QUANTITY_WEIGHTS:
        assert abs(qty[value] / n - weight) < 0.015
    assert items.where(F.col("unit_price").isNull() | F.col("product_id").isNull()).count() == 0


def stored_products(spark, count: int = 64):
    """A made-up catalogue: two categories, one of them also in another spelling, and one product without any."""
    rows = [(i, f"Thing {'ABC'[i % 3]}", ("Toys", " toys", "Tools")[i % 3], Decimal(10 + i)) for i in range(1, count)]
    return spark.createDataFrame([*rows, (count, "Odd", None, Decimal(5))], "product_id bigint, product_name string, category string, price decimal(12,2)")


def stored_customers(spark):
    return spark.createDataFrame([("Italy",), ("Italy",), ("italy ",), ("Spain",), (None,), ("",), ("UK",)], "country string")


def test_customers_match_python_draws(spark):
    rows = generate.generate_customers(stored_customers(spark), n=300).orderBy("customer_id").collect()
    assert [r["customer_id"] for r in rows] == list(range(1, 301))
    first = dt.date.fromisoformat(str(generate.FIRST_SIGNUP))
    for r in rows:
        k = r["customer_id"]
        assert r["customer_name"] == f"Customer_{k:04d}"
        countries = ("Italy", "Spain", "UK")
        assert r["country"] == countries[int(draw(42, "country", k) * len(countries))]
        assert r["segment"] == pick(draw(42, "segment", k), generate.SEGMENT_WEIGHTS)
        shift = int(draw(42, "signup", k) * (generate.SIGNUP_SPREAD_DAYS + 1))
        assert r["signup_date"] == first + dt.timedelta(days=shift)


def test_every_stored_product_gets_a_stand_in(spark):
    rows = generate.generate_products(stored_products(spark, 3000)).collect()
    assert sorted(r["product_id"] for r in rows) == list(range(1, 3001))
    assert len({r["product_name"] for r in rows}) == 3000
    assert {r["category"] for r in rows} == {"Toys", "Tools", None}
    for r in rows:
        assert (5 if r["category"] is None else 11) <= r["price"] <= 3009
        assert Decimal("0.39") <= r["cost"] / r["price"] <= Decimal("0.71")
