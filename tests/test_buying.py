"""Shared buyers, purchase sequences and level shifts against plain counts and made-up series."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.model import SCHEMAS, ShopTables, read_shop_tables
from orderlens.operators.relations import product_lines
from orderlens.plans import buying, shifts


@pytest.mark.parametrize("span", [(None, None), ("2024-02", "2024-05")])
def test_overlap_is_close_to_exact_counts(spark, sf001, span):
    t = read_shop_tables(spark, sf001)
    buyers = defaultdict(set)
    lines = product_lines(t).select("category", F.date_format("order_date", "yyyy-MM").alias("month"), "customer_id").distinct()
    for r in lines.where("category IS NOT NULL AND month IS NOT NULL").collect():
        if (span[0] or "") <= r["month"] <= (span[1] or "9"):
            buyers[r["category"]].add(r["customer_id"])
    found = {(r[0], r[1]): r[2:] for r in buying.buyer_overlap(buying.buyer_summaries(t), *span).collect()}
    assert set(found) == set(itertools.combinations(sorted(buyers), 2))
    for (a, b), (of_a, of_b, both) in found.items():
        a, b = buyers[a], buyers[b]
        assert abs(of_a - len(a)) <= 0.05 * len(a) and abs(of_b - len(b)) <= 0.05 * len(b)
        assert abs(both - len(a & b)) <= 0.05 * len(a | b)


def _shop(spark, purchases: list[tuple]) -> ShopTables:
    """Delivered orders of one line each: (customer, day, product)."""
    orders = [(i, c, None if d is None else dt.date(2024, 1, 1) + dt.timedelta(days=d), "Delivered") for i, (c, d, _) in enumerate(purchases)]
    lines = [(i, i, p, None, None) for i, (_, _, p) in enumerate(purchases)]
    rows = {"customers": [], "products": [], "shop_orders": orders, "order_items": lines}
    return ShopTables(*[spark.createDataFrame(rows[n], SCHEMAS[n]) for n in rows])


def _follows(days: dict, sequence: tuple) -> bool:
    at = -1
    for product in sequence:
        later = [d for d in sorted(days) if d > at and product in days[d]]
        if not later:
            return False
        at = later[0]
    return True


def test_sequences_equal_brute_force(spark):
    draw = random.Random(3)
    purchases = [(c, draw.randrange(6), draw.choice([1, 1, 2, 3, 4, 50 + c])) for c in range(30) for _ in range(draw.randrange(1, 7))]
    purchases += [(99, d, p) for d in range(6) for p in (1, 2, 3, 4)] + [(100, None, 1)]
    found = buying.purchase_sequences(_shop(spark, purchases), min_buyers=4, min_share=0.0)
    found = {tuple(r["products"]): r["buyers"] for r in found.collect()}
    history = defaultdict(lambda: defaultdict(set))
    for c, d, p in purchases:
        if d is not None:
            history[c][d].add(p)
    expected = {}
    for size in range(2, 7):
        for sequence in itertools.product((1, 2, 3, 4), repeat=size):
            count = sum(_follows(days, sequence) for days in history.values())
            if count >= 4:
                expected[sequence] = count
    assert found == expected and any(len(s) > 2 for s in found)


def test_sequences_without_enough_buyers(spark):
    assert buying.purchase_sequences(_shop(spark, [(1, 1, 1), (1, 2, 2)])).count() == 0


def test_shifts_are_found_where_they_are_and_nowhere_else():
    draw = np.random.default_rng(12)
    for _ in range(200):
        steady = draw.uniform(0.75, 1.25, 365)
        steady[draw.integers(365)] *= 10
        assert shifts.find_shifts(steady) == []
        day, factor = int(draw.integers(56, 365 - 56)), draw.choice([0.5, 2.0])
        moved = draw.uniform(0.75, 1.25, 365) * np.where(np.arange(365) < day, 1.0, factor)
        (found,) = shifts.find_shifts(moved)
        assert abs(found - day) <= 7


def test_levels_of_stored_sales_add_up(spark, sf001):
    t = read_shop_tables(spark, sf001)
    rows = shifts.revenue_level_shifts(t).orderBy("category", "shift_day").collect()
    for a, b in itertools.pairwise(rows):
        if a["category"] == b["category"]:
            assert a["level_after"] == b["level_before"] and a["shift_day"] < b["shift_day"]
