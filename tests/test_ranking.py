"""Distributed ranking operators against brute force on small made-up tables,
including a key holding most rows, ties and nulls."""

from __future__ import annotations

import random
from decimal import Decimal

from orderlens.operators.ranking import previous_in_group, rank_desc, rank_within, row_index, top_per_group


def test_previous_in_group_with_a_hot_key(spark):
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        key = 3 if i % 3 else rng.randint(1, 50)  # key 3 holds two thirds of the rows
        rows.append((key, rng.randint(0, 400), i, i * 10))
    df = spark.createDataFrame(rows, "k bigint, d int, id bigint, v bigint")
    got = {r["id"]: r["previous"] for r in previous_in_group(df, "k", ["d", "id"], "v", ranges=7).collect()}
    expected = {}
    by_key = {}
    for k, d, i, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        expected[i] = by_key.get(k)
        by_key[k] = v
    assert got == expected


def test_rank_desc_matches_sql_rank(spark):
    rng = random.Random(2)
    values = [Decimal(rng.choice([5, 7, 7, 9, 12, 12, 12, 30])) for _ in range(500)] + [None] * 7
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v decimal(10,2)")
    got = {r["id"]: r["rank"] for r in rank_desc(df, "v", ranges=5).collect()}
    for i, v in enumerate(values):
        if v is None:
            assert got[i] == 1 + sum(1 for w in values if w is not None)
        else:
            assert got[i] == 1 + sum(1 for w in values if w is not None and w > v)


def test_row_index_is_dense_and_ordered(spark):
    keys = random.Random(3).sample(range(10**12), 400)
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = {r["k"]: r["row_index"] for r in row_index(df, "k", ranges=6).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_top_per_group_keeps_ties(spark):
    df = spark.createDataFrame(
        [("a", 10), ("a", 9), ("a", 9), ("a", 1), ("b", 5), (None, 3)], "g string, m int"
    )
    got = sorted((r["g"] or "", r["m"], r["rank"]) for r in top_per_group(df, ["g"], "m", 2).collect())
    assert got == [("", 3, 1), ("a", 9, 2), ("a", 9, 2), ("a", 10, 1), ("b", 5, 1)]


def test_rank_within_a_hot_group_matches_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for i in range(2000):
        group = "hot" if i % 3 else rng.choice(["a", "b", None])  # "hot" holds two thirds of the rows
        value = None if i % 97 == 0 else Decimal(rng.randint(0, 60))
        rows.append((i, group, value))
    df = spark.createDataFrame(rows, "id bigint, g string, v decimal(10,2)")
    got = {r["id"]: r["rank"] for r in rank_within(df, ["g"], "v", ranges=9).collect()}
    assert len(got) == len(rows)
    for i, g, v in rows:
        peers = [w for _, h, w in rows if h == g]
        non_null = [w for w in peers if w is not None]
        larger = len(non_null) if v is None else sum(1 for w in non_null if w > v)
        assert got[i] == 1 + larger, (i, g, v)
