"""Lifecycle gaps in the status feed against a brute-force walk over small
made-up events, including an order with most of the events, redelivered
copies, null and unknown statuses."""

from __future__ import annotations

import datetime as dt
import random

from orderlens.plans.feed import status_feed_gaps, status_transitions

LIFECYCLE = ["Shipped", "Delivered", "Returned"]


def brute_force_gaps(rows):
    by_order = {}
    for r in set(rows):
        if r[2] is not None:
            by_order.setdefault(r[1], []).append(r)
    gaps = []
    for order_id, events in by_order.items():
        previous = None
        for event_id, _, status, event_time in sorted(events, key=lambda e: (e[3], e[0])):
            before = 0 if previous is None else (LIFECYCLE.index(previous) + 1 if previous in LIFECYCLE else None)
            after = LIFECYCLE.index(status) + 1 if status in LIFECYCLE else None
            gap = missing = None
            if before is not None and after is not None and after > before + 1:
                gap, missing = "skipped", ", ".join(LIFECYCLE[before : after - 1])
            elif (
                (before is not None and after is not None and after < before)
                or (status == "Cancelled" and before is not None and before >= 2)
                or (after is not None and previous == "Cancelled")
            ):
                gap = "backwards"
            if gap:
                gaps.append((order_id, event_id, previous, status, gap, missing))
            previous = status
    return sorted(gaps)


def make_events(n=1500, seed=7):
    rng = random.Random(seed)
    start = dt.datetime(2025, 1, 1)
    statuses = LIFECYCLE + ["Cancelled", "delivered", None]
    rows = []
    for event_id in range(n):
        order_id = 1 if rng.random() < 0.4 else rng.randint(2, 120)  # order 1 holds ~40% of events
        rows.append((event_id, order_id, rng.choice(statuses), start + dt.timedelta(minutes=rng.randint(0, 500))))
    rows += rng.sample(rows, 60)  # redelivered copies
    return rows


def test_gaps_match_brute_force(spark):
    rows = make_events()
    df = spark.createDataFrame(rows, "event_id bigint, order_id bigint, status string, event_time timestamp")
    got = sorted(
        (r["order_id"], r["event_id"], r["from_status"], r["to_status"], r["gap"], r["missing_steps"])
        for r in status_feed_gaps(df).collect()
    )
    assert got == brute_force_gaps(rows)
    assert {g[4] for g in got} == {"skipped", "backwards"}


def test_transitions_count_every_step_once(spark):
    rows = make_events(seed=11)
    df = spark.createDataFrame(rows, "event_id bigint, order_id bigint, status string, event_time timestamp")
    got = {(r["from_status"], r["to_status"]): r["transitions"] for r in status_transitions(df).collect()}
    expected = {}
    by_order = {}
    for r in sorted(set(rows), key=lambda e: (e[1], e[3], e[0])):
        if r[2] is None:
            continue
        step = (by_order.get(r[1]), r[2])
        expected[step] = expected.get(step, 0) + 1
        by_order[r[1]] = r[2]
    assert got == expected
