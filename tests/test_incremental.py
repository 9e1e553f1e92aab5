"""Incremental loads: the landing stream and the monthly revenue batches."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.model import ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, ShopTables, read_table
from orderlens.plans import sales
from orderlens.sources import landing
from orderlens.streaming import incremental
from orderlens.streaming import landing as landing_stream
from tests.compare import assert_same, spark_rows


def test_landing_stream_equals_batch_ingest_after_restart(spark, sf0001, scratch_dir):
    lines = read_table(spark, sf0001, "landing_lines")
    stage, live = os.path.join(scratch_dir, "land_parts"), os.path.join(scratch_dir, "land_live")
    os.makedirs(live)
    # five parts in line_id order, so a file's lines (header included) are spread over batches
    lines.withColumn("part", F.ntile(5).over(Window.orderBy("line_id"))).write.partitionBy("part").parquet(stage)
    parts = sorted(os.listdir(stage))
    parts = [p for p in parts if p.startswith("part=")]
    root, ck = os.path.join(scratch_dir, "land_out"), os.path.join(scratch_dir, "land_ck")

    def land(part):
        src = os.path.join(stage, part)
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(live, f"{part}-{f}"))

    # parts arrive in reverse order: data lines come before their file's header
    for part in reversed(parts[2:]):
        land(part)
    landing_stream.landing_stream_ingest(spark, live, root, ck, max_files_per_trigger=1)
    for part in reversed(parts[:2]):
        land(part)
    summary = landing_stream.landing_stream_ingest(spark, live, root, ck, max_files_per_trigger=1)
    classified = landing.classify_lines(lines)
    for target in landing.TARGETS:
        got = Counter(tuple(r) for r in landing_stream.typed_output(spark, root, target).collect())
        want = Counter(tuple(r) for r in landing.typed_table(classified, target).collect())
        assert got == want, target
    got_q = Counter(tuple(r) for r in landing_stream.quarantine_output(spark, root).collect())
    want_q = Counter(tuple(r) for r in landing.quarantine(classified).collect())
    assert got_q == want_q
    rows = {r["target"]: r for r in summary.collect()}
    assert set(rows) == set(landing.TARGETS)
    assert sum(r["rows_loaded"] for r in rows.values()) == sum(
        landing.typed_table(classified, t).count() for t in landing.TARGETS
    )


def test_incremental_batches_equal_full_report(spark, scratch_dir):
    d = dt.date(2024, 3, 1)
    # made-up orders and lines; batch 0 brings lines before their orders
    orders = [(1, 9, d, "Delivered"), (2, 9, dt.date(2024, 4, 2), "Delivered"), (3, 9, None, "Delivered"), (4, 9, d, "Shipped")]
    items = [
        (10, 1, 5, 2, Decimal("1.50")),
        (11, 1, 6, 1, Decimal("2.00")),
        (12, 2, 5, None, Decimal("9.00")),
        (13, 3, 5, 1, Decimal("4.00")),
        (14, 4, 5, 1, Decimal("7.00")),
        (15, 2, 6, 3, Decimal("1.00")),
    ]
    batches = [
        ([], [items[0], items[1]]),
        ([orders[0], orders[3]], [items[4]]),
        ([orders[1], orders[0]], [items[2], items[0]]),  # repeats of rows from earlier batches
        ([orders[2]], [items[3], items[5]]),
    ]
    root = os.path.join(scratch_dir, "incremental")
    for i, (o, it) in enumerate(batches):
        assert incremental.apply_batch(
            spark, root, i, spark.createDataFrame(o, ORDERS_SCHEMA), spark.createDataFrame(it, ORDER_ITEMS_SCHEMA)
        )
    # a restart offers batch 2 again: it is skipped
    assert not incremental.apply_batch(
        spark, root, 2, spark.createDataFrame(batches[2][0], ORDERS_SCHEMA), spark.createDataFrame(batches[2][1], ORDER_ITEMS_SCHEMA)
    )
    all_orders = spark.createDataFrame(orders, ORDERS_SCHEMA)
    all_items = spark.createDataFrame(items, ORDER_ITEMS_SCHEMA)
    # the monthly report reads orders and lines only
    expected = sales.monthly_revenue(ShopTables(customers=None, products=None, orders=all_orders, order_items=all_items))
    assert_same(spark_rows(incremental.monthly_revenue(spark, root)), spark_rows(expected), ordered=True)
    assert [tuple(r) for r in incremental.monthly_revenue(spark, root).collect()] == [
        (None, 1, Decimal("4.00")),
        ("2024-03", 1, Decimal("5.00")),
        ("2024-04", 1, Decimal("3.00")),
    ]


def test_incremental_keeps_small_partitions_apart_before_rows_are_compared(spark, scratch_dir):
    root = os.path.join(scratch_dir, "inc_partitions")
    day = dt.date(2024, 3, 1)
    orders = spark.createDataFrame([(i, 1, day, "Delivered") for i in range(40)], ORDERS_SCHEMA)
    lines = spark.createDataFrame([(i, i, 1, 1, Decimal("2.00")) for i in range(40)], ORDER_ITEMS_SCHEMA)
    incremental.apply_batch(spark, root, 1, orders, lines)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for rows in (incremental.stored_orders(spark, root), incremental.stored_lines(spark, root)):
        assert rows.count() == 40
        assert rows.rdd.getNumPartitions() == parts
