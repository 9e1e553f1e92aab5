"""Streaming jobs: their final result equals the batch statement over the whole
feed, whatever the batch sizes and however often the job is restarted."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.model import LANDING_LINES_SCHEMA, STATUS_EVENTS_SCHEMA, read_table
from orderlens.plans import feed
from orderlens.session import job_folder
from orderlens.sources import landing
from orderlens.streaming import alerts
from orderlens.streaming import feed as streams
from orderlens.streaming import landing as landing_stream
from orderlens.streaming import reference_sql
from tests.compare import assert_same, duckdb_rows, spark_rows

STREAM_JOBS = ["status_event_dedup", "status_event_counts_hourly", "order_status_stream_merge", "revenue_recognized_daily", "stuck_order_alerts"]


def split_feed(spark, folder, parts_dir, parts=4):
    """Write the feed as ``parts`` files in arrival order (received_at)."""
    events = read_table(spark, folder, "order_status_events").toPandas().sort_values(["received_at", "event_id"])
    size = -(-len(events) // parts)
    paths = []
    for i in range(parts):
        chunk = events.iloc[i * size : (i + 1) * size]
        path = os.path.join(parts_dir, f"part-{i:03d}.parquet")
        chunk.to_parquet(path, index=False, coerce_timestamps="us")
        paths.append(path)
    return paths


def test_stream_merge_resumes_over_split_feed(spark, sf0001, scratch_dir):
    stage = os.path.join(scratch_dir, "feed_parts")
    live = os.path.join(scratch_dir, "feed_live")
    os.makedirs(stage)
    os.makedirs(live)
    parts = split_feed(spark, sf0001, stage, parts=4)
    orders = read_table(spark, sf0001, "shop_orders")
    log, ck = os.path.join(scratch_dir, "merge_log"), os.path.join(scratch_dir, "merge_ck")
    # first run sees two files, one per micro-batch
    for p in parts[:2]:
        os.link(p, os.path.join(live, os.path.basename(p)))
    streams.order_status_stream_merge(spark, orders, live, log, ck, max_files_per_trigger=1)
    # the job stops; more files land; a restart picks up only the new ones
    for p in parts[2:]:
        os.link(p, os.path.join(live, os.path.basename(p)))
    result = streams.order_status_stream_merge(spark, orders, live, log, ck, max_files_per_trigger=1)
    # a third run with nothing new changes nothing
    again = streams.order_status_stream_merge(spark, orders, live, log, ck, max_files_per_trigger=1)
    expected = feed.order_status_merge(orders, read_table(spark, sf0001, "order_status_events"))
    assert_same(spark_rows(result), spark_rows(expected))
    assert_same(spark_rows(again), spark_rows(expected))
    assert len(os.listdir(log)) == 4


def test_stream_dedup_and_hourly_over_split_feed(spark, sf0001, scratch_dir):
    stage = os.path.join(scratch_dir, "feed_parts2")
    os.makedirs(stage)
    split_feed(spark, sf0001, stage, parts=3)
    events = read_table(spark, sf0001, "order_status_events")
    dedup = streams.status_event_dedup(
        spark, stage, os.path.join(scratch_dir, "dedup_out"), os.path.join(scratch_dir, "dedup_ck"), max_files_per_trigger=1
    )
    assert_same(spark_rows(dedup), spark_rows(events.distinct()))
    hourly = streams.status_event_counts_hourly(
        spark, stage, os.path.join(scratch_dir, "hourly_out"), os.path.join(scratch_dir, "hourly_ck"), max_files_per_trigger=1
    )
    assert_same(spark_rows(hourly), spark_rows(feed.hourly_status_counts(events)))
    assert hourly.groupBy("window_start", "status").count().where(F.col("count") > 1).count() == 0


def test_events_that_land_late_are_kept(spark, scratch_dir):
    """Files that land in reverse time order, with a restart between them, give the batch result."""
    day = dt.datetime(2025, 3, 1, 12)
    folder = f"{scratch_dir}/late-files"
    schema = STATUS_EVENTS_SCHEMA
    made_up = [[(2, 20, "Delivered", day, day), (2, 20, "Delivered", day, day)], [(1, 10, "Shipped", day - dt.timedelta(days=9), day - dt.timedelta(days=9))], [(2, 20, "Delivered", day, day)]]
    for rows in made_up:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        unique = streams.status_event_dedup(spark, folder, f"{scratch_dir}/late-log", f"{scratch_dir}/late-checkpoint")
    assert sorted(r["event_id"] for r in unique.collect()) == [1, 2]
    hourly = streams.status_event_counts_hourly(spark, folder, f"{scratch_dir}/late-log", f"{scratch_dir}/late-checkpoint")
    assert [(r["status"], r["events"]) for r in hourly.collect()] == [("Shipped", 1), ("Delivered", 1)]


def test_alerts_do_not_depend_on_batches_or_restarts(spark, sf0001, scratch_dir):
    live, parts = f"{scratch_dir}/alert-files", f"{scratch_dir}/alert-parts"
    os.makedirs(live)
    os.makedirs(parts)
    for path in split_feed(spark, sf0001, parts, parts=4):
        os.link(path, os.path.join(live, os.path.basename(path)))
        found = alerts.stuck_order_alerts(spark, live, f"{scratch_dir}/alerts", f"{scratch_dir}/alerts-checkpoint", max_files_per_trigger=1)
    assert_same(spark_rows(found), duckdb_rows(sf0001, reference_sql("stuck_order_alerts")))
    assert found.count() == found.select("order_id").distinct().count() > 0


def test_which_orders_are_stuck(spark, scratch_dir):
    """Made-up orders: one arrives at the last moment, one too late, one never; two are still in time at the end."""
    start = dt.datetime(2025, 3, 1, 12)

    def event(key, order, status, day, received=None):
        return key, order, status, start + dt.timedelta(days=day), start + dt.timedelta(days=day if received is None else received)

    rows = [event(i, i, "Shipped", 0) for i in (1, 2, 3)] + [event(4, 4, "Cancelled", -1), event(5, 4, "Shipped", 0)]
    rows += [event(6, 1, "Delivered", 7), event(7, 2, "Delivered", 5, 8), event(8, 5, "Shipped", 1, 9), event(9, 6, "Shipped", 3), event(10, 7, "Shipped", 3.5)]
    rows += [event(11, 5, "Delivered", 9.5), event(12, 9, None, 10)]
    spark.createDataFrame(rows, STATUS_EVENTS_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/stuck-files")
    found = alerts.stuck_order_alerts(spark, f"{scratch_dir}/stuck-files", f"{scratch_dir}/stuck", f"{scratch_dir}/stuck-checkpoint")
    due = {r["order_id"]: r["alert_at"].replace(tzinfo=None) for r in found.select("order_id", F.col("alert_at").cast("timestamp_ntz").alias("alert_at")).collect()}
    assert due == {2: start + dt.timedelta(days=7), 3: start + dt.timedelta(days=7), 5: start + dt.timedelta(days=9), 6: start + dt.timedelta(days=10)}


def test_alerts_wait_for_all_events_of_a_moment(spark, scratch_dir):
    """Made-up orders: files end at a deadline, and the next file begins with an arrival at that very moment."""
    start, folder = dt.datetime(2025, 3, 1, 12), f"{scratch_dir}/moment-files"
    due = start + dt.timedelta(days=7)
    found = []
    for rows in (
        [(1, 1, "Shipped", start, start), (2, 2, "Shipped", start, start), (3, 3, "Shipped", due, due)],
        [(4, 1, "Delivered", due, due), (5, 4, "Shipped", start, due)],
        [(6, 3, "Delivered", due, due + dt.timedelta(microseconds=1)), (7, 2, "Shipped", due, due + dt.timedelta(days=30))],
    ):
        spark.createDataFrame(rows, STATUS_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        raised = alerts.stuck_order_alerts(spark, folder, f"{scratch_dir}/moment", f"{scratch_dir}/moment-checkpoint")
        found.append(sorted(r["order_id"] for r in raised.collect()))
    assert found == [[1, 2], [2, 4], [2, 4]]


def test_lines_without_a_header_are_quarantined_until_it_arrives(spark, scratch_dir):
    folder, root = os.path.join(scratch_dir, "drops"), os.path.join(scratch_dir, "drops_out")
    file = "drop/customers/late.csv"  # made up for the test
    lines = [(2, file, 2, "1,Ann,DE,Consumer,2024-01-02"), (3, file, 3, "x"), (4, "drop/products/none.csv", 2, "y")]

    def ingest(rows):
        spark.createDataFrame(rows, LANDING_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        return {r["target"]: tuple(r)[1:] for r in landing_stream.landing_stream_ingest(spark, folder, root, f"{root}_ck").collect()}

    found = ingest(lines)
    assert (found["customers"], found["products"], found["orders"]) == ((1, 1, 0, 2), (1, 1, 0, 1), (0, 0, 0, 0))
    header = [(1, file, 1, landing.HEADERS["customers"])]
    found = ingest(header)
    assert (found["customers"], found["products"]) == ((1, 0, 1, 1), (1, 1, 0, 1))
    batch = landing.quarantine(landing.classify_lines(spark.createDataFrame(lines + header, LANDING_LINES_SCHEMA)))
    assert_same(spark_rows(landing_stream.quarantine_output(spark, root)), spark_rows(batch))


def test_a_replaced_table_is_read_anew(spark, scratch_dir):
    source = os.path.join(scratch_dir, "replaced")
    table = f"{source}/order_status_events.parquet"
    spark.range(1).write.parquet(table)
    first = job_folder(spark, "job", source, "order_status_events")
    spark.range(1).write.mode("append").parquet(table)
    assert job_folder(spark, "job", source, "order_status_events") == first
    spark.range(1).write.mode("overwrite").parquet(table)
    assert job_folder(spark, "job", source, "order_status_events") != first
