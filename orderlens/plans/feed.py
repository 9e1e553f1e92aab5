"""The order-status change feed: de-duplication, lateness, transitions, merges.

Events are keyed by event_id (redelivered copies are identical), carry the
time the change happened (event_time) and the time the feed delivered it
(received_at).  Per-order steps aggregate by order_id (combined map-side
before the shuffle) or take each event's predecessor with
``previous_in_group``, which spreads an order with very many events over
several tasks instead of windowing all of them in one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import DELIVERED, RETURNED, line_revenue, month_key, utc_date
from orderlens.operators.ranking import previous_in_group
from orderlens.operators.relations import unique_lines, unique_orders

MICROS_PER_DAY = 86_400_000_000


def unique_events(events: DataFrame) -> DataFrame:
    """One row per event_id (copies are identical)."""
    return events.dropDuplicates(["event_id"])


def _delay_micros() -> F.Column:
    return F.unix_micros("received_at") - F.unix_micros("event_time")


def late_status_events(events: DataFrame, allowed: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """Distinct events delivered more than ``allowed`` after they happened."""
    allowed_micros = int(allowed.total_seconds() * 1_000_000)
    return (
        unique_events(events)
        .where(_delay_micros() > F.lit(allowed_micros))
        .select(
            "event_id",
            "order_id",
            "status",
            "event_time",
            "received_at",
            F.floor(_delay_micros() / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        )
        .orderBy("event_id")
    )


def status_transitions(events: DataFrame) -> DataFrame:
    """How orders move between statuses: (from_status, to_status) with the number of
    events and of distinct orders.  An order's first event comes from null."""
    steps = _status_steps(events).select("order_id", "from_status", F.col("status").alias("to_status"))
    return (
        steps.groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("transitions"), F.countDistinct("order_id").cast("bigint").alias("orders"))
        .orderBy(F.col("from_status").asc_nulls_first(), "to_status")
    )


def _status_steps(events: DataFrame) -> DataFrame:
    """Distinct events with a status, each with ``from_status``: the status of the
    order's previous such event in (event_time, event_id) order (null first)."""
    with_status = unique_events(events).where(F.col("status").isNotNull())
    return previous_in_group(with_status, "order_id", ["event_time", "event_id"], "status", name="from_status")


# The delivery lifecycle in order: an order is shipped, then delivered, then
# possibly returned.  A cancellation ends an order that was never delivered.
LIFECYCLE = ("Shipped", "Delivered", "Returned")
CANCELLED = "Cancelled"


def status_feed_gaps(events: DataFrame) -> DataFrame:
    """Events that break the delivery lifecycle, as a fulfilment audit.

    Each distinct event with a status is compared with the order's previous
    status in the feed.  ``skipped``: the order jumped ahead past a step
    (Delivered with no Shipped before it, Returned straight after Shipped);
    ``missing_steps`` lists the steps passed over.  ``backwards``: the order
    went back to an earlier step, was cancelled after delivery, or moved on
    after a cancellation.  Repeats of the same status and statuses outside
    the lifecycle are not gaps.  Output: order_id, event_id, event_time,
    from_status, to_status, gap, missing_steps, ordered by order_id,
    event_time, event_id.
    """
    steps = _status_steps(events)
    # Position in the lifecycle: 0 before the first event, 1..3 for its steps.
    def position(col: str) -> F.Column:
        pos = F.when(F.col(col).isNull(), F.lit(0))
        for i, status in enumerate(LIFECYCLE, start=1):
            pos = pos.when(F.col(col) == F.lit(status), F.lit(i))
        return pos

    before, after = position("from_status"), position("status")
    cancelled_from = F.col("from_status") == F.lit(CANCELLED)
    skipped = after.isNotNull() & before.isNotNull() & (after > before + 1)
    backwards = (
        (after.isNotNull() & before.isNotNull() & (after < before))
        | ((F.col("status") == F.lit(CANCELLED)) & before.isNotNull() & (before >= 2))
        | (after.isNotNull() & cancelled_from)
    )
    passed_over = F.array(*[F.lit(s) for s in LIFECYCLE])
    missing = F.array_join(F.slice(passed_over, before + 1, after - before - 1), ", ")
    return (
        steps.where(skipped | backwards)
        .select(
            "order_id",
            "event_id",
            "event_time",
            "from_status",
            F.col("status").alias("to_status"),
            F.when(skipped, F.lit("skipped")).otherwise(F.lit("backwards")).alias("gap"),
            F.when(skipped, missing).alias("missing_steps"),
        )
        .orderBy("order_id", "event_time", "event_id")
    )


def first_event_of(events: DataFrame, status: str) -> DataFrame:
    """Per order: the earliest event with exactly ``status`` (ties: smaller event_id),
    as (order_id, event_id, event_time)."""
    firsts = (
        events.where(F.col("status") == F.lit(status))
        .groupBy("order_id")
        .agg(F.min(F.struct("event_time", "event_id")).alias("_first"))
    )
    return firsts.select("order_id", F.col("_first.event_id").alias("event_id"), F.col("_first.event_time").alias("event_time"))


def order_fulfilment_times(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Per order month: orders delivered (by the feed), and the mean and largest days
    from the order date (midnight UTC) to the first Delivered event."""
    delivered = first_event_of(unique_events(events), DELIVERED)
    dated = unique_orders(orders).where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    days = (F.unix_micros("event_time") - F.unix_date("order_date").cast("bigint") * F.lit(MICROS_PER_DAY)) / F.lit(
        float(MICROS_PER_DAY)
    )
    return (
        dated.join(delivered, "order_id")
        .select(month_key("order_date").alias("month"), days.alias("days"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
            F.avg("days").alias("avg_days"),
            F.max("days").alias("max_days"),
        )
        .orderBy("month")
    )


def latest_status(events: DataFrame) -> DataFrame:
    """Per order: the winning event (latest event_time, ties: larger event_id) among
    events with a status, as (order_id, status, status_time, status_event_id)."""
    winners = (
        events.where(F.col("status").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct("event_time", "event_id", "status")).alias("_w"))
    )
    return winners.select(
        "order_id",
        F.col("_w.status").alias("status"),
        F.col("_w.event_time").alias("status_time"),
        F.col("_w.event_id").alias("status_event_id"),
    )


def apply_status(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Merge per-order winning events into an orders table that carries
    status_time and status_event_id; a winner replaces the current status only
    when it is later (event_time, then event_id).  Applying the same winners
    again, or in any order, gives the same table."""
    w = winners.select(
        "order_id",
        F.col("status").alias("_new_status"),
        F.col("status_time").alias("_new_time"),
        F.col("status_event_id").alias("_new_id"),
    )
    merged = current.join(w, "order_id", "left")
    newer = F.col("_new_time").isNotNull() & (
        F.col("status_time").isNull()
        | (F.struct(F.col("_new_time"), F.col("_new_id")) > F.struct(F.col("status_time"), F.col("status_event_id")))
    )
    return merged.select(
        "order_id",
        "customer_id",
        "order_date",
        F.when(newer, F.col("_new_status")).otherwise(F.col("status")).alias("status"),
        F.when(newer, F.col("_new_time")).otherwise(F.col("status_time")).alias("status_time"),
        F.when(newer, F.col("_new_id")).otherwise(F.col("status_event_id")).alias("status_event_id"),
    )


def orders_with_status_columns(orders: DataFrame) -> DataFrame:
    """The orders snapshot (distinct orders) with empty status_time and status_event_id."""
    return unique_orders(orders).select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        F.lit(None).cast("timestamp").alias("status_time"),
        F.lit(None).cast("bigint").alias("status_event_id"),
    )


def order_status_merge(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Each distinct order with its latest known status from the feed, or its snapshot
    status when the feed has none; events of unknown orders change nothing.
    Repeated events need no step of their own: the latest one is the same."""
    merged = apply_status(orders_with_status_columns(orders), latest_status(events))
    return merged.drop("status_event_id")


def unknown_order_events(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Events whose order_id is not in the orders snapshot (set aside by merges)."""
    return unique_events(events).join(unique_orders(orders).select("order_id"), "order_id", "left_anti")


def order_line_revenue(order_items: DataFrame) -> DataFrame:
    """Per order with lines: the sum of its lines' revenue (null factors add nothing)."""
    return (
        unique_lines(order_items)
        .groupBy("order_id")
        .agg(F.coalesce(F.sum(line_revenue()), F.lit(0)).alias("revenue"))
    )


def recognized_bookings(events: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """One booking per order and kind: its first Delivered event books the order's
    revenue on that UTC day and its first Returned event books it again as a return."""
    known = unique_events(events).join(unique_orders(orders).select("order_id"), "order_id", "left_semi")
    revenue = order_line_revenue(order_items)
    delivered = first_event_of(known, DELIVERED).withColumn("kind", F.lit("delivered"))
    returned = first_event_of(known, RETURNED).withColumn("kind", F.lit("returned"))
    return (
        delivered.unionByName(returned)
        .join(revenue, "order_id", "left")
        .select(
            "order_id",
            "kind",
            utc_date("event_time").alias("day"),
            F.coalesce(F.col("revenue"), F.lit(0)).alias("revenue"),
        )
    )


def daily_recognition(bookings: DataFrame) -> DataFrame:
    """Per UTC day: orders delivered and returned and the revenue booked for each."""
    is_d = F.col("kind") == "delivered"
    is_r = F.col("kind") == "returned"
    return (
        bookings.groupBy("day")
        .agg(
            F.count_if(is_d).cast("bigint").alias("orders_delivered"),
            F.count_if(is_r).cast("bigint").alias("orders_returned"),
            F.coalesce(F.sum(F.when(is_d, F.col("revenue"))), F.lit(0)).cast("decimal(38,2)").alias("revenue_delivered"),
            F.coalesce(F.sum(F.when(is_r, F.col("revenue"))), F.lit(0)).cast("decimal(38,2)").alias("revenue_returned"),
        )
        .orderBy("day")
    )


def revenue_recognized_daily(events: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Revenue recognized on the day an order is delivered and reversed on the day it
    is returned, from the status feed."""
    return daily_recognition(recognized_bookings(events, orders, order_items))


def hourly_status_counts(events: DataFrame, allowed: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """Distinct events with a status delivered within ``allowed``, per whole UTC hour
    of event_time and status."""
    from orderlens.functions.columns import utc_hour_start

    allowed_micros = int(allowed.total_seconds() * 1_000_000)
    return (
        unique_events(events)
        .where(F.col("status").isNotNull() & (_delay_micros() <= F.lit(allowed_micros)))
        .groupBy(utc_hour_start("event_time").alias("window_start"), "status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"))
        .orderBy("window_start", "status")
    )
