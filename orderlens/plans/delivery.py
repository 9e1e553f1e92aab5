"""How long shipped orders take to arrive, and what buyers had last experienced when they ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import DELIVERED, month_key, utc_date
from orderlens.operators.ranking import latest_before
from orderlens.operators.relations import splittable, unique_orders, with_single_row
from orderlens.plans.feed import LIFECYCLE

SHIPPED = LIFECYCLE[0]
ENDS = ("Delivered", "Cancelled", "Returned")
_DAY = 86_400_000_000


def delivery_time_curve(events: DataFrame) -> DataFrame:
    """The share of each month's shipped orders that arrived within so many days.

    A product-limit estimate: an order counts as long as it was watched, from
    its first Shipped event to its first end after that or to the latest event
    in the feed.  Orders still on their way, cancelled or returned therefore
    make the share neither better nor worse after they drop out.  Columns:
    month, days, at_risk, delivered, delivered_share.
    """
    known = events.where(F.col("status").isin(SHIPPED, *ENDS)).repartition("order_id")
    shipped = known.where(F.col("status") == SHIPPED).groupBy("order_id").agg(F.min("event_time").alias("shipped"))
    # At equal times a delivery comes first: false sorts before true.
    end = F.min(F.struct("event_time", (F.col("status") != DELIVERED).alias("other")))
    ends = known.where(F.col("status").isin(*ENDS)).join(shipped, "order_id").where("event_time >= shipped").groupBy("order_id").agg(end.alias("end"))
    watched = with_single_row(shipped.join(ends, "order_id", "left"), events.agg(F.max("event_time").alias("last")))
    until = F.unix_micros(F.coalesce("end.event_time", "last"))
    days = F.floor((until - F.unix_micros("shipped")) / _DAY).cast("int")
    counts = watched.groupBy(month_key(utc_date("shipped")).alias("month"), days.alias("days")).agg(
        F.count(F.lit(1)).alias("watched"), F.count_if(~F.col("end.other")).alias("delivered")
    )
    # One row per month and day: both windows stay small however many orders there are.
    month = Window.partitionBy("month")
    at_risk = F.sum("watched").over(month.orderBy("days").rowsBetween(0, Window.unboundedFollowing))
    rows = counts.withColumn("at_risk", at_risk).where("delivered > 0")
    still_open = F.product(1 - F.col("delivered") / F.col("at_risk")).over(month.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("month", "days", "at_risk", "delivered", (1 - still_open).alias("delivered_share"))


def status_at_purchase(orders: DataFrame, events: DataFrame) -> DataFrame:
    """For every order, the latest status event of any of its buyer's orders from before its day began.

    Columns: order_id, customer_id, order_date, last_order_id, last_status,
    last_event_time; the last three are null where there is no such event.
    Events and order days of a buyer are put on one time line, which may spread
    over many tasks.
    """
    placed = unique_orders(orders).select("order_id", "customer_id", "order_date")
    event = F.struct("order_id", "status", "event_time").alias("event")
    happened = (
        events.where(F.col("status").isNotNull())
        .distinct()
        .join(splittable(placed.select("order_id", "customer_id")), "order_id")
        .select("customer_id", F.unix_micros("event_time").alias("at"), F.lit(1).alias("turn"), "event_id", event)
    )
    # Days since 1970 in microseconds: midnight in UTC, whatever the session's time zone.
    days = placed.where(F.col("order_date").isNotNull()).select("customer_id", (F.unix_date("order_date").cast("bigint") * _DAY).alias("at")).distinct()
    line = happened.unionByName(days.withColumns({"turn": F.lit(0), "event_id": F.lit(0).cast("bigint")}), allowMissingColumns=True)
    known = latest_before(line, "customer_id", ["at", "turn", "event_id"], "event", name="last").where("turn = 0 AND last IS NOT NULL")
    known = known.select("customer_id", F.date_from_unix_date((F.col("at") / _DAY).cast("int")).alias("order_date"), "last")
    return placed.join(known, ["customer_id", "order_date"], "left").select(
        "order_id",
        "customer_id",
        "order_date",
        F.col("last.order_id").alias("last_order_id"),
        F.col("last.status").alias("last_status"),
        F.col("last.event_time").alias("last_event_time"),
    )
