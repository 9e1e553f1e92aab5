"""Where orders stood over time, read from the status change feed.

Events with the same order and time count as one (the largest event_id), so
redelivered copies need no step of their own.  Neighbouring rows of an order
are compared with ``previous_in_group``, which spreads an order with very many
events over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import utc_date
from orderlens.operators.ranking import previous_in_group
from orderlens.operators.relations import unique_orders
from orderlens.plans.feed import LIFECYCLE, order_line_revenue

SHIPPED = LIFECYCLE[0]


def order_status_history(events: DataFrame) -> DataFrame:
    """The periods in which an order kept one status: order_id, status, valid_from, valid_to.

    A period begins with the order's first event and with every event whose
    status differs from the one before; it ends where the next one begins
    (null for the last).  Events without a status are ignored.
    """
    moments = (
        events.where(F.col("status").isNotNull())
        .groupBy("order_id", F.col("event_time").alias("valid_from"))
        .agg(F.max_by("status", "event_id").alias("status"))
    )
    steps = previous_in_group(moments, "order_id", ["valid_from"], "status", name="before")
    periods = steps.where(~F.col("before").eqNullSafe(F.col("status"))).select(
        "order_id", "status", "valid_from", (-F.unix_micros("valid_from")).alias("_latest_first")
    )
    return previous_in_group(periods, "order_id", ["_latest_first"], "valid_from", name="valid_to").select(
        "order_id", "status", "valid_from", "valid_to"
    )


def orders_under_way_daily(events: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders shipped but not yet delivered at the end of each UTC day, with their value.

    An order is under way while its latest event says exactly ``Shipped``.
    One row per day from the first event's to the last one's: day,
    orders_under_way, value_under_way, and how many orders entered and left
    (``cleared``) that state since the day before.
    """
    at_day_end = (
        events.where(F.col("status").isNotNull())
        .join(unique_orders(orders).select("order_id"), "order_id", "left_semi")
        .groupBy("order_id", utc_date("event_time").alias("day"))
        .agg(F.max_by("status", F.struct("event_time", "event_id")).alias("status"))
    )
    steps = previous_in_group(at_day_end, "order_id", ["day"], "status", name="before").withColumns(
        {"now": F.col("status") == SHIPPED, "earlier": F.coalesce(F.col("before") == SHIPPED, F.lit(False))}
    )
    revenue = F.coalesce(F.col("revenue"), F.lit(0))
    moves = (
        steps.where(F.col("now") != F.col("earlier"))
        .join(order_line_revenue(order_items), "order_id", "left")
        .groupBy("day")
        .agg(
            F.count_if("now").alias("entered"),
            F.count_if("earlier").alias("cleared"),
            F.sum(F.when(F.col("now"), revenue).otherwise(-revenue)).alias("value"),
        )
    )
    span = steps.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(moves, "day", "left")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day, however many orders
    entered, cleared = (F.coalesce(F.col(c), F.lit(0)) for c in ("entered", "cleared"))
    return days.select(
        "day",
        F.sum(entered - cleared).over(so_far).cast("bigint").alias("orders_under_way"),
        F.coalesce(F.sum("value").over(so_far), F.lit(0)).cast("decimal(38,2)").alias("value_under_way"),
        entered.cast("bigint").alias("entered"),
        cleared.cast("bigint").alias("cleared"),
    )
