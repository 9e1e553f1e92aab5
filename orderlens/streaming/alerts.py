"""Alerts for orders that were shipped and do not arrive, raised while the feed is read.

Each batch of the feed is reduced to a row per order: its first Shipped event and
the first event that ended it.  These rows are logged, and with them the time at
which the latest event was received, which is the feed's clock.  An order whose
deadline the clock passed during a batch, without an end, gives one of the
batch's alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.model import STATUS_EVENTS_SCHEMA
from orderlens.plans.feed import LIFECYCLE
from orderlens.session import read_if_written
from orderlens.streaming.feed import file_stream, read_log, run_until_caught_up

SHIPPED = LIFECYCLE[0]
ENDS = ("Delivered", "Cancelled", "Returned")
ALERTS = "order_id bigint, shipped_at timestamp, alert_at timestamp"
_ORDERS = (
    "order_id bigint, shipped struct<received_at: timestamp, event_id: bigint, event_time: timestamp>, "
    "ended_at timestamp, latest timestamp, batch_id bigint"
)


def _per_order(events: DataFrame) -> DataFrame:
    """Per order its Shipped event and its end that were received first, and when its latest event was received."""
    return events.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == SHIPPED, F.struct("received_at", "event_id", "event_time"))).alias("shipped"),
        F.min(F.when(F.col("status").isin(*ENDS), F.col("received_at"))).alias("ended_at"),
        F.max("received_at").alias("latest"),
    )


def _with_deadline(orders: DataFrame, limit: dt.timedelta) -> DataFrame:
    in_time = F.timestamp_micros(F.unix_micros("shipped.event_time") + limit // dt.timedelta(microseconds=1))
    return orders.where("shipped IS NOT NULL").withColumn("alert_at", F.greatest(in_time, "shipped.received_at"))


def _late(orders: DataFrame, limit: dt.timedelta) -> DataFrame:
    """The alerts of all orders in the log ``orders`` without an end by their deadline, whether it has passed or not."""
    merged = orders.groupBy("order_id").agg(F.min("shipped").alias("shipped"), F.min("ended_at").alias("ended_at"))
    late = _with_deadline(merged, limit).where("ended_at IS NULL OR ended_at > alert_at")
    return late.select("order_id", F.col("shipped.event_time").alias("shipped_at"), "alert_at")


def stuck_order_alerts(
    spark: SparkSession,
    events_path: str,
    log: str,
    checkpoint: str,
    limit: dt.timedelta = dt.timedelta(days=7),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One row per order that had not arrived ``limit`` after it was shipped: order_id, shipped_at, alert_at.

    The clock starts with the Shipped event received first.  An order is not
    late if a Delivered, Cancelled or Returned event was received by alert_at;
    one that comes later does not withdraw the alert.  Files must come in the
    order of received_at.  Each batch logs its alerts in a folder named by its
    id, so a restart repeats and loses none.
    """
    orders_log = f"{log}_orders"

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        _per_order(batch).write.mode("overwrite").parquet(f"{orders_log}/batch_id={batch_id}")
        orders = read_if_written(spark, orders_log, _ORDERS)
        latest = F.unix_micros("latest")
        before, now = orders.agg(F.max(F.when(F.col("batch_id") < batch_id, latest)), F.max(latest)).first()
        # More events of the clock's very last moment may follow: deadlines at that moment wait for the next batch.
        passed = F.unix_micros("alert_at") < F.lit(now)
        if before is not None:
            passed &= F.unix_micros("alert_at") >= F.lit(before)
            orders = orders.join(_with_deadline(orders, limit).where(passed).select("order_id").distinct(), "order_id", "left_semi")
        _late(orders, limit).where(passed).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    events = file_stream(spark, events_path, STATUS_EVENTS_SCHEMA, max_files_per_trigger)
    run_until_caught_up(events.writeStream.foreachBatch(log_batch).option("checkpointLocation", checkpoint))
    orders = read_if_written(spark, orders_log, _ORDERS)
    last = orders.agg(F.max(F.unix_micros("latest"))).first()[0]
    return read_log(spark, log, ALERTS).unionByName(_late(orders, limit).where(F.unix_micros("alert_at") == F.lit(last)))
