"""Structured Streaming jobs over the order-status feed.

Sources are file streams (a folder of Parquet files, or a single file
through a one-file glob); every query runs with a checkpoint in the shared
checkpoint folder, so a stopped job resumes where it left off.

Exactly-once output without a transactional table format: micro-batches
write their result into ``<log>/batch_id=<n>`` with overwrite, so a batch
replayed after a failure replaces its own earlier attempt.  The current view
is then merged on read from the log with the same max/min rules the batch
jobs use, which makes the result independent of batch sizes, of the order
events arrive in and of how often the job was restarted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import DELIVERED, RETURNED
from orderlens.model import STATUS_EVENTS_SCHEMA
from orderlens.plans import feed
from orderlens.session import read_if_written


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def single_file_glob(path: str) -> str:
    """A glob that matches exactly ``path``: stream sources take folders or globs."""
    return path[:-1] + f"[{path[-1]}]"


def run_until_caught_up(writer) -> None:
    """Start a stream writer, process everything available, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_log(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """All batches written to a log so far (empty when none)."""
    return read_if_written(spark, log, schema).drop("batch_id")


# ---- de-duplicated feed ----------------------------------------------------


def status_event_dedup(
    spark: SparkSession,
    events_path: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed with one row per event_id, however late or out of order its files land.

    Each batch goes to a folder named by its batch id, which a replay after a
    stop overwrites.  Copies are dropped within a batch before it is written,
    and across batches on reading.
    """

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["event_id"]).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    events = file_stream(spark, events_path, STATUS_EVENTS_SCHEMA, max_files_per_trigger)
    run_until_caught_up(events.writeStream.foreachBatch(log_batch).option("checkpointLocation", checkpoint))
    return read_log(spark, out_path, STATUS_EVENTS_SCHEMA).dropDuplicates(["event_id"])


# ---- hourly counts -----------------------------------------------------------


def status_event_counts_hourly(
    spark: SparkSession,
    events_path: str,
    out_path: str,
    checkpoint: str,
    allowed: dt.timedelta = dt.timedelta(hours=2),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly counts of distinct status events by status, ignoring events delivered
    more than ``allowed`` after they happened.

    Only an event's own delay decides, not when its file lands, so the counts
    come from the de-duplicated log of all events so far.
    """
    events = status_event_dedup(spark, events_path, out_path, checkpoint, max_files_per_trigger)
    return feed.hourly_status_counts(events, allowed).orderBy("window_start", "status")


# ---- status merge --------------------------------------------------------


WINNER_SCHEMA = "order_id bigint, status string, status_time timestamp, status_event_id bigint"


def order_status_stream_merge(
    spark: SparkSession,
    orders: DataFrame,
    events_path: str,
    log: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the orders table current by merging the status feed as a stream.

    Each micro-batch reduces its events to one winner per order (latest
    event_time, ties larger event_id) and logs them under its batch id.  The
    orders table is the snapshot merged with the best logged winner per
    order: a late event replaces an applied one only if it is later, and a
    redelivered event changes nothing.
    """
    events = file_stream(spark, events_path, STATUS_EVENTS_SCHEMA, max_files_per_trigger)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        winners = feed.latest_status(batch)
        winners.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    run_until_caught_up(events.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint))
    return current_orders(spark, orders, log)


def current_orders(spark: SparkSession, orders: DataFrame, log: str) -> DataFrame:
    """The orders snapshot merged with every winner logged so far."""
    logged = read_log(spark, log, WINNER_SCHEMA).withColumnRenamed("status_time", "event_time").withColumnRenamed(
        "status_event_id", "event_id"
    )
    best = feed.latest_status(logged)
    return feed.apply_status(feed.orders_with_status_columns(orders), best).drop("status_event_id")


# ---- revenue recognition -----------------------------------------------------


FIRST_EVENT_SCHEMA = "order_id bigint, kind string, event_time timestamp, event_id bigint, revenue decimal(38,2)"


def revenue_recognized_daily(
    spark: SparkSession,
    orders: DataFrame,
    order_items: DataFrame,
    events_path: str,
    log: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Book each order's line revenue on the UTC day of its first Delivered event and
    reverse it on the day of its first Returned event, from the streamed feed.

    Micro-batches log the earliest Delivered and Returned event per order they
    see, joined to the revenue of that order's lines; a booking is the earliest logged one per order and kind, so a late
    event that happened earlier moves the booking instead of adding a second
    one, and replays never book twice.
    """
    events = file_stream(spark, events_path, STATUS_EVENTS_SCHEMA, max_files_per_trigger)

    def log_firsts(batch: DataFrame, batch_id: int) -> None:
        firsts = (
            feed.first_event_of(batch, DELIVERED)
            .withColumn("kind", F.lit("delivered"))
            .unionByName(feed.first_event_of(batch, RETURNED).withColumn("kind", F.lit("returned")))
        )
        lines = order_items.join(firsts.select("order_id").distinct(), "order_id", "left_semi")
        booked = firsts.join(feed.order_line_revenue(lines), "order_id", "left")
        booked = booked.withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)"))
        booked.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    run_until_caught_up(events.writeStream.foreachBatch(log_firsts).option("checkpointLocation", checkpoint))
    logged = read_log(spark, log, FIRST_EVENT_SCHEMA)
    earliest = logged.groupBy("order_id", "kind").agg(F.min(F.struct("event_time", "event_id", "revenue")).alias("_f"))
    from orderlens.functions.columns import utc_date
    from orderlens.operators.relations import unique_orders

    known = earliest.join(unique_orders(orders).select("order_id"), "order_id", "left_semi")
    bookings = known.select(
        "order_id",
        "kind",
        utc_date(F.col("_f.event_time")).alias("day"),
        F.col("_f.revenue").alias("revenue"),
    )
    return feed.daily_recognition(bookings)
