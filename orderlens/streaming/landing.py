"""Streaming ingest of CSV drops that land as lines, into typed tables and a quarantine.

A file's data lines can only be judged once its header (line 1) is known,
and a stream may deliver them in any batch.  Each micro-batch therefore:

1. logs the header verdicts of files whose line 1 it holds;
2. judges its own lines whose file header is known by now, plus the lines
   held back earlier whose header arrived in this batch;
3. holds back its lines whose header has not arrived yet.

A header arrives in exactly one batch, so every line is judged exactly once.
All writes go to ``.../batch_id=<n>`` folders with overwrite, so a batch
replayed after a failure replaces its own output and the stream checkpoint
records progress: a restart neither loses nor repeats lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.model import LANDING_LINES_SCHEMA
from orderlens.session import read_if_written
from orderlens.sources import landing
from orderlens.streaming.feed import file_stream, read_log, run_until_caught_up

HEADER_SCHEMA = "file_name string, header_ok boolean"
LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"
QUARANTINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string, reason string"


def _typed_schema(target: str) -> str:
    kinds = {"long": "bigint", "int": "int", "text": "string", "date": "date", "money": "decimal(12,2)"}
    return ", ".join(f"{f.name} {kinds[f.kind]}" for f in landing.TARGETS[target])


def _before(spark: SparkSession, log: str, schema: str, batch_id: int) -> DataFrame:
    return read_if_written(spark, log, f"{schema}, batch_id int").where(F.col("batch_id") < batch_id).drop("batch_id")


def ingest_batch(spark: SparkSession, root: str, lines: DataFrame, batch_id: int) -> None:
    """Judge one micro-batch of landing lines (see the module description)."""
    part = f"batch_id={batch_id}"
    lines = lines.select(*LANDING_LINES_SCHEMA.fieldNames())
    new_headers = landing.judge_headers(lines)
    new_headers.write.mode("overwrite").parquet(f"{root}/headers/{part}")
    known = _before(spark, f"{root}/headers", HEADER_SCHEMA, batch_id).unionByName(
        spark.read.parquet(f"{root}/headers/{part}")
    )
    target = F.regexp_extract(F.col("file_name"), r"^drop/([^/]+)/[^/]+\.csv$", 1)
    needs_header = target.isin(*landing.TARGETS)
    held_before = _before(spark, f"{root}/pending", LINE_SCHEMA, batch_id)
    released = held_before.join(new_headers.select("file_name"), "file_name", "left_semi")
    ready_now = (
        lines.where(needs_header)
        .join(known.select("file_name"), "file_name", "left_semi")
        .unionByName(lines.where(~needs_header))
    )
    waiting = lines.where(needs_header).join(known.select("file_name"), "file_name", "left_anti")
    waiting.write.mode("overwrite").parquet(f"{root}/pending/{part}")
    classified = landing.classify_lines(ready_now.unionByName(released), header_verdicts=known).cache()
    for name in landing.TARGETS:
        landing.typed_table(classified, name).write.mode("overwrite").parquet(f"{root}/tables/{name}/{part}")
    landing.quarantine(classified).write.mode("overwrite").parquet(f"{root}/quarantine/{part}")
    classified.unpersist()


def landing_stream_ingest(
    spark: SparkSession, lines_path: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest landing lines as a stream; returns one row per target folder with
    files, files_rejected, rows_loaded and lines_quarantined."""
    stream = file_stream(spark, lines_path, LANDING_LINES_SCHEMA, max_files_per_trigger)
    run_until_caught_up(
        stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(spark, root, df, bid)).option(
            "checkpointLocation", checkpoint
        )
    )
    return ingest_summary(spark, root)


def typed_output(spark: SparkSession, root: str, target: str) -> DataFrame:
    """The typed table of one target as loaded so far."""
    return read_log(spark, f"{root}/tables/{target}", _typed_schema(target))


def held_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of files whose header has not arrived so far."""
    headers = read_log(spark, f"{root}/headers", HEADER_SCHEMA)
    return read_log(spark, f"{root}/pending", LINE_SCHEMA).join(headers, "file_name", "left_anti").select("line_id", "file_name", "line_no", "line")


def quarantine_output(spark: SparkSession, root: str) -> DataFrame:
    """All rejected lines; a file without a header counts as rejected until its header arrives."""
    rejected = read_log(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
    return rejected.unionByName(held_lines(spark, root).withColumn("reason", F.lit("bad_header")))


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    target = F.regexp_extract(F.col("file_name"), r"^drop/([^/]+)/[^/]+\.csv$", 1)
    headers = read_log(spark, f"{root}/headers", HEADER_SCHEMA)
    quarantined = quarantine_output(spark, root)
    no_header = held_lines(spark, root).select("file_name").distinct()
    files = (
        headers.select("file_name")
        .unionByName(quarantined.select("file_name"))
        .distinct()
        .groupBy(target.alias("target"))
        .agg(F.count(F.lit(1)).alias("files"))
    )
    rejected = (
        headers.where(~F.col("header_ok")).select("file_name").unionByName(no_header).groupBy(target.alias("target")).agg(F.count(F.lit(1)).alias("files_rejected"))
    )
    lines_q = quarantined.groupBy(target.alias("target")).agg(F.count(F.lit(1)).alias("lines_quarantined"))
    loaded = reduce(
        DataFrame.unionByName,
        [typed_output(spark, root, t).agg(F.count(F.lit(1)).alias("rows_loaded")).select(F.lit(t).alias("target"), "rows_loaded") for t in landing.TARGETS],
    )
    targets = spark.createDataFrame([(t,) for t in landing.TARGETS], "target string")
    return (
        targets.join(files, "target", "left")
        .join(rejected, "target", "left")
        .join(loaded, "target", "left")
        .join(lines_q, "target", "left")
        .select(
            "target",
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                for c in ("files", "files_rejected", "rows_loaded", "lines_quarantined")
            ],
        )
        .orderBy("target")
    )
