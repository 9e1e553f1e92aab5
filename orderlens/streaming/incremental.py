"""Monthly delivered revenue maintained incrementally as batches of orders and
lines land.

State lives in files under one root:

* ``orders/batch_id=<n>`` and ``lines/batch_id=<n>``: the rows each batch
  brought (exact repeats, even across batches, count once on read);
* ``result/month=<m>``: the report, one folder per month;
* ``ledger/batch_id=<n>``: written last, the record that batch n is applied.

A batch already in the ledger is skipped.  Otherwise its rows are stored,
the months it touches are found (months of the orders it brings and of the
orders its lines belong to, whichever batch brought those orders) and only
those months are recomputed from all stored rows and overwritten.  A stop
at any point before the ledger entry just repeats the same idempotent
steps on restart, so nothing is counted twice and an order may arrive
before or after its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import DELIVERED, line_revenue, month_key, round_money
from orderlens.model import ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA
from orderlens.operators.relations import by_key
from orderlens.session import read_if_written

RESULT_SCHEMA = "num_orders bigint, revenue decimal(38,2), month string"


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    stored = read_if_written(spark, path, schema)
    return stored.select(*spark.createDataFrame([], schema).columns)


def stored_orders(spark: SparkSession, root: str) -> DataFrame:
    """The orders of all batches, each once."""
    return by_key(_stored(spark, f"{root}/orders", ORDERS_SCHEMA), "order_id").dropDuplicates(["order_id"])


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """The order lines of all batches, each once, partitioned like the orders they are joined to."""
    lines = by_key(_stored(spark, f"{root}/lines", ORDER_ITEMS_SCHEMA), "order_id")
    return lines.dropDuplicates(["order_id", "order_item_id"])


def applied_batches(spark: SparkSession, root: str) -> set[int]:
    ledger = read_if_written(spark, f"{root}/ledger", "applied bigint, batch_id int")
    return {r["batch_id"] for r in ledger.select("batch_id").distinct().collect()}


def apply_batch(spark: SparkSession, root: str, batch_id: int, orders: DataFrame, order_items: DataFrame) -> bool:
    """Apply one batch of new orders and lines; returns False when it was applied before."""
    if batch_id in applied_batches(spark, root):
        return False
    part = f"batch_id={batch_id}"
    orders.select(*ORDERS_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{root}/orders/{part}")
    order_items.select(*ORDER_ITEMS_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{root}/lines/{part}")
    all_orders = stored_orders(spark, root)
    batch_orders = spark.read.parquet(f"{root}/orders/{part}").select("order_id")
    batch_line_orders = spark.read.parquet(f"{root}/lines/{part}").select("order_id")
    touched_ids = batch_orders.unionByName(batch_line_orders).distinct()
    touched_months = (
        all_orders.join(touched_ids, "order_id", "left_semi").select(month_key("order_date").alias("month")).distinct()
    )
    delivered = all_orders.where(F.col("status") == F.lit(DELIVERED)).withColumn("month", month_key("order_date"))
    # A null order date is its own month, so months are matched null-safely.
    delivered = delivered.join(
        touched_months.withColumnRenamed("month", "_m"), F.col("month").eqNullSafe(F.col("_m")), "left_semi"
    )
    per_order = (
        stored_lines(spark, root)
        .join(delivered.select("order_id", "month"), "order_id")
        .groupBy("order_id", "month")
        .agg(F.sum(line_revenue()).alias("revenue"))
    )
    months = per_order.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("num_orders"), round_money(F.sum("revenue")).alias("revenue")
    )
    (
        months.select("num_orders", "revenue", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(f"{root}/result")
    )
    spark.createDataFrame([(batch_id,)], "applied bigint").write.mode("overwrite").parquet(f"{root}/ledger/{part}")
    return True


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The maintained report: month, num_orders, revenue."""
    return (
        _stored(spark, f"{root}/result", RESULT_SCHEMA)
        .select("month", "num_orders", "revenue")
        .orderBy(F.col("month").asc_nulls_first())
    )
