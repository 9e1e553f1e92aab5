"""All totals of delivered sales by month, category, country and segment, in every combination."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import line_revenue, month_key
from orderlens.model import ShopTables
from orderlens.operators.relations import product_lines, splittable
from orderlens.plans.customers import customer_master

DIMENSIONS = ("month", "category", "country", "segment")


def _totals(orders: Column) -> list[Column]:
    return [orders.alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")]


def sales_cube(t: ShopTables) -> DataFrame:
    """One row per subset of the four dimensions and combination of their values.

    ``grouped_by`` names the subset.  Countries and segments are those agreed
    per customer.  Orders and buyers are distinct without being counted as
    such: orders are rows of (order, category) where the subset has the
    category and rows of the order where it has not, and everything is added
    up per customer before customers are counted.  So the sixteen totals of a
    line cost a few rows of its customer.
    """
    lines = product_lines(t).select(
        "order_id", "customer_id", month_key("order_date").alias("month"), "category", F.col("quantity").alias("units"), line_revenue().alias("revenue")
    )
    baskets = lines.groupBy("order_id", "customer_id", "month", "category").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    orders = baskets.groupBy("order_id", "customer_id", "month").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    by_category = baskets.groupBy("customer_id", "month", "category").agg(*_totals(F.count(F.lit(1)))).withColumn("_category", F.lit(True))
    overall = orders.groupBy("customer_id", "month").agg(*_totals(F.count(F.lit(1)))).withColumns({"category": F.lit(None).cast("string"), "_category": F.lit(False)})
    agreed = customer_master(t.customers).select("customer_id", "country", "segment")
    months = by_category.unionByName(overall).join(splittable(agreed), "customer_id")

    customer = ["customer_id", "country", "segment", "_category", "category"]
    customers = months.groupingSets([[*customer, "month"], customer], *customer, "month").agg(
        (F.grouping("month") == 0).alias("_month"), *_totals(F.sum("orders"))
    )
    cell = ["_category", "category", "_month", "month"]
    sets = [[*cell, "country", "segment"], [*cell, "country"], [*cell, "segment"], cell]
    cells = customers.groupingSets(sets, *cell, "country", "segment").agg(
        (F.grouping("country") == 0).alias("_country"),
        (F.grouping("segment") == 0).alias("_segment"),
        F.count(F.lit(1)).alias("buyers"),
        *_totals(F.sum("orders")),
    )
    return cells.select(
        F.concat_ws(",", *[F.when(F.col(f"_{d}"), d) for d in DIMENSIONS]).alias("grouped_by"),
        *DIMENSIONS,
        F.col("orders").cast("bigint").alias("orders"),
        "buyers",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
