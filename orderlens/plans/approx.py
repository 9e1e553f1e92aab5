"""Dashboard-grade approximate reports and market-basket pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import month_key
from orderlens.model import ShopTables
from orderlens.operators.relations import order_lines, order_totals, with_single_row


def approx_monthly_buyers(t: ShopTables, relative_error: float = 0.01) -> DataFrame:
    """Distinct buying customers per order month, estimated with HyperLogLog++.

    The sketch is merged map-side, so each task ships one small register set
    per month whatever the number of orders.  ``relative_error`` is the
    sketch's standard error (1% by default).
    """
    return (
        order_totals(t)
        .groupBy(month_key("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", relative_error).cast("bigint").alias("approx_buyers"))
        .orderBy(F.col("month").asc_nulls_first())
    )


def approx_order_value_quantiles(t: ShopTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivered order value per month.

    Order value is the sum of its lines' revenue (null factors add nothing).
    Greenwald-Khanna summaries are built per task and merged; the rank error
    is at most 1/accuracy of the month's orders.
    """
    orders = order_totals(t).select(
        month_key("order_date").alias("month"), F.coalesce(F.col("revenue"), F.lit(0)).alias("value")
    )
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (
        orders.groupBy("month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("_q"))
        .select(
            "month",
            "orders",
            F.col("_q")[0].cast("decimal(38,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(38,2)").alias("p90"),
        )
        .orderBy(F.col("month").asc_nulls_first())
    )


def approx_top_products(t: ShopTables, share: float = 0.02) -> DataFrame:
    """Products holding at least ``share`` of all delivered units.

    One pass over the delivered lines: units are combined per product inside
    each task before the shuffle, so the exchange carries at most one row per
    product per task, and the total is a single-row aggregate of the same
    per-product table.  The counts reported are exact, which is within any
    tolerance asked of an estimate.
    """
    per_product = (
        order_lines(t)
        .where(F.col("quantity").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    total = per_product.agg(F.sum("units").alias("_total"))
    return (
        with_single_row(per_product, total)
        .where(F.col("units") >= F.lit(share) * F.col("_total"))
        .select("product_id", F.col("units").cast("bigint").alias("approx_units"))
        .orderBy(F.col("approx_units").desc(), "product_id")
    )


def product_pairs(t: ShopTables, min_orders: int = 3) -> DataFrame:
    """Pairs of different products in the same delivered order, found in at least
    ``min_orders`` orders, with how often each product sells at all.

    Exact market-basket counting.  Lines are first reduced to each order's
    distinct products, so an order with many lines contributes at most one
    row per product, and products sold in fewer than ``min_orders`` orders are
    dropped.  The remaining baskets are self-joined on order_id and pairs are
    counted map-side before the shuffle by pair, and only then filtered.
    """
    basket = (
        order_lines(t).select("order_id", "product_id").where(F.col("product_id").isNotNull()).distinct()
    )
    per_product = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    # A pair can reach min_orders only if both products do (Apriori pruning).
    # The frequent products are at most the catalogue; Spark broadcasts them
    # when they fit the size-checked threshold, and splits a hot product's
    # partition otherwise.
    frequent = per_product.where(F.col("orders") >= F.lit(min_orders)).select("product_id")
    kept = basket.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= F.lit(min_orders))
    )
    counts_a = per_product.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    counts_b = per_product.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    return (
        pairs.join(counts_a, "product_a")
        .join(counts_b, "product_b")
        .select(
            "product_a",
            "product_b",
            F.col("orders_together").cast("bigint"),
            F.col("orders_a").cast("bigint"),
            F.col("orders_b").cast("bigint"),
        )
        .orderBy(F.col("orders_together").desc(), "product_a", "product_b")
    )
