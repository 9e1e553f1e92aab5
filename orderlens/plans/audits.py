"""Data audits and reusable fact tables.

Audits surface the dirt that the revenue reports silently skip: orders
without lines, customers exported twice with different values, off-list
statuses, orders dated before signup and suspect order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import line_profit, line_revenue
from orderlens.model import KNOWN_STATUSES, ShopTables
from orderlens.operators.relations import (
    order_lines,
    splittable,
    unique_customers,
    unique_lines,
    unique_orders,
    unique_products,
)


def delivered_order_lines(t: ShopTables) -> DataFrame:
    """Distinct lines of orders with status exactly Delivered, with their order's
    customer and date and line_revenue.  Lines of unknown products are kept."""
    return order_lines(t).select(
        "order_item_id",
        "order_id",
        "customer_id",
        "order_date",
        "product_id",
        "quantity",
        "unit_price",
        line_revenue().alias("line_revenue"),
    )


def order_lines_enriched(t: ShopTables) -> DataFrame:
    """Every distinct line of an existing order (all statuses) with order, product and
    customer attributes.

    Product attributes are null for unknown products.  Country and segment are
    null when the customer is unknown or its id has several distinct rows,
    since no single value is right then.
    """
    products = unique_products(t.products).select("product_id", "product_name", "category", "cost")
    customers = (
        unique_customers(t.customers)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_versions"),
            F.first("country").alias("_country"),
            F.first("segment").alias("_segment"),
        )
        .select(
            "customer_id",
            F.when(F.col("_versions") == 1, F.col("_country")).alias("country"),
            F.when(F.col("_versions") == 1, F.col("_segment")).alias("segment"),
        )
    )
    # Customer attributes are attached at order grain (fewer rows through the
    # join that holds the hot guest account); the orders are then partitioned
    # by order_id again to meet their lines.
    orders = unique_orders(t.orders).join(splittable(customers), "customer_id", "left")
    return (
        unique_lines(t.order_items)
        .join(orders, "order_id")
        .join(products, "product_id", "left")
        .select(
            "order_item_id",
            "order_id",
            "product_id",
            "quantity",
            "unit_price",
            "customer_id",
            "order_date",
            "status",
            "product_name",
            "category",
            "cost",
            "country",
            "segment",
            line_revenue().alias("line_revenue"),
            line_profit().alias("line_profit"),
        )
    )


def orders_without_lines(t: ShopTables) -> DataFrame:
    """Distinct orders (any status) whose order_id appears on no order line."""
    line_orders = t.order_items.select("order_id").where(F.col("order_id").isNotNull())
    return (
        unique_orders(t.orders)
        .join(line_orders, "order_id", "left_anti")
        .select("order_id", "customer_id", "order_date", "status")
        .orderBy("order_id")
    )


def conflicting_customer_records(customers: DataFrame) -> DataFrame:
    """Customer rows (exact repeats removed) whose id has two or more distinct rows,
    with ``versions``, the number of distinct rows of that id."""
    rows = unique_customers(customers)
    versions = (
        rows.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )
    return (
        rows.join(versions, "customer_id")
        .select("customer_id", "customer_name", "country", "segment", "signup_date", F.col("versions").cast("bigint"))
        .orderBy("customer_id", F.col("country").asc_nulls_first(), F.col("segment").asc_nulls_first())
    )


def status_domain_audit(orders: DataFrame) -> DataFrame:
    """Orders per status text that is null or not one of the four known values, with the
    known value it matches after trimming and ignoring case (if any)."""
    known = F.array(*[F.lit(s) for s in KNOWN_STATUSES])
    unknown = unique_orders(orders).where(
        F.col("status").isNull() | ~F.col("status").isin(*KNOWN_STATUSES)
    )
    per_text = unknown.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    folded = F.lower(F.regexp_replace("status", r"^\s+|\s+\z", ""))
    near = F.filter(known, lambda k: F.lower(k) == folded)
    return per_text.select(
        "status", F.col("orders").cast("bigint"), F.try_element_at(near, F.lit(1)).alias("near_match")
    ).orderBy(F.col("orders").desc(), F.col("status").asc_nulls_first())


def orders_before_signup(t: ShopTables) -> DataFrame:
    """Orders dated before the latest non-null signup date of their customer id."""
    signups = (
        t.customers.where(F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("signup_date").alias("signup_date"))
    )
    orders = unique_orders(t.orders).where(F.col("order_date").isNotNull())
    return (
        orders.join(splittable(signups), "customer_id")
        .where(F.col("signup_date") > F.col("order_date"))
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "status",
            "signup_date",
            F.datediff("signup_date", "order_date").cast("int").alias("days_before"),
        )
        .orderBy("order_id")
    )


# Kinds of suspect order lines, in report order.
LINE_ANOMALY_KINDS = (
    "null_quantity",
    "zero_quantity",
    "null_price",
    "zero_price",
    "above_list",
    "below_cost",
    "unknown_order",
    "unknown_product",
)


def line_anomaly_audit(t: ShopTables) -> DataFrame:
    """Distinct order lines with suspect values, counted per kind (a line may have
    several kinds), with the revenue those lines carry.  All eight kinds are
    returned, zero or not."""
    lines = unique_lines(t.order_items)
    order_keys = unique_orders(t.orders).select("order_id", F.lit(True).alias("_order_found"))
    products = unique_products(t.products).select(
        "product_id", "price", "cost", F.lit(True).alias("_product_found")
    )
    joined = lines.join(order_keys, "order_id", "left").join(products, "product_id", "left")
    has_product = F.col("_product_found").isNotNull()
    flags = {
        "null_quantity": F.col("quantity").isNull(),
        "zero_quantity": F.col("quantity") == 0,
        "null_price": F.col("unit_price").isNull(),
        "zero_price": F.col("unit_price") == 0,
        "above_list": has_product & F.col("unit_price").isNotNull() & (F.col("unit_price") > F.col("price")),
        "below_cost": has_product & F.col("unit_price").isNotNull() & (F.col("unit_price") < F.col("cost")),
        "unknown_order": F.col("_order_found").isNull(),
        "unknown_product": ~has_product,
    }
    rev = line_revenue()
    aggs = []
    for kind in LINE_ANOMALY_KINDS:
        hit = F.coalesce(flags[kind], F.lit(False))
        aggs.append(F.count_if(hit).alias(f"{kind}__lines"))
        aggs.append(F.sum(F.when(hit, rev)).alias(f"{kind}__rev"))
    wide = joined.agg(*aggs)
    stack = ", ".join(f"'{k}', `{k}__lines`, `{k}__rev`" for k in LINE_ANOMALY_KINDS)
    return wide.selectExpr(f"stack({len(LINE_ANOMALY_KINDS)}, {stack}) AS (kind, lines, revenue_at_risk)").select(
        "kind",
        F.col("lines").cast("bigint"),
        F.coalesce(F.col("revenue_at_risk"), F.lit(0)).cast("decimal(38,2)").alias("revenue_at_risk"),
    )

