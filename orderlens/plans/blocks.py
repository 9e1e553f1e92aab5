"""The building blocks of the reports, each applied to the whole stored tables.

Every report is composed from a small set of filters, projections, joins,
aggregates, rankings and sorts.  The functions here run one block on its own
over the full tables, so that each block can be inspected, timed and checked
on real data rather than only inside a report.  Blocks that produce a column
are applied to the table they belong to and returned with its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    CANCELLED,
    RETURNED,
    customer_label,
    line_revenue,
    loyalty_band,
    month_key,
    percent_of,
    round_money,
    shift_iso_date,
    status_flag,
    thousands_label,
    variant_label,
)
from orderlens.model import ShopTables
from orderlens.operators import relations
from orderlens.operators.ranking import rank_within, top_k, top_per_group
from orderlens.operators.relations import order_totals, unique_customers


def orders_with_status(t: ShopTables) -> DataFrame:
    """Stored order rows whose status is exactly Delivered (repeats kept as stored)."""
    return relations.orders_with_status(t.orders)


def line_revenue_column(t: ShopTables) -> DataFrame:
    """Every stored line with quantity x price paid."""
    return t.order_items.select("order_item_id", "order_id", line_revenue().alias("line_revenue"))


def line_cost_profit(t: ShopTables) -> DataFrame:
    """Each distinct delivered line with its revenue, cost (quantity x unit cost)
    and profit (quantity x (price paid - unit cost))."""
    return relations.line_cost_profit(relations.product_lines(t)).select(
        "order_item_id", "order_id", "product_id", "line_revenue", "line_cost", "line_profit"
    )


def status_flags(t: ShopTables) -> DataFrame:
    """Every stored order with 0/1 flags for the cancelled and returned statuses."""
    return t.orders.select(
        "order_id",
        "status",
        status_flag(CANCELLED).alias("is_cancelled"),
        status_flag(RETURNED).alias("is_returned"),
    )


def loyalty_bands(t: ShopTables) -> DataFrame:
    """Each buying customer's delivered order count with its numbered and plain band."""
    return relations.customer_totals(t).select(
        "customer_id",
        F.col("order_count").cast("bigint"),
        loyalty_band("order_count").alias("customer_type"),
        loyalty_band("order_count", numbered=False).alias("customer_type_plain"),
    )


def sales_totals(t: ShopTables) -> DataFrame:
    """Delivered units and unrounded revenue per product id."""
    return relations.sales_totals(relations.order_lines(t), "product_id")


def distinct_orders(t: ShopTables) -> DataFrame:
    """Distinct delivered orders per category, after the join to products has
    repeated an order once per line."""
    return relations.distinct_orders(relations.product_lines(t), "category")


def average_line_value(t: ShopTables) -> DataFrame:
    """Mean delivered revenue per line (not per order) for each customer id."""
    return relations.average_line_value(relations.order_lines(t), "customer_id")


def status_line_counts(t: ShopTables) -> DataFrame:
    """Cancelled and returned lines per category, over orders of every status."""
    return relations.status_line_counts(relations.product_lines(t, None), "category")


def status_line_shares(t: ShopTables) -> DataFrame:
    """Distinct lines per order status and their percentage of all lines joined
    to an order: a ratio of counts, exact to 2 places."""
    per_status = relations.order_lines(t, None).groupBy("status").agg(F.count(F.lit(1)).alias("lines"))
    total = per_status.agg(F.sum("lines").alias("_all"))
    return relations.with_single_row(per_status, total).select(
        "status", "lines", percent_of("lines", "_all").alias("share_pct")
    )


def band_summary(t: ShopTables) -> DataFrame:
    """Per numbered loyalty band: buying customers, their mean delivered spend
    exact to cents, and the smallest order count in the band."""
    stats = relations.customer_totals(t)
    return relations.band_summary(stats, loyalty_band("order_count")).withColumnRenamed("band", "customer_type")


def _country_spend(t: ShopTables) -> DataFrame:
    spend = relations.customer_totals(t).select("customer_id", "total_spent")
    rows = unique_customers(t.customers).select("customer_id", "country")
    return rows.join(spend, "customer_id")


def rank_in_country(t: ShopTables) -> DataFrame:
    """Every (distinct customer row, delivered spend) with its descending rank
    within its country; ties share a rank and leave a gap."""
    return rank_within(_country_spend(t), ["country"], "total_spent", name="rank_in_country")


def top_per_country(t: ShopTables, n: int = 3) -> DataFrame:
    """The customer rows whose spend ranks in the top ``n`` of their country."""
    return top_per_group(_country_spend(t), ["country"], "total_spent", n, name="rank_in_country")


def orders_by_date_and_value(t: ShopTables) -> DataFrame:
    """Delivered orders with lines, sorted by date ascending, revenue descending
    and order id: a global sort on output columns."""
    return relations.sort_report(
        order_totals(t).select("order_id", "customer_id", "order_date", "revenue"),
        F.col("order_date").asc_nulls_first(),
        F.col("revenue").desc_nulls_last(),
        F.col("order_id").asc_nulls_first(),
        F.col("customer_id").asc_nulls_first(),
    )


def top_orders(t: ShopTables, k: int = 10) -> DataFrame:
    """The ``k`` delivered orders with the largest revenue, ties by order id."""
    orders = order_totals(t).select("order_id", "customer_id", "order_date", "revenue")
    return top_k(orders, "revenue", k, [F.col("order_id").asc_nulls_first(), F.col("customer_id").asc_nulls_first()])


def categories_by_first_sale(t: ShopTables) -> DataFrame:
    """Delivered revenue per category, ordered by the date of its first delivered
    sale, which is not an output column."""
    lines = relations.product_lines(t).withColumn("line_revenue", line_revenue())
    return relations.sort_by_group_min(lines, "category", "order_date", F.sum("line_revenue").alias("revenue"))


def order_months(t: ShopTables) -> DataFrame:
    """Every stored order with its ``yyyy-MM`` month."""
    return t.orders.select("order_id", "order_date", month_key("order_date").alias("month"))


def signup_plus_days(t: ShopTables, days: int = 800) -> DataFrame:
    """Every stored customer with its signup date as ISO text and that date moved
    by ``days`` (the generator's latest order date for a customer)."""
    text = F.date_format("signup_date", "yyyy-MM-dd")
    return t.customers.select(
        "customer_id", text.alias("signup_text"), shift_iso_date(text, days).alias("latest_order_text")
    )


def half_prices(t: ShopTables) -> DataFrame:
    """Every stored line with half its price paid, rounded half away from zero to cents."""
    return t.order_items.select(
        "order_item_id", "unit_price", round_money(F.col("unit_price") * F.lit(0.5).cast("decimal(2,1)")).alias("half_price")
    )


def customer_labels(t: ShopTables) -> DataFrame:
    """Every stored customer id with its ``Customer_0001``-style label."""
    return t.customers.select("customer_id", customer_label("customer_id").alias("customer_label"))


def variant_labels(t: ShopTables) -> DataFrame:
    """Every stored product split into base name and variant letter (when its
    name ends in a space and one capital letter), and the two joined again."""
    pattern = r"^(.*) ([A-Z])\z"
    base = F.regexp_extract("product_name", pattern, 1)
    letter = F.regexp_extract("product_name", pattern, 2)
    named = F.col("product_name").rlike(pattern)
    return t.products.select(
        "product_id",
        "product_name",
        F.when(named, base).alias("base_name"),
        F.when(named, letter).alias("variant"),
        F.when(named, variant_label(base, letter)).alias("rebuilt_name"),
    )


def country_revenue_labels(t: ShopTables) -> DataFrame:
    """Unrounded delivered revenue per customer country with a ``$586k`` caption."""
    from orderlens.plans.sales import revenue_by_country

    return revenue_by_country(t).withColumn("revenue_label", thousands_label("revenue"))
