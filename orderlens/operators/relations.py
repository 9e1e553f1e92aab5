"""Relational building blocks: de-duplication, the order/line joins and rollups.

Shape of the plans
------------------
Orders and order lines are the two large tables.  Both are de-duplicated and
joined on ``order_id``, and both de-duplications are arranged to be
hash-partitioned on ``order_id`` so that the join reuses that partitioning:
one shuffle per table in total.  Everything that groups at the order grain
(``order_totals``) then needs no further exchange.

Customer and product attributes are attached only *after* aggregating to
customer or product grain wherever the measure allows it.  The shop has hot
keys (a guest account with ~2% of orders, one product on ~10% of lines); a
partial hash aggregate combines them map-side before the shuffle, so no task
ever receives a hot key's raw rows.  Joins that must stay at line grain on a
hot key rely on Spark's size-checked broadcast threshold and on adaptive
execution splitting skewed partitions (see ``orderlens.session``).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import DELIVERED, line_cost, line_profit, line_revenue, month_key
from orderlens.model import ShopTables
from orderlens.session import ensure_checkpoint_dir, written_once


def by_key(table: DataFrame, key: str) -> DataFrame:
    """``table`` hash-partitioned on ``key`` into as many partitions as the session sets for shuffles.

    Without that number adaptive execution merges partitions until there is about
    one per core, and a task that de-duplicates or sorts its partition then needs
    memory in proportion to the whole table.
    """
    return table.repartition(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def unique_orders(orders: DataFrame, status: str | None = None) -> DataFrame:
    """Distinct orders: exact repeated rows count once (rows sharing an order_id are
    copies, so this is one row per order_id).

    The status filter is applied first so that it reaches the Parquet scan and
    only matching orders are shuffled.  The rows are hash-partitioned on
    order_id and de-duplicated inside those partitions (a hash aggregate on
    the whole row, satisfied by the order_id partitioning), so joins on
    order_id reuse the same exchange.
    """
    if status is not None:
        orders = orders.where(F.col("status") == F.lit(status))
    return by_key(orders, "order_id").distinct()


def unique_lines(order_items: DataFrame) -> DataFrame:
    """Distinct order lines: exact repeated rows count once.

    The lines are hash-partitioned on order_id first; de-duplicating whole
    rows is then satisfied by that partitioning, and the following join on
    order_id needs no second shuffle of the largest table.
    """
    return by_key(order_items, "order_id").distinct()


def unique_customers(customers: DataFrame) -> DataFrame:
    """Customer rows with exact repeats removed (an id may still have several rows).

    Partitioned on customer_id before de-duplicating, so joins on customer_id
    reuse the same exchange.
    """
    return by_key(customers, "customer_id").distinct()


def customer_ids(customers: DataFrame) -> DataFrame:
    """The distinct customer ids present in customers."""
    return customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def unique_products(products: DataFrame) -> DataFrame:
    """Products: product_id is unique, so the table is used as stored."""
    return products


def orders_with_status(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Orders whose status equals ``status`` exactly (case and spaces matter)."""
    return orders.where(F.col("status") == F.lit(status))


def order_lines(t: ShopTables, status: str | None = DELIVERED) -> DataFrame:
    """Distinct order lines joined to their (distinct) order.

    ``status`` keeps only orders whose status equals it exactly; ``None``
    keeps every order.  Lines without a matching order are dropped (inner
    join).  Columns: the line's columns, then customer_id, order_date, status.
    """
    if t.joined_lines is not None:
        return t.joined_lines if status is None else t.joined_lines.where(F.col("status") == F.lit(status))
    orders = unique_orders(t.orders, status).select("order_id", "customer_id", "order_date", "status")
    return unique_lines(t.order_items).join(orders, "order_id")


def with_joined_lines(t: ShopTables) -> ShopTables:
    """The same tables with orders and lines joined once and written, for jobs that run several reports."""
    ensure_checkpoint_dir(t.orders.sparkSession)
    return replace(t, joined_lines=order_lines(t, status=None).checkpoint())


def with_written_lines(t: ShopTables) -> ShopTables:
    """Like ``with_joined_lines`` for many reports that need few columns each: the lines are a Parquet table."""
    return replace(t, joined_lines=written_once(order_lines(t, status=None), "joined_lines"))


def with_line_measures(lines: DataFrame) -> DataFrame:
    """Add line_revenue (quantity x unit_price)."""
    return lines.withColumn("line_revenue", line_revenue())


def product_lines(t: ShopTables, status: str | None = DELIVERED) -> DataFrame:
    """Order lines with their product's name, category, price and cost (inner join)."""
    products = unique_products(t.products).select("product_id", "product_name", "category", "price", "cost")
    return order_lines(t, status).join(products, "product_id")


def line_cost_profit(lines: DataFrame) -> DataFrame:
    """Add line_revenue, line_cost and line_profit; each null when a factor is null."""
    return lines.withColumns(
        {"line_revenue": line_revenue(), "line_cost": line_cost(), "line_profit": line_profit()}
    )


def order_totals(t: ShopTables, status: str | None = DELIVERED) -> DataFrame:
    """One row per order with at least one line (and the given status).

    Columns: order_id, customer_id, order_date, status, revenue (sum of line
    revenue; null when every line has a null factor), units, lines and
    priced_lines (lines with a non-null revenue).  The grouping key contains
    order_id, on which the lines are already partitioned: no extra shuffle.
    """
    lines = order_lines(t, status)
    rev = line_revenue()
    return lines.groupBy("order_id", "customer_id", "order_date", "status").agg(
        F.sum(rev).alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.count(rev).alias("priced_lines"),
    )


def customer_totals(t: ShopTables, status: str | None = DELIVERED) -> DataFrame:
    """Per customer_id present in customers, with at least one counted line.

    Columns: customer_id, order_count (distinct orders), total_spent (exact,
    unrounded), line_count, priced_lines, last_order_date.  Orders are first
    rolled up to order grain, so the per-customer aggregate is a plain
    partial/final aggregate in which a hot customer is combined map-side.
    """
    per_customer = (
        order_totals(t, status)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("revenue").alias("total_spent"),
            F.sum("lines").alias("line_count"),
            F.sum("priced_lines").alias("priced_lines"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return per_customer.join(customer_ids(t.customers), "customer_id", "left_semi")


def customer_rows_with_multiplicity(customers: DataFrame, *attrs: str) -> DataFrame:
    """Distinct (customer_id, *attrs) with ``copies``: how many distinct customer
    rows of that id carry those attribute values.

    A SQL join of facts to customers counts a fact once per matching distinct
    customer row; multiplying a per-customer aggregate by ``copies`` gives the
    same sums without joining the facts themselves to customers.
    """
    return (
        unique_customers(customers)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", *attrs)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def order_month(df: DataFrame, date_col: str = "order_date", name: str = "month") -> DataFrame:
    return df.withColumn(name, month_key(date_col))


def with_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of ``one_row``, a global aggregate (exactly one row), to
    every row of ``df``.  The single row is broadcast: its size is fixed."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def splittable(side: DataFrame) -> DataFrame:
    """The rows with an exchange of their own before the join that follows.

    Adaptive execution splits a join partition that holds a hot key only where
    both sides come straight from an exchange; a side that was aggregated on
    the join key otherwise keeps its partitioning and prevents that.  Meant for
    the smaller side.
    """
    return side.hint("rebalance")


def customer_lines(t: ShopTables, status: str | None = DELIVERED) -> DataFrame:
    """Order lines with their customer's attributes, one row per matching distinct
    customer row (an id exported twice matches twice), for ad hoc analysis.

    Reports aggregate to customer grain before attaching attributes instead;
    this line-grain join is for questions that need both at once.
    """
    customers = unique_customers(t.customers).select("customer_id", "customer_name", "country", "segment", "signup_date")
    return order_lines(t, status).join(splittable(customers), "customer_id")


def sales_totals(lines: DataFrame, *by) -> DataFrame:
    """Units and revenue per group of ``by`` (columns or expressions)."""
    return lines.groupBy(*by).agg(F.sum("quantity").alias("units_sold"), F.sum(line_revenue()).alias("revenue"))


def distinct_orders(lines: DataFrame, *by) -> DataFrame:
    """Exact number of distinct orders per group, after joins have fanned them out."""
    return lines.groupBy(*by).agg(F.countDistinct("order_id").alias("orders"))


def average_line_value(lines: DataFrame, *by) -> DataFrame:
    """Mean revenue per line (not per order) per group, exact to cents; lines
    with a null factor are skipped."""
    from orderlens.functions.columns import mean_money

    rev = line_revenue()
    return lines.groupBy(*by).agg(mean_money(F.sum(rev), F.count(rev)).alias("avg_line_value"))


def status_line_counts(lines: DataFrame, *by, statuses=("Cancelled", "Returned")) -> DataFrame:
    """Lines whose order status is exactly each of ``statuses``, per group."""
    from orderlens.functions.columns import status_flag

    return lines.groupBy(*by).agg(*[F.sum(status_flag(s)).alias(s.lower()) for s in statuses])


def sort_report(df: DataFrame, *keys) -> DataFrame:
    """Sort a report's rows on its output columns (ascending unless given as desc())."""
    return df.orderBy(*keys)


def sort_by_group_min(df: DataFrame, by: str, column: str, *aggs) -> DataFrame:
    """Aggregate per ``by`` and order the groups by the smallest ``column`` in each,
    a key that is not part of the output (nulls first; equal keys by group)."""
    return (
        df.groupBy(by)
        .agg(*aggs, F.min(column).alias("_order_key"))
        .orderBy(F.col("_order_key").asc_nulls_first(), F.col(by).asc_nulls_first())
        .drop("_order_key")
    )


def band_summary(stats: DataFrame, band: Column, value: str = "total_spent", count: str = "order_count") -> DataFrame:
    """An aggregate of an aggregate: per band of per-customer rows, the number of
    rows, the mean of ``value`` exact to cents and the smallest ``count``."""
    from orderlens.functions.columns import mean_money

    return stats.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("num_customers"),
        mean_money(F.sum(value), F.count(value)).alias("avg_value"),
        F.min(count).alias("min_order_count"),
    )
