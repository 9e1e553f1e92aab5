"""Running reports by name, and ad hoc SQL over the shop tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.model import ShopTables
from orderlens.operators.relations import with_written_lines
from orderlens.plans import audits, customers, sales

# Report name -> function of the table bundle.
REPORTS: dict[str, Callable[[ShopTables], DataFrame]] = {
    "top_products": sales.top_products,
    "monthly_revenue": sales.monthly_revenue,
    "country_segment_revenue": sales.country_segment_revenue,
    "top_customers": customers.top_customers,
    "top_customers_brief": customers.top_customers_brief,
    "category_profit": sales.category_profit,
    "category_profit_brief": sales.category_profit_brief,
    "category_return_rates": sales.category_return_rates,
    "category_return_rates_brief": sales.category_return_rates_brief,
    "top_customers_per_country": customers.top_customers_per_country,
    "top_customers_per_country_raw": customers.top_customers_per_country_raw,
    "loyalty_distribution": customers.loyalty_distribution,
    "revenue_series": sales.revenue_series,
    "revenue_by_category": sales.revenue_by_category,
    "revenue_by_country": sales.revenue_by_country,
    "loyalty_profile": customers.loyalty_profile,
    "key_findings": customers.key_findings,
    "customer_stats": customers.customer_stats,
    "monthly_category_revenue": sales.monthly_category_revenue,
    "monthly_country_revenue": sales.monthly_country_revenue,
    "top_products_per_category": sales.top_products_per_category,
    "product_return_rates": sales.product_return_rates,
    "country_return_rates": customers.country_return_rates,
    "segment_loyalty_mix": customers.segment_loyalty_mix,
    "category_revenue_share": sales.category_revenue_share,
    "monthly_order_value": sales.monthly_order_value,
    "signup_cohort_revenue": customers.signup_cohort_revenue,
    "discount_by_category": sales.discount_by_category,
    "customer_value_rank": customers.customer_value_rank,
    "lapsed_customers": customers.lapsed_customers,
    "line_anomaly_audit": audits.line_anomaly_audit,
    "orders_before_signup": audits.orders_before_signup,
    "orders_without_lines": audits.orders_without_lines,
}

# The eight reports of the standard run, in order.
DEFAULT_REPORTS = (
    "top_products",
    "monthly_revenue",
    "country_segment_revenue",
    "top_customers_brief",
    "category_profit_brief",
    "category_return_rates_brief",
    "top_customers_per_country",
    "loyalty_distribution",
)


def report_batch(
    spark: SparkSession, t: ShopTables, root: str, names: tuple[str, ...] | list[str] = DEFAULT_REPORTS
) -> DataFrame:
    """Run the named reports in order and save each as its own table under ``root``.

    Unknown names fail the batch before anything is computed or written.  The
    tables are published together (see ``orderlens.sources.warehouse``): if
    any report fails, no table of the batch becomes current.  Returns
    (report, row_count) in list order.
    """
    from orderlens.sources.warehouse import publish

    unknown = [n for n in names if n not in REPORTS]
    if unknown:
        raise ValueError(f"unknown reports: {', '.join(unknown)}")
    if len(names) > 1:
        t = with_written_lines(t)
    results = {name: REPORTS[name](t) for name in names}
    counts = publish(spark, root, results)
    return spark.createDataFrame(
        [(name, int(counts[name])) for name in names], "report string, row_count bigint"
    )


def register_views(t: ShopTables) -> None:
    """Register the shop tables as temporary views under their stored names."""
    for name, df in t.as_dict().items():
        df.createOrReplaceTempView(name)


def sql_over_tables(spark: SparkSession, t: ShopTables, sql: str) -> DataFrame:
    """Run a caller's SQL text (CTEs and subqueries included) over the shop tables,
    registered as views named customers, products, shop_orders and order_items."""
    register_views(t)
    return spark.sql(sql)


# A sample question for ``sql_over_tables``: per country, delivered revenue of
# customers who spent more than the average buyer.
SAMPLE_SQL = """
WITH delivered AS (
    SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE status = 'Delivered'
),
spend AS (
    SELECT d.customer_id, SUM(i.quantity * i.unit_price) AS spent
    FROM delivered d
    JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = d.order_id
    GROUP BY d.customer_id
)
SELECT c.country, COUNT(DISTINCT s.customer_id) AS big_spenders, SUM(s.spent) AS revenue
FROM spend s
JOIN (SELECT DISTINCT customer_id, country FROM customers) c ON c.customer_id = s.customer_id
WHERE s.spent > (SELECT AVG(spent) FROM spend)
GROUP BY c.country
ORDER BY revenue DESC, country
"""
