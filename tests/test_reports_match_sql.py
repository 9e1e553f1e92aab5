"""Every report that has a stored SQL statement returns the same rows as DuckDB
running that statement over the same Parquet files, on the regular tables and
on the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from orderlens import jobs
from orderlens.plans import reference_sql, reference_sql_names
from tests.compare import assert_same, duckdb_rows, spark_rows

# Reports whose row order is part of the result.
ORDERED = {
    "top_products",
    "monthly_revenue",
    "revenue_series",
    "top_customers",
    "top_customers_brief",
    "category_profit",
    "category_profit_brief",
    "loyalty_distribution",
    "loyalty_profile",
    "top_customers_per_country",
    "top_customers_per_country_raw",
    "status_feed_gaps",
    "sort_report",
    "top_k",
    "sort_by_group_min",
    "thousands_label",
    "category_price_elasticity",
    "basket_size_distribution",
    "segment_discount_response",
}

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, dataset):
    folder = request.getfixturevalue(dataset)
    result = getattr(jobs, name)(spark, folder)
    expected = duckdb_rows(folder, reference_sql(name))
    assert_same(spark_rows(result), expected, ordered=name in ORDERED)


def test_building_blocks_compose_the_reports(spark, sf001):
    from pyspark.sql import functions as F

    from orderlens.functions.columns import round_money, shift_iso_date
    from orderlens.model import read_shop_tables
    from orderlens.operators import relations
    from orderlens.plans import sales

    t = read_shop_tables(spark, sf001)
    lines = relations.order_lines(t)
    by_month = relations.sales_totals(lines, F.date_format("order_date", "yyyy-MM").alias("month"))
    orders = relations.distinct_orders(lines, F.date_format("order_date", "yyyy-MM").alias("month"))
    composed = by_month.join(orders, by_month["month"].eqNullSafe(orders["month"])).select(
        by_month["month"], F.col("orders").alias("num_orders"), round_money("revenue").alias("revenue")
    )
    assert sorted(map(tuple, composed.collect()), key=repr) == sorted(
        map(tuple, sales.monthly_revenue(t).collect()), key=repr
    )
    avg = {r["customer_id"]: r["avg_line_value"] for r in relations.average_line_value(lines, "customer_id").collect()}
    for r in relations.customer_lines(t).select("customer_id").distinct().limit(5).collect():
        assert r["customer_id"] in avg
    shifted = spark.range(1).select(shift_iso_date(F.lit("2024-02-28"), 2).alias("d")).collect()[0]["d"]
    assert shifted == "2024-03-01"
