"""The headline findings agree with the reports they summarize, and the revenue
invariants hold across reports."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest

from orderlens.model import read_shop_tables
from orderlens.plans import customers, sales


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_key_findings_agree_with_reports(spark, request, dataset):
    t = read_shop_tables(spark, request.getfixturevalue(dataset))
    row = customers.key_findings(t).collect()
    assert len(row) == 1
    k = row[0]
    monthly = sales.monthly_revenue(t).collect()
    assert k["total_revenue"] == sum(r["revenue"] for r in monthly)
    assert k["delivered_orders"] == sum(r["num_orders"] for r in monthly)
    assert k["months"] == sum(1 for r in monthly if r["month"] is not None)
    cats = [r for r in sales.revenue_by_category(t).collect()]
    named = [r for r in cats if r["category"] is not None and r["revenue"] is not None]
    top = min(named, key=lambda r: (-r["revenue"], r["category"]))
    assert k["top_category"] == top["category"]
    share = (Decimal(100) * top["revenue"] / sum(r["revenue"] for r in cats if r["revenue"] is not None))
    assert k["top_category_share_pct"] == share.quantize(Decimal("0.01"), ROUND_HALF_UP)
    margins = [r for r in sales.category_profit(t).collect() if r["category"] and r["profit_margin_pct"] is not None]
    assert k["best_margin_category"] == min(margins, key=lambda r: (-r["profit_margin_pct"], r["category"]))["category"]
    countries = [r for r in sales.revenue_by_country(t).collect() if r["country"] is not None]
    assert k["top_country"] == min(countries, key=lambda r: (-r["revenue"], r["country"]))["country"]
    returns = [r for r in sales.category_return_rates(t).collect() if r["category"] is not None]
    assert k["highest_return_category"] == min(returns, key=lambda r: (-r["return_rate_pct"], r["category"]))["category"]
    bands = {r["customer_type"]: r["avg_lifetime_value"] for r in customers.loyalty_distribution(t).collect()}
    loyal, occ = bands.get("4. Loyal (10+)"), bands.get("2. Occasional (2-4)")
    if loyal is None or occ is None:
        assert k["loyal_to_occasional_ratio"] is None
    else:
        assert k["loyal_to_occasional_ratio"] == (loyal / occ).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_revenue_agrees_across_reports(spark, sf001):
    t = read_shop_tables(spark, sf001)
    total = sum(r["revenue"] for r in sales.revenue_series(t).collect())
    assert total == sum(r["revenue"] for r in sales.monthly_revenue(t).collect())
    by_cat = sum(r["revenue"] for r in sales.revenue_by_category(t).collect())
    profit = sales.category_profit(t).collect()
    assert by_cat == sum(r["revenue"] for r in profit)


def test_results_do_not_depend_on_partition_count(spark, sf001):
    t = read_shop_tables(spark, sf001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, customers.customer_value_rank(t).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(map(tuple, customers.customer_value_rank(t).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
