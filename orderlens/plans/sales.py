"""Sales reports over delivered orders: products, months, categories, countries.

Conventions shared by every report here:

* exact repeated rows count once (see ``orderlens.operators.relations``);
* only orders whose status is exactly ``Delivered`` are revenue;
* line revenue is quantity x unit_price, exact; a null factor adds nothing;
* money is summed as decimals and rounded half away from zero only at the end.

Each function takes the table bundle and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    CANCELLED,
    RETURNED,
    as_money,
    line_revenue,
    mean_money,
    month_key,
    percent_of,
    round_money,
    rounded_ratio,
    status_flag,
    thousands_label,
)
from orderlens.model import ShopTables
from orderlens.operators.ranking import top_k, top_per_group
from orderlens.operators.relations import (
    customer_rows_with_multiplicity,
    order_lines,
    order_totals,
    product_lines,
    unique_products,
    line_cost_profit,
    with_single_row,
)


def product_sales(t: ShopTables) -> DataFrame:
    """Delivered units and revenue per product_id (products that exist only).

    Lines are aggregated per product before the product attributes are
    attached, so a product on a tenth of all lines is combined map-side and
    the join runs at product grain.
    """
    per_product = order_lines(t).groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), F.sum(line_revenue()).alias("revenue")
    )
    products = unique_products(t.products).select("product_id", "product_name", "category")
    return per_product.join(products, "product_id")


def top_products(t: ShopTables, n: int = 10) -> DataFrame:
    """The n products with the largest delivered revenue (ties: smaller product_id).

    Grouped by product id, never by name: products sharing a name stay apart.
    """
    best = top_k(product_sales(t), "revenue", n, [F.col("product_id")])
    return best.select(
        "product_name",
        "category",
        F.col("units_sold").cast("bigint").alias("units_sold"),
        round_money("revenue").alias("revenue"),
    )


def _monthly(t: ShopTables) -> DataFrame:
    return (
        order_totals(t)
        .groupBy(month_key("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("num_orders"),
            F.sum("lines").alias("num_lines"),
            F.sum("revenue").alias("revenue"),
        )
    )


def monthly_revenue(t: ShopTables) -> DataFrame:
    """Delivered revenue and orders (with lines) per yyyy-MM of the order date."""
    return (
        _monthly(t)
        .select("month", F.col("num_orders").cast("bigint"), round_money("revenue").alias("revenue"))
        .orderBy(F.col("month").asc_nulls_first())
    )


def revenue_series(t: ShopTables) -> DataFrame:
    """Chart data: unrounded delivered revenue per order month."""
    return _monthly(t).select("month", as_money("revenue").alias("revenue")).orderBy(
        F.col("month").asc_nulls_first()
    )


def monthly_order_value(t: ShopTables) -> DataFrame:
    """Average delivered order value and lines per order, per order month."""
    return (
        _monthly(t)
        .select(
            "month",
            F.col("num_orders").cast("bigint"),
            F.col("num_lines").cast("bigint"),
            round_money("revenue").alias("revenue"),
            mean_money("revenue", "num_orders").alias("avg_order_value"),
            rounded_ratio("num_lines", "num_orders").alias("lines_per_order"),
        )
        .orderBy(F.col("month").asc_nulls_first())
    )


def _customer_period_totals(t: ShopTables, *keys) -> DataFrame:
    """Delivered orders and revenue per customer_id and extra keys (order grain first)."""
    return (
        order_totals(t)
        .groupBy("customer_id", *keys)
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    )


def country_segment_revenue(t: ShopTables) -> DataFrame:
    """Delivered revenue and distinct orders per (country, segment) as stored.

    A customer id with several distinct rows counts under each row, as a
    join of the lines to customers would; the revenue is aggregated per
    customer first and multiplied by the number of matching rows.
    """
    per_customer = _customer_period_totals(t)
    rows = customer_rows_with_multiplicity(t.customers, "country", "segment")
    return (
        per_customer.join(rows, "customer_id")
        .groupBy("country", "segment")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(F.col("revenue") * F.col("copies")).alias("revenue"),
        )
        .select("country", "segment", F.col("orders").cast("bigint"), round_money("revenue").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("country").asc_nulls_first(), F.col("segment").asc_nulls_first())
    )


def _revenue_by_country(t: ShopTables) -> DataFrame:
    per_customer = _customer_period_totals(t)
    rows = customer_rows_with_multiplicity(t.customers, "country")
    return (
        per_customer.join(rows, "customer_id")
        .groupBy("country")
        .agg(F.sum(F.col("revenue") * F.col("copies")).alias("revenue"))
    )


def revenue_by_country(t: ShopTables) -> DataFrame:
    """Chart data: unrounded delivered revenue per customer country as stored."""
    return _revenue_by_country(t).select("country", as_money("revenue").alias("revenue")).orderBy(
        F.col("revenue").desc_nulls_last(), F.col("country").asc_nulls_first()
    )


def monthly_country_revenue(t: ShopTables) -> DataFrame:
    """Delivered revenue and distinct orders per (order month, customer country)."""
    per_customer = _customer_period_totals(t, month_key("order_date").alias("month"))
    rows = customer_rows_with_multiplicity(t.customers, "country")
    return (
        per_customer.join(rows, "customer_id")
        .groupBy("month", "country")
        .agg(F.sum("orders").alias("orders"), F.sum(F.col("revenue") * F.col("copies")).alias("revenue"))
        .select("month", "country", F.col("orders").cast("bigint"), round_money("revenue").alias("revenue"))
        .orderBy(F.col("month").asc_nulls_first(), F.col("country").asc_nulls_first())
    )


def _category_measures(t: ShopTables) -> DataFrame:
    lines = line_cost_profit(product_lines(t))
    return lines.groupBy("category").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").alias("units_sold"),
        F.sum("line_revenue").alias("revenue"),
        F.sum("line_cost").alias("cost"),
        F.sum("line_profit").alias("profit"),
    )


def category_profit(t: ShopTables) -> DataFrame:
    """Delivered revenue, cost, profit and margin per category as stored.

    Margin = 100 x profit / revenue (a ratio of sums), null for zero revenue.
    Distinct orders do not add up across categories.
    """
    m = _category_measures(t)
    return m.select(
        "category",
        F.col("orders").cast("bigint"),
        F.col("units_sold").cast("bigint"),
        round_money("revenue").alias("revenue"),
        round_money("cost").alias("cost"),
        round_money("profit").alias("profit"),
        percent_of("profit", "revenue", money=True).alias("profit_margin_pct"),
    ).orderBy(F.col("profit").desc_nulls_last(), F.col("category").asc_nulls_first())


def category_profit_brief(t: ShopTables) -> DataFrame:
    """category_profit without orders and cost; the margin is named margin_pct."""
    return category_profit(t).select(
        "category", "units_sold", "revenue", "profit", F.col("profit_margin_pct").alias("margin_pct")
    )


def _category_revenue(t: ShopTables) -> DataFrame:
    return product_sales(t).groupBy("category").agg(F.sum("revenue").alias("revenue"))


def revenue_by_category(t: ShopTables) -> DataFrame:
    """Chart data: unrounded delivered revenue per category, with a ``$586k`` caption."""
    return (
        _category_revenue(t)
        .select("category", as_money("revenue").alias("revenue"))
        .withColumn("revenue_label", thousands_label("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def category_revenue_share(t: ShopTables) -> DataFrame:
    """Each category's share of delivered revenue (category sum over total sum)."""
    per_category = _category_revenue(t)
    total = per_category.agg(F.sum("revenue").alias("_total"))
    return (
        with_single_row(per_category, total)
        .select(
            "category",
            round_money("revenue").alias("revenue"),
            percent_of("revenue", "_total", money=True).alias("share_pct"),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def monthly_category_revenue(t: ShopTables) -> DataFrame:
    """Delivered revenue, units and distinct orders per (order month, category)."""
    lines = product_lines(t)
    return (
        lines.groupBy(month_key("order_date").alias("month"), "category")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.sum("quantity").alias("units_sold"),
            F.sum(line_revenue()).alias("revenue"),
        )
        .select(
            "month",
            "category",
            F.col("orders").cast("bigint"),
            F.col("units_sold").cast("bigint"),
            round_money("revenue").alias("revenue"),
        )
        .orderBy(F.col("month").asc_nulls_first(), F.col("category").asc_nulls_first())
    )


def top_products_per_category(t: ShopTables, n: int = 5) -> DataFrame:
    """The n best products by delivered revenue within each category; ties share a rank."""
    ranked = top_per_group(product_sales(t), ["category"], "revenue", n, name="rank_in_category")
    return ranked.select(
        "category",
        "product_id",
        "product_name",
        F.col("units_sold").cast("bigint"),
        round_money("revenue").alias("revenue"),
        "rank_in_category",
    ).orderBy(F.col("category").asc_nulls_first(), "rank_in_category", "product_id")


def category_return_rates(t: ShopTables) -> DataFrame:
    """Per category, over all statuses: distinct orders, cancelled and returned *lines*,
    and their rates against distinct orders.

    The rates deliberately mix grains (lines over orders) and can pass 100%.
    """
    lines = product_lines(t, status=None)
    m = lines.groupBy("category").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum(status_flag(CANCELLED)).alias("cancelled"),
        F.sum(status_flag(RETURNED)).alias("returned"),
    )
    return m.select(
        "category",
        F.col("total_orders").cast("bigint"),
        F.col("cancelled").cast("bigint"),
        F.col("returned").cast("bigint"),
        percent_of("cancelled", "total_orders").alias("cancellation_rate_pct"),
        percent_of("returned", "total_orders").alias("return_rate_pct"),
    ).orderBy(F.col("return_rate_pct").desc_nulls_last(), F.col("category").asc_nulls_first())


def category_return_rates_brief(t: ShopTables) -> DataFrame:
    """category_return_rates without the cancellation rate."""
    return category_return_rates(t).drop("cancellation_rate_pct")


def product_return_rates(t: ShopTables) -> DataFrame:
    """Per product, over all statuses: distinct orders, and the distinct returned and
    cancelled orders among them, with their rates (never above 100).

    Lines are first reduced to (order, product, status), which the lines'
    partitioning on order_id already clusters, then counted per product.
    """
    per_order_product = order_lines(t, status=None).select("order_id", "product_id", "status").distinct()
    per_product = per_order_product.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(status_flag(RETURNED)).alias("returned_orders"),
        F.sum(status_flag(CANCELLED)).alias("cancelled_orders"),
    )
    products = unique_products(t.products).select("product_id", "product_name", "category")
    return (
        per_product.join(products, "product_id")
        .select(
            "product_id",
            "product_name",
            "category",
            F.col("total_orders").cast("bigint"),
            F.col("returned_orders").cast("bigint"),
            F.col("cancelled_orders").cast("bigint"),
            percent_of("returned_orders", "total_orders").alias("return_rate_pct"),
            percent_of("cancelled_orders", "total_orders").alias("cancellation_rate_pct"),
        )
        .orderBy(F.col("return_rate_pct").desc_nulls_last(), "product_id")
    )


def discount_by_category(t: ShopTables) -> DataFrame:
    """List value against price paid on delivered lines per category (discount depth)."""
    lines = product_lines(t).where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("price").isNotNull()
    )
    m = lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("unit_price") < F.col("price"), 1).otherwise(0)).alias("discounted_lines"),
        F.sum(F.col("quantity") * F.col("price")).alias("list_value"),
        F.sum(line_revenue()).alias("paid"),
    )
    return m.select(
        "category",
        F.col("lines").cast("bigint"),
        F.col("discounted_lines").cast("bigint"),
        round_money("list_value").alias("list_value"),
        round_money("paid").alias("paid"),
        percent_of(F.col("list_value") - F.col("paid"), "list_value", money=True).alias("discount_pct"),
    ).orderBy(F.col("category").asc_nulls_first())


def category_price_elasticity(t: ShopTables) -> DataFrame:
    """Whether deeper discounts move volume: per category, delivered units per
    order month against that month's discount depth.

    A month's discount depth is 100 x (list value - price paid) / list value
    over its priced delivered lines (a ratio of sums, exact to 2 places).
    Per category: the months with sales, total units, the shallowest and
    deepest monthly discount, the Pearson correlation of monthly units with
    depth, and the least-squares slope in units per discount point (both null
    when either side does not vary).  Lines roll up to (category, month) with
    a partial aggregate before any shuffle, so the per-category statistics run
    over one row per month.
    """
    monthly = _priced_lines(t).groupBy("category", month_key("order_date").alias("month")).agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("list_value"),
        F.sum(line_revenue()).alias("paid"),
    )
    return _discount_response(monthly, "category")


def _discount_response(monthly: DataFrame, key: str) -> DataFrame:
    """Per ``key``: months, units, the shallowest and deepest monthly discount,
    and the correlation and slope of monthly units on discount depth (null
    when either side does not vary).  ``monthly`` has one row per key and
    month with units, list_value and paid."""
    monthly = monthly.where(F.col("month").isNotNull() & (F.col("list_value") != 0)).withColumn(
        "discount_pct", percent_of(F.col("list_value") - F.col("paid"), "list_value", money=True)
    )
    x = F.col("discount_pct").cast("double")
    y = F.col("units").cast("double")
    per_key = monthly.groupBy(key).agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("units").alias("units"),
        F.min("discount_pct").alias("min_discount_pct"),
        F.max("discount_pct").alias("max_discount_pct"),
        F.corr(y, x).alias("_corr"),
        F.regr_slope(y, x).alias("_slope"),
        F.var_pop(x).alias("_var_x"),
        F.var_pop(y).alias("_var_y"),
    )
    varies = (F.col("months") > 1) & (F.col("_var_x") > 0)
    return per_key.select(
        key,
        F.col("months").cast("bigint"),
        F.col("units").cast("bigint"),
        "min_discount_pct",
        "max_discount_pct",
        F.when(varies & (F.col("_var_y") > 0), F.col("_corr")).alias("units_discount_corr"),
        F.when(varies, F.col("_slope")).alias("units_per_discount_point"),
    ).orderBy(F.col(key).asc_nulls_first())


def _priced_lines(t: ShopTables) -> DataFrame:
    return product_lines(t).where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("price").isNotNull()
    )


def segment_discount_response(t: ShopTables) -> DataFrame:
    """Which customer segments respond to discounts: per segment, delivered units
    per order month against that month's discount depth, with the same
    statistics as ``category_price_elasticity``.

    Lines roll up to (customer, month) first, so a hot customer is combined
    map-side; the segment is attached at that grain, each distinct customer
    row of an id counting once.
    """
    per_customer = _priced_lines(t).groupBy("customer_id", month_key("order_date").alias("month")).agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("list_value"),
        F.sum(line_revenue()).alias("paid"),
    )
    rows = customer_rows_with_multiplicity(t.customers, "segment")
    monthly = (
        per_customer.join(rows, "customer_id")
        .groupBy("segment", "month")
        .agg(
            F.sum(F.col("units") * F.col("copies")).alias("units"),
            F.sum(F.col("list_value") * F.col("copies")).alias("list_value"),
            F.sum(F.col("paid") * F.col("copies")).alias("paid"),
        )
    )
    return _discount_response(monthly, "segment")


def basket_size_distribution(t: ShopTables) -> DataFrame:
    """Delivered orders per (order month, basket size), where basket size is the
    number of distinct products on the order, with each size's share of the
    month's orders.

    Sizes the pair analysis and tracks basket growth.  Baskets are counted at
    order grain on the lines' order_id partitioning; only the (month, size)
    rollup, a few rows per month, is shuffled again.  Orders without a date
    are left out.
    """
    baskets = (
        order_lines(t)
        .groupBy("order_id", "customer_id", "order_date", "status")
        .agg(F.countDistinct("product_id").alias("basket_size"))
        .where(F.col("order_date").isNotNull())
    )
    sizes = baskets.groupBy(month_key("order_date").alias("month"), "basket_size").agg(
        F.count(F.lit(1)).alias("orders")
    )
    months = sizes.groupBy("month").agg(F.sum("orders").alias("_month_orders"))
    return (
        sizes.join(months, "month")
        .select(
            "month",
            F.col("basket_size").cast("bigint"),
            F.col("orders").cast("bigint"),
            percent_of("orders", "_month_orders").alias("share_pct"),
        )
        .orderBy("month", "basket_size")
    )


def monthly_status_mix(orders: DataFrame) -> DataFrame:
    """Orders per (order month, status as stored) and their share of the month.

    Every distinct order counts, with or without lines; ``Delivered`` and
    ``delivered`` are different statuses and null is its own.
    """
    from pyspark.sql import Window

    from orderlens.operators.relations import unique_orders

    per_cell = (
        unique_orders(orders)
        .groupBy(month_key("order_date").alias("month"), "status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    # The window runs over the aggregated (month x status) cells only.
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return per_cell.select(
        "month",
        "status",
        F.col("orders").cast("bigint"),
        percent_of(F.col("orders"), month_total).alias("share_pct"),
    ).orderBy(F.col("month").asc_nulls_first(), F.col("status").asc_nulls_first())


def revenue_change_drivers(t: ShopTables) -> DataFrame:
    """Why delivered revenue changed from one calendar month to the next, per category.

    Each product's month is compared with the month before.  Sold in both:
    ``volume_effect`` is the change in units at the earlier price, and
    ``price_effect`` the rest.  ``new_products`` and ``dropped_products`` are
    the revenue of products sold in only one of the two.  The four effects add
    up to revenue - previous_revenue.

    A product's sales also stand as "before" in the month after, so both months
    meet in one aggregate per (product, month) and no join is needed.
    """
    sold = (
        order_lines(t)
        .where(F.col("order_date").isNotNull() & (F.col("quantity") > 0) & F.col("unit_price").isNotNull())
        .groupBy("product_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).cast("decimal(38,2)").alias("revenue"))
        .join(unique_products(t.products).select("product_id", "category"), "product_id")
    )
    span = sold.agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    at = [F.struct(month.alias("month"), F.lit(now).alias("now")) for month, now in ((F.col("month"), True), (F.add_months("month", 1), False))]
    compared = (
        sold.select("product_id", "category", "units", "revenue", F.explode(F.array(*at)).alias("at"))
        .groupBy("product_id", "category", F.col("at.month").alias("month"))
        .agg(
            *[F.sum(F.when(F.col("at.now"), F.col(c))).alias(c) for c in ("units", "revenue")],
            *[F.sum(F.when(~F.col("at.now"), F.col(c))).alias(f"previous_{c}") for c in ("units", "revenue")],
        )
    )
    in_both = F.col("units").isNotNull() & F.col("previous_units").isNotNull()
    more_units = F.col("previous_revenue") * (F.col("units") - F.col("previous_units"))
    effects = {
        "revenue": F.col("revenue"),
        "previous_revenue": F.col("previous_revenue"),
        "volume_effect": F.col("volume"),
        "price_effect": F.when(in_both, F.col("revenue") - F.col("previous_revenue") - F.col("volume")),
        "new_products": F.when(F.col("previous_units").isNull(), F.col("revenue")),
        "dropped_products": F.when(F.col("units").isNull(), -F.col("previous_revenue")),
    }
    return (
        with_single_row(compared, span)
        .where((F.col("month") > F.col("_first")) & (F.col("month") <= F.col("_last")))
        .withColumn("volume", rounded_ratio(more_units, "previous_units", num_scale=2))
        .groupBy(month_key("month").alias("month"), "category")
        .agg(*[as_money(F.coalesce(F.sum(effect), F.lit(0))).alias(name) for name, effect in effects.items()])
    )
