"""Customer reports: lifetime value, rankings, loyalty bands, cohorts and retention.

Everything starts from ``customer_totals`` (one row per buying customer id
present in customers), which is aggregated at order grain and then customer
grain before any customer attribute is joined.  A customer id exported
with several distinct rows appears once per row wherever a report shows
attributes, and once per id wherever it counts customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    CANCELLED,
    LOYALTY_BANDS,
    RETURNED,
    as_money,
    loyalty_band,
    mean_money,
    month_key,
    percent_of,
    round_money,
    rounded_ratio,
    status_flag,
)
from orderlens.model import ShopTables
from orderlens.operators.ranking import rank_desc, top_k, top_per_group
from orderlens.operators.relations import (
    customer_ids,
    customer_rows_with_multiplicity,
    customer_totals,
    order_totals,
    unique_customers,
    unique_orders,
    with_joined_lines,
    with_single_row,
)


def customer_stats(t: ShopTables) -> DataFrame:
    """Per buying customer id: order_count, unrounded total_spent and numbered loyalty band."""
    return customer_totals(t).select(
        "customer_id",
        F.col("order_count").cast("bigint"),
        as_money("total_spent").alias("total_spent"),
        loyalty_band("order_count").alias("loyalty_band"),
    )


def _top_customer_ids(t: ShopTables, n: int) -> DataFrame:
    stats = customer_totals(t).select(
        "customer_id",
        F.col("order_count").cast("bigint").alias("total_orders"),
        F.col("total_spent").alias("lifetime_value"),
        mean_money("total_spent", "priced_lines").alias("avg_line_value"),
    )
    return top_k(stats, "lifetime_value", n, [F.col("customer_id")])


def top_customers(t: ShopTables, n: int = 20) -> DataFrame:
    """The n customer ids with the largest delivered lifetime value (ties: smaller id),
    one row per distinct customers row of each, with orders, value and mean line value.
    """
    best = _top_customer_ids(t, n)
    rows = unique_customers(t.customers).select("customer_id", "customer_name", "country", "segment")
    # ``best`` holds at most n rows: a proven bound for the broadcast.
    return (
        rows.join(F.broadcast(best), "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "country",
            "segment",
            "total_orders",
            round_money("lifetime_value").alias("lifetime_value"),
            "avg_line_value",
        )
        .orderBy(
            F.col("lifetime_value").desc_nulls_last(),
            "customer_id",
            F.col("customer_name").asc_nulls_first(),
            F.col("country").asc_nulls_first(),
            F.col("segment").asc_nulls_first(),
        )
    )


def top_customers_brief(t: ShopTables, n: int = 20) -> DataFrame:
    """top_customers without the average line value."""
    return top_customers(t, n).drop("avg_line_value")


def _country_candidates(t: ShopTables) -> DataFrame:
    totals = customer_totals(t).select("customer_id", "total_spent")
    rows = unique_customers(t.customers).select("customer_id", "customer_name", "country")
    return rows.join(totals, "customer_id")


def top_customers_per_country(t: ShopTables, n: int = 3, rounded: bool = True) -> DataFrame:
    """The top n customers by delivered spend within each country; ties share a rank.

    Each distinct customers row is a candidate in its own country.  Ranks use
    the unrounded spend.  A tie can give more than n rows in a country.
    """
    ranked = top_per_group(_country_candidates(t), ["country"], "total_spent", n, name="rank_in_country")
    spent = round_money("total_spent") if rounded else as_money("total_spent")
    return ranked.select(
        "country", "customer_name", spent.alias("total_spent"), "rank_in_country", "customer_id"
    ).orderBy(F.col("country").asc_nulls_first(), "rank_in_country", "customer_id").drop("customer_id")


def top_customers_per_country_raw(t: ShopTables, n: int = 3) -> DataFrame:
    """top_customers_per_country with spend left unrounded."""
    return top_customers_per_country(t, n, rounded=False)


def _band_summary(t: ShopTables, numbered: bool) -> DataFrame:
    stats = customer_totals(t)
    return stats.groupBy(loyalty_band("order_count", numbered=numbered).alias("customer_type")).agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.sum("total_spent").alias("_spent"),
        F.count("total_spent").alias("_priced"),
        F.min("order_count").alias("_smallest"),
    )


def loyalty_distribution(t: ShopTables) -> DataFrame:
    """Buying customers per loyalty band (numbered labels) with their mean lifetime value."""
    return (
        _band_summary(t, numbered=True)
        .select(
            "customer_type",
            F.col("num_customers").cast("bigint"),
            mean_money("_spent", "_priced").alias("avg_lifetime_value"),
        )
        .orderBy("customer_type")
    )


def loyalty_profile(t: ShopTables) -> DataFrame:
    """Chart data: bands with plain labels, customer counts and the unrounded mean
    value as a double, ordered by each band's smallest order count."""
    return (
        _band_summary(t, numbered=False)
        .orderBy("_smallest")
        .select(
            "customer_type",
            F.col("num_customers").cast("bigint"),
            (F.col("_spent").cast("double") / F.col("_priced")).alias("avg_value"),
        )
    )


def segment_loyalty_mix(t: ShopTables) -> DataFrame:
    """Buying customers per (segment, numbered loyalty band) with mean lifetime value.

    A customer id with several distinct segments counts once under each.
    """
    stats = customer_totals(t).select("customer_id", "order_count", "total_spent")
    segments = unique_customers(t.customers).select("customer_id", "segment").distinct()
    return (
        stats.join(segments, "customer_id")
        .groupBy("segment", loyalty_band("order_count").alias("customer_type"))
        .agg(
            F.count(F.lit(1)).alias("num_customers"),
            F.sum("total_spent").alias("_spent"),
            F.count("total_spent").alias("_priced"),
        )
        .select(
            "segment",
            "customer_type",
            F.col("num_customers").cast("bigint"),
            mean_money("_spent", "_priced").alias("avg_lifetime_value"),
        )
        .orderBy(F.col("segment").asc_nulls_first(), "customer_type")
    )


def customer_value_rank(t: ShopTables) -> DataFrame:
    """Every buying customer ranked by delivered lifetime value over the whole shop.

    Ties share a rank and leave a gap; the ranking is computed without
    gathering the customers into one partition (see ``rank_desc``).
    """
    stats = customer_totals(t).select("customer_id", "order_count", "total_spent")
    ranked = rank_desc(stats, "total_spent", name="value_rank")
    return ranked.select(
        "customer_id",
        F.col("order_count").cast("bigint"),
        round_money("total_spent").alias("total_spent"),
        "value_rank",
    ).orderBy("value_rank", "customer_id")


def lapsed_customers(t: ShopTables, as_of: dt.date | str = "2025-11-30", gap: int = 180) -> DataFrame:
    """Buying customers whose last delivered order is more than ``gap`` days before ``as_of``.

    Orders with a null date are ignored entirely.
    """
    as_of_date = F.lit(as_of).cast("date")
    dated = order_totals(t).where(F.col("order_date").isNotNull())
    per_customer = dated.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("revenue").alias("total_spent"),
    )
    return (
        per_customer.join(customer_ids(t.customers), "customer_id", "left_semi")
        .select(
            "customer_id",
            "last_order_date",
            F.col("order_count").cast("bigint"),
            round_money("total_spent").alias("total_spent"),
            F.datediff(as_of_date, F.col("last_order_date")).cast("int").alias("days_since"),
        )
        .where(F.col("days_since") > F.lit(gap))
        .orderBy(F.col("days_since").desc(), "customer_id")
    )


def signup_cohort_revenue(t: ShopTables) -> DataFrame:
    """Delivered revenue and active buyers per (signup-month cohort, order month).

    A customer id with several distinct signup months counts in each of them.
    """
    per_customer_month = (
        order_totals(t)
        .groupBy("customer_id", month_key("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    )
    cohorts = (
        unique_customers(t.customers)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", month_key("signup_date").alias("cohort"))
        .distinct()
    )
    return (
        per_customer_month.join(cohorts, "customer_id")
        .groupBy("cohort", "month")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
        .select(
            "cohort",
            "month",
            F.col("buyers").cast("bigint"),
            F.col("orders").cast("bigint"),
            round_money("revenue").alias("revenue"),
        )
        .orderBy(F.col("cohort").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def order_cohort_retention(orders: DataFrame) -> DataFrame:
    """Monthly buyer retention by the month of each buyer's first delivered order.

    Reads orders only (orders without lines count).  months_since is the
    number of calendar months from the cohort month to the order month.
    """
    counted = (
        unique_orders(orders, "Delivered")
        .where(F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("order_month"))
    )
    # One row per (buyer, month) first: the buyer's first month and the
    # cohort sizes are then computed on that much smaller table.
    buyer_months = counted.distinct()
    firsts = buyer_months.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    active = buyer_months.join(firsts, "customer_id").withColumn(
        "months_since", F.months_between("order_month", "cohort_month").cast("int")
    )
    per_cell = active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("buyers"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        per_cell.join(sizes, "cohort_month")
        .select(
            month_key("cohort_month").alias("cohort"),
            "months_since",
            F.col("buyers").cast("bigint"),
            F.col("cohort_size").cast("bigint"),
            percent_of("buyers", "cohort_size").alias("retention_pct"),
        )
        .orderBy("cohort", "months_since")
    )


def country_return_rates(t: ShopTables) -> DataFrame:
    """Per customer country: distinct orders (any status, with or without lines) and
    the share returned or cancelled, at order grain."""
    orders = unique_orders(t.orders).select("customer_id", "status")
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(status_flag(RETURNED)).alias("returned_orders"),
        F.sum(status_flag(CANCELLED)).alias("cancelled_orders"),
    )
    countries = customer_rows_with_multiplicity(t.customers, "country").select("customer_id", "country")
    m = (
        per_customer.join(countries, "customer_id")
        .groupBy("country")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum("returned_orders").alias("returned_orders"),
            F.sum("cancelled_orders").alias("cancelled_orders"),
        )
    )
    return m.select(
        "country",
        F.col("total_orders").cast("bigint"),
        F.col("returned_orders").cast("bigint"),
        F.col("cancelled_orders").cast("bigint"),
        percent_of("returned_orders", "total_orders").alias("return_rate_pct"),
        percent_of("cancelled_orders", "total_orders").alias("cancellation_rate_pct"),
    ).orderBy(F.col("return_rate_pct").desc_nulls_last(), F.col("country").asc_nulls_first())


def _winner(df: DataFrame, name: str, measure: str, alias: str) -> DataFrame:
    """One row: the non-null ``name`` with the largest non-null ``measure`` (ties: smaller name)."""
    candidates = df.where(F.col(name).isNotNull() & F.col(measure).isNotNull())
    return candidates.agg(
        F.min_by(F.col(name), F.struct(-F.col(measure), F.col(name))).alias(alias),
        F.max(F.col(measure)).alias(f"{alias}_measure"),
    )


def key_findings(t: ShopTables) -> DataFrame:
    """One row of headline findings built from the other reports' results.

    All reports read the same joined order lines, which are written once.
    Every part is a global aggregate with exactly one row, so combining them
    joins single rows only (``with_single_row``).
    """
    from orderlens.plans.sales import (
        _category_revenue,
        category_profit,
        category_return_rates,
        monthly_revenue,
        revenue_by_country,
    )

    t = with_joined_lines(t)
    monthly = monthly_revenue(t).agg(
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("num_orders").cast("bigint").alias("delivered_orders"),
        F.count("month").cast("bigint").alias("months"),
    )
    categories = _category_revenue(t)
    top_cat = _winner(categories, "category", "revenue", "top_category")
    all_rev = categories.agg(F.sum("revenue").alias("_all_revenue"))
    margin = _winner(category_profit(t), "category", "profit_margin_pct", "best_margin_category")
    country = _winner(revenue_by_country(t), "country", "revenue", "top_country")
    returns = _winner(category_return_rates(t), "category", "return_rate_pct", "highest_return_category")
    bands = loyalty_distribution(t).agg(
        F.max(F.when(F.col("customer_type") == LOYALTY_BANDS[3][1], F.col("avg_lifetime_value"))).alias("_loyal"),
        F.max(F.when(F.col("customer_type") == LOYALTY_BANDS[1][1], F.col("avg_lifetime_value"))).alias("_occasional"),
    )
    one_row = monthly
    for part in (top_cat, all_rev, margin, country, returns, bands):
        one_row = with_single_row(one_row, part)
    return one_row.select(
        "total_revenue",
        "delivered_orders",
        "months",
        "top_category",
        percent_of("top_category_measure", "_all_revenue", money=True).alias("top_category_share_pct"),
        "best_margin_category",
        "top_country",
        "highest_return_category",
        rounded_ratio("_loyal", "_occasional", num_scale=2, den_scale=2).alias("loyal_to_occasional_ratio"),
    )


def customer_value_deciles(t: ShopTables, bands: int = 10) -> DataFrame:
    """Buying customers in ``bands`` equal-count bands by delivered lifetime value
    (band 1 the most valuable), with customers, revenue, its share of all
    revenue and the spend range of each band.

    A customer's band is floor(bands x (rank - 1) / n) + 1 from the shop-wide
    value rank (ties share a rank, so tied customers share a band), computed
    without a single-partition window.  Customers whose every line lacks a
    price rank last.
    """
    stats = customer_totals(t).select("customer_id", "total_spent")
    ranked = rank_desc(stats, "total_spent", name="value_rank")
    n = stats.agg(F.count(F.lit(1)).alias("_n"))
    banded = with_single_row(ranked, n).withColumn(
        "decile", (F.floor(F.lit(bands) * (F.col("value_rank") - 1) / F.col("_n")) + 1).cast("int")
    )
    per_band = banded.groupBy("decile").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("total_spent").alias("_revenue"),
        F.min("total_spent").alias("_min"),
        F.max("total_spent").alias("_max"),
    )
    total = per_band.agg(F.sum("_revenue").alias("_total"))
    return (
        with_single_row(per_band, total)
        .select(
            "decile",
            "customers",
            round_money("_revenue").alias("revenue"),
            percent_of("_revenue", "_total", money=True).alias("revenue_share_pct"),
            as_money("_min").alias("min_spent"),
            as_money("_max").alias("max_spent"),
        )
        .orderBy("decile")
    )


# Bands of days between a buyer's consecutive delivered orders: label, lowest day, highest day.
INTERVAL_BANDS = (
    ("0-7 days", 0, 7),
    ("8-30 days", 8, 30),
    ("31-90 days", 31, 90),
    ("91-180 days", 91, 180),
    ("181-365 days", 181, 365),
    ("366+ days", 366, None),
)


def repeat_purchase_interval(t: ShopTables) -> DataFrame:
    """Days from each buyer's previous delivered order to the next, per band.

    Counted orders are delivered orders with lines and a date (any buyer id);
    a buyer's orders are taken in (order_date, order_id) order and each order
    after the first is one repeat.  The previous order is found without
    gathering a buyer's orders into one task (``previous_in_group``), so a
    guest account holding a large share of all orders is spread out.
    Output: interval_band, repeat_orders, avg_days (2 places), in band order.
    """
    from orderlens.operators.ranking import previous_in_group

    dated = order_totals(t).where(F.col("order_date").isNotNull()).select("customer_id", "order_id", "order_date")
    with_prev = previous_in_group(dated, "customer_id", ["order_date", "order_id"], "order_date", name="previous_date")
    repeats = with_prev.where(F.col("previous_date").isNotNull()).withColumn(
        "days", F.datediff("order_date", "previous_date")
    )
    band = None
    for label, low, high in INTERVAL_BANDS:
        cond = F.col("days") >= low if high is None else F.col("days").between(low, high)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    position = None
    for pos, (_, low, high) in enumerate(INTERVAL_BANDS):
        cond = F.col("days") >= low if high is None else F.col("days").between(low, high)
        position = F.when(cond, F.lit(pos)) if position is None else position.when(cond, F.lit(pos))
    return (
        repeats.groupBy(band.alias("interval_band"), position.alias("_pos"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("repeat_orders"), F.sum("days").alias("_days"))
        .orderBy("_pos")
        .select("interval_band", "repeat_orders", rounded_ratio("_days", "repeat_orders").alias("avg_days"))
    )


def customer_master(customers: DataFrame) -> DataFrame:
    """One agreed record per customer id, from all its distinct rows.

    Countries and segments that differ only in case or outer white space are
    one value, written in its most frequent spelling.  Each column then takes
    the value that most of the customer's rows hold; nulls count only where
    there is nothing else, ties go to the first text or date in order.
    ``records`` is the number of distinct rows of the id.

    Values are counted per (customer, column, value), so a customer exported
    very often is combined before the shuffle.
    """
    columns = ["customer_name", "country", "segment", "signup_date"]
    spelled = F.col("column").isin("country", "segment")
    trimmed = F.regexp_replace("value", r"^\s+|\s+\z", "")
    counted = (
        unique_customers(customers)
        .select("customer_id", F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("v"))
        .select("customer_id", "v.column", "v.value")
        .withColumn("value", F.when(~spelled, F.col("value")).when(trimmed != "", trimmed))
        .groupBy("customer_id", "column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    key = F.lower("value")
    spellings = (
        counted.where(spelled & F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.sum("n").alias("n"))
        .groupBy("column", key.alias("key"))
        .agg(F.min(F.struct(-F.col("n"), "value"))["value"].alias("spelling"))
    )
    agreed = (
        counted.withColumn("key", F.when(spelled, key))
        .join(spellings, ["column", "key"], "left")
        .groupBy("customer_id", "column", F.coalesce("spelling", "value").alias("value"))
        .agg(F.sum("n").alias("n"))
    )

    def most_frequent(column: str) -> F.Column:
        of_column = (F.col("column") == column) & F.col("value").isNotNull()
        return F.min(F.when(of_column, F.struct(-F.col("n"), "value")))["value"]

    return agreed.groupBy("customer_id").agg(
        *[most_frequent(c).cast(customers.schema[c].dataType).alias(c) for c in columns],
        F.sum(F.when(F.col("column") == columns[0], F.col("n"))).alias("records"),
    )
