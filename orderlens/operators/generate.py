"""Stand-in orders and order lines generated from the shop's own tables.

Draws are repeatable and independent of partitioning: each one hashes
(seed, purpose, key) with MD5 and scales the first 32 bits to [0, 1), so the
same inputs and seed give the same rows on any cluster size.  The shop's
distributions are stated below as plain tables of weights.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import row_index

# Order status mix: status and weight.
STATUS_WEIGHTS = (("Delivered", 0.78), ("Shipped", 0.09), ("Cancelled", 0.07), ("Returned", 0.06))
# Lines per order: count and weight.
LINES_PER_ORDER_WEIGHTS = ((1, 0.40), (2, 0.30), (3, 0.15), (4, 0.10), (5, 0.05))
# Units per line: quantity and weight.
QUANTITY_WEIGHTS = ((1, 0.70), (2, 0.20), (3, 0.10))
# Price paid as a share of list price: factor and weight.
PRICE_FACTOR_WEIGHTS = ((Decimal("1.00"), 4 / 6), (Decimal("0.90"), 1 / 6), (Decimal("0.85"), 1 / 6))
# Orders are placed 1 to 800 days after signup; later than this day they are dropped.
MAX_DAYS_AFTER_SIGNUP = 800
LAST_ORDER_DATE = dt.date(2025, 11, 30)
# Line ids are order_id * LINE_SLOTS + position.
LINE_SLOTS = 5

# Customer segments and their weights.
SEGMENT_WEIGHTS = (("Consumer", 0.60), ("Business", 0.30), ("Premium", 0.10))
# Signups fall on this day plus 0 to SIGNUP_SPREAD_DAYS days.
FIRST_SIGNUP = dt.date(2023, 1, 1)
SIGNUP_SPREAD_DAYS = 700
# Unit cost as a share of list price: lowest and highest.
COST_SHARE = (0.4, 0.7)


def seeded_uniform(seed: int, tag: str, key: Column) -> Column:
    """A repeatable draw in [0, 1) from (seed, tag, key)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(2**32))


def weighted_choice(u: Column, choices) -> Column:
    """The value whose cumulative-weight interval holds ``u``."""
    expr = None
    cumulative = 0.0
    for value, weight in choices[:-1]:
        cumulative += weight
        expr = (F.when(u < F.lit(cumulative), F.lit(value)) if expr is None else expr.when(u < F.lit(cumulative), F.lit(value)))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)


def generate_orders(customers: DataFrame, attempts: int = 2000, seed: int = 42) -> DataFrame:
    """Stand-in orders for existing customers.

    Attempt k (1..attempts) picks a customer with a signup date uniformly with
    replacement, dates the order 1-800 days after that signup (the latest one
    when an id has several), drops it if that is after the last order date,
    and draws a status from the shop's mix.  Kept attempts keep order_id = k.
    """
    spark = customers.sparkSession
    candidates = (
        customers.where(F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("signup_date").alias("signup_date"))
    )
    indexed = row_index(candidates, "customer_id", name="pick")
    n = indexed.count()
    if n == 0:
        return spark.createDataFrame([], "order_id bigint, customer_id bigint, order_date date, status string")
    k = F.col("id")
    tries = spark.range(1, attempts + 1).select(
        F.col("id").alias("order_id"),
        F.floor(seeded_uniform(seed, "customer", k) * F.lit(n)).cast("bigint").alias("pick"),
        (F.floor(seeded_uniform(seed, "days", k) * F.lit(MAX_DAYS_AFTER_SIGNUP)) + 1).cast("int").alias("days"),
        weighted_choice(seeded_uniform(seed, "status", k), STATUS_WEIGHTS).alias("status"),
    )
    return (
        tries.join(indexed, "pick")
        .select("order_id", "customer_id", F.date_add("signup_date", F.col("days")).alias("order_date"), "status")
        .where(F.col("order_date") <= F.lit(LAST_ORDER_DATE))
    )


def generate_order_items(orders: DataFrame, products: DataFrame, seed: int = 42) -> DataFrame:
    """Stand-in order lines for existing orders and products.

    Each distinct order gets 1-5 lines; line p has order_item_id =
    order_id * 5 + p, a product drawn uniformly from products with a price,
    a quantity of 1-3 and a price paid of the list price times 1.0, 0.9 or
    0.85, rounded half away from zero to cents.
    """
    spark = orders.sparkSession
    priced = products.where(F.col("product_id").isNotNull() & F.col("price").isNotNull()).select("product_id", "price")
    indexed = row_index(priced, "product_id", name="pick")
    m = indexed.count()
    if m == 0:
        return spark.createDataFrame(
            [], "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(12,2)"
        )
    oid = F.col("order_id")
    lines = (
        orders.select("order_id")
        .where(oid.isNotNull())
        .distinct()
        .withColumn("_n", weighted_choice(seeded_uniform(seed, "lines", oid), LINES_PER_ORDER_WEIGHTS))
        .select("order_id", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_p"))
        .withColumn("order_item_id", oid * F.lit(LINE_SLOTS) + F.col("_p"))
    )
    line_key = F.col("order_item_id")
    drawn = lines.select(
        "order_item_id",
        "order_id",
        F.floor(seeded_uniform(seed, "product", line_key) * F.lit(m)).cast("bigint").alias("pick"),
        weighted_choice(seeded_uniform(seed, "quantity", line_key), QUANTITY_WEIGHTS).cast("int").alias("quantity"),
        weighted_choice(seeded_uniform(seed, "discount", line_key), PRICE_FACTOR_WEIGHTS).alias("_factor"),
    )
    return drawn.join(indexed, "pick").select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        F.round(F.col("price") * F.col("_factor"), 2).cast("decimal(12,2)").alias("unit_price"),
    )


def countries_of(customers: DataFrame) -> list[str]:
    """The countries in ``customers``, each once in its most frequent spelling."""
    country = F.trim("country")
    counted = customers.where(country != "").groupBy(country.alias("country")).count()
    named = counted.groupBy(F.lower("country").alias("key")).agg(F.max_by("country", F.struct("count", "country")).alias("country"))
    return [r["country"] for r in named.orderBy("key").collect()]


def generate_customers(customers: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """n stand-in customers with ids 1..n: a ``Customer_0001``-style name, a country of
    the stored ``customers`` drawn uniformly, a weighted segment and a uniform signup day."""
    from orderlens.functions.columns import customer_label

    k = F.col("id")
    known = countries_of(customers)
    pick = F.floor(seeded_uniform(seed, "country", k) * F.lit(len(known))) + 1
    country = F.try_element_at(F.array(*[F.lit(c) for c in known]).cast("array<string>"), pick.cast("int"))
    return customers.sparkSession.range(1, n + 1).select(
        k.alias("customer_id"),
        customer_label(k).alias("customer_name"),
        country.alias("country"),
        weighted_choice(seeded_uniform(seed, "segment", k), SEGMENT_WEIGHTS).alias("segment"),
        F.date_add(
            F.lit(FIRST_SIGNUP), F.floor(seeded_uniform(seed, "signup", k) * F.lit(SIGNUP_SPREAD_DAYS + 1)).cast("int")
        ).alias("signup_date"),
    )


def generate_products(products: DataFrame, seed: int = 42) -> DataFrame:
    """A stand-in for every stored product, with its id and category.

    The name is the stored one with the id in place of the variant letter, so
    names stay unique.  The list price is uniform in the range of the stored
    prices of the category, and the cost 40-70% of that price, in cents."""
    category = F.initcap(F.trim("category"))
    ranges = products.groupBy(category.alias("_category")).agg(F.min("price").alias("_low"), F.max("price").alias("_high"))
    pid = F.col("product_id")
    drawn = F.col("_low") + seeded_uniform(seed, "price", pid) * (F.col("_high") - F.col("_low"))
    share = F.lit(COST_SHARE[0]) + seeded_uniform(seed, "cost", pid) * F.lit(COST_SHARE[1] - COST_SHARE[0])
    base = F.regexp_replace(F.trim("product_name"), r"\s+[A-Z]\z", "")
    return (
        products.join(ranges, category.eqNullSafe(F.col("_category")))
        .select(
            pid,
            F.concat_ws(" ", base, pid).alias("product_name"),
            F.col("_category").alias("category"),
            F.round(drawn.cast("decimal(14,4)"), 2).cast("decimal(12,2)").alias("price"),
        )
        .withColumn("cost", F.round(F.col("price") * share.cast("decimal(10,8)"), 2).cast("decimal(12,2)"))
    )
