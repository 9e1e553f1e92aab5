"""What buyers have in common: categories that share buyers, and products bought one after another."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import month_key
from orderlens.model import ShopTables
from orderlens.operators.relations import order_lines, product_lines
from orderlens.session import ensure_checkpoint_dir

# A sketch keeps 2**14 hashes: counts are within about 1 %, at 128 KB a category and month.
_SKETCH = 14


def buyer_summaries(t: ShopTables) -> DataFrame:
    """(category, month, buyers): a Theta sketch of who bought what when, small enough to keep for good."""
    lines = product_lines(t).where("category IS NOT NULL AND order_date IS NOT NULL")
    return lines.groupBy("category", month_key("order_date").alias("month")).agg(F.theta_sketch_agg("customer_id", _SKETCH).alias("buyers"))


def buyer_overlap(summaries: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """How many buyers each two categories share from month ``first`` to ``last`` (yyyy-MM, both included).

    Reads only what ``buyer_summaries`` returned.  One row per pair of
    categories with buyers in these months: category_a, category_b, buyers_a,
    buyers_b and buyers_both, who bought in both at any time in the span.
    """
    for bound in (F.col("month") >= first if first else None, F.col("month") <= last if last else None):
        summaries = summaries if bound is None else summaries.where(bound)
    whole = summaries.groupBy("category").agg(F.theta_union_agg("buyers", _SKETCH).alias("buyers"))
    a, b = (whole.select(F.col("category").alias(f"category_{x}"), F.col("buyers").alias(f"sketch_{x}")) for x in "ab")
    # A row per category on either side, and every pair is part of the answer.
    return a.join(b, F.col("category_a") < F.col("category_b")).select(
        "category_a",
        "category_b",
        F.theta_sketch_estimate("sketch_a").alias("buyers_a"),
        F.theta_sketch_estimate("sketch_b").alias("buyers_b"),
        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).alias("buyers_both"),
    )


def purchase_sequences(t: ShopTables, min_buyers: int = 50, min_share: float = 0.01) -> DataFrame:
    """Products that at least ``min_buyers`` buyers and ``min_share`` of all bought one after another.

    ``products`` lists two or more product ids, each bought on a later date than
    the one before; ``buyers`` is how many did so.  Products that too few buyers
    have are dropped first.  What is left of a buyer's history is at most the
    frequent products of each day, also for a guest account.
    """
    ensure_checkpoint_dir(t.orders.sparkSession)
    bought = order_lines(t).where(F.col("order_date").isNotNull()).select("customer_id", "order_date", "product_id").distinct().checkpoint()
    everyone = bought.select("customer_id").distinct().count()
    least = max(min_buyers, min_share * everyone, 1)
    frequent = bought.groupBy("product_id").agg(F.countDistinct("customer_id").alias("buyers")).where(F.col("buyers") >= least)
    days = bought.join(frequent, "product_id", "left_semi").groupBy("customer_id", "order_date").agg(F.collect_set("product_id").alias("products"))
    histories = days.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("order_date", "products")))["products"].alias("sequence"))
    # A sequence of one day has nothing that follows.
    histories = histories.where(F.size("sequence") > 1).select("sequence").checkpoint()
    count = histories.count()
    if count < least:
        return histories.select(F.flatten("sequence").alias("products"), F.lit(0).cast("bigint").alias("buyers")).limit(0)
    # Half a buyer less keeps rounding from dropping sequences that just reach the bound.
    search = PrefixSpan(minSupport=max(0.0, (least - 0.5) / count), maxPatternLength=1_000, maxLocalProjDBSize=32_000_000, sequenceCol="sequence")
    found = search.findFrequentSequentialPatterns(histories)
    single = F.forall("sequence", lambda products: F.size(products) == 1)
    return found.where(single & (F.size("sequence") > 1) & (F.col("freq") >= least)).select(F.flatten("sequence").alias("products"), F.col("freq").alias("buyers"))
