"""Loads and batches read their tables once; de-duplication keeps the partitions it was given."""

from __future__ import annotations

from dataclasses import replace

from orderlens.model import read_shop_tables
from orderlens.operators import relations
from orderlens.plans.batch import report_batch


def counted(df):
    """``df`` and a counter of the rows that were read from it."""
    rows = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), rows


def test_report_batch_reads_the_lines_once(spark, sf0001, scratch_dir):
    t = read_shop_tables(spark, sf0001)
    lines, rows = counted(t.order_items)
    report_batch(spark, replace(t, order_items=lines), f"{scratch_dir}/once-reports", ["monthly_revenue", "top_products", "loyalty_distribution"])
    assert rows.value == t.order_items.count()


def test_small_partitions_are_not_merged_before_rows_are_compared(spark, sf0001):
    t = read_shop_tables(spark, sf0001)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for rows in (relations.unique_orders(t.orders), relations.unique_lines(t.order_items), relations.unique_customers(t.customers)):
        assert rows.rdd.getNumPartitions() == parts
