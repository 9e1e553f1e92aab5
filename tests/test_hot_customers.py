"""Joins of orders to customers spread a customer with very many orders over several tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.model import read_shop_tables
from orderlens.operators import relations
from orderlens.plans import audits

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.mark.parametrize("job", [relations.customer_lines, audits.order_lines_enriched, audits.orders_before_signup])
def test_a_hot_customer_is_split(spark, sf001, job):
    t = read_shop_tables(spark, sf001)
    guest = F.when(F.col("order_id") % 2 == 0, F.lit(1)).otherwise(F.col("customer_id")).cast("bigint")
    t = type(t)(**{**vars(t), "orders": t.orders.withColumn("customer_id", guest)})
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    try:
        for key, value in SETTINGS.items():
            spark.conf.set(key, value)
        result = job(t)
        result.collect()
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
