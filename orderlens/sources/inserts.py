"""Inserts of new rows into stored shop tables, all or none.

A stored table is what it was at first plus the rows of every committed load.  A
load writes its new rows and its rejected ones into a folder of its own and then
adds one line to the list of loads.  Until that line is there, readers see
nothing of it, so a stop at any moment changes nothing; and the stored tables,
however large, are never copied.

Only stored rows whose key arrives again are compared with the new ones.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.model import SCHEMAS, SHOP_TABLES
from orderlens.operators.quality import FOREIGN_KEYS, PRIMARY_KEYS
from orderlens.session import ensure_checkpoint_dir, read_if_written

LOADS = "number bigint, load string"
REJECTED = "table_name string, rule string, row string"


def committed_loads(spark: SparkSession, root: str) -> list[str]:
    """The folders of all committed loads, oldest first: one short line each."""
    rows = read_if_written(spark, f"{root}/_loads", LOADS).orderBy("number", "load").collect()
    return [f"{root}/{r['load']}" for r in rows]


def stored_tables(spark: SparkSession, base: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """The four tables with the rows of every committed load under ``root``."""
    loads = committed_loads(spark, root)
    tables = {}
    for name in SHOP_TABLES:
        tables[name] = base[name].select(*SCHEMAS[name].fieldNames())
        if loads:
            tables[name] = tables[name].unionByName(spark.read.schema(SCHEMAS[name]).parquet(*[f"{load}/{name}" for load in loads]))
    return tables


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row that a committed load rejected: table_name, rule and the row as JSON."""
    loads = committed_loads(spark, root)
    return spark.read.schema(REJECTED).parquet(*[f"{load}/rejected_rows" for load in loads]) if loads else spark.createDataFrame([], REJECTED)


def _judge(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The distinct incoming rows with ``_copies`` and ``_rule``: null where a row may be inserted."""
    columns = incoming.columns
    new = incoming.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    held = stored.join(new.select(key).distinct(), key, "left_semi").select(*columns).distinct()
    # Grouping compares whole rows, nulls included.
    both = new.withColumn("_held", F.lit(False)).unionByName(held.withColumns({"_copies": F.lit(0).cast("bigint"), "_held": F.lit(True)}))
    both = both.groupBy(*columns).agg(F.sum("_copies").alias("_copies"), F.max("_held").alias("_held"))
    of_key = Window.partitionBy(key)
    both = both.withColumns({"_known": F.max("_held").over(of_key), "_versions": F.count_if(F.col("_copies") > 0).over(of_key)})
    incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    rule = (
        F.when(F.col("_held"), "duplicate")
        .when(incomplete, "null_column")
        .when(F.col("_known"), "stored_key")
        .when(F.col("_versions") > 1, "conflicting_rows")
    )
    return both.where("_copies > 0").select(*columns, "_copies", rule.alias("_rule"))


def insert_new_rows(spark: SparkSession, incoming: dict[str, DataFrame], base: dict[str, DataFrame], root: str) -> DataFrame:
    """Adds the rows of ``incoming`` that keep keys, mandatory values and references intact.

    Rows equal to a stored or another incoming row are duplicates.  Of the rest,
    rows with a null, rows whose key is stored and all rows of a key that come
    in several versions are rejected; then, parents first, rows that refer to
    nothing stored or inserted.  Returns rows_parsed, duplicates, rejected and
    inserted per table.  A second run with the same rows inserts nothing.
    """
    ensure_checkpoint_dir(spark)
    stored = stored_tables(spark, base, root)
    judged: dict[str, DataFrame] = {}
    for name in SHOP_TABLES:
        rows = _judge(incoming[name].select(*SCHEMAS[name].fieldNames()), stored[name], PRIMARY_KEYS[name])
        for child, column, parent, parent_key in FOREIGN_KEYS:
            if child == name:
                wanted = rows.where("_rule IS NULL").select(F.col(column).alias("_parent")).distinct()
                known = stored[parent].select(F.col(parent_key).alias("_parent")).join(wanted, "_parent", "left_semi")
                known = known.unionByName(judged[parent].where("_rule IS NULL").select(F.col(parent_key).alias("_parent")))
                known = known.distinct().withColumn("_found", F.lit(True))
                rule = F.when(F.col("_rule").isNull() & F.col("_found").isNull(), "missing_parent").otherwise(F.col("_rule"))
                rows = rows.join(known, F.col(column) == F.col("_parent"), "left").withColumn("_rule", rule).drop("_parent", "_found")
        judged[name] = rows.checkpoint()

    load = f"load-{uuid.uuid4().hex}"
    rejected, counts = [], []
    for name, rows in judged.items():
        columns = SCHEMAS[name].fieldNames()
        rows.where("_rule IS NULL").select(*columns).write.parquet(f"{root}/{load}/{name}")
        refused = F.coalesce(F.col("_rule") != "duplicate", F.lit(False))
        rejected.append(rows.where(refused).select(F.lit(name).alias("table_name"), F.col("_rule").alias("rule"), F.to_json(F.struct(*columns)).alias("row")))
        counts.append(
            rows.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_parsed"),
                F.coalesce(F.sum(F.col("_copies") - F.when(F.col("_rule") == "duplicate", 0).otherwise(1)), F.lit(0)).alias("duplicates"),
                F.count_if(refused).alias("rejected"),
                F.count_if(F.col("_rule").isNull()).alias("inserted"),
            )
        )
    reduce(DataFrame.unionByName, rejected).write.parquet(f"{root}/{load}/rejected_rows")
    number = len(committed_loads(spark, root)) + 1
    spark.createDataFrame([(number, load)], LOADS).coalesce(1).write.mode("append").parquet(f"{root}/_loads")
    return reduce(DataFrame.unionByName, counts)
