"""Ranking, top-k and top-n-per-group operators.

``top_k`` plans as Spark's TakeOrderedAndProject (each task keeps its own k
best rows; no global sort).  ``top_per_group`` ranks inside groups with a
literal limit, which Spark plans with a partial WindowGroupLimit before the
shuffle, so each task sends only its n best rows (plus ties) per group even
when a group is huge.  ``rank_desc`` ranks a whole table without a
single-partition window: distinct values are range-partitioned, ranked
inside their range, and offset by the row counts of the ranges before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import ensure_checkpoint_dir


def top_k(df: DataFrame, measure: str, k: int, tiebreak: list[str | Column]) -> DataFrame:
    """The k rows with the largest ``measure`` (nulls last), ties by ``tiebreak``."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *tiebreak).limit(k)


def rank_within(
    df: DataFrame, by: list[str], measure: str, name: str = "rank", ranges: int | None = None
) -> DataFrame:
    """Descending RANK of ``measure`` per group of ``by``, nulls last; ties share
    a rank and leave a gap.

    Same as ``rank() over (partition by by order by measure desc)``, without
    sending a whole group to one task: rank = 1 + rows of the group with a
    larger value.  Rows are counted per (group, value) with a partial
    aggregate, the counts are range-partitioned on (group, value desc) so a
    group holding a third of the rows spreads over many ranges, and each
    range's count for a group is offset by that group's rows in earlier
    ranges (a table of at most one row per group and range).
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in by] + [F.col(measure).desc_nulls_last()]
    ensure_checkpoint_dir(spark)
    df = df.checkpoint()  # the values and the join back to the rows both read it
    values = df.groupBy(*by, measure).agg(F.count(F.lit(1)).alias("_n"))
    values = values.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    in_range = (
        Window.partitionBy("_range", *by)
        .orderBy(F.col(measure).desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    values = values.withColumn("_before_in_range", F.coalesce(F.sum("_n").over(in_range), F.lit(0)))
    sizes = values.groupBy("_range", *by).agg(F.sum("_n").alias("_range_rows"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", *by, F.coalesce(F.sum("_range_rows").over(earlier), F.lit(0)).alias("_offset"))
    keys = ["_range", *by]
    joined = values.alias("v").join(
        offsets.alias("o"), [F.col(f"v.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys]
    )
    ranked = joined.select(
        *[F.col(f"v.{c}").alias(f"_k{i}") for i, c in enumerate(by)],
        F.col(f"v.{measure}").alias("_kv"),
        (F.col("o._offset") + F.col("v._before_in_range") + F.lit(1)).cast("bigint").alias(name),
    )
    cond = [df[c].eqNullSafe(ranked[f"_k{i}"]) for i, c in enumerate(by)] + [df[measure].eqNullSafe(ranked["_kv"])]
    return df.join(ranked, cond).drop(*[f"_k{i}" for i in range(len(by))], "_kv")


def top_per_group(df: DataFrame, by: list[str], measure: str, n: int, name: str = "rank") -> DataFrame:
    """Rows whose descending rank of ``measure`` within their group is at most n.

    Ties can give more than n rows.  Uses the rank with a literal bound, which
    Spark turns into a partial per-task limit ahead of the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= F.lit(n)).withColumn(
        name, F.col(name).cast("bigint")
    )


def rank_desc(df: DataFrame, measure: str, name: str = "rank", ranges: int | None = None) -> DataFrame:
    """Global descending RANK of ``measure`` over the whole table, nulls last.

    rank = 1 + number of rows with a strictly larger value (nulls rank after
    every value).  Steps, all distributed:

    1. count rows per distinct value (a partial aggregate, so a value held by
       a third of the rows is combined map-side);
    2. range-partition the distinct values in descending order and compute,
       inside each range, the rows of larger values in that range;
    3. add the rows of all earlier ranges (one number per range: a table
       whose size is the number of ranges, safe to broadcast);
    4. join the ranks back to the rows on the value.
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(measure)
    order = key.desc_nulls_last()
    ensure_checkpoint_dir(spark)
    df = df.checkpoint()  # the values and the join back to the rows both read it
    values = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    # Range bounds are sampled each time a plan runs, so the ranged values are
    # written once (a reliable checkpoint in the shared checkpoint folder) and
    # both uses below read the same assignment.
    values = (
        values.repartitionByRange(ranges, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    )
    in_range = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    values = values.withColumn("_before_in_range", F.coalesce(F.sum("_n").over(in_range), F.lit(0)))
    range_sizes = values.groupBy("_range").agg(F.sum("_n").alias("_range_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_sizes.select(
        "_range", F.coalesce(F.sum("_range_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    ranked_values = values.join(F.broadcast(offsets), "_range").select(
        measure, (F.col("_offset") + F.col("_before_in_range") + F.lit(1)).cast("bigint").alias(name)
    )
    return df.join(ranked_values, df[measure].eqNullSafe(ranked_values[measure])).drop(ranked_values[measure])


def row_index(df: DataFrame, key: str, name: str = "row_index", ranges: int | None = None) -> DataFrame:
    """Number the rows 0..n-1 in ascending order of a unique, non-null ``key``.

    Same range-offset scheme as ``rank_desc``: rows are range-partitioned on
    the key (written once through a reliable checkpoint so both uses agree),
    numbered inside their range, and shifted by the sizes of earlier ranges.
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(ranges, F.col(key).asc()).withColumn("_range", F.spark_partition_id()).checkpoint()
    in_range = Window.partitionBy("_range").orderBy(key)
    numbered = ranged.withColumn("_pos", F.row_number().over(in_range) - 1)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_range", "_pos", "_offset")
    )


def previous_in_group(
    df: DataFrame, key: str, order: list[str], value: str, name: str = "previous", ranges: int | None = None
) -> DataFrame:
    """Add the ``value`` of the previous row of the same ``key`` in ``order``
    (null for a key's first row), like ``lag`` over a window partitioned by key,
    without sending all rows of one key to one task.

    Rows are range-partitioned on (key, *order), so a key holding a third of
    the rows spreads over many ranges.  Inside each range the previous value
    comes from ``lag``; the first row of a key in a range takes the last row
    of that key in the nearest earlier range.  Those per-range tails hold one
    row per key and range, so their own window by key is bounded by the
    number of ranges.  The ranged rows are checkpointed once so every use sees
    the same range assignment.
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    ordered = [F.col(key)] + [F.col(c) for c in order]
    ranged = df.repartitionByRange(ranges, *ordered).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_range", key).orderBy(*order)
    with_local = ranged.withColumn("_local_prev", F.lag(value).over(local)).withColumn(
        "_first_in_range", F.row_number().over(local) == 1
    )
    tails = ranged.groupBy("_range", key).agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_tail")
    )
    tails = tails.withColumn("_prev_tail", F.lag("_tail").over(Window.partitionBy(key).orderBy("_range"))).drop("_tail")
    return (
        with_local.join(tails, ["_range", key], "left")
        .withColumn(name, F.when(F.col("_first_in_range"), F.col("_prev_tail")).otherwise(F.col("_local_prev")))
        .drop("_range", "_local_prev", "_first_in_range", "_prev_tail")
    )


def latest_before(df: DataFrame, key: str, order: list[str], value: str, name: str = "latest", ranges: int | None = None) -> DataFrame:
    """Add the last non-null ``value`` among the rows of the same ``key`` up to each row in ``order``.

    This is how rows look up the state that other rows set, as in an as-of
    join.  As in ``previous_in_group``, a key with very many rows spreads over
    ranges, and only one row per key and range carries over to later ranges.
    """
    if ranges is None:
        ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(ranges, key, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    so_far = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    last = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    tails = ranged.groupBy("_range", key).agg(last.alias("_tail")).withColumn("_tail", F.last("_tail", ignorenulls=True).over(earlier))
    local = ranged.withColumn(name, F.last(value, ignorenulls=True).over(so_far))
    return local.join(tails, ["_range", key], "left").withColumn(name, F.coalesce(name, "_tail")).drop("_range", "_tail")
