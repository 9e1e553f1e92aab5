"""Merkle manifest of a table: one digest for all of it, and for every row a proof against that digest.

Rows are leaves.  The rows of each group, in the order of their ids, form a
tree, and the groups' roots form one more tree above them.  ``FANOUT``
neighbours have one parent: the SHA-256 of their digests in a row.  The last
parent of a level may have fewer children, even one; a lone leaf is its own root.

Trees are cut into aligned blocks of ``FANOUT ** 2`` leaves.  Blocks then climb
by butterfly exchange: in round r, the up to ``FANOUT`` blocks whose numbers
differ in digit r alone swap the roots that they have reached, and each hashes
the next ancestor for itself.  So after the last round every block knows its
whole path upwards, and nothing has to be sent down again.  Where the last
subtree of a round has fewer blocks than its neighbours, its blocks also stand
in for the missing ones.

Only DataFrame functions are used.  Texts are hashed where they are read and
never shuffled; a shuffled row has about a hundred bytes, and one block's row
``FANOUT ** 2`` times as much, at any size of table or group.

Defined cases: a null value has a digest of its own, a null group is a group and
comes first, null ids come first; rows with equal ids are ordered by digest;
repeated rows are leaves of their own; an empty table has no rows and no root.
Columns that are not named are not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.batches import broadcast_if_small

FANOUT = 16
_BLOCK = FANOUT**2
_NO_STEPS = "cast(array() as array<struct<before:string,after:string>>)"


def row_digest(*values: Column) -> Column:
    """SHA-256 (lower-case hex) of the values, each as byte count, colon and text; ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; any change to the row or the proof changes it."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_text(proof: Column) -> Column:
    """All sibling digests of a proof, from the leaf's level up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def prove_rows(
    rows: DataFrame, columns: Sequence[str], group_col: str = "source", id_col: str = "doc_id", carry: Sequence[str] = ()
) -> DataFrame:
    """One row per row: its id and the columns in ``carry``, then leaf, subroot (of its group), root and proof.

    The leaf is the digest of ``columns``.  The proof is an array of steps
    (before, after): the digests on both sides at each level; see ``fold``.
    """
    names = dict.fromkeys([id_col, *carry])
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit("")).alias("tree"),
        F.col(f"`{id_col}`").alias("id"),
        row_digest(*[F.col(f"`{c}`") for c in columns]).alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
    )
    groups = _climb(leaves)
    tops = groups.groupBy("tree").agg(F.first("root").alias("digest"))
    tops = tops.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", F.col("tree").alias("row"))
    above = _leaves(_climb(tops)).select(
        F.col("row").alias("tree"), F.col("digest").alias("subroot"), F.col("root").alias("top"), F.col("proof").alias("last_steps")
    )
    joined = groups.join(broadcast_if_small(above.checkpoint(), rows=10_000), "tree")
    return _leaves(joined, "subroot", "top", "last_steps").select(
        "row.*",
        F.col("digest").alias("leaf"),
        "subroot",
        F.col("top").alias("root"),
        F.concat("proof", "last_steps").alias("proof"),
    )


def _climb(leaves: DataFrame) -> DataFrame:
    """A row per block of the trees in ``leaves`` (tree, id, digest, row): its leaves, their number in the tree, steps upwards and root."""
    blocks = (
        _numbered(leaves)
        .groupBy("tree", "size", F.expr(f"place div {_BLOCK}").alias("at"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("leaves"))
        .withColumn("parents", _parents(F.col("leaves.digest"), F.col("size") > 1))
        .checkpoint()
    )
    count = F.expr(f"(size - 1) div {_BLOCK} + 1")
    digest = _parents(F.col("parents"), F.col("size") > FANOUT)[0]
    paths = blocks.select("tree", count.alias("count"), "at", digest.alias("root"), F.expr(_NO_STEPS).alias("steps"))
    most, reach = paths.agg(F.max("count")).first()[0] or 0, 1
    while reach < most:
        paths = _swap(paths, reach)
        reach *= FANOUT
    return blocks.join(paths.drop("count"), ["tree", "at"])


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their place in their tree, from 0, and its size; a large tree spreads over many tasks."""
    dealt = leaves.repartitionByRange("tree", "id", "digest").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = dealt.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", F.coalesce(before, F.lit(0)).alias("first"), F.sum("rows").over(tree).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy("id", "digest"))
    return dealt.withColumn("nth", within).join(parts, ["tree", "part"]).withColumn("place", F.col("first") + F.col("nth") - 1)


def _parents(digests: Column, more: Column) -> Column:
    """The next level of ``digests``, or the same one where ``more`` is false since it holds the root."""
    starts = F.sequence(F.lit(1), F.size(digests), F.lit(FANOUT))
    return F.when(more, F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(digests, i, FANOUT), ""), 256))).otherwise(digests)


def _beside(digests: Column, at: Column) -> Column:
    """The step for the digest at place ``at`` (from 0): what its run has before and after it."""
    first = F.floor(at / FANOUT).cast("int") * FANOUT
    after = F.slice(digests, at + 2, first + FANOUT - at - 1)
    return F.struct(F.array_join(F.slice(digests, first + 1, at - first), "").alias("before"), F.array_join(after, "").alias("after"))


def _swap(paths: DataFrame, reach: int) -> DataFrame:
    """One round of the exchange: ``paths`` have reached subtrees of ``reach`` blocks and come one level higher."""
    # The last subtree holds `held` blocks; block n also acts for n + held, n + 2 * held and so on.
    last = F.expr(f"(count - 1) div {reach}")
    held = F.col("count") - last * reach
    end = (last + 1) * reach - 1
    absent = (F.expr(f"at div {reach}") == last) & (last % FANOUT > 0) & (F.col("at") + held <= end)
    places = F.concat(F.array("at"), F.when(absent, F.sequence(F.col("at") + held, end, held)).otherwise(F.expr("cast(array() as array<bigint>)")))
    sent = paths.select("tree", "count", "root", "steps", F.posexplode(places).alias("copy", "at"))
    own = F.col("copy") == 0
    partners = sent.groupBy("tree", "count", F.expr(f"at div {reach * FANOUT}").alias("above"), F.expr(f"at % {reach}").alias("lane")).agg(
        F.sort_array(F.collect_list(F.struct("at", "root", own.alias("own"), F.when(own, F.col("steps")).alias("steps")))).alias("met")
    )
    more = F.col("count") > reach
    climbed = partners.select("tree", "count", "met", _parents(F.col("met.root"), more)[0].alias("root"), F.posexplode("met").alias("nth", "block"))
    step = F.when(more, F.array(_beside(F.col("met.root"), F.col("nth")))).otherwise(F.expr(_NO_STEPS))
    return climbed.where("block.own").select("tree", "count", F.col("block.at").alias("at"), "root", F.concat("block.steps", step).alias("steps"))


def _leaves(blocks: DataFrame, *others: str) -> DataFrame:
    """The leaves of ``blocks`` one by one, each with its whole proof within its tree."""
    rows = blocks.select("size", "parents", "steps", "root", *others, F.col("leaves.digest").alias("digests"), F.posexplode("leaves").alias("nth", "leaf"))
    levels = F.array(_beside(F.col("digests"), F.col("nth")), _beside(F.col("parents"), F.floor(F.col("nth") / FANOUT).cast("int")))
    known = F.when(F.col("size") > FANOUT, 2).when(F.col("size") > 1, 1).otherwise(0)
    return rows.select("leaf.row", "leaf.digest", "root", F.concat(F.slice(levels, F.lit(1), known), "steps").alias("proof"), *others)
