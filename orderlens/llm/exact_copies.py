"""Exact duplicate documents, found with a two-pass Bloom filter.

Pass one counts how often each filter cell is hit and keeps one bit per cell
that was hit at least twice.  Pass two tests every row against those bits: a
row whose cells were not all hit twice has no copy and goes straight to the
result.  Only the others are shuffled and compared by SHA-256.

Everything is DataFrame functions.  The filter is a table of 64-bit words,
at most ``max_bits / 64`` rows, so its broadcast is bounded at any input
size.  A filter too small for the corpus sends more rows to the exact
comparison and never changes the result.

Defined cases: a null text counts as empty; a null id sorts after all others;
an empty table gives an empty result; other columns are never read by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of ASCII white space other than one lone space: only these need replacing.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"
HASH_COUNT = 2


def text_sha256(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text with each run of ASCII white space as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " "), 256)


def _cells(text_hash: Column, bits: int) -> Column:
    return F.array(*[F.pmod(F.xxhash64(text_hash, F.lit(i)), F.lit(bits)) for i in range(HASH_COUNT)])


def filter_bits(rows: int, max_bits: int = 1 << 28) -> int:
    """Cells for a corpus of ``rows`` documents: 32 each, rounded up to a power of two."""
    return min(max_bits, max(1 << 10, 1 << (32 * rows).bit_length()))


def repeated_cells(hashes: DataFrame, bits: int) -> DataFrame:
    """Pass one: the filter (word, mask) of cells that at least two rows hit."""
    cell = F.col("cell")
    return (
        hashes.select(F.explode(_cells(F.col("text_hash"), bits)).alias("cell"))
        .groupBy("cell")
        .agg(F.count(F.lit(1)).alias("hits"))
        .where("hits > 1")
        .groupBy(F.floor(cell / 64).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(cell % 64))")).alias("mask"))
    )


def flag_possible_repeats(rows: DataFrame, repeated: DataFrame, bits: int) -> DataFrame:
    """Pass two: ``rows`` (with ``text_hash``) plus ``may_repeat``, false only for rows without a copy."""
    flagged = rows.withColumn("_cells", _cells(F.col("text_hash"), bits)).withColumn("may_repeat", F.lit(True))
    for i in range(HASH_COUNT):
        words = F.broadcast(repeated.select(F.col("word").alias("_word"), F.col("mask").alias("_mask")))
        flagged = (
            flagged.withColumn("_cell", F.col("_cells")[i])
            .join(words, F.floor(F.col("_cell") / 64) == F.col("_word"), "left")
            .withColumn(
                "may_repeat",
                F.col("may_repeat")
                & F.coalesce(F.expr("(_mask & shiftleft(1L, int(_cell % 64))) != 0"), F.lit(False)),
            )
            .drop("_word", "_mask", "_cell")
        )
    return flagged.drop("_cells")


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = 1 << 28
) -> DataFrame:
    """One row per document: doc_id, keep_id (smallest id with an equal text),
    group_size, kept and text_sha256."""
    # The hashes are a small table that three steps read; written once, they also survive lost executors.
    hashes = docs.select(F.col(id_col).alias("doc_id"), text_sha256(F.col(text_col)).alias("text_hash")).checkpoint()
    bits = filter_bits(hashes.count(), max_bits)
    flagged = flag_possible_repeats(hashes, repeated_cells(hashes, bits), bits)
    candidates = flagged.where("may_repeat").select("doc_id", "text_hash")
    groups = (
        candidates.groupBy("text_hash")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .hint("rebalance")  # an exchange of its own lets Spark split the join where one text fills a partition
    )
    compared = candidates.join(groups, "text_hash")
    alone = flagged.where(~F.col("may_repeat")).select(
        "text_hash", "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size")
    )
    return alone.unionByName(compared).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("text_hash").alias("text_sha256"),
    )


def drop_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = 1 << 28
) -> DataFrame:
    """``docs`` with one row per distinct text, the one with the smallest id; all columns stay.

    Rows that cannot have a copy are not shuffled.  The others are combined
    within each task first, so a text with many copies moves once per task.
    """
    names = docs.columns
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
        F.col(id_col).alias("id"),
        text_sha256(F.col(text_col)).alias("text_hash"),
    )
    hashes = packed.select("text_hash").checkpoint()
    bits = filter_bits(hashes.count(), max_bits)
    flagged = flag_possible_repeats(packed, repeated_cells(hashes, bits).checkpoint(), bits)
    first = (
        flagged.where("may_repeat")
        .groupBy("text_hash")
        .agg(F.min_by("row", F.struct(F.col("id").isNull(), F.col("id"))).alias("row"))
    )
    return flagged.where(~F.col("may_repeat")).select("row").unionByName(first.select("row")).select("row.*")
