"""The corpus operators applied to stored tables: one function of (spark, folder) each.

The folder holds one ``<table>.parquet`` per table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import archives, exact_copies, ngram_join, packing, personal_data, repeated_strings, segmentation, toxicity, url_filter, vector_links
from orderlens.session import checkpoint_root


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def word_tokenizer() -> str:
    """The definition of the word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Every document with the copy that stays, by normalised text."""
    return exact_copies.exact_copies(_table(spark, source, "documents"))


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Every document's pieces with their places in 4,096-token sequences."""
    return packing.pack_documents(_table(spark, source, "documents"), word_tokenizer())


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document with its group of texts that share most of their four-word shingles."""
    return ngram_join.similar_groups(_table(spark, source, "documents"), width=4, percent=85)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """A toxicity score for every document; a fifth of them, by a hash of the id, is held out of the fit."""
    docs = _table(spark, source, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, source, "labels").where(~held_out)
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _span_list(spans: str) -> Column:
    kinds = ", ".join(f"'{k}'" for k in personal_data.KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat(array({kinds})[s.rank], ':', s.start, ':', s.end)), ',')")


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Every document's personal data: counts and a digest of the known formats, and all spans as text."""
    found = personal_data.find_personal_data(_table(spark, source, "documents"))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.rank = {i})) as bigint)").alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(_span_list("spans"), 256).alias("base_sha256"), _span_list("sort_array(concat(spans, learned))").alias("spans")
    )


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Writes every page to web archives and returns what they hold when read back."""
    folder = f"{checkpoint_root(spark)}/archives/{uuid.uuid4().hex}"
    index = archives.write_archives(_table(spark, source, "pages"), folder, least_bytes=1000)
    return archives.read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


# Hosts and paths that are allowed or blocked whatever the rest of the URL says.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def judged_urls(spark: SparkSession, source: str) -> DataFrame:
    """Every page's URL with its verdict, from the rules above or a model that learns from them."""
    return url_filter.judge_urls(_table(spark, source, "pages"), URL_RULES)


def near_duplicate_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Every embedding with its number of near duplicates and their group."""
    return vector_links.linked_vectors(_table(spark, source, "embeddings"), least=0.9)


def piece_vocabulary() -> bytes:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def segmented_documents(spark: SparkSession, source: str) -> DataFrame:
    """The three best segmentations of every document, and a digest of the text that the best one decodes to."""
    return segmentation.segment_documents(_table(spark, source, "documents"), piece_vocabulary(), n=3)


def documents_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Every document's bytes that an earlier string of 100 bytes covers, and a digest of the others."""
    found = repeated_strings.cut_repeated_strings(_table(spark, source, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, r: total + r["end"] - r["start"])
    return found.select(
        "doc_id",
        F.col("bytes").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
