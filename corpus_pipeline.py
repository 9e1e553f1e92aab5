"""Turns raw documents into packed training sequences, stage by stage.

Each stage is written to the shared work folder and read again by the next, so
a lost executor costs at most the stage that is running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import exact_copies, ngram_join, packing, personal_data, toxicity
from orderlens.llm.jobs import word_tokenizer
from orderlens.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drops documents that a model fitted on the labelled ones calls toxic."""
    labels = spark.read.parquet(f"{source}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps one document of each text, white space aside."""
    return exact_copies.drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    return ngram_join.drop_similar(docs, width=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replaces personal data in the texts; no document goes."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Packs the documents' tokens into sequences; one row per piece."""
    return packing.pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("similar documents", drop_similar),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the documents in ``source``; returns the packed pieces."""
    folder = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs
