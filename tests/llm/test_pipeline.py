"""The corpus pipeline from stored documents to packed pieces, on texts made up for the test."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _stored(spark, rows: list[tuple], labels: list[tuple]) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_takes_effect(spark):
    draw = np.random.default_rng(8)
    texts = [" ".join(f"word{w}" for w in draw.integers(0, 500, 60)) for _ in range(80)]
    toxic = [i % 4 == 0 for i in range(80)]
    texts = [t + " zorgling" * 5 if bad else t for t, bad in zip(texts, toxic, strict=True)]  # stands for an insult
    rows = [(i, t, "en", None if i == 5 else "web", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[1].replace(" ", "  "), "en", "web", None), (101, texts[2] + " end", None, "web", 5), rows[3]]
    rows += [(102, None, None, None, None), (103, "", "en", "web", 0), (104, "write to ann@example.org", "en", "web", 24)]
    folder = _stored(spark, rows, [(i, 1, int(bad)) for i, bad in enumerate(toxic)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        docs = kept.checkpoint()
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert not any("zorgling" in (t or "") for t in left.values())
    assert len(left) == docs.count() and 100 not in left and len({2, 101} & set(left)) == 1
    assert set(left) >= {i for i in range(80) if not toxic[i]} - {2} and left[104] == "write to [email]"
    pieces = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == set(left)


def test_an_empty_table(spark):
    assert corpus_pipeline.run(spark, _stored(spark, [], [])).count() == 0


def test_tables_with_columns_named_like_working_ones(spark):
    text = " ".join(f"word{i}" for i in range(40)) + " ann@example.org"
    docs = spark.createDataFrame([(1, text, 5, 6, 7), (2, text + " end", 5, 6, 7)], "doc_id bigint, text string, _dropped int, _key int, _spans int")
    for stage in (corpus_pipeline.drop_similar, corpus_pipeline.mask_personal_data):
        if stage is corpus_pipeline.mask_personal_data:
            docs = docs.withColumn("n_chars", F.lit(0).cast("bigint"))
        docs = stage(spark, docs, "")
    (row,) = docs.collect()
    assert row["text"].split(" end")[0].endswith("word39 [email]") and (row["_dropped"], row["_key"], row["_spans"]) == (5, 6, 7)
