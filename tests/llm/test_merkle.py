"""The Merkle manifest against a plain tree built row by row."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from orderlens.llm import merkle

SCHEMA = "doc_id bigint, source string, text string, leaf string"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _value(v) -> str:
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def _tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings level by level."""
    owners = [[i] for i in range(len(digests))]
    siblings = [[] for _ in digests]
    while len(digests) > 1:
        parents, above = [], []
        for first in range(0, len(digests), 16):
            run = digests[first : first + 16]
            for i in range(len(run)):
                for leaf in owners[first + i]:
                    siblings[leaf].append("".join(run[:i] + run[i + 1 :]))
            parents.append(_hash(*run))
            above.append(sum(owners[first : first + 16], []))
        digests, owners = parents, above
    return digests[0], siblings


def _expected(rows: list[tuple]) -> dict[tuple, tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    subroots, found = [], {}
    for source in sources:
        own = sorted((r[0], _hash(_value(r[0]), _value(r[2]))) for r in rows if r[1] == source)
        subroot, siblings = _tree([leaf for _, leaf in own])
        subroots.append(subroot)
        for (key, leaf), beside in zip(own, siblings, strict=True):
            found[source, key] = (leaf, subroot, "".join(beside))
    root, tops = _tree(subroots)
    return {k: (leaf, subroot, root, beside + "".join(tops[sources.index(k[0])])) for k, (leaf, subroot, beside) in found.items()}


# Sizes around the block (256 leaves), one round of 16 blocks (4,096) and a ragged last subtree.
@pytest.mark.parametrize("sizes", [[1], [2, 1], [16, 17, 1, 256, 257], [4096, 4097, 300], [9000, 5], [1] * 40])
def test_roots_and_proofs_equal_a_plain_tree(spark, sizes):
    rows = []
    for s, size in enumerate(sizes):
        source = None if s == 1 else f"s{s}é"
        rows += [(i * 7 + s, source, None if i % 11 == 3 else f"text {i} ü", "x") for i in range(size)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = merkle.prove_rows(docs, ["doc_id", "text"], carry=["source"])
    found = found.withColumn("siblings", merkle.proof_text(F.col("proof"))).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof")))
    got = {(r["source"], r["doc_id"]): (r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found.collect()}
    assert got == _expected(rows)
    assert found.where("folded != root").count() == 0


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    docs = spark.createDataFrame([(i, "a", f"Text {i}", None) for i in range(40)], SCHEMA)
    later = merkle.row_digest(F.col("doc_id"), F.when(F.col("doc_id") == 7, F.lower("text")).otherwise(F.col("text")))
    found = merkle.prove_rows(docs.withColumn("later", later), ["doc_id", "text"], carry=["later"])
    broken = found.where(merkle.fold(F.col("later"), F.col("proof")) != F.col("root"))
    assert [r["doc_id"] for r in broken.collect()] == [7]


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(None, None, None, None), (1, "a", "x", None), (1, "a", "x", None), (1, "a", "y", None)]
    found = merkle.prove_rows(spark.createDataFrame(rows, SCHEMA), ["doc_id", "text"])
    assert found.count() == 4
    assert found.where(merkle.fold(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert merkle.prove_rows(spark.createDataFrame([], SCHEMA), ["doc_id", "text"]).count() == 0
