"""Exact copies, similar texts and near-duplicate vectors against brute force. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from orderlens.llm.batches import packed, unpacked
from orderlens.llm.components import components
from orderlens.llm.exact_copies import drop_exact_copies, exact_copies
from orderlens.llm.ngram_join import document_sets, drop_similar, similar_groups
from orderlens.llm.vector_links import Graph, audited_width, build_shards, find_links, linked_vectors

DOCS = "doc_id bigint, text string, component string"  # the last column's name clashes with one used inside


def made_up_texts() -> list[tuple]:
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choice(words, 60))
    texts = [None, "", "  \n", "one", "ONE", "one two", "a b c d e", "A  b\tc d e", "ü é", "x" * 50_000]
    for _ in range(12):  # groups whose members drift apart word by word
        base = list(rng.choice(words, 120))
        for _ in range(8):
            base[int(rng.integers(120))] = "changed" + str(rng.integers(1 << 30))
            texts.append(" ".join(base))
        texts.append(" ".join(rng.choice(words, 200)) + " " + passage)
    return [(i, t, "x") for i, t in enumerate(texts)] + [(1000, texts[-1], None), (1001, texts[-1], None)]


def smallest_reachable(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_similar_groups_equal_brute_force(spark, width, percent):
    rows = made_up_texts()
    sets = {}
    for doc, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    links = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    want = smallest_reachable(sets, links)
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    # Small blocks, so that one group is spread over several.
    got = similar_groups(docs, width, percent, rows_per_block=5).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {d: (len(sets[d]), want[d]) for d in sets}
    left = drop_similar(docs, width, percent)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(want.values()))


def test_tasks_with_many_slices_lose_no_document(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        docs = spark.range(0, 2400, 1, 2).selectExpr("id AS doc_id", "concat('text number ', id) AS text")
        assert sorted(r["doc_id"] for r in document_sets(docs, 2).collect()) == list(range(2400))
    finally:
        spark.conf.set(setting, before)


def test_exact_copies(spark):
    rows = [(5, "a  b", "x"), (3, "a\n b", "x"), (9, "a b", None), (1, None, "x"), (2, "", "x"), (4, "a b ", "x"), (7, "A b", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies(docs).collect()}
    assert got == {5: (3, 3, False), 3: (3, 3, True), 9: (3, 3, False), 1: (1, 2, True), 2: (1, 2, False), 4: (4, 1, True), 7: (7, 1, True)}
    assert sorted(r["doc_id"] for r in drop_exact_copies(docs).collect()) == [1, 3, 4, 7]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for result in (similar_groups(none), drop_similar(none), exact_copies(none), drop_exact_copies(none)):
        assert result.count() == 0
    assert linked_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 90), (90, 95), (7, 7), (200, None)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 90 for i in (90, 95, 100)}


def test_linked_vectors_find_the_true_links(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(300, 16))
    near = np.repeat(centres[:20], 15, axis=0) + 0.05 * rng.normal(size=(300, 16))
    vectors = np.vstack([centres, near, near[:3], rng.normal(size=(900, 16))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows += [(5000 + i, v) for i, v in enumerate(odd)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    want = linked.sum(axis=1) - 1
    got = {r["vec_id"]: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), 0.9).collect()}
    assert len(got) == len(rows)
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= want).all()
    assert found.sum() >= 0.98 * want.sum()
    groups = smallest_reachable(range(len(vectors)), np.argwhere(linked).tolist())
    assert np.mean([got[i]["component_id"] == groups[i] for i in groups]) >= 0.98
    assert all(got[i]["kept"] == (got[i]["component_id"] == i) for i in groups)
    assert all(got[5000 + i]["n_links"] == 0 and got[5000 + i]["kept"] for i in range(len(odd)))


def unit_vectors(rng, count, size):
    vectors = rng.normal(size=(count, size))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_rare_links_are_found_where_the_search_misses_them():
    class Blind:
        def search(self, queries, width):
            return np.zeros((len(queries), 1), np.int64), np.full((len(queries), 1), -2, np.float32)

    rng = np.random.default_rng(3)
    vectors = unit_vectors(rng, 2000, 64)
    queries = np.vstack([unit_vectors(rng, 2000, 64), vectors[7:8]])
    width, _ = audited_width(Blind(), vectors, 0.9, 32, 400, 0.98)
    links = [(q, n) for query, node in find_links(Blind(), vectors, queries, 0.9, width) for q, n in zip(query, node, strict=True)]
    assert links == [(2000, 7)]


def test_graph_is_used_and_audited_where_no_vectors_link(spark):
    vectors = unit_vectors(np.random.default_rng(4), 6000, 64)
    width, share = audited_width(Graph(vectors.astype(np.float32)), vectors, 0.9, 32, 200, 0.98)
    assert width < len(vectors) and share >= 0.98
    rows = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(vectors[:3000])], "first bigint, copies bigint, vector array<float>")
    shards = build_shards(rows, 2, 0.9, 32, 200, 0.98).select("width", "recall").collect()
    assert len(shards) == 2 and all(s["width"] < 1000 and s["recall"] >= 0.98 for s in shards)


def test_large_groups_of_near_copies_are_counted_in_full():
    rng = np.random.default_rng(6)
    near = np.ones(32) + 0.05 * rng.normal(size=(1500, 32))
    vectors = np.vstack([near / np.linalg.norm(near, axis=1, keepdims=True), unit_vectors(rng, 1500, 32)])
    links = np.zeros(len(vectors), int)
    for query, _ in find_links(Graph(vectors.astype(np.float32)), vectors, vectors, 0.9, 32):
        links += np.bincount(query, minlength=len(vectors))
    assert (links[:1500] == 1500).all()


def test_repeated_shingles_are_counted_once_each_however_many_blocks_there_are(spark):
    rows = [(i, " ".join(f"w{(i * 7 + k) % 90 if i % 3 else i * 100 + k}" for k in range(5 + i % 40))) for i in range(120)]
    sets = {i: {tuple(t.split()[k : k + 4]) for k in range(len(t.split()) - 3)} for i, t in rows}
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        found = {r["doc_id"]: r["repeated"] for r in document_sets(spark.createDataFrame(rows, "doc_id bigint, text string"), 4).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    holders = defaultdict(set)
    for members in sets.values():
        for shingle in members:
            holders[shingle].add(frozenset(members))
    assert found == {i: sum(len(holders[x]) > 1 for x in members) for i, members in sets.items()}


def test_packed_values_come_back_from_any_slice_of_rows():
    values, edges = np.arange(10, dtype=np.uint32), np.array([0, 3, 3, 7, 10])
    column = packed(values, edges)
    assert column.to_pylist() == [values[a:b].tobytes() for a, b in pairwise(edges)]
    for first in range(4):
        back, bounds = unpacked(column.slice(first), np.uint32)
        assert back.tolist() == values[edges[first] :].tolist()
        assert bounds.tolist() == (edges[first:] - edges[first]).tolist()
    assert unpacked(column.slice(4), np.uint32)[1].tolist() == [0]
