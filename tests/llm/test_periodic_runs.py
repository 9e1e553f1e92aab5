"""Periodic runs of words against a plain search over all periods."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm.periodic_runs import RangeSuccessor, _runs_of_texts, collapse_runs


def _plain(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) by trying every period; larger periods of a stretch already found are dropped."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(24, 3 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def _check(texts: list[str]) -> None:
    for text, (count, runs, kept) in zip(texts, _runs_of_texts(texts), strict=True):
        words = text.split()
        expected = _plain(words)
        assert count == len(words)
        assert [(r["start"], r["length"], r["period"]) for r in runs] == expected
        dropped = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert kept == " ".join(w for i, w in enumerate(words) if i not in dropped)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.tuples(st.text("ab", min_size=1, max_size=9), st.integers(1, 12)), max_size=6), min_size=1, max_size=4))
def test_equals_plain_search_on_small_alphabets(texts):
    _check([" ".join("".join(part * times for part, times in text)) for text in texts])


def test_equals_plain_search_on_nested_and_long_periods():
    draw = random.Random(5)
    texts = []
    for period in [*range(1, 40), 63, 64, 65, 100, 127, 128, 129]:
        for share in (1, 3):  # with few different words, periods hold smaller ones
            root = [draw.choice("abcdefgh"[: 1 + period // share % 8]) for _ in range(period)]
            around = [str(draw.randrange(50)) for _ in range(draw.randrange(9))]
            texts.append(" ".join(around + (root * 9)[: period * 3 + draw.randrange(2 * period)] + around[::-1]))
    _check(texts)
    _check([" ".join(["a" * 1] * 1000), " ".join((["a"] * 30 + ["b"]) * 12), ""])


def test_range_successor_equals_a_scan():
    draw = np.random.default_rng(3)
    values = draw.permutation(200)
    first = draw.integers(0, 200, 500)
    last = np.minimum(first + draw.integers(0, 60, 500), 200)
    above = draw.integers(0, 300, 500)
    got = RangeSuccessor(values).after(first, last, above)
    for a, b, v, g in zip(first, last, above, got, strict=True):
        larger = values[a:b][values[a:b] > v]
        assert g == (larger.min() if len(larger) else np.iinfo(np.int64).max)


def test_documents_with_odd_rows(spark):
    rows = [(1, "x\t" + "go on " * 20 + "end"), (1, "x\t" + "go on " * 20 + "end"), (2, None), (3, " \n "), (None, "Go on go on"), (4, "é " * 50_000)]
    docs = spark.createDataFrame([(k, "kept aside", t) for k, t in rows], "doc_id bigint, runs string, text string")
    got = sorted(((r["doc_id"] or 0, r["words"], len(r["runs"]), r["text"]) for r in collapse_runs(docs).collect()))
    assert got == [(0, 3, 0, "Go on go on"), (1, 42, 1, "x go on end"), (1, 42, 1, "x go on end"), (2, 0, 0, ""), (3, 0, 0, ""), (4, 50_000, 1, "é")]
    assert collapse_runs(docs.limit(0)).count() == 0
