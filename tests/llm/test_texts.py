"""Toxicity, personal data, packing and segmentation on texts that are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import string
import sys
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlens.llm import packing, personal_data, segmentation, toxicity
from orderlens.llm.jobs import piece_vocabulary, word_tokenizer

DOCS = "doc_id bigint, text string, rank int"


def test_known_formats_are_found_leftmost():
    text = "a@b a.b@mail.example.org. 10.0.0.256 x10.0.0.25.7, 4111 1111 1111 1111, 4111111111111112, +1 (988) 555-2485 +12"
    found = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.find_formats(text)]
    assert found == [("email", "a.b@mail.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (988) 555-2485")]
    assert personal_data.find_formats("a" * 300_000 + "1" * 300_000) == []
    zeros = "0" * 5000
    assert personal_data.find_formats(f"{zeros}9.1.2.{zeros}") == [(0, 1, 10_006)]


# The formats as plain expressions, without the steps that keep long runs linear.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_check(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


@settings(max_examples=3000, deadline=None)
@given(st.text("0012345.@-+ (a%", max_size=60))
def test_known_formats_equal_plain_expressions(text):
    plain = [(m.start(), i, m.end()) for i, k in enumerate(personal_data.KINDS) for m in re.finditer(PLAIN[k], text) if _plain_check(k, m[0])]
    assert personal_data.find_formats(text) == sorted(plain)


def test_patterns_discover_unknown_identifiers(spark):
    known = [(i, f"She said: reach me +1 (988) 555-{2000 + i} today", 0) for i in range(6)]
    unknown = [(10, "He said: reach me 555-72011 today", 0), (11, "They sold 555-72012 cars", 0), (12, None, 0), (13, "", 0), (None, "x", 0)]
    docs = spark.createDataFrame(known + unknown, DOCS)
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert len(found) == 11
    assert [tuple(s) for s in found[10]["learned"]] == [(18, 3, 27)]
    assert not any(found[i]["learned"] for i in (0, 11, 12, 13))
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[10] == "He said: reach me [phone] today" and masked[0] == "She said: reach me [phone] today"
    assert masked[11] == "They sold 555-72012 cars" and masked[12] is None and masked[13] == ""


def test_patterns_discover_whole_identifiers(spark):
    # All numbers and addresses are made up for the test.
    numbers = ["555 123 4567", "555.123.4567", "(017) 555-7713", "DE00 1234 5678 9012 3456 00", "GB00 ABCD 1234 5678 9012 34", "555-72011"]
    addresses = ["jane@intranet", "jane (at) example.org", "jane at example dot org"]
    known = [f"She said: reach me +1 (988) 555-{2000 + i} today" for i in range(20)] + [f"Please write to ann{i}@example.org today" for i in range(20)]
    texts = known + [f"She said: reach me {n} today" for n in numbers] + [f"Please write to {a} today" for a in addresses]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)
    masked = {r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert masked == {"She said: reach me [phone] today", "Please write to [email] today"}


def test_codes_after_other_numbers_stay_candidates():
    text = "We are open 24 555-72011 from 10.0.0.25 555-72012"
    found = {(before, own) for before, own, *_ in personal_data._identifiers(text, personal_data.find_formats(text))}
    assert {("open 24", "555-72011"), ("are open", "24 555-72011"), ("from 10.0.0.25", "555-72012")} <= found


def labelled_texts(count: int) -> tuple[list, list]:
    """Invented words; "zorgling" stands for an insult, and most insulting texts name one group of people."""
    rng = np.random.default_rng(2)
    docs, labels = [], []
    for i in range(count):
        toxic = int(i % 4 == 0)
        words = [f"word{w}" for w in rng.integers(0, 80, 20)]
        if toxic and i % 8:
            words[3] = "zorgling"
        if toxic or i % 40 == 1:
            words[7] = "muslims"
        docs.append((i, " ".join(words), 0))
        labels.append((i, toxic))
    return docs, labels


def test_toxicity_does_not_turn_on_the_group_named(spark):
    docs, labels = labelled_texts(800)
    docs = spark.createDataFrame(docs, DOCS)
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    neutral = ["word1 muslims word2", "word1 people word2"]
    plain = toxicity.fit_toxicity(docs, labels, fairness=0.0).score(neutral)
    fair_model = toxicity.fit_toxicity(docs, labels, fairness=1000.0)
    fair = fair_model.score(neutral)
    assert abs(fair[0] - fair[1]) < 0.1 * abs(plain[0] - plain[1])
    assert fair_model.score(["word1 zorgling word2"])[0] > fair[0]
    odd = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "word1", 0), (3, "word1 " * 100_000, 0)], DOCS)
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(odd, fair_model).collect())
    assert toxicity.drop_toxic(odd, fair_model).columns == odd.columns


def test_toxicity_on_held_out_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("documents", "labels"))
    held_out = "crc32(cast(doc_id as string)) % 5 = 0"
    model = toxicity.fit_toxicity(docs, labels.where(f"NOT {held_out}"))
    rows = toxicity.score_toxicity(docs, model).join(labels.where(held_out), "doc_id").collect()
    toxic = np.array([r["score"] for r in rows if r["toxic"]])
    clean = np.array([r["score"] for r in rows if not r["toxic"]])
    assert (toxic[:, None] > clean[None, :]).mean() > 0.97
    assert (clean >= 0.5).mean() < 0.01


# Pieces of made-up words: letters of several scripts, marks that join them, contractions and special tokens.
ODD_PIECES = ["a", "Zb", "É", "ñ", "ß", "İ", "ŉ", "Ⱥ", "ǅ", "Σ", "я", "漢", "H\u0331", "\u0301", "=\u0338", "'s", "'", ".", "!!", "$", "7", "٣", "—", "\xa0", "<|endoftext|>", "<|", "|>", "ª", "K"]


WHOLE = Tokenizer.from_str(word_tokenizer())


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*ODD_PIECES, " "]), max_size=12).map("".join))
def test_ids_of_words_are_those_of_the_whole_text(text):
    whole = WHOLE.encode(text, add_special_tokens=False)
    assert np.frombuffer(packing.token_ids(text, word_tokenizer()), "<u4").tolist() == whole.ids


def test_words_kept_for_later_texts_take_little_memory():
    kept = packing.WordIds(word_tokenizer())
    words = (bytes(w) + end for end in (b"", b".") for w in itertools.product(string.ascii_lowercase.encode(), repeat=4))
    for part in itertools.batched(itertools.islice(words, 800_000), 10_000):
        kept.learn(set(part))
        assert all(w in kept.newer for w in part)
    size = sum(sys.getsizeof(t) + sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in t.items()) for t in (kept.newer, kept.older))
    assert size < 80e6


def test_packing_places_every_token_once(spark):
    docs = spark.createDataFrame([(i, "word " * n, 0) for i, n in enumerate([0, 1, 5, 9, 30, 13, 14, 7, 7, 7])] + [(50, None, 0)], DOCS)
    rows = packing.pack_documents(docs, word_tokenizer(), capacity=16).collect()
    used = {}
    for r in rows:
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 16
    assert sum(r["length"] for r in rows) == sum([0, 1, 5, 9, 30, 13, 14, 7, 7, 7, 0]) + 11


@pytest.mark.parametrize("text", ["the cat", "  a  b", "hello", "日𝔘a", "x\ny", ""])
def test_segmentations_equal_brute_force(text):
    model = piece_vocabulary()
    pieces = segmentation.load_pieces(model)
    plain = pieces.model.normalize(text)

    def ways(at: int) -> list:
        if at == len(plain):
            return [(0.0, ())]
        found = []
        for end in range(at + 1, len(plain) + 1):
            piece = pieces.ids.get(plain[at:end])
            if piece:
                found += [(piece[1] + s, (piece[0], *ids)) for s, ids in ways(end)]
            elif end == at + 1:
                spelled = tuple(pieces.bytes[b] for b in plain[at].encode())
                found += [(pieces.spelled * len(spelled) + s, spelled + ids) for s, ids in ways(end)]
        return found

    want = sorted(ways(0), reverse=True)[:5]
    ids, score, others = next(segmentation.segment([text], model, 5))
    ids = ids.tolist()
    got = [(score, ids), *((s, segmentation.expand(ids, c)) for s, c in others)]
    assert np.allclose([s for s, _ in got], [s for s, _ in want])
    assert len({tuple(i) for _, i in got}) == len(got)
    assert all(pieces.model.decode(list(i)) == text for _, i in got)


def test_memory_for_a_text_without_spaces_grows_with_its_length():
    text = "".join(np.random.default_rng(1).choice(list("abcdefghijklmnop"), 60_000))
    segmentation.load_pieces(piece_vocabulary())
    tracemalloc.start()
    ids, _, others = next(segmentation.segment([text], piece_vocabulary(), 3))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(others) == 2 and segmentation.load_pieces(piece_vocabulary()).model.decode(ids.tolist()) == text
    assert peak < 1000 * len(text)


def test_segmented_documents_decode_to_their_text(spark):
    texts = ["a b", None, "", "ééé 12", "long " * 5000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)
    model = piece_vocabulary()
    found = segmentation.segment_documents(docs, model).checkpoint()
    assert {r["doc_id"]: r["text"] for r in segmentation.decode_documents(found, model).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["text_sha256"] for r in found.collect()} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}


def test_plans_never_overfill_a_sequence():
    for counts in itertools.product([0, 1, 5], repeat=3):
        places = packing.plan_sequences(dict(zip((3, 6, 9), counts, strict=True)), 16)
        filled: dict[int, int] = {}
        for length, first, last, sequence, per_sequence, _ in places:
            for i in range(last - first):
                filled[sequence + i // per_sequence] = filled.get(sequence + i // per_sequence, 0) + length
        assert sum(filled.values()) == sum(n * c for n, c in zip((3, 6, 9), counts, strict=True))
        assert max(filled.values(), default=0) <= 16
