"""Cutting out repeated strings of 100 bytes, against a set of all strings seen so far."""

from __future__ import annotations

import random

from orderlens.llm.repeated_strings import cut_repeated_strings

SCHEMA = "doc_id bigint, text string, removed string"


def _expected(rows: list[tuple]) -> dict[tuple, tuple]:
    seen, found = set(), {}
    for key, text, _ in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for i in range(len(raw) - 99):
            string = raw[i : i + 100]
            if string in seen:
                covered[i : i + 100] = b"x" * 100
            seen.add(string)
        kept = bytes(b for b, c in zip(raw, covered, strict=True) if not c)
        spans = bytes(covered).replace(b"\0", b" ").split()
        found[key] = (len(raw), [len(s) for s in spans], kept)
    return found


def _found(docs) -> dict:
    rows = cut_repeated_strings(docs, task_bytes=20_000).collect()
    return {r["doc_id"]: (r["bytes"], [s["end"] - s["start"] for s in r["removed"]], r["kept"]) for r in rows}


def test_equals_a_scan_for_copies_edits_and_shared_passages(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé\0 ", k=draw.randrange(2, 9))) for _ in range(400)]

    def prose(size: int) -> str:
        return " ".join(draw.choice(words) for _ in range(size))

    passage, texts = prose(40), [prose(draw.randrange(150)) for _ in range(60)]
    for text in texts[:25]:
        at = draw.randrange(len(text) + 1)
        texts += [text, text[:at] + "!" + text[at:], text[at:] + passage + text[:at], passage[draw.randrange(90) :] + text[at:]]
    texts += [passage * 5, "-" * 900, "x" + "-" * 99, "-" * 100, "ab" * 300, prose(3) * 60, None, "", "short"]
    draw.shuffle(texts)
    rows = [(i * 3, t, "an own column") for i, t in enumerate(texts)]
    assert _found(spark.createDataFrame(rows, SCHEMA).repartition(7)) == _expected(rows)


def test_a_text_longer_than_what_is_hashed_at_once(spark):
    draw = random.Random(6)
    long = "".join(draw.choices("abcdefgh ", k=400_000))
    rows = [(1, long, None), (2, "start " + long[100_000:300_000] + " end" + long[131_000:131_150], None)]
    assert _found(spark.createDataFrame(rows, SCHEMA)) == _expected(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    a, b = "one text of some length " * 4 + "and its end, which makes it long enough", "another text " * 3 + "x" * 80
    assert len(a) > 130
    rows = [(None, a, None), (1, a, None), (1, a, None), (2, b, None), (2, b, None), (3, b, None)]
    found = cut_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, len(r["kept"])) for r in found) == [(0, len(a)), (1, 0), (1, 0), (2, len(b)), (2, len(b)), (3, 0)]
    assert cut_repeated_strings(spark.createDataFrame([], SCHEMA)).count() == 0
