"""Cuts out of documents every string of 100 bytes that also occurs earlier, in the same document or another.

Every place where such a string could begin has an anchor: of the 24-byte pieces
of the string, the first one with the smallest hash.  Equal strings have equal
anchors, so texts are cut into overlapping passages of one anchor each, and

1.  passages are dealt out by their anchors, with hashes instead of texts.  Of
    equal passages the earliest stays, and all strings of the others repeat it.
    A passage whose anchor no other passage has repeats nothing.
2.  Passages left over share an anchor with a different one: the edges of copied
    parts.  Their texts are dealt out by anchor again, and each task puts all
    its suffixes in order by external induced sorting (``suffix_sort``).
    Suffixes that share 100 bytes stand side by side; all but the earliest repeat it.
3.  What repeats is joined to the documents and cut out.

Copies are combined before they are shuffled, so the most common passage costs
each task one row for every few megabytes that hold it.  A task's passages may
exceed its memory: the sort goes on on disk, in files that vanish with the process.

Defined cases: a null text counts as empty; earlier means a smaller id (null
first) or, in one document, a smaller place.  Different texts with one id are
documents of their own, in an order set by a checksum; rows equal in id and text
are one document, and each gets its result.  Equality of whole passages is that
of 128 bits of hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.batches import text_slices
from orderlens.llm.shingles import mix
from orderlens.llm.suffix_sort import sort_suffixes

LEAST = 100
_ANCHOR = 24
_PART = 1 << 18  # bytes hashed at once
_TOGETHER = 8 << 20  # characters whose copies are combined before they are shuffled
_BASE = 0x9E3779B97F4A7C15
_LETTER = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_PASSAGES = "anchor bigint, passage bigint, doc_id bigint, version bigint, start bigint, strings int"


def _powers(base: int) -> np.ndarray:
    steps = np.full(_PART + LEAST, np.uint64(base), np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def find_passages(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, strings, anchor, hash) of the passages of texts that end at ``ends`` in ``data``.

    A passage begins with ``strings`` strings of 100 bytes that have one anchor.
    """
    if len(data) < LEAST:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * _UP[: len(data)], out=total[1:])
    pieces = mix((total[_ANCHOR:] - total[:-_ANCHOR]) * _DOWN[: len(data) - _ANCHOR + 1])
    # The low bits hold the place: of equal hashes the first counts.
    low = np.uint64((1 << (_PART + LEAST).bit_length()) - 1)
    least = (pieces & ~low) | np.arange(len(pieces), dtype=np.uint64)
    width, done = LEAST - _ANCHOR + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    anchor = (least & low).astype(np.int64)
    inside = np.arange(len(anchor)) + LEAST <= np.repeat(ends, np.diff(ends, prepend=0))[: len(anchor)]
    anchor = np.where(inside, anchor, -1)
    start = np.flatnonzero(np.diff(anchor, prepend=-2))
    strings = np.diff(start, append=len(anchor))
    start, strings = start[anchor[start] >= 0], strings[anchor[start] >= 0]
    end = start + strings + LEAST - 1
    return start, strings, pieces[anchor[start]], mix((total[end] - total[start]) * _DOWN[start] + strings.astype(np.uint64))


def _parts(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, ends, number of each text, where the bytes begin in it), as much as is hashed at once."""
    held, size = [], 0
    for number, text in enumerate(texts):
        for start in range(0, max(1, len(text) - LEAST + 1), _PART // 2):
            part = text[start : start + _PART // 2 + LEAST - 1]
            if size + len(part) > _PART:
                yield _joined_parts(held)
                held, size = [], 0
            held.append((part, number, start))
            size += len(part)
    if held:
        yield _joined_parts(held)


def _joined_parts(held: list[tuple[bytes, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    parts, numbers, starts = zip(*held, strict=True)
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]), np.array(numbers), np.array(starts)


def cut_passages(docs: DataFrame) -> DataFrame:
    """The passages of ``docs`` (doc_id, text); ``passage`` is null where it equals an earlier one met beside it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches, _TOGETHER):
            raw = [(t or "").encode("utf-8", "replace") for t in texts]
            found = []
            for data, ends, numbers, begins in _parts(raw):
                start, strings, anchor, passage = find_passages(data, ends)
                part = np.searchsorted(ends, start, "right")
                offset = begins[part] - np.concatenate(([0], ends))[part]
                found.append((anchor.view(np.int64), passage.view(np.int64), numbers[part], start + offset, strings))
            anchor, passage, number, start, strings = (np.concatenate(c) for c in zip(*found, strict=True))
            keys = [(i is not None, i or 0, zlib.crc32(r)) for i, r in zip(ids, raw, strict=True)]
            version = np.array([k[2] for k in keys], np.int64)
            places = {k: n for n, k in enumerate(sorted(set(keys)))}  # rows equal in id and text have one place
            place = np.array([places[k] for k in keys])[number]
            order = np.lexsort((start, place, passage, anchor))
            new = np.diff(anchor[order], prepend=0, append=0)[:-1] != 0
            new |= np.diff(passage[order], prepend=0, append=0)[:-1] != 0
            new[:1] = True
            first = order[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            known = np.zeros(len(order), bool)
            known[order] = (place[order] != place[first]) | (start[order] != start[first])
            # Known repeats need no comparison and may go anywhere.
            anywhere = mix((version[number] << 32).view(np.uint64) + start.view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.where(known, anywhere, anchor)),
                    pa.array(passage, mask=known),
                    pa.array([ids[i] for i in number], pa.int64()),
                    pa.array(version[number]),
                    pa.array(start),
                    pa.array(strings.astype(np.int32)),
                ],
                names=["anchor", "passage", "doc_id", "version", "start", "strings"],
            )

    return docs.mapInArrow(cut, _PASSAGES)


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of passages (doc_id, version, start, strings, text), earliest first, the strings that an earlier one holds."""
    places, strings, sizes, texts = [], [], [], []
    for batch in batches:
        raw = []
        for *place, count, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not places or place != places[-1]:  # rows equal in id and text have one place
                places.append(place)
                strings.append(count)
                raw.append(text)
        sizes += [len(r) + 1 for r in raw]
        # No byte of UTF-8 is 255: one more leaves 0 for the ends of passages.
        texts.append(np.frombuffer(b"\xff".join([*raw, b""]), np.uint8) + np.uint8(1))
    if not places:
        return
    text = np.concatenate(texts)
    offset = np.concatenate(([0], np.cumsum(sizes)))
    change = np.zeros(len(text) + 1, np.int8)
    change[offset[:-1]] += 1
    change[offset[:-1] + strings] -= 1
    begins = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    repeats = np.zeros(len(text), bool)
    earliest = -1
    for place, common in sort_suffixes(text, LEAST):
        group = np.cumsum(common < LEAST)  # 0 goes on with the last group of the batch before
        counts = begins[place]
        place, group = place[counts], group[counts]
        if len(group) and group[0] == 0 and earliest >= 0:
            place, group = np.append(earliest, place), np.append(0, group)
        elif not len(group):
            earliest = earliest if common.min(initial=LEAST) >= LEAST else -1
            continue
        first = np.flatnonzero(np.diff(group, prepend=-1))
        least = np.minimum.reduceat(place, first)
        repeats[place] = True
        repeats[least] = False
        earliest = int(least[-1]) if group[-1] == np.count_nonzero(common < LEAST) else -1
    edges = np.flatnonzero(np.diff(repeats.astype(np.int8), prepend=0, append=0))
    first, last = edges[::2], edges[1::2]
    passage = np.searchsorted(offset, first, "right") - 1
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([places[i][0] for i in passage], pa.int64()),
            pa.array([places[i][1] for i in passage], pa.int64()),
            pa.array(np.array([places[i][2] for i in passage], np.int64) + first - offset[passage]),
            pa.array((last - first).astype(np.int32)),
        ],
        names=["doc_id", "version", "start", "strings"],
    )


def _passage_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The asked passages of (text, asked), one by one with their texts."""
    for batch in batches:
        for text, asked in zip(batch.column(0), batch.column(1), strict=True):
            raw = text.as_py().encode("utf-8", "replace")
            own = pa.RecordBatch.from_struct_array(asked.values)
            ends = zip(own.column("start").to_pylist(), own.column("strings").to_pylist(), strict=True)
            yield own.append_column("text", pa.array([raw[s : s + n + LEAST - 1] for s, n in ends], pa.binary()))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts ``repeats`` out of the texts of (doc_id, text, repeats)."""
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, repeats in zip(batch.column(1), batch.column(2), strict=True):
            raw = (text.as_py() or "").encode("utf-8", "replace")
            spans, rest, last = [], [], 0
            for r in sorted(repeats.as_py() or [], key=lambda r: r["start"]):
                end = r["start"] + r["strings"] + LEAST - 1
                if spans and r["start"] <= last:
                    spans[-1]["end"] = last = max(last, end)
                else:
                    rest.append(raw[last : r["start"]])
                    spans.append({"start": r["start"], "end": end})
                    last = end
            sizes.append(len(raw))
            removed.append(spans)
            kept.append(b"".join([*rest, raw[last:]]))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())],
            names=["doc_id", "bytes", "removed", "kept"],
        )


def _same_document(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["version"] == b["version"])


def cut_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", task_bytes: int = 3 << 20) -> DataFrame:
    """One row per document: doc_id, bytes (of the text), removed and kept.

    ``removed`` is an array of (start, end) in bytes of the UTF-8 text, without
    gaps of nothing between them; ``kept`` is the rest, which may cut a character
    in two.  Each task sorts about ``task_bytes`` of passages.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    by_anchor = Window.partitionBy("anchor")
    nth = F.rank().over(Window.partitionBy("anchor", "passage").orderBy("doc_id", "version", "start"))
    judged = (
        cut_passages(texts)
        .repartition("anchor")
        .withColumn("repeats", F.isnull("passage") | (nth > 1))
        .withColumn("asks", F.min("passage").over(by_anchor) != F.max("passage").over(by_anchor))
        .where("repeats OR asks")
        .drop("passage", "asks")
        .checkpoint()
    )
    asked = judged.where("NOT repeats")
    size = asked.agg(F.sum(F.col("strings") + LEAST)).first()[0] or 0
    asked = asked.groupBy("doc_id", "version").agg(F.collect_set(F.struct("anchor", "doc_id", "version", "start", "strings")).alias("asked"))
    versions = texts.withColumn("version", F.crc32(F.coalesce("text", F.lit(""))))
    passages = (
        versions.join(asked, _same_document(versions, asked))
        .select("text", "asked")
        .mapInArrow(_passage_texts, "anchor bigint, doc_id bigint, version bigint, start bigint, strings int, text binary")
        .repartition(size // task_bytes + 1, "anchor")
        .sortWithinPartitions("doc_id", "version", "start")
        .select("doc_id", "version", "start", "strings", "text")
    )
    found = passages.mapInArrow(_find_repeats, "doc_id bigint, version bigint, start bigint, strings int")
    repeats = judged.where("repeats").select(found.columns).unionByName(found)
    repeats = repeats.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "strings")).alias("repeats"))
    return (
        versions.join(repeats, _same_document(versions, repeats), "left")
        .select(versions["doc_id"], "text", "repeats")
        .mapInArrow(_cut_out, "doc_id bigint, bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary")
    )
