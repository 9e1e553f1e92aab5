"""Packs documents into training sequences of a fixed token capacity.

Large-item matching: pieces above a third of the capacity go at most two to a
sequence, each with the largest partner that still fits; smaller pieces then
fill the gaps, best fit first, and open new sequences only when no gap is left.

The assignment is planned on the number of pieces of each length, at most
``capacity`` numbers however large the corpus is.  The plan is a list of
ranges: the pieces of one length ranked from ``first`` on go to consecutive
sequences at one offset.  Each piece then finds its place with its rank, so
documents are never gathered anywhere.
"""

from __future__ import annotations

import bisect
import functools
import json
import os
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACES = "length bigint, first bigint, last bigint, sequence bigint, per_sequence bigint, base bigint"
# A Python worker keeps two tables of this size from task to task, so they also take memory from later steps.
_WORDS_KEPT = 250_000
_PUNCTUATION = string.punctuation.encode()
# How CLIP's tokenizers prepare a text: lower case, with runs of letters apart from punctuation.
_CLIP_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_CLIP_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _letters_apart(definition: str) -> bool:
    """Whether a word of letters and punctuation after them is two pieces for the tokenizer's model, in lower case."""
    parts = json.loads(definition)
    split, encode = ((parts["pre_tokenizer"] or {}).get("pretokenizers") or [{}, {}])[:2]
    return (
        (parts["normalizer"] or {}).get("normalizers") == _CLIP_NORMALIZERS
        and (split.get("pattern"), split.get("behavior"), split.get("invert")) == ({"Regex": _CLIP_PIECES}, "Removed", True)
        and (encode.get("type"), encode.get("add_prefix_space"), encode.get("use_regex")) == ("ByteLevel", False, False)
        and len(parts["pre_tokenizer"]["pretokenizers"]) == 2
        and not parts["post_processor"]
        and not parts["truncation"]
        and not parts["padding"]
        # No such word holds a special token in which a letter follows another character.
        and all(re.match("[^A-Za-z]+[A-Za-z]", token["content"]) for token in parts["added_tokens"])
    )


class WordIds:
    """The token ids of words, kept for words seen lately, since most of a text repeats them.

    There are two tables of at most ``_WORDS_KEPT`` words.  When the newer one is
    full it becomes the older one, and words found there move on to the new one.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model if _letters_apart(definition) else None
        # The characters that stand for the bytes of letters up to U+024F in the model's vocabulary.
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0x80, 0x250) if chr(c).isalpha()}
        self.newer: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def of_letters(self, word: bytes) -> bytes | None:
        """The ids of a word of letters up to U+024F and punctuation after them, straight from the model; None for others."""
        stem = word.rstrip(_PUNCTUATION)
        letters = stem.decode().lower()
        if not letters.isalpha():
            return None
        if not letters.isascii():
            if max(letters) > "\u024f":
                return None
            letters = letters.translate(self.letters)
        tokens = self.model.tokenize(letters)
        if len(stem) < len(word):
            tokens += self.model.tokenize(word[len(stem) :].decode())
        return b"".join([t.id.to_bytes(4, "little") for t in tokens])

    def learn(self, words: set[bytes]) -> None:
        new = words.difference(self.newer)
        if len(self.newer) + len(new) > _WORDS_KEPT:
            self.newer, self.older, new = {}, self.newer, words
        unknown = []
        for word in new:
            ids = self.older.get(word)
            if ids is None and self.model:
                ids = self.of_letters(word)
            if ids is None:
                unknown.append(word)
            else:
                self.newer[word] = ids
        for i in range(0, len(unknown), 10_000):
            part = unknown[i : i + 10_000]
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.newer.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(part, encoded, strict=True))


@functools.lru_cache(maxsize=2)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def token_ids(text: str, definition: str) -> bytes:
    """The text's token ids as little-endian unsigned 32-bit numbers.

    For tokenizers that drop white space and never join words across it, as
    the ids of each word are then those it has in any text.
    """
    table = _word_ids(definition)
    words = text.encode("utf-8", "replace").split()  # splits at ASCII white space only
    table.learn(set(words))
    return b"".join(map(table.newer.__getitem__, words))


def cut_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: a document's token ids, then ``end_id``, cut only where longer than ``capacity``."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = token_ids(text.as_py() or "", tokenizer_json) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(cut, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, as rows of ``PLACES``.

    A piece of rank r with first <= r < last goes to sequence
    ``sequence + (r - first) // per_sequence`` at offset
    ``base + (r - first) % per_sequence * length``.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    used: dict[int, int] = dict.fromkeys(left, 0)
    places: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs (first sequence, sequences)
    opened = 0

    def place(length: int, pieces: int, sequence: int, per_sequence: int, base: int) -> None:
        places.append((length, used[length], used[length] + pieces, sequence, per_sequence, base))
        used[length] += pieces
        left[length] -= pieces

    large = sorted(n for n in left if 3 * n > capacity)
    for n in reversed(large):
        while left[n]:
            fits = [m for m in large[: bisect.bisect_right(large, min(n, capacity - n))] if left[m]]
            partner = fits[-1] if fits else None
            if partner == n:
                runs = left[n] // 2
                if not runs:
                    partner = fits[-2] if len(fits) > 1 else None
            if partner is None:
                runs, free = left[n], capacity - n
                place(n, runs, opened, 1, 0)
            elif partner == n:
                free = capacity - 2 * n
                place(n, 2 * runs, opened, 2, 0)
            else:
                runs, free = min(left[n], left[partner]), capacity - n - partner
                place(n, runs, opened, 1, 0)
                place(partner, runs, opened, 1, n)
            gaps.setdefault(free, []).append((opened, runs))
            opened += runs

    free_sizes = sorted(gaps)
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            at = bisect.bisect_left(free_sizes, n)
            if at == len(free_sizes):  # no gap is wide enough: open as many sequences as these pieces fill
                runs = -(-left[n] // (capacity // n))
                gaps[capacity] = [(opened, runs)]
                free_sizes.append(capacity)
                opened += runs
                continue
            free = free_sizes[at]
            first, runs = gaps[free].pop()
            if not gaps[free]:
                del gaps[free], free_sizes[at]
            each = free // n
            full = min(runs, left[n] // each)
            if full:
                place(n, full * each, first, each, capacity - free)
                _free(gaps, free_sizes, free - each * n, (first, full))
            if full < runs:
                rest = left[n]
                if rest and rest < each:
                    place(n, rest, first + full, rest, capacity - free)
                    _free(gaps, free_sizes, free - rest * n, (first + full, 1))
                    full += 1
                if full < runs:
                    _free(gaps, free_sizes, free, (first + full, runs - full))
    return places


def _free(gaps: dict, free_sizes: list[int], free: int, run: tuple[int, int]) -> None:
    if free:
        if free not in gaps:
            bisect.insort(free_sizes, free)
        gaps.setdefault(free, []).append(run)


def pack_pieces(pieces: DataFrame, capacity: int = 4096, rows_per_rank_group: int = 20_000) -> DataFrame:
    """Adds sequence_id and offset to ``pieces`` (columns of ``PIECES``).

    ``pieces`` is read more than once and must not change between reads: pass a
    stored or checkpointed table.  Ranks are taken within (length, part), with
    parts by hash, so one very common length is no single task's work.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = spark.createDataFrame(plan_sequences(counts, capacity), PLACES)
    parts = min(256, 1 + max(counts.values(), default=0) // rows_per_rank_group)
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    ranked = parted.withColumn(
        "rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1
    )
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parted.groupBy("length", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranks_before"))
    )
    # Both tables are bounded by the capacity: at most 256 parts a length, and the plan's ranges.
    ranked = ranked.join(F.broadcast(starts), ["length", "part"]).withColumn("rank", F.col("rank") + F.col("ranks_before"))
    step = F.col("rank") - F.col("first")
    return (
        ranked.join(F.broadcast(places), "length")
        .where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("sequence") + F.floor(step / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("base") + step % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenizes, cuts and packs ``docs`` (doc_id, text); one row per piece.

    A null or empty text is its end token alone; an empty table gives no rows;
    repeated rows are packed each on their own.
    """
    return pack_pieces(cut_pieces(docs, tokenizer_json, capacity, end_id).checkpoint(), capacity)
