"""Finds stretches of a text that repeat themselves word by word, and removes the repeats.

A run is a stretch of words with a smallest period q (words q apart are equal)
that no neighbouring word extends; it counts when it holds at least three
periods and 24 words.  Runs are found by internal pattern matching:

1.  The words of a batch of texts get a suffix array by prefix doubling.  All
    places where a block of 2**k words occurs are one range of it.
2.  Every block at a multiple of its length asks where it occurs next in the
    window beside it.  A wavelet tree over the suffix array answers this as a
    range successor, for all blocks of a length at once.
3.  One occurrence gives its distance as a candidate period.  Several form an
    arithmetic progression, so the block itself is periodic; then the ends of
    the two periodic stretches around block and progression give the candidates.
4.  Candidates are extended to both sides by comparing blocks of words, and
    those that are long enough are the runs.

Three periods always hold such a block with its next occurrence, so no run is
missed.  Blocks that occur once, in ordinary text nearly all, ask nothing.

Texts are independent of each other: there is no shuffle, and a task holds a few
hundred thousand words at a time, or one text if that is longer (about 200 bytes a word).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import text_slices
from orderlens.llm.suffix_sort import double_ranks, shared_length

LEAST_WORDS, LEAST_PERIODS = 24, 3
_FIRST = 3  # blocks have 2**3 words at least: with a shift of up to 8 words one fits into any 24
_SLICE = 1 << 20
_NONE = np.iinfo(np.int64).max
_SCHEMA = "doc_id bigint, words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"


class RangeSuccessor:
    """A wavelet tree over an array: the smallest value above a bound within any range of it."""

    def __init__(self, values: np.ndarray):
        self.bits = int(values.max(initial=0)).bit_length()
        self.zeros = []
        for bit in reversed(range(self.bits)):
            low = (values >> bit) & 1 == 0
            self.zeros.append(np.concatenate(([0], np.cumsum(low, dtype=np.int32))))
            values = np.concatenate((values[low], values[~low]))

    def _below(self, first: np.ndarray, last: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in each range are below the bound."""
        count = np.where(bound >> self.bits > 0, last - first, 0)
        last = np.where(bound >> self.bits > 0, first, last)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros, strict=True):
            a, b, one = zeros[first], zeros[last], (bound >> bit) & 1 == 1
            count = count + np.where(one, b - a, 0)
            first, last = np.where(one, zeros[-1] + first - a, a), np.where(one, zeros[-1] + last - b, b)
        return count

    def after(self, first: np.ndarray, last: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest value greater than ``value`` in each range [first, last), or a huge number."""
        nth = self._below(first, last, value + 1)
        found = nth < last - first
        first, last, nth = first[found], last[found], nth[found]
        answer = np.zeros(len(nth), np.int64)
        for zeros in self.zeros:
            a, b = zeros[first], zeros[last]
            one = nth >= b - a
            nth = nth - np.where(one, b - a, 0)
            first, last = np.where(one, zeros[-1] + first - a, a), np.where(one, zeros[-1] + last - b, b)
            answer = answer * 2 + one
        result = np.full(len(found), _NONE)
        result[found] = answer
        return result


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, by start and period.

    ``words`` are numbers from 0 on, of one text after the other; a number that
    occurs once follows each text.  ``longest`` is the size of the longest text.
    """
    nothing = (np.zeros(0, np.int64),) * 3
    if longest < LEAST_WORDS:
        return nothing
    levels = max(_FIRST, (longest // LEAST_PERIODS).bit_length() - 1)
    ranks, places = double_ranks(words, levels)
    # Blocks that occur once are left out of the tree; the ranges of the others stay whole.
    often = np.bincount(ranks[_FIRST], minlength=len(words))[ranks[_FIRST]] > 1
    if not often.any():
        return nothing
    kept = often[places]
    slots = np.concatenate(([0], np.cumsum(kept)))
    tree = RangeSuccessor(places[kept])
    starts, periods = [nothing[0]], [nothing[0]]
    for k in range(_FIRST, levels + 1):
        size = 1 << k
        block = np.arange(0, len(words), size)
        count = np.bincount(ranks[k], minlength=len(words))[ranks[k][block]]
        block, count = block[count > 1], count[count > 1]
        if not len(block):
            break
        first = slots[ranks[k][block]]
        last = first + count
        if k == _FIRST:  # up to the block's own length, the next occurrence is one period away
            near = tree.after(first, last, block)
            found = near <= block + size
            starts.append(block[found])
            periods.append((near - block)[found])
        one = tree.after(first, last, block + size - 1)
        found = one < block + 2 * size
        block, one, first, last = block[found], one[found], first[found], last[found]
        two = tree.after(first, last, one)
        more = two < block + 2 * size
        starts += [block, block[more]]
        periods += [one - block, (two - block)[more]]
        block, one, step = block[more], one[more], (two - one)[more]
        ahead = shared_length(ranks, one, one + step) - shared_length(ranks, block, block + step)
        behind = shared_length(ranks, block, block + step, back=True) - shared_length(ranks, one, one + step, back=True)
        starts += [block, block]
        periods += [one - block + ahead, one - block + behind]
    start, period = np.concatenate(starts), np.concatenate(periods)
    start, period = start[period > 0], period[period > 0]
    inside = start + period < len(words)
    start, period = start[inside], period[inside]
    end = start + period + shared_length(ranks, start, start + period)
    start = start - shared_length(ranks, start, start + period, back=True)
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, end, period = start[long], end[long], period[long]
    # Of several periods of one stretch the smallest counts.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _runs_of_texts(texts: list[str | None]) -> Iterator[tuple[int, list[dict], str]]:
    """(words, runs, text without repeats) of each text."""
    words = [(t or "").encode("utf-8", "replace").split() for t in texts]
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes + 1)
    numbers = pa.array([w for text in words for w in text], pa.binary()).dictionary_encode()
    every = np.empty(ends[-1], np.int64)
    between = np.zeros(len(every), bool)
    between[ends - 1] = True
    every[~between] = numbers.indices.to_numpy()
    every[between] = len(numbers.dictionary) + np.arange(len(texts))
    start, length, period = find_runs(every, int(sizes.max()))
    text_of = np.searchsorted(ends, start, "right")
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
    for i, own in enumerate(words):
        a, b = bounds[i], bounds[i + 1]
        runs = []
        if a < b:
            offset = ends[i] - 1 - len(own)
            change = np.zeros(len(own) + 1, np.int64)
            np.add.at(change, start[a:b] - offset + period[a:b], 1)
            np.add.at(change, start[a:b] - offset + length[a:b], -1)
            runs = [
                {"start": s, "length": n, "period": p}
                for s, n, p in zip((start[a:b] - offset).tolist(), length[a:b].tolist(), period[a:b].tolist(), strict=True)
            ]
            own = [own[j] for j in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        yield len(words[i]), runs, b" ".join(own).decode("utf-8")


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, words (their number), runs and text.

    ``runs`` is an array of (start, length, period) in words, counted from 0, by
    start and period.  ``text`` has single spaces and keeps of every run the
    first period only.  Words are separated by ASCII white space.  Null, empty
    and blank texts have no words; repeated rows and ids are treated row by row.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches, _SLICE):
            counts, runs, kept = zip(*_runs_of_texts(texts), strict=True)
            run = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(runs, run), pa.array(kept, pa.string())],
                names=["doc_id", "words", "runs", "text"],
            )

    return docs.select(F.col(f"`{id_col}`").cast("bigint"), F.col(f"`{text_col}`")).mapInArrow(find, _SCHEMA)
