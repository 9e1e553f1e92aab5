"""Sorts the suffixes of a text by external induced sorting, with the lengths of their common prefixes.

Positions where the text stops falling and starts to rise are few, and once
their suffixes are in order, all others follow by two sweeps.  A sweep takes
suffixes from a priority queue in order; each one induces the suffix that begins
one character before it, which goes back into the queue under that character.
The tuples in the queue also carry how much a suffix shares with the one before
it in its bucket: one character more than the suffixes that induced them.

The few suffixes are ordered in the same way: two sweeps sort and name the
stretches between them, and the names are a shorter text to sort.  Once that
text fits in memory, it is sorted there by doubling.

The queue is worked off in bulk: as many tuples at a time as cannot be
overtaken by what they induce.  Queues and lists larger than ``memory`` tuples
lie in files without a name, which vanish with the process.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_EQUAL = 255  # the stretches that two tuples stand for are equal as far as is known
_BULK = 1 << 18


class Tuples(NamedTuple):
    """Suffixes under their keys; ``common`` is what each shares with the one before it."""

    key: np.ndarray
    place: np.ndarray
    common: np.ndarray

    def pick(self, which) -> Tuples:
        return Tuples(*(a[which] for a in self))


def _joined(parts: list[Tuples]) -> Tuples:
    if len(parts) == 1:
        return parts[0]
    return Tuples(*(np.concatenate(a) for a in zip(_NOTHING, *parts, strict=True)))


_NOTHING = Tuples(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint8))


def _on_disk(values: np.ndarray) -> np.ndarray:
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", 0, values.shape) if len(values) else values


class SpillingQueue:
    """A priority queue of tuples with keys up to ``top``; equal keys leave in the order in which they came.

    Keys are divided into ranges, which are taken one after the other.  New
    tuples gather in memory and are then dealt to the ranges.
    """

    def __init__(self, top: int, size: int, memory: int):
        bits = max(min(12, max(4, size.bit_length() // 2)), top.bit_length() - 16)
        self.shift = max(0, top.bit_length() - bits)
        self.ranges = (top >> self.shift) + 1
        self.memory, self.held = memory, 0
        self.fresh: list[Tuples] = []
        self.waiting = 0
        self.dealt: list[Tuples] = []
        self.bounds: list[np.ndarray] = []

    def put(self, tuples: Tuples) -> None:
        self.fresh.append(tuples)
        self.waiting += len(tuples.key)
        if self.waiting > 1 << 16:
            new = _joined(self.fresh)
            places = (new.key >> self.shift).astype(np.uint16 if self.ranges <= 1 << 16 else np.int64)
            new = new.pick(np.argsort(places, kind="stable"))
            self.held += len(new.key)
            self.dealt.append(Tuples(*map(_on_disk, new)) if self.held > self.memory else new)
            self.bounds.append(np.concatenate(([0], np.cumsum(np.bincount(places, minlength=self.ranges)))))
            self.fresh, self.waiting = [], 0

    def take(self, number: int) -> Tuples:
        """All tuples in a range of keys, in the order in which they came."""
        found = [d.pick(slice(b[number], b[number + 1])) for d, b in zip(self.dealt, self.bounds, strict=True) if b[number] < b[number + 1]]
        if self.waiting:
            new = _joined(self.fresh)
            now = new.key >> self.shift == number
            if now.any():
                found.append(new.pick(now))
                new = new.pick(~now)
            self.fresh, self.waiting = [new], len(new.key)
        return _joined(found) if found else _NOTHING


class _List:
    """A growing list of suffixes that is read back to front."""

    def __init__(self, memory: int):
        self.memory, self.held = memory, 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, place: np.ndarray, common: np.ndarray) -> None:
        self.held += len(place)
        self.parts.append((_on_disk(place), _on_disk(common)) if self.held > self.memory else (place, common))

    def backwards(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The suffixes from the last to the first, each with what it shares with the one after it in the list."""
        later = np.zeros(1, np.uint8)
        while self.parts:
            place, common = self.parts.pop()
            if len(place):
                yield place[::-1], np.concatenate((later, common[:0:-1]))
                later = common[:1]


def range_min(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first..last]``, both included, for many ranges at once."""
    if not len(first):
        return values[:0]
    level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    table = np.empty((int(level.max()) + 1, len(values)), values.dtype)
    table[0] = values
    for k in range(1, len(table)):
        half = 1 << (k - 1)
        table[k] = table[k - 1]
        np.minimum(table[k - 1, :-half], table[k - 1, half:], out=table[k, :-half])
    return np.minimum(table[level, first], table[level, last - (1 << level) + 1])


def _extend(text: np.ndarray, a: np.ndarray, b: np.ndarray, common: np.ndarray, most: int) -> np.ndarray:
    """``common`` grown by the characters that follow it and are equal too, up to ``most``."""
    common = np.minimum(common, most).astype(np.int64)
    open_ = np.flatnonzero(common < most)
    while len(open_):
        x, y = a[open_] + common[open_], b[open_] + common[open_]
        inside = np.maximum(x, y) < len(text)
        open_, x, y = open_[inside], x[inside], y[inside]
        open_ = open_[text[x] == text[y]]
        common[open_] += 1
        open_ = open_[common[open_] < most]
    return common.astype(np.uint8)


def double_ranks(words: np.ndarray, levels: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Sorts suffixes in memory: (ranks, suffix array).

    ``ranks[k][i]`` is where the range of the 2**k words from i on begins in the
    array.  The last word must occur once.
    """
    places = np.argsort(words, kind="stable")
    new = np.flatnonzero(np.diff(words[places], prepend=-1))
    rank = np.empty(len(words), np.int32)
    rank[places] = np.repeat(new, np.diff(new, append=len(words)))
    ranks = [rank]
    for k in range(levels):
        open_ = np.flatnonzero(np.bincount(rank, minlength=len(words))[rank] > 1)
        if not len(open_):
            return ranks + [rank] * (levels - k), places
        later = rank[np.minimum(open_ + (1 << k), len(words) - 1)]
        key = rank[open_].astype(np.int64) * len(words) + later
        order = np.argsort(key, kind="stable")
        open_, key = open_[order], key[order]
        old = rank[open_]
        at = np.arange(len(open_))
        begins = np.diff(old, prepend=-1) != 0
        slot = old + at - np.maximum.accumulate(np.where(begins, at, 0))
        places[slot] = open_
        rank = rank.copy()
        rank[open_] = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, slot, 0))
        ranks.append(rank)
    return ranks, places


def shared_length(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words are equal from ``a`` and ``b`` on, or before them."""
    total = np.zeros(len(a), np.int64)
    for k in reversed(range(len(ranks))):
        step, going = 1 << k, np.arange(len(a))
        while len(going):
            x, y = (a[going] - total[going] - step, b[going] - total[going] - step) if back else (a[going] + total[going], b[going] + total[going])
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(ranks[0]))
            going, x, y = going[inside], x[inside], y[inside]
            going = going[ranks[k][x] == ranks[k][y]]
            total[going] += step
            if k < len(ranks) - 1:
                break  # twice this step would have been equal one level higher
    return total


def _sweep(
    text: np.ndarray, top: int, falling: bool, seeds: Iterator[tuple[np.ndarray, np.ndarray]], known: bool, most: int, memory: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Seeds and all they induce, in order: (place, common, induced here, nothing induced before it).

    Upwards, suffixes that are larger than the next one are induced; with
    ``falling`` the order runs from large to small and the others are.
    ``known`` tells that the seeds are in their final order.
    """

    number_type = np.int32 if max(len(text), 2 * top + 2) < 1 << 31 else np.int64

    def rank(place: np.ndarray) -> np.ndarray:
        return top - text[place].astype(number_type) if falling else text[place].astype(number_type)

    queue = SpillingQueue(2 * top + 1, len(text), memory)
    for place, common in seeds:
        queue.put(Tuples(2 * rank(place) + 1, place.astype(number_type), common))
    since = np.full(top + 1, _EQUAL, np.uint8)  # smallest common prefix since a bucket last got a suffix
    if not falling:  # the last suffix is larger than the empty one, which comes first and shares nothing
        end = np.array([len(text) - 1], number_type)
        queue.put(Tuples(2 * rank(end), end, np.zeros(1, np.uint8)))
        since[rank(end)] = 0
    last_key, last_place = np.array([-2], number_type), np.array([0], number_type)
    for number in range(queue.ranges):
        rest, moved = queue.take(number), True
        while len(rest.key):
            if moved:
                offset = rest.key - (number << queue.shift)
                rest = rest.pick(np.argsort(offset.astype(np.uint16), kind="stable"))
            now = rest.pick(slice(_BULK))
            before = now.place - 1
            letter = rank(np.maximum(before, 0))
            own = now.key >> 1
            even = now.key & 1 == 0
            induces = (before >= 0) & ((letter > own) | ((letter == own) & even))
            target = np.where(induces, 2 * letter, number_type(2 * top + 2))
            size = int(np.count_nonzero(np.minimum.accumulate(target) >= now.key))
            now, rest = now.pick(slice(size)), rest.pick(slice(size, None))
            even, induces, letter, before = even[:size], induces[:size], letter[:size], before[:size]

            keys = np.concatenate((last_key, now.key))
            first = np.flatnonzero(keys[1:] != keys[:-1])
            common = now.common.copy()
            places = np.concatenate((last_place, now.place))
            same = first[keys[first] >> 1 == keys[first + 1] >> 1]
            common[first] = 0
            common[same] = _extend(text, places[same], now.place[same], np.ones(len(same)), most) if known else 1
            last_key, last_place = now.key[-1:], now.place[-1:]
            yield now.place, common, even, ~induces & (before >= 0)

            source = np.flatnonzero(induces)
            letter = letter[source]
            order = np.argsort(letter.astype(np.uint16) if top < 1 << 16 else letter, kind="stable")
            source, letter = source[order], letter[order]
            starts = np.diff(letter, prepend=-1) != 0
            ends = np.diff(letter, append=-1) != 0
            shared = np.empty(len(source), np.uint8)
            shared[starts] = np.minimum(since[letter[starts]], np.minimum.accumulate(common)[source[starts]])
            again = np.flatnonzero(~starts)
            if known:
                shared[again] = range_min(common, source[again - 1] + 1, source[again])
            else:  # so far it only matters whether the stretches are equal
                breaks = np.cumsum(common != _EQUAL, dtype=np.int32)
                shared[again] = np.where(breaks[source[again]] == breaks[source[again - 1]], _EQUAL, 0)
            after = np.append(np.minimum.accumulate(common[::-1])[::-1], np.uint8(_EQUAL))
            np.minimum(since, after[0], out=since)
            since[letter[ends]] = after[source[ends] + 1]
            shared = np.where(shared == _EQUAL, _EQUAL, np.minimum(shared, most - 1) + 1).astype(np.uint8)
            new = Tuples(2 * letter, before[source], shared)
            near = new.key >> queue.shift == number
            moved = bool(near.any())
            if moved:
                rest = _joined([rest, new.pick(near)])
                new = new.pick(~near)
            if len(new.key):
                queue.put(new)


def _valleys(text: np.ndarray) -> np.ndarray:
    """Where the text starts to rise after it fell: the suffix is smaller than the next one, the one before it larger."""
    found, rises = [], False  # the last suffix is larger than the empty one
    for low in reversed(range(0, len(text), _BULK)):
        part = text[low : low + _BULK + 1].astype(np.int64)
        change = np.diff(part) if low + _BULK < len(text) else np.append(np.diff(part), -1)
        at = np.where(change != 0, np.arange(len(change)), len(change))
        at = np.minimum.accumulate(at[::-1])[::-1]
        rising = np.append(change > 0, rises)[at]
        if rises and not rising[-1]:
            found.append(np.array([low + len(rising)]))
        found.append(low + 1 + np.flatnonzero(rising[1:] & ~rising[:-1])[::-1])
        rises = bool(rising[0])
    return np.concatenate(found)[::-1] if found else np.zeros(0, np.int64)


def _induced(text: np.ndarray, top: int, seeds: Iterator, known: bool, most: int, memory: int) -> Iterator:
    """Both sweeps; yields the second one's output, from the largest suffix to the smallest."""
    larger = _List(memory)
    for place, common, induced, _ in _sweep(text, top, False, seeds, known, most, memory):
        larger.add(place[induced], common[induced])
    yield from _sweep(text, top, True, larger.backwards(), known, most, memory)


def sort_suffixes(text: np.ndarray, most: int = 100, memory: int = 1 << 22) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All suffixes of ``text`` (whole numbers from 0) from the largest to the smallest, in batches of (place, common).

    ``common`` is how many characters a suffix shares with the one before it,
    counted up to ``most`` (254 at most).  ``memory`` is the number of tuples
    that a queue or list holds before it goes on on disk.
    """
    if not len(text):
        return
    top = int(text.max())
    valleys = _valleys(text)
    ordered = _List(memory)
    if len(valleys):
        for place, common in _order_valleys(text, top, valleys, most, memory):
            ordered.add(place, common)
    for place, common, _, _ in _induced(text, top, ordered.backwards(), True, most, memory):
        yield place, common


def _sort_in_memory(names: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """What ``sort_suffixes`` yields, for a text that fits in memory; ``common`` is not cut off."""
    ranks, places = double_ranks(np.append(names + 1, 0), len(names).bit_length())
    places = places[:0:-1]
    yield places, np.append(0, shared_length(ranks, places[:-1], places[1:]))


def _order_valleys(text: np.ndarray, top: int, valleys: np.ndarray, most: int, memory: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The suffixes that begin in valleys, from the largest to the smallest, with their common prefixes."""
    stretches = _List(memory)
    seeds = ((valleys[i : i + _BULK], np.full(len(valleys[i : i + _BULK]), _EQUAL, np.uint8)) for i in range(0, len(valleys), _BULK))
    least = _EQUAL
    for place, common, induced, alone in _induced(text, top, seeds, False, most, memory):
        at = np.flatnonzero(induced & alone)
        if not len(at):
            least = min(least, int(common.min()))
            continue
        shared = np.minimum.reduceat(common[: at[-1] + 1], np.concatenate(([0], at[:-1] + 1)))
        shared[0] = min(int(shared[0]), least)
        least = int(common[at[-1] + 1 :].min(initial=_EQUAL))
        stretches.add(place[at], shared)
    # Equal stretches get equal names, in ascending order.
    names, name = np.zeros(len(valleys), np.int64), -1
    order = np.empty(len(valleys), np.int64)
    filled = 0
    for place, common in stretches.backwards():
        number = np.searchsorted(valleys, place)
        new = common != _EQUAL
        if name < 0:
            new[0] = True
        own = name + np.cumsum(new)
        names[number] = own
        name = int(own[-1])
        order[filled : filled + len(number)] = number
        filled += len(number)
    if name + 1 == len(valleys):
        sorted_ = ((order[max(0, i - _BULK) : i][::-1], 0) for i in range(len(order), 0, -_BULK))
    elif len(valleys) <= memory:
        sorted_ = _sort_in_memory(names)
    else:
        sorted_ = sort_suffixes(names, most, memory)
    last = np.zeros(0, np.int64)
    for number, common in sorted_:
        previous = np.concatenate((last if len(last) else number[:1], number[:-1]))
        start, other = valleys[number], valleys[previous]
        # As many whole stretches as the names have in common, and then some characters of the next.
        shared = valleys[np.minimum(number + common, len(valleys) - 1)] - start
        shared = _extend(text, other, start, shared, most)
        if not len(last):
            shared[0] = 0
        last = number[-1:]
        yield start, shared
