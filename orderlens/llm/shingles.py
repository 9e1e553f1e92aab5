"""Word shingles of whole texts as 64-bit numbers, computed for a batch of texts at once.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased; a
shingle is a number of neighbouring words.  Different shingles get equal
numbers with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be divided out again
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LETTER = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_SLICE = 1 << 18


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, np.uint64(base), np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, _SLICE + 1), _powers(_INVERSE, _SLICE + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of UTF-8 bytes: their hashes and the places where they begin."""
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + _SLICE)
        part = data[at:end]
        if end < len(data):  # end the slice at white space, so that no word is cut
            spaces = np.flatnonzero(_SPACE[part])
            if len(spaces):
                end = at + int(spaces[-1]) + 1
                part = data[at:end]
            else:  # one word longer than a slice: take it whole
                rest = np.flatnonzero(_SPACE[data[end:]])
                end = end + int(rest[0]) if len(rest) else len(data)
                part = data[at:end]
        up, down = (_UP, _DOWN) if len(part) <= _SLICE else (_powers(_BASE, len(part) + 1), _powers(_INVERSE, len(part) + 1))
        edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[part], [True])).astype(np.int8)))
        first, last = edges[::2], edges[1::2]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LETTER[_LOWER[part]] * up[: len(part)], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64)))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a text with fewer words is one shingle, one without words none."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    words, starts = word_hashes(np.frombuffer(b" ".join(raw), np.uint8))
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(r) + 1 for r in raw]))
    factors = _powers(0xD6E8FEB86659FD93, width + 1)[1:]
    joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        joined += words[i : i + len(joined)] * factors[i]
    joined = mix(joined)
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        count = last - first
        if count >= width:
            sets.append(np.unique(joined[first : last - width + 1]))
        elif count:
            whole = (words[first:last] * factors[:count]).sum(dtype=np.uint64) + np.uint64(count)
            sets.append(mix(np.array([whole], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
