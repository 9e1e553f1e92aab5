"""External induced sorting against Python's own sort of all suffixes."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm.suffix_sort import range_min, sort_suffixes


def _shared(a: bytes, b: bytes, most: int) -> int:
    n = 0
    while n < min(len(a), len(b), most) and a[n] == b[n]:
        n += 1
    return n


def _check(text: bytes, most: int = 100, memory: int = 1 << 22) -> None:
    parts = list(sort_suffixes(np.frombuffer(text, np.uint8), most, memory))
    place = np.concatenate([p for p, _ in parts]).tolist() if parts else []
    common = np.concatenate([c for _, c in parts]).tolist() if parts else []
    expected = sorted(range(len(text)), key=lambda i: text[i:], reverse=True)
    assert place == expected
    assert common == [0, *(_shared(text[a:], text[b:], most) for a, b in zip(expected, expected[1:], strict=False))][: len(text)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.text("abc", max_size=6), st.integers(1, 6)), max_size=12))
def test_order_and_common_prefixes_of_small_texts(parts):
    _check("".join(part * times for part, times in parts).encode())


@pytest.mark.parametrize("memory", [1 << 22, 100])
def test_larger_texts_with_copies_also_when_kept_on_disk(memory):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefgh ", k=draw.randrange(2, 9))) for _ in range(300)]
    text = "".join(draw.choice(words) for _ in range(3000))
    text += text[500:4000] + "x" + text[2000:6000] + "a" * 700 + "b" + "a" * 700
    _check(text.encode(), memory=memory)
    _check(bytes(draw.randrange(256) for _ in range(20_000)), most=3, memory=memory)


def test_range_min():
    draw = np.random.default_rng(1)
    values = draw.integers(0, 200, 500).astype(np.uint8)
    first = draw.integers(0, 500, 300)
    last = np.minimum(499, first + draw.integers(0, 300, 300))
    assert range_min(values, first, last).tolist() == [values[a : b + 1].min() for a, b in zip(first, last, strict=True)]
