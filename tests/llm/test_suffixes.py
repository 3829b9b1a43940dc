"""Suffix order against sorting, and repeated windows found through it against counting."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kindred.llm.repeated_bytes import repeated_runs
from kindred.llm.suffixes import suffix_order


@pytest.mark.parametrize("letters", [1, 2, 3, 7])
def test_suffix_order_equals_sorting(letters):
    rng = random.Random(letters)
    for size in [*range(12), *[rng.randrange(12, 40) for _ in range(300)]]:
        row = [rng.randrange(letters) for _ in range(size)]
        if size % 3 == 0:
            row = (row[:4] * 10)[:size]
        assert suffix_order(np.array(row, np.int64)).tolist() == sorted(range(size), key=lambda i: row[i:])


@pytest.mark.parametrize("length", [40, 200, 400])
def test_repeated_runs_equal_counting(length):
    rng = random.Random(length)
    for _ in range(60):
        text = bytes(rng.choice(b"abcdef ") for _ in range(2500))
        strings = [text[at : at + rng.randrange(length, 2 * length)] for at in (rng.randrange(1700) for _ in range(8))]
        strings += [strings[0], b"ha " * length, strings[1][:length] + b"A" + strings[1][length:], b"xy" + strings[2]]
        counts = Counter(s[i : i + length] for s in strings for i in range(len(s) - length + 1))
        want = {(k, i) for k, s in enumerate(strings) for i in range(len(s) - length + 1) if counts[s[i : i + length]] > 1}
        found = zip(*(c.tolist() for c in repeated_runs(pa.array(strings, pa.binary()), length)))
        assert {(k, i) for k, low, high in found for i in range(low, high)} == want
