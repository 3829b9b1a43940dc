"""Texts of an Arrow batch as flat NumPy arrays of bytes and words.

The operators on words work on whole batches at once: a batch is one run of UTF-8
bytes with the offsets of its texts, a word is a start and an end in it, and equal
words have equal 64-bit hashes. White space is ASCII, which never occurs inside a
longer UTF-8 character, so bytes are enough to split words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

#: Bytes of text that one step holds as flat arrays; a longer text is one step.
STEP_BYTES = 1 << 20
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
#: Odd constants with well-mixed bits, for multiplying hashes.
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
LONG_WORD = 64


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    h = (h ^ (h >> np.uint64(32))) * ODD[3]
    h = (h ^ (h >> np.uint64(29))) * ODD[0]
    return h ^ (h >> np.uint64(32))


def steps(batch: pa.RecordBatch, column: str, limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text."""
    if not len(batch):
        return
    offsets = text_buffers(batch[column])[0]
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than texts) and bytes of a string array; NULL is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


class Texts:
    """Words of several texts, found and hashed when first asked for."""

    def __init__(self, texts: pa.Array, lower: np.ndarray | None = None, separators: np.ndarray = WHITE_SPACE):
        self.offsets, self.data = text_buffers(texts)
        if lower is not None:
            self.data = lower[self.data]
        self.separators = separators

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        inside = ~self.separators[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        full = self.offsets[:-1] < self.offsets[1:]
        first, last = self.offsets[:-1][full], self.offsets[1:][full] - 1
        begins[first], ends[last] = inside[first], inside[last]
        return np.flatnonzero(begins), np.flatnonzero(ends) + 1

    @property
    def starts(self) -> np.ndarray:
        return self._bounds[0]

    @property
    def ends(self) -> np.ndarray:
        return self._bounds[1]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Index of the first word of each text, and the number of words."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.n_words)

    @cached_property
    def _padded(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.lib.stride_tricks.sliding_window_view(padded, 8)

    def eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Up to eight bytes from each start as one integer, zero beyond the length."""
        values = self._padded[starts].view("<u8").ravel()
        short = (8 - np.minimum(lengths, 8)).astype(np.uint64) * np.uint64(8)
        return (values << short) >> short

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        lengths = self.ends - self.starts
        h = self.eight_bytes(self.starts, lengths) * ODD[0] + lengths.astype(np.uint64) * ODD[1]
        more, at = np.flatnonzero(lengths > 8), 8
        while len(more) and at < LONG_WORD:
            h[more] = mixed(h[more]) + self.eight_bytes(self.starts[more] + at, lengths[more] - at) * ODD[2]
            at += 8
            more = more[lengths[more] > at]
        for i in more:
            h[i] = xxhash.xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]])
        return mixed(h)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        n = len(self.starts) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        h = np.zeros(n, np.uint64)
        for i in range(size):
            h *= ODD[0]
            h += self.hashes[i : i + n]
        within = self.text_of_word[:n] == self.text_of_word[size - 1 :]
        first = np.flatnonzero(within)
        return first, mixed(h[first])


def covered(first: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a run of ``size`` that begins at one of ``first``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, first, 1)
    np.subtract.at(change, np.minimum(first + size, n), 1)
    return np.cumsum(change[:-1]) > 0


def repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(values), bool)
    near = np.zeros(1 << 16, bool)
    near[(twice & np.uint64(0xFFFF)).astype(np.int64)] = True
    maybe = np.flatnonzero(near[(values & np.uint64(0xFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(twice, values[maybe]), len(twice) - 1)
    found = np.zeros(len(values), bool)
    found[maybe] = twice[at] == values[maybe]
    return found
