"""Token counts of texts of any length, in bounded memory.

A tokenizer holds a whole text with all its offsets in memory. Huge documents are
therefore encoded in overlapping chunks, and the encodings of two neighbours are
spliced at a boundary that both have and that no context can move: a token begins
there in both, and white space meets a word there, where the splitting pattern ends
a word whatever stands around it. If an overlap has no such place, as inside a very
long word, it is widened until it has one.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Code points of a chunk and of the first overlap between two chunks.
CHUNK, OVERLAP = 32_768, 256


@lru_cache(maxsize=2)
def load(path: str):
    """The tokenizer of a ``tokenizers`` JSON file, on one thread, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_starts(tokenizer, text: str, start: int, end: int) -> np.ndarray:
    """Where the tokens of ``text[start:end]`` begin in the text."""
    offsets = tokenizer.encode(text[start:end], add_special_tokens=False).offsets
    return np.array([o[0] for o in offsets], np.int64) + start


def stable_boundary(text: str, left: np.ndarray, right: np.ndarray, low: int, high: int) -> int | None:
    """The last place inside ``(low, high)`` where a token begins in both encodings and white space meets a word."""
    for at in np.intersect1d(left, right)[::-1].tolist():
        if low < at < high and text[at - 1].isspace() != text[at].isspace():
            return at
    return None


def count_tokens(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text, equal to those of encoding it whole."""
    if len(text) <= chunk + overlap:
        return len(tokenizer.encode(text, add_special_tokens=False))
    total, begin, start, end = 0, 0, 0, chunk
    left = token_starts(tokenizer, text, start, end)
    while end < len(text):
        width, boundary = overlap, None
        while boundary is None:
            low = max(begin, end - width)
            if low == begin and width > overlap:  # no boundary in this chunk at all: make it twice as long
                end = min(len(text), 2 * end - start)
                left, width = token_starts(tokenizer, text, start, end), overlap
                if end == len(text):
                    break
                continue
            stop = min(len(text), low + chunk + overlap)
            right = token_starts(tokenizer, text, low, stop)
            boundary = stable_boundary(text, left, right, low, end)
            width *= 4
        if boundary is None:
            break
        total += int(np.count_nonzero((left >= begin) & (left < boundary)))
        begin, start, end, left = boundary, low, stop, right
    return total + int(np.count_nonzero(left >= begin))


def token_count(text: Column, path: str) -> Column:
    """Number of tokens (``long``) of a text column, without begin, end or added special tokens.

    ``path`` is a ``tokenizers`` JSON file that every executor can open. The strings
    of special tokens inside a text count as the library takes them. NULL and empty
    texts have no tokens.
    """

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        tokenizer, found = load(path), np.zeros(len(texts), np.int64)
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
        short = np.flatnonzero((lengths > 0) & (lengths <= CHUNK))
        for part in np.array_split(short, max(1, len(short) // 256)):
            encoded = tokenizer.encode_batch_fast([texts[i].as_py() for i in part.tolist()], add_special_tokens=False)
            found[part] = [len(e) for e in encoded]
        for i in np.flatnonzero(lengths > CHUNK).tolist():
            found[i] = count_tokens(tokenizer, texts[i].as_py())
        return pa.array(found)

    return counts(text)
