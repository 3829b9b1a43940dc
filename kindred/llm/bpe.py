"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word there is exactly one token that can end its encoding.
An automaton over the vocabulary finds the tokens that end at each position; the
one that is compatible with the last token of the shorter prefix is stored, and
the back-pointers from the whole word give its tokens. Two neighbouring tokens
are compatible when merging the bytes of both by rank never joins bytes across
their border. The cost grows with the length of a word, not with its square.

Words repeat, so each Python worker keeps the tokens of the pieces it has met. A
piece is what stands between two single spaces; the space belongs to the piece after
it. A text in which white space touches such a space is split by the pattern instead.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level vocabularies split text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same words, found without stepping back, so that a run of any length can be read.
STEADY_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|(?:\s(?=\s))++|\s"
#: White space that is cut off before the library reads a text.
LONG = 100_000
LONG_GAP = regex.compile(r"\s{%d,}+" % LONG)
#: Pieces that a worker remembers, and the longest piece that it remembers.
CACHED_PIECES, CACHED_LENGTH = 300_000, 64
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file, to its byte.

    Printable Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def library_encoding(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The vocabulary of a ``tokenizers`` JSON file with byte-level BPE in ``tiktoken``, and the bytes of each id.

    It gives the ids that ``encode`` gives, faster and in less memory, for work that needs
    ids or their number only. Tokens must be numbered in the order in which they are merged.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters, special = byte_letters(), {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    merged = [spec["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"tokens of {path} are not numbered in the order of their merges")
    bytes_of = [b""] * (max(*ranks.values(), *special.values()) + 1)
    for token, i in [*ranks.items(), *((token.encode(), i) for token, i in special.items())]:
        bytes_of[i] = token
    return tiktoken.Encoding(path, pat_str=STEADY_PATTERN, mergeable_ranks=ranks, special_tokens=special), bytes_of


def library_ids(encoding: tiktoken.Encoding, text: str, special: bool = True) -> list[int]:
    """Ids of a whole text by ``library_encoding``; ``special`` tokens in it are ids or plain text.

    White space of any length is one word, less its last character if a word follows. The
    library cannot read very long ones inside a text, so the text is cut there.
    """
    gaps = LONG_GAP.finditer(text) if len(text) >= LONG else ()
    cuts = [0, *(gap.end() - 1 for gap in gaps if gap.end() < len(text)), len(text)]
    allowed = "all" if special else set()
    return list(chain.from_iterable(encoding.encode(text[a:b], allowed_special=allowed, disallowed_special=()) for a, b in zip(cuts, cuts[1:])))


class ByteBpe:
    """The vocabulary of a ``tokenizers`` JSON file with byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max(*vocab.values(), *self.special.values()) + 1
        self.bytes_of = [b""] * size
        for token, number in vocab.items():
            self.bytes_of[number] = bytes(letters[c] for c in token)
        for token, number in self.special.items():
            self.bytes_of[number] = token.encode()

        # rank at which a token is made, and the two parts it is made of
        self.rank = [-1] * size
        self.parts: list[tuple[int, int] | None] = [None] * size
        self.joined: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            pair, made = (vocab[left], vocab[right]), vocab[left + right]
            self.joined[pair] = rank
            if self.parts[made] is None:
                self.parts[made], self.rank[made] = pair, rank
        self._compatible: dict[int, bool] = {}

        self.automaton = ahocorasick.Automaton()
        whole = [True] * size
        for number in sorted(vocab.values(), key=self.rank.__getitem__):
            if pair := self.parts[number]:
                whole[number] = whole[pair[0]] and whole[pair[1]] and self._first_join(*pair) == self.rank[number]
            if whole[number]:
                token = self.bytes_of[number]
                self.automaton.add_word(token.decode("latin-1"), (len(token), number))
        self.automaton.make_automaton()
        self.split_special = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special else None
        )
        self.words_of = regex.compile(WORD_PATTERN).findall
        self.cache: dict[str, tuple[int, ...]] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.sizes = [len(b) for b in self.bytes_of]
        lengths = np.array([len(b) for b in self.bytes_of], np.int64)
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        self.all_bytes = np.frombuffer(b"".join(self.bytes_of), np.uint8)

    def _first_join(self, left: int, right: int) -> int:
        """Rank of the first merge across the border of two tokens, or NEVER.

        Follows the pieces that touch the border as they grow by rank: ``a`` and
        ``b`` stay until the piece that holds them is made.
        """
        a_path, b_path = [left], [right]
        while pair := self.parts[a_path[-1]]:
            a_path.append(pair[1])
        while pair := self.parts[b_path[-1]]:
            b_path.append(pair[0])
        while True:
            a_end = self.rank[a_path[-2]] if len(a_path) > 1 else NEVER
            b_end = self.rank[b_path[-2]] if len(b_path) > 1 else NEVER
            join = self.joined.get((a_path[-1], b_path[-1]), NEVER)
            # equal ranks merge from left to right: the left token's own merge goes first
            if join < a_end and join <= b_end:
                return join
            if a_end == b_end == NEVER:
                return NEVER
            (a_path if a_end <= b_end else b_path).pop()

    def compatible(self, left: int, right: int) -> bool:
        if len(self._compatible) > 2_000_000:
            self._compatible.clear()
        known = self._compatible[left << 32 | right] = self._first_join(left, right) == NEVER
        return known

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Tokens of one word, by the unique last token of each of its prefixes."""
        data = word.encode("utf-8").decode("latin-1")
        last, known = [-1] * (len(data) + 1), self._compatible.get
        for at, (length, token) in self.automaton.iter(data):
            if last[at + 1] < 0:
                if length <= at:
                    left = last[at + 1 - length]
                    if left < 0:
                        continue
                    fits = known(left << 32 | token)
                    if fits is None:
                        fits = self.compatible(left, token)
                    if not fits:
                        continue
                last[at + 1] = token
        tokens, end, sizes = [], len(data), self.sizes
        while end:
            token = last[end]
            tokens.append(token)
            end -= sizes[token]
        tokens.reverse()
        return tuple(tokens)

    def _word(self, word: str) -> tuple[int, ...]:
        # a word with its space is a piece, and remembered as one
        known, key = (self.cache, word[1:]) if word[0] == " " and not word[-1].isspace() else (self.words, word)
        tokens = known.get(key)
        if tokens is None:
            tokens = self.encode_word(word)
            if len(word) <= CACHED_LENGTH:
                if len(known) >= CACHED_PIECES:
                    known.clear()
                known[key] = tokens
        return tokens

    def _piece(self, piece: str) -> tuple[int, ...] | None:
        """Tokens of a piece with the space before it; None if white space touches that space or the next."""
        if not piece or piece[0].isspace() or piece[-1].isspace():
            return None
        tokens = tuple(chain.from_iterable(map(self._word, self.words_of(" " + piece))))
        if len(piece) <= CACHED_LENGTH:
            if len(self.cache) >= CACHED_PIECES:
                self.cache.clear()
            self.cache[piece] = tokens
        return tokens

    def _plain(self, text: str) -> list[int]:
        """Tokens of text without special tokens."""
        first, *pieces = text.split(" ")
        found = list(map(self.cache.get, pieces))
        if None in found:
            for i, tokens in enumerate(found):
                if tokens is None and (tokens := self.cache.get(pieces[i]) or self._piece(pieces[i])) is None:
                    return list(chain.from_iterable(map(self._word, self.words_of(text))))
                found[i] = tokens
        if pieces and first and first[-1].isspace():
            return list(chain.from_iterable(map(self._word, self.words_of(text))))
        start = chain.from_iterable(map(self._word, self.words_of(first)))
        return [*start, *chain.from_iterable(found)]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; a special token's string in the text becomes its id."""
        pieces = self.split_special.split(text) if self.split_special else [text]
        tokens: list[int] = []
        for i, piece in enumerate(pieces):
            if i % 2:
                tokens.append(self.special[piece])
            elif piece:
                tokens.extend(self._plain(piece))
        return tokens

    def decode_flat(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of a run of ids, and how many bytes each id has."""
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.all_bytes[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    return ByteBpe(path)


def encoded(bpe: ByteBpe, texts: pa.Array) -> pa.ListArray:
    offsets, parts = np.zeros(len(texts) + 1, np.int32), [np.zeros(0, np.int32)]
    for i, text in enumerate(texts):
        parts.append(np.array(bpe.encode(text.as_py() or ""), np.int32))
        offsets[i + 1] = offsets[i] + len(parts[-1])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))


def decoded(bpe: ByteBpe, arrays: pa.ListArray) -> pa.StringArray:
    arrays = arrays.fill_null([]) if arrays.null_count else arrays
    values, offsets = arrays.values.to_numpy(zero_copy_only=False), arrays.offsets.to_numpy()
    texts = (bpe.decode_flat(values[start:end])[0].tobytes() for start, end in zip(offsets[:-1], offsets[1:]))
    return pa.array([text.decode("utf-8", "replace") for text in texts], pa.string())


def encode(text: Column, path: str) -> Column:
    """Token ids (``array<int>``) of a text column.

    ``path`` is a byte-level BPE file of the ``tokenizers`` library that every
    executor can open. The ids equal those of the library without added special
    tokens, truncation or padding. NULL and empty texts give an empty array.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return encoded(load(path), texts)

    # Spark repeats a deterministic function in every expression that uses its result.
    return ids.asNondeterministic()(text)


def round_trip(text: Column, path: str) -> Column:
    """``struct<ids, text>``: the token ids of a text column, and these decoded, by one worker.

    See ``encode`` and ``decode``.
    """

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = encoded(load(path), texts)
        return pa.StructArray.from_arrays([ids, decoded(load(path), ids)], names=["ids", "text"])

    return both.asNondeterministic()(text)


@lru_cache(maxsize=1)
def load_library(path: str) -> tiktoken.Encoding:
    return library_encoding(path)[0]


def count(text: Column, path: str) -> Column:
    """Number of token ids (``long``) that ``encode`` gives."""

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        encoding = load_library(path)
        return pa.array([len(library_ids(encoding, text.as_py() or "")) for text in texts], pa.int64())

    return counts(text)


def decode(ids: Column, path: str) -> Column:
    """Text of an array of token ids, special tokens included.

    NULL and empty arrays give an empty text. Bytes that form no valid UTF-8, as
    after cutting an array inside a character, become U+FFFD.
    """

    @F.arrow_udf("string")
    def text(arrays: pa.Array) -> pa.Array:
        return decoded(load(path), arrays)

    return text(ids)
