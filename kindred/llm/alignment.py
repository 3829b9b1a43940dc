"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, a group
ends, so a text becomes groups of few tokens. Most groups are one token on either side
with the same bytes. An array from each id of the first vocabulary to the id with these
bytes in the second tells them apart: they are counted by their first id alone, in arrays
as long as the vocabulary. Only the pairs of all other groups are shuffled to be counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.llm.bpe import library_encoding, library_ids
from kindred.llm.flat import steps, text_buffers
from kindred.llm.mixing import saved

#: Pairs, the most frequent ones, whose counts every task holds. The others are joined.
COMMON_PAIRS = 1 << 19
SPACE = "\u2581"
#: What follows an id in a list of groups: another id of its side, the other side, a group, or nothing.
MARKS = ",", "|", ";", ""
NEXT_SIDE, NEXT_GROUP, NOTHING = 1, 2, 3


class Spelling:
    """The bytes of every id of a vocabulary."""

    def __init__(self, bytes_of: list[bytes]):
        self.sizes = np.array([len(b) for b in bytes_of], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(bytes_of), np.uint8)

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        return self.data[np.repeat(self.starts[ids] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


class TwoVocabularies:
    """A byte-level BPE file (A) and a sentencepiece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        self.a, bytes_a = library_encoding(path_a)
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.spellings = Spelling(bytes_a), Spelling(bytes_b)
        of_bytes = {data: i for i, data in enumerate(bytes_b) if not self.b.is_control(i) and not self.b.is_unknown(i)}
        #: For each id of A the id of B with the same bytes, or -1.
        self.same = np.array([of_bytes.get(data, -1) for data in bytes_a], np.int64)
        self.listed = pa.array([f"{i}{mark}" for i in range(max(len(bytes_a), len(bytes_b))) for mark in MARKS])

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each side all ids and the number of the text of each."""
        found = []
        for ids in ([library_ids(self.a, " " + t, special=False) if t else [] for t in texts], self.b.encode(texts, num_threads=1) if texts else []):
            found.append((np.concatenate([np.zeros(0, np.int64), *[np.array(i, np.int64) for i in ids]]), np.repeat(np.arange(len(ids)), [len(i) for i in ids])))
        return found

    def exact(self, texts: list[str], sides: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Which texts the tokens of both sides spell with a space before them."""
        offsets, data = text_buffers(pa.array([" " + t if t else "" for t in texts], pa.large_string()))
        sizes = np.diff(offsets)
        exact = sizes > 0
        for spelling, (ids, text) in zip(self.spellings, sides):
            exact &= np.bincount(text, spelling.sizes[ids], len(texts)).astype(np.int64) == sizes
        text_of_byte = np.repeat(np.arange(len(texts)), sizes)
        for spelling, (ids, text) in zip(self.spellings, sides):
            at = exact[text_of_byte]
            wrong = text_of_byte[at][spelling.spelled(ids[exact[text]]) != data[at]]
            exact[wrong] = False
        return exact

    def align(self, texts: list[str]) -> list[pa.Array]:
        """Tokens, groups and links of each text, see ``align``."""
        sides, n = self.encode(texts), len(texts)
        exact = self.exact(texts, sides)
        (a, text_a), (b, text_b) = [(ids[exact[text]], text[exact[text]]) for ids, text in sides]
        # both sides spell the same bytes, so their ends are places in one run of bytes
        end_a, end_b = [np.cumsum(s.sizes[ids]) for s, ids in zip(self.spellings, (a, b))]
        at_a, at_b = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 1), bool)
        at_a[end_a], at_b[end_b] = True, True
        # two tokens share the bytes between two neighbouring ends of any side, and no others
        ends = np.flatnonzero(at_a | at_b)
        at_a, at_b = at_a[ends], at_b[ends]
        link_a, link_b, group = [np.cumsum(at) - at for at in (at_a, at_b, at_a & at_b)]
        codes = np.where(self.same[a[link_a]] == b[link_b], a[link_a], -1 - (a[link_a] << 32 | b[link_b]))

        group_a, group_b, last_a, last_b = group[at_a], group[at_b], at_b[at_a], at_a[at_b]
        last_of_text = np.append(text_b[1:] != text_b[:-1], True)[: len(text_b)]
        sizes_a, sizes_b = np.bincount(group_a), np.bincount(group_b)
        order = np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + (np.cumsum(sizes_b) - sizes_b)[group_a]] = len(MARKS) * a + last_a * NEXT_SIDE
        order[np.arange(len(b)) + np.cumsum(sizes_a)[group_b]] = len(MARKS) * b + np.where(last_of_text, NOTHING, last_b * NEXT_GROUP)
        listed = self.listed.take(pa.array(order)) if len(order) else self.listed[:0]
        counts = [np.bincount(t, minlength=n) for t in (text_a, text_b, text_b[last_b], text_a[link_a])]
        places, _ = text_buffers(listed)
        text_ends = places[np.append(0, np.cumsum(counts[0] + counts[1]))].astype(np.int32)
        groups = pa.StringArray.from_buffers(n, pa.py_buffer(text_ends), listed.buffers()[2] or pa.py_buffer(b""))
        links = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts[3])).astype(np.int32)), pa.array(codes))
        return [*[pa.array(c.astype(np.int64)) for c in counts], links, groups]


@lru_cache(maxsize=1)
def load(path_a: str, path_b: str) -> TwoVocabularies:
    return TwoVocabularies(path_a, path_b)


def align(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The aligned tokens of each text: ``(id_col, n_a, n_b, n_groups, n_links, codes, groups)``.

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2``. Two tokens are linked where they share
    bytes; ``codes`` has one code for each link, for ``with_counts``. Special tokens are plain
    text. Both sides begin with an added space. A text that is NULL or empty, or that the
    tokens of one side do not spell exactly, has no tokens: the numbers are 0, the rest is empty.
    """
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *[T.StructField(n, T.LongType()) for n in numbers],
                           T.StructField("codes", T.ArrayType(T.LongType())), T.StructField("groups", T.StringType())])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                found = load(path_a, path_b).align([text or "" for text in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["id"], *found], names=schema.names)

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(aligned, schema)


def pair_counts(texts: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``(code, a, b, n, best)``: how many links each id pair has in all ``texts``.

    ``best`` says that no pair with the same ``b`` has more. Pairs with the same bytes are
    added up in one array as long as the vocabulary and leave a task once. Only the others
    are shuffled, counted in each batch before.
    """

    def rows(codes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        same = load(path_a, path_b).same
        pair = -1 - codes
        a, b = np.where(codes >= 0, codes, pair >> 32), np.where(codes >= 0, same[np.maximum(codes, 0)], pair & 0xFFFFFFFF)
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (codes, a, b, n)], names=["code", "a", "b", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = np.zeros(len(load(path_a, path_b).same), np.int64)
        for batch in batches:
            values = batch["codes"].flatten().to_numpy(zero_copy_only=False)
            same += np.bincount(values[values >= 0], minlength=len(same))
            yield rows(*np.unique(values[values < 0], return_counts=True))
        ids = np.flatnonzero(same)
        yield rows(ids, same[ids])

    counts = texts.select("codes").mapInArrow(counted, "code bigint, a bigint, b bigint, n bigint")
    counts = saved(counts.groupBy("code", "a", "b").agg(F.sum("n").alias("n")), "alignment/counts")
    highest = counts.groupBy(F.col("b").alias("of_b")).agg(F.max("n").alias("highest"))
    return counts.join(highest, F.col("b") == F.col("of_b")).select("code", "a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))


def with_counts(texts: DataFrame, path_a: str, path_b: str, common: int = COMMON_PAIRS) -> tuple[DataFrame, DataFrame]:
    """``texts`` with what all texts say about its links, and the counts of all id pairs.

    ``texts`` has the column ``codes`` of ``align``, which goes. Added are ``n_best``, the
    links whose pair has the highest count of all pairs with its id of B, and ``count_sum``,
    the counts of all links added up. The second table is that of ``pair_counts``.

    The counts of pairs with the same bytes and of the ``common`` most frequent others are
    sent to every task, so no frequent pair is ever a join key. The rest is joined.
    """
    others = [c for c in texts.columns if c != "codes"]
    texts = saved(texts.select(F.monotonically_increasing_id().alias("row"), F.struct(*others).alias("text"), "codes"), "alignment/texts")
    pairs = saved(pair_counts(texts, path_a, path_b), "alignment/pairs")
    top = pairs.where("code < 0").orderBy(F.desc("n"), "code").limit(common).unionByName(pairs.where("code >= 0"))
    table = top.select("code", "n", "best").orderBy("code").toArrow()
    known = texts.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("code", "n", "best")])
    kinds = {"n_best": T.LongType(), "count_sum": T.LongType(), "rare": T.ArrayType(T.LongType())}
    schema = T.StructType([*texts.select("row", "text").schema.fields, *[T.StructField(*kind) for kind in kinds.items()]])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, n, best = known.value
        for batch in batches:
            values = batch["codes"].flatten().to_numpy(zero_copy_only=False)
            ends = np.append(0, np.cumsum(batch["codes"].value_lengths().to_numpy(zero_copy_only=False)))
            at = np.searchsorted(code, values)
            found = np.append(code, 0)[at] == values
            found &= at < len(code)
            sums = [np.append(0, np.cumsum(np.append(each, 0)[at] * found, dtype=np.int64))[ends] for each in (best, n)]
            rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(~found))[ends].astype(np.int32)), pa.array(values[~found]))
            yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], *[pa.array(np.diff(s)) for s in sums], rare], names=schema.names)

    rated = saved(texts.mapInArrow(summed, schema), "alignment/rated")
    rare = rated.select(F.col("row").alias("of"), F.explode("rare").alias("rare_code")).join(pairs, F.col("rare_code") == F.col("code"))
    rare = rare.groupBy("of").agg(F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("n").alias("more"))
    rated = rated.join(rare, F.col("row") == F.col("of"), "left").select(
        "text.*", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"))
    return rated, pairs.select("a", "b", "n", "best")
