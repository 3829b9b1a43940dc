"""Removal of passages that stand in an earlier text already.

A passage is a window of consecutive words. Hashing every window of a corpus would
move more than the corpus itself, so windows are found by difference-cover anchors:
shorter windows are hashed only where their place modulo a period lies in a cover of
all differences. Whatever the places of two equal passages, they then hold an equal
anchor at the same distance from their start. Only around anchors that occur twice
are the full windows hashed and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.llm.flat import Texts, covered, mixed, repeated, steps

#: Words of a passage.
WINDOW = 20
#: Every difference modulo the period is a difference of two places of the cover.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Stands for a missing id, which counts as later than all others.
LAST_ID = (1 << 63) - 1


def distinct_in_text(h: np.ndarray, text: np.ndarray, times: int) -> np.ndarray:
    """Indices of the first ``times`` occurrences of each hash in its text, by text and hash."""
    order = np.lexsort((h, text))
    same = np.zeros(len(h), bool)
    same[times:] = (h[order][times:] == h[order][:-times]) & (text[order][times:] == text[order][:-times])
    return order[~same]


def beyond(h: np.ndarray, text: np.ndarray, times: int) -> pa.Array:
    """0 for the first ``times`` occurrences of each hash in these texts, one more than the text's number for the others.

    The first two are enough to tell other tasks of the hash, and the others are known to
    be repeats. So a hash that stands in every text is not compared in one place.
    """
    order = np.argsort(h, kind="stable")
    more = order[times:][h[order][times:] == h[order][:-times]]
    spread = np.zeros(len(h), np.int32)
    spread[more] = text[more] + 1
    return pa.array(spread)


def anchors(words: Texts, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every anchor."""
    first, h = words.windows(window - PERIOD + 1)
    place = (first - words.word_offsets[words.text_of_word[first]]) % PERIOD
    chosen = np.isin(place, COVER)
    return first[chosen], h[chosen]


def hashed(docs: DataFrame, window: int) -> DataFrame:
    """``(hash, id, spread)`` of the anchors of each text; twice if the text repeats one. See ``beyond`` for ``spread``."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                words = Texts(part["text"])
                first, h = anchors(words, window)
                text = words.text_of_word[first]
                at = distinct_in_text(h, text, 2)
                yield pa.RecordBatch.from_arrays([pa.array(h[at].view(np.int64)), part["id"].take(pa.array(text[at])), beyond(h[at], text[at], 2)],
                                                 names=["hash", "id", "spread"])

    return docs.select("id", "text").mapInArrow(made, "hash long, id long, spread int")


def occurring_twice(hashes: DataFrame) -> DataFrame:
    """``(of, seen)``: for each id those of its hashes that have another row, from ``(hash, id, spread)``."""
    same = Window.partitionBy("hash", "spread").orderBy("id")
    twice = hashes.select("hash", "id", "spread", F.lag("id").over(same).alias("before"), F.lead("id").over(same).alias("after"))
    twice = twice.where("spread > 0 or before is not null or after is not null")
    return twice.groupBy(F.col("id").alias("of")).agg(F.collect_set("hash").alias("seen"))


def windows_at_anchors(docs: DataFrame, window: int) -> DataFrame:
    """``(hash, id, start, spread)`` of the windows around the anchors listed in ``seen``, one for each text and hash.

    ``spread`` is 0 where no text at hand with a smaller id has the window.
    """

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                words = Texts(part["text"])
                first, h = anchors(words, window)
                lists = part["seen"]
                owner = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                seen = mixed(lists.flatten().to_numpy().view(np.uint64) + owner.astype(np.uint64))
                twice = first[np.isin(mixed(h + words.text_of_word[first].astype(np.uint64)), seen)]
                start, h = words.windows(window)
                n = len(words.starts)
                near = covered(np.maximum(twice - PERIOD + 1, 0), PERIOD, n) if len(twice) else np.zeros(n, bool)
                start, h = start[near[start]], h[near[start]]
                text = words.text_of_word[start]
                at = np.sort(distinct_in_text(h, text, 1))
                place = (start[at] - words.word_offsets[text[at]]).astype(np.int32)
                h, text, ids = h[at], text[at], part["id"].to_numpy()[text[at]]
                order = np.lexsort((ids, h))
                least = ids[order][np.searchsorted(h[order], h)]
                spread = np.where(ids > least, text + 1, 0).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (h.view(np.int64), ids, place, spread)], names=["hash", "id", "start", "spread"])

    return docs.select("id", "text", "seen").mapInArrow(made, "hash long, id long, start int, spread int")


def without_windows(docs: DataFrame, window: int) -> DataFrame:
    """Texts without the words of windows that begin at ``starts`` or repeat an earlier window of their text."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                words = Texts(part["text"])
                start, h = words.windows(window)
                text = words.text_of_word[start]
                own = mixed(h + text.astype(np.uint64))
                gone = np.zeros(len(start), bool)
                again = np.flatnonzero(repeated(own))
                gone[again] = True
                gone[again[np.unique(own[again], return_index=True)[1]]] = False
                lists = part["starts"].fill_null([])
                owner = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                if len(owner):
                    old = np.searchsorted(start, words.word_offsets[owner] + lists.flatten().to_numpy())
                    gone |= np.isin(own, own[old])
                removed = covered(start[gone], window, len(words.starts))
                n_removed = np.bincount(words.text_of_word[removed], minlength=len(words))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(words.n_words), pa.array(n_removed), joined(words, ~removed)],
                    names=["id", "n_words", "n_removed", "text"])

    schema = T.StructType([docs.schema["id"], *[T.StructField(c, T.LongType()) for c in ("n_words", "n_removed")], T.StructField("text", T.StringType())])
    return docs.select("id", "text", "starts").mapInArrow(made, schema)


def joined(words: Texts, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    word = np.flatnonzero(kept)
    sizes, text = words.ends[word] - words.starts[word] + 1, words.text_of_word[word]
    ends = np.cumsum(sizes)
    data = words.data[np.minimum(np.repeat(words.starts[word] - ends + sizes, sizes) + np.arange(sizes.sum()), len(words.data) - 1)]
    last = np.ones(len(word), bool)
    last[:-1] = text[1:] != text[:-1]
    data[ends - 1] = 32
    data = np.delete(data, ends[last] - 1)
    lengths = np.bincount(text, sizes, len(words)).astype(np.int64) - np.bincount(text[last], minlength=len(words))
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def later(ids: Column) -> Column:
    return F.coalesce(ids.cast("long"), F.lit(LAST_ID))


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``(id, n_words, n_removed, text)``: each text without the words of windows that start earlier too.

    Earlier means in a text with a smaller id, or before in the same text. Windows are
    compared as they stand in the input, whatever is removed elsewhere. ``text`` holds
    the remaining words with single spaces. NULL and empty texts have no words. Rows
    that repeat an id are not compared with each other; a missing id is later than all.
    """
    texts = docs.select(later(docs[id_col]).alias("id"), docs[text_col].alias("text"))
    seen = occurring_twice(hashed(texts, window))
    found = windows_at_anchors(texts.join(seen, texts["id"] == seen["of"]), window)
    first = F.first("id").over(Window.partitionBy("hash", "spread").orderBy("id"))
    old = found.withColumn("first", first).where("spread > 0 or id <> first")
    starts = old.groupBy(F.col("id").alias("of")).agg(F.collect_list("start").alias("starts"))
    cut = without_windows(texts.join(starts, texts["id"] == starts["of"], "left"), window)
    return cut.select(F.nullif("id", F.lit(LAST_ID)).alias(id_col), "n_words", "n_removed", F.col("text").alias(text_col))
