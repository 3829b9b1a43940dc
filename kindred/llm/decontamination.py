"""Finding and removing benchmark items in training texts.

The word n-grams of all benchmark items, in small letters and without punctuation, are
a sorted set of hashes that every task holds. Each n-gram of a text is looked up in it,
and a hit is verified on the words themselves. What is found can be cut out of the text,
or the whole text can go.

The set is broadcast only up to ``BROADCAST_BYTES`` of benchmark text. A larger benchmark
is dealt into shares of that size, and the texts are read once for each share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.llm.flat import ASCII_LOWER, Texts, covered, steps
from kindred.llm.mixing import saved

#: Words of an n-gram. An item with fewer words is one n-gram.
NGRAM = 10
#: Benchmark text in bytes whose n-grams are broadcast at once.
BROADCAST_BYTES = 8 << 20
#: Everything that is neither a digit, a small letter nor a character beyond ASCII.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True
OVERLAP = "struct<n_words:bigint,n_hit:bigint,items:array<string>,cuts:array<int>>"


def words_of(texts: pa.Array) -> Texts:
    return Texts(texts, lower=ASCII_LOWER, separators=PUNCTUATION)


def same_words(a: Texts, i: np.ndarray, b: Texts, j: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` words of ``a`` from each ``i`` on are those of ``b`` from ``j`` on."""
    same = np.ones(len(i), bool)
    for k in range(size):
        start_a, start_b = a.starts[i + k], b.starts[j + k]
        length = a.ends[i + k] - start_a
        same &= length == b.ends[j + k] - start_b
        left, at = np.flatnonzero(same), 0
        while len(left):
            equal = a.eight_bytes(start_a[left] + at, length[left] - at) == b.eight_bytes(start_b[left] + at, length[left] - at)
            same[left[~equal]] = False
            at += 8
            left = left[equal & (length[left] > at)]
    return same


class NgramSet:
    """The distinct n-grams of one size, and the items that hold each."""

    def __init__(self, words: Texts, size: int, first: np.ndarray, hashes: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        first, hashes = first[order], hashes[order]
        new = np.ones(len(first), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | ~same_words(words, first[1:], words, first[:-1], size)
        self.size, self.hashes, self.first = size, hashes[new], first[new]
        self.items, self.offsets = words.text_of_word[first], np.append(np.flatnonzero(new), len(first))
        self.bits = max(16, int(len(first)).bit_length() + 3)
        self.maybe = np.zeros(1 << self.bits, bool)
        self.maybe[self._low(self.hashes)] = True

    def _low(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def find(self, known: Texts, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """First word and n-gram of every occurrence in ``words``; ``known`` holds the items' words."""
        first, hashes = words.windows(self.size)
        at = np.flatnonzero(self.maybe[self._low(hashes)])
        first, hashes = first[at], hashes[at]
        gram = np.searchsorted(self.hashes, hashes)
        found = [(first[:0], gram[:0])]
        while len(first):
            # n-grams with equal hashes stand side by side
            same = (gram < len(self.hashes)) & (self.hashes[np.minimum(gram, len(self.hashes) - 1)] == hashes)
            first, hashes, gram = first[same], hashes[same], gram[same]
            equal = same_words(words, first, known, self.first[gram], self.size)
            found.append((first[equal], gram[equal]))
            first, hashes, gram = first[~equal], hashes[~equal], gram[~equal] + 1
        return np.concatenate([f for f, _ in found]), np.concatenate([g for _, g in found])

    def texts_and_items(self, text: np.ndarray, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every text with each item that holds one of its n-grams."""
        pairs = np.unique(np.stack([text, gram]), axis=1)
        sizes = self.offsets[pairs[1] + 1] - self.offsets[pairs[1]]
        at = np.repeat(self.offsets[pairs[1]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.repeat(pairs[0], sizes), self.items[at]


class Benchmark:
    """The n-grams of benchmark items."""

    def __init__(self, ids: pa.Array, texts: pa.Array, ngram: int = NGRAM):
        self.ids, self.words, self.sets = ids.to_pylist(), words_of(texts), []
        few = np.unique(self.words.n_words[(self.words.n_words > 0) & (self.words.n_words < ngram)])
        for size in [*few.tolist(), ngram]:
            first, hashes = self.words.windows(size)
            if size < ngram:
                whole = self.words.n_words[self.words.text_of_word[first]] == size
                first, hashes = first[whole], hashes[whole]
            if len(first):
                self.sets.append(NgramSet(self.words, size, first, hashes))

    def overlap(self, texts: pa.Array, before: pa.Array) -> pa.StructArray:
        """Words, words that are hit, items and cuts of each text; adds to what was found ``before``."""
        words = words_of(texts)
        hit, pairs = np.zeros(len(words.starts), bool), []
        earlier = [(i, row["cuts"], row["items"]) for i, row in enumerate(before.to_pylist()) if row and row["cuts"]]
        for i, cuts, _ in earlier:
            edges = np.searchsorted(words.starts, words.offsets[i] + np.array(cuts))
            for start, end in edges.reshape(-1, 2):
                hit[start:end] = True
        for grams in self.sets:
            first, gram = grams.find(self.words, words)
            if len(first):
                hit |= covered(first, grams.size, len(hit))
                pairs.append(np.stack(grams.texts_and_items(words.text_of_word[first], gram)))
        items: dict[int, set[str]] = {i: set(known) for i, _, known in earlier}
        for text, item in np.unique(np.concatenate(pairs, axis=1), axis=1).T.tolist() if pairs else ():
            items.setdefault(text, set())
            if self.ids[item] is not None:
                items[text].add(self.ids[item])

        edge = words.text_of_word[1:] != words.text_of_word[:-1]
        begins, ends = hit.copy(), hit.copy()
        begins[1:] &= ~hit[:-1] | edge
        ends[:-1] &= ~hit[1:] | edge
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        text = words.text_of_word[begins]
        cuts = np.stack([words.starts[begins], words.ends[ends]], axis=1) - words.offsets[text][:, None]
        offsets = 2 * np.searchsorted(text, np.arange(len(words) + 1))
        n_hit = np.bincount(words.text_of_word[hit], minlength=len(words))
        return pa.StructArray.from_arrays([
            pa.array(words.n_words.astype(np.int64)), pa.array(n_hit.astype(np.int64)),
            pa.array([sorted(items.get(i, ())) for i in range(len(words))], pa.list_(pa.string())),
            pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(cuts.ravel().astype(np.int32)))],
            names=["n_words", "n_hit", "items", "cuts"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", ngram: int = NGRAM, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``docs`` with a column ``overlap``, in place of one that has this name.

    It holds the number of words (``n_words``), of words inside an n-gram of a benchmark
    item (``n_hit``), the ids of these items as sorted text (``items``) and the hit passages
    as byte offsets in the text, start and end in turn (``cuts``). A NULL or empty text has
    no words, and items without words hit nothing. An item without an id hits words and is
    not listed; items that share an id are listed once.
    """
    spark = docs.sparkSession
    items = benchmark.select(benchmark[item_col].cast("string").alias("item"), benchmark[item_text_col].alias("words"))
    items = items.where(F.length("words") > 0)
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    shares = max(1, -(-size // broadcast_bytes))
    found = docs.withColumn("overlap", F.lit(None).cast(OVERLAP))
    for share in range(shares):
        table = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(shares)) == share).toArrow().combine_chunks()
        known = [pa.concat_arrays(table[c].chunks) if table.num_rows else pa.array([], pa.string()) for c in ("item", "words")]
        grams = spark.sparkContext.broadcast(Benchmark(*known, ngram=ngram))
        found = found.withColumn("overlap", overlap_with(grams, F.col(text_col), F.col("overlap")))
        if share < shares - 1:
            found = saved(found, "decontamination/share")
    return found


def overlap_with(grams, text: Column, before: Column) -> Column:
    """The overlap of a text column with the broadcast n-grams of one share."""

    @F.arrow_udf(OVERLAP)
    def overlap(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, earlier], names=["text", "before"])
        parts = [grams.value.overlap(part["text"], part["before"]) for part in steps(batch, "text")]
        return pa.concat_arrays(parts) if parts else grams.value.overlap(texts, earlier)

    # Spark repeats a deterministic function in every expression that uses its result.
    return overlap.asNondeterministic()(text, before)


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", drop_from: float = 0.5, **options) -> DataFrame:
    """``docs`` without benchmark passages, with the same columns.

    A text of which at least the share ``drop_from`` of the words is hit goes as a whole.
    From other texts the hit passages are cut out. ``options`` are those of ``benchmark_overlap``.
    """
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    found = benchmark_overlap(docs.select(whole, docs[text_col].alias("text")), benchmark, "text", **options)
    cuts, data = F.col("overlap.cuts"), F.col("text").cast("binary")
    # what stays lies between the end of one cut and the start of the next
    edges = F.concat(F.array(F.lit(0)), cuts, F.array(F.octet_length("text")))
    kept = F.transform(F.sequence(F.lit(0), F.size(cuts), F.lit(2)), lambda i: F.substring(
        data, F.get(edges, i) + 1, F.get(edges, i + 1) - F.get(edges, i)))
    text = F.when(F.size(cuts) == 0, F.col("text")).otherwise(F.aggregate(kept, F.lit(b""), lambda a, b: F.concat(a, b)).cast("string"))
    found = found.where((F.col("overlap.n_hit") == 0) | (F.col("overlap.n_hit") < drop_from * F.col("overlap.n_words")))
    return found.select(*[text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])
