"""Near-duplicate texts: an n-gram Jaccard join with a count-vector R-tree.

1. Every text becomes the set of its distinct word 5-grams. Equal sets are one node.
2. Sets that may be alike meet by a banded sketch. A pair at the threshold shares no
   band with a probability below 1e-10, and less the more alike it is.
3. Inside a cluster of sets that met, the 5-grams are hashed into groups and the group
   counts of each set are a point in an R-tree. The sum of coordinate minima bounds the
   overlap of two sets, of a set and a box as well, so most pairs are never compared.
   The pairs that survive are verified on the sets themselves.
4. Components of the verified links are the classes.

Large clusters are cut into blocks that are compared pair by pair, so no task holds more
than two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.llm.flat import ASCII_LOWER, ODD, Texts, mixed, steps
from kindred.llm.mixing import saved
from kindred.operators.components import components

SHINGLE = 5
#: Two texts are alike when the overlap of their sets is at least this share of the union, in percent.
PERCENT = 80
BANDS, ROWS = 80, 6
#: Coordinates of a count vector, points of a leaf, sets of a block.
GROUPS, LEAF, BLOCK = 64, 32, 1024
#: Members of small clusters that share a task, on average.
SHARED = 128


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in ascending order, and where each text's begin.

    A text with fewer words has one n-gram, all its words; one without words has none.
    """
    words = Texts(texts, lower=ASCII_LOWER)
    first, h = words.windows(size)
    text = words.text_of_word[first]
    few = np.flatnonzero((words.n_words > 0) & (words.n_words < size))
    short = np.array([mixed(np.sum(words.hashes[a:b] * ODD[1] ** np.arange(1, b - a + 1, dtype=np.uint64), keepdims=True))[0]
                      for a, b in zip(words.word_offsets[few], words.word_offsets[few + 1])], np.uint64)
    text, h = np.concatenate([text, few]), np.concatenate([h, short])
    order = np.lexsort((h, text))
    text, h = text[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (text[1:] != text[:-1]) | (h[1:] != h[:-1])
    text, h = text[new], h[new]
    return h, np.searchsorted(text, np.arange(len(texts) + 1))


def sketch(h: np.ndarray, offsets: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """One minimum per bin and set; two sets agree in a bin with the probability of their Jaccard similarity.

    Each round deals every element of a set to one bin with a random value. Values of
    later rounds are larger, and rounds end when no bin of the set is empty.
    """
    n = len(offsets) - 1
    least = np.full(n * bins, np.iinfo(np.uint64).max, np.uint64)
    sizes = np.diff(offsets)
    left = np.flatnonzero(sizes > 0)
    for turn in range(4 * bins):
        if not len(left):
            break
        own = np.repeat(left, sizes[left])
        at = np.repeat(offsets[left] - np.cumsum(sizes[left]) + sizes[left], sizes[left]) + np.arange(len(own))
        value = mixed(h[at] + np.uint64((turn + 1) * int(ODD[2]) & 0xFFFFFFFFFFFFFFFF))
        place = own * bins + (value % np.uint64(bins)).astype(np.int64)
        value = (value >> np.uint64(12)) | (np.uint64(min(turn, 4095)) << np.uint64(52))
        np.minimum.at(least, place, value)
        full = least.reshape(n, bins)[left].max(axis=1) < np.iinfo(np.uint64).max
        left = left[~full]
    return least.reshape(n, bins)


def sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, n_shingles, set_a, set_b, bands)`` per text; equal sets have equal ``set_a`` and ``set_b``."""
    kinds = [("n_shingles", T.LongType()), ("set_a", T.LongType()), ("set_b", T.LongType()), ("bands", T.ArrayType(T.LongType()))]
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *[T.StructField(*k) for k in kinds]])

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                h, offsets = shingle_sets(part["text"])
                sizes = np.diff(offsets)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(h * k))]) for k in ODD[:2]]
                keys = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
                bands = np.zeros((len(part), BANDS), np.uint64)
                values = sketch(h, offsets).reshape(len(part), BANDS, ROWS)
                for row in range(ROWS):
                    bands = mixed(bands + values[:, :, row]) * ODD[0]
                bands += np.arange(BANDS, dtype=np.uint64)
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[sizes > 0].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(sizes.astype(np.int64)), *map(pa.array, keys), lists], names=schema.names)

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(made, schema)


class CountTree:
    """R-tree over the group counts of sets: leaves of near points with the largest count per coordinate."""

    def __init__(self, ranks: np.ndarray, offsets: np.ndarray, h: np.ndarray):
        self.ranks, self.offsets, self.sizes = ranks, offsets, np.diff(offsets)
        n, own = len(self.sizes), np.repeat(np.arange(len(self.sizes)), self.sizes)
        group = (h % np.uint64(GROUPS)).astype(np.int64)
        self.counts = np.bincount(own * GROUPS + group, minlength=n * GROUPS).reshape(n, GROUPS).astype(np.int32)
        order = np.lexsort((self.counts[:, 1], self.counts[:, 0], self.sizes))
        self.leaves = np.array_split(order, max(1, n // LEAF))
        self.boxes = np.array([self.counts[leaf].max(axis=0) for leaf in self.leaves])
        self.smallest = np.array([self.sizes[leaf].min() for leaf in self.leaves])
        self.marked = np.zeros(int(ranks.max()) + 1 if len(ranks) else 0, bool)

    def needed(self, size: int, others: np.ndarray) -> np.ndarray:
        """Smallest overlap of linked sets, times 100 + PERCENT."""
        return PERCENT * (size + others)

    def linked(self, i: int) -> np.ndarray:
        """All sets that are linked with set ``i``, itself included."""
        size, counts = self.sizes[i], self.counts[i]
        near = np.minimum(self.boxes, counts).sum(axis=1) * (100 + PERCENT) >= self.needed(size, self.smallest)
        points = np.concatenate([self.leaves[leaf] for leaf in np.flatnonzero(near)])
        bound = np.minimum(self.counts[points], counts).sum(axis=1)
        points = points[bound * (100 + PERCENT) >= self.needed(size, self.sizes[points])]
        own = self.ranks[self.offsets[i] : self.offsets[i + 1]]
        self.marked[own] = True
        sizes = self.sizes[points]
        begins = np.cumsum(sizes) - sizes
        at = np.repeat(self.offsets[points] - begins, sizes) + np.arange(sizes.sum())
        overlap = np.add.reduceat(self.marked[self.ranks[at]].astype(np.int64), begins)
        self.marked[own] = False
        return points[overlap * (100 + PERCENT) >= self.needed(size, sizes)]


def link_classes(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set the first set that it reaches by links.

    Links among the sets that are linked with the first one change nothing, so only the
    others are looked up.
    """
    sizes = np.array([len(s) for s in sets])
    h = np.concatenate(sets).view(np.uint64)
    ranks = np.unique(h, return_inverse=True)[1]
    tree = CountTree(ranks, np.concatenate([[0], np.cumsum(sizes)]), h)
    label = np.arange(len(sets))
    hub = tree.linked(0)
    label[hub] = 0
    for i in np.setdiff1d(np.arange(1, len(sets)), hub):
        found = np.unique(label[tree.linked(int(i))])
        if len(found) > 1:
            label[np.isin(label, found)] = found[0]
    return label


def verified_links(members: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that span the classes inside each group of ``(group, id, shingles)``."""

    def classes(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids, parts = group["id"].to_numpy(), []
        for _, rows in group.groupby("cluster", sort=False).indices.items():
            if len(rows) > 1:
                label = link_classes([group["shingles"].iat[r] for r in rows])
                parts.append(pd.DataFrame({"a": ids[rows], "b": ids[rows[label]]}))
        found = pd.concat(parts) if parts else pd.DataFrame({"a": ids[:0], "b": ids[:0]})
        return found[found["a"] != found["b"]]

    return members.groupBy("task").applyInPandas(classes, "a long, b long")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row.

    ``component_id`` is the smallest id that the text reaches by links, itself included.
    Ids are whole numbers. Texts without words, NULL included, are linked with nothing.
    Rows with equal texts are one class; so are rows that repeat an id.
    """
    made = saved(sketches(docs, id_col, text_col), "near_duplicates/sketches")
    nodes = saved(made.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("node")).where("node is not null"),
                  "near_duplicates/nodes")
    one_each = made.where("n_shingles > 0").join(nodes.select("node").distinct(), F.col("id") == F.col("node"), "left_semi")
    bands = one_each.select(F.explode("bands").alias("band"), "id")
    first = F.first("id").over(Window.partitionBy("band").orderBy("id"))
    met = components(bands.select(F.col("id").alias("a"), first.alias("b")).where("a <> b"))

    clusters = saved(met.unionByName(met.select(F.col("root").alias("id"), "root").distinct()), "near_duplicates/clusters")
    sizes = clusters.groupBy("root").count().select(F.col("root").alias("cluster"), F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    placed = clusters.join(saved(sizes, "near_duplicates/sizes"), F.col("root") == F.col("cluster"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least(o, own).alias("p"), F.greatest(o, own).alias("q")))
    placed = placed.select(F.col("id").alias("member"), "cluster", "blocks", others.alias("pairs"))

    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(placed, F.col("id") == F.col("member"))
    links = components(verified_links(with_sets(texts, math.ceil(clusters.count() / SHARED))))
    named = made.join(nodes.withColumnsRenamed({"set_a": "of_a", "set_b": "of_b"}), (F.col("set_a") == F.col("of_a")) & (F.col("set_b") == F.col("of_b")) & (F.col("n_shingles") > 0), "left")
    links = links.select(F.col("id").alias("_id"), "root")
    return named.join(links, F.col("node") == F.col("_id"), "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "node", "id").alias("component_id"))


def with_sets(texts: DataFrame, shared: int) -> DataFrame:
    """The n-gram sets of cluster members, once for each task that compares them.

    Small clusters are dealt over as many tasks as ``shared``; a pair of blocks of a large one has its own.
    """

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                h, offsets = shingle_sets(part["text"])
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(h.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part["id"], part["cluster"], part["blocks"], part["pairs"], lists],
                                                 names=["id", "cluster", "blocks", "pairs", "shingles"])

    kept = texts.select("id", "cluster", "blocks", "pairs", "text")
    schema = T.StructType([*kept.drop("text").schema.fields, T.StructField("shingles", T.ArrayType(T.LongType()))])
    sets = kept.mapInArrow(made, schema).where(F.size("shingles") > 0)
    spread = sets.select("id", "cluster", "blocks", F.explode("pairs").alias("pair"), "shingles")
    own = F.pmod(F.xxhash64("cluster"), F.lit(max(1, shared)))
    return spread.select("id", "cluster", "shingles", F.when(F.col("blocks") == 1, own).otherwise(F.xxhash64("cluster", "pair")).alias("task"))
