"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Vectors are compared only inside cells around the centres of a spherical k-means.
Two unit vectors with a cosine of at least the threshold are at most ``reach`` apart;
if their nearest centres differ, one of them lies within half of that of the plane
between both centres. So a vector also visits every cell whose plane is that near, and
no link is lost, whatever the centres are. They are fitted on a bounded sample.

A cell is cut into blocks, and each pair of blocks is one matrix product. Tasks return
link counts and a spanning forest, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.mixing import saved
from kindred.operators.components import components

THRESHOLD = 0.93
#: Vectors on which the centres are fitted, on average, and rounds of k-means.
SAMPLE_ROWS, ROUNDS = 20_000, 8
BLOCK = 1024


def unit_vectors(lists: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision and their rows; only finite, non-zero ones of one width."""
    lists = lists.cast(pa.list_(pa.float64()))
    sizes = np.diff(lists.offsets.to_numpy())
    sizes[lists.is_null().to_numpy(zero_copy_only=False)] = 0
    if width is None:
        width = int(np.bincount(sizes).argmax()) if len(sizes) else 0
    rows = np.flatnonzero(sizes == width) if width else np.zeros(0, np.int64)
    values = lists.values.to_numpy(zero_copy_only=False)
    found = values[lists.offsets.to_numpy()[rows][:, None] + np.arange(width)].reshape(len(rows), width)
    finite = np.isfinite(found).all(axis=1)
    rows, found = rows[finite], found[finite]
    top = np.abs(found).max(axis=1, initial=0)
    rows, found = rows[top > 0], found[top > 0] / top[top > 0, None]
    return found / np.linalg.norm(found, axis=1, keepdims=True), rows


def fit_centres(vectors: np.ndarray, k: int, rounds: int = ROUNDS, seed: int = 0) -> np.ndarray:
    """Centres of a spherical k-means."""
    centres = vectors[np.random.default_rng(seed).choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        np.add.at(sums, np.argmax(vectors @ centres.T, axis=1), vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


class Cells:
    """Which cells a vector belongs to."""

    def __init__(self, centres: np.ndarray, threshold: float):
        self.centres = centres
        squares = (centres * centres).sum(axis=1)
        apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * centres @ centres.T, 0))
        self.margin = apart * math.sqrt(2 - 2 * threshold) / 2 + 1e-7  # more than rounding takes from near centres

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The home cell of each vector, and for every cell whether it is home or visited."""
        near = vectors @ self.centres.T
        home = np.argmax(near, axis=1)
        return home, near[np.arange(len(near)), home][:, None] - near <= self.margin[home]


def forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and column of a link matrix reaches."""
    while True:
        down = np.minimum(left, np.where(linked, right, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        across = np.minimum(right, np.where(linked, down[:, None], np.iinfo(np.int64).max).min(axis=0, initial=np.iinfo(np.int64).max))
        if (down == left).all() and (across == right).all():
            return left, right
        left, right = down, across


def link_block(cell: int, same: bool, p: tuple, q: tuple, cells: Cells, threshold: float) -> np.ndarray:
    """Links between two blocks of a cell that are counted in this cell.

    Blocks are ``(vectors, homes, visits)``. A pair from two cells that meets in both is
    counted in the lower one; two visitors are no pair here.
    """
    (a, home_a, visits_a), (b, home_b, visits_b) = p, q
    linked = a @ b.T >= threshold
    own_a, own_b = home_a == cell, home_b == cell
    elsewhere = (visits_a[:, home_b] & (home_b < cell)) & own_a[:, None] | (visits_b[:, home_a].T & (home_a < cell)[:, None]) & own_b
    linked &= (own_a[:, None] | own_b) & ~elsewhere
    if same:
        np.fill_diagonal(linked, False)
    return linked


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    threshold: float = THRESHOLD, sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row.

    Vectors are linked when their labels are equal and not NULL and their cosine is at
    least ``threshold``. ``component_id`` is the smallest id reachable by links; the row
    with that id is kept. Vectors that are NULL, zero, of another width than most, or
    hold NULL or non-finite values are linked with nothing. Ids are whole numbers. Rows that
    repeat an id are one node: each shows the links of all of them. No rows give no rows.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[label_col].cast("string").alias("label"), vectors[vector_col].alias("vector"))
    usable = rows.where("id is not null and label is not null and vector is not null")
    n = usable.count()
    sample = usable.select("vector").sample(min(1.0, sample_rows / max(1, n)), seed=1).toArrow()["vector"].combine_chunks()
    fitted, _ = unit_vectors(sample)
    alone = rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if not len(fitted):
        return alone
    width, cells = fitted.shape[1], Cells(fit_centres(fitted, math.ceil(math.sqrt(n) / 16)), threshold)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                units, own = unit_vectors(pa.concat_arrays([part["vector"]]), width)
                row, cell = np.nonzero(cells.visits(units)[1])
                taken = part.take(pa.array(own[row]))
                yield pa.RecordBatch.from_arrays([taken["id"], taken["label"], pa.array(cell.astype(np.int32)), taken["vector"]],
                                                 names=["id", "label", "cell", "vector"])

    kind = vectors.schema[vector_col].dataType.simpleString()
    placed = usable.mapInArrow(assign, f"id long, label string, cell int, vector {kind}")
    sizes = placed.groupBy("label", "cell").count().select(
        F.col("label").alias("of_label"), F.col("cell").alias("of_cell"), F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    sizes = saved(sizes, "embedding_duplicates/sizes")
    placed = placed.join(sizes, (F.col("label") == F.col("of_label")) & (F.col("cell") == F.col("of_cell")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least(o, own).alias("p"), F.greatest(o, own).alias("q")))
    spread = placed.select("id", "label", "cell", "vector", own.alias("block"), F.explode(pairs).alias("pair"))
    spread = spread.select("id", "label", "cell", "vector", "block", "pair.p", "pair.q")

    def compare(table: pa.Table) -> pa.Table:
        cell, p, q = (table[c][0].as_py() for c in ("cell", "p", "q"))
        ids, block = table["id"].to_numpy(), table["block"].to_numpy()
        units, _ = unit_vectors(table["vector"].combine_chunks(), width)
        home, visits = cells.visits(units)
        sides = [(units[block == x], home[block == x], visits[block == x]) for x in (p, q)]
        linked = link_block(cell, p == q, *sides, cells, threshold)
        left, right = ids[block == p], ids[block == q]
        low, high = forest(linked, left, right)
        found = [(left, linked.sum(axis=1), low)] + ([] if p == q else [(right, linked.sum(axis=0), high)])
        columns = [np.concatenate(c) for c in zip(*found)]
        some = columns[1] > 0
        return pa.table({k: c[some].astype(np.int64) for k, c in zip(("id", "links", "low"), columns)})

    met = saved(spread.groupBy("label", "cell", "p", "q").applyInArrow(compare, "id long, links long, low long"), "embedding_duplicates/links")
    roots = components(met.select(F.col("id").alias("a"), F.col("low").alias("b")))
    counts = met.groupBy(F.col("id").alias("of")).agg(F.sum("links").alias("n"))
    out = rows.select("id").join(counts, F.col("id") == F.col("of"), "left").join(roots.withColumnRenamed("id", "node"), F.col("id") == F.col("node"), "left")
    component = F.coalesce("root", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
