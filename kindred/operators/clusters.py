"""Grouping vectors around k centres.

The start is found on a bounded sample. From there every pass runs over all vectors where they
are stored. Every task gets the centres, ``k`` numbers for each position of a vector, and gives back
sums for each cluster, so no vector is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators.pairs import distinct_vectors
from kindred.operators.storage import checkpointed

#: Distinct vectors, at most, on which the first centres are found.
SAMPLE_VECTORS = 3000
#: Share of the vectors that may lie nearer to another centre when the passes end.
STRAY = 0.002


def first_centres(sample: list, k: int, seed: int = 1) -> list[tuple[int, int, float]]:
    """``(cluster, index, mean)`` of up to ``k`` centres of a few weighted sparse vectors.

    Each new start is drawn far from those before; then vectors and centres settle.
    """
    used = np.unique(np.concatenate([np.asarray(r["indices"], np.int64) for r in sample]))
    x, weight = np.zeros((len(sample), len(used))), np.array([r["weight"] for r in sample], float)
    for row, r in zip(x, sample):
        row[np.searchsorted(used, r["indices"])] = r["values"]
    rng = np.random.default_rng(seed)
    squares = (x * x).sum(axis=1)

    def distances(centres: np.ndarray) -> np.ndarray:
        return np.maximum(squares[:, None] - 2 * x @ centres.T + (centres * centres).sum(axis=1), 0)

    chosen = [int(weight.argmax())]
    while len(chosen) < min(k, len(x)):
        near = distances(x[chosen]).min(axis=1) * weight
        near[chosen] = 0
        left = np.setdiff1d(np.arange(len(x)), chosen)
        chosen.append(int(rng.choice(len(x), p=near / near.sum()) if near.sum() > 0 else left[0]))
    centres, own, before = x[chosen], distances(x[chosen]).argmin(axis=1), None
    while before is None or (own != before).any():
        for c in np.unique(own):
            centres[c] = np.average(x[own == c], axis=0, weights=weight[own == c])
        before, own = own, distances(centres).argmin(axis=1)
    return [(int(c), int(used[i]), float(centres[c, i])) for c, i in zip(*np.nonzero(centres))]


def distances(batch: pa.RecordBatch, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every vector of ``batch`` to each of the ``centres``, one row per position and one column per centre."""
    sizes = batch["indices"].value_lengths().to_numpy()
    index, value = batch["indices"].flatten().to_numpy(), batch["values"].flatten().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    # what a cell adds to the distance beyond the centre's own square
    parts = [np.bincount(row, value * (value - 2 * centre[index]), len(sizes)) + (centre * centre).sum() for centre in centres.T]
    return np.maximum(np.column_stack(parts), 0.0)


def assigned(batch: pa.RecordBatch, centres: np.ndarray, moved: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """``(cluster, squared distance)`` of the nearest centre of every vector; ``moved`` names the cluster of single ones."""
    found = distances(batch, centres)
    cluster = found.argmin(axis=1)
    least = found[np.arange(len(cluster)), cluster]
    if moved:
        ids = batch["item_id"].to_numpy()
        for item, other in moved.items():
            cluster[ids == item] = other
    return cluster, least


def nearest(items: DataFrame, centres: np.ndarray) -> DataFrame:
    """``(item_id, cluster, least)``: the nearest centre of every vector and its squared distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, least = assigned(batch, centres, {})
            yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(cluster, pa.int32()), pa.array(least)], ["item_id", "cluster", "least"])

    return items.mapInArrow(run, "item_id long, cluster int, least double")


def without_empty(items: DataFrame, centres: np.ndarray) -> dict[int, int]:
    """New clusters of single vectors, by ``item_id``, so that no cluster is empty.

    An empty cluster gets the vector farthest from its centre among clusters with several.
    """
    k, found = centres.shape[1], nearest(items, centres)
    sizes = {row[0]: row[1] for row in found.groupBy("cluster").agg(F.count("*")).collect()}
    if len(sizes) == k:
        return {}
    far = found.where(F.col("cluster").isin([c for c, n in sizes.items() if n > 1])).orderBy(F.desc("least"), "item_id")
    return {row["item_id"]: empty for empty, row in zip(sorted(set(range(k)) - set(sizes)), far.limit(k - len(sizes)).collect())}


def summed(items: DataFrame, centres: np.ndarray, moved: dict[int, int]) -> DataFrame:
    """``(cluster, index, sum)`` of the vectors around each centre; the position after the last one holds their number.

    Every task adds up its own first.
    """
    width, k = centres.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1) * k)
        for batch in batches:
            cluster, _ = assigned(batch, centres, moved)
            sizes, weight = batch["indices"].value_lengths().to_numpy(), batch["weight"].to_numpy().astype(float)
            np.add.at(sums, batch["indices"].flatten().to_numpy() * k + np.repeat(cluster, sizes),
                      np.repeat(weight, sizes) * batch["values"].flatten().to_numpy())
            np.add.at(sums, width * k + cluster, weight)
        at = np.nonzero(sums)[0]
        yield pa.RecordBatch.from_arrays([pa.array(at % k, pa.int32()), pa.array(at // k, pa.int32()), pa.array(sums[at])], ["cluster", "index", "sum"])

    return items.mapInArrow(run, "cluster int, index int, sum double").groupBy("cluster", "index").agg(F.sum("sum").alias("sum"))


def placed(items: DataFrame, before: np.ndarray, moved: dict[int, int], centres: np.ndarray) -> DataFrame:
    """``(indices, values, weight, cluster, own, least)``: the cluster that the centres ``before`` gave each vector.

    ``own`` is the squared distance to the present centre of that cluster, ``least`` that to the nearest one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, _ = assigned(batch, before, moved)
            found = distances(batch, centres)
            yield pa.RecordBatch.from_arrays(
                [batch["indices"], batch["values"], batch["weight"], pa.array(cluster, pa.int32()), pa.array(found[np.arange(len(cluster)), cluster]),
                 pa.array(found.min(axis=1))], ["indices", "values", "weight", "cluster", "own", "least"])

    return items.mapInArrow(run, "indices array<int>, values array<double>, weight long, cluster int, own double, least double")


def as_matrix(centres: list, width: int, k: int) -> np.ndarray:
    """Rows ``(cluster, index, number)`` as one row per position and one column per cluster."""
    matrix = np.zeros((width, k))
    if centres:
        cluster, index, number = zip(*centres)
        matrix[list(index), list(cluster)] = number
    return matrix


def clustered(vectors: DataFrame, k: int, stray: float = STRAY, sample_vectors: int = SAMPLE_VECTORS) -> tuple[DataFrame, DataFrame]:
    """``(members, centres)`` of ``k`` clusters of sparse vectors, or of as many as there are distinct vectors.

    ``members`` has ``indices``, ``values``, ``cluster`` and ``distance`` to the cluster's mean for each distinct vector;
    ``centres`` has ``cluster``, ``index`` and ``mean``. All but a share ``stray`` of the
    vectors are in the cluster with the nearest mean, and none of the clusters is empty.
    """
    items = distinct_vectors(vectors, ())
    sample = items.orderBy(F.xxhash64("item_id"), "item_id").limit(sample_vectors).collect()
    k = min(k, len(sample))
    if not k:
        return items.select("indices", "values", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")), items.selectExpr("0 cluster", "0 index", "0d mean")
    width, total = items.agg(F.max(F.array_max("indices")), F.sum("weight")).first()
    width = 1 + (-1 if width is None else width)
    before = as_matrix(first_centres(sample, k), width, k)
    while True:
        moved = {}
        sums = as_matrix(summed(items, before, moved).collect(), width + 1, k)
        if not sums[width].all():
            moved = without_empty(items, before)
            sums = as_matrix(summed(items, before, moved).collect(), width + 1, k)
        centres = sums[:width] / np.maximum(sums[width], 1)
        members = placed(items, before, moved, centres)
        astray = members.agg(F.sum(F.when(F.col("own") > F.col("least") + 1e-12, F.col("weight")))).first()[0] or 0
        if astray <= stray * total:
            found = checkpointed(summed(items, before, moved))
            sizes = found.where(F.col("index") == width).select("cluster", F.col("sum").alias("n"))
            mean = found.where(F.col("index") < width).join(F.broadcast(sizes), "cluster").select("cluster", "index", (F.col("sum") / F.col("n")).alias("mean"))
            return members.select("indices", "values", "cluster", F.sqrt("own").alias("distance")), mean
        before = centres
