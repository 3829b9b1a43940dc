"""Recommending columns to the rows of a sparse matrix by the similarity of columns.

The scores of a row are its cells times the matrix of column cosines. That matrix is taken
a few columns at a time: each part has a fixed size in memory and is sent to all tasks,
which score their rows against it and keep the best few. Only these are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindred.operators.ranking import sequential_index
from kindred.operators.storage import checkpointed

#: Size in memory of the part of the cosines that every task holds, and of the scores of one step.
PART_BYTES, STEP_BYTES = 32 << 20, 16 << 20


def best_of_rows(rows: pa.Array, columns: pa.ListArray, values: pa.ListArray, cosines: np.ndarray, own: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` highest positive scores of each row among the columns ``own``.

    ``cosines[i, j]`` belongs to column i and column ``own[j]``. A column that the row has gets no score.
    """
    sizes, found = columns.value_lengths().to_numpy(), []
    at, x = columns.flatten().to_numpy(), values.flatten().to_numpy()
    ends = np.append(0, np.cumsum(sizes))
    step = max(1, STEP_BYTES // (8 * max(1, cosines.shape[0])))
    for first in range(0, len(sizes), step):
        last = min(first + step, len(sizes))
        part = slice(ends[first], ends[last])
        row = np.repeat(np.arange(last - first), sizes[first:last])
        dense = np.zeros((last - first, cosines.shape[0]))
        dense[row, at[part]] = x[part]
        scores = np.round(dense @ cosines, 9)
        scores[dense[:, own] != 0] = 0
        if scores.shape[1] > k:
            scores[scores < np.partition(scores, -k, axis=1)[:, [-k]]] = 0
        i, j = np.nonzero(scores > 0)
        order = np.lexsort((own[j], -scores[i, j], i))
        i, j = i[order], j[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        found.append((i[place < k] + first, own[j[place < k]], scores[i, j][place < k]))
    i, column, score = [np.concatenate(part) for part in zip(*found)]
    return pa.RecordBatch.from_arrays([rows.take(pa.array(i)), pa.array(column.astype(np.int32)), pa.array(score)], names=["row", "place", "score"])


def recommended(cells: DataFrame, similarities: DataFrame, k: int, part_bytes: int = PART_BYTES) -> DataFrame:
    """``(row, rank, col, score)``: the ``k`` best columns that each row has no cell in.

    ``cells`` are the non-zero cells ``(row, col, value)`` of a matrix and ``similarities``
    the cosines ``(i, j, cosine)``, i < j, of its columns. The score of a column is the sum
    of the row's values times the cosine of their columns with it, rounded to 9 decimals. Only
    positive scores count; ties go to the lower column. A row is one record with at most one
    cell for each column, however many cells were added up in it.
    """
    spark = cells.sparkSession
    places = checkpointed(sequential_index(cells.select("col").distinct(), [F.col("col")], "place"))
    n = places.count()
    numbered = cells.join(places, "col")
    cell = F.array_sort(F.collect_list(F.struct("place", "value")))
    rows = numbered.groupBy("row").agg(cell.alias("cells")).select("row", "cells.place", "cells.value")
    rows = checkpointed(rows)
    a, b = [places.select(F.col("col").alias(c), F.col("place").alias(f"place_{c}")) for c in ("i", "j")]
    both = similarities.join(a, "i").join(b, "j")
    both = checkpointed(both.select("place_i", "place_j", "cosine").unionByName(
        both.select(F.col("place_j").alias("place_i"), F.col("place_i").alias("place_j"), "cosine")))

    best, width = None, max(1, part_bytes // (8 * max(1, n)))
    for first in range(0, n, width):
        part = both.where(F.col("place_j").between(first, first + width - 1)).toArrow()
        own = np.arange(first, min(first + width, n))
        cosines = np.zeros((n, len(own)))
        cosines[part["place_i"].to_numpy(), part["place_j"].to_numpy() - first] = part["cosine"].to_numpy()
        scored = checkpointed(rows.mapInArrow(scorer(spark.sparkContext.broadcast((cosines, own)), k), f"row {rows.schema['row'].dataType.simpleString()}, place int, score double"))
        best = scored if best is None else best.unionByName(scored)
    if best is None:
        return cells.select("row", F.lit(0).alias("rank"), "col", F.lit(0.0).alias("score")).where("false")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "place")
    top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(places, "place").select("row", "rank", "col", "score")


def scorer(part, k: int):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cosines, own = part.value
        for batch in batches:
            if len(batch):
                yield best_of_rows(batch["row"], batch["place"], batch["value"], cosines, own, k)
    return scored
