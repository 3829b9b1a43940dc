"""Cosine similarity between the columns of a matrix.

For columns i < j, cosine = sum_r x_ri * x_rj / (|x_i| |x_j|), norms over all
rows. An entry (i, j) exists only when some row is non-zero in both columns,
so zero cells are dropped before pairing and an entry may still be 0 when its
products cancel. Columns that are zero everywhere appear in no entry.

Two ways to get the column products ("Gram" table ``(i, j, dot, co)`` where
``co`` counts rows non-zero in both):

- ``dense_gram``: narrow dense rows (tens of columns). Each partition adds
  ``X^T X`` and ``B^T B`` (``B = X != 0``) over its Arrow batches with one
  matrix product each and emits one row per column pair; Spark then sums the
  partitions' partial tables. The shuffle is ``width^2 / 2`` rows per
  partition whatever the number of matrix rows.
- ``sparse_gram``: wide sparse cells ``(row, col, value)``. Cells are joined
  to the cells of the same row (``a.col < b.col``) and the products are
  summed per column pair with a map-side partial aggregate. A row with many
  cells is split into blocks, and each pair of its blocks is joined on its own.

Both feed ``cosine_entries``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Cells of one row that a join key of ``cell_products`` holds on each side, on average.
BLOCK_CELLS = 1000
GRAM_SCHEMA = T.StructType([
    T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()),
    T.StructField("dot", T.DoubleType()),
    T.StructField("co", T.LongType()),
])


def row_problem(features: Column, width: int) -> Column:
    """Why a matrix row cannot enter a similarity computation, or NULL if it can.

    First match wins: ``null_vector``, ``wrong_width``, ``null_element``,
    ``non_finite`` (NaN or an infinity).
    """
    has_null = F.exists(features, lambda x: x.isNull())
    non_finite = F.exists(features, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (
        F.when(features.isNull(), F.lit("null_vector"))
        .when(F.size(features) != width, F.lit("wrong_width"))
        .when(has_null, F.lit("null_element"))
        .when(non_finite, F.lit("non_finite"))
    )


def split_rows(rows: DataFrame, features_col: str, width: int) -> tuple[DataFrame, DataFrame]:
    """(valid rows with features widened to double, rejected rows with a reason)."""
    judged = rows.withColumn("_reason", row_problem(F.col(features_col), width))
    valid = judged.where(F.col("_reason").isNull()).drop("_reason").withColumn(
        features_col, F.col(features_col).cast("array<double>"))
    rejected = judged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, rejected


def _gram_of_batches(width: int, features_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        both = np.zeros((width, width))
        seen = False
        for batch in batches:
            if batch.num_rows == 0:
                continue
            lists = batch.column(batch.schema.get_field_index(features_col))
            x = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
            nz = (x != 0).astype(np.float64)
            gram += x.T @ x
            both += nz.T @ nz
            seen = True
        if not seen:
            return
        i, j = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
             pa.array(gram[i, j]), pa.array(np.rint(both[i, j]).astype(np.int64))],
            schema=pa.schema([("i", pa.int32()), ("j", pa.int32()), ("dot", pa.float64()),
                              ("co", pa.int64())]),
        )
    return run


def dense_gram(valid: DataFrame, features_col: str, width: int) -> DataFrame:
    """``(i, j, dot, co)`` for ``i <= j`` over valid dense rows of ``width`` doubles."""
    partial = valid.select(features_col).mapInArrow(_gram_of_batches(width, features_col), GRAM_SCHEMA)
    return partial.groupBy("i", "j").agg(F.sum("dot").alias("dot"), F.sum("co").alias("co"))


def matrix_cells(rows: DataFrame, row_col: str, col_col: str, value_col: str) -> DataFrame:
    """Cells ``(row, col, value)``: NULL col or value dropped, repeats summed, zeros dropped."""
    return (
        rows.where(F.col(col_col).isNotNull() & F.col(value_col).isNotNull())
        .groupBy(F.col(row_col).alias("row"), F.col(col_col).alias("col"))
        .agg(F.sum(value_col).cast("double").alias("value"))
        .where(F.col("value") != 0)
    )


def cell_products(cells: DataFrame, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """``(i, j, dot, co)`` for ``i < j``: summed products of the cells ``(row, col, value)`` that share a row.

    ``col`` may be any orderable type; pairs are ``i < j`` in its order. A row with more
    than ``block_cells`` cells is dealt into blocks by column, and each pair of blocks is
    a join key of its own, so no task has to pair up all cells of a long row.
    """
    long_rows = cells.groupBy(F.col("row").alias("_row")).count().where(F.col("count") > block_cells)
    blocks = F.coalesce(F.ceil(F.col("count") / block_cells), F.lit(1)).cast("int")
    dealt = cells.join(long_rows, cells["row"] == long_rows["_row"], "left").select(
        "row", "col", "value", F.pmod(F.xxhash64("col"), blocks).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    a = dealt.select("row", F.col("own").alias("x"), F.col("other").alias("y"), F.col("col").alias("i"), F.col("value").alias("va"))
    b = dealt.select("row", F.col("other").alias("x"), F.col("own").alias("y"), F.col("col").alias("j"), F.col("value").alias("vb"))
    return (
        a.join(b, ["row", "x", "y"]).where(F.col("i") < F.col("j"))
        .groupBy("i", "j")
        .agg(F.sum(F.col("va") * F.col("vb")).alias("dot"), F.count(F.lit(1)).alias("co"))
    )


def sparse_gram(cells: DataFrame, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """``(i, j, dot, co)`` for ``i <= j`` from non-zero cells ``(row, col, value)``; see ``cell_products``."""
    diagonal = cells.groupBy(F.col("col").alias("i")).agg(
        F.sum(F.col("value") * F.col("value")).alias("dot"), F.count(F.lit(1)).alias("co")
    ).withColumn("j", F.col("i"))
    return cell_products(cells, block_cells).unionByName(diagonal)


def column_norms(gram: DataFrame) -> DataFrame:
    """``(col, norm, nonzero_rows)`` for columns with at least one non-zero cell."""
    return gram.where(F.col("i") == F.col("j")).select(
        F.col("i").alias("col"), F.sqrt("dot").alias("norm"), F.col("co").alias("nonzero_rows"))


def cosine_entries(gram: DataFrame) -> DataFrame:
    """``(i, j, cosine)`` for ``i < j`` with some row non-zero in both columns.

    The norm table holds one row per column, so the two joins add no rows.
    """
    norms = column_norms(gram)
    ni = norms.select(F.col("col").alias("i"), F.col("norm").alias("norm_i"))
    nj = norms.select(F.col("col").alias("j"), F.col("norm").alias("norm_j"))
    return (
        gram.where((F.col("i") < F.col("j")) & (F.col("co") > 0))
        .join(ni, "i").join(nj, "j")
        .select("i", "j", (F.col("dot") / (F.col("norm_i") * F.col("norm_j"))).alias("cosine"))
    )


def max_similarity(entries: DataFrame) -> DataFrame:
    """The entry with the largest cosine, ties to the lowest (i, j); empty if none.

    ``limit`` after ``orderBy`` is a per-partition top-1 merged once.
    """
    return entries.orderBy(F.desc("cosine"), F.asc("i"), F.asc("j")).limit(1)


def mean_similarity(entries: DataFrame) -> DataFrame:
    """``(n_entries, mean_cosine)``; the mean is NULL without entries."""
    return entries.agg(F.count(F.lit(1)).alias("n_entries"), F.avg("cosine").alias("mean_cosine"))


def similarity_summary(entries: DataFrame) -> DataFrame:
    """One row: entry count, the maximum entry (ties to the lowest (i, j)) and the mean."""
    best = F.max_by(F.struct("i", "j", "cosine"),
                    F.struct(F.col("cosine"), F.negative("i"), F.negative("j")))
    return entries.agg(
        F.count(F.lit(1)).alias("n_entries"), best.alias("_best"), F.avg("cosine").alias("mean_cosine")
    ).select("n_entries", F.col("_best.i").alias("max_i"), F.col("_best.j").alias("max_j"),
             F.col("_best.cosine").alias("max_cosine"), "mean_cosine")


def top_k_partners(entries: DataFrame, k: int) -> DataFrame:
    """For each column, its k partners with the largest cosine, ties by partner index.

    Entries count for both of their columns. The window is partitioned by
    column, so a task holds one column's entries, at most the column count.
    """
    both = entries.select(F.col("i").alias("col"), F.col("j").alias("partner"), "cosine").unionByName(
        entries.select(F.col("j").alias("col"), F.col("i").alias("partner"), "cosine"))
    order = Window.partitionBy("col").orderBy(F.desc("cosine"), F.asc("partner"))
    return (
        both.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("col", "rank", "partner", "cosine")
    )


def sampled_cosine_entries(cells: DataFrame, samples: float = 100.0, seed: int = 42,
                           block_cells: int = BLOCK_CELLS) -> DataFrame:
    """Column cosines ``(i, j, cosine)`` estimated from a sample of the cells.

    A cell ``x`` of column c is kept with probability ``min(1, samples * |x| / |c|)``,
    where ``|c|`` is the column's norm, and divided by that probability, so every
    product of two kept cells is unbiased. Only kept cells are joined: a column keeps
    at most ``samples * sqrt(rows)`` of them on average, whatever its values are, and
    large cells are always kept. Sampling hashes (seed, row, column), so a rerun gives
    the same result. Pairs of columns without a common kept row are absent.
    """
    norms = cells.groupBy("col").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    p = F.least(F.lit(1.0), F.lit(float(samples)) * F.abs("value") / F.col("norm"))
    u = F.pmod(F.xxhash64(F.lit(seed), "row", "col"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    kept = cells.join(norms, "col").withColumn("p", p).where(u < F.col("p")).select(
        "row", "col", (F.col("value") / F.col("p") / F.col("norm")).alias("value"))
    return cell_products(kept, block_cells).select("i", "j", F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("dot"))).alias("cosine"))


def matrix_shape(rows: DataFrame, features_col: str = "features", index_col: str = "row_id") -> DataFrame:
    """``(n_rows, n_cols)``: largest row index + 1 (0 without rows) and the widest row."""
    return rows.agg(F.coalesce(F.max(index_col) + 1, F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce(F.max(F.size(features_col)), F.lit(0)).cast("int").alias("n_cols"))


def column_similarities(rows: DataFrame, width: int, features_col: str = "features") -> DataFrame:
    """Exact cosine entries ``(i, j, cosine)`` of valid dense rows of ``width`` numbers.

    Rows that are NULL, of another width, or hold NULL or non-finite numbers
    are left out (``split_rows`` names them).
    """
    valid, _ = split_rows(rows, features_col, width)
    return cosine_entries(dense_gram(valid, features_col, width))
