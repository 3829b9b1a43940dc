"""Principal components of the columns of a dense matrix, and its rows restated in them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators.similarity import dense_gram

#: Components that keep a smaller share of the variance are left out.
MIN_SHARE = 1e-9


def column_centres(valid: DataFrame, features_col: str, width: int) -> list[float]:
    """Mean of each column; a column of one value has exactly that value."""
    cells = [F.get(features_col, F.lit(j)) for j in range(width)]
    row = valid.agg(*[F.when(F.min(c) == F.max(c), F.min(c)).otherwise(F.avg(c)) for c in cells]).first()
    return [mean or 0.0 for mean in row]


def principal_components(valid: DataFrame, features_col: str, width: int, k: int) -> tuple[list[float], list[tuple[float, float, np.ndarray]]]:
    """``(column means, components)``; each component is ``(variance, share, loadings)``, largest first.

    ``valid`` holds only rows of ``width`` finite numbers. The rows are centred before their
    products are added up, so columns far from zero lose no precision. The driver gets
    ``width`` squared numbers, whatever the number of rows.
    """
    means = column_centres(valid, features_col, width)
    centred = valid.select(F.zip_with(features_col, F.lit(means), lambda x, mean: x - mean).alias(features_col))
    products, n = np.zeros((width, width)), valid.count()
    for i, j, dot, _ in dense_gram(centred, features_col, width).collect():
        products[i, j] = products[j, i] = dot
    if n < 2 or not products.any():
        return means, []
    variances, vectors = np.linalg.eigh(products / (n - 1))
    variances = np.maximum(variances, 0)
    largest = np.argsort(-variances, kind="stable")[:k]
    shares = variances / variances.sum()
    return means, [(float(variances[c]), float(shares[c]), vectors[:, c]) for c in largest if shares[c] >= MIN_SHARE]


def projected(valid: DataFrame, id_col: str, features_col: str, means: list[float], loadings: list[np.ndarray]) -> DataFrame:
    """``(id_col, scores array<double>)``: each row's position along every component."""
    centre, axes = np.array(means), np.array(loadings).reshape(-1, len(means)).T

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(centre))
            found = (x - centre) @ axes
            ends = np.arange(len(x) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))],
                                             names=[id_col, "scores"])

    kind = valid.schema[id_col].dataType.simpleString()
    return valid.select(id_col, features_col).mapInArrow(scores, f"`{id_col}` {kind}, scores array<double>")
