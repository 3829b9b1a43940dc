"""Column cosine similarity against a worked example, edge cases and MLlib."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kindred.operators import similarity as S
from kindred.operators.recommendations import recommended

from numeric_checks import close


def rows_df(spark, rows):
    return spark.createDataFrame(rows, "row_id long, features array<double>")


def entries(spark, rows, width, dense=True):
    valid, _ = S.split_rows(rows_df(spark, rows), "features", width)
    if dense:
        gram = S.dense_gram(valid, "features", width)
    else:
        # Rows that share an index stay separate rows, so each gets its own cell key.
        keyed = valid.withColumn("rid", F.monotonically_increasing_id())
        cells = keyed.select("rid", F.posexplode("features").alias("col", "value"))
        gram = S.sparse_gram(S.matrix_cells(cells, "rid", "col", "value"))
    return {(r["i"], r["j"]): r["cosine"] for r in S.cosine_entries(gram).collect()}


@pytest.mark.parametrize("dense", [True, False])
def test_worked_example(spark, dense):
    got = entries(spark, [(0, [1.0, 2.0, 3.0]), (6, [4.0, 5.0, 6.0])], 3, dense)
    assert close(got[(0, 1)], 22 / math.sqrt(17 * 29))
    assert close(got[(0, 2)], 27 / math.sqrt(17 * 45))
    assert close(got[(1, 2)], 36 / math.sqrt(29 * 45))
    table = S.cosine_entries(S.dense_gram(rows_df(spark, [(0, [1.0, 2.0, 3.0]), (1, [4.0, 5.0, 6.0])]),
                                          "features", 3))
    best = S.max_similarity(table).first()
    assert (best["i"], best["j"]) == (1, 2)
    assert round(S.mean_similarity(table).first()["mean_cosine"], 9) == 0.987854329


@pytest.mark.parametrize("dense", [True, False])
@pytest.mark.parametrize("rows, width, expected", [
    ([(0, [1.0, 1.0, 1.0])], 3, {(0, 1): 1.0, (0, 2): 1.0, (1, 2): 1.0}),
    ([(0, [3.0, 1.0, 0.0]), (1, [4.0, 0.0, 0.0]), (2, [0.0, 0.0, 7.0])], 3, {(0, 1): 0.6}),
    ([(0, [1.0, 1.0, 0.0, 0.0]), (1, [1.0, -1.0, 0.0, 0.0]), (9, [0.0, 0.0, 2.0, 0.0])], 4, {(0, 1): 0.0}),
    ([(0, [1.0, 0.0]), (1, [0.0, 1.0])], 2, {}),
    ([(0, [1.0, 2.0]), (0, [2.0, 1.0])], 2, {(0, 1): 0.8}),
])
def test_edge_cases(spark, rows, width, expected, dense):
    got = entries(spark, rows, width, dense)
    assert set(got) == set(expected)
    assert all(close(got[k], v) for k, v in expected.items())


def test_ties_and_empty_summaries(spark):
    table = S.cosine_entries(S.dense_gram(rows_df(spark, [(0, [1.0, 1.0, 1.0])]), "features", 3))
    assert tuple(S.max_similarity(table).first())[:2] == (0, 1)
    none = S.cosine_entries(S.dense_gram(rows_df(spark, [(0, [1.0, 0.0]), (1, [0.0, 1.0])]), "features", 2))
    assert S.max_similarity(none).count() == 0
    assert S.mean_similarity(none).first()["mean_cosine"] is None


def test_bad_rows_are_set_aside(spark):
    # Made-up broken rows: NULL vector, wrong width, NULL element, NaN and infinity.
    rows = [(0, None), (1, [1.0]), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]),
            (5, [1.0, 2.0])]
    valid, rejected = S.split_rows(rows_df(spark, rows), "features", 2)
    assert [r["row_id"] for r in valid.collect()] == [5]
    assert {r["row_id"]: r["reason"] for r in rejected.collect()} == {
        0: "null_vector", 1: "wrong_width", 2: "null_element", 3: "non_finite", 4: "non_finite"}


def test_matches_mllib(spark):
    from pyspark.mllib.linalg import Vectors
    from pyspark.mllib.linalg.distributed import IndexedRow, IndexedRowMatrix

    rng = random.Random(3)
    rows = [(r, [0.0 if rng.random() < 0.4 else round(rng.uniform(-3, 3), 2) for _ in range(6)])
            for r in range(30)]
    got = entries(spark, rows, 6)
    mat = IndexedRowMatrix(spark.sparkContext.parallelize([IndexedRow(i, Vectors.dense(v)) for i, v in rows]))
    expected = {(e.i, e.j): e.value for e in mat.columnSimilarities().entries.collect()}
    assert set(got) == set(expected)
    assert all(close(got[k], expected[k], rel=1e-12) for k in expected)


def test_cosine_ignores_positive_column_scaling(spark):
    rows = [(0, [1.0, 2.0, 0.5]), (1, [3.0, -1.0, 2.0]), (2, [0.0, 4.0, 1.0])]
    scaled = [(r, [v[0] * 10, v[1], v[2] * 0.1]) for r, v in rows]
    a, b = entries(spark, rows, 3), entries(spark, scaled, 3)
    assert all(close(a[k], b[k], rel=1e-12) for k in a)


def test_top_k_partners(spark):
    table = S.cosine_entries(S.dense_gram(rows_df(spark, [(0, [1.0, 2.0, 3.0]), (1, [4.0, 5.0, 6.0])]),
                                          "features", 3))
    got = {(r["col"], r["rank"]): r["partner"] for r in S.top_k_partners(table, 1).collect()}
    assert got == {(0, 1): 1, (1, 1): 2, (2, 1): 1}


def test_sampled_cosines_hold_their_bound_where_cells_are_left_out(spark):
    rng = random.Random(11)
    cells = []
    for row in range(40_000):
        base = rng.random()
        for col in range(10):
            if rng.random() < 0.5:
                value = base * (col % 3 + 1) + (rng.random() * 0.3 if col >= 6 else 0.0)
                cells.append((row, col, round(value * (500 if row % 5000 == 0 else 1), 2)))
    df = S.matrix_cells(spark.createDataFrame(cells, "row_id long, col_id int, value double"), "row_id", "col_id", "value").cache()
    exact = {(r["i"], r["j"]): r["cosine"] for r in S.cosine_entries(S.sparse_gram(df)).collect()}
    above = [k for k, v in exact.items() if v >= 0.5]
    assert above
    for seed in range(5):
        approx = {(r["i"], r["j"]): r["cosine"] for r in S.sampled_cosine_entries(df, seed=seed).collect()}
        assert all(k in approx and abs(approx[k] - exact[k]) <= 0.1 * exact[k] for k in above)
        assert all(-1.0 <= v <= 1.0 for v in approx.values())


def test_shape_and_column_similarities(spark):
    rows = rows_df(spark, [(0, [1.0, 2.0, 3.0]), (6, [4.0, 5.0, 6.0])])
    assert tuple(S.matrix_shape(rows).first()) == (7, 3)
    got = {(r["i"], r["j"]) for r in S.column_similarities(rows, 3).collect()}
    assert got == {(0, 1), (0, 2), (1, 2)}


def test_a_row_with_most_cells_is_split(spark):
    cells = [(0, c, float(c % 5 + 1)) for c in range(60)] + [(r, c, 2.0) for r in range(1, 6) for c in (r, r + 7)]
    df = spark.createDataFrame(cells, "row int, col int, value double")
    want = {}
    for r, i, a in cells:
        for q, j, b in cells:
            if r == q and i <= j:
                dot, co = want.get((i, j), (0.0, 0))
                want[i, j] = (dot + a * b, co + 1)
    got = S.sparse_gram(df, block_cells=8).collect()
    assert len(got) == len(want) and {(r["i"], r["j"]): (r["dot"], r["co"]) for r in got} == want
    exact = {(r["i"], r["j"]): r["cosine"] for r in S.cosine_entries(S.sparse_gram(df)).collect()}
    all_kept = {(r["i"], r["j"]): r["cosine"] for r in S.sampled_cosine_entries(df, samples=1e9, block_cells=8).collect()}
    assert set(all_kept) == set(exact) and all(close(all_kept[k], v, rel=1e-12) for k, v in exact.items())


@pytest.mark.parametrize("part_bytes", [200, 1 << 20])
def test_recommended_columns_equal_a_plain_product(spark, part_bytes):
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(40, 15)) * (rng.random((40, 15)) < 0.4), 1)
    x[7], x[:, 3] = np.arange(1, 16) % 7, 0  # one row has almost all columns, one column no cell
    cells = spark.createDataFrame([(r, 10 * int(c), float(x[r, c])) for r, c in zip(*map(np.ndarray.tolist, np.nonzero(x)))], "row long, col int, value double")
    norms = np.where(np.linalg.norm(x, axis=0) > 0, np.linalg.norm(x, axis=0), 1)
    cosines = x.T @ x / np.outer(norms, norms)
    scores = np.round(x @ (cosines - np.diag(np.diag(cosines))), 9)
    want = {}
    for r in range(40):
        best = sorted((-scores[r, c], c) for c in range(15) if x[r, c] == 0 and scores[r, c] > 0)[:3]
        want.update({(r, i + 1): (10 * c, -s) for i, (s, c) in enumerate(best)})
    got = recommended(cells, S.cosine_entries(S.sparse_gram(cells)), 3, part_bytes).collect()
    assert {(r["row"], r["rank"]): r["col"] for r in got} == {k: v[0] for k, v in want.items()}
    assert all(abs(r["score"] - want[r["row"], r["rank"]][1]) < 1e-8 for r in got)
    assert recommended(cells.limit(0), S.cosine_entries(S.sparse_gram(cells.limit(0))), 3).count() == 0
