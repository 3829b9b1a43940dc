"""Pair distances and their aggregates, against a worked example and brute force."""

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kindred.operators import dispersion as D
from kindred.operators import encoding as E
from kindred.operators import pair_kernels as K
from kindred.operators import pairs as P
from kindred.operators.pair_kernels import _exact_sum

from numeric_checks import close

F1_ROWS = [("id_0", "a"), ("id_1", "b"), ("id_2", "c"), ("id_3", "a"), ("id_4", "a"),
           ("id_5", "c"), ("id_5", "a")]


def vectors_of(spark, rows):
    obs = E.labelled(spark.createDataFrame(rows, "id string, category string"), "id", "category")
    return E.entity_count_vectors(obs, "id")[1]


def random_rows(seed, n_entities, n_labels, n_rows):
    """Made-up skewed observations: one hot entity, repeated rows, a few odd labels."""
    rng = random.Random(seed)
    labels = [f"l{k}" for k in range(n_labels)] + ["", " x", "X"]
    rows = []
    for _ in range(n_rows):
        e = "hot" if rng.random() < 0.3 else f"e{rng.randrange(n_entities)}"
        rows.append((e, rng.choice(labels) if rng.random() > 0.05 else None))
    rows += rows[:10]
    return rows


def brute(rows):
    """Exact dispersion figures from the dense vectors, with numpy."""
    kept = [(e, c if c not in (None, "") else "NA") for e, c in rows if e is not None]
    labels = sorted({c for _, c in kept})
    ents = sorted({e for e, _ in kept})
    m = np.zeros((len(ents), len(labels)))
    for e, c in kept:
        m[ents.index(e), labels.index(c)] += 1
    d = np.sqrt(((m[:, None, :] - m[None, :, :]) ** 2).sum(-1))
    iu = np.triu_indices(len(ents), 1)
    return ents, d, d[iu]


def test_worked_example_aggregates(spark):
    v = vectors_of(spark, F1_ROWS)
    r = D.dispersion(v).first()
    assert (r["n_entities"], r["n_pairs"]) == (6, 15)
    assert close(r["min_distance"], 0.0) and close(r["max_distance"], math.sqrt(3))
    assert close(r["total_distance"], 4 + 7 * math.sqrt(2) + math.sqrt(3))
    assert round(r["avg_distance"], 9) == 1.042103050
    assert round(r["normalized_avg_distance"], 9) == 0.601658476
    s = D.describe_distances(v).first()
    assert s["count"] == 36 and round(s["mean"], 9) == 0.868419208 and round(s["stddev"], 9) == 0.651383820
    c = D.pair_counts(v).first()
    assert tuple(c) == (6, 36, 15)


@pytest.mark.parametrize("rows, expected", [
    ([("p", "x"), ("q", "y")], (2, 1, 0.0, math.sqrt(2), math.sqrt(2), math.sqrt(2), 1.0)),
    ([("p", "x"), ("q", "x")], (2, 1, 0.0, 0.0, 0.0, 0.0, 0.0)),
    ([("p", "x")], (1, 0, 0.0, 0.0, 0.0, None, None)),
    ([("p", "x"), ("p", "x"), ("q", "y")], (2, 1, 0.0, math.sqrt(5), math.sqrt(5), math.sqrt(5), 1.0)),
])
def test_edge_cases(spark, rows, expected):
    r = D.dispersion(vectors_of(spark, rows)).first()
    got = (r["n_entities"], r["n_pairs"], r["min_distance"], r["max_distance"], r["total_distance"],
           r["avg_distance"], r["normalized_avg_distance"])
    assert got[:2] == expected[:2]
    assert all(close(a, b) for a, b in zip(got[2:], expected[2:]))


def test_no_entities(spark):
    empty = vectors_of(spark, [(None, "x")])
    r = D.dispersion(empty).first()
    assert (r["n_entities"], r["n_pairs"], r["total_distance"]) == (0, 0, 0.0)
    assert r["min_distance"] is None and r["max_distance"] is None and r["avg_distance"] is None


@pytest.mark.parametrize("block_rows", [3, 16, 1024])
def test_blocked_pairs_match_brute_force(spark, block_rows):
    rows = random_rows(1, 40, 6, 400)
    ents, d, upper = brute(rows)
    v = vectors_of(spark, rows)
    r = D.dispersion(v, block_rows=block_rows).first()
    assert r["n_entities"] == len(ents)
    assert close(r["total_distance"], upper.sum(), rel=1e-12)
    assert close(r["max_distance"], d.max(), rel=1e-12)
    pairs = P.all_pairs(v, "id", block_rows=block_rows).collect()
    assert len(pairs) == len(ents) * (len(ents) - 1) // 2
    got = {(p["id_a"], p["id_b"]): math.sqrt(p["squared_distance"]) for p in pairs}
    for (i, a), (j, b) in itertools.combinations(enumerate(ents), 2):
        assert close(got[(a, b)], d[i, j], rel=1e-12)


def test_groups_are_measured_separately(spark):
    rows = random_rows(2, 30, 5, 300)
    groups = {"g1": rows[::2], "g2": rows[1::2]}
    df = spark.createDataFrame([(g, e, c) for g, rs in groups.items() for e, c in rs],
                               "g string, id string, category string")
    obs = E.labelled(df, "id", "category")
    vocabulary = E.fit_vocabulary(obs, "label")
    vectors = E.sparse_vectors(E.label_counts(obs, ["g", "id"], "label"), ["g", "id"], vocabulary)
    got = {r["g"]: r for r in D.dispersion(vectors, ["g"], block_rows=7).collect()}
    for g, rs in groups.items():
        _, d, upper = brute(rs)
        assert close(got[g]["total_distance"], upper.sum(), rel=1e-12)
        assert close(got[g]["max_distance"], d.max(), rel=1e-12)


def test_histogram_nearest_farthest_and_per_entity(spark):
    rows = random_rows(3, 25, 5, 250)
    ents, d, upper = brute(rows)
    v = vectors_of(spark, rows)
    hist = {r["bucket"]: r["n_pairs"] for r in P.pair_histogram(v, block_rows=8).collect()}
    expected = {}
    for x in upper:
        expected[int(math.floor(x + 1e-12))] = expected.get(int(math.floor(x + 1e-12)), 0) + 1
    assert hist == expected
    per = {r["id"]: r for r in P.per_entity_distances(v, "id", block_rows=8).collect()}
    for i, e in enumerate(ents):
        others = np.delete(d[i], i)
        assert close(per[e]["mean_distance"], others.mean(), rel=1e-12)
    near = P.nearest_neighbours(v, "id", 3, block_rows=8).where(F.col("rank") == 1).collect()
    for r in near:
        i = ents.index(r["id"])
        assert close(r["distance"], np.delete(d[i], i).min(), rel=1e-12)
    far = P.farthest_pairs(v, "id", 5, block_rows=8).orderBy("rank").collect()
    assert [round(r["distance"], 9) for r in far] == [round(x, 9) for x in sorted(upper, reverse=True)[:5]]


def test_sampled_average_is_close_over_seeds(spark):
    rows = random_rows(4, 1500, 8, 20_000)
    _, _, upper = brute(rows)
    exact = upper.mean()
    v = vectors_of(spark, rows).cache()
    n = v.count()
    for seed in range(12):
        r = P.sampled_mean_distance(v, "id", seed=seed).first()
        assert r["n_entities"] == n and r["n_measured"] == 16 * (n - 1)
        assert close(r["mean_distance"], exact, rel=0.02)


def test_sampled_average_of_few_entities(spark):
    v = vectors_of(spark, [("a", "x"), ("b", "y")])
    assert close(P.sampled_mean_distance(v, "id").first()["mean_distance"], math.sqrt(2))
    assert P.sampled_mean_distance(v.where("id = 'a'"), "id").first()["mean_distance"] is None


def test_pair_counts_are_exact_for_many_entities(spark):
    n = 300_000_003
    df = spark.createDataFrame([(n,)], "n long").select(D._n_pairs(F.col("n")).alias("pairs"))
    assert df.first()["pairs"] == n * (n - 1) // 2


def test_quantile_summary_rank_error(spark):
    from kindred.operators.ranking import running_total

    rows = random_rows(5, 60, 6, 600)
    _, _, upper = brute(rows)
    v = vectors_of(spark, rows)
    points = P.pair_quantile_summary(v, (), True, 0.002, block_rows=16).groupBy("value").agg(
        F.sum("weight").alias("weight"))
    cum = running_total(points, [F.asc("value")], "weight", "cum").collect()
    n = len(upper)
    srt = np.sort(upper)
    for q in (0.25, 0.5, 0.75):
        value = min(r["value"] for r in cum if r["cum"] >= q * n)
        lo = np.searchsorted(srt, value - 1e-9, "left")
        hi = np.searchsorted(srt, value + 1e-9, "right")
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("n", [0, 1, 2, 3, 40])
def test_few_pairs_are_all_measured_once(spark, n):
    rows = [(f"e{i:02}", "abc"[i % 3]) for i in range(n)] + [(f"e{i:02}", "x") for i in range(n) for _ in range(i)]
    got = P.sampled_distances(vectors_of(spark, rows), "id").collect()
    assert [r["n_pairs"] for r in got] == [n * (n - 1) // 2] * (n * (n - 1) // 2)
    if n > 1:
        assert np.allclose(np.sort([r["distance"] for r in got]), np.sort(brute(rows)[2]), rtol=1e-12)


def test_quantiles_of_drawn_pairs_keep_their_rank(spark):
    rows = random_rows(6, 900, 8, 15_000)
    srt = np.sort(brute(rows)[2])
    v = vectors_of(spark, rows).cache()
    for seed in range(8):
        drawn = np.sort([r["distance"] for r in P.sampled_distances(v, "id", 20_000, seed).collect()])
        assert len(drawn) == 20_000 < len(srt)
        for q in (0.25, 0.5, 0.75):
            value = drawn[int(q * len(drawn))]
            low, high = np.searchsorted(srt, [value - 1e-9, value + 1e-9])
            assert low - 0.01 * len(srt) <= q * len(srt) <= high + 0.01 * len(srt)


def test_nearest_entities_with_ties_are_taken_by_key(spark):
    rows = [(f"e{i:02}", "ab"[i % 2]) for i in range(30)]
    got = {(r["id"], r["rank"]): (r["neighbor_key"], r["distance"])
           for r in P.nearest_neighbours(vectors_of(spark, rows), "id", 16, block_rows=7).collect()}
    ids = [k for k, _ in rows]
    for i, key in enumerate(ids):
        want = sorted((0.0 if (i - j) % 2 == 0 else math.sqrt(2), other) for j, other in enumerate(ids) if j != i)[:16]
        assert [got[key, r + 1] for r in range(16)] == [(other, d) for d, other in want]


def test_items_of_a_large_group_are_copied_to_few_block_pairs(spark):
    n = 100_000
    items = spark.range(n).select(F.col("id").alias("item_id"), F.lit(1).alias("weight"), F.array(F.lit(0)).alias("indices"),
                                  F.array(F.lit(1.0)).alias("values"), F.lit("g").alias("g"))
    assert P.block_pairs(items, ["g"], max_block_rows=P.MAX_BLOCK_ROWS).count() <= P.TARGET_BLOCKS * n


def test_tiles_hold_exact_distances_of_hot_vectors_and_rare_columns():
    rng = np.random.default_rng(3)
    cells = [{**{int(k): float(rng.integers(1, 9)) for k in rng.choice(12, 4, replace=False)}, int(rng.integers(12, 900)): 2.0} for _ in range(2600)]
    cells[1500] = {0: 400_000.0, 7: 5.0, 20: 3.0}
    pdf = pd.DataFrame({"indices": [sorted(c) for c in cells], "values": [[c[k] for k in sorted(c)] for c in cells]})
    for left, right in ((pdf, None), (pdf[:1100].reset_index(drop=True), pdf[1100:].reset_index(drop=True))):
        want, seen = K.squared_distances(left, right, True), np.zeros((len(left), len(left if right is None else right)))
        for a, b, twice, d2 in K.tiles(left, right, True):
            assert (d2 == want[a, b]).all()
            seen[a, b] += 0.5 if twice else 1.0
        assert (seen + seen.T == 1.0).all() if right is None else (seen == 1.0).all()


def test_squares_add_up_exactly_beside_a_hot_vector():
    rng = np.random.default_rng(8)
    x = rng.integers(0, 40, (1500, 6))
    x[7, 0] = 3_000_017
    weight = rng.integers(1, 4, len(x))
    pdf = pd.DataFrame({"item_id": np.arange(len(x)), "indices": [np.arange(6)] * len(x), "values": list(x.astype(float)), "weight": weight, "g": 0})
    for side in (np.zeros(len(x), int), np.where(np.arange(len(x)) < 900, K.LEFT, K.RIGHT)):
        a, b = (np.arange(len(x)),) * 2 if not side.any() else (np.arange(900), np.arange(900, len(x)))
        squares = sum(int(((x[i] - x[b]) ** 2).sum(axis=1) @ weight[b]) * int(weight[i]) for i in a)
        got = K.stats_kernel(["g"], True)(pdf.assign(_side=side)).iloc[0]
        assert got.total_sq == float(squares if side.any() else squares // 2)


def test_distinct_vectors_are_stored_as_a_compressed_table(spark):
    items = P.distinct_vectors(vectors_of(spark, F1_ROWS), [])
    assert items.agg(F.sum("weight")).first()[0] == 6
    assert items.inputFiles() and all(name.endswith(".parquet") for name in items.inputFiles())


def test_candidates_of_nearest_entities_travel_packed(spark):
    vectors = spark.range(5000).selectExpr("id", "array(0, 1) indices", "array(double(id % 70), double(id % 31)) values")
    plan = P.nearest_neighbours(vectors, "id", 5)._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list" not in plan and "part#" in plan


def test_no_python_row_udf_in_the_plan(spark):
    plan = D.dispersion(vectors_of(spark, F1_ROWS))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan


def test_integer_pair_totals_are_exactly_rounded():
    rng = np.random.default_rng(7)
    for _ in range(20):
        terms = rng.integers(0, 10**9, 2048).astype(float) * rng.integers(1, 1000, 2048)
        assert _exact_sum(terms, True) == math.fsum(terms)
    huge = np.array([2.0**60] * 8)
    assert _exact_sum(huge, True) == math.fsum(huge)
    assert _exact_sum(np.zeros(0), True) == 0.0
