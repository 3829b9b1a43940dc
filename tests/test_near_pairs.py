"""Pairs within a distance, clusters of vectors, and distances split by attributes, against plain counts."""

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest

from kindred.operators import clusters, pair_kernels, pairs

SCHEMA = "entity string, indices array<int>, values array<double>"


def sparse(rng, n, width, most=4, centres=None):
    rows = []
    for i in range(n):
        counts = {k: float(rng.randint(1, most)) for k in rng.sample(range(width), rng.randint(0, min(width, 4)))}
        if centres:
            k, size = rng.choice(centres)
            counts[k] = counts.get(k, 0.0) + size
        rows.append((f"e{i}", sorted(counts), [counts[k] for k in sorted(counts)]))
    return rows


def distance(a, b):
    x, y = dict(zip(a[1], a[2])), dict(zip(b[1], b[2]))
    return sum((x.get(k, 0) - y.get(k, 0)) ** 2 for k in x.keys() | y.keys())


@pytest.mark.parametrize("n, sample", [(400, 3000), (400, 12), (3, 3000)])
def test_vectors_are_in_the_cluster_with_the_nearest_mean(spark, n, sample):
    rng = random.Random(n)
    rows = sparse(rng, n, 8, centres=[(0, 20), (3, 20), (6, 20)])
    rows += [(f"again {r[0]}", *r[1:]) for r in rows[: n // 4]]
    members, centres = clusters.clustered(spark.createDataFrame(rows, SCHEMA), 5, sample_vectors=sample)
    own = {(tuple(r["indices"]), tuple(r["values"])): (r["cluster"], r["distance"]) for r in members.collect()}
    assert len(own) == len({(tuple(r[1]), tuple(r[2])) for r in rows})
    k = min(5, len(own))
    x = np.zeros((len(rows), 8))
    for row, (_, indices, values) in zip(x, rows):
        row[indices] = values
    cluster = np.array([own[tuple(r[1]), tuple(r[2])][0] for r in rows])
    assert set(cluster) == set(range(k))
    means = np.array([x[cluster == c].mean(axis=0) for c in range(k)])
    written = np.zeros_like(means)
    for r in centres.collect():
        written[r["cluster"], r["index"]] = r["mean"]
    assert np.allclose(written, means)
    distances = np.linalg.norm(x[:, None] - means, axis=2)
    to_own = distances[np.arange(len(rows)), cluster]
    assert np.allclose(to_own, [own[tuple(r[1]), tuple(r[2])][1] for r in rows], atol=1e-6)
    assert (to_own <= distances.min(axis=1) + 1e-9).mean() >= 0.99


@pytest.mark.parametrize("block_rows", [7, 1024])
def test_distances_are_split_by_attributes_in_one_pass(spark, block_rows):
    rng = random.Random(5)
    rows = [(*r, rng.choice("ab"), rng.choice("xyz")) for r in sparse(rng, 60, 3, 2)]
    got = {r["attribute"]: r for r in pairs.attribute_distances(spark.createDataFrame(rows, SCHEMA + ", one string, two string"), ["one", "two"], block_rows=block_rows).collect()}
    for at, name in ((3, "one"), (4, "two")):
        same = [math.sqrt(distance(a, b)) for a, b in itertools.combinations(rows, 2) if a[at] == b[at]]
        every = [math.sqrt(distance(a, b)) for a, b in itertools.combinations(rows, 2)]
        assert (got[name].n_same, got[name].n_all) == (len(same), len(every))
        assert math.isclose(got[name].total_same, sum(same)) and math.isclose(got[name].total, sum(every))


def test_nearly_equal_vectors_keep_their_distance():
    import pandas as pd

    rows = pd.DataFrame({"indices": [[0, 1], [0, 1], [0, 2]], "values": [[1000.1, 0.3], [1000.1 + 1e-7, 0.3], [1.0, 2.0]]})
    d2 = pair_kernels.squared_distances(rows, None, False)
    assert math.isclose(math.sqrt(d2[0, 1]), (1000.1 + 1e-7) - 1000.1, rel_tol=1e-9) and d2[0, 0] == 0
    assert math.isclose(d2[0, 2], 999.1**2 + 0.09 + 4, rel_tol=1e-12)


def test_sampled_means_of_a_hundred_entities_rarely_miss(spark):
    rng = random.Random(9)
    rows = [(f"e{i}", [0, 1, 2], [float(int(rng.paretovariate(0.9) * rng.randint(1, 9))) for _ in range(3)]) for i in range(100)]
    exact = sum(math.sqrt(distance(a, b)) for a, b in itertools.combinations(rows, 2)) / (100 * 99 / 2)
    ranked = pairs.ranked_by_norm(spark.createDataFrame(rows, SCHEMA), "entity")
    means = [r["mean_distance"] for r in pairs.sampled_means(ranked, 16, range(500)).collect()]
    assert len(means) == 500 and sum(abs(m / exact - 1) > 0.02 for m in means) <= 5


def copied_rows(placed):
    sizes = {}
    for r in placed.collect():
        sizes.setdefault((r[0], r[1]), []).append((len(r["part"]), pair_kernels.unpacked(pd.DataFrame([r.asDict()]), []).shape[0]))
    return sum(size for s in sizes.values() for size, _ in s), sum(n for s in sizes.values() for _, n in s)


def test_copies_for_sums_over_pairs_go_without_ids_and_their_groups_are_not_gathered(spark, monkeypatch):
    vectors = spark.createDataFrame(sparse(random.Random(4), 6000, 40), SCHEMA).selectExpr("*", "'g' g").repartition(4)
    placed, block_pairs = [], pairs.block_pairs
    monkeypatch.setattr(pairs, "block_pairs", lambda *args: placed.append(block_pairs(*args)) or placed[-1])
    pairs.pair_stats(pairs.distinct_vectors(vectors, ["g"]), ["g"])
    size, copies = copied_rows(placed[0].select("_p", "_q", "_side", "part"))
    assert size < 12 * copies
    assert "SortMergeJoin" not in placed[0]._jdf.queryExecution().executedPlan().toString()


def test_vectors_are_not_shuffled_to_find_their_cluster(spark):
    members, _ = clusters.clustered(spark.createDataFrame(sparse(random.Random(7), 300, 8), SCHEMA), 5)
    assert "Exchange" not in members._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("k", [1, 7, 200])
def test_farthest_pairs_are_complete(spark, k):
    rows = sparse(random.Random(6), 120, 12, centres=[(0, 0), (1, 9), (2, 20)]) + [("hot", [0, 5], [5000.0, 3.0]), ("none", [], [])]
    got = [tuple(r) for r in pairs.farthest_pairs(spark.createDataFrame(rows, SCHEMA), "entity", k, block_rows=9).orderBy("rank").collect()]
    want = sorted((-math.sqrt(distance(a, b)), *sorted((a[0], b[0]))) for a, b in itertools.combinations(rows, 2))[:k]
    assert got == [(i + 1, a, b, -d) for i, (d, a, b) in enumerate(want)]


def test_short_vectors_are_not_measured_for_the_farthest_pairs(monkeypatch):
    n, measured, tiles = 8000, [], pair_kernels.tiles

    def counted(*args):
        for tile in tiles(*args):
            measured.append(tile[3].size)
            yield tile

    monkeypatch.setattr(pair_kernels, "tiles", counted)
    size = np.where(np.arange(n) == 5, 1000.0, 1.0 + np.arange(n) % 7)
    rows = pd.DataFrame({"item_id": np.arange(n), "indices": [[i % 3] for i in range(n)], "values": [[s] for s in size],
                         "norm": size, "_side": pair_kernels.DIAGONAL})
    assert len(pair_kernels.farthest_kernel(True, 20)(rows)) == 20
    assert sum(measured) < 0.2 * n * n / 2


def test_buckets_are_whole_distances_of_any_size():
    for top in (200, 60_000, 3_000_000, 1 << 24, 1 << 40):
        roots = np.random.default_rng(top).integers(1, math.isqrt(top), 4000)
        squares = np.stack([roots**2 - 1, roots**2]).astype(np.float32 if top <= 1 << 24 else np.float64)
        want = np.unique(np.concatenate([roots - 1, roots]), return_counts=True)
        for weights in (None, np.ones(squares.shape)):
            got = pair_kernels._bucket_weights(squares, weights)
            assert (got[0] == want[0]).all() and (got[1] == want[1]).all()
