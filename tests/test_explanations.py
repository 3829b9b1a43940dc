"""Components, rules, group differences and predicted attributes, against plain counts and enumeration."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kindred.operators import association, completion, group_differences, projection


@pytest.mark.parametrize("shift", [0.0, 1e7])
def test_components_keep_the_variance(spark, shift):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 2)) @ np.array([[3, 1, 0, 2, 0], [0, 1, 1, 0, 0]]) + [shift, 0, -shift, 5, shift / 3]
    rows = spark.createDataFrame([(i // 2, r.tolist()) for i, r in enumerate(x)], "id long, features array<double>")
    means, found = projection.principal_components(rows, "features", 5, 4)
    want = np.sort(np.linalg.eigvalsh(np.cov(x - [shift, 0, -shift, 5, shift / 3], rowvar=False)))[::-1]
    assert len(found) == 2 and np.allclose([variance for variance, _, _ in found], want[:2], rtol=1e-6)
    axes = np.array([loadings for _, _, loadings in found])
    assert np.allclose(axes @ axes.T, np.eye(2))
    scores = projection.projected(rows, "id", "features", means, list(axes)).collect()
    assert Counter(r["id"] for r in scores) == Counter(i // 2 for i in range(500))
    assert np.allclose(np.cov(np.array([r["scores"] for r in scores]), rowvar=False), np.diag(want[:2]), atol=1e-6)


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]], [[0.1, 0.7]] * 7])
def test_rows_without_variance_have_no_components(spark, rows):
    table = spark.createDataFrame([(1, r) for r in rows], "id long, features array<double>")
    means, found = projection.principal_components(table, "features", 2, 2)
    assert found == [] and [r["scores"] for r in projection.projected(table, "id", "features", means, []).collect()] == [[]] * len(rows)


def plain_rules(records, min_support, min_confidence):
    baskets = [frozenset(x for x in r if x is not None) for r in records if r and any(x is not None for x in r)]
    every = sorted(set().union(*baskets)) if baskets else []
    count = {s: sum(set(s) <= b for b in baskets) for n in range(1, len(every) + 1) for s in itertools.combinations(every, n)}
    found = {}
    for items, n in count.items():
        for item in items if len(items) > 1 and n and n * 100 >= round(min_support * 100) * len(baskets) else ():
            rest = tuple(x for x in items if x != item)
            if n >= min_confidence * count[rest]:
                found[rest, item] = (n, n / count[rest], n / count[rest] / (count[item,] / len(baskets)))
    return found


@pytest.mark.parametrize("n, support", [(0, 0.01), (1, 0.01), (60, 0.05), (700, 0.01)])
def test_rules_are_complete(spark, n, support):
    rng = random.Random(n)
    records = [rng.choices(["a", "A", "b", "é", "é", "z", None], [9, 5, 3, 2, 1, 0.2, 1], k=rng.randint(0, 5)) for _ in range(n)] + [None, [], [None]]
    if n == 700:
        records = [["x", "y"]] * 7 + [["y"]] * 7 + [["w"]] * 686 + [None]
    table = spark.createDataFrame([(r,) for r in records], "tags array<string>")
    got = {(tuple(r[0]), r[1]): tuple(r[2:]) for r in association.association_rules(table, "tags", support, 0.5).collect()}
    want = plain_rules(records, support, 0.5)
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    assert n < 60 or want


def test_deals_are_even_permutations_of_all_places():
    for n in (1, 5, 1000, 5000):
        places = group_differences.dealt_places(np.arange(n), n, np.random.default_rng(2).integers(0, 2**32, (50, group_differences.ROUNDS), np.uint32))
        assert (np.sort(places, axis=0) == np.arange(n)[:, None]).all()
    keys = np.random.default_rng(3).integers(0, 2**32, (24000, group_differences.ROUNDS), np.uint32)
    orders = Counter(map(tuple, group_differences.dealt_places(np.arange(4), 4, keys).T.tolist()))
    assert len(orders) == 24 and all(800 < n < 1200 for n in orders.values())


@pytest.mark.parametrize("n", [1, 40, 20_000, 3_000_000])
def test_places_are_found_between_the_ends_of_groups(n):
    rng = np.random.default_rng(n)
    marks = np.unique(np.append(rng.integers(1, n + 1, 30), n))
    numbers = np.concatenate([rng.integers(0, n, (50, 40)).ravel(), marks[:-1], marks - 1])
    assert (group_differences.between(marks)(numbers) == np.searchsorted(marks, numbers, "right")).all()


def test_dealt_cells_are_added_up_once_for_all_attributes(monkeypatch):
    rng, added, bincount = np.random.default_rng(4), [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda x, *rest: added.append(len(x)) or bincount(x, *rest))
    sizes = [[50, 50], [20, 30, 50], [99, 1], [100]]
    cells = pa.RecordBatch.from_pydict({"label": ["a"] * 100, "number": range(100), "value": rng.random(100), "slots": [[0, 1, 0, 0]] * 100})
    keys = rng.integers(0, 2**32, (200, group_differences.ROUNDS), np.uint32)
    rows = [r for batch in group_differences.spread_of_groups(sizes, keys)([cells]) for r in batch.to_pylist() if r["label"]]
    places = group_differences.dealt_places(np.arange(100), 100, keys)
    value = cells["value"].to_numpy()
    for r in rows:
        end = np.cumsum(sizes[r["attribute"]])
        slots = np.searchsorted(end, places, "right")
        own = value.sum() if r["slot"] == (r["attribute"] == 1) else 0.0
        assert np.allclose(r["sums"], [own, *((slots == r["slot"]) * value[:, None]).sum(axis=0)])
    assert len(rows) == 8 and sum(added) < 1.1 * 100 * 200


def explained_part(x, groups):
    inside = sum(((x[groups == g] - x[groups == g].mean(axis=0)) ** 2).sum() for g in np.unique(groups))
    return 1 - inside / ((x - x.mean(axis=0)) ** 2).sum()


def test_group_differences_match_all_deals(spark):
    rng = random.Random(5)
    counts = [(f"e{i}", label, rng.randint(1, 4)) for i in range(7) for label in ["hot", *rng.sample("abcd", 2)]]
    groups = [(f"e{i}", "p" if i < 3 else "q", str(i % 3), "one", str(i)) for i in range(7)] + [("unseen", "r", "0", "one", "x")]
    names = ["half", "third", "all", "own"]
    found = group_differences.group_differences(spark.createDataFrame([*counts, ("no profile", "a", 1)], "entity string, label string, n long"),
                                                spark.createDataFrame(groups, ["entity", *names]), "entity", names)
    got = {r[0]: tuple(r[1:]) for r in found.collect()}
    x = np.zeros((7, 5))
    for entity, label, n in counts:
        x[int(entity[1:]), "abcd".find(label)] = n
    x /= x.sum(axis=1, keepdims=True)
    for a, name in enumerate(names, 1):
        values = np.array([g[a] for g in groups[:7]])
        true = explained_part(x, values)
        deals = [explained_part(x, values[list(order)]) >= true - 1e-12 for order in itertools.permutations(range(7))]
        assert got[name][0] == len(set(values)) and got[name][1] == pytest.approx(true, abs=2e-9)
        assert got[name][2] == pytest.approx(np.mean(deals), abs=0.05)


def test_labels_may_lie_in_several_partitions(spark, monkeypatch):
    """Small tasks and steps cut labels anywhere; the sums stay the same."""
    rng = random.Random(6)
    counts = spark.createDataFrame([(i, label, rng.randint(1, 5)) for i in range(300) for label in {"hot", rng.choice("abc"), f"own {i}"}], "entity int, label string, n long")
    groups = spark.createDataFrame([(i, str(i % 4)) for i in range(300)], "entity int, kind string")
    whole = group_differences.group_differences(counts, groups, "entity", ["kind"], 100).collect()
    monkeypatch.setattr(group_differences, "FEW_CELLS", 40)
    split = group_differences.group_differences(counts, groups, "entity", ["kind"], 100).collect()
    assert [tuple(r) for r in whole] == [tuple(r) for r in split]


@pytest.mark.parametrize("n", [0, 1, 5])
def test_equal_vectors_have_no_difference(spark, n):
    counts = spark.createDataFrame([(i, label, m * (i + 1)) for i in range(n) for label, m in (("a", 1), ("b", 2))], "entity int, label string, n long")
    groups = spark.createDataFrame([(i, str(i % 2)) for i in range(n)], "entity int, kind string")
    assert [tuple(r) for r in group_differences.group_differences(counts, groups, "entity", ["kind"]).collect()] == [("kind", min(n, 2), None, None)]


@pytest.mark.parametrize("rule", ["attribute", "label", "chance"])
def test_hidden_values_are_predicted_and_trusted_rightly(spark, rule):
    rng, rows, traits, truth = random.Random(8), [], [], {}
    for i in range(2400):
        region, labels = rng.randrange(8), {rng.randrange(60) for _ in range(8)}
        value = {"attribute": "abcd"[region % 4], "label": "ab"[7 in labels], "chance": rng.choices("abcd", [5, 3, 1, 1])[0]}[rule]
        truth[i] = value
        rows.append((i, None if i < 1100 else value))
        traits += [(i, f"region={region}"), *((i, f"label={x}") for x in labels), (i, f"own={i}")]
    found, report = completion.completed(spark.createDataFrame(rows, "id int, tier string"), spark.createDataFrame(traits, "id int, trait string"), "id", "tier")
    found = found.collect()
    right = sum(r["predicted"] == truth[r["id"]] for r in found) / len(found)
    assert len(found) == 1100 and abs(right - sum(r["probability"] for r in found) / len(found)) <= 0.05
    usual = Counter(truth[r["id"]] for r in found).most_common(1)[0][1] / len(found)
    assert right >= (usual - 0.05 if rule == "chance" else 0.95)
    assert report.first()["n_held_out"] > 150 and report.first()["accuracy"] == pytest.approx(right, abs=0.12)


@pytest.mark.parametrize("values", [[None, None], ["a", None], ["a", "a", "a", None], ["a", "b", None], []])
def test_few_known_values(spark, values):
    rows = spark.createDataFrame(list(enumerate(values)), "id int, tier string")
    found, report = completion.completed(rows, spark.createDataFrame([(0, "x"), (99, "y")], "id int, trait string"), "id", "tier")
    known = {v for v in values if v}
    for r in found.collect():
        assert (r["predicted"] in known and 0 < r["probability"] <= 1) if known else tuple(r)[1:] == (None, 0.0)
    assert found.count() == values.count(None) and report.count() == 1
