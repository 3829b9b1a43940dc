"""Encoding: labels, vocabulary, one-hots, entity vectors and multi-valued records."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kindred.functions.labels import fill_missing
from kindred.operators import encoding as E

# Worked example: six ids described by three categories.
F1_ROWS = [("id_0", "a"), ("id_1", "b"), ("id_2", "c"), ("id_3", "a"), ("id_4", "a"),
           ("id_5", "c"), ("id_5", "a")]


def observations(spark, rows):
    return spark.createDataFrame(rows, "id string, category string")


def dense(spark, rows):
    obs = E.labelled(observations(spark, rows), "id", "category")
    vocabulary, vectors = E.entity_count_vectors(obs, "id")
    return {r["id"]: r["features"] for r in E.dense_vectors(vectors, vocabulary).collect()}


def test_vocabulary_is_most_frequent_first(spark):
    vocab = E.fit_vocabulary(observations(spark, F1_ROWS), "category").collect()
    assert {(r["category"], r["category_index"], r["frequency"]) for r in vocab} == {
        ("a", 0, 4), ("c", 1, 2), ("b", 2, 1)}


def test_vocabulary_ties_go_to_code_point_order(spark):
    rows = [("p", "y"), ("q", "x"), ("r", "é"), ("s", "é"), ("t", "Z")]
    vocab = E.fit_vocabulary(observations(spark, rows), "category").orderBy("category_index").collect()
    assert [r["category"] for r in vocab] == sorted(["y", "x", "é", "é", "Z"])


def test_entity_vectors_of_the_example(spark):
    assert dense(spark, F1_ROWS) == {
        "id_0": [1.0, 0.0, 0.0], "id_1": [0.0, 0.0, 1.0], "id_2": [0.0, 1.0, 0.0],
        "id_3": [1.0, 0.0, 0.0], "id_4": [1.0, 0.0, 0.0], "id_5": [1.0, 1.0, 0.0]}


def test_repeated_rows_count_twice(spark):
    assert dense(spark, [("p", "x"), ("p", "x"), ("q", "y")]) == {"p": [2.0, 0.0], "q": [0.0, 1.0]}


def test_any_vocabulary_width(spark):
    vectors = dense(spark, [("p", "v"), ("p", "w"), ("q", "x"), ("q", "y"), ("q", "z")])
    assert len(vectors["p"]) == 5 and sum(vectors["p"]) == 2 and sum(vectors["q"]) == 3


def test_missing_labels_become_the_token(spark):
    df = observations(spark, [("p", None), ("q", ""), ("r", "x"), ("s", " ")])
    got = {r["id"]: r["l"] for r in df.select("id", fill_missing("category").alias("l")).collect()}
    assert got == {"p": "NA", "q": "NA", "r": "x", "s": " "}


def test_rows_without_key_are_dropped(spark):
    assert set(dense(spark, [(None, "x"), ("p", "y")])) == {"p"}


def test_unseen_label_raises(spark):
    vocabulary = E.fit_vocabulary(observations(spark, [("p", "x")]), "category")
    applied = E.index_labels(observations(spark, [("q", "y")]), "category", vocabulary)
    with pytest.raises(PySparkException):
        applied.collect()


def test_unseen_labels_are_reported(spark):
    vocabulary = E.fit_vocabulary(observations(spark, [("p", "x")]), "category")
    later = observations(spark, [("q", "y"), ("r", "x"), ("s", "y")])
    assert sorted(r["id"] for r in E.unseen_labels(later, "category", vocabulary).collect()) == ["q", "s"]


def test_one_hot_keeps_the_last_category(spark):
    obs = observations(spark, F1_ROWS)
    vocabulary = E.fit_vocabulary(obs, "category")
    hot = E.one_hot_encode(E.index_labels(obs, "category", vocabulary), "category_index", vocabulary)
    got = {(r["category"], tuple(r["category_vec"])) for r in hot.collect()}
    assert got == {("a", (1.0, 0.0, 0.0)), ("c", (0.0, 1.0, 0.0)), ("b", (0.0, 0.0, 1.0))}


def test_explode_keeps_repeats_and_skips_null_elements(spark):
    # Made-up tag lists with NULL, empty and repeated elements.
    df = spark.createDataFrame(
        [(1, ["a", None, "a"]), (2, None), (3, []), (4, [None]), (5, ["b"])], "rid int, tags array<string>")
    inner = sorted(tuple(r) for r in E.explode_categories(df, ["rid"], "tags", "tag").collect())
    assert inner == [(1, 0, "a"), (1, 2, "a"), (5, 0, "b")]
    outer = sorted(E.explode_categories(df, ["rid"], "tags", "tag", outer=True).collect(),
                   key=lambda r: (r[0], -1 if r[1] is None else r[1]))
    assert [tuple(r) for r in outer] == [(1, 0, "a"), (1, 2, "a"), (2, None, None), (3, None, None),
                                         (4, None, None), (5, 0, "b")]


def test_concatenated_one_hots(spark):
    df = spark.createDataFrame([("p", "x", None), ("q", "x", "u"), ("r", "y", "")], "k string, a string, b string")
    got = {r["k"]: (list(r["indices"]), r["width"]) for r in E.concatenated_one_hots(df, ["a", "b"]).collect()}
    # a: x -> 0, y -> 1; b: NA (2 rows) -> 0, u -> 1; b's positions start at 2.
    assert got == {"p": ([0, 2], 4), "q": ([0, 3], 4), "r": ([1, 2], 4)}


def test_assemble_rejects_null_vectors(spark):
    df = spark.createDataFrame([(1, [1.0], None)], "k int, a array<double>, b array<double>")
    with pytest.raises(PySparkException):
        E.assemble_features(df, ["a", "b"]).collect()
    ok = spark.createDataFrame([(1, [1.0], 2.0)], "k int, a array<double>, b double")
    assert E.assemble_features(ok, ["a", "b"]).select("features").first()[0] == [1.0, 2.0]


def test_dense_vectors_match_sparse_counts(spark):
    obs = E.labelled(observations(spark, F1_ROWS), "id", "category")
    vocabulary, vectors = E.entity_count_vectors(obs, "id")
    sums = vectors.select("id", F.aggregate("values", F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert {r["id"]: r["s"] for r in sums.collect()} == {
        "id_0": 1.0, "id_1": 1.0, "id_2": 1.0, "id_3": 1.0, "id_4": 1.0, "id_5": 2.0}


def test_sum_vectors_by_key(spark):
    df = spark.createDataFrame([("p", [1.0, 0.0]), ("p", [0.0, 2.0]), ("q", [0.0, 0.0])], "k string, v array<double>")
    got = {r["k"]: r["features"] for r in E.sum_vectors_by_key(df, "k", "v").collect()}
    assert got == {"p": [1.0, 2.0], "q": [0.0, 0.0]}
    ragged = spark.createDataFrame([("p", [1.0]), ("p", [1.0, 2.0])], "k string, v array<double>")
    with pytest.raises(PySparkException):
        E.sum_vectors_by_key(ragged, "k", "v").collect()


def test_table_adapters(spark):
    from kindred.sources import observations as as_observations
    from kindred.sources import row_matrix

    obs = as_observations(spark.createDataFrame([(1, "x")], "u bigint, t string"), "u", "t")
    assert obs.columns == ["id", "category"]
    m = row_matrix(spark.createDataFrame([(3, [1.0])], "r int, f array<float>"), "r", "f")
    assert m.schema.simpleString() == "struct<row_id:bigint,features:array<double>>"


def test_label_cleaning_report_matches_brute_force(spark, scratch_dir):
    import collections
    import os
    import unicodedata

    from kindred.functions.labels import clean_label
    from kindred.plans import observations as plans
    from kindred.sources.tables import OBSERVATIONS

    composed, decomposed = "caf\u00e9", "cafe\u0301"
    categories = [composed, decomposed, "Café", " café", "café ", "CAFÉ", "tea", "tea",
                  None, "", "   ", "NA", "na", " NA", "Tea ", "x" * 5000, "X" * 5000]
    rows = [(i, f"e{i % 4}", c, None, None, "web") for i, c in enumerate(categories)]
    rows.append((99, None, "dropped", None, None, "web"))
    path = os.path.join(scratch_dir, "labels")
    os.makedirs(path)
    spark.createDataFrame(rows, OBSERVATIONS).write.parquet(os.path.join(path, "observations.parquet"))

    def brute(v):
        if v == "NA":
            return v
        return unicodedata.normalize("NFC", v).lower().strip(" ") or "NA"

    raw = collections.Counter((c if c else "NA") for _, k, c, *_ in rows if k is not None)
    want = collections.defaultdict(lambda: [0, 0, 0])
    for label, n in raw.items():
        cell = want[brute(label)]
        cell[0] += 1
        cell[1] += n
        cell[2] += n if label != brute(label) else 0
    got = {r.clean_label: [r.n_variants, r.n_rows, r.n_rows_changed]
           for r in plans.label_cleaning_report(spark, path).collect()}
    assert got == dict(want)
    assert got["café"] == [6, 6, 5]
    assert got["x" * 5000] == [2, 2, 1]
    assert got["NA"] == [2, 4, 1] and got["na"] == [2, 2, 1]
    one = spark.createDataFrame([(decomposed,)], "v string").select(clean_label("v").alias("c")).first().c
    assert one == composed


def test_null_vectors_are_not_skipped_in_sums(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0]), ("a", None)], "id string, v array<double>")
    with pytest.raises(Exception, match="NULL vectors"):
        E.sum_vectors_by_key(df, "id", "v").collect()


def test_labels_are_looked_up_without_a_shuffle_by_label(spark):
    rows = spark.createDataFrame([(i, "often" if i % 3 else f"l{i}") for i in range(60)], "id long, label string")
    vocabulary = E.fit_vocabulary(rows, "label")
    for found in (E.index_labels(rows, "label", vocabulary), E.unseen_labels(rows, "label", vocabulary)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin [label" in plan and "hashpartitioning(label" not in plan
    assert E.index_labels(rows, "label", vocabulary).where("label = 'often'").select("category_index").distinct().collect() == [(0,)]


def test_rows_of_frequent_labels_are_not_shuffled_to_find_unseen_ones(spark, monkeypatch):
    monkeypatch.setattr(E, "SENT_BYTES", 0)
    monkeypatch.setattr(E, "FREQUENT_LABELS", 1)
    earlier = spark.createDataFrame([(i, "often" if i % 3 else f"l{i}") for i in range(60)], "id long, label string")
    later = spark.createDataFrame([(i, "often" if i % 3 else f"l{2 * i}") for i in range(60)] + [(60, None)], "id long, label string")
    found = E.unseen_labels(later, "label", E.fit_vocabulary(earlier, "label"))
    assert sorted(r["id"] for r in found.collect()) == [*range(30, 60, 3), 60]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LeftAnti") == 2
