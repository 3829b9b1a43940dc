"""Every query with a SQL statement of its result, run on the small and the odd tables and compared with DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pytest

from kindred.plans import matrix, observations

from numeric_checks import close
SCALES = ["sf0.001", "odd"]


def data_dir(root, scale):
    return os.path.join(root, scale)


def duck(path):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{path}/{f}')")
    return con


def normal(v):
    if isinstance(v, dict):
        return tuple(sorted((k, normal(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if isinstance(v, dt.datetime):
        return (v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).timestamp()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "is_finite"):  # decimal
        return float(v)
    return v


def same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def sort_key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else repr(x)) for x in row)


@pytest.mark.parametrize("scale", SCALES)
def test_flagship_summary_and_tables(spark, data_root, scale, scratch_dir):
    path = data_dir(data_root, scale)
    out = os.path.join(scratch_dir, "report")
    summary = observations.dispersion_report(spark, path, out).first()
    direct = observations.normalized_average_distance(spark, path).first()
    assert all(same(a, b) for a, b in zip(summary, direct))
    assert spark.read.parquet(f"{out}/entity_vectors").count() == summary["n_entities"]
    labels = spark.read.parquet(f"{path}/observations.parquet").where("entity_key is not null").selectExpr("coalesce(nullif(category, ''), 'NA')")
    assert spark.read.parquet(f"{out}/vocabulary").count() == labels.distinct().count()
    assert spark.read.parquet(f"{out}/summary").count() == 1
    raw = spark.read.parquet(f"{path}/observations.parquet")
    assert spark.read.parquet(f"{out}/quarantine").count() == raw.where("entity_key is null").count()


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_accounts_for_every_row(spark, data_root, scale, scratch_dir):
    path = data_dir(data_root, scale)
    out = os.path.join(scratch_dir, "split")
    observations.observation_quarantine(spark, path, out)
    written = spark.read.parquet(out)
    assert written.count() == spark.read.parquet(f"{path}/observations.parquet").count()


def test_vector_build_overwrites_on_rerun(spark, data_root, scratch_dir):
    path = data_dir(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "build")
    first = observations.entity_vector_build(spark, path, out).count()
    second = observations.entity_vector_build(spark, path, out).count()
    assert first == second == spark.read.parquet(f"{out}/entity_vectors").count()


def test_vector_builds_of_two_inputs_stay_apart(spark, data_root):
    small = observations.entity_vector_build(spark, data_dir(data_root, "sf0.001"))
    n = small.count()
    large = observations.entity_vector_build(spark, data_dir(data_root, "odd"))
    assert small.count() == n and large.count() > 0


def test_a_missing_column_is_an_error(spark, scratch_dir):
    spark.createDataFrame([(1, "a")], "obs_id long, category string").write.parquet(f"{scratch_dir}/observations.parquet")
    with pytest.raises(ValueError, match="entity_key"):
        observations.load_observations(spark, scratch_dir)


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_queries_are_within_their_bounds(spark, data_root, scale):
    path = data_dir(data_root, scale)
    con = duck(path)
    exact = dict(con.execute(
        "select source, count(distinct entity_key) from observations where entity_key is not null group by 1"
    ).fetchall())
    approx = {r["source"]: r["approx_entities"] for r in observations.approx_entities_per_source(spark, path).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    distances = sorted(r["distance"] for r in observations.entity_pairs(spark, path).collect())
    n = len(distances)
    q = observations.approx_distance_quantiles(spark, path).first()
    assert q["n_pairs"] == n
    for p, value in ((0.25, q["q25"]), (0.5, q["q50"]), (0.75, q["q75"])):
        lo = sum(d < value - 1e-9 for d in distances)
        hi = sum(d <= value + 1e-9 for d in distances)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n

    exact_avg = observations.average_distance(spark, path).first()["avg_distance"]
    estimate = observations.approx_average_distance_sampled(spark, path).first()
    assert close(estimate["avg_distance_estimate"], exact_avg, rel=0.02)

    cosines = {(r["i"], r["j"]): r["cosine"] for r in matrix.sparse_column_similarities(spark, path).collect()}
    sampled = {(r["i"], r["j"]): r["cosine"]
               for r in matrix.approx_column_similarities_sampled(spark, path).collect()}
    for k, v in cosines.items():
        if v >= 0.5:
            assert k in sampled and abs(sampled[k] - v) <= 0.1 * v
