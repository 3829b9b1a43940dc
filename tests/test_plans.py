"""Physical plans: scans read only the needed columns, filters reach the scan, no row UDFs."""

import os

import pytest

from kindred.plans import matrix, observations


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_entity_vectors_read_the_rows_once(spark, small):
    """Rows are read to be counted; vocabulary and vectors come from the stored counts."""
    vocabulary, vectors = observations.observation_vectors(spark, small)
    assert "observations.parquet" in plan(observations.entity_category_counts(spark, small))
    assert "FileScan" not in plan(vocabulary) + plan(vectors)


def test_counts_scan_only_key_and_category(spark, small):
    text = plan(observations.entity_category_counts(spark, small))
    assert "ReadSchema: struct<entity_key:string,category:string>" in text or \
        "struct<entity_key:string,category:string>" in text
    assert "IsNotNull(entity_key)" in text


def test_monthly_filter_reaches_the_scan(spark, small):
    obs = observations.labelled_observations(spark, small).where("observed_at is not null")
    assert "IsNotNull(observed_at)" in plan(obs.select("entity_key"))


@pytest.mark.parametrize("build", [
    lambda s, d: observations.entity_category_counts(s, d),
    lambda s, d: observations.one_hot_encode(s, d),
    lambda s, d: matrix.sparse_column_similarities(s, d),
])
def test_no_python_row_udfs(spark, small, build):
    text = plan(build(spark, small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_cell_scan_prunes_columns(spark, small):
    text = plan(matrix.sparse_column_similarities(spark, small))
    assert "struct<row_id:bigint,col_id:int,value:double>" in text
