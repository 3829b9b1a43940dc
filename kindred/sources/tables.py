"""Explicit schemas and readers for the input tables.

Every reader passes a schema to the parquet source, so that a file with a
drifted schema fails loudly instead of being re-inferred, and so that column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OBSERVATIONS = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("entity_key", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

ENTITY_PROFILES = T.StructType([
    T.StructField("entity_key", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("signup_at", T.TimestampType()),
])

ENTITY_TAGS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("entity_key", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("updated_at", T.TimestampType()),
])

MATRIX_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

MATRIX_CELLS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("col_id", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
    T.StructField("o_orderstatus", T.StringType()),
    T.StructField("o_totalprice", T.DoubleType()),
    T.StructField("o_orderdate", T.TimestampNTZType()),
    T.StructField("o_orderpriority", T.StringType()),
])

PART = T.StructType([
    T.StructField("p_partkey", T.LongType()),
    T.StructField("p_name", T.StringType()),
    T.StructField("p_brand", T.StringType()),
    T.StructField("p_type", T.StringType()),
    T.StructField("p_size", T.IntegerType()),
    T.StructField("p_retailprice", T.DoubleType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "observations": OBSERVATIONS,
    "entity_profiles": ENTITY_PROFILES,
    "entity_tags": ENTITY_TAGS,
    "matrix_rows": MATRIX_ROWS,
    "matrix_cells": MATRIX_CELLS,
    "events": EVENTS,
    "orders": ORDERS,
    "part": PART,
    "embeddings": EMBEDDINGS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of one parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema; fails if the files lack one of its columns."""
    found = spark.read.parquet(table_path(data_dir, name)).columns
    missing = [c for c in SCHEMAS[name].names if c not in found]
    if missing:
        raise ValueError(f"table {name} has no column {', '.join(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def observations(df: DataFrame, id_col: str, category_col: str) -> DataFrame:
    """Any table as the long ``(id, category)`` input of encoding; repeated rows are kept."""
    from pyspark.sql import functions as F

    return df.select(F.col(id_col).alias("id"), F.col(category_col).cast("string").alias("category"))


def row_matrix(df: DataFrame, index_col: str, vector_col: str) -> DataFrame:
    """Any table of indexed numeric rows as a matrix ``(row_id bigint, features array<double>)``.

    Rows that share an index stay separate rows of the matrix.
    """
    from pyspark.sql import functions as F

    return df.select(F.col(index_col).cast("long").alias("row_id"),
                     F.col(vector_col).cast("array<double>").alias("features"))
