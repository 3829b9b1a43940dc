"""The same encoding and dispersion jobs applied to the shared business tables.

``events`` (users by event type), ``orders`` (customers by order priority,
orders by priority and status) and ``part`` (names as multi-valued records)
show that the operators take any key and label columns, not only the
observation table's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.vectors import sparse_to_dense
from kindred.operators import dispersion as D
from kindred.operators import encoding as E
from kindred.sources.tables import read_table


def _dispersion_of(df: DataFrame, key_col: str, category_col: str) -> DataFrame:
    observed = E.labelled(df.select(key_col, category_col), key_col, category_col)
    _, vectors = E.entity_count_vectors(observed, key_col)
    return D.dispersion(vectors).select(*D.DISPERSION_COLUMNS)


def events_event_type_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How different users are in their mix of event types."""
    return _dispersion_of(read_table(spark, data_dir, "events"), "user_id", "event_type")


def orders_priority_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How different customers are in the priorities of their orders."""
    return _dispersion_of(read_table(spark, data_dir, "orders"), "o_custkey", "o_orderpriority")


def orders_priority_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order priorities numbered by descending order count, ties by value."""
    return E.fit_vocabulary(read_table(spark, data_dir, "orders"), "o_orderpriority")


def orders_assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vector per order: priority one-hot then status one-hot."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_orderpriority", "o_orderstatus")
    encoded = E.concatenated_one_hots(orders, ["o_orderpriority", "o_orderstatus"])
    return encoded.select("o_orderkey", sparse_to_dense("indices", "values", F.col("width")).alias("features"))


def part_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each part name split on single spaces: ``(p_partkey, pos, token)``, empty pieces kept."""
    part = read_table(spark, data_dir, "part").select("p_partkey", "p_name")
    pieces = F.split(F.col("p_name"), " ", -1)
    return part.select("p_partkey", F.posexplode(pieces).alias("pos", "token")).select(
        "p_partkey", F.col("pos").cast("int").alias("pos"), "token")
