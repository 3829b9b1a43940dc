"""Merging ingested batches of observations into a stored count table.

The table ``(entity_key, label, n, last_ingested_at)`` is kept as numbered
snapshots ``<table>/v=<k>`` plus a log ``<table>/_merged`` of the batches
merged so far (batch name, snapshot number, latest ingested_at). Merging a
batch adds its counts per (entity_key, label) to the newest snapshot with a
full outer join and writes the next snapshot; the log row is appended last.
A batch already in the log is skipped, so merging it again changes nothing,
and a merge that fails before its log row is written simply runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.operators import encoding as E

KEYS = ["entity_key", "label"]
STATE = T.StructType([
    T.StructField("entity_key", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("last_ingested_at", T.TimestampType()),
])
LOG = T.StructType([
    T.StructField("batch", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("high_water", T.TimestampType()),
])


def _log(spark: SparkSession, table_dir: str) -> DataFrame:
    try:
        return spark.read.schema(LOG).parquet(f"{table_dir}/_merged")
    except Exception as err:  # no batch merged yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], LOG)
        raise


def merged_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """The log: one row per merged batch, with its snapshot and latest ingested_at."""
    return _log(spark, table_dir.rstrip("/"))


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    """Number of the newest snapshot, or None before the first merge."""
    row = _log(spark, table_dir.rstrip("/")).agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def current_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored table as of the last merge (empty before the first one)."""
    table_dir = table_dir.rstrip("/")
    version = current_version(spark, table_dir)
    if version is None:
        return spark.createDataFrame([], STATE)
    return spark.read.schema(STATE).parquet(f"{table_dir}/v={version}")


def batch_counts(observations: DataFrame) -> DataFrame:
    """Counts and latest ingested_at per (entity_key, label) of one batch of raw rows."""
    kept = E.labelled(observations, "entity_key", "category")
    return kept.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"),
                                   F.max("ingested_at").alias("last_ingested_at"))


def merge_batch(spark: SparkSession, table_dir: str, batch_name: str, observations: DataFrame) -> bool:
    """Add one batch of raw observation rows to the table; False if it was merged before."""
    table_dir = table_dir.rstrip("/")
    log = _log(spark, table_dir)
    if log.where(F.col("batch") == batch_name).limit(1).count() > 0:
        return False
    version = current_version(spark, table_dir)
    old = current_counts(spark, table_dir).alias("o")
    new = batch_counts(observations).alias("b")
    merged = old.join(new, KEYS, "full_outer").select(
        *KEYS,
        (F.coalesce(F.col("o.n"), F.lit(0)) + F.coalesce(F.col("b.n"), F.lit(0))).cast("long").alias("n"),
        F.greatest(F.col("o.last_ingested_at"), F.col("b.last_ingested_at")).alias("last_ingested_at"),
    )
    next_version = 0 if version is None else version + 1
    merged.write.mode("overwrite").parquet(f"{table_dir}/v={next_version}")
    high_water = observations.agg(F.max("ingested_at").alias("high_water"))
    entry = high_water.select(F.lit(batch_name).alias("batch"), F.lit(next_version).cast("long").alias("version"),
                              "high_water")
    entry.coalesce(1).write.mode("append").parquet(f"{table_dir}/_merged")
    return True
