"""A clean table from a stream in which rows are delivered more than once.

The ids seen so far are the stream's state, kept in its checkpoint. There is no watermark:
a copy is found however late it comes, and no late row is lost. The state therefore grows
with the number of ids; it is kept on disk (RocksDB), not in the executors' heap.

Rows go to a Parquet sink whose log names the files of each finished micro-batch, so a batch
that runs again after a failure or restart neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kindred.streaming.category_counts import observation_stream

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_unique_rows(stream: DataFrame, key_cols: Sequence[str], sink_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append the first row of every key to ``sink_dir``, for all input that ``checkpoint_dir`` has not seen, and stop."""
    spark = stream.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)  # read when the query starts
    try:
        query = (stream.dropDuplicates(list(key_cols)).writeStream.outputMode("append").format("parquet")
                 .option("path", sink_dir).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    return query


def run_unique_observations(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Every delivery of the arriving observation files once. Rows equal in ``obs_id`` are copies."""
    return run_unique_rows(observation_stream(spark, source_dir, max_files_per_trigger), ["obs_id"], sink_dir, checkpoint_dir)


def unique_observations(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The clean table so far."""
    return spark.read.parquet(sink_dir)
