"""Structured Streaming jobs over a folder of arriving observation files.

Running counts are kept in Spark's streaming state (in the query's checkpoint
folder) and emitted in update mode. Every micro-batch appends its updated rows
to the sink under ``batch_id=<id>``; a micro-batch replayed after a failure or
restart writes the same folder again, so the sink never holds a batch twice.
The current table is the newest row per key. Only changed keys are written per
micro-batch, so the cost of a batch follows its input, not the table size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kindred.operators import encoding as E
from kindred.sources.tables import OBSERVATIONS

BATCH_COL = "batch_id"


def observation_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Observation files of ``source_dir`` as a stream, read with the table's explicit schema.

    Without a limit, all files that have arrived are one micro-batch.
    """
    stream = spark.readStream.schema(OBSERVATIONS)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(source_dir)


def append_updates(sink_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch's rows to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir.rstrip('/')}/{BATCH_COL}={batch_id}")
    return write


def current_rows(spark: SparkSession, sink_dir: str, key_cols: Sequence[str]) -> DataFrame:
    """The newest row of every key in an update sink."""
    history = spark.read.parquet(sink_dir)
    others = [c for c in history.columns if c not in (*key_cols, BATCH_COL)]
    newest = history.groupBy(*key_cols).agg(F.max_by(F.struct(*others), BATCH_COL).alias("_newest"))
    return newest.select(*key_cols, "_newest.*")


def _run(counts: DataFrame, sink_dir: str, checkpoint_dir: str) -> StreamingQuery:
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(append_updates(sink_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def run_entity_category_counts(spark: SparkSession, source_dir: str, sink_dir: str,
                               checkpoint_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Process every file not yet seen by ``checkpoint_dir`` and stop.

    Keeps ``(entity_key, label, n)``: rows without an entity key are dropped,
    the label is the category with NULL or '' as 'NA', and every row counts.
    """
    stream = E.labelled(observation_stream(spark, source_dir, max_files_per_trigger), "entity_key", "category")
    counts = stream.groupBy("entity_key", "label").agg(F.count(F.lit(1)).alias("n"))
    return _run(counts, sink_dir, checkpoint_dir)


def entity_category_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current ``(entity_key, label, n)`` of the sink."""
    return current_rows(spark, sink_dir, ["entity_key", "label"]).select("entity_key", "label", "n")


def run_category_frequencies(spark: SparkSession, source_dir: str, sink_dir: str,
                             checkpoint_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running row count per label over the stream (same row rules as the entity counts)."""
    stream = E.labelled(observation_stream(spark, source_dir, max_files_per_trigger), "entity_key", "category")
    counts = stream.groupBy(F.col("label").alias("category")).agg(F.count(F.lit(1)).alias("frequency"))
    return _run(counts, sink_dir, checkpoint_dir)


def category_frequencies(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current ``(category, category_index, frequency)``, most frequent label first."""
    from kindred.operators.ranking import sequential_index

    current = current_rows(spark, sink_dir, ["category"]).select("category", "frequency")
    return sequential_index(current, [F.desc("frequency"), F.asc("category")], "category_index").select(
        "category", "category_index", "frequency")


def run_hourly_category_counts(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                               watermark: str = "1 day", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running rows per hour of ``observed_at`` and label.

    A row arriving when the watermark (latest ``observed_at`` of earlier micro-batches
    minus ``watermark``) is already past its hour is dropped, and the state of that hour
    is released. Hours still open are in the sink too, with their rows so far.
    """
    stream = E.labelled(observation_stream(spark, source_dir, max_files_per_trigger), "entity_key", "category")
    hourly = (
        stream.where(F.col("observed_at").isNotNull())
        .withWatermark("observed_at", watermark)
        .groupBy(F.window("observed_at", "1 hour").alias("window"), "label")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("window.start").alias("hour"), "label", "n")
    )
    return _run(hourly, sink_dir, checkpoint_dir)


def hourly_category_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current ``(hour, label, n)`` of the sink."""
    return current_rows(spark, sink_dir, ["hour", "label"]).select("hour", "label", "n")
