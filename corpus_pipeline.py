"""From raw documents to token ids for training, in five stages.

Each stage is a function of ``(spark, docs, data_dir)``. Its result is written to the
session's shared work folder and read back as the next stage's documents, so a lost
executor never costs more than one stage. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm import bpe, near_duplicates, pii, queries, toxicity
from kindred.llm.mixing import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = queries.toxicity_model(spark, data_dir)
    return docs.where(toxicity.score(docs["text"], model) < queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class.

    Documents without words have no copies. Of rows that repeat an id one stays; rows
    without an id all stay.
    """
    classes = near_duplicates.near_duplicate_classes(docs.select("doc_id", "text"))
    first = saved(classes.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct(), "pipeline/first")
    kept = docs.join(first, docs["doc_id"] == first["kept_id"], "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.mask(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the proportions of the target mixture; a document of several epochs is several rows."""
    # packed, so that no column of the documents meets one that the mixture adds
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "doc_id", "lang", "source", "text")
    mixed = queries.mixed(queries.with_tokens(packed).drop("text"))
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    both = bpe.round_trip(docs["text"], queries.vocabulary(queries.TRAINING_VOCABULARY))
    made = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"), both.alias("both"))
    return made.select("doc_id", "lang", "source", "both.ids", F.size("both.ids").alias("n_tokens"),
                       (F.col("both.text") == F.col("text")).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
