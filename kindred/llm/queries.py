"""The operations of this package applied to the tables of a data folder.

Every function takes the session and a folder with one Parquet table per name, and
runs over whole tables and whole texts. Vocabularies are read from the folder in the
environment variable TOKENIZER_DIR, which every executor must be able to open.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm import (
    alignment, bpe, conversations, decontamination, embedding_duplicates, mixing, near_duplicates, pii, quality, repeated_bytes,
    repeated_passages, token_counts, toxicity)

#: Vocabulary of the token ids that training reads.
TRAINING_VOCABULARY = "byte_bpe_50k.json"
#: Texts with more tokens do not fit a training sequence.
TOKEN_LIMIT = 2048
#: Texts that score at least this are toxic.
TOXIC_FROM = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    found = quality.apply_rules(table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select("doc_id", "n_words", *quality.MEASURES, failed.alias("base_failed"), "kept")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = table(spark, data_dir, "documents")
    found = docs.select("doc_id", pii.spans(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s.kind.isin(*pii.BASE_KINDS))
    return found.select("doc_id", *map(count, pii.BASE_KINDS), sha256(listed(base)).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token ids and back as text, with a digest of each."""
    both = bpe.round_trip(F.col("text"), vocabulary(TRAINING_VOCABULARY))
    return table(spark, data_dir, "documents").select("doc_id", both.alias("both")).select(
        "doc_id", F.size("both.ids").cast("long").alias("n_tokens"),
        sha256(F.concat_ws(",", F.col("both.ids").cast("array<string>"))).alias("ids_sha256"),
        sha256(F.col("both.text")).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a training sequence."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), vocabulary("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def held_out(doc_id: Column) -> Column:
    """A third of the documents by their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """A model fitted on the labelled documents that are not held out."""
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.fit(docs.join(labels, "doc_id"), key=F.col("doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic."""
    model = toxicity_model(spark, data_dir)
    scored = table(spark, data_dir, "documents").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def mixture_levels(lang: Column, source: Column) -> list[Column]:
    """Domain, language and source. Sources are grouped into four domains by their number."""
    number = F.regexp_extract(F.coalesce(source, F.lit("")), r"(\d+)$", 1).try_cast("long")
    domain = F.element_at(F.array(*map(F.lit, ("web", "books", "forums", "reference"))), (number % 4 + 1).cast("int"))
    return [F.coalesce(domain, F.lit("other")), lang, source]


#: Target weights among siblings: by domain, then by language inside every domain.
MIXTURE = {("web",): 4.0, ("books",): 3.0, ("forums",): 1.0, ("reference",): 2.0, ("*", "en"): 5.0, ("*", "de"): 2.0}
#: Tokens of the mixture as a share of all tokens: as many as there are, so sources short of their weight are repeated.
MIXTURE_TOTAL = 1.0


def with_tokens(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of token ids that each text becomes in training."""
    return docs.withColumn("tokens", bpe.count(docs["text"], vocabulary(TRAINING_VOCABULARY)))


def mixed(docs: DataFrame) -> DataFrame:
    """Documents of the mixture with their ``copies``. ``docs`` has ``tokens``, which are counted only once."""
    docs = mixing.saved(docs, "mixing/counted")
    return mixing.mix(docs, mixture_levels(docs["lang"], docs["source"]), MIXTURE_TOTAL, docs["doc_id"], docs["tokens"], MIXTURE)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a mixture with the target weights takes, and how often."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    return mixed(with_tokens(docs).drop("text"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document and those removed because their passage stands in an earlier one."""
    cut = repeated_passages.remove_repeated(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate class of every embedding, and whether it stays."""
    return embedding_duplicates.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document and those removed because a long string of them occurs elsewhere."""
    cut = repeated_bytes.remove_repeated_bytes(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies fit together in every document, by the link counts of all documents."""
    paths = vocabulary(TRAINING_VOCABULARY), vocabulary("piece_bpe_32k.model")
    texts = alignment.align(table(spark, data_dir, "documents"), *paths)
    listed = F.when(F.col("n_a") > 0, sha256(F.col("groups"))).otherwise("")
    texts, _ = alignment.with_counts(texts.withColumn("groups_sha256", listed).drop("groups"), *paths)
    return texts.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a benchmark item, and these items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_overlap(docs, table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
        sha256(F.array_join("overlap.items", ",")).alias("items_sha256"), (F.col("overlap.n_hit") > 0).alias("contaminated"))


def repaired_conversations(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``conv_ids``, one row each, with a digest of the result.

    ``turns`` has ``conv_id, turn, role, text``. A conversation without turns has no faults and an empty repair.
    """
    audits, repaired = conversations.repair(turns)
    digests = conversations.digests(repaired).withColumnRenamed("conv_id", "of")
    found = conv_ids.select("conv_id").distinct().join(audits, "conv_id", "left").join(digests, F.col("conv_id") == F.col("of"), "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", sha256(F.lit(""))).alias("repaired_sha256"))
