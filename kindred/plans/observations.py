"""Jobs over the ``observations`` table: one categorical observation per row.

Shared rules: rows without an entity key are dropped; the label is the
category with NULL or '' read as 'NA' and every other value kept exactly
(case, spaces and Unicode form matter); repeated rows count each time; the
vocabulary is ordered by descending row count, ties by label in code-point
order; an entity's vector counts its rows per label.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.functions.labels import MISSING_TOKEN, clean_label, fill_missing
from kindred.functions.vectors import map_squared_distance
from kindred.operators import dispersion as D
from kindred.operators import encoding as E
from kindred.operators import pairs as P
from kindred.operators import similarity as S
from kindred.operators.clusters import clustered
from kindred.operators.group_differences import group_differences
from kindred.operators.near_pairs import pairs_within
from kindred.operators.storage import checkpointed
from kindred.sources.tables import read_table


def labelled_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with an entity key, plus the cleaned ``label``."""
    return E.labelled(read_table(spark, data_dir, "observations"), "entity_key", "category")


def observation_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(vocabulary, sparse entity count vectors) of the observations."""
    return E.entity_count_vectors(labelled_observations(spark, data_dir), "entity_key")


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long (entity, category) input: rows with an entity key, values unchanged."""
    obs = read_table(spark, data_dir, "observations")
    return obs.where(F.col("entity_key").isNotNull()).select("obs_id", "entity_key", "category")


def fill_missing_category(spark: SparkSession, data_dir: str, token: str = MISSING_TOKEN) -> DataFrame:
    """Every row with ``category_filled``: the token where category is NULL or ''."""
    obs = read_table(spark, data_dir, "observations")
    return obs.select("obs_id", "category", fill_missing("category", token).alias("category_filled"))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of the raw category values ('' is a label, NULL is not)."""
    return E.fit_vocabulary(read_table(spark, data_dir, "observations"), "category")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept row with its label and the label's index in the fitted vocabulary."""
    obs = labelled_observations(spark, data_dir)
    vocabulary = E.fit_vocabulary(obs, "label")
    return E.index_labels(obs, "label", vocabulary).select("obs_id", "entity_key", "label", "category_index")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept row with its label index and full-width indicator vector."""
    obs = labelled_observations(spark, data_dir)
    vocabulary = E.fit_vocabulary(obs, "label")
    indexed = E.index_labels(obs, "label", vocabulary)
    encoded = E.one_hot_encode(indexed, "category_index", vocabulary)
    return encoded.select("obs_id", "entity_key", "category_index", "category_vec")


def entity_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (entity, label)."""
    obs = labelled_observations(spark, data_dir)
    return E.label_counts(obs, ["entity_key"], "label")


def entity_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense count vector per entity over the whole vocabulary."""
    vocabulary, vectors = observation_vectors(spark, data_dir)
    return E.dense_vectors(vectors, vocabulary).select("entity_key", "features")


def binary_entity_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0/1 presence vector per entity (vocabulary still fitted on row counts)."""
    vocabulary, vectors = observation_vectors(spark, data_dir)
    return E.dense_vectors(E.binary_vectors(vectors), vocabulary).select(
        "entity_key", "features")


def distinct_entity_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct entity vector with the number of entities sharing it."""
    vocabulary, vectors = observation_vectors(spark, data_dir)
    shared = vectors.groupBy("indices", "values").agg(F.count(F.lit(1)).alias("n_entities"))
    return E.dense_vectors(shared, vocabulary).select("features", "n_entities")


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities, ordered pairs and unordered pairs."""
    keys = labelled_observations(spark, data_dir).select("entity_key").distinct()
    return D.pair_counts(keys)


def normalized_average_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max normalised average pairwise distance of the entity count vectors."""
    _, vectors = observation_vectors(spark, data_dir)
    return D.dispersion(vectors)


def describe_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of all N*N ordered-pair distances."""
    _, vectors = observation_vectors(spark, data_dir)
    return D.describe_distances(vectors)


def distance_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest ordered-pair distance, self pairs included."""
    _, vectors = observation_vectors(spark, data_dir)
    return D.distance_range(vectors)


def total_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of distances over unordered pairs of distinct entities."""
    _, vectors = observation_vectors(spark, data_dir)
    return D.total_distance(vectors)


def average_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance over unordered pairs of distinct entities."""
    _, vectors = observation_vectors(spark, data_dir)
    return D.average_distance(vectors)


def binary_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispersion of 0/1 presence vectors instead of counts."""
    _, vectors = observation_vectors(spark, data_dir)
    return D.dispersion(E.binary_vectors(vectors))


def dispersion_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispersion within each ingestion source (NULL source is its own group).

    The vocabulary is fitted once over all kept rows; an entity's vector in a
    source counts only its rows from that source.
    """
    obs = labelled_observations(spark, data_dir)
    vocabulary, counts = E.counted(obs, ["source", "entity_key"])
    vectors = E.sparse_vectors(counts, ["source", "entity_key"], vocabulary)
    return D.dispersion(vectors, ["source"])


def monthly_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispersion per UTC calendar month of ``observed_at``.

    The vocabulary is fitted once over all kept rows with an observation time.
    """
    obs = labelled_observations(spark, data_dir).where(F.col("observed_at").isNotNull())
    obs = obs.withColumn("month", F.to_date(F.date_trunc("month", F.convert_timezone(
        F.current_timezone(), F.lit("UTC"), F.col("observed_at").cast("timestamp_ntz")))))
    vocabulary, counts = E.counted(obs, ["month", "entity_key"])
    vectors = E.sparse_vectors(counts, ["month", "entity_key"], vocabulary)
    return D.dispersion(vectors, ["month"])


def dispersion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispersion within each profile segment; entities without a profile are left out."""
    _, vectors = observation_vectors(spark, data_dir)
    profiles = read_table(spark, data_dir, "entity_profiles").select("entity_key", "segment")
    return D.dispersion(vectors.join(profiles, "entity_key"), ["segment"])


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of distinct entities per bucket ``floor(distance)``."""
    _, vectors = observation_vectors(spark, data_dir)
    return P.pair_histogram(vectors).select("bucket", F.col("n_pairs").cast("long"))


def entity_mean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity, its mean and largest distance to every other entity."""
    _, vectors = observation_vectors(spark, data_dir)
    return P.per_entity_distances(vectors, "entity_key")


def entity_pairs_within_distance(spark: SparkSession, data_dir: str, radius: float = 3.0) -> DataFrame:
    """Entities that are nearly alike: every pair at most ``radius`` apart, with its distance.

    Most pairs are ruled out together, before they are formed.
    """
    _, vectors = observation_vectors(spark, data_dir)
    return pairs_within(vectors, "entity_key", radius).select("id_a", "id_b", F.sqrt("squared_distance").alias("distance"))


def label_spread_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which labels drive the spread of entities: each label's share of the summed squared distances.

    Over all pairs, the squared differences of a count add up to ``N * sum(n^2) - sum(n)^2``,
    so two sums per label are enough and no pair is formed. They are exact decimals.
    """
    counts = checkpointed(entity_category_counts(spark, data_dir))
    n = F.col("n").cast("decimal(19,0)")
    sums = counts.groupBy("label").agg(F.count(F.lit(1)).alias("n_entities"), F.sum(n * n).alias("squares"),
                                       F.sum(n).alias("total"))
    entities = counts.agg(F.count_distinct("entity_key").cast("decimal(19,0)").alias("entities"))
    spread = (F.col("entities") * F.col("squares") - F.col("total") * F.col("total")).cast("double")
    found = checkpointed(sums.crossJoin(F.broadcast(entities)).select("label", "n_entities", spread.alias("squared_spread")))
    whole = found.agg(F.sum("squared_spread").alias("whole"))
    return found.crossJoin(F.broadcast(whole)).select(
        "label", "n_entities", "squared_spread", F.when(F.col("whole") > 0, F.col("squared_spread") / F.col("whole")).alias("share"))


def entity_clusters(spark: SparkSession, data_dir: str, k: int = 8, out_dir: str | None = None) -> DataFrame:
    """Entities in ``k`` clusters by their mix of labels: ``(entity_key, cluster, distance)``.

    An entity's vector holds the share of its rows with each label; ``distance`` is to the mean
    of its cluster. The means are written as ``centres`` (cluster, label, mean share) under
    ``out_dir``, or a fresh run folder of the session's work folder.
    """
    from kindred.operators.storage import new_run_dir

    out = (out_dir or new_run_dir(spark, "entity_clusters")).rstrip("/")
    vocabulary, counts = observation_vectors(spark, data_dir)
    vocabulary = checkpointed(vocabulary)
    total = F.aggregate("values", F.lit(0.0), lambda a, x: a + x)
    shares = checkpointed(counts.withColumn("total", total).withColumn("values", F.transform("values", lambda v: v / F.col("total"))).drop("total"))
    members, centres = clustered(shares, k)
    labels = vocabulary.select(F.col("category_index").alias("index"), F.col("category").alias("label"))
    centres.join(labels, "index").select("cluster", "label", F.col("mean").alias("mean_share")).write.mode("errorifexists").parquet(f"{out}/centres")
    return shares.join(members, ["indices", "values"]).select("entity_key", "cluster", "distance")


ATTRIBUTES = ["segment", "channel", "region_code", "tier"]


def attribute_separation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which profile attribute best explains how entities differ.

    Per attribute, the average distance between entities that share its value and between
    those that do not; ``separation`` is the second over the first. Missing values are a value
    of their own. All pairs are measured once, for all attributes together.
    """
    _, vectors = observation_vectors(spark, data_dir)
    profiles = read_table(spark, data_dir, "entity_profiles").select("entity_key", *[fill_missing(a).alias(a) for a in ATTRIBUTES])
    sums = P.attribute_distances(vectors.join(profiles, "entity_key"), ATTRIBUTES)
    n_different, same = F.col("n_all") - F.col("n_same"), F.when(F.col("n_same") > 0, F.col("total_same") / F.col("n_same"))
    different = F.when(n_different > 0, (F.col("total") - F.col("total_same")) / n_different)
    return sums.select("attribute", "n_same", same.alias("avg_same"), n_different.alias("n_different"), different.alias("avg_different"),
                       F.when(same > 0, different / same).alias("separation"))


def group_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether groups of entities differ in their mix of labels or only by chance, per profile attribute.

    ``explained`` is the part of the spread that lies between the groups; ``p_value`` is how
    often groups of the same sizes explain as much when they are drawn at random.
    """
    profiles = read_table(spark, data_dir, "entity_profiles").select("entity_key", *[fill_missing(a).alias(a) for a in ATTRIBUTES])
    return group_differences(checkpointed(entity_category_counts(spark, data_dir)), profiles, "entity_key", ATTRIBUTES)


def segment_distinctive_labels(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """What sets each segment apart: the ``k`` labels that more of its entities have than of all others.

    ``share`` is the part of the segment's entities with the label, ``share_elsewhere`` that of
    all other segments together.
    """
    profiles = read_table(spark, data_dir, "entity_profiles").select("entity_key", "segment")
    held = checkpointed(labelled_observations(spark, data_dir).select("entity_key", "label").distinct().join(profiles, "entity_key"))
    sizes = held.groupBy("segment").agg(F.count_distinct("entity_key").alias("size"))
    sizes = sizes.crossJoin(F.broadcast(sizes.agg(F.sum("size").alias("entities"))))
    counts = held.groupBy("segment", "label").agg(F.count(F.lit(1)).alias("n_entities"))
    everywhere = counts.groupBy("label").agg(F.sum("n_entities").alias("n_everywhere"))
    others = F.col("entities") - F.col("size")
    shares = counts.join(everywhere, "label").join(sizes, "segment").where(others > 0).select(
        "segment", "label", "n_entities", (F.col("n_entities") / F.col("size")).alias("share"),
        ((F.col("n_everywhere") - F.col("n_entities")) / others).alias("share_elsewhere"))
    ahead = F.round(F.col("share") - F.col("share_elsewhere"), 9)
    ranked = shares.where(ahead > 0).withColumn("rank", F.row_number().over(Window.partitionBy("segment").orderBy(ahead.desc(), "label")))
    return ranked.where(F.col("rank") <= k).select("segment", "rank", "label", "n_entities", "share", "share_elsewhere")


def entity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unordered pair of distinct entities with their distance."""
    _, vectors = observation_vectors(spark, data_dir)
    return P.all_pairs(vectors, "entity_key").select(
        "id_a", "id_b", F.sqrt("squared_distance").alias("distance"))


def pair_squared_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unordered pair of distinct entities with their squared distance."""
    _, vectors = observation_vectors(spark, data_dir)
    return P.all_pairs(vectors, "entity_key").select("id_a", "id_b", "squared_distance")


def ordered_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """All N*N ordered pairs, self pairs included, with their distance.

    Each unordered pair is measured once and emitted in both directions by
    the same pass, so the pair kernel never runs twice.
    """
    _, vectors = observation_vectors(spark, data_dir)
    pairs = P.all_pairs(vectors, "entity_key")
    distance = F.sqrt("squared_distance")
    both = F.array(F.struct(F.col("id_a").alias("a"), F.col("id_b").alias("b"), distance.alias("d")),
                   F.struct(F.col("id_b").alias("a"), F.col("id_a").alias("b"), distance.alias("d")))
    directed = pairs.select(F.explode(both).alias("p")).select(
        F.col("p.a").alias("id_a"), F.col("p.b").alias("id_b"), F.col("p.d").alias("distance"))
    selves = vectors.select(F.col("entity_key").alias("id_a"), F.col("entity_key").alias("id_b"),
                            F.lit(0.0).alias("distance"))
    return directed.unionByName(selves)


def nearest_entities_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each entity, its k nearest other entities."""
    _, vectors = observation_vectors(spark, data_dir)
    return P.nearest_neighbours(vectors, "entity_key", k)


def farthest_entity_pairs_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most distant pairs of entities."""
    _, vectors = observation_vectors(spark, data_dir)
    return P.farthest_pairs(vectors, "entity_key", k)


def quarantined_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that cannot describe an entity (NULL entity_key), with the reason."""
    obs = read_table(spark, data_dir, "observations")
    return obs.where(F.col("entity_key").isNull()).withColumn("reason", F.lit("null_entity"))


def dispersion_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dispersion summary, with every intermediate table written down.

    Writes under ``out_dir`` (a fresh run folder of the session's work folder
    when omitted): ``quarantine`` (rows without an entity key), ``vocabulary``,
    ``entity_vectors`` (sparse: indices and counts) and ``summary``. Later
    steps read the written tables back, so a lost executor costs at most the
    current step, and the returned summary is the table on disk.
    """
    from kindred.operators.storage import new_run_dir

    out = (out_dir or new_run_dir(spark, "dispersion_report")).rstrip("/")
    quarantined_observations(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/quarantine")
    obs = labelled_observations(spark, data_dir)
    vocabulary, counts = E.counted(obs, ["entity_key"])
    vocabulary.write.mode("errorifexists").parquet(f"{out}/vocabulary")
    vocabulary = spark.read.parquet(f"{out}/vocabulary")
    E.sparse_vectors(counts, ["entity_key"], vocabulary).write.mode("errorifexists").parquet(
        f"{out}/entity_vectors")
    vectors = spark.read.parquet(f"{out}/entity_vectors")
    D.dispersion(vectors).coalesce(1).write.mode("errorifexists").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary").select(*D.DISPERSION_COLUMNS)


JANUARY_END = "2026-02-01 00:00:00"


def unseen_category_check(spark: SparkSession, data_dir: str, cutoff: str = JANUARY_END) -> DataFrame:
    """Rows observed from ``cutoff`` (UTC) on whose label the earlier rows never had.

    The vocabulary is fitted on rows observed before ``cutoff``; rows without an
    observation time belong to neither side. Unseen labels are reported and
    never indexed.
    """
    obs = labelled_observations(spark, data_dir).where(F.col("observed_at").isNotNull())
    edge = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.lit(cutoff).cast("timestamp_ntz")).cast(
        "timestamp")
    before = obs.where(F.col("observed_at") < edge)
    after = obs.where(F.col("observed_at") >= edge)
    vocabulary = E.fit_vocabulary(before, "label")
    return E.unseen_labels(after, "label", vocabulary).select("obs_id", "entity_key", "label", "observed_at")


def quarantine_reason() -> Column:
    """Why an observation cannot be encoded, first match wins; NULL when accepted."""
    return (F.when(F.col("entity_key").isNull(), F.lit("null_entity"))
            .when(F.col("category").isNull() | (F.col("category") == ""), F.lit("missing_category")))


def observation_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split observations into accepted and quarantined rows in one scan and one write.

    The table is written once under ``out_dir`` partitioned by ``outcome``
    (``accepted`` or ``quarantined``), so the two parts together are exactly
    the input rows. Returns the quarantined rows as written:
    ``(obs_id, entity_key, category, reason)``.
    """
    from kindred.operators.storage import new_run_dir

    out = (out_dir or new_run_dir(spark, "observation_quarantine")).rstrip("/")
    obs = read_table(spark, data_dir, "observations")
    judged = obs.withColumn("reason", quarantine_reason()).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined")))
    judged.write.mode("errorifexists").partitionBy("outcome").parquet(out)
    written = spark.read.parquet(out)
    return written.where(F.col("outcome") == "quarantined").select("obs_id", "entity_key", "category", "reason")


def entity_vector_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the vocabulary and the entity vector table; return ``(entity_key, features, n_rows)``.

    Both tables live in a fixed folder (``out_dir``, or one folder for each
    ``data_dir`` under the session's work folder) and a rerun overwrites them. The vector table
    holds sparse vectors; the returned dense ``features`` are expanded from it
    with the written vocabulary's width.
    """
    from kindred.operators.storage import stable_job_dir

    job = f"entity_vector_build/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"
    out = (out_dir or stable_job_dir(spark, job)).rstrip("/")
    obs = labelled_observations(spark, data_dir)
    vocabulary, counts = E.counted(obs, ["entity_key"])
    vocabulary.write.mode("overwrite").parquet(f"{out}/vocabulary")
    vocabulary = spark.read.parquet(f"{out}/vocabulary")
    vectors = E.sparse_vectors(counts, ["entity_key"], vocabulary)
    vectors.withColumn("n_rows", F.aggregate("values", F.lit(0.0), lambda a, x: a + x).cast("long")).write.mode(
        "overwrite").parquet(f"{out}/entity_vectors")
    stored = spark.read.parquet(f"{out}/entity_vectors")
    return E.dense_vectors(stored, vocabulary).select("entity_key", "features", "n_rows")


def category_cooccurrence_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine between label columns of the entity-by-label count matrix.

    ``(i, j, label_i, label_j, cosine)`` for label indices i < j that some
    entity has both of.
    """
    obs = labelled_observations(spark, data_dir)
    vocabulary, counts = E.counted(obs, ["entity_key"])
    counts = E.index_labels(counts, "label", vocabulary)
    cells = counts.select(F.col("entity_key").alias("row"), F.col("category_index").alias("col"),
                          F.col("n").cast("double").alias("value"))
    entries = S.cosine_entries(S.sparse_gram(cells))
    names = vocabulary.select(F.col("category_index").alias("_k"), F.col("category").alias("_name"))
    li = names.select(F.col("_k").alias("i"), F.col("_name").alias("label_i"))
    lj = names.select(F.col("_k").alias("j"), F.col("_name").alias("label_j"))
    return entries.join(li, "i").join(lj, "j").select("i", "j", "label_i", "label_j", "cosine")


def approx_entities_per_source(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct entities per source (NULL source is a group) by HyperLogLog++.

    Each task keeps one small sketch per source and the sketches are merged,
    so a hot source never gathers its keys anywhere.
    """
    obs = read_table(spark, data_dir, "observations").where(F.col("entity_key").isNotNull())
    return obs.groupBy("source").agg(F.approx_count_distinct("entity_key", rsd).cast("long").alias("approx_entities"))


def approx_distance_quantiles(spark: SparkSession, data_dir: str, size: int = P.SAMPLED_PAIRS, seed: int = 7) -> DataFrame:
    """Quartiles and median of the unordered pair distances, from ``size`` pairs drawn evenly.

    See ``pairs.sampled_distances``: with no more than ``size`` pairs all of them are
    measured. The quantiles are NULL below two entities.
    """
    _, vectors = observation_vectors(spark, data_dir)
    found = P.sampled_distances(vectors, "entity_key", size, seed).agg(
        F.coalesce(F.max("n_pairs"), F.lit(0)).alias("n_pairs"), F.percentile_approx("distance", [0.25, 0.5, 0.75], 10_000).alias("q"))
    return found.select("n_pairs", *[F.col("q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))])


def approx_average_distance_sampled(spark: SparkSession, data_dir: str, partners: int = 16, seed: int = 7) -> DataFrame:
    """Average pair distance estimated from a few random partners of each entity.

    See ``pairs.sampled_mean_distance``; ``n_pairs_used`` counts the measured pairs.
    NULL below two entities.
    """
    _, vectors = observation_vectors(spark, data_dir)
    return P.sampled_mean_distance(vectors, "entity_key", partners, seed).select(
        F.col("mean_distance").alias("avg_distance_estimate"), F.col("n_measured").alias("n_pairs_used"))


def dispersion_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispersion within each profile tier, tier values exact and NULL as its own group.

    Entities without a profile are left out; the vocabulary is fitted once
    over all kept observations.
    """
    _, vectors = observation_vectors(spark, data_dir)
    profiles = read_table(spark, data_dir, "entity_profiles").select("entity_key", "tier")
    return D.dispersion(vectors.join(profiles, "entity_key"), ["tier"])


def segment_tier_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispersion within each (segment, tier) cell of the profiles.

    Shows which combinations hold entities with alike label mixes. Values are
    taken exactly (a NULL tier is its own cell); entities without a profile
    are left out and the vocabulary is fitted once over all kept observations.
    The profile side is one row per entity, so the join keeps each entity once.
    """
    _, vectors = observation_vectors(spark, data_dir)
    profiles = read_table(spark, data_dir, "entity_profiles").select("entity_key", "segment", "tier")
    return D.dispersion(vectors.join(profiles, "entity_key"), ["segment", "tier"])


def label_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which labels would merge if Unicode form, case and padding were ignored.

    One row per cleaned label (see ``clean_label``): how many distinct labels
    map to it, their rows, and the rows whose label would change. The number
    of rows is the vocabulary size after cleaning; the sum of ``n_variants``
    is the size before. Rows are counted per label first, so the shuffle and
    the Python normaliser see one row per distinct label, not per observation.
    """
    per_label = labelled_observations(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    cleaned = per_label.withColumn("clean_label", clean_label("label"))
    return cleaned.groupBy("clean_label").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("label") != F.col("clean_label"), F.col("n")).otherwise(F.lit(0))).alias("n_rows_changed"),
    )


def cleaned_label_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall dispersion with labels cleaned first (see ``clean_label``).

    Set beside ``normalized_average_distance`` it shows how much of the spread
    comes only from case, padding and Unicode variants of the same label.
    Counts per (entity, label) are taken first; the cleaning runs on the
    distinct labels and is joined back to those counts, never to raw rows.
    The vocabulary orders the cleaned labels by their row counts.
    """
    counts = checkpointed(E.label_counts(labelled_observations(spark, data_dir), ["entity_key"], "label"))
    mapping = counts.select("label").distinct().withColumn("clean", clean_label("label"))
    cleaned = (counts.join(mapping, "label")
               .groupBy("entity_key", F.col("clean").alias("label")).agg(F.sum("n").alias("n")))
    vocabulary = E.vocabulary_of(cleaned)
    return D.dispersion(E.sparse_vectors(cleaned, ["entity_key"], vocabulary))


DRIFT_FROM_MONTH = "2026-01-01"
DRIFT_TO_MONTH = "2026-03-01"


def entity_drift(spark: SparkSession, data_dir: str, from_month: str = DRIFT_FROM_MONTH,
                 to_month: str = DRIFT_TO_MONTH) -> DataFrame:
    """How far each entity's label mix moved between two calendar months (UTC).

    Per entity seen in either month: its rows in each month and the Euclidean
    distance between its two count vectors (an absent month counts as all
    zeros). Distances do not depend on label positions, so the vectors are
    kept as label-to-count maps and no vocabulary is needed; the work is one
    pass over the rows and one join by entity.
    """
    obs = labelled_observations(spark, data_dir).where(F.col("observed_at").isNotNull())
    month = F.to_date(F.date_trunc("month", F.convert_timezone(
        F.current_timezone(), F.lit("UTC"), F.col("observed_at").cast("timestamp_ntz"))))
    # a day more on either side holds both months in every time zone and reaches the scan
    near = [F.col("observed_at").between(F.date_sub(F.lit(m).cast("date"), 1).cast("timestamp"),
                                         F.date_add(F.last_day(F.lit(m).cast("date")), 2).cast("timestamp"))
            for m in (from_month, to_month)]
    picked = obs.where(near[0] | near[1]).withColumn("month", month).where(F.col("month").isin(F.to_date(F.lit(from_month)),
                                                                      F.to_date(F.lit(to_month))))
    counts = E.label_counts(picked, ["month", "entity_key"], "label")
    maps = counts.groupBy("month", "entity_key").agg(
        F.map_from_entries(F.collect_list(F.struct("label", F.col("n").cast("double")))).alias("counts"),
        F.sum("n").alias("n_rows"))
    a = maps.where(F.col("month") == F.to_date(F.lit(from_month))).select(
        "entity_key", F.col("counts").alias("a"), F.col("n_rows").alias("n_from"))
    b = maps.where(F.col("month") == F.to_date(F.lit(to_month))).select(
        "entity_key", F.col("counts").alias("b"), F.col("n_rows").alias("n_to"))
    empty = F.create_map().cast("map<string,double>")
    joined = a.join(b, "entity_key", "full_outer")
    return joined.select(
        "entity_key",
        F.coalesce("n_from", F.lit(0)).cast("long").alias("n_from"),
        F.coalesce("n_to", F.lit(0)).cast("long").alias("n_to"),
        F.sqrt(map_squared_distance(F.coalesce("a", empty), F.coalesce("b", empty))).alias("drift"),
    )
