"""Jobs over matrices: the dense indexed row table, the embeddings and the sparse cells.

Dense rows must hold exactly ``width`` finite, non-NULL numbers to take part;
other rows are set aside with a reason. Rows sharing a row index stay separate
rows of the matrix. The sparse coordinate table sums repeated cells and drops
zero results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators import similarity as S
from kindred.operators.components import components
from kindred.operators.projection import principal_components as components_of, projected
from kindred.operators.recommendations import recommended
from kindred.operators.storage import checkpointed, new_run_dir
from kindred.sources.tables import read_table

MATRIX_WIDTH = 48
EMBEDDING_WIDTH = 64
SIMILARITY_THRESHOLD = 0.5
TOP_K_PARTNERS = 3


def load_row_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row as ``(row_id, features array<double>)``, NULLs and odd lengths kept."""
    rows = read_table(spark, data_dir, "matrix_rows")
    return rows.select("row_id", F.col("features").cast("array<double>").alias("features"))


def _valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = S.split_rows(read_table(spark, data_dir, "matrix_rows"), "features", MATRIX_WIDTH)
    return valid


def _row_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dense_gram(_valid_rows(spark, data_dir), "features", MATRIX_WIDTH)


def matrix_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows ``(row_id, n_elements, reason)``."""
    _, rejected = S.split_rows(read_table(spark, data_dir, "matrix_rows"), "features", MATRIX_WIDTH)
    return rejected.select("row_id", F.size("features").alias("n_elements"), "reason").withColumn(
        "n_elements", F.when(F.col("reason") == "null_vector", F.lit(None)).otherwise(F.col("n_elements"))
        .cast("int"))


def split_matrix_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``valid`` and ``rejected`` row tables; return the rejected rows as written."""
    out = (out_dir or new_run_dir(spark, "matrix_row_quarantine")).rstrip("/")
    valid, _ = S.split_rows(read_table(spark, data_dir, "matrix_rows"), "features", MATRIX_WIDTH)
    valid.write.mode("errorifexists").parquet(f"{out}/valid")
    matrix_row_quarantine(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected")


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_rows, n_cols)``: largest valid row index + 1 (0 without rows) and the width."""
    return _valid_rows(spark, data_dir).agg(
        F.coalesce(F.max("row_id") + 1, F.lit(0)).cast("long").alias("n_rows"),
        F.lit(MATRIX_WIDTH).cast("int").alias("n_cols"))


def column_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(j, norm, nonzero_rows)`` for every column 0..width-1, all-zero columns included."""
    norms = S.column_norms(_row_gram(spark, data_dir))
    columns = spark.range(MATRIX_WIDTH).select(F.col("id").cast("int").alias("col"))
    return columns.join(norms, "col", "left").select(
        F.col("col").alias("j"), F.coalesce("norm", F.lit(0.0)).alias("norm"),
        F.coalesce("nonzero_rows", F.lit(0)).cast("long").alias("nonzero_rows"))


def column_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cosine entries ``(i, j, cosine)`` of the valid rows."""
    return S.cosine_entries(_row_gram(spark, data_dir))


def max_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar column pair; no row without entries."""
    return S.max_similarity(column_similarities(spark, data_dir))


def mean_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_entries, mean_cosine)`` over the stored entries."""
    return S.mean_similarity(column_similarities(spark, data_dir))


def similarity_above_threshold(spark: SparkSession, data_dir: str,
                               threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Entries with cosine at least ``threshold``."""
    return column_similarities(spark, data_dir).where(F.col("cosine") >= F.lit(threshold))


def top_k_similar_columns(spark: SparkSession, data_dir: str, k: int = TOP_K_PARTNERS) -> DataFrame:
    """For each column its k most similar partners."""
    return S.top_k_partners(column_similarities(spark, data_dir), k)


def column_similarity_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shape, entry count, maximum and mean of the column cosines, with the tables written.

    Writes ``quarantine`` (rejected rows with their reason), ``valid_rows``,
    ``entries`` (i, j, cosine) and ``summary`` under ``out_dir``.
    """
    out = (out_dir or new_run_dir(spark, "column_similarity_report")).rstrip("/")
    rows = read_table(spark, data_dir, "matrix_rows")
    valid, rejected = S.split_rows(rows, "features", MATRIX_WIDTH)
    rejected.select("row_id", "features", "reason").write.mode("errorifexists").parquet(f"{out}/quarantine")
    valid.write.mode("errorifexists").parquet(f"{out}/valid_rows")
    valid = spark.read.parquet(f"{out}/valid_rows")
    S.cosine_entries(S.dense_gram(valid, "features", MATRIX_WIDTH)).write.mode("errorifexists").parquet(
        f"{out}/entries")
    entries = spark.read.parquet(f"{out}/entries")
    shape = valid.agg(F.coalesce(F.max("row_id") + 1, F.lit(0)).cast("long").alias("n_rows"))
    summary = shape.crossJoin(S.similarity_summary(entries)).select(
        "n_rows", F.lit(MATRIX_WIDTH).cast("int").alias("n_cols"), "n_entries", "max_i", "max_j",
        "max_cosine", "mean_cosine")
    summary.coalesce(1).write.mode("errorifexists").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def embedding_column_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine entries between embedding dimensions, flagging the maximum and repeating the mean."""
    valid, _ = S.split_rows(read_table(spark, data_dir, "embeddings"), "embedding", EMBEDDING_WIDTH)
    # The entries feed both the output and its summary; materialise them once
    # instead of scanning the matrix twice.
    entries = checkpointed(S.cosine_entries(S.dense_gram(valid, "embedding", EMBEDDING_WIDTH)))
    summary = S.similarity_summary(entries).select("max_i", "max_j", "mean_cosine")
    return entries.crossJoin(F.broadcast(summary)).select(
        "i", "j", "cosine",
        ((F.col("i") == F.col("max_i")) & (F.col("j") == F.col("max_j"))).alias("is_max"),
        "mean_cosine")


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.matrix_cells(read_table(spark, data_dir, "matrix_cells"), "row_id", "col_id", "value")


def cells_to_row_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse ``map<int, double>`` per row with a non-zero cell."""
    return _cells(spark, data_dir).groupBy(F.col("row").alias("row_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("col", "value"))).alias("features"))


def sparse_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_rows, n_cols, n_cells)`` over cells with a column and a value."""
    raw = read_table(spark, data_dir, "matrix_cells").where(
        F.col("col_id").isNotNull() & F.col("value").isNotNull())
    bounds = raw.agg(F.coalesce(F.max("row_id") + 1, F.lit(0)).cast("long").alias("n_rows"),
                     F.coalesce(F.max("col_id") + 1, F.lit(0)).cast("int").alias("n_cols"))
    stored = _cells(spark, data_dir).agg(F.count(F.lit(1)).alias("n_cells"))
    return bounds.crossJoin(stored)


def sparse_column_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cosine entries of the sparse matrix."""
    return S.cosine_entries(S.sparse_gram(_cells(spark, data_dir)))


def sparse_similarity_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Width, entry count, maximum and mean of the sparse cosines; writes ``entries`` and ``summary``."""
    out = (out_dir or new_run_dir(spark, "sparse_similarity_report")).rstrip("/")
    raw = read_table(spark, data_dir, "matrix_cells").where(
        F.col("col_id").isNotNull() & F.col("value").isNotNull())
    S.cosine_entries(S.sparse_gram(_cells(spark, data_dir))).write.mode("errorifexists").parquet(
        f"{out}/entries")
    entries = spark.read.parquet(f"{out}/entries")
    width = raw.agg(F.coalesce(F.max("col_id") + 1, F.lit(0)).cast("int").alias("n_cols"))
    summary = width.crossJoin(S.similarity_summary(entries))
    summary.coalesce(1).write.mode("errorifexists").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def approx_column_similarities_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine estimates of the sparse matrix from a sample of its cells."""
    return S.sampled_cosine_entries(_cells(spark, data_dir))


def _finite_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed non-zero cells of the sparse matrix, without values that are no finite number."""
    cells = read_table(spark, data_dir, "matrix_cells").where(F.abs("value") < float("inf"))
    return S.matrix_cells(cells, "row_id", "col_id", "value")


def column_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each row of the sparse matrix, the ``k`` columns it lacks that are most like those it has.

    A column's score is the sum of the row's values times their columns' cosine with it.
    """
    cells = checkpointed(_finite_cells(spark, data_dir))
    best = recommended(cells, S.cosine_entries(S.sparse_gram(cells)), k)
    return best.select(F.col("row").alias("row_id"), "rank", F.col("col").cast("int").alias("col_id"), "score")


def column_groups(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Groups of columns that are alike directly or through others, each named by its lowest column."""
    cells = checkpointed(_finite_cells(spark, data_dir))
    links = S.cosine_entries(S.sparse_gram(cells)).where(F.round("cosine", 9) >= threshold)
    roots = components(links.select(F.col("i").alias("a"), F.col("j").alias("b")))
    columns = cells.select(F.col("col").alias("col_id")).distinct()
    named = columns.join(roots, F.col("col_id") == F.col("id"), "left").select("col_id", F.coalesce("root", "col_id").alias("group_id"))
    sizes = named.groupBy(F.col("group_id").alias("of")).agg(F.count("*").alias("group_size"))
    return named.join(sizes, F.col("group_id") == F.col("of")).select("col_id", "group_id", "group_size")


def principal_components(spark: SparkSession, data_dir: str, k: int = 6, out_dir: str | None = None) -> DataFrame:
    """The ``k`` independent directions that keep most of the variance of the matrix columns.

    One row per component and column: ``(component, j, loading, variance, share)``. Each valid
    row's ``scores`` along them are written under ``out_dir``, or a fresh run folder.
    """
    out = (out_dir or new_run_dir(spark, "principal_components")).rstrip("/")
    valid = _valid_rows(spark, data_dir)
    means, found = components_of(valid, "features", MATRIX_WIDTH, k)
    projected(valid, "row_id", "features", means, [loadings for _, _, loadings in found]).write.mode("errorifexists").parquet(f"{out}/scores")
    rows = [(c, j, float(x), variance, share) for c, (variance, share, loadings) in enumerate(found, 1) for j, x in enumerate(loadings)]
    return spark.createDataFrame(rows, "component int, j int, loading double, variance double, share double")
