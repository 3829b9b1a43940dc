"""Categorical encoding: vocabulary, label index, one-hot and entity vectors.

The order of the vocabulary is most frequent label first, ties broken by the
label in code-point order (Spark compares strings by their UTF-8 bytes, which
is the same order). Entity vectors hold counts: one position per label, adding
up the entity's one-hot rows, so a repeated observation counts twice.

Entity vectors are built from counts, never from per-row one-hot arrays: rows
are first counted per (entity, label) with a map-side partial aggregate, which
also absorbs a hot entity, and only then joined to the vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.labels import MISSING_TOKEN, fill_missing
from kindred.functions.vectors import one_hot, sparse_to_dense
from kindred.operators.ranking import sequential_index
from kindred.operators.storage import checkpointed


#: A vocabulary of at most this many bytes is sent to every executor, larger ones are joined by shuffling.
SENT_BYTES = 64 << 20
#: The most frequent labels, unless longer than so many bytes, are dropped first where unseen ones are looked for in a large vocabulary.
FREQUENT_LABELS, FREQUENT_BYTES = 4096, 256


def labelled(df: DataFrame, key_col: str, category_col: str,
             token: str = MISSING_TOKEN, label_col: str = "label") -> DataFrame:
    """Drop rows without an entity key and add the cleaned label column."""
    return df.where(F.col(key_col).isNotNull()).withColumn(
        label_col, fill_missing(category_col, token)
    )


def fit_vocabulary(df: DataFrame, col: str) -> DataFrame:
    """Number the distinct non-NULL values of ``col`` 0..K-1, most frequent first.

    Returns ``(category string, category_index int, frequency bigint)``.
    """
    return vocabulary_of(label_counts(df, [], col), col)


def vocabulary_of(counts: DataFrame, label_col: str = "label", count_col: str = "n") -> DataFrame:
    """The vocabulary of rows that are already counted by label and any keys, see ``fit_vocabulary``."""
    frequencies = (
        counts.where(F.col(label_col).isNotNull())
        .groupBy(F.col(label_col).alias("category"))
        .agg(F.sum(count_col).alias("frequency"))
    )
    indexed = sequential_index(frequencies, [F.desc("frequency"), F.asc("category")], "category_index")
    return indexed.select("category", "category_index", "frequency")


def counted(df: DataFrame, key_cols: Sequence[str], label_col: str = "label") -> tuple[DataFrame, DataFrame]:
    """``(vocabulary, counts)`` of ``df``, which is read only once.

    The counts per (keys, label) are stored; the vocabulary adds them up.
    """
    counts = checkpointed(label_counts(df, key_cols, label_col))
    return vocabulary_of(counts, label_col), counts


def with_vocabulary_size(df: DataFrame, vocabulary: DataFrame, name: str = "_width") -> DataFrame:
    """Attach K, the vocabulary size, as column ``name`` on every row.

    K is one aggregated row, so broadcasting it is always safe.
    """
    size = vocabulary.agg(F.count(F.lit(1)).cast("int").alias(name))
    return df.crossJoin(F.broadcast(size))


def sent_if_small(vocabulary: DataFrame) -> DataFrame:
    """The vocabulary, marked for broadcast if its measured size allows it.

    Rows are then looked up where they are. A shuffle by label would bring all rows of a
    frequent label into one task.
    """
    return F.broadcast(vocabulary) if is_small(vocabulary) else vocabulary


def is_small(vocabulary: DataFrame) -> bool:
    """Whether the vocabulary can be sent to every executor."""
    return (vocabulary.agg(F.sum(F.octet_length("category") + 64)).first()[0] or 0) <= SENT_BYTES


def index_labels(df: DataFrame, label_col: str, vocabulary: DataFrame,
                 index_col: str = "category_index") -> DataFrame:
    """Attach each row's label index; a NULL or unseen label fails the job.

    The vocabulary holds one row per label, so the join adds no rows. It is
    broadcast only when its measured size allows it.
    """
    lookup = sent_if_small(vocabulary).select(F.col("category").alias("_label"), F.col("category_index").alias("_index"))
    joined = df.join(lookup, df[label_col] == lookup["_label"], "left")
    checked = F.when(
        F.col("_index").isNull(),
        F.raise_error(F.concat(F.lit("label has no index in the vocabulary: "),
                               F.coalesce(F.col(label_col), F.lit("NULL")))),
    ).otherwise(F.col("_index")).cast("int")
    return joined.withColumn(index_col, checked).drop("_label", "_index")


def unseen_labels(df: DataFrame, label_col: str, vocabulary: DataFrame) -> DataFrame:
    """Rows of ``df`` whose label the vocabulary has never seen.

    If the vocabulary is large, rows with one of its most frequent labels are dropped where they
    are. Only rows with rare or unseen labels are shuffled, so no task gets all rows of a frequent label.
    """
    known = vocabulary.select(F.col("category").alias(label_col))
    if is_small(vocabulary):
        return df.join(F.broadcast(known), label_col, "left_anti")
    often = (F.col("category_index") < FREQUENT_LABELS) & (F.octet_length("category") <= FREQUENT_BYTES)
    frequent = vocabulary.where(often).select(F.col("category").alias(label_col))
    return df.join(F.broadcast(frequent), label_col, "left_anti").join(known, label_col, "left_anti")


def one_hot_encode(df: DataFrame, index_col: str, vocabulary: DataFrame,
                   out_col: str = "category_vec") -> DataFrame:
    """Full-width indicator vector; the last category keeps its own position."""
    sized = with_vocabulary_size(df, vocabulary)
    return sized.withColumn(out_col, one_hot(index_col, F.col("_width"))).drop("_width")


def assemble_features(df: DataFrame, input_cols: Sequence[str], out_col: str = "features") -> DataFrame:
    """Concatenate array columns (scalars become one-element arrays) in order.

    A NULL input would silently make the whole vector NULL, so it fails instead.
    """
    parts = []
    for name in input_cols:
        field = df.schema[name].dataType.simpleString()
        col = F.col(name) if field.startswith("array") else F.array(F.col(name).cast("double"))
        parts.append(F.when(col.isNull(), F.raise_error(F.lit(f"NULL vector in {name}"))).otherwise(col))
    return df.withColumn(out_col, F.concat(*parts).cast("array<double>"))


def label_counts(df: DataFrame, key_cols: Sequence[str], label_col: str) -> DataFrame:
    """Rows per (keys, label): ``(*key_cols, label, n)``."""
    return df.groupBy(*key_cols, label_col).agg(F.count(F.lit(1)).alias("n"))


def sparse_vectors(counts: DataFrame, key_cols: Sequence[str], vocabulary: DataFrame,
                   label_col: str = "label", count_col: str = "n") -> DataFrame:
    """Sparse count vectors ``(*key_cols, indices array<int>, values array<double>)``.

    Indices are ascending; zero counts never appear. The list per key is
    bounded by the vocabulary size, whatever the number of rows behind it.
    """
    indexed = index_labels(counts, label_col, vocabulary)
    cells = F.array_sort(F.collect_list(F.struct(F.col("category_index").alias("i"),
                                                 F.col(count_col).cast("double").alias("v"))))
    return (
        indexed.groupBy(*key_cols)
        .agg(cells.alias("_cells"))
        .select(*key_cols,
                F.col("_cells.i").alias("indices"),
                F.col("_cells.v").alias("values"))
    )


def dense_vectors(sparse: DataFrame, vocabulary: DataFrame, out_col: str = "features") -> DataFrame:
    """Replace ``indices``/``values`` by a dense ``array<double>`` of the vocabulary's width."""
    sized = with_vocabulary_size(sparse, vocabulary)
    dense = sparse_to_dense("indices", "values", F.col("_width"))
    return sized.withColumn(out_col, dense).drop("indices", "values", "_width")


def binary_vectors(sparse: DataFrame) -> DataFrame:
    """Presence vectors: every stored count becomes 1.0."""
    return sparse.withColumn("values", F.transform("values", lambda _v: F.lit(1.0)))


def entity_count_vectors(df: DataFrame, key_col: str, label_col: str = "label",
                         group_cols: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Fit the vocabulary on ``df`` and build sparse count vectors per (group, key).

    Returns ``(vocabulary, vectors)``.
    """
    vocabulary, counts = counted(df, [*group_cols, key_col], label_col)
    return vocabulary, sparse_vectors(counts, [*group_cols, key_col], vocabulary, label_col)


def list_elements(list_col: str | Column) -> Column:
    """The non-NULL elements of an array column as ``struct(pos int, value)``.

    ``pos`` is the element's zero-based position in the original list, so
    positions of dropped NULL elements are skipped, not renumbered.
    """
    arr = F.col(list_col) if isinstance(list_col, str) else list_col
    tagged = F.transform(arr, lambda x, i: F.struct(i.cast("int").alias("pos"), x.alias("value")))
    return F.filter(tagged, lambda s: s["value"].isNotNull())


def explode_categories(df: DataFrame, keep_cols: Sequence[str], list_col: str,
                       out_col: str = "category", outer: bool = False) -> DataFrame:
    """One row per non-NULL element of ``list_col``: ``(*keep_cols, pos, out_col)``.

    Repeated elements are kept. With ``outer`` a record whose list is NULL,
    empty or only NULL elements still gives one row, with ``pos`` and the
    value NULL, so that entities without any category are not lost.
    """
    explode = F.explode_outer if outer else F.explode
    return df.select(*keep_cols, explode(list_elements(list_col)).alias("_e")).select(
        *keep_cols, F.col("_e.pos").alias("pos"), F.col("_e.value").alias(out_col))


def concatenated_one_hots(df: DataFrame, cols: Sequence[str], token: str = MISSING_TOKEN) -> DataFrame:
    """Sparse concatenation of the one-hots of several categorical columns.

    Each column is read as a label (NULL or '' as ``token``) and gets its own
    vocabulary fitted on ``df``; its one-hot takes the positions after those
    of the columns before it. Adds ``indices`` (ascending ``array<int>``, one
    per column), ``values`` (all 1.0) and ``width`` (sum of the vocabulary
    sizes). Each vocabulary holds one row per label, so the lookups add no rows
    and Spark broadcasts a vocabulary only when its measured size allows it.
    """
    labels = df.select("*", *[fill_missing(c, token).alias(f"_label{n}") for n, c in enumerate(cols)])
    out = labels
    sizes = None
    for n, _ in enumerate(cols):
        vocabulary = fit_vocabulary(labels, f"_label{n}")
        out = index_labels(out, f"_label{n}", vocabulary, f"_index{n}").drop(f"_label{n}")
        size = vocabulary.agg(F.count(F.lit(1)).cast("int").alias(f"_width{n}"))
        sizes = size if sizes is None else sizes.crossJoin(size)
    out = out.crossJoin(F.broadcast(sizes))
    offset: Column = F.lit(0)
    indices = []
    for n, _ in enumerate(cols):
        indices.append(F.col(f"_index{n}") + offset)
        offset = offset + F.col(f"_width{n}")
    return out.select(
        *df.columns,
        F.array(*indices).cast("array<int>").alias("indices"),
        F.array_repeat(F.lit(1.0), len(cols)).alias("values"),
        offset.cast("int").alias("width"),
    )


def append_sparse(indices: Column, values: Column, offset: Column,
                  more_indices: Column, more_values: Column) -> tuple[Column, Column]:
    """Concatenate a second sparse vector after the first, shifted by ``offset``.

    A NULL second vector counts as all zeros.
    """
    shifted = F.transform(F.coalesce(more_indices, F.array().cast("array<int>")), lambda i: i + offset)
    return (F.concat(indices, shifted),
            F.concat(values, F.coalesce(more_values, F.array().cast("array<double>"))))


def sparse_map(indices: Column | str, values: Column | str) -> Column:
    """A sparse vector as ``map<int, double>`` from index to value."""
    i = F.col(indices) if isinstance(indices, str) else indices
    v = F.col(values) if isinstance(values, str) else values
    return F.map_from_arrays(i, v)


def sum_vectors_by_key(df: DataFrame, key: str, vector_col: str, out_col: str = "features") -> DataFrame:
    """Element-wise sum of equally long ``array<double>`` vectors per key: ``(key, out_col)``.

    Elements are summed per (key, position) with a map-side partial aggregate
    before the shuffle, so a key holding a third of the rows sends one partial
    sum per position and task, never its rows. Zero sums are kept, so every
    result is as long as the inputs. NULL vectors and vectors of different lengths fail.
    """
    size = F.coalesce(F.when(F.col(vector_col).isNotNull(), F.size(vector_col)), F.lit(-1))
    lengths = df.groupBy(key).agg(F.min(size).alias("_lo"), F.max(size).alias("_hi"))
    cells = df.select(key, F.posexplode(vector_col).alias("_pos", "_v"))
    sums = cells.groupBy(key, "_pos").agg(F.sum("_v").cast("double").alias("_v"))
    vectors = sums.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_pos", "_v"))).alias("_cells"))
    checked = F.when((F.col("_lo") != F.col("_hi")) | (F.col("_lo") < 0), F.raise_error(F.lit("NULL vectors or vectors of different lengths")))
    vectors = vectors.withColumnRenamed(key, "_key")
    return lengths.join(vectors, lengths[key].eqNullSafe(vectors["_key"]), "left").select(
        key, F.coalesce(checked.cast("array<double>"), F.col("_cells._v")).alias(out_col))
