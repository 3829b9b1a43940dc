"""All-pairs work over vectors, distributed as blocks of a bounded size.

The exact mean pairwise distance is quadratic: there is no way around looking
at every pair. What must not happen is one task (or the driver) holding all the
vectors. Items of each group are hashed into ``B = ceil(n / block_rows)``
blocks; every item is copied to the ``B`` block pairs ``(p, q), p <= q`` it
belongs to, and each block pair is one group of ``applyInPandas`` running a
NumPy kernel from ``kindred.operators.pair_kernels``. A task therefore sees at
most two blocks, the shuffle grows as ``n * B`` sparse vectors, packed
together before they are copied, and the
quadratic arithmetic runs as dense matrix products inside the tasks.

Groups (a source, a segment, a month...) are blocked separately, so a group
that holds a third of all entities simply gets more block pairs; no group is
ever gathered into one task.

Items are ``(*group_cols, item_id, weight, indices, values)``: sparse vectors
with ascending ``indices``. ``weight`` lets equal vectors be measured once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.functions.vectors import map_squared_distance
from kindred.operators import pair_kernels as K
from kindred.operators.ranking import sequential_index
from kindred.operators.storage import checkpointed, stored

# Ship the kernels with the task itself, so Python workers need no installed copy
# of this package.
cloudpickle.register_pickle_by_value(K)

BLOCK_ROWS = 1024
# Kernels that return a few rows per block pair or item use larger blocks for large
# groups: the shuffle copies every item once per block of its group, so bigger
# blocks mean fewer copies. They measure a block pair tile by tile, so their memory
# grows with the rows of a block and not with its pairs.
MAX_BLOCK_ROWS = 65536
TARGET_BLOCKS = 20
# The quantile summary sorts all distances of a block pair at once.
SORTED_BLOCK_ROWS = 2048
#: Pairs measured for the quantiles: the rank of a quantile is off by 0.14% of all pairs (one standard deviation) at most.
SAMPLED_PAIRS = 1 << 17
#: The nearest others of so many entities are put together in one task.
MERGED_ITEMS = 1 << 14
#: The sizes of at most this many groups are sent to every executor.
SENT_GROUPS = 1 << 18
_NO_GROUP = "_all"


def _group_cols(items: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return items, list(group_cols)
    return items.withColumn(_NO_GROUP, F.lit(0)), [_NO_GROUP]


def block_pairs(items: DataFrame, group_cols: Sequence[str], block_rows: int = BLOCK_ROWS,
                max_block_rows: int | None = None, carried: Sequence[str] = (), named: bool = True) -> DataFrame:
    """Copy the items to the block pairs of their group, packed in parts and tagged with their side.

    Unless they are ``named``, items go without their ids, which take more room than a short vector.

    A group of n items uses blocks of ``block_rows`` items, or up to
    ``max_block_rows`` when n exceeds ``TARGET_BLOCKS`` blocks of the
    smaller size. Returns ``_p``, ``_q`` (block pair), ``_side`` (0 diagonal,
    1 left, 2 right) and ``part`` (see ``packed``) for each group.
    """
    g = list(group_cols)
    largest = max(block_rows, max_block_rows or block_rows)
    per_block = F.least(F.lit(largest), F.greatest(F.lit(block_rows), F.ceil(F.col("_items") / TARGET_BLOCKS)))
    sizes = items.groupBy(*g).agg(F.count(F.lit(1)).alias("_items")).select(
        *g, F.greatest(F.lit(1), F.ceil(F.col("_items") / per_block)).cast("int").alias("_blocks")
    )
    if g == [_NO_GROUP]:
        # One group: the size table is a single row, always safe to broadcast.
        with_blocks = items.crossJoin(F.broadcast(sizes.select("_blocks")))
    else:
        # One row per group. Joined by shuffling, all items of a group would meet in one task.
        sizes = checkpointed(sizes)
        a, s = items.alias("a"), (F.broadcast(sizes) if sizes.count() <= SENT_GROUPS else sizes).alias("s")
        cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"s.{c}")) for c in g]
        with_blocks = a.join(s, cond, "inner").select("a.*", "s._blocks")
    block = F.pmod(F.xxhash64(F.col("item_id")), F.col("_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    ids = ["item_id"] if named else []
    placed = with_blocks.select(*g, block.alias("_block"), "_blocks", *ids, "weight", "indices", "values", *carried)
    return packed(placed, [*g, "_block", "_blocks"]).select("*", other.alias("_other")).select(
        *g, "part",
        F.least("_block", "_other").alias("_p"),
        F.greatest("_block", "_other").alias("_q"),
        F.when(F.col("_block") == F.col("_other"), K.DIAGONAL)
        .when(F.col("_block") < F.col("_other"), K.LEFT)
        .otherwise(K.RIGHT).alias("_side"),
    )


def packed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, part)``: many rows with equal ``keys`` as one compressed value, so that copies of them are small."""
    schema = T.StructType([*[rows.schema[c] for c in keys], T.StructField("part", T.BinaryType())])
    return rows.mapInArrow(K.pack_rows(list(keys)), schema)


def placed_parts(parts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The packed ``parts`` copied to the ``pairs`` ``(p, q)``, ``p <= q``, of their numbers ``own``, with their ``_side``."""
    sides = F.when(F.col("p") == F.col("q"), F.array(F.struct(F.col("p").alias("own"), F.lit(K.DIAGONAL).alias("_side")))).otherwise(
        F.array(F.struct(F.col("p").alias("own"), F.lit(K.LEFT).alias("_side")), F.struct(F.col("q").alias("own"), F.lit(K.RIGHT).alias("_side"))))
    tasks = pairs.select("p", "q", F.explode(sides).alias("side")).select("p", "q", "side.own", "side._side")
    return parts.join(tasks, "own").select("p", "q", "_side", "part")


def compared(placed: DataFrame, kernel: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType) -> DataFrame:
    """``kernel`` applied to the rows of each pair ``(p, q)`` of ``placed_parts``."""
    def call(pdf: pd.DataFrame) -> pd.DataFrame:
        return kernel(K.unpacked(pdf, []))

    return placed.repartition(_parallelism(placed.sparkSession), "p", "q").groupBy("p", "q").applyInPandas(call, schema)


def _parallelism(spark: SparkSession) -> int:
    """Partitions of block pairs.

    The work per block pair is quadratic while its input is small, so the
    partition count follows the cluster's cores rather than the bytes read. There are many
    for each core, so that few block pairs fall into one task and no core works long alone.
    """
    return max(spark.sparkContext.defaultParallelism * 16, int(spark.conf.get("spark.sql.shuffle.partitions")))


def run_blocks(items: DataFrame, group_cols: Sequence[str], kernel: Callable[[list[str]], Callable],
               out_fields: list[T.StructField], block_rows: int = BLOCK_ROWS,
               max_block_rows: int | None = None, carried: Sequence[str] = (), named: bool = True) -> DataFrame:
    """Apply ``kernel`` to every block pair; returns ``(*group_cols, *out_fields)``.

    ``carried`` names further columns of ``items`` that the kernel reads. Kernels that return
    nothing about single items need not have them ``named``.

    ``items`` is read twice (block counts, then the blocks themselves), so it
    should be materialised, as ``distinct_vectors`` and ``entity_items`` do.
    """
    items, g = _group_cols(items, group_cols)
    spark = items.sparkSession
    pairs = block_pairs(items.select(*g, "item_id", "weight", "indices", "values", *carried), g, block_rows, max_block_rows, carried, named)
    key_fields = [items.schema[c] for c in g]
    schema = T.StructType([*key_fields, *out_fields])
    grouped = pairs.repartition(_parallelism(spark), *g, "_p", "_q").groupBy(*g, "_p", "_q")
    fn = kernel(g)

    def call(pdf: pd.DataFrame) -> pd.DataFrame:
        out = fn(K.unpacked(pdf, g))
        return out[[f.name for f in schema.fields]]

    result = grouped.applyInPandas(call, schema)
    return result if group_cols else result.drop(_NO_GROUP)


def distinct_vectors(vectors: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Collapse entities with equal vectors into one weighted item per group, materialised.

    The items are the whole input of the quadratic stage; they are written once
    so that neither the block counts nor a retried
    block pair recompute the encoding behind them.
    """
    return stored(
        vectors.groupBy(*group_cols, "indices", "values")
        .agg(F.count(F.lit(1)).alias("weight"))
        .withColumn("item_id", F.xxhash64("indices", "values")),
        "distinct_vectors",
    )


def entity_items(vectors: DataFrame, key_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """One item per entity (weight 1), identified by its key, materialised."""
    return checkpointed(
        vectors.select(*group_cols, F.col(key_col).alias("item_id"), F.lit(1).cast("long").alias("weight"),
                       "indices", "values"))


def pair_stats(items: DataFrame, group_cols: Sequence[str] = (), integral: bool = True,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per group over item pairs: weighted pair count, sum, sum of squares, max.

    ``items`` come from ``distinct_vectors``.
    """
    fields = [T.StructField("pair_weight", T.DoubleType()), T.StructField("total", T.DoubleType()),
              T.StructField("total_sq", T.DoubleType()), T.StructField("max_distance", T.DoubleType())]
    return run_blocks(items, group_cols, lambda g: K.stats_kernel(g, integral), fields, block_rows,
                      MAX_BLOCK_ROWS, named=False)


def pair_histogram(vectors: DataFrame, group_cols: Sequence[str] = (), integral: bool = True,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs of distinct entities per unit-wide distance bucket ``floor(distance)``."""
    items = distinct_vectors(vectors, group_cols)
    fields = [T.StructField("bucket", T.LongType()), T.StructField("n", T.LongType())]
    measured = run_blocks(items, group_cols, lambda g: K.histogram_kernel(g, integral), fields, block_rows,
                          MAX_BLOCK_ROWS, named=False)
    equal = items.where(F.col("weight") > 1).select(
        *group_cols, F.lit(0).cast("long").alias("bucket"),
        F.shiftright((F.col("weight") * (F.col("weight") - 1)).cast("long"), 1).alias("n"))
    return (measured.unionByName(equal).groupBy(*group_cols, "bucket")
            .agg(F.sum("n").alias("n_pairs")))


def pair_quantile_summary(vectors: DataFrame, group_cols: Sequence[str] = (), integral: bool = True,
                          rank_error: float = 0.002, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Weighted distance points whose cumulative weight tracks pair ranks.

    Counting weight up to any value is off by at most ``rank_error`` times the
    number of pairs. Equal-vector pairs enter exactly at distance 0.
    """
    items = distinct_vectors(vectors, group_cols)
    fields = [T.StructField("value", T.DoubleType()), T.StructField("weight", T.DoubleType())]
    measured = run_blocks(items, group_cols, lambda g: K.summary_kernel(g, integral, rank_error),
                          fields, block_rows, SORTED_BLOCK_ROWS)
    equal = items.where(F.col("weight") > 1).select(
        *group_cols, F.lit(0.0).alias("value"),
        (F.col("weight") * (F.col("weight") - 1) / 2).alias("weight"))
    return measured.unionByName(equal)


def attribute_distances(vectors: DataFrame, attributes: Sequence[str], integral: bool = True,
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(attribute, n_same, total_same, n_all, total)``: pairs that share an attribute's value, and all pairs.

    Every pair is measured once for all ``attributes``, string columns of ``vectors``. Entities
    that agree in their vector and in all attributes are measured as one.
    """
    items = stored(vectors.groupBy("indices", "values", *attributes).agg(F.count(F.lit(1)).alias("weight"))
                   .withColumn("item_id", F.xxhash64("indices", "values", *attributes)), "distinct_vectors")
    fields = [T.StructField("attribute", T.StringType()), T.StructField("n_same", T.LongType()), T.StructField("total_same", T.DoubleType()),
              T.StructField("n_all", T.LongType()), T.StructField("total", T.DoubleType())]
    measured = run_blocks(items, (), lambda g: K.attribute_kernel(g, integral, list(attributes)), fields, block_rows, MAX_BLOCK_ROWS, attributes, named=False)
    equal = F.sum(F.shiftright(F.col("weight") * (F.col("weight") - 1), 1))
    alike = items.agg(F.coalesce(equal, F.lit(0)).alias("n_same")).select(
        F.explode(F.array(*map(F.lit, attributes))).alias("attribute"), "n_same", F.lit(0.0).alias("total_same"),
        F.col("n_same").alias("n_all"), F.lit(0.0).alias("total"))
    return measured.unionByName(alike).groupBy("attribute").agg(*[F.sum(f.name).alias(f.name) for f in fields[1:]])


def all_pairs(vectors: DataFrame, key_col: str, integral: bool = True,
              block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every unordered pair ``id_a < id_b`` of entities with its squared distance."""
    items = entity_items(vectors, key_col)
    id_type = items.schema["item_id"].dataType
    fields = [T.StructField("id_a", id_type), T.StructField("id_b", id_type),
              T.StructField("squared_distance", T.DoubleType())]
    return run_blocks(items, (), lambda g: K.pairs_kernel(g, integral), fields, block_rows)


def per_entity_distances(vectors: DataFrame, key_col: str, integral: bool = True,
                         block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per entity: mean and largest distance to every other entity (NULL when alone)."""
    # entities go by short numbers between the blocks
    numbered = checkpointed(vectors.select(F.col(key_col), F.monotonically_increasing_id().alias("item_id"),
                                           F.lit(1).cast("long").alias("weight"), "indices", "values"))
    fields = [T.StructField("item_id", T.LongType()), T.StructField("sum_distance", T.DoubleType()),
              T.StructField("max_distance", T.DoubleType()), T.StructField("n_others", T.LongType())]
    parts = run_blocks(numbered, (), lambda g: K.per_item_kernel(g, integral), fields, block_rows, MAX_BLOCK_ROWS)
    agg = parts.groupBy("item_id").agg(F.sum("sum_distance").alias("s"), F.max("max_distance").alias("m"),
                                       F.sum("n_others").alias("n"))
    return (
        numbered.select(key_col, "item_id").join(agg, "item_id", "left")
        .select(key_col,
                F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("mean_distance"),
                F.when(F.col("n") > 0, F.col("m")).alias("max_distance"))
    )


def nearest_neighbours(vectors: DataFrame, key_col: str, k: int, integral: bool = True,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each entity, its k nearest other entities (ties by neighbour key).

    Entities are numbered in the order of their keys, so candidates are short rows of numbers.
    """
    numbered = sequential_index(vectors.select(F.col(key_col).alias("_key"), "indices", "values"), [F.col("_key")], "item_id", "long")
    fields = [T.StructField("item_id", T.LongType()), T.StructField("neighbor_ids", T.ArrayType(T.LongType())),
              T.StructField("squared_distances", T.ArrayType(T.DoubleType()))]
    cands = run_blocks(numbered.withColumn("weight", F.lit(1).cast("long")), (), lambda g: K.nearest_kernel(g, integral, k), fields,
                       block_rows, MAX_BLOCK_ROWS)
    # the candidates of neighbouring numbers travel packed, as there are k for each entity and block
    parts = packed(cands.withColumn("_own", F.floor(F.col("item_id") / MERGED_ITEMS)), ["_own"])
    nearest = parts.groupBy("_own").applyInPandas(K.merge_nearest(k), "item_id long, rank int, other long, squared_distance double")
    keys = numbered.select("item_id", F.col("_key").alias(key_col))
    others = numbered.select(F.col("item_id").alias("_other"), F.col("_key").alias("neighbor_key"))
    return (
        nearest.withColumnRenamed("other", "_other").join(keys, "item_id").join(others, "_other")
        .select(key_col, "rank", "neighbor_key", F.sqrt("squared_distance").alias("distance"))
    )


def farthest_pairs(vectors: DataFrame, key_col: str, k: int, integral: bool = True,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k most distant unordered pairs, ties by (id_a, id_b); ranked 1..k.

    Vectors are cut into blocks by their length. The longest ones alone give k pairs; blocks whose
    lengths together do not reach the least distance of these are not compared.
    """
    from pyspark.sql import Window

    squares = F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x * x)
    items = vectors.select(F.col(key_col).alias("item_id"), "indices", "values", F.sqrt(squares).alias("norm"))
    ranked = sequential_index(items, [F.desc("norm"), F.asc("item_id")], "rank", "long")
    id_type = items.schema["item_id"].dataType
    schema = T.StructType([T.StructField("id_a", id_type), T.StructField("id_b", id_type),
                           T.StructField("squared_distance", T.DoubleType())])
    # the longest vectors are a block of their own, as they are compared with many others
    n = ranked.count()
    rows = min(MAX_BLOCK_ROWS, max(block_rows, -(-n // TARGET_BLOCKS)))
    own = F.when(F.col("rank") < block_rows, 0).otherwise(1 + F.floor((F.col("rank") - block_rows) / rows)).cast("long")
    blocks = ranked.withColumn("own", own)
    parts = checkpointed(packed(blocks.drop("rank"), ["own"]))
    first = parts.sparkSession.createDataFrame([(0, 0)], "p long, q long")
    found = compared(placed_parts(parts.where("own = 0"), first), K.farthest_kernel(integral, k), schema).agg(F.count(F.lit(1)), F.min("squared_distance")).first()
    least = found[1] ** 0.5 if found[0] == k else 0.0
    longest = checkpointed(blocks.groupBy("own").agg(F.max("norm").alias("norm")))
    a, b = (longest.select(F.col("own").alias(c), F.col("norm").alias(f"norm_{c}")) for c in "pq")
    pairs = a.join(b, (F.col("p") <= F.col("q")) & ((F.col("norm_p") + F.col("norm_q")) * (1 + 1e-9) >= least)).select("p", "q")
    cands = compared(placed_parts(parts, pairs), K.farthest_kernel(integral, k, least), schema)
    top = cands.orderBy(F.desc("squared_distance"), "id_a", "id_b").limit(k)
    # top holds at most k rows, so this window runs over a bounded input.
    order = Window.orderBy(F.desc("squared_distance"), "id_a", "id_b")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "id_a", "id_b",
                      F.sqrt("squared_distance").alias("distance"))


def ranked_by_norm(vectors: DataFrame, key_col: str) -> DataFrame:
    """``(item_id, vector, norm, rank)``: vectors as maps, numbered from the shortest to the longest."""
    squares = F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x * x)
    items = vectors.select(F.col(key_col).alias("item_id"), F.map_from_arrays("indices", "values").alias("vector"),
                           squares.alias("norm"))
    return checkpointed(sequential_index(items, [F.col("norm"), F.col("item_id")], "rank", "long"))


def sampled_means(ranked: DataFrame, partners: int, seeds: Sequence[int]) -> DataFrame:
    """``(seed, n_measured, mean_distance)``: one estimate of ``sampled_mean_distance`` for each seed."""
    chance = F.pmod(F.xxhash64("seed", "item_id", "k"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = ranked.where("rank > 0").select("item_id", "vector", "rank", F.explode(F.array(*map(F.lit, seeds))).alias("seed"))
    drawn = drawn.select("*", F.explode(F.sequence(F.lit(0), F.lit(partners - 1))).alias("k"))
    drawn = drawn.select("seed", "vector", "rank", F.floor((F.col("k") + chance) / F.lit(float(partners)) * F.col("rank")).alias("lower"))
    lower = ranked.select(F.col("vector").alias("other"), F.col("rank").alias("lower"))
    distance = F.sqrt(map_squared_distance("vector", "other"))
    total = drawn.join(lower, "lower").groupBy("seed").agg(F.count(F.lit(1)).alias("n_measured"), F.sum(distance * F.col("rank")).alias("total"))
    n = ranked.agg(F.count(F.lit(1)).cast("double").alias("n"))
    return total.crossJoin(F.broadcast(n)).select(
        "seed", "n_measured", (F.col("total") / F.lit(partners) / (F.col("n") * (F.col("n") - 1) / 2)).alias("mean_distance"))


def sampled_mean_distance(vectors: DataFrame, key_col: str, partners: int = 16, seed: int = 7) -> DataFrame:
    """Mean pair distance estimated from ``partners`` random partners of each entity.

    Entities are ranked by norm. The entity at rank r stands for its r pairs with
    entities of lower rank; it is measured against ``partners`` of them, one drawn from each
    of as many equal parts of these ranks, and their mean counts r times. A distance depends
    mostly on the norms, so few partners are enough, for a hot entity too. The work
    grows with the entities, not with their pairs, and is alike at every size.

    Returns one row ``(n_entities, n_measured, mean_distance)``; the mean is NULL below
    two entities.
    """
    ranked = ranked_by_norm(vectors, key_col)
    found = sampled_means(ranked, partners, [seed]).agg(F.coalesce(F.max("n_measured"), F.lit(0)).alias("n_measured"), F.max("mean_distance").alias("mean_distance"))
    return ranked.agg(F.count(F.lit(1)).alias("n_entities")).crossJoin(found)


def sampled_distances(vectors: DataFrame, key_col: str, size: int = SAMPLED_PAIRS, seed: int = 7) -> DataFrame:
    """``(n_pairs, distance)``: distances of ``size`` unordered pairs, drawn evenly from all ``n_pairs``.

    Entities are ranked by norm and their pairs numbered along the ranks. The numbers are
    cut into ``size`` equal parts and one pair is drawn from each, or every pair once if
    there are no more than ``size``. So only drawn pairs are formed, however many entities there are.
    """
    ranked = ranked_by_norm(vectors, key_col)
    entities = F.count(F.lit(1))
    n_pairs = ranked.agg(F.shiftright(entities * (entities - 1), 1).alias("n_pairs"))
    parts = vectors.sparkSession.range(size).crossJoin(F.broadcast(n_pairs)).where("id < n_pairs")
    chance = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    number = F.floor((F.col("id") + chance) * (F.col("n_pairs") / F.greatest(F.lit(1), F.least("n_pairs", F.lit(size)))))
    drawn = parts.select("n_pairs", F.least(number, F.col("n_pairs") - 1).alias("number"))
    # the entity at rank r has the r pairs from number r * (r - 1) / 2 on; the root may be off by one
    rank = F.floor((F.sqrt(F.col("number") * 8.0 + 1.0) + 1.0) / 2.0)
    before = F.shiftright(F.col("rank") * (F.col("rank") - 1), 1)
    drawn = drawn.withColumn("rank", rank).withColumn(
        "rank", F.col("rank") - (before > F.col("number")).cast("long") + (before + F.col("rank") <= F.col("number")).cast("long"))
    drawn = drawn.select("n_pairs", "rank", (F.col("number") - before).alias("lower"))
    lower = ranked.select(F.col("vector").alias("other"), F.col("rank").alias("lower"))
    return drawn.join(ranked, "rank").join(lower, "lower").select("n_pairs", F.sqrt(map_squared_distance("vector", "other")).alias("distance"))
