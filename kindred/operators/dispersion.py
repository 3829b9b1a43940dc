"""How spread out entity vectors are: distance aggregates over entity pairs.

Conventions (shared by every dispersion query):

- ``n_pairs`` = N(N-1)/2 unordered pairs of distinct entities.
- ``min_distance`` and ``max_distance`` run over all N*N ordered pairs, self
  pairs included, so the minimum is 0 whenever there is an entity, and a set of
  identical vectors has a maximum of 0 (reported as 0, never replaced by 1).
- ``total_distance`` sums unordered pairs; ``avg_distance`` = total / n_pairs.
- ``normalized_avg_distance`` = (avg - min) / (max - min), 0 when max = min.
- With N < 2 the total is 0 and both averages are NULL; with N = 0 the min and
  max are NULL too.

All of these come from one pass of the blocked pair kernel over *distinct*
vectors weighted by how many entities share them; equal-vector pairs add to
the pair count but not to the total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.operators.pairs import BLOCK_ROWS, distinct_vectors, farthest_pairs, pair_stats

DISPERSION_COLUMNS = ["n_entities", "n_pairs", "min_distance", "max_distance", "total_distance",
                      "avg_distance", "normalized_avg_distance"]


def _raw_parts(vectors: DataFrame, group_cols: Sequence[str], integral: bool, block_rows: int) -> DataFrame:
    """Per group: N, total, sum of squares and max of the distinct-pair distances.

    N is the sum of the distinct items' weights, so the entities are not
    counted again from the input.
    """
    items = distinct_vectors(vectors, group_cols)
    counted = items.select(*group_cols, F.col("weight").cast("long").alias("_n"),
                           F.lit(None).cast("double").alias("total"),
                           F.lit(None).cast("double").alias("total_sq"),
                           F.lit(None).cast("double").alias("max_distance"))
    stats = pair_stats(items, group_cols, integral, block_rows).select(
        *group_cols, F.lit(0).cast("long").alias("_n"), "total", "total_sq", "max_distance")
    return counted.unionByName(stats).groupBy(*group_cols).agg(
        F.sum("_n").alias("n_entities"), exact_sum("total").alias("_total"),
        exact_sum("total_sq").alias("_total_sq"), F.max("max_distance").alias("_max"))


def exact_sum(col: str) -> Column:
    """Sum of per-block doubles as fixed-point decimals, the same in any order.

    Block sums carry at most 17 significant digits; with 10 decimal places
    and 38 digits in all, totals up to 10^27 add up exactly, so the result
    does not depend on how the pairs were partitioned.
    """
    return F.sum(F.col(col).cast("decimal(38,10)")).cast("double")


def _n_pairs(n: Column) -> Column:
    return F.shiftright((n * (n - 1)).cast("long"), 1)


def dispersion(vectors: DataFrame, group_cols: Sequence[str] = (), integral: bool = True,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The dispersion summary per group (one row overall when ``group_cols`` is empty).

    ``vectors`` holds one row per entity (and group) with sparse ``indices``
    and ``values``. Returns ``(*group_cols, *DISPERSION_COLUMNS)``.
    """
    parts = _raw_parts(vectors, group_cols, integral, block_rows)
    n = F.coalesce(F.col("n_entities"), F.lit(0)).cast("long")
    n_pairs = _n_pairs(n)
    min_d = F.when(n >= 1, F.lit(0.0))
    max_d = F.when(n >= 1, F.coalesce(F.col("_max"), F.lit(0.0)))
    total = F.coalesce(F.col("_total"), F.lit(0.0))
    avg = F.when(n >= 2, total / n_pairs)
    return parts.select(
        *group_cols,
        n.alias("n_entities"), n_pairs.alias("n_pairs"), min_d.alias("min_distance"),
        max_d.alias("max_distance"), total.alias("total_distance"), avg.alias("avg_distance"),
    ).withColumn(
        "normalized_avg_distance",
        F.when(F.col("avg_distance").isNull(), F.lit(None).cast("double"))
        .when(F.col("max_distance") == F.col("min_distance"), F.lit(0.0))
        .otherwise((F.col("avg_distance") - F.col("min_distance"))
                   / (F.col("max_distance") - F.col("min_distance"))),
    )


def pair_counts(vectors: DataFrame) -> DataFrame:
    """``(n_entities, n_ordered_pairs, n_pairs)``; needs no pairs at all."""
    n = F.count(F.lit(1)).cast("long")
    return vectors.agg(n.alias("n_entities")).select(
        "n_entities", (F.col("n_entities") * F.col("n_entities")).alias("n_ordered_pairs"),
        _n_pairs(F.col("n_entities")).alias("n_pairs"))


def describe_distances(vectors: DataFrame, integral: bool = True, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """count, mean, sample stddev, min and max over all N*N ordered-pair distances.

    Self pairs are 0 and every unordered pair appears twice, so the ordered
    sums are twice the unordered ones.
    """
    parts = _raw_parts(vectors, (), integral, block_rows)
    n = F.coalesce(F.col("n_entities"), F.lit(0)).cast("long")
    count = n * n
    s1 = 2.0 * F.coalesce(F.col("_total"), F.lit(0.0))
    s2 = 2.0 * F.coalesce(F.col("_total_sq"), F.lit(0.0))
    var = (s2 - s1 * s1 / count) / (count - 1)
    return parts.select(
        count.alias("count"),
        F.when(count >= 1, s1 / count).alias("mean"),
        F.when(count >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("stddev"),
        F.when(n >= 1, F.lit(0.0)).alias("min"),
        F.when(n >= 1, F.coalesce(F.col("_max"), F.lit(0.0))).alias("max"),
    )


def distance_range(vectors: DataFrame, integral: bool = True, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(min_distance, max_distance)`` over ordered pairs including self pairs.

    Only the farthest pair is looked for, so most pairs are ruled out together.
    """
    items = distinct_vectors(vectors, ())
    farthest = farthest_pairs(items, "item_id", 1, integral, block_rows).agg(F.max("distance").alias("_max"))
    found = items.agg(F.count(F.lit(1)).alias("_n")).crossJoin(F.broadcast(farthest))
    return found.select(F.when(F.col("_n") >= 1, F.lit(0.0)).alias("min_distance"),
                        F.when(F.col("_n") >= 1, F.coalesce("_max", F.lit(0.0))).alias("max_distance"))


def total_distance(vectors: DataFrame, integral: bool = True, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Sum of distances over unordered pairs of distinct entities."""
    return dispersion(vectors, (), integral, block_rows).select("total_distance")


def average_distance(vectors: DataFrame, integral: bool = True, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(n_pairs, avg_distance)``; NULL average below two entities."""
    return dispersion(vectors, (), integral, block_rows).select("n_pairs", "avg_distance")
