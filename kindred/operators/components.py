"""Connected components of a link table, with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators.storage import checkpointed


def relabelled(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the ids in a column by their roots; ids without one stay."""
    own = roots.select(F.col("id").alias("_id"), F.col("root").alias("_root"))
    joined = df.join(own, df[column] == own["_id"], "left")
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_id", "_root")


def to_roots(parents: DataFrame) -> DataFrame:
    """Follow ``(id, root)``, where a root is smaller than its id, until no root has a root itself."""
    while True:
        higher = parents.select(F.col("id").alias("_id"), F.col("root").alias("_root"))
        joined = parents.join(higher, parents["root"] == higher["_id"], "left")
        parents = checkpointed(joined.select("id", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")))
        if not parents.where("moved").limit(1).count():
            return parents.select("id", "root")


def components(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every id in ``links(a, b)`` but the roots; a root is the smallest id it reaches.

    Each round hangs every id below its smallest smaller neighbour, follows the chains
    to their ends and replaces both ends of each link by their roots; links inside one
    tree disappear. Hot ids only ever stand on the large side of a join with a table
    that has one row per id, so such keys can be split.
    """
    links = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    found = None
    while links.limit(1).count():
        roots = to_roots(checkpointed(links.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "id")))
        found = roots if found is None else checkpointed(relabelled(found, "root", roots).unionByName(roots))
        links = relabelled(relabelled(links, "a", roots), "b", roots).where("a <> b")
        links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    return found if found is not None else links.select(F.col("a").alias("id"), F.col("b").alias("root"))
