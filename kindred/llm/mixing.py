"""Mixing sources to target weights.

Sources form a tree, for example domain, language, source. A token budget is
handed down from the root: siblings share it by their weights, and no node gets
more than its texts can give in ``max_epochs`` passes. What a node cannot use goes
to its siblings first; only when all siblings are used up does it reach the level
above. Each leaf then takes whole seeded epochs of its texts and, of the next epoch,
the longest prefix that fits its budget.

A prefix is a threshold on a seeded hash, found from sums over hash ranges and one
window over the range that holds the end. Text is read twice and never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.operators import storage

#: How often a text may be used.
MAX_EPOCHS = 4
KEY_RANGE = float(1 << 62)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so that its size is known."""
    path = storage.new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def word_count(text: Column) -> Column:
    """Words of a text between ASCII white space; 0 for NULL and empty texts."""
    trimmed = F.trim(F.regexp_replace(text, r"[\t\n\x0B\f\r]", " "))
    return F.coalesce(F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, " +"))), F.lit(0)).cast("long")


def draw(key: Column, seed: int, epoch: Column) -> Column:
    """Place of a text in an epoch, evenly spread over 0 to KEY_RANGE."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, key), 2)


def shared_out(nodes: DataFrame, parent: Sequence[str], budget: Column) -> DataFrame:
    """Add ``budget``: what each node gets of its parent's budget.

    Every node gets ``min(supply, level * weight)`` with one level per parent that uses
    the budget up. In ascending order of supply per weight, the level is the largest of
    what would remain per weight if all nodes before had used their whole supply.
    """
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = siblings.orderBy(F.col("supply") / F.col("weight"), *[c for c in nodes.columns if c.startswith("level")])
    before = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (nodes.withColumn("parent_budget", budget)
            .withColumn("level", (F.col("parent_budget") - before) / rest)
            .withColumn("budget", F.least("supply", F.max("level").over(siblings) * F.col("weight")))
            .drop("parent_budget", "level"))


def budgets(leaves: DataFrame, n_levels: int, total: float, weights: Mapping[tuple, float]) -> DataFrame:
    """Token budget of each leaf: columns ``level0`` ... and ``tokens``, ``supply`` in, ``budget`` added."""
    spark, names = leaves.sparkSession, [f"level{i}" for i in range(n_levels)]
    above = None
    for depth in range(1, n_levels + 1):
        path, parent = names[:depth], names[: depth - 1]
        weight = F.lit(1.0)
        for labels, value in weights.items():
            if len(labels) == depth:
                same = F.lit(True)
                for name, label in zip(path, labels):
                    same &= F.lit(True) if label == "*" else F.col(name).eqNullSafe(F.lit(label))
                weight = F.when(same, F.lit(float(value))).otherwise(weight)
        nodes = leaves.groupBy(*path).agg(F.sum("supply").alias("supply")).withColumn("weight", weight)
        nodes = nodes.where((F.col("weight") > 0) & (F.col("supply") > 0))
        if above is None:
            nodes = shared_out(nodes, parent, F.lit(float(total)))
        else:
            up = above.select(*[F.col(c).alias(f"up_{c}") for c in parent], F.col("budget").alias("up_budget"))
            same = F.lit(True)
            for c in parent:
                same &= F.col(c).eqNullSafe(F.col(f"up_{c}"))
            nodes = shared_out(nodes.join(up, same), parent, F.col("up_budget")).select(*path, "supply", "weight", "budget")
        above = nodes
    return above


def mix(
    docs: DataFrame, levels: Sequence[Column], total: float, key: Column, tokens: Column,
    weights: Mapping[tuple, float] | None = None, max_epochs: int = MAX_EPOCHS, seed: int = 0,
) -> DataFrame:
    """``docs`` with two more columns at the end, ``(tokens, copies)``, only rows with copies.

    ``levels`` are the labels of a text from the root's children down to its source;
    NULL is a label like any other. ``weights`` gives the weight of a node among its
    siblings by its path of labels, ``"*"`` matches any label, later entries win and
    the default is 1; a weight of 0 leaves the node out. ``total`` up to 1 is a share
    of all tokens, above that a number of tokens. Texts without tokens are never
    taken. Rows with equal keys are taken or left together. A column of ``docs`` that
    is itself named ``tokens`` or ``copies`` is replaced.
    """
    names = [f"level{i}" for i in range(len(levels))]
    marked = [*[c.cast("string").alias(n) for n, c in zip(names, levels)], tokens.alias("tokens"), key.alias("key")]
    narrow = saved(docs.select(*marked).where(F.col("tokens") > 0), "mixing/texts")
    leaves = narrow.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("texts"))
    leaves = saved(leaves.withColumn("supply", (F.col("tokens") * max_epochs).cast("double")).coalesce(1), "mixing/leaves")
    if total <= 1:
        total = total * (leaves.agg(F.sum("tokens")).first()[0] or 0)

    shares = budgets(leaves, len(levels), total, weights or {})
    shares = shares.select(*[F.col(n).alias(f"leaf_{n}") for n in names], "budget")
    here = [F.col(n).eqNullSafe(F.col(f"leaf_{n}")) for n in names]
    epochs = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    leaves = saved(
        leaves.join(shares, here).select(
            *[f"leaf_{n}" for n in names], epochs.alias("epochs"), F.ceil(F.sqrt("texts")).alias("ranges"),
            (F.col("budget") - epochs * F.col("tokens") + 1e-3).alias("remaining")).coalesce(1), "mixing/budgets")

    placed = narrow.join(leaves, here).withColumn("place", draw(F.col("key"), seed, F.col("epochs")))
    placed = placed.withColumn("range", F.floor(F.col("place") / F.lit(KEY_RANGE) * F.col("ranges")))
    leaf = [f"leaf_{n}" for n in names]
    sums = placed.groupBy(*leaf, "range", "remaining").agg(F.sum("tokens").alias("sum"))
    running = F.sum("sum").over(Window.partitionBy(*leaf).orderBy("range"))
    ends = (sums.withColumn("before", running - F.col("sum")).where("before <= remaining and before + sum > remaining")
            .select(*[F.col(c).alias(f"end_{c}") for c in leaf], F.col("range").alias("end_range"), "before"))
    ends = saved(ends.coalesce(1), "mixing/ends")
    at_end = [F.col(c).eqNullSafe(F.col(f"end_{c}")) for c in leaf]
    last = placed.join(ends, [*at_end, F.col("range") == F.col("end_range")])
    upto = F.col("before") + F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("place"))
    fits = last.withColumn("fits", upto <= F.col("remaining"))
    cuts = fits.groupBy(*[f"end_{c}" for c in leaf]).agg(F.min(F.when(~F.col("fits"), F.col("place"))).alias("cut"))
    cuts = saved(leaves.join(cuts, at_end, "left").select(*leaf, "epochs", "cut").coalesce(1), "mixing/cuts")

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), *marked).where(F.col("tokens") > 0)
    before_cut = F.col("cut").isNull() | (draw(F.col("key"), seed, F.col("epochs")) < F.col("cut"))
    copies = (F.col("epochs") + before_cut.cast("int")).cast("int")
    taken = rows.join(cuts, here).withColumn("copies", copies).where("copies > 0")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("tokens", "copies")]
    return taken.select(*kept, "tokens", "copies")
