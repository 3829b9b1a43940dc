"""Rules of the form "records with these items mostly have that item too"."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators.storage import checkpointed


def association_rules(records: DataFrame, items_col: str, min_support: float, min_confidence: float) -> DataFrame:
    """``(antecedent, consequent, n_records, confidence, lift)`` of every rule that is frequent and sure enough.

    A record counts once for each set of items that it holds; NULL items and records without
    an item are left out. Both bounds may be met exactly. The frequent sets come
    from parallel FP-growth; each gives one rule for every item in it.
    """
    items = F.array_distinct(F.array_compact(items_col))
    baskets = checkpointed(records.select(items.alias("items")).where(F.size("items") > 0))
    n = baskets.count()
    # the smallest sufficient count, in exact arithmetic: 0.01 * 700 is more than 7 in floating point
    least = max(1, ceil(Fraction(str(min_support)) * n))
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(n, 1)), minConfidence=1.0).fit(baskets).freqItemsets
    sets = checkpointed(found.select(F.array_sort("items").alias("items"), "freq"))
    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("n_records"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent"))).drop("items")
    having = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("n_antecedent"))
    single = sets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("consequent"), F.col("freq").alias("n_consequent"))
    confidence = F.col("n_records") / F.col("n_antecedent")
    return rules.join(having, "antecedent").where(confidence >= min_confidence).join(single, "consequent").select(
        "antecedent", "consequent", "n_records", confidence.alias("confidence"), (confidence / (F.col("n_consequent") / F.lit(n))).alias("lift"))
