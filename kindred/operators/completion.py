"""Filling in a missing attribute from what else is known of an entity."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators.storage import checkpointed

#: Traits that fewer of the entities have are not learned from; this bounds the model's size.
MIN_TRAIT_SHARE = 0.002
#: Penalties on the weights, of which the one that predicts the kept-out entities best is taken.
PENALTIES = (0.1, 0.01, 0.003, 0.001, 0.0002)


def completed(entities: DataFrame, traits: DataFrame, key_col: str, value_col: str) -> tuple[DataFrame, DataFrame]:
    """``(predictions, report)`` for the ``entities`` whose ``value_col`` is NULL.

    ``predictions`` has ``key_col``, ``predicted`` and ``probability``, the estimated chance that
    it is right. ``traits`` has distinct rows ``(key_col, trait)``. A fifth of the entities with a value is
    first kept out to choose the penalty; ``report`` says how often their values are predicted
    rightly: ``(n_held_out, accuracy, mean_probability)``. Then all of them are learned from.
    Without any known value, ``predicted`` is NULL and ``probability`` 0.
    """
    least_entities = MIN_TRAIT_SHARE * entities.count()
    traits = checkpointed(traits.join(entities.select(key_col), key_col))
    common = traits.groupBy("trait").count().where(F.col("count") >= least_entities).select("trait")
    sets = traits.join(common, "trait").groupBy(key_col).agg(F.collect_list("trait").alias("traits"))
    # the trait that all share gives the model a column where nothing else is known
    entities = checkpointed(entities.select(key_col, value_col).join(sets, key_col, "left").withColumn(
        "traits", F.array_append(F.coalesce("traits", F.array().cast("array<string>")), F.lit("any"))))
    known, unknown = entities.where(F.col(value_col).isNotNull()), entities.where(F.col(value_col).isNull())
    nothing = known.sparkSession.createDataFrame([(0, None, None)], "n_held_out long, accuracy double, mean_probability double")
    if known.isEmpty():
        return unknown.select(key_col, F.lit(None).cast("string").alias("predicted"), F.lit(0.0).alias("probability")), nothing

    vectors = CountVectorizer(inputCol="traits", outputCol="features", binary=True).fit(known)
    names = StringIndexer(inputCol=value_col, outputCol="label", stringOrderType="frequencyDesc").fit(known)
    rows = checkpointed(names.transform(vectors.transform(known)).select(key_col, "features", "label"))
    rows = rows.withColumn("label", F.col("label").alias("label", metadata=names.transform(known).schema["label"].metadata))
    kept_out = F.pmod(F.xxhash64(key_col), F.lit(5)) == 0
    learned, held = rows.where(~kept_out).cache(), rows.where(kept_out)

    def judged(model, of: DataFrame) -> DataFrame:
        return model.transform(of).withColumn("chances", vector_to_array("probability"))

    penalty, report, least = PENALTIES[0], nothing, float("inf")
    if not learned.isEmpty() and not held.isEmpty():
        for candidate in PENALTIES:
            found = judged(regression(candidate).fit(learned), held)
            chance = F.get("chances", F.col("label").cast("int"))
            loss, *figures = found.agg(F.avg(-F.log(F.greatest(chance, F.lit(1e-6)))), F.count("*"), F.avg((F.col("prediction") == F.col("label")).cast("double")),
                                       F.avg(F.array_max("chances"))).first()
            if loss < least:
                penalty, report, least = candidate, known.sparkSession.createDataFrame([tuple(figures)], nothing.schema), loss
    learned.unpersist()
    found = judged(regression(penalty).fit(rows), vectors.transform(unknown))
    return found.select(key_col, F.get(F.lit(names.labels), F.col("prediction").cast("int")).alias("predicted"), F.array_max("chances").alias("probability")), report


def regression(penalty: float) -> LogisticRegression:
    """The absolute weights are penalised, so traits that say nothing get none."""
    return LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60)
