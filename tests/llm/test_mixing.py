import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kindred.llm import mixing, queries


def documents(spark, n=3000):
    rng = random.Random(1)
    data = [(i, rng.choice("aaab"), rng.choice(["x", "y", None]), rng.randint(1, 30), "extra") for i in range(n)]
    return spark.createDataFrame(data, "doc_id long, top string, leaf string, size long, budget string")


def mixed(docs, total, **more):
    return mixing.mix(docs, [docs["top"], docs["leaf"]], total, docs["doc_id"], docs["size"], **more)


def shares(out, *cols):
    return {tuple(r)[:-1]: r.n for r in out.groupBy(*cols).agg(F.sum(F.col("tokens") * F.col("copies")).alias("n")).collect()}


def test_weights_are_met_down_the_tree(spark):
    docs = documents(spark)
    got = shares(mixed(docs, 20_000, weights={("a",): 3.0, ("*", "x"): 2.0}), "top", "leaf")
    for top, part in (("a", 15_000), ("b", 5_000)):
        for leaf, share in (("x", 0.5), ("y", 0.25), (None, 0.25)):
            assert part * share - 31 <= got[top, leaf] <= part * share + 1


def test_shortage_goes_to_siblings_before_other_branches(spark):
    docs = documents(spark).where("not (top = 'a' and leaf = 'x' and doc_id > 100)")
    supply = shares(docs.selectExpr("top", "leaf", "size as tokens", "1 as copies"), "top", "leaf")
    got = shares(mixed(docs, 16_000, max_epochs=1), "top", "leaf")
    assert got["a", "x"] == supply["a", "x"]
    assert abs(sum(n for k, n in got.items() if k[0] == "a") - 8_000) < 100
    assert abs(sum(n for k, n in got.items() if k[0] == "b") - 8_000) < 100


def test_epochs_repeat_whole_sources_and_are_reproducible(spark):
    docs = documents(spark, 400)
    total = 2.5 * docs.agg(F.sum("size")).first()[0]
    out = mixed(docs, total, max_epochs=4)
    again = mixed(docs, total, max_epochs=4)
    assert sorted(out.collect(), key=str) == sorted(again.collect(), key=str)
    assert out.columns == [*docs.columns, "tokens", "copies"]
    assert {r.copies for r in out.collect()} <= {1, 2, 3, 4} and out.count() == 400


def test_repeated_keys_empty_tables_and_texts_without_tokens(spark):
    docs = documents(spark, 50)
    twice = docs.unionAll(docs)
    assert all(r["count"] == 2 for r in mixed(twice, 0.5).groupBy("doc_id").count().collect())
    assert mixed(docs.where("false"), 0.5).count() == 0
    assert mixed(docs.withColumn("size", F.lit(0).cast("long")), 0.5).count() == 0


def test_word_count(spark):
    df = spark.createDataFrame([("a b",), (" \n a\t\tb\r\nc ",), ("",), (None,), ("  ",)], "t string")
    assert [r[0] for r in df.select(mixing.word_count(F.col("t"))).collect()] == [2, 3, 0, 0, 0]


def test_mixture_of_documents_is_measured_in_tokens(spark, scratch_dir):
    # made-up texts: German words have several tokens each, and one text has no white space
    texts = {"en": "the time of the day " * 4, "de": "Überraschungsgäste Straßenbahnhaltestelle " * 4}
    data = [(i, lang, "source-0", texts[lang]) for i, lang in enumerate(["en", "de"] * 300)] + [(600, "en", "source-0", "ab1" * 50)]
    spark.createDataFrame(data, "doc_id long, lang string, source string, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = {i: len(library.encode(text, add_special_tokens=False)) for i, _, _, text in data}
    out = queries.source_mixture(spark, scratch_dir)
    assert out.columns == ["doc_id", "lang", "source", "tokens", "copies"]
    assert all(r.tokens == size[r.doc_id] for r in out.collect())
    got = shares(out, "lang")
    assert abs(got["en",] / got["de",] - 5 / 2) < 0.05


def test_mixture_of_documents_keeps_the_volume(spark, scratch_dir):
    data = [(i, ("en", "de", "fr")[i % 3], f"source-{i % 8}", "one two three " * (i % 5 + 1)) for i in range(2400)]
    spark.createDataFrame(data, "doc_id long, lang string, source string, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    everything = queries.with_tokens(queries.table(spark, scratch_dir, "documents")).agg(F.sum("tokens")).first()[0]
    taken = queries.source_mixture(spark, scratch_dir).agg(F.sum(F.col("tokens") * F.col("copies"))).first()[0]
    assert 0.98 * everything <= taken <= 1.001 * everything
