"""The whole way from documents to token ids on small tables. All texts are made up for the tests."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tokens string, copies double, epoch int, kept_id string, doc string"
WORDS = "river stone paper window garden letter winter summer coffee market teacher village bridge engine story number".split()


def folder(spark, path, docs, labels):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def document(rng, doc_id, text, lang="en", source="src3"):
    return (doc_id, text, lang, source, len(text or ""), f"own {doc_id}", 0.5, 7, None, "own")


def test_stages_keep_columns_and_clean_documents(spark, scratch_dir):
    rng = random.Random(11)
    texts = [" ".join(rng.choices(WORDS, k=40)) for _ in range(120)]
    toxic = [t + " you stupid filthy idiot" for t in (" ".join(rng.choices(WORDS, k=12)) for _ in range(60))]
    docs = [document(rng, i, t, rng.choice(["en", "de", None]), rng.choice(["src0", "src1", None])) for i, t in enumerate(texts + toxic)]
    docs += [document(rng, 500, texts[0]), document(rng, 501, "Write to jane@example.org " + texts[1][:80]), document(rng, 502, None), document(rng, 503, ""),
             document(rng, 3, texts[3]), document(rng, None, "a text without an id")]
    path = folder(spark, f"{scratch_dir}/tables", docs, [(i, 1, int(i >= 120)) for i in range(180)])
    current = spark.read.parquet(f"{path}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = current.schema
        current = corpus_pipeline.saved(stage(spark, current, path), "test")
        seen[name] = current.collect()
        if name != "token ids":
            assert current.schema.simpleString() == columns.simpleString(), name
            assert all(r["tokens"] == f"own {r['doc_id']}" and r["copies"] == 0.5 and r["epoch"] == 7 for r in seen[name])
    after = {name: {r["doc_id"] for r in rows} for name, rows in seen.items()}
    assert not after["toxicity"] & set(range(120, 180)) and after["toxicity"] >= {*range(120), 502, 503, None}
    assert after["near duplicates"] == after["toxicity"] - {500}
    assert sum(r["doc_id"] == 3 for r in seen["near duplicates"]) == 1
    assert "[email]" in next(r["text"] for r in seen["personal data"] if r["doc_id"] == 501)
    assert all(r["round_trip"] and r["n_tokens"] == len(r["ids"]) > 0 for r in seen["token ids"])


def test_no_documents(spark, scratch_dir):
    assert corpus_pipeline.run(spark, folder(spark, f"{scratch_dir}/tables", [], [])).count() == 0
