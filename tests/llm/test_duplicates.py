"""Near-duplicates and repeated text against brute force, on made-up rows."""

import random
import re
from collections import Counter

import numpy as np

from kindred.llm import embedding_duplicates, near_duplicates, repeated_bytes, repeated_passages


def texts():
    """Copies with a few edits, a passage that many texts share, repeats inside a text, and odd rows."""
    rng = random.Random(8)
    word = lambda: rng.choice("ka lo mi ra tu").strip() + str(rng.randrange(400))
    passage = [word() for _ in range(90)]
    out = [None, "", " \n", "one", "ONE", "a b c", "a  b\tc", "é" * 500, "Ha " * 400, "x" * 900]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(30, 200))]
        out.append(" ".join(base))
        for edits in (0, 1, 2, 5):
            copy = list(base)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = word()
            out.append(" ".join(copy))
        out.append(" ".join(base[:20] + passage + base[20:]))
    return out


def documents(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(4)


def roots(n, pairs):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicate_classes_equal_brute_force(spark):
    rows, sets = texts(), []
    for text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower() if (text or "").isascii() else text)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    pairs = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = roots(len(rows), pairs)
    got = near_duplicates.near_duplicate_classes(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in range(len(rows))}
    assert len(pairs) > 50


def test_repeated_passages_equal_brute_force(spark):
    rows, seen, want = texts(), set(), {}
    for i, text in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = repeated_passages.remove_repeated(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want


def test_repeated_bytes_equal_brute_force(spark):
    rows = texts()
    data = [(t or "").encode() for t in rows]
    counts, want = Counter(d[at : at + 400] for d in data for at in range(len(d) - 399)), {}
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for at in range(len(d) - 399):
            if counts[d[at : at + 400]] > 1:
                gone[at : at + 400] = True
        spans = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        want[i] = (len(d), int(gone.sum()), spans, bytes(np.frombuffer(d, np.uint8)[~gone]))
    got = repeated_bytes.remove_repeated_bytes(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_near_duplicate_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 8))
    vectors = np.concatenate([base, base + rng.normal(size=base.shape) * 0.25, base[:20]])
    labels = [int(x) for x in rng.integers(0, 2, len(vectors))]
    data = [(i, [float(x) for x in v], labels[i]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0]]
    data += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, data[0][1], None)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(linked, False)
    want = roots(len(vectors), list(zip(*np.nonzero(linked))))
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates.near_duplicate_vectors(df).collect()}
    assert all(got[i] == (linked[i].sum(), want[i], want[i] == i) for i in range(len(vectors)))
    assert all(got[i] == (0, i, True) for i in [*range(1000, 1000 + len(odd)), 2000])


def test_empty_tables(spark):
    empty = documents(spark, ["x"]).where("false")
    assert near_duplicates.near_duplicate_classes(empty).count() == 0
    assert repeated_passages.remove_repeated(empty).count() == 0
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0


def test_a_hash_in_all_texts_is_not_compared_in_one_place(spark):
    """The line that all texts share is spread over many keys, and still found everywhere."""
    line = " ".join(f"w{i}" for i in range(30))
    docs = documents(spark, [f"{line} own{i} {'x' * i}" for i in range(2000)]).withColumnRenamed("doc_id", "id")
    hashes = repeated_passages.hashed(docs, 20)
    assert hashes.groupBy("hash", "spread").count().agg({"count": "max"}).first()[0] < 100
    assert repeated_passages.occurring_twice(hashes).count() == 2000
    got = repeated_passages.remove_repeated(docs, "id")
    assert {(r.id == 0, r.n_removed) for r in got.collect()} == {(True, 0), (False, 30)}
