"""Tokens of two vocabularies side by side, and benchmark items in texts. All texts are made up for the tests."""

import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from kindred.llm import alignment, decontamination

ODD_TEXTS = [None, "", " ", "a", "  two  spaces ", "tab\tand\nlines \n ", "<|endoftext|> </s> <s><unk>", "Ünïcödé 漢字 \U0001f3f3️ 12345", "\x00\x1c\x85 x",
             "▁literal", "x" * 3000, "　wide space", "aaa aaaa aaaaa", "don't  we'll", "Ein Haus. Ein Haus! " * 50, "a   b c \x1f d"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts, path_a, path_b):
    """Numbers of each text from whole encodings and a comparison of all byte ranges."""
    a, b = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(sorted(set(range(256)) - set(printable)))}
    links, made, counts = [], [], Counter()
    for text in texts:
        found, groups = [], []
        if text:
            data, spans = (" " + text).encode(), []
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            parts = ([bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
                     [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
            if all(b"".join(p) == data for p in parts):
                for own, part in zip(ids, parts):
                    ends = [sum(map(len, part[: i + 1])) for i in range(len(part))]
                    spans.append([(e - len(p), e, i) for e, p, i in zip(ends, part, own)])
                found = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
                start = 0
                for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
                    groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in spans))
                    start = end
        counts.update(found)
        links.append(found)
        made.append((len(ids[0]), len(ids[1]), len(groups), len(found), ";".join(groups)) if groups else (0, 0, 0, 0, ""))
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return [(*m, sum(counts[p] == highest[p[1]] for p in f), sum(counts[p] for p in f)) for m, f in zip(made, links)], counts


@pytest.mark.parametrize("common", [0, 20, 1 << 19])
def test_alignment_equals_comparing_all_byte_ranges(spark, paths, common):
    rng = random.Random(8)
    words = ["the", "Haus", "naïve", "aaa", "12,5", "tokenization", "(see", "\n", "", "Straße", "x=y;", "été", "漢"]
    texts = ODD_TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    docs = spark.createDataFrame([(i // 2, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, codes string")
    aligned, pairs = alignment.with_counts(alignment.align(docs, *paths), *paths, common=common)
    want, counts = plain_alignment(texts, *paths)
    got = [(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in aligned.collect()]
    assert sorted(got) == sorted((i // 2, *w) for i, w in enumerate(want))
    assert {(r.a, r.b): r.n for r in pairs.collect()} == counts


def test_alignment_of_no_texts(spark, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned, pairs = alignment.with_counts(alignment.align(docs, *paths), *paths)
    assert aligned.count() == 0 and pairs.count() == 0


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlap(text, items, size):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        for n in [min(size, len(own))] if own else []:
            grams = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)}
            at = [i for i in range(len(words) - n + 1) if tuple(words[i : i + n]) in grams]
            hit.update(i + k for i in at for k in range(n))
            found.update([str(item_id)] if at and item_id is not None else [])
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("broadcast_bytes", [40, decontamination.BROADCAST_BYTES])
def test_overlap_equals_a_plain_search(spark, broadcast_bytes):
    rng = random.Random(2)
    text = lambda n: rng.choice([" ", ", ", ".\n"]).join(rng.choices(["Der", "der", "Été", "7", "longestwordofall", "b", "漢字"], k=n))
    items = [(i if i % 7 else None, text(rng.randint(1, 9))) for i in range(12)] + [(3, "der b"), (90, ""), (91, None), (92, "?!")]
    texts = [None, "", " ?", "der", *[text(rng.randint(1, 60)) for _ in range(80)], "b " * 5000]
    docs = spark.createDataFrame([(i // 2, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, overlap string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_overlap(docs, benchmark, ngram=4, broadcast_bytes=broadcast_bytes).collect()
    want = [(i // 2, *plain_overlap(t, items, 4)) for i, t in enumerate(texts)]
    assert sorted((r.doc_id, r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) for r in got) == sorted(want)
    assert any(w[2] for w in want) and any(w[1] and not w[2] for w in want)


def test_benchmark_passages_are_cut_and_whole_items_go(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([
        (1, f"Été before. {item.upper()}! And a long end of other words that no item has in it", 5), (2, item, 5), (3, None, 5), (4, "one two three", None)],
        "doc_id long, text string, items int")
    left = decontamination.remove_benchmark(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == [
        (1, "Été before. ! And a long end of other words that no item has in it", 5), (3, None, 5), (4, "one two three", None)]


def test_without_benchmark_or_texts(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_overlap(docs, none).first().overlap.n_hit == 0
    assert decontamination.benchmark_overlap(none.withColumnRenamed("item_id", "doc_id"), none).count() == 0
    assert decontamination.remove_benchmark(docs, none).count() == 1
