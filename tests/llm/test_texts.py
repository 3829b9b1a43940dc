"""Quality rules, personal data, toxicity, token counts and byte-level BPE on small rows.

All texts here, with their addresses, numbers and insults, are made up for the tests.
"""

import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kindred.llm import bpe, flat, pii, quality, token_counts, toxicity

ODD_TEXTS = [None, "", " ", "\n\n", "a", "one two  three", "x" * 5000, "ä ö\tü\r\nß", "a b c d e f g " * 300,
             " \n lead and trail \n ", "tab\t tab", "<|endoftext|> in <|endoftext|>", "Ünïcödé 漢字 \U0001f3f3️ 12345", "\x00\x1c\x85"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_match_a_plain_count(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + ["\n".join(" ".join(rng.choices("ab# cd ef% gh".split(), k=rng.randint(0, 9))) for _ in range(12)) for _ in range(40)]
    for row in quality.apply_rules(rows(spark, texts)).collect():
        text, words = texts[row.doc_id] or "", words_of(texts[row.doc_id])
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(inside)
        if len(words) < 10 or 100 * len(inside) > 20 * len(words):
            assert not row.kept


def test_rule_order_does_not_change_the_verdict(spark):
    texts = pa.array([" ".join(["word%d" % (i * j % 97) for j in range(i % 40)]) for i in range(900)])
    verdicts = []
    for rules in (quality.RULES, quality.RULES[::-1]):
        cascade = quality.Cascade(rules)
        verdicts.append([k for at in range(0, 900, 100) for k in cascade.keeps(quality.Measured(texts.slice(at, 100)))])
        assert cascade.seen == 900
    assert verdicts[0] == verdicts[1] and any(verdicts[0]) and not all(verdicts[0])


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.sub(r"\D", "", m[0])][::-1]
        if 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub(r"\D", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_anchored_spans_equal_a_full_pattern_search():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices("a@.1234+ -(x%:/", k=rng.randint(1, 60)))
        assert [s for s in pii.find_spans(text) if s[1] < 4] == plain_spans(text), text


def test_every_valid_iban_is_found():
    # published example numbers, not real accounts
    de, gb, be = "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "BE68 5390 0754 7034"
    for text, want in [
        (f"IBAN: {de}, {gb}", [de, gb]), (f"IBAN {'of the account holder ' * 5}{be}.", [be]), (f"pay to {gb} today", [gb]),
        (f"{be} {de} {be} ANTWERP", [be, de, be]), (f"IBAN{gb}", [gb]), (f"AB12 {de}", [de]),
        (f"IBAN: {de[:-1]}1, X{gb}, {gb}x", []),
    ]:
        assert [text[start:end] for start, kind, end in pii.find_spans(text) if pii.KINDS[kind] == "iban"] == want, text
    assert pii.masked(f"IBAN: {de}, {gb}") == "IBAN: [iban], [iban]"


def test_masking_keeps_rows_and_columns(spark):
    texts = ["mail ann.b@example.org or +1 (555) 010-4477", None, "", "card 4111 1111 1111 1111, host 10.0.0.1", 'token = "0123456789abcdef0123"']
    docs = rows(spark, texts).withColumn("spans", F.lit(1))
    out = pii.mask(docs)
    assert out.columns == docs.columns
    assert [r.text for r in out.orderBy("doc_id").collect()] == ["mail [email] or [phone]", None, "", "card [card], host [ip]", 'token = "[secret]"']


def test_bpe_equals_the_library_and_decodes_back(spark):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choices("ab  \n't1é漢.", k=40)) for _ in range(300)]
    encoded = rows(spark, texts).withColumn("ids", bpe.encode(F.col("text"), path)).withColumn("back", bpe.decode(F.col("ids"), path))
    for row in encoded.collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.back == library.decode(want, skip_special_tokens=False)


def test_library_ids_equal_the_vocabulary_for_long_runs(spark):
    path = vocabulary("byte_bpe_50k.json")
    encoding, own = bpe.library_encoding(path)[0], bpe.ByteBpe(path)
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a", " ", "  ", "\n", "'ll", "7", "漢", ".", "\x85", "\x1c", "<|endoftext|>"], k=12)) for _ in range(2000)]
    for text in [*texts, " " * 300_000 + "a b", "x\n" + "\n " * 150_000 + "é", " " * 300_000, "7" * 300_000]:
        assert bpe.library_ids(encoding, text) == own.encode(text)
    counted = rows(spark, ODD_TEXTS).select(bpe.count(F.col("text"), path).alias("n")).collect()
    assert [r.n for r in counted] == [len(own.encode(t or "")) for t in ODD_TEXTS]


def test_bytes_cut_inside_a_character_decode_to_replacement(spark):
    path = vocabulary("byte_bpe_50k.json")
    ids = Tokenizer.from_file(path).encode("漢", add_special_tokens=False).ids
    df = spark.createDataFrame([(ids[:1],), (None,)], "ids array<int>")
    assert [r[0] for r in df.select(bpe.decode(F.col("ids"), path)).collect()] == ["�", ""]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_spliced_counts_equal_a_whole_encoding(name):
    tokenizer = token_counts.load(vocabulary(name))
    rng = random.Random(4)
    texts = ["".join(rng.choices(["the ", "Überraschung", "\n", "  ", "1234", "don't ", "..", "xyzzy", "<|endoftext|>"], k=n)) for n in (3, 50, 400, 900)]
    texts += ["z" * 3000 + " end", "a" * 700, " " * 900 + "x", "ab " * 400]
    for text in texts:
        for chunk, overlap in ((100, 20), (333, 7)):
            assert token_counts.count_tokens(tokenizer, text, chunk, overlap) == len(tokenizer.encode(text, add_special_tokens=False))


def test_a_text_without_white_space_is_read_a_few_times_only():
    class Counting:
        """A tokenizer that keeps how many characters it was given."""

        def __init__(self):
            self.inner, self.read = token_counts.load(vocabulary("word_bpe_49k.json")), 0

        def encode(self, text, **options):
            self.read += len(text)
            return self.inner.encode(text, **options)

    tokenizer, text = Counting(), "".join(random.Random(6).choices("漢字仮名交じり文", k=60_000))
    assert token_counts.count_tokens(tokenizer, text, 1000, 50) == len(tokenizer.inner.encode(text, add_special_tokens=False))
    assert tokenizer.read < 5 * len(text)


def test_token_counts_of_odd_texts(spark):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in rows(spark, ODD_TEXTS + ["lorem ipsum " * 9000]).withColumn("n", token_counts.token_count(F.col("text"), path)).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False))


def test_toxicity_separates_unseen_texts(spark):
    rng = random.Random(6)
    calm, rude = [f"word{i}" for i in range(60)], ["dunce", "nitwit", "oaf"]

    def made(toxic):
        return " ".join(rng.choices(calm, k=40) + (rng.choices(rude, k=2) if toxic else []))

    data = [(i, made(i % 5 == 0), int(i % 5 == 0)) for i in range(800)] + [(900, None, 0), (901, "", 0), (902, "x", None)]
    df = spark.createDataFrame(data, "doc_id long, text string, label int")
    model = toxicity.fit(df.where("doc_id < 600 or doc_id > 899"))
    scores = {r.doc_id: r.s for r in df.where("doc_id >= 600").withColumn("s", toxicity.score(F.col("text"), model)).collect()}
    assert all((s >= 0.7) == (i % 5 == 0) for i, s in scores.items() if i < 900)
    assert scores[900] == scores[901] < 0.5


def test_toxicity_without_two_labels_scores_zero(spark):
    df = spark.createDataFrame([("a b", 0), ("c", None)], "text string, label int")
    model = toxicity.fit(df)
    assert df.select(toxicity.score(F.col("text"), model).alias("s")).agg(F.max("s")).first()[0] < 1e-6


def test_empty_tables(spark):
    empty = rows(spark, ["x"]).where("false")
    assert quality.apply_rules(empty).count() == 0
    assert pii.mask(empty).count() == 0
    assert empty.select(token_counts.token_count(F.col("text"), vocabulary("word_bpe_49k.json"))).count() == 0


def test_steps_cover_every_row():
    batch = pa.RecordBatch.from_arrays([pa.array(["a" * 10, None, "b" * 100, "", "c"])], names=["t"])
    assert [len(p) for p in flat.steps(batch, "t", 12)] == [2, 1, 2]
