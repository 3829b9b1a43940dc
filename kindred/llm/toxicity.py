"""Toxicity of texts by weak supervision.

Many weak voters, words and word beginnings that are typical of toxic texts, each
vote on a text. Their accuracies are not known; a generative label model estimates
them, together with how far voters repeat each other, from the votes themselves and
from the noisy labels, which are one more voter. Its posterior is the label on which
a linear classifier is trained. The classifier then scores every text.

Voters, label model and classifier are fitted on a bounded sample of labelled rows
(``sample_rows``); everything else runs over all texts. Labels, languages, sources
and ids are never features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.llm.flat import ODD, Texts, mixed, steps
from kindred.llm.mixing import saved

#: Labelled rows at most, on average, on which a model is fitted.
SAMPLE_ROWS = 12_000
#: Features are numbered by their hash below this.
FEATURES = 1 << 22
#: Beginnings of words, in bytes, that are features beside whole words.
BEGINNINGS = (4, 5, 6, 7, 8)
#: From this share of a text's words on, a feature counts as frequent in it.
DENSE = 0.005
#: Log likelihood that a voter must explain, and how many voters there are at most.
LEAST_GAIN, MAX_VOTERS = 10.0, 512
#: Toxic texts that a voter must fire on.
LEAST_TEXTS = 3
#: Share of toxic texts among those with a feature that makes it a voter of its own.
PURE = 0.95

NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def lower(data: np.ndarray) -> np.ndarray:
    """Small letters for the capitals of ASCII and Latin-1 in UTF-8."""
    out = data.copy()
    out[(data >= 65) & (data <= 90)] += 32
    after = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    out[after] += 32
    return out


class Words(Texts):
    """Texts as runs of small letters."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts, separators=NOT_LETTERS)
        self.data = lower(self.data)

    def features(self) -> Iterator[np.ndarray]:
        """A feature number per word: the word itself, then its beginnings (-1 where it is shorter)."""
        yield (self.hashes % np.uint64(FEATURES)).astype(np.int64)
        lengths = self.ends - self.starts
        eight = self.eight_bytes(self.starts, lengths)
        for size in BEGINNINGS:
            part = eight & np.uint64((1 << 8 * size) - 1)
            number = mixed(part * ODD[1] + np.uint64(size)) % np.uint64(FEATURES)
            yield np.where(lengths >= size, number.astype(np.int64), -1)

    def marks(self, among: np.ndarray | None = None) -> np.ndarray:
        """``text * 2 * FEATURES + mark`` for each mark of each text, ascending and distinct.

        A feature is one mark where it occurs and a second one, higher by FEATURES, where
        it makes up a share of ``DENSE`` of the words. ``among`` limits the features.
        """
        found = []
        for numbers in self.features():
            at = np.flatnonzero(numbers >= 0 if among is None else among[numbers])
            found.append(self.text_of_word[at] * (2 * FEATURES) + numbers[at])
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        dense = counts >= DENSE * self.n_words[keys // (2 * FEATURES)]
        return np.sort(np.concatenate([keys, keys[dense] + FEATURES]))


@dataclass(frozen=True)
class Model:
    """Weights of the features that count, in ascending order of their numbers."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        words = Words(texts)
        total = np.full(len(words), self.bias)
        if len(self.features):
            among = np.zeros(FEATURES + 1, bool)
            among[self.features % FEATURES] = True
            text, mark = np.divmod(words.marks(among), 2 * FEATURES)
            feature = np.minimum(np.searchsorted(self.features, mark), len(self.features) - 1)
            own = self.features[feature] == mark
            text, feature = text[own], feature[own]
            np.add.at(total, text, self.weights[feature])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def feature_sets(docs: DataFrame, text_col: str = "text", label_col: str = "label") -> DataFrame:
    """The label and the distinct marks of each text."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "_text"):
                words = Words(part["_text"])
                keys = words.marks()
                offsets = np.searchsorted(keys, np.arange(len(words) + 1) * (2 * FEATURES)).astype(np.int32)
                values = pa.array((keys % (2 * FEATURES)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part["_label"], pa.ListArray.from_arrays(pa.array(offsets), values)], names=["label", "features"])

    schema = T.StructType([T.StructField("label", T.IntegerType()), T.StructField("features", T.ArrayType(T.IntegerType()))])
    return docs.select(docs[text_col].alias("_text"), docs[label_col].cast("int").alias("_label")).mapInArrow(sets, schema)


def common_marks(toxic: pa.ListArray) -> np.ndarray:
    """Marks of enough toxic texts to become voters, ascending."""
    marks, counts = np.unique(toxic.flatten().to_numpy(), return_counts=True)
    return marks[counts >= LEAST_TEXTS]


def counts_among(sets: DataFrame, marks: np.ndarray) -> np.ndarray:
    """How many of the feature sets hold each of ``marks``."""
    known = sets.sparkSession.sparkContext.broadcast(marks)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value) + 1, np.int64)
        for batch in batches:
            total += np.bincount(places(known.value, batch["features"].flatten().to_numpy()), minlength=len(total))
        at = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["place", "n"])

    found = sets.select("features").mapInArrow(counted, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(marks), np.int64)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return counts


def places(known: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Index of each mark in the ascending ``known``, or its length."""
    at = np.searchsorted(known, marks)
    return np.where(np.append(known, -1)[at] == marks, at, len(known))


def votes_of(sets: DataFrame, voters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which voters fire on each text, and the labels."""
    known = sets.sparkSession.sparkContext.broadcast(voters)

    def fired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["features"].value_lengths().to_numpy()
            at = places(known.value, batch["features"].flatten().to_numpy())
            ends = np.append(0, np.cumsum(at < len(known.value)))[np.append(0, np.cumsum(sizes))]
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(at[at < len(known.value)].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["label"], lists], names=["label", "voters"])

    table = sets.mapInArrow(fired, "label int, voters array<int>").toArrow()
    votes = np.zeros((table.num_rows, len(voters)), np.float64)
    lists = table["voters"]
    rows = np.repeat(np.arange(table.num_rows), np.concatenate([c.value_lengths().to_numpy() for c in lists.chunks]))
    votes[rows, np.concatenate([c.flatten().to_numpy() for c in lists.chunks])] = 1
    return votes, table["label"].to_numpy()


def find_voters(texts: np.ndarray, numbers: np.ndarray, seen: np.ndarray, with0: np.ndarray, n1: int, n0: int) -> np.ndarray:
    """Features that are typical of toxic texts, each for texts that no earlier one speaks for.

    ``texts`` and ``numbers`` are parallel: a toxic text, of ``n1``, and the place of one of its
    features in ``seen``. ``with0`` of the ``n0`` other texts have each feature. Takes the
    feature that explains most log likelihood of the labels, sets the toxic texts that
    have it aside and goes on with the rest. Then adds the frequent features that hardly
    any other text has, which speak for texts without the first ones.
    """
    left, voters = np.ones(n1, bool), []
    order = np.argsort(numbers, kind="stable").astype(np.int32)
    ends = np.cumsum(np.bincount(numbers, minlength=len(seen)))
    while len(voters) < MAX_VOTERS and left.any():
        with1 = np.bincount(numbers[left[texts]], minlength=len(seen))
        share, part = left.sum() / (left.sum() + n0), with1 / np.maximum(1, with1 + with0)
        gain = with1 * np.log(np.maximum(part, 1e-9) / share) + with0 * np.log(np.maximum(1 - part, 1e-9) / (1 - share))
        best = int(np.argmax(np.where((part > share) & (with1 >= LEAST_TEXTS), gain, 0)))
        if gain[best] < LEAST_GAIN or part[best] <= share:
            break
        voters.append(int(seen[best]))
        left[texts[order[ends[best] - np.count_nonzero(numbers == best) : ends[best]]]] = False
    with1 = np.bincount(numbers, minlength=len(seen))
    gain = np.where(with1 >= PURE * (with1 + with0), with1 * np.log((n1 + n0) / n1), 0)
    pure = np.argsort(-gain, kind="stable")[:MAX_VOTERS]
    return np.union1d(np.array(voters, np.int64), seen[pure[gain[pure] >= 2 * LEAST_GAIN]]).astype(np.int64)


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability of each text from its votes and its noisy label.

    Expectation maximisation over the rates at which each voter fires on toxic and on
    other texts. Voters that fire together more than their rates explain share their
    weight: each is divided by the sum of its correlations within the classes. A voter
    that does not fire abstains; one more voter fires where all others abstain.
    """
    votes = np.hstack([votes, votes.sum(axis=1, keepdims=True) == 0])
    both = votes.T @ votes
    posterior = np.clip(labels.astype(float), 0.02, 0.98)
    for _ in range(rounds):
        p, q = posterior, 1 - posterior
        toxic, clean, fired1, fired0 = p.sum(), q.sum(), p @ votes, q @ votes
        rate1, rate0 = (fired1 + 0.5) / (toxic + 1), (fired0 + 0.5) / (clean + 1)
        # products of what the rates leave unexplained, without a second matrix as large as the votes
        mean1, mean0 = (p @ p) * rate1 / 2 + (p @ q) * rate0 - fired1, (q @ q) * rate0 / 2 - fired0
        half = np.outer(rate1, mean1) + np.outer(rate0, mean0)
        rest = both + half + half.T
        spread = np.sqrt(np.maximum(np.diag(rest), 0) + 1e-9)
        together = np.clip(rest / np.outer(spread, spread), 0, 1)
        share = 1 / np.maximum(1, np.where(together > 0.5, together, 0).sum(axis=0))
        fires = np.log(rate1 / rate0) * share
        label1, label0 = (posterior @ labels + 1) / (toxic + 2), ((1 - posterior) @ labels + 1) / (clean + 2)
        said = np.where(labels == 1, np.log(label1 / label0), np.log((1 - label1) / (1 - label0)))
        odds = np.log(toxic / clean) + votes @ fires + np.clip(said, -3, 3)
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - posterior).max() < 1e-4:
            break
        posterior = np.clip(new, 1e-6, 1 - 1e-6)
    return posterior


def linear_classifier(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps; weights and bias."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    w, ridge = np.zeros(x1.shape[1]), np.append(np.full(x.shape[1], penalty), 1e-3)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        step = np.linalg.solve((x1 * (p * (1 - p))[:, None]).T @ x1 + np.diag(ridge), x1.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "label", sample_rows: int = SAMPLE_ROWS,
        key: Column | None = None) -> Model:
    """Fit voters, label model and classifier on about ``sample_rows`` labelled texts at most.

    ``labelled`` has one text and one 0/1 label per row; rows without a label are left
    out. ``key`` decides which rows are sampled, by its hash, and should be unique;
    the default is the text. Without two different labels every text scores 0.
    """
    labelled = labelled.where(labelled[label_col].isNotNull())
    share = min(1.0, sample_rows / max(1, labelled.count()))
    draw = F.pmod(F.xxhash64(key if key is not None else labelled[text_col]), F.lit(1_000_000))
    sets = feature_sets(labelled.where(draw < int(share * 1_000_000)) if share < 1 else labelled, text_col, label_col)
    # the driver only gets the toxic texts' features, the counts of these among the others, and the votes
    sets = saved(sets, "toxicity/features")
    n, n1 = sets.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    if n1 in (0, n):
        return Model(np.zeros(0, np.int64), np.zeros(0), -30.0)
    toxic = pa.concat_arrays(sets.where("label = 1").select("features").toArrow()["features"].chunks)
    seen, values = common_marks(toxic), toxic.flatten().to_numpy()
    numbers, texts = places(seen, values), np.repeat(np.arange(n1, dtype=np.int32), toxic.value_lengths().to_numpy())
    texts, numbers = texts[numbers < len(seen)], numbers[numbers < len(seen)].astype(np.int32)
    voters = find_voters(texts, numbers, seen, counts_among(sets.where("label <> 1"), seen), n1, n - n1)
    if not len(voters):
        return Model(voters, np.zeros(0), float(np.log(n1 / (n - n1))))
    votes, labels = votes_of(sets, voters)
    weights, bias = linear_classifier(votes, label_model(votes, (labels == 1).astype(np.int64)))
    return Model(voters, weights, bias)


def score(text: Column, model: Model) -> Column:
    """Toxicity between 0 and 1 of a text column; a NULL text scores like an empty one."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        parts = steps(pa.RecordBatch.from_arrays([texts], names=["text"]), "text")
        found = [model.score(part["text"]) for part in parts]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return scores(text)
