"""Quality rules as a short-circuit cascade.

Rules are cheap or costly and reject many or few texts. Each task applies every
rule to the first texts of its partition, measures the time and the rejections,
and from then on asks the rules in descending order of rejections per second.
Once half of a step's texts are rejected, later rules see only the others. The order changes only the cost:
a text is kept when no rule rejects it, whatever the order, so a task that runs
again gives the same rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kindred.llm.flat import STEP_BYTES, Texts, covered, mixed, repeated, steps

#: Texts of a partition on which a task estimates cost and selectivity.
SAMPLE_TEXTS = 256
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER, LOWER = np.zeros(256, bool), np.zeros(256, bool)
UPPER[65:91] = LOWER[97:123] = True


class Measured(Texts):
    """Texts with the counts that quality rules use."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        self.strings = texts
        self._known: dict[str, np.ndarray] = {}

    def count(self, measure: str) -> np.ndarray:
        """A count by name, made once."""
        if measure not in self._known:
            self._known[measure] = getattr(self, measure)()
        return self._known[measure]

    def word_chars(self) -> np.ndarray:
        """Code points outside white space."""
        return self.per_text(~self.separators[self.data] & ((self.data & 0xC0) != 0x80))

    def n_symbols(self) -> np.ndarray:
        return self.per_text(SYMBOLS[self.data])

    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        found = np.zeros(len(self), np.int64)
        for i, text in enumerate(self.strings.to_pylist()):
            if text and "\n" in text:
                lines = [line for line in text.split("\n") if line.strip("\t\n\x0b\x0c\r ")]
                found[i] = len(lines) - len(set(lines))
        return found

    def n_repeat_words(self, window: int = 5) -> np.ndarray:
        """Words inside a run of ``window`` words that occurs twice or more in their text."""
        first, h = self.windows(window)
        own = mixed(h + self.text_of_word[first].astype(np.uint64))
        inside = covered(first[repeated(own)], window, len(self.starts))
        return np.bincount(self.text_of_word[inside], minlength=len(self))


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells for each text of a ``Measured`` whether the rule rejects it."""

    name: str
    rejects: Callable[[Measured], np.ndarray]


def few_words(t: Measured) -> np.ndarray:
    return t.n_words < 10


def many_symbols(t: Measured) -> np.ndarray:
    """Symbols make up a tenth of the characters: markup debris and tables."""
    return 10 * t.count("n_symbols") > t.count("word_chars")


def repeated_words(t: Measured) -> np.ndarray:
    return 100 * t.count("n_repeat_words") > 20 * t.n_words


def repeated_lines(t: Measured) -> np.ndarray:
    """A third of the lines repeat an earlier one."""
    lines = 1 + t.per_text(t.data == 10)
    return 3 * t.count("n_dup_lines") > lines


def shouting(t: Measured) -> np.ndarray:
    """More capitals than small letters among the ASCII letters."""
    return t.per_text(UPPER[t.data]) > np.maximum(20, t.per_text(LOWER[t.data]))


BASE_RULES = (Rule("few_words", few_words), Rule("repeated_words", repeated_words))
RULES = (*BASE_RULES, Rule("many_symbols", many_symbols), Rule("repeated_lines", repeated_lines), Rule("shouting", shouting))
MEASURES = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Cascade:
    """Applies rules to parts of a partition in the order that its first texts suggest."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = list(rules)
        self.seen, self.seconds, self.rejected = 0, dict.fromkeys(self.rules, 0.0), dict.fromkeys(self.rules, 0)

    def keeps(self, texts: Measured) -> np.ndarray:
        """Which texts no rule rejects."""
        kept, part, at = np.ones(len(texts), bool), texts, np.arange(len(texts))
        sampling = self.seen < SAMPLE_TEXTS
        for rule in self.rules:
            if not sampling and 2 * kept[at].sum() < len(at):
                at = np.flatnonzero(kept)
                part = Measured(texts.strings.take(pa.array(at)))
            if not len(at):
                break
            began = time.perf_counter()
            bad = rule.rejects(part)
            if sampling:
                self.seconds[rule] += time.perf_counter() - began
                self.rejected[rule] += int(bad.sum())
            kept[at[bad]] = False
        self.seen += len(texts)
        if sampling and self.seen >= SAMPLE_TEXTS:
            self.rules.sort(key=lambda r: -self.rejected[r] / max(self.seconds[r], 1e-9))
        return kept


def apply_rules(
    docs: DataFrame, text_col: str = "text", rules: Iterable[Rule] = RULES, measures: Iterable[str] = MEASURES,
    id_cols: Iterable[str] = ("doc_id",),
) -> DataFrame:
    """``id_cols``, ``n_words``, the ``measures`` and ``kept`` for each document.

    ``kept`` is false when any rule rejects the text. A NULL or empty text has no
    words. Every row gets its own result, repeated rows and ids included; an empty
    table gives an empty result. ``measures`` are counted for all texts, rejected
    ones too; leave them out where only the verdict matters.
    """
    rules, measures, id_cols = tuple(rules), tuple(measures), list(id_cols)
    counts = ["n_words", *measures]
    schema = T.StructType([docs.schema[c] for c in id_cols]
                          + [T.StructField(c, T.LongType()) for c in counts] + [T.StructField("kept", T.BooleanType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules)
        for batch in batches:
            for part in steps(batch, "_text", STEP_BYTES):
                texts = Measured(part["_text"])
                kept = cascade.keeps(texts)
                values = [texts.n_words, *(texts.count(m) for m in measures)]
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in id_cols), *(pa.array(v, pa.int64()) for v in values), pa.array(kept)],
                    names=[*id_cols, *counts, "kept"])

    return docs.select(*id_cols, docs[text_col].alias("_text")).mapInArrow(judge, schema)
