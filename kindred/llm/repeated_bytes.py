"""Removal of long byte strings that occur more than once in a corpus.

Every window of bytes is owned by the smallest hash of a short gram inside it, so equal
windows have equal owners. Owners that occur only once are dropped at the cost of a few
numbers per text. Around the others the text itself is gathered by owner and cut into
phrases at places that only the bytes around them decide. The suffixes of the phrases are
put in order: equal windows lie in suffixes that share a long beginning and so stand
together, and only windows in such suffixes are compared. What is removed goes back to
the texts as runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.flat import ODD, mixed, repeated, steps, text_buffers
from kindred.llm.mixing import saved
from kindred.llm.repeated_passages import LAST_ID, beyond, distinct_in_text, later, occurring_twice
from kindred.llm.suffixes import suffix_order

#: Bytes of a string that must not occur twice, and of the grams that own it.
LENGTH, GRAM = 400, 32
#: Owned stretches of text that are compared in one task.
GATHERED = 4000
#: A phrase begins at the smallest hash of eight bytes among this many.
PHRASE = 64
#: Places in a text are kept in the low bits of a hash.
PLACE = np.uint64((1 << 28) - 1)


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one integer; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(GRAM, np.uint8)])
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view("<u8").ravel()


def run_hashes(data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """A hash of the runs of eight bytes from each start to before each end that does not depend on where they stand."""
    whole = mixed(eights(data)[: len(data) - 7] * ODD[0])
    base = int(ODD[1])
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(whole), base, np.uint64)]))
    inverse = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(whole), pow(base, -1, 1 << 64), np.uint64)]))
    total = np.concatenate([[np.uint64(0)], np.cumsum(whole * powers[:-1])])
    return mixed((total[ends] - total[starts]) * inverse[starts])


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` bytes."""
    n = len(data) - length + 1
    return run_hashes(data, slice(0, n), slice(length - 7, length - 7 + n)) if n > 0 else np.zeros(0, np.uint64)


def smallest(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The first of the runs of ``span`` hashes that have their smallest hash at the same place, and that place.

    Of equal hashes the first counts, so equal runs have it at the same distance.
    """
    least, width = (hashes & ~PLACE) | (np.arange(len(hashes), dtype=np.uint64) & PLACE), 1
    n = len(hashes) - span + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:n], least[span - width : span - width + n])
    low = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return low, low + ((least[low] & PLACE).astype(np.int64) - low) % (1 << 28)


def owners(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each owner in a text, and the first and last window start that it owns."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    part = eights(data)
    grams = mixed(sum(part[8 * i : 8 * i + len(data) - GRAM + 1] * ODD[i] for i in range(4)))
    low, own = smallest(grams, length - GRAM + 1)
    return grams[own], low, np.concatenate([low[1:], [n]]) - 1


def per_text(part: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    offsets, data = text_buffers(part["text"])
    for i in range(len(part)):
        yield i, data[offsets[i] : offsets[i + 1]]


def owner_hashes(texts: DataFrame, length: int) -> DataFrame:
    """``(hash, id, spread)`` of the owners in each text; twice if the text repeats one. See ``beyond`` for ``spread``."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                found = [(h, np.full(len(h), i)) for i, data in per_text(part) if len(h := owners(data, length)[0])]
                if found:
                    h, text = (np.concatenate(c) for c in zip(*found))
                    at = distinct_in_text(h, text, 2)
                    yield pa.RecordBatch.from_arrays([pa.array(h[at].view(np.int64)), part["id"].take(pa.array(text[at])), beyond(h[at], text[at], 2)],
                                                     names=["hash", "id", "spread"])

    return texts.mapInArrow(made, "hash long, id long, spread int")


def stretches(texts: DataFrame, length: int) -> DataFrame:
    """``(hash, id, start, bytes)``: what the owners listed in ``seen`` own, where it holds a window for the first time in its text."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                rows = []
                for i, data in per_text(part):
                    h, low, high = owners(data, length)
                    new = np.zeros(max(0, len(data) - length + 1), np.int64)
                    new[np.unique(window_hashes(data, length), return_index=True)[1]] = 1
                    fresh = np.add.reduceat(new, low) > 0 if len(low) else np.zeros(0, bool)
                    seen = part["seen"][i].values.to_numpy().view(np.uint64)
                    for j in np.flatnonzero(fresh & np.isin(h, seen)).tolist():
                        rows.append((h[j].astype(np.int64), i, low[j], data[low[j] : high[j] + length].tobytes()))
                if rows:
                    h, text, low, data = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.array(h)), part["id"].take(pa.array(text)), pa.array(np.array(low, np.int32)), pa.array(data, pa.binary())],
                        names=["hash", "id", "start", "bytes"])

    return texts.select("id", "text", "seen").mapInArrow(made, "hash long, id long, start int, bytes binary")


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values begin and end."""
    change = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return change[::2], change[1::2]


def sharing(symbols: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
    """Which suffixes share their first phrases, of ``least`` bytes together, with another suffix."""
    order, found = suffix_order(symbols), np.zeros(len(symbols), bool)
    one, other, shared, step = order[:-1], order[1:], np.zeros(max(0, len(order) - 1), np.int64), 0
    while len(one):
        enough = shared >= least
        found[one[enough]] = found[other[enough]] = True
        go_on = np.flatnonzero(~enough & (np.maximum(one, other) + step < len(symbols)))
        go_on = go_on[symbols[one[go_on] + step] == symbols[other[go_on] + step]]
        one, other = one[go_on], other[go_on]
        shared, step = shared[go_on] + sizes[one + step], step + 1
    return found


def windows_found_twice(data: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """Those of the given window starts whose bytes another of them has too.

    The first phrase that begins in a window and all phrases up to near its end depend
    on its bytes only, so equal windows have suffixes that share them.
    """
    width = min(PHRASE, length // 4)
    low, starts = smallest(mixed(eights(data)[: len(data) - 7] * ODD[2]), width)
    sizes = np.diff(np.append(starts, len(data) - 7))
    phrases = run_hashes(data, starts, starts + sizes)
    shared = sharing(np.unique(phrases, return_inverse=True)[1], sizes, length - 2 * width - 6)
    windows = windows[shared[np.searchsorted(low, windows, "right") - 1]]
    return windows[repeated(window_hashes(data, length)[windows])]


def repeated_runs(strings: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(string, start, end)``: runs of window starts whose bytes occur elsewhere in the strings.

    Equal strings are looked at once.
    """
    strings = strings.dictionary_encode()
    which = strings.indices.to_numpy()
    offsets, data = text_buffers(strings.dictionary)
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) >= length
    flags = room & np.repeat(np.bincount(which) > 1, np.diff(offsets))
    flags[windows_found_twice(data, np.flatnonzero(room), length)] = True
    low, high = runs(flags)
    first = np.searchsorted(low, offsets)
    count = np.diff(first)[which]
    string = np.repeat(np.arange(len(which)), count)
    run = np.arange(len(string)) + np.repeat(first[which] - np.cumsum(count) + count, count)
    begin = offsets[which[string]]
    return string, low[run] - begin, high[run] - begin


def without_strings(texts: DataFrame, length: int) -> DataFrame:
    """Texts without the strings that begin in the runs ``found`` or occur twice in their text."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                rows = []
                for i, data in per_text(part):
                    starts = repeated(window_hashes(data, length))
                    for run in part["found"][i].as_py() or ():
                        starts[run["start"] : run["end"]] = True
                    gone = np.zeros(len(data), bool)
                    for low, high in zip(*runs(starts)):
                        gone[low : high + length - 1] = True
                    rows.append((len(data), int(gone.sum()), len(runs(gone)[0]), data[~gone].tobytes()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part["id"], *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.select("id", "text", "found").mapInArrow(made, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)``: each text without strings of ``length`` bytes that occur elsewhere.

    Texts are UTF-8 bytes and matches never cross texts. A string that occurs twice is
    removed at both places, as it stands in the input; ``kept`` holds the other bytes,
    ``n_spans`` counts the gaps. NULL and shorter texts lose nothing. Rows that repeat
    an id lose what any of them loses.
    """
    texts = docs.select(later(docs[id_col]).alias("id"), docs[text_col].alias("text"))
    seen = saved(occurring_twice(owner_hashes(texts, length)), "repeated_bytes/owners")
    tasks = 1 + (seen.agg(F.sum(F.size("seen"))).first()[0] or 0) // GATHERED

    def compare(table: pa.Table) -> pa.Table:
        string, low, high = repeated_runs(pa.concat_arrays(table["bytes"].cast(pa.binary()).chunks), length)
        start = table["start"].to_numpy()[string]
        return pa.table({"id": table["id"].to_numpy()[string], "start": (start + low).astype("i4"), "end": (start + high).astype("i4")})

    gathered = stretches(texts.join(seen, texts["id"] == seen["of"]), length).withColumn("task", F.pmod("hash", F.lit(tasks)))
    found = gathered.groupBy("task").applyInArrow(compare, "id long, start int, end int")
    found = found.groupBy(F.col("id").alias("of")).agg(F.collect_list(F.struct("start", "end")).alias("found"))
    cut = without_strings(texts.join(found, texts["id"] == found["of"], "left"), length)
    return cut.withColumn("id", F.nullif("id", F.lit(LAST_ID))).withColumnRenamed("id", id_col)
