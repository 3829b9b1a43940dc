"""Do groups of entities differ in their vectors, or only by chance?

The squared distances to the group means are compared with those after the same group
values are dealt anew at random, many times. A deal is a keyed permutation of the entity
numbers: any task can tell the group of any entity in any deal, so nothing is shuffled for it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators.ranking import sequential_index
from kindred.operators.storage import checkpointed

#: Random deals; 1,000 put a share within 0.05 of its true value in 998 of 1,000 runs.
DEALS = 1000
#: Cells that a task takes at once, and cells of one task where there are few or very many.
STEP_CELLS, FEW_CELLS, MANY_CELLS = 128, 5000, 1_000_000
ROUNDS = 5
#: Places are looked up by so many of their leading bits.
BIN_BITS = 14
#: Differences of explained shares below this are rounding.
TIE = 1e-12


def dealt_places(numbers: np.ndarray, n: int, keys: np.ndarray) -> np.ndarray:
    """Place of each of ``numbers`` (below ``n``) in every permutation of 0..n-1: one column per row of ``keys``.

    The number is split in two digits that are mixed in turn; places beyond ``n`` are mixed again.
    """
    side = max(32, int(np.ceil(np.sqrt(n))))

    def mixed(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        high, low = (digit.astype(np.uint32) for digit in np.divmod(places, side))
        for key in keys:
            h = low + key
            for shift, factor in ((15, 0x9E3779B1), (13, 0x85EBCA77), (16, 0xC2B2AE3D)):
                h *= np.uint32(factor)
                h ^= h >> np.uint32(shift)
            step = np.multiply(h, np.uint64(side), dtype=np.uint64)
            step >>= np.uint64(32)
            moved = high + step.astype(np.uint32)
            # below the side, the difference wraps around and is the larger one
            high, low = low, np.minimum(moved, moved - np.uint32(side))
        return np.multiply(high, side, dtype=np.int64) + low

    keys = np.ascontiguousarray(keys.T)
    places = mixed(numbers.astype(np.int64)[:, None], keys)
    row, deal = np.nonzero(places >= n)
    while len(row):
        again = mixed(places[row, deal], keys[:, deal])
        places[row, deal] = again
        row, deal = row[again >= n], deal[again >= n]
    return places


def between(marks: np.ndarray):
    """A function that counts, for numbers below the last of the ascending ``marks``, the marks up to each number."""
    shift = max(0, int(marks[-1] - 1).bit_length() - BIN_BITS)
    first = np.arange((int(marks[-1] - 1) >> shift) + 1) << shift
    count = np.searchsorted(marks, first, "right")
    mixed = count != np.searchsorted(marks, first + (1 << shift) - 1, "right")
    count[mixed] = -1

    def counted(numbers: np.ndarray) -> np.ndarray:
        found = count[numbers >> shift]
        if mixed.any():
            at = np.nonzero(found < 0)
            found[at] = np.searchsorted(marks, numbers[at], "right")
        return found

    return counted


def spread_of_groups(sizes: list[list[int]], keys: np.ndarray):
    """Sums per group and deal of cells ``(label, number, value, slots)`` sorted by label.

    Gives ``(label, attribute, slot, sums)``. For labels that lie wholly inside the partition the
    squares over the group sizes are already added up, with no label and slot; the first and
    the last label may go on in other partitions. Column 0 holds the true groups.

    The places of all attributes' groups are cut at the same marks, so each dealt cell is added
    up once and not once per attribute.
    """
    n, deals = sum(sizes[0]), len(keys)
    ends = [np.cumsum(s) for s in sizes]
    marks = np.unique(np.concatenate(ends))
    firsts = [np.concatenate([[0], np.searchsorted(marks, end[:-1]) + 1]) for end in ends]
    cut = between(marks)

    def per_group(sums: list[np.ndarray]) -> list[np.ndarray]:
        dealt, *true = sums
        return [np.column_stack([t, np.add.reduceat(dealt, first, axis=0)]) for t, first in zip(true, firsts)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = [np.zeros(deals + 1) for _ in sizes]
        first, last, sums = None, None, None

        def partial(label, sums):
            rows = [(label, a, slot, values) for a, groups in enumerate(per_group(sums)) for slot, values in enumerate(groups)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.int32(), pa.list_(pa.float64())))],
                                              names=["label", "attribute", "slot", "sums"])

        for batch in batches:
            for start in range(0, batch.num_rows, STEP_CELLS):
                part = batch.slice(start, STEP_CELLS)
                labels, value = part.column(0).to_pylist(), part.column(2).to_numpy()
                own = part.column(3).flatten().to_numpy().reshape(len(value), -1)
                run_of = np.cumsum([False] + [a != b for a, b in zip(labels, labels[1:])])
                names = [labels[i] for i in np.searchsorted(run_of, np.arange(run_of[-1] + 1))]
                at = cut(dealt_places(part.column(1).to_numpy(), n, keys))
                at += run_of[:, None] * len(marks)
                at *= deals
                at += np.arange(deals)
                found = [np.bincount(at.ravel(), np.repeat(value, deals), len(names) * len(marks) * deals).reshape(len(names), len(marks), deals)]
                for a, end in enumerate(ends):
                    found.append(np.bincount(run_of * len(end) + own[:, a], value, len(names) * len(end)).reshape(len(names), len(end)))
                for i, name in enumerate(names):
                    here = [f[i] for f in found]
                    if name == last:
                        sums = [s + h for s, h in zip(sums, here)]
                        continue
                    if last is not None and last == first:
                        yield partial(last, sums)
                    elif last is not None:
                        for a, s in enumerate(per_group(sums)):
                            whole[a] += (s * s / np.array(sizes[a])[:, None]).sum(axis=0)
                    first, last, sums = name if first is None else first, name, here
        if last is not None:
            yield partial(last, sums)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(whole), pa.string()), pa.array(range(len(whole)), pa.int32()), pa.nulls(len(whole), pa.int32()),
                                              pa.array(whole, pa.list_(pa.float64()))], names=["label", "attribute", "slot", "sums"])

    return run


def group_differences(counts: DataFrame, groups: DataFrame, key_col: str, attributes: Sequence[str], deals: int = DEALS, seed: int = 1) -> DataFrame:
    """``(attribute, n_groups, explained, p_value)`` for each way of grouping the entities.

    ``counts`` has ``(key_col, label, n)``; an entity's vector holds the share of its rows with
    each label. ``groups`` has one row per entity with a non-NULL value of every attribute;
    only entities in both count. ``explained`` is the part of the squared distances
    to the common mean that the group means take away. ``p_value`` is the part of the random deals
    that explain as much or more. Both are NULL where all vectors are equal.

    The sizes of the groups are held by every task, so attributes should have at most some thousand values.
    """
    totals = counts.groupBy(key_col).agg(F.sum("n").alias("total"))
    entities = sequential_index(totals.join(groups.select(key_col, *attributes), key_col), [F.col(key_col)], "number", "long")
    entities = checkpointed(entities)
    values = [{row[0]: row[1] for row in entities.groupBy(a).count().orderBy(a).collect()} for a in attributes]
    spark, n = entities.sparkSession, sum(values[0].values())
    sizes = [list(v.values()) for v in values]
    schema = "attribute string, n_groups long, explained double, p_value double"
    slots = F.array(*[(F.array_position(F.lit(list(v)), F.col(a)) - 1).cast("int") for a, v in zip(attributes, values)]) if n else F.array()
    cells = checkpointed(counts.join(entities, key_col).select("label", "number", (F.col("n") / F.col("total")).alias("value"), slots.alias("slots")))

    value = F.col("value")
    labels = cells.groupBy("label").agg(F.sum(value * value).alias("squares"), F.sum(value).alias("sum"),
                                        ((F.count(value) < n) | (F.min(value) < F.max(value))).alias("varies"))
    squares, common, varies = labels.agg(F.sum("squares"), F.sum(F.col("sum") * F.col("sum") / F.lit(max(n, 1))), F.max("varies")).first()
    if not varies:
        return spark.createDataFrame([(a, len(s), None, None) for a, s in zip(attributes, sizes)], schema)

    n_cells = cells.count()
    tasks = 1 + max(min(n_cells // FEW_CELLS, 4 * spark.sparkContext.defaultParallelism), n_cells // MANY_CELLS)
    keys = np.random.default_rng(seed).integers(0, 2**32, (deals, ROUNDS), np.uint32)
    ordered = cells.repartitionByRange(tasks, "label", "number").sortWithinPartitions("label", "number")
    sums = checkpointed(ordered.mapInArrow(spread_of_groups(sizes, keys), "label string, attribute int, slot int, sums array<double>"))
    each = sums.select("label", "attribute", "slot", F.posexplode("sums").alias("deal", "sum"))
    size = F.get(F.get(F.lit(sizes), F.col("attribute")), F.col("slot"))
    shared = each.where(F.col("slot").isNotNull()).groupBy("label", "attribute", "slot", "deal").agg(F.sum("sum").alias("sum"))
    between = shared.select("attribute", "deal", (F.col("sum") * F.col("sum") / size).alias("sum")).unionByName(
        each.where(F.col("slot").isNull()).select("attribute", "deal", "sum"))
    explained = checkpointed(between.groupBy("attribute", "deal").agg(((F.sum("sum") - common) / (squares - common)).alias("explained")))
    true = explained.where("deal = 0").select("attribute", F.col("explained").alias("true"))
    tested = explained.where("deal > 0").join(F.broadcast(true), "attribute").groupBy("attribute", "true").agg(
        F.avg((F.col("explained") >= F.col("true") - TIE).cast("double")).alias("p_value"))
    return tested.select(F.get(F.lit(list(attributes)), F.col("attribute")).alias("attribute"),
                         F.get(F.lit([len(s) for s in sizes]), F.col("attribute")).cast("long").alias("n_groups"),
                         (F.round("true", 9) + 0.0).alias("explained"), "p_value")
