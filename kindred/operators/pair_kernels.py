"""NumPy kernels that measure every pair of vectors between two blocks.

Each kernel receives the rows of one block pair as a pandas DataFrame (see
``kindred.operators.pairs``) and returns a small pandas DataFrame. Vectors
arrive sparse (ascending ``indices`` with their ``values``). A block pair is
measured tile by tile, so the memory of a task stays bounded whatever the size
of its blocks and of the vocabulary. Squared distances come from
|a|^2 + |b|^2 - 2 a.b computed with matrix products; for integer-valued vectors
they are exact integers, so distances are exact and ties compare exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute

COLUMN_CHUNK = 4096
# Pairs of non-integer vectors whose squared distance is at most this share of their
# squared lengths are measured by their differences, this many cells at a time.
NEAR = 1e-4
DIRECT_CELLS = 1 << 21
# Rows of the left and of the right block that are measured at once.
TILE_ROWS, TILE_COLUMNS = 512, 1024
# A column goes into the matrix product if at least this share of the pairs has it on both
# sides; the products of rarer columns are added one by one.
DENSE_SHARE = 1e-3
# Integers up to here are exact in single precision.
SINGLE_EXACT = float(1 << 24)
# Rows of a tile whose distances are taken at once in double precision, so that they stay in a core's cache.
ROOT_ROWS = 64
# Attributes with at most this many values are summed by one matrix product for all of them.
FEW_VALUES = 64

DIAGONAL, LEFT, RIGHT = 0, 1, 2
# Rows that a task gathers before it packs them.
PACKED_ROWS = 1 << 17


def narrowed(column: pa.ChunkedArray) -> pa.Array:
    """The lists of numbers of ``column`` in the smallest type that holds them exactly; other columns as they are."""
    column = column.combine_chunks()
    if not pa.types.is_list(column.type) or column.null_count:
        return column
    numbers = column.flatten()
    for kind in (pa.uint8(), pa.uint16(), pa.uint32()):
        try:
            return pa.ListArray.from_arrays(column.offsets, numbers.cast(kind))
        except pa.ArrowInvalid:
            continue
    return column


def pack_rows(keys: list[str]):
    """Rows with equal ``keys`` as one value: ``(*keys, part)``, where ``part`` is a compressed Arrow table of the other columns."""
    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        group = table.select(keys).to_pandas().groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
        order = np.argsort(group, kind="stable")
        starts = np.flatnonzero(np.diff(group[order], prepend=-1))
        rows, parts = table.drop_columns(keys).combine_chunks(), []
        for start, end in zip(starts, [*starts[1:], len(order)]):
            sink = pa.BufferOutputStream()
            part = pa.table([narrowed(c) for c in rows.take(order[start:end]).columns], rows.column_names)
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(part)
            parts.append(sink.getvalue().to_pybytes())
        yield from table.select(keys).take(order[starts]).append_column("part", pa.array(parts, pa.binary())).combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in chain(batches, [None]):
            if batch is not None and batch.num_rows:
                held.append(batch)
                n += batch.num_rows
            if held and (batch is None or n >= PACKED_ROWS):
                yield from packed(held)
                held, n = [], 0
    return run


def unpacked(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """The rows of all parts in ``pdf``, with the ``_side`` of their part and the ``keys``, which all parts share.

    Rows that were packed without an ``item_id`` get one that only their vector decides.
    """
    tables = [pa.ipc.open_stream(part).read_all().to_pandas() for part in pdf["part"]]
    rows = pd.concat(tables, ignore_index=True)
    rows["_side"] = np.repeat(pdf["_side"].to_numpy(), [len(t) for t in tables])
    if "item_id" not in rows:
        _, row, column, value = _entries(rows)
        rows["item_id"] = np.bincount(row, (column + 1) * 2654435761 % (1 << 32) * value, len(rows))
    for key in keys:
        rows[key] = pdf[key].iloc[0]
    return rows


def _entries(pdf: pd.DataFrame):
    idx_list = pdf["indices"].tolist()
    val_list = pdf["values"].tolist()
    lens = np.fromiter(map(len, idx_list), dtype=np.int64, count=len(idx_list))
    if lens.sum() == 0:
        return lens, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float64)
    rows = np.repeat(np.arange(len(idx_list), dtype=np.int64), lens)
    cols = np.concatenate(idx_list).astype(np.int64)
    vals = np.concatenate(val_list).astype(np.float64)
    return lens, rows, cols, vals


def squared_distances(left: pd.DataFrame, right: pd.DataFrame | None, integral: bool) -> np.ndarray:
    """Matrix of squared distances between the rows of ``left`` and ``right``.

    ``right=None`` compares ``left`` with itself.
    """
    _, ra, ca, va = _entries(left)
    na = len(left)
    if right is None:
        nb, rb, cb, vb = na, ra, ca, va
    else:
        _, rb, cb, vb = _entries(right)
        nb = len(right)
    sq_a = np.bincount(ra, weights=va * va, minlength=na).astype(np.float64)
    sq_b = sq_a if right is None else np.bincount(rb, weights=vb * vb, minlength=nb).astype(np.float64)
    used = np.unique(np.concatenate([ca, cb]))
    local_a = np.searchsorted(used, ca)
    local_b = local_a if right is None else np.searchsorted(used, cb)

    def dense_parts():
        for lo in range(0, len(used), COLUMN_CHUNK):
            hi = min(lo + COLUMN_CHUNK, len(used))
            ma = (local_a >= lo) & (local_a < hi)
            dense_a = np.zeros((na, hi - lo))
            dense_a[ra[ma], local_a[ma] - lo] = va[ma]
            if right is None:
                yield dense_a, dense_a
            else:
                mb = (local_b >= lo) & (local_b < hi)
                dense_b = np.zeros((nb, hi - lo))
                dense_b[rb[mb], local_b[mb] - lo] = vb[mb]
                yield dense_a, dense_b

    gram = np.zeros((na, nb), dtype=np.float64)
    for dense_a, dense_b in dense_parts():
        gram += dense_a @ dense_b.T
    lengths = sq_a[:, None] + sq_b[None, :]
    d2 = lengths - 2.0 * gram
    if integral:
        return np.maximum(np.rint(d2), 0.0)
    # what is left of two nearly equal numbers is mostly rounding, so near pairs are measured directly
    i, j = np.nonzero(d2 <= NEAR * lengths)
    exact = np.zeros(len(i))
    for dense_a, dense_b in dense_parts():
        step = max(1, DIRECT_CELLS // dense_a.shape[1])
        for at in range(0, len(i), step):
            exact[at : at + step] += ((dense_a[i[at : at + step]] - dense_b[j[at : at + step]]) ** 2).sum(axis=1)
    d2[i, j] = exact
    return np.maximum(d2, 0.0)


def _split(pdf: pd.DataFrame):
    side = pdf["_side"].to_numpy()
    if (side == DIAGONAL).any():
        return pdf.reset_index(drop=True), None
    return (pdf[side == LEFT].reset_index(drop=True), pdf[side == RIGHT].reset_index(drop=True))



def _cuts(n: int, size: int) -> list[slice]:
    return [slice(at, min(at + size, n)) for at in range(0, n, size)]


def tiles(left: pd.DataFrame, right: pd.DataFrame | None, integral: bool,
          wanted: Callable[[slice, slice], bool] = lambda a, b: True) -> Iterator[tuple[slice, slice, bool, np.ndarray]]:
    """``(rows of left, rows of right, twice, squared distances)``, tile by tile.

    ``right=None`` compares ``left`` with itself. Then the tiles along the diagonal together hold their
    pairs in both directions, and the self pairs: ``twice`` marks them. Those below the diagonal
    are left out, and so are those that are not ``wanted``. The array is only valid until the next tile.
    """
    if integral:
        yield from _integral_tiles(left, right, wanted)
        return
    other = left if right is None else right
    for a in _cuts(len(left), TILE_COLUMNS):
        for b in _cuts(len(other), TILE_COLUMNS):
            if (right is None and b.start < a.start) or not wanted(a, b):
                continue
            if right is not None or a != b:
                yield a, b, False, squared_distances(left[a], other[b], False)
            else:
                yield a, b, True, squared_distances(left[a], None, False)


def _integral_tiles(left: pd.DataFrame, right: pd.DataFrame | None, wanted: Callable[[slice, slice], bool]) -> Iterator[tuple[slice, slice, bool, np.ndarray]]:
    _, ra, ca, va = _entries(left)
    _, rb, cb, vb = (None, ra, ca, va) if right is None else _entries(right)
    na, nb = len(left), len(left if right is None else right)
    _, column = np.unique(np.concatenate([ca, cb]), return_inverse=True)
    ca, cb = column[: len(ca)], column[len(ca):]
    width = int(column.max()) + 1 if len(column) else 0
    shared = np.bincount(ca, minlength=width).astype(np.float64) * np.bincount(cb, minlength=width)
    dense = shared >= DENSE_SHARE * na * nb
    place, n_dense = np.cumsum(dense) - 1, int(dense.sum())

    # the last two columns add the squared lengths, so one product gives the squared distances
    squares_a, squares_b = np.bincount(ra, va * va, na), np.bincount(rb, vb * vb, nb)
    matrix_a, matrix_b = np.ones((na, n_dense + 2)), np.ones((nb, n_dense + 2))
    matrix_a[:, :n_dense], matrix_b[:, :n_dense] = 0.0, 0.0
    matrix_a[:, n_dense], matrix_b[:, n_dense + 1] = squares_a, squares_b
    here_a, here_b = dense[ca], dense[cb]
    matrix_a[ra[here_a], place[ca[here_a]]] = -2.0 * va[here_a]
    matrix_b[rb[here_b], place[cb[here_b]]] = vb[here_b]
    single_a, single_b = matrix_a.astype(np.float32), matrix_b.astype(np.float32)

    # cells of the rarer columns: left by row, right by column within each tile
    rare = (shared > 0) & ~dense
    place, n_rare = np.cumsum(rare) - 1, int(rare.sum())
    here_a, here_b = rare[ca], rare[cb]
    ra, ca, va = ra[here_a], place[ca[here_a]], -2.0 * va[here_a]
    rb, cb, vb = rb[here_b], place[cb[here_b]], vb[here_b]
    cuts_b, cells_b = _cuts(nb, TILE_COLUMNS), []
    for b in cuts_b:
        own = slice(*np.searchsorted(rb, (b.start, b.stop)))
        order = np.argsort(cb[own], kind="stable")
        ends = np.cumsum(np.bincount(cb[own], minlength=n_rare))
        cells_b.append((rb[own][order] - b.start, vb[own][order], ends))

    longest_a, longest_b = np.sqrt(squares_a), np.sqrt(squares_b)
    space = np.empty(TILE_ROWS * TILE_COLUMNS, np.float32)
    for a in _cuts(na, TILE_ROWS):
        own = slice(*np.searchsorted(ra, (a.start, a.stop)))
        rows, columns, values = ra[own] - a.start, ca[own], va[own]
        for b, (rows_b, values_b, ends) in zip(cuts_b, cells_b):
            if (right is None and b.stop <= a.start) or not wanted(a, b):
                continue
            if (longest_a[a].max() + longest_b[b].max()) ** 2 < SINGLE_EXACT:
                n, m = a.stop - a.start, b.stop - b.start
                d2 = np.matmul(single_a[a], single_b[b].T, out=space[: n * m].reshape(n, m))
            else:
                d2 = matrix_a[a] @ matrix_b[b].T
            if len(rows) and len(rows_b):
                before = np.concatenate([[0], ends[:-1]])[columns]
                times = ends[columns] - before
                i = np.repeat(np.arange(len(rows)), times)
                j = np.arange(len(i)) + np.repeat(before - np.cumsum(times) + times, times)
                np.add.at(d2.reshape(-1), rows[i] * d2.shape[1] + rows_b[j], (values[i] * values_b[j]).astype(d2.dtype))
            yield a, b, right is None and b.start <= a.start, d2


def _split(pdf: pd.DataFrame, order: str | list[str] = "item_id"):
    """Left and right block, sorted so that they do not depend on the shuffle."""
    pdf = pdf.sort_values(order, ignore_index=True)
    side = pdf["_side"].to_numpy()
    if (side == DIAGONAL).any():
        return pdf, None
    return (pdf[side == LEFT].reset_index(drop=True), pdf[side == RIGHT].reset_index(drop=True))


def _keys(pdf: pd.DataFrame, key_cols: list[str]) -> dict:
    first = pdf.iloc[0]
    return {c: first[c] for c in key_cols}


def _pair_values(pdf: pd.DataFrame, integral: bool):
    """(squared distances, weights a, weights b) over the pairs of the block pair, flattened."""
    left, right = _split(pdf)
    wl = left["weight"].to_numpy(dtype=np.float64)
    if right is None:
        d2 = squared_distances(left, None, integral)
        iu = np.triu_indices(len(left), 1)
        return d2[iu], wl[iu[0]] * wl[iu[1]]
    wr = right["weight"].to_numpy(dtype=np.float64)
    d2 = squared_distances(left, right, integral)
    return d2.ravel(), np.outer(wl, wr).ravel()


def _exact_sum(x: np.ndarray, integral: bool) -> float:
    """Correctly rounded sum of ``x``.

    Integer-valued terms whose total cannot overflow are summed as int64,
    which is exact and much cheaper than ``math.fsum``.
    """
    if integral and len(x):
        top = float(x.max())
        if top < 2.0 ** 53 and top * len(x) < 2.0 ** 62:
            return float(x.astype(np.int64).sum())
    return math.fsum(x)


def _weights(left: pd.DataFrame, right: pd.DataFrame | None) -> tuple[np.ndarray, np.ndarray]:
    own = left["weight"].to_numpy(dtype=np.float64)
    return own, own if right is None else right["weight"].to_numpy(dtype=np.float64)


def _pair_weight(own: np.ndarray, other: np.ndarray, diagonal: bool) -> float:
    """Summed products of the weights over all pairs of the block pair."""
    return float((own.sum() ** 2 - (own * own).sum()) / 2 if diagonal else own.sum() * other.sum())


def root_sums(d2: np.ndarray, members: np.ndarray) -> np.ndarray:
    """``sqrt(d2) @ members`` in double precision, a few rows at a time."""
    out, space = np.empty((len(d2), *members.shape[1:])), np.empty((min(ROOT_ROWS, len(d2)), d2.shape[1]))
    for rows in _cuts(len(d2), ROOT_ROWS):
        d = space[: rows.stop - rows.start]
        np.copyto(d, d2[rows])
        np.matmul(np.sqrt(d, out=d), members, out=out[rows])
    return out


def _squares_total(left: pd.DataFrame, right: pd.DataFrame | None, own: np.ndarray, other: np.ndarray) -> float:
    """Summed weighted squared distances of all pairs of integer vectors, which the sums of each side give exactly."""
    def sums(pdf: pd.DataFrame, weight: np.ndarray) -> tuple[int, int, dict[int, int]]:
        _, row, column, value = _entries(pdf)
        used, place = np.unique(column, return_inverse=True)
        totals = np.bincount(place, value * weight[row], len(used))
        return int(weight.sum()), int((value * value * weight[row]).sum()), dict(zip(used.tolist(), map(int, totals)))

    n, squares, totals = sums(left, own)
    if right is None:
        return float(n * squares - sum(t * t for t in totals.values()))
    m, more, others = sums(right, other)
    return float(m * squares + n * more - 2 * sum(t * others.get(c, 0) for c, t in totals.items()))


def stats_kernel(key_cols: list[str], integral: bool):
    """Weighted pair count, sum and sum of squares of distances, and the largest one.

    The rows are measured in the order of their ids, so the sums do not depend on the
    order in which the shuffle delivered them.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right = _split(pdf)
        own, other = _weights(left, right)
        totals, squares, top = [], [], 0.0
        for a, b, twice, d2 in tiles(left, right, integral):
            share = 0.5 if twice else 1.0
            top = max(top, float(d2.max()))
            if not integral:
                squares.append(share * float(own[a] @ (d2 @ other[b])))
            totals.append(share * float(own[a] @ root_sums(d2, other[b])))
        out = _keys(pdf, key_cols)
        out.update(
            pair_weight=_pair_weight(own, other, right is None),
            total=math.fsum(totals),
            total_sq=_squares_total(left, right, own, other) if integral else _exact_sum(np.array(squares), False),
            max_distance=math.sqrt(top) if right is not None or len(left) > 1 else None,
        )
        return pd.DataFrame([out])
    return run


def _bucket_weights(d2: np.ndarray, weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """``(bucket, weight)``: summed weights of a tile's pairs by ``floor(distance)``; each counts 1 without weights.

    In single precision the squares are integers below 2^24, whose roots are never rounded up to an integer.
    """
    root = np.sqrt(d2).ravel()
    top = root.max()
    if weights is None and top < 256 and root.size % 2 == 0:
        # the buckets fit in bytes, so two of them are counted at a time
        found = np.bincount(root.astype(np.uint8).view(np.uint16), minlength=1 << 16).reshape(256, 256)
        found = found.sum(axis=0) + found.sum(axis=1)
    elif top < root.size:
        found = np.bincount(root.astype(np.int64), None if weights is None else weights.ravel())
    else:
        buckets, place = np.unique(root.astype(np.int64), return_inverse=True)
        return buckets, np.bincount(place, None if weights is None else weights.ravel())
    at = np.nonzero(found)[0]
    return at, found[at]


def histogram_kernel(key_cols: list[str], integral: bool):
    """Weighted pair counts per unit-wide distance bucket."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right = _split(pdf, ["weight", "item_id"])
        own, other = _weights(left, right)
        parts = [] if right is not None else [([0], [-(own * own).sum() / 2])]
        for a, b, twice, d2 in tiles(left, right, integral):
            single = own[a].max() == 1 and other[b].max() == 1
            buckets, n = _bucket_weights(d2, None if single else np.outer(own[a], other[b]))
            parts.append((buckets, n / 2 if twice else n))
        buckets, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        n = np.rint(np.bincount(place, np.concatenate([p[1] for p in parts]))).astype(np.int64)
        out = pd.DataFrame({"bucket": buckets[n > 0].astype(np.int64), "n": n[n > 0]})
        for c, v in _keys(pdf, key_cols).items():
            out[c] = v
        return out
    return run


def summary_kernel(key_cols: list[str], integral: bool, rank_error: float):
    """Mergeable quantile summary: sorted distances in groups of weight <= rank_error * total.

    Each group is represented by its largest distance and carries the group's
    weight, so counting summary weight up to any value misses at most one
    group's worth of pairs per block pair.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        d2, w = _pair_values(pdf, integral)
        if len(d2) == 0:
            return pd.DataFrame(columns=[*key_cols, "value", "weight"])
        order = np.argsort(d2, kind="stable")
        d = np.sqrt(d2[order])
        cw = np.cumsum(w[order])
        step = max(rank_error * cw[-1], 1.0)
        slot = np.floor(cw / step)
        last = np.nonzero(np.append(slot[1:] != slot[:-1], True))[0]
        weights = np.diff(np.concatenate([[0.0], cw[last]]))
        out = pd.DataFrame({"value": d[last], "weight": weights})
        for c, v in _keys(pdf, key_cols).items():
            out[c] = v
        return out
    return run


def pairs_kernel(key_cols: list[str], integral: bool):
    """Every unordered pair (id_a < id_b) with its squared distance."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right = _split(pdf)
        if right is None:
            d2 = squared_distances(left, None, integral)
            iu = np.triu_indices(len(left), 1)
            ids = left["item_id"].to_numpy(dtype=object)
            a, b, v = ids[iu[0]], ids[iu[1]], d2[iu]
        else:
            d2 = squared_distances(left, right, integral)
            ia = left["item_id"].to_numpy(dtype=object)
            ib = right["item_id"].to_numpy(dtype=object)
            a = np.repeat(ia, len(ib))
            b = np.tile(ib, len(ia))
            v = d2.ravel()
        swap = a > b
        out = pd.DataFrame({"id_a": np.where(swap, b, a), "id_b": np.where(swap, a, b),
                            "squared_distance": v})
        for c, val in _keys(pdf, key_cols).items():
            out[c] = val
        return out
    return run


def near_kernel(radius: float, integral: bool):
    """Unordered pairs (id_a < id_b) at most ``radius`` apart, with their squared distance.

    ``near`` holds values whose distance never exceeds that of the vectors, the last one squared, and rows that
    follow each other by ``rank`` are alike. Tiles whose boxes over these values lie apart are not measured.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right = _split(pdf, "rank")
        other = left if right is None else right
        near_a, near_b = np.stack(left["near"].tolist()).astype(float), np.stack(other["near"].tolist()).astype(float)
        near_a[:, -1], near_b[:, -1] = np.sqrt(near_a[:, -1]), np.sqrt(near_b[:, -1])

        def close(a: slice, b: slice) -> bool:
            gap = np.maximum(near_b[b].min(axis=0) - near_a[a].max(axis=0), near_a[a].min(axis=0) - near_b[b].max(axis=0))
            return (np.maximum(gap, 0.0) ** 2).sum() <= radius * radius * (1 + 1e-9)

        ids_a, ids_b = left["item_id"].to_numpy(dtype=object), other["item_id"].to_numpy(dtype=object)
        found = [(ids_a[:0], ids_b[:0], np.zeros(0))]
        for a, b, twice, d2 in tiles(left, right, integral, close):
            i, j = np.nonzero(d2 <= radius * radius)
            if twice:
                once = i + a.start < j + b.start
                i, j = i[once], j[once]
            found.append((ids_a[a][i], ids_b[b][j], d2[i, j].astype(np.float64)))
        one, two, d2 = map(np.concatenate, zip(*found))
        swap = one > two
        return pd.DataFrame({"id_a": np.where(swap, two, one), "id_b": np.where(swap, one, two), "squared_distance": d2})
    return run


def attribute_kernel(key_cols: list[str], integral: bool, attributes: list[str]):
    """Per attribute: weighted number and summed distance of the pairs that share its value, and of all pairs."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right = _split(pdf)
        own, other = _weights(left, right)
        values = [np.unique(pdf[name].to_numpy(), return_inverse=True)[0] for name in attributes]
        codes = [(np.searchsorted(v, left[name].to_numpy()), np.searchsorted(v, (left if right is None else right)[name].to_numpy()))
                 for v, name in zip(values, attributes)]
        # one column for each value of an attribute with few: summed distances to the right rows that have it
        few = [len(v) <= FEW_VALUES for v in values]
        starts = 1 + np.cumsum([0, *(len(v) if f else 0 for v, f in zip(values, few))])
        members = np.zeros((len(other), starts[-1]))
        members[:, 0] = other
        for start, (_, there), f in zip(starts, codes, few):
            if f:
                members[np.arange(len(other)), start + there] = other
        same = [[] for _ in attributes]
        totals = []
        for a, b, twice, d2 in tiles(left, right, integral):
            sums = root_sums(d2, members[b])
            weight = own[a] * (0.5 if twice else 1.0)
            totals.append(float(weight @ sums[:, 0]))
            for found, start, (here, there), f in zip(same, starts, codes, few):
                alike = sums[np.arange(len(weight)), start + here[a]] if f else (np.sqrt(d2, dtype=np.float64) * (here[a][:, None] == there[b])) @ other[b]
                found.append(float(weight @ alike))
        rows = []
        for name, v, (here, there), found in zip(attributes, values, codes, same):
            n_same = (np.bincount(here, own, len(v)) * np.bincount(there, other, len(v))).sum()
            n_same = (n_same - (own * own).sum()) / 2 if right is None else n_same
            rows.append({**_keys(pdf, key_cols), "attribute": name, "n_same": int(n_same), "total_same": math.fsum(found),
                         "n_all": int(_pair_weight(own, other, right is None)), "total": math.fsum(totals)})
        return pd.DataFrame(rows)
    return run


def per_item_kernel(key_cols: list[str], integral: bool):
    """Per item: sum and maximum of its distances to the other side, and how many."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right = _split(pdf)
        sides = [left] if right is None else [left, right]
        sums, tops = [np.zeros(len(s)) for s in sides], [np.zeros(len(s)) for s in sides]
        for a, b, twice, d2 in tiles(left, right, integral):
            d = d2.astype(np.float64)
            np.sqrt(d, out=d)
            sums[0][a] += d.sum(axis=1)
            tops[0][a] = np.maximum(tops[0][a], d2.max(axis=1))
            if not twice:
                sums[-1][b] += d.sum(axis=0)
                tops[-1][b] = np.maximum(tops[-1][b], d2.max(axis=0))
        others = [len(left) - 1] if right is None else [len(right), len(left)]
        out = pd.concat([pd.DataFrame({"item_id": s["item_id"], "sum_distance": total, "max_distance": np.sqrt(top), "n_others": n})
                         for s, total, top, n in zip(sides, sums, tops, others)], ignore_index=True)
        for c, v in _keys(pdf, key_cols).items():
            out[c] = v
        return out[out["n_others"] > 0]
    return run


class _Nearest:
    """The ``k`` nearest others of each item so far; others must come in ascending order."""

    def __init__(self, n: int, k: int):
        self.k, self.distance, self.other = k, np.full((n, k), np.inf), np.full((n, k), -1, np.int64)

    def add(self, rows: slice, start: int, d2: np.ndarray) -> None:
        """Take in the squared distances of ``rows`` to the others from number ``start`` on."""
        bound = self.distance[rows, -1].astype(d2.dtype)
        open_rows = np.nonzero(np.isinf(bound))[0]
        if len(open_rows) and d2.shape[1] > self.k:
            kth = np.partition(d2[open_rows], self.k - 1, axis=1)[:, self.k - 1]
            bound[open_rows] = np.nextafter(kth, np.array(np.inf, d2.dtype))
        i, j = np.nonzero(d2 < bound[:, None])
        if not len(i):
            return
        touched = np.unique(i)
        row = np.concatenate([np.repeat(touched, self.k), i])
        distance = np.concatenate([self.distance[rows][touched].ravel(), d2[i, j]])
        other = np.concatenate([self.other[rows][touched].ravel(), j + start])
        order = np.lexsort((other, distance, row))
        row, distance, other = row[order], distance[order], other[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kept = place < self.k
        self.distance[rows.start + row[kept], place[kept]] = distance[kept]
        self.other[rows.start + row[kept], place[kept]] = other[kept]


def nearest_kernel(key_cols: list[str], integral: bool, k: int):
    """Per item: its k nearest items on the other side, ties by the other item's id, as two arrays."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right = _split(pdf)
        sides = [left] if right is None else [left, right]
        found = [_Nearest(len(s), k) for s in sides]
        for a, b, twice, d2 in tiles(left, right, integral):
            if twice:
                own = np.arange(max(a.start, b.start), min(a.stop, b.stop))
                d2[own - a.start, own - b.start] = np.inf
            found[0].add(a, b.start, d2)
            if not twice:
                found[-1].add(b, a.start, d2.T)
        frames = []
        for side, near, others in zip(sides, found, sides[::-1]):
            ids = others["item_id"].to_numpy()
            n = min(k, len(others) - (right is None))
            if n > 0:
                frames.append(pd.DataFrame({"item_id": side["item_id"], "neighbor_ids": list(ids[near.other[:, :n]]),
                                            "squared_distances": list(near.distance[:, :n])}))
        out = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=["item_id", "neighbor_ids", "squared_distances"])
        for c, v in _keys(pdf, key_cols).items():
            out[c] = v
        return out
    return run


def merge_nearest(k: int):
    """The ``k`` nearest of all candidates of each item, from packed rows of ``nearest_kernel``, ranked from 1."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        items, others, distances = [], [], []
        for part in pdf["part"]:
            rows = pa.ipc.open_stream(part).read_all().combine_chunks()
            near = rows["neighbor_ids"]
            items.append(np.repeat(rows["item_id"].to_numpy(), pa.compute.list_value_length(near).to_numpy()))
            others.append(near.combine_chunks().flatten().to_numpy().astype(np.int64))
            distances.append(rows["squared_distances"].combine_chunks().flatten().to_numpy().astype(np.float64))
        item, other, distance = map(np.concatenate, (items, others, distances))
        order = np.lexsort((other, distance, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = place < k
        order = order[kept]
        return pd.DataFrame({"item_id": item[kept], "rank": (place[kept] + 1).astype(np.int32), "other": other[order], "squared_distance": distance[order]})
    return run


def farthest_kernel(integral: bool, k: int, least: float = 0.0):
    """The k largest distances of at least ``least`` in the block pair, ties by (id_a, id_b) ascending.

    ``norm`` is the length of each vector. Two vectors are no farther apart than their lengths
    together, so tiles of short vectors are not measured.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right = _split(pdf, ["norm", "item_id"])
        left, right = left[::-1], None if right is None else right[::-1]
        longest_a = left["norm"].to_numpy()
        longest_b = longest_a if right is None else right["norm"].to_numpy()
        ids = np.sort(pdf["item_id"].to_numpy())
        here = np.searchsorted(ids, left["item_id"].to_numpy())
        there = here if right is None else np.searchsorted(ids, right["item_id"].to_numpy())
        top, bound = np.zeros((3, 0)), least * least * (1 - 1e-9)

        def far(a: slice, b: slice) -> bool:
            return (longest_a[a.start] + longest_b[b.start]) ** 2 * (1 + 1e-9) >= bound

        for a, b, twice, d2 in tiles(left, right, integral, far):
            if twice:
                d2[np.arange(a.start, a.stop)[:, None] >= np.arange(b.start, b.stop)] = -1.0
            if d2.max() < bound:
                continue
            lowest = bound
            if top.shape[1] < k < d2.size:
                lowest = max(bound, np.partition(d2, d2.size - k, axis=None)[d2.size - k])
            i, j = np.nonzero(d2 >= lowest)
            one, two = here[a][i], there[b][j]
            top = np.concatenate([top, [d2[i, j], np.minimum(one, two), np.maximum(one, two)]], axis=1)
            top = top[:, np.lexsort((top[2], top[1], -top[0]))[:k]]
            if top.shape[1] == k:
                bound = max(bound, top[0, -1])
        return pd.DataFrame({"id_a": ids[top[1].astype(np.int64)], "id_b": ids[top[2].astype(np.int64)], "squared_distance": top[0]})
    return run
