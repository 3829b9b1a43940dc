"""Streaming counts and batch merges: restarts and repeated batches never double count."""

import datetime as dt
import os
from collections import Counter

from kindred.sources.tables import OBSERVATIONS
from kindred.streaming import category_counts as C
from kindred.streaming import incremental as I
from kindred.streaming import unique_rows as U

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def made_up_rows(start, n):
    """Made-up observations: a hot entity, NULL keys and labels, repeated deliveries."""
    rows = []
    for k in range(start, start + n):
        entity = None if k % 17 == 0 else ("hot" if k % 3 == 0 else f"e{k % 11}")
        category = [None, "", "a", "b", "B", " a"][k % 6]
        at = T0 + dt.timedelta(hours=k)
        rows.append((k, entity, category, at, at + dt.timedelta(minutes=5), "web"))
    return rows + rows[:3]


def expected_counts(rows):
    return Counter((e, c if c not in (None, "") else "NA") for _, e, c, *_ in rows if e is not None)


def land(spark, landing, rows):
    spark.createDataFrame(rows, OBSERVATIONS).coalesce(1).write.mode("append").parquet(landing)


def test_stream_restart_counts_each_row_once(spark, scratch_dir):
    landing, sink, ck = (os.path.join(scratch_dir, d) for d in ("landing", "sink", "ck"))
    first, second = made_up_rows(0, 40), made_up_rows(40, 40)
    land(spark, landing, first)
    C.run_entity_category_counts(spark, landing, sink, ck)
    land(spark, landing, second)
    C.run_entity_category_counts(spark, landing, sink, ck)
    C.run_entity_category_counts(spark, landing, sink, ck)
    got = {(r["entity_key"], r["label"]): r["n"] for r in C.entity_category_counts(spark, sink).collect()}
    assert got == dict(expected_counts(first + second))


def test_stream_label_frequencies_and_order(spark, scratch_dir):
    landing, sink, ck = (os.path.join(scratch_dir, d) for d in ("landing", "sink", "ck"))
    rows = made_up_rows(0, 60)
    land(spark, landing, rows[:30])
    C.run_category_frequencies(spark, landing, sink, ck)
    land(spark, landing, rows[30:])
    C.run_category_frequencies(spark, landing, sink, ck)
    freq = Counter()
    for (_, label), n in expected_counts(rows).items():
        freq[label] += n
    want = sorted(freq.items(), key=lambda kv: (-kv[1], kv[0]))
    got = C.category_frequencies(spark, sink).orderBy("category_index").collect()
    assert [(r["category"], r["frequency"]) for r in got] == want
    assert [r["category_index"] for r in got] == list(range(len(want)))


def test_hourly_counts_drop_rows_behind_the_watermark(spark, scratch_dir):
    landing, sink, ck = (os.path.join(scratch_dir, d) for d in ("landing", "sink", "ck"))
    early = made_up_rows(0, 48)
    land(spark, landing, early)
    C.run_hourly_category_counts(spark, landing, sink, ck, watermark="2 hours")
    late = [(1000, "e1", "a", T0, T0 + dt.timedelta(days=3), "web")]
    land(spark, landing, late)
    C.run_hourly_category_counts(spark, landing, sink, ck, watermark="2 hours")
    got = {(r["hour"].replace(tzinfo=dt.timezone.utc), r["label"]): r["n"]
           for r in C.hourly_category_counts(spark, sink).collect()}
    # The late row belongs to the first hour, which closed long before it arrived; the last hours are still open.
    assert got == Counter((at, c if c not in (None, "") else "NA") for _, e, c, at, *_ in early if e is not None)


def test_merging_a_batch_twice_changes_nothing(spark, scratch_dir):
    table = os.path.join(scratch_dir, "counts")
    a, b = made_up_rows(0, 30), made_up_rows(30, 30)
    assert I.merge_batch(spark, table, "a", spark.createDataFrame(a, OBSERVATIONS))
    assert I.merge_batch(spark, table, "b", spark.createDataFrame(b, OBSERVATIONS))
    assert not I.merge_batch(spark, table, "a", spark.createDataFrame(a, OBSERVATIONS))
    got = {(r["entity_key"], r["label"]): (r["n"], r["last_ingested_at"])
           for r in I.current_counts(spark, table).collect()}
    want = expected_counts(a + b)
    assert {k: v[0] for k, v in got.items()} == dict(want)
    latest = max(r[4] for r in a + b if r[1] == "hot")
    assert max(v[1] for k, v in got.items() if k[0] == "hot").replace(tzinfo=dt.timezone.utc) == latest
    log = I.merged_batches(spark, table).collect()
    assert sorted(r["batch"] for r in log) == ["a", "b"]


def test_unique_rows_survive_restarts_and_late_copies(spark, scratch_dir):
    landing, sink, ck = (os.path.join(scratch_dir, d) for d in ("landing", "sink", "ck"))
    first, second = made_up_rows(0, 40), made_up_rows(40, 40)
    before = spark.conf.get(U.STATE_STORE)
    for rows in (first, second, [first[5], second[7], (500, None, None, None, T0, None), (501, None, None, None, T0, None)]):
        land(spark, landing, rows)
        U.run_unique_observations(spark, landing, sink, ck)
    # a stop between writing a batch and noting that it is done: the batch runs again
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(ck, "commits", name))
    U.run_unique_observations(spark, landing, sink, ck)
    got = [tuple(r) for r in U.unique_observations(spark, sink).select("obs_id", "entity_key", "category").collect()]
    want = {r[:3] for r in first + second} | {(500, None, None), (501, None, None)}
    assert len(got) == len(want) and set(got) == want
    assert spark.conf.get(U.STATE_STORE) == before
