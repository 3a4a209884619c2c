"""Stores that are read, merged and replaced while jobs fail: no reader ever sees half a change."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from earshot.plans import refresh
from earshot.sources.files import read_collection, replace_collection
from earshot.storage import matching_paths, publish, published
from earshot.streaming import store as live_store
from earshot.streaming.events import decode_events, publish_replay
from earshot.streaming.store import COUNT_SCHEMA, Compaction, read_store, repair_counts, seed_store, upsert_counts


def rows_of(spark, counts):
    return spark.createDataFrame([(w, "end", k, "A", "T", n) for (w, k), n in counts.items()], COUNT_SCHEMA).coalesce(1)


def content(spark, store):
    return {(r.window_start, r.track_key): r.plays for r in read_store(spark, store).collect()}


def test_the_last_published_state_counts(spark, scratch):
    assert published(spark, scratch) is None
    for i in range(12):
        publish(spark, scratch, {"n": i, "name": "é"})
        assert published(spark, scratch) == {"n": i, "name": "é"}


def test_merging_changes_no_row_and_bounds_what_is_stored(spark, scratch):
    rng, store = random.Random(3), f"{scratch}/store"
    want = {("w0", None): 4, ("w0", "a"): 1}
    seed_store(rows_of(spark, want), store)
    merging = Compaction(spark, store, fan=2, keep=0)
    for batch in range(9):
        counts = {(f"w{rng.randrange(3)}", rng.choice(["a", "b", None])): 10 * batch + i for i in range(2)}
        merging.upsert(rows_of(spark, counts), batch)
        want |= counts
        before = read_store(spark, store)
        merging.merge()
        assert content(spark, store) == want == {(r.window_start, r.track_key): r.plays for r in before.collect()}
    # The last batch again, as after a failure.
    merging.upsert(rows_of(spark, counts), batch)
    assert content(spark, store) == want
    merging._remove_retired()
    left = matching_paths(spark, f"{store}/run=0/batch_id=*") + matching_paths(spark, f"{store}/_merged/*")
    assert len(left) <= 5
    # The starting rows were written by someone else, and stay on disk.
    assert merging.unused() == [f"{store}/run=-1/batch_id=-1"]


def test_an_interrupted_merge_loses_nothing(spark, scratch, monkeypatch):
    store = f"{scratch}/store"
    merging = Compaction(spark, store, fan=2, keep=0)
    for batch in range(3):
        upsert_counts(rows_of(spark, {("w", "a"): batch, (f"w{batch}", "b"): 1}), store, batch)
    want = content(spark, store)

    def killed(*_):
        raise RuntimeError("killed before the new list was published")

    with monkeypatch.context() as patch:
        patch.setattr(live_store, "publish", killed)
        merging.start()
        merging.wait()
    assert content(spark, store) == want
    assert len(merging.unused()) == 1
    assert merging.merge() and content(spark, store) == want
    # Another run's batches are merged and no longer read, but not removed.
    assert not merging.merge() and len(matching_paths(spark, f"{store}/run=0/batch_id=*")) == 3


def failing(spark, n=20):
    """Rows whose last one fails while it is being written."""
    return spark.range(n).select("id", F.when(F.col("id") == n - 1, F.raise_error(F.lit("lost"))).otherwise(F.lit("x")).alias("v"))


def test_a_failed_replacement_leaves_the_store(spark, scratch):
    store = f"{scratch}/store"
    for n in (3, 5, 4):
        replace_collection(spark.range(n), store, ["id"])
        with pytest.raises(Exception, match="lost"):
            replace_collection(failing(spark), store, ["id"])
        assert read_collection(spark, store).count() == n
    reading = read_collection(spark, store)
    replace_collection(spark.range(9), store, ["id"])
    assert (reading.count(), read_collection(spark, store).count()) == (4, 9)


def test_collections_are_switched_together(spark, data_root, scratch, monkeypatch):
    args = {"min_plays": 50, "n": 2, "table": "listen_log"}
    folder, names = f"{data_root}/sf0.001", ("catalog", "stats", "recommendations")
    refresh.refresh_batch_store(spark, folder, scratch, seed=7, **args)
    stored = lambda: [sorted(map(str, refresh.read_batch_store(spark, scratch, name).collect())) for name in names]
    want = stored()

    def killed(*_, **__):
        raise RuntimeError("killed after two of three collections")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "recommend", killed)
        with pytest.raises(RuntimeError):
            refresh.refresh_batch_store(spark, folder, scratch, seed=8, **args)
    assert stored() == want


def test_publishing_goes_on_where_it_stopped(spark, scratch):
    plays = spark.range(1, 26).select(F.col("id").alias("replay_pos"), F.col("id").cast("string").cast("binary").alias("key"))
    plays = plays.withColumn("value", F.col("key"))
    topic, progress = f"{scratch}/topic", f"{scratch}/progress"
    fails = plays.withColumn("value", F.when(F.col("replay_pos") == 17, F.raise_error(F.lit("lost"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="lost"):
        publish_replay(fails, topic, progress, step=10)
    assert publish_replay(plays, topic, progress, step=10) == 2
    assert publish_replay(plays, topic, progress, step=10) == 0
    assert sorted(r.replay_pos for r in spark.read.parquet(topic).collect()) == list(range(1, 26))


def test_missed_plays_are_reported_once_and_repaired(spark, scratch):
    whole = {("w1", "a"): 5, ("w1", None): 3, ("w2", "a"): 2, ("w2", "b"): 1}
    store = f"{scratch}/store"
    upsert_counts(rows_of(spark, {("w1", "a"): 5, ("w1", None): 1, ("w2", "b"): 1}), store, 4)
    repair = lambda: {(r.window_start, r.track_key, r.live_plays, r.true_plays) for r in repair_counts(rows_of(spark, whole), store).collect()}
    assert repair() == {("w1", None, 1, 3), ("w2", "a", 0, 2)}
    assert content(spark, store) == whole
    assert repair() == set()


def test_numbers_that_json_lacks_make_a_value_invalid(spark):
    # Made-up message values.
    values = ['{"user_id":"a","x":NaN}', '{"user_id":"a","x":-Infinity}', '{"user_id":"a","x":1e5}', '{"user_id":12.50}']
    rows = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)], "offset bigint, value binary")
    assert [r.user_id for r in decode_events(rows).orderBy("offset").collect()] == [None, None, "a", "12.5"]
