"""The live-count stream over a file topic: late data, replays, batch equality.

Messages are made up for the test: one track, hand-picked send times.
"""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql import functions as F

from earshot.streaming.events import decode_events, encode_events
from earshot.streaming.live import live_counts, run_until_caught_up
from earshot.streaming.store import read_store, seed_store, upsert_counts
from earshot.streaming.windows import sliding_track_counts, with_event_time

RECORDS = "partition int, offset bigint, ts timestamp, key binary, value binary"


def _record(i, sent_at):
    value = {"user_id": "u1", "played_at": "2009-05-01T00:00:00Z", "artist_name": "A",
             "track_name": "T", "track_key": "a||t"}
    if sent_at is not None:
        value["sent_at"] = sent_at
    return (0, i, dt.datetime(2026, 3, 14, 9, 0, i), b"u1", json.dumps(value).encode())


def _publish(spark, topic, batch):
    spark.createDataFrame(batch, RECORDS).coalesce(1).write.mode("append").parquet(topic)
    time.sleep(1.1)


def _emitted(spark, store):
    rows = spark.read.parquet(store).filter("batch_id >= 0").collect()
    out = {}
    for r in rows:
        out.setdefault(r.batch_id, {})[r.window_start[11:16]] = r.plays
    return [out[b] for b in sorted(out)]


def test_late_events_count_only_in_open_windows(spark, scratch):
    topic, store, ckpt = f"{scratch}/topic", f"{scratch}/store", f"{scratch}/ckpt"
    batches = [
        ["2026-03-14T10:00:30Z", "2026-03-14T10:01:00Z", None],
        ["2026-03-14T10:10:00Z"],
        ["2026-03-14T10:10:10Z"],
        ["2026-03-14T10:02:00Z"],
        ["2026-03-14T10:06:30Z"],
    ]
    n = 0
    for times in batches:
        recs = []
        for t in times:
            recs.append(_record(n, t))
            n += 1
        _publish(spark, topic, recs)
    run_until_caught_up(spark, topic, store, ckpt, options={"maxFilesPerTrigger": "1"})
    assert _emitted(spark, store) == [
        {"09:56": 1, "09:57": 2, "09:58": 2, "09:59": 2, "10:00": 2, "10:01": 1},
        {"10:06": 1, "10:07": 1, "10:08": 1, "10:09": 1, "10:10": 1},
        {"10:06": 2, "10:07": 2, "10:08": 2, "10:09": 2, "10:10": 2},
        {"10:05": 1, "10:06": 3},
    ]


def test_restart_continues_from_saved_state(spark, scratch):
    topic, store, ckpt = f"{scratch}/topic", f"{scratch}/store", f"{scratch}/ckpt"
    _publish(spark, topic, [_record(0, "2026-03-14T10:00:30Z")])
    run_until_caught_up(spark, topic, store, ckpt)
    _publish(spark, topic, [_record(1, "2026-03-14T10:10:00Z")])
    run_until_caught_up(spark, topic, store, ckpt)
    _publish(spark, topic, [_record(2, "2026-03-14T10:10:30Z")])
    run_until_caught_up(spark, topic, store, ckpt)
    final = {r.window_start[11:16]: r.plays for r in read_store(spark, store).collect()}
    assert final["10:06"] == 2 and final["10:10"] == 2 and final["10:00"] == 1


def test_upsert_is_harmless_to_replay(spark, scratch):
    store = f"{scratch}/store"
    cols = "window_start string, window_end string, track_key string, artist_name string, track_name string, plays bigint"
    seed_store(spark.createDataFrame([("w1", "e1", None, "A", "T", 4), ("w2", "e2", "k", "A", "T", 1)], cols), store)
    update = spark.createDataFrame([("w1", "e1", None, "A", "T", 6)], cols)
    upsert_counts(update, store, 0)
    upsert_counts(update, store, 0)
    assert upsert_counts(spark.createDataFrame([], cols), store, 1) is False
    got = sorted((r.window_start, r.track_key, r.plays) for r in read_store(spark, store).collect())
    assert got == [("w1", None, 6), ("w2", "k", 1)]


def test_stream_equals_batch_without_late_data(spark, data_root, scratch):
    messages = spark.read.parquet(f"{data_root}/sf0.01/play_messages.parquet")
    store = f"{scratch}/store"
    seed_store(spark.createDataFrame([], sliding_track_counts(with_event_time(decode_events(messages))).schema), store)
    run_until_caught_up(spark, f"{data_root}/sf0.01", store, f"{scratch}/ckpt", glob="play_messages.parquet")
    streamed = read_store(spark, store).select("window_start", "track_key", "plays")
    batch = live_counts(messages).select("window_start", "track_key", "plays")
    def key(r):
        return tuple((v is None, "" if v is None else v) for v in r)

    assert sorted(streamed.collect(), key=key) == sorted(batch.collect(), key=key)
    total = batch.agg(F.sum("plays")).first()[0]
    events = with_event_time(decode_events(messages)).count()
    assert total == 5 * events


def test_encode_then_decode_round_trip(spark):
    # A made-up play with an empty artist and non-ASCII text.
    plays = spark.createDataFrame(
        [("u1", "2009-05-01T10:00:00Z", "", "雨 空", "x||雨 空")],
        "user_id string, played_at string, artist_name string, track_name string, track_key string",
    )
    enc = encode_events(plays)
    assert "雨" in enc.first().value.decode("utf-8")
    dec = decode_events(enc.select("key", "value")).first()
    assert (dec.user_id, dec.sent_at, dec.artist_name, dec.track_name) == (
        "u1", "2009-05-01T10:00:00Z", "", "雨 空")


def test_subscription_latest_skips_present_records(spark, data_root, scratch):
    from earshot.plans.live import read_event_stream_latest
    from earshot.streaming.events import read_event_stream

    data_dir = f"{data_root}/sf0.01"
    total = spark.read.parquet(f"{data_dir}/play_messages.parquet").count()
    assert read_event_stream_latest(spark, data_dir, "earliest").count() == total
    assert read_event_stream_latest(spark, data_dir, "latest").count() == 0

    topic, sink, ckpt = f"{scratch}/topic", f"{scratch}/sink", f"{scratch}/ckpt"
    _publish(spark, topic, [_record(0, "2026-03-14T10:00:00Z")])

    def run():
        stream = read_event_stream(spark, topic, "latest", checkpoint=ckpt)
        q = (stream.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        q.awaitTermination()
        return spark.read.schema(RECORDS).parquet(sink).count()

    assert run() == 0
    later = dt.datetime.now() + dt.timedelta(minutes=1)
    fresh = [(0, 1, later, b"u1", b"{}"), (0, 2, later, b"u1", b"{}")]
    spark.createDataFrame(fresh, RECORDS).coalesce(1).write.mode("append").parquet(topic)
    assert run() == 2
    assert run() == 2


def test_compaction_keeps_the_latest_rows(spark, scratch):
    from earshot.streaming.store import compact_store

    cols = "window_start string, window_end string, track_key string, artist_name string, track_name string, plays bigint"
    store, compacted = f"{scratch}/store", f"{scratch}/compacted"
    seed_store(spark.createDataFrame([("w1", "e1", "k", "A", "T", 1), ("w2", "e2", None, "A", "T", 2)], cols), store)
    upsert_counts(spark.createDataFrame([("w1", "e1", "k", "A", "T", 5)], cols), store, 0)
    upsert_counts(spark.createDataFrame([("w2", "e2", None, "B", "U", 7)], cols), store, 1)
    compact_store(spark, store, compacted)
    assert sorted(map(str, read_store(spark, compacted).collect())) == sorted(
        map(str, read_store(spark, store).collect())
    )
    upsert_counts(spark.createDataFrame([("w1", "e1", "k", "A", "T", 6)], cols), compacted, 0)
    got = {(r.window_start, r.track_key): r.plays for r in read_store(spark, compacted).collect()}
    assert got == {("w1", "k"): 6, ("w2", None): 7}


def test_encoded_live_plays_parse_back_to_their_fields(spark, data_root):
    from earshot.plans.live import encode_events as encode_job
    from earshot.plans.tables import keyed_rows

    data_dir = f"{data_root}/odd"
    rows = {r.line_no: r for r in keyed_rows(spark, data_dir).filter("played_at >= '2009-05-01'").collect()}
    encoded = encode_job(spark, data_dir).collect()
    assert len(encoded) == len(rows)
    for e in encoded:
        src = rows[e.line_no]
        obj = json.loads(bytes(e.value).decode("utf-8"))
        assert bytes(e.key).decode("utf-8") == src.user_id
        assert obj == {
            "user_id": src.user_id, "played_at": src.played_at, "sent_at": src.played_at,
            "artist_name": src.artist_name, "track_name": src.track_name, "track_key": src.track_key,
        }


def test_published_offsets_follow_replay_order(spark, data_root, scratch):
    from earshot.operators import cohort as co
    from earshot.plans.tables import keyed_rows
    from earshot.streaming.events import publish_events

    replay = co.order_for_replay(co.live_rows(keyed_rows(spark, f"{data_root}/odd")))
    publish_events(encode_events(replay), f"{scratch}/topic")
    landed = spark.read.parquet(f"{scratch}/topic").collect()
    assert sorted(r.replay_pos for r in landed) == list(range(1, len(landed) + 1))
    by_partition, partition_of = {}, {}
    for r in landed:
        by_partition.setdefault(r.partition, []).append((r.offset, r.replay_pos))
        assert partition_of.setdefault(bytes(r.key), r.partition) == r.partition
    for items in by_partition.values():
        items.sort()
        assert [o for o, _ in items] == list(range(len(items)))
        assert [p for _, p in items] == sorted(p for _, p in items)


def test_repeating_trigger_keeps_the_store_current(spark, scratch):
    from earshot.streaming.events import read_event_stream
    from earshot.streaming.live import start_live_counts

    topic, store, ckpt = f"{scratch}/topic", f"{scratch}/store", f"{scratch}/ckpt"
    _publish(spark, topic, [_record(0, "2026-03-14T10:00:30Z")])
    records = read_event_stream(spark, topic, "earliest", checkpoint=ckpt)
    query = start_live_counts(records, store, ckpt, trigger_every="1 second")
    try:
        query.processAllAvailable()
        _publish(spark, topic, [_record(1, "2026-03-14T10:00:40Z")])
        query.processAllAvailable()
    finally:
        query.stop()
    final = {r.window_start[11:16]: r.plays for r in read_store(spark, store).collect()}
    assert final == {"09:56": 2, "09:57": 2, "09:58": 2, "09:59": 2, "10:00": 2}
