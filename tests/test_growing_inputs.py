"""Jobs on tables that are folders of part files, on stores that live on, and under other cluster settings."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from earshot.operators.numbering import number_rows
from earshot.plans import live, recommend, tables
from earshot.sources.files import read_json_array, write_json_array
from earshot.sources.log import positional_quoted
from earshot.streaming import events as ev
from earshot.streaming.store import read_store, run_number, seed_store, upsert_counts

COUNTS = "window_start string, window_end string, track_key string, artist_name string, track_name string, plays bigint"


@pytest.fixture()
def in_parts(spark, data_root, scratch):
    """The live tables as folders of several part files."""
    for name in ("play_messages", "window_store"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_streams_read_all_part_files(spark, data_root, in_parts):
    whole = f"{data_root}/sf0.001"
    for job in (live.live_window_counts, live.stream_updates):
        rows = lambda folder: sorted(map(str, job(spark, folder).drop("artist_name", "track_name").collect()))
        assert rows(in_parts) == rows(whole) != []
    assert live.read_event_stream_latest(spark, in_parts, "earliest").count() == tables.read_table(spark, whole, "play_messages").count()


def test_an_empty_topic_gives_no_updates(spark, scratch):
    spark.createDataFrame([], ev.RECORD_SCHEMA).write.parquet(f"{scratch}/play_messages.parquet")
    assert live.stream_updates(spark, scratch).count() == 0


def test_a_new_checkpoint_never_replaces_older_rows(spark, scratch):
    store = f"{scratch}/store"
    row = lambda key, plays: spark.createDataFrame([("a", "b", key, "x", "y", plays)], COUNTS)
    seed_store(row("old", 5), store)
    first = run_number(spark, store, f"{scratch}/one")
    upsert_counts(row("k", 2), store, 0, first)
    upsert_counts(row("old", 7), store, 1, first)
    second = run_number(spark, store, f"{scratch}/two")
    upsert_counts(row("k", 9), store, 0, second)
    upsert_counts(row("k", 9), store, 0, second)
    assert (first, run_number(spark, store, f"{scratch}/one")) == (0, 0)
    assert {r.track_key: r.plays for r in read_store(spark, store).collect()} == {"old": 7, "k": 9}


def test_latest_delivers_what_is_appended_whatever_its_time(spark, scratch):
    topic, checkpoint, sink = f"{scratch}/topic", f"{scratch}/checkpoint", f"{scratch}/sink"
    old = datetime(2001, 1, 1)
    add = lambda offsets: spark.createDataFrame(
        [(o % 2, o, old + timedelta(seconds=o), b"k", b"v") for o in offsets], ev.RECORD_SCHEMA
    ).write.mode("append").parquet(topic)

    def run():
        stream = ev.read_event_stream(spark, topic, "latest", checkpoint=checkpoint)
        stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).format("parquet").start(sink).awaitTermination()

    add(range(4))
    run()
    add(range(4, 7))
    run()
    run()
    assert sorted(r.offset for r in spark.read.schema(ev.RECORD_SCHEMA).parquet(sink).collect()) == [4, 5, 6]


def test_publishing_goes_on_behind_the_last_offset(spark, scratch):
    plays = spark.createDataFrame([(i, f"u{i % 5}".encode(), b"v") for i in range(1, 21)], "replay_pos bigint, key binary, value binary")
    for _ in range(2):
        ev.publish_events(plays, f"{scratch}/topic")
    for _, group in spark.read.parquet(f"{scratch}/topic").toPandas().groupby("partition"):
        assert sorted(group.offset) == list(range(len(group)))
    sent = ev.kafka_rows(plays.withColumn("value", F.col("replay_pos").cast("string").cast("binary")), "replay_pos")
    for part in sent.rdd.glom().collect():
        places = [(r.partition, int(r.value)) for r in part]
        assert places == sorted(places)


def test_values_that_are_not_one_object_are_null(spark):
    values = ["{'user_id':'a'}", '{"user_id":"a"} trailing', '{"user_id":"a"},{"user_id":"b"}', '{"user_id":"a"', "", '{"user_id":"a"}']
    rows = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)], "offset bigint, value binary")
    assert {r.offset: r.user_id for r in ev.decode_events(rows).collect()} == {0: None, 1: None, 2: None, 3: None, 4: None, 5: "a"}


def test_numbering_with_groups_sorts_once(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        numbered = number_rows(spark.range(1000).withColumn("g", F.col("id") % 2), ["id"], groups=["g"])
        numbered.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert numbered.agg(F.max("pos")).first()[0] == 500
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_row_limit_leaves_json_arrays_whole(spark, scratch):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "10")
    try:
        write_json_array(spark.range(100).selectExpr("CAST(id AS STRING) AS k"), f"{scratch}/json", "k", ["k"])
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert read_json_array(spark, f"{scratch}/json", "k string").count() == 100


def test_positional_reading_keeps_every_field(spark):
    lines = spark.createDataFrame([(1, "a\tb"), (2, "\t".join("abcdefgh")), (3, "")], "line_no bigint, line string")
    rows = positional_quoted(lines)
    assert (rows.count(), rows.columns[-1]) == (2, "_c7")


def test_recommendations_do_not_depend_on_partitions(spark, data_root):
    plays = tables.history(spark, f"{data_root}/sf0.01")
    found = []
    for partitions in ("4", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append({r.user_id: r.recommendations for r in recommend.recommend(plays, computed_at="x").collect()})
    assert found[0] == found[1] != {}


def test_totals_merge_history_and_stream(spark, data_root):
    folder = f"{data_root}/sf0.01"
    totals = live.merged_track_totals(spark, folder).agg(F.sum("history_plays"), F.sum("live_plays"), F.sum("total_plays"), F.count("track_key")).first()
    keyed = ev.decode_events(tables.read_table(spark, folder, "play_messages")).where("track_key IS NOT NULL")
    past = tables.keyed_rows(spark, folder).where("played_at < '2009-05-01'")
    assert totals[:3] == (past.count(), keyed.count(), past.count() + keyed.count())
    assert totals[3] == past.select("track_key").union(keyed.select("track_key")).distinct().count()
