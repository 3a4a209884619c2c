"""Jobs that start from files, refresh a store, replay the cohort, and use recommendations."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import functions as F

from earshot.operators.playlists import add_recommended
from earshot.operators.recommend import recommendation_hits
from earshot.plans import catalog, charts, cohort, live, recommend
from earshot.plans.log import load_play_files
from earshot.plans.refresh import read_batch_store, refresh_batch_store

ARGS = {"min_plays": 100, "n": 5, "seed": 42, "table": "listen_log"}
NESTED = "user_id string, recommendations array<struct<track_key:string>>"


def test_files_are_numbered_in_name_order_however_they_are_split(spark, scratch):
    # Lines made up for the test, with other line separators, blank lines and a missing last line feed.
    texts = {"b": "x\r\n\n  y \n", "a": "\n".join(f"line {i}   \"é" for i in range(500)), "c": "", "d": "\n\nend"}
    Path(scratch, "in").mkdir()
    for name, text in texts.items():
        Path(scratch, "in", f"{name}.tsv").write_bytes(text.encode())
    want = [line for name in sorted(texts) for line in texts[name].removesuffix("\n").split("\n") if texts[name]]
    for size in ("1000", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = load_play_files(spark, f"{scratch}/in", f"{scratch}/log").orderBy("line_no").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert [(r.line_no, r.line) for r in rows] == list(enumerate(want, 1))


def test_hits_count_first_plays_after_the_cutoff(spark):
    plays = lambda *rows: spark.createDataFrame(rows, "user_id string, track_key string")
    users = spark.createDataFrame([("u",), ("v",), ("silent",)], "user_id string")
    past = plays(("u", "a"), ("v", "a"), ("v", "b"), ("w", "b"), ("v", "c"))
    later = plays(("u", "a"), ("u", "b"), ("u", "b"), ("u", "c"), ("u", "d"), ("v", "a"))
    nested = spark.createDataFrame([("u", [("b",), ("e",)])], NESTED)
    found = {tuple(r) for r in recommendation_hits(users, past, later, nested).collect()}
    assert found == {("u", 3, 1, 2, 1), ("v", 0, 0, 0, 0), ("silent", 0, 0, 0, 0)}


def test_each_playlist_gets_the_best_track_it_lacks(spark):
    lists = {"1": ("u", ["a", None]), "2": ("u", None), "3": ("u", ["b", "a"]), "4": (None, ["x"]), "5": ("v", None), "6": ("u", [])}
    table = spark.createDataFrame(
        [(k, user, "n", tracks, None) for k, (user, tracks) in lists.items()],
        "playlist_id string, user_id string, name string, tracks array<string>, created_at timestamp",
    )
    nested = spark.createDataFrame([("u", [("a",), ("b",)])], NESTED)
    found = {r.playlist_id: (r.added, r.tracks) for r in add_recommended(table, nested).collect()}
    assert found == {
        "1": ("b", ["a", None, "b"]), "2": ("a", ["a"]), "3": (None, ["b", "a"]), "4": (None, ["x"]), "5": (None, None), "6": ("a", ["a"]),
    }


def test_the_cohorts_replay_is_counted_whole(spark, data_root):
    folder = f"{data_root}/sf0.01"
    plays = cohort.draw_cohort(spark, folder, **ARGS).filter("segment = 'live'").orderBy("played_at", "line_no").collect()
    want = Counter()
    for i, play in enumerate(plays):
        minute = (datetime(2026, 3, 14, 9) + timedelta(seconds=i // 2)).replace(second=0)
        for back in range(5):
            want[f"{minute - timedelta(minutes=back):%Y-%m-%dT%H:%M:%SZ}", play.track_key] += 1
    found = live.cohort_live_counts(spark, folder, rate=2, **ARGS)
    assert {(r.window_start, r.track_key): r.plays for r in found.collect()} == want != {}


def test_a_refresh_replaces_all_collections(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    refresh_batch_store(spark, folder, scratch, **(ARGS | {"seed": 7})).collect()
    counts = refresh_batch_store(spark, folder, scratch, **ARGS).first()
    jobs = (catalog.cohort_catalog, charts.cohort_batch_reports, recommend.cohort_recommendations)
    assert tuple(counts) == tuple(job(spark, folder, **ARGS).count() for job in jobs)
    assert counts == refresh_batch_store(spark, folder, scratch, **ARGS).first()
    keys = read_batch_store(spark, scratch, "catalog").agg(F.count_distinct("track_key")).first()[0]
    assert keys == counts.catalog


def test_evaluation_has_a_row_for_each_listener(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = recommend.evaluate_recommendations(spark, folder, cutoff="2008-01-01", **ARGS).collect()
    assert {r.user_id for r in rows} == {r.user_id for r in cohort.cohort_users(spark, folder, 100, 5, 42, "listen_log").collect()}
    assert all(r.hits <= min(r.recommended, r.reachable) and r.reachable <= r.new_tracks and r.recommended <= 10 for r in rows)
