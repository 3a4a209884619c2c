"""Listening sessions over midnight and of equal times, and erasing a listener twice."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from earshot.operators.listeners import listening_sessions
from earshot.plans.listeners import erase_listener

SCHEMA = "user_id string, played_ts timestamp, track_key string, start string"


def _sessions(spark, rows):
    return sorted(
        (r.user_id, r.session_start.timestamp(), r.session_end.timestamp(), r.plays, r.tracks)
        for r in listening_sessions(spark.createDataFrame(rows, SCHEMA)).collect()
    )


def test_sessions_as_one_pass_in_time_order_finds_them(spark):
    rng = random.Random(4)
    first = datetime(2009, 4, 30, 20, tzinfo=timezone.utc)
    rows = [(u, first + timedelta(minutes=rng.choice((0, 1, 30)) + 10 * rng.randrange(150)), rng.choice("abc"), "x") for u in ("", "u", "v") for _ in range(120)]
    want, last = [], {}
    for user, at, track, _ in sorted(rows):
        if user not in last or at - last[user]["end"] > timedelta(minutes=30):
            last[user] = {"user": user, "start": at, "plays": 0, "tracks": set()}
            want.append(last[user])
        last[user]["end"] = at
        last[user]["plays"] += 1
        last[user]["tracks"].add(track)
    odd = [(None, first, "a", "x"), ("w", None, "a", "x")]
    assert _sessions(spark, rows + odd) == sorted(
        (s["user"], s["start"].timestamp(), s["end"].timestamp(), s["plays"], len(s["tracks"])) for s in want
    )
    assert len(want) > 6 and any(s["start"].date() != s["end"].date() for s in want)
    assert _sessions(spark, []) == []


def test_a_second_erasure_finds_nothing(spark, data_root, scratch):
    once = {r.table_name: r for r in erase_listener(spark, f"{data_root}/odd", target=f"{scratch}/new").collect()}
    again = erase_listener(spark, f"{scratch}/new").collect()
    assert once["listen_log"].rows_removed and len(again) == 5
    for r in again:
        assert (r.rows_before, r.rows_removed) == (once[r.table_name].rows_before - once[r.table_name].rows_removed, 0)
    assert [r.rows_removed for r in erase_listener(spark, f"{data_root}/odd", "nobody").collect()] == [0] * 5
