"""Playlist changes: hand-built steps, and the whole change tables against a
plain sequential replay written in Python."""

from __future__ import annotations

import datetime as dt

import pytest

from earshot.operators import playlists as pl

SCHEMA = "playlist_id string, user_id string, name string, tracks array<string>, created_at timestamp"
CHANGES = (
    "change_id bigint, op string, playlist_id string, user_id string, name string, "
    "tracks array<string>, requested_at timestamp"
)
T0 = dt.datetime(2026, 3, 14, 9, 0, 0)


def _change(i, op, pid, user=None, tracks=None):
    return (i, op, pid, user, None, tracks, T0 + dt.timedelta(seconds=i))


def _as_dict(df):
    return {r.playlist_id: (r.user_id, r.tracks) for r in df.collect()}


def test_hand_built_steps(spark):
    table = spark.createDataFrame([], SCHEMA)
    changes = spark.createDataFrame(
        [
            _change(1, "insert", "p1", "u1", ["a"]),
            _change(2, "insert", "p2", "u2", []),
            _change(3, "insert", "p1", "u9", ["z"]),
            _change(4, "append", "p1", tracks=["b"]),
            _change(5, "append", "p1", tracks=["a"]),
            _change(6, "append", "p9", tracks=["c"]),
            _change(7, "rename", "p2"),
            _change(8, "delete", "p1"),
            _change(9, "delete", "p9"),
        ],
        CHANGES,
    )
    assert _as_dict(pl.apply_changes(table, changes)) == {"p2": ("u2", [])}
    upto_appends = changes.filter("change_id <= 6")
    assert _as_dict(pl.apply_changes(table, upto_appends)) == {
        "p1": ("u1", ["a", "b", "a"]),
        "p2": ("u2", []),
    }
    found = pl.find_playlists(pl.apply_changes(table, upto_appends), user_id="u1")
    assert [r.playlist_id for r in found.collect()] == ["p1"]
    audit = {r.op: (r.applied, r.ignored) for r in pl.change_audit(table, changes).collect()}
    assert audit == {"insert": (2, 1), "append": (2, 1), "delete": (1, 1), "rename": (0, 1)}


def test_delete_then_insert_makes_a_new_playlist(spark):
    table = spark.createDataFrame([("p1", "u1", "old", ["x"], T0)], SCHEMA)
    changes = spark.createDataFrame(
        [
            _change(1, "append", "p1", tracks=["y"]),
            _change(2, "delete", "p1"),
            _change(3, "append", "p1", tracks=["lost"]),
            _change(4, "insert", "p1", "u2", None),
            _change(5, "append", "p1", tracks=None),
            _change(6, "append", "p1", tracks=["n"]),
        ],
        CHANGES,
    )
    assert _as_dict(pl.apply_changes(table, changes)) == {"p1": ("u2", ["n"])}


def replay(table_rows, change_rows):
    """Apply the changes one at a time, in change_id order, the slow obvious way."""
    state = {r.playlist_id: r.asDict() for r in table_rows}
    for c in sorted(change_rows, key=lambda r: r.change_id):
        pid = c.playlist_id
        if c.op == "insert" and pid not in state:
            state[pid] = {
                "playlist_id": pid,
                "user_id": c.user_id,
                "name": c.name,
                "tracks": c.tracks,
                "created_at": c.requested_at,
            }
        elif c.op == "append" and pid in state and c.tracks:
            state[pid]["tracks"] = list(state[pid]["tracks"] or []) + list(c.tracks)
        elif c.op == "delete":
            state.pop(pid, None)
    return state


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_change_table_matches_sequential_replay(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/playlists.parquet")
    changes = spark.read.parquet(f"{data_root}/{folder}/playlist_changes.parquet")
    want = replay(table.collect(), changes.collect())
    got = {r.playlist_id: r.asDict() for r in pl.apply_changes(table, changes).collect()}
    assert got == want
    inserted = replay(table.collect(), [c for c in changes.collect() if c.op == "insert"])
    got_ins = {r.playlist_id: r.asDict() for r in pl.insert_playlists(table, changes).collect()}
    assert got_ins == inserted
    appended = replay(table.collect(), [c for c in changes.collect() if c.op == "append"])
    got_app = {r.playlist_id: r.asDict() for r in pl.append_tracks(table, changes).collect()}
    assert got_app == appended


@pytest.mark.parametrize("bucket", [1, 3, 1 << 16])
def test_audit_matches_sequential_replay_for_any_bucket(spark, data_root, bucket):
    from pyspark.sql import functions as F

    table = spark.read.parquet(f"{data_root}/odd/playlists.parquet")
    changes = spark.read.parquet(f"{data_root}/odd/playlist_changes.parquet")
    exists = {r.playlist_id for r in table.collect()}
    want = {}
    for c in sorted(changes.collect(), key=lambda r: r.change_id):
        state = c.playlist_id in exists
        want[c.change_id] = state
        if c.op == "insert":
            exists.add(c.playlist_id)
        elif c.op == "delete":
            exists.discard(c.playlist_id)
    flagged = pl.existence_before(table, changes, bucket).select("change_id", F.col("exists"))
    assert {r.change_id: r.exists for r in flagged.collect()} == want
