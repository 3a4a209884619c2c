"""The search for the best tracks, against a comparison of all users with all tracks."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from earshot.operators import recommend as rec
from earshot.operators.best_tracks import _keys, _unheard, best_tracks
from earshot.plans import recommend as plan
from earshot.plans.recommend import ratings_of
from earshot.plans.tables import history
from earshot.streaming.events import decode_events

USERS = "user_idx int, features array<float>, heard array<int>"


def invented(spark, n_users=60, n_tracks=700):
    rng = np.random.default_rng(6)
    users = rng.normal(size=(n_users, 4)).astype(np.float32)
    tracks = (rng.normal(size=(n_tracks, 4)) * rng.pareto(1.5, (n_tracks, 1))).astype(np.float32)
    tracks[5:9], users[3] = tracks[4], 0
    heard = [None if i % 7 == 0 else rng.choice(n_tracks, i, replace=False).tolist() for i in range(n_users)]
    table = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(zip(users.tolist(), heard))], USERS)
    return users, tracks, heard, table.repartition(3), spark.createDataFrame(list(enumerate(tracks.tolist())), "track_idx int, features array<float>")


@pytest.mark.parametrize("block", [100, 10_000])
@pytest.mark.parametrize(("pool", "n"), [(50, None), (50, 10), (1000, 10)])
def test_same_tracks_as_a_comparison_of_all(spark, block, pool, n):
    users, tracks, heard, user_table, track_table = invented(spark)
    scores = (users.astype(np.float64) @ tracks.astype(np.float64).T).astype(np.float32) + np.float32(0)
    found = {r.user_idx: r for r in best_tracks(user_table, track_table, pool, n, block).collect()}
    assert len(found) == len(users)
    for i, row in enumerate(scores):
        best = sorted(range(len(tracks)), key=lambda t: (-row[t], t))[:pool]
        want = [(t, float(row[t])) for t in best if t not in (heard[i] or [])][:n]
        assert [(r.track_idx, r.rating) for r in found[i].recommendations] == want
    if pool == 50:
        assert sum(r.scored for r in found.values()) < 0.95 * len(users) * len(tracks)


def test_memory_does_not_grow_with_the_users_of_a_batch():
    n_users, pool = 2_000, 1_000
    tracks = np.arange(pool)
    best = _keys(np.linspace(1, 0, pool), tracks).tobytes()
    heard = [None if i % 2 else [0, 2, i] for i in range(n_users)]
    columns = [pa.array(range(n_users), pa.int32()), pa.array([best] * n_users, pa.binary()), pa.array(heard, pa.list_(pa.int32())),
               pa.array([pool] * n_users, pa.int64())]
    batch = pa.record_batch(columns, ["user_idx", "best", "heard", "scored"])
    users = 0
    tracemalloc.start()
    try:
        for part in _unheard(iter([batch]), None):
            for user, found in zip(part.column("user_idx").to_pylist(), part.column("recommendations")):
                assert np.array_equal(found.values.field("track_idx"), np.setdiff1d(tracks, heard[user] or []))
                users += 1
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert users == n_users
    assert most < 32e6


def test_same_pools_as_the_models_own_search(spark, data_root):
    ratings, _ = ratings_of(history(spark, f"{data_root}/sf0.01"))
    model = rec.train_als(ratings)
    scores = lambda table: {r.user_idx: [x.rating for x in r.recommendations] for r in table.collect()}
    mine, theirs = scores(rec.candidate_tracks(model, 50)), scores(model.recommendForAllUsers(50))
    assert mine.keys() == theirs.keys()
    assert all(np.allclose(mine[u], theirs[u], atol=1e-5) for u in mine)


def test_fresh_recommendations_leave_out_live_plays(spark, data_root):
    folder = f"{data_root}/sf0.01"
    live = {(r.user_id, r.track_key) for r in decode_events(spark.read.parquet(f"{folder}/play_messages.parquet")).collect()}
    lists = lambda job: {r.user_id: [(x.track_key, x.score) for x in r.recommendations] for r in job(spark, folder).collect()}
    served, fresh = lists(plan.recommend_tracks), lists(plan.fresh_recommendations)
    for user, tracks in fresh.items():
        assert not any((user, key) in live for key, _ in tracks)
        left = [t for t in served.get(user, []) if (user, t[0]) not in live]
        assert tracks[: len(left)] == left
    assert fresh != served

