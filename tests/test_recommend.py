"""Recommendation steps with fixed scores, and properties of the ALS result."""

from __future__ import annotations

from pyspark.sql import functions as F

from earshot.operators import recommend as rec
from earshot.plans.recommend import ratings_of, recommend
from earshot.plans.tables import history

CANDIDATES = "user_idx int, recommendations array<struct<track_idx:int,rating:float>>"


def test_fixed_scores_through_ranking_and_nesting(spark):
    # Each user's pool of three best tracks, as the model would return them.
    pools = spark.createDataFrame(
        [
            (1, [(1, 0.9), (2, 0.5), (3, 0.5)]),
            (2, [(1, 0.9), (2, 0.8), (3, 0.03125)]),
            (3, [(1, 0.9), (2, 0.8), (3, 0.7)]),
        ],
        CANDIDATES,
    )
    heard = spark.createDataFrame(
        [(1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3)], "user_idx int, track_idx int"
    )
    top = rec.top_per_user(rec.exclude_heard(rec.flatten_candidates(pools), heard), 2)
    got = sorted((r.user_idx, r.rank, r.track_idx) for r in top.collect())
    assert got == [(1, 1, 2), (1, 2, 3), (2, 1, 3)]
    dictionary = spark.createDataFrame(
        [("user", f"u{i}", 1, i) for i in (1, 2, 3)] + [("track", f"t{i}", 1, i) for i in (1, 2, 3, 4)],
        "kind string, label string, pairs bigint, idx int",
    )
    labels = spark.createDataFrame(
        [(f"t{i}", "A", f"T{i}") for i in (1, 2, 3, 4)], "track_key string, artist_name string, track_name string"
    )
    nested = rec.nest_recommendations(rec.decode_recommendations(top, dictionary, labels), "2026-03-14T12:00:00Z")
    got = {r.user_id: [(x.track_key, x.score) for x in r.recommendations] for r in nested.collect()}
    assert got == {"u1": [("t2", 0.5), ("t3", 0.5)], "u2": [("t3", 0.0312)]}
    preview = rec.preview_recommendations(nested, "u1", 1).collect()
    assert [(r.pos, r.track_key) for r in preview] == [(1, "t2")]


def test_dense_ids_by_frequency_then_label(spark):
    pairs = spark.createDataFrame(
        [("b", "x"), ("a", "x"), ("a", "y"), ("c", "z"), ("c", "x")], "user_id string, track_key string"
    )
    ids = {(r.kind, r.label): r.idx for r in rec.index_ids(pairs).collect()}
    assert ids == {
        ("user", "a"): 0, ("user", "c"): 1, ("user", "b"): 2,
        ("track", "x"): 0, ("track", "y"): 1, ("track", "z"): 2,
    }


def test_als_result_properties(spark, data_root):
    plays = history(spark, f"{data_root}/sf0.01")
    ratings, _ = ratings_of(plays)
    heard = {(r.user_id, r.track_key) for r in ratings.select("user_id", "track_key").collect()}
    shared = {r.track_key for r in ratings.select("track_key").distinct().collect()}
    users = {r.user_id for r in ratings.select("user_id").distinct().collect()}
    first = recommend(plays, computed_at="2026-03-14T12:00:00Z")
    rows = first.collect()
    assert rows and len({r.computed_at for r in rows}) == 1
    for r in rows:
        keys = [x.track_key for x in r.recommendations]
        scores = [x.score for x in r.recommendations]
        assert r.user_id in users
        assert 1 <= len(keys) <= 10 and len(set(keys)) == len(keys)
        assert all(k in shared and (r.user_id, k) not in heard for k in keys)
        assert scores == sorted(scores, reverse=True)
    again = recommend(plays, computed_at="2026-03-14T12:00:00Z")
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_no_ratings_give_no_rows(spark):
    plays = spark.createDataFrame([("u1", "k", "A", "T")], "user_id string, track_key string, artist_name string, track_name string")
    assert recommend(plays.filter(F.lit(False))).count() == 0


def test_factors_and_candidate_pools(spark, data_root):
    from earshot.plans import recommend as plan

    data_dir = f"{data_root}/sf0.01"
    ratings, dictionary = ratings_of(history(spark, data_dir))
    users = ratings.select("user_idx").distinct().count()
    tracks = ratings.select("track_idx").distinct().count()
    factors = plan.train_als(spark, data_dir).collect()
    assert sum(r.kind == "user" for r in factors) == users
    assert sum(r.kind == "track" for r in factors) == tracks
    assert all(len(r.features) == 10 for r in factors)
    pools = plan.candidate_tracks(spark, data_dir).groupBy("user_idx").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("track_idx").alias("d")
    ).collect()
    assert len(pools) == users
    assert all(r.n == r.d == min(1010, tracks) for r in pools)
