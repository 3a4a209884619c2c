"""Recommendation jobs over the history plays.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import cohort as co
from earshot.operators import recommend as rec
from earshot.operators.stats import as_read_back, track_labels
from earshot.plans.charts import cohort_history
from earshot.plans.cohort import cohort_users, draw_cohort
from earshot.plans.sql_parts import RATED_PAIRS
from earshot.plans.tables import history, read_table
from earshot.sources.files import read_collection, replace_collection
from earshot.storage import new_location
from earshot.streaming.events import decode_events

log = logging.getLogger(__name__)

MIN_LISTENERS = 2
TOP_N = 10
POOL = 1010

RECOMMENDATION_SCHEMA = f"user_id string, recommendations {rec.RECOMMENDATION_TYPE}, computed_at string"


def now_iso() -> str:
    """The current UTC time in the ISO text form, read once per run."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def ratings_of(plays: DataFrame, min_listeners: int = MIN_LISTENERS) -> tuple[DataFrame, DataFrame]:
    """The rating table and its id dictionary.

    The play counts per pair are checkpointed, so the plays are scanned and
    aggregated once; the listener counts, the shared-track filter, the
    dictionary and the rating table all read the (much smaller) pairs.
    """
    pairs = rec.user_track_counts(plays).checkpoint(eager=True)
    rated = rec.rated_pairs(plays, min_listeners, pairs=pairs)
    dictionary = rec.index_ids(rated)
    return rec.build_ratings(rated, dictionary), dictionary


def user_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.user_track_counts(history(spark, data_dir))


def track_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.track_listeners(user_track_counts(spark, data_dir))


def shared_tracks(spark: SparkSession, data_dir: str, min_listeners: int = MIN_LISTENERS) -> DataFrame:
    return rec.shared_tracks(track_listeners(spark, data_dir), min_listeners)


def restrict_to_shared(spark: SparkSession, data_dir: str, min_listeners: int = MIN_LISTENERS) -> DataFrame:
    pairs = user_track_counts(spark, data_dir)
    return rec.restrict_to_shared(pairs, rec.shared_tracks(rec.track_listeners(pairs), min_listeners))


def implicit_rating(spark: SparkSession, data_dir: str, min_listeners: int = MIN_LISTENERS) -> DataFrame:
    return rec.rated_pairs(history(spark, data_dir), min_listeners)


def index_ids(spark: SparkSession, data_dir: str, min_listeners: int = MIN_LISTENERS) -> DataFrame:
    return rec.index_ids(rec.rated_pairs(history(spark, data_dir), min_listeners))


def build_ratings(spark: SparkSession, data_dir: str, min_listeners: int = MIN_LISTENERS) -> DataFrame:
    return ratings_of(history(spark, data_dir), min_listeners)[0]


def interaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.interaction_summary(build_ratings(spark, data_dir))


def user_top_tracks(spark: SparkSession, data_dir: str, user_id: str | None = None, n: int = 5) -> DataFrame:
    """One user's most played shared tracks; by default the smallest rated user id."""
    ratings = build_ratings(spark, data_dir)
    who = user_id if user_id is not None else ratings.select(F.min("user_id")).scalar()
    return rec.user_top_tracks(ratings, who, n)


def train_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted user and track factors."""
    ratings = build_ratings(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return rec.model_factors(rec.train_als(ratings)).checkpoint(eager=True)
    finally:
        ratings.unpersist()


def candidate_tracks(spark: SparkSession, data_dir: str, pool: int = POOL) -> DataFrame:
    """Each user's best-scored tracks, heard ones included, one row per candidate."""
    ratings = build_ratings(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = rec.train_als(ratings)
        return rec.flatten_candidates(rec.candidate_tracks(model, pool)).checkpoint(eager=True)
    finally:
        ratings.unpersist()


def recommend(
    plays: DataFrame,
    n: int = TOP_N,
    min_listeners: int = MIN_LISTENERS,
    pool: int = POOL,
    computed_at: str | None = None,
    rank: int = 10,
    max_iter: int = 10,
    reg: float = 0.1,
    seed: int = 42,
    blocks: int = rec.ALS_BLOCKS,
    also_heard: DataFrame | None = None,
) -> DataFrame:
    """History plays to at most ``n`` unheard shared tracks per user, nested.

    The pool is cut to ``pool`` before heard tracks are removed, so a heavy
    listener can get fewer than ``n``.  Tracks in ``also_heard`` (user_id, track_key) are
    removed, too, without a part in the model.  ``blocks`` is for :func:`rec.train_als`.
    Empty ratings give an empty result.
    The result is checkpointed so the model is not refitted by later actions; the share of
    user-track pairs that were scored goes to the log.
    """
    spark = plays.sparkSession
    ratings, dictionary = ratings_of(plays, min_listeners)
    ratings = ratings.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if ratings.isEmpty():
            return spark.createDataFrame([], RECOMMENDATION_SCHEMA)
        model = rec.train_als(ratings, rank=rank, max_iter=max_iter, reg=reg, seed=seed, blocks=blocks)
        heard = ratings.select("user_idx", "track_idx")
        if also_heard is not None:
            known = also_heard.join(rec.user_index(dictionary), "user_id").join(rec.track_index(dictionary), "track_key")
            heard = heard.union(known.select("user_idx", "track_idx"))
        found = rec.unheard_tracks(model, rec.heard_tracks(heard), n, pool).checkpoint(eager=True)
        users, scored = found.agg(F.count(F.lit(1)), F.sum("scored")).first()
        log.info("%.1f %% of all user-track pairs were scored", 100 * scored / (users * model.itemFactors.count()))
        top = found.select("user_idx", F.posexplode("recommendations").alias("_place", "_track")).select(
            "user_idx", (F.col("_place") + 1).alias("rank"), "_track.track_idx", F.col("_track.rating").alias("score")
        )
        labels = track_labels(plays.join(ratings.select("track_key").distinct(), "track_key", "left_semi"))
        decoded = rec.decode_recommendations(top, dictionary, labels)
        nested = rec.nest_recommendations(decoded, computed_at or now_iso())
        return nested.checkpoint(eager=True)
    finally:
        ratings.unpersist()


def store_recommendations(nested: DataFrame, target: str) -> DataFrame:
    """Fully replace the recommendation store, one row per user."""
    replace_collection(nested, target, ["user_id"])
    return read_collection(nested.sparkSession, target)


def recommend_tracks(
    spark: SparkSession, data_dir: str, target: str | None = None, blocks: int = rec.ALS_BLOCKS
) -> DataFrame:
    """Recommend tracks to every listener and store them at ``target``, replacing earlier ones."""
    found = recommend(history(spark, data_dir), blocks=blocks)
    return store_recommendations(found, target or new_location(spark, "recommendations"))


def fresh_recommendations(
    spark: SparkSession, data_dir: str, target: str | None = None, blocks: int = rec.ALS_BLOCKS
) -> DataFrame:
    """As :func:`recommend_tracks`, but without what listeners have meanwhile played in the live stream."""
    live = decode_events(read_table(spark, data_dir, "play_messages")).select("user_id", "track_key").dropna()
    found = recommend(history(spark, data_dir), blocks=blocks, also_heard=live.distinct())
    return store_recommendations(found, target or new_location(spark, "fresh-recommendations"))


def cohort_recommendations(
    spark: SparkSession, data_dir: str, target: str | None = None, blocks: int = rec.ALS_BLOCKS, **cohort_args
) -> DataFrame:
    """Recommend tracks to the drawn cohort and store them at ``target``, replacing earlier ones."""
    found = recommend(cohort_history(spark, data_dir, **cohort_args), blocks=blocks)
    return store_recommendations(found, target or new_location(spark, "cohort-recommendations"))


def evaluate_recommendations(spark: SparkSession, data_dir: str, **cohort_args) -> DataFrame:
    """Compare each cohort user's recommendations with the tracks they first played after the cutoff.

    The share of recommendations that were played, over all users, goes to the log.
    """
    rows = draw_cohort(spark, data_dir, **cohort_args)
    past, later = rows.filter(F.col("segment") == co.HISTORY), rows.filter(F.col("segment") == co.LIVE)
    users = cohort_users(spark, data_dir, **{k: v for k, v in cohort_args.items() if k != "cutoff"})
    found = rec.recommendation_hits(users, past, later, recommend(as_read_back(past)), MIN_LISTENERS).checkpoint()
    hits, told = found.agg(F.sum("hits"), F.sum("recommended")).first()
    log.info("%d of %d recommendations were played (%.2f %%)", hits or 0, told or 0, 100 * (hits or 0) / (told or 1))
    return found


# Reference SQL (DuckDB, tables as views) for the recommender inputs.

USER_TRACK_COUNTS_SQL = f"""
WITH {RATED_PAIRS}
SELECT user_id, track_key, plays FROM pairs
"""

TRACK_LISTENERS_SQL = f"""
WITH {RATED_PAIRS}
SELECT track_key, count(DISTINCT user_id) AS listeners FROM pairs GROUP BY track_key
"""

SHARED_TRACKS_SQL = f"""
WITH {RATED_PAIRS}
SELECT track_key, count(DISTINCT user_id) AS listeners FROM pairs GROUP BY track_key
HAVING count(DISTINCT user_id) >= 2
"""

RESTRICT_TO_SHARED_SQL = f"""
WITH {RATED_PAIRS}
SELECT user_id, track_key, plays FROM rated
"""

IMPLICIT_RATING_SQL = f"""
WITH {RATED_PAIRS}
SELECT user_id, track_key, plays, rating FROM rated
"""

INDEX_IDS_SQL = f"""
WITH {RATED_PAIRS},
labels AS (
  SELECT 'user' AS kind, user_id AS label, count(*) AS pairs FROM rated GROUP BY user_id
  UNION ALL
  SELECT 'track', track_key, count(*) FROM rated GROUP BY track_key
)
SELECT kind, label, pairs,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY pairs DESC, label) - 1 AS INTEGER) AS idx
FROM labels
"""

BUILD_RATINGS_SQL = f"""
WITH ids AS ({INDEX_IDS_SQL}),
{RATED_PAIRS}
SELECT r.user_id, r.track_key, r.plays, r.rating, u.idx AS user_idx, t.idx AS track_idx
FROM rated r
JOIN ids u ON u.kind = 'user' AND u.label = r.user_id
JOIN ids t ON t.kind = 'track' AND t.label = r.track_key
"""

INTERACTION_SUMMARY_SQL = f"""
WITH {RATED_PAIRS}
SELECT count(*) AS pairs, count(DISTINCT user_id) AS users, count(DISTINCT track_key) AS tracks FROM rated
"""

USER_TOP_TRACKS_SQL = f"""
WITH {RATED_PAIRS}
SELECT track_key, plays FROM rated
WHERE user_id = (SELECT min(user_id) FROM rated)
ORDER BY plays DESC, track_key LIMIT 5
"""
