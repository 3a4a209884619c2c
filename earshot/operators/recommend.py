"""Implicit-feedback recommendations.

Play counts per (user, track) become damped ratings ``ln(1 + plays)`` over
tracks heard by at least ``min_listeners`` users.  Users and tracks get dense
integer ids by frequency through a distributed numbering (a label dictionary
never goes through the driver).  MLlib's implicit ALS (Hu, Koren and
Volinsky, 2008) fits the factors; each user's best ``pool`` tracks are
searched, heard ones removed, the best ``n`` kept, decoded and nested into one
row per user.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.text import implicit_rating, round_score
from earshot.operators.best_tracks import best_tracks
from earshot.operators.numbering import number_rows

USER = "user"
TRACK = "track"

RECOMMENDATION_TYPE = (
    "array<struct<track_key:string,artist_name:string,track_name:string,score:double>>"
)


def user_track_counts(plays: DataFrame) -> DataFrame:
    """Plays per (user_id, track_key), repeated plays counting each time."""
    return plays.groupBy("user_id", "track_key").agg(F.count(F.lit(1)).alias("plays"))


def track_listeners(pairs: DataFrame) -> DataFrame:
    """Distinct listeners per key.

    Pairs are unique per (user, track), so counting non-NULL users per key is
    the exact distinct count without a distinct aggregate.
    """
    return pairs.groupBy("track_key").agg(F.count("user_id").alias("listeners"))


def shared_tracks(listeners: DataFrame, min_listeners: int = 2) -> DataFrame:
    return listeners.filter(F.col("listeners") >= F.lit(min_listeners))


def restrict_to_shared(pairs: DataFrame, shared: DataFrame) -> DataFrame:
    """Pairs of shared tracks; pairs with a NULL user or key drop out.

    A semi join: adaptive execution splits a skewed key's partition.
    """
    clean = pairs.filter(F.col("user_id").isNotNull() & F.col("track_key").isNotNull())
    return clean.join(shared.select("track_key"), "track_key", "left_semi").select(
        "user_id", "track_key", "plays"
    )


def rated_pairs(plays: DataFrame, min_listeners: int = 2, pairs: DataFrame | None = None) -> DataFrame:
    """``user_id, track_key, plays, rating`` over shared tracks.

    ``pairs`` are :func:`user_track_counts` of ``plays`` when already
    materialised; both the listener count and the filter read them.
    """
    pairs = user_track_counts(plays) if pairs is None else pairs
    shared = shared_tracks(track_listeners(pairs), min_listeners)
    kept = restrict_to_shared(pairs, shared)
    return kept.withColumn("rating", implicit_rating("plays"))


def index_ids(pairs: DataFrame) -> DataFrame:
    """Dense ids per kind: ``kind, label, pairs, idx``.

    ``idx`` numbers labels of one kind from 0 by pair count descending, ties
    by label in code-point order, with no gaps, however many labels exist.
    """
    users = pairs.groupBy(F.col("user_id").alias("label")).agg(
        F.count(F.lit(1)).alias("pairs")
    ).withColumn("kind", F.lit(USER))
    tracks = pairs.groupBy(F.col("track_key").alias("label")).agg(
        F.count(F.lit(1)).alias("pairs")
    ).withColumn("kind", F.lit(TRACK))
    labels = users.unionByName(tracks)
    numbered = number_rows(labels, [F.desc("pairs"), F.asc("label")], groups=["kind"], name="idx", start=0)
    return numbered.select("kind", "label", "pairs", F.col("idx").cast("int").alias("idx"))


def user_index(dictionary: DataFrame) -> DataFrame:
    return dictionary.filter(F.col("kind") == USER).select(
        F.col("label").alias("user_id"), F.col("idx").alias("user_idx")
    )


def track_index(dictionary: DataFrame) -> DataFrame:
    return dictionary.filter(F.col("kind") == TRACK).select(
        F.col("label").alias("track_key"), F.col("idx").alias("track_idx")
    )


def build_ratings(rated: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach the dense ids: ``user_id, track_key, plays, rating, user_idx, track_idx``."""
    return (
        rated.join(user_index(dictionary), "user_id")
        .join(track_index(dictionary), "track_key")
        .select("user_id", "track_key", "plays", "rating", "user_idx", "track_idx")
    )


def interaction_summary(ratings: DataFrame) -> DataFrame:
    """Pairs, distinct users and distinct tracks of the rating table."""
    users = ratings.select("user_id").distinct().select(F.count(F.lit(1))).scalar()
    tracks = ratings.select("track_key").distinct().select(F.count(F.lit(1))).scalar()
    return ratings.agg(F.count(F.lit(1)).alias("pairs")).select(
        "pairs", users.alias("users"), tracks.alias("tracks")
    )


def user_top_tracks(ratings: DataFrame, user_id: str | Column, n: int = 5) -> DataFrame:
    """One user's ``n`` most played shared tracks."""
    mine = ratings.filter(F.col("user_id") == F.lit(user_id))
    return mine.orderBy(F.desc("plays"), "track_key").limit(n).select("track_key", "plays")


ALS_BLOCKS = 10


def train_als(
    ratings: DataFrame,
    rank: int = 10,
    max_iter: int = 10,
    reg: float = 0.1,
    alpha: float = 1.0,
    seed: int = 42,
    blocks: int = ALS_BLOCKS,
) -> ALSModel:
    """Fit implicit-feedback ALS on ``user_idx, track_idx, rating``.

    ``blocks`` sets the number of user and of item blocks, which bounds the
    parallelism of each half-iteration.  The starting factors depend on it, so it is never
    taken from the cluster: raise it for large data, and keep it to get the same model again.
    """
    als = ALS(
        userCol="user_idx",
        itemCol="track_idx",
        ratingCol="rating",
        implicitPrefs=True,
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        alpha=alpha,
        seed=seed,
        coldStartStrategy="drop",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
    )
    return als.fit(ratings)


def model_factors(model: ALSModel) -> DataFrame:
    """User and track factors as rows: ``kind, idx, features``."""
    return (
        model.userFactors.select(F.lit(USER).alias("kind"), F.col("id").alias("idx"), "features")
        .unionByName(
            model.itemFactors.select(F.lit(TRACK).alias("kind"), F.col("id").alias("idx"), "features")
        )
    )


def _factors(model: ALSModel) -> tuple[DataFrame, DataFrame]:
    return model.userFactors.withColumnRenamed("id", "user_idx"), model.itemFactors.withColumnRenamed("id", "track_idx")


def candidate_tracks(model: ALSModel, pool: int = 1010) -> DataFrame:
    """Each user's best ``pool`` tracks by score, heard ones included.

    ``user_idx, recommendations: array<struct<track_idx, rating>>, scored``.
    """
    users, tracks = _factors(model)
    return best_tracks(users.withColumn("heard", F.lit(None).cast("array<int>")), tracks, pool)


def heard_tracks(pairs: DataFrame) -> DataFrame:
    """One row per user with the ids of all heard tracks, at most as many as there are tracks."""
    return pairs.groupBy("user_idx").agg(F.sort_array(F.collect_set("track_idx")).alias("heard"))


def unheard_tracks(model: ALSModel, heard: DataFrame, n: int = 10, pool: int = 1010) -> DataFrame:
    """Each user's ``n`` best tracks outside ``heard`` (user_idx, heard), from the pool of the best ``pool``.

    Columns as in :func:`candidate_tracks`; a user whose pool was heard throughout has an empty array.
    """
    users, tracks = _factors(model)
    return best_tracks(users.join(heard, "user_idx", "left"), tracks, pool, n)


def flatten_candidates(candidates: DataFrame) -> DataFrame:
    """One row per scored candidate: ``user_idx, track_idx, score``."""
    return candidates.select("user_idx", F.explode("recommendations").alias("_c")).select(
        "user_idx",
        F.col("_c.track_idx").alias("track_idx"),
        F.col("_c.rating").cast("float").alias("score"),
    )


def exclude_heard(candidates: DataFrame, ratings: DataFrame) -> DataFrame:
    """Candidates the user has not played (anti join on both ids)."""
    heard = ratings.select("user_idx", "track_idx")
    return candidates.join(heard, ["user_idx", "track_idx"], "left_anti")


def top_per_user(candidates: DataFrame, n: int = 10) -> DataFrame:
    """Each user's ``n`` best candidates by score, ties by track id; ``rank`` from 1.

    Groups hold at most the candidate pool of one user; Spark limits each
    window group on both sides of the shuffle.
    """
    order = Window.partitionBy("user_idx").orderBy(F.desc("score"), F.asc("track_idx"))
    ranked = candidates.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= F.lit(n))


def decode_recommendations(top: DataFrame, dictionary: DataFrame, labels: DataFrame) -> DataFrame:
    """Map ids back to user ids, keys and display names."""
    return (
        top.join(user_index(dictionary), "user_idx")
        .join(track_index(dictionary), "track_idx")
        .join(labels, "track_key", "left")
        .select("user_id", "rank", "track_key", "artist_name", "track_name", "score")
    )


def nest_recommendations(decoded: DataFrame, computed_at: str) -> DataFrame:
    """One row per user: recommendations in rank order, scores rounded; a run time.

    A user's list is bounded by ``n``, so collecting it is safe.
    """
    entry = F.struct(
        F.col("rank"),
        F.col("track_key"),
        F.col("artist_name"),
        F.col("track_name"),
        round_score("score").alias("score"),
    )
    grouped = decoded.groupBy("user_id").agg(F.sort_array(F.collect_list(entry)).alias("_recs"))
    recs = F.transform(
        "_recs",
        lambda r: F.struct(
            r["track_key"].alias("track_key"),
            r["artist_name"].alias("artist_name"),
            r["track_name"].alias("track_name"),
            r["score"].alias("score"),
        ),
    )
    return grouped.select(
        "user_id", recs.alias("recommendations"), F.lit(computed_at).alias("computed_at")
    )


def recommendation_hits(
    users: DataFrame, history: DataFrame, live: DataFrame, nested: DataFrame, min_listeners: int = 2
) -> DataFrame:
    """How many recommendations each user followed: ``user_id, new_tracks, reachable, recommended, hits``.

    ``new_tracks`` are those that the user first played in ``live``; ``reachable`` are those
    of them with enough listeners in ``history`` to be recommended.
    """
    heard = history.select("user_id", "track_key").distinct()
    shared = shared_tracks(track_listeners(heard), min_listeners).select("track_key", F.lit(True).alias("_shared"))
    new = live.select("user_id", "track_key").distinct().join(heard, ["user_id", "track_key"], "left_anti")
    told = nested.select("user_id", F.explode("recommendations.track_key").alias("track_key"), F.lit(True).alias("_told"))
    tracks = new.withColumn("_new", F.lit(True)).join(told, ["user_id", "track_key"], "full").join(shared, "track_key", "left")
    counts = tracks.groupBy("user_id").agg(
        F.count("_new").alias("new_tracks"),
        F.count_if(F.col("_new") & F.col("_shared")).alias("reachable"),
        F.count("_told").alias("recommended"),
        F.count_if(F.col("_new") & F.col("_told")).alias("hits"),
    )
    return users.select("user_id").join(counts, "user_id", "left").na.fill(0)


def preview_recommendations(nested: DataFrame, user_id: str | Column, n: int = 5) -> DataFrame:
    """The first ``n`` stored recommendations of one user, ``pos`` from 1."""
    mine = nested.filter(F.col("user_id") == F.lit(user_id))
    return mine.select(F.posexplode(F.slice("recommendations", 1, n)).alias("_p", "_r")).select(
        (F.col("_p") + 1).cast("int").alias("pos"),
        F.col("_r.track_key").alias("track_key"),
        F.col("_r.artist_name").alias("artist_name"),
        F.col("_r.track_name").alias("track_name"),
        F.col("_r.score").alias("score"),
    )
