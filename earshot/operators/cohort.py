"""Cohort drawing and the history/live split of the play log.

A listener is *active* when the log holds at least ``min_plays`` lines whose
first tab field is their id, malformed lines and both periods included.  A
repeatable cohort is drawn from the active listeners by ordering them on the
MD5 of ``"<seed>:<user_id>"``; the draw is a top-n, so it never sorts the
whole user table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.text import track_key
from earshot.operators.numbering import number_rows

HISTORY = "history"
LIVE = "live"
DEFAULT_CUTOFF = "2009-05-01"


def line_user(line_col: str = "line"):
    """The text before the first tab of a line (the whole line if it has none)."""
    return F.substring_index(F.col(line_col), "\t", 1)


def plays_per_user(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines per first-field value, every line counting; ``user_id, plays``."""
    return lines.groupBy(line_user(line_col).alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays")
    )


def active_users(per_user: DataFrame, min_plays: int = 1000) -> DataFrame:
    """Users with at least ``min_plays`` lines."""
    return per_user.filter(F.col("plays") >= F.lit(min_plays))


def draw_order(seed: int):
    """The hex MD5 of ``"<seed>:<user_id>"`` that orders the draw."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("user_id")))


def sample_users(active: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """The first ``n`` users by draw order, then id; ``user_id, draw_rank``.

    If fewer than ``n`` users are given, all are returned.  The top-n runs as
    a per-partition top-n followed by a merge of at most ``n`` rows per task.
    """
    keyed = active.select("user_id", draw_order(seed).alias("_draw"))
    top = keyed.orderBy("_draw", "user_id").limit(n)
    rank = Window.orderBy("_draw", "user_id")
    return top.select(
        "user_id", F.row_number().over(rank).cast("int").alias("draw_rank")
    )


def restrict_to_users(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Every play of the given users, matched exactly; repeated plays stay."""
    ids = users.select("user_id").distinct()
    return plays.join(ids, "user_id", "left_semi")


def with_track_key(plays: DataFrame) -> DataFrame:
    """Append ``track_key`` computed from the artist and title."""
    return plays.withColumn("track_key", track_key("artist_name", "track_name"))


def split_at_cutoff(plays: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Add ``segment``: history when ``played_at`` sorts before ``cutoff`` as text.

    Midnight on the cutoff day is live; an empty time is history.
    """
    return plays.withColumn(
        "segment",
        F.when(F.col("played_at") < F.lit(cutoff), F.lit(HISTORY)).otherwise(F.lit(LIVE)),
    )


def history_rows(plays: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return plays.filter(F.col("played_at") < F.lit(cutoff))


def live_rows(plays: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return plays.filter(F.col("played_at") >= F.lit(cutoff))


def order_for_replay(live: DataFrame, limit: int = 0) -> DataFrame:
    """Number live plays in replay order (time text, then line) as ``replay_pos``.

    ``limit`` > 0 keeps only the first ``limit`` plays.
    """
    order = ["played_at", "line_no"]
    numbered = number_rows(live, order, name="replay_pos")
    if limit > 0:
        numbered = numbered.filter(F.col("replay_pos") <= F.lit(limit))
    return numbered


def cohort_plays(
    lines: DataFrame,
    plays: DataFrame,
    min_plays: int = 1000,
    n: int = 100,
    seed: int = 42,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """The keyed, segmented plays of the drawn cohort.

    ``lines`` is the raw log (for the activity count) and ``plays`` its strict
    six-field reading.
    """
    chosen = sample_users(active_users(plays_per_user(lines), min_plays), n, seed)
    mine = restrict_to_users(plays, chosen)
    return split_at_cutoff(with_track_key(mine), cutoff)


def cohort_summary(
    lines: DataFrame,
    plays: DataFrame,
    min_plays: int = 1000,
    n: int = 100,
    seed: int = 42,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """One row: users seen, eligible and chosen, and cohort rows per segment."""
    per_user = plays_per_user(lines)
    chosen = sample_users(active_users(per_user, min_plays), n, seed)
    mine = split_at_cutoff(restrict_to_users(plays, chosen), cutoff)
    users = per_user.select(
        F.struct(
            F.count(F.lit(1)).alias("seen"),
            F.count_if(F.col("plays") >= F.lit(min_plays)).alias("eligible"),
        )
    ).scalar()
    rows = mine.select(
        F.struct(
            F.count_if(F.col("segment") == HISTORY).alias("history"),
            F.count_if(F.col("segment") == LIVE).alias("live"),
        )
    ).scalar()
    spark = lines.sparkSession
    # Each scalar is bound to a column once, so its fields read one subquery.
    one = spark.range(1).select(users.alias("_u"), rows.alias("_r"))
    return one.select(
        F.col("_u.seen").cast("bigint").alias("users_seen"),
        F.col("_u.eligible").cast("bigint").alias("users_eligible"),
        F.least(F.col("_u.eligible"), F.lit(n)).cast("bigint").alias("users_chosen"),
        F.col("_r.history").cast("bigint").alias("history_rows"),
        F.col("_r.live").cast("bigint").alias("live_rows"),
    )
