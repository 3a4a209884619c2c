"""Historical charts: top artists, top tracks, plays per hour, drill-downs.

Counts are hash aggregates with a map-side partial step, so skewed artists or
tracks are combined before any shuffle.  Global top-n is a per-partition
top-n plus a merge of at most n rows per partition (``orderBy().limit(n)``);
only those n rows are ranked.  Display names for top tracks are looked up
for the n winners only, instead of carrying strings through the full count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.text import artist_group, empty_to_null, hour_of_day
from earshot.sources.log import KEYED_FIELDS

TOP_ARTISTS = "top_artists"
TOP_TRACKS = "top_tracks"
PLAYS_BY_HOUR = "plays_by_hour"

STATS_COLUMNS = ("type", "rank", "hour", "artist_name", "track_key", "track_name", "plays")


def as_read_back(plays: DataFrame) -> DataFrame:
    """Turn empty text fields into NULL, as the batch jobs see a written play file."""
    return plays.select(
        *[empty_to_null(c).alias(c) if c in KEYED_FIELDS else F.col(c) for c in plays.columns]
    )


def _rank_top(counted: DataFrame, order: list, n: int) -> DataFrame:
    top = counted.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def chart_counts(plays: DataFrame) -> DataFrame:
    """Plays per artist group, per track key and per hour, in one pass.

    Each play contributes one (type, key) pair per chart; a single partial
    and final aggregate counts them all, so the plays are scanned and
    shuffled once for the three charts.  ``key`` is text (the hour as digits).
    """
    keys = F.array(
        F.struct(F.lit(TOP_ARTISTS).alias("type"), artist_group("artist_name").alias("key")),
        F.struct(F.lit(TOP_TRACKS).alias("type"), F.col("track_key").alias("key")),
        F.struct(
            F.lit(PLAYS_BY_HOUR).alias("type"), hour_of_day("played_at").cast("string").alias("key")
        ),
    )
    return (
        plays.select(F.explode(keys).alias("_k"))
        .groupBy(F.col("_k.type").alias("type"), F.col("_k.key").alias("key"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def _of_type(counts: DataFrame, report_type: str) -> DataFrame:
    return counts.filter(F.col("type") == F.lit(report_type)).select("key", "plays")


def artists_from_counts(counts: DataFrame, n: int = 10) -> DataFrame:
    ranked = _rank_top(
        _of_type(counts, TOP_ARTISTS), [F.desc("plays"), F.asc_nulls_first("key")], n
    )
    return ranked.select("rank", F.col("key").alias("artist_name"), "plays")


def tracks_from_counts(counts: DataFrame, plays: DataFrame, n: int = 10) -> DataFrame:
    """Top tracks with display names looked up for the winners only."""
    ranked = _rank_top(
        _of_type(counts, TOP_TRACKS), [F.desc("plays"), F.asc_nulls_first("key")], n
    ).withColumnRenamed("key", "track_key")
    # At most n keys: broadcasting them bounds the label lookup to their plays.
    winners = F.broadcast(ranked.select("track_key"))
    labels = track_labels(plays.join(winners, "track_key", "left_semi"))
    return ranked.join(F.broadcast(labels), "track_key", "left").select(
        "rank", "track_key", "artist_name", "track_name", "plays"
    )


def hours_from_counts(counts: DataFrame) -> DataFrame:
    hours = _of_type(counts, PLAYS_BY_HOUR).select(F.col("key").cast("int").alias("hour"), "plays")
    return hours.orderBy(F.asc_nulls_first("hour"))


def top_artists(plays: DataFrame, n: int = 10) -> DataFrame:
    """Rank artist groups (outer spaces trimmed, lower-cased) by plays.

    Ties go to the group in code-point order, NULL first.  ``artist_name``
    holds the group value.
    """
    counted = plays.groupBy(artist_group("artist_name").alias("artist_name")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    ranked = _rank_top(counted, [F.desc("plays"), F.asc_nulls_first("artist_name")], n)
    return ranked.select("rank", "artist_name", "plays")


def track_labels(plays: DataFrame) -> DataFrame:
    """One display artist and title per key, both from the same play.

    The lowest line number among the key's plays supplies the names when the
    input has ``line_no``; otherwise the smallest (artist, title) pair does.
    """
    cols = ["artist_name", "track_name"]
    if "line_no" in plays.columns:
        cols = ["line_no", *cols]
    first = plays.groupBy("track_key").agg(F.min(F.struct(*cols)).alias("_l"))
    return first.select(
        "track_key",
        F.col("_l.artist_name").alias("artist_name"),
        F.col("_l.track_name").alias("track_name"),
    )


def top_tracks(plays: DataFrame, n: int = 10) -> DataFrame:
    """Rank track keys by plays, ties by key, with display names for the winners."""
    counted = plays.groupBy(F.col("track_key").alias("key")).agg(F.count(F.lit(1)).alias("plays"))
    return tracks_from_counts(counted.withColumn("type", F.lit(TOP_TRACKS)), plays, n)


def plays_by_hour(plays: DataFrame) -> DataFrame:
    """Plays per hour of day read from the time text, NULL hour first."""
    counted = plays.groupBy(hour_of_day("played_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    return counted.orderBy(F.asc_nulls_first("hour"))


def tag_report(df: DataFrame, report_type: str) -> DataFrame:
    """Add the constant ``type`` tag and the stats table's missing columns as NULL."""
    tagged = df.withColumn("type", F.lit(report_type))
    types = {
        "rank": "int",
        "hour": "int",
        "artist_name": "string",
        "track_key": "string",
        "track_name": "string",
        "plays": "bigint",
    }
    return tagged.select(
        "type",
        *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
            for c, t in types.items()
        ],
    )


def stats_parts(plays: DataFrame, n: int = 10, counts: DataFrame | None = None) -> list[DataFrame]:
    """The three tagged row groups of the statistics table, in write order.

    ``counts`` is :func:`chart_counts` of ``plays``, when already computed.
    """
    counts = chart_counts(plays) if counts is None else counts
    return [
        tag_report(artists_from_counts(counts, n), TOP_ARTISTS),
        tag_report(tracks_from_counts(counts, plays, n), TOP_TRACKS),
        tag_report(hours_from_counts(counts), PLAYS_BY_HOUR),
    ]


def historical_stats(plays: DataFrame, n: int = 10) -> DataFrame:
    """Top artists, top tracks and plays per hour as one tagged table.

    Lazily, Spark pushes each branch's type filter into the shared aggregate,
    so each branch counts only its own chart from its own scan.  Jobs that
    need all three once should checkpoint :func:`chart_counts` and pass it to
    :func:`stats_parts`, as the statistics job does, to scan the plays once.
    """
    parts = stats_parts(plays, n)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def filter_artist(plays: DataFrame, artist: str) -> DataFrame:
    """Plays whose artist name equals ``artist`` ignoring case; spaces matter."""
    return plays.filter(F.lower(F.col("artist_name")) == F.lower(F.lit(artist)))


def top_listeners(plays: DataFrame, artist: str, n: int = 5) -> DataFrame:
    """The ``n`` users who played ``artist`` most, most plays first."""
    counted = filter_artist(plays, artist).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays")
    )
    return counted.orderBy(F.desc("plays"), F.asc_nulls_first("user_id")).limit(n)


def most_played_artist(plays: DataFrame):
    """The most played raw artist name (ties by name), as a scalar column."""
    counted = plays.filter(F.col("artist_name").isNotNull()).groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("plays")
    )
    return counted.orderBy(F.desc("plays"), "artist_name").limit(1).select("artist_name").scalar()
