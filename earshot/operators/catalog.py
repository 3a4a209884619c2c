"""The deduplicated track catalog.

Inputs are read in a fixed order: history plays by line, then live plays by
time text and line.  A play is rejected when its artist, title or key is
blank.  Each remaining key keeps the verbatim spelling of its first play in
that order, so history spelling wins over live.  "First" is an explicit
minimum over the reading order, never an arbitrary ``first()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.text import blank_free
from earshot.operators.numbering import number_rows

HISTORY_RANK = 1
LIVE_RANK = 2


def union_sources(history: DataFrame, live: DataFrame | None = None) -> DataFrame:
    """History then live, duplicates kept, with the reading order attached.

    Adds ``source_rank`` (1 history, 2 live) and ``order_time`` (empty for
    history, whose order is the line; the time text for live).  ``live`` is
    optional.
    """
    hist = history.withColumn("source_rank", F.lit(HISTORY_RANK)).withColumn(
        "order_time", F.lit("")
    )
    if live is None:
        return hist
    return hist.unionByName(
        live.withColumn("source_rank", F.lit(LIVE_RANK)).withColumn(
            "order_time", F.col("played_at")
        )
    )


def ranked_sources(plays: DataFrame, cutoff: str) -> DataFrame:
    """History and live plays of one log in a single pass, with the reading order.

    Equal to ``union_sources(history_rows(plays), live_rows(plays))`` when every
    play has a time text: the split is a per-row label, so the log is scanned
    once instead of once per source.
    """
    is_history = F.col("played_at") < F.lit(cutoff)
    return plays.withColumn(
        "source_rank", F.when(is_history, F.lit(HISTORY_RANK)).otherwise(F.lit(LIVE_RANK))
    ).withColumn("order_time", F.when(is_history, F.lit("")).otherwise(F.col("played_at")))


def number_sources(unioned: DataFrame) -> DataFrame:
    """``pos`` from 1 within each source, in reading order."""
    return number_rows(unioned, ["order_time", "line_no"], groups=["source_rank"], name="pos")


def is_kept(df: DataFrame):
    return blank_free("artist_name") & blank_free("track_name") & blank_free("track_key")


def drop_blank_tracks(plays: DataFrame) -> DataFrame:
    """Plays whose artist, title and key each hold a non-whitespace character."""
    return plays.filter(is_kept(plays))


def first_spellings(unioned: DataFrame) -> DataFrame:
    """Per kept key, its first play's names and the source that play came from.

    ``unioned`` comes from :func:`union_sources`.  The aggregate is partial
    (map-side) then final, so a hot key is combined before the shuffle.
    """
    kept = drop_blank_tracks(unioned)
    first = kept.groupBy("track_key").agg(
        F.min(
            F.struct("source_rank", "order_time", "line_no", "artist_name", "track_name")
        ).alias("_first")
    )
    return first.select(
        "track_key",
        F.col("_first.artist_name").alias("artist_name"),
        F.col("_first.track_name").alias("track_name"),
        F.col("_first.source_rank").alias("source_rank"),
    )


def build_catalog(unioned: DataFrame) -> DataFrame:
    """One row per key of a kept play, spelled as its first kept play."""
    return first_spellings(unioned).drop("source_rank")


def catalog_audit(unioned: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Lines read and rejected per source, and distinct kept keys so far.

    ``tracks_so_far`` counts history keys on the history row and history plus
    live keys on the live row.  Both rows are always present.  ``first`` is
    :func:`first_spellings` of the same input when already computed; the key
    counts then come from it instead of another pass over the plays.
    """
    spark = unioned.sparkSession
    kept = is_kept(unioned)
    reads = unioned.groupBy("source_rank").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(~kept).alias("lines_rejected"),
    )
    if first is None:
        # Only each key's first source is needed: a hash aggregate of ints.
        first = unioned.filter(kept).groupBy("track_key").agg(
            F.min("source_rank").alias("source_rank")
        )
    tracks = first.select(
        F.struct(
            F.count_if(F.col("source_rank") == HISTORY_RANK).alias("history"),
            F.count(F.lit(1)).alias("overall"),
        )
    ).scalar()
    sources = spark.createDataFrame(
        [("history", HISTORY_RANK), ("live", LIVE_RANK)], "source string, source_rank int"
    )
    # At most two rows, one per source.  The scalar is bound to a column once
    # so that both of its fields read one subquery.
    joined = sources.join(F.broadcast(reads), "source_rank", "left").withColumn("_tracks", tracks)
    return joined.select(
        "source",
        F.coalesce("lines_read", F.lit(0)).cast("bigint").alias("lines_read"),
        F.coalesce("lines_rejected", F.lit(0)).cast("bigint").alias("lines_rejected"),
        F.when(F.col("source_rank") == HISTORY_RANK, F.col("_tracks.history"))
        .otherwise(F.col("_tracks.overall"))
        .cast("bigint")
        .alias("tracks_so_far"),
    )
