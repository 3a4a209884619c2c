"""What single listeners did: listening sessions, and the removal of one listener's rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.streaming.events import event_fields

DAY = 24 * 60 * 60


def listening_sessions(plays: DataFrame, gap: int = 30 * 60) -> DataFrame:
    """Sessions of ``plays`` (user_id, played_ts, track_key): a pause of more than ``gap`` seconds ends one.

    ``user_id, session_start, session_end, plays, tracks``; plays without a user or time are left
    out, and a missing key counts as no track.  Each day of a listener is cut by itself into parts,
    which are then joined over midnight.  So the plays of one listener are spread over many tasks,
    and only the parts of a lifetime, a few for each day, come together in one.
    """
    second = F.unix_timestamp("played_ts")
    counted = plays.where("user_id is not null and played_ts is not null").groupBy(
        "user_id", F.floor(second / DAY).alias("day"), second.alias("at"), "track_key"
    ).agg(F.count(F.lit(1)).alias("plays"))
    of_day = Window.partitionBy("user_id", "day").orderBy("at")
    paused = counted.withColumn("paused", (F.col("at") - F.lag("at").over(of_day) > gap).cast("int"))
    # Plays of the same second are peers in this window, so that they get the same part.
    tracks = paused.withColumn("part", F.coalesce(F.sum("paused").over(of_day), F.lit(0))).groupBy(
        "user_id", "day", "part", "track_key"
    ).agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("plays").alias("plays"))
    parts = tracks.groupBy("user_id", "day", "part").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("plays").alias("plays")
    )
    of_user = Window.partitionBy("user_id").orderBy("first")
    before = F.lag("last").over(of_user)
    opened = parts.withColumn("opens", F.when(before.isNull() | (F.col("first") - before > gap), F.col("first")))
    placed = opened.withColumn("start", F.max("opens").over(of_user)).drop("opens")
    sessions = placed.groupBy("user_id", "start").agg(F.max("last").alias("end"), F.sum("plays").alias("plays"))
    heard = tracks.select("user_id", "day", "part", "track_key").join(
        placed.select("user_id", "day", "part", "start"), ["user_id", "day", "part"]
    )
    varied = heard.groupBy("user_id", "start").agg(F.count_distinct("track_key").alias("tracks"))
    return sessions.join(varied, ["user_id", "start"]).select(
        "user_id", F.timestamp_seconds("start").alias("session_start"), F.timestamp_seconds("end").alias("session_end"),
        "plays", "tracks",
    )


def _without(rows: DataFrame, theirs: Column) -> DataFrame:
    return rows.where(~F.coalesce(theirs, F.lit(False)))


def lines_of_others(log: DataFrame, user_id: str) -> DataFrame:
    """Log lines but for those, malformed ones included, whose text before the first tab is ``user_id``."""
    return _without(log, F.substring_index("line", "\t", 1) == user_id)


def messages_of_others(messages: DataFrame, user_id: str) -> DataFrame:
    """Play messages that name ``user_id`` neither in their key nor in their value."""
    named = F.coalesce(event_fields("value")["user_id"] == user_id, F.lit(False))
    return _without(messages, named | F.coalesce(F.col("key").cast("string") == user_id, F.lit(False)))


def playlists_of_others(playlists: DataFrame, user_id: str) -> DataFrame:
    """Playlists that don't belong to ``user_id``."""
    return _without(playlists, F.col("user_id") == user_id)


def changes_of_others(changes: DataFrame, playlists: DataFrame, user_id: str) -> DataFrame:
    """Playlist changes that neither come from ``user_id`` nor concern a playlist of theirs.

    Theirs are the playlists they have in ``playlists`` and those that they ask to insert, unless
    somebody else has one of that id.
    """
    mine = F.col("user_id") == user_id
    inserted = changes.where(mine & (F.col("op") == "insert")).select("playlist_id")
    taken = playlists_of_others(playlists, user_id).select("playlist_id")
    theirs = playlists.where(mine).select("playlist_id").union(inserted.join(taken, "playlist_id", "left_anti"))
    gone = theirs.select(F.col("playlist_id").alias("gone_id"))
    return _without(changes, mine).join(gone, F.col("playlist_id") == F.col("gone_id"), "left_anti")
