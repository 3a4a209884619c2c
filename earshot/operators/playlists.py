"""Bulk playlist changes: inserts, track appends and deletes.

Changes apply in ``change_id`` order, but each one touches only its own
playlist, and inserts and deletes fully decide whether a playlist exists
afterwards.  So the final table needs no sequential replay:

1. the last delete of each id marks where its current life can start;
2. the creating event is the playlist already in the table (when no delete
   followed) or else the first insert after the last delete;
3. the appends after the creating event, in order, extend its track list.

Each step is an aggregate or join keyed by ``playlist_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLAYLIST_COLUMNS = ("playlist_id", "user_id", "name", "tracks", "created_at")


def find_playlists(table: DataFrame, user_id: str | None = None, playlist_id: str | None = None) -> DataFrame:
    """One playlist by id, or every playlist of a user (NULL owners never match)."""
    if playlist_id is not None:
        return table.filter(F.col("playlist_id") == F.lit(playlist_id))
    return table.filter(F.col("user_id") == F.lit(user_id))


def _of_op(changes: DataFrame, op: str) -> DataFrame:
    return changes.filter(F.col("op") == F.lit(op))


def _non_empty(tracks: str = "tracks"):
    return F.coalesce(F.size(F.col(tracks)) > 0, F.lit(False))


def _new_rows(inserts: DataFrame) -> DataFrame:
    return inserts.select(
        "playlist_id",
        "user_id",
        "name",
        "tracks",
        F.col("requested_at").alias("created_at"),
        "change_id",
    )


def _first_per_id(rows: DataFrame, order: str) -> DataFrame:
    first = rows.groupBy("playlist_id").agg(
        F.min_by(F.struct(*[c for c in rows.columns if c != "playlist_id"]), F.col(order)).alias("_f")
    )
    return first.select("playlist_id", "_f.*")


def insert_playlists(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the first insert of each id not already in the table; never overwrite."""
    fresh = _first_per_id(_new_rows(_of_op(changes, "insert")), "change_id")
    fresh = fresh.join(table.select("playlist_id"), "playlist_id", "left_anti")
    return table.select(*PLAYLIST_COLUMNS).unionByName(fresh.select(*PLAYLIST_COLUMNS))


def _appended(appends: DataFrame) -> DataFrame:
    """Per id, the concatenated tracks of its appends in change order."""
    grouped = appends.groupBy("playlist_id").agg(
        F.sort_array(F.collect_list(F.struct("change_id", "tracks"))).alias("_a")
    )
    return grouped.select("playlist_id", F.flatten(F.transform("_a", lambda a: a["tracks"])).alias("_added"))


def _extend(rows: DataFrame, added: DataFrame) -> DataFrame:
    joined = rows.join(added, "playlist_id", "left")
    tracks = F.when(
        F.col("_added").isNotNull(),
        F.concat(F.coalesce(F.col("tracks"), F.array().cast("array<string>")), F.col("_added")),
    ).otherwise(F.col("tracks"))
    return joined.withColumn("tracks", tracks).drop("_added")


def append_tracks(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Append each playlist's non-empty append lists, in change order, to its tracks."""
    appends = _of_op(changes, "append").filter(_non_empty())
    appends = appends.join(table.select("playlist_id"), "playlist_id", "left_semi")
    return _extend(table, _appended(appends)).select(*PLAYLIST_COLUMNS)


def delete_playlists(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Drop every playlist named by a delete; unknown ids do nothing."""
    ids = _of_op(changes, "delete").select("playlist_id")
    return table.join(ids, "playlist_id", "left_anti").select(*PLAYLIST_COLUMNS)


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The playlist table after applying every change in ``change_id`` order."""
    last_delete = _of_op(changes, "delete").groupBy("playlist_id").agg(
        F.max("change_id").alias("_last_delete")
    )
    existing = table.select(*PLAYLIST_COLUMNS, F.lit(None).cast("bigint").alias("change_id"))
    candidates = existing.unionByName(_new_rows(_of_op(changes, "insert")))
    # Rows already in the table come before every change.
    candidates = candidates.withColumn(
        "_order", F.struct(F.col("change_id").isNotNull().alias("_is_change"), F.col("change_id"))
    )
    alive = candidates.join(last_delete, "playlist_id", "left").filter(
        F.col("_last_delete").isNull()
        | (F.col("change_id").isNotNull() & (F.col("change_id") > F.col("_last_delete")))
    )
    creators = _first_per_id(alive.drop("_last_delete"), "_order").drop("_order")
    appends = _of_op(changes, "append").filter(_non_empty()).select("playlist_id", "change_id", "tracks")
    later = appends.join(
        creators.select("playlist_id", F.col("change_id").alias("_born")), "playlist_id"
    ).filter(F.col("_born").isNull() | (F.col("change_id") > F.col("_born")))
    return _extend(creators, _appended(later.drop("_born"))).select(*PLAYLIST_COLUMNS)


def add_recommended(table: DataFrame, nested: DataFrame) -> DataFrame:
    """Add to each playlist its owner's best recommendation that it does not hold yet.

    ``nested`` has one row per user with the recommendations in order.  ``added`` is the new
    track; it is NULL, and the list stays as it was, if there is none.
    """
    best = nested.select("user_id", F.col("recommendations.track_key").alias("_best"))
    held = F.coalesce(F.col("tracks"), F.array().cast("array<string>"))
    # Whether a list with NULL elements holds an absent key is NULL, not false.
    fresh = F.filter("_best", lambda key: ~F.coalesce(F.array_contains(held, key), F.lit(False)))
    joined = table.join(best, "user_id", "left").withColumn("added", F.get(fresh, F.lit(0)))
    tracks = F.when(F.col("added").isNotNull(), F.concat(held, F.array("added"))).otherwise(F.col("tracks"))
    return joined.withColumn("tracks", tracks).select(*PLAYLIST_COLUMNS, "added")


# Changes per bucket of consecutive change ids: bounds every window group, so
# one playlist holding a large share of the changes is still split over tasks.
AUDIT_BUCKET = 1 << 16


def existence_before(table: DataFrame, changes: DataFrame, bucket: int = AUDIT_BUCKET) -> DataFrame:
    """Each change with ``exists``: whether its playlist exists just before it.

    Only inserts and deletes decide existence, and each fully decides it, so
    the state before a change is the last insert or delete before it, else
    whether the table holds the playlist.  The running "last" is taken in two
    levels: inside buckets of ``bucket`` consecutive change ids, and across
    buckets from one summary row per (playlist, bucket).
    """
    life = F.when(F.col("op").isin("insert", "delete"), F.col("op"))
    bucketed = changes.withColumn("_b", F.floor(F.col("change_id") / F.lit(bucket)))
    inside = Window.partitionBy("playlist_id", "_b").orderBy("change_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucketed = bucketed.withColumn("_prev_in", F.last(life, ignorenulls=True).over(inside))
    summary = bucketed.groupBy("playlist_id", "_b").agg(
        F.max_by(life, F.when(life.isNotNull(), F.col("change_id"))).alias("_last_in")
    )
    across = Window.partitionBy("playlist_id").orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = summary.withColumn(
        "_prev_b", F.last("_last_in", ignorenulls=True).over(across)
    ).select("playlist_id", "_b", "_prev_b")
    known = table.select("playlist_id", F.lit(True).alias("_in_table")).distinct()
    joined = bucketed.join(carried, ["playlist_id", "_b"], "left").join(known, "playlist_id", "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_b"))
    exists = F.when(prev.isNotNull(), prev == "insert").otherwise(
        F.coalesce(F.col("_in_table"), F.lit(False))
    )
    return joined.withColumn("exists", exists).drop("_b", "_prev_in", "_prev_b", "_in_table")


def change_audit(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes applied and ignored per op: ``op, applied, ignored``.

    An insert applies when the playlist does not exist, a delete when it
    does, an append when it does and the list is not empty; other ops are
    ignored.
    """
    flagged = existence_before(table, changes)
    exists = F.col("exists")
    applied = (
        F.when(F.col("op") == "insert", ~exists)
        .when(F.col("op") == "delete", exists)
        .when(F.col("op") == "append", exists & _non_empty())
        .otherwise(F.lit(False))
    )
    return flagged.groupBy("op").agg(
        F.count_if(applied).alias("applied"), F.count_if(~applied).alias("ignored")
    )
