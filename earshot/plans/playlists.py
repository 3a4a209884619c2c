"""Playlist jobs over the ``playlists`` table and its ``playlist_changes``.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
The input table is never modified; a changed table goes to a new location.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import playlists as pl
from earshot.plans.recommend import recommend
from earshot.plans.tables import history, read_table
from earshot.sources.files import read_collection, write_collection
from earshot.storage import new_location

log = logging.getLogger(__name__)

DEFAULT_OWNER = "user_000317"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "playlists"), read_table(spark, data_dir, "playlist_changes")


def find_playlists(
    spark: SparkSession, data_dir: str, user_id: str = DEFAULT_OWNER, playlist_id: str | None = None
) -> DataFrame:
    return pl.find_playlists(read_table(spark, data_dir, "playlists"), user_id, playlist_id)


def insert_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.insert_playlists(*_inputs(spark, data_dir))


def append_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.append_tracks(*_inputs(spark, data_dir))


def delete_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.delete_playlists(*_inputs(spark, data_dir))


def playlist_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many changes of each op the batch would apply and ignore."""
    return pl.change_audit(*_inputs(spark, data_dir))


def apply_playlist_changes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply the change batch, write the new table to ``target`` and return it."""
    table, changes = _inputs(spark, data_dir)
    for row in pl.change_audit(table, changes).collect():
        log.info("playlist changes %s", row.asDict())
    out = target or new_location(spark, "playlists")
    write_collection(pl.apply_changes(table, changes), out, "overwrite")
    return read_collection(spark, out)


def add_recommended_tracks(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Add a recommended track to every playlist and write the new table to ``target``."""
    out = target or new_location(spark, "playlists")
    extended = pl.add_recommended(read_table(spark, data_dir, "playlists"), recommend(history(spark, data_dir)))
    write_collection(extended, out, "overwrite")
    return read_collection(spark, out)


# Reference SQL (DuckDB, tables as views) for the playlist jobs.

FIND_PLAYLISTS_SQL = """
SELECT playlist_id, user_id, name, tracks, created_at FROM playlists WHERE user_id = 'user_000317'
"""

DELETE_PLAYLISTS_SQL = """
SELECT playlist_id, user_id, name, tracks, created_at FROM playlists
WHERE playlist_id NOT IN (SELECT playlist_id FROM playlist_changes WHERE op = 'delete')
"""

INSERT_PLAYLISTS_SQL = """
WITH firsts AS (
  SELECT *, row_number() OVER (PARTITION BY playlist_id ORDER BY change_id) AS rn
  FROM playlist_changes WHERE op = 'insert'
)
SELECT playlist_id, user_id, name, tracks, created_at FROM playlists
UNION ALL
SELECT playlist_id, user_id, name, tracks, requested_at FROM firsts
WHERE rn = 1 AND playlist_id NOT IN (SELECT playlist_id FROM playlists)
"""

APPEND_TRACKS_SQL = """
WITH adds AS (
  SELECT playlist_id, flatten(list(tracks ORDER BY change_id)) AS added
  FROM playlist_changes WHERE op = 'append' AND len(tracks) > 0 GROUP BY playlist_id
)
SELECT p.playlist_id, p.user_id, p.name,
       CASE WHEN a.added IS NULL THEN p.tracks ELSE list_concat(coalesce(p.tracks, []::VARCHAR[]), a.added) END AS tracks,
       p.created_at
FROM playlists p LEFT JOIN adds a ON a.playlist_id = p.playlist_id
"""

PLAYLIST_CHANGE_AUDIT_SQL = """
WITH c AS (
  SELECT *, last_value(CASE WHEN op IN ('insert', 'delete') THEN op END IGNORE NULLS)
              OVER (PARTITION BY playlist_id ORDER BY change_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM playlist_changes
),
f AS (
  SELECT c.op, c.tracks,
         CASE WHEN c.prev IS NOT NULL THEN c.prev = 'insert' ELSE p.playlist_id IS NOT NULL END AS ex
  FROM c LEFT JOIN (SELECT DISTINCT playlist_id FROM playlists) p ON p.playlist_id = c.playlist_id
),
a AS (
  SELECT op, CASE op WHEN 'insert' THEN NOT ex WHEN 'delete' THEN ex
                     WHEN 'append' THEN ex AND coalesce(len(tracks) > 0, false) ELSE false END AS applied
  FROM f
)
SELECT op, count(*) FILTER (WHERE applied) AS applied, count(*) FILTER (WHERE NOT applied) AS ignored
FROM a GROUP BY op
"""

APPLY_PLAYLIST_CHANGES_SQL = """
WITH last_delete AS (
  SELECT playlist_id, max(change_id) AS last_delete FROM playlist_changes WHERE op = 'delete' GROUP BY playlist_id
),
candidates AS (
  SELECT playlist_id, user_id, name, tracks, created_at, CAST(NULL AS BIGINT) AS change_id, 0 AS is_change
  FROM playlists
  UNION ALL
  SELECT playlist_id, user_id, name, tracks, requested_at, change_id, 1
  FROM playlist_changes WHERE op = 'insert'
),
alive AS (
  SELECT c.* FROM candidates c LEFT JOIN last_delete d ON d.playlist_id = c.playlist_id
  WHERE d.last_delete IS NULL OR (c.change_id IS NOT NULL AND c.change_id > d.last_delete)
),
creators AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY playlist_id ORDER BY is_change, change_id) AS rn FROM alive
  ) WHERE rn = 1
),
adds AS (
  SELECT a.playlist_id, flatten(list(a.tracks ORDER BY a.change_id)) AS added
  FROM playlist_changes a JOIN creators c ON c.playlist_id = a.playlist_id
  WHERE a.op = 'append' AND len(a.tracks) > 0 AND (c.change_id IS NULL OR a.change_id > c.change_id)
  GROUP BY a.playlist_id
)
SELECT c.playlist_id, c.user_id, c.name,
       CASE WHEN a.added IS NULL THEN c.tracks ELSE list_concat(coalesce(c.tracks, []::VARCHAR[]), a.added) END AS tracks,
       c.created_at
FROM creators c LEFT JOIN adds a ON a.playlist_id = c.playlist_id
"""
