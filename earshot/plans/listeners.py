"""Jobs about single listeners: their listening sessions, and erasing one of them on request.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.text import parse_iso
from earshot.operators import listeners as li
from earshot.plans.live import DECODE_EVENTS_SQL
from earshot.plans.log import PARSE_ISO_SQL
from earshot.plans.sql_parts import KEYED_ROWS
from earshot.plans.tables import keyed_rows, read_table, table_path
from earshot.storage import new_location

DEFAULT_LISTENER = "user_000317"


def listening_sessions(spark: SparkSession, data_dir: str, gap: int = 30 * 60) -> DataFrame:
    """How long and how varied people listen at a time; ``gap`` is the longest pause within a session, in seconds."""
    plays = keyed_rows(spark, data_dir).withColumn("played_ts", parse_iso("played_at"))
    return li.listening_sessions(plays, gap)


def erase_listener(
    spark: SparkSession, data_dir: str, user_id: str = DEFAULT_LISTENER, target: str | None = None
) -> DataFrame:
    """Write every table anew without the rows of one listener; ``table_name, rows_before, rows_removed``.

    The new tables go to the folder ``target``, which may not hold them yet; the old ones stay as they are.
    """
    target = target or new_location(spark, "without-listener")
    tables = {n: read_table(spark, data_dir, n) for n in ("listen_log", "heavy_log", "play_messages", "playlists", "playlist_changes")}
    kept = {
        "listen_log": li.lines_of_others(tables["listen_log"], user_id),
        "heavy_log": li.lines_of_others(tables["heavy_log"], user_id),
        "play_messages": li.messages_of_others(tables["play_messages"], user_id),
        "playlists": li.playlists_of_others(tables["playlists"], user_id),
        "playlist_changes": li.changes_of_others(tables["playlist_changes"], tables["playlists"], user_id),
    }
    report = []
    for name, rows in kept.items():
        rows.write.parquet(table_path(target, name))
        before = tables[name].count()
        report.append((name, before, before - read_table(spark, target, name).count()))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint")


# Reference SQL (DuckDB, tables as views).

LISTENING_SESSIONS_SQL = f"""
WITH times AS (SELECT line_no, played_ts FROM ({PARSE_ISO_SQL})),
{KEYED_ROWS.strip()},
p AS (SELECT user_id, played_ts, track_key, line_no FROM keyed JOIN times USING (line_no) WHERE played_ts IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN played_ts - lag(played_ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM p WINDOW w AS (PARTITION BY user_id ORDER BY played_ts, line_no)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY played_ts, line_no ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(played_ts) AS session_start, max(played_ts) AS session_end, count(*) AS plays, count(DISTINCT track_key) AS tracks
FROM numbered GROUP BY user_id, session
"""

ERASE_LISTENER_SQL = f"""
WITH decoded AS ({DECODE_EVENTS_SQL}),
named AS (SELECT DISTINCT "partition", "offset" FROM decoded WHERE user_id = '{DEFAULT_LISTENER}'),
gone AS (
  SELECT playlist_id FROM playlists WHERE user_id = '{DEFAULT_LISTENER}'
  UNION
  SELECT playlist_id FROM playlist_changes c WHERE user_id = '{DEFAULT_LISTENER}' AND op = 'insert' AND NOT EXISTS (
    SELECT 1 FROM playlists p WHERE p.playlist_id = c.playlist_id AND p.user_id IS DISTINCT FROM '{DEFAULT_LISTENER}')
)
SELECT 'listen_log' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE split_part(line, chr(9), 1) = '{DEFAULT_LISTENER}') AS rows_removed FROM listen_log
UNION ALL
SELECT 'heavy_log', count(*), count(*) FILTER (WHERE split_part(line, chr(9), 1) = '{DEFAULT_LISTENER}') FROM heavy_log
UNION ALL
SELECT 'play_messages', count(*), count(*) FILTER (WHERE key = '{DEFAULT_LISTENER}'::BLOB OR n."offset" IS NOT NULL)
FROM play_messages m LEFT JOIN named n ON m."partition" = n."partition" AND m."offset" = n."offset"
UNION ALL
SELECT 'playlists', count(*), count(*) FILTER (WHERE user_id = '{DEFAULT_LISTENER}') FROM playlists
UNION ALL
SELECT 'playlist_changes', count(*),
       count(*) FILTER (WHERE user_id = '{DEFAULT_LISTENER}' OR playlist_id IN (SELECT playlist_id FROM gone WHERE playlist_id IS NOT NULL))
FROM playlist_changes
"""
