"""Jobs over the raw play log: readings, column functions, audits.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions import text as fx
from earshot.operators import audit
from earshot.operators.stats import filter_artist as filter_artist_op
from earshot.operators.stats import most_played_artist
from earshot.plans.sql_parts import KEYED_ROWS, LOG_ROWS, norm
from earshot.plans.tables import LISTENING_TABLES, keyed_rows, log_lines, log_rows, read_table
from earshot.sources.files import read_collection, write_collection
from earshot.sources.log import lenient_fields, number_staged_lines, positional_quoted, stage_text_files, strict_rejects
from earshot.storage import new_location

logger = logging.getLogger(__name__)


def load_play_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load a folder of raw play files into the log table ``target``, replacing it.

    With ``<data_dir>/listen_log.parquet`` as the target, every job can start from files.
    Only a line feed ends a line.  The number of lines of each file goes to the log.
    """
    staged = stage_text_files(spark, folder)
    out = target or new_location(spark, "listen-log")
    write_collection(number_staged_lines(staged), out, "overwrite")
    for row in staged.groupBy("file").count().orderBy("file").toLocalIterator():
        logger.info("%s: %d lines", row["file"]["file_name"], row["count"])
    return read_collection(spark, out)


def read_strict_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-field rows of the log; other lines are dropped and counted in the log."""
    report = strict_rejects(log_lines(spark, data_dir)).first()
    logger.info("strict log reading: %s", report.asDict() if report else {})
    return log_rows(spark, data_dir)


def strict_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read and rejected by the strict reading."""
    return strict_rejects(log_lines(spark, data_dir))


def read_plays_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven named text columns per non-blank line, empty fields as NULL."""
    return lenient_fields(log_lines(spark, data_dir))


def read_positional_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional columns from a quote-aware, schemaless reading of each line."""
    return positional_quoted(log_lines(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct artist or title value with its normalised form."""
    rows = log_rows(spark, data_dir)
    values = rows.select(F.col("artist_name").alias("value")).union(
        rows.select(F.col("track_name").alias("value"))
    ).distinct()
    return values.select("value", fx.normalize_text("value").alias("normalized"))


def with_track_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_rows(spark, data_dir).select("line_no", "artist_name", "track_name", "track_key")


def artist_group(spark: SparkSession, data_dir: str) -> DataFrame:
    names = log_rows(spark, data_dir).select("artist_name").distinct()
    return names.select("artist_name", fx.artist_group("artist_name").alias("artist_group"))


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_rows(spark, data_dir).select(
        "line_no", "played_at", fx.hour_of_day("played_at").alias("hour")
    )


def parse_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_rows(spark, data_dir).select(
        "line_no", "played_at", fx.parse_iso("played_at").alias("played_ts")
    )


def format_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute starts and ``HH:mm`` labels of every well-formed play time."""
    parsed = log_rows(spark, data_dir).select("line_no", fx.parse_iso("played_at").alias("ts"))
    minute = fx.format_iso(fx.truncate_to_minute("ts"))
    return (
        parsed.filter(F.col("ts").isNotNull())
        .select("line_no", minute.alias("minute_start"))
        .select("line_no", "minute_start", fx.minute_label("minute_start").alias("minute_label"))
    )


def filter_artist(spark: SparkSession, data_dir: str, artist: str | None = None) -> DataFrame:
    """Plays of one artist, case-insensitive; by default the most played name."""
    rows = log_rows(spark, data_dir)
    wanted = artist if artist is not None else most_played_artist(rows)
    return filter_artist_op(rows, wanted).select("line_no", "user_id", "artist_name", "track_name")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.table_counts({name: read_table(spark, data_dir, name) for name in LISTENING_TABLES})


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.table_fingerprint(log_lines(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return audit.preview_rows(log_lines(spark, data_dir), ["line_no"], n)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.word_count(read_table(spark, data_dir, "documents").select("text"))


# Reference SQL (DuckDB, tables as views) for the log jobs with fixed output.

READ_STRICT_LOG_SQL = f"""
WITH {LOG_ROWS}
SELECT * FROM log_rows
"""

READ_PLAYS_LENIENT_SQL = """
WITH t AS (SELECT line_no, regexp_replace(line, '\\r$', '') AS line FROM listen_log),
f AS (SELECT line_no, string_split(line, chr(9)) AS f FROM t WHERE NOT regexp_matches(line, '^[\\x00-\\x20]*$'))
SELECT line_no, NULLIF(f[1], '') AS user_id, NULLIF(f[2], '') AS played_at, NULLIF(f[3], '') AS artist_id,
       NULLIF(f[4], '') AS artist_name, NULLIF(f[5], '') AS track_id, NULLIF(f[6], '') AS track_name,
       NULLIF(f[7], '') AS track_key
FROM f
"""

WITH_TRACK_KEY_SQL = f"""
WITH {KEYED_ROWS}
SELECT line_no, artist_name, track_name, track_key FROM keyed
"""

NORMALIZE_TEXT_SQL = f"""
WITH {LOG_ROWS},
v AS (SELECT artist_name AS value FROM log_rows UNION SELECT track_name FROM log_rows)
SELECT value, {norm('value')} AS normalized FROM v
"""

ARTIST_GROUP_SQL = f"""
WITH {LOG_ROWS}
SELECT DISTINCT artist_name, lower(trim(artist_name, ' ')) AS artist_group FROM log_rows
"""

HOUR_OF_DAY_SQL = f"""
WITH {LOG_ROWS}
SELECT line_no, played_at, TRY_CAST(substring(played_at, 12, 2) AS INTEGER) AS hour FROM log_rows
"""

TABLE_COUNTS_SQL = """
SELECT 'listen_log' AS table_name, count(*) AS rows FROM listen_log
UNION ALL SELECT 'play_messages', count(*) FROM play_messages
UNION ALL SELECT 'window_store', count(*) FROM window_store
UNION ALL SELECT 'playlists', count(*) FROM playlists
UNION ALL SELECT 'playlist_changes', count(*) FROM playlist_changes
"""

TABLE_FINGERPRINT_SQL = """
SELECT count(*) AS rows,
       CAST(coalesce(sum(CAST(('0x' || substr(sha256(line), 1, 15))::BIGINT AS HUGEINT)), 0) AS DECIMAL(38, 0)) AS digest
FROM listen_log
"""

PREVIEW_ROWS_SQL = """
SELECT line_no, line FROM listen_log ORDER BY line_no LIMIT 3
"""

WORD_COUNT_SQL = """
SELECT word, count(*) AS "count"
FROM (SELECT unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""

FILTER_ARTIST_SQL = f"""
WITH {LOG_ROWS},
top AS (SELECT artist_name FROM log_rows GROUP BY artist_name ORDER BY count(*) DESC, artist_name LIMIT 1)
SELECT line_no, user_id, artist_name, track_name FROM log_rows
WHERE lower(artist_name) = (SELECT lower(artist_name) FROM top)
"""

STRICT_LOG_REPORT_SQL = """
SELECT count(*) AS lines_read,
       count(*) FILTER (WHERE len(string_split(line, chr(9))) <> 6) AS lines_rejected
FROM listen_log
"""

_ISO_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"

PARSE_ISO_SQL = f"""
WITH {LOG_ROWS}
SELECT line_no, played_at,
       CASE WHEN regexp_matches(played_at, '{_ISO_RE}')
            THEN timezone('UTC', try_strptime(played_at, '%Y-%m-%dT%H:%M:%SZ')) END AS played_ts
FROM log_rows
"""

FORMAT_ISO_SQL = f"""
WITH {LOG_ROWS},
t AS (
  SELECT line_no, try_strptime(played_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM log_rows
  WHERE regexp_matches(played_at, '{_ISO_RE}')
)
SELECT line_no, strftime(date_trunc('minute', ts), '%Y-%m-%dT%H:%M:%SZ') AS minute_start,
       strftime(date_trunc('minute', ts), '%H:%M') AS minute_label
FROM t WHERE ts IS NOT NULL
"""
