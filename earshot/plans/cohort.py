"""Cohort jobs: activity counts, the repeatable draw, the history/live split,
the written history and live files, and the archive copy.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import cohort as co
from earshot.operators.numbering import number_rows
from earshot.plans.sql_parts import KEYED_ROWS, LOG_ROWS
from earshot.plans.tables import keyed_rows, log_lines, log_rows
from earshot.sources.files import archive, write_plays_tsv as write_tsv
from earshot.sources.log import KEYED_FIELDS, read_text_lines, tsv_line
from earshot.storage import checkpoint_root, new_location

log = logging.getLogger(__name__)

MIN_PLAYS = 1000
COHORT_LOG = "heavy_log"
SAMPLE_SIZE = 100
SEED = 42

COHORT_COLUMNS = ("line_no", "segment", *KEYED_FIELDS[:-1], "track_key")


class CohortTooSmall(RuntimeError):
    """Fewer listeners are eligible than the cohort size asks for."""


def plays_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.plays_per_user(log_lines(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str, min_plays: int = MIN_PLAYS) -> DataFrame:
    return co.active_users(co.plays_per_user(log_lines(spark, data_dir)), min_plays)


def sample_users(
    spark: SparkSession, data_dir: str, min_plays: int = MIN_PLAYS, n: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    return co.sample_users(active_users(spark, data_dir, min_plays), n, seed)


def restrict_to_users(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """Log rows of the default cohort draw."""
    chosen = sample_users(spark, data_dir, n=n)
    rows = log_rows(spark, data_dir)
    return co.restrict_to_users(rows, chosen).select(*rows.columns)


def split_at_cutoff(spark: SparkSession, data_dir: str, cutoff: str = co.DEFAULT_CUTOFF) -> DataFrame:
    return co.split_at_cutoff(log_rows(spark, data_dir), cutoff).select(
        "line_no", "played_at", "segment"
    )


def order_for_replay(
    spark: SparkSession, data_dir: str, cutoff: str = co.DEFAULT_CUTOFF, limit: int = 0
) -> DataFrame:
    live = co.live_rows(keyed_rows(spark, data_dir), cutoff)
    return co.order_for_replay(live, limit).select(
        "replay_pos", "line_no", "user_id", "played_at", "artist_name", "track_name", "track_key"
    )


def cohort_summary(
    spark: SparkSession,
    data_dir: str,
    min_plays: int = MIN_PLAYS,
    n: int = SAMPLE_SIZE,
    seed: int = SEED,
    cutoff: str = co.DEFAULT_CUTOFF,
    table: str = "listen_log",
) -> DataFrame:
    return co.cohort_summary(
        log_lines(spark, data_dir, table), log_rows(spark, data_dir, table), min_plays, n, seed, cutoff
    )


def cohort_users(
    spark: SparkSession,
    data_dir: str,
    min_plays: int = MIN_PLAYS,
    n: int = SAMPLE_SIZE,
    seed: int = SEED,
    table: str = COHORT_LOG,
) -> DataFrame:
    """The listeners that :func:`draw_cohort` takes, also those without a well-formed line."""
    return co.sample_users(co.active_users(co.plays_per_user(log_lines(spark, data_dir, table)), min_plays), n, seed)


def draw_cohort(
    spark: SparkSession,
    data_dir: str,
    min_plays: int = MIN_PLAYS,
    n: int = SAMPLE_SIZE,
    seed: int = SEED,
    cutoff: str = co.DEFAULT_CUTOFF,
    table: str = COHORT_LOG,
) -> DataFrame:
    """The cohort's keyed, segmented rows; fails when too few users are eligible.

    The rows are checkpointed: the jobs write, count and summarise them one after another.
    """
    lines = log_lines(spark, data_dir, table)
    eligible = co.active_users(co.plays_per_user(lines), min_plays).count()
    if eligible < n:
        raise CohortTooSmall(f"{eligible} users have at least {min_plays} lines; {n} are needed")
    rows = co.cohort_plays(lines, log_rows(spark, data_dir, table), min_plays, n, seed, cutoff)
    checkpoint_root(spark)
    return rows.select(*COHORT_COLUMNS).checkpoint()


def write_cohort_files(rows: DataFrame, history_target: str, live_target: str) -> None:
    """History in line order and live in replay order, as seven-field TSV."""
    write_tsv(rows.filter(F.col("segment") == co.HISTORY), history_target, KEYED_FIELDS, ["line_no"])
    write_tsv(
        rows.filter(F.col("segment") == co.LIVE), live_target, KEYED_FIELDS, ["played_at", "line_no"]
    )


def prepare_cohort(
    spark: SparkSession,
    data_dir: str,
    min_plays: int = MIN_PLAYS,
    n: int = SAMPLE_SIZE,
    seed: int = SEED,
    cutoff: str = co.DEFAULT_CUTOFF,
    history_target: str | None = None,
    live_target: str | None = None,
    table: str = COHORT_LOG,
) -> DataFrame:
    """Draw the cohort, write its history and live files and return its rows."""
    rows = draw_cohort(spark, data_dir, min_plays, n, seed, cutoff, table)
    write_cohort_files(
        rows,
        history_target or new_location(spark, "cohort-history"),
        live_target or new_location(spark, "cohort-live"),
    )
    summary = cohort_summary(spark, data_dir, min_plays, n, seed, cutoff, table).first()
    log.info("cohort drawn: %s", summary.asDict() if summary else {})
    return rows


def write_plays_tsv(spark: SparkSession, data_dir: str, cutoff: str = co.DEFAULT_CUTOFF) -> DataFrame:
    """Write keyed history plays as TSV and read the lines back with their source line.

    Copies of one line are interchangeable, so written and read lines are
    paired by their position in text order (ties by source line), which
    needs no per-text group.
    """
    hist = co.history_rows(keyed_rows(spark, data_dir), cutoff)
    target = new_location(spark, "history-tsv")
    write_tsv(hist, target, KEYED_FIELDS, ["line_no"])
    source = number_rows(
        hist.select("line_no", tsv_line(KEYED_FIELDS).alias("line")), ["line", "line_no"], name="_k"
    )
    back = number_rows(read_text_lines(spark, target), ["line"], name="_k")
    return back.join(source.select("_k", "line_no"), "_k", "left").select("line_no", "line")


def archive_history(
    spark: SparkSession, data_dir: str, cutoff: str = co.DEFAULT_CUTOFF, uri: str | None = None
) -> DataFrame:
    """Store the keyed history at ``uri`` (replacing it) and count the stored rows."""
    hist = co.history_rows(keyed_rows(spark, data_dir), cutoff)
    return archive(hist, uri or new_location(spark, "archive-history"))


# Reference SQL (DuckDB, tables as views) for the cohort jobs with fixed output.

PLAYS_PER_USER_SQL = """
SELECT split_part(line, chr(9), 1) AS user_id, count(*) AS plays
FROM listen_log GROUP BY 1
"""

ACTIVE_USERS_SQL = """
SELECT split_part(line, chr(9), 1) AS user_id, count(*) AS plays
FROM listen_log GROUP BY 1 HAVING count(*) >= 1000
"""

SAMPLE_USERS_SQL = """
WITH active AS (
  SELECT split_part(line, chr(9), 1) AS user_id FROM listen_log GROUP BY 1 HAVING count(*) >= 1000
)
SELECT user_id, CAST(row_number() OVER (ORDER BY md5('42:' || user_id), user_id) AS INTEGER) AS draw_rank
FROM active ORDER BY md5('42:' || user_id), user_id LIMIT 100
"""

RESTRICT_TO_USERS_SQL = f"""
WITH {LOG_ROWS},
active AS (
  SELECT split_part(line, chr(9), 1) AS user_id FROM listen_log GROUP BY 1 HAVING count(*) >= 1000
),
chosen AS (SELECT user_id FROM active ORDER BY md5('42:' || user_id), user_id LIMIT 100)
SELECT * FROM log_rows WHERE user_id IN (SELECT user_id FROM chosen)
"""

SPLIT_AT_CUTOFF_SQL = f"""
WITH {LOG_ROWS}
SELECT line_no, played_at,
       CASE WHEN played_at < '2009-05-01' THEN 'history' ELSE 'live' END AS segment
FROM log_rows
"""

ORDER_FOR_REPLAY_SQL = f"""
WITH {KEYED_ROWS}
SELECT row_number() OVER (ORDER BY played_at, line_no) AS replay_pos,
       line_no, user_id, played_at, artist_name, track_name, track_key
FROM keyed WHERE played_at >= '2009-05-01'
"""

COHORT_SUMMARY_SQL = f"""
WITH {LOG_ROWS},
per_user AS (SELECT split_part(line, chr(9), 1) AS user_id, count(*) AS plays FROM listen_log GROUP BY 1),
eligible AS (SELECT user_id FROM per_user WHERE plays >= 1000),
chosen AS (SELECT user_id FROM eligible ORDER BY md5('42:' || user_id), user_id LIMIT 100),
mine AS (SELECT * FROM log_rows WHERE user_id IN (SELECT user_id FROM chosen))
SELECT (SELECT count(*) FROM per_user) AS users_seen,
       (SELECT count(*) FROM eligible) AS users_eligible,
       least(100, (SELECT count(*) FROM eligible)) AS users_chosen,
       (SELECT count(*) FROM mine WHERE played_at < '2009-05-01') AS history_rows,
       (SELECT count(*) FROM mine WHERE played_at >= '2009-05-01') AS live_rows
"""

ARCHIVE_HISTORY_SQL = f"""
WITH {KEYED_ROWS}
SELECT count(*) AS stored_rows FROM keyed WHERE played_at < '2009-05-01'
"""

WRITE_PLAYS_TSV_SQL = f"""
WITH {KEYED_ROWS}
SELECT line_no, concat_ws(chr(9), user_id, played_at, artist_id, artist_name, track_id, track_name, track_key) AS line
FROM keyed WHERE played_at < '2009-05-01'
"""
