"""Chart jobs over the history: top artists, top tracks, plays per hour, the
tagged statistics store, and the drill-down into one artist's listeners.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import cohort as co
from earshot.operators import stats as st
from earshot.plans.cohort import draw_cohort, write_cohort_files
from earshot.plans.sql_parts import HISTORY_ROWS
from earshot.plans.tables import history
from earshot.sources.files import read_collection, write_collection as write_store
from earshot.sources.log import read_plays_tsv
from earshot.storage import new_location

TOP_N = 10


def top_artists(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    return st.top_artists(history(spark, data_dir), n)


def top_tracks(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    return st.top_tracks(history(spark, data_dir), n)


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.plays_by_hour(history(spark, data_dir))


def store_stats(plays: DataFrame, target: str, n: int = TOP_N) -> DataFrame:
    """Write the statistics: top artists overwrite the store, the rest append.

    Rerunning leaves no duplicates because the first write replaces the store.
    """
    # The shared counts are bounded by the number of artists and tracks;
    # checkpointing them lets the three writes reuse one aggregate.
    counts = st.chart_counts(plays).checkpoint(eager=True)
    first, *rest = st.stats_parts(plays, n, counts)
    write_store(first, target, "overwrite")
    for part in rest:
        write_store(part, target, "append")
    return read_collection(plays.sparkSession, target).select(*st.STATS_COLUMNS)


def historical_stats(spark: SparkSession, data_dir: str, n: int = TOP_N, target: str | None = None) -> DataFrame:
    """Compute the tagged statistics table, store it at ``target`` (replacing it) and return it."""
    return store_stats(history(spark, data_dir), target or new_location(spark, "stats"), n)


def write_collection(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The statistics store after the job has run twice into the same target."""
    plays = history(spark, data_dir)
    target = new_location(spark, "stats")
    store_stats(plays, target, n)
    return store_stats(plays, target, n)


def top_listeners_of_artist(
    spark: SparkSession, data_dir: str, artist: str | None = None, n: int = 5
) -> DataFrame:
    """Heaviest listeners of one artist; by default the most played name."""
    plays = history(spark, data_dir)
    wanted = artist if artist is not None else st.most_played_artist(plays)
    return st.top_listeners(plays, wanted, n)


def cohort_batch_reports(
    spark: SparkSession, data_dir: str, n_top: int = TOP_N, target: str | None = None, **cohort_args
) -> DataFrame:
    """Draw the cohort, write its files, read the history back, store its charts at ``target``, replacing it.

    ``cohort_args`` (min_plays, n, seed, cutoff) go to the draw.
    """
    rows = draw_cohort(spark, data_dir, **cohort_args)
    history_target = new_location(spark, "cohort-history")
    write_cohort_files(rows, history_target, new_location(spark, "cohort-live"))
    written = read_plays_tsv(spark, history_target)
    return store_stats(written, target or new_location(spark, "cohort-stats"), n_top)


def cohort_history(spark: SparkSession, data_dir: str, **cohort_args) -> DataFrame:
    """The cohort's history rows as the batch jobs read them (empty as NULL)."""
    rows = draw_cohort(spark, data_dir, **cohort_args)
    return st.as_read_back(rows.filter(F.col("segment") == co.HISTORY))


# Reference SQL (DuckDB, tables as views) for the charts with fixed output.

TOP_ARTISTS_SQL = f"""
WITH {HISTORY_ROWS},
groups AS (SELECT lower(trim(artist_name, ' ')) AS artist_name, count(*) AS plays FROM hist GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_name ASC NULLS FIRST) AS INTEGER) AS rank,
       artist_name, plays
FROM groups ORDER BY plays DESC, artist_name ASC NULLS FIRST LIMIT 10
"""

PLAYS_BY_HOUR_SQL = f"""
WITH {HISTORY_ROWS}
SELECT TRY_CAST(substring(played_at, 12, 2) AS INTEGER) AS hour, count(*) AS plays
FROM hist GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

# Display names of a top track come from its play with the lowest line.
TOP_TRACKS_SQL = f"""
WITH {HISTORY_ROWS},
counted AS (
  SELECT track_key, count(*) AS plays, arg_min(artist_name, line_no) AS artist_name,
         arg_min(track_name, line_no) AS track_name
  FROM hist GROUP BY track_key
)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, track_key) AS INTEGER) AS rank,
       track_key, artist_name, track_name, plays
FROM counted ORDER BY plays DESC, track_key LIMIT 10
"""

HISTORICAL_STATS_SQL = f"""
WITH a AS ({TOP_ARTISTS_SQL}), t AS ({TOP_TRACKS_SQL}), h AS ({PLAYS_BY_HOUR_SQL})
SELECT 'top_artists' AS type, rank, CAST(NULL AS INTEGER) AS hour, artist_name,
       CAST(NULL AS VARCHAR) AS track_key, CAST(NULL AS VARCHAR) AS track_name, plays FROM a
UNION ALL
SELECT 'top_tracks', rank, NULL, artist_name, track_key, track_name, plays FROM t
UNION ALL
SELECT 'plays_by_hour', NULL, hour, NULL, NULL, NULL, plays FROM h
"""

WRITE_COLLECTION_SQL = HISTORICAL_STATS_SQL

TOP_LISTENERS_OF_ARTIST_SQL = f"""
WITH {HISTORY_ROWS},
top AS (
  SELECT artist_name FROM hist WHERE artist_name IS NOT NULL
  GROUP BY artist_name ORDER BY count(*) DESC, artist_name LIMIT 1
)
SELECT user_id, count(*) AS plays FROM hist
WHERE lower(artist_name) = (SELECT lower(artist_name) FROM top)
GROUP BY user_id ORDER BY plays DESC, user_id NULLS FIRST LIMIT 5
"""
