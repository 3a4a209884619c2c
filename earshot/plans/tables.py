"""Loading the listening data set from a folder of Parquet tables.

The folder holds ``listen_log``, ``play_messages``, ``window_store``,
``playlists`` and ``playlist_changes`` (and, for the word count, a
``documents`` table of texts), each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.cohort import DEFAULT_CUTOFF, history_rows, live_rows, with_track_key
from earshot.operators.stats import as_read_back
from earshot.sources.log import read_log, strict_fields

LISTENING_TABLES = ("listen_log", "play_messages", "window_store", "playlists", "playlist_changes")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def log_lines(spark: SparkSession, data_dir: str, name: str = "listen_log") -> DataFrame:
    """The raw log: ``line_no, line``."""
    return read_log(spark, table_path(data_dir, name))


def log_rows(spark: SparkSession, data_dir: str, name: str = "listen_log") -> DataFrame:
    """Strictly read six-field log rows with ``line_no``."""
    return strict_fields(log_lines(spark, data_dir, name))


def keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows with their ``track_key``."""
    return with_track_key(log_rows(spark, data_dir))


def history(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Keyed history rows with empty fields as NULL, as the batch jobs read them."""
    return as_read_back(history_rows(keyed_rows(spark, data_dir), cutoff))


def live(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Keyed live rows, empty fields kept as empty text."""
    return live_rows(keyed_rows(spark, data_dir), cutoff)
