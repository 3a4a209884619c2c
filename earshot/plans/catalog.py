"""Catalog jobs: the ordered union of history and live plays, the blank-track
filter, the deduplicated catalog with its JSON export and keyed store, and the
catalog audit.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import catalog as cat
from earshot.operators import cohort as co
from earshot.operators.numbering import number_rows
from earshot.operators.stats import track_labels as track_labels_op
from earshot.plans.cohort import draw_cohort, write_cohort_files
from earshot.plans.sql_parts import KEYED_ROWS, not_blank
from earshot.plans.tables import keyed_rows
from earshot.sources.files import read_collection, read_json_array, replace_collection as replace, write_json_array
from earshot.sources.log import KEYED_FIELDS, number_staged_lines, stage_text_files, strict_fields
from earshot.storage import new_location

log = logging.getLogger(__name__)

CATALOG_COLUMNS = ("track_key", "artist_name", "track_name")
CATALOG_SCHEMA = "track_key STRING, artist_name STRING, track_name STRING"


def catalog_inputs(spark: SparkSession, data_dir: str, cutoff: str = co.DEFAULT_CUTOFF) -> DataFrame:
    """History then live keyed log rows, with their reading order, in one scan."""
    return cat.ranked_sources(keyed_rows(spark, data_dir), cutoff)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.number_sources(catalog_inputs(spark, data_dir)).select(
        F.col("source_rank").cast("int").alias("source_rank"),
        "pos",
        "line_no",
        "artist_name",
        "track_name",
        "track_key",
    )


def drop_blank_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.drop_blank_tracks(keyed_rows(spark, data_dir)).select(
        "line_no", "artist_name", "track_name", "track_key"
    )


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_audit(catalog_inputs(spark, data_dir))


def publish_catalog(catalog: DataFrame, export_target: str, store_target: str) -> DataFrame:
    """Export the catalog as JSON arrays, replace the keyed store, return the store.

    Pass a checkpointed catalog: the export, the key check and the store
    write each read it.
    """
    write_json_array(catalog, export_target, "track_key", CATALOG_COLUMNS)
    replace(catalog, store_target, ["track_key"])
    return read_collection(catalog.sparkSession, store_target)


def build_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None, export_target: str | None = None
) -> DataFrame:
    """Build the catalog, export it and store it at ``target``, replacing both; the audit goes to the log."""
    inputs = catalog_inputs(spark, data_dir)
    # One pass builds the catalog (with each key's first source); the audit's
    # key counts read it, so the plays are scanned once more, for line counts.
    first = cat.first_spellings(inputs).checkpoint(eager=True)
    for row in cat.catalog_audit(inputs, first).collect():
        log.info("catalog input %s", row.asDict())
    return publish_catalog(
        first.drop("source_rank"),
        export_target or new_location(spark, "catalog-json"),
        target or new_location(spark, "catalog-store"),
    )


def write_catalog_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog and parse the files back with their position in key order."""
    target = new_location(spark, "catalog-json")
    write_json_array(cat.build_catalog(catalog_inputs(spark, data_dir)), target, "track_key", CATALOG_COLUMNS)
    back = read_json_array(spark, target, CATALOG_SCHEMA)
    return number_rows(back, ["track_key"], name="pos").select("pos", *CATALOG_COLUMNS)


def read_catalog_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of an exported catalog, loaded back from its JSON-array files."""
    target = new_location(spark, "catalog-json")
    write_json_array(cat.build_catalog(catalog_inputs(spark, data_dir)), target, "track_key", CATALOG_COLUMNS)
    return read_json_array(spark, target, CATALOG_SCHEMA)


def replace_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a catalog store holding an earlier, history-only catalog."""
    rows = keyed_rows(spark, data_dir)
    store = new_location(spark, "catalog-store")
    earlier = cat.build_catalog(cat.union_sources(co.history_rows(rows)))
    replace(earlier, store, ["track_key"])
    replace(cat.build_catalog(catalog_inputs(spark, data_dir)), store, ["track_key"])
    return read_collection(spark, store)


def track_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names per history key, copied verbatim from one of its rows."""
    return track_labels_op(co.history_rows(keyed_rows(spark, data_dir)))


def catalog_of(rows: DataFrame, cutoff: str = co.DEFAULT_CUTOFF) -> DataFrame:
    """The catalog of keyed log rows, checkpointed for the writes that follow."""
    return cat.build_catalog(cat.ranked_sources(rows, cutoff)).checkpoint(eager=True)


def cohort_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None, export_target: str | None = None, **cohort_args
) -> DataFrame:
    """The catalog of the drawn cohort's written history and live files, exported and stored at ``target``, replacing both."""
    files = new_location(spark, "cohort-history"), new_location(spark, "cohort-live")
    write_cohort_files(draw_cohort(spark, data_dir, **cohort_args), *files)
    # The files are in reading order, so a line's number there ranks it as its place in the log did.
    history, live = (strict_fields(number_staged_lines(stage_text_files(spark, f)), KEYED_FIELDS) for f in files)
    rows = history.unionByName(live)
    return publish_catalog(
        catalog_of(rows, cohort_args.get("cutoff", co.DEFAULT_CUTOFF)),
        export_target or new_location(spark, "cohort-catalog-json"),
        target or new_location(spark, "cohort-catalog-store"),
    )


# Reference SQL (DuckDB, tables as views) for the catalog jobs.

_SOURCES = f"""{KEYED_ROWS},
src AS (
  SELECT 1 AS source_rank, '' AS order_time, * FROM keyed WHERE played_at < '2009-05-01'
  UNION ALL
  SELECT 2 AS source_rank, played_at AS order_time, * FROM keyed WHERE played_at >= '2009-05-01'
),
marked AS (
  SELECT *, {not_blank('artist_name')} AND {not_blank('track_name')} AND {not_blank('track_key')} AS kept
  FROM src
)"""

UNION_SOURCES_SQL = f"""
WITH {_SOURCES}
SELECT CAST(source_rank AS INTEGER) AS source_rank,
       row_number() OVER (PARTITION BY source_rank ORDER BY order_time, line_no) AS pos,
       line_no, artist_name, track_name, track_key
FROM src
"""

DROP_BLANK_TRACKS_SQL = f"""
WITH {_SOURCES}
SELECT line_no, artist_name, track_name, track_key FROM marked WHERE kept
"""

BUILD_CATALOG_SQL = f"""
WITH {_SOURCES},
firsts AS (
  SELECT track_key, artist_name, track_name,
         row_number() OVER (PARTITION BY track_key ORDER BY source_rank, order_time, line_no) AS rn
  FROM marked WHERE kept
)
SELECT track_key, artist_name, track_name FROM firsts WHERE rn = 1
"""

READ_CATALOG_JSON_SQL = BUILD_CATALOG_SQL
REPLACE_COLLECTION_SQL = BUILD_CATALOG_SQL

WRITE_CATALOG_JSON_SQL = f"""
WITH catalog AS ({BUILD_CATALOG_SQL})
SELECT row_number() OVER (ORDER BY track_key) AS pos, track_key, artist_name, track_name FROM catalog
"""

CATALOG_AUDIT_SQL = f"""
WITH {_SOURCES}
SELECT 'history' AS source, count(*) AS lines_read, count(*) FILTER (WHERE NOT kept) AS lines_rejected,
       (SELECT count(DISTINCT track_key) FROM marked WHERE kept AND source_rank = 1) AS tracks_so_far
FROM marked WHERE source_rank = 1
UNION ALL
SELECT 'live', count(*), count(*) FILTER (WHERE NOT kept),
       (SELECT count(DISTINCT track_key) FROM marked WHERE kept)
FROM marked WHERE source_rank = 2
"""

# Names of each key come from its history row with the lowest line.
TRACK_LABELS_SQL = f"""
WITH {KEYED_ROWS}
SELECT track_key, arg_min(artist_name, line_no) AS artist_name, arg_min(track_name, line_no) AS track_name
FROM keyed WHERE played_at < '2009-05-01' GROUP BY track_key
"""
