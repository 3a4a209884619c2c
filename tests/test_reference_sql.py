"""Every job with a fixed result equals its reference SQL run in DuckDB.

Run over the regular sf0.01 tables and over the odd copy (nulls, repeated
rows and repeated keys).
"""

from __future__ import annotations

import pytest

from earshot.plans import catalog, charts, cohort, listeners, live, log, playlists, recommend
from tests.compare import assert_same

CASES = {
    "plays_per_user": (cohort.plays_per_user, cohort.PLAYS_PER_USER_SQL),
    "active_users": (cohort.active_users, cohort.ACTIVE_USERS_SQL),
    "sample_users": (cohort.sample_users, cohort.SAMPLE_USERS_SQL),
    "restrict_to_users": (cohort.restrict_to_users, cohort.RESTRICT_TO_USERS_SQL),
    "split_at_cutoff": (cohort.split_at_cutoff, cohort.SPLIT_AT_CUTOFF_SQL),
    "order_for_replay": (cohort.order_for_replay, cohort.ORDER_FOR_REPLAY_SQL),
    "cohort_summary": (cohort.cohort_summary, cohort.COHORT_SUMMARY_SQL),
    "read_strict_log": (log.read_strict_log, log.READ_STRICT_LOG_SQL),
    "read_plays_lenient": (log.read_plays_lenient, log.READ_PLAYS_LENIENT_SQL),
    "with_track_key": (log.with_track_key, log.WITH_TRACK_KEY_SQL),
    "normalize_text": (log.normalize_text, log.NORMALIZE_TEXT_SQL),
    "artist_group": (log.artist_group, log.ARTIST_GROUP_SQL),
    "hour_of_day": (log.hour_of_day, log.HOUR_OF_DAY_SQL),
    "table_counts": (log.table_counts, log.TABLE_COUNTS_SQL),
    "table_fingerprint": (log.table_fingerprint, log.TABLE_FINGERPRINT_SQL),
    "preview_rows": (log.preview_rows, log.PREVIEW_ROWS_SQL),
    "word_count": (log.word_count, log.WORD_COUNT_SQL),
    "filter_artist": (log.filter_artist, log.FILTER_ARTIST_SQL),
    "union_sources": (catalog.union_sources, catalog.UNION_SOURCES_SQL),
    "drop_blank_tracks": (catalog.drop_blank_tracks, catalog.DROP_BLANK_TRACKS_SQL),
    "build_catalog": (catalog.build_catalog, catalog.BUILD_CATALOG_SQL),
    "read_catalog_json": (catalog.read_catalog_json, catalog.READ_CATALOG_JSON_SQL),
    "replace_collection": (catalog.replace_collection, catalog.REPLACE_COLLECTION_SQL),
    "write_catalog_json": (catalog.write_catalog_json, catalog.WRITE_CATALOG_JSON_SQL),
    "catalog_audit": (catalog.catalog_audit, catalog.CATALOG_AUDIT_SQL),
    "top_artists": (charts.top_artists, charts.TOP_ARTISTS_SQL),
    "plays_by_hour": (charts.plays_by_hour, charts.PLAYS_BY_HOUR_SQL),
    "user_track_counts": (recommend.user_track_counts, recommend.USER_TRACK_COUNTS_SQL),
    "track_listeners": (recommend.track_listeners, recommend.TRACK_LISTENERS_SQL),
    "shared_tracks": (recommend.shared_tracks, recommend.SHARED_TRACKS_SQL),
    "restrict_to_shared": (recommend.restrict_to_shared, recommend.RESTRICT_TO_SHARED_SQL),
    "implicit_rating": (recommend.implicit_rating, recommend.IMPLICIT_RATING_SQL),
    "index_ids": (recommend.index_ids, recommend.INDEX_IDS_SQL),
    "build_ratings": (recommend.build_ratings, recommend.BUILD_RATINGS_SQL),
    "interaction_summary": (recommend.interaction_summary, recommend.INTERACTION_SUMMARY_SQL),
    "find_playlists": (playlists.find_playlists, playlists.FIND_PLAYLISTS_SQL),
    "delete_playlists": (playlists.delete_playlists, playlists.DELETE_PLAYLISTS_SQL),
    "insert_playlists": (playlists.insert_playlists, playlists.INSERT_PLAYLISTS_SQL),
    "append_tracks": (playlists.append_tracks, playlists.APPEND_TRACKS_SQL),
    "decode_events": (live.decode_events, live.DECODE_EVENTS_SQL),
    "tumbling_track_counts": (live.tumbling_track_counts, live.TUMBLING_TRACK_COUNTS_SQL),
    "strict_log_report": (log.strict_log_report, log.STRICT_LOG_REPORT_SQL),
    "playlist_change_audit": (playlists.playlist_change_audit, playlists.PLAYLIST_CHANGE_AUDIT_SQL),
    "parse_iso": (log.parse_iso, log.PARSE_ISO_SQL),
    "format_iso": (log.format_iso, log.FORMAT_ISO_SQL),
    "archive_history": (cohort.archive_history, cohort.ARCHIVE_HISTORY_SQL),
    "write_plays_tsv": (cohort.write_plays_tsv, cohort.WRITE_PLAYS_TSV_SQL),
    "top_tracks": (charts.top_tracks, charts.TOP_TRACKS_SQL),
    "historical_stats": (charts.historical_stats, charts.HISTORICAL_STATS_SQL),
    "write_collection": (charts.write_collection, charts.WRITE_COLLECTION_SQL),
    "top_listeners_of_artist": (charts.top_listeners_of_artist, charts.TOP_LISTENERS_OF_ARTIST_SQL),
    "track_labels": (catalog.track_labels, catalog.TRACK_LABELS_SQL),
    "user_top_tracks": (recommend.user_top_tracks, recommend.USER_TOP_TRACKS_SQL),
    "read_event_stream_latest": (live.read_event_stream_latest, live.READ_EVENT_STREAM_LATEST_SQL),
    "apply_playlist_changes": (playlists.apply_playlist_changes, playlists.APPLY_PLAYLIST_CHANGES_SQL),
    "sliding_track_counts": (live.sliding_track_counts, live.SLIDING_TRACK_COUNTS_SQL),
    "batch_leaders": (live.batch_leaders, live.BATCH_LEADERS_SQL),
    "stream_updates": (live.stream_updates, live.STREAM_UPDATES_SQL),
    "listening_sessions": (listeners.listening_sessions, listeners.LISTENING_SESSIONS_SQL),
    "erase_listener": (listeners.erase_listener, listeners.ERASE_LISTENER_SQL),
    "live_window_counts": (live.live_window_counts, live.LIVE_WINDOW_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), sql, data_dir)


TIME_SENSITIVE = ["parse_iso", "format_iso", "hour_of_day", "tumbling_track_counts",
                  "sliding_track_counts", "live_window_counts", "plays_by_hour", "listening_sessions"]


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_results_do_not_depend_on_the_session_zone(spark, data_root, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(job(spark, data_dir), sql, data_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
