"""Physical plans stay on the JVM and scans read only the columns they need."""

from __future__ import annotations

import pytest

from earshot.plans import catalog, charts, cohort, live, log, playlists, recommend

LAZY_JOBS = [
    log.read_strict_log, log.read_plays_lenient, log.normalize_text, log.with_track_key,
    log.artist_group, log.hour_of_day, log.parse_iso, log.format_iso, log.word_count,
    log.table_fingerprint, cohort.plays_per_user, cohort.sample_users, cohort.split_at_cutoff,
    cohort.cohort_summary, catalog.drop_blank_tracks, catalog.catalog_audit, catalog.track_labels,
    charts.top_artists, charts.top_tracks, charts.plays_by_hour, recommend.user_track_counts,
    recommend.restrict_to_shared, recommend.implicit_rating, playlists.insert_playlists,
    playlists.append_tracks, playlists.delete_playlists, playlists.playlist_change_audit,
    live.decode_events, live.encode_events, live.sliding_track_counts, live.tumbling_track_counts,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns(spark, data_root):
    plan = _plan(cohort.plays_per_user(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<line:string>" in plan
    counts = _plan(log.table_counts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<>" in counts


def test_top_n_is_not_a_full_sort(spark, data_root):
    plan = _plan(charts.top_artists(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan
