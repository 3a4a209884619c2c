"""The cohort chain end to end: draw, written files, charts, catalog, recommendations.

``listen_log`` has fewer committed listeners than the default thresholds ask for,
so the chain must refuse it; with a lower activity bar it runs.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from earshot.operators import catalog as cat
from earshot.operators import stats as st
from earshot.plans import catalog, charts, cohort, recommend
from earshot.sources.log import read_plays_tsv

ARGS = {"min_plays": 100, "n": 5, "seed": 42, "table": "listen_log"}


def _sorted(df):
    return sorted(tuple("" if v is None else v for v in r) for r in df.collect())


def test_defaults_refuse_a_small_cohort(spark, data_root):
    with pytest.raises(cohort.CohortTooSmall):
        cohort.prepare_cohort(spark, f"{data_root}/sf0.01", table="listen_log")


def test_chain_with_lower_bar(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    rows = cohort.prepare_cohort(
        spark, data_dir, history_target=f"{scratch}/h", live_target=f"{scratch}/l", **ARGS
    )
    users = {r.user_id for r in rows.select("user_id").distinct().collect()}
    assert len(users) == 5
    drawn = cohort.sample_users(spark, data_dir, min_plays=100, n=5)
    assert users == {r.user_id for r in drawn.collect()}
    hist = rows.filter(F.col("segment") == "history")
    written = read_plays_tsv(spark, f"{scratch}/h")
    assert written.count() == hist.count()
    summary = cohort.cohort_summary(spark, data_dir, **ARGS).first()
    assert (summary.history_rows, summary.live_rows) == (hist.count(), rows.count() - hist.count())

    reports = charts.cohort_batch_reports(spark, data_dir, **ARGS)
    direct = st.historical_stats(st.as_read_back(hist))
    keep = ["type", "rank", "hour", "artist_name", "plays"]
    left = reports.filter("type <> 'top_tracks'").select(*keep)
    right = direct.filter("type <> 'top_tracks'").select(*keep)
    assert _sorted(left) == _sorted(right)

    cohort_cat = catalog.cohort_catalog(spark, data_dir, **ARGS)
    want = cat.build_catalog(cat.union_sources(hist, rows.filter(F.col("segment") == "live")))
    assert _sorted(cohort_cat) == _sorted(want)

    recs = recommend.cohort_recommendations(spark, data_dir, **ARGS).collect()
    assert all(r.user_id in users and len(r.recommendations) <= 10 for r in recs)
