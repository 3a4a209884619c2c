"""Hand-built dirty log lines through the readers, cohort split, catalog and charts.

The lines are made up for the test: names with case and space variants,
quotes, accents, a blank title and a short line.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from earshot.functions import text as fx
from earshot.operators import catalog as cat
from earshot.operators import cohort as co
from earshot.operators import recommend as rec
from earshot.operators import stats as st
from earshot.sources.log import lenient_fields, positional_quoted, strict_fields

RAW = [
    ["u1", "2009-04-30T23:59:59Z", "a1", "The Owls", "t1", "Night  Song"],
    ["u1", "2009-04-01T08:00:00Z", "a1", " the owls ", "", "night song"],
    ["u2", "2009-04-02T08:30:00Z", "", "The  Owls", "", "Night Song"],
    ["u2", "2009-04-03T00:10:00Z", "a2", "Éclair", "t2", '"Open'],
    ["u2", "2009-05-02T10:00:00Z", "a3", "Newcomer", "t3", "Debut"],
    ["u1", "2009-05-01T00:00:00Z", "a2", "ÉCLAIR", "t2", '"open'],
    ["u3", "2009-04-05T12:00:00Z", "a4", "Solo", "t4", ""],
    ["u3", "2009-04-06T12:00:00Z", "short"],
]


def _lines(spark):
    rows = [(i + 1, "\t".join(fields)) for i, fields in enumerate(RAW)]
    return spark.createDataFrame(rows, "line_no bigint, line string")


def _keyed(spark):
    return co.with_track_key(strict_fields(_lines(spark)))


def test_strict_reading_keeps_six_field_lines(spark):
    got = [r.line_no for r in strict_fields(_lines(spark)).orderBy("line_no").collect()]
    assert got == [1, 2, 3, 4, 5, 6, 7]


def test_activity_counts_every_line(spark):
    got = {r.user_id: r.plays for r in co.plays_per_user(_lines(spark)).collect()}
    assert got == {"u1": 3, "u2": 3, "u3": 2}


def test_cutoff_split_puts_midnight_in_live(spark):
    split = co.split_at_cutoff(_keyed(spark), "2009-05-01")
    hist = sorted(r.line_no for r in split.filter(F.col("segment") == "history").collect())
    assert hist == [1, 2, 3, 4, 7]
    replay = co.order_for_replay(co.live_rows(_keyed(spark)))
    assert [r.line_no for r in replay.orderBy("replay_pos").collect()] == [6, 5]


def test_catalog_keeps_first_spelling_history_first(spark):
    rows = _keyed(spark)
    catalog = cat.build_catalog(cat.union_sources(co.history_rows(rows), co.live_rows(rows)))
    got = {r.track_key: (r.artist_name, r.track_name) for r in catalog.collect()}
    assert got == {
        "newcomer||debut": ("Newcomer", "Debut"),
        "the owls||night song": ("The Owls", "Night  Song"),
        'éclair||"open': ("Éclair", '"Open'),
    }


def test_charts_on_history(spark):
    hist = st.as_read_back(co.history_rows(_keyed(spark)))
    artists = [(r.artist_name, r.plays) for r in st.top_artists(hist).orderBy("rank").collect()]
    assert artists == [("the owls", 2), ("solo", 1), ("the  owls", 1), ("éclair", 1)]
    tracks = [(r.track_key, r.plays) for r in st.top_tracks(hist).orderBy("rank").collect()]
    assert tracks == [("the owls||night song", 3), ("solo||", 1), ('éclair||"open', 1)]
    hours = [(r.hour, r.plays) for r in st.plays_by_hour(hist).collect()]
    assert hours == [(0, 1), (8, 2), (12, 1), (23, 1)]
    tagged = st.historical_stats(hist)
    assert tagged.count() == 4 + 3 + 4


def test_ratings_after_shared_filter(spark):
    hist = st.as_read_back(co.history_rows(_keyed(spark)))
    got = {(r.user_id, r.track_key): round(r.rating, 4) for r in rec.rated_pairs(hist, 2).collect()}
    assert got == {("u1", "the owls||night song"): 1.0986, ("u2", "the owls||night song"): 0.6931}


def test_lenient_reading(spark):
    # Made-up lines: a trailing carriage return, a blank line, extra fields.
    rows = [(1, "u1\t\ta\r"), (2, "  \t "), (3, "a\tb\tc\td\te\tf\tg\th"), (4, '"x\ty"')]
    df = lenient_fields(spark.createDataFrame(rows, "line_no bigint, line string"))
    got = {r.line_no: tuple(r)[1:] for r in df.collect()}
    assert got[1] == ("u1", None, "a", None, None, None, None)
    assert 2 not in got
    assert got[3] == ("a", "b", "c", "d", "e", "f", "g")
    assert got[4][:2] == ('"x', 'y"')


def test_quoted_reading_swallows_the_tab(spark):
    rows = [(1, '"Open\tsesame"\tb')]
    df = positional_quoted(spark.createDataFrame(rows, "line_no bigint, line string"), width=2)
    assert tuple(df.first())[1:] == ("Open\tsesame", "b")


def test_text_functions(spark):
    # Made-up names with no-break, ideographic and separator characters.
    df = spark.createDataFrame(
        [(" The  Owls　X\x1c ", "  Mixed  Case "), ("", "ΟΔΟΣ")], "a string, b string"
    )
    got = df.select(
        fx.normalize_text("a").alias("n"),
        fx.artist_group("b").alias("g"),
        fx.track_key("a", "b").alias("k"),
        fx.blank_free("a").alias("nb"),
    ).collect()
    assert got[0].n == "the owls x"
    assert got[0].g == "mixed  case"
    assert got[0].k == "the owls x||mixed case"
    assert got[1].n == "" and got[1].nb is False
    assert got[1].g == "οδος"
    assert got[1].k == "||οδος"


def test_time_text_is_utc_whatever_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [("2009-05-01T10:00:00Z",), ("2009-02-30T10:00:00Z",), ("2009-05-01T10:00:00.5Z",),
             ("2009-05-01 10:00:00Z",), ("2009-05-01",), ("",), ("2009-05-01T10:00:00+01",)],
            "s string",
        )
        got = df.select(
            fx.format_iso(fx.parse_iso("s")).alias("back"),
            fx.format_iso(fx.truncate_to_minute(fx.parse_iso("s"))).alias("minute"),
            fx.hour_of_day("s").alias("h"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got[0].back == "2009-05-01T10:00:00Z"
    assert [r.back for r in got[1:]] == [None] * 6
    assert got[0].minute == "2009-05-01T10:00:00Z"
    assert [r.h for r in got] == [10, 10, 10, 10, None, None, 10]


def test_round_score_ties_to_even(spark):
    df = spark.createDataFrame([(0.03125,), (0.09375,), (0.12344,)], "s float")
    got = [r.r for r in df.select(fx.round_score("s").alias("r")).collect()]
    assert got == [0.0312, 0.0938, 0.1234]
