"""Distributed row numbering against row_number(), and file round trips."""

from __future__ import annotations

import glob
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from earshot.operators.numbering import number_rows
from earshot.sources.files import (
    DuplicateKeyError,
    read_collection,
    read_json_array,
    replace_collection,
    write_json_array,
    write_plays_tsv,
)
from earshot.sources.log import KEYED_FIELDS, read_plays_tsv, read_text_lines


def test_numbering_equals_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 5000).alias("v")
    )
    got = number_rows(df, [F.desc("v")], groups=["g"], name="pos")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("v"))))
    assert sorted(got.collect()) == sorted(want.collect())
    flat = number_rows(df, ["v", "g"], name="pos", start=0)
    assert sorted(r.pos for r in flat.collect()) == list(range(5000))


def test_numbering_empty_input(spark):
    df = spark.createDataFrame([], "v int")
    assert number_rows(df, ["v"]).count() == 0


# Made-up plays with quotes, pipes, accents, CJK and inner spaces.
PLAYS = [
    ("u1", "2009-01-01T00:00:00Z", "", 'Tom "T" Jones', "", "Say  |hi|", 'tom "t" jones||say |hi|'),
    ("u2", "", "a", "Éclair", "t", "雨 空\r", "éclair||雨 空"),
    ("u2", "", "a", "Éclair", "t", "雨 空\r", "éclair||雨 空"),
]


def test_tsv_round_trip_keeps_text(spark, scratch):
    df = spark.createDataFrame(PLAYS, ", ".join(f"{c} string" for c in KEYED_FIELDS))
    write_plays_tsv(df, f"{scratch}/tsv", KEYED_FIELDS)
    write_plays_tsv(df, f"{scratch}/tsv", KEYED_FIELDS)
    lines = sorted(r.line for r in read_text_lines(spark, f"{scratch}/tsv").collect())
    assert lines == sorted("\t".join(p) for p in PLAYS)
    back = read_plays_tsv(spark, f"{scratch}/tsv").collect()
    assert sorted(tuple(r) for r in back) == sorted(
        tuple(v if v != "" else None for v in p) for p in PLAYS
    )


def test_json_export_is_sorted_arrays_with_plain_unicode(spark, scratch):
    rows = [(f"k{i:04d}", "Ωmega ü 雨", 'say "hi"') for i in range(300)]
    df = spark.createDataFrame(rows, "track_key string, artist_name string, track_name string")
    target = f"{scratch}/json"
    write_json_array(df.repartition(5), target, "track_key", ["track_key", "artist_name", "track_name"])
    keys = []
    for path in sorted(glob.glob(f"{target}/part-*")):
        text = open(path, encoding="utf-8").read()
        assert "雨" in text and "\\u" not in text
        keys += [o["track_key"] for o in json.loads(text)]
    assert keys == sorted(r[0] for r in rows)
    back = read_json_array(spark, target, "track_key string, artist_name string, track_name string")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_replace_refuses_repeated_keys_and_keeps_the_store(spark, scratch):
    store = f"{scratch}/store"
    good = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    replace_collection(good, store, ["k"])
    bad = spark.createDataFrame([("c", 1), ("c", 2)], "k string, v int")
    with pytest.raises(DuplicateKeyError):
        replace_collection(bad, store, ["k"])
    assert sorted(tuple(r) for r in read_collection(spark, store).collect()) == [("a", 1), ("b", 2)]
    replace_collection(good, store, ["k"])
    assert read_collection(spark, store).count() == 2


def test_file_readers_strict_and_positional(spark, scratch):
    from earshot.sources.files import write_lines
    from earshot.sources.log import read_positional, read_strict_tsv

    # Made-up log lines: a short one, a quoted field holding a tab.
    lines = ["u1\tt\ta\tA\tt\tT", "short\tline", 'u2\tt\ta\t"Open\tsesame"\tt\tT']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    write_lines(df, f"{scratch}/log")
    strict = read_strict_tsv(spark, f"{scratch}/log")
    # The quoted line splits into seven fields, so the strict reading drops it.
    assert sorted(r.user_id for r in strict.collect()) == ["u1"]
    quoted = read_positional(spark, f"{scratch}/log", quote='"')
    assert "Open\tsesame" in {r._c3 for r in quoted.collect()}
    unquoted = read_positional(spark, f"{scratch}/log")
    assert '"Open' in {r._c3 for r in unquoted.collect()}


def test_hot_group_is_spread_over_partitions(spark):
    from earshot.operators.numbering import PID, sorted_frozen

    # One group holds nine tenths of the rows.
    df = spark.range(0, 20000, numPartitions=8).select(
        F.when(F.col("id") % 10 == 0, F.lit(1)).otherwise(F.lit(0)).alias("g"), F.col("id").alias("v")
    )
    # Small slices are merged by adaptive execution; keep them apart here so the
    # range split itself shows.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        frozen = sorted_frozen(df, ["g", "v"])
        slices = frozen.filter("g = 0").select(PID).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert slices > 1
    numbered = number_rows(df, ["v"], groups=["g"], name="pos")
    hot = sorted(r.pos for r in numbered.filter("g = 0").collect())
    assert hot == list(range(1, 18001))
