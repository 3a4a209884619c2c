"""Every filtering stage judges rows by themselves: missing ids, repeated ids and repeated rows."""

from __future__ import annotations

import random

import corpus_pipeline
from earshot.storage import new_location

SCHEMA = "doc_id bigint, text string, lang string, source string"


def passage(seed, n=60):
    """Invented text of ``n`` words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "to", "mi", "shi", "ren"], k=rng.randrange(1, 5))) for _ in range(n))


def kept(spark, stage, rows, data_dir):
    path = new_location(spark, "documents")
    spark.createDataFrame([(i, text, "aa", "site") for i, text in rows], SCHEMA).repartition(3).write.parquet(path)
    docs = spark.read.parquet(path)
    found = stage(spark, docs, data_dir)
    assert found.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_unknown_languages_go_without_id_and_beside_a_clean_row_of_their_id(spark):
    clean = [(None, passage(0)), (1, passage(1)), (1, passage(2)), (2, passage(3)), (2, passage(3))]
    unknown = [(None, "12 34"), (1, "56"), (3, "7"), (3, "7")]
    assert kept(spark, corpus_pipeline.known_languages, clean + unknown, "") == sorted(clean, key=str)


def test_one_of_each_group_of_copies_stays(spark):
    a, b, c, d, e = map(passage, range(5))
    rows = [(None, a), (None, a), (None, b), (4, b), (7, b), (5, c), (5, c), (5, d), (6, d), (-1, e), (None, e)]
    exact = [(None, a), (7, b), (5, c), (6, d), (-1, e)]
    assert kept(spark, corpus_pipeline.exact_copies, rows, "") == sorted(exact, key=str)
    near = [(None, a), (4, b), (5, c), (5, d), (-1, e)]
    assert kept(spark, corpus_pipeline.near_copies, rows, "") == sorted(near, key=str)


def test_benchmark_passages_go_without_id_and_beside_a_clean_row_of_their_id(spark, scratch):
    item = passage(9, 12)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = [(None, passage(0)), (1, passage(1)), (2, passage(2)), (2, passage(2))]
    leaked = [(None, f"x {item} y"), (1, item), (3, item), (3, item)]
    assert kept(spark, corpus_pipeline.benchmark_texts, clean + leaked, scratch) == sorted(clean, key=str)
