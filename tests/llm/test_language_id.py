"""Language of invented texts, held-out accuracy and the weight of outside evidence."""

from __future__ import annotations

import random

from earshot.llm.language_id import _drawn, identify, learn

SOUNDS = {"aa": ["ka", "to", "mi", "shi"], "bb": ["sch", "ung", "ein", "er"], "cc": ["ção", "lh", "es", "to"]}


def text(rng, language, n):
    return " ".join("".join(rng.choices(SOUNDS[language], k=rng.randrange(1, 5))) for _ in range(n))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang, rng.randrange(5, 60)), lang) for i in range(600) for lang in [rng.choice(list(SOUNDS))]]
    known = spark.createDataFrame(rows[:300] + [(None, "x", "aa"), (999, None, "aa")], "doc_id bigint, text string, lang string")
    profiles = learn(known)
    odd = [(1000, None), (1001, ""), (1002, "12 ... 34"), (1003, "中文字符測試" * 30), (None, rows[0][1]), (5, rows[5][1])]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t, _ in rows] + [(*r, 1.0) for r in odd], "doc_id bigint, text string, probability double")
    found = {r.doc_id: r for r in identify(docs, profiles).collect()}
    right = [found[i].language == lang for i, _, lang in rows[300:]]
    assert sum(right) >= 0.98 * len(right)
    assert {found[i].language for i in range(1000, 1004)} == {"und"}
    assert all(0 < r.probability <= 1.000001 for r in found.values())
    assert identify(docs.limit(0), profiles).count() == 0
    assert {r.language for r in identify(docs.limit(3), learn(known.limit(0))).collect()} == {"und"}


def test_markup_and_host_decide_where_the_text_does_not(spark):
    """"to" is a word of two of the languages."""
    rng = random.Random(2)
    profiles = learn(
        spark.createDataFrame([(i, text(rng, lang, 50), lang) for i in range(50) for lang in SOUNDS], "doc_id bigint, text string, lang string")
    )
    rows = [(i, text(rng, lang, 30), lang, f"h{i % 5}.{lang}") for i in range(200) for lang in ("aa", "cc")]
    rows += [(1000, "to", "aa", "h1.aa"), (1001, "to", "cc", "h1.cc"), (1002, "to", None, "new.cc"), (1003, "to", None, "new.aa"), (1004, "to", "CC-br", None)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, declared string, host string")
    found = {r.doc_id: r.language for r in identify(texts, profiles).where("doc_id >= 1000").collect()}
    assert found == {1000: "aa", 1001: "cc", 1002: "cc", 1003: "aa", 1004: "cc"}


def test_a_rare_language_gets_a_profile_from_a_bounded_sample(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, "aa", 20), "aa") for i in range(3000)]
    rows += [(5000 + i, text(rng, "bb", 20), "bb") for i in range(2)] + [(None, text(rng, "cc", 20), "cc")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    drawn = {r.lang: r["count"] for r in _drawn(docs, 100).groupBy("lang").count().collect()}
    assert 50 < drawn.pop("aa") < 150 and drawn == {"bb": 2, "cc": 1}
    for most in (1, 100):
        assert learn(docs, most).languages == ["aa", "bb", "cc", "und"]
    copies = spark.createDataFrame([(1, "ka to", "aa")] * 50, docs.schema)
    assert learn(copies, 1).languages == ["aa", "und"]
