"""Randomised properties of the text keys against Python's own string rules.

The strings are made up for the test: random mixes of letters from several
scripts, punctuation and every whitespace character Python splits on.
"""

from __future__ import annotations

import random

from earshot.functions import text as fx

# Every character str.split() treats as whitespace, by code point.
WHITESPACE = [chr(c) for c in range(0x110000) if chr(c).isspace()]
LETTERS = "aBcDeÉéÀüÖßΣσςΑΒΓΔΩωΛΎΟΚΕЖжДдЯяИи雨空光森|\"'-.!"


def _samples(n: int = 3000, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        k = rng.randint(0, 12)
        out.append("".join(rng.choice(WHITESPACE) if rng.random() < 0.3 else rng.choice(LETTERS) for _ in range(k)))
    return out


def test_whitespace_set_is_the_one_the_key_uses():
    assert len(WHITESPACE) == 29


def test_normalize_matches_python_split_join(spark):
    values = _samples()
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", fx.normalize_text("v").alias("n"), fx.normalize_text(fx.normalize_text("v")).alias("nn"),
                    fx.blank_free("v").alias("b"), fx.artist_group("v").alias("g")).collect()
    for r in got:
        assert r.n == " ".join(r.v.lower().split()), repr(r.v)
        assert r.nn == r.n
        assert r.b == bool(r.v.split())
        assert r.g == r.v.strip(" ").lower()


def test_key_ignores_case_and_spacing_variants(spark):
    rng = random.Random(11)
    rows = []
    for v in _samples(500, seed=3):
        if v.upper().lower() != v.lower():
            continue  # 'ß'.upper() is 'SS': a different spelling, not a case variant
        variant = rng.choice(WHITESPACE).join(v.upper().split()) + rng.choice(WHITESPACE)
        rows.append((v, variant))
    df = spark.createDataFrame(rows, "a string, b string")
    for r in df.select(fx.track_key("a", "a").alias("x"), fx.track_key("b", "b").alias("y")).collect():
        assert r.x == r.y
