"""Spelling variants, against comparisons of all pairs of words."""

from __future__ import annotations

import random

import pytest

from earshot.llm.spelling import LetterIndex, near_words, spelling_variants


def near(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i:] == b[i + 1 :] if len(a) < len(b) else a[i + 1 :] == b[i + 1 :]


def invented(rng, letters, longest, n):
    return sorted({"".join(rng.choices(letters, k=rng.randrange(1, longest))) for _ in range(n)})


def test_index_finds_all_words_one_letter_apart_behind_the_exact_part():
    rng = random.Random(1)
    for _ in range(100):
        words = [w.encode("latin-1") for w in invented(rng, "abé", 7, rng.randrange(1, 60))]
        index, exact = LetterIndex(words), [len(w) // 2 for w in words]
        pairs = list(zip(*(x.tolist() for x in index.near(words, exact))))
        assert len(pairs) == len(set(pairs))
        want = {(a, b) for a, e in zip(words, exact) for b in words if near(a, b) and a[:e] == b[:e]}
        assert {(words[q], index.words[t]) for q, t in pairs} == want


@pytest.mark.parametrize("block", [3, 40, 1000])
def test_near_words_of_any_block_size(spark, block):
    """Blocks of a few words put near words, and words with one beginning, in different blocks."""
    rng = random.Random(block)
    words = {w: rng.randrange(1, 6) for w in invented(rng, "abcé", 8, 150)}
    found = near_words(spark.createDataFrame(list(words.items()), "word string, n bigint"), block)
    want = {}
    for a in words:
        mine = [b for b in words if near(a, b)]
        if mine:
            best = min(mine, key=lambda b: (-words[b], b))
            want[a] = (len(mine), words[best], best)
    assert {r.word: (r.n_near, r.form_n, r.form) for r in found.collect()} == want


def test_variants_follow_forms_to_the_root(spark):
    # Made-up misspellings of one word, each half as common as the next.
    counts = {"kettles": 24, "kettle": 12, "kettl": 6, "ketl": 40, "ketta": 3, "münze": 3, "MÜNZE": 3}
    texts = [" ".join([w] * n) for w, n in counts.items()] + [None, "", "12 漢字 word", "x" * 300_000]
    docs = spark.createDataFrame([(t, "a", 1) for t in texts], "text string, word string, n int").repartition(3)
    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == {
        "kettles": (None, "kettles", 24, 1, None),
        "kettle": ("kettles", "kettles", 12, 2, 24),
        "kettl": ("kettle", "kettles", 6, 2, 12),
        "ketta": ("kettl", "kettles", 3, 1, 6),
        # Only A to Z are lower-cased, so that the other one keeps its capital.
        "münze": (None, "münze", 3, 1, None),
        "mÜnze": (None, "mÜnze", 3, 1, None),
    }


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("a b c",)], "text string")
    assert spelling_variants(docs).count() == spelling_variants(docs.limit(0)).count() == 0


def test_very_long_words_and_repeated_rows(spark):
    long = "".join(random.Random(3).choices("abc", k=5000))
    docs = spark.createDataFrame([(long,)] * 6 + [(long[:4000] + long[4001:],)] * 3, "text string")
    found = {r.word: (r.form, r.n) for r in spelling_variants(docs).collect()}
    assert found == {long: (None, 6), long[:4000] + long[4001:]: (long, 3)}
