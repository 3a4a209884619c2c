"""Removal of repeated passages, against a search that looks at every window."""

from __future__ import annotations

import random

import pytest

from earshot.llm.substring_dedup import remove_repeated_passages

WIDTH = 6


def by_search(rows, width):
    """Kept words of each row, from the earliest place of every window."""
    first = {}
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    for doc_id, words in split:
        for s in range(len(words) - width + 1):
            key = tuple(words[s : s + width])
            if doc_id is not None:
                first[key] = min(first.get(key, (doc_id, s)), (doc_id, s))
    kept = []
    for doc_id, words in split:
        own, gone = set(), set()
        for s in range(len(words) - width + 1):
            key = tuple(words[s : s + width])
            if key in own or (doc_id is not None and first[key] < (doc_id, s)):
                gone.update(range(s, s + width))
            own.add(key)
        kept.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(kept, key=str)


def invented_rows(seed):
    """Invented texts that share passages, with runs, periods, tiny vocabularies and odd blanks."""
    rng = random.Random(seed)
    word = lambda size: f"w{rng.randrange(size)}"
    passages = [[word(50) for _ in range(rng.randrange(3, 30))] for _ in range(6)]
    rows = [(900, None), (901, ""), (902, " \n\t"), (903, "é" * 50), (904, "a b c\x0bd\x0ce " * 4)]
    for i in range(60):
        words = []
        for _ in range(rng.randrange(6)):
            words += rng.choice(
                [
                    rng.choice(passages),
                    [word(5000) for _ in range(rng.randrange(25))],
                    [word(2) for _ in range(rng.randrange(12))],
                    [word(3)] * rng.randrange(40),
                    [word(3), word(3)] * rng.randrange(15),
                ]
            )
        rows.append((i * 7 % 61, rng.choice([" ", "  ", "\n"]).join(words)))
    rows.append((1000, rows[10][1]))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_same_as_a_search_over_every_window(spark, seed):
    rows = invented_rows(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, name string").repartition(5)
    found = sorted(map(tuple, remove_repeated_passages(docs, WIDTH).select("doc_id", "n_words", "n_removed", "text").collect()), key=str)
    assert found == by_search(rows, WIDTH)
    assert sum(r[2] for r in found) > 100


def test_rows_with_one_id_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(10))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id bigint, text string")
    found = {(r.doc_id, r.n_removed) for r in remove_repeated_passages(docs, WIDTH).collect()}
    assert found == {(1, 0), (2, 10), (None, 0)}


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
