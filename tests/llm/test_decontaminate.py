"""Benchmark hits, against a search for every window at every word."""

from __future__ import annotations

import random
import re

import pytest

from earshot.llm.decontaminate import _dealt, benchmark_hits

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_search(docs, items, width):
    found = []
    for doc_id, text in docs:
        own, hits, names = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(width, len(item))
            for w in range(len(item) - size + 1 if size and item_id is not None else 0):
                for s in range(len(own) - size + 1):
                    if own[s : s + size] == item[w : w + size]:
                        hits.update(range(s, s + size))
                        names.add(str(item_id))
        found.append((doc_id, len(own), sorted(hits), sorted(names)))
    return sorted(found, key=str)


def invented(seed):
    rng = random.Random(seed)
    text = lambda n, size: [f"{rng.choice('abÉß')}{rng.randrange(size)}" for _ in range(n)]
    items = [(i, " ".join(text(rng.randrange(1, 14), 8 if i % 3 else 100))) for i in range(30)]
    items += [(30, "Solo"), (30, "again solo one"), (31, ""), (32, None), (None, "a1"), (33, "--"), (34, items[5][1])]
    docs = [(0, None), (1, ""), (2, "?!"), (3, "solo"), (4, "SOLO-solo")]
    for i in range(80):
        parts = text(rng.randrange(20), 8)
        for _ in range(rng.randrange(3)):
            parts += words(rng.choice(items)[1])[rng.randrange(3) :] + text(rng.randrange(5), 8)
        docs.append((i + 5, rng.choice([" ", ", ", "\n"]).join(parts)))
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 1000])
def test_same_as_a_search_at_every_word(spark, block_bytes):
    docs, items = invented(block_bytes)
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, hits int").repartition(3)
    found = benchmark_hits(frame, spark.createDataFrame(items, "item_id bigint, text string"), 5, block_bytes)
    found = sorted(((r.doc_id, r.n_words, r.hits, r.items) for r in found.collect()), key=str)
    assert found == by_search(docs, items, 5)


def test_one_item_with_many_texts_is_dealt_to_several_blocks(spark):
    items = [(1, f"alpha{i} beta gamma{i}") for i in range(200)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    size = sum(len(t) + 64 for _, t in items)
    blocks = [r["count"] for r in _dealt(benchmark, size // 5).groupBy("block").count().collect()]
    assert len(blocks) >= 5 and sum(blocks) == 200 and max(blocks) < 60
    docs = [(i, f"x {t} y") for i, (_, t) in enumerate(items[:20])] + [(20, "alpha1 gamma1")]
    found = benchmark_hits(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark, 3, size // 2).collect()
    assert {r.doc_id: (r.hits, r["items"]) for r in found} == {i: ([1, 2, 3], ["1"]) for i in range(20)} | {20: ([], [])}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r) for r in benchmark_hits(docs, none).collect()] == [(1, 2, [], [])]
    assert benchmark_hits(docs.limit(0), none).count() == 0
