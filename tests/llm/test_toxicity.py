"""Toxicity scores: exact neighbours, and accuracy on held-out texts.  All texts are made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from earshot.llm.toxicity import BlockMaxIndex, fit_curve, learn, score_toxicity


@pytest.mark.parametrize("block", [8, 1000])
def test_nearest_are_exact(block):
    rng = random.Random(2)

    def vector():
        raw = {rng.randrange(30): rng.choice([0.5, 1.0, rng.random()]) for _ in range(rng.randrange(1, 6))}
        length = sum(x * x for x in raw.values()) ** 0.5
        return {w: x / length for w, x in raw.items()}

    vectors = [vector() for _ in range(300)]
    entries = [(i, w, x) for i, v in enumerate(vectors) for w, x in v.items()]
    index = BlockMaxIndex(*map(np.array, zip(*entries)), 300, 30, block)
    for _ in range(200):
        query = vector()
        cosine = [sum(x * v.get(w, 0) for w, x in query.items()) for v in vectors]
        want = sorted((c for c in cosine if c > 0), reverse=True)[:7]
        [(near, found)] = index.nearest([(np.array(list(query)), np.array(list(query.values())))], 7)
        assert found.tolist() == pytest.approx(want, abs=1e-9)
        assert all(abs(cosine[i] - c) < 1e-9 for i, c in zip(near.tolist(), found.tolist()))


def test_curve_follows_the_shares():
    rng = np.random.default_rng(3)
    share = rng.random(20_000)
    toxic = (rng.random(20_000) < 1 / (1 + np.exp(-(8 * share - 5)))).astype(int)
    assert fit_curve(share, toxic, np.ones(20_000)) == pytest.approx((8, -5), abs=0.4)


def test_neighbours_by_all_words_of_whole_texts(spark):
    """Against cosines of plain dictionaries over every word of the examples."""
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(rng.randrange(1, 40))) for _ in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    toxic = [int(i % 4 == 0) for i in range(60)]
    model = learn(docs, spark.createDataFrame(list(enumerate(toxic)), "doc_id bigint, toxic int"))
    words = [set(t.split()) for t in texts]
    bad, clean = [[w for w, t in zip(words, toxic) if t == kind] for kind in (1, 0)]

    def weight(word):
        share = [(sum(word in w for w in kind) + 10 * len(kind) / 60) / (len(kind) + 20 * len(kind) / 60) for kind in (bad, clean)]
        return (1 + math.log(len(texts) / sum(word in w for w in words))) * abs(math.log(share[0] / share[1]))

    def vector(text):
        raw = {w: (1 + math.log(n)) * weight(w) for w, n in Counter(text.split()).items()}
        length = math.sqrt(sum(x * x for x in raw.values())) or 1
        return {w: x / length for w, x in raw.items()}

    vectors = [vector(t) for t in texts]
    for r in score_toxicity(docs, model).collect():
        cosines = [sum(x * v.get(w, 0) for w, x in vectors[r.doc_id].items()) for v in vectors[:60]]
        assert [e.cosine for e in r.evidence] == pytest.approx(sorted((c for c in cosines if c > 1e-12), reverse=True)[:15], abs=1e-6)


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(7)
    rude = ["oaf", "dolt", "ninny", "nitwit", "wretch"]

    def text(toxic):
        words = [f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(rng.randrange(20, 200))]
        return " ".join(words + rng.choices(rude, k=toxic * rng.randrange(1, 4)))

    rows = [(i, text(i % 8 == 0), i % 8 == 0) for i in range(1500)]
    odd = [(9000, None), (9001, ""), (9002, "é " * 1000), (None, "oaf dolt"), (9003, "oaf dolt"), (9003, "oaf dolt")]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows] + [(*r, 0.0) for r in odd], "doc_id bigint, text string, score double")
    labels = [(i, int(toxic)) for i, _, toxic in rows if i % 3] + [(1, 0), (None, 1), (9000, None), (77777, 1)]
    model = learn(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    found = {}
    for row in score_toxicity(docs, model).collect():
        found.setdefault(row.doc_id, row.score)
        assert 0 <= row.score <= 1
        assert bool(row.evidence) <= (row.evidence == sorted(row.evidence, key=lambda e: -e.cosine))
    right = [(found[i] >= 0.5) == toxic for i, _, toxic in rows if i % 3 == 0]
    assert sum(right) >= 0.98 * len(right)
    assert max(found[i] for i in (9000, 9001, 9002)) < 0.1 and min(found[None], found[9003]) > 0.5


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int")
    for model in (learn(docs, labels), learn(docs, labels.limit(0)), learn(docs.limit(0), labels)):
        assert len({r.score for r in score_toxicity(docs, model).collect()}) == 1
        assert score_toxicity(docs.limit(0), model).count() == 0
