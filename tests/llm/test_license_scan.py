"""Licence notices, against a comparison at every word, and expressions with known terms."""

from __future__ import annotations

import random
import re

import pytest

from earshot.llm.license_scan import PHRASES, TAG, UNKNOWN, evaluate, find_licences

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def by_search(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    phrases = [(p, p.split()) for p in (*PHRASES, TAG)]
    return len(words), sorted((i, p) for i in range(len(words)) for p, w in phrases if words[i : i + len(w)] == w)


def test_same_as_a_comparison_at_every_word(spark):
    rng = random.Random(6)
    pieces = [*PHRASES, "cc", "by", "CC BY-NC 4.0.", "all rights", "reserved", "É", "license", "lesser", "x", "SPDX-License-Identifier: MIT\n"]
    texts = [None, "", "...", "cc by cc by", "CC-BY", "ccby"] + [rng.choice([" ", "-", ", "]).join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id bigint, text string, freedom double").repartition(3)
    found = {r.doc_id: (r.n_words, [tuple(n) for n in r.notices]) for r in find_licences(docs).collect()}
    assert found == {i: by_search(t) for i, t in enumerate(texts)}
    assert find_licences(docs.limit(0)).count() == 0


def test_labels_and_freedom(spark):
    texts = {
        1: "Licensed under CC BY-NC 4.0.",
        2: "SPDX-License-Identifier: MIT OR GPL-2.0-only\nAll good.",
        3: "SPDX-License-Identifier: MIT\nAll rights reserved.",
        4: "plain",
    }
    rows = find_licences(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.labels, r.freedom) for r in rows} == {
        1: (["cc-by", "cc-by-nc"], 0.3),
        2: (["gpl-2.0-only", "mit"], 1.0),
        3: (["mit", "reserved"], 0.0),
        4: ([], UNKNOWN),
    }


@pytest.mark.parametrize(
    ("expression", "labels", "freedom"),
    [
        ("MIT", {"mit"}, 1.0),
        ("MIT AND GPL-3.0-only OR Apache-2.0", {"mit", "gpl-3.0-only", "apache-2.0"}, 1.0),
        ("MIT AND (GPL-3.0-only OR CC-BY-NC-4.0)", {"mit", "gpl-3.0-only", "cc-by-nc-4.0"}, 0.6),
        ("GPL-2.0-only with Classpath-exception-2.0", {"gpl-2.0-only", "classpath-exception-2.0"}, 0.6),
        ("MIT OR", {"mit"}, 1.0),
        ("(MIT", {"mit"}, 1.0),
        ("MIT see the file", {"mit"}, 1.0),
        ("((", set(), UNKNOWN),
        ("OR MIT", set(), UNKNOWN),
        (") MIT", set(), UNKNOWN),
        ("MIT OR (", {"mit"}, 1.0),
        ("", set(), UNKNOWN),
    ],
)
def test_expressions(expression, labels, freedom):
    terms = evaluate(expression)
    assert (terms.labels, terms.freedom) == (labels, freedom)
