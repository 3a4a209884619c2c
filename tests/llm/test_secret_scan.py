"""Secrets found by the automaton, against Python's own regular expressions.

All credentials here are made up for the test.
"""

from __future__ import annotations

import random
import re

import pytest

from earshot.llm.automaton import Automaton, Rule
from earshot.llm.secret_scan import RULES, Scanner, find_secrets

PIECES = [
    "password", "PassWd", "secret", "token", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", "abc", "AKIA", "ABCDEFGH12345678",
    "0123456789abcdef", "deadbeef", "é", "\n", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "/+._-", "x", "pass", "sec", "AK",
]


def by_expressions(text):
    found = []
    for order, rule in enumerate(RULES):
        for match in re.finditer(rule.pattern, text, re.IGNORECASE | re.ASCII if rule.ignore_case else 0):
            if len(match[match.re.groups]) >= rule.least if rule.least else True:
                found.append((match.start(), order, match.end(), rule.kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_same_as_regular_expressions(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(14))) for _ in range(3000)] + ["a" * 300_000, "token=" * 20_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, spans int").repartition(4)
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in find_secrets(docs).collect()}
    assert found == {i: by_expressions(t) for i, t in enumerate(texts)}
    assert {kind for spans in found.values() for _, _, kind in spans} == {r.kind for r in RULES}


def test_null_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "token=abcdef"), (None, "token=abcdef")], "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, len(r.spans)) for r in find_secrets(docs).collect())
    assert found == [(0, 1), (0, 1), (1, 0), (1, 0)]
    assert find_secrets(docs.limit(0)).count() == 0


@pytest.mark.parametrize("pattern", ["a(b|cd)*e", "[a-c]{3,}", "x?y+z", "(ab|a)c+", r"\x41[\]\-]+"])
def test_whole_matches(pattern):
    """An automaton that starts at the first byte finds the longest match there."""
    rng = random.Random(pattern)
    whole = Automaton([Rule(pattern)], anywhere=False)
    for _ in range(2000):
        text = "".join(rng.choices("abcdexyzA]-", k=rng.randrange(9)))
        longest = max([n for n in range(len(text) + 1) if re.fullmatch(pattern, text[:n])], default=0)
        assert whole.longest(text.encode()) == longest


def test_rules_that_it_refuses():
    with pytest.raises(ValueError, match="search"):
        Rule("a*")
    with pytest.raises(ValueError, match="go on"):
        Automaton([Rule("ab(cd)?")])
