"""Removal of repeated lines, against a plain count of all lines."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from earshot.llm.line_dedup import remove_repeated_lines


def plain_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\r\x0b\x0c"))


def plainly(rows, least=20, most=2):
    """(doc_id, lines, dropped, text) of each row with an id, by counting lines in a dictionary."""
    where = defaultdict(list)
    for i, text in rows:
        for key in {plain_key(x) for x in (text or "").split("\n")}:
            where[key].append(i)
    gone = lambda i, key: len(key) >= least and len(where[key]) > most and i < max(where[key])
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not gone(i, plain_key(x))]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def dropped_from(spark, rows, **args):
    docs = spark.createDataFrame([(i, t, b"x", 1) for i, t in rows], "doc_id bigint, text string, line binary, slices int")
    return sorted((tuple(r) for r in remove_repeated_lines(docs.repartition(5), **args).collect()), key=str)


def invented_rows(seed=4, n=200):
    rng = random.Random(seed)
    lines = [f"{'Ünusual' if k % 3 else 'Common'} line of number {k:05d}" for k in range(60)] + ["short", "", "é" * 19, "é" * 20]
    lines += ["the line that half of all texts have"] * 60
    dress = lambda x: rng.choice(["", " ", "\t\r"]) + (x.upper() if x.isascii() and rng.random() < 0.3 else x) + rng.choice(["", "\x0b "])
    return [(i, "\n".join(dress(rng.choice(lines)) for _ in range(rng.randrange(6)))) for i in range(n)]


@pytest.mark.parametrize("most_bytes", [8192, 32 << 20])
def test_lines_of_three_documents_stay_in_the_last(spark, most_bytes):
    rows = invented_rows() + [(1000, None), (1001, ""), (1002, "\n\n"), (1003, "a line that is here\n" * 50_000)]
    assert dropped_from(spark, rows, most_bytes=most_bytes) == sorted(plainly(rows), key=str)


def test_a_full_filter_changes_nothing(spark):
    """With more different lines than the filter has bits, all lines are suspected and confirmed one by one."""
    rows = [(i, "\n".join(f"one of many different lines {i} {k}" for k in range(2000))) for i in range(40)] + invented_rows()
    rows = [(i + 1000 * (k >= 40), text) for k, (i, text) in enumerate(rows)]
    assert dropped_from(spark, rows, most_bytes=8192) == sorted(plainly(rows), key=str)


def test_repeated_ids_and_missing_ids(spark):
    line = "a line of twenty characters or more"
    assert dropped_from(spark, [(2, line), (2, line), (1, line), (None, line), (None, "x")]) == sorted(
        [(2, 1, 0, line), (2, 1, 0, line), (1, 1, 1, ""), (None, 1, 1, ""), (None, 1, 0, "x")], key=str
    )
    # Without any id, no document comes last, and all keep the line.
    assert dropped_from(spark, [(None, line)] * 4) == [(None, 1, 0, line)] * 4


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove_repeated_lines(docs).count() == 0
