"""Licence notices and identifier tags in texts.

An Aho-Corasick automaton finds all phrases in one pass over a text's words.  Behind an
identifier tag stands an expression such as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0)
AND BSD-3-Clause``, which a shunting-yard parser turns into its licences and how freely it lets
the text be used: the freer side of ``OR``, the stricter side of ``AND``; ``WITH`` adds an
exception to the licence before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.words import plain_words, text_parts

TAG = "spdx license identifier"
RESERVED, UNKNOWN, COPYLEFT, PERMISSIVE = 0.0, 0.5, 0.6, 1.0

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
}
"""Notices, as lower-case words, and the label of each."""

FREEDOM = {
    "reserved": RESERVED, "cc-by-nc": 0.3, "gpl": COPYLEFT, "agpl": COPYLEFT, "lgpl": COPYLEFT, "mpl": COPYLEFT, "cc-by-sa": COPYLEFT,
    "cc-by": PERMISSIVE, "cc0": PERMISSIVE, "apache": PERMISSIVE, "mit": PERMISSIVE, "bsd": PERMISSIVE, "isc": PERMISSIVE,
}
"""How freely a licence family lets a text be used, from 0 to 1."""

BINDS = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")


@dataclass
class Terms:
    labels: set[str] = field(default_factory=set)
    freedom: float = UNKNOWN


def licence(name: str) -> Terms:
    """Terms of one identifier: those of the longest family that its name starts with."""
    name = name.lower()
    family = max((f for f in FREEDOM if name == f or name.startswith((f + "-", f + "+"))), key=len, default=None)
    return Terms({name}, FREEDOM.get(family, UNKNOWN))


def evaluate(expression: str) -> Terms:
    """Terms of an expression, up to the first token that doesn't fit; without any, no labels."""
    values: list[Terms] = []
    waiting: list[str] = []

    def apply() -> None:
        sign = waiting.pop()
        b, a = values.pop(), values.pop()
        freedom = {"or": max(a.freedom, b.freedom), "and": min(a.freedom, b.freedom), "with": a.freedom}[sign]
        values.append(Terms(a.labels | b.labels, freedom))

    value_next = True
    for token in TOKEN.findall(expression):
        sign = token.lower() if token.lower() in BINDS else None
        if value_next != (sign is None and token != ")"):
            break
        if token == "(":
            waiting.append(token)
        elif token == ")":
            if "(" not in waiting:
                break
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif sign:
            while waiting and waiting[-1] != "(" and BINDS[waiting[-1]] >= BINDS[sign]:
                apply()
            waiting.append(sign)
            value_next = True
        else:
            values.append(licence(token))
            value_next = False
    # What is still open ends here; an operator without its second side falls away.
    if value_next:
        while waiting and waiting.pop() == "(":
            pass
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[0] if values else Terms()


def phrase_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*PHRASES, TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def notices(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, str]], Terms]:
    """Number of words, (first word, phrase) of each notice, and the terms of all together."""
    words = plain_words(text)
    line = f" {b' '.join(words).decode()} "
    found, expressions, at, word = [], [], 0, 0
    for last, phrase in automaton.iter(line):
        # ``word`` words end before ``last``, where the phrase's own last word ends.
        word += line.count(" ", at, last)
        at = last
        found.append((word - 1 - phrase.count(" "), phrase))
    if any(phrase == TAG for _, phrase in found):
        raw = text.decode()
        expressions = [evaluate(m[1]) for m in re.finditer(r"(?i)SPDX-License-Identifier:[ \t]*([^\r\n]*)", raw)]
    labels = {PHRASES[phrase] for _, phrase in found if phrase != TAG}
    freedom = [FREEDOM[x] for x in labels] + [e.freedom for e in expressions if e.labels]
    terms = Terms(labels.union(*(e.labels for e in expressions)), min(freedom, default=UNKNOWN))
    return len(words), sorted(found), terms


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = phrase_automaton()
    kind = pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string())]))
    for part, texts in text_parts(batches):
        rows = [notices(t, automaton) for t in texts]
        yield pa.record_batch(
            [
                part.column("doc_id"),
                pa.array([n for n, _, _ in rows], pa.int64()),
                pa.array([[{"word": w, "phrase": p} for w, p in found] for _, found, _ in rows], kind),
                pa.array([sorted(t.labels) for _, _, t in rows], pa.list_(pa.string())),
                pa.array([t.freedom for _, _, t in rows], pa.float64()),
            ],
            ["doc_id", "n_words", "notices", "labels", "freedom"],
        )


def find_licences(docs: DataFrame) -> DataFrame:
    """Licence notices of each row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, notices (an array of the first word, from 0, and the phrase of each),
    labels (sorted) and freedom: from 0, all rights reserved, to 1, free to use; the strictest
    notice decides, and a text without any has 0.5.  Null and empty texts have no words.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(
        _scan,
        "doc_id bigint, n_words bigint, notices array<struct<word:bigint,phrase:string>>, labels array<string>, freedom double",
    )
