"""Secrets in texts: all rules in one pass over the bytes of a text, by one automaton.

The automaton tells where matches end.  Their starts are read backwards from there, by an
automaton of the reversed rule, and the rule's own expression confirms each match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.automaton import Automaton, Rule
from earshot.llm.words import text_parts


@dataclass
class SecretRule:
    """``least`` is the least length of the expression's last group, for matches that count."""

    kind: str
    pattern: str
    ignore_case: bool = False
    least: int = 0

    @cached_property
    def check(self) -> re.Pattern[bytes]:
        return re.compile(self.pattern.encode(), re.IGNORECASE if self.ignore_case else 0)

    def holds(self, match: bytes) -> bool:
        found = self.check.fullmatch(match)
        return bool(found) and (not self.least or len(found[found.re.groups]) >= self.least)


RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        ignore_case=True,
        least=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
    SecretRule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
)
"""Assigned passwords, cloud access keys, long hexadecimal keys and private key blocks."""


class Scanner:
    def __init__(self, rules: tuple[SecretRule, ...] = RULES):
        parsed = [Rule(r.pattern, r.ignore_case) for r in rules]
        self.rules = rules
        self.forward = Automaton(parsed)
        self.backward = [Automaton([rule.reversed()], anywhere=False) for rule in parsed]

    def spans(self, text: bytes) -> list[tuple[int, int, str]]:
        """(start, end, kind) of each secret, in characters, by start and then by rule."""
        last: dict[int, int] = {}
        ends = []
        for at, matches in self.forward.ends(text):
            for r in range(len(self.rules)):
                if matches >> r & 1:
                    # A match goes on as long as it can end at every byte.
                    if last.get(r) is not None and ends[last[r]][1] == at - 1:
                        ends[last[r]][1] = at
                    else:
                        ends.append([r, at])
                        last[r] = len(ends) - 1
        found, after = [], dict.fromkeys(range(len(self.rules)), 0)
        for r, end in ends:
            start = end - self.backward[r].longest(memoryview(text)[after[r] : end][::-1])
            after[r] = end
            if self.rules[r].holds(text[start:end]):
                found.append((start, r, end))
        if found and not text.isascii():
            place = np.append(0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))
            found = [(int(place[start]), r, int(place[end])) for start, r, end in found]
        return [(start, end, self.rules[r].kind) for start, r, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch], scanner: Scanner) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    for part, texts in text_parts(batches):
        spans = [[dict(zip(("start", "end", "kind"), s)) for s in scanner.spans(t)] for t in texts]
        yield pa.record_batch([part.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) for each row of ``docs`` (doc_id, text).

    ``spans`` is an array of (start, end, kind), in characters with the end exclusive, ordered by
    start and then by rule.  Matches of one rule are leftmost and don't overlap; those of
    different rules may.  Null and empty texts have no spans.
    """
    scanner = Scanner(rules)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(
        lambda batches: _scan(batches, scanner), "doc_id bigint, spans array<struct<start:bigint,end:bigint,kind:string>>"
    )
