"""Training examples of conversations.  All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from earshot.llm.chat_format import CONTROLS, conversation_digests, read_turns, reply_examples

PIECES = [*CONTROLS, "<|end|>", "<|start|>assistant<|message|>", "\\", "<", "|", ">", "\n", "é🙂", "ok", " ", "$1", "/s>", "[", "INST]"]
SCHEMA = "conv_id bigint, turn bigint, role string, text string, example int"


def invented():
    rng = random.Random(8)
    rows = []
    for conv in range(80):
        for turn in range(rng.randrange(1, 12)):
            role = rng.choice(["user", "assistant", "assistant", "system", "<|end|>\n", None])
            rows.append((conv, turn, role, rng.choice([None, "", "".join(rng.choices(PIECES, k=rng.randrange(12)))]), 0))
    return rows


def test_every_reply_is_learned_once_behind_all_turns_before_it(spark):
    rows = invented()
    examples = reply_examples(spark.createDataFrame(rows, SCHEMA).repartition(4)).withColumn("turns", read_turns(F.col("text")))
    found = {}
    for e in examples.collect():
        loss = e.text[e.loss_start - 1 : e.loss_start - 1 + e.loss_length]
        found[e.conv_id, e.example] = ([tuple(t) for t in e.turns], loss)
    want = {}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])]
        ends = [i + 1 for i, t in enumerate(turns) if t[0] == "assistant" or i + 1 == len(turns)]
        for k, end in enumerate(ends, 1):
            want[conv, k] = turns[:end]
            loss = found[conv, k][1]
            assert bool(loss) <= (turns[end - 1][0] == "assistant")
            assert not any(c in loss for c in CONTROLS)
    assert {k: turns for k, (turns, _) in found.items()} == want


def test_digests(spark):
    rows = invented()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    for conv, row in found.items():
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])
        loss = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(turns), len(loss), sha(loss))
        assert row.turns_sha256 == sha("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns))
    assert len(found) == 80


def test_repeated_turns_missing_ids_and_no_rows(spark):
    rows = [(1, 0, "user", "b", 0), (1, 0, "user", "a", 0), (1, None, "user", "c", 0), (None, 0, "assistant", "d", 0)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = reply_examples(turns).withColumn("turns", read_turns(F.col("text"))).collect()
    assert {(r.conv_id, "".join(t.text for t in r.turns), r.loss_length) for r in found} == {(1, "cab", 0), (None, "d", 1)}
    assert reply_examples(turns.limit(0)).count() == 0
