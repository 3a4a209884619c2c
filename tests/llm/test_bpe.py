"""Byte-pair encoding, against the library that the vocabularies belong to."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from earshot.llm.bpe import decode, encode

ODD = [
    None, "", "  ", "a", "it's the CAT'S don't 123", "<|endoftext|>", "x<|endoftext|><|startoftext|> y", "ÀÉ İ ΣΑΣ 中文字 é",
    "\x00\x1c\x85 z", "a" * 3000, "ab" * 2000, "🙂🙂👍🏽 ok﻿", "՘֋ x",
]


@pytest.fixture()
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_long_words(spark, vocabulary):
    rng = random.Random(5)
    texts = ["".join(rng.choices(letters, k=100_000)) for letters in ("etaoinshrdlu", "ab", "é中a")] + ["a" * 100_000]
    docs = spark.createDataFrame([(i, t) for t in texts for i in (1, 1)], "doc_id bigint, text string")
    library = Tokenizer.from_file(vocabulary)
    want = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts for _ in range(2)]
    assert sorted(bytes(r.ids) for r in encode(docs, vocabulary).collect()) == sorted(want)


def test_same_as_the_library(spark, vocabulary):
    rng = random.Random(3)
    texts = ODD + ["".join(map(chr, (rng.randrange(0x3000) for _ in range(80)))) for _ in range(200)]
    texts += [" ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(1, 14))) for _ in range(50)) for _ in range(50)]
    docs = spark.createDataFrame([(i, t, b"") for i, t in enumerate(texts)], "doc_id bigint, text string, ids binary")
    library = Tokenizer.from_file(vocabulary)
    found = {r.doc_id: r for r in decode(encode(docs.repartition(4), vocabulary), vocabulary).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == want, repr(text)
        assert found[i].text == library.decode(want, skip_special_tokens=False)
    assert decode(encode(docs.limit(0), vocabulary), vocabulary).count() == 0
