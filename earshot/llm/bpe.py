"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

A word is merged with a segment tree over its adjacent pairs.  A leaf holds the rank of its
pair's merge and the pair's place, an inner node the lower of its children, so that the root is
the leftmost pair of lowest rank.  A merge changes three leaves and their ancestors; it is over
when no pair is left that merges.  The trees of many words are the rows of one array and go
through their merges together; where few words are as long as each other, each goes alone, so
that time grows with a word's letters times their logarithm.  A word that was met before in a
task is looked up.

Vocabularies are files of the ``tokenizers`` library with word ends marked by a suffix.  The
library's own parts normalise the text and, outside the common alphabets, split it.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from earshot.llm.words import text_parts

NONE = np.int64(1) << 62
KNOWN_WORDS = 150_000
WORDS_AT_ONCE = 1 << 14
#: From this many words on, a step for all of them costs less than a step for each.
WORTH_A_STEP = 24
#: Below this character, releases of Unicode agree on what is a letter, a number or a blank.
COMMON = re.compile("[^\0-ӿ]")


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Encoder:
    """Encodes texts as the library does without special tokens around them."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        library = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        tokens = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, tokens)) or "(?!)")
        # Special tokens are pieces of a kind of their own: no word equals a tuple.
        self.special = {(t,): np.array([i], "<u4").tobytes() for t, i in tokens.items()}
        self.pattern = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.ascii = re.compile(self.pattern.pattern.replace(r"[\p{L}]", "[a-z]").replace(r"[\p{N}]", "[0-9]").replace(r"\s\p{L}\p{N}", r" \t-\ra-z0-9"))
        vocab, end = model["model"]["vocab"], model["model"]["end_of_word_suffix"]
        letters = _byte_characters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + end] for c in letters])
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges])
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.rank = dict(zip(pairs.tolist(), range(len(pairs))))
        self.by_pair = np.argsort(pairs)
        self.pairs = pairs[self.by_pair]
        self.known = dict(self.special)

    def _key(self, a: np.ndarray, b: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
        """Rank and place of the merge of each pair, as one number to compare."""
        pair = a << 32 | b
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pair, self.by_pair[found] * size + place, NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, packed like those of a text; no word is empty."""
        length = np.array([len(w) for w in words])
        depth = np.frexp(np.maximum(length - 1, 1) - 0.5)[1].clip(0)
        out = [b""] * len(words)
        for d in np.unique(depth).tolist():
            all_of = np.flatnonzero(depth == d)
            if len(all_of) < WORTH_A_STEP:
                for i in all_of.tolist():
                    out[i] = self._merge_alone(words[i], d)
                continue
            for at in range(0, len(all_of), WORDS_AT_ONCE):
                of = all_of[at : at + WORDS_AT_ONCE]
                for i, ids in zip(of.tolist(), self._merge([words[i] for i in of], length[of], d)):
                    out[i] = ids
        return out

    def _merge_alone(self, word: bytes, depth: int) -> bytes:
        """Token ids of one word; its tree has ``depth`` levels above the leaves."""
        n, size, none = len(word), 1 << depth, int(NONE)
        data = np.frombuffer(word, np.uint8)
        symbols = self.inner[data]
        symbols[-1] = self.last[data[-1]]
        nodes = np.full(2 * size, NONE)
        nodes[size : size + n - 1] = self._key(symbols[:-1], symbols[1:], np.arange(n - 1), size)
        for d in range(depth - 1, -1, -1):
            level = nodes[2 << d : 4 << d]
            nodes[1 << d : 2 << d] = np.minimum(level[::2], level[1::2])
        tree, ids = array("q", nodes.tobytes()), array("q", symbols.tobytes())
        # Neighbours of each symbol; n and -1 stand for "nothing on that side".
        right, left = array("q", range(1, n + 2)), array("q", range(-1, n))
        rank, merged = self.rank, self.merged.tolist()
        while (root := tree[1]) < none:
            a = root & size - 1
            b, before = right[a], left[a]
            after = right[b]
            fresh = ids[a] = merged[root >> depth]
            ids[b] = -1
            right[a], left[after] = after, a
            # The merged pair's own leaf, the lowest, comes last: until then the others' changes end where its path begins.
            changes = []
            if before >= 0:
                leads = rank.get(ids[before] << 32 | fresh)
                changes.append((before, none if leads is None else leads << depth | before))
            if after < n:
                changes.append((b, none))
            follows = rank.get(fresh << 32 | ids[after]) if after < n else None
            changes.append((a, none if follows is None else follows << depth | a))
            for place, key in changes:
                node = size + place
                tree[node] = key
                while node > 1:
                    other = tree[node ^ 1]
                    if other < key:
                        key = other
                    node >>= 1
                    if tree[node] == key:
                        break
                    tree[node] = key
        found = np.frombuffer(ids, np.int64)
        return found[found >= 0].astype("<u4").tobytes()

    def _merge(self, words: list[bytes], length: np.ndarray, depth: int) -> list[bytes]:
        n, size = len(words), 1 << depth
        # One more place than symbols, for "nothing on that side".
        width = size + 2
        row, place = np.nonzero(np.arange(width) < length[:, None])
        ids = np.full((n, width), -1)
        data = np.frombuffer(b"".join(words), np.uint8)
        ids[row, place] = np.where(place == length[row] - 1, self.last[data], self.inner[data])
        right = np.tile(np.arange(1, width + 1), (n, 1))
        left = np.tile(np.arange(-1, width - 1), (n, 1))
        tree = np.full((n, 2 * size), NONE)
        row, place = np.nonzero(np.arange(size) < length[:, None] - 1)
        tree[row, size + place] = self._key(ids[row, place], ids[row, place + 1], place, size)
        for d in range(depth - 1, -1, -1):
            level = tree[:, 2 << d : 4 << d]
            tree[:, 1 << d : 2 << d] = np.minimum(level[:, ::2], level[:, 1::2])
        row = np.arange(n)
        while True:
            root = tree[row, 1]
            row, root = row[root < NONE], root[root < NONE]
            if not len(row):
                break
            a = root % size
            b = right[row, a]
            before, after = left[row, a], right[row, b]
            ids[row, a], ids[row, b] = self.merged[root // size], -1
            right[row, a], left[row, after] = after, a
            fresh = ids[row, a]
            follows = np.where(after < length[row], self._key(fresh, ids[row, after], a, size), NONE)
            leads = np.where(before >= 0, self._key(ids[row, before], fresh, before, size), NONE)
            # A leaf that isn't there is left to the first one.
            rows = np.concatenate([row, row, row])
            leaf = size + np.concatenate([np.minimum(b, size - 1), a, np.where(before >= 0, before, a)])
            tree[rows, leaf] = np.concatenate([np.full(len(row), NONE), follows, np.where(before >= 0, leads, follows)])
            for _ in range(depth):
                leaf >>= 1
                tree[rows, leaf] = np.minimum(tree[rows, 2 * leaf], tree[rows, 2 * leaf + 1])
        kept = ids >= 0
        data, end = ids[kept].astype("<u4").tobytes(), [0, *(4 * np.cumsum(kept.sum(1))).tolist()]
        return [data[a:b] for a, b in zip(end, end[1:])]

    def words(self, text: str) -> list[str]:
        """The pieces of a text that are encoded alone."""
        if text.isascii():
            return self.ascii.findall(text.lower())
        text = self.normalizer.normalize_str(text)
        if COMMON.search(text):
            return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return self.pattern.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            parts, at = [], 0
            for special in self.specials.finditer(text):
                parts += [*self.words(text[at : special.start()]), (special[0],)]
                at = special.end()
            split.append(parts + self.words(text[at:]) if at else self.words(text))
        if len(self.known) > KNOWN_WORDS:
            self.known = dict(self.special)
        known = self.known
        fresh = list(set().union(*split).difference(known))
        known.update(zip(fresh, self.merge([w.encode() for w in fresh])))
        return [b"".join(map(known.__getitem__, parts)) for parts in split]


def _encoded(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition)
    for part, texts in text_parts(batches):
        ids = encoder.encode([t.decode() for t in texts])
        yield pa.record_batch([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    model = json.loads(definition)
    known = model["model"]["vocab"] | {t["content"]: t["id"] for t in model["added_tokens"]}
    token = {i: t.encode() for t, i in known.items()}
    for part, packed in text_parts(batches, "ids"):
        texts = [b" ".join(map(token.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in packed]
        yield pa.record_batch([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "ids", "text"])


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids) for each row of ``docs`` (doc_id, text): ids are packed 32-bit integers.

    ``vocabulary`` is the path of a vocabulary file that the driver can read.  Null and empty
    texts have no ids.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(lambda batches: _encoded(batches, definition), "doc_id bigint, ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids, text) for rows of ``encode``: the tokens' strings, joined by spaces.

    That is how the library decodes with a vocabulary that names no decoder.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decoded(batches, definition), "doc_id bigint, ids binary, text string"
    )
