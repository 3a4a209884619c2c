"""Benchmark items in a text collection, found by a prefix-filtered join of word windows.

Every window of an item (or the whole item, if it is shorter) is looked for in all documents.
A window that occurs brings all its shingles, so one of them is enough as its join key: the
rarest in the documents, which one pass over them counts.  A document's shingles are joined
with these keys.  The place of a shingle in its window then says where the window would start
and end, which must be inside the document, and there all its words are compared.

The benchmark is the query set: it is dealt to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.words import NOT_ALNUM, Words, mix, text_parts
from earshot.storage import checkpoint_root

BLOCK_BYTES = 16 << 20


def _lower_words(texts: list[bytes]) -> Words:
    return Words([t.lower() for t in texts], NOT_ALNUM)


def _pairs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hash of each word and the next one; 0 for the last word of a text."""
    pairs = np.zeros(len(words), np.uint64)
    joined = mix(words[:-1] * np.uint64(3) + mix(words[1:]))
    pairs[:-1] = np.where(text[1:] == text[:-1], joined, np.uint64(0))
    return pairs


def _found(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the values that are keys, and the first place of each in the keys."""
    if not len(sorted_keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.searchsorted(sorted_keys, values)
    at = np.flatnonzero(sorted_keys[np.minimum(low, len(sorted_keys) - 1)] == values)
    return at, low[at]


class Block:
    """The distinct windows of some items, and which items each belongs to."""

    def __init__(self, items: list[tuple[int, bytes]], width: int):
        words = _lower_words([text for _, text in items])
        own, texts = {}, np.diff(words.first)
        for i, n in enumerate(texts.tolist()):
            size = min(n, width)
            for s in range(words.first[i], words.first[i + 1] - size + 1 if size else 0):
                own.setdefault(words.hash[s : s + size].tobytes(), set()).add(str(items[i][0]))
        self.items = list(own.values())
        self.words = [np.frombuffer(w, np.uint64) for w in own]
        self.keys = [_pairs(w, np.zeros(len(w)))[:-1] if len(w) > 1 else mix(w) for w in self.words]
        self.singles = any(len(w) == 1 for w in self.words)
        self.shingles = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.keys]))

    def order(self, counts: np.ndarray) -> None:
        """File each window under its rarest shingle."""
        size = np.array([len(w) for w in self.words], np.int64)
        place = np.array([counts[np.searchsorted(self.shingles, k)].argmin() for k in self.keys], np.int64)
        key = np.array([k[p] for k, p in zip(self.keys, place)], np.uint64)
        by_key = np.argsort(key, kind="stable")
        self.key, self.place, self.size = key[by_key], place[by_key], size[by_key]
        self.start = (np.cumsum(size) - size)[by_key]
        self.all_words = np.concatenate([np.zeros(0, np.uint64), *self.words])
        self.items = [self.items[i] for i in by_key]
        del self.keys, self.words

    def shingles_of(self, words: Words) -> list[np.ndarray]:
        """The shingles of a text: pairs of words, and single ones if an item has only one word."""
        return [_pairs(words.hash, words.text), *([mix(words.hash)] if self.singles else [])]

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) of each place where a window's words stand."""
        starts, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for shingles in self.shingles_of(words):
            at, low = _found(self.key, shingles)
            many = np.searchsorted(self.key, shingles[at], "right") - low
            window = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
            start = np.repeat(at, many) - self.place[window]
            last = start + self.size[window] - 1
            inside = (start >= 0) & (last < len(words))
            start, last, window = start[inside], last[inside], window[inside]
            same = words.text[start] == words.text[last]
            start, window = start[same], window[same]
            for i in range(int(self.size.max(initial=0))):
                here = np.minimum(i, self.size[window] - 1)
                same = words.hash[start + here] == self.all_words[self.start[window] + here]
                start, window = start[same], window[same]
            starts.append(start)
            windows.append(window)
        return np.concatenate(starts), np.concatenate(windows)


def _count(batches: Iterator[pa.RecordBatch], block: Block) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(block.shingles), np.int64)
    for _, texts in text_parts(batches):
        for shingles in block.shingles_of(_lower_words(texts)):
            total += np.bincount(_found(block.shingles, shingles)[1], minlength=len(total))
    at = np.flatnonzero(total)
    yield pa.record_batch([pa.array(at), pa.array(total[at])], ["shingle", "n"])


def _mark(batches: Iterator[pa.RecordBatch], block: Block, with_text: bool) -> Iterator[pa.RecordBatch]:
    for part, texts in text_parts(batches):
        words = _lower_words(texts)
        start, window = block.occurrences(words)
        step = np.zeros(len(words) + 1, np.int64)
        np.add.at(step, start, 1)
        np.add.at(step, start + block.size[window], -1)
        hit = np.flatnonzero(np.cumsum(step))
        hits = [set(h or ()) for h in part.column("hits").to_pylist()]
        items = [set(i or ()) for i in part.column("items").to_pylist()]
        for w, i in zip(hit.tolist(), words.text[hit].tolist()):
            hits[i].add(w - int(words.first[i]))
        for i, w in zip(words.text[start].tolist(), window.tolist()):
            items[i] |= block.items[w]
        text = part.column("text") if with_text else pa.nulls(len(texts), pa.string())
        places, names = pa.array(map(sorted, hits), pa.list_(pa.int64())), pa.array(map(sorted, items), pa.list_(pa.string()))
        yield pa.record_batch(
            [part.column("doc_id"), text, pa.array(np.diff(words.first)), places, names],
            ["doc_id", "text", "n_words", "hits", "items"],
        )


def _dealt(items: DataFrame, most: int) -> DataFrame:
    """Items with the number of their block; a block has about ``most`` bytes."""
    # By text too, so that the texts of one id are dealt to several blocks.
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(4096))
    size = F.sum(F.octet_length("text") + 64)
    parts = items.groupBy(part.alias("part")).agg(size.alias("size"))
    # The running sum has a row for each of the parts, however many items there are.
    parts = parts.select("part", F.floor(F.sum("size").over(Window.orderBy("part")) / most).alias("block"))
    return items.withColumn("part", part).join(parts, "part").select("item_id", "text", "block")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Words of ``docs`` (doc_id, text) inside a window of a ``benchmark`` item (item_id, text).

    Returns doc_id, n_words, hits (places of the words, from 0) and items (ids, as sorted
    strings), for each row.  Words are made of ASCII letters, digits and all characters beyond
    ASCII, in lower case.  A null or empty text has no words; an item without words or id
    matches nothing; items of one id are one item.
    """
    checkpoint_root(docs.sparkSession)
    schema = "doc_id bigint, text string, n_words bigint, hits array<bigint>, items array<string>"
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = texts.selectExpr("doc_id", "text", "0L AS n_words", "CAST(array() AS array<bigint>) AS hits", "CAST(array() AS array<string>) AS items")
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    dealt = _dealt(items, block_bytes)
    numbers = sorted(row["block"] for row in dealt.select("block").distinct().collect())
    for number in numbers or [-1]:
        part = dealt.where(F.col("block") == number).select("item_id", "text").collect()
        block = Block([(row["item_id"], row["text"].encode()) for row in part], width)
        counts = np.zeros(len(block.shingles), np.int64)
        if len(counts):
            seen = texts.select("text").mapInArrow(lambda batches, b=block: _count(batches, b), "shingle bigint, n bigint")
            for row in seen.groupBy("shingle").agg(F.sum("n").alias("n")).collect():
                counts[row["shingle"]] = row["n"]
        block.order(counts)
        more = bool(numbers) and number != numbers[-1]
        marked = marked.mapInArrow(lambda batches, b=block, more=more: _mark(batches, b, more), schema)
        if more:
            marked = marked.checkpoint()
    return marked.drop("text")
