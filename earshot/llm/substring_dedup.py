"""Removal of repeated passages: words covered by a window that also starts earlier.

Earlier means in a document of smaller id, or at an earlier word of the same document.  The
passages are found by recompression.  In every text, rounds replace runs of one symbol, then
adjacent pairs, by new symbols until a symbol stands for several words.  A name is a hash of
what it replaces and the rounds decide by names alone, so that equal passages get equal
symbols in all documents, but for a few at their edges.  Each window is filed under its
largest inner symbol, the *anchor*, which depends on the window's own words only.  Spark then
works from the top level down:

1. Anchors are grouped by name.  Only a name found in two documents can belong to a repeat.
   If everything around it agrees too, all its windows repeat, and one row settles them.
2. The windows of the other shared anchors (edges of passages, chance) are compared one by one.

Both steps are counts with map-side partial sums, so that a passage copied into a third of all
documents makes one row for each map task.  Repeats within one document are found in place.

Defined cases: a null or empty text has no words; a text shorter than a window stays whole.
Rows with the same id count as one document and don't remove each other's words; a row
without id is compared with itself only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.words import BLANKS, Words, mix, range_hashes, text_parts

PAIR_ROUNDS = 4


def _largest(name: np.ndarray, size: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Index of the largest symbol of each range; of equal sizes the lowest name, then the leftmost."""
    order = (np.uint64(255) - np.minimum(size, 255).astype(np.uint64) << np.uint64(56)) | (name >> np.uint64(8))
    level = np.frexp((hi - lo).astype(float))[1] - 1
    best, found = np.arange(len(name)), np.zeros(len(lo), np.int64)
    for k in range(int(level.max(initial=-1)) + 1):
        at = np.flatnonzero(level == k)
        a, b = best[lo[at]], best[hi[at] - (1 << k)]
        found[at] = np.where(order[a] <= order[b], a, b)
        a, b = best[: -(1 << k)], best[1 << k :]
        best = np.where(order[a] <= order[b], a, b)
    return found


def window_starts(words: Words, width: int) -> np.ndarray:
    """First word of each window of ``width`` words of one text."""
    return np.flatnonzero(words.first[words.text + 1] - np.arange(len(words)) >= width)


class Windows:
    """All windows of ``width`` words of some texts, grouped by their anchors.

    ``start`` has the first word of each window and ``group`` its group.  A group is a row of
    consecutive windows with one anchor: ``name`` is the anchor's name, ``around`` the hash of
    all words of these windows.
    """

    def __init__(self, words: Words, width: int):
        self.start = window_starts(words, width)
        anchor, place = self._anchors(words, width)
        new = np.ones(len(self.start), bool)
        new[1:] = (place[1:] != place[:-1]) | (anchor[1:] != anchor[:-1]) | (np.diff(self.start) != 1)
        head = np.flatnonzero(new)
        tail = np.append(head[1:], len(new))[: len(head)] - 1
        self.group = np.cumsum(new) - 1
        self.name = anchor[head]
        self.text = words.text[self.start[head]]
        self.around = range_hashes(words.hash, self.start[head], self.start[tail] + width, 1)

    def _anchors(self, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Name and word position of each window's anchor."""
        name, text = words.hash, words.text
        at, size = np.arange(len(name)), np.ones(len(name), np.int64)
        # The symbols from lo to hi are those that the window's own words determine.
        lo, hi = self.start, self.start + width
        anchor, place = np.zeros(len(lo), np.uint64), np.zeros(len(lo), np.int64)
        live = np.arange(len(lo))

        def settle(which: np.ndarray) -> None:
            if len(which):
                best = _largest(name, size, lo[which], hi[which])
                anchor[live[which]], place[live[which]] = name[best], at[best]

        for k in range(PAIR_ROUNDS + 1):
            follows = text[1:] == text[:-1]
            if k == 0:
                # Runs: the first and last run of a window may go on outside it.
                joined = np.append(False, follows & (name[1:] == name[:-1]))
                head = np.flatnonzero(~joined)
                index = np.append(np.cumsum(~joined) - 1, len(head))
                new_lo, new_hi = index[lo] + 1, index[hi - 1]
            else:
                # Pairs: a left symbol joins the right symbol behind it, and nothing else does.
                is_left = (mix(name + np.uint64(k)) >> np.uint64(63)).astype(bool)
                joined = np.append(False, follows & is_left[:-1] & ~is_left[1:])
                head = np.flatnonzero(~joined)
                index = np.append(np.cumsum(~joined) - 1, len(head))
                new_lo = index[lo + ~is_left[lo]]
                new_hi = index[hi - is_left[hi - 1]]
            empty = new_lo >= new_hi
            settle(np.flatnonzero(empty))
            live, lo, hi = live[~empty], new_lo[~empty], new_hi[~empty]
            count = np.diff(np.append(head, len(name)))
            if k == 0:
                fresh = mix(name[head] * np.uint64(3) + count.astype(np.uint64))
            else:
                fresh = mix(name[head] * np.uint64(5) + mix(name[np.minimum(head + 1, len(name) - 1)]))
            size = np.add.reduceat(size, head) if len(head) else size
            name = np.where(count > 1, fresh, name[head])
            text, at = text[head], at[head]
        settle(np.arange(len(live)))
        return anchor, place


def _int64(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lists(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column, and the row that each belongs to."""
    lists = batch.column(column)
    size = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.repeat(np.arange(len(lists)), size)


def _listed(values: np.ndarray, text: np.ndarray, listed: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Whether each value is on its own text's list."""
    salt = lambda v, t: v ^ mix(t.astype(np.uint64) + np.uint64(1))
    return np.isin(salt(values, text), salt(*listed))


def _read(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes], Words]]:
    for part, texts in text_parts([batch]):
        yield part, texts, Words(texts, BLANKS)


def _with_notes(batch: pa.RecordBatch, column: str, some: bool = True) -> pa.RecordBatch:
    """Rows whose list column has entries, or those where it has none."""
    listed = pc.greater(pc.fill_null(pc.list_value_length(batch.column(column)), 0), 0)
    return batch.filter(listed if some else pc.invert(listed))


def _anchor_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, _, words in _read(batch):
            windows = Windows(words, width)
            row = windows.name ^ mix(windows.around) ^ mix(windows.text.astype(np.uint64))
            _, once = np.unique(row, return_index=True)
            ids = part.column("doc_id").take(pa.array(windows.text[once]))
            yield pa.record_batch([ids, _int64(windows.name[once]), _int64(windows.around[once])], ["doc_id", "name", "around"])


def _window_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, _, words in _read(_with_notes(batch, "unsettled")):
            windows = Windows(words, width)
            wanted = _listed(windows.name, windows.text, _lists(part, "unsettled"))
            start = windows.start[wanted[windows.group]]
            ids = part.column("doc_id").take(pa.array(words.text[start]))
            h0, h1 = (range_hashes(words.hash, start, start + width, lane) for lane in (0, 1))
            # 96 bits tell the windows of any collection apart.
            yield pa.record_batch([ids, _int64(h0), pa.array((h1 >> np.uint64(32)).astype(np.uint32).view(np.int32))], ["doc_id", "h0", "h1"])


def _kept_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for settled in (True, False):
            for part, texts, words in _read(_with_notes(batch, "settled", settled)):
                start = window_starts(words, width)
                text = words.text[start]
                hashes = range_hashes(words.hash, start, start + width, 0)
                repeated = np.ones(len(start), bool)
                _, once = np.unique(hashes ^ mix(text.astype(np.uint64)), return_index=True)
                repeated[once] = False
                repeated |= _listed(hashes, text, _lists(part, "windows"))
                if settled:
                    windows = Windows(words, width)
                    repeated |= _listed(windows.name, windows.text, _lists(part, "settled"))[windows.group]
                step = np.zeros(len(words) + 1, np.int64)
                step[start[repeated]] += 1
                step[start[repeated] + width] -= 1
                keep = np.cumsum(step)[:-1] == 0
                yield _kept(part, texts, words, keep)


def _kept(part: pa.RecordBatch, texts: list[bytes], words: Words, keep: np.ndarray) -> pa.RecordBatch:
    kept = []
    for i, text in enumerate(texts):
        own = keep[words.first[i] : words.first[i + 1]]
        parts = text.split()
        kept.append(b" ".join(parts if own.all() else compress(parts, own.tolist())))
    removed = np.bincount(words.text[~keep], minlength=len(texts))
    return pa.record_batch(
        [part.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.diff(words.first)), pa.array(removed)],
        ["doc_id", "text", "n_words", "n_removed"],
    )


def remove_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Texts of ``docs`` (doc_id, text) without the words of repeated windows of ``width`` words.

    Returns doc_id, text (the kept words joined by one space), n_words and n_removed, a row for
    each row of ``docs``.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def on_texts(function, frame: DataFrame, schema: str) -> DataFrame:
        return frame.mapInArrow(lambda batches: function(batches, width), schema)

    anchors = on_texts(_anchor_rows, docs, "doc_id bigint, name bigint, around bigint").where("doc_id IS NOT NULL")
    # The first document is enough to tell a repeat, and keeps the rows of these large counts short.
    names = anchors.groupBy("name").agg(F.min("doc_id").alias("first"), (F.min("around") == F.max("around")).alias("agree"))
    notes = (
        anchors.join(names, "name")
        .where("NOT agree OR doc_id > first")
        .groupBy("doc_id")
        .agg(F.collect_set(F.expr("IF(agree, name, NULL)")).alias("settled"), F.collect_set(F.expr("IF(agree, NULL, name)")).alias("unsettled"))
    )
    noted = docs.join(notes, "doc_id", "left")
    windows = on_texts(_window_rows, noted.select("doc_id", "text", "unsettled"), "doc_id bigint, h0 bigint, h1 int")
    first = windows.groupBy("h0", "h1").agg(F.min("doc_id").alias("first"))
    repeats = windows.join(first, ["h0", "h1"]).where("doc_id > first").groupBy("doc_id").agg(F.collect_set("h0").alias("windows"))
    return on_texts(
        _kept_rows,
        noted.join(repeats, "doc_id", "left").select("doc_id", "text", "settled", "windows"),
        "doc_id bigint, text string, n_words bigint, n_removed bigint",
    )
