"""Removal of lines that many documents share, found by two Bloom filters.

The first filter takes the hashes of all lines, the second those that the first has already seen.
Only lines in the second can repeat, and only those are shuffled, to be counted exactly and to
choose the document that keeps them.  Tasks send a filter's new entries as 32 bits a line, grouped
by the slice of the filter that they belong to, and each slice is filled by one task.

The filters' size follows the number of lines, up to a bound, as every task reads the second one.
Beyond the bound more lines are suspected in vain and shuffled; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.crowded import join_groups
from earshot.llm.words import text_parts
from earshot.storage import checkpoint_root

SLICE_BITS = 1 << 16
BITS_PER_LINE = 16
MOST_BYTES = 32 << 20
HELD_LINES = 1 << 21


def line_key(line: bytes, least: int) -> bytes | None:
    """A line without outer white space, A to Z in lower case; None if shorter than ``least`` characters."""
    key = line.strip().lower()
    if len(key) < least or len(key) < 4 * least and len(key.decode("utf-8", "replace")) < least:
        return None
    return key


def _hashes(text: bytes, least: int) -> dict[bytes, int]:
    """The different long lines of a text and their hashes."""
    keys = {line_key(line, least) for line in text.split(b"\n")} - {None}
    return {key: xxhash.xxh3_64_intdigest(key) for key in keys}


def _places(hashes: np.ndarray, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """Slice of each hash, and its two bits there in one number."""
    return ((hashes >> np.uint64(32)) % np.uint64(slices)).astype(np.int64), hashes.astype(np.uint32)


def _two(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bits & np.uint32(SLICE_BITS - 1), bits >> np.uint32(16)


def _sent(batches: Iterator[pa.RecordBatch], least: int, slices: int) -> Iterator[pa.RecordBatch]:
    """Filter entries of a task's lines by slice; ``again`` has those that are in several of its documents."""

    def rows(hashes: list[int]) -> pa.RecordBatch:
        values, times = np.unique(np.array(hashes, np.uint64), return_counts=True)
        where, bits = _places(values, slices)
        order = np.argsort(where, kind="stable")
        where, bits, times = where[order], bits[order], times[order]
        first = np.flatnonzero(np.diff(where, prepend=-1))
        ends = [*first[1:].tolist(), len(where)]
        parts = [(bits[a:b].tobytes(), bits[a:b][times[a:b] > 1].tobytes()) for a, b in zip(first.tolist(), ends)]
        columns = [pa.array(where[first], pa.int32()), pa.array([p for p, _ in parts], pa.binary()), pa.array([p for _, p in parts], pa.binary())]
        return pa.record_batch(columns, ["slice", "seen", "again"])

    held: list[int] = []
    for _, texts in text_parts(batches):
        for text in texts:
            held += _hashes(text, least).values()
        if len(held) > HELD_LINES:
            yield rows(held)
            held = []
    yield rows(held)


def _filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The second filter's slices that have entries, from rows in order of slice."""
    current, once, twice = None, None, None
    packed = lambda: pa.record_batch(
        [pa.array([current], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["slice", "bits"]
    )
    for batch in batches:
        for number, seen, again in zip(*(c.to_pylist() for c in batch.columns)):
            if number != current:
                if current is not None and twice.any():
                    yield packed()
                current, once, twice = number, np.zeros(SLICE_BITS, bool), np.zeros(SLICE_BITS, bool)
            a, b = _two(np.frombuffer(seen, np.uint32))
            known = once[a] & once[b]
            for bits in (a[known], b[known], *_two(np.frombuffer(again, np.uint32))):
                twice[bits] = True
            once[a] = once[b] = True
    if current is not None and twice.any():
        yield packed()


def _suspects(batches: Iterator[pa.RecordBatch], least: int, slices: int, bits: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    """Digests of the lines that the second filter has."""
    filled = np.zeros((slices, SLICE_BITS // 8), np.uint8)
    for number, part in bits.items():
        filled[number] = np.frombuffer(part, np.uint8)
    has = lambda where, at: filled[where, at >> np.uint32(3)] >> (np.uint32(7) - (at & np.uint32(7))) & 1
    for part, texts in text_parts(batches):
        rows, digests = [], []
        for row, text in enumerate(texts):
            hashes = _hashes(text, least)
            where, both = _places(np.array(list(hashes.values()), np.uint64), slices)
            a, b = _two(both)
            found = np.flatnonzero(has(where, a) & has(where, b)).tolist()
            if found:
                keys = list(hashes)
                rows += [row] * len(found)
                digests += [sha256(keys[i]).digest() for i in found]
        of = part.select(["doc_id", "row_hash"]).take(pa.array(rows, pa.int64()))
        yield pa.record_batch([*of.columns, pa.array(digests, pa.binary())], ["doc_id", "row_hash", "line"])


def _kept(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for part, texts in text_parts(batches):
        n_lines, n_dropped, kept = [], [], []
        for text, dropped in zip(texts, part.column("dropped").to_pylist()):
            lines = text.split(b"\n")
            left = lines
            if dropped:
                gone = set(dropped)
                left = [x for x in lines if (key := line_key(x, least)) is None or sha256(key).digest() not in gone]
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(left))
            kept.append(b"\n".join(left) if dropped else text)
        columns = [part.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
        yield pa.record_batch([*columns, pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])


def repeated_line_filter(docs: DataFrame, least: int, most_bytes: int = MOST_BYTES) -> tuple[int, dict[int, bytes]]:
    """Number of slices of the second filter, and the bits of those with entries: at most ``most_bytes``."""
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(breaks + 1)).first()[0] or 0
    slices = max(1, min(-(-lines * BITS_PER_LINE // SLICE_BITS), most_bytes * 8 // SLICE_BITS))
    sent = docs.select("text").mapInArrow(lambda batches: _sent(batches, least, slices), "slice int, seen binary, again binary")
    filled = sent.repartition("slice").sortWithinPartitions("slice").mapInArrow(_filled, "slice int, bits binary")
    return slices, {r["slice"]: bytes(r["bits"]) for r in filled.collect()}


def remove_repeated_lines(docs: DataFrame, least: int = 20, most_documents: int = 2, most_bytes: int = MOST_BYTES) -> DataFrame:
    """``docs`` (doc_id, text) without lines that more than ``most_documents`` of them hold.

    Returns doc_id, n_lines (before), n_dropped and the text that is left, for each row.  Lines
    count as equal but for outer white space and the case of A to Z; those shorter than ``least``
    characters always stay.  The document of largest id keeps its repeated lines.  Null and empty
    texts have one empty line.  Each row counts as a document; rows that repeat the largest id all
    keep their lines, and a row without id keeps them only if no row with one has them.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    slices, bits = repeated_line_filter(docs, least, most_bytes)
    # Rows that agree in id and text lose the same lines.
    docs = docs.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    suspects = docs.mapInArrow(
        lambda batches: _suspects(batches, least, slices, bits), "doc_id bigint, row_hash bigint, line binary"
    ).checkpoint()
    groups = suspects.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last"))
    repeated = groups.where((F.col("n") > most_documents) & F.col("last").isNotNull()).checkpoint()
    dropped = (
        join_groups(suspects, repeated, "line", "n")
        .where("doc_id IS NULL OR doc_id < last")
        .groupBy(F.col("doc_id").alias("of"), F.col("row_hash").alias("of_hash"))
        .agg(F.collect_set("line").alias("dropped"))
    )
    marked = docs.join(dropped, (F.col("row_hash") == F.col("of_hash")) & F.col("doc_id").eqNullSafe(F.col("of")), "left")
    return marked.select("doc_id", "text", "dropped").mapInArrow(
        lambda batches: _kept(batches, least), "doc_id bigint, n_lines bigint, n_dropped bigint, text string"
    )
