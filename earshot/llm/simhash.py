"""Near duplicates by SimHash: fingerprints that differ in few bits, found through anchor points.

Two fingerprints that differ in at most two bits differ in at most one bit of the low or of the
high half.  The anchors of a half are the words of the Hamming code of 31 bits, which covers
every value within one bit.  A fingerprint is filed under every anchor within two bits (covering
radius plus one): the anchor nearest to the first of a pair is then among those of the second.
Only fingerprints under one anchor are compared, on all 64 bits.

Equal fingerprints are one node.  A crowded anchor is cut into blocks, and each pair of blocks
is a task of its own; a task returns links that connect its nodes, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.components import components
from earshot.llm.words import text_parts
from earshot.storage import checkpoint_root

SEED = 42
BLOCK = 2048
MOST_BITS = 2


def simhash(text: bytes, shingle: int = 3) -> int:
    """Bits set in over half the hashes of the text's word shingles; zero if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in joined], ">u8")
    count = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        count += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * count > len(hashes)).tobytes())


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for part, texts in text_parts(batches):
        prints = np.array([simhash(text, shingle) for text in texts], np.uint64)
        yield pa.record_batch([part.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code words within two bits of a half of a fingerprint, and the index of the fingerprint.

    The checks of the code give the number, from 1, of the one bit that leads to the nearest code
    word, or 0.  Flipping two bits whose numbers combine to it leads to the other words.
    """
    number = np.arange(32)
    bit = np.append(0, 1 << np.arange(31)).astype(np.uint64)
    found, index = [], []
    for half in (0, 1):
        low = (prints >> np.uint64(32 * half)) & np.uint64((1 << 31) - 1)
        fault = np.zeros(len(prints), np.int64)
        for check in range(5):
            covered = bit[number >> check & 1 == 1].sum()
            fault |= (np.bitwise_count(low & covered) & 1).astype(np.int64) << check
        other = number ^ fault[:, None]
        words = low[:, None] ^ bit[number] ^ bit[other]
        once = (number < other) | ((fault == 0)[:, None] & (number == 0))
        found.append(words[once] | np.uint64(half << 32))
        index.append(np.nonzero(once)[0])
    return np.concatenate(found), np.concatenate(index)


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("print").to_numpy()
        words, index = anchors(prints.view(np.uint64))
        yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(prints[index])], ["anchor", "print"])


def connect(group: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all pairs of one group that differ in at most ``most`` bits.

    ``group`` is sorted.  Fingerprints are compared with the next, the second next and so on in
    their group; a pair that earlier links connect already gets none.
    """
    root = list(range(len(prints)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    a, b = [], []
    here, lag = np.arange(len(prints)), 0
    while len(here):
        lag += 1
        here = here[here + lag < len(prints)]
        here = here[group[here] == group[here + lag]]
        for i in here[np.bitwise_count(prints[here] ^ prints[here + lag]) <= most].tolist():
            x, y = top(i), top(i + lag)
            if x != y:
                root[y] = x
                a.append(i)
                b.append(i + lag)
    return prints[a], prints[b]


def _links(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links within groups that come one after another, and may go on in the next batch."""
    rest = None
    for batch in chain(batches, [None]):
        rows = rest if batch is None else np.stack([c.to_numpy() for c in batch.columns])
        if rows is None:
            return
        if batch is not None and rest is not None:
            rows = np.concatenate([rest, rows], axis=1)
        group = np.cumsum(np.append(0, (rows[:3, 1:] != rows[:3, :-1]).any(axis=0))) if rows.shape[1] else np.zeros(0, int)
        done = rows.shape[1] if batch is None else int(np.searchsorted(group, group[-1])) if len(group) else 0
        rest = rows[:, done:]
        a, b = connect(group[:done], rows[3, :done].view(np.uint64), most)
        yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def near_links(prints: DataFrame, most: int = MOST_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints that differ in ``most`` bits or fewer."""
    if not 0 <= most <= 2:
        raise ValueError("these anchors find differences of up to 2 bits")
    filed = prints.mapInArrow(_filed, "anchor bigint, print bigint")
    shared = filed.groupBy("anchor").count().where("count > 1").select("anchor", F.ceil(F.col("count") / block).alias("blocks"))
    return (
        filed.join(shared, "anchor")
        .withColumn("own", F.expr("pmod(xxhash64(print), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select("anchor", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "print")
        .repartition("anchor", "x", "y")
        .sortWithinPartitions("anchor", "x", "y", "print")
        .mapInArrow(lambda batches: _links(batches, most), "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = MOST_BITS) -> DataFrame:
    """Groups of texts in ``docs`` (doc_id, text) whose fingerprints are linked by steps of ``most`` bits.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id (the smallest doc_id of
    the group), for each row.  Null and empty texts have the fingerprint zero and are linked
    like all others; a text shorter than a shingle is one shingle.
    """
    checkpoint_root(docs.sparkSession)
    prints = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(lambda batches: _fingerprints(batches, shingle), "doc_id bigint, print bigint")
        .checkpoint()
    )
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("lowest")).checkpoint()
    roots = components(near_links(nodes.select("print"), most)).withColumnRenamed("node", "print")
    rooted = nodes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    lowest = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    groups = rooted.select("print", "root").join(lowest, "root").select("print", "component_id")
    return prints.join(groups, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
