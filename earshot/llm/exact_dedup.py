"""Exact duplicates by composable polynomial fingerprints, confirmed by comparing the texts.

The fingerprint reads a text as a number in base 256 modulo a prime, beside its length.  Chunks
are hashed alone and combined by shifting: ``H(ab) = H(a) * 256**len(b) + H(b)``, so that no
step works on more than a chunk.  Texts of equal fingerprint are then compared chunk by chunk:
if the lowest and the highest content at a place are equal, all are.  Those are partial
aggregates, so that thousands of copies leave each map task as one row a chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.crowded import spread_join
from earshot.llm.words import text_parts
from earshot.storage import checkpoint_root

CHUNK_BYTES = 1 << 16
MODULUS = (1 << 127) - 1


def chunks(text: bytes, size: int = CHUNK_BYTES) -> list[bytes]:
    return [text[i : i + size] for i in range(0, len(text), size)]


def combine(a: int, b: int, b_length: int, modulus: int = MODULUS) -> int:
    """Fingerprint of two joined texts, from theirs and the length of the second."""
    return (a * pow(256, b_length, modulus) + b) % modulus


def fingerprint(text: bytes, modulus: int = MODULUS, size: int = CHUNK_BYTES) -> int:
    value = 0
    for chunk in chunks(text, size):
        value = combine(value, int.from_bytes(chunk) % modulus, len(chunk), modulus)
    return value


def _prints(batches: Iterator[pa.RecordBatch], modulus: int, with_chunks: bool) -> Iterator[pa.RecordBatch]:
    for part, texts in text_parts(batches):
        texts = [text.lower() for text in texts]
        prints = [f"{len(text)}:{fingerprint(text, modulus):x}" for text in texts]
        if with_chunks:
            columns = [part.column("doc_id"), pa.array(prints), pa.array(map(chunks, texts), pa.list_(pa.binary()))]
            yield pa.record_batch(columns, ["doc_id", "print", "chunks"])
        else:
            digests = [hashlib.sha256(text).hexdigest() for text in texts]
            yield pa.record_batch([part.column("doc_id"), pa.array(prints), pa.array(digests)], ["doc_id", "print", "text_sha256"])


def exact_duplicates(docs: DataFrame, modulus: int = MODULUS) -> DataFrame:
    """Groups of equal texts in ``docs`` (doc_id, text), but for the case of A to Z.

    Returns, for each row, doc_id, keep_id (the largest doc_id of the group), group_size, kept
    and text_sha256 (of the lower-cased text).  A null text is an empty one.  Rows that repeat
    an id with the same text are kept or dropped together; a row without id is kept if no
    equal text has one.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = docs.mapInArrow(
        lambda batches: _prints(batches, modulus, False), "doc_id bigint, print string, text_sha256 string"
    ).checkpoint()
    shared = prints.groupBy("print").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    chunked = docs.mapInArrow(lambda batches: _prints(batches, modulus, True), "doc_id bigint, print string, chunks array<binary>")
    mixed = (
        spread_join(chunked, shared, "print", "n", by="doc_id")
        .where("n IS NOT NULL")
        .select("print", F.posexplode("chunks").alias("place", "chunk"))
        .groupBy("print", "place")
        .agg((F.min("chunk") != F.max("chunk")).alias("differ"))
        .where("differ")
        .select("print", "differ")
        .distinct()
        .checkpoint()
    )
    # Different texts of one fingerprint, if there ever are any, are told apart by their digests.
    keyed = prints.join(mixed, "print", "left").withColumn("print", F.expr("IF(differ, text_sha256, print)")).drop("differ")
    groups = keyed.groupBy("print").agg(F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    found = spread_join(keyed, groups, "print", "n", by="doc_id")
    return found.select(
        "doc_id",
        F.expr("IF(n IS NULL, doc_id, last)").alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"),
        F.expr("n IS NULL OR last IS NULL OR doc_id <=> last").alias("kept"),
        "text_sha256",
    )
