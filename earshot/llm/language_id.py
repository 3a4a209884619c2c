"""Language of texts, from the text itself, its markup and where it comes from.

For every language, three kinds of evidence multiply: how likely its letter triples make the
text, how often its texts declare what this one declares, and how common it is on the text's
host.  The last two are grouped counts of what the texts alone say.  A host with few texts
leans on the hosts of its address suffix (``fr`` of ``a.example.fr``), and those on all texts.

``und`` (undetermined) competes as a language in which all triples are equally likely.  It wins
texts in no known language or without letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.words import text_parts
from earshot.storage import checkpoint_root

BUCKETS = 1 << 15
MOST_EXAMPLES = 10_000
UNKNOWN = "und"
#: Neighbouring triples share letters, so that each counts for less than one observation.
WEIGHT = 0.3
#: A level of counts weighs as much as the level above it at this number of texts.
SMOOTHING = 20.0
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in bytes(range(256)).lower())


@dataclass
class Profiles:
    """Log-probability of each bucket of letter triples, a column for each language."""

    languages: list[str]
    logs: np.ndarray

    def log_likelihood(self, text: bytes) -> np.ndarray:
        found = triples(text)
        if not len(found):
            return np.where(np.array(self.languages) == UNKNOWN, 0.0, -1e6)
        return WEIGHT * self.logs[found].sum(axis=0, dtype=np.float64)


def triples(text: bytes) -> np.ndarray:
    """Bucket of each three neighbouring bytes of the lower-case letters, words apart by one space."""
    words = text.translate(_LETTERS).split()
    raw = np.frombuffer(b" ".join([b"", *words, b""]) if words else b"", np.uint8).astype(np.uint32)
    return ((raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)) >> np.uint32(17)


def _triple_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for part, texts in text_parts(batches):
        for text, language in zip(texts, part.column("lang").to_pylist()):
            total.setdefault(language, np.zeros(BUCKETS, np.int64))
            total[language] += np.bincount(triples(text), minlength=BUCKETS)
    for language, counts in total.items():
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array([language] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], ["lang", "bucket", "n"])


def _drawn(docs: DataFrame, most_examples: int) -> DataFrame:
    """(text, lang) of all rows of a language, or of about ``most_examples`` if it has more.

    The rows with the lowest hash are always among them, so that no language goes without.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), "lang").dropna(subset=["text", "lang"])
    docs = docs.withColumn("drawn", F.xxhash64("doc_id", "text"))
    share = F.lit(float(most_examples)) / F.count(F.lit(1))
    last = F.when(share < 1, (share * 2.0**64 - 2.0**63).cast("bigint")).otherwise(F.lit((1 << 63) - 1))
    lasts = docs.groupBy("lang").agg(F.greatest(last, F.min("drawn")).alias("last"))
    # One row for each language.
    return docs.join(F.broadcast(lasts), "lang").where("drawn <= last").select("text", "lang")


def learn(docs: DataFrame, most_examples: int = MOST_EXAMPLES) -> Profiles:
    """A profile of every language in ``docs`` (doc_id, text, lang), from about ``most_examples`` rows of each at most.

    They are drawn by a hash of id and text.  Rows without id count like all others.
    """
    counted = _drawn(docs, most_examples).mapInArrow(_triple_counts, "lang string, bucket bigint, n bigint")
    found = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(found.column("lang").unique().to_pylist())
    counts = np.full((BUCKETS, len(languages) + 1), 0.02)
    column = pc.index_in(found.column("lang"), pa.array(languages, pa.string())).to_numpy()
    counts[found.column("bucket").to_numpy(), column] += found.column("n").to_numpy()
    return Profiles([*languages, UNKNOWN], np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _likelihoods(batches: Iterator[pa.RecordBatch], profiles: Profiles) -> Iterator[pa.RecordBatch]:
    for part, texts in text_parts(batches):
        logs = [profiles.log_likelihood(t).tolist() for t in texts]
        columns = [part.column(c) for c in ("doc_id", "declared", "host")]
        yield pa.record_batch([*columns, pa.array(logs, pa.list_(pa.float64()))], ["doc_id", "declared", "host", "logs"])


def _shares(counts: Column, above: Column) -> Column:
    """Share of each language, between its counts and the shares one level up."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n)
    return F.zip_with(counts, above, lambda n, share: (n + SMOOTHING * share) / (total + SMOOTHING))


def _literals(values: list[float]) -> Column:
    return F.array(*map(F.lit, values))


def identify(texts: DataFrame, profiles: Profiles) -> DataFrame:
    """Language of each row of ``texts`` (doc_id, text, and if there are any: declared, host).

    Returns doc_id, language and probability.  A text without letters, a null or an empty one is
    undetermined, whatever it declares.
    """
    checkpoint_root(texts.sparkSession)
    n = len(profiles.languages)
    given = lambda c: F.lower(F.coalesce(F.col(c).cast("string"), F.lit(""))) if c in texts.columns else F.lit("")
    read = (
        texts.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.col("text").cast("string").alias("text"),
            F.regexp_extract(given("declared"), "^[a-z]+", 0).alias("declared"),
            given("host").alias("host"),
        )
        .mapInArrow(lambda batches: _likelihoods(batches, profiles), "doc_id bigint, declared string, host string, logs array<double>")
        .withColumn("suffix", F.substring_index("host", ".", -1))
        .withColumn("guess", F.array_position("logs", F.array_max("logs")) - 1)
        .checkpoint()
    )
    count = F.array(*[F.sum((F.col("guess") == i).cast("double")) for i in range(n)])
    hosts = read.groupBy("host", "suffix").agg(count.alias("counts"))
    added = F.array(*[F.sum(F.get("counts", F.lit(i))) for i in range(n)])
    # All counts above the hosts come from the table of hosts, not from the texts again.
    overall = _shares(_literals(hosts.agg(added).first()[0] or [0.0] * n), _literals([1 / n] * n))
    suffixes = hosts.groupBy("suffix").agg(added.alias("counts")).select("suffix", _shares(F.col("counts"), overall).alias("above"))
    shares = hosts.join(suffixes, "suffix").select("host", _shares(F.col("counts"), F.col("above")).alias("shares"))
    # How often the texts of a language declare what this text declares.
    declared = read.where("declared <> ''").groupBy("declared").agg(count.alias("counts"))
    declaring = _literals(declared.agg(added).first()[0] or [0.0] * n)
    declared = declared.select("declared", F.zip_with("counts", declaring, lambda k, m: (k + 0.5) / (m + 0.5 * n)).alias("declares"))
    fused = (
        read.join(shares, "host")
        .join(declared, "declared", "left")
        .withColumn("logs", F.zip_with("logs", "shares", lambda x, share: x + F.log(share)))
        .withColumn("logs", F.when(F.col("declares").isNull(), F.col("logs")).otherwise(F.zip_with("logs", "declares", lambda x, share: x + F.log(share))))
        .withColumn("best", F.array_max("logs"))
    )
    names = F.array(*map(F.lit, profiles.languages))
    return fused.select(
        "doc_id",
        F.element_at(names, F.array_position("logs", F.col("best")).cast("int")).alias("language"),
        (1 / F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))).alias("probability"),
    )
