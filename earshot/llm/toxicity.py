"""Toxicity of whole texts, from the nearest labelled examples.

Texts are TF-IDF vectors over all their words.  A word's weight also counts how much more often
toxic examples have it than clean ones, or the other way round ("delta TF-IDF", Martineau and
Finin, 2009), so that texts are near for what tells the two apart rather than for their subject.
A word that tells nothing has little weight, and one that no example has would have none.

An inverted index holds the examples in blocks, with each word's greatest weight in every block.  The sum of a
text's weights times these is the most that any example of a block can reach: blocks are read
from the highest such bound down, until no other block can hold a nearer example, so that the
nearest ones by cosine are exact.  They vote by cosine, and a logistic curve, fitted to the votes
that the examples get from each other, turns the share of toxic votes into a probability.

The index is fitted on a bounded sample of labelled rows.  The words' frequencies cover all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.words import plain_words, text_parts
from earshot.storage import checkpoint_root

MOST_EXAMPLES = 2_000
"""Labelled rows of each kind, toxic and clean, that the index holds at most."""

NEAREST = 15
BLOCK = 512
FREQUENT = 10
QUERIES = 64
PRIOR = 10.0
"""Examples' worth of "this word tells nothing" that each word starts from."""


class BlockMaxIndex:
    """Sparse unit vectors, given as (vector, word, weight) entries, searched by exact cosine.

    Words of more than one in ``FREQUENT`` vectors have a full column of weights instead of a list
    of entries, so that many queries are multiplied with them at once; the lists stay short.
    """

    def __init__(self, vector: np.ndarray, word: np.ndarray, weight: np.ndarray, n_vectors: int, n_words: int, block: int = BLOCK):
        self.block, blocks = block, -(-n_vectors // block)
        frequent = np.bincount(word, minlength=n_words) * FREQUENT > n_vectors
        self.column = np.where(frequent, np.cumsum(frequent) - 1, -1).astype(np.int32)
        self.full = np.zeros((int(frequent.sum()), blocks * block))
        self.full[self.column[word[frequent[word]]], vector[frequent[word]]] = weight[frequent[word]]
        vector, word, weight = (x[~frequent[word]] for x in (vector, word, weight))
        order = np.lexsort((vector, word))
        self.vector, self.weight = vector[order].astype(np.int32), weight[order]
        cell = word[order] * blocks + self.vector // block
        # Entries of a word in a block lie between two bounds.
        self.bounds = np.searchsorted(cell, np.arange(n_words * blocks + 1)).astype(np.int32)
        self.most = np.zeros((n_words, blocks), np.float32)
        # Rounded up, so that a bound is never too low.
        np.maximum.at(self.most.reshape(-1), cell, np.nextafter(self.weight.astype(np.float32), np.float32(2)))

    def nearest(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each (words, weights): the k nearest vectors that share a word, nearest first, and their cosines.

        Of equally near vectors the first ones are taken.
        """
        frequent = np.zeros((len(queries), len(self.full)))
        for i, (word, weight) in enumerate(queries):
            column = self.column[word]
            frequent[i, column[column >= 0]] = weight[column >= 0]
        known = frequent @ self.full
        return [self._nearest(w[self.column[w] < 0], x[self.column[w] < 0], c, k) for (w, x), c in zip(queries, known)]

    def _nearest(self, word: np.ndarray, weight: np.ndarray, cosine: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors by ``cosine``, which has the frequent words' part, and the other words."""
        parts = cosine.reshape(-1, self.block)
        bound, top = weight @ self.most[word] + parts.max(1), np.zeros(k)
        read = np.zeros(len(parts), bool)
        for b in np.argsort(-bound, kind="stable").tolist():
            if bound[b] * (1 + 1e-6) < top[0] or bound[b] <= 0:
                break
            at = word * len(parts) + b
            low, size = self.bounds[at], self.bounds[at + 1] - self.bounds[at]
            some = size > 0
            low, size = low[some], size[some]
            entry = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
            parts[b] += np.bincount(self.vector[entry] - b * self.block, np.repeat(weight[some], size) * self.weight[entry], self.block)
            read[b] = True
            top = np.partition(np.concatenate([top, parts[b]]), -k)[-k:]
        rows = np.flatnonzero((cosine >= top[0]) & (cosine > 0) & np.repeat(read, self.block))
        rows = rows[np.lexsort((rows, -cosine[rows]))][:k]
        return rows, cosine[rows]


def fit_curve(share: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through weighted 0 and 1 labels (Platt scaling)."""
    positive, negative = weight[toxic == 1].sum(), weight[toxic == 0].sum()
    target = np.where(toxic == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x, at = np.stack([share, np.ones(len(share))]), np.array([0.0, math.log((positive + 1) / (negative + 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        slope = x @ (weight * (p - target)) + 1e-3 * at
        at = at - np.linalg.solve((x * (weight * p * (1 - p))) @ x.T + 1e-3 * np.eye(2), slope)
    return float(max(at[0], 0)), float(at[1])


class Model:
    """Labelled examples, searched by cosine, and the curve that turns votes into probabilities."""

    def __init__(self, words: list[bytes], weights: np.ndarray, examples: list[tuple[int, int]], index: BlockMaxIndex | None):
        self.words = {w: i for i, w in enumerate(words)}
        self.weights = np.append(weights, 0)
        self.examples, self.index = examples, index
        self.slope, self.offset, self.usual = 0.0, -30.0, 0.0

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Words of a text and their weights, of length one together."""
        counts = Counter(plain_words(text))
        word = np.array([self.words.get(w, -1) for w in counts], np.int64)
        weight = (1 + np.log(np.fromiter(counts.values(), np.float64, len(counts)))) * self.weights[word] * (word >= 0)
        return word[weight > 0], weight[weight > 0] / (np.sqrt((weight**2).sum()) or 1)

    def votes(self, texts: list[bytes], themselves: list[int | None] | None = None) -> Iterator[tuple[float, list[dict[str, float]]]]:
        """Toxic share of the nearest examples' votes for each text, and these examples.

        Examples that are in ``themselves`` have no vote on their own text.
        """
        for at in range(0, len(texts), QUERIES):
            part = texts[at : at + QUERIES]
            own = themselves[at : at + QUERIES] if themselves else [None] * len(part)
            if self.index is None:
                yield from [(self.usual, [])] * len(part)
                continue
            found = self.index.nearest([self.vector(t) for t in part], NEAREST + (themselves is not None))
            for itself, (near, cosine) in zip(own, found):
                others = [(*self.examples[i], c) for i, c in zip(near.tolist(), cosine.tolist())]
                others = [e for e in others if themselves is None or e[0] != itself][:NEAREST]
                evidence = [{"doc_id": i, "cosine": c, "toxic": toxic} for i, toxic, c in others]
                share = sum(c * toxic for _, toxic, c in others) / sum(c for *_, c in others) if others else self.usual
                yield share, evidence

    def scores(self, texts: list[bytes]) -> list[tuple[float, list[dict[str, float]]]]:
        """Probability that each text is toxic, and its nearest examples."""
        curve = lambda share: 1 / (1 + math.exp(-min(max(self.slope * share + self.offset, -30), 30)))
        return [(curve(share), evidence) for share, evidence in self.votes(texts)]


def _count(batches: Iterator[pa.RecordBatch], wanted: set[bytes]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word is; the empty one stands for all texts."""
    seen = Counter({b"": 0})
    for _, texts in text_parts(batches):
        for text in texts:
            seen.update(wanted.intersection(plain_words(text)))
            seen[b""] += 1
    yield pa.record_batch([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each example and how often it has them; an example without words has an empty one."""
    for part, texts in text_parts(batches):
        counts = [Counter(plain_words(text)) or {b"": 1} for text in texts]
        row = pa.array([i for i, c in enumerate(counts) for _ in c], pa.int64())
        columns = [*part.select(["doc_id", "toxic"]).take(row).columns, pa.array([w for c in counts for w in c], pa.binary()),
                   pa.array([n for c in counts for n in c.values()], pa.int64())]
        yield pa.record_batch(columns, ["doc_id", "toxic", "word", "n"])


def _shares(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for part, texts in text_parts(batches):
        shares = [share for share, _ in model.votes(texts, part.column("doc_id").to_pylist())]
        yield pa.record_batch([pa.array(shares, pa.float64()), part.column("toxic")], ["share", "toxic"])


def learn(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> Model:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic: 0 or 1).

    At most ``most_examples`` toxic and as many clean rows are used, drawn by a hash of their ids;
    scores are as likely as the labels' shares make them.  Equal texts count once, as toxic if one of them is.
    """
    checkpoint_root(docs.sparkSession)
    labels = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    labels = labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic")).checkpoint()
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    one_kind = lambda toxic: labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    examples = (
        # The limits bound what is broadcast.
        texts.join(F.broadcast(one_kind(0).union(one_kind(1))), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .checkpoint()
    )
    # Words of at most twice ``most_examples`` texts.
    table = examples.mapInArrow(_entries, "doc_id bigint, toxic int, word binary, n bigint").toArrow()
    entries = table.to_pandas().sort_values(["toxic", "doc_id", "word"])
    rows = entries[["doc_id", "toxic"]].drop_duplicates()
    if not rows["toxic"].any():
        return Model([], np.zeros(0), [], None)
    ids = {doc_id: i for i, doc_id in enumerate(rows["doc_id"])}
    entries = entries[entries["word"] != b""]
    word, words = entries["word"].factorize()
    words = list(words)
    counted = texts.select("text").mapInArrow(lambda batches, w=set(words): _count(batches, w), "word binary, n bigint")
    counts = counted.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    frequency = dict(zip(counts.column("word").to_pylist(), counts.column("n").to_pylist()))
    every = frequency[b""]
    toxic = entries["toxic"].to_numpy()
    with_word = [np.bincount(word[toxic == kind], minlength=len(words)) for kind in (0, 1)]
    sizes = [int((rows["toxic"] == kind).sum()) for kind in (0, 1)]
    share = [PRIOR * size / sum(sizes) for size in sizes]
    clean, bad = ((k + s) / (size + 2 * s) if s else np.ones(len(words)) for k, s, size in zip(with_word, share, sizes))
    weights = (1 + np.log(every / np.array([frequency[w] for w in words]))) * np.abs(np.log(bad / clean))
    vector = np.array([ids[i] for i in entries["doc_id"]], np.int64)
    raw = (1 + np.log(entries["n"].to_numpy())) * weights[word]
    length = np.sqrt(np.bincount(vector, raw**2, len(ids)))
    some = raw > 0
    index = BlockMaxIndex(vector[some], word[some], raw[some] / length[vector[some]], len(ids), len(words))
    model = Model(words, weights, list(rows.itertuples(index=False, name=None)), index)
    model.usual = totals.get(1, 0) / sum(totals.values())
    votes = examples.mapInArrow(lambda batches: _shares(batches, model), "share double, toxic int").toArrow()
    kinds = votes.column("toxic").to_numpy()
    # Each kind weighs as much as it has labelled rows.
    weight = np.array([totals.get(kind, 0) / max(size, 1) for kind, size in enumerate(sizes)])
    model.slope, model.offset = fit_curve(votes.column("share").to_numpy(), kinds, weight[kinds])
    return model


def _scored(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    near = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))
    for part, texts in text_parts(batches):
        rows = model.scores(texts)
        columns = [part.column("doc_id"), pa.array([s for s, _ in rows], pa.float64()), pa.array([e for _, e in rows], near)]
        yield pa.record_batch(columns, ["doc_id", "score", "evidence"])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, evidence) for each row of ``docs`` (doc_id, text).

    ``score`` is the probability that the text is toxic; ``evidence`` has the nearest examples
    (doc_id, cosine, toxic), nearest first.  Texts of any length are compared as a whole.  Null
    and empty texts, and those without a word of any example, get the labels' usual share as
    their vote; without toxic labels, all scores are near 0.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(
        lambda batches: _scored(batches, model), "doc_id bigint, score double, evidence array<struct<doc_id:bigint,cosine:double,toxic:int>>"
    )
