"""Spelling variants of a vocabulary: words one letter apart, found in suffix-rank intervals.

An FM-index holds the words between delimiters.  Of two words that differ by one letter, one
half agrees: a search matches that half exactly from its end of the word and goes on across the
other half, with one letter wrong, missing or added.  Searches from the front read an index of the
words, searches from the back one of the reversed words, the two directions of one bidirectional
index.  As each search starts at a delimiter, it never has to turn.

The vocabulary is cut into blocks of consecutive words, so that no task holds more than one
block's index.  A search visits the blocks that hold words with its exact half, mostly one.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.words import text_parts
from earshot.storage import checkpoint_root

BLOCK_WORDS = 1 << 15
HELD_WORDS = 1 << 18

LETTERS = bytes(b if 97 <= b <= 122 or b >= 0xC0 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
"""Latin-1 characters as letters (A to Z in lower case), all others as blanks."""


def spaced_letters(text: str) -> bytes:
    """One byte for each character: runs of Latin letters stay, anything else is a blank."""
    return text.encode("latin-1", "replace").translate(LETTERS)


class LetterIndex:
    """Suffix-rank intervals over distinct words, which grow by one letter towards the words' ends.

    The interval of all delimiters stands for "nothing matched yet".  An interval that was grown
    by the delimiter 0 has the numbers of the words in ``self.words`` that match as a whole.
    """

    def __init__(self, words: list[bytes]):
        # Reversed, so that an index that grows leftwards reads them from the front.
        backwards = sorted(w[::-1] for w in words)
        self.words = [w[::-1] for w in backwards]
        text = np.frombuffer(b"\0".join([b"", *backwards, b""]), np.uint8)
        size = self.size = len(text)
        # Each delimiter is a letter of its own, so that suffixes differ within one word's length.
        rank = np.where(text == 0, np.cumsum(text == 0) - 1, len(words) + 1 + text.astype(np.int64))
        ahead = 1
        while True:
            later = np.zeros(size, np.int64)
            later[:-ahead] = rank[ahead:] + 1
            key = rank * (max(size, int(rank.max())) + 2) + later
            order = np.argsort(key)
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(np.concatenate([[False], np.diff(key[order]) != 0]))
            if rank[order[-1]] == size - 1:
                break
            ahead *= 2
        # The letter before each suffix; none stands before the whole text.
        self.before = np.where(order > 0, text[order - 1], 1).astype(np.int64)
        self.places = np.sort(self.before * size + np.arange(size))
        same = np.argsort(self.before, kind="stable")
        self.previous = np.full(size, -1)
        again = self.before[same[1:]] == self.before[same[:-1]]
        self.previous[same[1:][again]] = same[:-1][again]
        self.alphabet = np.unique(text[text > 0]).astype(np.int64)

    def grow(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = letter * self.size
        return np.searchsorted(self.places, first + low), np.searchsorted(self.places, first + high)

    def letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter) for all letters by which each interval can grow, and for wide ones some others."""
        width = high - low
        narrow, wide = np.flatnonzero(width <= len(self.alphabet)), np.flatnonzero(width > len(self.alphabet))
        width = width[narrow]
        of = np.repeat(narrow, width)
        row = np.arange(len(of)) - np.repeat(np.cumsum(width) - width, width) + low[of]
        new = (self.previous[row] < low[of]) & (self.before[row] > 1)
        return (
            np.concatenate([of[new], np.repeat(wide, len(self.alphabet))]),
            np.concatenate([self.before[row[new]], np.tile(self.alphabet, len(wide))]),
        )

    def near(self, words: list[bytes], exact: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """(number in ``words``, number in ``self.words``) of all pairs one letter apart behind the first ``exact`` letters."""
        text = np.frombuffer(b"\0".join([*words, b""]), np.uint8).astype(np.int64)
        length = np.array([len(w) for w in words])
        start, exact = np.cumsum(length + 1) - length - 1, np.array(exact)
        # Searches without an error yet, and those with one, as rows of word, letters read, low and high.
        word = np.arange(len(words))
        low, high = np.zeros(len(words), np.int64), np.full(len(words), len(self.words) + 1)
        late, found, at = np.zeros((4, 0), np.int64), [], 0
        while len(word) or late.size:
            may = np.flatnonzero(at >= exact[word])
            of, letter = self.letters(low[may], high[may])
            of = may[of]
            grown = self.grow(low[of], high[of], letter)
            inside, left = letter != text[start[word[of]] + at], at < length[word[of]]
            missing = may[at < length[word[may]]]
            new = [
                np.stack([word[of], np.full(len(of), at), *grown]),
                np.stack([word[of], np.full(len(of), at + 1), *grown])[:, inside & left],
                np.stack([word[missing], np.full(len(missing), at + 1), low[missing], high[missing]]),
            ]
            late = np.concatenate([late, *new], 1)
            late = late[:, late[2] < late[3]]
            # All searches that have read up to here read on; those one letter ahead wait.
            now = late[1] == at
            w, _, a, b = late[:, now]
            letter = text[start[w] + at]
            a, b = self.grow(a, b, letter)
            whole = (letter == 0) & (a < b)
            found.append(np.stack([w[whole], a[whole]]))
            going = (letter > 0) & (a < b)
            late = np.concatenate([late[:, ~now], np.stack([w, np.full(len(w), at + 1), a, b])[:, going]], 1)
            letter = text[start[word] + at]
            low, high = self.grow(low, high, letter)
            on = (letter > 0) & (low < high)
            word, low, high, at = word[on], low[on], high[on], at + 1
        pairs = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *found], 1), axis=1)
        return pairs[0], pairs[1]


def _count(batches: Iterator[pa.RecordBatch], least_letters: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    batch = lambda: pa.record_batch(
        [pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
    )
    for _, texts in text_parts(batches):
        for word, n in Counter(spaced_letters(b" ".join(texts).decode("utf-8", "replace")).split()).items():
            if len(word) >= least_letters:
                counts[word] += n
        if len(counts) > HELD_WORDS:
            yield batch()
            counts.clear()
    yield batch()


def vocabulary(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) of the runs of Latin letters in ``docs`` (text), A to Z in lower case."""
    counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _count(batches, least_letters), "word string, n bigint"
    )
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _half(key: str, backwards: bool) -> int:
    """How many letters at the front of a key its search matches exactly."""
    return len(key) - len(key) // 2 if backwards else len(key) // 2


def _searches(batches: Iterator[pa.RecordBatch], starts: list[tuple[bool, str]]) -> Iterator[pa.RecordBatch]:
    """Each key as an entry of its own block, and as a search in every block that can hold a match."""
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            backwards, key = r["backwards"], r["key"]
            out.append((r["block"], False, backwards, key, r["n"]))
            half = key[: _half(key, backwards)]
            first = max(bisect_left(starts, (backwards, half)) - 1, 0)
            last = bisect_right(starts, (backwards, half + "Ā")) - 1
            out += [(block, True, backwards, key, r["n"]) for block in range(first, last + 1)]
        columns = zip(*out) if out else [[]] * 5
        kinds = [pa.int32(), pa.bool_(), pa.bool_(), pa.string(), pa.int64()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "search", "backwards", "key", "n"])


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of the searches, block after block; a block's entries come before its searches."""
    block, entries, index, counts = None, {}, None, None
    for batch in batches:
        rows = batch.to_pydict()
        bounds = [i for i in range(1, len(batch)) if (rows["block"][i], rows["search"][i]) != (rows["block"][i - 1], rows["search"][i - 1])]
        for a, b in zip([0, *bounds], [*bounds, len(batch)]):
            if a == b:
                continue
            if rows["block"][a] != block:
                block, entries, index = rows["block"][a], {}, None
            keys = [k.encode("latin-1") for k in rows["key"][a:b]]
            if not rows["search"][a]:
                backwards = rows["backwards"][a:b]
                entries.update(zip(zip(backwards, keys), rows["n"][a:b]))
                continue
            if not entries:
                continue
            if index is None:
                index = {d: LetterIndex([k for e, k in entries if e == d]) for d in {e for e, _ in entries}}
                counts = {d: [entries[d, w] for w in i.words] for d, i in index.items()}
            for d, one in index.items():
                mine = [k for k, e in zip(keys, rows["backwards"][a:b]) if e == d]
                best: dict[bytes, tuple[int, int, bytes]] = {}
                for q, t in zip(*(p.tolist() for p in one.near(mine, [_half(k, d) for k in mine]))) if mine else ():
                    word, near = (mine[q][::-1], one.words[t][::-1]) if d else (mine[q], one.words[t])
                    # Words that share the first half are found from the front.
                    if not d or not near.startswith(word[: len(word) // 2]):
                        n, least, name = best.get(word, (0, 0, b""))
                        best[word] = (n + 1, *min((least, name), (-counts[d][t], near)))
                words = [w.decode("latin-1") for w in best]
                n_near, least, near = zip(*best.values()) if best else ([], [], [])
                yield pa.record_batch(
                    [pa.array(words, pa.string()), pa.array(n_near, pa.int64()), pa.array([-x for x in least], pa.int64()),
                     pa.array([w.decode("latin-1") for w in near], pa.string())],
                    ["word", "n_near", "form_n", "form"],
                )


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, n_near, form_n, form): near words of each of ``words`` (word, n), and the commonest of them.

    Two words are near if they differ by one inserted, deleted or replaced letter.  Words without
    a near one have no row; of equally common ones, the first in code-point order is taken.
    """
    checkpoint_root(words.sparkSession)
    keys = words.select(F.lit(False).alias("backwards"), F.col("word").alias("key"), "n").union(
        words.select(F.lit(True), F.reverse("word"), "n")
    )
    blocks = -(-keys.count() // block_words) or 1
    cut = keys.repartitionByRange(blocks, "backwards", "key").withColumn("block", F.spark_partition_id()).checkpoint()
    # One row for each block.
    first = cut.groupBy("block").agg(F.min(F.struct("backwards", "key")).alias("first")).collect()
    starts = sorted((tuple(r["first"]), r["block"]) for r in first)
    number = {block: i for i, (_, block) in enumerate(starts)}
    renamed = F.create_map(*[F.lit(x) for pair in number.items() for x in pair])[F.col("block")] if number else F.col("block")
    found = (
        cut.withColumn("block", renamed)
        .mapInArrow(
            lambda batches: _searches(batches, [s for s, _ in starts]),
            "block int, search boolean, backwards boolean, key string, n bigint",
        )
        .repartition(blocks, "block")
        .sortWithinPartitions("block", "search")
        .mapInArrow(_found, "word string, n_near bigint, form_n bigint, form string")
    )
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form"
    )


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Words of ``docs`` (text) grouped under their commonest spelling: word, form, root, n, n_near, form_n.

    ``n`` is how often the word occurs and ``n_near`` how many words are one letter apart.
    ``form`` is the commonest of those if it occurs at least ``ratio`` times as often (``form_n``),
    else null; ``root`` is where following the forms ends, the word itself if it has none.  Words
    are runs of Latin letters of any length; null and empty texts have none.
    """
    words = vocabulary(docs, least_letters, least_count)
    checkpoint_root(docs.sparkSession)
    words = words.checkpoint()
    near = near_words(words).join(words, "word", "right")
    known = F.col("form_n") >= ratio * F.col("n")
    forms = near.select(
        "word", F.when(known, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Counts grow by the ratio with each step, so that chains are short; each round halves them.
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = further.select("word", "root")
        if further.where("next IS NOT NULL").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
