"""Words of whole texts as numpy arrays: positions and 64-bit hashes, many documents at a time.

All arithmetic is modulo 2**64.  Hashes depend on the bytes alone, so every task of
every run gives a word, or a sequence of words, the same value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
PIECE_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C17
_PRIMES = (0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F)

BLANKS = np.zeros(256, bool)
BLANKS[[32, *range(9, 14)]] = True
"""Bytes that end a word made of anything but ASCII white space."""

NOT_ALNUM = np.ones(256, bool)
NOT_ALNUM[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False
"""Bytes that end a word made of lower-case ASCII letters, digits and non-ASCII characters."""

_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd base, and of its inverse."""
    have = _POWERS.get(base)
    if have is None or len(have[0]) <= n:
        size = 1 << (n + 1).bit_length()
        inverse = pow(base, -1, 1 << 64)
        have = tuple(
            np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, b, np.uint64))]) for b in (base, inverse)
        )
        _POWERS[base] = have
    return have


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, lane: int = 0) -> np.ndarray:
    """Hash of each ``values[start:end]``; equal sequences get equal hashes wherever they stand."""
    base = _PRIMES[lane]
    up, down = _powers(base, len(values))
    total = np.concatenate([[np.uint64(0)], np.cumsum(values * up[: len(values)])])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Words:
    """The words of several texts, in order.

    ``hash``, ``start`` and ``end`` (byte positions in ``data``) have an entry for each word,
    ``first`` the index of each text's first word, with the number of words at the end.
    """

    def __init__(self, texts: list[bytes], breaks: np.ndarray):
        self.data = b" ".join([b"", *texts, b""])
        raw = np.frombuffer(self.data, np.uint8)
        starts, ends, hashes, at = [], [], [], 0
        while at < len(raw) - 1:
            # A piece ends at a separator, so that no word is cut.
            to = min(at + PIECE_BYTES, len(raw) - 1)
            while not breaks[raw[to]]:
                to += 1
            piece = raw[at : to + 1]
            inside = ~breaks[piece]
            edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
            starts.append(edge[::2] + at)
            ends.append(edge[1::2] + at)
            hashes.append(range_hashes(_BYTE_CODES[piece], edge[::2], edge[1::2]))
            at = to
        none = np.zeros(0, np.int64)
        self.start = np.concatenate([none, *starts])
        self.end = np.concatenate([none, *ends])
        self.hash = np.concatenate([none.astype(np.uint64), *hashes])
        offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.first = np.searchsorted(self.start, offsets)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.hash)


_NORMAL = bytes(32 if NOT_ALNUM[b] else b for b in bytes(range(256)).lower())


def plain_words(text: bytes) -> list[bytes]:
    """Words of lower-case ASCII letters, digits and non-ASCII characters."""
    return text.translate(_NORMAL).split()


def text_parts(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows with about ``SLICE_BYTES`` of text at a time, and their texts; null counts as empty.

    A longer text stands alone.  Only one part's texts are in memory beside Spark's own batch.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.binary())
        begin = size = 0
        for end, length in enumerate([*pc.binary_length(texts).to_pylist(), SLICE_BYTES]):
            length = length or 0
            if end > begin and size + length > SLICE_BYTES or end == len(texts) > begin:
                yield batch.slice(begin, end - begin), [t or b"" for t in texts.slice(begin, end - begin).to_pylist()]
                begin, size = end, 0
            size += length
