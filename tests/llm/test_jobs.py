"""Jobs over whole tables, against plain versions of what they return, on tables with nulls and repeated rows."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from earshot.llm import jobs


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()]


def lower(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicate_documents(spark, data_root, documents):
    groups = defaultdict(list)
    for i, text in documents:
        groups[lower(text)].append(i)
    want = {(i, max(g), len(g), i == max(g), digest(text)) for text, g in groups.items() for i in g}
    assert {tuple(r) for r in jobs.exact_duplicate_documents(spark, f"{data_root}/odd").collect()} == want


def test_repeated_lines(spark, data_root, documents):
    key = lambda line: lower(line.strip(" \t\n\r\x0b\x0c"))
    holders = defaultdict(set)
    for i, text in documents:
        for line in text.split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, k: len(k) >= 20 and len(holders[k]) >= 3 and i != max(holders[k])
    want = []
    for i, text in documents:
        lines = text.split("\n")
        kept = [line for line in lines if not gone(i, key(line))]
        want.append((i, len(lines), len(lines) - len(kept), digest("\n".join(kept))))
    assert sorted(map(tuple, jobs.repeated_lines(spark, f"{data_root}/odd").collect())) == sorted(want)


def test_clustered_embeddings(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()
    usable = lambda v: v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)
    rows = [(r.vec_id, np.floor(256 * np.array(r.embedding, np.float64)).astype(np.int64)) for r in rows if usable(r.embedding)]
    centroids = np.array([v for _, v in sorted(rows, key=lambda r: digest(f"2:{r[0]}"))[:40]])
    vectors = np.array([v for _, v in rows])
    for step in range(6):
        gaps = ((vectors[:, None] - centroids) ** 2).sum(2)
        nearest, gap = gaps.argmin(1), gaps.min(1)
        for c in set(nearest.tolist()) if step < 5 else ():
            centroids[c] = vectors[nearest == c].sum(0) // (nearest == c).sum()
    marks = [digest(",".join(map(str, c))) for c in centroids.tolist()]
    want = {(i, int(c), int(d), int(gap[nearest == c].sum()), int(gap.sum()), marks[c]) for (i, _), c, d in zip(rows, nearest, gap)}
    assert {tuple(r) for r in jobs.clustered_embeddings(spark, f"{data_root}/odd").collect()} == want


def test_toxic_documents(spark, data_root, documents):
    found = jobs.toxic_documents(spark, f"{data_root}/odd").collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in documents)
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
        assert not any(zlib.crc32(str(e.doc_id).encode()) % 5 == 0 for e in r.evidence)
