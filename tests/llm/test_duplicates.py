"""Exact and near duplicates, against comparisons of all pairs."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash

from earshot.llm.components import components
from earshot.llm.exact_dedup import combine, exact_duplicates, fingerprint
from earshot.llm.simhash import near_duplicates, near_links, simhash


def classes(nodes, pairs):
    """Smallest member of each node's class, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


ODD_TEXTS = [None, "", "  ", "A", "a", "Á", "á", "x" * 200_000, "X" * 200_000, "\0", "\0\0", "a b", "a  b", None]


def test_fingerprints_combine():
    rng = random.Random(5)
    for _ in range(50):
        a, b = rng.randbytes(rng.randrange(300)), rng.randbytes(rng.randrange(300))
        assert fingerprint(a + b) == combine(fingerprint(a), fingerprint(b), len(b)) == fingerprint(a + b, size=7)


@pytest.mark.parametrize("modulus", [(1 << 127) - 1, 3])
def test_exact_duplicates(spark, modulus):
    """The small modulus gives different texts equal fingerprints."""
    rows = list(enumerate(ODD_TEXTS)) + [(100 + i, f"Text {i % 9}") for i in range(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, print int").repartition(4)
    lower = {i: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for i, t in rows}
    found = {r.doc_id: r for r in exact_duplicates(docs, modulus).collect()}
    assert len(found) == len(rows)
    for i, text in lower.items():
        group = [j for j, other in lower.items() if other == text]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(group), len(group), i == max(group))
        assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_without_ids_and_empty(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (1, "b"), (1, "b")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.kept, r.group_size) for r in exact_duplicates(docs).collect()) == [
        (0, False, 3), (0, True, 1), (1, True, 3), (1, True, 3),
    ]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_simhash_by_its_definition():
    text = "One two  THREE four\nfive é one two three"
    words = text.replace("\n", " ").lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = [sum(h >> b & 1 for h in hashes) * 2 > len(hashes) for b in range(64)]
    assert simhash(text.encode()) == sum(1 << b for b in range(64) if bits[b])
    assert simhash(b" ") == 0
    assert simhash(b"Two words") == xxhash.xxh64_intdigest(b"two words", 42)


@pytest.mark.parametrize("block", [2048, 3])
def test_links_connect_what_differs_in_two_bits(spark, block):
    """Invented fingerprints: random ones, and neighbourhoods that crowd an anchor."""
    rng = random.Random(block)
    prints = {rng.getrandbits(64) for _ in range(100)} | {0, (1 << 64) - 1}
    for start in [0, *list(prints)[:20]]:
        for _ in range(12):
            start ^= 1 << rng.randrange(64) | 1 << rng.randrange(64) | (rng.random() < 0.3) << rng.randrange(64)
            prints.add(start)
    pairs = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(p,) for p in signed], "print bigint").repartition(3)
    found = [(r.a % 2**64, r.b % 2**64) for r in near_links(frame, block=block).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in found)
    assert classes(prints, found) == classes(prints, pairs)


def test_near_duplicates(spark):
    rng = random.Random(9)
    base = [f"w{rng.randrange(500)}" for _ in range(400)]
    rows = list(enumerate(ODD_TEXTS))
    for i in range(40):
        words = list(base)
        words[rng.randrange(400)] = f"changed{i}"
        rows.append((50 + i, " ".join(words)))
        rows.append((150 + i, " ".join(rng.choices(base, k=40))))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    prints = {i: simhash((t or "").encode()) for i, t in rows}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    label = classes(prints, pairs)
    assert found == {i: (f"{prints[i]:016x}", label[i]) for i in prints}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(50)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)] + [(7, 7)]
    nodes = {n for link in links for n in link}
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    label = classes(nodes, links)
    assert roots.keys() == nodes
    assert len({(label[n], roots[n]) for n in nodes}) == len(set(label.values())) == len(set(roots.values()))
