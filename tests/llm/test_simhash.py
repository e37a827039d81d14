"""Fingerprints and groups against a plain search over all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from sample_rows import documents
from tidelog.operators.components import connected_components
from tidelog.llm.simhash import fingerprint, fingerprint_links, near_duplicates, tree_links


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("text", [None, "", "  ", "One", "two Words", "É is not é but A is a", "a b c a b c a b c d " * 50])
def test_fingerprint_votes(text):
    assert fingerprint(text) == plain_fingerprint(text)


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = " ".join(f"w{i % 977}" for i in range(5000))
    whole = fingerprint(text)
    monkeypatch.setattr("tidelog.llm.simhash._BLOCK", 100)
    assert fingerprint(text) == whole == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(120)) for _ in range(12)]
    texts = [None, "", None] + base + base[:4] + [b.replace("a", "x", 1) for b in base] + [b + " end" for b in base[:6]]
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == dict(enumerate(prints))
    assert {i: r.component_id for i, r in got.items()} == groups(range(len(texts)), links)


def test_crowded_shards_are_searched_in_parts(spark):
    rng = random.Random(2)
    near = {sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(150)} | {rng.getrandbits(63) for _ in range(50)}
    df = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in near], "fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in fingerprint_links(df, 3, tree_size=20).collect()]
    wanted = groups(near, [(a, b) for a, b in combinations(near, 2) if (a ^ b).bit_count() <= 3])
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    assert len(set(groups(near, links).values())) == len(set(wanted.values()))


def test_tree_links_are_a_spanning_forest():
    prints = np.array([0, 1, 3, 2**40, 2**40 + 7, 2**63], dtype=np.uint64)
    links = tree_links(prints, 2)
    assert len(links) == len(prints) - len(set(groups(prints.tolist(), [(a, b) for a, b in combinations(prints.tolist(), 2) if (a ^ b).bit_count() <= 2]).values()))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 120)} | {200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_no_documents(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
