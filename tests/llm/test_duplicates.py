"""Exact and near duplicates against brute force, with nulls, repeats and clashing columns."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from tillroll.llm import common, exact_dedup, simhash
from tillroll.llm.components import connected_components

SCHEMA = "doc_id long, text string, digest string, row int, fingerprint double"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, spacing variants, nulls, repeated rows and a long one."""
    chance = random.Random(5)
    word = lambda: "".join(chance.choices("abcdé", k=5))
    texts = [" ".join(word() for _ in range(60)) for _ in range(40)]
    near = [t + " " + word() for t in texts[:15]]
    spaced = [t.replace(" ", "\n\t", 3) for t in texts[:10]]
    odd = [None, "", " \x0b\x0c", "one", "ONE", "one two", "x " * 30_000]
    found = [*texts, *texts[:20], *near, *spaced, *odd]
    rows = [(i, t, "clash", 1, 0.5) for i, t in enumerate(found)]
    return [*rows, rows[3], (None, texts[0], None, None, None), (3, "another text under a known id", None, 0, None)]


def test_the_trie_splits_edges_and_counts_copies():
    trie = exact_dedup.PatriciaTrie()
    keys = [b"", b"roman", b"romance", b"rom", b"romance", b"x", b"roman"]
    for i, key in enumerate(keys):
        trie.insert(key, (-i,), i)
    assert sorted(trie.owners()) == [(0, 1), (3, 1), (4, 2), (5, 1), (6, 2)]


@pytest.mark.parametrize("batch_bytes", [1500, 8 << 20])
def test_exact_groups_match_brute_force(spark, rows, monkeypatch, batch_bytes):
    monkeypatch.setattr(common, "BATCH_BYTES", batch_bytes)
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    found = exact_dedup.duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    by_digest = {hashlib.sha256(k.encode()).hexdigest(): min(g)[2] for k, g in groups.items()}
    sizes = {hashlib.sha256(k.encode()).hexdigest(): len(g) for k, g in groups.items()}
    assert all(r.keep_id == by_digest[r.text_sha256] and r.group_size == sizes[r.text_sha256] for r in found)
    assert sorted(r.text_sha256 for r in found if r.kept) == sorted(by_digest)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(by_digest.values())


def plain_fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups_match_brute_force(spark, rows):
    prints = [plain_fingerprint(t) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for _ in range(len(rows)):
        before = group[:]
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
        if group == before:
            break
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in group}
    expected = sorted((str(r[0]), f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = simhash.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in found) == expected
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(least.values())


def test_shard_search_finds_every_link():
    chance = np.random.default_rng(1)
    base = chance.integers(0, 1 << 63, 30, dtype=np.uint64)
    flips = np.uint64(1) << chance.integers(0, 64, (30, 40), dtype=np.uint64)
    bits = np.unique(np.bitwise_xor.accumulate(np.c_[base, flips], axis=1).ravel())
    shard = np.sort(chance.integers(0, 3, len(bits)))
    root = simhash.shard_links(shard, bits, visits=500)
    near = (np.bitwise_count(bits[:, None] ^ bits[None]) <= 3) & (shard[:, None] == shard[None])
    expected = np.arange(len(bits))
    while not np.array_equal(expected, now := np.where(near, expected[None], len(bits)).min(axis=1)):
        expected = now
    assert np.array_equal(root, expected)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    edges = spark.createDataFrame([*chain, (7, 1), (7, 2), (7, 1), (9, 9), (None, 5)], "a long, b long")
    found = dict(map(tuple, connected_components(edges).collect()))
    assert found == {**{i: 100 for i in range(100, 141)}, 7: 1, 1: 1, 2: 1, 9: 9}


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.duplicate_groups(docs).count() == 0 == simhash.near_duplicates(docs).count()
    assert exact_dedup.drop_duplicates(docs).count() == 0 == simhash.one_per_group(docs).count()
