"""Source divergence against brute force in whole numbers, and the perfect hashes it counts with."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm.divergence import PerfectHash, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term int, count int, value int"


def brute_force(docs) -> set[tuple]:
    found, seen, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in docs:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found[lang, source].update(words)
        seen[lang].update(set(words))
        groups.add((lang, source))
    out = set()

    def ranked(group, part, rows, most):
        rows = sorted(rows, key=lambda r: (-r[1], r[0].encode()))[:most]
        out.update((*group, part, item, value, rank) for rank, (item, value) in enumerate(rows, 1))

    for lang, source in groups:
        kept = [w for w, n in seen[lang].items() if n >= 3]
        whole = sum((c for g, c in found.items() if g[0] == lang), Counter())

        def share(counts):
            total = sum(counts[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (counts[w] + 1) // total for w in kept}

        p, q = share(found[lang, source]), share(whole)
        distance = lambda a, b: (a - b) ** 2 // b
        others = {s: share(found[lang, s]) for g, s in groups if g == lang and s != source}
        ranked((lang, source), "pair", [(s, sum(distance(p[w], o[w]) for w in kept)) for s, o in others.items()], None)
        telling = [(w, distance(p[w], q[w])) for w in kept if found[lang, source][w] and p[w] > q[w]]
        ranked((lang, source), "term", telling, 200)
    return out


@pytest.fixture(scope="module")
def docs():
    """Made-up documents of six sources, with nulls, odd letters, repeats and a source without terms."""
    chance = random.Random(1)
    words = ["".join(chance.choices("abcdeÉé字Z", k=chance.randint(1, 3))) for _ in range(900)]
    rows = []
    for i in range(150):
        source = chance.choice(["a", "a", "a", "b", "é", None])
        some = chance.choices(words[: 700 if source == "a" else 900], k=chance.randint(0, 120))
        rows.append((i, chance.choice([" ", "-", "\x00", "3"]).join(some), chance.choice(["en", "de", None]), source, 0, 0, 0))
    rows += [rows[0], (500, None, "en", "silent", 0, 0, 0), (501, "only once", "xx", "s", 0, 0, 0), (502, "", "xx", "t", 0, 0, 0)]
    return rows


@pytest.mark.parametrize(("room", "shard"), [(2_000_000, 250_000), (300, 50), (0, 10)])
def test_counts_and_distances_match_brute_force(spark, docs, room, shard):
    found = source_divergence(spark.createDataFrame(docs, SCHEMA).repartition(4), room=room, shard=shard).collect()
    expected = brute_force(docs)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 64, 5000])
def test_every_key_has_its_own_slot_and_others_have_none(n):
    keys = [f"key{i}é".encode() for i in range(n)]
    made = PerfectHash(pa.array(keys, pa.binary()))
    slots = made.slots(np.array([*keys, None], dtype=object)[:-1])
    assert sorted(slots) == list(range(n)) and [made.keys[i].as_py() for i in slots] == keys
    assert (made.slots(np.array([b"other", b"", b"key"], dtype=object)) == -1).all()
