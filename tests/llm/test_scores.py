"""Learned scores: exact statistics against plain Python, and accuracy on documents held out."""

from __future__ import annotations

import itertools
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import hmm, importance, queries, toxicity


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def auc(good: np.ndarray, bad: np.ndarray) -> float:
    return float((good[:, None] > bad[None]).mean() + (good[:, None] == bad[None]).mean() / 2)


def test_forward_recursion_sums_over_all_paths():
    chance = np.random.default_rng(3)
    part = lambda *shape: chance.dirichlet(np.ones(shape[-1]), shape[:-1]).astype(np.float32)
    first, step, emit = part(3), part(3, 3), part(3, 4).T
    texts = [np.array([2, 0, 3]), np.array([1]), np.array([0, 0, 1, 2])]
    model = hmm.Hmm(first, step, emit)
    expected = []
    for text in texts:
        total = 0.0
        for path in itertools.product(range(3), repeat=len(text)):
            p = first[path[0]] * emit[text[0], path[0]]
            for a, b, symbol in zip(path, path[1:], text[1:]):
                p *= step[a, b] * emit[symbol, b]
            total += p
        expected.append(math.log(total))
    lanes = hmm.Lanes(texts)
    assert lanes.forward(model)[0] == pytest.approx(expected, abs=1e-4)
    begun, steps, emitted = lanes.expected(model)
    assert begun.sum() == pytest.approx(3, abs=1e-4) and steps.sum() == pytest.approx(5, abs=1e-4)
    assert emitted.sum(axis=1) == pytest.approx(np.bincount(np.concatenate(texts), minlength=4), abs=1e-4)


def test_language_scores(spark, monkeypatch):
    monkeypatch.setattr(hmm, "SYMBOLS", 20)
    monkeypatch.setattr(hmm, "LISTED", 30)
    chance = np.random.default_rng(0)
    texts = [" ".join(f"{'ab'[i % 2]}{n}" for n in chance.zipf(1.5, 40) % 60) for i in range(150)]
    rows = [*enumerate(texts), (150, None), (151, " A1\tnever-seen never-seen"), (151, "a1"), (None, "b2"), (7, texts[7])]
    split = lambda t: (t or "").lower().split() + [""]
    held = lambda i: zlib.crc32(str("" if i is None else i).encode()) % 7 == 2
    counts = Counter(w for i, t in rows if not held(i) for w in split(t))
    tokens, types = sum(counts.values()), len(counts)
    expected = sorted(
        (str(i), held(i), len(split(t)), sum(counts[w] > 0 for w in split(t)), tokens,
         round(sum(math.log10((counts[w] + 1) / (tokens + types + 1)) for w in split(t)), 6))
        for i, t in rows
    )
    found = hmm.language_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), *r[1:5], round(r.base_score, 6)) for r in found) == expected
    out = [r for r in found if r.held_out]
    assert sum(r.score for r in out) > sum(r.base_score for r in out)


def test_rare_words_tell_states_apart(spark, monkeypatch):
    monkeypatch.setattr(hmm, "SYMBOLS", 8)
    monkeypatch.setattr(hmm, "LISTED", 12)
    chance = np.random.default_rng(1)
    # Two topics: each has frequent words, and rare words that no task lists.
    texts = [" ".join(f"{'ab'[i % 2]}{chance.integers(3) if chance.random() < 0.6 else 10 + chance.integers(40)}" for _ in range(60)) for i in range(300)]
    own = [(1000 + n, f"a0 a1 a2 a{n} a1 a0") for n in range(10, 50)]
    other = [(2000 + n, f"a0 a1 a2 b{n} a1 a0") for n in range(10, 50)]
    monkeypatch.setattr(hmm, "_held_out", lambda doc_id: doc_id >= 1000)
    rows = hmm.language_scores(spark.createDataFrame([*enumerate(texts), *own, *other], "doc_id long, text string")).collect()
    gain = {r.doc_id: r.score - r.base_score for r in rows if r.held_out}
    assert np.mean([gain[i] - gain[i + 1000] for i, _ in own]) > 0.5


def test_toxicity_of_held_out_documents(spark, tables):
    rows = queries.document_toxicity(spark, tables).toPandas()
    assert len(rows) == spark.read.parquet(f"{tables}/documents.parquet").count() and rows["score"].between(0, 1).all()
    known = rows.merge(spark.read.parquet(f"{tables}/labels.parquet").toPandas(), on="doc_id")
    known = known[known["held_out"]]
    assert auc(known.score[known.toxic == 1].to_numpy(), known.score[known.toxic == 0].to_numpy()) > 0.8
    assert (known.predicted[known.toxic == 0] == 1).mean() < 0.02


def test_the_offending_sentence_is_found():
    texts = ["Calm water. Quiet trees stand here.", "Calm water. You total zork. Trees stand."] * 30
    model = toxicity.fit(texts, np.array([False, True] * 30), np.ones(60))
    score, start, end, worst = toxicity.SentenceScorer(model).score("Quiet trees. You zork. Calm here.")
    assert score > 0.5 and "Quiet trees. You zork. Calm here."[start:end].strip() == "You zork"
    assert toxicity.SentenceScorer(model).score("")[0] == 0 and toxicity.SentenceScorer(model).score("Calm trees.")[0] < 0.1


def test_selection_keeps_good_documents(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    rows = importance.importance_weights(docs, labels)
    known = rows.join(labels, "doc_id").toPandas()
    assert rows.count() == docs.count()
    assert known.kept[known.quality == 1].mean() > 0.97 and known.kept[known.quality == 0].mean() < 0.1
    kept = importance.select_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == rows.where("kept").count()


def test_kth_largest_of_ties_and_outliers(spark):
    values = [1e9, 5.0, 5.0, 5.0, *np.linspace(0, 1, 500).tolist(), -1e9]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 4, 5, 250, len(values)):
        assert importance.kth_largest(rows, k, bins=10, few=20) == sorted(values, reverse=True)[k - 1]


def test_odd_and_empty_tables(spark):
    labels = spark.createDataFrame([(1, 1, None), (None, 0, 1)], "doc_id long, quality int, toxic int")
    odd = spark.createDataFrame([(1, None), (None, ""), (1, "x"), (1, "x")], "doc_id long, text string")
    for docs in (odd, odd.limit(0)):
        for rows in (
            importance.importance_weights(docs, labels),
            toxicity.toxicity_scores(docs, labels),
            hmm.language_scores(docs),
            importance.select_documents(docs, labels.limit(0)).unionByName(docs).limit(docs.count()),
        ):
            assert rows.count() == docs.count()


def test_only_sentences_with_telling_words_count():
    scorer = toxicity.SentenceScorer(toxicity.ToxicityModel({"grim": 4.0, "awful*": 3.0}, -3.0))
    mild, grim = 1 / (1 + np.exp(0.0)), 1 / (1 + np.exp(-1.0))
    # 'awful' alone is no beginning of a longer word, nor does 'pilgrims' hold the word 'grim'.
    for harmless in ("", "Awful. Pilgrims?", "Quite harmless. " * 20_000):
        assert scorer.score(harmless) == (0.0, 0, 0, 0.0)
    assert scorer.score("One. Awfully so.") == pytest.approx((mild, 4, 15, mild))
    assert scorer.score("Awfully so. " * 20_000)[0] == pytest.approx(mild)  # said again, it is no news
    assert scorer.score("Awfully so. Grim.")[0] == pytest.approx(1 - (1 - mild) * (1 - grim))
    assert toxicity.SentenceScorer(toxicity.ToxicityModel({}, -20.0)).score("Grim.")[0] == 0
