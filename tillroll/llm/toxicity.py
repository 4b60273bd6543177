"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is toxic if any of its sentences is.  Each sentence gets a probability from its words
and word beginnings, and the document's is their noisy-or, 1 - prod(1 - p).  Sentences without a
telling word add nothing, nor do those that repeat the telling words of another, so long texts
don't score higher for their length.  Training pushes the labels of documents down to the sentences
that explain them, so the model also says where the offence is.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import map_batches

#: Most labelled documents of either kind that the model is fitted on, by a hash of their id.
TOXIC_DOCS, OTHER_DOCS = 3_000, 6_000

#: Rows whose id has this remainder of its CRC-32 are held out of training.
FOLDS, HELD_OUT = 5, 0

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Weight per word or word beginning (marked ``*``), and the bias of a sentence."""

    weights: dict[str, float]
    bias: float


def features(word: str) -> list[str]:
    """A word, and its beginnings of five to eight letters if it goes on."""
    return [word, *(word[:n] + "*" for n in range(5, min(9, len(word))))]


def _held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS == HELD_OUT


def _present(text: str) -> set[str]:
    return {f for word in set(_WORD.findall(text.lower())) for f in features(word)}


def telling_features(texts: list[str], toxic: np.ndarray, chance: float = 1e-5) -> list[str]:
    """Features commoner in toxic documents than they would be once in 1 / ``chance`` cases by luck.

    Counts hashed features first, so that memory holds only those that may pass.
    """
    share = float(np.clip(toxic.mean(), 1e-6, 1 - 1e-6)) if len(toxic) else 0.5

    def telling(bad: np.ndarray, every: np.ndarray) -> np.ndarray:
        """Chernoff's bound on so many toxic documents among those with the feature."""
        part = np.clip(bad / np.maximum(every, 1), 1e-12, 1 - 1e-12)
        surprise = every * (part * np.log(part / share) + (1 - part) * np.log((1 - part) / (1 - share)))
        return (part > share) & (surprise >= -np.log(chance))

    every, bad = np.zeros(1 << 22, dtype=np.int32), np.zeros(1 << 22, dtype=np.int32)
    bucket = lambda f: zlib.crc32(f.encode()) & (len(every) - 1)
    for text, label in zip(texts, toxic, strict=True):
        found = np.unique(np.fromiter(map(bucket, _present(text)), dtype=np.int64))
        every[found] += 1
        bad[found] += label
    maybe = telling(bad, every)
    counts = Counter(f for text, label in zip(texts, toxic, strict=True) if label for f in _present(text) if maybe[bucket(f)])
    return sorted(f for f, n in counts.items() if telling(n, every[bucket(f)]))


def fit(texts: list[str], toxic: np.ndarray, weight: np.ndarray, steps: int = 300, penalty: float = 0.02) -> ToxicityModel:
    """Fit sentence weights to document labels; ``weight`` is what each document counts for."""
    names = telling_features(texts, toxic)
    if not names:
        return ToxicityModel({}, -20.0)
    at = {f: i for i, f in enumerate(names)}
    doc_of, sentence, feature = [], [], []
    for doc, text in enumerate(texts):
        said = {frozenset(at[f] for f in _present(words) if f in at) for words in _SENTENCE.findall(text)}
        for known in sorted(map(sorted, said - {frozenset()})):
            feature += known
            sentence += [len(doc_of)] * len(known)
            doc_of.append(doc)
    doc_of, sentence, feature = (np.array(x, dtype=np.int64) for x in (doc_of, sentence, feature))
    w, bias, m, v = np.zeros(len(names)), -6.0, np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        z = bias + np.bincount(sentence, w[feature], minlength=len(doc_of))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(np.bincount(doc_of, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(texts)))
        pull = np.where(toxic, -clean / np.maximum(1 - clean, 1e-9), 1.0) * weight / weight.sum()
        slope = pull[doc_of] * p
        grad = np.append(np.bincount(feature, slope[sentence], minlength=len(names)) + penalty * w / len(texts), slope.sum())
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2  # Adam
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, bias = np.maximum(w - move[:-1], 0), bias - move[-1]
    return ToxicityModel({f: float(x) for f, x in zip(names, w, strict=True) if x > 1e-3}, float(bias))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model to a bounded sample of labelled documents outside the held-out fold."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.where(~_held_out(F.col("doc_id")))
    total = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    parts = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id")).limit(n) for t, n in ((1, TOXIC_DOCS), (0, OTHER_DOCS))]
    sample = docs.select("doc_id", "text").join(F.broadcast(parts[0].unionByName(parts[1])), "doc_id")
    # Of rows that share an id the longest text counts, so that reruns agree.
    sample = sample.groupBy("doc_id", "toxic").agg(F.max(F.struct(F.length("text"), "text")).alias("row"))
    sample = sample.select("doc_id", "toxic", "row.text").orderBy("doc_id").toPandas()
    toxic = sample["toxic"].to_numpy(dtype=bool)
    weight = np.where(toxic, total.get(1, 0) / max(toxic.sum(), 1), total.get(0, 0) / max((~toxic).sum(), 1))
    return fit(sample["text"].fillna("").tolist(), toxic, weight)


class SentenceScorer:
    """Applies a model to whole texts, remembering the weights of up to ``room`` words."""

    def __init__(self, model: ToxicityModel, room: int = 200_000) -> None:
        self.model, self.room, self.known = model, room, {}
        self.search = ahocorasick.Automaton()
        for feature in model.weights:
            self.search.add_word(feature.rstrip("*"), len(feature.rstrip("*")))
        self.search.make_automaton()

    def _telling(self, text: str) -> bool:
        """Whether any word of a lower-case text has a weight."""
        if not self.model.weights:
            return False
        for last, length in self.search.iter(text):
            start = last - length + 1
            if (start == 0 or not _WORD.match(text, start - 1)) and self._weight(_WORD.match(text, start)[0]):
                return True
        return False

    def _weight(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= self.room:
                self.known.clear()
            found = self.known[word] = sum(self.model.weights.get(f, 0.0) for f in features(word))
        return found

    def score(self, text: str) -> tuple[float, int, int, float]:
        """Probability of the document; start, end and probability of its worst sentence, if any tells something."""
        clean, worst, said = 0.0, (0.0, 0, 0), set()
        for sentence in _SENTENCE.finditer(text) if self._telling(text.lower()) else ():
            words = sentence[0].lower()
            telling = frozenset(w for w in set(_WORD.findall(words)) if self._weight(w)) if self._telling(words) else None
            if telling and telling not in said:
                said.add(telling)
                p = 1 / (1 + math.exp(-min(self.model.bias + sum(map(self._weight, sorted(telling))), 30)))
                clean += math.log1p(-p)
                if p > worst[0]:
                    worst = (p, *sentence.span())
        return -math.expm1(clean), worst[1], worst[2], worst[0]


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score``, ``predicted``, and the worst sentence.

    ``worst_start``, ``worst_end`` (code points) and ``worst_score`` locate the sentence most likely
    to offend.  Null and empty texts score 0, as do all without a telling word.  Without toxic examples every text scores near 0.
    """
    model = train(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = SentenceScorer(model)
        for batch in batches:
            rows = [scorer.score(text.as_py() or "") for text in batch.column("text")]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *columns], names)

    kinds = [pa.float64(), pa.int64(), pa.int64(), pa.float64()]
    names = ["doc_id", "held_out", "score", "worst_start", "worst_end", "worst_score"]
    rows = docs.select(F.col("doc_id").cast("long"), _held_out(F.col("doc_id")).alias("held_out"), "text")
    schema = "doc_id long, held_out boolean, score double, worst_start long, worst_end long, worst_score double"
    scored = map_batches(rows, score, schema)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).select(*names[:3], "predicted", *names[3:])
