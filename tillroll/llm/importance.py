"""Quality filtering by importance resampling over hashed n-grams.

Two generative models of hashed unigrams and bigrams are counted, one over text labelled good
(the target), one over all documents.  A document's importance weight is the ratio of its
probabilities under the two, per n-gram, so that long texts are not favoured.  Documents are then
drawn without replacement in proportion to their weights, by taking the top k of log weight plus
Gumbel noise; k is the number of documents that weigh as much as good ones do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import WordHashes, map_batches, stored, words

#: Buckets of the n-gram models; bucket 0 holds words that repeat the word before them.
BUCKETS = 1 << 16

#: Most labelled documents that make up the target text, taken in order of a hash of their id.
TARGET_DOCS = 50_000

#: A text weighs as if it had this many n-grams; the higher, the less the noise decides.
LENGTH = 2_000

#: Log weight of a text without words: it is never preferred to one with words.
NO_WORDS = -1e9


@dataclass(frozen=True)
class Selection:
    """A fitted selection: log ratio per bucket, and the smallest noisy log weight that is kept."""

    ratios: np.ndarray
    least: float


def ngrams(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Buckets of a text's unigrams and bigrams."""
    h = hashes.of(words(text))
    pairs = (h[:-1] * 31 + h[1:] * 17 + 7) % (BUCKETS - 1) + 1
    pairs[h[:-1] == h[1:]] = 0
    return np.concatenate([h % (BUCKETS - 1) + 1, pairs])


def _counts(docs: DataFrame, target: set[int]) -> tuple[np.ndarray, np.ndarray]:
    """n-grams per bucket over all documents, and over those with an id in ``target``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, good, hashes = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64), WordHashes()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                found = np.bincount(ngrams(text.as_py(), hashes), minlength=BUCKETS)
                every += found
                if doc_id in target:
                    good += found
        seen = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(every[seen]), pa.array(good[seen])], ["n", "every", "good"])

    parts = map_batches(docs.select("doc_id", "text"), count, "n long, every long, good long")
    rows = parts.groupBy("n").agg(F.sum("every"), F.sum("good")).toPandas().to_numpy()
    every, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    at = rows[:, 0].astype(np.int64)
    every[at], good[at] = rows[:, 1], rows[:, 2]
    return every, good


def log_ratios(every: np.ndarray, good: np.ndarray) -> np.ndarray:
    """ln(target probability / corpus probability) per bucket, drawn to 0 where little was seen."""
    if not good.sum():
        return np.zeros(len(every))
    share, few = good.sum() / every.sum(), every.mean()
    return np.log((good + few * share) / (every * share + few * share))


def _weighed(docs: DataFrame, ratios: np.ndarray, carry: list[str]) -> DataFrame:
    """``row`` (the ``carry`` columns), ``log_weight``, and ``noisy``: that plus repeatable Gumbel noise."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = (ngrams(text.as_py(), hashes) for text in batch.column("_text"))
            weights = [LENGTH * float(ratios[n].mean()) if len(n) else NO_WORDS for n in found]
            arrays = [batch.column("row"), batch.column("chance"), pa.array(weights, pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, ["row", "chance", "log_weight"])

    chance = (F.pmod(F.xxhash64(F.lit("gumbel"), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    row = F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row")
    rows = docs.select(row, chance.alias("chance"), F.col("text").alias("_text"))
    schema = rows.select("row", "chance", F.lit(0.5).alias("log_weight")).schema
    noisy = F.col("log_weight") - F.log(-F.log("chance"))
    return map_batches(rows, weigh, schema).select("row", "log_weight", noisy.alias("noisy"))


def kth_largest(values: DataFrame, k: int, bins: int = 1000, few: int = 10_000) -> float:
    """The k-th largest of one column ``v`` of doubles, without sorting it.

    Counts the values in ``bins`` ranges and goes on within the range that holds the answer until
    it has ``few`` values or a single distinct one.
    """
    while True:
        low, high, n = values.agg(F.min("v"), F.max("v"), F.count("v")).first()
        if low == high or n <= few:
            return values.orderBy(F.desc("v")).offset(k - 1).limit(1).first()[0] if low != high else low
        bin_ = F.least(F.floor((F.col("v") - low) / (high - low) * bins), F.lit(bins - 1)).cast("int")
        values = values.withColumn("bin", bin_)
        for number, count in sorted(map(tuple, values.groupBy("bin").count().collect()), reverse=True):
            if k <= count:
                values = values.where(F.col("bin") == number).select("v")
                break
            k -= count


def good_cut(weights: DataFrame, labels: DataFrame) -> float:
    """The log weight that best parts documents labelled good from the others.

    Weighs both kinds alike; of equal cuts the lowest is taken.  Without both kinds of labels
    nothing is rejected but texts without words.
    """
    rows = weights.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id").where(F.col("log_weight") > NO_WORDS)
    level = F.round(F.greatest(F.least("log_weight", F.lit(LENGTH)), F.lit(-LENGTH)) * (2000 / LENGTH)).cast("long")
    counts = rows.groupBy(level.alias("level")).agg(F.sum((F.col("quality") == 1).cast("long")), F.count("*")).toPandas()
    level, good, every = counts.sort_values("level").to_numpy().T if len(counts) else np.zeros((3, 0))
    bad = every - good
    if not good.sum() or not bad.sum():
        return NO_WORDS / 2
    right = np.cumsum(bad / bad.sum() - good / good.sum())  # rejecting all up to and with this level
    best = int(np.argmax(right))
    return float((level[best] + 0.5) * LENGTH / 2000)


def fit_selection(docs: DataFrame, labels: DataFrame) -> tuple[Selection, DataFrame]:
    """Count the models and find the smallest noisy weight kept; also returns all weights by ``doc_id``."""
    order = F.xxhash64("doc_id")
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    target = {r[0] for r in good.orderBy(order, "doc_id").limit(TARGET_DOCS).collect()}
    ratios = log_ratios(*_counts(docs, target))
    weights = _weighed(docs.select("doc_id", "text"), ratios, ["doc_id"]).select("row.doc_id", "log_weight", "noisy")
    weights = stored(weights, "importance")
    k = weights.where(F.col("log_weight") >= good_cut(weights, labels)).count()
    least = kth_largest(weights.select(F.col("noisy").alias("v")), k) if k else float("inf")
    return Selection(ratios, least), weights


def importance_weights(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``log_weight``, ``noisy_weight`` and ``kept`` of every document.

    Null texts count as empty; texts without words are kept only if nothing else is left to keep.
    Rows that repeat both id and text share their noise and their fate.
    """
    selection, weights = fit_selection(docs, labels)
    kept = F.col("noisy") >= selection.least
    return weights.select("doc_id", "log_weight", F.col("noisy").alias("noisy_weight"), kept.alias("kept"))


def select_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents drawn, with all columns of ``docs``."""
    selection, _ = fit_selection(docs, labels)
    kept = _weighed(docs, selection.ratios, docs.columns).where(F.col("noisy") >= selection.least)
    return kept.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
