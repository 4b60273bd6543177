"""Mining hard negatives: rows of another label that score almost as high as a positive.

Each anchor is compared with all rows, block by block, over an inverted index that is cut short by
norms.  The leading dimensions of a row are left out of the index as long as they can't bring it
over the threshold by themselves; scores are summed over the rest, rows that the left-out part
can't lift high enough are dropped, and only the others are scored in full.  Thresholds start high
and are lowered only for anchors that still lack rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tillroll.llm.common import stored

#: Vector components count in units of 1 / SCALE, so that scores are exact whole numbers.
SCALE = 256

#: Positives per anchor, negatives per positive, and a negative's score in percent of the positive's.
POSITIVES, NEGATIVES, LOWEST, HIGHEST = 5, 3, 50, 95

#: Rows and anchors compared in one task.
BLOCK = 16_384

#: Thresholds tried one after another, as parts of the highest possible score; the last takes all.
STEPS = (0.8, 0.6, 0.4, 0.2, None)

#: Dimensions added to the partial scores at a time, and anchors scored together.
STRIP, TOGETHER = 8, 128


class NormIndex:
    """Rows of ``y`` by strips of dimensions, without the leading ones that norms cover."""

    def __init__(self, y: np.ndarray, lowest: float, longest: float) -> None:
        """Index for scores of at least ``lowest`` with queries of length ``longest`` at most."""
        self.edges = range(0, y.shape[1], STRIP)
        norms = _norms_before(y)
        left_out = (norms[:, 1:] * longest < lowest).sum(axis=1)  # strips that can't reach the threshold
        self.rows = np.argsort(left_out, kind="stable")
        self.y, self.left_out = y[self.rows], left_out[self.rows]
        self.rest = norms[self.rows, self.left_out]

    def above(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of all pairs whose score is at least the query's ``least``."""
        partial = np.zeros((len(queries), len(self.y)))
        for strip, j in enumerate(self.edges):
            listed = np.searchsorted(self.left_out, strip, side="right")
            partial[:, :listed] += queries[:, j : j + STRIP] @ self.y[:listed, j : j + STRIP].T
        # What the strips left out can add at most, with room for rounding.
        most = partial + _norms_before(queries)[:, self.left_out] * self.rest * (1 + 1e-9)
        i, row = np.nonzero(most >= least[:, None])
        score = partial[i, row]
        for some in np.array_split(np.flatnonzero(self.left_out[row]), len(row) // (1 << 17) + 1):
            score[some] = np.einsum("ij,ij->i", queries[i[some]], self.y[row[some]])
        high = score >= least[i]
        return i[high], self.rows[row[high]], score[high]


def _norms_before(x: np.ndarray) -> np.ndarray:
    """Length of each row's part before each strip, and of the whole row at the end."""
    strips = [(x[:, j : j + STRIP] ** 2).sum(axis=1) for j in range(0, x.shape[1], STRIP)]
    return np.sqrt(np.cumsum([np.zeros(len(x)), *strips], axis=0)).T


def first_in_group(group: np.ndarray, score: np.ndarray, tie: np.ndarray, most: int) -> np.ndarray:
    """Places of the first ``most`` entries of each group: highest score first, then smallest ``tie``."""
    order = np.lexsort((tie, -score, group))
    start = np.searchsorted(group[order], group[order], side="left")
    return order[np.arange(len(order)) - start < most]


def best_in_windows(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray, most: int, y: np.ndarray, ids: np.ndarray, allowed: Callable
) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """The ``most`` highest-scoring rows of ``y`` in each window of scores, as (queries, window, rows, scores).

    ``low`` and ``high`` have a row per query and a column per window; ``allowed(queries, rows)`` tells
    which pairs count.  A query is done once each of its windows is full or lies above the threshold.
    """
    lengths = np.sqrt((queries**2).sum(axis=1))
    reach = lengths * np.sqrt((y**2).sum(axis=1)).max(initial=0)
    left = np.arange(len(queries))
    for step in STEPS:
        least = low[left].min(axis=1)
        least = least if step is None else np.maximum(least, reach[left] * step)
        i, row, score = NormIndex(y, least.min(), lengths[left].max()).above(queries[left], least)
        fair = allowed(left[i], row)
        i, row, score = i[fair], row[fair], score[fair]
        done, found = np.ones(len(left), dtype=bool), []
        for w in range(low.shape[1]):
            inside = np.flatnonzero((score >= low[left[i], w]) & (score <= high[left[i], w]))
            best = inside[first_in_group(i[inside], score[inside], ids[row[inside]], most)]
            done &= (np.bincount(i[best], minlength=len(left)) == most) | (low[left, w] >= least)
            found.append(best)
        for w, best in enumerate(found):
            best = best[done[i[best]]]
            yield left[i[best]], w, row[best], score[best]
        left = left[~done]
        if not len(left):
            return


def usable_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``id``, ``label`` and whole-number vector ``v``; rows lacking any of them, or with an odd component, go.

    Of rows that share an id the one with the smallest label and vector counts.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null").where(~odd)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(F.struct("label", whole.alias("v"))).alias("row"))
    return rows.select("id", "row.label", "row.v")


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
    scale: int = SCALE,
    block: int = BLOCK,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` in the window of scores.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` is a condition on them.  A score is the
    inner product of the vectors in whole units of 1 / ``scale``.  Positives are the anchor's highest-
    scoring other rows of its label.  Negatives have another label and ``lowest`` to ``highest`` percent of the
    positive's score: nearer ones are too likely to be positives with a wrong label.  Equal scores go by
    smaller id.  Fewer rows than wanted give fewer results; vectors of unequal length are filled with
    zeros.  Scores are exact while vectors are shorter than 2**26 units.
    """
    rows = stored(usable_vectors(vectors, scale), "vectors")
    asked = vectors.where(anchor).select(F.col("vec_id").cast("long").alias("id")).distinct()
    anchors = stored(rows.join(asked, "id", "left_semi"), "anchors")

    def nearest(key: tuple, ours: pa.Table, theirs: pa.Table) -> pa.Table:
        ids, other, q, y = _compared(ours, theirs)
        everything = np.full((len(q), 1), np.inf)
        return _found(q, -everything, everything, positives, y, ids, other, lambda i, row: ids[i] != other[row])

    near = _in_blocks(anchors, rows, ["label"], block).applyInArrow(nearest, _FOUND)
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "other")))
    near = near.where(F.col("place") <= positives).where("score >= 0")  # below zero no score lies in the window
    near = near.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "other", "score"))).alias("near"))
    anchors = stored(anchors.join(near, "id"), "anchors-with-positives")

    def hard(key: tuple, ours: pa.Table, theirs: pa.Table) -> pa.Table:
        ids, other, q, y = _compared(ours, theirs)
        scores = np.full((len(q), positives), np.nan)
        for i, found in enumerate(ours["near"].to_pylist()):
            scores[i, : len(found)] = [p["score"] for p in found]
        low = np.where(np.isnan(scores), np.inf, np.ceil(scores * lowest / 100))
        high = np.where(np.isnan(scores), -np.inf, np.floor(scores * highest / 100))
        mine, label = ours["label"].to_numpy(), theirs["label"].to_numpy()
        return _found(q, low, high, negatives, y, ids, other, lambda i, row: mine[i] != label[row])

    found = _in_blocks(anchors, rows, [], block).applyInArrow(hard, _FOUND)
    best = Window.partitionBy("id", "window").orderBy(F.desc("score"), "other")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    found = found.join(anchors.select("id", "near"), "id").withColumn("positive", F.get("near", "window"))
    return found.select(
        F.col("id").alias("anchor_id"),
        F.col("positive.other").alias("positive_id"),
        "rank",
        F.col("other").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


_FOUND = "id long, window int, other long, score long"


def _in_blocks(anchors: DataFrame, rows: DataFrame, keys: list[str], block: int) -> PandasCogroupedOps:
    """Pair every block of anchors with every block of rows, within each value of ``keys``."""
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    asked = anchors.groupBy(*keys).agg(F.count("*").alias("m"))
    parts = [F.ceil(F.col(n) / block).cast("int").alias(name) for n, name in (("n", "parts"), ("m", "asked"))]
    if keys:
        sizes = sizes.join(asked, keys).select(*keys, *parts)
        anchors, rows = anchors.join(sizes, keys), rows.join(sizes, keys)
    else:
        counted = [max(sizes.first()[0], 1), max(asked.first()[0], 1)]
        parts = {name: F.lit(-(-n // block)) for name, n in zip(("parts", "asked"), counted, strict=True)}
        anchors, rows = anchors.withColumns(parts), rows.withColumns(parts)
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    cell = [*keys, "part", "ask"]
    anchors = anchors.withColumn("ask", own("asked")).withColumn("part", every("parts"))
    rows = rows.withColumn("part", own("parts")).withColumn("ask", every("asked"))
    anchors, rows = (side.drop("parts", "asked") for side in (anchors, rows))
    return anchors.groupBy(*cell).cogroup(rows.groupBy(*cell))


def _compared(ours: pa.Table, theirs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and vectors of anchors and rows, all of one width."""
    sides = [t["v"].combine_chunks() for t in (ours, theirs)]
    lengths = [np.diff(side.offsets.to_numpy()) for side in sides]
    width = max(max(n.max(initial=0) for n in lengths), 1)
    vectors = []
    for side, n in zip(sides, lengths, strict=True):
        x = np.zeros((len(side), width))
        x[np.arange(width) < n[:, None]] = side.flatten().to_numpy()
        vectors.append(x)
    return ours["id"].to_numpy(), theirs["id"].to_numpy(), *vectors


def _found(q, low, high, most, y, ids, other, allowed) -> pa.Table:
    parts = [(np.empty(0, np.int64),) * 4]
    for start in range(0, len(q) if len(y) else 0, TOGETHER):
        some = slice(start, start + TOGETHER)
        here = lambda i, row, start=start: allowed(i + start, row)
        for i, window, row, score in best_in_windows(q[some], low[some], high[some], most, y, other, here):
            parts.append((ids[i + start], np.full(len(i), window), other[row], score))
    columns = [np.concatenate(part) for part in zip(*parts, strict=True)]
    types = [np.int64, np.int32, np.int64, np.int64]
    return pa.table({n: c.astype(t) for n, c, t in zip(("id", "window", "other", "score"), columns, types, strict=True)})
