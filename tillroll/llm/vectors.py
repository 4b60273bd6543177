"""Near-duplicate embeddings by product quantisation over coarse inverted lists.

Every vector is filed in the few lists whose centres are nearest, as a code: the residual to the
centre is cut into subspaces and each part replaced by its nearest codebook entry.  Within a list
distances are first read from lookup tables, one exact query part against all codes of its
subspace.  Pairs that could be close enough, given how far each code is from its vector, are
checked by their exact cosine in double precision.  Equal vectors are merged beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import join_roots, map_batches, stored
from tillroll.llm.components import connected_components

#: Cosine of linked vectors.
COSINE = 0.9

#: Vectors the index is fitted on, in order of their hash; every vector is indexed.
SAMPLE = 32_768

#: Aimed vectors per list, most lists (their centres travel to every task), and lists per vector.
#: Two vectors with a cosine of 0.9 share one of six lists in over 99.9 % of cases.
PER_LIST, MOST_LISTS, PROBES = 256, 4096, 6

#: Codebook entries per subspace and dimensions of a subspace.
CODES, PART = 256, 8

#: Members of a list compared in one task; longer lists are split into pairs of blocks.
BLOCK = 8192


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance to each centre, less the part that is the same for all."""
    return (centres**2).sum(axis=1) - 2 * (x @ centres.T)


def k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``k`` clusters (fewer if there are fewer points)."""
    centres = x[np.random.default_rng(0).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        own = np.concatenate([_nearest(part, centres).argmin(axis=1) for part in np.array_split(x, len(x) // 4096 + 1)])
        order = np.argsort(own, kind="stable")
        used, first = np.unique(own[order], return_index=True)
        centres[used] = np.add.reduceat(x[order], first) / np.bincount(own)[used][:, None]
    return centres


@dataclass(frozen=True)
class VectorIndex:
    """Centres of the coarse lists, and a codebook per subspace (subspace, entry, dimension)."""

    centres: np.ndarray
    codebooks: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, lists: int) -> VectorIndex:
        """Fit to rows of unit length."""
        centres = k_means(x, lists)
        own = np.concatenate([_nearest(part, centres).argmin(axis=1) for part in np.array_split(x, len(x) // 4096 + 1)])
        parts = _parts(x - centres[own])
        books = np.zeros((parts.shape[1], CODES, parts.shape[2]), dtype=np.float32)
        for m in range(parts.shape[1]):
            found = k_means(parts[:, m], CODES)
            books[m] = found[np.arange(CODES) % len(found)]
        return VectorIndex(centres, books)

    def encode(self, x: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Codes of vectors ``x`` filed in lists ``at``."""
        parts = _parts(x - self.centres[at])
        return np.stack([_nearest(parts[:, m], b).argmin(axis=1) for m, b in enumerate(self.codebooks)], axis=1).astype(np.uint8)

    def close_pairs(self, at: int, a: np.ndarray, b: np.ndarray, codes: np.ndarray, cosine: float) -> Iterator[tuple]:
        """Positions (i in ``a``, j in ``b``) in list ``at`` with at least this cosine; ``codes`` are those of ``b``."""
        reach = np.sqrt(2 - 2 * cosine) + 1e-4
        subspace = np.arange(len(self.codebooks))
        parts = _parts(b.astype(np.float32) - self.centres[at])
        error = np.sqrt(((parts - self.codebooks[subspace, codes]) ** 2).sum(axis=(1, 2)))
        most = (reach + error) ** 2
        for start in range(0, len(a), 256):
            query = _parts(a[start : start + 256].astype(np.float32) - self.centres[at])
            far = np.zeros((len(query), len(b)), dtype=np.float32)
            for m, book in enumerate(self.codebooks):
                table = (query[:, m] ** 2).sum(axis=1)[:, None] + _nearest(query[:, m], book)
                far += table[:, codes[:, m]]
            i, j = np.nonzero(far <= most)
            for s in range(0, len(i), 1 << 17):
                ii, jj = i[s : s + (1 << 17)] + start, j[s : s + (1 << 17)]
                near = np.einsum("ij,ij->i", a[ii], b[jj]) >= cosine
                yield ii[near], jj[near]


def _parts(x: np.ndarray) -> np.ndarray:
    """Rows cut into subspaces of PART dimensions, the last one filled with zeros."""
    wide = np.pad(x, ((0, 0), (0, -x.shape[1] % PART)))
    return wide.reshape(len(x), -1, PART)


def _unit(column: pa.Array, width: int) -> np.ndarray:
    x = np.asarray(column.flatten(), dtype=np.float64).reshape(-1, width)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x**2).sum(axis=1, keepdims=True))


def _usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and every component a finite number."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _members(nodes: DataFrame, index: VectorIndex, width: int) -> DataFrame:
    """A row for each list a node is filed in, with its code and all its lists."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2048):
                batch = whole.slice(start, 2048)
                x = _unit(batch.column("embedding"), width).astype(np.float32)
                probes = min(PROBES, len(index.centres))
                lists = np.argpartition(_nearest(x, index.centres), probes - 1, axis=1)[:, :probes].astype(np.int32)
                row, at = np.repeat(np.arange(len(x)), probes), lists.ravel()
                codes = index.encode(x[row], at)
                out = batch.take(pa.array(row))
                arrays = [pa.array(at), *out.columns, pa.array([c.tobytes() for c in codes]), pa.array([x.tobytes() for x in lists[row]])]
                yield pa.RecordBatch.from_arrays(arrays, ["list", *out.schema.names, "code", "lists"])

    schema = nodes.select(F.lit(0).alias("list"), *nodes.columns, F.lit(b"").alias("code"), F.lit(b"").alias("lists")).schema
    return map_batches(nodes, file, schema)


def _links(nodes: DataFrame, index: VectorIndex, width: int, cosine: float) -> DataFrame:
    """Per node and task: ``links`` (vectors linked to it) and ``other``, a node of its group there."""
    members = stored(_members(nodes, index, width), "vector-lists")
    blocks = members.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "list").withColumn("block", F.pmod(F.hash("node"), "blocks"))
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    members = members.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("with")

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        at, low, high = (k.as_py() for k in key)
        node, weight, block = (rows[c].to_numpy() for c in ("node", "weight", "block"))
        x = _unit(rows["embedding"].combine_chunks(), width)
        codes = np.array([np.frombuffer(c, np.uint8) for c in rows["code"].to_pylist()])
        lists = np.array([np.frombuffer(c, np.int32) for c in rows["lists"].to_pylist()])
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links, root = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
        for i, j in index.close_pairs(at, x[a], x[b], codes[b], cosine):
            i, j = a[i], b[j]
            if low == high:
                i, j = i[i < j], j[i < j]
            shared = (lists[i][:, :, None] == lists[j][:, None, :]).any(axis=2)
            first = np.where(shared, lists[i], np.iinfo(np.int32).max).min(axis=1, initial=np.iinfo(np.int32).max) == at
            i, j = i[first], j[first]  # a pair counts in the first list that both are in
            np.add.at(links, i, weight[j])
            np.add.at(links, j, weight[i])
            root = join_roots(root, i, j)
        linked = links > 0
        return pa.table({"node": node[linked], "links": links[linked], "other": node[root[linked]]})

    return members.groupBy("list", "low", "high").applyInArrow(compare, "node long, links long, other long")


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    ``n_links`` counts the other rows with at least this cosine, equal vectors among them;
    ``component_id`` is the smallest ``vec_id`` reachable over links, and that row is kept.
    Vectors that are null, empty, zero or hold null or non-finite components link with nothing.
    Only vectors of one length can be compared, so each length has an index of its own.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    nodes = rows.where(_usable(F.col("embedding"))).groupBy("embedding")
    nodes = nodes.agg(F.count("*").alias("weight"), F.min("vec_id").alias("least"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "vectors")
    links = nodes.select("node", F.col("weight").alias("links"), F.col("node").alias("other")).limit(0)
    for width, count in nodes.groupBy(F.size("embedding")).count().where("count > 1").collect():
        alike = nodes.where(F.size("embedding") == width)
        sample = alike.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE).toArrow()["embedding"].combine_chunks()
        index = VectorIndex.fit(_unit(sample, width).astype(np.float32), min(MOST_LISTS, count // PER_LIST + 1))
        links = links.unionByName(_links(alike.select("node", "weight", "embedding"), index, width, cosine))
    links = stored(links, "vector-links")
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    found = nodes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
    found = found.withColumn("component", F.coalesce("component", "node"))
    least = found.groupBy("component").agg(F.min("least").alias("component_id"))
    found = found.join(least, "component").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id"
    )
    out = rows.join(found, "embedding", "left")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    )
