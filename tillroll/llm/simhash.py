"""Near-duplicate detection by SimHash fingerprints, searched with BK-trees.

A fingerprint has 64 bits.  Split into five blocks, two fingerprints that differ in at most
three bits agree on at least two whole blocks, so every close pair meets in a shard keyed by
two blocks and their value.  Each shard is a BK-tree: the children of a node are keyed by their
Hamming distance to it, and a search follows only the edges within the radius.  Equal
fingerprints are merged first, and a shard reports a spanning forest of its links rather than
all pairs, so a large group of copies costs no more than its distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import join_roots, map_batches, stored, words
from tillroll.llm.components import connected_components

#: Words of a shingle, seed of its hash, and bits in which linked fingerprints may differ.
SHINGLE, SEED, RADIUS = 3, 42, 3

#: Bit ranges (start, length) of the blocks; any RADIUS + 2 blocks leave two without a difference.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))


def fingerprint(text: str | None, shingle: int = SHINGLE, seed: int = SEED) -> int:
    """SimHash of a text: a bit is set if it is set in over half the shingles' hashes.

    Fewer words than a shingle form one shingle; a text without words has fingerprint zero.
    """
    found = words(text)
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    last = ends[min(shingle, len(found)) - 1 :].tolist()
    first = [0, *(ends + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(first, last, strict=False)], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        counts += part.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, carry: list[str], shingle: int = SHINGLE, seed: int = SEED) -> DataFrame:
    """``row`` (a struct of the ``carry`` columns) and ``fingerprint``, the 64 bits as a signed long."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.col("text").alias("_text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle, seed) for t in batch.column("_text")]
            bits = pa.array(np.array(bits, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("row"), bits], ["row", "fingerprint"])

    schema = rows.select("row", F.lit(0).cast("long").alias("fingerprint")).schema
    return map_batches(rows, mark, schema)


class BkForest:
    """One BK-tree per run of equal ``shard`` values, held in arrays and grown level by level."""

    def __init__(self, shard: np.ndarray, bits: np.ndarray) -> None:
        self.bits = bits
        begins = np.r_[True, shard[1:] != shard[:-1]]
        self.root = np.flatnonzero(begins)[np.cumsum(begins) - 1]
        item = np.flatnonzero(~begins)
        at, edges, nodes = self.root[item], [], []
        while len(item):
            edge = at * 65 + np.bitwise_count(bits[item] ^ bits[at])
            key, first, back = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(key)
            nodes.append(item[first])
            at = item[first][back]
            rest = item != at
            item, at = item[rest], at[rest]
        order = np.argsort(np.concatenate(edges)) if edges else np.array([], dtype=np.int64)
        self.edges = np.concatenate(edges)[order] if edges else order
        self.nodes = np.concatenate(nodes)[order] if nodes else order

    def within(self, item: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (item, other) of one tree at most ``radius`` apart, other before item."""
        at = self.root[item]
        while len(item):
            apart = np.bitwise_count(self.bits[item] ^ self.bits[at]).astype(np.int64)
            near = (apart <= radius) & (at < item)
            yield item[near], at[near]
            low = np.searchsorted(self.edges, at * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.edges, at * 65 + np.minimum(apart + radius, 64), side="right")
            many = high - low
            item = np.repeat(item, many)
            at = self.nodes[np.repeat(low - np.cumsum(many) + many, many) + np.arange(len(item))]


def shard_links(shard: np.ndarray, bits: np.ndarray, radius: int = RADIUS, visits: int = 1 << 21) -> np.ndarray:
    """For each fingerprint of sorted shards, the position of the first one linked to it in its shard.

    Searches run in groups that visit at most about ``visits`` nodes at once.
    """
    forest, root = BkForest(shard, bits), np.arange(len(bits))
    sizes = np.bincount(forest.root, minlength=len(bits))[forest.root]
    item = np.flatnonzero(sizes > 1)
    group = np.cumsum(sizes[item]) // visits
    for part in np.split(item, np.flatnonzero(np.diff(group)) + 1):
        for a, b in forest.within(part, radius):
            root = join_roots(root, a, b)
    return root


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the shards of a partition sorted by shard; a shard is never cut."""
    shard, bits = np.array([], dtype=np.int64), np.array([], dtype=np.uint64)

    def links(shard: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        root = shard_links(shard, bits)
        linked, signed = root != np.arange(len(root)), bits.view(np.int64)
        ends = [pa.array(signed[linked]), pa.array(signed[root[linked]])]
        return pa.RecordBatch.from_arrays(ends, ["a", "b"])

    for batch in batches:
        shard = np.concatenate([shard, batch.column("shard").to_numpy(zero_copy_only=False)])
        bits = np.concatenate([bits, batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)])
        whole = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0
        if whole:
            yield links(shard[:whole], bits[:whole])
            shard, bits = shard[whole:], bits[whole:]
    if len(shard):
        yield links(shard, bits)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most RADIUS bits apart."""
    keys = []
    for i, (start, length) in enumerate(BLOCKS):
        for j, (start2, length2) in enumerate(BLOCKS[:i]):
            block = F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << length) - 1))
            other = F.shiftrightunsigned("fingerprint", start2).bitwiseAND(F.lit((1 << length2) - 1))
            pair = F.lit((i * len(BLOCKS) + j) << 26).cast("long")
            keys.append(pair + F.shiftleft(block.cast("long"), 13) + other.cast("long"))
    shards = prints.select(F.explode(F.array(*keys)).alias("shard"), "fingerprint")
    shards = shards.repartition("shard").sortWithinPartitions("shard")
    return map_batches(shards, _search, "a long, b long")


def _grouped(docs: DataFrame, carry: list[str]) -> DataFrame:
    """``row``, ``row_no``, ``fingerprint``, and its group's ``first``: smallest id, then row number."""
    marked = with_fingerprint(docs, carry).withColumn("row_no", F.monotonically_increasing_id())
    marked = stored(marked, "fingerprints")  # row numbers are fixed from here on
    doc_id = F.col("row.doc_id").cast("long")
    order = F.struct(doc_id.isNull().alias("unknown"), doc_id.alias("doc_id"), "row_no")
    prints = marked.groupBy("fingerprint").agg(F.min(order).alias("first"))
    groups = connected_components(fingerprint_links(prints)).withColumnRenamed("node", "fingerprint")
    prints = prints.join(groups, "fingerprint", "left")
    prints = prints.withColumn("component", F.coalesce("component", "fingerprint"))
    first = prints.groupBy("component").agg(F.min("first").alias("first"))
    return marked.join(prints.drop("first").join(first, "component").select("fingerprint", "first"), "fingerprint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most RADIUS bits; ``component_id``
    is the smallest ``doc_id`` reachable over links, null only if the whole group has no id.
    Null texts count as empty; texts without words have fingerprint zero and link like any other.
    """
    return _grouped(docs, ["doc_id"]).select(
        F.col("row.doc_id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id, with all its columns."""
    kept = _grouped(docs, docs.columns).where("row_no = first.row_no")
    return kept.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
