"""Exact deduplication: texts that differ in white space only, found with radix tries.

Texts are dealt out by length and content hash and inserted, byte for byte, into compressed
radix (Patricia) tries whose terminal nodes keep the row that should stay.  Every Arrow batch
builds a trie first, so a text copied a billion times crosses the network once per batch.
After the shuffle the rows of a partition arrive sorted by length and hash, which form the top
of the trie: once the stream has passed such a prefix, its subtree is complete, is written out
and leaves memory.  Spark's sort does the spilling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import SPACES, map_batches


@dataclass(slots=True)
class _Node:
    label: bytes
    children: dict[int, _Node] = field(default_factory=dict)
    owner: list | None = None


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by bisection over slices compared in C."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


class PatriciaTrie:
    """Byte strings with one owner each: the smallest rank wins and copies are counted."""

    def __init__(self) -> None:
        self.root = _Node(b"")

    def insert(self, key: bytes, rank: tuple, row, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = _Node(key[at:])
                node, at = child, len(key)
                break
            if key.startswith(child.label, at):
                node, at = child, at + len(child.label)
                continue
            same = _shared(child.label, key[at : at + len(child.label)])
            upper = _Node(child.label[:same], {child.label[same]: child})
            child.label = child.label[same:]
            node.children[upper.label[0]] = upper
            node, at = upper, at + same
        if node.owner is None:
            node.owner = [rank, row, copies]
        else:
            node.owner[2] += copies
            if rank < node.owner[0]:
                node.owner[:2] = rank, row

    def owners(self) -> Iterator[tuple]:
        """(row, copies) of every terminal node."""
        stack = [self.root]
        while stack:
            node = stack.pop()
            if node.owner:
                yield node.owner[1], node.owner[2]
            stack.extend(node.children.values())


def without_spaces(text: Column) -> Column:
    """The text compared: null as empty, every white-space character deleted."""
    return F.translate(F.coalesce(text, F.lit("")), SPACES, "")


def _merge(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row per distinct text of a batch, in the batch's order, with its copies counted."""
    trie = PatriciaTrie()
    columns = [batch.column(c).to_pylist() for c in ("_bytes", "_chars", "_id", "_tie", "_copies")]
    for at, (key, chars, doc_id, tie, copies) in enumerate(zip(*columns, strict=True)):
        trie.insert(key, (-chars, doc_id is None, doc_id or 0, tie), at, copies)
    kept = sorted(trie.owners())
    out = batch.take(pa.array([at for at, _ in kept], pa.int64()))
    counts = pa.array([copies for _, copies in kept], pa.int64())
    arrays = [counts if name == "_copies" else out.column(name) for name in out.schema.names]
    return pa.RecordBatch.from_arrays(arrays, schema=batch.schema)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Before the shuffle: one row per distinct text of each batch."""
    for batch in batches:
        yield _merge(batch)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """After it: owners of a partition sorted by length and hash.

    Only the owners under the last prefix of a batch can meet further copies; they wait for
    the next batch, everything before them is final.
    """
    waiting = None
    for batch in batches:
        if waiting is not None:
            batch = pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
        batch = _merge(batch)
        last, start = batch.num_rows - 1, batch.num_rows - 1
        while start and all(batch.column(c)[start - 1] == batch.column(c)[last] for c in ("_length", "_hash")):
            start -= 1
        if start:
            yield batch.slice(0, start)
        waiting = batch.slice(start)
    if waiting is not None:
        yield waiting


def owners(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The row that stays of each group of equal texts, as the struct ``row``, its ``digest`` and ``group_size``.

    Of equal texts the row with the most code points in its original text stays, then the
    smallest id (null last), then one fixed by a hash of the text; of fully repeated rows one
    stays.  Null counts as empty, and all empty texts form one group.  ``digest`` is the SHA-256
    of the text without white space.  The rows travel inside a struct, so no column name clashes.
    """
    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_bytes", without_spaces(F.col("_row").getField(text)).cast("binary"))

    key = without_spaces(F.col(text))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
        F.octet_length(key).alias("_length"),
        F.xxhash64(key).alias("_hash"),
        F.coalesce(F.char_length(text), F.lit(0)).alias("_chars"),
        F.col(doc_id).cast("long").alias("_id"),
        F.xxhash64(text).alias("_tie"),
        F.lit(1).cast("long").alias("_copies"),
    )
    parts = map_batches(keyed(rows), _combine, keyed(rows).schema).drop("_bytes")
    parts = parts.repartition("_length", "_hash").sortWithinPartitions("_length", "_hash")
    kept = map_batches(keyed(parts), _settle, keyed(parts).schema)
    return kept.select(
        F.col("_row").alias("row"),
        F.sha2("_bytes", 256).alias("digest"),
        F.col("_copies").alias("group_size"),
    )


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Fully repeated rows (same id and length, equal text) are numbered, so exactly one row of
    each group is ``kept``.  Only identifiers, lengths and digests are joined, never texts.
    """
    chars = F.coalesce(F.char_length("text"), F.lit(0))
    kept_chars = F.coalesce(F.char_length("row.text"), F.lit(0))
    found = owners(docs.select("doc_id", "text")).select(
        F.col("digest").alias("text_sha256"), F.col("row.doc_id").alias("keep_id"), "group_size", kept_chars.alias("keep_chars")
    )
    rows = docs.select("doc_id", chars.alias("chars"), F.sha2(without_spaces(F.col("text")), 256).alias("text_sha256"))
    same = Window.partitionBy("doc_id", "chars", "text_sha256").orderBy("doc_id")
    rows = rows.withColumn("repeat", F.row_number().over(same))
    first = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    return rows.join(found, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (first & (F.col("repeat") == 1)).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, one per group of equal texts, with the columns of ``docs``."""
    return owners(docs).select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
