"""Packing tokenized documents into training sequences with the sum-of-squares rule.

Documents longer than a sequence are cut into full pieces and one shorter first piece.  Full
pieces fill sequences of their own; every other piece goes where the sum of the squared numbers
of open sequences per residual gap becomes smallest, which keeps gaps of every size at hand.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import map_batches, stored

#: Tokens in a sequence, and the id that ends every document.
CAPACITY, END = 2048, 0

#: Pieces packed together by one task; more tasks than one lose less than a sequence per gap each.
PIECES_PER_TASK = 200_000

#: How byte-level BPE splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def sum_of_squares(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, placed one by one in the given order.

    With n[g] open sequences of gap g, placing a length in a gap g changes the sum of squares by
    2 (n[g - length] - n[g] + 1), or 1 - 2 n[g] if it closes the sequence, and opening a sequence
    by 2 n[capacity - length] + 1.  The smallest change wins; of equal ones the smallest gap.
    """
    opened: list[list[int]] = [[] for _ in range(capacity + 1)]
    n = np.zeros(capacity + 1, dtype=np.int64)
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    made, never = 0, np.iinfo(np.int64).max
    for at, length in enumerate(lengths.tolist()):
        gaps = n[length:capacity]
        change = np.where(gaps > 0, 2 * (n[: capacity - length] - gaps + 1), never)
        if len(change) and gaps[0] > 0:
            change[0] = 1 - 2 * gaps[0]
        fresh = 2 * n[capacity - length] + 1 if length < capacity else 0
        best = int(change.argmin()) if len(change) else 0
        if len(change) and change[best] <= fresh:
            gap = length + best
            sequence[at] = opened[gap].pop()
            n[gap] -= 1
        else:
            gap, sequence[at] = capacity, made
            made += 1
        offset[at] = capacity - gap
        if gap > length:
            opened[gap - length].append(sequence[at])
            n[gap - length] += 1
    return sequence, offset


def fewest_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Place all lengths in a good order; returns sequence numbers and offsets in the given order.

    The rule works best when lengths arrive mixed and the short ones, which fit anywhere, come
    last; few pieces do better from long to short.  Both orders are tried.
    """
    mixed = np.random.default_rng(0).permutation(len(lengths))
    falling = np.argsort(-lengths, kind="stable")
    short = lengths < capacity // 10
    orders = [np.concatenate([mixed[~short[mixed]], falling[short[falling]]]), falling]
    placed = [(order, *sum_of_squares(lengths[order], capacity)) for order in orders]
    order, sequence, offset = min(placed, key=lambda p: p[1].max(initial=0))
    back = np.argsort(order)
    return sequence[back], offset[back]


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    ``tokenizer`` is a file of byte-pair ranks, ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR`` by
    default.  The ``.json`` file of the same name, if there is one, lists the tokens added to them, each
    of which is one id wherever a text holds it.  That file also serves texts with about a million
    white-space characters in a row, which the faster encoder gives up on.  A document is its text's
    ids and END; a null text is an empty one.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()  # of fixed size; travels with the task's code
    added, description, described = {}, None, os.path.splitext(path)[0] + ".json"
    if os.path.exists(described):
        with open(described, encoding="utf-8") as file:
            text = file.read()
        added = {token["content"]: token["id"] for token in json.loads(text)["added_tokens"]}
        description = zlib.compress(text.encode())  # seldom needed, so it travels small

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = map(bytes.split, ranks.splitlines())
        ranks_of = {base64.b64decode(token): int(rank) for token, rank in pairs}
        encoding = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks_of, special_tokens=added)

        def ids_of(text: str) -> list[int]:
            try:
                return encoding.encode(text, allowed_special="all")
            except ValueError:  # its pattern matcher ran out of room
                if description is None:
                    raise
                from tokenizers import Tokenizer  # loaded by the few tasks that need it

                return Tokenizer.from_str(zlib.decompress(description).decode()).encode(text, add_special_tokens=False).ids

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*ids_of(text.as_py() or ""), END], dtype="<u4")
                first = (len(ids) - 1) % capacity + 1
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE_TYPES, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, _PIECE_NAMES)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(rows, cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


_PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def packed(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces of all documents.

    Short pieces are dealt at random to tasks of about ``per_task`` pieces, so that one more task
    costs a few sequences at most; only lengths travel, never tokens.  Repeated rows are packed
    like any other document.
    """
    pieces = token_pieces(docs, tokenizer, capacity).withColumn("number", F.monotonically_increasing_id())
    pieces = stored(pieces, "token-pieces")  # tokenized once; numbers are fixed from here on
    full = pieces.where(F.col("length") == capacity)
    short = pieces.where(F.col("length") < capacity)
    tasks = short.count() // per_task + 1

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number", ignore_index=True)
        sequence, offset = fewest_sequences(rows["length"].to_numpy(), capacity)
        ids = rows["number"].to_numpy()[pd.Series(sequence).drop_duplicates().sort_values().index]
        return rows.drop(columns="task").assign(sequence_id=ids[sequence], offset=offset)

    dealt = short.withColumn("task", F.pmod(F.xxhash64("number"), F.lit(tasks)))
    schema = short.withColumns({"sequence_id": F.col("number"), "offset": F.col("start")}).schema
    placed = dealt.groupBy("task").applyInPandas(place, schema)
    alone = full.withColumns({"sequence_id": F.col("number"), "offset": F.lit(0).cast("long")})
    return placed.unionByName(alone).drop("number")
