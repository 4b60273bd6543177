"""Small helpers shared by the corpus operators: stored intermediates and word splitting."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillroll.session import new_run_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"

#: A word: a run of anything but those characters, as a regular expression.
WORD = r"[^\x20\x09-\x0D]+"


#: Most bytes of an Arrow batch handed to a Python worker.
BATCH_BYTES = 8 << 20


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, and expensive or
    order-dependent expressions are evaluated exactly once.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 with A-Z in lower case; null has none.

    ``bytes.lower`` and ``bytes.split`` touch ASCII only, which is the definition above.
    """
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class WordHashes(dict):
    """32-bit hashes of words, remembered for up to ``room`` words so that memory stays bounded."""

    def __init__(self, room: int = 100_000) -> None:
        super().__init__()
        self.room = room

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.room:
            self.clear()
        self[word] = value = zlib.crc32(word)
        return value

    def of(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), dtype=np.int64, count=len(found))


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """``mapInArrow`` with batches of at most BATCH_BYTES (or one row) and none empty.

    Spark's own limit counts rows only, so a few thousand long texts would fill a worker's memory.
    The session's setting for the size of batches is changed for that.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batch for batch in batches if batch.num_rows)

    return df.mapInArrow(run, schema)


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets holding ``a[i]`` and ``b[i]``; ``root`` maps items to their set's smallest item."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            flat = root[root]
            if np.array_equal(flat, root):
                break
            root = flat
    return root
