"""How far the word use of sources differs from each other and from their language.

First every term's documents are counted exactly, and only terms in enough documents are kept.  The
kept terms go into minimal perfect hashes, sharded by language, which travel to all tasks.  A second
pass over the texts looks its terms up there, checks them against the stored keys, and counts in
one dense array per source.  Hashes have a fixed room: the most frequent terms get it, and the counts of
all others are joined with their table instead.
"""

from __future__ import annotations

import pickle
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import map_batches, stored

#: Documents of its language that a term must be in.
DOCUMENTS = 3

#: Shares are counted in units of 1 / PARTS; terms listed per source.
PARTS, TOP = 1_000_000_000, 200

#: Terms in all broadcast hashes together, and in one of them.
HASHED, SHARD = 2_000_000, 250_000

#: Counts that a task holds before it hands them on, and cells of a source-by-term table.
HELD, SLOTS, CELLS = 200_000, 16_000_000, 500_000

#: Letters in lower case; ASCII characters that are no letters become blanks.
_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of letters and of characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


class PerfectHash:
    """A minimal perfect hash: each key has a slot of its own, from 0 without gaps.

    Keys that share no place with another in a bit table twice their number settle there; the
    others try the next, smaller table.  A slot is the number of bits set before the key's own.
    ``keys`` are stored by slot, so that other terms are recognised as unknown.
    """

    def __init__(self, keys: pa.Array) -> None:
        names, left = keys.to_numpy(zero_copy_only=False), np.arange(len(keys))
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        order, made = [], 0
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            place = _places(names[left], len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            before = made + np.cumsum(np.r_[0, _bits(words[:-1])])
            self.levels.append((words, before))
            settled = alone[place]
            order.append(left[settled][np.argsort(place[settled])])
            made, left = made + len(order[-1]), left[~settled]
        self.keys = keys.take(pa.array(np.concatenate([*order, left])))

    def slots(self, names: np.ndarray) -> np.ndarray:
        """The slot of each name, -1 for those that are no keys."""
        found, left = np.full(len(names), -1), np.arange(len(names))
        for level, (words, before) in enumerate(self.levels):
            place = _places(names[left], level, 64 * len(words))
            word, bit = words[place // 64], (place % 64).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = _bits(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (before[place // 64] + below)[here]
            left = left[~here]
        at = np.flatnonzero(found >= 0)
        same = pc.equal(self.keys.take(pa.array(found[at])), pa.array(names[at], pa.binary()))
        found[at[~same.to_numpy(zero_copy_only=False)]] = -1
        return found


def _bits(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).astype(np.int64)


def _places(names: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below ``size`` for each name, by another hash function per level."""
    return (pd.util.hash_array(names, hash_key=f"{level:016d}", categorize=False) % np.uint64(size)).astype(np.int64)


def _document_counts(docs: DataFrame) -> DataFrame:
    """Rows of ``lang``, ``term`` and ``documents``, still to be summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                held[lang].update(set(terms(text.as_py())))
            if sum(map(len, held.values())) > HELD:
                yield from _listed(held, ["lang", "term", "documents"])
                held.clear()
        yield from _listed(held, ["lang", "term", "documents"])

    return map_batches(docs.select("lang", "text"), count, "lang string, term binary, documents long")


def _listed(held: dict, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Counters by group as rows: the group's values, the term and its count."""
    for group, counts in held.items():
        keys = [pa.array([value] * len(counts), pa.string()) for value in (group if isinstance(group, tuple) else (group,))]
        columns = [*keys, pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names)


def _hashes(kept: DataFrame, room: int, shard: int) -> tuple[dict[str, list[PerfectHash]], DataFrame]:
    """Hashes by language of the most frequent terms, ``room`` at most, and the table of all others."""
    level = F.floor(F.log2("documents")).cast("int")
    sizes = kept.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # 64 rows at most
    within = np.cumsum([s["count"] for s in sizes]) <= room
    lowest = min((s.level for s, fits in zip(sizes, within, strict=True) if fits), default=64)
    hashed = kept.where(level >= lowest)
    parts = hashed.groupBy("lang").agg(F.ceil(F.count("*") / shard).cast("int").alias("shards"))
    hashed = hashed.join(parts, "lang").withColumn("shard", (F.crc32("term") % F.col("shards")).cast("int"))

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        made = pickle.dumps(PerfectHash(rows["term"].combine_chunks()))
        return pa.table({"lang": [key[0].as_py()], "shard": pa.array([key[1].as_py()], pa.int32()), "hash": [made]})

    made = hashed.select("lang", "shard", "term").groupBy("lang", "shard").applyInArrow(build, "lang string, shard int, hash binary")
    found: dict[str, list[PerfectHash]] = {}
    for row in sorted(made.collect(), key=lambda r: (r.lang, r.shard)):  # bounded by ``room``
        found.setdefault(row.lang, []).append(pickle.loads(row.hash))
    return found, kept.where(level < lowest)


def _term_counts(docs: DataFrame, kept: DataFrame, room: int, shard: int) -> DataFrame:
    """``lang``, ``source``, ``term`` and its ``count`` there, for all kept terms that occur."""
    hashes, others = _hashes(kept, room, shard)
    all_hashed = others.isEmpty()
    shared = docs.sparkSession.sparkContext.broadcast(hashes)
    names = ["lang", "source", "term", "count"]

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[tuple, Counter] = defaultdict(Counter)
        slots: dict[tuple, list[np.ndarray]] = {}  # dense counts per source, one array per shard

        def settle() -> Iterator[pa.RecordBatch]:
            """Move held counts to their slots; give those of terms without one, if they may be kept."""
            for group, counts in held.items():
                shards = shared.value.get(group[0], [])
                if group not in slots:
                    slots[group] = [np.zeros(len(s.keys), dtype=np.int64) for s in shards]
                names_, n = np.array([*counts, None], dtype=object)[:-1], np.fromiter(counts.values(), np.int64, len(counts))
                own = np.fromiter(map(zlib.crc32, counts), np.int64, len(counts)) % max(len(shards), 1)
                unknown = np.ones(len(n), dtype=bool)
                for number, hash_ in enumerate(shards):
                    mine = np.flatnonzero(own == number)
                    at = hash_.slots(names_[mine])
                    slots[group][number][at[at >= 0]] += n[mine[at >= 0]]
                    unknown[mine[at >= 0]] = False
                if not all_hashed and unknown.any():
                    yield from _listed({group: dict(zip(names_[unknown], n[unknown].tolist(), strict=True))}, names)
            held.clear()

        def emptied() -> Iterator[pa.RecordBatch]:
            for group, arrays in slots.items():
                for hash_, counts in zip(shared.value.get(group[0], []), arrays, strict=True):
                    used = np.flatnonzero(counts)
                    keys = [pa.array([value] * len(used), pa.string()) for value in group]
                    columns = [*keys, hash_.keys.take(pa.array(used)), pa.array(counts[used])]
                    yield pa.RecordBatch.from_arrays(columns, names)
            slots.clear()

        for batch in batches:
            groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
            for group, text in zip(groups, batch.column("text"), strict=True):
                held[group].update(terms(text.as_py()))
            if sum(map(len, held.values())) > HELD:
                yield from settle()
            if sum(len(a) for arrays in slots.values() for a in arrays) > SLOTS:
                yield from emptied()
        yield from settle()
        yield from emptied()

    counted = map_batches(docs.select(*names[:2], "text"), recount, "lang string, source string, term binary, count long")
    counted = counted.groupBy(*names[:3]).agg(F.sum("count").alias("count"))
    return counted if all_hashed else counted.join(kept, ["lang", "term"], "left_semi").select(*names)


def _share(count: Column, total: Column, kept: Column) -> Column:
    """1 + the whole part of PARTS (count + 1) / (total + kept); null without kept terms."""
    exact = "decimal(38,0)"
    return 1 + F.call_function("div", (count + 1).cast("decimal(28,0)") * PARTS, F.nullif(total + kept, F.lit(0)).cast(exact))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, top: int = TOP, room: int = HASHED, shard: int = SHARD) -> DataFrame:
    """For each source in each language, its distance to the other sources and its most telling terms.

    Columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part ``pair`` the item is each other
    source of the language, in part ``term`` each of the ``top`` terms that the source uses more than its
    language does.  A value is (p - q)**2 / q in whole numbers, p and q being a term's share in the source
    and in what it is compared with, each count raised by one; pairs sum it over all kept terms.
    Null texts, languages and sources count as empty ones, repeated rows as further documents.
    A pair of sources is one row of the result, so sources of a language must be few enough for that.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = _document_counts(docs).groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
    kept = stored(kept.where(F.col("documents") >= DOCUMENTS), "kept-terms")
    counts = stored(_term_counts(docs, kept, room, shard), "term-counts")

    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("kept"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    sources = stored(sources.fillna(0, ["total", "kept"]), "sources")
    known = counts.join(sources, ["lang", "source"])
    known = known.select("lang", "source", "term", _share(F.col("count"), F.col("total"), F.col("kept")).alias("p"), "count")

    totals = sources.groupBy("lang").agg(F.sum("total").alias("total"), F.first("kept").alias("kept"))
    whole = counts.groupBy("lang", "term").agg(F.sum("count").alias("count")).join(totals, "lang")
    whole = whole.select("lang", "term", _share(F.col("count"), F.col("total"), F.col("kept")).alias("q"))
    telling = known.join(whole, ["lang", "term"]).where("p > q")
    telling = telling.select("lang", "source", F.decode("term", "UTF-8").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    parts = {"pair": _pair_distances(known, sources), "term": telling}
    ranked = {name: rows.withColumn("rank", F.row_number().over(order)) for name, rows in parts.items()}
    ranked["term"] = ranked["term"].where(F.col("rank") <= top)
    pair, term = (rows.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank") for name, rows in ranked.items())
    return pair.unionByName(term)


def _pair_distances(known: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``, summed over all kept terms."""
    in_lang = Window.partitionBy("lang")
    rows = sources.withColumn("chunks", F.ceil((F.col("kept") * F.count("*").over(in_lang) + 1) / CELLS).cast("int"))
    chunks = rows.select("lang", "chunks").distinct()
    rows = rows.select("lang", "source", _share(F.lit(0), F.col("total"), F.col("kept")).alias("unused"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    cells = known.join(chunks, "lang").select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), "chunks").cast("int").alias("chunk"))

    def compare(key: tuple, used: pa.Table, all_: pa.Table) -> pa.Table:
        names = all_["source"].combine_chunks()
        column = used["term"].combine_chunks().dictionary_encode()
        share = np.repeat(all_["unused"].fill_null(1).to_numpy()[:, None], len(column.dictionary), axis=1)
        row = pc.index_in(used["source"], value_set=names)
        share[row.to_numpy(), column.indices.to_numpy()] = used["p"].to_numpy()
        sums = np.array([((own - share) ** 2 // share).sum(axis=1) for own in share]).reshape(len(names), len(names))
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        lang = pa.array([key[0].as_py()] * len(a), pa.string())
        return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": sums[a, b]})

    both = cells.groupBy("lang", "chunk").cogroup(rows.groupBy("lang", "chunk"))
    found = both.applyInArrow(compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
