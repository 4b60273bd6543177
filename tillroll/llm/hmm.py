"""Language-model scores from a hidden Markov model of words.

Word counts of the whole training text are gathered first.  Baum-Welch runs forward and backward
over whole documents and adds up, for every word of the training text, how often each state is
expected to emit it.  The counts of frequent words travel to every task.  Those of all others stay in
a stored table, from which each block of texts is given the words it holds.  One is added to each
word's count, so every text has an exact probability, unseen words included; the scaled forward
recursion gives it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import map_batches, stored, words

#: Latent states, words told apart while the states start, and words whose counts travel to every
#: task.  Counts of all other words are joined.
STATES, SYMBOLS, LISTED = 8, 1 << 16, 1 << 18

#: Training passes over all documents, and over the few documents that the states start from.
PASSES, START_PASSES, START_DOCS = 2, 25, 1_500

#: Rows whose id has this remainder of its CRC-32 are held out of training.
FOLDS, HELD_OUT = 7, 2

#: The token that ends every text; no word is empty.
END = b""

#: Expected counts are rounded to this part of a token: they then add up exactly in any order, and
#: the many that are almost none take little room.
GRAIN = 1 / 1024

#: Expected tokens' worth of overall frequencies mixed into each state's.
PRIOR = 200.0


def _held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS == HELD_OUT


def word_counts(docs: DataFrame, room: int = 300_000) -> DataFrame:
    """``word`` (binary) and ``n`` over all texts and their ends; tasks hold ``room`` words at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(words(text.as_py()))
                if len(seen) > room:
                    yield out(seen)
                    seen = Counter()
            seen[END] += batch.num_rows
        yield out(seen)

    def out(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen, pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    return map_batches(docs.select("text"), count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Listed words by falling count (the end first), their counts, and totals of the training text."""

    rank: dict[bytes, int]
    counts: np.ndarray
    tokens: int
    types: int

    def unlisted(self, n: int) -> int:
        """Tokens of all words but the first ``n``."""
        return max(self.tokens - int(self.counts[:n].sum()), 0)

    def shared(self, n: int) -> float:
        """Sum of count + 1 over all words but the first ``n``, one unseen word among them."""
        return float(self.unlisted(n) + max(self.types - n, 0) + 1)

    def overall(self, n: int) -> np.ndarray:
        """Frequencies of the first ``n`` words, and of all others together."""
        amounts = np.append(self.counts[:n], self.shared(n))
        return amounts / amounts.sum()


@dataclass(frozen=True)
class Hmm:
    """Probabilities of the first state, of the next state, and of symbols (symbol, state)."""

    first: np.ndarray
    step: np.ndarray
    emit: np.ndarray


class Lanes:
    """Symbols of several texts laid out by time, the longest text first, so each step is one slice."""

    def __init__(self, texts: list[np.ndarray]) -> None:
        lengths = np.array([len(t) for t in texts])
        self.order = np.argsort(-lengths, kind="stable")
        lengths = lengths[self.order]
        time = np.concatenate([np.arange(n) for n in lengths])
        flat = np.concatenate([texts[i] for i in self.order])
        self.symbols = flat[np.argsort(time, kind="stable")]
        self.active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        self.ends = np.cumsum(self.active)

    def forward(self, model: Hmm, keep: bool = False) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
        """ln likelihood of each text as given; with ``keep`` also the scaled states and the scales."""
        likelihood, state = np.zeros(self.active[0]), None
        states = np.empty((len(self.symbols), len(model.first)), dtype=np.float32) if keep else None
        scales = np.empty(len(self.symbols), dtype=np.float32) if keep else None
        for n, end in zip(self.active.tolist(), self.ends.tolist(), strict=True):
            state = np.broadcast_to(model.first, (n, len(model.first))) if state is None else state[:n] @ model.step
            state = state * model.emit[self.symbols[end - n : end]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            likelihood[:n] += np.log(scale)
            if keep:
                states[end - n : end], scales[end - n : end] = state, scale
        out = np.empty_like(likelihood)
        out[self.order] = likelihood
        return out, states, scales

    def expected(self, model: Hmm) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of first states, steps between states, and symbols by state."""
        _, states, scales = self.forward(model, keep=True)
        back = np.ones((self.active[0], len(model.first)), dtype=np.float32)
        steps = np.zeros_like(model.step, dtype=np.float64)
        for t in range(len(self.active) - 1, 0, -1):
            n, end = int(self.active[t]), int(self.ends[t])
            here, before = slice(end - n, end), int(self.ends[t - 1] - self.active[t - 1])
            ahead = model.emit[self.symbols[here]] * back[:n] / scales[here, None]
            states[here] *= back[:n]
            steps += states[before : before + n].T @ ahead
            back[:n] = ahead @ model.step.T
        states[: len(back)] *= back
        emitted = [np.bincount(self.symbols, states[:, k], minlength=len(model.emit)) for k in range(states.shape[1])]
        return states[: len(back)].sum(axis=0, dtype=np.float64), steps * model.step, np.stack(emitted, axis=1)


def _model(first: np.ndarray, steps: np.ndarray, emitted: np.ndarray, overall: np.ndarray) -> Hmm:
    """Probabilities from expected counts; ``overall`` symbol frequencies keep all of them above zero."""
    emit = (emitted + PRIOR * overall[:, None]) / (emitted.sum(axis=0) + PRIOR)
    first, steps = first + 1.0, steps + 1.0
    parts = first / first.sum(), steps / steps.sum(axis=1, keepdims=True), emit
    return Hmm(*(p.astype(np.float32) for p in parts))


def _start(docs: DataFrame, vocabulary: Vocabulary) -> Hmm:
    """A model learned from a few documents, in which all but the most frequent words share a symbol."""
    n = min(SYMBOLS, len(vocabulary.counts))
    overall = vocabulary.overall(n)
    chance = np.random.default_rng(0)
    emit = overall[:, None] * chance.uniform(0.5, 1.5, (n + 1, STATES))
    model = _model(np.ones(STATES), np.eye(STATES) * 50 + 1, emit / emit.sum(axis=0) * 1e4, overall)
    few = docs.orderBy(F.xxhash64("doc_id", "text")).limit(START_DOCS).select("text").toArrow()["text"].to_pylist()
    if few:
        rank = vocabulary.rank.get
        lanes = Lanes([np.minimum([*(rank(w, n) for w in words(t)), 0], n) for t in few])
        for _ in range(START_PASSES):
            model = _model(*lanes.expected(model), overall)
    listed = len(vocabulary.counts)
    parts = np.append(vocabulary.counts[n:] + 1, vocabulary.shared(listed)) / vocabulary.shared(n)
    emit = np.concatenate([model.emit[:n], parts[:, None] * model.emit[n]])
    return replace(model, emit=emit.astype(np.float32))


_COUNTS = [f"s{k}" for k in range(STATES)]


def _blocks(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts as numbers, many to a row: a word's rank, or behind all ranks its place in the row's ``far`` words."""
    listed = len(vocabulary.counts)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = vocabulary.rank.get
        for batch in batches:
            texts, far = [], {}
            for text in batch.column("text"):
                found = words(text.as_py())
                codes = np.fromiter((rank(w, -1) for w in found), dtype="<i4", count=len(found))
                for i in np.flatnonzero(codes < 0).tolist():
                    codes[i] = listed + far.setdefault(found[i], len(far))
                texts.append(np.append(codes, np.int32(0)))
            # Equal bytes of all numbers side by side, which compress well.
            codes = np.concatenate(texts).view(np.uint8).reshape(-1, 4).T.tobytes()
            columns = [batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist(), [len(t) for t in texts], codes, list(far)]
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, types, strict=True)], names)

    names = ["doc_id", "held_out", "lengths", "codes", "far"]
    types = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.binary())]
    schema = "doc_id array<long>, held_out array<boolean>, lengths array<int>, codes binary, far array<binary>"
    return stored(map_batches(rows, code, schema).withColumn("block", F.monotonically_increasing_id()), "coded-texts")


def _with_counts(blocks: DataFrame, learned: DataFrame) -> DataFrame:
    """Add ``learned``: count and expected state counts of each of a block's far words, in their order."""
    needed = blocks.select("block", F.posexplode("far").alias("at", "word")).join(learned, "word", "left")
    found = needed.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "n", *_COUNTS))).alias("learned"))
    return blocks.join(found, "block", "left")


@dataclass(frozen=True)
class WordModel:
    """A model of the listed words and of all others together, with what tells the others apart.

    ``mixed`` expected tokens at overall frequencies are part of ``states``, the expected counts of
    all other words by state; ``tokens`` and ``shared`` are their count and their count with one
    added for each word.
    """

    hmm: Hmm
    states: np.ndarray
    mixed: float
    tokens: int
    shared: float

    def of_block(self, row: dict[str, pa.Scalar]) -> tuple[list[np.ndarray], np.ndarray, Hmm]:
        """Texts of a block, the counts of its far words, and the model with these words behind the listed ones."""
        codes = np.frombuffer(row["codes"].as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<i4")[:, 0]
        texts = np.split(codes, np.cumsum(row["lengths"].values.to_numpy())[:-1])
        n, expected = np.zeros(len(row["far"].values)), np.zeros((len(row["far"].values), STATES))
        if "learned" in row and len(n):
            _, times, *states = (c.fill_null(0).to_numpy() for c in row["learned"].values.flatten())
            n, expected = times.astype(float), np.stack(states, axis=1).astype(float)
        # Each state's shares of the other words add up to one, an unseen word's included.
        share = ((expected * self.tokens + self.mixed * n[:, None]) / self.states + 1) / self.shared
        emit = np.concatenate([self.hmm.emit[:-1], (share * self.hmm.emit[-1]).astype(np.float32)])
        return texts, n, replace(self.hmm, emit=emit)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def train(docs: DataFrame, blocks: DataFrame, vocabulary: Vocabulary) -> tuple[WordModel, DataFrame]:
    """Baum-Welch: states start from a few documents, then learn from all that aren't held out.

    Returns the model and the blocks with the counts of their far words.
    """
    n = len(vocabulary.counts)
    overall = vocabulary.overall(n)
    mixed = PRIOR * float(overall[-1])
    model = WordModel(_start(docs, vocabulary), np.ones(STATES), mixed, vocabulary.unlisted(n), vocabulary.shared(n))
    names = ["row", "word", "n", *_COUNTS]
    given = blocks
    for _ in range(PASSES):

        def expect(batches: Iterator[pa.RecordBatch], model: WordModel = model) -> Iterator[pa.RecordBatch]:
            # Listed words first, then all others together, one row per state for steps, and one for first states.
            total = np.zeros((n + 1 + STATES + 1, STATES))
            for row in _rows(batches):
                texts, _, hmm = model.of_block(row)
                texts = [t for t, out in zip(texts, row["held_out"].as_py(), strict=True) if not out]
                if not texts:
                    continue
                first, steps, emitted = Lanes(texts).expected(hmm)
                far = np.round(emitted[n:] / GRAIN) * GRAIN
                total += np.concatenate([emitted[:n], far.sum(axis=0, keepdims=True), steps, first[None]])
                times = np.bincount(np.concatenate(texts), minlength=len(emitted))[n:]
                seen = np.flatnonzero(times)
                found = row["far"].values.take(pa.array(seen))
                columns = [pa.nulls(len(seen), pa.int64()), found, pa.array(times[seen]), *(pa.array(c) for c in far[seen].T)]
                yield pa.RecordBatch.from_arrays(columns, names)
            total = np.round(total / GRAIN) * GRAIN
            seen = np.flatnonzero(total.any(axis=1))
            columns = [pa.array(seen), pa.nulls(len(seen), pa.binary()), pa.nulls(len(seen), pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c) for c in total[seen].T)], names)

        parts = map_batches(given, expect, "row long, word binary, n long, " + ", ".join(f"{c} double" for c in _COUNTS))
        sums = parts.groupBy("row", "word").agg(F.sum("n").alias("n"), *[F.sum(c).cast("float").alias(c) for c in _COUNTS])
        sums = stored(sums, "state-counts")
        rows = sums.where("row is not null").select("row", *_COUNTS).toPandas()
        total = np.zeros((n + 1 + STATES + 1, STATES))
        total[rows["row"].to_numpy()] = rows[_COUNTS].to_numpy()
        model = replace(model, hmm=_model(total[-1], total[n + 1 : -1], total[: n + 1], overall), states=total[n] + mixed)
        given = _with_counts(blocks, sums.where("word is not null").drop("row"))
    return model, given


def language_scores(docs: DataFrame) -> DataFrame:
    """Score the whole text of every document.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability if tokens were independent, with
    one added to each count) and ``score``, the model's.  Null texts count as empty: one end.
    The session is set to remove shuffle files when a query ends, as every pass shuffles all texts.
    """
    docs.sparkSession.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    rows = docs.select(F.col("doc_id").cast("long"), _held_out(F.col("doc_id")).alias("held_out"), "text")
    training = rows.where("not held_out")
    counts = stored(word_counts(training), "word-counts")
    tokens, types = counts.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    listed = counts.where(F.octet_length("word") > 0).orderBy(F.desc("n"), "word").limit(LISTED - 1).toArrow()
    ends = counts.where(F.octet_length("word") == 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    names = [END, *listed["word"].to_pylist()]
    amounts = np.array([ends, *listed["n"].to_pylist()], dtype=np.int64)
    vocabulary = Vocabulary({w: i for i, w in enumerate(names)}, amounts, tokens, types)
    model, blocks = train(training, _blocks(rows, vocabulary), vocabulary)
    total = float(np.log10(tokens + types + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            texts, far, hmm = model.of_block(row)
            times = np.append(amounts, far)
            logs = np.log10(times + 1) - total
            likelihood = Lanes(texts).forward(hmm)[0] / np.log(10)
            known, base = [int((times[t] > 0).sum()) for t in texts], [float(logs[t].sum()) for t in texts]
            found = [pa.array([len(t) for t in texts]), pa.array(known), pa.array([tokens] * len(texts)), pa.array(base), pa.array(likelihood)]
            yield pa.RecordBatch.from_arrays([row["doc_id"].values, row["held_out"].values, *found], fields)

    fields = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return map_batches(blocks, score, schema)
