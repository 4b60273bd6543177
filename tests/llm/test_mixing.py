"""Source mixing: exact quotas, targets met to the word, repeatable results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tillroll.llm import mixing

SCHEMA = "doc_id long, text string, source string, shard int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (i % 50), "abc"[i % 7 % 3], 1) for i in range(400)]
    rows += [(400, None, None, 2), (401, "", "empty", 2), (402, " one\ttwo\n", None, 2), (402, " one\ttwo\n", None, 2), (None, "x", "a", 3)]
    return spark.createDataFrame(rows, SCHEMA)


def expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share by weight, cut at the limit, share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    total, target, open_ = 1.5 * sum(sizes.values()), {}, set(names)
    while open_:
        left = total - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 2.0 * sizes[s] for s in over}
        open_ -= over
    return target


def test_sources_meet_their_targets_to_the_word(docs):
    rows = mixing.mix_amounts(docs).collect()
    sources = dict(docs.withColumn("n", F.struct("doc_id", "source")).select("doc_id", "source").distinct().collect())
    assert len(rows) == docs.count()
    sizes, taken, target = {}, {}, {}
    for r in rows:
        source = sources[r.doc_id]
        sizes[source] = sizes.get(source, 0) + r.size
        taken[source] = taken.get(source, 0) + r.taken
        target[source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert target == pytest.approx(expected_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 2 for s in sizes)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_amounts(docs.repartition(5)).collect()))


def test_mixed_documents_are_whole_and_near_the_amounts_taken(docs):
    planned = {r.source: r for r in docs.select("doc_id", "source").distinct().join(mixing.mix_amounts(docs), "doc_id").groupBy("source").agg(F.sum("taken").alias("n"), F.max("size").alias("most")).collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.exceptAll(docs.unionByName(docs)).isEmpty()
    size = mixing.size_in_words(F.col("text"))
    for source, words in mixed.groupBy("source").agg(F.sum(size)).collect():
        assert abs(words - planned[source].n) <= planned[source].most / 2 + 2


def test_small_blocks_and_shards_take_the_same_words(docs):
    sized = mixing.with_size(docs)
    plan = mixing.plan_mix(sized, block_words=300, shard_words=1000)
    takes = mixing.with_takes(sized, plan).select("target", "source", F.explode("takes").alias("t"))
    per_shard = {r[0]: r[1] for r in takes.groupBy("t.shard").agg(F.sum("t.words")).collect()}
    assert len(per_shard) > 8
    for r in takes.groupBy("source").agg(F.sum("t.words").alias("n"), F.first("target").alias("target")).collect():
        assert abs(r.n - r.target) <= 2


def test_the_tree_decides_which_documents_are_taken(docs, monkeypatch):
    def taken():
        rows = mixing.mix_amounts(docs.where("doc_id is not null")).collect()
        per_source = {}
        for r in rows:
            per_source.setdefault((r.source_size, r.target), []).append(r.taken)
        assert all(r.taken <= 2 * r.size for r in rows)
        assert all(abs(sum(words) - key[1]) <= 2 for key, words in per_source.items())
        return sorted((r.doc_id, r.taken) for r in rows)

    drawn = taken()
    least = lambda total, marked, drawn, chance: F.greatest(F.lit(0), drawn - (total - marked)).cast("long")
    monkeypatch.setattr(mixing, "hypergeometric", least)
    assert taken() != drawn


def test_shards_draw_their_quotas_without_repeats(spark):
    quotas = spark.createDataFrame([(1, 50, 1, 9, 20), (2, 7, 0, 9, 3), (3, 5, 2, 0, 0)], "at int, slots long, passes long, open long, last long")
    rows = mixing._dealt(quotas, 3).collect()
    assert len({(r.at, r.slot, r["pass"]) for r in rows}) == len(rows) == 100 + 7 + 10
    drawn = {at: sum(r.at == at and not r.spare for r in rows) for at in (1, 2, 3)}
    assert drawn == {1: 70, 2: 3, 3: 10}


def test_hypergeometric_follows_the_exact_distribution(spark):
    total, marked, drawn = 30, 12, 9
    ways = [math.comb(marked, k) * math.comb(total - marked, drawn - k) / math.comb(total, drawn) for k in range(drawn + 1)]
    chances = [0.001, 0.05, 0.3, 0.5, 0.77, 0.95, 0.9999]
    expected = [next(k for k in range(drawn + 1) if sum(ways[: k + 1]) >= c) for c in chances]
    rows = spark.createDataFrame([(c,) for c in chances], "c double")
    draw = mixing.hypergeometric(*(F.lit(n).cast("long") for n in (total, marked, drawn)), F.col("c"))
    assert [r[0] for r in rows.select(draw).collect()] == expected


def test_splitting_keeps_every_quota(spark):
    quotas = spark.createDataFrame([([1, 2, 3], [1000, 7, 0])], "sources array<long>, draws array<long>")
    shards = [r.draws for r in mixing.split_quotas(quotas, 3).collect()]
    assert len(shards) == 8 and [sum(c) for c in zip(*shards)] == [1000, 7, 0]
    assert max(map(sum, shards)) - min(map(sum, shards)) <= 3


def test_no_documents(spark):
    assert mixing.mix_amounts(spark.createDataFrame([], SCHEMA)).count() == 0
