"""Hard negatives against brute force over small vectors with ties, nulls and odd components."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.negatives import NormIndex, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, v int, score double"


def brute_force(rows, is_anchor) -> set[tuple]:
    whole = {}
    for vec_id, v, label, *_ in rows:
        if None not in (vec_id, v, label) and all(x is not None and math.isfinite(x) for x in v):
            whole[vec_id] = (label, [math.floor(float(np.float32(x)) * 256) for x in v])
    out = set()
    for anchor, (label, q) in whole.items():
        if is_anchor(anchor):
            scored = sorted((-sum(map(int.__mul__, q, v)), i, other) for i, (other, v) in whole.items() if i != anchor)
            for positive, p, _ in [s for s in scored if s[2] == label][:5]:
                inside = [s for s in scored if s[2] != label and -50 * positive <= -100 * s[0] <= -95 * positive]
                out |= {(anchor, p, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(inside[:3], 1)}
    return out


@pytest.mark.parametrize("block", [40, 16_384])
def test_mined_rows_match_brute_force(spark, block):
    chance = np.random.default_rng(8)
    centres = chance.normal(0, 1, (3, 20))
    vectors = [(centres[i % 3] + chance.normal(0, 0.8, 20)).round(1) for i in range(200)]
    rows = [(i, [float(x) for x in v], i % 4) for i, v in enumerate(vectors)]
    rows += [(200 + i, rows[i][1], i % 5) for i in range(30)]  # copies, so ties
    rows += [(300, None, 1), (301, [1.0, None], 1), (302, [float("nan")], 1), (303, [1.0], None), (304, [], 2), (305, [0.0] * 20, 2)]
    rows += [(None, [1.0] * 20, 1), (306, [3.0, 3.0], 3), (307, [float("inf")] * 20, 3), (308, [1.0] * 20, 77)]
    frame = spark.createDataFrame([(*r, "clash", 0, 0.5) for r in [*rows, rows[0]]], SCHEMA).repartition(5)
    found = hard_negatives(frame, F.col("vec_id") % 10 == 0, block=block).collect()
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert len(found) == len(expected) > 100 and {tuple(r) for r in found} == expected


def test_nothing_to_mine(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1, "", 0, 0.0)], SCHEMA)
    assert hard_negatives(one, F.col("vec_id") == 1).count() == 0


def test_the_index_leaves_dimensions_out_and_loses_no_pair():
    chance = np.random.default_rng(2)
    y, q = (chance.integers(-99, 99, (n, 64)).astype(float) for n in (500, 20))
    exact = q @ y.T
    least = np.sort(exact, axis=1)[:, -5]
    index = NormIndex(y, least.min(), np.sqrt((q**2).sum(axis=1)).max())
    assert (index.left_out > 0).any()
    i, row, score = index.above(q, least)
    assert sorted(zip(i, row, score)) == sorted((a, b, exact[a, b]) for a, b in np.argwhere(exact >= least[:, None]))
