"""Exact quantiles equal a brute-force sort; approximate ones stay within their rank error."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators.quantiles import approx_quantiles, exact_quantiles, long_values


def _interpolated(values, q):
    s = sorted(values)
    pos = q * (len(s) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return s[lo] + (s[hi] - s[lo]) * (pos - lo)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_sorting(spark, seed):
    rng = np.random.default_rng(seed)
    a = rng.integers(-50, 50, 997).astype(float)  # many repeats
    b = rng.lognormal(3, 2, 1500).round(2)  # long tail
    c = [7.0]  # one value
    rows = [(float(x), None, None) for x in a] + [(None, float(x), None) for x in b] + [(None, None, 7.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(5)
    got = {r.column_name: r for r in exact_quantiles(long_values(df, ["a", "b", "c"])).collect()}
    for name, values in (("a", list(a)), ("b", list(b)), ("c", c)):
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert math.isclose(getattr(got[name], col), _interpolated(values, q), rel_tol=1e-12, abs_tol=1e-9)


def test_approx_quantiles_rank_error(spark):
    rng = np.random.default_rng(7)
    values = sorted(rng.normal(100, 30, 20000).round(2).tolist())
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = approx_quantiles(long_values(df, ["x"]), accuracy=10000).first()
    n = len(values)
    for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        v = getattr(row, col)
        ranks = [i for i, x in enumerate(values) if x == v]
        assert ranks, "value must be one of the column's values"
        assert min(abs(r - q * n) for r in ranks) <= 0.001 * n


def test_nulls_and_nan_are_skipped(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "x double")
    row = exact_quantiles(long_values(df, ["x"])).first()
    assert (row.p25, row.p50, row.p75) == (1.5, 2.0, 2.5)
    assert long_values(df, ["x"]).where(F.col("value").isNull()).count() == 0
