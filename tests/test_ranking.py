"""Ranks found by counting equal those of a plain sort, whatever repeats."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators.ranking import numbered, order_statistics


@pytest.mark.parametrize("few", [20, 10_000])
def test_values_at_ranks_match_sorting(spark, few):
    rng = np.random.default_rng(4)
    columns = {
        "spread": rng.normal(0, 1e6, 4000).tolist(),
        "mostly one value": [0.0] * 3000 + rng.integers(-3, 9, 500).astype(float).tolist(),
        "one row": [5.0],
        "infinite ends": [float("inf"), float("-inf"), 1.0, 2.0, 2.0],
    }
    rows = [(name, v) for name, values in columns.items() for v in values]
    frame = spark.createDataFrame(rows, "column_name string, value double").repartition(6)
    wanted = lambda n: {0, n // 7, n // 2, n - 1}
    found = order_statistics(frame, wanted, splits=16, few=few)
    for name, values in columns.items():
        assert found[name] == (len(values), {r: sorted(values)[r] for r in wanted(len(values))}), name


def test_whole_numbers_beyond_the_precision_of_doubles(spark):
    values = [2**60 + i for i in range(300)]
    frame = spark.createDataFrame([("big", v) for v in values], "column_name string, value bigint")
    n, at = order_statistics(frame, lambda n: [0, 150, 299], splits=8, few=50)["big"]
    assert (n, at) == (300, {0: values[0], 150: values[150], 299: values[299]})


def test_no_values_no_columns(spark):
    assert order_statistics(spark.createDataFrame([], "column_name string, value double"), lambda n: [0]) == {}


def test_numbering_uses_several_ranges_and_skips_none(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"), F.lit("x").alias("other"))
    got = numbered(rows.repartition(9), [F.col("v").desc()], "place")
    assert got.columns == ["v", "other", "place"]
    assert all(r.place == 5000 - r.v for r in got.collect())
    assert numbered(rows.where("v < 0"), [F.col("v")], "place").count() == 0
