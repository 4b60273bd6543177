"""Merges: inserts, partial updates, repeated keys, idempotence, partitioning invariance."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.operators.merge import upsert
from tillroll.schemas import TableSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPEC = TableSpec(
    "t",
    T.StructType(
        [
            T.StructField("k", T.StringType()),
            T.StructField("a", T.IntegerType()),
            T.StructField("u", T.IntegerType()),
        ]
    ),
    "k",
    ("u",),
)


def _source(spark, rows):
    # rows: (key, a, u, order)
    return spark.createDataFrame(rows, "k string, a int, u int, o long")


def _merge(spark, target_rows, source_rows):
    target = spark.createDataFrame(target_rows, "k string, a int, u int")
    out = upsert(target, _source(spark, source_rows), SPEC, source_order=F.col("o"))
    return sorted(tuple(r) for r in out.collect())


def test_insert_update_keep(spark):
    got = _merge(
        spark,
        [("x", 1, 10), ("y", 2, 20)],
        [("y", 99, 21, 1), ("z", 3, 30, 2), ("z", 4, 31, 3)],
    )
    # y keeps a, takes u; z takes a from its first row and u from its last row.
    assert got == [("x", 1, 10), ("y", 2, 21), ("z", 3, 31)]


def test_update_to_null_is_kept(spark):
    assert _merge(spark, [("x", 1, 10)], [("x", 5, None, 1)]) == [("x", 1, None)]


def test_repeated_target_rows_collapse_to_one_whole_row(spark):
    got = _merge(spark, [("x", 2, 5), ("x", 1, 9), ("x", 1, 9)], [])
    assert got == [("x", 1, 9)]


keys = st.sampled_from(["a", "b", "c", "d"])
small = st.integers(-3, 3)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    target=st.lists(st.tuples(keys, small, small), max_size=6, unique_by=lambda r: r[0]),
    source=st.lists(st.tuples(keys, small, small), max_size=6),
)
def test_merging_twice_equals_merging_once(spark, target, source):
    src = [(k, a, u, i) for i, (k, a, u) in enumerate(source)]
    once = _merge(spark, target, src)
    twice = _merge(spark, once, src)
    assert once == twice
    # A brute-force merge gives the same table.
    expected = {k: (a, u) for k, a, u in target}
    firsts, lasts = {}, {}
    for k, a, u, _ in src:
        firsts.setdefault(k, a)
        lasts[k] = u
    for k in lasts:
        a = expected[k][0] if k in expected else firsts[k]
        expected[k] = (a, lasts[k])
    assert once == sorted((k, a, u) for k, (a, u) in expected.items())


def test_repartitioning_changes_nothing(spark):
    target = spark.createDataFrame([(str(i), i, i) for i in range(50)], "k string, a int, u int")
    src_rows = [(str(i % 70), i, -i, i) for i in range(140)]
    src = _source(spark, src_rows)
    a = upsert(target, src, SPEC, source_order=F.col("o"))
    b = upsert(target.repartition(7), src.repartition(3), SPEC, source_order=F.col("o"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_chosen_columns_have_the_values_of_the_whole_merge(spark):
    # Repeated keys on both sides, nulls, and batch rows that share their place in the order.
    target = spark.createDataFrame([("x", 2, 1), ("x", 1, 9), ("y", None, 5), ("y", 3, 4)], "k string, a int, u int")
    src = _source(spark, [("x", 7, 70, 1), ("z", 5, 50, 2), ("z", 4, 60, 2), ("z", 9, None, 3), ("w", None, 1, 1), ("w", 2, 0, 1)])
    whole = upsert(target, src, SPEC, F.col("o"))
    for columns in (["a"], ["u"], ["k", "a"], ["u", "k"], ["k"]):
        some = upsert(target, src, SPEC, F.col("o"), columns=columns)
        assert some.columns == columns
        assert sorted(map(str, some.collect())) == sorted(map(str, whole.select(*columns).collect()))
    plan = upsert(target, src, SPEC, F.col("o"), columns=["a"])._jdf.queryExecution().optimizedPlan().toString()
    assert "max(" not in plan and not re.search(r"\bu, u#", plan)  # neither last rows nor later columns are worked out


def test_rows_are_sorted_once_for_a_merge(spark):
    target = spark.createDataFrame([("x", 1, 10)], "k string, a int, u int")
    merged = upsert(target, _source(spark, [("y", 2, 20, 1)]), SPEC, F.col("o"))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[", plan)) == len(re.findall(r"\bExchange ", plan)) == 1


def test_error_mode_refuses_repeated_batch_keys(spark):
    import pytest

    target = spark.createDataFrame([("x", 1, 10)], "k string, a int, u int")
    once = _source(spark, [("y", 2, 20, 1)])
    assert sorted(map(tuple, upsert(target, once, SPEC, F.col("o"), on_duplicate="error").collect())) == [
        ("x", 1, 10),
        ("y", 2, 20),
    ]
    twice = _source(spark, [("y", 2, 20, 1), ("y", 3, 30, 2)])
    with pytest.raises(Exception):
        upsert(target, twice, SPEC, F.col("o"), on_duplicate="error").collect()


def test_migrated_keys_are_full_length_and_unique(spark, sf0001):
    from pyspark.sql import functions as F

    from tillroll.plans import jobs
    from tillroll.schemas import SALES_TABLE
    from tillroll.sources.warehouse import read_table

    moved = jobs.sale_key_migration(spark, sf0001)
    expected = F.md5(F.concat_ws("_", "order_id", "product_id", F.col("sale_date").cast("string")))
    assert moved.columns == SALES_TABLE.columns
    assert moved.where(~F.col("sale_id").eqNullSafe(expected)).isEmpty()
    sold = ["order_id", "product_id", "sale_date"]
    stored = read_table(spark, sf0001, SALES_TABLE).select(*sold)
    facts = jobs.sale_fact(spark, sf0001).select(*sold)
    assert moved.count() == moved.select("sale_id").distinct().count() == stored.union(facts).distinct().count()
