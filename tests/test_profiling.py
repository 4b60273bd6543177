"""Profiles: approximate distinct counts stay close to the exact ones."""

from __future__ import annotations


def test_approximate_profile_is_close(spark, sf0001):
    from tillroll.operators.profiling import column_profile
    from tillroll.plans.jobs import _feed

    feed = _feed(spark, sf0001)
    exact = {r.column_name: r.distinct_count for r in column_profile(feed).collect()}
    approx = {r.column_name: r.distinct_count for r in column_profile(feed, exact_distinct=False).collect()}
    assert exact.keys() == approx.keys()
    for name, n in exact.items():
        assert abs(approx[name] - n) <= max(2, 0.05 * n), name


def test_profile_job_saves_the_rest_of_the_profile(spark, sf0001):
    from tillroll.plans import jobs
    from tillroll.session import job_dir

    assert jobs.feed_profile(spark, sf0001).count() == 20
    saved = {n: spark.read.parquet(f"{job_dir(spark, 'feed_profile')}/{n}") for n in ("shape", "duplicates", "numeric")}
    assert saved["shape"].first() == jobs.feed_shape(spark, sf0001).first()
    assert saved["duplicates"].first() == jobs.duplicate_row_count(spark, sf0001).first()
    assert saved["numeric"].count() == jobs.numeric_summary(spark, sf0001).count() > 0
