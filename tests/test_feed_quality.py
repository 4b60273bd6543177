"""Feed-quality jobs checked against brute force: redelivered files and per-file arrivals."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tests.conftest import data_dir
from tests.fixture_feed import FIRST_BATCH, SECOND_BATCH, feed_frame
from tillroll.operators.validation import file_redeliveries
from tillroll.plans import jobs
from tillroll.schemas import FEED_COLUMN_NAMES


def _brute_force(pdf: pd.DataFrame) -> list[tuple]:
    files = {}
    for (landed, name), group in pdf.groupby(["landed_at", "source_file"], dropna=False):
        rows = sorted(
            tuple("<null>" if pd.isna(v) else str(v) for v in rec)
            for rec in group[FEED_COLUMN_NAMES].itertuples(index=False, name=None)
        )
        files[(landed, name)] = rows
    out, seen = [], {}
    for key in sorted(files):
        fingerprint = tuple(files[key])
        if fingerprint in seen:
            first = seen[fingerprint]
            out.append((key[1], key[0], len(fingerprint), first[1], first[0]))
        else:
            seen[fingerprint] = key
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_redeliveries_match_brute_force(spark, scale):
    tables = data_dir(scale)
    got = [tuple(r) for r in jobs.file_redeliveries(spark, tables).collect()]
    pdf = pd.read_parquet(f"{tables}/sales_feed.parquet")
    want = _brute_force(pdf)
    norm = lambda rows: sorted((a, pd.Timestamp(b), c, d, pd.Timestamp(e)) for a, b, c, d, e in rows)
    assert norm(got) == norm(want)


def test_redelivery_of_a_small_file(spark):
    one = feed_frame(spark, FIRST_BATCH[:3], "a.csv", dt.datetime(2025, 6, 1))
    again = feed_frame(spark, list(reversed(FIRST_BATCH[:3])), "a_resent.csv", dt.datetime(2025, 6, 5))
    other = feed_frame(spark, FIRST_BATCH[:2] + SECOND_BATCH, "b.csv", dt.datetime(2025, 6, 3))
    rows = file_redeliveries(one.unionByName(again).unionByName(other)).collect()
    assert [(r.source_file, r.original_file, r.lines) for r in rows] == [("a_resent.csv", "a.csv", 3)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_error_on_the_feed(spark, scale):
    tables = data_dir(scale)
    pdf = pd.read_parquet(f"{tables}/sales_feed.parquet")
    for row in jobs.approx_numeric_quartiles(spark, tables).collect():
        values = sorted(v for v in pdf[row.column_name].tolist() if not pd.isna(v))
        n = len(values)
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks, (row.column_name, q)
            assert min(abs(r - q * n) for r in ranks) <= 0.001 * n + 1, (row.column_name, q)


def test_report_export_counts_match_the_reports(spark):
    tables = data_dir("sf0.01")
    saved = {r.report: r.result_rows for r in jobs.report_export(spark, tables).collect()}
    for name in ("sales_overview", "category_performance", "geo_performance", "cohort_retention",
                 "shipping_performance", "payment_performance"):
        assert saved[name] == getattr(jobs, name)(spark, tables).count(), name
