"""A load never writes over the warehouse it reads, and readers skip half-written versions."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import data_dir
from tillroll.operators.audits import LAUNCH_DATE
from tillroll.plans import load
from tillroll.sources.feed import read_feed_table
from tillroll.sources.warehouse import empty_star, overlap, read_star, table_path, write_star

AS_OF, NOW = dt.date(2025, 12, 31), dt.datetime(2025, 12, 31, 2)


def test_locations_are_compared_as_the_file_system_sees_them(spark):
    assert overlap(spark, "/x/prev", "file:/x/prev/") and overlap(spark, "file:///x//prev", "/x/prev/new")
    assert overlap(spark, "/x/prev/old", "/x/prev") and not overlap(spark, "/x/prev", "/x/prev2")


@pytest.mark.parametrize("spelling", ["{}", "file:{}", "file://{}/"])
def test_the_previous_warehouse_is_never_the_output(spark, tmp_path, spelling):
    root = str(tmp_path / "prev")
    write_star(empty_star(spark), root)
    feed = read_feed_table(spark, table_path(data_dir("sf0.001"), "sales_feed"))
    with pytest.raises(ValueError, match="other than the previous"):
        load.load_batch(spark, feed, read_star(spark, root), spelling.format(root), AS_OF, NOW, LAUNCH_DATE)


def test_filters_reach_the_feed_scan(spark):
    feed = read_feed_table(spark, table_path(data_dir("sf0.001"), "sales_feed")).where("Quantity < 0").select("Quantity")
    plan = feed._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Quantity), LessThan(Quantity,0.0)]" in plan and "Exchange" not in plan
