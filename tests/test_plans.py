"""Plans stay on the JVM, prune columns at the scan, and never window over raw lines unpartitioned."""

from __future__ import annotations

import re

import pytest

from tillroll.plans import jobs

# Jobs that only build a plan (the others write results as a side effect).
PLAN_ONLY = [
    "read_sales_feed", "feed_text_cleaning", "invoice_date_parse", "revenue_reconciliation",
    "sale_date_build", "row_rule_flags", "valid_feed_lines", "validation_summary",
    "reject_reason_counts", "sale_id_collisions", "customer_dimension", "product_dimension",
    "shipping_dimension", "payment_dimension", "date_dimension", "sale_fact", "sale_upsert",
    "customer_upsert", "product_upsert", "shipping_upsert", "payment_upsert",
    "date_insert_missing", "sales_overview", "feed_sales_overview", "loaded_sales_overview",
    "category_performance", "geo_performance", "cohort_retention", "loaded_cohort_retention",
    "shipping_performance", "payment_performance", "audit_amounts", "audit_null_keys",
    "audit_orphans", "audit_date_range", "audit_unique_keys", "audit_constraints",
    "referenced_keys", "feed_preview", "feed_shape", "column_info", "null_counts",
    "duplicate_row_count", "numeric_summary", "approx_numeric_quartiles", "first_seen_countries",
    "country_frequencies", "negative_value_counts", "unparsed_invoice_dates", "total_revenue",
    "average_revenue", "revenue_by_category", "revenue_by_country", "top_countries",
    "payment_share", "return_counts", "file_arrivals", "late_corrections", "file_redeliveries",
]


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", PLAN_ONLY)
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_report_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.sales_overview(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(re.findall(r"(\w+):", schema)) == sorted(
        ["order_id", "quantity_ordered", "discount_amount", "total_sale_amount"]
    )


def test_filters_reach_the_scan(spark, sf0001):
    from pyspark.sql import functions as F

    from tillroll.sources.feed import read_feed_table, typed_feed
    from tillroll.sources.warehouse import table_path

    feed = read_feed_table(spark, table_path(sf0001, "sales_feed"))
    df = typed_feed(feed).where(F.col("Year") == 2025)
    assert "PushedFilters: [IsNotNull(Year), EqualTo(Year,2025)]" in _plan(df)


def test_filters_on_a_report_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.payment_performance(spark, sf0001))
    assert "PushedFilters: [IsNotNull(payment_id)]" in plan


def test_no_cross_or_nested_loop_joins(spark, sf0001):
    for name in PLAN_ONLY:
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_unpartitioned_windows_only_follow_an_aggregate(spark, sf0001):
    """A window without partition keys must sit on aggregated rows, never on raw lines."""
    for name in ("category_performance", "payment_share", "first_seen_countries", "top_countries"):
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        tree = plan.split("\n\n")[0]
        lines = tree.splitlines()
        for i, line in enumerate(lines):
            if line.strip().lstrip("+- ").startswith("Window ") or "+- Window (" in line:
                below = "\n".join(lines[i + 1 :])
                assert "HashAggregate" in below or "SortAggregate" in below or "ObjectHashAggregate" in below, name
