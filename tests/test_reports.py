"""The six warehouse reports against sums made with pandas from the stored tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tests.conftest import data_dir
from tillroll.operators import explore
from tillroll.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def stored(tables: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables, f"{name}.parquet"))


def facts_with(tables: str, dimension: str, key: str) -> pd.DataFrame:
    known = stored(tables, dimension)
    return stored(tables, "wh_sales").dropna(subset=[key]).merge(known.dropna(subset=[key]), on=key)


def by_key(frame, keys: int) -> dict:
    return {tuple(r[:keys]): tuple(r[keys:]) for r in frame.collect()}


def test_overview(spark, tables):
    sales, row = stored(tables, "wh_sales"), jobs.sales_overview(spark, tables).first()
    gross, discount = sales.total_sale_amount.dropna().sum(), sales.discount_amount.dropna().sum()
    assert row.total_orders == sales.order_id.nunique() and row.total_units_sold == sales.quantity_ordered.sum()
    assert row.gross_revenue == gross and row.total_discounts_given == discount
    assert float(row.average_order_value_aov) == pytest.approx(float(gross) / sales.total_sale_amount.count(), abs=0.0051)


def test_categories(spark, tables):
    found = by_key(jobs.category_performance(spark, tables), 2)
    rows = facts_with(tables, "wh_products", "product_id")
    groups = dict(list(rows.groupby(["category", "brand"], dropna=False)))
    whole = float(rows.total_sale_amount.dropna().sum())
    assert len(found) == len(groups)
    for key, group in groups.items():
        orders, units, revenue, share = found[tuple(None if pd.isna(k) else k for k in key)]
        assert (orders, units, revenue) == (group.order_id.nunique(), group.quantity_ordered.sum(), group.total_sale_amount.dropna().sum())
        assert float(share) == pytest.approx(100 * float(revenue) / whole, abs=0.0051)


def test_regions(spark, tables):
    found = by_key(jobs.geo_performance(spark, tables), 2)
    groups = dict(list(facts_with(tables, "wh_customers", "customer_id").groupby(["country", "region"], dropna=False)))
    expected = {
        tuple(None if pd.isna(k) else k for k in key): (
            g.customer_id.nunique(), g.order_id.nunique(), g.quantity_ordered.sum(), g.total_sale_amount.dropna().sum()
        )
        for key, g in groups.items()
    }
    assert found == expected


def test_cohorts(spark, tables):
    sales = stored(tables, "wh_sales").dropna(subset=["customer_id", "sale_date"])
    months: dict[str, set] = {}
    for customer, day in zip(sales.customer_id, sales.sale_date):
        months.setdefault(customer, set()).add(day.year * 12 + day.month - 1)
    size, active = {}, {}
    for seen in months.values():
        size[min(seen)] = size.get(min(seen), 0) + 1
        for month in seen:
            active[min(seen), month - min(seen)] = active.get((min(seen), month - min(seen)), 0) + 1
    expected = [
        (f"{m // 12}-{m % 12 + 1:02d}", size[m], later, n, pytest.approx(100 * n / size[m], abs=0.0051))
        for (m, later), n in sorted(active.items())
    ]
    assert [(*r[:4], float(r[4])) for r in jobs.cohort_retention(spark, tables).collect()] == expected


def test_shipping(spark, tables):
    found = by_key(jobs.shipping_performance(spark, tables), 3)
    keys = ["shipping_carrier", "shipping_service_level", "warehouse_location"]
    groups = facts_with(tables, "wh_shipping", "shipping_id").groupby(keys, dropna=False)
    assert len(found) == groups.ngroups
    for key, group in groups:
        count, mean, most = found[tuple(None if pd.isna(k) else k for k in key)]
        delays = group.shipping_delay_days.dropna()
        assert count == group.sale_id.count() and most == delays.max() and mean == pytest.approx(delays.mean())


def test_payments(spark, tables):
    found = by_key(jobs.payment_performance(spark, tables), 2)
    groups = facts_with(tables, "wh_payments", "payment_id").groupby(["payment_method", "card_provider"], dropna=False)
    assert len(found) == groups.ngroups
    for key, group in groups:
        count, revenue, mean = found[tuple(None if pd.isna(k) else k for k in key)]
        amounts = group.total_sale_amount.dropna()
        assert (count, revenue) == (group.sale_id.count(), amounts.sum())
        assert float(mean) == pytest.approx(float(amounts.sum()) / len(amounts), abs=0.0051)


def test_payment_share_of_nothing(spark):
    feed = spark.createDataFrame([("Card", None), ("Cash", 0.0)], "PaymentMode string, Revenue double")
    assert {r.payment_mode: r.share_percent for r in explore.payment_share(feed).collect()} == {"Card": None, "Cash": None}
