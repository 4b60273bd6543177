"""The hand-made batches through validation, modelling, merging and reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.fixture_feed import AS_OF, FIRST_BATCH, SECOND_BATCH, feed_frame
from tillroll.operators import reports, validation
from tillroll.plans.load import load_batch, merge_batch, model_batch
from tillroll.sources.warehouse import empty_star, read_star

LOADED = dt.datetime(2025, 6, 30, 12, 0, 0)


@pytest.fixture(scope="module")
def first(spark):
    return feed_frame(spark, FIRST_BATCH, "batch1.csv", dt.datetime(2025, 6, 1))


@pytest.fixture(scope="module")
def second(spark):
    return feed_frame(spark, SECOND_BATCH, "batch2.csv", dt.datetime(2025, 6, 2))


def test_rejections_and_reasons(first):
    rejected = validation.split_valid(first, AS_OF)[1]
    got = {r.InvoiceNo: r.reject_reasons for r in rejected.collect()}
    assert got == {
        "1005": "keys",
        "1006": "amounts,unloadable",
        "1007": "amounts",
        "1008": "keys,dates",
        "1009": "dates",
        "1010": "dates",
    }


def test_every_line_lands_on_exactly_one_side(first):
    valid, rejected = validation.split_valid(first, AS_OF)
    assert valid.count() + rejected.count() == first.count()
    keys = {(r.source_file, r.line_no) for r in valid.collect()} | {
        (r.source_file, r.line_no) for r in rejected.collect()
    }
    assert len(keys) == first.count()


def test_facts_of_first_batch(first):
    valid = validation.split_valid(first, AS_OF)[0]
    facts = {r.sale_id: r for r in model_batch(valid).facts.collect()}
    assert set(facts) == {
        "1069fc62352c5773",
        "d7f163670ac3cfde",
        "a0a27da0fe5a1602",
        "2c9578253dccc694",
        "7fd92909ba86da5a",
    }
    mouse = facts["1069fc62352c5773"]
    assert (mouse.shipping_id, mouse.payment_id, mouse.total_tax, mouse.shipping_delay_days) == (
        "SHIP_NORTH_INDIA",
        "PAY_UPI_INDIA",
        Decimal("9.50"),
        4,
    )
    assert facts["2c9578253dccc694"].total_tax == Decimal("0.12")
    # 'USA' is cleaned to 'Usa', so both US lines share one shipping key.
    assert facts["7fd92909ba86da5a"].shipping_id == "SHIP_EAST_USA"
    assert facts["7fd92909ba86da5a"].shipping_delay_days == 3


def test_dimensions_of_first_batch(first):
    batch = model_batch(validation.split_valid(first, AS_OF)[0])
    customers = {r.customer_id: r for r in batch.customers.collect()}
    assert set(customers) == {"501", "10502", "503"}
    assert (customers["501"].country, customers["501"].region) == ("India", "North")
    assert customers["10502"].phone == "+1-555-0502"
    products = {r.product_id: r for r in batch.products.collect()}
    assert (products["2001"].product_name, products["2001"].original_price) == ("Mouse", Decimal("100.00"))
    assert {k: p.inventory_stock for k, p in products.items()} == {"2001": 11, "2499": 509, "2500": 10}
    carriers = {r.shipping_id: r.shipping_carrier for r in batch.shipping.collect()}
    assert carriers == {
        "SHIP_NORTH_INDIA": "Blue Dart",
        "SHIP_SOUTH_GERMANY": "UPS",
        "SHIP_WEST_USA": "UPS",
        "SHIP_EAST_USA": "UPS",
    }
    dates = batch.dates.orderBy("date_actual").collect()
    assert len(dates) == 34
    assert (dates[0].date_actual, dates[0].day_of_week, dates[0].week_of_year, dates[0].year_actual) == (
        dt.date(2024, 12, 30),
        1,
        1,
        2024,
    )


def test_reports_of_first_batch(spark, first):
    star = merge_batch(empty_star(spark), model_batch(validation.split_valid(first, AS_OF)[0]), LOADED)
    overview = reports.sales_overview(star.sales).first()
    assert tuple(overview) == (
        4,
        8,
        Decimal("4297.50"),
        Decimal("25.00"),
        Decimal("4272.50"),
        Decimal("859.50"),
    )
    categories = [tuple(r) for r in reports.category_performance(star.sales, star.products).collect()]
    assert categories == [
        ("Electronics", "Brand_ELE", 2, 4, Decimal("3985.00"), Decimal("92.73")),
        ("Accessories", "Brand_ACC", 3, 4, Decimal("312.50"), Decimal("7.27")),
    ]
    cohorts = [tuple(r) for r in reports.cohort_retention(star.sales).collect()]
    assert cohorts == [
        ("2024-12", 1, 0, 1, Decimal("100.00")),
        ("2024-12", 1, 2, 1, Decimal("100.00")),
        ("2025-01", 2, 0, 2, Decimal("100.00")),
    ]
    payments = [tuple(r) for r in reports.payment_performance(star.sales, star.payments).collect()]
    assert payments == [
        ("Card", "Visa", 2, Decimal("3105.00"), Decimal("1552.50")),
        ("Upi", "PhonePe", 2, Decimal("1190.00"), Decimal("595.00")),
        ("Cash", "Cash_On_Delivery", 1, Decimal("2.50"), Decimal("2.50")),
    ]


def test_second_batch_updates_only_merge_columns(spark, first, second):
    one = merge_batch(empty_star(spark), model_batch(validation.split_valid(first, AS_OF)[0]), LOADED)
    later = dt.datetime(2025, 7, 1)
    two = merge_batch(one, model_batch(validation.split_valid(second, AS_OF)[0]), later)
    facts = {r.sale_id: r for r in two.sales.collect()}
    assert len(facts) == 5
    mouse = facts["1069fc62352c5773"]
    assert (mouse.quantity_ordered, mouse.total_sale_amount) == (5, Decimal("550.00"))
    assert (mouse.unit_price, mouse.discount_amount, mouse.total_tax, mouse.shipping_delay_days) == (
        Decimal("100.00"),
        Decimal("10.00"),
        Decimal("9.50"),
        4,
    )
    assert (mouse.shipping_id, mouse.payment_id) == ("SHIP_NORTH_INDIA", "PAY_UPI_INDIA")
    customer = {r.customer_id: r for r in two.customers.collect()}["501"]
    assert (customer.country, customer.region, customer.created_at) == ("Uk", "South", LOADED)
    product = {r.product_id: r for r in two.products.collect()}["2001"]
    assert (product.product_name, product.category, product.original_price, product.brand) == (
        "Mouse V2",
        "Electronics",
        Decimal("110.00"),
        "Brand_ACC",
    )
    assert "SHIP_SOUTH_UK" in {r.shipping_id for r in two.shipping.collect()}
    assert "PAY_CASH_UK" in {r.payment_id for r in two.payments.collect()}
    again = merge_batch(two, model_batch(validation.split_valid(second, AS_OF)[0]), dt.datetime(2026, 1, 1))
    for name, frame in two.by_name().items():
        assert sorted(map(tuple, frame.collect()), key=str) == sorted(
            map(tuple, again.by_name()[name].collect()), key=str
        ), name


def test_load_batch_writes_a_new_warehouse(spark, first, tmp_path):
    out = str(tmp_path / "wh1")
    result = load_batch(spark, first, empty_star(spark), out, AS_OF, LOADED)
    assert (result.input_rows, result.retained_rows, result.quarantined_rows) == (11, 5, 6)
    written = read_star(spark, out)
    assert written.sales.count() == 5
    assert spark.read.option("header", True).csv(result.quarantine_path).count() == 6
    violations = {(r.table_name, r.rule): r.violations for r in result.audits.collect()}
    assert all(v == 0 for v in violations.values()), violations
    assert result.reports["cohort_retention"] == 3


def test_empty_batch_writes_empty_tables(spark, first, tmp_path):
    out = str(tmp_path / "wh_empty")
    result = load_batch(spark, first.limit(0), empty_star(spark), out, AS_OF, LOADED)
    assert result.input_rows == 0
    assert all(df.count() == 0 for df in read_star(spark, out).by_name().values())
