"""Audits report zero on a clean warehouse and catch each kind of corruption."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.operators import audits
from tillroll.operators.audits import Star
from tillroll.schemas import CUSTOMERS, DATES, PAYMENTS, PRODUCTS, SALES, SHIPPING

D = Decimal


def _star(spark, sales_rows, customer_rows=None):
    # A one-row warehouse made up for the tests.
    customers = customer_rows or [
        ("1", "CustomerFirst_1", "CustomerLast_1", "customer_1@x.example", None, "India", "North", dt.datetime(2024, 1, 1))
    ]
    return Star(
        customers=spark.createDataFrame(customers, CUSTOMERS),
        products=spark.createDataFrame([("10", "Mouse", "Accessories", "Brand_ACC", D("1.00"), 20)], PRODUCTS),
        shipping=spark.createDataFrame([("SHIP_NORTH_INDIA", "Blue Dart", "Express", "WH_Mumbai")], SHIPPING),
        payments=spark.createDataFrame([("PAY_UPI_INDIA", "Upi", "PhonePe", "India")], PAYMENTS),
        dates=spark.createDataFrame(
            [(dt.date(2024, 1, 1), 1704067200, "st", 1, "Monday", 1, 1, 1, 1, "January", 1, 2024)], DATES
        ),
        sales=spark.createDataFrame(sales_rows, SALES),
    )


GOOD = ("s1", "1", "10", "SHIP_NORTH_INDIA", "PAY_UPI_INDIA", dt.date(2024, 1, 1), "o1", 1, D("1.00"), D("0.00"), D("0.05"), D("1.00"), 0)


def _violations(df):
    return {(r.table_name, r.rule): r.violations for r in df.collect()}


def test_clean_warehouse_passes(spark):
    star = _star(spark, [GOOD])
    result = _violations(audits.warehouse_audit(star, dt.date(2025, 12, 31)))
    assert len(result) == 19 and all(v == 0 for v in result.values())
    assert all(v == 0 for v in _violations(audits.audit_constraints(star)).values())


def test_corruptions_are_counted(spark):
    bad_amount = GOOD[:7] + (0,) + GOOD[8:]
    orphan = ("s2", "404", "10", "SHIP_X", None, dt.date(2019, 6, 1), "o2", 1, D("1.00"), D("0.00"), D("0.05"), D("1.00"), 0)
    star = _star(spark, [GOOD, GOOD, bad_amount, orphan])
    v = _violations(audits.warehouse_audit(star, dt.date(2025, 12, 31)))
    assert v[("wh_sales", "non_positive_amounts")] == 1
    assert v[("wh_sales", "orphan_customer_id")] == 1
    assert v[("wh_sales", "orphan_shipping_id")] == 1
    assert v[("wh_sales", "orphan_payment_id")] == 1  # a null key is an orphan
    assert v[("wh_sales", "orphan_sale_date")] == 1
    assert v[("wh_sales", "repeated_key")] == 1  # s1 stored three times counts once
    assert v[("wh_sales", "date_range")] == 1
    c = _violations(audits.audit_constraints(star))
    assert c[("wh_sales", "check:quantity_ordered_positive")] == 1
    assert c[("wh_sales", "not_null:payment_id")] == 1


def test_null_keys_and_referenced_keys(spark):
    customers = [
        (None, "a", "b", "c", None, "India", "North", None),
        ("1", "a", "b", "c", None, "India", "North", None),
        ("2", "a", "b", "c", None, "India", "North", None),
    ]
    star = _star(spark, [GOOD], customers)
    assert _violations(audits.audit_null_keys(star))[("wh_customers", "null_key")] == 1
    refs = sorted(tuple(r) for r in audits.referenced_keys(star).collect())
    assert refs == [("wh_customers", "1"), ("wh_products", "10")]


def test_empty_fact_passes_date_range(spark):
    star = _star(spark, [])
    row = audits.audit_date_range(star.sales, dt.date(2025, 12, 31)).first()
    assert (row.min_sale_date, row.max_sale_date, row.passed) == (None, None, True)

