"""Gaps filled from orders and products, files withdrawn from a load, and demand forecasts, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixture_feed import AS_OF, feed_frame
from tillroll.operators.forecast import demand_forecast
from tillroll.operators.merge import upsert_sales
from tillroll.operators.modelling import sale_fact
from tillroll.operators.recovery import recovered_facts, with_missing_filled
from tillroll.operators.restatement import withdrawal_changes
from tillroll.operators.validation import LAUNCH_DATE, evaluate_rules, rejected_lines, valid_lines
from tillroll.plans import jobs
from tillroll.schemas import FEED_COLUMN_NAMES, SALES_TABLE
from tillroll.sources.warehouse import read_table

LANDED = dt.datetime(2025, 2, 3)

LINES = [
    "1,20,Mouse,Accessories,1,10,0,10,501,India,North,2025,1,5,7,Online,Upi",
    "1,21,, ,2,10,,,,  ,,2025,,5,,,",  # everything but the products' names and the amount is known from the order
    "2,20,Mouse,Accessories,1,10,0,10,501,India,North,2025,1,5,7,Online,Upi",
    "2,20,Mouse,Accessories,1,10,0,10,502,india ,North,2025,1,5,7,Online,Upi",
    "2,20,Mouse,Accessories,1,10,0,10,,,North,2025,1,5,7,Online,Upi",  # two customers in the order
    "3,20,Mouse,Accessories,1,10,0,10,,India,North,2025,1,5,7,Online,Upi",  # nobody knows the customer
    "3,20,Mouse,Accessories,1,10,0,10,X9,India,North,2025,1,5,7,Online,Upi",  # present, though unreadable
    "4,99,,Accessories,1,10,0,10,501,India,North,2025,1,5,7,Online,Upi",  # unknown product
    ",20,,Accessories,1,10,0,10,501,India,North,2025,1,5,7,Online,Upi",
    "5,20,,Accessories,0,10,0,10,501,India,North,2025,1,5,7,Online,Upi",  # filled, but nothing was sold
]


@pytest.fixture(scope="module")
def filled(spark):
    products = spark.createDataFrame([("20", "Mouse", "Accessories"), ("21", "Laptop", "Electronics")], "product_id string, product_name string, category string")
    return with_missing_filled(feed_frame(spark, LINES, "a.csv", LANDED), products, AS_OF, LAUNCH_DATE).cache()


def test_lines_are_recovered_from_their_order_and_product(filled):
    (row,) = recovered_facts(filled, AS_OF, LAUNCH_DATE).collect()
    assert row.line_no == 2 and row.filled_columns == (
        "Description,ProductCategory,Revenue,CustomerID,Country,Region,Month,Hour,OrderType,PaymentMode"
    )
    assert (row.customer_id, row.product_id, row.shipping_id, row.payment_id) == ("501", "21", "SHIP_NORTH_INDIA", "PAY_UPI_INDIA")
    assert (row.sale_date, row.total_sale_amount, row.discount_amount, row.shipping_delay_days) == (dt.date(2025, 1, 5), 20, 0, 4)


def test_what_stays_rejected_is_shown_as_it_arrived(spark, filled):
    feed = feed_frame(spark, LINES, "a.csv", LANDED)
    rejected = rejected_lines(evaluate_rules(filled, AS_OF, LAUNCH_DATE))
    assert filled.count() == len(LINES)
    assert {r.line_no: r.reject_reasons for r in rejected.collect()} == {
        5: "keys", 6: "keys", 7: "keys,unloadable", 8: "unloadable", 9: "keys,unloadable", 10: "amounts,unloadable",
    }
    assert rejected.select("line_no", *FEED_COLUMN_NAMES).exceptAll(feed.select("line_no", *FEED_COLUMN_NAMES)).isEmpty()


def test_withdrawal_equals_a_load_without_the_files(spark):
    tables = data_dir("odd")
    stored = read_table(spark, tables, SALES_TABLE)
    flagged = evaluate_rules(spark.read.parquet(f"{tables}/sales_feed.parquet"), jobs.AS_OF, jobs.LAUNCH)
    facts = sale_fact(valid_lines(flagged)).cache()
    withdrawn = F.col("landed_at") >= F.lit(dt.date(2025, 7, 1))

    def merged(lines):
        return {r.sale_id: r for r in upsert_sales(stored, lines).collect()}

    loaded, restored = merged(facts), merged(facts.where(~withdrawn))
    expected = {}
    for key, row in loaded.items():
        other = restored.get(key)
        if other != row:
            expected[key] = ("restored", row.total_sale_amount, other.total_sale_amount) if other else ("removed", row.total_sale_amount, None)
    found = withdrawal_changes(stored, facts, withdrawn).collect()
    assert {"restored", "removed"} == {r.change for r in found} and len(found) == len(expected)
    assert {r.sale_id: (r.change, r.loaded_amount, r.restored_amount) for r in found} == expected
    assert withdrawal_changes(stored, facts, F.lit(None).cast("boolean")).isEmpty()
    every = withdrawal_changes(stored, facts, F.lit(True)).where("change = 'removed'")
    assert every.count() == len(loaded.keys() - {r[0] for r in stored.select("sale_id").collect()})


def _sold(spark, units):
    """Facts from {(product, year, month): units}."""
    rows = [(p, dt.date(y, m, 9), n) for (p, y, m), n in units.items() if n]
    return spark.createDataFrame(rows, "product_id string, sale_date date, quantity_ordered int")


def test_repeating_seasons_are_forecast_in_full(spark):
    units = {(p, y, m): k * (m % 5) * (m % 3) for k, p in enumerate("abc", 1) for y in (2023, 2024) for m in range(1, 13)}
    sales = _sold(spark, units | {("late", 2024, 11): 4})
    rows = demand_forecast(sales, dt.date(2024, 10, 1)).collect()
    assert len(rows) == 9
    for r in rows:
        true = units[r.product_id, int(r.sale_month[:4]), int(r.sale_month[5:])]
        assert r.actual_units == true and r.forecast_units == pytest.approx(true)
    past = demand_forecast(sales.where("sale_date < '2024-10-01'"), dt.date(2024, 10, 1)).collect()
    assert {(r.product_id, r.sale_month, r.forecast_units) for r in past} == {(r.product_id, r.sale_month, r.forecast_units) for r in rows}


def test_short_histories_are_forecast_by_their_mean(spark):
    rows = demand_forecast(_sold(spark, {("a", 2024, 7): 6, ("b", 2024, 9): 3}), dt.date(2024, 10, 1), 2).collect()
    assert sorted(map(tuple, rows)) == [("a", "2024-10", 2.0, 0), ("a", "2024-11", 2.0, 0), ("b", "2024-10", 1.0, 0), ("b", "2024-11", 1.0, 0)]
    assert demand_forecast(_sold(spark, {("a", 2024, 12): 6}), dt.date(2024, 10, 1)).isEmpty()
