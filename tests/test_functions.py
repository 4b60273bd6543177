"""Column expressions: cleaning, identifiers, dates, money."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    cents,
    clean_text,
    invoice_timestamp,
    parse_identifier,
    rounded_ratio,
    sale_date,
    sale_date_text,
    tax_on,
)
from tillroll.operators.modelling import calendar


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, cleaned",
    [
        ("\tUSA ", "Usa"),
        ("t-shirt", "T-Shirt"),
        ("men's socks", "Men'S Socks"),
        ("3d puzzle", "3D Puzzle"),
        ("über lamp", "Über Lamp"),
        ("HOME   decor", "Home   Decor"),
        (" card ", "Card"),
        ("   ", ""),
        ("", ""),
        (None, None),
    ],
)
def test_clean_text(spark, raw, cleaned):
    assert _one(spark, clean_text, raw, "string") == cleaned


def test_clean_text_is_idempotent(spark):
    values = ["\tUSA ", "t-shirt", "mIxEd CaSe", "a1b2 c-d", "élan vital"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(clean_text("v").alias("c"))
    twice = once.select(clean_text("c").alias("c"))
    assert [r.c for r in once.collect()] == [r.c for r in twice.collect()]


@pytest.mark.parametrize(
    "text, value",
    [
        ("501", 501),
        ("501.0", 501),
        (" 1001234.0 ", 1001234),
        ("501.", 501),
        ("501.00", 501),
        ("C123", None),
        ("10342A", None),
        ("501.5", None),
        ("", None),
        ("-5", None),
        (None, None),
    ],
)
def test_parse_identifier(spark, text, value):
    assert _one(spark, parse_identifier, text, "string") == value


@pytest.mark.parametrize(
    "text, ts",
    [
        ("2025-01-27 19:30:55", dt.datetime(2025, 1, 27, 19, 30, 55)),
        (" 2025-01-27T19:30:55\t", dt.datetime(2025, 1, 27, 19, 30, 55)),
        ("27/01/2025 19:30", dt.datetime(2025, 1, 27, 19, 30, 0)),
        ("2025-02-30 10:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("2025-01-27 24:00:00", None),
        ("2025-01-27 23:59:60", None),
        ("bad date", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ],
)
def test_invoice_timestamp(spark, text, ts):
    assert _one(spark, invoice_timestamp, text, "string") == ts


def test_sale_date(spark):
    rows = [(2025, 2, 1), (2025, 2, 30), (2025, 13, 1), (2024, 2, 29), (None, 1, 1)]
    df = spark.createDataFrame(rows, "y int, m int, d int").select(
        sale_date_text("y", "m", "d").alias("s")
    ).select("s", sale_date("s").alias("d"))
    got = [(r.s, r.d) for r in df.collect()]
    assert got == [
        ("2025-02-01", dt.date(2025, 2, 1)),
        ("2025-02-30", None),
        ("2025-13-01", None),
        ("2024-02-29", dt.date(2024, 2, 29)),
        (None, None),
    ]


@pytest.mark.parametrize(
    "revenue, tax",
    [(2.50, Decimal("0.12")), (10.10, Decimal("0.51")), (190.0, Decimal("9.50")), (2985.0, Decimal("149.25"))],
)
def test_tax_rounds_binary_value_half_even(spark, revenue, tax):
    assert _one(spark, tax_on, revenue, "double") == tax


def test_cents_round_half_away_on_decimal_text(spark):
    assert _one(spark, cents, 2.675, "double") == Decimal("2.68")
    assert _one(spark, cents, 35.15, "double") == Decimal("35.15")


@pytest.mark.parametrize(
    "num, den, want",
    [("1", "8", "0.13"), ("-1", "8", "-0.13"), ("1", "3", "0.33"), ("2", "3", "0.67"), ("5", "0", None)],
)
def test_rounded_ratio_is_exact(spark, num, den, want):
    df = spark.createDataFrame([(Decimal(num), Decimal(den))], "n decimal(20,2), d decimal(20,2)")
    got = df.select(rounded_ratio(F.col("n"), F.col("d"), 2).alias("r")).first()["r"]
    assert got == (None if want is None else Decimal(want))


def test_calendar_attributes(spark):
    days = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2023, 1, 1),), (dt.date(2025, 3, 22),)], "date_actual date")
    rows = {r.date_actual: r for r in calendar(days).collect()}
    monday = rows[dt.date(2024, 12, 30)]
    assert (monday.day_of_week, monday.day_name, monday.week_of_year, monday.year_actual) == (1, "Monday", 1, 2024)
    assert monday.epoch == 1735516800
    sunday = rows[dt.date(2023, 1, 1)]
    assert (sunday.day_of_week, sunday.week_of_year, sunday.day_suffix, sunday.quarter_actual) == (7, 52, "st", 1)
    assert rows[dt.date(2025, 3, 22)].day_suffix == "nd"
