"""How lines are read and checked, and how valid and rejected ones are picked out."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from tests.fixture_feed import AS_OF, FIRST_BATCH, feed_frame
from tillroll.functions.dates import date_of_parts
from tillroll.functions.identifiers import parse_identifier
from tillroll.functions.text import clean_text
from tillroll.operators.modelling import sale_id_collisions
from tillroll.operators.validation import evaluate_rules, rejected_lines, valid_lines, with_sale_date
from tillroll.schemas import FEED_COLUMN_NAMES
from tillroll.sources.feed import typed_cells


def test_picking_lines_does_not_clean_their_text_again(spark, tmp_path):
    path = str(tmp_path / "feed")
    feed_frame(spark, FIRST_BATCH, "a.csv", dt.datetime(2025, 6, 1)).write.parquet(path)
    flagged = evaluate_rules(spark.read.parquet(path), AS_OF)
    for picked, count in ((valid_lines(flagged), 5), (rejected_lines(flagged), 6)):
        plan = picked._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.splitlines() if "Filter" in line]
        assert picked.count() == count


def _uses(frame, function: str) -> int:
    return frame._jdf.queryExecution().analyzed().toJSON().count(f"expressions.{function}\"")


def test_every_cell_and_text_is_worked_out_in_one_place(spark):
    """Else code grows with each use of a value, until it is too large to be compiled."""
    cells = [f"'1' as {c}" for c in FEED_COLUMN_NAMES]
    text = spark.range(1).selectExpr("'a.csv' as source_file", "timestamp_ntz'2025-01-01' as landed_at", "id as line_no", *cells, "string(null) as _malformed")
    one_check = text.select(F.when(F.col("Year").rlike("[0-9]"), 1))
    assert _uses(typed_cells(text), "RLike") == _uses(one_check, "RLike") > 0
    raw = feed_frame(spark, FIRST_BATCH, "a.csv", dt.datetime(2025, 6, 1))
    one_text = raw.select(clean_text("Country"))
    assert _uses(evaluate_rules(raw, AS_OF), "InitCap") == _uses(one_text, "InitCap") > 0


def test_identifiers_are_read_without_trimming_them_first(spark):
    given = spark.createDataFrame([("\u00a0 501.0\n",), ("5 01",), ("501\n.0",), ("501.0.",), (".0",)], "v string")
    read = given.select(parse_identifier("v").alias("i"))
    assert [r.i for r in read.collect()] == [501, None, None, None, None]
    assert _uses(read, "StringTrim") == 0


def test_the_date_of_valid_lines_is_not_read_from_text(spark):
    parts = [(y, m, d) for y in (None, -5, 0, 99, 999, 1000, 2024, 9999, 10000) for m in (None, 0, 2, 12, 13) for d in (0, 1, 29, 31)]
    days = spark.createDataFrame(parts, "Year int, Month int, Day int")
    assert with_sale_date(days).where(~F.col("sale_date").eqNullSafe(date_of_parts("Year", "Month", "Day"))).isEmpty()
    valid = valid_lines(evaluate_rules(feed_frame(spark, FIRST_BATCH, "a.csv", dt.datetime(2025, 6, 1)), AS_OF))
    assert "format_string" not in valid._jdf.queryExecution().optimizedPlan().toString()


def test_colliding_sales_are_counted_once_and_shuffled_without_their_key(spark):
    # Made-up sales; with one-digit keys, seventeen of them must collide.
    sales = spark.range(34).selectExpr("string(id % 17) as o", "string(id % 17 + 1) as p", "date_add(date'2025-01-01', int(id % 17)) as d")
    found = sale_id_collisions(sales, length=1)
    assert re.search(r"Aggregate \[o#\d+, p#\d+, d#\d+\]", found._jdf.queryExecution().optimizedPlan().toString())
    keys = sales.distinct().selectExpr("substring(md5(concat_ws('_', o, p, string(d))), 1, 1) as sale_id").groupBy("sale_id").count()
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, keys.where("count > 1").collect()))
