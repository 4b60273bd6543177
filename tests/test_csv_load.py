"""Loading CSV files with cells that can't be read, other rules and keys, and month by month."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tests.fixture_feed import AS_OF, FIRST_BATCH, SECOND_BATCH, feed_frame
from tillroll.operators.modelling import CARRIER_RULES, ModelRules
from tillroll.plans.load import load_batch, warehouse_load
from tillroll.schemas import FEED_COLUMN_NAMES
from tillroll.sources.feed import read_sales_csv, unreadable_cells
from tillroll.sources.warehouse import empty_star, read_star, table_path

LOADED = dt.datetime(2025, 6, 30, 12, 0, 0)


def _land(folder, lines: list[str]) -> str:
    folder.mkdir()
    body = "\n".join(line + ",2025-01-01 10:00:00,Monday,0" for line in lines)
    (folder / "day.csv").write_text(",".join(FEED_COLUMN_NAMES) + "\n" + body + "\n")
    return str(folder)


def _rows(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=str)


def test_unreadable_cells_are_quarantined_as_written(spark, tmp_path):
    # Lines made up for the test, three of them deliberately damaged.
    good = FIRST_BATCH[:2]
    bad = [
        "2001,2001,Mouse,Accessories,N/A,100,0,100,501,India,North,2025,1,5,1,Online,Upi",
        "2002,2001,Mouse,Accessories,abc,100,0,100,501,India,North,2025,1,5,1,Online,Upi",
        "2003,2001,Mouse,Accessories,1,100,x,1e2,501,India,North,2025,1,5,1,Online,Upi",
    ]
    folder = _land(tmp_path / "in", [*good, *bad])
    with open(f"{folder}/day.csv", "a") as file:
        file.write("2004,2001,Mouse\n")
    cells = _rows(unreadable_cells(read_sales_csv(spark, folder)))
    assert cells == [
        ("day.csv", 4, "Quantity", "abc"),
        ("day.csv", 5, "Discount", "x"),
        ("day.csv", 6, "line", "2004,2001,Mouse"),
    ]
    result = warehouse_load(spark, folder, None, str(tmp_path / "wh"), AS_OF, LOADED, feed_format="csv", reports=False)
    assert (result.input_rows, result.retained_rows) == (6, 2)
    kept = {r.InvoiceNo: r for r in spark.read.option("header", True).csv(result.quarantine_path).collect()}
    assert (kept["2001"].Quantity, kept["2001"].reject_reasons) == ("N/A", "amounts")
    assert (kept["2002"].Quantity, kept["2002"].reject_reasons) == ("abc", "amounts,unloadable")
    assert (kept["2003"].Revenue, kept["2003"].reject_reasons) == ("1e2", "unloadable")
    assert "unloadable" in kept["2004"].reject_reasons


def test_carriers_and_key_length_are_settings(spark, tmp_path):
    rules = ModelRules(carriers=(*CARRIER_RULES, ("Usa", "FedEx", "Next-Day", "WH_Chicago")), key_length=32)
    feed = feed_frame(spark, FIRST_BATCH, "day.csv", dt.datetime(2025, 6, 1))
    star = load_batch(
        spark, feed, empty_star(spark), str(tmp_path / "wh"), AS_OF, LOADED, reports=False, rules=rules
    ).star
    carriers = {r.shipping_id: r.shipping_carrier for r in star.shipping.collect()}
    assert (carriers["SHIP_WEST_USA"], carriers["SHIP_SOUTH_GERMANY"]) == ("FedEx", "UPS")
    keys = {r.sale_id for r in star.sales.collect()}
    assert {len(k) for k in keys} == {32}
    assert "1069fc62352c5773" in {k[:16] for k in keys}


@pytest.mark.parametrize("damage", [None, "repeated", "foreign"])
def test_monthly_merge_equals_the_full_merge(spark, tmp_path, damage):
    """Only sold months are merged if the stored keys allow it; else the whole fact is."""
    first = feed_frame(spark, FIRST_BATCH, "one.csv", dt.datetime(2025, 6, 1))
    second = feed_frame(spark, SECOND_BATCH, "two.csv", dt.datetime(2025, 6, 2))
    before = str(tmp_path / "before")
    start = empty_star(spark)
    if damage:
        rows = load_batch(spark, first, start, str(tmp_path / "base"), AS_OF, LOADED, reports=False).star
        sales = rows.sales.collect()
        mouse = next(r for r in sales if r.sale_id == "1069fc62352c5773")
        # A second row of the sale that the next batch updates, in its own or another month.
        moved = mouse.asDict() | ({"sale_date": dt.date(2025, 2, 3)} if damage == "foreign" else {})
        schema = rows.sales.schema
        rows.sales = spark.createDataFrame([*sales, tuple(moved[c] for c in schema.names)], schema)
        if damage == "foreign":
            rows.sales = rows.sales.where("sale_id != '1069fc62352c5773' or sale_date = '2025-02-03'")
        start, first = rows, first.limit(0)
    load_batch(spark, first, start, before, AS_OF, LOADED, reports=False, fact_by_month=True)
    stored = read_star(spark, before)
    whole = load_batch(spark, second, stored, str(tmp_path / "whole"), AS_OF, LOADED, reports=False)
    monthly = load_batch(
        spark, second, stored, str(tmp_path / "monthly"), AS_OF, LOADED,
        reports=False, fact_by_month=True, previous_root=before,
    )
    assert _rows(monthly.star.sales) == _rows(whole.star.sales)
    carried = [p for p in (tmp_path / "monthly" / "wh_sales.parquet").glob("sale_month=*/_SUCCESS")]
    assert len(carried) == (0 if damage == "foreign" else 2)


def test_violations_can_stop_publishing(spark, tmp_path):
    feed = feed_frame(spark, FIRST_BATCH, "one.csv", dt.datetime(2025, 6, 1))
    star = load_batch(spark, feed, empty_star(spark), str(tmp_path / "a"), AS_OF, LOADED, reports=False).star
    star.customers = star.customers.limit(0)
    with pytest.raises(ValueError, match="violations"):
        load_batch(spark, feed.limit(0), star, str(tmp_path / "b"), AS_OF, LOADED, reports=False, stop_on_violations=True)
    assert not (tmp_path / "b" / "_published").exists()
    assert (tmp_path / "b" / "_loading").exists()


def test_empty_monthly_fact_can_be_read(spark, tmp_path):
    feed = feed_frame(spark, FIRST_BATCH, "one.csv", dt.datetime(2025, 6, 1)).limit(0)
    root = str(tmp_path / "wh")
    load_batch(spark, feed, empty_star(spark), root, AS_OF, LOADED, reports=False, fact_by_month=True)
    assert spark.read.parquet(table_path(root, "wh_sales")).count() == 0


def test_each_file_is_bound_by_its_own_header(spark, tmp_path):
    folder = _land(tmp_path / "in", FIRST_BATCH)
    given = _rows(read_sales_csv(spark, folder).drop("source_file", "landed_at", "cells"))
    head, *lines = [line.split(",") for line in (tmp_path / "in" / "day.csv").read_text().splitlines()]
    order = [3, 1, 0, *range(4, len(head)), 2]
    moved = "\n".join(",".join(line[i] for i in order) for line in [head, *lines])
    (tmp_path / "in" / "moved.csv").write_text(moved + "\n")
    both = read_sales_csv(spark, folder)
    assert _rows(both.where("source_file = 'moved.csv'").drop("source_file", "landed_at", "cells")) == given
    assert both.count() == 2 * len(given)
    (tmp_path / "in" / "renamed.csv").write_text(moved.replace("Revenue", "Amount") + "\n")
    with pytest.raises(Exception, match="column Revenue is missing in .*renamed.csv"):
        read_sales_csv(spark, folder).collect()


def test_only_headers_are_compared_to_find_a_files_columns(spark, tmp_path):
    folder = _land(tmp_path / "in", FIRST_BATCH)
    plan = read_sales_csv(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[_file.*\n.*Filter array_contains\(_cells", plan)
    # Made up for the test: the header lacks a column that a later line names.
    text = (tmp_path / "in" / "day.csv").read_text()
    (tmp_path / "in" / "late.csv").write_text(text.replace("InvoiceNo", "Order") + text)
    with pytest.raises(Exception, match="column InvoiceNo is missing in .*late.csv"):
        read_sales_csv(spark, folder).collect()


def test_a_load_with_other_keys_than_the_stored_ones_is_refused(spark, tmp_path):
    feed = feed_frame(spark, FIRST_BATCH, "day.csv", dt.datetime(2025, 6, 1))
    first = load_batch(spark, feed, empty_star(spark), str(tmp_path / "a"), AS_OF, LOADED, reports=False)
    with pytest.raises(ValueError, match="16 digits"):
        load_batch(spark, feed, first.star, str(tmp_path / "b"), AS_OF, LOADED, reports=False, rules=ModelRules(key_length=32))
    again = load_batch(spark, feed, first.star, str(tmp_path / "c"), AS_OF, LOADED, reports=False)
    assert again.star.sales.count() == first.star.sales.count()


def test_lines_are_not_gathered_by_file(spark, tmp_path):
    """All lines of a large file would meet in one task."""
    lines = read_sales_csv(spark, _land(tmp_path / "feed", FIRST_BATCH))
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
