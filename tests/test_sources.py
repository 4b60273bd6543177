"""CSV feed files: header checks, line numbers, lineage and missing locations."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.fixture_feed import FIRST_BATCH
from tillroll.schemas import FEED_COLUMN_NAMES
from tillroll.sources.feed import read_feed_table, read_sales_csv

FULL_HEADER = ",".join(FEED_COLUMN_NAMES)


def _line(csv_line: str) -> str:
    # Pad the fixture's seventeen columns with invoice text, weekday and return flag.
    return csv_line + ",2025-01-01 10:00:00,Monday,0"


def test_reads_files_with_lineage(spark, tmp_path):
    # Landed files made up for the test.
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_text(FULL_HEADER + "\n" + "\n".join(_line(l) for l in FIRST_BATCH[:3]) + "\n")
    (folder / "b.csv").write_text(FULL_HEADER + "\n" + '"9001",2001,"Two\nLines",Accessories,1,1,0,1,1,India,North,2025,1,1,1,Online,Card,x,Monday,0\n')
    rows = read_sales_csv(spark, str(folder)).orderBy("source_file", "line_no").collect()
    assert [(r.source_file, r.line_no) for r in rows] == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("b.csv", 1)]
    assert rows[0].InvoiceNo == "1001" and rows[0].Quantity == 2.0
    assert rows[3].Description == "Two\nLines"


def test_reordered_header_is_bound_by_name(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    names = FEED_COLUMN_NAMES[:]
    names[0], names[1] = names[1], names[0]
    (folder / "x.csv").write_text(",".join(names) + "\n" + _line(FIRST_BATCH[0]) + "\n")
    line = read_sales_csv(spark, str(folder)).first()
    assert (line.StockCode, line.InvoiceNo) == tuple(FIRST_BATCH[0].split(",")[:2])


def test_missing_location_fails_early(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_feed_table(spark, str(tmp_path / "nowhere"))


def test_fact_by_month_round_trips_and_prunes(spark, tmp_path):
    import datetime as dt

    from tests.fixture_feed import AS_OF, FIRST_BATCH, feed_frame
    from tillroll.operators.validation import split_valid
    from tillroll.plans.load import merge_batch, model_batch
    from tillroll.sources.warehouse import empty_star, read_star, write_star

    valid = split_valid(feed_frame(spark, FIRST_BATCH, "f.csv", dt.datetime(2025, 6, 1)), AS_OF)[0]
    star = merge_batch(empty_star(spark), model_batch(valid), dt.datetime(2025, 6, 1))
    root = str(tmp_path / "wh")
    write_star(star, root, fact_by_month=True, fact_files=3)
    back = read_star(spark, root)
    assert back.sales.columns == star.sales.columns
    assert sorted(map(tuple, back.sales.collect())) == sorted(map(tuple, star.sales.collect()))
    months = sorted(p.name for p in (tmp_path / "wh" / "wh_sales.parquet").iterdir() if p.name.startswith("sale_month="))
    assert months == ["sale_month=2024-12", "sale_month=2025-01", "sale_month=2025-02"]
