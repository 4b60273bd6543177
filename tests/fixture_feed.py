"""A small hand-made feed, with lines chosen to exercise every load rule.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import FEED_TABLE_SCHEMA

HEADER = (
    "InvoiceNo,StockCode,Description,ProductCategory,Quantity,UnitPrice,Discount,Revenue,CustomerID,"
    "Country,Region,Year,Month,Day,Hour,OrderType,PaymentMode"
)

FIRST_BATCH = [
    "1001,2001,Mouse,Accessories,2,100,10,190,501,India,North,2024,12,30,7,Online,Upi",
    "1001,2499,Laptop,Electronics,1,1000,0,1000,501,India,North,2024,12,30,7,Online,Upi",
    "1002,2001,Mouse Pro,Accessories,1,120,0,120,501.0,Germany,South,2025,2,1,12,Online,Card",
    "1003,2500,Cable,Accessories,1,2.50,0,2.50,10502,Usa,West,2025,1,22,9,Offline,Cash",
    "1004,2499,Laptop,Electronics,3,1000,15,2985,503,USA,East,2025,1,23,2,Online,Card",
    "1005,2001,Mouse,Accessories,1,100,0,100,,India,North,2025,1,5,1,Online,Upi",
    "1006,2001,Mouse,Accessories,0,100,0,100,504,India,North,2025,1,5,1,Online,Upi",
    "1007,2001,Mouse,Accessories,,100,0,100,504,India,North,2025,1,5,1,Online,Upi",
    "1008,2001,Mouse,Accessories,1,100,0,100,504,India,North,2025,2,30,1,Online,Upi",
    "1009,2001,Mouse,Accessories,1,100,0,100,504,India,North,2019,12,31,1,Online,Upi",
    "1010,2001,Mouse,Accessories,1,100,0,100,504,India,North,2025,7,1,1,Online,Upi",
]

SECOND_BATCH = ["1001,2001,Mouse V2,Electronics,5,110,0,550,501,Uk,South,2024,12,30,8,Offline,Cash"]

AS_OF = dt.date(2025, 6, 30)


def _value(text: str, kind: str):
    if text == "":
        return None
    if kind == "double":
        return float(text)
    if kind == "int":
        return int(text)
    return text


def feed_frame(spark: SparkSession, lines: list[str], source_file: str, landed_at: dt.datetime) -> DataFrame:
    """Feed-table rows (lineage plus the twenty file columns) for CSV-like lines."""
    names = HEADER.split(",")
    kinds = {f.name: f.dataType.simpleString() for f in FEED_TABLE_SCHEMA.fields}
    rows = []
    for i, line in enumerate(lines, start=1):
        values = dict(zip(names, line.split(",")))
        row = [source_file, landed_at, i]
        for f in FEED_TABLE_SCHEMA.fields[3:]:
            row.append(_value(values.get(f.name, ""), kinds[f.name]))
        rows.append(tuple(row))
    return spark.createDataFrame(rows, FEED_TABLE_SCHEMA)
