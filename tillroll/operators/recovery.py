"""Recovery of rejected lines whose missing values are known from elsewhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.identifiers import parse_identifier
from tillroll.functions.money import round_double
from tillroll.functions.text import clean_text
from tillroll.operators.modelling import sale_fact
from tillroll.operators.validation import evaluate_rules, lines_where, valid_lines
from tillroll.schemas import FEED_COLUMN_NAMES, LINEAGE_COLUMNS, TEXT_COLUMNS

#: Columns that all lines of an order share.
ORDER_COLUMNS = ("CustomerID", "Country", "Region", "Year", "Month", "Day", "Hour", "OrderType", "PaymentMode")

#: Columns that the product table knows.
PRODUCT_COLUMNS = {"Description": "product_name", "ProductCategory": "category"}


def _value(name: str) -> Column:
    """A column's value as the load reads it; null where it is missing, blank or unreadable."""
    if name in TEXT_COLUMNS:
        return F.nullif(clean_text(name), F.lit(""))
    return parse_identifier(name).cast("string") if name == "CustomerID" else F.col(name)


def order_values(feed: DataFrame) -> DataFrame:
    """Per order (``order_key``) a struct ``order`` of the values on which all its lines that have one agree."""
    values = feed.select(parse_identifier("InvoiceNo").alias("order_key"), *[_value(c).alias(c) for c in ORDER_COLUMNS])
    agreed = [F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in ORDER_COLUMNS]
    return values.where("order_key is not null").groupBy("order_key").agg(F.struct(*agreed).alias("order"))


def with_missing_filled(feed: DataFrame, products: DataFrame, as_of=None, launch=None) -> DataFrame:
    """The feed with the gaps of rejected lines filled from their order and the product table.

    Values that are present never change, and neither do valid lines.  ``filled_columns`` names what
    was filled, in file order (null for lines that weren't looked at); ``cells`` holds the line as
    it arrived, which the quarantine shows if the line is still rejected.
    """
    flagged = evaluate_rules(feed, as_of, launch)
    # Other lines can't be helped: what they lack, or have wrong, isn't known elsewhere.
    hopeful = ~F.col("valid") & F.col("InvoiceNo_id").isNotNull() & F.col("StockCode_id").isNotNull()
    given = F.struct(*FEED_COLUMN_NAMES).alias("cells")
    kept = lines_where(flagged, ~hopeful).select(*LINEAGE_COLUMNS, *FEED_COLUMN_NAMES, given, F.lit(None).cast("string").alias("filled_columns"))

    names = F.struct(*[F.col(known).alias(c) for c, known in PRODUCT_COLUMNS.items()])
    products = products.groupBy(F.col("product_id").alias("product_key")).agg(F.min(names).alias("product"))
    lines = lines_where(flagged, hopeful).select(
        *LINEAGE_COLUMNS, given, F.col("InvoiceNo_id").alias("order_key"), F.col("StockCode_id").cast("string").alias("product_key")
    )
    lines = lines.join(order_values(feed), "order_key", "left").join(products, "product_key", "left")

    discount = F.coalesce("cells.Discount", F.lit(0.0))
    found = {c: F.col(f"order.{c}") for c in ORDER_COLUMNS} | {c: F.col(f"product.{c}") for c in PRODUCT_COLUMNS}
    found["Revenue"] = round_double(F.col("cells.Quantity") * F.col("cells.UnitPrice") - discount, 2)

    def missing(c: str) -> Column:
        cell = F.col(f"cells.{c}")
        return cell.isNull() | (clean_text(cell) == "") if c in TEXT_COLUMNS else cell.isNull()

    filled = {c: missing(c) & found[c].isNotNull() for c in FEED_COLUMN_NAMES if c in found}
    columns = [
        (F.when(filled[c], found[c]).otherwise(F.col(f"cells.{c}")) if c in filled else F.col(f"cells.{c}")).alias(c)
        for c in FEED_COLUMN_NAMES
    ]
    listed = F.array_join(F.array_compact(F.array(*[F.when(is_filled, F.lit(c)) for c, is_filled in filled.items()])), ",")
    return kept.unionByName(lines.select(*LINEAGE_COLUMNS, *columns, "cells", listed.alias("filled_columns")))


def recovered_facts(filled: DataFrame, as_of=None, launch=None) -> DataFrame:
    """Fact rows of the lines that pass every rule only since :func:`with_missing_filled`."""
    flagged = evaluate_rules(filled.where("filled_columns <> ''"), as_of, launch)
    facts = sale_fact(valid_lines(flagged, keep=["filled_columns"]), keep=["filled_columns"])
    return facts.select("source_file", "line_no", "filled_columns", *[c for c in facts.columns if c not in (*LINEAGE_COLUMNS, "filled_columns")])
