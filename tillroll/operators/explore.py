"""Exploratory revenue aggregates over cleaned but unvalidated feed lines.

These mirror a first analysis of a raw extract: nothing is filtered out, text is
cleaned, and reported ``Revenue`` is summed as a double with nulls skipped.
Groups with a null key are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.identifiers import parse_identifier
from tillroll.functions.money import cents, round_double, rounded_ratio
from tillroll.functions.text import clean_text, strip_space
from tillroll.operators.validation import with_sale_date


def _revenue():
    """Reported revenue with NaN read as missing, so sums and means skip it."""
    return F.when(~F.isnan("Revenue"), F.col("Revenue"))


def total_revenue(feed: DataFrame) -> DataFrame:
    """Sum of reported revenue over all lines; 0 when there is none."""
    return feed.agg(F.coalesce(F.sum(_revenue()), F.lit(0.0)).cast("double").alias("total_revenue"))


def average_revenue(feed: DataFrame) -> DataFrame:
    """Unrounded mean reported revenue per line; null when there is none."""
    return feed.agg(F.avg(_revenue()).cast("double").alias("average_revenue"))


def _revenue_by(feed: DataFrame, column: str, name: str) -> DataFrame:
    return (
        feed.select(clean_text(column).alias(name), _revenue().alias("Revenue"))
        .where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.coalesce(F.sum("Revenue"), F.lit(0.0)).cast("double").alias("revenue"))
    )


def revenue_by_category(feed: DataFrame) -> DataFrame:
    """Revenue per cleaned product category, smallest first."""
    return _revenue_by(feed, "ProductCategory", "category").orderBy("revenue", "category")


def revenue_by_country(feed: DataFrame) -> DataFrame:
    """Revenue per cleaned country, largest first."""
    return _revenue_by(feed, "Country", "country").orderBy(F.desc("revenue"), "country")


def top_countries(feed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cleaned countries with the highest revenue, ranked from 1."""
    top = _revenue_by(feed, "Country", "country").orderBy(F.desc("revenue"), "country").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), "country"))
    return top.select(rank.cast("int").alias("rank"), "country", "revenue")


def payment_share(feed: DataFrame) -> DataFrame:
    """Revenue per cleaned payment mode and its share of the total, to one decimal place.

    The share is null where the total is zero or unknown.
    """
    per_mode = _revenue_by(feed, "PaymentMode", "payment_mode")
    # The total is taken over the aggregated rows: one per payment mode.
    total = F.sum("revenue").over(Window.partitionBy())
    return per_mode.select(
        "payment_mode",
        "revenue",
        round_double(F.try_divide(F.col("revenue") * 100.0, total), 1).alias("share_percent"),
    ).orderBy(F.desc("revenue"), "payment_mode")


def return_counts(feed: DataFrame) -> DataFrame:
    """Lines per non-null return flag value."""
    return (
        feed.where(F.col("ReturnFlag").isNotNull())
        .groupBy(F.col("ReturnFlag").alias("return_flag"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.desc("lines"), "return_flag")
    )


def return_rates(feed: DataFrame) -> DataFrame:
    """Per product: sales, how many of them came back, and for how much.

    Lines are reduced to sales (order, product and day) before anything is counted, so a line
    delivered twice changes nothing.  A sale came back if any of its lines is flagged; its amount
    is the largest of those lines'.  Lines that the load rejects count too: returns are among them.
    """

    def identifier(name: str) -> Column:
        return F.coalesce(parse_identifier(name).cast("string"), strip_space(name)).alias(name)

    keys = ["InvoiceNo", "StockCode", "sale_date"]
    amount = F.coalesce(F.abs(_revenue()), F.lit(0.0))
    lines = with_sale_date(feed).select(
        identifier("InvoiceNo"), identifier("StockCode"), "sale_date", F.when(F.col("ReturnFlag") == 1, amount).alias("returned")
    )
    sales = lines.dropna(subset=keys).groupBy(*keys).agg(cents(F.max("returned"), 18).alias("returned"))
    total, returned = F.count("*"), F.count("returned")
    return sales.groupBy(F.col("StockCode").alias("product_id")).agg(
        total.alias("total_sales"),
        returned.alias("returned_sales"),
        rounded_ratio(returned * 100, total, 2, precision=6).alias("return_percentage"),
        F.coalesce(F.sum("returned"), F.lit(0)).cast("decimal(20,2)").alias("returned_amount"),
    )
