"""Demand forecasts from monthly units, learned from earlier years' seasons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR = 12


def _month(day: Column) -> Column:
    """Months since year 0, so that months can be counted."""
    return F.year(day) * 12 + F.month(day) - 1


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def demand_forecast(sales: DataFrame, cutoff: dt.date, months: int = 3) -> DataFrame:
    """Expected and real units per product in each of the ``months`` (at most 12) from ``cutoff``, a month's first day.

    The forecast lies between a product's mean monthly units and its units in the same month a
    year before.  How close to the latter is learned from all products: it is the share of last
    year's deviations from the mean that came back this year.  So seasons that repeat are forecast
    in full, and chance ups and downs are not.  With less than a year and a month of history, or
    no last year to look at, it is the mean.  Only sales before ``cutoff`` are learned from.
    """
    if cutoff.day != 1 or not 1 <= months <= YEAR:
        raise ValueError("the cut-off must be the first day of a month, with 1 to 12 months ahead")
    now = cutoff.year * 12 + cutoff.month - 1
    # One value, the month in which the table starts.
    start = sales.where(F.col("sale_date") < F.lit(cutoff)).agg(F.min(_month(F.col("sale_date")))).first()[0]
    past = now - (now if start is None else start)

    at = (_month(F.col("sale_date")) - (now - past)).alias("at")
    sold = sales.where(_month(F.col("sale_date")) < now + months)
    monthly = sold.groupBy("product_id", at).agg(F.coalesce(F.sum("quantity_ordered"), F.lit(0)).alias("units"))
    # At most one entry per calendar month and product.
    known = monthly.groupBy("product_id").agg(
        F.min("at").alias("first"), F.map_from_entries(F.collect_list(F.struct("at", "units"))).alias("known")
    )
    every = F.transform(F.sequence(F.lit(0), F.lit(past + months - 1)), lambda i: F.coalesce(F.col("known")[i], F.lit(0)))
    series = known.where(F.col("first") < past).select("product_id", every.alias("units"))
    series = series.withColumn("mean", _total(F.slice("units", 1, past)) / max(past, 1))

    weight = F.lit(0.0)
    if past > YEAR:
        mean = F.col("mean")
        before, after = F.slice("units", 1, past - YEAR), F.slice("units", YEAR + 1, past - YEAR)
        returned = _total(F.zip_with(before, after, lambda a, b: (a - mean) * (b - mean)))
        spread = _total(F.transform(before, lambda a: (a - mean) * (a - mean)))
        share = F.sum(returned) / F.nullif(F.sum(spread), F.lit(0.0))
        weight = series.agg(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(share, F.lit(0.0))))).scalar()

    ahead = series.select("*", F.explode(F.sequence(F.lit(past), F.lit(past + months - 1))).alias("at"))
    last_year = F.when(F.col("at") >= YEAR, F.get("units", F.col("at") - YEAR)).otherwise(F.col("mean"))
    forecast = F.col("mean") + weight * (last_year - F.col("mean"))
    return ahead.select(
        "product_id",
        F.date_format(F.add_months(F.lit(cutoff), F.col("at") - past), "yyyy-MM").alias("sale_month"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_units"),
        F.get("units", F.col("at")).cast("bigint").alias("actual_units"),
    )
