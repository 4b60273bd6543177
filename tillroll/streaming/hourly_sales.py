"""Sales per hour and country, kept up to date while files arrive.

A sale's first line tells when and where it was made, its last line what was sold.  Both are
extremes over feed order, so what each micro-batch knows of its sales can be written on its own
and combined later, in any order and any number of times:

    <state>/sales/batch=<id>/   first and last line of every sale in each file of the batch
    <state>/hours/batch=<id>/   the rows that each file changed, as they stand after it (0 orders: none left)

A micro-batch may carry any number of files: they are followed one after another, in feed order,
and each publishes its own rows.  A sale's key contains its date, so a batch changes rows of its
own sale dates only, and reads back no others.  A replayed batch overwrites its own two folders
and gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.modelling import FILE_KEYS, sale_fact
from tillroll.operators.validation import LAUNCH_DATE, evaluate_rules, valid_lines
from tillroll.sources.feed import feed_order, number_lines


_HOUR = ["sale_date", "sale_hour", "country"]
_PUBLISHED = (
    "sale_date date, sale_hour int, country string, landed_at timestamp_ntz, source_file string, "
    "total_orders bigint, total_units bigint, total_revenue decimal(20,2), batch int"
)


def sale_ends(lines: DataFrame) -> DataFrame:
    """First and last line of each sale in each file of valid ``lines``, with their places in the feed."""
    facts = sale_fact(lines, keep=["Hour", "Country"])
    first = F.struct(feed_order().alias("place"), F.col("Hour").alias("sale_hour"), F.col("Country").alias("country"), "order_id")
    last = F.struct(feed_order().alias("place"), "quantity_ordered", "total_sale_amount")
    return facts.groupBy("sale_date", "sale_id", *FILE_KEYS).agg(F.min(first).alias("first"), F.max(last).alias("last"))


def hours_by_file(ends: DataFrame) -> DataFrame:
    """Orders, units and revenue of each hour and country that a file's sales touch, as they stand after that file.

    ``ends`` has one row per sale and file.  Rows without a file say what was known before; they
    count but publish nothing.
    """
    def so_far(*key: str):
        return Window.partitionBy(*key).orderBy(*FILE_KEYS).rowsBetween(Window.unboundedPreceding, 0)

    sale = so_far("sale_date", "sale_id")
    now = F.struct(F.min("first").over(sale).alias("first"), F.max("last").over(sale).alias("last"))
    states = ends.select("sale_date", "sale_id", *FILE_KEYS, now.alias("now"))
    before = F.lag("now").over(Window.partitionBy("sale_date", "sale_id").orderBy(*FILE_KEYS))
    states = states.withColumn("before", before)

    def counted(state: str, sign: int) -> Column:
        """What a sale adds to its hour, or takes away from the hour it was in."""
        amounts = {"sales": F.lit(1), "units": F.col(f"{state}.last.quantity_ordered"), "revenue": F.col(f"{state}.last.total_sale_amount")}
        place = [F.col(f"{state}.first.{c}").alias(c) for c in ("sale_hour", "country", "order_id")]
        return F.struct(*place, *[(a if sign > 0 else -a).alias(n) for n, a in amounts.items()])

    moves = F.array_compact(F.array(F.when(F.col("before").isNotNull(), counted("before", -1)), counted("now", 1)))
    moves = states.select("sale_date", *FILE_KEYS, F.inline(moves))
    orders = moves.groupBy(*_HOUR, "order_id", *FILE_KEYS).agg(*[F.sum(c).alias(c) for c in ("sales", "units", "revenue")])
    orders = orders.withColumn("held", F.sum("sales").over(so_far(*_HOUR, "order_id")))
    gained = (F.col("held") > 0).cast("int") - (F.col("held") > F.col("sales")).cast("int")
    hours = orders.groupBy(*_HOUR, *FILE_KEYS).agg(
        F.sum(gained).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    totals = {"orders": "bigint", "units": "bigint", "revenue": "decimal(20,2)"}
    totals = [F.sum(c).over(so_far(*_HOUR)).cast(kind).alias(f"total_{c}") for c, kind in totals.items()]
    return hours.select(*_HOUR, *FILE_KEYS, *totals).where(F.col("source_file").isNotNull())


class HourlySalesUpdater:
    """``foreachBatch`` handler: note the batch's sales, then publish the hours that each file changes."""

    def __init__(self, state: str, as_of: dt.date, launch: dt.date = LAUNCH_DATE):
        self.state, self.as_of, self.launch = state.rstrip("/"), as_of, launch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"{self.state}/sales/batch={batch_id}"
        ends = sale_ends(valid_lines(evaluate_rules(number_lines(batch), self.as_of, self.launch)))
        # In date order, so that a later batch skips the files and row groups without its dates.
        ends.sort("sale_date").write.mode("overwrite").parquet(own)
        new = spark.read.schema(ends.schema).parquet(own)
        layout = T.StructType([*ends.schema.fields, T.StructField("batch", T.IntegerType())])
        known = spark.read.schema(layout).option("basePath", f"{self.state}/sales")
        known = known.parquet(f"{self.state}/sales").where(F.col("batch") < batch_id)
        days = new.select("sale_date").distinct()  # one row per calendar day at most
        known = known.join(F.broadcast(days), "sale_date", "left_semi").groupBy("sale_date", "sale_id")
        known = known.agg(F.min("first").alias("first"), F.max("last").alias("last"))
        rows = hours_by_file(new.unionByName(known, allowMissingColumns=True))
        rows.write.mode("overwrite").parquet(f"{self.state}/hours/batch={batch_id}")


def current_hours(spark: SparkSession, state: str) -> DataFrame:
    """All rows as they stand after the last file: of each hour and country, the row published last."""
    published = spark.read.schema(_PUBLISHED).parquet(f"{state.rstrip('/')}/hours")
    figures = F.struct("batch", *FILE_KEYS, "total_orders", "total_units", "total_revenue")
    return published.groupBy(*_HOUR).agg(F.max(figures).alias("now")).where("now.total_orders > 0").select(
        *_HOUR, "now.total_orders", "now.total_units", "now.total_revenue"
    )


def stream_hourly_sales(
    lines: DataFrame, state: str, checkpoint: str, as_of: dt.date, launch: dt.date = LAUNCH_DATE, available_now: bool = True
) -> StreamingQuery:
    """Keep the hourly sales of the stream ``lines`` (from ``stream_sales_files``) in ``state``.

    Read them with :func:`current_hours`.  A stop loses nothing: the checkpoint replays the batch
    that was under way.
    """
    writer = lines.writeStream.foreachBatch(HourlySalesUpdater(state, as_of, launch)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
