"""What a customer is worth, and where a customer lived when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.merge import upsert
from tillroll.operators.modelling import customer_dimension
from tillroll.operators.ranking import order_statistics
from tillroll.schemas import CUSTOMER_TABLE
from tillroll.session import stored

#: Scores run from 1 (worst) to this.
SCORES = 5


def customer_segments(sales: DataFrame) -> DataFrame:
    """Recency, frequency and value of every customer, each scored from 1 to 5.

    A score is 1 plus the whole part of 5 w / n, with w of the n customers strictly worse.  It
    rises only where w reaches a fifth of n, two fifths and so on, so four customers per measure,
    found by counting, tell the score of all others; customers are never ranked one by one.
    """
    last = F.max("sale_date")
    found = sales.where("customer_id is not null").groupBy("customer_id").agg(
        last.alias("last_date"),
        F.count_distinct("order_id").alias("total_orders"),
        F.coalesce(F.sum("total_sale_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
    )
    found = stored(found, "customer-totals")
    latest = sales.agg(last).first()[0]
    found = found.withColumn("recency_days", F.datediff(F.lit(latest).cast("date"), "last_date"))
    # Higher is better in each; amounts in cents.
    worth = {
        "recency_score": -F.coalesce("recency_days", F.lit(2**31 - 1)).cast("long"),
        "frequency_score": F.col("total_orders"),
        "monetary_score": (F.col("total_revenue") * 100).cast("long"),
    }
    listed = F.array(*[F.struct(F.lit(n).alias("column_name"), v.alias("value")) for n, v in worth.items()])
    steps = order_statistics(found.select(F.inline(listed)), _step_ranks)

    def score(name: str, value: Column) -> Column:
        n, at = steps.get(name, (0, {}))
        passed = [F.when(value > at[rank], 1).otherwise(0) for rank in (_step_ranks(n) if n else [])]
        return sum(passed, F.lit(1)).cast("int").alias(name)

    return found.select(
        "customer_id", "recency_days", "total_orders", "total_revenue", *[score(n, v) for n, v in worth.items()]
    )


def _step_ranks(n: int) -> list[int]:
    """Places, worst first from 0, of the customers that one must beat for each score above 1."""
    return [(step * n + SCORES - 1) // SCORES - 1 for step in range(1, SCORES)]


def location_history(stored_customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every customer's locations with the time each was valid, oldest first.

    The stored row comes first, then one location per landed file in arrival order, as loading
    file by file sets them.  A period ends where another country or region begins; a file
    that repeats the current location begins none, going back to an earlier one does.
    """
    known = upsert(stored_customers, stored_customers.limit(0), CUSTOMER_TABLE)  # one row per customer
    known = known.select("customer_id", "country", "region", F.col("created_at").alias("valid_from"))
    # One row per customer and file, however many lines there are: a busy account stays small.
    moves = customer_dimension(lines, by_file=True).select(
        "customer_id", "country", "region", F.col("landed_at").alias("valid_from"), "landed_at", "source_file"
    )
    rows = known.unionByName(moves, allowMissingColumns=True)
    order = Window.partitionBy("customer_id").orderBy(F.col("landed_at").asc_nulls_first(), "source_file")
    here = F.struct("country", "region")
    begins = rows.withColumn("_before", F.lag(here).over(order)).where(~here.eqNullSafe(F.col("_before")))
    return begins.select(
        "customer_id",
        F.row_number().over(order).alias("period_no"),
        "country",
        "region",
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
    )


def erase_inactive(customers: DataFrame, sales: DataFrame, cutoff: dt.date, replacement: str = "erased") -> DataFrame:
    """The customer table without the personal data of customers inactive since ``cutoff``.

    Inactive ones without any sale go.  Those with sales keep their id, place and creation time, which
    facts and reports refer to; names and e-mail become ``replacement`` and the phone null.
    """
    last = sales.groupBy("customer_id").agg(F.max("sale_date").alias("_last"), F.lit(True).alias("_sold"))
    rows = customers.join(last, "customer_id", "left")
    active = (F.col("created_at") >= F.lit(cutoff)) | F.col("created_at").isNull() | F.coalesce(F.col("_last") >= F.lit(cutoff), F.lit(False))
    erased = {"first_name": F.lit(replacement), "last_name": F.lit(replacement), "email": F.lit(replacement), "phone": F.lit(None)}
    rows = rows.where(active | F.col("_sold"))
    return rows.select(*[F.when(active, F.col(c)).otherwise(erased[c]).alias(c) if c in erased else c for c in customers.columns])
