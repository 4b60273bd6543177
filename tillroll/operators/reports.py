"""The warehouse reports.

Each report pre-aggregates the fact at the grain of its join key before joining
a dimension, so the join sees one row per key (and order) instead of one per
line, and a hot customer or product is collapsed map-side before any shuffle.
Joins are left to adaptive execution: it broadcasts a side only when its
measured size is under the broadcast threshold and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import rounded_ratio

REVENUE = "decimal(20,2)"


def sales_overview(fact: DataFrame) -> DataFrame:
    """Orders, units, gross, discounts, net revenue and mean line amount of the fact.

    The "average order value" averages lines, not orders, rounded half away from
    zero to cents.  Net revenue is the line amount minus the discount.
    """
    agg = fact.agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity_ordered").cast("bigint").alias("total_units_sold"),
        F.sum("total_sale_amount").cast(REVENUE).alias("gross_revenue"),
        F.sum("discount_amount").cast(REVENUE).alias("total_discounts_given"),
        F.sum(F.col("total_sale_amount") - F.col("discount_amount")).cast(REVENUE).alias("net_revenue"),
        F.sum("total_sale_amount").alias("_amount"),
        F.count("total_sale_amount").alias("_lines"),
    )
    return agg.select(
        "total_orders",
        "total_units_sold",
        "gross_revenue",
        "total_discounts_given",
        "net_revenue",
        rounded_ratio(F.col("_amount"), F.col("_lines"), 2).alias("average_order_value_aov"),
    )


def _per_order(fact: DataFrame, key: str) -> DataFrame:
    """Fact totals per (key, order): the grain at which distinct orders stay exact."""
    return fact.groupBy(key, "order_id").agg(
        F.sum("quantity_ordered").alias("units"),
        F.sum("total_sale_amount").alias("revenue"),
    )


def category_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units, revenue and revenue share per product category and brand."""
    attributes = products.select("product_id", "category", "brand")
    # Sums shrink to one row per product before they are shuffled; orders are counted
    # apart, as a product and order seldom share more than one line.
    sums = fact.groupBy("product_id").agg(
        F.sum("quantity_ordered").alias("units"), F.sum("total_sale_amount").alias("revenue")
    )
    orders = fact.select("product_id", "order_id").join(attributes, "product_id").groupBy("category", "brand")
    parts = sums.join(attributes, "product_id").unionByName(
        orders.agg(F.count_distinct("order_id").alias("orders")), allowMissingColumns=True
    )
    grouped = parts.groupBy("category", "brand").agg(
        F.sum("orders").alias("total_orders"),
        F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("revenue").cast(REVENUE).alias("total_revenue"),
    )
    # The grand total is taken over the aggregated rows, one per category and brand.
    grand = F.sum("total_revenue").over(Window.partitionBy())
    return grouped.select(
        "category",
        "brand",
        "total_orders",
        "units_sold",
        "total_revenue",
        rounded_ratio(F.col("total_revenue") * 100, grand, 2, precision=6).alias("revenue_percentage"),
    ).orderBy(F.desc("total_revenue"), "category", "brand")


def geo_performance(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Active customers, orders, units and revenue per customer country and region.

    Grouping uses the customer's stored location, not the sale's.
    """
    joined = _per_order(fact, "customer_id").join(
        customers.select("customer_id", "country", "region"), "customer_id"
    )
    return (
        joined.groupBy("country", "region")
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("units").cast("bigint").alias("units_sold"),
            F.sum("revenue").cast(REVENUE).alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), "country", "region")
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers grouped by first purchase month, and how many buy in each later month.

    Activity is reduced to each customer's set of active months (bounded by the
    months the data spans) with partial aggregation, so no line-level data is
    shuffled per customer.  The cohort is the earliest active month; a cohort's
    size is its active count at period 0.
    """
    months = (
        fact.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
        .select("customer_id", F.trunc("sale_date", "month").alias("month"))
        .groupBy("customer_id")
        .agg(F.collect_set("month").alias("months"))
    )
    activity = months.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    ).select(
        "cohort_month",
        (
            (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
        ).cast("int").alias("retention_period_month"),
    )
    counts = activity.groupBy("cohort_month", "retention_period_month").agg(
        F.count(F.lit(1)).alias("active_customer_count")
    )
    size = F.max(
        F.when(F.col("retention_period_month") == 0, F.col("active_customer_count"))
    ).over(Window.partitionBy("cohort_month"))
    return (
        counts.withColumn("cohort_size", size)
        .select(
            F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
            "cohort_size",
            "retention_period_month",
            "active_customer_count",
            rounded_ratio(
                F.col("active_customer_count") * 100, F.col("cohort_size"), 2, precision=6
            ).alias("retention_rate_percentage"),
        )
        .orderBy("cohort", "retention_period_month")
    )


def shipping_performance(fact: DataFrame, shipping: DataFrame) -> DataFrame:
    """Shipments, mean and maximum delay per carrier, service level and warehouse."""
    per_key = fact.groupBy("shipping_id").agg(
        F.count("sale_id").alias("shipments"),
        F.sum("shipping_delay_days").alias("delay_sum"),
        F.count("shipping_delay_days").alias("delay_n"),
        F.max("shipping_delay_days").alias("delay_max"),
    )
    joined = per_key.join(
        shipping.select("shipping_id", "shipping_carrier", "shipping_service_level", "warehouse_location"),
        "shipping_id",
    )
    return (
        joined.groupBy("shipping_carrier", "shipping_service_level", "warehouse_location")
        .agg(
            F.sum("shipments").cast("bigint").alias("total_shipments"),
            F.try_divide(F.sum("delay_sum").cast("double"), F.sum("delay_n").cast("double")).alias(
                "avg_delivery_delay_days"
            ),
            F.max("delay_max").cast("int").alias("max_delivery_delay_days"),
        )
        .orderBy("avg_delivery_delay_days", "shipping_carrier", "shipping_service_level", "warehouse_location")
    )


def payment_performance(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Transactions, revenue and mean amount per payment method and provider."""
    per_key = fact.where(F.col("payment_id").isNotNull()).groupBy("payment_id").agg(
        F.count("sale_id").alias("transactions"),
        F.sum("total_sale_amount").alias("revenue"),
        F.count("total_sale_amount").alias("amounts"),
    )
    joined = per_key.join(
        payments.select("payment_id", "payment_method", "card_provider"), "payment_id"
    )
    return (
        joined.groupBy("payment_method", "card_provider")
        .agg(
            F.sum("transactions").cast("bigint").alias("transaction_count"),
            F.sum("revenue").cast(REVENUE).alias("transaction_revenue"),
            F.sum("amounts").alias("_amounts"),
        )
        .select(
            "payment_method",
            "card_provider",
            "transaction_count",
            "transaction_revenue",
            rounded_ratio(F.col("transaction_revenue"), F.col("_amounts"), 2).alias("avg_transaction_value"),
        )
        .orderBy(F.desc("transaction_revenue"), "payment_method", "card_provider")
    )


def sales_trend(fact: DataFrame) -> DataFrame:
    """Revenue, orders and customers per calendar month, months without sales included.

    Changes compare a month's revenue with the month and the year before, in percent; they are
    null where that month has no revenue or lies before the first sale.
    """
    dated = fact.where(F.col("sale_date").isNotNull()).withColumn("month", F.trunc("sale_date", "month"))
    sold = dated.groupBy("month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_sale_amount").alias("revenue"),
    )
    first = dated.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min("month").alias("month"))
    bounds = dated.agg(F.min("month").alias("low"), F.max("month").alias("high")).where("low is not null")
    months = bounds.select(F.explode(F.sequence("low", "high", F.expr("interval 1 month"))).alias("month"))
    months = months.join(sold, "month", "left").join(first.groupBy("month").agg(F.count("*").alias("new")), "month", "left")
    revenue = F.coalesce("revenue", F.lit(0)).cast(REVENUE)
    months = months.withColumn("total_revenue", revenue)
    # One row per calendar month from here on.
    series = Window.orderBy("month")

    def change(back: int) -> Column:
        earlier = F.lag("total_revenue", back).over(series)
        return rounded_ratio((F.col("total_revenue") - earlier) * 100, earlier, 2)

    year_to_date = F.sum("total_revenue").over(Window.partitionBy(F.year("month")).orderBy("month"))
    return months.select(
        F.date_format("month", "yyyy-MM").alias("sale_month"),
        F.coalesce("orders", F.lit(0)).alias("total_orders"),
        "total_revenue",
        F.coalesce("customers", F.lit(0)).alias("active_customers"),
        F.coalesce("new", F.lit(0)).alias("new_customers"),
        change(1).alias("month_change_percentage"),
        change(12).alias("year_change_percentage"),
        year_to_date.cast(REVENUE).alias("revenue_year_to_date"),
    ).orderBy("sale_month")
