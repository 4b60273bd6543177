"""Products bought together, and how far beyond chance.

An order with many products has very many pairs, yet a pair counts only if it comes in at least
two orders.  So products of a single order go first, ordinary orders are paired within
themselves, and very large orders mostly just answer whether they hold a pair found elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored

#: Products of an order that are paired in one task; larger orders are handled in parts.
BLOCK = 1000


def product_affinity(sales: DataFrame, least_shared: int = 2, block: int = BLOCK) -> DataFrame:
    """One row per pair of products that share at least ``least_shared`` orders (2 or more).

    An order holds each product once, however many rows it has.  ``product_a`` is the smaller id.
    Confidence is the share of one product's orders that hold the other too; lift compares the
    shared orders with what independent purchases would give.
    """
    if least_shared < 2:
        raise ValueError("pairs need at least two shared orders")
    held = sales.select("order_id", "product_id").where("order_id is not null").distinct()
    held = stored(held, "order-products")
    orders = held.agg(F.count_distinct("order_id")).first()[0]
    held = held.where("product_id is not null")
    sold = held.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= least_shared)
    paired = held.join(sold, "product_id", "left_semi")
    sizes = paired.groupBy("order_id").agg(F.count("*").alias("size")).where("size > 1")
    paired = paired.join(sizes, "order_id")
    shared = _pairs(paired.where(F.col("size") <= block), block)
    large = paired.where(F.col("size") > block).select("order_id", "product_id", "size")
    if not large.isEmpty():
        shared = _with_large_orders(stored(shared, "order-pairs"), stored(large, "large-orders"), block)
    shared = shared.where(F.col("shared_orders") >= least_shared)
    for side in ("a", "b"):
        counts = sold.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        shared = shared.join(counts, f"product_{side}")
    both = F.col("shared_orders").cast("double")
    return shared.select(
        "product_a",
        "product_b",
        "shared_orders",
        (both / F.col("orders_a")).alias("confidence_a_to_b"),
        (both / F.col("orders_b")).alias("confidence_b_to_a"),
        (both * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def product_recommendations(sales: DataFrame, most: int = 10, least_shared: int = 2) -> DataFrame:
    """Up to ``most`` products per customer that they haven't bought, by what is bought with their purchases.

    A candidate's score is the highest confidence from any product the customer bought to it.
    """
    pairs = stored(product_affinity(sales, least_shared), "product-pairs")
    links = pairs.select(F.col("product_a").alias("bought"), F.col("product_b").alias("product_id"), F.col("confidence_a_to_b").alias("score"))
    links = links.unionByName(
        pairs.select(F.col("product_b").alias("bought"), F.col("product_a").alias("product_id"), F.col("confidence_b_to_a").alias("score"))
    )
    owned = stored(sales.select("customer_id", "product_id").dropna().distinct(), "customer-products")
    scored = _candidates(owned, links, most)
    scored = scored.groupBy("customer_id", "product_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    new = scored.join(owned, ["customer_id", "product_id"], "left_anti").withColumn("position", F.row_number().over(best))
    return new.where(F.col("position") <= most).select("customer_id", "position", "product_id", "score")


def _candidates(owned: DataFrame, links: DataFrame, most: int) -> DataFrame:
    """The ``links`` of each customer's purchases among which their ``most`` best new products are.

    What stands before a product among a purchase's links stands before it in the customer's ranking
    too, or is owned.  So each purchase needs as many links as the customer has products, and ``most`` more.
    """
    room = owned.groupBy("customer_id").agg((F.count("*") + most).alias("room"))
    widest = room.agg(F.max("room")).first()[0] or 0
    strongest = Window.partitionBy("bought").orderBy(F.desc("score"), "product_id")
    links = links.withColumn("place", F.row_number().over(strongest)).where(F.col("place") <= widest)
    bought = owned.withColumnRenamed("product_id", "bought").join(room, "customer_id")
    return bought.join(links, "bought").where(F.col("place") <= F.col("room")).drop("place", "room")


def _pairs(items: DataFrame, block: int) -> DataFrame:
    """Orders shared per pair of products; an order of ``size`` above ``block`` is paired part by part."""
    parts = F.ceil(F.col("size") / block).cast("int")
    part = F.pmod(F.xxhash64("product_id"), parts).cast("int")
    items = items.select("order_id", "product_id", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    items = items.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    meeting = ["order_id", "low", "high"]
    one = items.where("part = low").select(*meeting, F.col("product_id").alias("one"))
    two = items.where("part = high").select(*meeting, F.col("product_id").alias("two"))
    pairs = one.join(two, meeting).where("low < high or one < two")
    return pairs.groupBy(F.least("one", "two").alias("product_a"), F.greatest("one", "two").alias("product_b")).agg(
        F.count("*").alias("shared_orders")
    )


def _with_large_orders(shared: DataFrame, large: DataFrame, block: int) -> DataFrame:
    """Add what ``large`` orders share to the pairs ``shared`` by the others; pairs they hold only once are left out.

    Products in several large orders are paired there.  One in a single large order can reach two
    shared orders only with a pair already found, so that order is just asked for the partner.
    """
    places = large.groupBy("product_id").agg(F.count("*").alias("n"), F.min("order_id").alias("in_order"))
    often = _pairs(large.join(places.where("n > 1"), "product_id", "left_semi"), block)
    once = places.where("n = 1")
    asked = shared
    for side in ("a", "b"):
        only = once.select(F.col("product_id").alias(f"product_{side}"), F.col("in_order").alias(f"order_{side}"))
        asked = asked.join(only, f"product_{side}", "left")
    partner = F.when(F.col("order_a").isNotNull(), F.col("product_b")).otherwise(F.col("product_a"))
    asked = asked.withColumns({"order_id": F.coalesce("order_a", "order_b"), "product_id": partner})
    once_more = asked.join(large, ["order_id", "product_id"], "left_semi").select(
        "product_a", "product_b", F.lit(1).cast("long").alias("shared_orders")
    )
    every = shared.unionByName(often).unionByName(once_more)
    return every.groupBy("product_a", "product_b").agg(F.sum("shared_orders").alias("shared_orders"))
