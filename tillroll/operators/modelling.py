"""Star-schema modelling of one batch of valid feed lines.

"First" means first in feed order.  First-seen attributes are taken with
``min_by`` over the feed-order key inside a grouped aggregation, which Spark
computes partially before the shuffle, so a customer or product holding a large
share of all lines still sends only one partial row per task across the network.
Foreign keys of the fact are pure functions of the line, so the fact needs no
join against its dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_columns
from tillroll.functions.money import cents, tax_on
from tillroll.functions.text import strip_space
from tillroll.sources.feed import feed_order

# Carrier, service level and warehouse by country, compared exactly (case-sensitive).
CARRIER_RULES: tuple[tuple[str, str, str, str], ...] = (
    ("India", "Blue Dart", "Express", "WH_Mumbai"),
    ("USA", "FedEx", "Next-Day", "WH_Chicago"),
    ("UK", "DHL", "Economy", "WH_London"),
)
DEFAULT_CARRIER = ("UPS", "Standard", "WH_Frankfurt")

# Card provider by payment mode, compared exactly (case-sensitive).
PROVIDER_RULES: tuple[tuple[str, str], ...] = (("Card", "Visa"), ("Upi", "PhonePe"))
DEFAULT_PROVIDER = "Cash_On_Delivery"

TAX_RATE = 0.05
SALE_ID_LENGTH = 16


@dataclass(frozen=True)
class ModelRules:
    """What a load may set about the model: carriers by country, providers by payment mode, key length.

    A longer key (up to 32 digits) keeps distinct sales apart in very large warehouses. All
    facts of a warehouse need the same length: see :func:`rekeyed`.  Countries and payment modes
    are compared exactly unless ``exact`` is false: then case and surrounding white space don't matter.
    """

    carriers: tuple[tuple[str, str, str, str], ...] = CARRIER_RULES
    providers: tuple[tuple[str, str], ...] = PROVIDER_RULES
    key_length: int = SALE_ID_LENGTH
    exact: bool = True

    def shipping(self, country: Column) -> list[Column]:
        """Carrier, service level and warehouse for a country."""
        names = ("shipping_carrier", "shipping_service_level", "warehouse_location")
        return [self._match(country, self.carriers, i, DEFAULT_CARRIER[i - 1]).alias(n) for i, n in enumerate(names, 1)]

    def provider(self, mode: Column) -> Column:
        """Card provider for a payment mode."""
        return self._match(mode, self.providers, 1, DEFAULT_PROVIDER).alias("card_provider")

    def _match(self, value: Column, rules: tuple[tuple[str, ...], ...], entry: int, default: str) -> Column:
        """``entry`` of the first rule whose leading entry equals ``value``, else ``default``."""
        plain = (lambda c: c) if self.exact else (lambda c: F.lower(strip_space(c)))
        matches = [F.when(plain(value) == plain(F.lit(rule[0])), F.lit(rule[entry])) for rule in rules]
        return F.coalesce(*matches, F.lit(default))


DEFAULT_RULES = ModelRules()

# Columns naming the landed file a line came in; dimensions built per file carry them.
FILE_KEYS = ["landed_at", "source_file"]


def _file_keys(by_file: bool) -> list[str]:
    return FILE_KEYS if by_file else []


def first_seen(lines: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per key with ``columns`` taken from the key's first line in feed order.

    Lines sharing a feed position (a file landed twice with the same name) are
    ordered by the taken values themselves, so the choice never depends on
    partitioning.
    """
    values = F.struct(*[F.col(c) for c in columns])
    first = F.min_by(values, F.struct(feed_order(), values)).alias("_first")
    return lines.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])


def shipping_id(region: Column | str, country: Column | str) -> Column:
    """``SHIP_<REGION>_<COUNTRY>``, upper-cased, spaces kept."""
    return F.concat(F.lit("SHIP_"), F.upper(F.col(region) if isinstance(region, str) else region),
                    F.lit("_"), F.upper(F.col(country) if isinstance(country, str) else country))


def payment_id(mode: Column | str, country: Column | str) -> Column:
    """``PAY_<MODE>_<COUNTRY>``, upper-cased."""
    return F.concat(F.lit("PAY_"), F.upper(F.col(mode) if isinstance(mode, str) else mode),
                    F.lit("_"), F.upper(F.col(country) if isinstance(country, str) else country))


def customer_dimension(lines: DataFrame, by_file: bool = False) -> DataFrame:
    """First-seen country and region per customer, with contact fields derived from the id.

    ``by_file=True`` gives one row per customer and landed file (first line within
    the file), with the file's ``landed_at`` and ``source_file``.
    """
    firsts = first_seen(lines, ["CustomerID", *_file_keys(by_file)], ["Country", "Region"])
    cid = F.col("CustomerID").cast("string")
    return firsts.select(
        cid.alias("customer_id"),
        F.concat(F.lit("CustomerFirst_"), cid).alias("first_name"),
        F.concat(F.lit("CustomerLast_"), cid).alias("last_name"),
        F.concat(F.lit("customer_"), cid, F.lit("@retail-platform.com")).alias("email"),
        F.concat(F.lit("+1-555-"), F.lpad(F.pmod("CustomerID", F.lit(10000)).cast("string"), 4, "0")).alias(
            "phone"
        ),
        F.col("Country").alias("country"),
        F.col("Region").alias("region"),
        *_file_keys(by_file),
    )


def product_dimension(lines: DataFrame, by_file: bool = False) -> DataFrame:
    """Each product's first-seen name, category and price, with derived brand and stock.

    ``by_file=True`` gives one row per product and landed file.
    """
    firsts = first_seen(lines, ["StockCode", *_file_keys(by_file)], ["Description", "ProductCategory", "UnitPrice"])
    return firsts.select(
        F.col("StockCode").cast("string").alias("product_id"),
        F.col("Description").alias("product_name"),
        F.col("ProductCategory").alias("category"),
        F.concat(F.lit("Brand_"), F.upper(F.substring("ProductCategory", 1, 3))).alias("brand"),
        cents("UnitPrice").alias("original_price"),
        (F.pmod("StockCode", F.lit(500)) + 10).cast("int").alias("inventory_stock"),
        *_file_keys(by_file),
    )


def shipping_dimension(lines: DataFrame, by_file: bool = False, rules: ModelRules = DEFAULT_RULES) -> DataFrame:
    """One row per region and country pair, with the carrier chosen by country.

    Pairs whose upper-cased forms collide share one key; the first-seen pair wins.
    ``by_file=True`` gives one row per key and landed file.
    """
    keyed = lines.select(
        shipping_id("Region", "Country").alias("shipping_id"),
        "Region", "Country", "landed_at", "source_file", "line_no",
    )
    firsts = first_seen(keyed, ["shipping_id", *_file_keys(by_file)], ["Country"])
    return firsts.select("shipping_id", *rules.shipping(F.col("Country")), *_file_keys(by_file))


def payment_dimension(lines: DataFrame, by_file: bool = False, rules: ModelRules = DEFAULT_RULES) -> DataFrame:
    """One row per payment mode and country pair, with the provider chosen by mode.

    ``by_file=True`` gives one row per key and landed file.
    """
    keyed = lines.select(
        payment_id("PaymentMode", "Country").alias("payment_id"),
        "PaymentMode", "Country", "landed_at", "source_file", "line_no",
    )
    firsts = first_seen(keyed, ["payment_id", *_file_keys(by_file)], ["PaymentMode", "Country"])
    return firsts.select(
        "payment_id",
        F.col("PaymentMode").alias("payment_method"),
        rules.provider(F.col("PaymentMode")),
        F.col("Country").alias("billing_country"),
        *_file_keys(by_file),
    )


def calendar(days: DataFrame, column: str = "date_actual") -> DataFrame:
    """The date dimension's columns for a frame of days."""
    return days.select(F.col(column).alias("date_actual"), *calendar_columns(column))


def date_dimension(lines: DataFrame, by_file: bool = False) -> DataFrame:
    """Every day from the batch's first to last sale date, gaps filled; empty for no lines.

    ``by_file=True`` fills each landed file's own range only, so days between two
    files' ranges stay missing.  The span is bounded by the load's date rule, so
    the generated days stay few whatever the batch size.
    """
    bounds = lines.groupBy(*_file_keys(by_file)).agg(
        F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi")
    )
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date_actual")
    )
    return calendar(days.distinct() if by_file else days)


def sale_id(order: Column, product: Column, day: Column, length: int = SALE_ID_LENGTH) -> Column:
    """First ``length`` hex digits of the MD5 of ``<order>_<product>_<yyyy-MM-dd>``."""
    text = F.concat_ws("_", order, product, F.date_format(day, "yyyy-MM-dd"))
    return F.substring(F.md5(text), 1, length)


def rekeyed(facts: DataFrame, length: int) -> DataFrame:
    """Stored facts with ``sale_id`` computed anew from order, product and date, ``length`` digits long."""
    return facts.withColumn("sale_id", sale_id(F.col("order_id"), F.col("product_id"), F.col("sale_date"), length))


def sale_fact(
    lines: DataFrame,
    tax_rate: float = TAX_RATE,
    with_lineage: bool = True,
    key_length: int = SALE_ID_LENGTH,
    keep: list[str] | None = None,
) -> DataFrame:
    """One fact row per valid line: key, foreign keys, measures, tax and delay, and the columns of ``keep``.

    Nothing is merged here; repeated keys are settled by the fact merge.
    """
    order = F.col("InvoiceNo").cast("string")
    product = F.col("StockCode").cast("string")
    lineage = ["source_file", "landed_at", "line_no"] if with_lineage else []
    return lines.select(
        *lineage,
        sale_id(order, product, F.col("sale_date"), key_length).alias("sale_id"),
        F.col("CustomerID").cast("string").alias("customer_id"),
        product.alias("product_id"),
        shipping_id("Region", "Country").alias("shipping_id"),
        payment_id("PaymentMode", "Country").alias("payment_id"),
        "sale_date",
        order.alias("order_id"),
        F.col("Quantity").try_cast("int").alias("quantity_ordered"),
        cents("UnitPrice").alias("unit_price"),
        cents("Discount").alias("discount_amount"),
        tax_on("Revenue", tax_rate).alias("total_tax"),
        cents("Revenue").alias("total_sale_amount"),
        F.when(F.col("OrderType") == "Online", F.pmod("Hour", F.lit(4)) + 1)
        .otherwise(0)
        .cast("int")
        .alias("shipping_delay_days"),
        *(keep or []),
    )


def sale_id_collisions(triples: DataFrame, length: int = SALE_ID_LENGTH) -> DataFrame:
    """Sale keys reached by two or more distinct (order ``o``, product ``p``, date ``d``) triples.

    Such keys would silently merge different sales.  Triples are deduplicated
    with partial aggregation before they get their key, then counted per key.
    """
    triples = triples.select("o", "p", "d").where(F.col("o").isNotNull() & F.col("p").isNotNull() & F.col("d").isNotNull())
    return (
        triples.distinct()
        .groupBy(sale_id(F.col("o"), F.col("p"), F.col("d"), length).alias("sale_id"))
        .agg(F.count(F.lit(1)).alias("triples"))
        .where(F.col("triples") > 1)
    )
