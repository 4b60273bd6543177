"""Table layouts, keys, merge rules and declared column rules of the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The twenty columns of a landed sales file, in file order, with their stored types.
FEED_COLUMNS: list[tuple[str, str]] = [
    ("InvoiceNo", "string"),
    ("StockCode", "string"),
    ("Description", "string"),
    ("ProductCategory", "string"),
    ("Quantity", "double"),
    ("UnitPrice", "double"),
    ("Discount", "double"),
    ("Revenue", "double"),
    ("CustomerID", "string"),
    ("Country", "string"),
    ("Region", "string"),
    ("Year", "int"),
    ("Month", "int"),
    ("Day", "int"),
    ("Hour", "int"),
    ("OrderType", "string"),
    ("PaymentMode", "string"),
    ("InvoiceDate", "string"),
    ("Weekday", "string"),
    ("ReturnFlag", "int"),
]
FEED_COLUMN_NAMES = [c for c, _ in FEED_COLUMNS]
NUMERIC_FEED_COLUMNS = [c for c, t in FEED_COLUMNS if t in ("double", "int")]

# Lineage columns every landed line carries: the file, when it landed, its line number.
LINEAGE_COLUMNS = ["source_file", "landed_at", "line_no"]

# Identifier columns that are stored as text in files but are integers.
ID_COLUMNS = ["InvoiceNo", "StockCode", "CustomerID"]

# Free-text columns that the exploratory cleaning trims and title-cases.
TEXT_COLUMNS = [
    "Description",
    "ProductCategory",
    "Country",
    "Region",
    "Weekday",
    "OrderType",
    "PaymentMode",
]

_SPARK_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
}

# Schema of a landed CSV file: the twenty file columns, bound by header name.
FEED_FILE_SCHEMA = T.StructType(
    [T.StructField(c, _SPARK_TYPES[t], True) for c, t in FEED_COLUMNS]
)

# Schema of the landed-feed table: lineage columns plus the file columns.
FEED_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("landed_at", T.TimestampNTZType(), False),
        T.StructField("line_no", T.LongType(), False),
    ]
    + list(FEED_FILE_SCHEMA.fields)
)

MONEY = T.DecimalType(10, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("original_price", MONEY),
        T.StructField("inventory_stock", T.IntegerType()),
    ]
)
SHIPPING = T.StructType(
    [
        T.StructField("shipping_id", T.StringType()),
        T.StructField("shipping_carrier", T.StringType()),
        T.StructField("shipping_service_level", T.StringType()),
        T.StructField("warehouse_location", T.StringType()),
    ]
)
PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("card_provider", T.StringType()),
        T.StructField("billing_country", T.StringType()),
    ]
)
DATES = T.StructType(
    [
        T.StructField("date_actual", T.DateType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("day_suffix", T.StringType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("day_of_month", T.IntegerType()),
        T.StructField("day_of_year", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("month_actual", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter_actual", T.IntegerType()),
        T.StructField("year_actual", T.IntegerType()),
    ]
)
SALES = T.StructType(
    [
        T.StructField("sale_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("shipping_id", T.StringType()),
        T.StructField("payment_id", T.StringType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("quantity_ordered", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("discount_amount", MONEY),
        T.StructField("total_tax", MONEY),
        T.StructField("total_sale_amount", MONEY),
        T.StructField("shipping_delay_days", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its stored name, layout, key and the columns a merge updates."""

    name: str
    schema: T.StructType
    key: str
    update_columns: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Merge rules per table: a known key changes only its update columns (type 1, no history).
CUSTOMER_TABLE = TableSpec("wh_customers", CUSTOMERS, "customer_id", ("country", "region"))
PRODUCT_TABLE = TableSpec(
    "wh_products", PRODUCTS, "product_id", ("product_name", "category", "original_price")
)
SHIPPING_TABLE = TableSpec(
    "wh_shipping",
    SHIPPING,
    "shipping_id",
    ("shipping_carrier", "shipping_service_level", "warehouse_location"),
)
PAYMENT_TABLE = TableSpec(
    "wh_payments", PAYMENTS, "payment_id", ("payment_method", "card_provider", "billing_country")
)
DATE_TABLE = TableSpec("wh_dates", DATES, "date_actual", ())
SALES_TABLE = TableSpec(
    "wh_sales", SALES, "sale_id", ("quantity_ordered", "total_sale_amount")
)

# Dimensions first: a loader writes them before the fact that references them.
STAR_TABLES: tuple[TableSpec, ...] = (
    CUSTOMER_TABLE,
    PRODUCT_TABLE,
    SHIPPING_TABLE,
    PAYMENT_TABLE,
    DATE_TABLE,
    SALES_TABLE,
)

# Foreign keys of the fact: (fact column, dimension table, dimension key).
FOREIGN_KEYS: tuple[tuple[str, TableSpec], ...] = (
    ("customer_id", CUSTOMER_TABLE),
    ("product_id", PRODUCT_TABLE),
    ("shipping_id", SHIPPING_TABLE),
    ("payment_id", PAYMENT_TABLE),
    ("sale_date", DATE_TABLE),
)

# Declared column rules of the warehouse.
# NOT NULL columns per table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "wh_customers": ("customer_id", "first_name", "last_name", "email", "country", "region"),
    "wh_products": (
        "product_id",
        "product_name",
        "category",
        "brand",
        "original_price",
        "inventory_stock",
    ),
    "wh_shipping": (
        "shipping_id",
        "shipping_carrier",
        "shipping_service_level",
        "warehouse_location",
    ),
    "wh_payments": ("payment_id", "payment_method", "billing_country"),
    "wh_dates": tuple(f.name for f in DATES.fields),
    "wh_sales": tuple(f.name for f in SALES.fields),
}

# Maximum text length (characters) per column.
MAX_LENGTH: dict[str, tuple[tuple[str, int], ...]] = {
    "wh_customers": (
        ("customer_id", 50),
        ("first_name", 100),
        ("last_name", 100),
        ("email", 150),
        ("phone", 50),
        ("country", 100),
        ("region", 50),
    ),
    "wh_products": (("product_id", 50), ("product_name", 255), ("category", 100), ("brand", 100)),
    "wh_shipping": (
        ("shipping_id", 50),
        ("shipping_carrier", 100),
        ("shipping_service_level", 50),
        ("warehouse_location", 100),
    ),
    "wh_payments": (
        ("payment_id", 50),
        ("payment_method", 50),
        ("card_provider", 50),
        ("billing_country", 100),
    ),
    "wh_dates": (("day_suffix", 5), ("day_name", 20), ("month_name", 20)),
    "wh_sales": (
        ("sale_id", 50),
        ("customer_id", 50),
        ("product_id", 50),
        ("shipping_id", 50),
        ("payment_id", 50),
        ("order_id", 50),
    ),
}

# Value checks as SQL predicates that must hold when the value is present.
CHECKS: dict[str, tuple[tuple[str, str], ...]] = {
    "wh_products": (
        ("original_price_non_negative", "original_price >= 0"),
        ("inventory_stock_non_negative", "inventory_stock >= 0"),
    ),
    "wh_dates": (
        ("day_of_week_range", "day_of_week BETWEEN 1 AND 7"),
        ("day_of_month_range", "day_of_month BETWEEN 1 AND 31"),
        ("day_of_year_range", "day_of_year BETWEEN 1 AND 366"),
        ("week_of_year_range", "week_of_year BETWEEN 1 AND 53"),
        ("month_actual_range", "month_actual BETWEEN 1 AND 12"),
        ("quarter_actual_range", "quarter_actual BETWEEN 1 AND 4"),
        ("year_actual_from_2020", "year_actual >= 2020"),
    ),
    "wh_sales": (
        ("quantity_ordered_positive", "quantity_ordered > 0"),
        ("unit_price_positive", "unit_price > 0"),
        ("discount_amount_non_negative", "discount_amount >= 0"),
        ("total_tax_non_negative", "total_tax >= 0"),
        ("total_sale_amount_positive", "total_sale_amount > 0"),
        ("shipping_delay_days_non_negative", "shipping_delay_days >= 0"),
    ),
}

# Money columns are numeric(10,2): at most eight digits before the point.
MONEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "wh_products": ("original_price",),
    "wh_sales": ("unit_price", "discount_amount", "total_tax", "total_sale_amount"),
}
