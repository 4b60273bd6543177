"""Load rules: which landed lines may enter the warehouse, and why others may not.

Every rule is a two-valued flag: a comparison with a missing value is false,
never null, so each line lands on exactly one side -- valid or quarantined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import date_of_parts, sale_date, sale_date_text
from tillroll.functions.identifiers import parse_identifier
from tillroll.functions.text import clean_text
from tillroll.schemas import FEED_COLUMN_NAMES, ID_COLUMNS, TEXT_COLUMNS

LAUNCH_DATE = dt.date(2020, 1, 1)
# Rejection reasons, in reporting order.
REASONS = ("keys", "amounts", "dates", "unloadable")
# Largest amount a numeric(10,2) column holds, plus a cent.
MONEY_LIMIT = 100_000_000
# Text lengths that the warehouse columns accept.
TEXT_LIMITS = {
    "Description": 255,
    "ProductCategory": 100,
    "Country": 100,
    "Region": 50,
    "PaymentMode": 50,
}


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _date(value: dt.date | str | None) -> Column:
    if value is None:
        return F.current_date()
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def with_sale_date(feed: DataFrame) -> DataFrame:
    """Add ``sale_date_str`` and ``sale_date`` built from ``Year``, ``Month`` and ``Day``."""
    return feed.withColumn("sale_date_str", sale_date_text("Year", "Month", "Day")).withColumn(
        "sale_date", sale_date("sale_date_str")
    )


def keys_present() -> Column:
    """Order, product and customer identifiers parsed and the sale date valid."""
    keys_ok = F.col("sale_date").isNotNull()
    for c in ID_COLUMNS:
        keys_ok = keys_ok & F.col(f"{c}_id").isNotNull()
    return keys_ok


def amounts_positive() -> Column:
    """Quantity, unit price and revenue all above zero; a missing value fails."""
    q, p, r = F.col("Quantity_num"), F.col("UnitPrice_num"), F.col("Revenue_num")
    return _false_if_null((q > 0) & (p > 0) & (r > 0))


def date_in_range(as_of=None, launch=LAUNCH_DATE) -> Column:
    """Sale date between launch and ``as_of``, both included; a missing date fails."""
    return _false_if_null(F.col("sale_date").between(_date(launch), _date(as_of)))


def sale_date_build(feed: DataFrame) -> DataFrame:
    """Every line's sale date text and date."""
    return with_sale_date(feed).select("source_file", "line_no", "sale_date_str", "sale_date")


def evaluate_rules(
    feed: DataFrame,
    as_of: dt.date | str | None = None,
    launch: dt.date | str = LAUNCH_DATE,
) -> DataFrame:
    """Keep every raw column and add typed, cleaned and rule columns.

    Added: ``<id>_id`` (parsed identifiers), ``<text>_clean`` (cleaned text),
    ``<amount>_num`` (doubles with NaN as null), ``sale_date_str``, ``sale_date``,
    the four rule flags ``keys_ok``, ``amounts_ok``, ``dates_ok``, ``loadable``,
    and ``valid``, their conjunction.  ``as_of`` defaults to today.  Lines read from
    CSV are not loadable if any cell was unreadable; only rejected ones keep their
    cell texts (``cells``).
    """
    ids = [parse_identifier(c).alias(f"{c}_id") for c in ID_COLUMNS]
    # One function for an array of all texts keeps the compiled code of the rules small, and so fast.
    cleaned = feed.withColumn("_texts", F.transform(F.array(*TEXT_COLUMNS), clean_text))
    texts = [F.get("_texts", F.lit(i)).alias(f"{c}_clean") for i, c in enumerate(TEXT_COLUMNS)]
    nums = [
        F.when(~F.isnan(c), F.col(c)).alias(f"{c}_num")
        for c in ("Quantity", "UnitPrice", "Discount", "Revenue")
    ]
    # The date doesn't depend on its text, which only rejected lines show.
    parts = ("Year", "Month", "Day")
    dates = [sale_date_text(*parts).alias("sale_date_str"), date_of_parts(*parts).alias("sale_date")]
    df = cleaned.select(*feed.columns, dates[0], *ids, *texts, *nums, dates[1])

    q, p, r = F.col("Quantity_num"), F.col("UnitPrice_num"), F.col("Revenue_num")
    disc = F.coalesce(F.col("Discount_num"), F.lit(0.0))
    unparsed = F.lit(False)
    for c in ID_COLUMNS:
        unparsed = unparsed | (F.col(c).isNotNull() & F.col(f"{c}_id").isNull())
    blockers = [
        unparsed,
        *[
            F.col(f"{c}_clean").isNull() | (F.col(f"{c}_clean") == "")
            for c in ("Description", "ProductCategory", "Country", "Region", "PaymentMode")
        ],
        F.col("Hour").isNull() & (F.col("OrderType_clean") == "Online"),
        disc < 0,
        q < 1,
        p < 0.005,
        r < 0.005,
        p >= MONEY_LIMIT,
        disc >= MONEY_LIMIT,
        r >= MONEY_LIMIT,
        *[F.length(f"{c}_clean") > n for c, n in TEXT_LIMITS.items()],
    ]
    if "unreadable" in feed.columns:
        blockers.append(F.size("unreadable") > 0)
    blocked = F.lit(False)
    for b in blockers:
        blocked = blocked | _false_if_null(b)

    flags = {
        "keys_ok": keys_present(),
        "amounts_ok": amounts_positive(),
        "dates_ok": date_in_range(as_of, launch),
        "loadable": ~blocked,
    }
    flagged = df.select("*", *[c.alias(name) for name, c in flags.items()])
    flagged = flagged.withColumn(
        "valid", F.col("keys_ok") & F.col("amounts_ok") & F.col("dates_ok") & F.col("loadable")
    )
    if "cells" in feed.columns:
        flagged = flagged.withColumn("cells", F.when(~F.col("valid"), F.col("cells")))
    return flagged


def row_rule_flags(feed: DataFrame, as_of=None, launch=LAUNCH_DATE) -> DataFrame:
    """The four rule flags and their conjunction for every line."""
    return evaluate_rules(feed, as_of, launch).select(
        "source_file", "line_no", "keys_ok", "amounts_ok", "dates_ok", "loadable", "valid"
    )


def reject_reasons() -> Column:
    """The failed rule names, in the order keys, amounts, dates, unloadable, comma-joined."""
    flags = ("keys_ok", "amounts_ok", "dates_ok", "loadable")
    return F.array_join(
        F.array_compact(F.array(*[F.when(~F.col(f), F.lit(r)) for f, r in zip(flags, REASONS)])),
        ",",
    )


# Columns of valid lines, ready for modelling.
VALID_COLUMNS = (
    "source_file",
    "landed_at",
    "line_no",
    "InvoiceNo",
    "StockCode",
    "CustomerID",
    *TEXT_COLUMNS,
    "Quantity",
    "UnitPrice",
    "Discount",
    "Revenue",
    "Hour",
    "sale_date",
)


def lines_where(flagged: DataFrame, condition: Column) -> DataFrame:
    """The lines that meet ``condition``, with every column worked out once.

    Spark moves a plain filter in front of the columns it depends on and then works them out again
    for each of its terms, which costs more than all the rest.  One value exploded per wanted line
    filters too, and stays where it is.
    """
    return flagged.select("*", F.explode(F.when(condition, F.array(F.lit(1)))).alias("_wanted"))


def valid_lines(flagged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines passing every rule, with typed identifiers and cleaned text, and the columns of ``keep``.

    A missing ``Discount`` becomes 0, the declared default of the fact column.
    """
    return lines_where(flagged, F.col("valid")).select(
        "source_file",
        "landed_at",
        "line_no",
        *[F.col(f"{c}_id").alias(c) for c in ID_COLUMNS],
        *[F.col(f"{c}_clean").alias(c) for c in TEXT_COLUMNS],
        "Quantity",
        "UnitPrice",
        F.coalesce(F.col("Discount_num"), F.lit(0.0)).alias("Discount"),
        "Revenue",
        "Hour",
        "sale_date",
        *(keep or []),
    )


def rejected_lines(flagged: DataFrame, keep: list[Column] | None = None) -> DataFrame:
    """Lines failing any rule, exactly as given, with their sale date and reasons, and the columns of ``keep``.

    Lines read from CSV show their cells as the file has them.
    """
    given = "cells." if "cells" in flagged.columns else ""
    return lines_where(flagged, ~F.col("valid")).select(
        "source_file",
        "line_no",
        *[f"{given}{c}" for c in FEED_COLUMN_NAMES],
        "sale_date_str",
        "sale_date",
        reject_reasons().alias("reject_reasons"),
        *(keep or []),
    )


def split_valid(feed: DataFrame, as_of=None, launch=LAUNCH_DATE) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: every line lands on exactly one side."""
    flagged = evaluate_rules(feed, as_of, launch)
    return valid_lines(flagged), rejected_lines(flagged)


def validation_summary(flagged: DataFrame) -> DataFrame:
    """Input, retained and quarantined line counts and the success rate."""
    return flagged.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("valid")).alias("retained_rows"),
        F.count_if(~F.col("valid")).alias("quarantined_rows"),
    ).withColumn(
        "success_rate",
        F.when(
            F.col("input_rows") > 0,
            F.col("retained_rows").cast("double") / F.col("input_rows").cast("double"),
        ),
    )


def reject_reason_counts(flagged: DataFrame) -> DataFrame:
    """Rejected lines per reason; a line failing several rules counts under each."""
    counts = flagged.agg(
        *[
            F.count_if(~F.col(f)).alias(r)
            for f, r in zip(("keys_ok", "amounts_ok", "dates_ok", "loadable"), REASONS)
        ]
    )
    stack = ", ".join(f"'{r}', `{r}`" for r in REASONS)
    return counts.selectExpr(f"stack({len(REASONS)}, {stack}) as (reason, rejected_rows)")


def passes_core_rules(lines: DataFrame, as_of=None, launch=LAUNCH_DATE) -> DataFrame:
    """Typed lines whose keys are present, amounts positive and sale date in range.

    For sources whose identifiers are already integers and whose text needs no
    cleaning, these three rules are the whole validation.
    """
    keys = F.col("sale_date").isNotNull()
    for c in ID_COLUMNS:
        keys = keys & F.col(c).isNotNull()
    amounts = (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0) & (F.col("Revenue") > 0)
    dates = F.col("sale_date").between(_date(launch), _date(as_of))
    return lines.where(_false_if_null(keys & amounts & dates))


def file_arrivals(flagged: DataFrame) -> DataFrame:
    """Per landed file, in arrival order: lines, valid and quarantined lines, reported revenue.

    A delivery whose quarantine share jumps, or a file that arrives twice, shows
    up here before it reaches the reports.
    """
    return (
        flagged.groupBy("landed_at", "source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("valid")).alias("valid_lines"),
            F.count_if(~F.col("valid")).alias("quarantined_lines"),
            F.sum("Revenue_num").alias("reported_revenue"),
        )
        .orderBy("landed_at", "source_file")
    )


def file_redeliveries(feed: DataFrame) -> DataFrame:
    """Landed files whose lines equal, as a multiset, those of an earlier landed file.

    Each file gets an order-independent fingerprint: its line count and the sums
    of two independent hashes of its lines (nulls included).  Files sharing a
    fingerprint are grouped and every file but the earliest is reported with the
    file it repeats; no pairs of files or lines are formed, so a line repeated in
    thousands of files costs nothing extra.
    """
    line = F.to_json(F.struct(*[F.col(c) for c in FEED_COLUMN_NAMES]))
    per_file = feed.groupBy("landed_at", "source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64(line).cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.hash(line).cast("decimal(38,0)")).alias("_h2"),
    )
    originals = per_file.groupBy("lines", "_h1", "_h2").agg(
        F.min(F.struct("landed_at", "source_file")).alias("_first")
    )
    return (
        per_file.join(originals, ["lines", "_h1", "_h2"])
        .where(
            (F.col("landed_at") != F.col("_first.landed_at"))
            | (F.col("source_file") != F.col("_first.source_file"))
        )
        .select(
            "source_file",
            "landed_at",
            "lines",
            F.col("_first.source_file").alias("original_file"),
            F.col("_first.landed_at").alias("original_landed_at"),
        )
        .orderBy("landed_at", "source_file")
    )
