"""What changes when a load, or a new set of rules, meets the stored warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import tax_on
from tillroll.operators.merge import merge_outcome, upsert, upsert_sales
from tillroll.operators.modelling import ModelRules
from tillroll.schemas import SALES_TABLE, TableSpec
from tillroll.sources.feed import feed_order

REVENUE = "decimal(20,2)"


def load_reconciliation(stored: DataFrame, facts: DataFrame) -> DataFrame:
    """Per sale month, how stored and delivered amounts become the merged table's.

    merged = stored - repeated + inserted + corrected, where ``repeated`` are stored rows that
    share a key with the one kept, and ``corrected`` is what the batch adds to known sales.
    ``superseded`` is the part of the delivered amount that later lines of the same sale replace.
    """
    outcome = merge_outcome(stored, facts, SALES_TABLE, feed_order())
    before, batch, after = (F.col(f"{side}.total_sale_amount") for side in ("before", "batch", "after"))
    known, delivered = F.col("before").isNotNull(), F.col("batch").isNotNull()
    # The batch's row and the merged one can lie in different months.  Both are taken from one merge.
    merged = {
        "kept_amount": before,
        "inserted_amount": F.when(~known, after),
        "corrected_amount": F.when(known & delivered, F.coalesce(after, F.lit(0)) - F.coalesce(before, F.lit(0))),
        "merged_amount": after,
    }
    sides = ("single_amount", *merged)

    def entry(side: str, amounts: dict[str, Column]) -> Column:
        sums = [amounts.get(n, F.lit(None)).cast(REVENUE).alias(n) for n in sides]
        return F.struct(F.col(f"{side}.sale_date").alias("sale_date"), *sums)

    entries = F.array(F.when(delivered, entry("batch", {"single_amount": batch})), entry("after", merged))
    parts = [
        _amounts(stored, stored_amount=F.col("total_sale_amount")),
        _amounts(facts, feed_amount=F.col("total_sale_amount")),
        _amounts(outcome.select(F.inline(F.array_compact(entries))), **{n: F.col(n) for n in sides}),
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    names = [c for c in every.columns if c != "sale_month"]
    sums = every.groupBy("sale_month").agg(*[F.coalesce(F.sum(n), F.lit(0)).cast(REVENUE).alias(n) for n in names])
    return sums.select(
        "sale_month",
        "stored_amount",
        (F.col("stored_amount") - F.col("kept_amount")).cast(REVENUE).alias("repeated_amount"),
        "inserted_amount",
        "corrected_amount",
        "merged_amount",
        "feed_amount",
        (F.col("feed_amount") - F.col("single_amount")).cast(REVENUE).alias("superseded_amount"),
    ).orderBy("sale_month")


def _amounts(rows: DataFrame, **amounts: Column) -> DataFrame:
    """Sums per month of each row's own sale date."""
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    return rows.groupBy(F.date_format("sale_date", "yyyy-MM").alias("sale_month")).agg(*sums)


def with_due_tax(sales: DataFrame) -> DataFrame:
    """One fact per sale key, with ``due_tax``, the tax on its present amount, and whether it is ``misstated``."""
    kept = upsert(sales, sales.limit(0), SALES_TABLE)
    due = tax_on(F.col("total_sale_amount").cast("double"))
    return kept.withColumn("due_tax", due).withColumn("misstated", ~F.col("total_tax").eqNullSafe(F.col("due_tax")))


def tax_restatement(taxed: DataFrame, payments: DataFrame) -> DataFrame:
    """Declared and due tax per sale month and billing country, from facts :func:`with_due_tax`.

    A load corrects the amount of a known sale but not its tax, so declared tax can be stale.
    """
    totals = taxed.groupBy("payment_id", F.date_format("sale_date", "yyyy-MM").alias("sale_month")).agg(
        F.count("*").alias("sales"), F.count_if("misstated").alias("wrong"), F.sum("total_tax").alias("declared"), F.sum("due_tax").alias("due")
    )
    placed = totals.join(payments.select("payment_id", "billing_country"), "payment_id", "left")
    declared, due = (F.coalesce(F.sum(c), F.lit(0)).cast(REVENUE) for c in ("declared", "due"))
    return placed.groupBy("sale_month", "billing_country").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("wrong").alias("misstated_sales"),
        declared.alias("declared_tax"),
        due.alias("due_tax"),
        (due - declared).cast(REVENUE).alias("tax_difference"),
    )


def table_changes(stored: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of ``new`` that aren't exactly what is stored, with ``change`` and ``changed_columns``.

    A key without a stored row is an ``insert``, any other an ``update`` that lists the columns in which some
    stored row differs.  The list is empty where repeated rows merely become one.
    """
    key, others = spec.key, [c for c in spec.columns if c != spec.key]
    both = stored.select(*spec.columns).unionByName(new.select(key, F.struct(*others).alias("_new")), allowMissingColumns=True)
    old = F.col("_new").isNull()
    # A column is unchanged if its smallest and largest stored values are the new one and none is missing.
    aggs = [F.max("_new").alias("_new"), F.count_if(old).alias("_rows")]
    for c in others:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    grouped = both.repartition(key).groupBy(key).agg(*aggs)  # a key has few rows, smaller than what is worked out from them

    def differs(c: str) -> Column:
        now, filled = F.col(f"_new.{c}"), F.col(f"_n_{c}")
        same = (filled == F.col("_rows")) & (F.col(f"_min_{c}") == now) & (F.col(f"_max_{c}") == now)
        return F.when(now.isNull(), filled > 0).otherwise(~F.coalesce(same, F.lit(False)))

    changed = F.array_join(F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in others])), ",")
    grouped = grouped.withColumn("change", F.when(F.col("_rows") == 0, "insert").otherwise("update"))
    grouped = grouped.withColumn("changed_columns", F.when(F.col("_rows") > 0, changed))
    listed = grouped.where("_rows <> 1 or changed_columns <> ''")
    return listed.select(*[key if c == key else f"_new.{c}" for c in spec.columns], "change", "changed_columns")


def withdrawal_changes(stored: DataFrame, facts: DataFrame, withdrawn: Column) -> DataFrame:
    """The sales that change when fact lines for which ``withdrawn`` holds are taken back out of a load.

    ``stored`` is the fact table before the load.  A sale is ``removed`` if only withdrawn lines had
    brought it, else ``restored`` to what the other lines and the stored row make of it.  Only sales
    with a withdrawn line are merged, so the work follows the size of what is withdrawn.
    """
    gone = F.coalesce(withdrawn, F.lit(False))
    touched = facts.where(gone).select("sale_id").distinct()
    stored, facts = stored.join(touched, "sale_id", "left_semi"), facts.join(touched, "sale_id", "left_semi")
    row = F.struct(*[c for c in SALES_TABLE.columns if c != "sale_id"])
    loaded = upsert_sales(stored, facts).select("sale_id", row.alias("loaded"))
    restored = upsert_sales(stored, facts.where(~gone)).select("sale_id", row.alias("restored"))
    both = loaded.join(restored, "sale_id", "left").where(~F.col("loaded").eqNullSafe(F.col("restored")))
    return both.select(
        "sale_id",
        F.when(F.col("restored").isNull(), "removed").otherwise("restored").alias("change"),
        F.col("loaded.quantity_ordered").alias("loaded_quantity"),
        F.col("restored.quantity_ordered").alias("restored_quantity"),
        F.col("loaded.total_sale_amount").alias("loaded_amount"),
        F.col("restored.total_sale_amount").alias("restored_amount"),
    )


def restated_shipping(shipping: DataFrame, rules: ModelRules) -> DataFrame:
    """The shipping table with carrier, service level and warehouse as ``rules`` give them.

    The country is what follows the second underscore of ``shipping_id``.
    """
    country = F.regexp_extract("shipping_id", r"(?s)^[^_]*_[^_]*_(.*)$", 1)
    return shipping.select("shipping_id", *rules.shipping(country))


def restated_payments(payments: DataFrame, rules: ModelRules) -> DataFrame:
    """The payment table with the card provider as ``rules`` give it."""
    return payments.select("payment_id", "payment_method", rules.provider(F.col("payment_method")), "billing_country")


def rule_change_impact(
    sales: DataFrame, old: dict[str, DataFrame], new: dict[str, DataFrame]
) -> DataFrame:
    """Sales and revenue per stored and new carrier, and per stored and new card provider.

    ``old`` and ``new`` hold the tables ``shipping`` and ``payments`` before and after the change.
    Sales without a row there are left out; those that keep their value are listed too.
    """
    parts = []
    for rule_set, table, key, value in (
        ("carrier", "shipping", "shipping_id", "shipping_carrier"),
        ("provider", "payments", "payment_id", "card_provider"),
    ):
        # Sales shrink to one row per key before they meet the small tables.
        totals = sales.groupBy(key).agg(F.count("*").alias("sales"), F.sum("total_sale_amount").alias("revenue"))
        moved = totals.join(old[table].select(key, F.col(value).alias("old_value")), key)
        moved = moved.join(new[table].select(key, F.col(value).alias("new_value")), key)
        parts.append(moved.select(F.lit(rule_set).alias("rule_set"), "old_value", "new_value", "sales", "revenue"))
    return parts[0].unionByName(parts[1]).groupBy("rule_set", "old_value", "new_value").agg(
        F.sum("sales").alias("sales"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("revenue")
    )
