"""Insert-or-update merges of a batch into a warehouse table (type 1, no history).

A merge is one grouped aggregation over the union of target and source rows,
keyed by the table key: the columns a merge keeps come from the target row when
there is one, else from the key's first source row; the columns it updates come
from the key's last source row when there is one, else from the target.  One
shuffle on the key replaces the classic deduplicate-then-full-outer-join.  Few rows
share a key, so each row is shuffled as it is and sorted once, after the shuffle.

Parquet files cannot be updated in place, so a merge yields the whole new table;
the caller writes it to a new location.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.audits import Star
from tillroll.schemas import (
    CUSTOMER_TABLE,
    DATE_TABLE,
    PAYMENT_TABLE,
    PRODUCT_TABLE,
    SALES_TABLE,
    SHIPPING_TABLE,
    STAR_TABLES,
    TableSpec,
)
from tillroll.sources.feed import feed_order


def _by_key(
    target: DataFrame, source: DataFrame, spec: TableSpec, source_order: Column | None, columns: list[str]
) -> DataFrame:
    """Per key its smallest target row (``before``), first and last source rows and the number of these (``batch_rows``)."""
    if source_order is None:
        source_order = F.lit(0).cast("bigint")
    row = F.struct(*columns)
    # Each side carries its row once.  Source rows sharing an order position are ordered by their
    # content, so the first and last rows of a key never depend on partitioning.
    t = target.select(spec.key, row.alias("_target"))
    s = source.select(spec.key, F.struct(source_order.alias("position"), row.alias("row")).alias("_source"))
    return t.unionByName(s, allowMissingColumns=True).repartition(spec.key).groupBy(spec.key).agg(
        F.min("_target").alias("before"),
        F.min("_source").alias("_first"),
        F.max("_source").alias("_last"),
        F.count("_source").alias("batch_rows"),
    )


def merge_outcome(
    target: DataFrame, source: DataFrame, spec: TableSpec, source_order: Column | None = None
) -> DataFrame:
    """What merging ``source`` into ``target`` does to each key (see :func:`upsert`).

    One row per key with structs of the other columns: ``before``, its row in the target;
    ``batch``, the one row its source rows come down to; ``after``, its row in the merged table;
    and ``batch_rows``, how many source rows it has.  ``before`` and ``batch`` are null where the
    key isn't on that side.
    """
    key, others = spec.key, [c for c in spec.columns if c != spec.key]
    grouped = _by_key(target, source, spec, source_order, others)

    def with_updates(kept: str, updates: str) -> Column:
        return F.struct(*[F.col(f"{updates if c in spec.update_columns else kept}.{c}").alias(c) for c in others])

    batch = F.when(F.col("batch_rows") > 0, with_updates("_first.row", "_last.row"))
    grouped = grouped.withColumn("batch", batch)
    after = F.when(F.col("batch_rows") == 0, F.col("before")).when(F.col("before").isNull(), F.col("batch"))
    return grouped.select(key, "before", "batch", after.otherwise(with_updates("before", "batch")).alias("after"), "batch_rows")


def upsert(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    source_order: Column | None = None,
    on_duplicate: str = "merge",
    columns: list[str] | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` by ``spec.key``; return the whole new table.

    * Keys only in the target keep their row.  Of target rows repeating a key the smallest stays,
      compared column by column with nulls first.
    * Keys only in the source insert the source row; repeated source keys take the
      update columns from their last row by ``source_order`` and every other column
      from their first row.
    * Keys in both keep the target row with ``spec.update_columns`` replaced by the
      source's.  Merging the same batch twice gives the same table.

    ``on_duplicate='error'`` fails instead when the source repeats a key.  ``columns`` returns only
    these columns of the new table, with the same values, and leaves out of the merge what they don't need.
    """
    if on_duplicate not in ("merge", "error"):
        raise ValueError("on_duplicate must be 'merge' or 'error'")
    columns = columns or spec.columns
    others = [c for c in spec.columns if c != spec.key]
    # Rows are compared column by column, so their leading columns alone choose the same leading values.
    needed = others[: max([others.index(c) for c in columns if c != spec.key], default=0) + 1]
    merged = _by_key(target, source, spec, source_order, needed)
    if on_duplicate == "error":
        repeated = F.raise_error(F.concat(F.lit("repeated key in batch: "), F.col(spec.key).cast("string")))
        merged = merged.where(F.when(F.col("batch_rows") > 1, repeated).isNull())

    def value(c: str) -> Column:
        if c == spec.key:
            return F.col(c)
        before, first, last = F.col(f"before.{c}"), F.col(f"_first.row.{c}"), F.col(f"_last.row.{c}")
        if c in spec.update_columns:
            return F.when(F.col("_last").isNotNull(), last).otherwise(before).alias(c)
        return F.when(F.col("before").isNotNull(), before).otherwise(first).alias(c)

    return merged.select(*map(value, columns))


def collapse_facts(facts: DataFrame) -> DataFrame:
    """One fact per ``sale_id``: quantity and amount from the last line, the rest from the first."""
    empty = facts.sparkSession.createDataFrame([], SALES_TABLE.schema)
    return upsert(empty, facts, SALES_TABLE, source_order=feed_order())


def upsert_sales(target: DataFrame, facts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Merge a batch of fact lines (with lineage) into the fact table; return all or the given ``columns``."""
    return upsert(target, facts, SALES_TABLE, source_order=feed_order(), columns=columns)


def upsert_customers(
    target: DataFrame, source: DataFrame, loaded_at: dt.datetime, source_order: Column | None = None
) -> DataFrame:
    """Merge a batch's customers: update location only; new rows get ``created_at = loaded_at``."""
    src = source.withColumn("created_at", F.lit(loaded_at).cast("timestamp_ntz"))
    return upsert(target, src, CUSTOMER_TABLE, source_order)


def upsert_products(target: DataFrame, source: DataFrame, source_order: Column | None = None) -> DataFrame:
    """Merge a batch's products: update name, category and price; keep brand and stock."""
    return upsert(target, source, PRODUCT_TABLE, source_order)


def upsert_shipping(target: DataFrame, source: DataFrame, source_order: Column | None = None) -> DataFrame:
    """Merge a batch's shipping rows, replacing all attributes of known keys."""
    return upsert(target, source, SHIPPING_TABLE, source_order)


def upsert_payments(target: DataFrame, source: DataFrame, source_order: Column | None = None) -> DataFrame:
    """Merge a batch's payment rows, replacing all attributes of known keys."""
    return upsert(target, source, PAYMENT_TABLE, source_order)


def insert_missing_dates(target: DataFrame, source: DataFrame) -> DataFrame:
    """Add the batch's days that the date table lacks; existing days stay as they are."""
    return upsert(target, source, DATE_TABLE)


def merge_changes(star: Star, batches: list[Star]) -> Star:
    """The warehouse after ``batches``, each given as the tables it alone would make, oldest first.

    A batch's own tables hold what its merge inserts and updates, so merging them all at once gives
    what merging one after another would.
    """
    if not batches:
        return star
    tables = []
    for spec in STAR_TABLES:
        changes = [b.by_name()[spec.name].withColumn("_batch", F.lit(i)) for i, b in enumerate(batches)]
        tables.append(upsert(star.by_name()[spec.name], reduce(DataFrame.unionByName, changes), spec, F.col("_batch")))
    return Star(*tables)


def late_corrections(stored: DataFrame, facts: DataFrame) -> DataFrame:
    """Fact lines that change the quantity or amount of a sale already stored.

    Stored rows repeating a key are first reduced to the one a merge keeps (the
    smallest row), so each correcting line appears once.  ``days_late`` counts
    days from the sale to the landing of the correcting file.
    """
    others = [c for c in SALES_TABLE.columns if c != "sale_id"]
    kept = stored.groupBy("sale_id").agg(F.min(F.struct(*others)).alias("_row")).select(
        "sale_id",
        F.col("_row.quantity_ordered").alias("stored_quantity"),
        F.col("_row.total_sale_amount").alias("stored_amount"),
    )
    changed = ~(
        F.col("stored_quantity").eqNullSafe(F.col("quantity_ordered"))
        & F.col("stored_amount").eqNullSafe(F.col("total_sale_amount"))
    )
    return (
        facts.join(kept, "sale_id")
        .where(changed)
        .select(
            "sale_id",
            "sale_date",
            "source_file",
            "line_no",
            "landed_at",
            "stored_quantity",
            F.col("quantity_ordered").alias("new_quantity"),
            "stored_amount",
            F.col("total_sale_amount").alias("new_amount"),
            F.datediff(F.to_date("landed_at"), F.col("sale_date")).alias("days_late"),
        )
    )
