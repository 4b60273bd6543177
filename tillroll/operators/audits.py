"""Warehouse integrity audits.

Parquet files enforce no keys or checks, so these jobs are what guards the
warehouse.  Each returns ``(table_name, rule, violations)`` rows; an audit that
finds nothing reports 0, so a clean result is visible rather than absent.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import (
    CHECKS,
    FOREIGN_KEYS,
    MAX_LENGTH,
    MONEY_COLUMNS,
    NOT_NULL,
    STAR_TABLES,
)

LAUNCH_DATE = dt.date(2020, 1, 1)


@dataclass
class Star:
    """The six warehouse tables."""

    customers: DataFrame
    products: DataFrame
    shipping: DataFrame
    payments: DataFrame
    dates: DataFrame
    sales: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "wh_customers": self.customers,
            "wh_products": self.products,
            "wh_shipping": self.shipping,
            "wh_payments": self.payments,
            "wh_dates": self.dates,
            "wh_sales": self.sales,
        }


def _rows(df: DataFrame, table: str, counts: dict[str, Column]) -> DataFrame:
    """One aggregation pass over ``df``, unpivoted to (table_name, rule, violations)."""
    agg = df.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(r) for r, c in counts.items()])
    stack = ", ".join(f"'{r}', `{r}`" for r in counts)
    return agg.selectExpr(
        f"'{table}' as table_name", f"stack({len(counts)}, {stack}) as (rule, violations)"
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def audit_amounts(sales: DataFrame) -> DataFrame:
    """Fact rows whose quantity, unit price or amount is zero or negative."""
    bad = (
        (F.col("quantity_ordered") <= 0)
        | (F.col("unit_price") <= 0)
        | (F.col("total_sale_amount") <= 0)
    )
    return _rows(sales, "wh_sales", {"non_positive_amounts": F.count_if(F.coalesce(bad, F.lit(False)))})


def audit_null_keys(star: Star) -> DataFrame:
    """Rows with a null primary key, per table."""
    frames = star.by_name()
    return _union(
        [
            _rows(frames[spec.name], spec.name, {"null_key": F.count_if(F.col(spec.key).isNull())})
            for spec in STAR_TABLES
        ]
    )


def orphan_values(star: Star) -> DataFrame:
    """Foreign key values of the fact that find no dimension row: ``rule``, ``value`` and ``_rows`` with it.

    One pass over the fact: its five foreign keys are unpivoted to (rule, value)
    pairs and counted per pair before the shuffle, so the single anti-join sees
    one row per distinct key value and a hot key cannot skew it.
    """
    frames = star.by_name()
    pairs = star.sales.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f"orphan_{fk}").alias("rule"), F.col(fk).cast("string").alias("value"))
                    for fk, _ in FOREIGN_KEYS
                ]
            )
        ).alias("p")
    ).select("p.rule", "p.value")
    per_value = pairs.groupBy("rule", "value").agg(F.count(F.lit(1)).alias("_rows"))
    keys = _union(
        [
            frames[spec.name].select(
                F.lit(f"orphan_{fk}").alias("rule"), F.col(spec.key).cast("string").alias("value")
            )
            for fk, spec in FOREIGN_KEYS
        ]
    ).where(F.col("value").isNotNull()).distinct()
    return per_value.join(keys, ["rule", "value"], "left_anti")


def audit_orphans(star: Star) -> DataFrame:
    """Fact rows whose foreign key finds no dimension row; a null key is an orphan."""
    orphans = orphan_values(star).groupBy("rule").agg(F.sum("_rows").alias("violations"))
    rules = star.sales.sparkSession.createDataFrame(
        [(i, f"orphan_{fk}") for i, (fk, _) in enumerate(FOREIGN_KEYS)], "_pos int, rule string"
    )
    return (
        F.broadcast(rules)
        .join(orphans, "rule", "left")
        .orderBy("_pos")
        .select(
            F.lit("wh_sales").alias("table_name"),
            "rule",
            F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
        )
    )


def audit_date_range(sales: DataFrame, as_of: dt.date, launch: dt.date = LAUNCH_DATE) -> DataFrame:
    """First and last sale date and whether both lie within launch and ``as_of``."""
    agg = sales.agg(F.min("sale_date").alias("min_sale_date"), F.max("sale_date").alias("max_sale_date"))
    passed = F.coalesce(
        (F.col("min_sale_date") >= F.lit(launch)) & (F.col("max_sale_date") <= F.lit(as_of)),
        F.lit(True),
    )
    return agg.select("min_sale_date", "max_sale_date", passed.alias("passed"))


def audit_unique_keys(star: Star) -> DataFrame:
    """Distinct non-null key values stored in two or more rows, per table."""
    frames = star.by_name()
    out = []
    for spec in STAR_TABLES:
        repeated = (
            frames[spec.name]
            .where(F.col(spec.key).isNotNull())
            .groupBy(spec.key)
            .agg(F.count(F.lit(1)).alias("n"))
            .where("n > 1")
        )
        out.append(_rows(repeated, spec.name, {"repeated_key": F.count(F.lit(1))}))
    return _union(out)


def audit_constraints(star: Star) -> DataFrame:
    """Violations of every declared column rule: not-null, length, precision, ranges.

    One aggregation pass per table.  Rules are named ``not_null:<col>``,
    ``max_length:<col>``, ``precision:<col>`` and ``check:<name>``.
    """
    frames = star.by_name()
    out = []
    for spec in STAR_TABLES:
        t = spec.name
        counts: dict[str, Column] = {}
        for c in NOT_NULL.get(t, ()):
            counts[f"not_null:{c}"] = F.count_if(F.col(c).isNull())
        for c, n in MAX_LENGTH.get(t, ()):
            counts[f"max_length:{c}"] = F.count_if(F.length(c) > n)
        for c in MONEY_COLUMNS.get(t, ()):
            counts[f"precision:{c}"] = F.count_if(F.abs(F.col(c)) >= 100_000_000)
        for name, predicate in CHECKS.get(t, ()):
            counts[f"check:{name}"] = F.count_if(~F.coalesce(F.expr(predicate), F.lit(True)))
        out.append(_rows(frames[t], t, counts))
    return _union(out)


def referenced_keys(star: Star) -> DataFrame:
    """Customer and product keys still used by facts, which must not be deleted."""
    out = []
    for fk, spec, table in (
        ("customer_id", "customer_id", "wh_customers"),
        ("product_id", "product_id", "wh_products"),
    ):
        dim = star.by_name()[table].select(F.col(spec).alias("key_value")).distinct()
        used = star.sales.select(F.col(fk).alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
        out.append(dim.join(used, "key_value", "left_semi").select(F.lit(table).alias("table_name"), "key_value"))
    return _union(out)


def _key_pass(df: DataFrame, table: str, key: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """One grouped pass by the key: rows per key value, plus any extra per-key sums."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [c.alias(n) for n, c in (extra or {}).items()]
    return df.groupBy(F.col(key).alias("_key")).agg(*aggs)


def warehouse_audit(star: Star, as_of: dt.date, launch: dt.date = LAUNCH_DATE) -> DataFrame:
    """All integrity audits as one table of violation counts per table and rule.

    Each table is read once: a pass grouped by its key (aggregated partially
    before the shuffle) yields null keys and repeated keys together, and for the
    fact also the non-positive amounts and the sale-date range.  The foreign keys
    are checked in one more pass (see :func:`audit_orphans`).
    """
    frames = star.by_name()
    rows = []
    for spec in STAR_TABLES:
        extra = None
        if spec.name == "wh_sales":
            bad = (
                (F.col("quantity_ordered") <= 0)
                | (F.col("unit_price") <= 0)
                | (F.col("total_sale_amount") <= 0)
            )
            extra = {
                "_bad": F.count_if(F.coalesce(bad, F.lit(False))),
                "_lo": F.min("sale_date"),
                "_hi": F.max("sale_date"),
            }
        per_key = _key_pass(frames[spec.name], spec.name, spec.key, extra)
        counts: dict[str, Column] = {
            "null_key": F.sum(F.when(F.col("_key").isNull(), F.col("_n"))),
            "repeated_key": F.count_if(F.col("_key").isNotNull() & (F.col("_n") > 1)),
        }
        if spec.name == "wh_sales":
            lo, hi = F.min("_lo"), F.max("_hi")
            counts["non_positive_amounts"] = F.sum("_bad")
            counts["date_range"] = F.when(
                F.coalesce((lo >= F.lit(launch)) & (hi <= F.lit(as_of)), F.lit(True)), 0
            ).otherwise(1)
        rows.append(_rows(per_key, spec.name, counts))
    return _union(rows + [audit_orphans(star)])
