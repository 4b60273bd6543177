"""First look at a landed feed: shape, types, missing and distinct values, summaries.

Profiles cover the twenty file columns as stored; lineage columns are not
profiled.  Every profile is one or two aggregation passes; per-column results
are unpivoted with ``stack`` rather than computed column by column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.quantiles import QUARTILES, approx_quantiles, exact_quantiles, long_values
from tillroll.operators.ranking import numbered
from tillroll.schemas import FEED_COLUMN_NAMES, FEED_COLUMNS, NUMERIC_FEED_COLUMNS
from tillroll.sources.feed import feed_order

MONEY_AND_QUANTITY = ["Quantity", "UnitPrice", "Revenue"]


def _stack(agg: DataFrame, names: list[str], value: str, prefix: str = "") -> DataFrame:
    pairs = ", ".join(f"'{c}', `{prefix}{c}`" for c in names)
    return agg.selectExpr(f"stack({len(names)}, {pairs}) as (column_name, {value})")


def preview(feed: DataFrame, n: int = 5, columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` lines in feed order (a top-k, not a full sort).

    Lines sharing a feed position are ordered by their content, so the result is fixed.
    """
    cols = columns or ["source_file", "line_no", *FEED_COLUMN_NAMES]
    content = [F.col(c).asc_nulls_first() for c in FEED_COLUMN_NAMES]
    return feed.orderBy("landed_at", "source_file", "line_no", *content).limit(n).select(*cols)


def table_shape(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Row count, column count and column names."""
    cols = columns or FEED_COLUMN_NAMES
    return feed.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(cols)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in cols]).alias("column_names"),
    )


def column_info(feed: DataFrame) -> DataFrame:
    """Position, stored type and count of filled values per file column."""
    agg = feed.agg(*[F.count(c).alias(c) for c in FEED_COLUMN_NAMES])
    counts = _stack(agg, FEED_COLUMN_NAMES, "non_null_count")
    types = feed.sparkSession.createDataFrame(
        [(i + 1, c, t) for i, (c, t) in enumerate(FEED_COLUMNS)],
        "position int, column_name string, data_type string",
    )
    return F.broadcast(types).join(counts, "column_name").select(
        "position", "column_name", "data_type", "non_null_count"
    ).orderBy("position")


def null_counts(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Missing values per column; an empty text is not missing."""
    cols = columns or FEED_COLUMN_NAMES
    agg = feed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _stack(agg, cols, "null_count")


def duplicate_count(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows equal to an earlier row on every column; nulls equal nulls."""
    cols = columns or FEED_COLUMN_NAMES
    groups = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def negative_counts(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Values strictly below zero per column; nulls and zeros do not count."""
    cols = columns or MONEY_AND_QUANTITY
    agg = feed.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in cols])
    return _stack(agg, cols, "negative_count")


def rows_with_null(feed: DataFrame, column: str) -> DataFrame:
    """Lines whose ``column`` is missing."""
    return feed.where(F.col(column).isNull())


def distinct_values(feed: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` (null included) ranked by first appearance.

    Values first seen at the same feed position rank by the value itself.
    """
    firsts = feed.groupBy(F.col(column).alias("value")).agg(F.min(feed_order()).alias("_first"))
    order = [F.col("_first"), F.col("value").asc_nulls_first()]
    return numbered(firsts, order, "first_seen_rank").drop("_first")


def value_counts(feed: DataFrame, column: str) -> DataFrame:
    """Lines per non-null value, most frequent first."""
    return (
        feed.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.desc("lines"), "value")
    )


def numeric_summary(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column."""
    cols = columns or NUMERIC_FEED_COLUMNS
    long = long_values(feed, cols)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    names = feed.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    quart = exact_quantiles(long, QUARTILES)
    return (
        F.broadcast(names)
        .join(stats, "column_name", "left")
        .join(quart, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            "mean",
            "stddev",
            "min",
            "p25",
            "p50",
            "p75",
            "max",
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def approx_numeric_quartiles(feed: DataFrame, columns: list[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Quartiles within a rank error of ``n / accuracy``, for feeds too large to rank exactly."""
    cols = columns or MONEY_AND_QUANTITY
    names = feed.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    q = approx_quantiles(long_values(feed, cols), QUARTILES, accuracy)
    return (
        F.broadcast(names)
        .join(q, "column_name", "left")
        .orderBy("_pos")
        .select("column_name", *[F.col(c).cast("double").alias(c) for c in ("p25", "p50", "p75")])
    )


def column_profile(feed: DataFrame, exact_distinct: bool = True, rsd: float = 0.01) -> DataFrame:
    """Per file column: type, filled, missing and distinct values, and negatives.

    Distinct values are counted exactly after unpivoting every column to text
    (doubles by their exact decimal form, zero normalised), so all twenty columns
    share one shuffle of distinct (column, value) pairs.  For very large feeds,
    ``exact_distinct=False`` estimates them with HyperLogLog sketches instead
    (relative error ``rsd``), in the same single pass as the other counts and
    without shuffling any values.
    """
    approx = [] if exact_distinct else [
        F.approx_count_distinct(
            F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if t == "double" else F.col(c), rsd
        ).alias(f"dc_{c}")
        for c, t in FEED_COLUMNS
    ]
    agg = feed.agg(
        *[F.count(c).alias(f"nn_{c}") for c in FEED_COLUMN_NAMES],
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in FEED_COLUMN_NAMES],
        *[F.count_if(F.col(c) < 0).alias(f"neg_{c}") for c in NUMERIC_FEED_COLUMNS],
        *approx,
    )
    counts = (
        _stack(agg, FEED_COLUMN_NAMES, "non_null_count", "nn_")
        .join(_stack(agg, FEED_COLUMN_NAMES, "null_count", "null_"), "column_name")
        .join(_stack(agg, NUMERIC_FEED_COLUMNS, "negative_count", "neg_"), "column_name", "left")
    )
    if not exact_distinct:
        counts = counts.join(_stack(agg, FEED_COLUMN_NAMES, "distinct_count", "dc_"), "column_name")
    as_text = []
    for c, t in FEED_COLUMNS:
        if t == "double":
            v = F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).cast("string")
        else:
            v = F.col(c).cast("string")
        as_text.append(F.struct(F.lit(c).alias("column_name"), v.alias("value")))
    distinct = (
        feed.select(F.explode(F.array(*as_text)).alias("kv"))
        .select("kv.column_name", "kv.value")
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("exact_distinct"))
    )
    types = feed.sparkSession.createDataFrame(
        [(i, c, t) for i, (c, t) in enumerate(FEED_COLUMNS)], "_pos int, column_name string, data_type string"
    )
    joined = F.broadcast(types).join(counts, "column_name")
    if exact_distinct:
        joined = joined.join(distinct, "column_name", "left").withColumn("distinct_count", F.col("exact_distinct"))
    return (
        joined
        .select(
            "column_name",
            "data_type",
            "non_null_count",
            "null_count",
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
            F.col("negative_count").cast("bigint").alias("negative_count"),
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


@dataclass
class FeedProfile:
    """Everything a first look at a feed reports."""

    columns: DataFrame
    shape: DataFrame
    duplicates: DataFrame
    numeric: DataFrame


def feed_profile(feed: DataFrame) -> FeedProfile:
    """Column profile plus row count, duplicate rows and the numeric summary."""
    return FeedProfile(
        columns=column_profile(feed),
        shape=table_shape(feed),
        duplicates=duplicate_count(feed),
        numeric=numeric_summary(feed),
    )
