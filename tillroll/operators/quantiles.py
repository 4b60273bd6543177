"""Quantiles of numeric columns, exact or within a stated rank error.

Exact quantiles interpolate linearly at position ``q * (n - 1)`` of the sorted
values, which are found by counting (see :mod:`tillroll.operators.ranking`): no
column is ever sorted in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import order_statistics

QUARTILES = (0.25, 0.5, 0.75)


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value double)`` rows, nulls and NaN dropped."""
    pairs = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, value)").where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )


def approx_quantiles(long: DataFrame, probs=QUARTILES, accuracy: int = 10_000) -> DataFrame:
    """Per column, ``p<q>`` values whose rank is within ``n / accuracy`` of the exact rank."""
    agg = long.groupBy("column_name").agg(
        F.percentile_approx("value", list(probs), accuracy).alias("_q")
    )
    return agg.select("column_name", *[F.col("_q")[i].alias(_name(p)) for i, p in enumerate(probs)])


def _name(p: float) -> str:
    return f"p{int(round(p * 100))}"


def exact_quantiles(long: DataFrame, probs=QUARTILES) -> DataFrame:
    """Per column, exact linearly interpolated quantiles ``p<q>``; columns without values are left out."""

    def quantile(p: float, n: int, at: dict[int, float]) -> float:
        place = p * (n - 1)
        low, high = at[math.floor(place)], at[math.ceil(place)]
        return low if low == high else low + (high - low) * (place - math.floor(place))

    ranks = lambda n: [side(p * (n - 1)) for p in probs for side in (math.floor, math.ceil)]
    found = order_statistics(long, ranks)
    rows = [(name, *[quantile(p, n, at) for p in probs]) for name, (n, at) in found.items()]
    names = ", ".join(f"{_name(p)} double" for p in probs)
    return long.sparkSession.createDataFrame(rows, f"column_name string, {names}")
