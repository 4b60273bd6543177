"""Exact ranks over tables of any size.

Sorting a column in one task stops working once the column outgrows a machine.  Two ways round
it: :func:`order_statistics` narrows down to the few values that stand at wanted ranks by counting,
and :func:`numbered` numbers all rows, range by range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored

#: Parts that a range of values is cut into per pass.
SPLITS = 64

#: Ranges with at most this many rows are read off value by value.
FEW = 10_000


def order_statistics(
    values: DataFrame, ranks: Callable[[int], Iterable[int]], splits: int = SPLITS, few: int = FEW
) -> dict[str, tuple[int, dict[int, float]]]:
    """Per ``column_name``, how many values n it has, and the value at each rank in ``ranks(n)``.

    ``values`` has rows of ``column_name`` and a numeric, non-null ``value``; ranks count from 0 in
    ascending order.  Each pass cuts the ranges that hold a wanted rank at approximate quantiles
    and counts the rows in each part, so a range shrinks about ``splits``-fold per pass.  Values
    that a cut falls on are counted apart: one that fills half the column is found at once.  The
    driver sees only cuts and counts.
    """
    spark, kind = values.sparkSession, values.schema["value"].dataType.simpleString()
    bounds = f"range int, column_name string, low {kind}, high {kind}"
    sketch = [
        F.count("*").alias("n"), F.min("value").alias("least"), F.max("value").alias("most"),
        F.percentile_approx("value", [i / splits for i in range(1, splits)], splits * 100).alias("cuts"),
    ]
    columns = values.groupBy("column_name").agg(*sketch).collect()
    found: dict[str, tuple[int, dict[int, float]]] = {c.column_name: (c.n, {}) for c in columns}
    ranges = [_Range(c.column_name, None, None, 0, c.n, sorted(set(ranks(c.n)))) for c in columns]
    sketched = dict(enumerate(columns))
    while ranges:
        for i, s in sketched.items():
            ranges[i].cuts = None if s.n <= few else sorted({s.least, *s.cuts, s.most})
        table = [(i, r.column, r.low, r.high, r.cuts) for i, r in enumerate(ranges)]
        inside = _within(values, spark.createDataFrame(table, f"{bounds}, cuts array<{kind}>"))
        # Even places are gaps between cuts, odd ones the cuts; without cuts each value counts by itself.
        below = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
        place = F.when(F.col("cuts").isNotNull(), 2 * below + F.array_contains("cuts", F.col("value")).cast("int"))
        value = F.when(F.col("cuts").isNull(), F.col("value"))
        for c in inside.groupBy("range", place.alias("place"), value.alias("value")).count().collect():
            ranges[c.range].parts.append((c.value if c.place is None else c.place, c["count"]))
        ranges = [part for r in ranges for part in r.narrowed(found[r.column][1])]
        large = [(i, r.column, r.low, r.high) for i, r in enumerate(ranges) if r.rows > few]
        sketched = {}
        if large:
            again = _within(values, spark.createDataFrame(large, bounds)).groupBy("range").agg(*sketch)
            sketched = {s.range: s for s in again.collect()}
    return found


@dataclass
class _Range:
    """Values of a column between two bounds, both outside, with the wanted ranks among them."""

    column: str
    low: float | None
    high: float | None
    before: int  # rows of the column that come before the range
    rows: int
    wanted: list[int]
    cuts: list | None = None
    parts: list[tuple] = field(default_factory=list)

    def narrowed(self, found: dict[int, float]) -> Iterator[_Range]:
        """Put values whose rank is settled into ``found``; give the smaller ranges left to search."""
        before = self.before
        for place, count in sorted(self.parts):
            here = [rank for rank in self.wanted if before <= rank < before + count]
            if here and self.cuts and place % 2 == 0:
                yield _Range(self.column, self.cuts[place // 2 - 1], self.cuts[place // 2], before, count, here)
            else:
                found.update(dict.fromkeys(here, self.cuts[place // 2] if self.cuts else place))
            before += count


def _within(values: DataFrame, ranges: DataFrame) -> DataFrame:
    """Values with each range they lie in; there are a few ranges per column at most."""
    low, high = F.col("low"), F.col("high")
    inside = (low.isNull() | (F.col("value") > low)) & (high.isNull() | (F.col("value") < high))
    return values.join(F.broadcast(ranges), "column_name").where(inside)


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's place from 1 in ``order``, which must tell all rows apart.

    Rows are dealt out in ranges of that order and numbered within their range; a table with one
    row per range says how many rows come before it.
    """
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, "numbered")  # the ranges are sampled, so they are drawn only once
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("_range").agg(F.count("*").alias("_rows"))
    before = before.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.join(before, "_range").select(*rows.columns, place.cast("bigint").alias(name))
