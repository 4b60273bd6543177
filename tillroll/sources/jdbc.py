"""Bulk export of the warehouse into a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.audits import Star
from tillroll.schemas import STAR_TABLES


def export_jdbc(
    star: Star,
    url: str,
    properties: dict[str, str] | None = None,
    mode: str = "overwrite",
    batch_size: int = 10_000,
    table_names: dict[str, str] | None = None,
) -> None:
    """Write the six merged tables to ``url``, dimensions before the fact.

    Merging happens before the export (see :mod:`tillroll.operators.merge`), so
    the database receives whole tables; ``mode='overwrite'`` with
    ``truncate=true`` keeps the database's own table definitions.  Executors
    write their partitions in parallel, ``batch_size`` rows per round trip.
    """
    props = {"batchsize": str(batch_size), "truncate": "true", **(properties or {})}
    frames = star.by_name()
    names = table_names or {}
    for spec in STAR_TABLES:
        df: DataFrame = frames[spec.name].select(*spec.columns)
        df.write.jdbc(url, names.get(spec.name, spec.name), mode=mode, properties=props)
