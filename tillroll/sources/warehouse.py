"""Warehouse tables on storage: one Parquet table per star-schema table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.audits import Star
from tillroll.plans.concurrent import run_all
from tillroll.schemas import SALES_TABLE, STAR_TABLES, TableSpec


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a warehouse or data root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """Scan one warehouse table, cast to its declared layout; fails when it is missing."""
    df = spark.read.parquet(table_path(root, spec.name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def empty_star(spark: SparkSession) -> Star:
    """A new warehouse: six empty tables."""
    return Star(*[spark.createDataFrame([], spec.schema) for spec in STAR_TABLES])


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and without doubled or trailing slashes."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()


def overlap(spark: SparkSession, a: str, b: str) -> bool:
    """Whether two folders are the same or one lies inside the other, however they are written."""
    a, b = (qualified(spark, p).rstrip("/") + "/" for p in (a, b))
    return a.startswith(b) or b.startswith(a)


def read_star(spark: SparkSession, root: str) -> Star:
    """Scan the six warehouse tables under ``root``."""
    return Star(*[read_table(spark, root, spec) for spec in STAR_TABLES])


def fact_months(spark: SparkSession, root: str) -> list[str]:
    """Months (``yyyy-MM``) that have a folder of their own in the stored fact."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, "wh_sales"))
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)]
    return sorted(n.removeprefix("sale_month=") for n in names if n.startswith("sale_month="))


def read_fact_months(spark: SparkSession, root: str, months: list[str]) -> DataFrame:
    """Facts of the given months; the folders of other months are not opened."""
    if not months:
        return spark.createDataFrame([], SALES_TABLE.schema)
    folders = [f"{table_path(root, 'wh_sales')}/sale_month={m}" for m in months]
    return spark.read.parquet(*folders).select(*SALES_TABLE.columns)


def write_star(
    star: Star,
    root: str,
    mode: str = "errorifexists",
    fact_sorted: bool = True,
    fact_by_month: bool = False,
    fact_files: int | None = None,
    carry_from: str | None = None,
    carry_months: list[str] | None = None,
) -> None:
    """Write the six tables under ``root``: the five dimensions together, then the fact.

    The fact is clustered by sale date within each file so that date filters skip
    row groups by their statistics.  ``fact_by_month=True`` also lays it out in
    ``sale_month=yyyy-MM`` folders, which a filter on ``sale_month`` in the stored
    files skips (``read_table`` returns the declared columns only): rows are
    first range-partitioned by sale date into ``fact_files`` parts (default: the
    session's shuffle partitions), so each task writes about one month and a busy
    month is split over several tasks instead of landing in one.  The folders
    ``carry_months`` of the warehouse ``carry_from`` are added to it as they are:
    each goes from scan to write without a shuffle or sort.
    """
    frames = star.by_name()

    def writer(name: str):
        spec = next(s for s in STAR_TABLES if s.name == name)
        df = frames[name].select(*spec.columns)
        out = df.write.mode(mode)
        if name == "wh_sales" and fact_by_month:
            parts = fact_files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            df = (
                df.repartitionByRange(parts, "sale_date", "sale_id")
                .withColumn("sale_month", F.date_format("sale_date", "yyyy-MM"))
                .sortWithinPartitions("sale_month", "sale_date", "sale_id")
            )
            out = df.write.mode(mode).partitionBy("sale_month")
        elif name == "wh_sales" and fact_sorted:
            out = df.sortWithinPartitions("sale_date", "sale_id").write.mode(mode)
        return lambda: out.parquet(table_path(root, name))

    run_all({s.name: writer(s.name) for s in STAR_TABLES if s.name != "wh_sales"})
    writer("wh_sales")()
    if not fact_by_month:
        return
    spark, fact = star.sales.sparkSession, table_path(root, "wh_sales")

    def carrier(month: str):
        rows = read_fact_months(spark, carry_from, [month])
        return lambda: rows.write.mode(mode).parquet(f"{fact}/sale_month={month}")

    run_all({m: carrier(m) for m in carry_months or []})
    if not fact_months(spark, root):  # no month at all: keep the columns readable
        spark.createDataFrame([], SALES_TABLE.schema).write.mode("append").parquet(fact)
