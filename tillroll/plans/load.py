"""The daily batch load: feed -> validate -> quarantine -> model -> merge -> audit -> report.

The previous warehouse is only read; the new one is written to a different
location, dimensions before the fact, then audited and reported on, and only
then marked as published.  A failure anywhere leaves the previous warehouse as
it was, and rerunning with the same inputs rewrites the same tables.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import merge, modelling
from tillroll.operators.audits import Star, audit_constraints, warehouse_audit
from tillroll.operators.reports import sales_overview
from tillroll.operators.validation import (
    LAUNCH_DATE,
    evaluate_rules,
    passes_core_rules,
    rejected_lines,
    valid_lines,
)
from tillroll.plans.concurrent import run_all
from tillroll.plans.report_run import export_reports
from tillroll.sources.feed import read_feed_table, read_sales_csv
from tillroll.sources.quarantine import write_quarantine
from tillroll.sources.warehouse import (
    empty_star,
    fact_months,
    overlap,
    qualified,
    read_fact_months,
    read_star,
    write_star,
)

log = logging.getLogger(__name__)

#: File that stands in a warehouse folder while it is being written; a version with it is incomplete.
LOADING = "_loading"


@contextmanager
def _timed(step: str):
    start = time.perf_counter()
    try:
        yield
    finally:
        log.info("load step %s took %.2f s", step, time.perf_counter() - start)


@dataclass
class BatchModel:
    """The star-schema rows one batch of valid lines contributes."""

    customers: DataFrame
    products: DataFrame
    shipping: DataFrame
    payments: DataFrame
    dates: DataFrame
    facts: DataFrame  # fact lines with lineage, not yet merged


def model_batch(
    valid: DataFrame, by_file: bool = False, rules: modelling.ModelRules = modelling.DEFAULT_RULES
) -> BatchModel:
    """Dimensions and fact lines of one batch of valid lines.

    ``by_file=True`` models each landed file of the batch as its own batch: the
    dimensions get one row per key and file, to be merged in file order.
    """
    return BatchModel(
        customers=modelling.customer_dimension(valid, by_file),
        products=modelling.product_dimension(valid, by_file),
        shipping=modelling.shipping_dimension(valid, by_file, rules),
        payments=modelling.payment_dimension(valid, by_file, rules),
        dates=modelling.date_dimension(valid, by_file),
        facts=modelling.sale_fact(valid, key_length=rules.key_length),
    )


def merge_batch(
    previous: Star, batch: BatchModel, loaded_at: dt.datetime, by_file: bool = False, fact_columns: list[str] | None = None
) -> Star:
    """The new warehouse: each batch table merged into its previous table.

    With ``by_file=True`` the per-file dimension rows merge in file order, so
    merging a batch of several files gives the same tables as merging the files
    one after another: a later file's location, name or attributes win, and
    columns kept on update come from the file that inserted the key.  Facts merge
    in feed order, which already follows the files.  ``fact_columns`` limits the facts to the
    columns that a report needs.
    """
    order = F.struct(*[F.col(c) for c in modelling.FILE_KEYS]) if by_file else None
    return Star(
        customers=merge.upsert_customers(previous.customers, batch.customers, loaded_at, order),
        products=merge.upsert_products(previous.products, batch.products, order),
        shipping=merge.upsert_shipping(previous.shipping, batch.shipping, order),
        payments=merge.upsert_payments(previous.payments, batch.payments, order),
        dates=merge.insert_missing_dates(previous.dates, batch.dates),
        sales=merge.upsert_sales(previous.sales, batch.facts, fact_columns),
    )


@dataclass
class LoadResult:
    """What a load wrote and measured."""

    output: str
    star: Star
    input_rows: int
    retained_rows: int
    quarantined_rows: int
    quarantine_path: str
    audits: DataFrame
    constraints: DataFrame
    reports: dict[str, int]

    @property
    def success_rate(self) -> float | None:
        return self.retained_rows / self.input_rows if self.input_rows else None


def _refuse_overlap(spark: SparkSession, previous: Star, output: str) -> None:
    """Fail if the tables of ``previous`` are read from files inside ``output``."""
    folders = {f.rsplit("/", 1)[0] for table in vars(previous).values() for f in table.inputFiles()}
    inside = qualified(spark, output).rstrip("/") + "/"
    if any(f"{qualified(spark, f)}/".startswith(inside) for f in folders):
        raise ValueError("the new warehouse must be written to a location other than the previous one")


@contextmanager
def _publishing(spark: SparkSession, output: str) -> Iterator[None]:
    """Mark ``output`` as being written until the block succeeds; readers then skip it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{output.rstrip('/')}/{LOADING}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.create(path, True).close()
    yield
    files.delete(path, False)


def _keys_follow_rows(sales: DataFrame, key_length: int) -> bool:
    """Whether every fact has a date and the key of its own order, product and date."""
    own = modelling.sale_id(F.col("order_id"), F.col("product_id"), F.col("sale_date"), key_length)
    return sales.where(F.col("sale_date").isNull() | ~F.col("sale_id").eqNullSafe(own)).isEmpty()


def _refuse_other_keys(sales: DataFrame, key_length: int) -> None:
    """Fail if stored facts have keys of another length, as the batch would then double known sales."""
    stored = F.length("sale_id")
    own = modelling.sale_id(F.col("order_id"), F.col("product_id"), F.col("sale_date"), 32)
    # All keys of a warehouse have one length, so a single regular one tells it.
    known = sales.where(F.startswith(own, F.col("sale_id")) & (stored >= modelling.SALE_ID_LENGTH)).select(stored).first()
    if known and known[0] != key_length:
        raise ValueError(
            f"stored sale keys have {known[0]} digits, the load's have {key_length}: move the stored facts first (rekeyed)"
        )


def _separate_months(spark: SparkSession, root: str, key_length: int) -> list[str]:
    """Months of a stored fact that can be merged one by one; none where that isn't known to be safe.

    It is safe when a load recorded that keys are unique and follow their own rows: then a
    line can only change a fact of its own month.
    """
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_published")
    if not marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker):
        return []
    known = spark.read.schema("monthly_key_length int").json(marker.toString()).first()
    return fact_months(spark, root) if known and known.monthly_key_length == key_length else []


def load_batch(
    spark: SparkSession,
    feed: DataFrame,
    previous: Star,
    output: str,
    as_of: dt.date,
    loaded_at: dt.datetime,
    launch: dt.date = LAUNCH_DATE,
    reports: bool = True,
    by_file: bool = False,
    fact_by_month: bool = False,
    rules: modelling.ModelRules = modelling.DEFAULT_RULES,
    previous_root: str | None = None,
    stop_on_violations: bool = False,
) -> LoadResult:
    """Validate, quarantine, model and merge one batch of raw feed lines into ``output``.

    ``by_file=True`` applies the landed files of the batch one after another (see
    :func:`merge_batch`); otherwise the whole batch is one load.  With
    ``fact_by_month`` and ``previous_root``, the folder ``previous`` was read from, only
    the months that the batch has sales in are merged, and the others are carried over
    as they are; a previous fact that was not written by such a load is merged whole.
    ``stop_on_violations`` fails before publishing if an audit finds anything.
    """
    _refuse_overlap(spark, previous, output)
    _refuse_other_keys(previous.sales, rules.key_length)
    with _publishing(spark, output):
        # Rules are evaluated once: the quarantine, the counts and every table of the
        # batch read the persisted flagged lines (recomputed from the scan if lost).
        flagged = evaluate_rules(feed, as_of, launch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counts = Observation("load_counts")
            observed = flagged.observe(
                counts,
                F.count(F.lit(1)).alias("input_rows"),
                F.count_if(F.col("valid")).alias("retained_rows"),
            )
            quarantine_path = f"{output.rstrip('/')}/_quarantine"
            with _timed("quarantine"):
                # Each landed file that is loaded on its own has a quarantine of its own.
                own = {"landed": F.col("landed_at").cast("string"), "file": F.col("source_file")} if by_file else {}
                rejected = rejected_lines(observed, [value.alias(name) for name, value in own.items()])
                write_quarantine(rejected, quarantine_path, replace=True, folders=list(own))
            metrics = counts.get
            input_rows = int(metrics.get("input_rows", 0))
            retained = int(metrics.get("retained_rows", 0))
            log.info(
                "load: %d input lines, %d retained, %d quarantined to %s",
                input_rows, retained, input_rows - retained, quarantine_path,
            )
            batch = model_batch(valid_lines(flagged), by_file, rules)
            months, untouched = [], []
            if fact_by_month and previous_root:
                months = _separate_months(spark, previous_root, rules.key_length)
            if months:
                # At most one row per calendar month since launch.
                sold = batch.facts.select(F.date_format("sale_date", "yyyy-MM")).distinct().collect()
                touched = {r[0] for r in sold}
                untouched = [m for m in months if m not in touched]
                stored = read_fact_months(spark, previous_root, [m for m in months if m in touched])
                previous = replace(previous, sales=stored)
            new_star = merge_batch(previous, batch, loaded_at, by_file)
            with _timed("tables"):
                write_star(
                    new_star, output, mode="overwrite", fact_by_month=fact_by_month,
                    carry_from=previous_root, carry_months=untouched,
                )
        finally:
            flagged.unpersist()

        written = read_star(spark, output)
        root = output.rstrip("/")
        tasks = {
            "audits": lambda: warehouse_audit(written, as_of, launch)
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{root}/_audits/violations"),
            "constraints": lambda: audit_constraints(written)
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{root}/_audits/constraints"),
        }
        if reports:
            tasks["reports"] = lambda: export_reports(written, f"{root}/_reports")
        with _timed("audits and reports"):
            report_rows = run_all(tasks).get("reports", {})
        if stop_on_violations:
            saved = spark.read.parquet(f"{root}/_audits/violations", f"{root}/_audits/constraints")
            if not saved.where(F.col("violations") > 0).isEmpty():
                raise ValueError(f"not published, audits found violations: see {root}/_audits")
        separate = fact_by_month and (bool(months) or _keys_follow_rows(written.sales, rules.key_length))
        spark.createDataFrame(
            [(as_of, loaded_at, input_rows, retained, rules.key_length if separate else None)],
            "as_of date, loaded_at timestamp_ntz, input_rows bigint, retained_rows bigint, monthly_key_length int",
        ).coalesce(1).write.mode("overwrite").json(f"{output.rstrip('/')}/_published")
    return LoadResult(
        output=output,
        star=written,
        input_rows=input_rows,
        retained_rows=retained,
        quarantined_rows=input_rows - retained,
        quarantine_path=quarantine_path,
        audits=spark.read.parquet(f"{output.rstrip('/')}/_audits/violations"),
        constraints=spark.read.parquet(f"{output.rstrip('/')}/_audits/constraints"),
        reports=report_rows,
    )


def warehouse_load(
    spark: SparkSession,
    feed_path: str,
    previous_root: str | None,
    output: str,
    as_of: dt.date | None = None,
    loaded_at: dt.datetime | None = None,
    launch: dt.date = LAUNCH_DATE,
    reports: bool = True,
    fact_by_month: bool = False,
    feed_format: str = "parquet",
    rules: modelling.ModelRules = modelling.DEFAULT_RULES,
    stop_on_violations: bool = False,
) -> LoadResult:
    """Load the landed feed at ``feed_path`` onto the warehouse at ``previous_root``.

    ``feed_format`` is ``'parquet'`` for a landed-feed table or ``'csv'`` for landed files;
    a CSV cell that can't be read sends its line to the quarantine, not the load to a stop.

    ``previous_root=None`` starts from an empty warehouse.  ``as_of`` (the latest
    acceptable sale date) defaults to today and ``loaded_at`` (creation time of new
    customers) to now; pin both to make reruns identical.  ``fact_by_month`` lays
    the fact out in month folders and merges only those the batch touches; ``rules`` sets
    carriers, providers and the length of sale keys (see :func:`load_batch`).
    """
    readers = {"parquet": read_feed_table, "csv": read_sales_csv}
    if feed_format not in readers:
        raise ValueError(f"feed_format must be one of {sorted(readers)}")
    if previous_root is not None and overlap(spark, previous_root, output):
        raise ValueError("the new warehouse must be written to a location other than the previous one")
    as_of = as_of or dt.date.today()
    loaded_at = loaded_at or dt.datetime.now().replace(microsecond=0)
    feed = readers[feed_format](spark, feed_path)  # fails early when the feed is missing
    previous = empty_star(spark) if previous_root is None else read_star(spark, previous_root)
    return load_batch(
        spark, feed, previous, output, as_of, loaded_at, launch, reports,
        fact_by_month=fact_by_month, rules=rules, previous_root=previous_root,
        stop_on_violations=stop_on_violations,
    )


def typed_lines_overview(lines: DataFrame, as_of: dt.date, launch: dt.date = LAUNCH_DATE) -> DataFrame:
    """The minimum load slice on already-typed lines: core rules, facts, merge, overview.

    ``lines`` carries the feed's columns with integer identifiers plus
    ``source_file``, ``landed_at`` and ``line_no`` giving their order.  Repeated
    sale keys merge as in a load into an empty table.
    """
    kept = passes_core_rules(lines, as_of, launch)
    facts = merge.collapse_facts(modelling.sale_fact(kept))
    return sales_overview(facts)
