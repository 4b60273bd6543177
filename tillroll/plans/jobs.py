"""Runnable jobs over a folder of tables, one per analysis.

Each job takes a Spark session and the folder that holds the tables as
``<name>.parquet`` (the landed feed ``sales_feed`` and the warehouse tables
``wh_customers``, ``wh_products``, ``wh_shipping``, ``wh_payments``, ``wh_dates``,
``wh_sales``) and returns a DataFrame.  Jobs that write results (quarantine,
warehouse, reports, audits) write them to a fresh folder under the session's
shared folder (``spark.checkpoint.dir``).

The load parameters are fixed here so that reruns agree: sales up to
``AS_OF`` are accepted, none before ``LAUNCH``, and new customers are stamped
``LOADED_AT``.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    affinity, cleaning, customers, explore, forecast, merge, modelling, profiling, recovery, reports, restatement, validation,
)
from tillroll.operators import audits as audit_ops
from tillroll.operators.audits import Star
from tillroll.plans import load as load_plan
from tillroll.plans.audit_run import run_audits
from tillroll.plans.concurrent import run_all
from tillroll.plans.repair_run import repair_warehouse
from tillroll.plans.report_run import export_reports
from tillroll.session import job_dir, new_run_dir, stored
from tillroll.sources.feed import read_feed_table, typed_feed
from tillroll.sources.quarantine import write_quarantine
from tillroll.sources.warehouse import read_star, read_table, table_path
from tillroll.schemas import (
    CUSTOMER_TABLE,
    DATE_TABLE,
    PAYMENT_TABLE,
    PRODUCT_TABLE,
    SALES_TABLE,
    SHIPPING_TABLE,
    STAR_TABLES,
)

log = logging.getLogger(__name__)

AS_OF = dt.date(2025, 12, 31)
LAUNCH = dt.date(2020, 1, 1)
LOADED_AT = dt.datetime(2025, 12, 31, 0, 0, 0)


# ---------------------------------------------------------------- inputs

def _feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_feed_table(spark, table_path(tables, "sales_feed"))


def _flagged(spark: SparkSession, tables: str) -> DataFrame:
    return validation.evaluate_rules(_feed(spark, tables), AS_OF, LAUNCH)


def _valid(spark: SparkSession, tables: str) -> DataFrame:
    return validation.valid_lines(_flagged(spark, tables))


def _star(spark: SparkSession, tables: str) -> Star:
    return read_star(spark, tables)


def _loaded_star(spark: SparkSession, tables: str, fact_columns: list[str] | None = None) -> Star:
    """The warehouse after merging the whole feed, as a lazy plan (nothing written)."""
    batch = load_plan.model_batch(_valid(spark, tables))
    return load_plan.merge_batch(_star(spark, tables), batch, LOADED_AT, fact_columns=fact_columns)


# ---------------------------------------------------------------- reading and cleaning

def read_sales_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Landed lines with typed identifiers and the names of identifiers that failed to parse."""
    return typed_feed(_feed(spark, tables))


def feed_text_cleaning(spark: SparkSession, tables: str) -> DataFrame:
    """The seven text columns of every line, trimmed and title-cased."""
    return cleaning.feed_text_cleaning(_feed(spark, tables))


def invoice_date_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Invoice time text and its parsed timestamp, null where unreadable."""
    return cleaning.invoice_date_parse(_feed(spark, tables))


def unparsed_invoice_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Lines whose invoice time is missing or unreadable."""
    return cleaning.unparsed_invoice_dates(_feed(spark, tables))


def revenue_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reported amounts beside the recomputed line amount."""
    return cleaning.revenue_reconciliation(_feed(spark, tables))


def feed_cleaning(spark: SparkSession, tables: str) -> DataFrame:
    """Exploratory cleaning of every line; logs how many invoice times failed to parse."""
    cleaned = cleaning.feed_cleaning(_feed(spark, tables))
    log.info("feed cleaning: %d invoice times failed to parse", cleaned.unparsed_count())
    return cleaned.lines


# ---------------------------------------------------------------- validation

def sale_date_build(spark: SparkSession, tables: str) -> DataFrame:
    """Sale date text and date from each line's date parts."""
    return validation.sale_date_build(_feed(spark, tables))


def row_rule_flags(spark: SparkSession, tables: str) -> DataFrame:
    """The load's rule flags for every line."""
    return validation.row_rule_flags(_feed(spark, tables), AS_OF, LAUNCH)


def valid_feed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines passing every rule, typed and cleaned."""
    return _valid(spark, tables)


def validation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Input, retained and quarantined counts and the success rate."""
    return validation.validation_summary(_flagged(spark, tables))


def reject_reason_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected lines per reason."""
    return validation.reject_reason_counts(_flagged(spark, tables))


def file_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, valid and quarantined lines and reported revenue per landed file."""
    return validation.file_arrivals(_flagged(spark, tables))


def file_redeliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files that repeat an earlier file's lines exactly, with the file they repeat."""
    return validation.file_redeliveries(_feed(spark, tables))


def feed_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Write the rejected lines with reasons as headed CSV, replacing the previous ones; return them.

    The input, retained and quarantined counts are gathered while writing.
    """
    from pyspark.sql import Observation

    flagged = _flagged(spark, tables)
    obs = Observation("quarantine_counts")
    observed = flagged.observe(
        obs, F.count(F.lit(1)).alias("input_rows"), F.count_if(F.col("valid")).alias("retained_rows")
    )
    path = job_dir(spark, "feed_quarantine")
    rejected = stored(validation.rejected_lines(observed), "feed_quarantine")  # rules run once
    write_quarantine(rejected, path, replace=True)
    m = obs.get
    log.info(
        "quarantine: %s input, %s retained, %s quarantined -> %s",
        m.get("input_rows"), m.get("retained_rows"),
        int(m.get("input_rows", 0)) - int(m.get("retained_rows", 0)), path,
    )
    return rejected


# ---------------------------------------------------------------- modelling

def customer_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Customer rows of the whole feed taken as one batch."""
    return modelling.customer_dimension(_valid(spark, tables))


def product_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Product rows of the whole feed taken as one batch."""
    return modelling.product_dimension(_valid(spark, tables))


def shipping_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Shipping rows of the whole feed taken as one batch."""
    return modelling.shipping_dimension(_valid(spark, tables))


def payment_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Payment rows of the whole feed taken as one batch."""
    return modelling.payment_dimension(_valid(spark, tables))


def date_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Calendar rows spanning the feed's valid sale dates."""
    return modelling.date_dimension(_valid(spark, tables))


def sale_fact(spark: SparkSession, tables: str) -> DataFrame:
    """One fact row per valid line, with the line's file and number."""
    facts = modelling.sale_fact(_valid(spark, tables))
    return facts.select("source_file", "line_no", *SALES_TABLE.columns)


def sale_id_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Fact keys reached by two or more distinct order-product-date triples."""
    valid = _valid(spark, tables).select(
        F.col("InvoiceNo").cast("string").alias("o"),
        F.col("StockCode").cast("string").alias("p"),
        F.col("sale_date").alias("d"),
    )
    stored = read_table(spark, tables, SALES_TABLE).select(
        F.col("order_id").alias("o"), F.col("product_id").alias("p"), F.col("sale_date").alias("d")
    )
    return modelling.sale_id_collisions(valid.unionByName(stored))


# ---------------------------------------------------------------- merging

def sale_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The fact table after merging the feed's facts."""
    facts = modelling.sale_fact(_valid(spark, tables))
    return merge.upsert_sales(read_table(spark, tables, SALES_TABLE), facts)


def sale_key_migration(spark: SparkSession, tables: str) -> DataFrame:
    """Stored facts and the feed's merged under full-length keys, written to a new location.

    Sixteen digits are too few for very large warehouses, where distinct sales would come to
    share a key; the stored table stays as it is.
    """
    length = 32
    stored = modelling.rekeyed(read_table(spark, tables, SALES_TABLE), length)
    facts = modelling.sale_fact(_valid(spark, tables), key_length=length)
    output = table_path(new_run_dir(spark, "sale_key_migration"), SALES_TABLE.name)
    merge.upsert_sales(stored, facts).write.parquet(output)
    return spark.read.parquet(output)


def load_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Per sale month, how the feed's revenue becomes warehouse revenue."""
    facts = stored(modelling.sale_fact(_valid(spark, tables)), "load_reconciliation")  # rules run once
    return restatement.load_reconciliation(read_table(spark, tables, SALES_TABLE), facts)


def rule_change_impact(
    spark: SparkSession, tables: str, rules: modelling.ModelRules = modelling.ModelRules(exact=False)
) -> DataFrame:
    """Sales that move to another carrier or card provider when ``rules`` apply to the whole warehouse.

    The shipping and payment tables that follow the rules are written to a new location.
    """
    star, root = _star(spark, tables), new_run_dir(spark, "rule_change_impact")
    restated = {
        SHIPPING_TABLE: restatement.restated_shipping(star.shipping, rules),
        PAYMENT_TABLE: restatement.restated_payments(star.payments, rules),
    }
    for table, rows in restated.items():
        rows.write.parquet(table_path(root, table.name))
    old = {"shipping": star.shipping, "payments": star.payments}
    new = {"shipping": read_table(spark, root, SHIPPING_TABLE), "payments": read_table(spark, root, PAYMENT_TABLE)}
    return restatement.rule_change_impact(star.sales, old, new)


def warehouse_changes(spark: SparkSession, tables: str) -> DataFrame:
    """What the daily load adds or alters in each table, so that copies can follow without reloading.

    The complete new rows of the listed keys are written to a new location, one table each.
    """
    old, root = _star(spark, tables), new_run_dir(spark, "warehouse_changes")
    batch = load_plan.model_batch(stored(_valid(spark, tables), "warehouse_changes"))  # rules run once
    new = load_plan.merge_batch(old, batch, LOADED_AT).by_name()
    changes = {t: restatement.table_changes(old.by_name()[t.name], new[t.name], t) for t in STAR_TABLES}
    run_all({t.name: lambda t=t, rows=rows: rows.write.parquet(table_path(root, t.name)) for t, rows in changes.items()})
    listed = [
        spark.read.parquet(table_path(root, t.name)).select(
            F.lit(t.name).alias("table_name"), F.col(t.key).cast("string").alias("row_key"), "change", "changed_columns"
        )
        for t in STAR_TABLES
    ]
    return reduce(DataFrame.unionByName, listed)


def tax_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Declared and due tax per month and country; misstated sales and corrected facts are written to a new location."""
    star, root = _star(spark, tables), new_run_dir(spark, "tax_restatement")
    taxed = stored(restatement.with_due_tax(star.sales), "tax_restatement")
    taxed.where("misstated").write.parquet(f"{root}/misstated")
    corrected = taxed.withColumn("total_tax", F.col("due_tax")).select(*SALES_TABLE.columns)
    corrected.write.parquet(table_path(root, SALES_TABLE.name))
    return restatement.tax_restatement(taxed, star.payments)


def late_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Feed lines that change a stored sale's quantity or amount, with how late they came."""
    facts = modelling.sale_fact(_valid(spark, tables))
    return merge.late_corrections(read_table(spark, tables, SALES_TABLE), facts)


def customer_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The customer table after merging the feed's customers."""
    src = modelling.customer_dimension(_valid(spark, tables))
    return merge.upsert_customers(read_table(spark, tables, CUSTOMER_TABLE), src, LOADED_AT)


def product_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The product table after merging the feed's products."""
    src = modelling.product_dimension(_valid(spark, tables))
    return merge.upsert_products(read_table(spark, tables, PRODUCT_TABLE), src)


def shipping_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The shipping table after merging the feed's shipping rows."""
    src = modelling.shipping_dimension(_valid(spark, tables))
    return merge.upsert_shipping(read_table(spark, tables, SHIPPING_TABLE), src)


def payment_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The payment table after merging the feed's payment rows."""
    src = modelling.payment_dimension(_valid(spark, tables))
    return merge.upsert_payments(read_table(spark, tables, PAYMENT_TABLE), src)


def date_insert_missing(spark: SparkSession, tables: str) -> DataFrame:
    """The date table with the feed's missing days added."""
    src = modelling.date_dimension(_valid(spark, tables))
    return merge.insert_missing_dates(read_table(spark, tables, DATE_TABLE), src)


# ---------------------------------------------------------------- end-to-end loads

def warehouse_load(spark: SparkSession, tables: str) -> DataFrame:
    """Daily load of the whole feed onto the stored warehouse; returns the new fact table."""
    result = load_plan.warehouse_load(
        spark,
        table_path(tables, "sales_feed"),
        tables,
        new_run_dir(spark, "warehouse_load"),
        as_of=AS_OF,
        loaded_at=LOADED_AT,
        launch=LAUNCH,
    )
    return result.star.sales


def initial_star_build(spark: SparkSession, tables: str) -> DataFrame:
    """First load into an empty warehouse; returns the written fact table."""
    result = load_plan.warehouse_load(
        spark,
        table_path(tables, "sales_feed"),
        None,
        new_run_dir(spark, "initial_star_build"),
        as_of=AS_OF,
        loaded_at=LOADED_AT,
        launch=LAUNCH,
    )
    return result.star.sales


def quarantine_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected lines that become sales once their order and the product table fill their gaps.

    The feed is loaded with them into a warehouse at a new location, whose quarantine holds the
    lines that stay rejected, as they arrived, with the reasons that remain.
    """
    star = _star(spark, tables)
    filled = stored(recovery.with_missing_filled(_feed(spark, tables), star.products, AS_OF, LAUNCH), "filled_feed")
    load_plan.load_batch(spark, filled, star, new_run_dir(spark, "quarantine_recovery"), AS_OF, LOADED_AT, LAUNCH)
    return recovery.recovered_facts(filled, AS_OF, LAUNCH)


def file_withdrawal(
    spark: SparkSession, tables: str, since: dt.date = dt.date(2025, 7, 1), until: dt.date = dt.date(2025, 10, 1)
) -> DataFrame:
    """Sales that change when files landed from ``since`` to before ``until`` are taken back out of the load.

    The warehouse without them is written to a new location, with their lines in ``_withdrawn``;
    the loaded warehouse stays as it is.
    """
    feed, star, output = _feed(spark, tables), _star(spark, tables), new_run_dir(spark, "file_withdrawal")
    withdrawn = F.coalesce((F.col("landed_at") >= F.lit(since)) & (F.col("landed_at") < F.lit(until)), F.lit(False))
    load_plan.load_batch(spark, feed.where(~withdrawn), star, output, AS_OF, LOADED_AT, LAUNCH)
    feed.where(withdrawn).write.parquet(f"{output}/_withdrawn")
    facts = stored(modelling.sale_fact(_valid(spark, tables)), "file_withdrawal")  # rules run once
    return restatement.withdrawal_changes(star.sales, facts, withdrawn)


# ---------------------------------------------------------------- reports

def sales_overview(spark: SparkSession, tables: str) -> DataFrame:
    """Headline figures of the stored warehouse."""
    return reports.sales_overview(read_table(spark, tables, SALES_TABLE))


def feed_sales_overview(spark: SparkSession, tables: str) -> DataFrame:
    """Headline figures of the feed alone: facts collapsed per key, then the overview."""
    facts = merge.collapse_facts(modelling.sale_fact(_valid(spark, tables)))
    return reports.sales_overview(facts)


def loaded_sales_overview(spark: SparkSession, tables: str) -> DataFrame:
    """Headline figures of the warehouse after the feed is merged."""
    return reports.sales_overview(_loaded_star(spark, tables).sales)


def category_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Orders, units, revenue and share per category and brand."""
    star = _star(spark, tables)
    return reports.category_performance(star.sales, star.products)


def geo_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Customers, orders, units and revenue per customer country and region."""
    star = _star(spark, tables)
    return reports.geo_performance(star.sales, star.customers)


def cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly cohorts of the stored fact table."""
    return reports.cohort_retention(read_table(spark, tables, SALES_TABLE))


def loaded_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly cohorts after the feed is merged."""
    return reports.cohort_retention(_loaded_star(spark, tables, ["customer_id", "sale_date"]).sales)


def shipping_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Shipments and delays per carrier, service level and warehouse."""
    star = _star(spark, tables)
    return reports.shipping_performance(star.sales, star.shipping)


def payment_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions, revenue and mean amount per method and provider."""
    star = _star(spark, tables)
    return reports.payment_performance(star.sales, star.payments)


def sales_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue, orders and customers per month, with the change on the month and year before."""
    return reports.sales_trend(read_table(spark, tables, SALES_TABLE))


def demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Expected units per product in the last quarter of 2024, beside those really sold."""
    return forecast.demand_forecast(read_table(spark, tables, SALES_TABLE), dt.date(2024, 10, 1))


def customer_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Every customer scored by how recently, how often and for how much they bought."""
    return customers.customer_segments(read_table(spark, tables, SALES_TABLE))


def customer_location_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every customer's locations over time, from the stored table and each landed file."""
    return customers.location_history(read_table(spark, tables, CUSTOMER_TABLE), _valid(spark, tables))


def product_affinity(spark: SparkSession, tables: str) -> DataFrame:
    """Products that are bought together in two or more orders, and how far beyond chance."""
    return affinity.product_affinity(read_table(spark, tables, SALES_TABLE))


def product_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Ten products for every customer that they haven't bought yet."""
    return affinity.product_recommendations(read_table(spark, tables, SALES_TABLE))


def customer_erasure(spark: SparkSession, tables: str, cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """The customer table without personal data of customers inactive since ``cutoff``, written to a new location."""
    star, root = _star(spark, tables), new_run_dir(spark, "customer_erasure")
    output = table_path(root, CUSTOMER_TABLE.name)
    customers.erase_inactive(star.customers, star.sales, cutoff).write.parquet(output)
    erased = read_table(spark, root, CUSTOMER_TABLE)
    gone = star.customers.join(erased, "customer_id", "left_anti")
    if not gone.join(star.sales, "customer_id", "left_semi").isEmpty():
        raise ValueError(f"facts would lose their customer: {output} must not be used")
    return erased


def report_export(spark: SparkSession, tables: str) -> DataFrame:
    """Compute and save the six reports, replacing an earlier run; one row per report with the rows it saved."""
    counts = export_reports(_star(spark, tables), job_dir(spark, "report_export"))
    return spark.createDataFrame(list(counts.items()), "report string, result_rows bigint")


# ---------------------------------------------------------------- audits

def audit_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Facts with a non-positive quantity, price or amount."""
    return audit_ops.audit_amounts(read_table(spark, tables, SALES_TABLE))


def audit_null_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Null primary keys per table."""
    return audit_ops.audit_null_keys(_star(spark, tables))


def audit_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Facts whose foreign key finds no dimension row."""
    return audit_ops.audit_orphans(_star(spark, tables))


def audit_date_range(spark: SparkSession, tables: str) -> DataFrame:
    """First and last sale date against launch and the as-of date."""
    return audit_ops.audit_date_range(read_table(spark, tables, SALES_TABLE), AS_OF, LAUNCH)


def audit_unique_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Primary key values stored more than once per table."""
    return audit_ops.audit_unique_keys(_star(spark, tables))


def audit_constraints(spark: SparkSession, tables: str) -> DataFrame:
    """Violations of every declared column rule."""
    return audit_ops.audit_constraints(_star(spark, tables))


def referenced_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Customer and product keys still used by facts."""
    return audit_ops.referenced_keys(_star(spark, tables))


def warehouse_audit(spark: SparkSession, tables: str) -> DataFrame:
    """All integrity audits (plus the declared-rule audit), saved; returns the violation counts."""
    result = run_audits(_star(spark, tables), new_run_dir(spark, "warehouse_audit"), AS_OF, LAUNCH, audited=tables)
    return result.violations


def warehouse_repair(spark: SparkSession, tables: str) -> DataFrame:
    """The sound facts of the stored warehouse, after writing and auditing a repaired copy of it."""
    return repair_warehouse(spark, tables, new_run_dir(spark, "warehouse_repair"), AS_OF, LAUNCH).star.sales


# ---------------------------------------------------------------- profiling

def feed_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per-column profile; the row count, duplicate rows and numeric summary are saved beside it.

    They are the tables ``shape``, ``duplicates`` and ``numeric`` in the job's folder,
    replacing those of an earlier run.
    """
    profile = profiling.feed_profile(_feed(spark, tables))
    folder = job_dir(spark, "feed_profile")
    parts = {"shape": profile.shape, "duplicates": profile.duplicates, "numeric": profile.numeric}
    run_all({
        name: lambda name=name, part=part: part.write.mode("overwrite").parquet(f"{folder}/{name}")
        for name, part in parts.items()
    })
    return profile.columns


def feed_preview(spark: SparkSession, tables: str) -> DataFrame:
    """The first five lines in feed order."""
    return profiling.preview(_feed(spark, tables), 5)


def feed_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Row count and file column names."""
    return profiling.table_shape(_feed(spark, tables))


def column_info(spark: SparkSession, tables: str) -> DataFrame:
    """Position, type and filled values per file column."""
    return profiling.column_info(_feed(spark, tables))


def null_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Missing values per file column."""
    return profiling.null_counts(_feed(spark, tables))


def duplicate_row_count(spark: SparkSession, tables: str) -> DataFrame:
    """Lines repeating an earlier line in every file column."""
    return profiling.duplicate_count(_feed(spark, tables))


def numeric_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles per numeric column."""
    return profiling.numeric_summary(_feed(spark, tables))


def approx_numeric_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Quartiles of quantity, price and revenue within a 0.0001 rank error."""
    return profiling.approx_numeric_quartiles(_feed(spark, tables))


def first_seen_countries(spark: SparkSession, tables: str) -> DataFrame:
    """Raw country spellings in order of first appearance."""
    return profiling.distinct_values(_feed(spark, tables), "Country").withColumnRenamed("value", "country")


def country_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per raw country spelling, most frequent first."""
    return profiling.value_counts(_feed(spark, tables), "Country").withColumnRenamed("value", "country")


def negative_value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Values below zero in quantity, price and revenue."""
    return profiling.negative_counts(_feed(spark, tables))


# ---------------------------------------------------------------- exploration

def total_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Total reported revenue of the raw feed."""
    return explore.total_revenue(_feed(spark, tables))


def average_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Mean reported revenue per line."""
    return explore.average_revenue(_feed(spark, tables))


def revenue_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per cleaned category, smallest first."""
    return explore.revenue_by_category(_feed(spark, tables))


def revenue_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per cleaned country, largest first."""
    return explore.revenue_by_country(_feed(spark, tables))


def top_countries(spark: SparkSession, tables: str) -> DataFrame:
    """The ten highest-revenue cleaned countries."""
    return explore.top_countries(_feed(spark, tables), 10)


def payment_share(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue and share per cleaned payment mode."""
    return explore.payment_share(_feed(spark, tables))


def return_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per return flag."""
    return explore.return_counts(_feed(spark, tables))


def return_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Share and amount of returned sales per product, from all delivered lines."""
    return explore.return_rates(_feed(spark, tables))
