"""Ready-to-run jobs: each reads the tables of a data folder and returns its result.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds ``retail_data1``,
``retail_data2``, ``product_details`` and ``workbook_files`` as Parquet, and
returns a DataFrame. Reports are lazy and leave the action to the caller; jobs
whose purpose is to store something (the cleaned fact and its audit, the
masked extract, the workbook tables and the CSV exports) write it first and
return what they stored. They take ``out_dir``, where outputs replace earlier
ones; without it they write to a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators import customers, dashboard, kpi, master_data, products, reports, sketches, trends
from saleslake.operators.cleaning import mask_contacts as _mask, parse_sale_dates as _parse
from saleslake.operators.cleaning import sale_measures as _measures, standardize_sale_text as _standardize
from saleslake.operators.enrich import enrich_from_products as _enrich
from saleslake.plans import fact as _fact
from saleslake.plans.fact_store import files_mark, keep_fact, stored_fact, write_fact
from saleslake.sources.feeds import read_dimension, read_feeds


def _inputs(spark: SparkSession, data_dir: str):
    return read_feeds(spark, data_dir), read_dimension(spark, data_dir)


def cleaned_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sales fact of a data folder, cleaned once for each state of its tables and stored for all jobs."""
    return stored_fact(*_inputs(spark, data_dir))


# -- cleaning stages ---------------------------------------------------------

def dedup_sales(spark, data_dir):
    return _fact.dedup_stage(read_feeds(spark, data_dir))


def parse_sale_dates(spark, data_dir):
    return _parse(dedup_sales(spark, data_dir))


def standardize_sale_text(spark, data_dir):
    return _standardize(parse_sale_dates(spark, data_dir))


def enrich_from_products(spark, data_dir):
    return _enrich(standardize_sale_text(spark, data_dir), read_dimension(spark, data_dir))


def sale_measures(spark, data_dir):
    return _measures(enrich_from_products(spark, data_dir))


def mask_contacts(spark, data_dir):
    return _mask(sale_measures(spark, data_dir))


def clean_transactions(spark, data_dir, out_dir=None):
    """Build the cleaned fact, write it and its quality audit as tables, and return the stored fact.

    The fact goes to the place where the reports look for it. With ``out_dir``
    it is also written there, replacing earlier output. The audit counts every
    rule's removals, and failed dates or unknown categories are logged as
    warnings.
    """
    from saleslake.plans.reporting import materialize, remove_own_folder

    feeds, dim = _inputs(spark, data_dir)
    _fact.warn_missing_fields(feeds)
    out = _output_dir(spark, "clean_transactions", out_dir)
    # one pass over the feeds: the winners with every rule flag, stored for as long as this run needs them
    flags, flags_path = materialize(_fact.audit_frame(_fact.winners_with_source(feeds), dim), "rule_flags")
    try:
        stored = keep_fact(_fact.fact_from_flags(flags), files_mark({**feeds, "products": dim}))
        _store_audit(_fact.quality_audit(feeds, dim, flags), out)
    finally:
        remove_own_folder(spark, flags_path)
    return write_fact(stored, f"{out}/retail_cleaned") if out_dir else stored


def _store_audit(audit: DataFrame, out: str) -> DataFrame:
    """Write the quality audit as a table and log a warning for failed dates and unknown categories."""
    import logging

    audit = _write_and_read(audit, f"{out}/quality_audit")
    for message in _fact.audit_warnings(audit.collect()):
        logging.getLogger(__name__).warning(message)
    return audit


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a result as a Parquet table (replacing earlier output) and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def quality_audit(spark, data_dir, out_dir=None):
    """Rows that each cleaning rule removes or touches; also stored as a table, with a warning for what went wrong."""
    feeds, dim = _inputs(spark, data_dir)
    return _store_audit(_fact.quality_audit(feeds, dim), _output_dir(spark, "quality_audit", out_dir))


def quality_audit_by_source(spark, data_dir):
    feeds, dim = _inputs(spark, data_dir)
    return _fact.quality_audit_by_source(feeds, dim)


# -- KPIs ------------------------------------------------------------------

def kpi_summary(spark, data_dir):
    return kpi.kpi_summary(cleaned_fact(spark, data_dir))


def kpi_revenue_by_category(spark, data_dir):
    return kpi.kpi_revenue_by_category(cleaned_fact(spark, data_dir))


def kpi_revenue_by_city(spark, data_dir):
    return kpi.kpi_revenue_by_city(cleaned_fact(spark, data_dir))


def kpi_revenue_by_product(spark, data_dir):
    return kpi.kpi_revenue_by_product(cleaned_fact(spark, data_dir))


def kpi_revenue_monthly(spark, data_dir):
    return kpi.kpi_revenue_monthly(cleaned_fact(spark, data_dir))


def kpi_revenue_by_payment(spark, data_dir):
    return kpi.kpi_revenue_by_payment(cleaned_fact(spark, data_dir))


def kpi_revenue_by_channel(spark, data_dir):
    return kpi.kpi_revenue_by_channel(cleaned_fact(spark, data_dir))


def kpi_city_category(spark, data_dir):
    return kpi.kpi_city_category(cleaned_fact(spark, data_dir))


def kpi_top_customers(spark, data_dir):
    return kpi.kpi_top_customers(cleaned_fact(spark, data_dir))


def kpi_quarterly(spark, data_dir):
    return kpi.kpi_quarterly(cleaned_fact(spark, data_dir))


# -- dashboard ----------------------------------------------------------------

def slice_fact(spark, data_dir, **slicers):
    """The cleaned fact under the slicers ``start``, ``end``, ``cities``, ``categories`` and ``payment_methods``."""
    return dashboard.slice_fact(cleaned_fact(spark, data_dir), **slicers)


def sliced_kpi_summary(spark, data_dir, **slicers):
    return dashboard.sliced_kpi_summary(cleaned_fact(spark, data_dir), **slicers)


def sliced_revenue_by_category(spark, data_dir, **slicers):
    return dashboard.sliced_revenue_by_category(cleaned_fact(spark, data_dir), **slicers)


def top_products(spark, data_dir):
    return dashboard.top_products(cleaned_fact(spark, data_dir))


def category_growth(spark, data_dir):
    return dashboard.category_growth(cleaned_fact(spark, data_dir))


def revenue_by_city_channel(spark, data_dir):
    return dashboard.revenue_by_city_channel(cleaned_fact(spark, data_dir))


def drill_through(spark, data_dir, keys=None, values=None):
    """Records whose ``keys`` columns equal one of the tuples ``values``; by default the three
    city and category pairs with the highest revenue."""
    fact = cleaned_fact(spark, data_dir)
    if keys:
        return dashboard.drill_through_values(fact, keys, values)
    selection = dashboard.top_city_category_selection(fact, 3)
    return dashboard.drill_through(fact, selection, ["city", "category"])


# -- trends -----------------------------------------------------------------

def revenue_by_city_month(spark, data_dir):
    return trends.revenue_by_city_month(cleaned_fact(spark, data_dir))


def category_share_by_city(spark, data_dir):
    return trends.category_share_by_city(cleaned_fact(spark, data_dir))


def city_growth_month_over_month(spark, data_dir):
    return trends.city_growth_month_over_month(cleaned_fact(spark, data_dir))


def revenue_year_over_year(spark, data_dir):
    return trends.revenue_year_over_year(cleaned_fact(spark, data_dir))


def daily_revenue_running_total(spark, data_dir):
    return trends.daily_revenue_running_total(cleaned_fact(spark, data_dir))


def city_revenue_rolling_7day(spark, data_dir):
    return trends.city_revenue_rolling_7day(cleaned_fact(spark, data_dir))


def weekday_revenue(spark, data_dir):
    return trends.weekday_revenue(cleaned_fact(spark, data_dir))


def revenue_pivot_quarter_category(spark, data_dir):
    return trends.revenue_pivot_quarter_category(cleaned_fact(spark, data_dir))


def revenue_rollup_city_category(spark, data_dir):
    return trends.revenue_rollup_city_category(cleaned_fact(spark, data_dir))


def discount_revenue(spark, data_dir):
    return trends.discount_revenue(cleaned_fact(spark, data_dir))


def daily_revenue_anomalies(spark, data_dir):
    return trends.daily_revenue_anomalies(cleaned_fact(spark, data_dir))


# -- customers and products ---------------------------------------------------

def customer_revenue_profile(spark, data_dir):
    return customers.customer_revenue_profile(cleaned_fact(spark, data_dir))


def customer_rfm_scores(spark, data_dir):
    return customers.customer_rfm_scores(cleaned_fact(spark, data_dir))


def repeat_customer_rate_monthly(spark, data_dir):
    return customers.repeat_customer_rate_monthly(cleaned_fact(spark, data_dir))


def customer_cohort_retention(spark, data_dir):
    return customers.customer_cohort_retention(cleaned_fact(spark, data_dir))


def payment_mix_by_channel(spark, data_dir):
    return customers.payment_mix_by_channel(cleaned_fact(spark, data_dir))


def product_rank_in_category(spark, data_dir):
    return products.product_rank_in_category(cleaned_fact(spark, data_dir))


def top_products_per_city(spark, data_dir):
    return products.top_products_per_city(cleaned_fact(spark, data_dir))


def product_sales_span(spark, data_dir):
    return products.product_sales_span(cleaned_fact(spark, data_dir))


def product_copurchase_pairs(spark, data_dir):
    return products.product_copurchase_pairs(cleaned_fact(spark, data_dir))


# -- data-quality reports -----------------------------------------------------

def source_reconciliation(spark, data_dir):
    return reports.source_reconciliation(read_feeds(spark, data_dir))


def duplicate_transaction_report(spark, data_dir):
    return reports.duplicate_transaction_report(read_feeds(spark, data_dir))


def price_discrepancy_report(spark, data_dir):
    return reports.price_discrepancy_report(dedup_sales(spark, data_dir), read_dimension(spark, data_dir))


def product_name_conformance(spark, data_dir):
    return reports.product_name_conformance(read_feeds(spark, data_dir), read_dimension(spark, data_dir))


def unknown_category_report(spark, data_dir):
    return reports.unknown_category_report(parse_sale_dates(spark, data_dir), read_dimension(spark, data_dir))


def unparseable_dates_report(spark, data_dir):
    return reports.unparseable_dates_report(read_feeds(spark, data_dir), {"retail_data1": "a", "retail_data2": "b"})


def dimension_key_conflicts(spark, data_dir):
    return reports.dimension_key_conflicts(read_dimension(spark, data_dir))


def masked_feed_extract(spark, data_dir, out_dir=None):
    """Every raw feed row with contacts masked, written as a table for analysts."""
    extract = reports.masked_feed_extract(read_feeds(spark, data_dir))
    return _write_and_read(extract, f"{_output_dir(spark, 'masked_feed_extract', out_dir)}/masked_sales")


def late_arrival_report(spark, data_dir):
    return reports.late_arrival_report(read_feeds(spark, data_dir))


def payment_failure_rate(spark, data_dir):
    return reports.payment_failure_rate(read_feeds(spark, data_dir))


def rejected_sales(spark, data_dir, out_dir=None):
    """Every feed row that the cleaning removes, with the rule that removed it, written as a table for the stores."""
    from saleslake.plans.rejected import rejected_sales as _rejected

    rejected = _rejected(*_inputs(spark, data_dir))
    return _write_and_read(rejected, f"{_output_dir(spark, 'rejected_sales', out_dir)}/rejected_sales")


def feed_format_drift(spark, data_dir):
    """Per feed, field and month, new ways of writing a field and how far their mix moved."""
    from saleslake.operators.drift import feed_format_drift as _drift

    return _drift(read_feeds(spark, data_dir))


# -- master data and restatements ---------------------------------------------

def customer_master(spark, data_dir, out_dir=None):
    """One record per customer with the latest usable name, city and masked contacts, written as a table."""
    found = master_data.customer_master(read_feeds(spark, data_dir))
    return _write_and_read(found, f"{_output_dir(spark, 'customer_master', out_dir)}/customers")


def product_sheet_gaps(spark, data_dir):
    """Products that sell but are missing from the product sheet, with a proposed sheet row each."""
    return master_data.product_sheet_gaps(parse_sale_dates(spark, data_dir), read_dimension(spark, data_dir))


def cross_system_sale_merge(spark, data_dir, out_dir=None):
    """The cleaned fact with each sale once, although both systems recorded it under different date texts."""
    from saleslake.plans.restatement import merge_cross_system_sales

    out = _output_dir(spark, "cross_system_sale_merge", out_dir)
    fact = _write_and_read(cleaned_fact(spark, data_dir), f"{out}/retail_cleaned")
    return _write_and_read(merge_cross_system_sales(fact), f"{out}/merged_sales")


def revenue_by_month_close(spark, data_dir):
    """Each month's revenue as it stood at every month-end close."""
    from saleslake.plans.restatement import revenue_by_month_close as _closes

    return _closes(*_inputs(spark, data_dir))


def date_order_correction(spark, data_dir):
    """Monthly revenue as reported and with each feed's dates read in the order that feed writes them."""
    from saleslake.plans.date_order import date_order_correction as _correction

    return _correction(*_inputs(spark, data_dir))


def revenue_restatement(spark, data_dir, out_dir=None):
    """Monthly revenue from reported to corrected, one correction at a time; the corrected fact is written as a table."""
    from saleslake.plans.restatement import corrected_sales, merge_cross_system_sales, revenue_restatement as _restatement

    out = _output_dir(spark, "revenue_restatement", out_dir)
    corrected = _write_and_read(corrected_sales(*_inputs(spark, data_dir)), f"{out}/corrected_records")
    merged = _write_and_read(merge_cross_system_sales(corrected.drop("first_reading")), f"{out}/corrected_sales")
    return _restatement(cleaned_fact(spark, data_dir), corrected, merged)


def customer_erasure(spark, data_dir, request, out_dir=None):
    """Both feeds without the names and contacts of the people in ``request``, written as a table.

    The number of rows erased per feed is stored beside it and logged.
    """
    import logging

    from saleslake.plans.erasure import erase_customers, erased_rows

    out = _output_dir(spark, "customer_erasure", out_dir)
    rows = _write_and_read(erase_customers(read_feeds(spark, data_dir), request), f"{out}/sales")
    for r in _write_and_read(erased_rows(rows), f"{out}/erased_rows").collect():
        logging.getLogger(__name__).info("%s: erased the person on %d rows", r["source"], r["erased_rows"])
    return rows


def customer_next_purchase(spark, data_dir):
    """Each customer's chance to buy within 90 days, and the same estimate made 90 days earlier with what happened."""
    from saleslake.operators.next_purchase import customer_next_purchase as _next
    from saleslake.plans.date_order import sales_in_own_order

    sales = sales_in_own_order(*_inputs(spark, data_dir))
    return _next(sales.select("customer_id", F.col("own_date").alias("transaction_date")))


# -- sketches and samples -----------------------------------------------------

def approx_unique_customers_monthly(spark, data_dir):
    return sketches.approx_unique_customers_monthly(cleaned_fact(spark, data_dir))


def approx_revenue_quantiles_by_category(spark, data_dir):
    return sketches.approx_revenue_quantiles_by_category(cleaned_fact(spark, data_dir))


def approx_top_products_by_units(spark, data_dir):
    return sketches.heavy_hitter_products(cleaned_fact(spark, data_dir))


def sampled_revenue_by_city(spark, data_dir):
    return sketches.sampled_revenue_by_city(cleaned_fact(spark, data_dir))


def validate_feed_schema(spark, data_dir):
    """Which expected columns each feed's header lacks (header only; no rows are read)."""
    from saleslake.sources.validation import validate_feed_schema as _validate

    return _validate(spark, read_feeds(spark, data_dir))


# -- spreadsheet exports ------------------------------------------------------

def _workbook_files(spark, data_dir):
    from saleslake.sources.feeds import read_table

    return read_table(spark, data_dir, "workbook_files")


def ingest_workbooks(spark, data_dir, out_dir=None):
    """Raw sales rows of every workbook's two sales sheets, with file, sheet and row lineage."""
    from saleslake.plans.workbooks import decoded_cells, report_missing_columns
    from saleslake.sources.workbooks import workbook_sales

    from saleslake.sources.workbooks import workbook_products

    cells = decoded_cells(_workbook_files(spark, data_dir))
    out = _output_dir(spark, "ingest_workbooks", out_dir)
    report_missing_columns(cells, out)
    _write_and_read(workbook_products(cells), f"{out}/workbook_products")
    return workbook_sales(cells)


def clean_workbook_sales(spark, data_dir, out_dir=None):
    """The workbooks' sales cleaned end to end with the workbooks' own product sheets."""
    from saleslake.plans.workbooks import clean_workbook_sales as _clean, decoded_cells, report_missing_columns

    cells = decoded_cells(_workbook_files(spark, data_dir))
    out = _output_dir(spark, "clean_workbook_sales", out_dir)
    report_missing_columns(cells, out)
    return _write_and_read(_clean(cells), f"{out}/workbook_cleaned")


def workbook_quality_audit(spark, data_dir, out_dir=None):
    """Per workbook, the rows that each cleaning rule removes or touches, to find bad export batches."""
    from saleslake.plans.workbooks import decoded_cells, warn_failing_files, workbook_quality_audit as _audit

    files = _workbook_files(spark, data_dir)
    audit = _write_and_read(_audit(files, decoded_cells(files)), f"{_output_dir(spark, 'workbook_quality_audit', out_dir)}/audit")
    warn_failing_files(audit)
    return audit


def workbook_reporting_run(spark, data_dir, out_dir=None):
    """The spreadsheet exports decoded, cleaned and exported as the cleaned table plus ten KPI tables."""
    from saleslake.plans.workbooks import run_workbook_reporting

    return run_workbook_reporting(_workbook_files(spark, data_dir), _output_dir(spark, "workbook_reporting_run", out_dir))


# -- exports ------------------------------------------------------------------

def _output_dir(spark, name, given=None):
    """The folder for a job's outputs: the given one, where they replace earlier ones, or a fresh one below the checkpoint folder."""
    import uuid

    from saleslake.session import checkpoint_dir

    return given or f"{checkpoint_dir(spark)}/outputs/{name}/{uuid.uuid4().hex}"


def cleaned_fact_csv(spark, data_dir, out_dir=None):
    """The cleaned fact written as a ``retail_cleaned`` CSV folder and read back."""
    from saleslake.plans.reporting import export_cleaned_fact

    return export_cleaned_fact(cleaned_fact(spark, data_dir), _output_dir(spark, "cleaned_fact_csv", out_dir))


def kpi_csv_export(spark, data_dir, out_dir=None):
    """Every KPI written as a named CSV folder; one row per folder with its header and row count."""
    from saleslake.plans.reporting import kpi_csv_export as _export

    return _export(spark, cleaned_fact(spark, data_dir), _output_dir(spark, "kpi_csv_export", out_dir))


def retail_reporting_run(spark, data_dir, out_dir=None):
    """The whole batch: validate, clean, aggregate and publish 11 CSV folders plus the audit."""
    from saleslake.plans.publishing import run_pipeline

    return run_pipeline(*_inputs(spark, data_dir), _output_dir(spark, "retail_reporting_run", out_dir))


# -- streaming and incremental maintenance ------------------------------------

def _streamed(spark, data_dir, purpose: str, lateness_days: float = 7.0):
    """Run (or resume) the streaming cleaner over the feeds of ``data_dir`` and return it.

    State and outputs live under the checkpoint folder, in a sub-folder named
    after the state of the input, so rerunning on the same input resumes the same
    stream and processes nothing twice, while a replaced file starts a new one.
    """
    import hashlib

    from saleslake.session import checkpoint_dir
    from saleslake.streaming.engine import StreamingCleaner, read_feed_streams

    feeds, dim = _inputs(spark, data_dir)
    tag = hashlib.sha1(f"{data_dir}|{lateness_days}|{files_mark({**feeds, 'products': dim})}".encode()).hexdigest()[:12]
    base = f"{checkpoint_dir(spark)}/{purpose}/{tag}"
    cleaner = StreamingCleaner(spark, f"{base}/tables", dim, lateness_days)
    # a table may be one file or a folder of files; Spark streams a single file only when a pattern names it
    sources = {n: (f"{data_dir.rstrip('/')}/{n}.{{parquet}}", None) for n in feeds}
    cleaner.run(read_feed_streams(spark, sources), f"{base}/checkpoint")
    return cleaner


def streaming_clean_transactions(spark, data_dir):
    return _streamed(spark, data_dir, "streaming").fact()


def streaming_revenue_by_category(spark, data_dir):
    return _streamed(spark, data_dir, "streaming").revenue_by_category()


def streaming_hourly_city_revenue(spark, data_dir):
    return _streamed(spark, data_dir, "streaming").hourly_city_revenue()


def streaming_late_quarantine(spark, data_dir):
    return _streamed(spark, data_dir, "streaming").quarantine()


def streaming_quality_counters(spark, data_dir):
    return _streamed(spark, data_dir, "streaming").quality_counters(["retail_data1", "retail_data2"])


def incremental_fact_refresh(spark, data_dir):
    """The cleaned fact kept current by merging feed batches by duplicate key."""
    return _streamed(spark, data_dir, "incremental").fact()


# -- models -------------------------------------------------------------------

def category_classifier_from_name(spark, data_dir):
    """Suggested categories for product names of cleaned records still marked Unknown."""
    from saleslake.operators.classify import suggest_unknown_categories

    return suggest_unknown_categories(cleaned_fact(spark, data_dir), read_dimension(spark, data_dir))


def customer_segments(spark, data_dir):
    """Four behavioural segments from recency, frequency and spend (k-means at a fixed point)."""
    from saleslake.operators.segments import customer_segments as _segments
    from saleslake.session import checkpoint_dir

    checkpoint_dir(spark)
    return _segments(cleaned_fact(spark, data_dir))


def customer_identity_groups(spark, data_dir):
    """Customer ids linked by shared email or phone across both systems."""
    from saleslake.operators.identity import customer_identity_groups as _groups
    from saleslake.session import checkpoint_dir

    checkpoint_dir(spark)
    return _groups(read_feeds(spark, data_dir))


def monthly_revenue_forecast(spark, data_dir):
    """Six months of revenue forecast per category."""
    from saleslake.operators.forecast import monthly_revenue_forecast as _forecast
    from saleslake.session import checkpoint_dir

    checkpoint_dir(spark)
    return _forecast(cleaned_fact(spark, data_dir))


def revenue_by_store(spark, data_dir):
    """Records, revenue and distinct customers per store of system B."""
    return reports.revenue_by_store(cleaned_fact(spark, data_dir))


def contact_quality_by_source(spark, data_dir):
    """Share of raw rows per feed whose email and phone can identify a customer."""
    return reports.contact_quality_by_source(read_feeds(spark, data_dir))
