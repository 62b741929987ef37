"""The batch report: validate, clean once, aggregate, export.

One pass over the feeds yields the duplicate winners with every rule flag. The
flags are counted for the audit while the cleaned fact, finished from the same
rows, is stored as a Parquet table in the shared checkpoint folder. The ten
KPI tables come from one further pass over the fact, which adds it up under
several sets of keys. Every output is a CSV folder. :mod:`saleslake.plans.publishing`
writes reports aside and publishes them as a whole.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import types as T

from saleslake.plans.fact import audit_frame, audit_warnings, fact_from_flags, quality_audit, rule_counts, winners_with_source
from saleslake.plans.report_totals import kpis_from_totals, report_totals
from saleslake.sources.csv_io import csv_header, read_csv, write_csv
from saleslake.session import checkpoint_dir
from saleslake.sources.feeds import warn_missing_fields

log = logging.getLogger(__name__)

CLEANED_NAME = "retail_cleaned"
KPI_ORDER = (
    "kpi_summary",
    "kpi_revenue_by_category",
    "kpi_revenue_by_city",
    "kpi_revenue_by_product",
    "kpi_revenue_monthly",
    "kpi_revenue_by_payment",
    "kpi_revenue_by_channel",
    "kpi_city_category",
    "kpi_quarterly",
    "kpi_top_customers",
)

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("output_name", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def _join(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def export_cleaned_fact(fact: DataFrame, out_dir: str) -> DataFrame:
    """Write the fact as the ``retail_cleaned`` CSV folder and return the folder read back with its schema."""
    path = _join(out_dir, CLEANED_NAME)
    write_csv(fact, path)
    return read_csv(fact.sparkSession, path, fact.schema)


class Export(NamedTuple):
    """What one output holds, as counted while it was written."""

    output_name: str
    header: str
    row_count: int
    revenue_total: float | None


def _export(table: DataFrame, out_dir: str, name: str) -> Export:
    revenue = next(c for c in ("revenue", "total_revenue") if c in table.columns)
    rows, total = write_csv(table, _join(out_dir, name), total_of=revenue)
    return Export(name, csv_header(table), rows, total)


def _export_in_order(table: DataFrame, out_dir: str, name: str) -> Export:
    """Write an ordered table as one CSV file.

    Many tasks aggregate and sort it into a stored table, whose files follow
    one another in the table's order; the one task that writes the CSV file
    only reads finished rows.
    """
    revenue = next(c for c in ("revenue", "total_revenue") if c in table.columns)
    spark = table.sparkSession
    rows, path = materialize(table, name)
    try:
        parts = [spark.read.schema(table.schema).parquet(f) for f in sorted(rows.inputFiles())]
        count, total = write_csv(reduce(DataFrame.unionAll, parts), _join(out_dir, name), single_file=True, total_of=revenue)
    finally:
        remove_own_folder(spark, path)
    return Export(name, csv_header(table), count, total)


def export_kpis(fact: DataFrame, out_dir: str, parallel: int = 4) -> list[Export]:
    """Write each KPI as a CSV folder of its name; what was written, in KPI order.

    The fact is read once. The jobs over its totals are small, so they are
    submitted from a few threads at once and share the executors instead of
    queueing one by one.
    """
    totals, path = materialize(report_totals(fact), "report_totals")
    try:
        tables = kpis_from_totals(totals)
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            return list(pool.map(lambda n: _export_in_order(tables[n], out_dir, n), KPI_ORDER))
    finally:
        remove_own_folder(fact.sparkSession, path)


def kpi_csv_export(spark: SparkSession, fact: DataFrame, out_dir: str) -> DataFrame:
    return spark.createDataFrame([e[:3] for e in export_kpis(fact, out_dir)], EXPORT_SCHEMA)


def export_report(fact: DataFrame, out_dir: str) -> list[Export]:
    """Write the eleven outputs of a report: the cleaned table, then each KPI."""
    return [_export(fact, out_dir, CLEANED_NAME), *export_kpis(fact, out_dir)]


def materialize(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` once as a Parquet table under the shared checkpoint folder; the stored table and its path.

    Later jobs read only the columns they need from it, and losing an
    executor never sends them back through the cleaning lineage. Each call
    writes a fresh folder, so concurrent runs do not share files.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path), path


def remove_own_folder(spark: SparkSession, path: str | None) -> None:
    """Delete a scratch folder this run created itself (the materialized fact), through Hadoop's file system."""
    if not path:
        return
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def write_report(feeds: dict[str, DataFrame], dim: DataFrame, out_dir: str) -> list[Export]:
    """Validate, clean once, write the cleaned table, ten KPI tables and the audit below ``out_dir``."""
    spark = dim.sparkSession
    warn_missing_fields(feeds)
    # one pass over the feeds gives the winners with every rule flag; the flags are
    # counted while the fact is written, so only the fact is stored
    counted, fact_path = Observation(), None
    flags = audit_frame(winners_with_source(feeds), dim).observe(counted, *rule_counts(list(feeds)))
    try:
        fact, fact_path = materialize(fact_from_flags(flags), "reporting_fact")
        audit = quality_audit(feeds, dim, counts=spark.createDataFrame([Row(**counted.get)]))
        with ThreadPoolExecutor(max_workers=2) as pool:
            audit_done = pool.submit(write_csv, audit, _join(out_dir, "quality_audit"), True)
            written = export_report(fact, out_dir)
            audit_done.result()
    finally:
        remove_own_folder(spark, fact_path)
    stored = read_csv(spark, _join(out_dir, "quality_audit"), audit.schema)
    for message in audit_warnings(stored.collect()):
        log.warning(message)
    return written


def write_cleaned(fact: DataFrame, out_dir: str) -> None:
    """Write the cleaned fact as the ``retail_cleaned`` CSV folder, replacing earlier output."""
    write_csv(fact, _join(out_dir, CLEANED_NAME))


def write_kpis(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write each named KPI table as a single-file CSV folder of that name, in the table's order."""
    for name, table in tables.items():
        _export_in_order(table, out_dir, name)


# Reference SQL (DuckDB, over the cleaning stage expressions) of the exports: each output's
# header and row count follow from the query it holds.
def _export_rows_sql() -> list[tuple[str, str, str]]:
    from saleslake.operators import kpi

    headers = {
        "kpi_summary": "total_revenue,total_transactions,unique_customers,avg_order_value,avg_discount_pct",
        "kpi_revenue_by_category": "category,total_revenue",
        "kpi_revenue_by_city": "city,total_revenue",
        "kpi_revenue_by_product": "product_id,product_name,category,total_revenue",
        "kpi_revenue_monthly": "year,month,month_name,total_revenue",
        "kpi_revenue_by_payment": "payment_method,total_revenue",
        "kpi_revenue_by_channel": "purchase_location,total_revenue",
        "kpi_city_category": "city,category,transactions,revenue",
        "kpi_quarterly": "year,quarter,transactions,revenue,unique_customers,avg_discount",
        "kpi_top_customers": "customer_id,customer_name,total_revenue",
    }
    return [(name, headers[name], getattr(kpi, f"{name.upper()}_SQL")) for name in KPI_ORDER]


def _values(rows: list[str]) -> str:
    return "SELECT * FROM (VALUES\n  " + ",\n  ".join(rows) + "\n)"


KPI_CSV_EXPORT_SQL = _values(
    [f"('{n}', '{h}', (SELECT count(*) FROM ({sql})))" for n, h, sql in _export_rows_sql()]
) + " AS t(output_name, header, row_count)"

RETAIL_REPORTING_RUN_SQL = _values(
    [f"('{CLEANED_NAME}', (SELECT count(*) FROM fact))"]
    + [f"('{n}', (SELECT count(*) FROM ({sql})))" for n, _, sql in _export_rows_sql()]
) + " AS t(output_name, row_count)"
