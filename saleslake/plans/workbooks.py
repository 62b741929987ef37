"""Cleaning the sales held in the original spreadsheet exports.

The workbooks are decoded once (the decoded cells are checkpointed to the
shared checkpoint folder, cutting the lineage back to the Python decoder),
then the product sheets of all files form the dimension and the two sales
sheets go through the same cleaning stages as the store feeds.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.operators.dedup import STATUS, tiebreak_columns
from saleslake.plans.fact import SOURCE_METRICS, audit_frame, clean_transactions
from saleslake.plans.reporting import export_report, materialize, remove_own_folder
from saleslake.schema import DEDUP_KEY
from saleslake.session import checkpoint_dir
from saleslake.sources.feeds import conform_feed
from saleslake.sources.workbooks import (
    SALES_SHEETS,
    sheet_column_report,
    workbook_cells,
    workbook_products,
    workbook_sales,
)

log = logging.getLogger(__name__)


def decoded_cells(files: DataFrame) -> DataFrame:
    """Cell rows of every workbook, decoded once and checkpointed."""
    checkpoint_dir(files.sparkSession)
    return workbook_cells(files).checkpoint(eager=True)


def report_missing_columns(cells: DataFrame, out_dir: str) -> DataFrame:
    """Write which sales sheets lack which expected columns as table ``missing_columns``; the stored table.

    A warning per sheet name and column says how many files lack it.
    """
    path = f"{out_dir.rstrip('/')}/missing_columns"
    write_table(sheet_column_report(cells).where(~F.col("present")).select("source_path", "sheet", "column"), path)
    missing = cells.sparkSession.read.parquet(path)
    for row in missing.groupBy("sheet", "column").count().orderBy("sheet", "column").collect():  # a row per expected column
        log.warning("Sheet %s lacks column %s in %d files", *row)
    return missing


def clean_workbook_sales(cells: DataFrame) -> DataFrame:
    """The cleaned fact of the workbooks' sales sheets, without ``exported_at`` and ``store_code``."""
    sales = workbook_sales(cells)
    feeds = {s: sales.where(F.col("sheet") == s).drop("source_path", "sheet", "row_number") for s in SALES_SHEETS}
    return clean_transactions(feeds, workbook_products(cells), keep_extras=False)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a result as a table folder, replacing earlier output."""
    df.write.mode("overwrite").format(fmt).save(path)


def workbook_quality_audit(files: DataFrame, cells: DataFrame) -> DataFrame:
    """``(source_path, metric, value)``: what each cleaning rule removes or touches, per file.

    All files are cleaned together, as in :func:`clean_workbook_sales`. A row
    found in several files is charged to the first of them by path, a
    duplicate key to the file of the record that stays. Every listed file has
    every metric. Per file, the combined rows minus the six removals are the
    final rows.
    """
    sales = workbook_sales(cells)
    conformed = conform_feed(sales, keep_extras=False, also=("source_path",))
    keys = list(DEDUP_KEY)
    fields = [c for c in conformed.columns if c != "source_path"]
    distinct = conformed.groupBy(*fields).agg(F.min("source_path").alias("source_path"))
    others = tiebreak_columns(conformed, keys + [STATUS, "source_path"])
    winner = F.max(F.struct(STATUS, *others, "source_path")).alias("_winner")
    winners = distinct.groupBy(*keys).agg(winner).select(*keys, "_winner.*")
    flags = audit_frame(winners, workbook_products(cells))

    per_sheet = [F.count_if(F.col("sheet") == s).alias(f"rows_{s}") for s in SALES_SHEETS]
    rule_flags = ("_failed", "_bad_date", "_unknown_kept", "_imputed", "_no_price", "_bad_quantity", "_final")
    by_rule = dict(zip(SOURCE_METRICS[3:], rule_flags))
    counts = (
        files.select(F.col("path").alias("source_path"))
        .join(sales.groupBy("source_path").agg(*per_sheet), "source_path", "left")
        .join(distinct.groupBy("source_path").agg(F.count(F.lit(1)).alias("_distinct")), "source_path", "left")
        .join(
            flags.groupBy("source_path").agg(
                F.count(F.lit(1)).alias("_winners"), *[F.count_if(flag).alias(m) for m, flag in by_rule.items()]
            ),
            "source_path",
            "left",
        )
        .na.fill(0)
    )
    combined = sum((F.col(f"rows_{s}") for s in SALES_SHEETS[1:]), F.col(f"rows_{SALES_SHEETS[0]}"))
    metrics = {f"rows_{s}": F.col(f"rows_{s}") for s in SALES_SHEETS} | {
        "combined_rows": combined,
        "exact_duplicates_removed": combined - F.col("_distinct"),
        "key_duplicates_removed": F.col("_distinct") - F.col("_winners"),
    } | {m: F.col(m) for m in by_rule}
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in metrics.items()])
    return counts.select("source_path", F.inline(rows))


def warn_failing_files(audit: DataFrame) -> None:
    """Log the files with unreadable dates or unknown categories, from a stored audit."""
    failing = audit.where(F.col("metric").isin("invalid_dates_removed", "unknown_categories") & (F.col("value") > 0))
    for row in failing.toLocalIterator():
        log.warning("%s: %s = %d", row["source_path"], row["metric"], row["value"])


def run_workbook_reporting(files: DataFrame, out_dir: str) -> DataFrame:
    """From the spreadsheet exports to the finished report: the cleaned table, ten KPI tables and the audit per file.

    Returns one row per output with its rows and revenue. Each output is
    replaced as a whole, so a rerun, also after a stop part-way, leaves one
    complete report.
    """
    spark = files.sparkSession
    cells = decoded_cells(files)
    report_missing_columns(cells, out_dir)
    fact_path = None
    try:
        fact, fact_path = materialize(clean_workbook_sales(cells), "workbook_fact")
        written = export_report(fact, out_dir)
    finally:
        remove_own_folder(spark, fact_path)
    audit_path = f"{out_dir.rstrip('/')}/workbook_quality_audit"
    write_table(workbook_quality_audit(files, cells), audit_path)
    warn_failing_files(spark.read.parquet(audit_path))
    rows = [(e.output_name, e.row_count, e.revenue_total) for e in written]
    return spark.createDataFrame(rows, "output_name string, row_count bigint, revenue_total double")
