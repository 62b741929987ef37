"""The report made from spreadsheet exports, and its audit per file."""

import os

import pytest

from saleslake.plans.workbooks import clean_workbook_sales, decoded_cells, run_workbook_reporting
from saleslake.sources.feeds import read_table

REMOVALS = ("exact_duplicates_removed", "key_duplicates_removed", "failed_payments_removed",
            "invalid_dates_removed", "prices_irrecoverable_removed", "invalid_quantities_removed")


def test_report_is_complete_and_a_rerun_replaces_it(spark, data_root, scratch):
    files = read_table(spark, os.path.join(data_root, "odd"), "workbook_files")
    first = {r.output_name: (r.row_count, r.revenue_total) for r in run_workbook_reporting(files, scratch).collect()}
    again = {r.output_name: (r.row_count, r.revenue_total) for r in run_workbook_reporting(files, scratch).collect()}
    assert len(first) == 11 and first == again
    assert sorted(os.listdir(scratch)) == sorted([*first, "workbook_quality_audit", "missing_columns"])
    fact_rows = clean_workbook_sales(decoded_cells(files)).count()
    assert first["retail_cleaned"][0] == fact_rows
    assert first["retail_cleaned"][1] == pytest.approx(first["kpi_summary"][1], abs=0.01)

    audit = {}
    for r in spark.read.parquet(f"{scratch}/workbook_quality_audit").collect():
        audit.setdefault(r.source_path, {})[r.metric] = r.value
    assert set(audit) == {r.path for r in files.select("path").collect()}
    for counts in audit.values():
        assert len(counts) == 12
        assert counts["combined_rows"] - sum(counts[m] for m in REMOVALS) == counts["final_rows"]
        assert counts["rows_retail_data1"] + counts["rows_retail_data2"] == counts["combined_rows"]
    assert sum(c["final_rows"] for c in audit.values()) == fact_rows
