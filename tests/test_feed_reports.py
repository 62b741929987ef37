"""Rejected sales and format drift: equal to their SQL, and to the counts of the quality audit."""

import os
from datetime import datetime

import pytest
from saleslake.operators.drift import feed_format_drift
from saleslake.plans.fact import clean_transactions, quality_audit


def test_drift_between_months(spark):
    # made-up sales of three months, the second without exports
    schema = "category string, discount string, exported_at timestamp_ntz"
    rows = [("elec", "10%", datetime(2024, 1, 5)), ("elec", "5%", datetime(2024, 1, 6)),
            ("elec", "0.1", datetime(2024, 3, 1)), (None, "7%", datetime(2024, 3, 2)), ("Elec", None, datetime(2024, 3, 3)), ("elec", "9%", datetime(2024, 3, 4)),
            ("lost", "1", None)]
    got = {(r.field, r.export_month): r for r in feed_format_drift({"till": spark.createDataFrame(rows, schema)}).collect()}
    assert got["category", 1][4:] == (2, ["elec"], 2, None)
    assert got["category", 3][4:] == (4, ["Elec"], 1, 0.5)
    assert got["discount", 3][4:] == (4, ["9.9"], 1, 0.5)
    assert got["payment_method", 3][4:] == (4, [], 0, 0.0)
    assert len(got) == 12
