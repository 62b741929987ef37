"""Corrections of monthly revenue, one at a time."""

import os
from datetime import datetime

import pytest

from saleslake import jobs
from saleslake.plans.fact import clean_transactions
from saleslake.plans.restatement import corrected_sales, merge_cross_system_sales, revenue_restatement


def test_each_correction_counts_on_top_of_the_last(spark):
    schema = ("transaction_id bigint, product_id bigint, price double, quantity double, transaction_date string, "
              "payment_status string, exported_at timestamp_ntz")
    # made-up sales: a failed first try, a spelling of success, a day-first date and a sale recorded twice
    till = [(1, 1, 10.0, 1.0, "2024-01-02", "failed", datetime(2024, 1, 3)),
            (1, 1, 10.0, 1.0, "2024-01-02", "Successful", datetime(2024, 1, 4)),
            (2, 1, 20.0, 1.0, "2024-01-02", " success", datetime(2024, 1, 4)),
            (4, 1, 80.0, 1.0, "2024-01-05", "successful", datetime(2024, 1, 20))]
    web = [(3, 1, 40.0, 1.0, "05/01/2024", "successful", datetime(2024, 1, 20)),
           (4, 1, 80.0, 1.0, "05/01/2024", "successful", datetime(2024, 1, 21))]
    feeds = {"till": spark.createDataFrame(till, schema), "web": spark.createDataFrame(web, schema)}
    dim = spark.createDataFrame([], "_ord bigint, product_id bigint, product_name string, category string, price double")
    corrected = corrected_sales(feeds, dim)
    merged = merge_cross_system_sales(corrected.drop("first_reading"))
    got = {(r.stage, r.month): (r.records, r.revenue) for r in revenue_restatement(clean_transactions(feeds, dim), corrected, merged).collect()}
    assert got == {
        ("reported", 1): (1, 80.0), ("reported", 5): (2, 120.0),
        ("payment_status", 1): (3, 110.0), ("payment_status", 5): (2, 120.0),
        ("date_order", 1): (5, 230.0), ("date_order", 5): (0, 0.0),
        ("recorded_twice", 1): (4, 150.0), ("recorded_twice", 5): (0, 0.0),
    }


def test_totals_agree_between_steps(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = jobs.revenue_restatement(spark, data_dir).collect()
    reported = {(r.year, r.month): r.revenue for r in rows if r.stage == "reported" and r.records}
    assert reported == pytest.approx({(r.year, r.month): r.total_revenue for r in jobs.kpi_revenue_monthly(spark, data_dir).collect()})
    total = {s: (sum(r.records for r in rows if r.stage == s), sum(r.revenue for r in rows if r.stage == s))
             for s in {r.stage for r in rows}}
    assert total["payment_status"] == pytest.approx(total["date_order"])
    assert 0 < total["recorded_twice"][0] < total["date_order"][0]
