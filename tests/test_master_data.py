"""Customer master, missing product rows, merged sales and month-end closes."""

import os

import pytest
from pyspark.sql import functions as F
from saleslake.operators.kpi import kpi_revenue_monthly
from saleslake.plans.fact import clean_transactions, load_inputs
from saleslake.plans.restatement import revenue_by_month_close


def test_closes_equal_cleaning_only_what_was_exported_by_then(spark, data_root):
    feeds, dim = load_inputs(spark, os.path.join(data_root, "odd"))
    got = {}
    for r in revenue_by_month_close(feeds, dim).collect():
        got.setdefault((r.close_year, r.close_month), {})[r.year, r.month] = r.revenue
    closes = sorted(got)
    assert len(closes) > 2
    for year, month in (closes[0], closes[len(closes) // 2], closes[-1]):
        end = F.make_date(F.lit(year + month // 12), F.lit(month % 12 + 1), F.lit(1))
        known = {name: feed.where(F.col("exported_at") < end) for name, feed in feeds.items()}
        want = {(r.year, r.month): r.total_revenue for r in kpi_revenue_monthly(clean_transactions(known, dim)).collect()}
        assert got[year, month] == pytest.approx(want)
