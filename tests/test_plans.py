"""Physical plan shape of the main jobs."""

import os
import re

from saleslake import jobs
from saleslake.plans.fact import clean_transactions, load_inputs, winners_with_source


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan(spark, data_root):
    spark.catalog.clearCache()
    plan = _plan(clean_transactions(*load_inputs(spark, os.path.join(data_root, "sf0.01"))))
    assert plan.count("BroadcastHashJoin") + plan.count("SortMergeJoin") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters" in plan or "Filter" in plan


def test_the_duplicate_rule_sorts_sales_once_after_their_exchange(spark, data_root):
    feeds, dim = load_inputs(spark, os.path.join(data_root, "sf0.01"))
    for df in (clean_transactions(feeds, dim), winners_with_source(feeds)):
        steps = re.findall(r"(Sort|Exchange hashpartitioning\() ?\[?transaction_id", _plan(df))  # the last step comes first
        assert steps == ["Sort", "Exchange hashpartitioning("]


def test_top_customers_is_a_top_k(spark, data_root):
    df = jobs.kpi_top_customers(spark, os.path.join(data_root, "sf0.01"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in final


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.dimension_key_conflicts(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema" not in plan or "exported_at" not in plan
