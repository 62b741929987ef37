"""Spark results against the DuckDB statements of the same queries, on the shared tables."""

import os

import pytest

from saleslake import jobs
from saleslake.operators import customers, dashboard, kpi, products, trends
from saleslake.plans.fact import over_cleaned_fact
from tests.helpers import duck, row_set, rows_match

CASES = {
    "kpi_summary": (jobs.kpi_summary, kpi.KPI_SUMMARY_SQL),
    "kpi_revenue_by_category": (jobs.kpi_revenue_by_category, kpi.KPI_REVENUE_BY_CATEGORY_SQL),
    "kpi_revenue_by_city": (jobs.kpi_revenue_by_city, kpi.KPI_REVENUE_BY_CITY_SQL),
    "kpi_revenue_by_product": (jobs.kpi_revenue_by_product, kpi.KPI_REVENUE_BY_PRODUCT_SQL),
    "kpi_revenue_monthly": (jobs.kpi_revenue_monthly, kpi.KPI_REVENUE_MONTHLY_SQL),
    "kpi_revenue_by_payment": (jobs.kpi_revenue_by_payment, kpi.KPI_REVENUE_BY_PAYMENT_SQL),
    "kpi_revenue_by_channel": (jobs.kpi_revenue_by_channel, kpi.KPI_REVENUE_BY_CHANNEL_SQL),
    "kpi_city_category": (jobs.kpi_city_category, kpi.KPI_CITY_CATEGORY_SQL),
    "kpi_quarterly": (jobs.kpi_quarterly, kpi.KPI_QUARTERLY_SQL),
    "kpi_top_customers": (jobs.kpi_top_customers, kpi.KPI_TOP_CUSTOMERS_SQL),
    "top_products": (jobs.top_products, dashboard.TOP_PRODUCTS_SQL),
    "category_growth": (jobs.category_growth, dashboard.CATEGORY_GROWTH_SQL),
    "drill_through": (jobs.drill_through, dashboard.DRILL_THROUGH_TOP_PAIRS_SQL),
    "category_share_by_city": (jobs.category_share_by_city, trends.CATEGORY_SHARE_BY_CITY_SQL),
    "city_revenue_rolling_7day": (jobs.city_revenue_rolling_7day, trends.CITY_REVENUE_ROLLING_7DAY_SQL),
    "revenue_rollup_city_category": (jobs.revenue_rollup_city_category, trends.REVENUE_ROLLUP_CITY_CATEGORY_SQL),
    "weekday_revenue": (jobs.weekday_revenue, trends.WEEKDAY_REVENUE_SQL),
    "customer_rfm_scores": (jobs.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    "customer_cohort_retention": (jobs.customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL),
    "product_copurchase_pairs": (jobs.product_copurchase_pairs, products.PRODUCT_COPURCHASE_PAIRS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaned_fact_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = jobs.cleaned_fact(spark, data_dir)
    rel = duck(data_dir).sql(over_cleaned_fact("SELECT * FROM fact"))
    assert got.columns == rel.columns
    assert row_set(tuple(r) for r in got.collect()) == row_set(rel.fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    job, sql = CASES[name]
    got = job(spark, data_dir)
    rel = duck(data_dir).sql(over_cleaned_fact(sql))
    assert got.columns == rel.columns
    assert rows_match([tuple(r) for r in got.collect()], rel.fetchall())


def test_ordered_outputs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = jobs.kpi_revenue_by_city(spark, data_dir).collect()
    keys = [(-r.total_revenue, r.city) for r in rows]
    assert keys == sorted(keys)
    monthly = [(r.year, r.month) for r in jobs.kpi_revenue_monthly(spark, data_dir).collect()]
    assert monthly == sorted(monthly)
