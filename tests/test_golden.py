"""The cleaning job and its KPIs on the hand-derived golden fixture."""

import pytest

from saleslake.operators import kpi
from saleslake.plans.fact import clean_transactions, quality_audit, quality_audit_by_source
from tests.fixtures import EXPECTED_AUDIT, EXPECTED_CLEANED, golden_inputs


@pytest.fixture(scope="module")
def golden(spark):
    feeds, dim = golden_inputs(spark)
    return feeds, dim, clean_transactions(feeds, dim).cache()


def test_cleaned_rows(golden):
    _, _, fact = golden
    got = sorted(
        (
            r.transaction_id, r.product_name, r.category, r.purchase_location, r.city,
            r.transaction_date.strftime("%Y-%m-%d %H:%M:%S"), r.price, r.payment_method, r.discount,
            r.email, r.phone, round(r.revenue, 9),
        )
        for r in fact.collect()
    )
    want = sorted(EXPECTED_CLEANED, key=lambda t: tuple((x is None, x) for x in t))
    got = sorted(got, key=lambda t: tuple((x is None, x) for x in t))
    assert got == want


def test_fact_columns(golden):
    _, _, fact = golden
    assert fact.columns[:16] == [
        "transaction_id", "customer_id", "customer_name", "product_id", "price", "product_name", "category",
        "purchase_location", "city", "transaction_date", "quantity", "payment_method", "discount", "email",
        "phone", "payment_status",
    ]
    assert fact.columns[16:] == ["exported_at", "store_code", "revenue", "year", "month", "month_name", "quarter"]


def test_audit_counts(golden):
    feeds, dim, _ = golden
    got = {r.metric: r.value for r in quality_audit(feeds, dim).collect()}
    assert got == EXPECTED_AUDIT
    assert [r.metric for r in quality_audit(feeds, dim).collect()] == list(EXPECTED_AUDIT)


def test_audit_by_source_adds_up(golden):
    feeds, dim, _ = golden
    rows = quality_audit_by_source(feeds, dim).collect()
    total = {}
    for r in rows:
        total[r.metric] = total.get(r.metric, 0) + r.value
    assert total["input_rows"] == EXPECTED_AUDIT["combined_rows"]
    for m in ("exact_duplicates_removed", "key_duplicates_removed", "final_rows", "prices_imputed"):
        assert total[m] == EXPECTED_AUDIT[m]


def test_kpis(golden):
    _, _, fact = golden
    s = kpi.kpi_summary(fact).first()
    assert tuple(s) == (2490.0, 6, 3, 415.0, 26.67)
    assert [tuple(r) for r in kpi.kpi_revenue_by_category(fact).collect()] == [
        ("Electronics", 1800.0), ("Furniture", 500.0), ("Unknown", 100.0), ("Clothing", 90.0)
    ]
    assert [tuple(r) for r in kpi.kpi_revenue_by_city(fact).collect()] == [
        ("Mumbai", 1800.0), ("New-Delhi", 590.0), ("Pune", 0.0)
    ]
    assert [tuple(r) for r in kpi.kpi_revenue_by_product(fact).collect()] == [
        (101, "Laptop", "Electronics", 1800.0), (103, "Sofa", "Furniture", 500.0),
        (999, "4K Cable", "Unknown", 100.0), (102, "T-Shirt", "Clothing", 90.0),
    ]
    assert [tuple(r) for r in kpi.kpi_revenue_monthly(fact).collect()] == [
        (2024, 1, "January", 1800.0), (2024, 3, "March", 90.0), (2024, 4, "April", 600.0), (2025, 1, "January", 0.0)
    ]
    assert [tuple(r) for r in kpi.kpi_revenue_by_payment(fact).collect()] == [
        ("UPI", 1800.0), ("Card", 500.0), ("Net Banking", 100.0), ("NetBanking", 90.0), ("Cash", 0.0)
    ]
    assert [tuple(r) for r in kpi.kpi_revenue_by_channel(fact).collect()] == [("Offline", 90.0), ("Online", 2400.0)]
    assert [tuple(r) for r in kpi.kpi_city_category(fact).collect()] == [
        ("Mumbai", "Electronics", 1, 1800.0), ("New-Delhi", "Clothing", 2, 90.0), ("New-Delhi", "Furniture", 1, 500.0)
    ]
    q = [tuple(r) for r in kpi.kpi_quarterly(fact).collect()]
    assert [x[:5] for x in q] == [(2024, 1, 3, 1890.0, 2), (2024, 2, 2, 600.0, 2), (2025, 1, 1, 0.0, 1)]
    assert [round(x[5], 12) for x in q] == [0.2, 0.0, 1.0]
    assert [tuple(r) for r in kpi.kpi_top_customers(fact).collect()] == [
        (1, "Ann", 1800.0), (2, "Raj", 590.0), (3, "Kim", 100.0)
    ]


def test_empty_input(spark):
    feeds, dim = golden_inputs(spark)
    empty = {k: v.limit(0) for k, v in feeds.items()}
    fact = clean_transactions(empty, dim)
    assert fact.count() == 0
    assert tuple(kpi.kpi_summary(fact).first()) == (0.0, 0, 0, None, None)
    assert kpi.kpi_revenue_by_category(fact).count() == 0


def test_jobs_take_slicers_and_a_drill_through_selection(spark, data_root):
    import os

    from saleslake import jobs

    folder = os.path.join(data_root, "sf0.001")
    wanted = {"start": "2024-02-01", "end": "2024-08-01", "categories": ["Clothing"]}
    rows = jobs.slice_fact(spark, folder, **wanted).collect()
    assert rows and all(r.category == "Clothing" and 2 <= r.month <= 7 and r.year == 2024 for r in rows)
    assert [r.category for r in jobs.sliced_revenue_by_category(spark, folder, **wanted).collect()] == ["Clothing"]
    behind = jobs.drill_through(spark, folder, ["category", "year", "month"], [("Clothing", 2024, m) for m in range(2, 8)])
    assert behind.count() == len(rows) == jobs.sliced_kpi_summary(spark, folder, **wanted).first().total_transactions
