"""Laws of the cleaning job on the tables with nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from saleslake.functions.numbers import money_total
from saleslake.operators.dedup import dedup_by_priority
from saleslake.operators.enrich import lookup_dimension
from saleslake.operators.kpi import kpi_revenue_by_city, kpi_summary
from saleslake.plans.fact import clean_transactions, quality_audit
from saleslake.sources.feeds import read_dimension, read_feeds, union_sources


@pytest.fixture(scope="module")
def odd(spark, data_root):
    d = os.path.join(data_root, "odd")
    feeds, dim = read_feeds(spark, d), read_dimension(spark, d)
    return feeds, dim, clean_transactions(feeds, dim).cache()


def test_invariant_to_partitioning_and_order(odd):
    feeds, dim, fact = odd
    shuffled = {k: v.repartition(7).orderBy(F.rand(3)) for k, v in feeds.items()}
    again = clean_transactions(shuffled, dim.repartition(3))
    assert again.exceptAll(fact).count() == 0 and fact.exceptAll(again).count() == 0


def test_dedup_is_idempotent(odd):
    feeds, _, _ = odd
    once = dedup_by_priority(union_sources(feeds))
    twice = dedup_by_priority(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_lookup_never_multiplies_rows(odd, spark):
    feeds, dim, _ = odd
    rows = union_sources(feeds)
    doubled = dim.unionByName(dim.withColumn("_ord", F.col("_ord") + 1000000))
    assert lookup_dimension(rows, doubled).count() == rows.count()


def test_audit_law_and_bounds(odd):
    feeds, dim, fact = odd
    audit = {r.metric: r.value for r in quality_audit(feeds, dim).collect()}
    removed = sum(audit[m] for m in (
        "exact_duplicates_removed", "key_duplicates_removed", "failed_payments_removed",
        "invalid_dates_removed", "prices_irrecoverable_removed", "invalid_quantities_removed"))
    assert audit["combined_rows"] - removed == audit["final_rows"] == fact.count()
    bad = fact.where(
        (F.col("discount") < 0) | (F.col("discount") > 1) | F.col("transaction_date").isNull()
        | F.col("price").isNull() | F.col("quantity").isNull() | (F.col("quantity") <= 0)
    )
    assert bad.count() == 0


def test_grouped_plus_null_revenue_is_total(odd):
    _, _, fact = odd
    total = kpi_summary(fact).first().total_revenue
    by_city = sum(r.total_revenue for r in kpi_revenue_by_city(fact).collect())
    null_city = fact.where(F.col("city").isNull()).agg(money_total("revenue")).first()[0]
    assert abs(by_city + null_city - total) < 0.01


def test_audit_by_source_adds_up(odd):
    from saleslake.plans.fact import quality_audit_by_source

    feeds, dim, _ = odd
    audit = {r.metric: r.value for r in quality_audit(feeds, dim).collect()}
    per = {}
    for r in quality_audit_by_source(feeds, dim).collect():
        per[r.metric] = per.get(r.metric, 0) + r.value
    assert per.pop("input_rows") == audit["combined_rows"]
    for metric, value in per.items():
        assert value == audit[metric], metric
