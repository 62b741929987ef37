"""Models and graph jobs against brute-force versions and their stated laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from saleslake import jobs
from saleslake.operators.classify import holdout_accuracy
from saleslake.operators.customers import customer_rfm
from saleslake.operators.segments import FEATURES, kmeans, segment_features
from saleslake.operators.sketches import approx_revenue_quantiles_by_category, approx_unique_customers_monthly, heavy_hitter_products
from saleslake.sources.feeds import read_dimension


def test_classifier_holdout_accuracy(spark, data_root):
    for folder in ("sf0.01", "sf0.1"):
        row = holdout_accuracy(read_dimension(spark, os.path.join(data_root, folder))).first()
        assert row.rows > 0
        assert row.accuracy >= 0.9


def test_classifier_ignores_case(spark, data_root):
    from saleslake.operators.classify import labelled_products, predict

    dim = read_dimension(spark, os.path.join(data_root, "sf0.01"))
    names = spark.createDataFrame([("Steam Kettle X1",), ("STEAM KETTLE X1",), ("steam kettle x1",)], "product_name string")
    got = predict(names, labelled_products(dim)).collect()
    assert len({r.predicted_category for r in got}) == 1
    assert all(0.0 <= r.confidence <= 1.0 for r in got)


def test_kmeans_reaches_a_fixed_point(spark, data_root):
    fact = jobs.cleaned_fact(spark, os.path.join(data_root, "sf0.01"))
    feats = segment_features(customer_rfm(fact)).checkpoint(eager=True)
    seg = kmeans(feats, 4)
    rows = feats.join(seg, "customer_id").collect()
    segments = sorted({r.segment for r in rows})
    assert segments == [0, 1, 2, 3]
    centers = {}
    for s in segments:
        pts = [[r[f] for f in FEATURES] for r in rows if r.segment == s]
        centers[s] = [sum(p[j] for p in pts) / len(pts) for j in range(3)]
    for r in rows:
        d = {s: sum((r[f] - c[j]) ** 2 for j, f in enumerate(FEATURES)) for s, c in centers.items()}
        assert d[r.segment] <= min(d.values()) + 1e-9


@pytest.mark.parametrize("customers,segments", [([], 0), ([1.0], 1), ([1.0, 5.0], 2), ([2.0] * 4, 1), ([1.0, 1.0, 2.0, 3.0, 9.0], 4)])
def test_kmeans_ends_for_few_customers(spark, customers, segments):
    rows = [(i, v, v, 0.0) for i, v in enumerate(customers)]
    got = kmeans(spark.createDataFrame(rows, "customer_id long, _f0 double, _f1 double, _f2 double"), 4).collect()
    assert len(got) == len(rows) and len({r.segment for r in got}) == segments


def test_sketch_error_bounds(spark, data_root):
    fact = jobs.cleaned_fact(spark, os.path.join(data_root, "sf0.01")).cache()
    exact = {(r.year, r.month): r.n for r in fact.groupBy("year", "month").agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in approx_unique_customers_monthly(fact).collect():
        n = exact[(r.year, r.month)]
        assert r.est_customers == n if n < 100 else abs(r.est_customers - n) <= 0.05 * n
    revs = {}
    for r in fact.where("category IS NOT NULL").select("category", "revenue").collect():
        revs.setdefault(r.category, []).append(r.revenue)
    for r in approx_revenue_quantiles_by_category(fact).collect():
        vals = sorted(revs[r.category])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * len(vals) <= q * len(vals) <= hi + 0.01 * len(vals)
    units = {}
    for r in fact.where("product_id IS NOT NULL").select("product_id", "quantity").collect():
        units[r.product_id] = units.get(r.product_id, 0.0) + r.quantity
    total = sum(units.values())
    got = {r.product_id: r.est_units for r in heavy_hitter_products(fact).collect()}
    for pid, u in units.items():
        if u >= 0.01 * total:
            assert pid in got and math.isclose(got[pid], u, abs_tol=0.001 * total)
        if u < 0.009 * total:
            assert pid not in got
    fact.unpersist()


def test_sample_is_repeatable(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    a = sorted(tuple(r) for r in jobs.sampled_revenue_by_city(spark, data_dir).collect())
    b = sorted(tuple(r) for r in jobs.sampled_revenue_by_city(spark, data_dir).collect())
    assert a == b and len(a) > 0
