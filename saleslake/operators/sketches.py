"""Approximate aggregates for very large histories, and sample-based estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.operators.common import attach_scalars, exact_sum, non_null, stored_once


def approx_unique_customers_monthly(fact: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct customers per month from a HyperLogLog++ sketch.

    Sketches merge map-side, so cost does not grow with repeat buyers. Months
    whose estimate is under ``exact_below`` are recounted exactly over their
    own rows only, so small counts are exact and big ones stay cheap.
    """
    rows = fact.select("year", "month", "customer_id")
    est = rows.groupBy("year", "month").agg(F.approx_count_distinct("customer_id", rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select("year", "month")
    exact = (
        rows.join(small, ["year", "month"], "left_semi")
        .groupBy("year", "month")
        .agg(F.count_distinct("customer_id").alias("_exact"))
    )
    return (
        est.join(exact, ["year", "month"], "left")
        .select("year", "month", F.coalesce("_exact", "_est").cast("bigint").alias("est_customers"))
        .orderBy("year", "month")
    )


def approx_revenue_quantiles_by_category(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of record revenue per category (rank error about 1/accuracy)."""
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    g = non_null(fact, "category").groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_hitter_products(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products selling at least ``share`` of all units.

    Units per product are summed with map-side partial aggregation, so each
    task ships one partial sum per product it saw; the threshold is then
    applied against the grand total.
    """
    rows = non_null(fact, "product_id")
    per = stored_once(rows.groupBy("product_id").agg(exact_sum("quantity").alias("_u")))
    total = per.agg(F.sum("_u").alias("_all_units"))
    return (
        attach_scalars(per, total)
        .where(F.col("_u") >= F.col("_all_units") * F.lit(share))
        .select("product_id", F.col("_u").cast("double").alias("est_units"))
    )


def sampled_revenue_by_city(fact: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Revenue per city estimated from a Bernoulli sample of records.

    Membership is a hash of the seed and the whole record, so the same seed
    and input give the same sample whatever the partitioning or task retries.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in fact.columns])
    u = (F.abs(h % F.lit(1 << 30))).cast("double") / F.lit(float(1 << 30))
    sample = non_null(fact, "city").where(u < F.lit(fraction))
    return sample.groupBy("city").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (exact_sum("revenue").cast("double") / F.lit(fraction)).alias("est_revenue"),
    )


# Reference SQL (DuckDB, over the cleaning stage expressions): the exact heavy hitters.
APPROX_TOP_PRODUCTS_BY_UNITS_SQL = """
WITH u AS (SELECT product_id, sum(CAST(quantity AS DECIMAL(28,6))) AS units FROM fact
           WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, CAST(units AS DOUBLE) AS est_units FROM u WHERE units >= 0.01 * (SELECT sum(units) FROM u)"""
