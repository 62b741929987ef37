"""Customer analytics: profiles, RFM scores, repeat rates and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.numbers import MONEY_TYPE, money_sum
from saleslake.operators.common import as_double, attach_scalars, exact_sum, month_index, non_null, safe_ratio, stored_once
from saleslake.operators.ranking import count_greater_than, count_less_than


def customer_revenue_profile(fact: DataFrame) -> DataFrame:
    """One row per customer id over all name spellings."""
    n = F.count(F.lit(1))
    return non_null(fact, "customer_id").groupBy("customer_id").agg(
        n.alias("transactions"),
        money_sum("revenue").alias("revenue"),
        as_double(exact_sum("quantity")).alias("units"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
        (F.sum(F.col("discount").cast(MONEY_TYPE)).cast("double") / n).alias("avg_discount"),
    )


def customer_rfm(fact: DataFrame) -> DataFrame:
    """Recency (days to the day after the last sale of the fact), frequency and monetary per customer."""
    per = stored_once(
        fact.groupBy("customer_id").agg(
            F.max(F.to_date("transaction_date")).alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            money_sum("revenue").alias("monetary"),
        )
    )
    # sales without a customer count for the reference day only
    as_of = per.agg(F.date_add(F.max("_last"), 1).alias("_as_of"))
    return attach_scalars(non_null(per, "customer_id"), as_of).select(
        "customer_id",
        F.datediff("_as_of", "_last").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_rfm_scores(fact: DataFrame) -> DataFrame:
    """Scores 1-5: ``1 + floor(5 * a / N)`` where ``a`` counts customers strictly worse on that measure.

    The counts are exact global ranks computed range by range, never in a
    single task.
    """
    rfm = customer_rfm(fact)
    ranked = count_greater_than(rfm, "recency_days", "_a_r")
    ranked = count_less_than(ranked, "frequency", "_a_f")
    ranked = count_less_than(ranked, "monetary", "_a_m")
    total = rfm.agg(F.count(F.lit(1)).alias("_N"))
    ranked = attach_scalars(ranked, total)

    def score(a: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(a) / F.col("_N"))).cast("int")

    return ranked.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_a_r").alias("r_score"),
        score("_a_f").alias("f_score"),
        score("_a_m").alias("m_score"),
    )


def _customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with each customer's first month."""
    cm = non_null(fact, "customer_id").select("customer_id", month_index().alias("_mi")).distinct()
    # a customer's partition holds one row per month it bought in: bounded by the calendar
    return cm.withColumn("_first", F.min("_mi").over(Window.partitionBy("customer_id")))


def repeat_customer_rate_monthly(fact: DataFrame) -> DataFrame:
    """Share of each month's customers who had bought in an earlier month."""
    cm = _customer_months(fact)
    out = cm.groupBy("_mi").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("_mi") > F.col("_first")).alias("returning_customers"),
    )
    return out.select(
        F.floor(F.col("_mi") / 12).cast("int").alias("year"),
        (F.col("_mi") % 12 + 1).cast("int").alias("month"),
        "active_customers",
        "returning_customers",
        safe_ratio("returning_customers", "active_customers").alias("repeat_rate"),
    ).orderBy("year", "month")


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Of the customers first seen in a month, how many buy in each later month."""
    cm = _customer_months(fact)
    out = cm.groupBy("_first", (F.col("_mi") - F.col("_first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("_first"))
    return out.select(
        F.floor(F.col("_first") / 12).cast("int").alias("cohort_year"),
        (F.col("_first") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int"),
        "customers",
        size.alias("cohort_size"),
    ).withColumn("retention", safe_ratio("customers", "cohort_size")).orderBy("cohort_year", "cohort_month", "months_since")


def payment_mix_by_channel(fact: DataFrame) -> DataFrame:
    keys = ["purchase_location", "payment_method"]
    g = non_null(fact, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("transactions"), exact_sum("revenue").alias("_rev"))
    chan = F.sum("_rev").over(Window.partitionBy("purchase_location"))
    return (
        g.select(*keys, "transactions", as_double("_rev").alias("revenue"), as_double(chan).alias("_chan"))
        .withColumn("share", safe_ratio("revenue", "_chan"))
        .drop("_chan")
        .orderBy("purchase_location", F.desc("revenue"), "payment_method")
    )


# Reference SQL (DuckDB) over a relation ``fact`` holding the cleaned fact.
CUSTOMER_REVENUE_PROFILE_SQL = """
SELECT customer_id, count(*) AS transactions, CAST(sum(CAST(revenue AS DECIMAL(28,6))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS units, count(DISTINCT product_id) AS distinct_products,
       min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
       CAST(sum(CAST(discount AS DECIMAL(28,6))) AS DOUBLE) / count(*) AS avg_discount
FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id"""

CUSTOMER_RFM_SCORES_SQL = """
WITH ref_day AS (SELECT max(CAST(transaction_date AS DATE)) + 1 AS d FROM fact),
per AS (SELECT customer_id, CAST((SELECT d FROM ref_day) - max(CAST(transaction_date AS DATE)) AS INTEGER) AS recency_days,
               count(*) AS frequency, CAST(sum(CAST(revenue AS DECIMAL(28,6))) AS DOUBLE) AS monetary
        FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id),
n AS (SELECT count(*) AS n FROM per)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / (SELECT n FROM n)) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / (SELECT n FROM n)) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM per"""

REPEAT_CUSTOMER_RATE_MONTHLY_SQL = """
WITH cm AS (SELECT DISTINCT customer_id, year * 12 + month - 1 AS mi FROM fact WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, mi, min(mi) OVER (PARTITION BY customer_id) AS first_mi FROM cm)
SELECT CAST(mi // 12 AS INTEGER) AS year, CAST(mi % 12 + 1 AS INTEGER) AS month, count(*) AS active_customers,
       count(*) FILTER (WHERE mi > first_mi) AS returning_customers,
       (count(*) FILTER (WHERE mi > first_mi)) / count(*) AS repeat_rate
FROM f GROUP BY mi ORDER BY mi"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH cm AS (SELECT DISTINCT customer_id, year * 12 + month - 1 AS mi FROM fact WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, mi, min(mi) OVER (PARTITION BY customer_id) AS first_mi FROM cm),
g AS (SELECT first_mi, mi - first_mi AS months_since, count(*) AS customers FROM f GROUP BY 1, 2)
SELECT CAST(first_mi // 12 AS INTEGER) AS cohort_year, CAST(first_mi % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(months_since AS INTEGER) AS months_since, customers,
       max(customers) FILTER (WHERE months_since = 0) OVER (PARTITION BY first_mi) AS cohort_size,
       customers / max(customers) FILTER (WHERE months_since = 0) OVER (PARTITION BY first_mi) AS retention
FROM g"""

PAYMENT_MIX_BY_CHANNEL_SQL = """
WITH g AS (SELECT purchase_location, payment_method, count(*) AS transactions, sum(CAST(revenue AS DECIMAL(28,6))) AS rev
           FROM fact WHERE purchase_location IS NOT NULL AND payment_method IS NOT NULL GROUP BY 1, 2)
SELECT purchase_location, payment_method, transactions, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN sum(rev) OVER (PARTITION BY purchase_location) <> 0
            THEN CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY purchase_location) AS DOUBLE) END AS share
FROM g ORDER BY purchase_location, revenue DESC, payment_method"""
