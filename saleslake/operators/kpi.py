"""The reporting KPIs over the cleaned fact.

Each grouped KPI leaves out rows with NULL in a grouping key, sums revenue as
a fixed-point decimal (so totals do not depend on partitioning) and is
ordered as the report shows it; revenue sorts break ties by the keys. Every
KPI is a partial aggregate, one exchange and a final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.numbers import MONEY_TYPE, money_sum, round_half_even
from saleslake.operators.common import non_null

REV = "total_revenue"


def _revenue_by(fact: DataFrame, keys: list[str], order: str = "revenue") -> DataFrame:
    out = non_null(fact, *keys).groupBy(*keys).agg(money_sum("revenue").alias(REV))
    if order == "revenue":
        return out.orderBy(F.desc(REV), *[F.asc(k) for k in keys])
    return out.orderBy(*keys)


def kpi_summary(fact: DataFrame) -> DataFrame:
    """One row: total revenue, rows, distinct customers, mean revenue per row, mean discount in percent.

    The three money and percent figures are rounded to 2 places, halves to
    even. An empty fact gives ``(0.0, 0, 0, NULL, NULL)``.
    """
    n = F.count(F.lit(1))
    rev = F.sum(F.col("revenue").cast(MONEY_TYPE))
    disc = F.sum(F.col("discount").cast(MONEY_TYPE))
    agg = fact.agg(
        rev.alias("_rev"),
        n.alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        disc.alias("_disc"),
    )
    return agg.select(
        round_half_even(F.coalesce(F.col("_rev").cast("double"), F.lit(0.0))).alias("total_revenue"),
        F.col("total_transactions").cast("bigint"),
        F.col("unique_customers").cast("bigint"),
        round_half_even(F.col("_rev").cast("double") / F.col("total_transactions")).alias("avg_order_value"),
        round_half_even(F.col("_disc").cast("double") / F.col("total_transactions") * F.lit(100.0)).alias("avg_discount_pct"),
    )


def kpi_revenue_by_category(fact: DataFrame) -> DataFrame:
    return _revenue_by(fact, ["category"])


def kpi_revenue_by_city(fact: DataFrame) -> DataFrame:
    return _revenue_by(fact, ["city"])


def kpi_revenue_by_product(fact: DataFrame) -> DataFrame:
    """One row per product as recorded: a product under two names or categories gets two rows."""
    return _revenue_by(fact, ["product_id", "product_name", "category"])


def kpi_revenue_monthly(fact: DataFrame) -> DataFrame:
    """Calendar-ordered monthly revenue; months without sales are absent."""
    return _revenue_by(fact, ["year", "month", "month_name"], order="keys")


def kpi_revenue_by_payment(fact: DataFrame) -> DataFrame:
    return _revenue_by(fact, ["payment_method"])


def kpi_revenue_by_channel(fact: DataFrame) -> DataFrame:
    return _revenue_by(fact, ["purchase_location"], order="keys")


def kpi_city_category(fact: DataFrame) -> DataFrame:
    """Long-form city by category matrix: rows with a transaction id, and revenue."""
    keys = ["city", "category"]
    return (
        non_null(fact, *keys)
        .groupBy(*keys)
        .agg(F.count("transaction_id").alias("transactions"), money_sum("revenue").alias("revenue"))
        .orderBy(*keys)
    )


def kpi_top_customers(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` (customer_id, customer_name) groups with the highest revenue (a top-k, not a full sort)."""
    keys = ["customer_id", "customer_name"]
    return (
        non_null(fact, *keys)
        .groupBy(*keys)
        .agg(money_sum("revenue").alias(REV))
        .orderBy(F.desc(REV), *keys)
        .limit(n)
    )


def kpi_quarterly(fact: DataFrame) -> DataFrame:
    """Per calendar quarter: rows with an id, revenue, distinct customers, mean discount (a fraction)."""
    disc = F.sum(F.col("discount").cast("decimal(20,18)")).cast("double") / F.count(F.lit(1))
    return (
        non_null(fact, "year", "quarter")
        .groupBy("year", "quarter")
        .agg(
            F.count("transaction_id").alias("transactions"),
            money_sum("revenue").alias("revenue"),
            F.count_distinct("customer_id").alias("unique_customers"),
            disc.alias("avg_discount"),
        )
        .orderBy("year", "quarter")
    )


ALL_KPIS = {
    "kpi_summary": kpi_summary,
    "kpi_revenue_by_category": kpi_revenue_by_category,
    "kpi_revenue_by_city": kpi_revenue_by_city,
    "kpi_revenue_by_product": kpi_revenue_by_product,
    "kpi_revenue_monthly": kpi_revenue_monthly,
    "kpi_revenue_by_payment": kpi_revenue_by_payment,
    "kpi_revenue_by_channel": kpi_revenue_by_channel,
    "kpi_city_category": kpi_city_category,
    "kpi_quarterly": kpi_quarterly,
    "kpi_top_customers": kpi_top_customers,
}


# Reference SQL (DuckDB) of each KPI over a relation ``fact`` holding the cleaned
# fact; the tests compare the Spark results with these.
_MONEY = "CAST(sum(CAST({c} AS DECIMAL(28,6))) AS DOUBLE)"
_REV = _MONEY.format(c="revenue")

KPI_SUMMARY_SQL = f"""
SELECT round_even(coalesce({_REV}, 0.0) * 100, 0) / 100 AS total_revenue,
       count(*) AS total_transactions,
       count(DISTINCT customer_id) AS unique_customers,
       round_even({_REV} / count(*) * 100, 0) / 100 AS avg_order_value,
       round_even({_MONEY.format(c='discount')} / count(*) * 100.0 * 100, 0) / 100 AS avg_discount_pct
FROM fact"""


def _grouped_sql(keys: str, order: str) -> str:
    nn = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    return f"SELECT {keys}, {_REV} AS total_revenue FROM fact WHERE {nn} GROUP BY {keys} ORDER BY {order}"


KPI_REVENUE_BY_CATEGORY_SQL = _grouped_sql("category", "total_revenue DESC, category")
KPI_REVENUE_BY_CITY_SQL = _grouped_sql("city", "total_revenue DESC, city")
KPI_REVENUE_BY_PRODUCT_SQL = _grouped_sql(
    "product_id, product_name, category", "total_revenue DESC, product_id, product_name, category"
)
KPI_REVENUE_MONTHLY_SQL = _grouped_sql("year, month, month_name", "year, month")
KPI_REVENUE_BY_PAYMENT_SQL = _grouped_sql("payment_method", "total_revenue DESC, payment_method")
KPI_REVENUE_BY_CHANNEL_SQL = _grouped_sql("purchase_location", "purchase_location")
KPI_CITY_CATEGORY_SQL = f"""
SELECT city, category, count(transaction_id) AS transactions, {_REV} AS revenue
FROM fact WHERE city IS NOT NULL AND category IS NOT NULL
GROUP BY city, category ORDER BY city, category"""
KPI_QUARTERLY_SQL = f"""
SELECT year, quarter, count(transaction_id) AS transactions, {_REV} AS revenue,
       count(DISTINCT customer_id) AS unique_customers,
       {_MONEY.format(c='discount')} / count(*) AS avg_discount
FROM fact WHERE year IS NOT NULL AND quarter IS NOT NULL
GROUP BY year, quarter ORDER BY year, quarter"""
KPI_TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, {_REV} AS total_revenue
FROM fact WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
GROUP BY customer_id, customer_name
ORDER BY total_revenue DESC, customer_id, customer_name LIMIT 20"""
