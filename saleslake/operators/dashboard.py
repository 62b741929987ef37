"""Dashboard interactions: slicers, product ranking, trends and drill-through."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.numbers import money_sum
from saleslake.operators.common import growth_over_previous, non_null
from saleslake.operators.kpi import kpi_city_category, kpi_revenue_by_category, kpi_revenue_by_product, kpi_summary


def _as_datetime(v) -> datetime:
    if isinstance(v, str):
        return datetime.fromisoformat(v)
    return v if isinstance(v, datetime) else datetime(v.year, v.month, v.day)


def _ts_literal(v):
    return F.lit(_as_datetime(v)).cast("timestamp_ntz")


def _quarter_number(v) -> int:
    v = _as_datetime(v)
    return v.year * 4 + (v.month + 2) // 3


def slice_fact(
    fact: DataFrame,
    start=None,
    end=None,
    cities=None,
    categories=None,
    payment_methods=None,
) -> DataFrame:
    """Apply the slicers: a half-open date range and value sets, combined with AND.

    An omitted slicer selects everything; values match exactly and NULL never
    matches a given set. The predicates are plain column filters, so they push
    down to the scan of a stored fact; those on year and quarter leave out whole folders of it.
    """
    cond = F.lit(True)
    quarter = F.col("year") * 4 + F.col("quarter") if {"year", "quarter"} <= set(fact.columns) else None
    if start is not None:
        cond = cond & (F.col("transaction_date") >= _ts_literal(start))
        if quarter is not None:
            cond = cond & (quarter >= _quarter_number(start))
    if end is not None:
        cond = cond & (F.col("transaction_date") < _ts_literal(end))
        if quarter is not None:
            cond = cond & (quarter <= _quarter_number(end))
    for col, values in (("city", cities), ("category", categories), ("payment_method", payment_methods)):
        if values is not None:
            cond = cond & F.col(col).isin(list(values))
    return fact.where(cond)


def sliced_kpi_summary(fact: DataFrame, **slicers) -> DataFrame:
    return kpi_summary(slice_fact(fact, **slicers))


def sliced_revenue_by_category(fact: DataFrame, **slicers) -> DataFrame:
    return kpi_revenue_by_category(slice_fact(fact, **slicers))


def top_products(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products of the product report, with their rank."""
    keys = ["product_id", "product_name", "category"]
    top = kpi_revenue_by_product(fact).orderBy(F.desc("total_revenue"), *keys).limit(n)
    # at most n rows here, so ranking them in one window is bounded
    w = Window.orderBy(F.desc("total_revenue"), *keys)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *keys, "total_revenue").orderBy("rank")


def category_growth(fact: DataFrame) -> DataFrame:
    """Monthly revenue per category with growth over the previous calendar month."""
    monthly = non_null(fact, "category").groupBy("category", "year", "month").agg(money_sum("revenue").alias("revenue"))
    return growth_over_previous(monthly, ["category"]).select(
        "category", "year", "month", "revenue", "prev_revenue", "growth"
    )


def revenue_by_city_channel(fact: DataFrame) -> DataFrame:
    keys = ["city", "purchase_location"]
    return (
        non_null(fact, *keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("transactions"), money_sum("revenue").alias("total_revenue"))
        .orderBy(*keys)
    )


def drill_through(fact: DataFrame, selection: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the fact whose key values equal some selected tuple; NULL matches nothing.

    A left-semi join never repeats a fact row, however often a tuple is
    selected. The selection is broadcast only when it is small enough for
    Spark's measured broadcast threshold.
    """
    sel = selection.select(*keys).dropDuplicates()
    cond = None
    for k in keys:
        c = fact[k] == sel[k]
        cond = c if cond is None else cond & c
    return fact.join(sel, cond, "left_semi")


def drill_through_values(fact: DataFrame, keys: list[str], values: list[tuple]) -> DataFrame:
    """Drill-through for a selection given as Python tuples (for instance from a report)."""
    spark = fact.sparkSession
    schema = fact.select(*keys).schema
    sel = spark.createDataFrame(values, schema)
    return drill_through(fact, sel, keys)


def top_city_category_selection(fact: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` city and category pairs with the highest revenue, as a drill-through selection."""
    return kpi_city_category(fact).orderBy(F.desc("revenue"), "city", "category").limit(n).select("city", "category")


# Reference SQL (DuckDB) over a relation ``fact`` holding the cleaned fact.
_REV = "CAST(sum(CAST(revenue AS DECIMAL(28,6))) AS DOUBLE)"

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id, product_name, category) AS INTEGER) AS rank,
       product_id, product_name, category, total_revenue
FROM (SELECT product_id, product_name, category, {_REV} AS total_revenue FROM fact
      WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
      GROUP BY product_id, product_name, category)
ORDER BY rank LIMIT 10"""

CATEGORY_GROWTH_SQL = f"""
WITH m AS (SELECT category, year, month, {_REV} AS revenue FROM fact WHERE category IS NOT NULL
           GROUP BY category, year, month)
SELECT m.category, m.year, m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN (m.revenue - p.revenue) / p.revenue END AS growth
FROM m LEFT JOIN m p ON p.category = m.category AND p.year * 12 + p.month = m.year * 12 + m.month - 1"""

REVENUE_BY_CITY_CHANNEL_SQL = f"""
SELECT city, purchase_location, count(*) AS transactions, {_REV} AS total_revenue
FROM fact WHERE city IS NOT NULL AND purchase_location IS NOT NULL
GROUP BY city, purchase_location ORDER BY city, purchase_location"""

DRILL_THROUGH_TOP_PAIRS_SQL = f"""
WITH top AS (SELECT city, category FROM fact WHERE city IS NOT NULL AND category IS NOT NULL
             GROUP BY city, category ORDER BY {_REV} DESC, city, category LIMIT 3)
SELECT f.* FROM fact f SEMI JOIN top t ON f.city = t.city AND f.category = t.category"""
