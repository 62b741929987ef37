"""Product analytics: ranks within category and city, sales spans and co-purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.numbers import money_sum
from saleslake.operators.common import as_double, attach_scalars, exact_sum, non_null, stored_once


def product_rank_in_category(fact: DataFrame) -> DataFrame:
    """Rank products by revenue within each category; ties share a rank.

    The window runs over one row per (category, product), so a category's
    partition is bounded by the catalog size, not by sales.
    """
    g = non_null(fact, "category", "product_id").groupBy("category", "product_id").agg(
        money_sum("revenue").alias("revenue"),
        as_double(exact_sum("quantity")).alias("units"),
        F.count(F.lit(1)).alias("transactions"),
    )
    w = Window.partitionBy("category").orderBy(F.desc("revenue"))
    return g.withColumn("rank", F.rank().over(w).cast("int"))


def top_products_per_city(fact: DataFrame, k: int = 5) -> DataFrame:
    """Products ranked within each city by revenue, keeping ranks up to ``k`` (ties may add rows)."""
    g = non_null(fact, "city", "product_id").groupBy("city", "product_id").agg(money_sum("revenue").alias("revenue"))
    w = Window.partitionBy("city").orderBy(F.desc("revenue"))
    return (
        g.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .orderBy("city", "rank", "product_id")
    )


def product_sales_span(fact: DataFrame) -> DataFrame:
    """First and last sale, calendar span, active days, units and revenue per product."""
    d = F.to_date("transaction_date")
    g = non_null(fact, "product_id").groupBy("product_id").agg(
        F.min("transaction_date").alias("first_sale"),
        F.max("transaction_date").alias("last_sale"),
        F.count_distinct(d).alias("active_days"),
        as_double(exact_sum("quantity")).alias("units"),
        money_sum("revenue").alias("revenue"),
    )
    span = (F.datediff(F.to_date("last_sale"), F.to_date("first_sale")) + 1).cast("int")
    return g.select("product_id", "first_sale", "last_sale", span.alias("span_days"), "active_days", "units", "revenue")


def product_copurchase_pairs(fact: DataFrame, min_support: int = 2, max_basket: int = 50) -> DataFrame:
    """Product pairs bought by the same customer on the same day, counted over baskets.

    Basket sizes are counted with a grouped aggregate first; baskets above
    ``max_basket`` (such as a walk-in account's day) are removed before the
    self-join, so every join key holds at most ``max_basket`` products and the
    pair expansion per basket is bounded.
    """
    items = stored_once(
        non_null(fact, "customer_id", "product_id")
        .select("customer_id", F.to_date("transaction_date").alias("_day"), "product_id")
        .distinct()
    )
    sizes = items.groupBy("customer_id", "_day").agg(F.count(F.lit(1)).alias("_size"))
    kept = sizes.where((F.col("_size") >= 2) & (F.col("_size") <= max_basket)).select("customer_id", "_day")
    basket_items = items.join(kept, ["customer_id", "_day"], "left_semi")
    a = basket_items.select("customer_id", "_day", F.col("product_id").alias("product_a"))
    b = basket_items.select("customer_id", "_day", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, ["customer_id", "_day"])
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") >= min_support)
    )
    total = kept.agg(F.count(F.lit(1)).alias("_total"))
    return attach_scalars(pairs, total).select(
        "product_a", "product_b", "baskets", (F.col("baskets") / F.col("_total")).alias("support")
    )


# Reference SQL (DuckDB) over a relation ``fact`` holding the cleaned fact.
PRODUCT_RANK_IN_CATEGORY_SQL = """
WITH g AS (SELECT category, product_id, CAST(sum(CAST(revenue AS DECIMAL(28,6))) AS DOUBLE) AS revenue,
                  CAST(sum(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS units, count(*) AS transactions
           FROM fact WHERE category IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank FROM g"""

TOP_PRODUCTS_PER_CITY_SQL = """
WITH g AS (SELECT city, product_id, CAST(sum(CAST(revenue AS DECIMAL(28,6))) AS DOUBLE) AS revenue
           FROM fact WHERE city IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY city ORDER BY revenue DESC) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 5 ORDER BY city, rank, product_id"""

PRODUCT_SALES_SPAN_SQL = """
SELECT product_id, min(transaction_date) AS first_sale, max(transaction_date) AS last_sale,
       CAST(CAST(max(transaction_date) AS DATE) - CAST(min(transaction_date) AS DATE) + 1 AS INTEGER) AS span_days,
       count(DISTINCT CAST(transaction_date AS DATE)) AS active_days,
       CAST(sum(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS units,
       CAST(sum(CAST(revenue AS DECIMAL(28,6))) AS DOUBLE) AS revenue
FROM fact WHERE product_id IS NOT NULL GROUP BY product_id"""

PRODUCT_COPURCHASE_PAIRS_SQL = """
WITH items AS (SELECT DISTINCT customer_id, CAST(transaction_date AS DATE) AS d, product_id FROM fact
               WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
b AS (SELECT customer_id, d FROM items GROUP BY 1, 2 HAVING count(*) BETWEEN 2 AND 50),
bi AS (SELECT i.* FROM items i SEMI JOIN b ON i.customer_id = b.customer_id AND i.d = b.d),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
      FROM bi x JOIN bi y ON x.customer_id = y.customer_id AND x.d = y.d AND x.product_id < y.product_id
      GROUP BY 1, 2)
SELECT product_a, product_b, baskets, baskets / (SELECT count(*) FROM b) AS support FROM p WHERE baskets >= 2"""
