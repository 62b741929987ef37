"""Time-series views of revenue: per month, day and weekday.

Per-series windows (a city's days, a year's days) are bounded by the
calendar, never by the number of sales, because the fact is aggregated to one
row per day or month before any window runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.numbers import money_sum
from saleslake.operators.common import as_double, exact_sum, growth_over_previous, non_null, safe_ratio


def revenue_by_city_month(fact: DataFrame) -> DataFrame:
    return (
        non_null(fact, "city")
        .groupBy("city", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            money_sum("revenue").alias("revenue"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .orderBy("city", "year", "month")
    )


def category_share_by_city(fact: DataFrame) -> DataFrame:
    """Each category's share of its city's revenue (rows with both keys only)."""
    grouped = non_null(fact, "city", "category").groupBy("city", "category").agg(exact_sum("revenue").alias("_rev"))
    city_rev = F.sum("_rev").over(Window.partitionBy("city"))
    return (
        grouped.select(
            "city",
            "category",
            as_double("_rev").alias("revenue"),
            as_double(city_rev).alias("city_revenue"),
        )
        .withColumn("share", safe_ratio("revenue", "city_revenue"))
        .orderBy("city", F.desc("share"), "category")
    )


def city_growth_month_over_month(fact: DataFrame) -> DataFrame:
    monthly = non_null(fact, "city").groupBy("city", "year", "month").agg(money_sum("revenue").alias("revenue"))
    return growth_over_previous(monthly, ["city"]).select("city", "year", "month", "revenue", "prev_revenue", "growth")


def revenue_year_over_year(fact: DataFrame) -> DataFrame:
    """Monthly revenue against the same month a year earlier (a join of two small monthly tables)."""
    monthly = fact.groupBy("year", "month").agg(money_sum("revenue").alias("revenue"))
    prev = monthly.select((F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("prev_year_revenue"))
    return (
        monthly.join(prev, ["year", "month"], "left")
        .withColumn("yoy_growth", safe_ratio(F.col("revenue") - F.col("prev_year_revenue"), F.col("prev_year_revenue")))
        .select("year", "month", "revenue", "prev_year_revenue", "yoy_growth")
        .orderBy("year", "month")
    )


def _daily(fact: DataFrame, keys: list[str]) -> DataFrame:
    return (
        fact.withColumn("sale_date", F.to_date("transaction_date"))
        .groupBy(*keys, "sale_date")
        .agg(F.count(F.lit(1)).alias("transactions"), exact_sum("revenue").alias("_rev"))
    )


def daily_revenue_running_total(fact: DataFrame) -> DataFrame:
    """Daily revenue with the year-to-date running total (one window per calendar year)."""
    daily = _daily(fact, [])
    w = Window.partitionBy(F.year("sale_date")).orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "sale_date",
        "transactions",
        as_double("_rev").alias("revenue"),
        as_double(F.sum("_rev").over(w)).alias("ytd_revenue"),
    ).orderBy("sale_date")


def city_revenue_rolling_7day(fact: DataFrame) -> DataFrame:
    """Per city, daily revenue and the sum over the 7 calendar days ending that day."""
    daily = _daily(non_null(fact, "city"), ["city"]).withColumn("_day", F.unix_date("sale_date"))
    w = Window.partitionBy("city").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "city",
        "sale_date",
        as_double("_rev").alias("revenue"),
        as_double(F.sum("_rev").over(w)).alias("rolling_7d"),
    ).orderBy("city", "sale_date")


def weekday_revenue(fact: DataFrame) -> DataFrame:
    """Revenue by purchase channel and weekday (1 = Monday), with mean revenue per trading day."""
    rows = non_null(fact, "purchase_location").select(
        "purchase_location",
        (F.weekday("transaction_date") + 1).alias("weekday"),
        F.to_date("transaction_date").alias("_d"),
        "revenue",
    )
    out = rows.groupBy("purchase_location", "weekday").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum("revenue").alias("revenue"),
        F.count_distinct("_d").alias("days"),
    )
    return out.withColumn("avg_daily_revenue", safe_ratio("revenue", "days")).orderBy("purchase_location", "weekday")


# The standard categories and the pivot column each gets.
PIVOT_CATEGORIES = {
    "Electronics": "electronics",
    "Clothing": "clothing",
    "Furniture": "furniture",
    "Home Appliances": "home_appliances",
    "Unknown": "unknown",
}


def revenue_pivot_quarter_category(fact: DataFrame) -> DataFrame:
    """Quarter by category revenue, one column per standard category plus ``other`` and ``total``."""
    zero = F.lit(0.0)
    aggs = [
        F.coalesce(money_sum(F.when(F.col("category") == F.lit(cat), F.col("revenue"))), zero).alias(name)
        for cat, name in PIVOT_CATEGORIES.items()
    ]
    is_other = F.col("category").isNull() | ~F.col("category").isin(list(PIVOT_CATEGORIES))
    aggs.append(F.coalesce(money_sum(F.when(is_other, F.col("revenue"))), zero).alias("other"))
    aggs.append(F.coalesce(money_sum("revenue"), zero).alias("total"))
    return fact.groupBy("year", "quarter").agg(*aggs).orderBy("year", "quarter")


def revenue_rollup_city_category(fact: DataFrame) -> DataFrame:
    """City by category revenue with city subtotals and a grand total (a ROLLUP)."""
    rolled = (
        non_null(fact, "city", "category")
        .rollup("city", "category")
        .agg(F.count(F.lit(1)).alias("transactions"), money_sum("revenue").alias("revenue"), F.grouping_id().alias("_g"))
    )
    level = F.when(F.col("_g") == 0, "city_category").when(F.col("_g") == 1, "city").otherwise("all")
    return rolled.select(level.alias("level"), "city", "category", "transactions", "revenue").orderBy(
        "level", "city", "category"
    )


def discount_revenue(fact: DataFrame) -> DataFrame:
    """Per discount level: rows, gross sales, revenue and the discount given away."""
    out = fact.groupBy("discount").agg(
        F.count(F.lit(1)).alias("transactions"),
        exact_sum(F.col("price") * F.col("quantity")).alias("_gross"),
        exact_sum("revenue").alias("_rev"),
    )
    return out.select(
        "discount",
        "transactions",
        as_double("_gross").alias("gross"),
        as_double("_rev").alias("revenue"),
        as_double(F.col("_gross") - F.col("_rev")).alias("discount_given"),
    ).orderBy("discount")


def daily_revenue_anomalies(fact: DataFrame, lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    """Flag days whose revenue departs from the mean of the previous ``lookback`` days by over ``threshold`` SDs.

    Days without sales count as zero. Each day's baseline is gathered by an
    equi-join with its ``lookback`` predecessors, so no single task sees the
    whole calendar.
    """
    daily = fact.groupBy(F.to_date("transaction_date").alias("sale_date")).agg(money_sum("revenue").alias("revenue"))
    bounds = daily.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("sale_date"))
    series = calendar.join(daily, "sale_date", "left").select("sale_date", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    lagged = series.select(
        F.explode(F.sequence(F.lit(1), F.lit(lookback))).alias("_k"), F.col("sale_date").alias("_src"), F.col("revenue").alias("_r")
    ).select(F.date_add("_src", F.col("_k")).alias("sale_date"), "_r")
    base = lagged.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("_r").alias("_mean"), F.stddev_pop("_r").alias("_sd")
    )
    out = series.join(base, "sale_date", "left").select(
        "sale_date",
        "revenue",
        F.when(F.col("_n") >= lookback, F.col("_mean")).alias("baseline_mean"),
        F.when(F.col("_n") >= lookback, F.col("_sd")).alias("baseline_sd"),
    )
    z = F.when(F.col("baseline_sd") != 0, (F.col("revenue") - F.col("baseline_mean")) / F.col("baseline_sd"))
    return (
        out.withColumn("z", z)
        .withColumn("is_anomaly", F.coalesce(F.abs(F.col("z")) > F.lit(threshold), F.lit(False)))
        .orderBy("sale_date")
    )


# Reference SQL (DuckDB) over a relation ``fact`` holding the cleaned fact.
_REV = "CAST(sum(CAST(revenue AS DECIMAL(28,6))) AS DOUBLE)"

REVENUE_BY_CITY_MONTH_SQL = f"""
SELECT city, year, month, count(*) AS transactions, {_REV} AS revenue, count(DISTINCT customer_id) AS customers
FROM fact WHERE city IS NOT NULL GROUP BY city, year, month ORDER BY city, year, month"""

CATEGORY_SHARE_BY_CITY_SQL = f"""
WITH g AS (SELECT city, category, sum(CAST(revenue AS DECIMAL(28,6))) AS rev FROM fact
           WHERE city IS NOT NULL AND category IS NOT NULL GROUP BY city, category)
SELECT city, category, CAST(rev AS DOUBLE) AS revenue, CAST(sum(rev) OVER (PARTITION BY city) AS DOUBLE) AS city_revenue,
       CASE WHEN sum(rev) OVER (PARTITION BY city) <> 0
            THEN CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY city) AS DOUBLE) END AS share
FROM g ORDER BY city, share DESC, category"""

CITY_GROWTH_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (SELECT city, year, month, {_REV} AS revenue FROM fact WHERE city IS NOT NULL GROUP BY city, year, month)
SELECT m.city, m.year, m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN (m.revenue - p.revenue) / p.revenue END AS growth
FROM m LEFT JOIN m p ON p.city = m.city AND p.year * 12 + p.month = m.year * 12 + m.month - 1"""

REVENUE_YEAR_OVER_YEAR_SQL = f"""
WITH m AS (SELECT year, month, {_REV} AS revenue FROM fact GROUP BY year, month)
SELECT m.year, m.month, m.revenue, p.revenue AS prev_year_revenue,
       CASE WHEN p.revenue <> 0 THEN (m.revenue - p.revenue) / p.revenue END AS yoy_growth
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month = m.month ORDER BY m.year, m.month"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = """
WITH d AS (SELECT CAST(transaction_date AS DATE) AS sale_date, count(*) AS transactions,
                  sum(CAST(revenue AS DECIMAL(28,6))) AS rev FROM fact GROUP BY 1)
SELECT sale_date, transactions, CAST(rev AS DOUBLE) AS revenue,
       CAST(sum(rev) OVER (PARTITION BY year(sale_date) ORDER BY sale_date) AS DOUBLE) AS ytd_revenue
FROM d ORDER BY sale_date"""

CITY_REVENUE_ROLLING_7DAY_SQL = """
WITH d AS (SELECT city, CAST(transaction_date AS DATE) AS sale_date, sum(CAST(revenue AS DECIMAL(28,6))) AS rev
           FROM fact WHERE city IS NOT NULL GROUP BY 1, 2)
SELECT city, sale_date, CAST(rev AS DOUBLE) AS revenue,
       CAST(sum(rev) OVER (PARTITION BY city ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_7d
FROM d ORDER BY city, sale_date"""

WEEKDAY_REVENUE_SQL = f"""
SELECT purchase_location, CAST(isodow(transaction_date) AS INTEGER) AS weekday, count(*) AS transactions,
       {_REV} AS revenue, count(DISTINCT CAST(transaction_date AS DATE)) AS days,
       {_REV} / count(DISTINCT CAST(transaction_date AS DATE)) AS avg_daily_revenue
FROM fact WHERE purchase_location IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

REVENUE_PIVOT_QUARTER_CATEGORY_SQL = """
SELECT year, quarter,
  coalesce(CAST(sum(CAST(revenue AS DECIMAL(28,6))) FILTER (WHERE category = 'Electronics') AS DOUBLE), 0.0) AS electronics,
  coalesce(CAST(sum(CAST(revenue AS DECIMAL(28,6))) FILTER (WHERE category = 'Clothing') AS DOUBLE), 0.0) AS clothing,
  coalesce(CAST(sum(CAST(revenue AS DECIMAL(28,6))) FILTER (WHERE category = 'Furniture') AS DOUBLE), 0.0) AS furniture,
  coalesce(CAST(sum(CAST(revenue AS DECIMAL(28,6))) FILTER (WHERE category = 'Home Appliances') AS DOUBLE), 0.0) AS home_appliances,
  coalesce(CAST(sum(CAST(revenue AS DECIMAL(28,6))) FILTER (WHERE category = 'Unknown') AS DOUBLE), 0.0) AS unknown,
  coalesce(CAST(sum(CAST(revenue AS DECIMAL(28,6))) FILTER (WHERE category IS NULL OR category NOT IN
      ('Electronics', 'Clothing', 'Furniture', 'Home Appliances', 'Unknown')) AS DOUBLE), 0.0) AS other,
  coalesce(CAST(sum(CAST(revenue AS DECIMAL(28,6))) AS DOUBLE), 0.0) AS total
FROM fact GROUP BY year, quarter ORDER BY year, quarter"""

REVENUE_ROLLUP_CITY_CATEGORY_SQL = f"""
SELECT CASE grouping(city, category) WHEN 0 THEN 'city_category' WHEN 1 THEN 'city' ELSE 'all' END AS level,
       city, category, count(*) AS transactions, {_REV} AS revenue
FROM fact WHERE city IS NOT NULL AND category IS NOT NULL
GROUP BY ROLLUP (city, category)"""

DISCOUNT_REVENUE_SQL = """
SELECT discount, count(*) AS transactions,
       CAST(sum(CAST(price * quantity AS DECIMAL(28,6))) AS DOUBLE) AS gross,
       CAST(sum(CAST(revenue AS DECIMAL(28,6))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(price * quantity AS DECIMAL(28,6))) - sum(CAST(revenue AS DECIMAL(28,6))) AS DOUBLE) AS discount_given
FROM fact GROUP BY discount ORDER BY discount"""

DAILY_REVENUE_ANOMALIES_SQL = """
WITH d AS (SELECT CAST(transaction_date AS DATE) AS sale_date,
                  CAST(sum(CAST(revenue AS DECIMAL(28,6))) AS DOUBLE) AS revenue FROM fact GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(CAST((SELECT min(sale_date) FROM d) AS TIMESTAMP),
                                           CAST((SELECT max(sale_date) FROM d) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS sale_date),
s AS (SELECT cal.sale_date, coalesce(d.revenue, 0.0) AS revenue FROM cal LEFT JOIN d USING (sale_date)),
w AS (SELECT sale_date, revenue, count(*) OVER win AS n, avg(revenue) OVER win AS m, stddev_pop(revenue) OVER win AS sd
      FROM s WINDOW win AS (ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT sale_date, revenue,
       CASE WHEN n >= 28 THEN m END AS baseline_mean,
       CASE WHEN n >= 28 THEN sd END AS baseline_sd,
       CASE WHEN n >= 28 AND sd <> 0 THEN (revenue - m) / sd END AS z,
       coalesce(abs(CASE WHEN n >= 28 AND sd <> 0 THEN (revenue - m) / sd END) > 3, false) AS is_anomaly
FROM w ORDER BY sale_date"""
