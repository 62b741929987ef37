"""Six-month revenue forecast per category from the monthly history.

Per category, a least-squares trend line over the monthly revenue (computed
from grouped sums, so no series leaves Spark) is multiplied by a seasonal
factor per calendar month: the mean ratio of actual revenue to the trend in
that month of earlier years (1 where there is none). Forecasts are floored at
zero. The forecast begins after the last month with a usual number of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.numbers import money_sum
from saleslake.operators.common import attach_scalars, month_index, non_null


#: A month belongs to the history when it has at least this share of a usual month's sales.
LEAST_SHARE = 0.1


def monthly_history(fact: DataFrame) -> DataFrame:
    """Revenue per category and month ``x`` (months since year 0), without months that only misread dates fill.

    Sales dated after their own export are left out, and so is every month with
    far fewer sales than usual (the month size that half of all sales lie in).
    """
    if "exported_at" in fact.columns:
        fact = fact.where("exported_at IS NULL OR transaction_date <= exported_at")
    monthly = (
        non_null(fact, "category", "year", "month")
        .groupBy("category", "year", "month")
        .agg(money_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("sales"))
        .withColumn("x", month_index().cast("double"))
        .checkpoint()
    )
    months = monthly.groupBy("x").agg(F.sum("sales").alias("n"))
    usual = months.agg(F.expr("percentile(n, 0.5, n)")).first()[0] or 0.0
    return monthly.join(months.where(F.col("n") >= LEAST_SHARE * usual), "x").drop("n", "sales")


def monthly_revenue_forecast(fact: DataFrame, horizon: int = 6) -> DataFrame:
    hist = monthly_history(fact)
    last = hist.agg(F.max("x").alias("_last"))
    fit = hist.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("revenue").alias("sy"),
        F.sum(F.col("x") * F.col("revenue")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))
    model = fit.select("category", slope.alias("b"), "n", "sx", "sy")
    model = model.select("category", "b", ((F.col("sy") - F.col("b") * F.col("sx")) / F.col("n")).alias("a"))
    trend = F.col("a") + F.col("b") * F.col("x")
    season = (
        hist.join(model, "category")
        .where(trend > 0)
        .groupBy("category", "month")
        .agg(F.avg(F.col("revenue") / trend).alias("seasonal_factor"))
    )
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    future = attach_scalars(model, last).select("category", "a", "b", "_last", ahead.alias("months_ahead"))
    future = future.withColumn("x", F.col("_last") + F.col("months_ahead"))
    future = future.withColumn("year", F.floor(F.col("x") / 12).cast("int")).withColumn(
        "month", (F.col("x") % 12 + 1).cast("int")
    )
    out = future.join(season, ["category", "month"], "left").select(
        "category",
        "year",
        "month",
        F.col("months_ahead").cast("int").alias("months_ahead"),
        (F.col("a") + F.col("b") * F.col("x")).alias("trend_revenue"),
        F.coalesce("seasonal_factor", F.lit(1.0)).alias("seasonal_factor"),
    )
    return out.withColumn(
        "forecast_revenue", F.greatest(F.lit(0.0), F.col("trend_revenue") * F.col("seasonal_factor"))
    ).orderBy("category", "months_ahead")
