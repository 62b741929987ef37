"""How likely each customer is to buy again soon, with a backtest.

Customers are compared with how others in the same position acted before: for
several earlier dates, the share of customers who bought within the horizon,
by the days since their last purchase (beyond a year all alike) and their
purchase days in the year before. An estimate for a date learns only from sales before that date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.operators.common import stored_once

HORIZON_DAYS = 90
# Horizons to learn from: a year, so that every season counts.
HORIZONS = 4
YEAR_DAYS = 365
# Purchase days a year from which on customers count as equally frequent.
FREQUENT = 12
# A position with few customers leans to the overall share, as if it had this many more of them.
PRIOR_CUSTOMERS = 20.0
SCHEMA = "customer_id bigint, probability double, past_probability double, bought boolean"


def _days_in(start: int | None, end: int) -> Column:
    """The purchase days from ``start`` on, or all, and before ``end``."""
    return F.filter("days", lambda d: d < end if start is None else (d >= start) & (d < end))


def _positions(customers: DataFrame, as_of: int) -> DataFrame:
    """Each customer's position at ``as_of`` (``step`` 0) and one more horizon earlier per step, and whether they bought after it."""
    snapshots = []
    for step in range(HORIZONS + 2):
        at = as_of - HORIZON_DAYS * step
        absent = at - F.array_max(_days_in(None, at))  # NULL before the first purchase
        snapshots.append(F.struct(
            F.lit(step).alias("step"),
            F.floor(2 * F.log2(F.when(absent > YEAR_DAYS, YEAR_DAYS).otherwise(absent))).cast("int").alias("recency"),
            F.least(F.size(_days_in(at - YEAR_DAYS, at)), F.lit(FREQUENT)).alias("frequency"),
            (F.size(_days_in(at, at + HORIZON_DAYS)) > 0).alias("buys"),
        ))
    return customers.select("customer_id", F.inline(F.array(*snapshots))).where(F.col("recency").isNotNull())


def customer_next_purchase(sales: DataFrame) -> DataFrame:
    """Per customer: the chance to buy in the horizon after the last sale's day, the same one horizon earlier, and what happened.

    ``sales`` has ``customer_id`` and ``transaction_date``. ``past_probability``
    is NULL for customers without sales before the backtest. Without any
    earlier horizon to learn from, chances are one half.
    """
    days = sales.where("customer_id IS NOT NULL").select("customer_id", F.unix_date(F.to_date("transaction_date")).alias("day")).distinct()
    # at most one entry per calendar day
    customers = stored_once(days.groupBy("customer_id").agg(F.collect_list("day").alias("days")))
    last = customers.agg(F.max(F.array_max("days"))).first()[0]
    if last is None:
        return sales.sparkSession.createDataFrame([], SCHEMA)
    positions = _positions(customers, last + 1)
    place = ["recency", "frequency"]
    counts = positions.where("step > 0").groupBy("step", *place).agg(F.count(F.lit(1)).alias("n"), F.count_if("buys").alias("hits"))
    # what was seen at a step serves the estimates of the steps after it, for a year
    serves = F.filter(F.array(F.lit(0), F.lit(1)), lambda s: (F.col("step") > s) & (F.col("step") <= s + HORIZONS))
    learned = counts.select(F.explode(serves).alias("for_step"), *place, "n", "hits")
    overall = learned.groupBy(F.col("for_step").alias("step")).agg((F.sum("hits") / F.sum("n")).alias("share"))
    cells = learned.groupBy(F.col("for_step").alias("step"), *place).agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    share = F.coalesce("share", F.lit(0.5))
    chance = (F.coalesce("hits", F.lit(0)) + PRIOR_CUSTOMERS * share) / (F.coalesce("n", F.lit(0)) + PRIOR_CUSTOMERS)
    estimates = positions.where("step < 2").join(cells, ["step", *place], "left").join(overall, "step", "left")
    return estimates.withColumn("p", chance).groupBy("customer_id").agg(
        F.max(F.when(F.col("step") == 0, F.col("p"))).alias("probability"),
        F.max(F.when(F.col("step") == 1, F.col("p"))).alias("past_probability"),
    ).join(
        customers.select("customer_id", (F.array_max("days") > last - HORIZON_DAYS).alias("bought")), "customer_id")
