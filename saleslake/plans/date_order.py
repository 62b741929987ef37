"""Whether a feed writes the day or the month first, and what that does to monthly revenue.

A date such as ``04/05/2024`` is read month-first by default. Where a feed
writes the day first, that moves sales to wrong months, some of them later
than the export that holds them. Counting such impossible readings per feed
and layout shows the order.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.dates import DEFAULT_LAYOUTS, Layout, parse_stripped_date
from saleslake.functions.numbers import MONEY_TYPE
from saleslake.functions.text import strip
from saleslake.operators.dedup import dedup_by_priority
from saleslake.plans.fact import SOURCE, measured_sales
from saleslake.sources.feeds import union_sources

log = logging.getLogger(__name__)

# Layouts that leave the order of day and month open.
OPEN_LAYOUTS = {
    "1/2/2024": "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "1/2/24": "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$",
    "1-2-2024": "^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$",
}
MONTH_FIRST = tuple(Layout(x.pattern, x.date) for x in DEFAULT_LAYOUTS if x.day_first)
DAY_FIRST = tuple(Layout(x.pattern, x.day_first) for x in DEFAULT_LAYOUTS if x.day_first)


def _with_open_layout(rows: DataFrame) -> DataFrame:
    """Add the stripped date text and, if it leaves the order open, the name of its layout."""
    text = rows.withColumn("_text", strip("transaction_date"))
    return text.withColumn("_layout", F.coalesce(*[F.when(F.col("_text").rlike(p), name) for name, p in OPEN_LAYOUTS.items()]))


def date_orders(feeds: dict[str, DataFrame]) -> DataFrame:
    """``(source, layout, month_first_wrong, day_first_wrong, day_first)`` per feed and open layout.

    A reading is wrong when it is no valid date or lies after the row's export.
    """
    read = _with_open_layout(union_sources(feeds, source_col=SOURCE)).where(F.col("_layout").isNotNull()).select(
        F.col(SOURCE).alias("source"),
        F.col("_layout").alias("layout"),
        "exported_at",
        parse_stripped_date("_text", MONTH_FIRST).alias("month_first"),
        parse_stripped_date("_text", DAY_FIRST).alias("day_first"),
    )

    def wrong(reading: str):
        return F.count_if(F.col(reading).isNull() | (F.col(reading) > F.col("exported_at"))).alias(f"{reading}_wrong")

    counts = read.groupBy("source", "layout").agg(wrong("month_first"), wrong("day_first"))
    return counts.withColumn("day_first", F.col("day_first_wrong") < F.col("month_first_wrong"))


def with_own_order(rows: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Replace the column ``_source`` of raw rows by ``_own_order``, the date as their feed writes it.

    It is NULL where the usual reading holds. The order found per feed and
    layout is logged.
    """
    day_first = F.lit(False)
    for r in date_orders(feeds).collect():  # at most one row per feed and open layout
        log.info("%s writes %s with the %s first", r["source"], r["layout"], "day" if r["day_first"] else "month")
        if r["day_first"]:
            day_first = day_first | ((F.col(SOURCE) == r["source"]) & (F.col("_layout") == r["layout"]))
    own_order = F.when(F.coalesce(day_first, F.lit(False)), parse_stripped_date("_text", DAY_FIRST))
    return _with_open_layout(rows).withColumn("_own_order", own_order).drop("_text", "_layout", SOURCE)


def sales_in_own_order(feeds: dict[str, DataFrame], dim: DataFrame) -> DataFrame:
    """The cleaned sales, contacts in clear, with ``own_date``: the date as each feed writes it."""
    winners = dedup_by_priority(union_sources(feeds, source_col=SOURCE))
    sales = measured_sales(with_own_order(winners, feeds), dim)
    return sales.withColumn("own_date", F.coalesce("_own_order", "transaction_date")).drop("_own_order")


def date_order_correction(feeds: dict[str, DataFrame], dim: DataFrame) -> DataFrame:
    """Monthly records and revenue as reported, and with each feed's dates read in its own order.

    The sales are cleaned once and counted under both dates, so the totals of
    both sides agree.
    """
    sales, corrected = sales_in_own_order(feeds, dim), F.col("own_date")
    revenue, nothing = F.col("revenue").cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE)

    def counted(year, month, reported: bool):
        return F.struct(
            year.alias("year"), month.alias("month"),
            F.lit(int(reported)).alias("n"), (revenue if reported else nothing).alias("r"),
            F.lit(int(not reported)).alias("cn"), (nothing if reported else revenue).alias("cr"),
        )

    both = F.array(counted(F.col("year"), F.col("month"), True), counted(F.year(corrected), F.month(corrected), False))
    return (
        sales.select(F.inline(both))
        .groupBy("year", "month")
        .agg(
            F.sum("n").alias("reported_records"),
            F.sum("r").cast("double").alias("reported_revenue"),
            F.sum("cn").alias("corrected_records"),
            F.sum("cr").cast("double").alias("corrected_revenue"),
        )
    )
