"""Revenue counted once, as it stood and as it should have been: merged sales, month-end closes, corrections in steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.functions.numbers import money_sum
from saleslake.operators.cleaning import mask_contacts, parse_sale_dates
from saleslake.operators.common import month_index
from saleslake.operators.dedup import STATUS, tiebreak_columns
from saleslake.operators.reports import is_paid
from saleslake.plans.date_order import with_own_order
from saleslake.plans.fact import SOURCE, measured_dated_sales, measured_sales
from saleslake.schema import DEDUP_KEY, FACT_COLUMNS
from saleslake.sources.feeds import union_sources

# A sale recorded by both systems agrees in these columns, whatever the layout of its date.
SALE_KEY = ("transaction_id", "customer_id", "product_id", "quantity")
# Fine enough that the revenue left out is exact to the last digit that matters.
_EXACT = T.DecimalType(38, 10)


def merge_cross_system_sales(fact: DataFrame) -> DataFrame:
    """One row per sale of the cleaned fact: its earliest-exported row, how many rows it stands for and the revenue left out.

    Rows without a transaction id are sales of their own. The fact is read
    twice, so give it a stored table.
    """
    keys = list(SALE_KEY)
    rest = [c for c in fact.columns if c not in keys and c != "exported_at"]
    kept = F.min(F.struct("exported_at", *rest)).alias("_kept")
    merged = (
        fact.where(F.col("transaction_id").isNotNull())
        .groupBy(*keys)
        .agg(kept, F.count(F.lit(1)).alias("merged_records"), F.sum(F.col("revenue").cast(_EXACT)).alias("_total"))
        .select(*keys, "_kept.*", "merged_records", "_total")
        .withColumn("dropped_revenue", (F.col("_total") - F.col("revenue").cast(_EXACT)).cast("double"))
    )
    single = fact.where(F.col("transaction_id").isNull()).select(
        "*", F.lit(1).cast("bigint").alias("merged_records"), F.lit(0.0).alias("dropped_revenue")
    )
    columns = [*fact.columns, "merged_records", "dropped_revenue"]
    return merged.select(*columns).unionByName(single)


def revenue_by_month_close(feeds: dict[str, DataFrame], dim: DataFrame) -> DataFrame:
    """Each month's revenue as every month-end close saw it.

    A close counts the feed rows exported in its month or earlier. Instead of
    cleaning the feeds once per close, each duplicate key gets one version per
    export month in which it has rows, valid until the next one. Versions are
    cleaned once, summed by validity, and only these sums are spread over the
    closes, so the work grows with the feeds and not with the number of closes.
    """
    keys = list(DEDUP_KEY)
    combined = union_sources(feeds)
    raw_columns = combined.columns
    dated = combined.withColumn("_from", month_index(F.year("exported_at"), F.month("exported_at")))
    # one number per calendar month with exports
    closes = dated.agg(F.collect_set("_from")).scalar()
    winner = F.max(F.struct(STATUS, *tiebreak_columns(combined, keys + [STATUS]))).alias("_winner")
    by_month = dated.where("_from IS NOT NULL").groupBy(*keys, "_from").agg(winner)
    # one row per export month of a key: bounded by the calendar
    history = Window.partitionBy(*keys).orderBy("_from")
    versions = by_month.select(
        *keys, "_from", F.lead("_from").over(history).alias("_until"), F.max("_winner").over(history).alias("_winner")
    ).select(*keys, "_from", "_until", "_winner.*").select(*raw_columns, "_from", "_until")
    sums = (
        measured_sales(versions, dim)
        .groupBy("_from", "_until", "year", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("revenue").cast(_EXACT)).alias("total"))
    )
    valid = F.filter("_closes", lambda c: (c >= F.col("_from")) & (F.col("_until").isNull() | (c < F.col("_until"))))
    return (
        sums.withColumn("_closes", closes)
        .select("year", "month", "n", "total", F.explode(valid).alias("close"))
        .groupBy("close", "year", "month")
        .agg(F.sum("n").alias("records"), money_sum("total").alias("revenue"))
        .select(
            F.floor(F.col("close") / 12).cast("int").alias("close_year"),
            (F.col("close") % 12 + 1).cast("int").alias("close_month"),
            "year", "month", "records", "revenue",
        )
    )


def corrected_sales(feeds: dict[str, DataFrame], dim: DataFrame) -> DataFrame:
    """The cleaned fact with the final payment status of each sale and its date in its feed's own order.

    The final status is that of the latest export, not the greatest text.
    ``first_reading`` keeps the date as the cleaned fact reads it.
    """
    keys = list(DEDUP_KEY)
    rows = union_sources(feeds, source_col=SOURCE)
    rest = tiebreak_columns(rows, [*keys, STATUS, "exported_at"])
    latest = rows.groupBy(*keys).agg(F.max(F.struct("exported_at", STATUS, *rest)).alias("_latest"))
    paid = latest.select(*keys, "_latest.*").where(is_paid())
    dated = parse_sale_dates(with_own_order(paid, feeds))
    own = dated.withColumn("first_reading", F.col("transaction_date")).withColumn(
        "transaction_date", F.coalesce("_own_order", "transaction_date"))
    return mask_contacts(measured_dated_sales(own, dim)).select(*FACT_COLUMNS, "first_reading")


def revenue_restatement(reported: DataFrame, corrected: DataFrame, merged: DataFrame) -> DataFrame:
    """Monthly records and revenue from the cleaned fact to the fully corrected one, one correction at a time.

    ``corrected`` comes from :func:`corrected_sales` and ``merged`` from
    :func:`merge_cross_system_sales` of it. Each month has a row per stage,
    with zeros where that stage has no sales.
    """
    first = F.col("first_reading")
    stages = {
        "reported": reported.select("year", "month", "revenue"),
        "payment_status": corrected.select(F.year(first).alias("year"), F.month(first).alias("month"), "revenue"),
        "date_order": corrected.select("year", "month", "revenue"),
        "recorded_twice": merged.select("year", "month", "revenue"),
    }
    rows = None
    for name, sales in stages.items():
        sums = sales.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("revenue").cast(_EXACT)).alias("total"))
        sums = sums.withColumn("of", F.lit(name))
        rows = sums if rows is None else rows.unionByName(sums)
    found = F.map_from_entries(F.collect_list(F.struct("of", F.struct("n", "total").alias("v"))))  # four entries a month
    months = rows.groupBy("year", "month").agg(found.alias("found"))
    return months.select("year", "month", "found", F.explode(F.array(*[F.lit(s) for s in stages])).alias("stage")).select(
        "stage", "year", "month",
        F.coalesce(F.try_element_at("found", F.col("stage"))["n"], F.lit(0).cast("bigint")).alias("records"),
        F.coalesce(F.try_element_at("found", F.col("stage"))["total"].cast("double"), F.lit(0.0)).alias("revenue"),
    )


# Reference SQL (DuckDB, over the cleaning stage expressions).
_OTHERS = ", ".join(f"{c} NULLS FIRST" for c in FACT_COLUMNS if c not in SALE_KEY and c != "exported_at")
CROSS_SYSTEM_SALE_MERGE_SQL = f"""
SELECT * EXCLUDE (rn, total), total - revenue AS dropped_revenue FROM (
  SELECT *, row_number() OVER (sale ORDER BY exported_at NULLS FIRST, {_OTHERS}) AS rn,
         count(*) OVER sale AS merged_records, sum(revenue) OVER sale AS total
  FROM fact WHERE transaction_id IS NOT NULL
  WINDOW sale AS (PARTITION BY {", ".join(SALE_KEY)})
) WHERE rn = 1
UNION ALL
SELECT *, 1, 0.0 FROM fact WHERE transaction_id IS NULL"""
