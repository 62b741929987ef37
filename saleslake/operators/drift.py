"""How the way a feed writes its fields changes from month to month.

Names are compared as written. Dates and discounts are compared by their
layout, with each run of digits as ``9`` and each run of letters as ``a``, so
``5-Mar-2024`` has the form ``9-a-9``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.operators.common import month_index, stored_once
from saleslake.sources.feeds import union_sources

NAMES = ("category", "purchase_location", "payment_method", "payment_status")
LAYOUTS = ("discount", "transaction_date")


def _layout(c: str) -> Column:
    return F.regexp_replace(F.regexp_replace(c, "[0-9]+", "9"), "[A-Za-z]+", "a")


def form_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """``(source, field, month, form, rows)`` of the raw feeds; a missing value is a form too, ``month`` counts from year 0.

    Rows without an export time belong to no month and are left out.
    """
    forms = [F.struct(F.lit(c).alias("field"), F.col(c).alias("form")) for c in NAMES]
    forms += [F.struct(F.lit(c).alias("field"), _layout(c).alias("form")) for c in LAYOUTS]
    month = month_index(F.year("exported_at"), F.month("exported_at")).alias("month")
    rows = union_sources(feeds, source_col="source").where(F.col("exported_at").isNotNull())
    return rows.select("source", month, F.inline(F.array(*forms))).groupBy("source", "field", "month", "form").agg(
        F.count(F.lit(1)).alias("rows"))


def feed_format_drift(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed, field and export month: the forms never seen before, their rows, and how far the mix of forms moved.

    ``drift`` is 0 when every form keeps its share of the month before and 1
    when none returns; it is NULL in a feed's first month.
    """
    series = ["source", "field"]
    counts = stored_once(form_counts(feeds))
    # windows over counts per month, so the calendar bounds their size
    by_month = Window.partitionBy(*series).orderBy("month")
    months = counts.groupBy(*series, "month").agg(F.sum("rows").alias("total")).select(
        "*", F.lead("month").over(by_month).alias("next"), F.lag("month").over(by_month).isNull().alias("first"))
    seen = F.min("month").over(Window.partitionBy(*series, "form"))
    shares = counts.withColumn("new", (seen == F.col("month")) & F.col("form").isNotNull()).join(months, [*series, "month"])
    share = F.col("rows") / F.col("total")
    # each share counts for its own month and against the next one
    here = F.struct(F.col("month").alias("at"), share.alias("moved"), F.col("rows").alias("n"), F.col("new").alias("is_new"), F.col("first").alias("is_first"))
    after = F.struct(F.col("next").alias("at"), (-share).alias("moved"), F.lit(0).cast("bigint").alias("n"),
                     F.lit(False).alias("is_new"), F.lit(False).alias("is_first"))
    moves = shares.select(*series, "form", F.inline(F.array(here, after))).where(F.col("at").isNotNull())
    per_form = moves.groupBy(*series, "at", "form").agg(
        F.sum("moved").alias("moved"), F.sum("n").alias("n"), F.max("is_new").alias("is_new"), F.max("is_first").alias("is_first"))
    return per_form.groupBy(*series, "at").agg(
        F.sum("n").alias("rows"),
        F.array_sort(F.collect_list(F.when(F.col("is_new"), F.col("form")))).alias("new_forms"),
        F.sum(F.when(F.col("is_new"), F.col("n")).otherwise(0)).alias("new_rows"),
        F.when(~F.max("is_first"), F.least(F.sum(F.abs("moved")) / 2, F.lit(1.0))).alias("drift"),
    ).select(
        *series, F.floor(F.col("at") / 12).cast("int").alias("export_year"), (F.col("at") % 12 + 1).cast("int").alias("export_month"),
        "rows", "new_forms", "new_rows", "drift",
    )


# Reference SQL (DuckDB, over the cleaning stage expressions).
_FORMS_SQL = " UNION ALL ".join(
    f"SELECT _source AS source, '{c}' AS field, {form} AS form, year(exported_at) * 12 + month(exported_at) - 1 AS m "
    "FROM raw_src WHERE exported_at IS NOT NULL"
    for c, form in [(c, c) for c in NAMES]
    + [(c, f"regexp_replace(regexp_replace({c}, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g')") for c in LAYOUTS]
)
FEED_FORMAT_DRIFT_SQL = f"""
WITH counts AS (SELECT source, field, form, m, count(*) AS n FROM ({_FORMS_SQL}) GROUP BY ALL),
months AS (SELECT source, field, m, sum(n) AS total, lag(m) OVER (PARTITION BY source, field ORDER BY m) AS before
           FROM counts GROUP BY source, field, m),
firsts AS (SELECT *, n / sum(n) OVER (PARTITION BY source, field, m) AS share,
                  form IS NOT NULL AND m = min(m) OVER (PARTITION BY source, field, form) AS is_new FROM counts),
moves AS (SELECT source, field, m, sum(abs(moved)) / 2 AS drift FROM (
            SELECT t.source, t.field, t.m, f.form, sum(CASE WHEN f.m = t.m THEN f.share ELSE -f.share END) AS moved
            FROM months t JOIN firsts f ON f.source = t.source AND f.field = t.field AND (f.m = t.m OR f.m = t.before)
            WHERE t.before IS NOT NULL GROUP BY ALL) GROUP BY ALL)
SELECT f.source, f.field, CAST(f.m // 12 AS INTEGER) AS export_year, CAST(f.m % 12 + 1 AS INTEGER) AS export_month,
       CAST(sum(n) AS BIGINT) AS rows, coalesce(list_sort(list(form) FILTER (WHERE is_new)), []) AS new_forms,
       CAST(coalesce(sum(n) FILTER (WHERE is_new), 0) AS BIGINT) AS new_rows, any_value(d.drift) AS drift
FROM firsts f LEFT JOIN moves d ON d.source = f.source AND d.field = f.field AND d.m = f.m
GROUP BY f.source, f.field, f.m"""
