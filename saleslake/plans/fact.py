"""The cleaned sales fact and the data-quality audit of the rules that build it.

``clean_transactions`` is one lazy chain: conform and union the feeds, collapse
duplicates, keep successful payments, read dates, standardize text, enrich from
the product sheet, derive measures and mask contacts. It costs one shuffle for
the duplicate rule plus the small aggregate that picks the
latest product-sheet rows.

``audit_frame`` evaluates the same rules as flags on every surviving record, so
``quality_audit`` counts each rule on the survivors of the earlier ones in a
single pass instead of one action per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.numbers import money_total
from saleslake.operators.cleaning import (
    UNKNOWN,
    mask_contacts,
    parse_sale_dates,
    sale_measures,
    standard_category,
    standardize_sale_text,
    valid_quantity,
)
from saleslake.operators.cleaning import with_parsed_date
from saleslake.operators.dedup import STATUS, dedup_by_priority, dedup_sales, filter_successful, greatest_per_key, is_successful, row_digests, tiebreak_columns
from saleslake.operators.enrich import enrich_from_products, lookup_dimension
from saleslake.schema import DEDUP_KEY, FACT_COLUMNS
from saleslake.sources.feeds import read_dimension, read_feeds, union_sources, warn_missing_fields

SOURCE = "_source"

# Audit metrics charged to a source, in rule order.
SOURCE_METRICS = (
    "input_rows",
    "exact_duplicates_removed",
    "key_duplicates_removed",
    "failed_payments_removed",
    "invalid_dates_removed",
    "unknown_categories",
    "prices_imputed",
    "prices_irrecoverable_removed",
    "invalid_quantities_removed",
    "final_rows",
)
REMOVALS = (
    "exact_duplicates_removed",
    "key_duplicates_removed",
    "failed_payments_removed",
    "invalid_dates_removed",
    "prices_irrecoverable_removed",
    "invalid_quantities_removed",
)


def load_inputs(spark: SparkSession, data_dir: str):
    """The two sales feeds (by table name) and the product sheet of a data folder."""
    return read_feeds(spark, data_dir), read_dimension(spark, data_dir)


def clean_transactions(feeds: dict[str, DataFrame], dim: DataFrame, keep_extras: bool = True) -> DataFrame:
    """The cleaned, masked, revenue-bearing sales fact.

    Feed headers are validated (a warning, never a rejection) and normalized
    per feed before the union. ``transaction_id`` is not unique in the result:
    a sale recorded under two date texts survives twice.

    The date is read after the duplicate rule, so only for the survivors.
    """
    warn_missing_fields(feeds)
    fact = mask_contacts(measured_sales(dedup_by_priority(union_sources(feeds, keep_extras=keep_extras)), dim))
    return fact.select(*[c for c in FACT_COLUMNS if c in fact.columns])


def measured_sales(winners: DataFrame, dim: DataFrame) -> DataFrame:
    """The successful ones of ``winners`` (one row per duplicate key), dated, standardized, enriched and measured.

    Contacts are still in clear; further columns are kept.
    """
    return measured_dated_sales(parse_sale_dates(filter_successful(winners)), dim)


def measured_dated_sales(dated: DataFrame, dim: DataFrame) -> DataFrame:
    """The stages after the date rule."""
    return (
        dated.transform(standardize_sale_text)
        .transform(lambda df: enrich_from_products(df, dim))
        .transform(sale_measures)
    )


def dedup_stage(feeds: dict[str, DataFrame], keep_extras: bool = True) -> DataFrame:
    """Rows of both feeds after the duplicate and status rules (dates still raw)."""
    return dedup_sales(union_sources(feeds, keep_extras=keep_extras))


def winners_with_source(feeds: dict[str, DataFrame], keep_extras: bool = True) -> DataFrame:
    """One row per duplicate key, as the duplicate rules leave it, with ``_source``, the feed it is charged to.

    An exact copy found in several feeds is charged to the first of them in
    the order the feeds are given.
    """
    combined = union_sources(feeds, source_col=SOURCE, keep_extras=keep_extras)
    keys = list(DEDUP_KEY)
    rest = tiebreak_columns(combined, keys + [STATUS, SOURCE])
    names = F.array(*[F.lit(n) for n in feeds])
    first_feed = -F.array_position(names, F.col(SOURCE))
    keyed = greatest_per_key(combined, keys, F.struct(STATUS, *rest, first_feed.alias("_feed")))
    return keyed.select(*keys, "_winner.*").withColumn(SOURCE, F.get(names, (-F.col("_feed") - 1).cast("int"))).select(*combined.columns)


def count_copies(feeds: dict[str, DataFrame], keep_extras: bool = True) -> DataFrame:
    """One row with the rows of each feed (``_raw_<i>``) and how many the exact-copy rule leaves (``_distinct_<i>``).

    Rows are equal when their 128-bit digests and their missing fields are, so
    only digests are exchanged. Copies in several feeds count for the first.
    """
    combined = union_sources(feeds, source_col=SOURCE, keep_extras=keep_extras)
    data = [c for c in combined.columns if c != SOURCE]
    first, second = row_digests(data)
    feed = F.array_position(F.array(*[F.lit(n) for n in feeds]), F.col(SOURCE)).cast("int")
    digests = combined.select(
        feed.alias("_feed"), first.alias("_digest1"), second.alias("_digest2"))
    numbers = range(len(feeds))
    rows = digests.groupBy("_digest1", "_digest2").agg(
        F.min("_feed").alias("_first"), *[F.count_if(F.col("_feed") == i + 1).alias(f"_raw_{i}") for i in numbers])
    return rows.agg(*[F.sum(f"_raw_{i}").alias(f"_raw_{i}") for i in numbers],
                    *[F.count_if(F.col("_first") == i + 1).alias(f"_distinct_{i}") for i in numbers])


def audit_frame(winners: DataFrame, dim: DataFrame) -> DataFrame:
    """Flags of every cleaning rule on the key winners, each conditional on surviving the earlier rules."""
    ok_status = is_successful()
    dated = with_parsed_date(winners)
    ok_date = ok_status & F.col("_ts").isNotNull()
    flagged = dated.select(
        "*",
        ok_status.alias("_ok_status"),
        ok_date.alias("_ok_date"),
        (standard_category(F.col("category")) == F.lit(UNKNOWN)).alias("_unknown"),
    )
    # the winner is chosen, so contacts are needed no longer and never stored in clear
    looked = lookup_dimension(mask_contacts(flagged), dim)
    filled = F.coalesce(F.col("price"), F.col("_dim_price"))
    ok_price = F.col("_ok_date") & filled.isNotNull()
    return looked.select(
        "*",
        (~F.col("_ok_status")).alias("_failed"),
        (F.col("_ok_status") & ~F.col("_ok_date")).alias("_bad_date"),
        (F.col("_ok_date") & F.col("_unknown")).alias("_unknown_kept"),
        (F.col("_ok_date") & F.col("price").isNull() & F.col("_dim_price").isNotNull()).alias("_imputed"),
        (F.col("_ok_date") & filled.isNull()).alias("_no_price"),
        (ok_price & ~valid_quantity("quantity")).alias("_bad_quantity"),
        (ok_price & valid_quantity("quantity")).alias("_final"),
    )


def rule_counts(names: list[str]) -> list[Column]:
    """Aggregates over an :func:`audit_frame`: what each rule counts for each of the feeds."""
    rule_flags = ("_failed", "_bad_date", "_unknown_kept", "_imputed", "_no_price", "_bad_quantity", "_final")
    charged = []
    for i, n in enumerate(names):
        mine = F.col(SOURCE) == F.lit(n)
        charged.append(F.count_if(mine).alias(f"_won_{i}"))
        charged += [F.count_if(mine & F.col(flag)).alias(f"{m}__{i}") for m, flag in zip(SOURCE_METRICS[3:], rule_flags)]
    return charged


def audit_by_source_wide(feeds: dict[str, DataFrame], dim: DataFrame, flags: DataFrame | None = None,
                         counts: DataFrame | None = None) -> DataFrame:
    """One row with a column ``<metric>__<i>`` per source index and metric."""
    names = list(feeds)
    if counts is None:
        counts = (audit_frame(winners_with_source(feeds), dim) if flags is None else flags).agg(*rule_counts(names))
    # the two one-row results side by side
    both = counts.unionByName(count_copies(feeds), allowMissingColumns=True)
    sums = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in both.columns])
    for i in range(len(names)):
        sums = sums.withColumns({
            f"input_rows__{i}": F.col(f"_raw_{i}"),
            f"exact_duplicates_removed__{i}": F.col(f"_raw_{i}") - F.col(f"_distinct_{i}"),
            f"key_duplicates_removed__{i}": F.col(f"_distinct_{i}") - F.col(f"_won_{i}"),
        })
    return sums


def quality_audit_by_source(feeds: dict[str, DataFrame], dim: DataFrame) -> DataFrame:
    """``(source, metric, value)``: each rule's count charged to the feed the row came from."""
    names = list(feeds)
    wide = audit_by_source_wide(feeds, dim)
    stacked = []
    for i, n in enumerate(names):
        for m in SOURCE_METRICS:
            stacked.append(F.struct(F.lit(n).alias("source"), F.lit(m).alias("metric"), F.col(f"{m}__{i}").cast("bigint").alias("value")))
    return wide.select(F.explode(F.array(*stacked)).alias("r")).select("r.*")


def quality_audit(feeds: dict[str, DataFrame], dim: DataFrame, flags: DataFrame | None = None,
                  counts: DataFrame | None = None) -> DataFrame:
    """``(metric, value)`` in rule order; combined rows minus the six removals equals final rows.

    ``flags`` may be a stored :func:`audit_frame` of the same inputs, so that the
    audit and the fact share one pass over the feeds. ``counts`` may be the one
    row of :func:`rule_counts` over such a frame, taken while it was used.
    """
    names = list(feeds)
    wide = audit_by_source_wide(feeds, dim, flags, counts)

    def total(metric: str):
        return sum((F.col(f"{metric}__{i}") for i in range(1, len(names))), F.col(f"{metric}__0"))

    rows = [(f"rows_{n}", F.col(f"input_rows__{i}")) for i, n in enumerate(names)]
    rows.append(("combined_rows", total("input_rows")))
    rows += [(m, total(m)) for m in SOURCE_METRICS[1:]]
    structs = [F.struct(F.lit(m).alias("metric"), v.cast("bigint").alias("value")) for m, v in rows]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def fact_from_flags(flags: DataFrame) -> DataFrame:
    """The cleaned fact from an :func:`audit_frame`: the final rows, standardized, enriched and measured (the flags hold masked contacts).

    It equals :func:`clean_transactions` of the same inputs, because the
    flags carry the same winners, the parsed date and the looked-up sheet row.
    """
    from saleslake.operators.cleaning import standard_channel, standard_city, standard_payment
    from saleslake.functions.text import title

    raw_cols = [c for c in FACT_COLUMNS if c in flags.columns]
    std_cat = standard_category(F.col("category"))
    new = {
        "transaction_date": F.col("_ts"),
        "category": F.when((std_cat == F.lit(UNKNOWN)) & F.col("_matched"), F.col("_dim_category")).otherwise(std_cat),
        "purchase_location": standard_channel(F.col("purchase_location")),
        "city": standard_city(F.col("city")),
        "payment_method": standard_payment(F.col("payment_method")),
        "product_name": F.coalesce(F.col("_dim_name"), title(F.col("product_name"))),
        "price": F.coalesce(F.col("price"), F.col("_dim_price")),
    }
    rows = flags.where(F.col("_final")).select(*[new[c].alias(c) if c in new else F.col(c) for c in raw_cols])
    fact = rows.transform(sale_measures)
    return fact.select(*[c for c in FACT_COLUMNS if c in fact.columns])


def audit_warnings(audit_rows) -> list[str]:
    """Warning texts for failed dates and unknown categories from collected audit rows."""
    values = {r["metric"]: r["value"] for r in audit_rows}
    out = []
    if values.get("invalid_dates_removed"):
        out.append(f"Rows with unparseable dates dropped: {values['invalid_dates_removed']}")
    if values.get("unknown_categories"):
        out.append(f"Rows with unrecognised category mapped to Unknown: {values['unknown_categories']}")
    return out


def total_revenue(fact: DataFrame):
    return fact.agg(money_total("revenue").alias("total_revenue"))


_SQL_DIR = __import__("pathlib").Path(__file__).parent


def cleaning_stages_sql() -> str:
    """The cleaning stages as DuckDB common table expressions (``raw`` ... ``fact``), without ``WITH``."""
    return (_SQL_DIR / "cleaning_stages.sql").read_text()


def over_cleaned_fact(sql: str) -> str:
    """Prefix a query with the stage expressions, so it can read ``fact`` or any earlier stage."""
    body = sql.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {cleaning_stages_sql()},\n{body[5:]}"
    return f"WITH {cleaning_stages_sql()}\n{body}"


def cleaned_fact_sql() -> str:
    """The cleaned fact as one DuckDB statement over ``retail_data1``, ``retail_data2``, ``product_details``."""
    return over_cleaned_fact("SELECT * FROM fact")


# Reference SQL (DuckDB, over the stage expressions) of the audit, in rule order.
QUALITY_AUDIT_SQL = """
SELECT metric, value FROM (VALUES
  (1, 'rows_retail_data1', (SELECT count(*) FROM retail_data1)),
  (2, 'rows_retail_data2', (SELECT count(*) FROM retail_data2)),
  (3, 'combined_rows', (SELECT count(*) FROM raw)),
  (4, 'exact_duplicates_removed', (SELECT count(*) FROM raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw))),
  (5, 'key_duplicates_removed', (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) - (SELECT count(*) FROM deduped)),
  (6, 'failed_payments_removed', (SELECT count(*) FROM deduped) - (SELECT count(*) FROM successful)),
  (7, 'invalid_dates_removed', (SELECT count(*) FROM successful) - (SELECT count(*) FROM standard)),
  (8, 'unknown_categories', (SELECT count(*) FROM standard WHERE category = 'Unknown')),
  (9, 'prices_imputed', (SELECT count(*) FROM standard s JOIN dim d ON s.product_id = d.product_id
                          WHERE s.price IS NULL AND d.dim_price IS NOT NULL)),
  (10, 'prices_irrecoverable_removed', (SELECT count(*) FROM enriched WHERE price IS NULL)),
  (11, 'invalid_quantities_removed', (SELECT count(*) FROM enriched WHERE price IS NOT NULL) - (SELECT count(*) FROM measured)),
  (12, 'final_rows', (SELECT count(*) FROM fact))
) AS t(i, metric, value) ORDER BY i"""
