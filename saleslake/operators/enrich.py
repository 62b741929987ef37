"""Enrichment of sale records from the product sheet.

The sheet is first reduced to its latest row per product (greatest ``_ord``),
which makes the lookup many-to-one, so the left join never multiplies a sale.
One join serves the name correction, the price fill and the category
back-fill. The sheet is small next to the feeds; Spark broadcasts it when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
falls back to a shuffled join, so no broadcast happens without a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.text import title
from saleslake.operators.cleaning import UNKNOWN

ORDER_COL = "_ord"


def prepare_dimension(dim: DataFrame, key: str = "product_id", order: str = ORDER_COL) -> DataFrame:
    """One row per non-NULL key: the one with the greatest ``order``, NULL values kept."""
    others = [c for c in dim.columns if c not in (key, order)]
    if order not in dim.columns:
        raise ValueError(f"the product sheet needs an order column {order!r} to pick the latest row")
    latest = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_latest")
    return (
        dim.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(latest)
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in [order] + others])
    )


def lookup_dimension(df: DataFrame, dim: DataFrame, key: str = "product_id") -> DataFrame:
    """Left-join the latest sheet row; adds ``_dim_name``, ``_dim_category``, ``_dim_price``, ``_matched``."""
    latest = prepare_dimension(dim, key).select(
        F.col(key).alias("_dim_key"),
        F.col("product_name").alias("_dim_name"),
        F.col("category").alias("_dim_category"),
        F.col("price").alias("_dim_price"),
    )
    joined = df.join(latest, df[key] == latest["_dim_key"], "left")
    return joined.withColumn("_matched", F.col("_dim_key").isNotNull()).drop("_dim_key")


def enriched_columns():
    """Corrected product name, filled price and back-filled category over a looked-up frame."""
    name = F.coalesce(F.col("_dim_name"), title(F.col("product_name")))
    price = F.coalesce(F.col("price"), F.col("_dim_price"))
    category = (
        F.when((F.col("category") == F.lit(UNKNOWN)) & F.col("_matched"), F.col("_dim_category"))
        .otherwise(F.col("category"))
    )
    return {"product_name": name, "price": price, "category": category}


def enrich_from_products(df: DataFrame, dim: DataFrame) -> DataFrame:
    """Correct names, fill missing prices, back-fill unknown categories; drop records without a price."""
    cols = df.columns
    new = enriched_columns()
    looked = lookup_dimension(df, dim)
    return looked.select(*[new[c].alias(c) if c in new else F.col(c) for c in cols]).where(
        F.col("price").isNotNull()
    )


# Reference SQL (DuckDB, over the cleaning stage expressions).
ENRICH_FROM_PRODUCTS_SQL = "SELECT * FROM enriched WHERE price IS NOT NULL"


# -- single-rule operators ----------------------------------------------------
# ``enrich_from_products`` applies all three lookups over one join; these
# apply one rule each (one join each) for callers that need only that rule.

def _with_rule(df: DataFrame, dim: DataFrame, column: str) -> DataFrame:
    looked = lookup_dimension(df, dim)
    return looked.select(*[enriched_columns()[c].alias(c) if c == column else F.col(c) for c in df.columns])


def correct_product_name(df: DataFrame, dim: DataFrame) -> DataFrame:
    """The sheet's name verbatim when the product matches and it is not NULL, else the title-cased feed name."""
    return _with_rule(df, dim, "product_name")


def impute_price(df: DataFrame, dim: DataFrame) -> DataFrame:
    """Fill a missing price from the sheet; a present price always wins."""
    return _with_rule(df, dim, "price")


def backfill_category(df: DataFrame, dim: DataFrame) -> DataFrame:
    """Replace ``Unknown`` by the matched sheet category verbatim (NULL included)."""
    return _with_rule(df, dim, "category")


def drop_missing_price(df: DataFrame) -> DataFrame:
    return df.where(F.col("price").isNotNull())
