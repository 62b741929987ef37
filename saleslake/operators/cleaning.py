"""Row-wise cleaning stages of the sales fact.

Each stage is a ``DataFrame -> DataFrame`` function that keeps every other
column as it is, so stages compose with ``DataFrame.transform`` and Catalyst
fuses them into one projection and filter per stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions.dates import parse_sale_date, parse_stripped_date
from saleslake.functions.masking import mask_email, mask_phone
from saleslake.functions.numbers import plain_decimal
from saleslake.functions.text import capitalize, strip, title

# Category spellings (stripped, lower-case) and the standard name each maps to.
CATEGORY_ALIASES: dict[str, str] = {
    "elec": "Electronics",
    "electronics": "Electronics",
    "cloth": "Clothing",
    "clothing": "Clothing",
    "furn": "Furniture",
    "furniture": "Furniture",
    "home": "Home Appliances",
    "home appliances": "Home Appliances",
}
UNKNOWN = "Unknown"
STANDARD_CATEGORIES = ("Electronics", "Clothing", "Furniture", "Home Appliances")

# Whole payment-method values replaced after title-casing.
PAYMENT_OVERRIDES: dict[str, str] = {"Upi": "UPI", "Netbanking": "NetBanking"}


def _replace_columns(df: DataFrame, new: dict[str, Column]) -> DataFrame:
    return df.select(*[new[c].alias(c) if c in new else F.col(c) for c in df.columns])


def parsed_date(df: DataFrame, col: str = "transaction_date") -> Column:
    return parse_sale_date(col, df.schema[col].dataType)


def with_parsed_date(df: DataFrame, col: str = "transaction_date", out: str = "_ts") -> DataFrame:
    """Add the parsed date as ``out``.

    Text is stripped and read inside generators, which the optimizer does not
    merge into later filters, so each is evaluated once per row.
    """
    if df.schema[col].dataType.simpleString() != "string":
        return df.withColumn(out, parsed_date(df, col))
    stripped = df.select("*", F.explode(F.array(strip(F.col(col)))).alias("_date_text"))
    return stripped.select("*", F.explode(F.array(parse_stripped_date("_date_text"))).alias(out)).drop("_date_text")


def parse_sale_dates(df: DataFrame, col: str = "transaction_date") -> DataFrame:
    """Read mixed dates into timestamps and drop records whose date cannot be read."""
    parsed = with_parsed_date(df, col)
    return parsed.where(F.col("_ts").isNotNull()).select(*[F.col("_ts").alias(c) if c == col else F.col(c) for c in df.columns])


def standard_category(c) -> Column:
    """Alias-mapped category; anything else, NULL and empty included, is ``Unknown``."""
    pairs = []
    for k, v in CATEGORY_ALIASES.items():
        pairs += [F.lit(k), F.lit(v)]
    key = F.lower(strip(c))
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key), F.lit(UNKNOWN))


def standard_payment(c) -> Column:
    """Stripped, title-cased, then whole-value overrides (``Upi`` gives ``UPI``)."""
    pairs = []
    for k, v in PAYMENT_OVERRIDES.items():
        pairs += [F.lit(k), F.lit(v)]
    t = title(strip(c))
    return F.coalesce(F.try_element_at(F.create_map(*pairs), t), t)


def standard_channel(c) -> Column:
    return capitalize(strip(c))


def standard_city(c) -> Column:
    return title(strip(c))


def standardize_sale_text(df: DataFrame) -> DataFrame:
    """Standard spellings of category, purchase channel, city and payment method."""
    return _replace_columns(
        df,
        {
            "category": standard_category(F.col("category")),
            "purchase_location": standard_channel(F.col("purchase_location")),
            "city": standard_city(F.col("city")),
            "payment_method": standard_payment(F.col("payment_method")),
        },
    )


def valid_quantity(c) -> Column:
    """Quantity present, not NaN and positive; fractions pass."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))


def normalized_discount(df: DataFrame, col: str = "discount") -> Column:
    """Plain decimal text as a number, anything else 0, clamped to [0, 1]."""
    dtype = df.schema[col].dataType.simpleString()
    c = F.col(col)
    value = plain_decimal(c) if dtype == "string" else F.when(~F.isnan(c.cast("double")), c.cast("double"))
    # the value is named once: the generated method of the whole stage must stay small enough to be compiled
    return F.least(F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))


def sale_measures(df: DataFrame) -> DataFrame:
    """Drop unusable quantities, normalize discounts, derive revenue and calendar fields."""
    kept = df.where(valid_quantity("quantity"))
    kept = _replace_columns(kept, {"discount": normalized_discount(kept)})
    ts = F.col("transaction_date")
    return kept.select(
        "*",
        (F.col("price") * F.col("quantity") * (F.lit(1.0) - F.col("discount"))).alias("revenue"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.date_format(ts, "MMMM").alias("month_name"),
        F.quarter(ts).alias("quarter"),
    )


def mask_contacts(df: DataFrame) -> DataFrame:
    """Hash email local parts and mask phones; only those two columns change."""
    return _replace_columns(df, {"email": mask_email(F.col("email")), "phone": mask_phone(F.col("phone"))})


# Reference SQL (DuckDB, over the cleaning stage expressions) of each stage.
PARSE_SALE_DATES_SQL = "SELECT * FROM dated WHERE transaction_date IS NOT NULL"
STANDARDIZE_SALE_TEXT_SQL = "SELECT * FROM standard"
SALE_MEASURES_SQL = "SELECT * FROM derived"
MASK_CONTACTS_SQL = "SELECT * FROM fact"


# -- single-rule operators ----------------------------------------------------
# The stage functions above fuse these rules into one projection per stage;
# each rule is also available on its own.

def parse_mixed_dates(df: DataFrame, col: str = "transaction_date", layouts=None) -> DataFrame:
    """Replace a mixed date column by its ``timestamp_ntz`` reading (unreadable values become NULL)."""
    from saleslake.functions.dates import DEFAULT_LAYOUTS

    expr = parse_sale_date(col, df.schema[col].dataType, layouts or DEFAULT_LAYOUTS)
    return _replace_columns(df, {col: expr})


def drop_invalid_dates(df: DataFrame, col: str = "transaction_date") -> DataFrame:
    return df.where(F.col(col).isNotNull())


def standardize_category(df: DataFrame, aliases: dict[str, str] | None = None, col: str = "category") -> DataFrame:
    """Map stripped, lower-cased spellings through ``aliases``; anything else becomes ``Unknown``."""
    if aliases is None:
        return _replace_columns(df, {col: standard_category(F.col(col))})
    pairs = [x for k, v in aliases.items() for x in (F.lit(k.lower()), F.lit(v))]
    mapped = F.try_element_at(F.create_map(*pairs), F.lower(strip(F.col(col))))
    return _replace_columns(df, {col: F.coalesce(mapped, F.lit(UNKNOWN))})


def standardize_channel(df: DataFrame, col: str = "purchase_location") -> DataFrame:
    return _replace_columns(df, {col: standard_channel(F.col(col))})


def standardize_city(df: DataFrame, col: str = "city") -> DataFrame:
    return _replace_columns(df, {col: standard_city(F.col(col))})


def standardize_payment(df: DataFrame, overrides: dict[str, str] | None = None, col: str = "payment_method") -> DataFrame:
    """Strip and title-case, then replace whole values by ``overrides`` (``Upi`` to ``UPI`` by default)."""
    if overrides is None:
        return _replace_columns(df, {col: standard_payment(F.col(col))})
    t = title(strip(F.col(col)))
    pairs = [x for k, v in overrides.items() for x in (F.lit(k), F.lit(v))]
    return _replace_columns(df, {col: F.coalesce(F.try_element_at(F.create_map(*pairs), t), t)})


def filter_valid_quantity(df: DataFrame, col: str = "quantity") -> DataFrame:
    return df.where(valid_quantity(col))


def normalize_discount(df: DataFrame, col: str = "discount") -> DataFrame:
    return _replace_columns(df, {col: normalized_discount(df, col)})


def add_revenue(df: DataFrame) -> DataFrame:
    """``revenue = price * quantity * (1 - discount)``, unrounded."""
    return df.withColumn("revenue", F.col("price") * F.col("quantity") * (F.lit(1.0) - F.col("discount")))


def add_calendar(df: DataFrame, col: str = "transaction_date") -> DataFrame:
    """Calendar ``year``, ``month``, English ``month_name`` and ``quarter`` of a timestamp column."""
    ts = F.col(col)
    return df.select(
        "*",
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.date_format(ts, "MMMM").alias("month_name"),
        F.quarter(ts).alias("quarter"),
    )
