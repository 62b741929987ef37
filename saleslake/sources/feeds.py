"""Reading the sales feeds and the product sheet, and conforming them to the contract.

Each feed's headers are normalized before anything else (strip, lower-case,
spaces to underscores), then every contract column is cast to its raw type so
that feeds from different systems union by name. Mixed cells (dates,
discounts, phones) stay text; NaN quantities and prices become NULL.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.functions.dates import strip_sql
from saleslake.functions.numbers import PLAIN_DECIMAL
from saleslake.functions.text import normalize_header
from saleslake.schema import DIMENSION_NAME, FEED_EXTRAS, FEED_NAMES, RAW_TYPES, SALES_FIELDS

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feeds(spark: SparkSession, data_dir: str, names=FEED_NAMES) -> dict[str, DataFrame]:
    """The raw sales feeds by name."""
    return {n: read_table(spark, data_dir, n) for n in names}


def read_dimension(spark: SparkSession, data_dir: str, name: str = DIMENSION_NAME) -> DataFrame:
    return read_table(spark, data_dir, name)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename headers by the shared rule; two headers that collide are an error."""
    names = [normalize_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {raw!r} both normalize to {new!r}")
        seen[new] = raw
    if names == list(df.columns):
        return df
    return df.toDF(*names)


def _number_text_sql(c: str) -> str:
    """SQL of :func:`number_text` for a floating column: whole numbers without a fraction."""
    return (
        f"CASE WHEN isnan({c}) THEN NULL WHEN {c} = floor({c}) AND abs({c}) < 1e18 "
        f"THEN CAST(CAST({c} AS BIGINT) AS STRING) "
        f"ELSE CAST(CAST(CAST({c} AS DECIMAL(38,10)) AS DOUBLE) AS STRING) END"
    )


def _plain_decimal_sql(c: str, to: str) -> str:
    """SQL of :func:`plain_decimal`: the stripped text as a number when it is a plain decimal."""
    s = strip_sql(f"CAST({c} AS STRING)")
    value = f"TRY_CAST(TRY_CAST({s} AS DECIMAL(38,6)) AS BIGINT)" if to == "bigint" else f"TRY_CAST({s} AS DOUBLE)"
    pattern = PLAIN_DECIMAL.replace("\\", "\\\\")
    return f"CASE WHEN {s} RLIKE '{pattern}' THEN {value} END"


def _conform_sql(name: str, have: T.DataType, want: T.DataType) -> str:
    """SQL casting one raw column to its contract type."""
    c = f"`{name}`"
    floating = isinstance(have, (T.DoubleType, T.FloatType))
    if name == "phone" or isinstance(want, T.StringType):
        if floating:
            return _number_text_sql(c)
        return f"CAST({c} AS STRING)"
    if isinstance(want, T.LongType):
        if isinstance(have, T.StringType):
            return _plain_decimal_sql(c, "bigint")
        if floating:
            return f"CAST(CASE WHEN NOT isnan({c}) THEN {c} END AS BIGINT)"
        return f"CAST({c} AS BIGINT)"
    if isinstance(want, T.DoubleType):
        value = _plain_decimal_sql(c, "double") if isinstance(have, T.StringType) else f"CAST({c} AS DOUBLE)"
        return f"CASE WHEN NOT isnan({value}) THEN {value} END"
    return f"CAST({c} AS {want.simpleString()})"


def conform_feed(df: DataFrame, keep_extras: bool = True, also: tuple[str, ...] = ()) -> DataFrame:
    """Normalize headers and cast the sixteen sales fields to their raw types.

    Missing fields become typed NULL columns. ``exported_at`` and
    ``store_code`` are kept (NULL when absent) unless ``keep_extras`` is false;
    other extra columns are dropped unless named in ``also``. The casts are one SQL projection, built in
    a single call.
    """
    df = normalize_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    wanted = dict(RAW_TYPES)
    if keep_extras:
        wanted.update(FEED_EXTRAS)
    exprs = []
    for name, want in wanted.items():
        if name in types:
            exprs.append(f"{_conform_sql(name, types[name], want)} AS `{name}`")
        else:
            exprs.append(f"CAST(NULL AS {want.simpleString()}) AS `{name}`")
    return df.selectExpr(*exprs, *[f"`{c}`" for c in also])


def missing_fields(df: DataFrame) -> list[str]:
    """Expected sales fields that a feed's normalized header lacks."""
    have = {normalize_header(c) for c in df.columns}
    return [c for c in SALES_FIELDS if c not in have]


def union_sources(feeds: dict[str, DataFrame], source_col: str | None = None, keep_extras: bool = True) -> DataFrame:
    """``UNION ALL`` of the conformed feeds, aligned by column name.

    With ``source_col`` each row carries the name of the feed it came from.
    """
    out = None
    for name, df in feeds.items():
        part = conform_feed(df, keep_extras)
        if source_col:
            part = part.withColumn(source_col, F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        raise ValueError("no feeds given")
    return out


def warn_missing_fields(feeds: dict[str, DataFrame]) -> dict[str, list[str]]:
    """Log a warning per feed whose header lacks expected fields; never rejects a feed."""
    report = {}
    for name, df in feeds.items():
        missing = missing_fields(df)
        report[name] = missing
        if missing:
            log.warning("Schema mismatch in %s: missing columns %s", name, ", ".join(missing))
    return report
