"""Header validation of the sales feeds: a report and a warning, never a rejection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from saleslake.functions.text import normalize_header
from saleslake.schema import SALES_FIELDS
from saleslake.sources.feeds import warn_missing_fields

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType(), False),
        T.StructField("column", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
    ]
)


def validate_feed_schema(spark: SparkSession, feeds: dict[str, DataFrame], expected=SALES_FIELDS) -> DataFrame:
    """One row per feed and expected column: is some header equal to it after normalization?

    Only the schemas are inspected, so no Spark job runs; the report has
    ``feeds x expected`` rows.
    """
    warn_missing_fields(feeds)
    rows = []
    for name, df in feeds.items():
        have = {normalize_header(c) for c in df.columns}
        rows += [(name, col, col in have) for col in expected]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def validate_schema(sources: dict[str, DataFrame], expected=SALES_FIELDS) -> DataFrame:
    """``(source, column, present)`` for every feed and expected column (a warning, never a rejection)."""
    first = next(iter(sources.values()))
    return validate_feed_schema(first.sparkSession, sources, expected)


def _validation_sql() -> str:
    from saleslake.functions.text import duckdb_strip

    expected = ", ".join(f"({i}, '{c}')" for i, c in enumerate(SALES_FIELDS))
    header = f"replace(lower({duckdb_strip('column_name')}), ' ', '_')"
    return f"""
WITH e(i, col) AS (VALUES {expected}),
h AS (SELECT table_name AS source, {header} AS col FROM information_schema.columns
      WHERE table_name IN ('retail_data1', 'retail_data2')),
s(source) AS (VALUES ('retail_data1'), ('retail_data2'))
SELECT s.source, e.col AS "column", EXISTS (SELECT 1 FROM h WHERE h.source = s.source AND h.col = e.col) AS present
FROM s CROSS JOIN e ORDER BY s.source, e.i"""


# Reference SQL (DuckDB) over the views of the two feeds: expected columns present per feed.
VALIDATE_FEED_SCHEMA_SQL = _validation_sql()
