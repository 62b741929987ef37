"""Duplicate removal and the payment-status rule.

Records of one sale are collapsed with a grouped ``max`` over a struct whose
first field is the payment status. That keeps the record with the greatest
status (case-sensitive code-point order, NULL lowest) and breaks ties by the
remaining columns, so the survivor never depends on partitioning.

A ``max`` over text sorts its rows. They are therefore dealt by key first, so
that only the parts of the shuffle are sorted, whose number the user sets, and
never a whole file split before it, which may not fit in a task's memory. All
records of one sale meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.schema import DEDUP_KEY, RAW_COLUMNS

STATUS = "payment_status"
SUCCESS = "successful"


def tiebreak_columns(df: DataFrame, exclude) -> list[str]:
    """Non-key columns in contract order, then any extra columns by name."""
    exclude = set(exclude)
    known = [c for c in RAW_COLUMNS if c in df.columns and c not in exclude]
    extra = sorted(c for c in df.columns if c not in exclude and c not in RAW_COLUMNS)
    return known + extra


def row_digests(columns) -> tuple[Column, Column]:
    """128 bits in two numbers that are equal for rows equal in ``columns``, missing values included."""
    missing = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    return F.xxhash64(missing, *columns), F.xxhash64(*columns, missing)


def greatest_per_key(df: DataFrame, keys, greatest: Column, name: str = "_winner") -> DataFrame:
    """One row per key with its maximum of ``greatest`` as ``name``, in one exchange and one sort after it.

    Numbers with a fraction are grouped by their text: Spark groups them by a
    normalized value, for which it would exchange and sort the rows again.
    """
    fractions = {k: t for k, t in df.dtypes if k in keys and t in ("double", "float")}
    # adding zero makes -0.0 and 0.0 the same number, as in grouping
    texts = df.withColumns({k: (F.col(k) + F.lit(0.0)).cast("string") for k in fractions}) if fractions else df
    grouped = texts.repartition(*keys).groupBy(*keys).agg(F.max(greatest).alias(name))
    return grouped.select(*[F.col(k).cast(fractions[k]).alias(k) if k in fractions else k for k in keys], name)


def dedup_exact(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one; NULL equals NULL."""
    return df.dropDuplicates()


def dedup_by_priority(df: DataFrame, keys=DEDUP_KEY, order: str = STATUS) -> DataFrame:
    """One row per key: the one whose ``order`` value is greatest (NULL lowest)."""
    keys = list(keys)
    rest = tiebreak_columns(df, keys + [order])
    winner = F.struct(F.col(order), *[F.col(c) for c in rest])
    return greatest_per_key(df, keys, winner).select(*keys, "_winner.*").select(*df.columns)


def is_successful(status_col: str = STATUS):
    """Lower-cased status equals ``successful`` exactly (no trimming; NULL is not)."""
    return F.coalesce(F.lower(F.col(status_col)) == F.lit(SUCCESS), F.lit(False))


def filter_successful(df: DataFrame, status_col: str = STATUS) -> DataFrame:
    return df.where(is_successful(status_col))


def dedup_sales(combined: DataFrame) -> DataFrame:
    """Exact copies and multi-status records collapse, then only successful payments stay.

    The key rule keeps one row per key and therefore subsumes the exact rule,
    so a single grouped aggregate implements both.
    """
    return filter_successful(dedup_by_priority(combined))


# Reference SQL (DuckDB, over the cleaning stage expressions).
DEDUP_SALES_SQL = "SELECT * FROM successful"
