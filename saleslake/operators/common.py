"""Small building blocks shared by the reporting operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.numbers import MONEY_TYPE
from saleslake.session import checkpoint_dir


def non_null(df: DataFrame, *cols: str) -> DataFrame:
    """Rows with a value in every given column (grouped reports leave NULL keys out)."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def exact_sum(c) -> Column:
    """Order-independent sum of a double column, kept as a decimal until the end."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(MONEY_TYPE))


def as_double(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def safe_ratio(num, den) -> Column:
    """``num / den`` as double, NULL when the denominator is NULL or zero."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def month_index(year="year", month="month") -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m - 1


def stored_once(df: DataFrame) -> DataFrame:
    """A small grouped table, checkpointed so that what is derived from it never cleans the feeds again."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the values of a one-row aggregate (grand totals, a reference date) to every row.

    The aggregate is computed first and its few values become typed literals,
    so no join is needed and nothing but that single row reaches the driver.
    """
    row = one_row.first()
    cols = [F.lit(row[f.name] if row is not None else None).cast(f.dataType).alias(f.name) for f in one_row.schema.fields]
    return df.select("*", *cols)


def growth_over_previous(df: DataFrame, part: list[str], revenue: str = "revenue") -> DataFrame:
    """Add ``prev_revenue`` of the immediately preceding calendar month and ``growth``.

    The window holds one series per partition key (its months), so its size is
    bounded by the calendar, not by the data.
    """
    w = Window.partitionBy(*part).orderBy("_mi")
    with_idx = df.withColumn("_mi", month_index())
    prev_mi = F.lag("_mi").over(w)
    prev_rev = F.lag(revenue).over(w)
    out = with_idx.select(
        "*", F.when(prev_mi == F.col("_mi") - 1, prev_rev).alias("prev_revenue")
    )
    return out.withColumn("growth", safe_ratio(F.col(revenue) - F.col("prev_revenue"), F.col("prev_revenue"))).drop("_mi")

