"""Numeric helpers: strict number parsing, money sums and half-to-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.functions.text import _col, strip

# A plain decimal number: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Money is summed as a fixed-point decimal so that totals do not depend on
# the order in which partitions are combined.
MONEY_TYPE = T.DecimalType(28, 6)


def plain_decimal(c, to: str = "double") -> Column:
    """The stripped text as a number when it is a plain decimal, else NULL.

    ``nan``, ``1e3``, ``10%`` and ``N/A`` are not plain decimals.
    """
    s = strip(_col(c).cast("string"))
    if to == "bigint":
        value = s.try_cast(T.DecimalType(38, 6)).try_cast("bigint")
    else:
        value = s.try_cast(to)
    return F.when(s.rlike(PLAIN_DECIMAL), value)


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def number_text(c, dtype: T.DataType) -> Column:
    """Render a value as text; whole floating numbers lose their fraction (``9876543210``)."""
    c = _col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e18))
        return F.when(F.isnan(c), None).when(whole, c.cast("bigint").cast("string")).otherwise(
            c.cast(T.DecimalType(38, 10)).cast("double").cast("string")
        )
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def money_sum(c) -> Column:
    """Sum of a money column through a fixed-point decimal, returned as double."""
    return F.sum(_col(c).cast(MONEY_TYPE)).cast("double")


def money_total(c) -> Column:
    """Like :func:`money_sum` but 0.0 rather than NULL over no rows."""
    return F.coalesce(money_sum(c), F.lit(0.0))


def round_half_even(c, places: int = 2) -> Column:
    """Scale, round half to even and scale back, as NumPy's ``round`` does."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)
