"""Masking operators over DataFrames (the column expressions live in :mod:`saleslake.functions.masking`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions import masking


def mask_email(df: DataFrame, col: str = "email") -> DataFrame:
    """Replace the local part of each address by the first 8 hex digits of its SHA-256; else ``***``."""
    return df.withColumn(col, masking.mask_email(F.col(col)))


def mask_phone(df: DataFrame, col: str = "phone") -> DataFrame:
    """Keep the last four characters behind ``XXXXXX``; short or missing values become ten ``X``."""
    return df.withColumn(col, masking.mask_phone(F.col(col)))
