"""Exact global ranks without a single-task window.

A window with no partition key sorts everything in one task. Here the
distinct values are counted first (so a value shared by many rows is one row),
dealt into ranges and ranked inside each; the range totals (one row per range)
give each range its offset. Spark chooses the number of ranges by the size of
the data. The ranges are stored, so a recomputed task finds the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.operators.common import stored_once


def count_less_than(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: how many rows of ``df`` have a strictly smaller non-NULL ``col``."""
    values = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("_n"))
    ranged = stored_once(values.repartitionByRange(col).withColumn("_rid", F.spark_partition_id()))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_rid").agg(F.sum("_n").alias("_rn"))
    # one row per range, so a single ordered window is fine
    offsets = totals.select("_rid", F.coalesce(F.sum("_rn").over(before.orderBy("_rid")), F.lit(0)).alias("_off"))
    below = F.coalesce(F.sum("_n").over(before.partitionBy("_rid").orderBy(col)), F.lit(0))
    ranks = ranged.withColumn("_below", below).join(offsets, "_rid").select(col, (F.col("_off") + F.col("_below")).alias(out))
    return df.join(ranks, col, "left")


def count_greater_than(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: how many rows of ``df`` have a strictly greater non-NULL ``col``."""
    neg = df.withColumn("_neg", -F.col(col))
    return count_less_than(neg, "_neg", out).drop("_neg")
