"""Behavioural customer segments: k-means on recency, frequency and spend.

Features are standardized with one global aggregate, then Lloyd iterations
run as Spark jobs: each assigns every customer to the nearest of the ``k``
centers (held as literals in the expression) and averages each segment in a
grouped aggregate, so only ``k`` centers ever reach the driver. The features
are checkpointed once, so the iterations never rebuild the RFM lineage. The
loop stops at a fixed point: the centers are the means of their members and
recomputing the assignment changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.operators.customers import customer_rfm

FEATURES = ("_f0", "_f1", "_f2")


def segment_features(rfm: DataFrame) -> DataFrame:
    """Standardized recency, log frequency and log spend (population SD; a constant feature gives 0)."""
    raw = rfm.select(
        "customer_id",
        F.col("recency_days").cast("double").alias("_r0"),
        F.log1p(F.col("frequency").cast("double")).alias("_r1"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("_r2"),
    )
    stats = raw.agg(*[F.avg(f"_r{i}").alias(f"_m{i}") for i in range(3)], *[F.stddev_pop(f"_r{i}").alias(f"_s{i}") for i in range(3)]).first()
    cols = []
    for i in range(3):
        mean, sd = stats[f"_m{i}"], stats[f"_s{i}"]
        if sd is None or sd == 0:
            cols.append(F.lit(0.0).alias(f"_f{i}"))
        else:
            cols.append(((F.col(f"_r{i}") - F.lit(mean)) / F.lit(sd)).alias(f"_f{i}"))
    return raw.select("customer_id", *cols)


def _assign(df: DataFrame, centers: list[tuple[float, ...]]):
    dists = [
        sum(((F.col(f) - F.lit(c[j])) ** 2 for j, f in enumerate(FEATURES)), F.lit(0.0)) for c in centers
    ]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    seg = F.coalesce(*[F.when(d == best, F.lit(i)) for i, d in enumerate(dists)])
    return seg, best


def _means(df: DataFrame, seg) -> dict[int, tuple[float, ...]]:
    rows = df.groupBy(seg.alias("segment")).agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
    return {r["segment"]: tuple(r[f] for f in FEATURES) for r in rows}


def kmeans(features: DataFrame, k: int = 4) -> DataFrame:
    """``(customer_id, segment)`` at a fixed point of Lloyd's algorithm: no customer changes segment any more.

    There are fewer than ``k`` segments only if fewer customers differ in their features.
    """
    score = sum((F.col(f) for f in FEATURES), F.lit(0.0))
    bounds = features.select(score.alias("_s")).approxQuantile("_s", [(i + 1) / k for i in range(k - 1)], 0.0)
    before = F.lit(0)
    for b in bounds:
        before = before + F.when(score > F.lit(b), 1).otherwise(0)
    found = _means(features, before)
    centers = [found[i] for i in sorted(found)]
    if not centers:
        return features.select("customer_id", F.lit(0).alias("segment"))
    k = min(k, features.select(*FEATURES).distinct().limit(k).count())
    while True:
        while len(centers) < k:
            _, dist = _assign(features, centers)
            far = features.select(*FEATURES, dist.alias("_d")).orderBy(F.desc("_d")).first()
            centers.append(tuple(far[f] for f in FEATURES))
        seg, _ = _assign(features, centers)
        rows = features.groupBy(seg.alias("segment")).agg(*[F.avg(f).alias(f) for f in FEATURES], F.count_if(seg != before).alias("moved")).collect()
        if not sum(r["moved"] for r in rows):
            return features.select("customer_id", seg.cast("int").alias("segment"))
        centers, before = [tuple(r[f] for f in FEATURES) for r in sorted(rows, key=lambda r: r["segment"])], seg
        if len(centers) < k:
            before = F.lit(-1)  # a segment ran empty: the numbers no longer correspond


def customer_segments(fact: DataFrame, k: int = 4) -> DataFrame:
    features = segment_features(customer_rfm(fact)).checkpoint(eager=True)
    return kmeans(features, k)
