"""Shards of near equal size by sampled splitters.

Rows are ordered by the hash of their text. A sample drawn in proportion to
size gives quantile boundaries in that order, which cut the rows into many
ranges; ranges that still turn out overfull are sampled again and cut further.
The measured ranges then fill the shards. Equal texts lie next to each other
and share a shard, unless they alone overfill one. Where they make up a good
part of a shard, doc_id cuts them into ranges of their own. Only keys and sizes
move, never the texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from saleslake.llm.storage import stored

RANGES_PER_SHARD = 128
#: Sampled keys per boundary.
SAMPLES = 8
#: Equal texts that make up so much of a shard are cut into ranges by doc_id.
HEAVY = 0.05
#: A range is overfull above so many times the mean size.
OVERFULL = 4.0


def range_of(key: np.ndarray, doc_id: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of the sorted (key, doc_id) boundaries lie at or below each row."""
    keys = np.ascontiguousarray(bounds[:, 0])
    low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
    for k in np.unique(key[high > low]):
        rows = key == k
        a, b = np.searchsorted(keys, k, "left"), np.searchsorted(keys, k, "right")
        low[rows] = a + np.searchsorted(np.ascontiguousarray(bounds[a:b, 1]), doc_id[rows], "right")
    return low


def _boundaries(sample: np.ndarray, heavy: np.ndarray) -> np.ndarray:
    """The sampled (key, doc_id) rows as sorted boundaries; only heavy keys are cut by doc_id."""
    bounds = sample.copy()
    bounds[~np.isin(bounds[:, 0], heavy), 1] = np.iinfo(np.int64).min
    return np.unique(bounds, axis=0).reshape(-1, 2)


def _quantiles(sample: np.ndarray, ranges: int) -> np.ndarray:
    rows = sample[np.lexsort((sample[:, 1], sample[:, 0]))]
    return rows[np.linspace(0, len(rows) - 1, ranges + 1).astype(int)[1:-1]] if len(rows) else rows


def _with_range(rows: DataFrame, bounds: np.ndarray) -> DataFrame:
    @F.pandas_udf("long")
    def find(key: pd.Series, doc_id: pd.Series) -> pd.Series:
        return pd.Series(range_of(key.to_numpy(np.int64), doc_id.to_numpy(np.int64), bounds))

    return rows.withColumn("range", find("key", F.coalesce("doc_id", F.lit(0))))


def _sampled(rows: DataFrame, size: int, wanted: int) -> np.ndarray:
    """About ``wanted`` keys, each row drawn with a chance in proportion to its size, the same ones on every run."""
    draw = F.pmod(F.xxhash64(F.lit(3), "doc_id", "key"), F.lit(1 << 30)) / float(1 << 30)
    picked = rows.where(draw < F.col("size") * (wanted / max(1, size))).select("key", F.coalesce("doc_id", F.lit(0)).alias("doc_id"))
    return picked.toPandas().to_numpy(np.int64).reshape(-1, 2)


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Spread documents over ``shards`` shards of near equal bytes.

    Returns one row per row of ``docs``: doc_id, size (bytes of the text in
    UTF-8 plus one; null texts count as empty), text_crc32, shard (from 0) and
    slot (place in the shard, without gaps from 0). Rows that repeat an id are
    placed each for themselves. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    # at most shards / HEAVY keys
    heavy = rows.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > HEAVY * total / shards)
    heavy = heavy.toPandas()
    whole = set(heavy["key"][heavy["bytes"] <= total / shards])  # these stay in one shard
    heavy = heavy["key"].to_numpy(np.int64)
    # no range holds a heavy key and another one
    edges = np.concatenate([heavy, heavy[heavy < np.iinfo(np.int64).max] + 1])
    edges = np.stack([edges, np.full(len(edges), np.iinfo(np.int64).min)], axis=1)
    bounds = _boundaries(_quantiles(_sampled(rows, total, SAMPLES * ranges), ranges), heavy)
    bounds = np.unique(np.concatenate([bounds, edges]), axis=0)
    while True:
        placed = _with_range(rows, bounds)
        held = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).toPandas()
        over = held[(held["bytes"] > OVERFULL * total / ranges) & (held["n"] > 1)]
        inside = placed.where(F.col("range").isin([int(x) for x in over["range"]]))
        more = _sampled(inside, int(over["bytes"].sum()), SAMPLES * len(over) * int(OVERFULL)) if len(over) else np.zeros((0, 2), np.int64)
        wider = np.unique(np.concatenate([bounds, _boundaries(more, heavy)]), axis=0)
        if len(wider) == len(bounds):  # nothing is overfull, or only what a single text fills
            break
        bounds = wider

    # the largest range goes to the lightest shard, with all ranges of the same text
    starts = {r: int(bounds[r - 1, 0]) if r else None for r in held["range"]}
    held["unit"] = [f"key {starts[r]}" if starts[r] in whole else f"range {r}" for r in held["range"]]
    held["together"] = held.groupby("unit")["bytes"].transform("sum")
    full, rows_in, place, shard_of = np.zeros(shards, np.int64), np.zeros(shards, np.int64), [], {}
    in_turn = held.sort_values(["together", "unit", "range"], ascending=[False, True, True])
    for r, size, n, unit in in_turn[["range", "bytes", "n", "unit"]].itertuples(index=False):
        to = shard_of.setdefault(unit, int(np.lexsort((rows_in, full))[0]))
        place.append((int(r), to, int(rows_in[to])))
        full[to], rows_in[to] = full[to] + size, rows_in[to] + n
    shard = np.full(len(bounds) + 1, -1)
    first = np.zeros(len(bounds) + 1, np.int64)
    for r, to, at in place:
        shard[r], first[r] = to, at

    @F.pandas_udf("shard int, first long")
    def placement(r: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"shard": shard[r], "first": first[r]})

    within = F.row_number().over(Window.partitionBy("range").orderBy("key", "doc_id"))
    return placed.withColumn("slot", within - 1).withColumn("to", placement("range")).select(
        "doc_id", "size", "text_crc32", "to.shard", (F.col("to.first") + F.col("slot")).alias("slot"))
