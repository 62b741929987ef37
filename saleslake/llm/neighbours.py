"""Approximate nearest neighbours by cosine, with an adaptive scan of the dimensions.

Vectors are scaled to length one, rotated by a random orthogonal matrix and
put into lists around centroids fitted on a sample. A query probes the lists
nearest to it; how many follows from the data: for a sample of the queries all
vectors are compared, which shows how many lists hold the wanted share of the
true neighbours. Within a list the rotated vectors lie in blocks of dimensions:
after each block a test on the partial distance drops the candidates that are
almost surely farther than the best ones known, so most candidates cost a
fraction of their dimensions. What is left is scored exactly on the original
vectors.

Of equal vectors only the few with the smallest ids can be among a query's
nearest, and equal queries share one search; so a vector held by a third of
all rows costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from saleslake.llm.storage import stored

#: Vectors that the centroids are fitted on, at most about.
FIT_SAMPLE = 20_000
LIST_SIZE, MOST_LISTS = 512, 2048
#: Candidates and queries that meet in one task at once.
BLOCK_ROWS = 4096
DIMENSION_BLOCK = 16
#: Queries compared with all vectors to find the number of lists to probe.
TRIAL_QUERIES = 200
#: Standard errors by which an estimated distance must exceed the best known one before a candidate is dropped.
CERTAINTY = 2.1


@dataclass
class ListIndex:
    rotation: np.ndarray
    centroids: np.ndarray

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ self.rotation).astype(np.float32)

    def nearest_lists(self, rotated: np.ndarray, probes: int) -> np.ndarray:
        near = rotated @ self.centroids.T
        return np.argsort(-near, axis=1, kind="stable")[:, :probes]


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    finite = f"forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return F.expr(f"coalesce(size({vector}) > 0 and {finite} and exists({vector}, x -> x != 0), false)")


def fit_lists(vectors: DataFrame, rows: int, seed: int = 23) -> ListIndex:
    """Rotation and centroids from a random sample of about ``FIT_SAMPLE`` vectors."""
    sample = vectors.sample(min(1.0, FIT_SAMPLE / max(1, rows)), seed).select("v").toPandas()["v"]
    if not len(sample):
        sample = vectors.limit(1).select("v").toPandas()["v"]
    x = np.stack(sample.to_numpy()).astype(np.float64)
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(x.shape[1],) * 2))[0]
    index = ListIndex(rotation, np.zeros((0, x.shape[1]), np.float32))
    x = index.rotated(x)
    lists = int(np.clip(rows // LIST_SIZE, 1, min(MOST_LISTS, len(x))))
    centroids = x[rng.choice(len(x), lists, replace=False)]
    for _ in range(8):
        near = (x @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, x)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(size > 0, sums / np.maximum(size, 1e-12), centroids).astype(np.float32)
    index.centroids = centroids
    return index


def scan(query: np.ndarray, blocks: list[np.ndarray], k: int) -> np.ndarray:
    """Rows that may be among the ``k`` nearest to a rotated query; ``blocks`` hold its dimensions in turn."""
    dims, alive, partial, seen, limit = len(query), None, None, 0, np.inf
    for b in blocks:
        part = b if alive is None else b[alive]
        step = ((part - query[seen:seen + b.shape[1]]) ** 2).sum(axis=1)
        partial = step if partial is None else partial + step
        seen += b.shape[1]
        if alive is None:
            alive = np.arange(len(b))
            if len(b) > k:  # full distances of the most promising rows bound the k-th best
                first = np.argpartition(partial, k - 1)[:k]
                at, full = seen, partial[first].copy()
                for c in blocks[1:]:
                    full += ((c[first] - query[at:at + c.shape[1]]) ** 2).sum(axis=1)
                    at += c.shape[1]
                limit = float(full.max())
        spread = (1 + CERTAINTY / np.sqrt(seen)) ** 2 if seen < dims else 1.0
        keep = partial * (dims / seen) <= limit * spread + 1e-5
        alive, partial = alive[keep], partial[keep]
    return alive


def _closest(trial: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` closest vectors of each task to each trial query, never the query's own, with their lists."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score, found = np.zeros((len(trial), 0), np.float32), np.zeros((len(trial), 0), np.int32)
        for pdf in batches:
            if len(pdf):
                near = trial @ np.stack(pdf["r"].to_numpy()).T
                near[ids[:, None] == pdf["id"].to_numpy()] = -np.inf
                score = np.hstack([score, near])
                found = np.hstack([found, np.broadcast_to(pdf["list"].to_numpy(np.int32), near.shape)])
                top = np.argsort(-score, axis=1, kind="stable")[:, :k]
                score, found = np.take_along_axis(score, top, 1), np.take_along_axis(found, top, 1)
        row, at = np.nonzero(np.isfinite(score))
        yield pd.DataFrame({"trial": row.astype(np.int32), "score": score[row, at], "list": found[row, at]})

    return compare


def needed_probes(index: ListIndex, indexed: DataFrame, queries: DataFrame, k: int, recall: float) -> int:
    """Least number of lists that hold the share ``recall`` of the true ``k`` nearest, over a sample of the queries."""
    lists = len(index.centroids)
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(TRIAL_QUERIES).toPandas()
    if lists == 1 or not len(sample):
        return lists
    trial = index.rotated(np.stack(sample["v"].to_numpy()))
    closest = indexed.select("id", "r", "list").mapInPandas(_closest(trial, sample["id"].to_numpy(), k), "trial int, score float, list int")
    rank = F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("score")))
    true = closest.withColumn("n", rank).where(F.col("n") <= k).select("trial", "list").toPandas()
    if not len(true):
        return lists
    place = np.argsort(index.nearest_lists(trial, lists), axis=1)[true["trial"], true["list"]]
    return int(np.sort(place)[int(np.ceil(recall * len(place))) - 1]) + 1


def _best(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Exact cosines in double precision; ties go to the smaller id."""
    dot = (vectors * query).sum(axis=1)
    score = dot / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))
    order = np.lexsort((ids, -score))[:k]
    return ids[order], score[order]


def _search_block(k: int):
    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(queries):
            rotated = np.stack(candidates["r"].to_numpy())
            blocks = [np.ascontiguousarray(rotated[:, at:at + DIMENSION_BLOCK]) for at in range(0, rotated.shape[1], DIMENSION_BLOCK)]
            vectors, ids = np.stack(candidates["v"].to_numpy()).astype(np.float64), candidates["id"].to_numpy()
            for q, r, v in zip(queries["id"], queries["r"], queries["v"]):
                rows = scan(r, blocks, k)
                out += [(q, i, s) for i, s in zip(*_best(np.asarray(v, np.float64), vectors[rows], ids[rows], k))]
        return pd.DataFrame(out, columns=["query", "id", "score"]).astype({"query": "int64", "id": "int64", "score": "float64"})

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries`` by cosine, never the query's own.

    Both have an integer ``id`` and ``v``, an array of numbers. Returns
    query_id, rank (from 1), vec_id and score (the cosine in double
    precision), ties in order of vec_id; fewer rows where there are fewer
    candidates. Null, zero and partly null or non-finite vectors, and rows
    without an id, take no part. All vectors must have one length. The lists
    that a query probes hold about the share ``recall`` of the true neighbours.
    """
    result = "query_id long, rank int, vec_id long, score double"
    good = lambda df: df.where(F.col("id").isNotNull() & usable("v")).select(F.col("id").cast("long").alias("id"), F.col("v").cast("array<double>").alias("v"))
    vectors, queries = good(vectors), good(queries)
    rows = vectors.count()
    if not rows:
        return vectors.sparkSession.createDataFrame([], result)
    index = fit_lists(vectors, rows)
    k_own = k + 1  # the query's own row may be among the nearest

    def placed(probed: int):
        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                if len(pdf):
                    r = index.rotated(np.stack(pdf["v"].to_numpy()))
                    yield pd.DataFrame({"id": pdf["id"], "v": pdf["v"], "r": list(r), "lists": list(index.nearest_lists(r, probed))})

        return place

    columns = "id long, v array<double>, r array<float>, lists array<int>"
    smallest = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    kept = vectors.withColumn("n", smallest).where(F.col("n") <= k_own).drop("n")
    indexed = stored(kept.mapInPandas(placed(1), columns).withColumn("list", F.element_at("lists", 1)).drop("lists"))
    shared = queries.groupBy("v").agg(F.min("id").alias("id"))
    probes = needed_probes(index, indexed, shared, k, recall)
    asked = stored(shared.select("id", "v").mapInPandas(placed(probes), columns)).withColumn("list", F.explode("lists")).drop("lists")

    # a long list is dealt over several tasks, and so are the queries of a list that many probe
    parts = lambda df, name: df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))
    sizes = F.broadcast(parts(indexed, "blocks").join(parts(asked, "turns"), "list"))  # at most MOST_LISTS rows
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    left = indexed.join(sizes, "list").withColumn("block", own("blocks")).withColumn("turn", every("turns"))
    right = asked.join(sizes, "list").withColumn("turn", own("turns")).withColumn("block", every("blocks"))
    key, cols = ["list", "block", "turn"], ["list", "block", "turn", "id", "v", "r"]
    found = left.select(cols).groupBy(key).cogroup(right.select(cols).groupBy(key)).applyInPandas(_search_block(k_own), "query long, id long, score double")

    order = [F.desc("score"), F.asc("id")]
    best = found.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("n") <= k_own).drop("n")
    askers = queries.withColumnRenamed("id", "query_id").join(shared.withColumnRenamed("id", "query"), "v").select("query_id", "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return (
        askers.join(best, "query").where("query_id != id").withColumn("rank", rank).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias("vec_id"), "score")
    )
