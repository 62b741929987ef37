"""Documents whose word n-grams overlap: a Jaccard join through banded min-hashes.

A document is the set of its five-word shingles. Documents that share
all min-hashes of a band are candidates. The bands are as long as they can be
while pairs at the wanted similarity are found with the target recall. Candidates
that hang together are then compared exactly, on their shingles.

Documents with the same shingles count as one text here. Groups of
candidates are compared in blocks of bounded size, and a task returns the
number of links of each document and how they connect, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.storage import stored
from saleslake.llm.words import WordHasher, mix
from saleslake.operators.components import connected_components

TREES, SIGNATURE = 20, 8
#: Texts that are compared with each other in one task at once.
BLOCK = 1536
#: Shingles that more texts of a block share are counted by matrix product.
COMMON = 24


def prefix_length(similarity: float, recall: float, trees: int = TREES, longest: int = SIGNATURE) -> int:
    """The longest prefix by which a pair at ``similarity`` meets in some tree with chance ``recall``."""
    depth = longest
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of ``n`` neighbouring words; a shorter text is one shingle."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = mix(out + words[i:len(words) - n + 1 + i])
    return np.unique(out)


def _prefixes(sets: np.ndarray, factors: np.ndarray, depth: int) -> np.ndarray:
    """One hash per tree of its first ``depth`` min-hashes."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(sets), 2048):
        np.minimum(low, (sets[at:at + 2048, None] * factors).min(axis=0), out=low)
    low, out = low.reshape(-1, depth), np.arange(len(factors) // depth, dtype=np.uint64)
    for i in range(depth):
        out = mix(out ^ low[:, i])
    return out.view(np.int64)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    m = len(sets)
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    order = np.argsort(np.concatenate(sets), kind="stable")
    values, owner = np.concatenate(sets)[order], owner[order]
    start = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    held = np.diff(np.append(start, len(values)))
    counts = np.zeros((m, m), np.float32)
    for k in np.unique(held[(held > 1) & (held <= COMMON)]):
        i, j = np.triu_indices(k, 1)
        at = start[held == k]
        for part in np.array_split(at, 1 + len(at) * len(i) // 2_000_000):
            rows = owner[part[:, None] + np.arange(k)]
            pair, n = np.unique(rows[:, i].ravel() * m + rows[:, j].ravel(), return_counts=True)
            counts.ravel()[pair] += n
    counts += counts.T
    common = np.flatnonzero(held > COMMON)
    for at in range(0, len(common), 2048):
        part = common[at:at + 2048]
        has = np.zeros((m, len(part)), np.float32)
        for c, g in enumerate(part):
            has[owner[start[g]:start[g] + held[g]], c] = 1
        counts += has @ has.T
    return counts


def _compare(similarity: float):
    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in pdf["shingles"]]
        size = np.array([len(s) for s in sets], np.float32)
        shared = shared_counts(sets)
        linked = shared >= similarity * (size[:, None] + size - shared) - 1e-6
        np.fill_diagonal(linked, False)
        ids, copies, part = pdf["text_id"].to_numpy(), pdf["copies"].to_numpy(), pdf["part"].to_numpy()
        first, second = pdf["first"].iloc[0], pdf["second"].iloc[0]
        counted = linked if first == second else linked & (part[:, None] != part)  # each two texts count in one task
        low = ids.copy()
        while True:
            new = np.minimum(low, np.where(linked, low, np.iinfo(np.int64).max).min(axis=1))
            if (new == low).all():
                break
            low = new
        return pd.DataFrame({"text_id": ids, "to": low, "texts": counted.sum(axis=1), "documents": counted @ copies})

    return compare


def similar_documents(docs: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.999) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``similarity``.

    Returns one row per row of ``docs``: doc_id, class_id (the smallest doc_id
    among all documents linked to it directly or through others), links (the
    number of other documents at least that similar, copies included),
    similar_texts (the same, copies counted once) and text_id (the smallest
    doc_id with the same shingles). Texts of fewer words are one shingle; null
    texts and those without a word are linked to nothing. Rows that share an
    id count as one document, rows without an id stand alone.
    """
    depth = prefix_length(similarity, recall)
    factors = np.random.default_rng(31).integers(1, 1 << 63, TREES * depth, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for pdf in batches:
            out = []
            for doc_id, known, text in zip(pdf["doc_id"], pdf["text_hash"], pdf["text"]):
                s = shingles(hasher.words(text), words)
                own = (int((s * np.uint64(3)).sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(mix(s)).view(np.int64))) if len(s) else (None, None)
                out.append((doc_id, known, *own, _prefixes(s, factors, depth) if len(s) else None))
            yield pd.DataFrame(out, columns=["doc_id", "text_hash", "sum", "xor", "prefixes"]).astype({"doc_id": "Int64", "sum": "Int64", "xor": "Int64"})

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("text_hash", F.xxhash64("text"))
    signed = stored(source.mapInPandas(sign, "doc_id long, text_hash long, sum long, xor long, prefixes array<long>"))
    filled = signed.where("sum is not null and doc_id is not null")
    # one row for each distinct set of shingles
    texts = stored(filled.groupBy("sum", "xor").agg(
        F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies")))
    first = filled.join(texts, ["sum", "xor"]).where("doc_id = text_id").dropDuplicates(["sum", "xor"])

    # texts that share a prefix in a tree hang together through the smallest of them
    prefixes = stored(first.select("text_id", F.posexplode("prefixes").alias("tree", "prefix")))
    shared = prefixes.groupBy("tree", "prefix").agg(F.min("text_id").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = stored(connected_components(prefixes.join(shared.hint("rebalance"), ["tree", "prefix"]).select("text_id", "low")))
    members = groups.select(F.col("node").alias("text_id"), "component").unionByName(
        groups.select(F.col("component").alias("text_id"), "component").distinct())

    wanted = members.join(first.select("text_id", "text_hash", "copies"), "text_id").withColumnRenamed("text_id", "doc_id")
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for pdf in batches:
            pdf["shingles"] = [shingles(hasher.words(t), words).tobytes() for t in pdf.pop("text")]
            yield pdf

    sets = stored(source.join(wanted, ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"]).join(sizes, "component")
                  .select("component", "parts", "copies", F.col("doc_id").alias("text_id"), "text")
                  .mapInPandas(cut, "component long, parts int, copies long, text_id long, shingles binary"))
    # every two parts of a group meet in one task
    own = sets.withColumn("part", F.pmod(F.xxhash64("text_id"), F.col("parts")).cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.withColumns({"first": F.least("part", "other"), "second": F.greatest("part", "other")})
    compared = stored(met.groupBy("component", "first", "second").applyInPandas(_compare(similarity), "text_id long, to long, texts long, documents long"))

    classes = connected_components(compared.select("text_id", "to"))
    counts = compared.groupBy("text_id").agg(F.sum("texts").alias("texts"), F.sum("documents").alias("documents"))
    per_text = texts.join(classes.withColumnRenamed("node", "text_id"), "text_id", "left").join(counts, "text_id", "left")
    return signed.join(per_text, ["sum", "xor"], "left").select(
        "doc_id", F.coalesce("component", "text_id", "doc_id").alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("documents", F.lit(0))).alias("links"),
        F.coalesce("texts", F.lit(0)).alias("similar_texts"), F.coalesce("text_id", "doc_id").alias("text_id"))


def drop_similar_documents(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents with one left of each group of similar ones (the smallest doc_id), all columns kept."""
    gone = similar_documents(docs, similarity).where("doc_id != class_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
