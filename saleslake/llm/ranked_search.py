"""Ranked search: the documents that answer each item best, found exactly.

A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z
in lower case. A document's score for an item is the inner product of the
item's term weights (rarer terms weigh more) and the document's term values
(which level off as a term repeats, the sooner the shorter the document), all in
whole numbers.

The documents' values are points in the space of the items' terms. Every few
thousand of them form a ball tree: no document of a ball can score more than
the ball's center plus the item's length times its radius. Each item visits
the balls from the best bound down and stops where no bound reaches its worst
result so far, which carries over from tree to tree of a task. The documents
left are scored exactly, so rounding can cost time, never a result.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.storage import stored

#: Documents in one tree, and about how many share a leaf.
TREE_ROWS, LEAF_ROWS = 4096, 32
#: Items times distinct terms that are searched in one pass over the documents; more items take more passes.
BLOCK_CELLS = 4_000_000
#: Bytes of a text that are cut into terms at once.
PIECE_BYTES = 1 << 22

_WORD = [chr(b).isalnum() or b > 127 for b in range(256)]
_FOLDED = bytes(b if _WORD[b] else 0x20 for b in range(256)).lower()


def count_terms(text: str | None) -> Counter:
    """How often each term (as UTF-8) occurs in a text."""
    data = (text or "").encode("utf-8", "replace").translate(_FOLDED)
    counts, at = Counter(), 0
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        end = len(data) if end < 0 else end
        counts.update(data[at:end].split())
        at = end
    return counts


class Block(NamedTuple):
    """Items searched together: their ids, the terms of each, and the number of every term."""

    ids: list
    terms: list[list[int]]
    numbers: dict[bytes, int]


def _blocks(items: DataFrame) -> Iterator[Block]:
    """Items in blocks of bounded size; rows that share an item_id are one item with the terms of all."""
    rows = items.select("item_id", "text").orderBy("item_id").toLocalIterator()
    block = Block([], [], {})
    for item_id, same in groupby(rows, key=lambda r: r.item_id):
        terms = sorted(set().union(*(count_terms(r.text) for r in same)))
        if block.ids and (len(block.ids) + 1) * (len(block.numbers) + len(terms)) > BLOCK_CELLS:
            yield block
            block = Block([], [], {})
        block.ids.append(item_id)
        block.terms.append([block.numbers.setdefault(t, len(block.numbers)) for t in terms])
    if block.numbers:
        yield block


def _count_block_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms of the document) and, for the terms in ``numbers``, their numbers and counts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
                counts = count_terms(text)
                held = sorted((numbers[t], counts[t]) for t in counts.keys() & numbers.keys())
                rows.append((doc_id, counts.total(), [t for t, _ in held], [n for _, n in held]))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return known.mapInPandas(count, "doc_id long, n long, terms array<int>, counts array<long>")


class BallTree:
    """Balls around documents given as term numbers and values, row after row.

    The tree is a full binary one, in the usual order of a heap. ``upper``
    bounds the inner product of an item with any document of a ball.
    """

    def __init__(self, start: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        rows = len(start) - 1
        row = np.repeat(np.arange(rows), np.diff(start))
        squares = np.bincount(row, values * values, rows)
        self.depth = max(0, math.ceil(math.log2(rows / LEAF_ROWS)))
        node, centers, radii = np.zeros(rows, np.int64), [], []
        for level in range(self.depth + 1):
            n = 1 << level
            held = np.maximum(np.bincount(node, minlength=n), 1)
            center = np.bincount(node[row] * width + terms, values, n * width).reshape(n, width) / held[:, None]
            far = self._distance(center, node, row, terms, values, squares)
            radius = np.zeros(n)
            np.maximum.at(radius, node, far)
            centers.append(center)
            radii.append(np.sqrt(radius))
            if level < self.depth:
                one = self._farthest(far, node, n)
                to_one = self._distance(self._points(one, start, terms, values, width), node, row, terms, values, squares)
                two = self._farthest(to_one, node, n)
                to_two = self._distance(self._points(two, start, terms, values, width), node, row, terms, values, squares)
                node = 2 * node + (to_two < to_one)
        self.leaf = node
        self.centers, self.radii = np.concatenate(centers), np.concatenate(radii)
        self.slack = 1e-6 * math.sqrt(squares.max(initial=0.0)) + 1e-6

    @staticmethod
    def _distance(points, node, row, terms, values, squares):
        """Squared distance of each document from the point of its node."""
        inner = np.bincount(row, values * points[node[row], terms], len(node))
        return np.maximum(squares - 2 * inner + (points * points).sum(axis=1)[node], 0)

    @staticmethod
    def _farthest(distance, node, n):
        """One document of each node with the greatest distance (any one for an empty node)."""
        order = np.lexsort((distance, node))
        return order[np.maximum(np.searchsorted(node[order], np.arange(n), "right") - 1, 0)]

    @staticmethod
    def _points(chosen, start, terms, values, width):
        points = np.zeros((len(chosen), width))
        for i, r in enumerate(chosen):
            points[i, terms[start[r]:start[r + 1]]] = values[start[r]:start[r + 1]]
        return points

    def upper(self, items: np.ndarray) -> np.ndarray:
        """Bound by item and ball, rounded up by far more than floating-point sums can lose."""
        lengths = np.sqrt((items * items).sum(axis=1))
        return (items @ self.centers.T + lengths[:, None] * (self.radii + self.slack)) * (1 + 1e-9) + 1


def _search(weights: np.ndarray, mean: tuple[int, int], best: list[list[tuple[int, int]]], top: int, pdf: pd.DataFrame) -> None:
    """Put the documents of one tree that belong there among the ``best`` (score, -doc_id) of each item."""
    documents, all_terms = mean
    sizes = pdf["terms"].map(len).to_numpy()
    doc_ids, start = pdf["doc_id"].to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
    terms, counts = np.concatenate(pdf["terms"].to_numpy()), np.concatenate(pdf["counts"].to_numpy())
    length = np.array([10 + 90 * int(n) * documents // all_terms for n in pdf["n"]], np.int64)
    value = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(length, sizes))
    # half of a term's weight on either side keeps the balls small for items of rare terms
    root = np.sqrt(weights.max(axis=0))
    tree = BallTree(start, terms, value * root[terms], weights.shape[1])
    upper = tree.upper(np.where(weights > 0, root, 0.0))

    order = np.argsort(tree.leaf, kind="stable")
    gathered = np.concatenate([np.arange(start[r], start[r + 1]) for r in order])
    terms, value, doc_ids = terms[gathered], value[gathered], doc_ids[order]
    start = np.concatenate([[0], np.cumsum(sizes[order])])
    first_leaf = (1 << tree.depth) - 1
    edges = np.searchsorted(tree.leaf[order], np.arange(first_leaf + 2))
    for weight, bounds, found in zip(weights, upper, best):
        balls = [(-bounds[0], 0)]
        while balls and (len(found) < top or -balls[0][0] >= found[0][0]):
            ball = heapq.heappop(balls)[1]
            if ball < first_leaf:
                for child in (2 * ball + 1, 2 * ball + 2):
                    heapq.heappush(balls, (-bounds[child], child))
                continue
            low, high = edges[ball - first_leaf], edges[ball - first_leaf + 1]
            if low == high:
                continue
            a, b = start[low], start[high]
            scores = np.add.reduceat(weight[terms[a:b]] * value[a:b], start[low:high] - a)
            least = found[0][0] if len(found) == top else 1
            for i in np.flatnonzero(scores >= least):
                row = (int(scores[i]), -int(doc_ids[low + i]))
                if len(found) < top:
                    heapq.heappush(found, row)
                else:
                    heapq.heappushpop(found, row)


def _rank_block(docs: DataFrame, block: Block, id_type: str, top: int) -> DataFrame:
    vectors = stored(_count_block_terms(docs, block.numbers))
    documents, all_terms = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row per term of the block
    weights = np.zeros((len(block.ids), len(block.numbers)), np.int64)
    for i, terms in enumerate(block.terms):
        weights[i, terms] = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1))) for t in terms]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [[] for _ in block.ids]
        for pdf in batches:
            for at in range(0, len(pdf), TREE_ROWS):
                _search(weights, (documents, all_terms), best, top, pdf.iloc[at:at + TREE_ROWS])
        rows = [(item_id, -doc, score) for item_id, found in zip(block.ids, best) for score, doc in found]
        yield pd.DataFrame(rows, columns=["item_id", "doc_id", "score"], dtype=object)

    return vectors.where("size(terms) > 0").mapInPandas(search, f"item_id {id_type}, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each item (item_id, text): item_id, rank (from 1), doc_id, score.

    Equal scores go by smaller doc_id; documents that score nothing are left
    out, so an item without a term has no rows. A null text has no terms. Rows
    without a doc_id are left out, repeated rows are ranked each. No documents
    or items give no rows.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    found = [_rank_block(docs, block, id_type, top) for block in _blocks(items)]
    if not found:
        return items.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
