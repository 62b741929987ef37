"""Scores of texts under a class-based bigram language model.

Words fall into classes found by exchange clustering: in each sweep a word
moves to the class under which its neighbours' classes are most probable. A
text's probability is that of each class after the one before it, times that
of each word within its class, both smoothed.

Words that make up at least ``CLUSTERED_SHARE`` of all tokens are clustered
one by one, so their number has a bound at any corpus size; the rest are
clustered by their form (length and last letter). Counts cover every training
text and every word. The table of words grows with the corpus and is never
sent whole to a task: each group of documents gets the counts of its own
words only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from saleslake.llm.storage import stored
from saleslake.llm.words import WordHasher

CLASSES, SWEEPS = 64, 6
CLUSTERED_SHARE = 5e-5
FORMS = 64
#: Rows that share a task's table of words, as a power of two.
GROUP_BITS = 12
SMOOTHING = 0.1


@dataclass
class ClassModel:
    """Word classes with their transition and size figures; its size has a bound at any corpus size."""

    heads: np.ndarray  # sorted hashes of the words clustered one by one
    of_symbol: np.ndarray  # class of each head, then of each form, then of the end of a text
    transitions: np.ndarray  # log10 probability of a class after another
    tokens: np.ndarray  # training tokens in each class
    words: np.ndarray  # distinct training words in each class
    all_tokens: int
    all_words: int
    ends: int

    def emission(self, counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        return np.log10((counts + SMOOTHING) / (self.tokens[classes] + SMOOTHING * (self.words[classes] + 1)))

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.1) / (self.all_tokens + 0.1 * (self.all_words + 1)))


def _symbols(hashes: np.ndarray, forms: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """A word's own number if it is clustered one by one, else that of its form."""
    if not len(heads):
        return forms
    at = np.minimum(np.searchsorted(heads, hashes), len(heads) - 1)
    return np.where(heads[at] == hashes, at, len(heads) + forms)


def _grouped(docs: DataFrame) -> DataFrame:
    """Documents with the group whose words they share, the same on each read of the table."""
    return docs.select("doc_id", "text", F.coalesce("learns", F.lit(False)).alias("learns")).withColumn(
        "g", F.shiftright(F.monotonically_increasing_id(), GROUP_BITS))


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct words of each group with their form and their count in training texts."""
    hasher, group, seen, counted, held = WordHasher(), None, None, None, []

    def merge(held):
        words, forms, n = (np.concatenate(x) for x in zip(*held))
        unique, first, back = np.unique(words, return_index=True, return_inverse=True)
        return unique, forms[first], np.bincount(back, n, len(unique)).astype(np.int64)

    def table():
        words, forms, n = merge(held)
        return pd.DataFrame({"g": group, "word": words.view(np.int64), "form": forms, "n": n})

    pending = 0
    for pdf in batches:
        for g, text, learns in zip(pdf["g"], pdf["text"], pdf["learns"]):
            if g != group:
                if held:
                    yield table()
                group, held, pending = g, [], 0
            words, forms = hasher.words_and_forms(text)
            if len(words):
                held.append((words, forms, np.full(len(words), float(learns))))
                pending += len(words)
                if pending > 1_000_000:
                    held, pending = [merge(held)], 0
    if held:
        yield table()


def _count_pairs(heads: np.ndarray):
    """Neighbouring symbols of training texts, each text between two ends."""
    end, width = len(heads) + FORMS, len(heads) + FORMS + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, codes, known, pending = WordHasher(), [], (np.zeros(0, np.int64), np.zeros(0, np.int64)), 0

        def merge():
            new, n = np.unique(np.concatenate([np.zeros(0, np.int64), *codes]), return_counts=True)
            unique, back = np.unique(np.concatenate([known[0], new]), return_inverse=True)
            return unique, np.bincount(back, np.concatenate([known[1], n]), len(unique)).astype(np.int64)

        for pdf in batches:
            for text in pdf["text"]:
                s = np.concatenate([[end], _symbols(*hasher.words_and_forms(text), heads), [end]])
                codes.append(s[:-1] * width + s[1:])
                pending += len(s)
                if pending > 2_000_000:
                    known, codes, pending = merge(), [], 0
        codes_, n = merge()
        yield pd.DataFrame({"left": (codes_ // width).astype(np.int32), "right": (codes_ % width).astype(np.int32), "n": n})

    return count


def _by_class(pairs: DataFrame, near: str, word: str, classes: DataFrame, size: int) -> np.ndarray:
    """Matrix of symbols by the classes on their ``near`` side."""
    rows = pairs.join(F.broadcast(classes), pairs[near] == classes["symbol"]).groupBy(word, "class").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros((size, CLASSES))
    out[rows[word], rows["class"]] = rows["n"]
    return out


def cluster_by_exchange(pairs: DataFrame, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of symbols, and how often each class follows another.

    ``pairs`` counts neighbouring symbols; the last symbol is the end of a text
    and keeps a class to itself. Every sweep moves every other symbol to its
    best class given all others, so that neighbours do not swap back and forth.
    """
    spark, size = pairs.sparkSession, len(counts)
    classes = np.zeros(size, np.int64)
    classes[np.argsort(-counts, kind="stable")] = np.arange(size) % (CLASSES - 1)
    classes[-1] = CLASSES - 1
    table = lambda: spark.createDataFrame(pd.DataFrame({"symbol": np.arange(size), "class": classes}).astype("int32"))
    for sweep in range(SWEEPS):
        now = table()
        after, before = _by_class(pairs, "right", "left", now, size), _by_class(pairs, "left", "right", now, size)
        between = np.zeros((CLASSES, CLASSES))
        np.add.at(between, classes, after)
        follows = np.log((between + 1) / (between.sum(axis=1, keepdims=True) + CLASSES))
        held = np.bincount(classes, counts, CLASSES)
        gain = after @ follows.T + before @ follows - counts[:, None] * np.log(held + 1)
        gain[:, -1] = -np.inf
        moves = (np.arange(size) % 2 == sweep % 2) & (np.arange(size) < size - 1) & (counts > 0)
        classes = np.where(moves, gain.argmax(axis=1), classes)
    between = np.zeros((CLASSES, CLASSES))
    np.add.at(between, classes, _by_class(pairs, "right", "left", table(), size))
    return classes, between


def _fit(grouped: DataFrame, counted: DataFrame) -> ClassModel:
    once = counted.where("first and total > 0")
    ends = grouped.where("learns").count()
    sums = once.agg(F.sum("total"), F.count(F.lit(1))).first()
    tokens, words = (sums[0] or 0) + ends, sums[1] + (ends > 0)
    # their number is at most 1 / CLUSTERED_SHARE
    frequent = F.col("total") >= max(2.0, CLUSTERED_SHARE * tokens)
    head = once.where(frequent).select("word", "total").toPandas()
    order = np.argsort(head["word"].to_numpy(np.int64).view(np.uint64))
    heads, head_counts = head["word"].to_numpy(np.int64).view(np.uint64)[order], head["total"].to_numpy(float)[order]
    rest = once.where(~frequent).groupBy("form").agg(F.sum("total").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    form_counts, form_words = np.zeros(FORMS), np.zeros(FORMS)
    form_counts[rest["form"]], form_words[rest["form"]] = rest["n"], rest["words"]

    pairs = grouped.where("learns").select("text").mapInPandas(_count_pairs(heads), "left int, right int, n long")
    pairs = stored(pairs.groupBy("left", "right").agg(F.sum("n").alias("n")))
    counts = np.concatenate([head_counts, form_counts, [ends]])
    classes, between = cluster_by_exchange(pairs, counts)
    distinct = np.concatenate([np.ones(len(heads)), form_words, [1]])
    return ClassModel(
        heads, classes, np.log10((between + SMOOTHING) / (between.sum(axis=1, keepdims=True) + SMOOTHING * CLASSES)),
        np.bincount(classes, counts, CLASSES), np.bincount(classes, distinct, CLASSES), int(tokens), int(words), int(ends))


def _score_group(model: ClassModel):
    def score(docs: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        hasher, out = WordHasher(), []
        order = np.argsort(words["word"].to_numpy(np.int64).view(np.uint64))
        known, counts = words["word"].to_numpy(np.int64).view(np.uint64)[order], words["total"].to_numpy(np.int64)[order]
        classes = model.of_symbol[_symbols(known, words["form"].to_numpy(np.int64)[order], model.heads)]
        emission, unigram = model.emission(counts, classes), model.unigram(counts)
        end = model.of_symbol[-1]
        end_emission, end_unigram = model.emission(np.array([model.ends]), np.array([end]))[0], model.unigram(np.array([model.ends]))[0]
        for doc_id, text in zip(docs["doc_id"], docs["text"]):
            at = np.searchsorted(known, hasher.words(text)) if len(known) else np.zeros(0, np.int64)
            path = np.concatenate([[end], classes[at], [end]]).astype(np.int64)
            out.append((doc_id, len(at) + 1, int((counts[at] > 0).sum()) + (model.ends > 0), unigram[at].sum() + end_unigram,
                        model.transitions[path[:-1], path[1:]].sum() + emission[at].sum() + end_emission))
        result = pd.DataFrame(out, columns=["doc_id", "n_tokens", "n_known", "base_score", "score"]).astype({"doc_id": "Int64"})
        return result.assign(train_tokens=model.all_tokens)

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text, learned from the rows whose ``learns`` is true.

    Returns one row per row of ``docs``: doc_id, n_tokens (words, and the end
    of the text), n_known (those seen in training), train_tokens, base_score
    (each token by its smoothed frequency alone) and score (the class model).
    A null or empty text is its end alone; rows that repeat an id are scored
    each for themselves. With nothing to learn from, all tokens are equally
    improbable. ``docs`` must read the same rows in the same order each time,
    as a stored table does.
    """
    grouped = _grouped(docs.withColumn("doc_id", F.col("doc_id").cast("long")))
    counted = grouped.select("g", "text", "learns").mapInPandas(_count_words, "g long, word long, form int, n long")
    same = Window.partitionBy("word")
    counted = stored(counted.select(
        "g", "word", "form", F.sum("n").over(same).alias("total"), (F.row_number().over(same.orderBy("g")) == 1).alias("first")))
    model = _fit(grouped, counted)
    return grouped.select("g", "doc_id", "text").groupBy("g").cogroup(counted.select("g", "word", "form", "total").groupBy("g")).applyInPandas(
        _score_group(model), "doc_id long, n_tokens long, n_known long, base_score double, score double, train_tokens long")
