"""Ranked search against scoring every document for every item."""

import collections
import math
import random
import re

import pytest

from saleslake.llm import ranked_search
from tests.llm.corpus import odd_texts, table, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, top):
    docs = [(i, collections.Counter(terms(t))) for i, t in texts]
    n, total = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    out = []
    for item, text in items:
        scored = []
        for i, c in docs:
            size = 10 + 90 * c.total() * n // total
            score = 0
            for t in set(terms(text)) & c.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in docs) + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * size))
            if i is not None and score > 0:
                scored.append((-score, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng, stock = random.Random(2), words(120, 3)
    made = [(100 + i, " ".join(rng.choices(stock, k=rng.randint(3, 60)))) for i in range(500)]
    copies = [(1000 + i, made[0][1]) for i in range(60)]
    return [t for t in odd_texts() if t[0]] + made + copies + [(2000, "Don't  STOP ÀB_àb 12.5")]


@pytest.mark.parametrize("cells,leaf,rows", [(4_000_000, 32, 4096), (300, 4, 64)])
def test_ranks_equal_full_scoring(spark, monkeypatch, texts, cells, leaf, rows):
    monkeypatch.setattr(ranked_search, "BLOCK_CELLS", cells)  # the small value takes a pass for a few items each
    monkeypatch.setattr(ranked_search, "LEAF_ROWS", leaf)
    monkeypatch.setattr(ranked_search, "TREE_ROWS", rows)
    items = [(i, " ".join(words(120, 3)[i * 9:i * 9 + 12])) for i in range(6)] + [(50, texts[40][1]), (51, "àb t 12"), (52, None), (53, "!?"), (54, "absent")]
    got = ranked_search.rank_documents(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == expected(texts, items, 10)


def test_empty_tables_and_rows_without_an_id(spark):
    items = spark.createDataFrame([("a", "one two"), ("a", "three")], "item_id string, text string")
    assert ranked_search.rank_documents(table(spark, []), items).count() == 0
    assert ranked_search.rank_documents(table(spark, [(1, "one")]), items.limit(0)).count() == 0
    got = ranked_search.rank_documents(table(spark, [(None, "one two"), (4, "three"), (5, "six"), (6, "six")]), items).collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in got] == [("a", 1, 4)]
