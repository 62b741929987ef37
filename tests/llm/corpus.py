"""Made-up documents for the corpus tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, range string"
SYLLABLES = "ka lo mi ten ru sha vel dor pin as".split()


def words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def table(spark, texts, lang="xx"):
    """Documents from (doc_id, text) pairs, with two columns whose names operators use themselves."""
    rows = [(i, t, lang, "s", len(t or ""), "mine", "own") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Nulls, empties, blanks, ties, repeated rows, one very long text and one without any blank."""
    long = " ".join(words(30_000, 1))
    return [
        (1, None), (2, ""), (3, " \t\n"), (4, "one two three four five six"), (5, "one two three four five six"),
        (5, "one two three four five six"), (6, "onetwothreefourfivesix"), (7, long), (8, long + " more"), (9, "x" * 70_000),
        (None, "no id"), (10, "日本 ünïcode 😀 text"),
    ]
