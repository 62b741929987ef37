"""Fingerprints tell edited texts from unrelated ones."""

import pandas as pd
from pyspark.sql import functions as F

from saleslake.llm import fingerprints
from tests.llm.corpus import odd_texts, table, words


def test_edited_texts_are_closer_than_others():
    texts = [" ".join(words(300, i)) for i in range(80)]
    edited = [t[:len(t) * 2 // 3] + texts[i - 1][:len(t) // 3] for i, t in enumerate(texts)]
    own, changed = (pd.Series([fingerprints.fingerprint_of(t) for t in x]) for x in (texts, edited))
    near, far = fingerprints.compare_fingerprints(own, changed), fingerprints.compare_fingerprints(own, own.shift(-7).fillna(own[3]))
    assert near.min() > far.max()
    assert (fingerprints.compare_fingerprints(own, own) == 1).all()


def test_counts_equal_a_plain_loop(monkeypatch):
    data = "ab ünï 😀 ".encode() * 40
    whole = fingerprints._bucket_counts(data)
    monkeypatch.setattr(fingerprints, "PIECE_BYTES", 37)
    assert (fingerprints._bucket_counts(data) == whole).all() and whole.sum() == len(data)


def test_every_text_has_a_fingerprint(spark):
    docs = table(spark, odd_texts()).withColumn("own", fingerprints.fingerprint("text"))
    rows = docs.withColumn("near", fingerprints.likeness("own", F.lead("own").over(fingerprint_order()))).collect()
    assert len(rows) == len(odd_texts())
    assert all(r.own == fingerprints.fingerprint_of(r.text) and len(r.own) == 130 for r in rows)
    assert rows[-1].near is None and all(0 <= r.near <= 1 for r in rows[:-1])
    assert len({r.own for r in rows if r.doc_id == 5 or r.doc_id == 4}) == 1
    assert table(spark, []).select(fingerprints.fingerprint("text")).count() == 0


def fingerprint_order():
    from pyspark.sql import Window

    return Window.partitionBy("lang").orderBy("doc_id")
