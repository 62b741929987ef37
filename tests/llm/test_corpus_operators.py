"""Corpus operators against brute force, exact round trips and held-out rows."""

import collections
import hashlib
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslake.llm import (
    exact_dedup, language_id, language_model, neighbours, packing, personal_data, pieces, sharding, similar_documents, toxicity,
)
from saleslake.llm.jobs import tokenizer_file
from tests.llm.corpus import odd_texts, table, words


def test_equal_texts_share_a_name_and_the_longest_original_stays(spark):
    texts = odd_texts()
    got = exact_dedup.exact_duplicates(table(spark, texts), block_bytes=64).collect()
    strip = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = collections.defaultdict(list)
    for i, t in texts:
        groups[hashlib.sha256(strip(t).encode()).hexdigest()].append((-len(t or ""), i is None, i))
    assert len(got) == len(texts)
    for h, members in groups.items():
        rows = [r for r in got if r.text_sha256 == h]
        assert {(r.keep_id, r.group_size) for r in rows} == {(min(members)[2], len(members))}
        assert sum(r.kept for r in rows) == 1


def test_pieces_equal_the_library_and_spell_the_text(spark):
    model = pieces.PieceModel(tokenizer_file("piece_bpe_32k.model"))
    texts = odd_texts()
    got = pieces.decode(pieces.encode(table(spark, texts), model, chunk_chars=500), model).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted((i or 0, t or "") for i, t in texts)
    want = {i: model.sp.encode(t or "") for i, t in texts}
    assert all(list(r.ids) == want[r.doc_id] for r in got)


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    encoder = packing.TokenEncoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    texts = [x for x in dict(odd_texts()).items() if x[0]]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(table(spark, texts), encoder, 256).collect()
    for i, t in texts:
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == reference.encode(t or "", add_special_tokens=False).ids + [0]
    held = collections.defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for spans in held.values():
        assert [o for o, _ in sorted(spans)] == [0, *np.cumsum([n for _, n in sorted(spans)])[:-1]]
        assert sum(n for _, n in spans) <= 256


def test_hilbert_neighbours_touch():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = cells[np.argsort(packing.hilbert_index(cells, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


# made-up contacts and credentials
PRIVATE = [
    (1, "mail ann.b@mail.example.com or +1 (286) 555-5136 now"), (2, "from 10.0.0.255 but not 10.0.0.256, 1.2.3"),
    (3, "card 4111 1111 1111 1111 and 4111 1111 1111 1112"), (4, None), (5, ""), (6, "plain words only"), (7, "a@b.c_d@e.f 😀 x@y.zz"),
    (8, "password=qwertyuiopasdfghjkl end"), (9, "an incomprehensibilities word"),
]


def test_certain_spans_and_redaction(spark):
    docs = table(spark, PRIVATE)
    found = {(r.doc_id, r.kind, r.start, r.end) for r in personal_data.find_personal_data(docs).where("base").collect()}
    assert found == {(1, "email", 5, 27), (1, "phone", 31, 48), (2, "ip", 5, 15), (3, "card", 5, 24), (7, "email", 0, 5), (7, "email", 5, 11), (7, "email", 14, 20)}
    masked = {r.doc_id: r for r in personal_data.redact(docs).collect()}
    assert masked[1].text == "mail <EMAIL> or <PHONE> now" and masked[1].n_chars == len(masked[1].text)
    assert masked[7].text == "<EMAIL><EMAIL> 😀 <EMAIL>"
    assert masked[8].text == "password=<SECRET> end" and masked[9].text == "an incomprehensibilities word"
    assert masked[4].text is None and masked[5].text == "" and masked[6].text == "plain words only"


def test_similar_documents_match_brute_force(spark):
    base = words(120, 3)
    texts = odd_texts() + [(100, " ".join(base))]
    for i in range(12):  # from one changed word up to too many
        changed = list(base)
        for j in range(i):
            changed[7 * j] = f"other{i}x{j}"
        texts.append((101 + i, " ".join(changed)))
    got = {r.doc_id: r for r in similar_documents.similar_documents(table(spark, texts)).collect()}
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        if i is not None and w:
            sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))}
    links = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    for i in set(sets) - {5}:  # document 5 is there twice
        group, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - group
            group |= new
            todo += new
        assert got[i].class_id == min(group), i
        assert got[i].links == len(links[i]) + (5 in links[i]), i
    assert got[1].class_id == 1 and got[1].links == 0


def test_shards_are_near_equal_and_keep_equal_texts_together(spark):
    texts = [(i, " ".join(words(20 + i % 50, i // 2))) for i in range(1500)] + odd_texts()[:6]
    rows = sharding.shard_by_bytes(table(spark, texts), 8).collect()
    assert len(rows) == len(texts)
    size = collections.Counter()
    for r in rows:
        size[r.shard] += r.size
    assert max(size.values()) < 1.02 * min(size.values())
    for s in range(8):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    by_text = collections.defaultdict(set)
    for r in rows:
        by_text[r.text_crc32].add(r.shard)
    assert all(len(s) == 1 for s in by_text.values())


def test_frequent_texts_stay_in_one_shard_unless_they_overfill_it(spark):
    texts = [(i, " ".join(words(30, i))) for i in range(800)] + [(1000 + i, "seven of these words stand in each copy") for i in range(600)]
    rows = sharding.shard_by_bytes(table(spark, texts), 4).collect()
    assert len({r.shard for r in rows if r.doc_id >= 1000}) == 1
    rows = sharding.shard_by_bytes(table(spark, texts), 16).collect()
    size = collections.Counter()
    for r in rows:
        size[r.shard] += r.size
    assert max(size.values()) < 1.02 * min(size.values())


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    v = rng.normal(size=(3000, 24))
    v[1000:2000] = v[1000]  # a third of all rows hold one vector
    rows = [(i, [float(x) for x in r]) for i, r in enumerate(v)] + [(9001, None), (9002, [0.0] * 24), (9003, [math.nan] * 24), (9004, [1.0] * 23 + [None])]
    df = spark.createDataFrame(rows, "id long, v array<double>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest(df, df.where("id % 100 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 100):
        near = np.round(unit @ unit[q], 12)
        near[q] = -9
        hits += len(set(np.lexsort((np.arange(3000), -near))[:5]) & set(got[q]))
    assert hits >= 0.9 * 150
    assert got[1500] == [1000, 1001, 1002, 1003, 1004]


def test_nearest_vectors_are_found_among_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 32)  # 187 lists, as a far larger table has
    v = np.random.default_rng(8).normal(size=(6000, 64))
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(v)], "id long, v array<double>")
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest(df, df.where("id % 30 = 0"), 5).collect()}
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit[::30] @ unit.T
    near[np.arange(200), np.arange(0, 6000, 30)] = -9
    true = {(30 * q, int(i)) for q, row in enumerate(np.argsort(-near, axis=1)[:, :5]) for i in row}
    assert len(got & true) >= 0.9 * len(true)


def test_language_by_nearest_centroid(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).withColumn("known", F.col("doc_id") % 5 > 0)
    model = language_id.fit_languages(docs.where("known"))
    rows = language_id.identify_languages(docs.where("not known and lang is not null"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97 and not any(r.rejected for r in rows)
    odd = {r.text: r for r in language_id.identify_languages(table(spark, odd_texts() + [(20, "12 ... 7"), (21, "½ ² Ⅷ")]), model).collect()}
    for t in (None, "", "12 ... 7", "½ ² Ⅷ"):
        assert (odd[t].lang_pred, odd[t].score, odd[t].rejected) == ("und", 0.0, True)


def test_texts_in_an_unlearned_language_are_rejected(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).where("lang is not null and doc_id % 3 = 0")
    known = F.col("lang") != "de"
    model = language_id.fit_languages(docs.where(known & (F.col("doc_id") % 2 == 0)))
    rejected = lambda df: np.mean([r.rejected for r in language_id.identify_languages(df, model).select("rejected").collect()])
    assert rejected(docs.where(~known & (F.length("text") > 400))) > 0.9
    kept_out = docs.where(known & (F.col("doc_id") % 2 == 1))
    assert rejected(kept_out) < 0.005
    assert rejected(kept_out.withColumn("text", F.expr("substring(text, 1, 40)"))) < 0.01


def test_toxicity_finds_kept_out_texts(spark):
    texts = [(i, " ".join(words(60, i) + (["gruk", "blastfool"][i % 2:][:1] if i % 3 == 0 else []))) for i in range(900)]
    docs = table(spark, texts)
    labels = docs.where("doc_id < 700").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    kept_out = toxicity.score_toxicity(docs.where("doc_id >= 700"), model).collect()
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in kept_out]) > 0.98
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(table(spark, [(1, None), (2, ""), (3, "x" * 300_000)]), model).collect())


def test_probability_matches_direct_counts(spark, scratch):
    texts = odd_texts() + [(100 + i, " ".join(words(80, i))) for i in range(60)]
    table(spark, texts).withColumn("learns", F.coalesce(F.col("doc_id") % 4 > 0, F.lit(False))).write.parquet(f"{scratch}/docs")
    rows = language_model.score_texts(spark.read.parquet(f"{scratch}/docs")).collect()
    tokens = lambda t: (t or "").encode().lower().split() + [None]
    seen = collections.Counter(w for i, t in texts if i and i % 4 for w in tokens(t))
    n, v = sum(seen.values()), len(seen)
    base = lambda t: sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens(t))
    want = sorted((i or 0, len(tokens(t)), sum(seen[w] > 0 for w in tokens(t)), round(base(t), 4)) for i, t in texts)
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows) == want
    assert all(r.train_tokens == n and r.score < 0 for r in rows)


@pytest.mark.parametrize("apply", [
    exact_dedup.exact_duplicates, exact_dedup.drop_exact_duplicates, similar_documents.similar_documents, personal_data.redact,
    sharding.shard_by_bytes, lambda d: packing.pack(d, packing.TokenEncoder(tokenizer_file("byte_bpe_50k.tiktoken"))),
    lambda d: language_id.identify_languages(d, language_id.fit_languages(d)),
    lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d, d.selectExpr("doc_id", "1 as toxic"))),
    lambda d: language_model.score_texts(d.selectExpr("*", "true as learns")),
    lambda d: pieces.encode(d, pieces.PieceModel(tokenizer_file("piece_bpe_32k.model"))),
    lambda d: neighbours.nearest(d.selectExpr("doc_id as id", "array(1.0) as v"), d.selectExpr("doc_id as id", "array(1.0) as v")),
])
def test_empty_tables_give_empty_results(spark, apply):
    assert apply(table(spark, [])).count() == 0




def test_every_candidate_of_known_nature_teaches_the_trees(spark):
    from saleslake.llm.personal_data import _described, candidates, labelled_candidates

    # addresses made up for the test
    docs = spark.range(26_000).selectExpr("id as doc_id", "concat('Write to user', id, '@example.org today') as text")
    known = labelled_candidates(_described(candidates(docs)))
    assert known.where("label = 1").agg(F.sum("weight")).first()[0] == 26_000
