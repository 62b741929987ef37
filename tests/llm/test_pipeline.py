"""The corpus pipeline keeps clean documents and drops what each stage is for."""

import corpus_pipeline
from tests.llm.corpus import table, words


def test_stages_in_turn(spark, scratch):
    base = words(200, 5)
    near = base[:100] + ["changed"] + base[101:]
    texts = [(i, " ".join(words(100, 50 + i))) for i in range(40)]
    texts += [(100, " ".join(base)), (101, "  ".join(base)), (102, " ".join(near)), (103, "1234 5678 ..."), (104, None),
              (105, " ".join(words(50, 999)) + " write to ann@mail.example.com")]  # a made-up address
    table(spark, texts).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{scratch}/documents.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch))
        kept[name] = {r.doc_id for r in docs.collect()}
    clean = set(range(40)) | {105}
    assert kept["language"] == clean | {100, 101, 102}
    assert kept["exact duplicates"] == clean | {101, 102}
    assert kept["near duplicates"] == kept["personal data"] == kept["packing"] == clean | {101}


def test_whole_run_on_an_empty_table(spark, scratch):
    table(spark, []).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
