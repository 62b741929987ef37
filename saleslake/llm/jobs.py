"""Ready-to-run jobs over the corpus tables of a data folder: ``documents``, ``labels``,
``embeddings`` and ``benchmark``.

Each takes ``(spark, data_dir)``, applies one operator to its whole table and
returns one row per document, piece or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import (
    exact_dedup, language_id, language_model, neighbours, packing, personal_data, pieces, ranked_search, sharding,
    similar_documents, toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer's file, read on the driver; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def held_out(folds: int) -> Column:
    """One part in ``folds`` of all documents, chosen by the checksum of their id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row stays of each group of documents that differ in blanks at most."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's SentencePiece ids, and whether they spell its text again."""
    docs = _table(spark, data_dir, "documents")
    model = pieces.PieceModel(tokenizer_file("piece_bpe_32k.model"))

    @F.pandas_udf("n_tokens long, ids_crc32 long, text_crc32 long")
    def digest(ids):
        import zlib

        import numpy as np
        import pandas as pd

        rows = [(len(x), zlib.crc32(np.asarray(x, "<u4").tobytes()), zlib.crc32(model.decode(x).encode("utf-8", "replace"))) for x in ids]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_crc32", "text_crc32"])

    return pieces.encode(docs, model).select("doc_id", digest("ids").alias("d")).select("doc_id", "d.*")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in its training sequence of 1,024 tokens."""
    encoder = packing.TokenEncoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    return packing.pack(_table(spark, data_dir, "documents"), encoder).withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = _table(spark, data_dir, "documents")
    found = personal_data.summarize_spans(docs, personal_data.find_personal_data(docs))
    listed = lambda c: F.coalesce(F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","), F.lit(""))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("found").alias("spans"))


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and its number of links."""
    return similar_documents.similar_documents(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of near equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, data_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("v"))
    return neighbours.nearest(vectors, vectors.where("id % 50 = 0"), 5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", held_out(5))
    model = language_id.fit_languages(docs.where("not held_out"))
    return language_id.identify_languages(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of four fifths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out(5))
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out(5))
    model = toxicity.fit_toxicity(docs.where("not held_out"), labels)
    return toxicity.score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")


def document_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text").withColumn("learns", ~held_out(10))
    return language_model.score_texts(docs).withColumn("held_out", held_out(10)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), 10)
