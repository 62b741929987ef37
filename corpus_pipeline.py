"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``,
works on all that the step before it kept and, but for the last, returns
documents with the columns of the table ``documents``. ``run`` applies them to
a data folder, storing the documents between steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.llm import exact_dedup, language_id, packing, personal_data, similar_documents
from saleslake.llm.jobs import tokenizer_file
from saleslake.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that lie far from every known language; the others keep their recorded ``lang``."""
    model = language_id.fit_languages(docs)
    return language_id.identify_languages(docs, model).where("not rejected").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return similar_documents.drop_similar_documents(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill training sequences with neighbouring documents."""
    return packing.pack(docs, packing.TokenEncoder(tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
