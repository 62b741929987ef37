"""Category suggestions from product names (naive Bayes over name words).

Product names carry their category in the wording, so a multinomial naive
Bayes model over the lower-cased words of the product sheet's names labels
records left as Unknown. Training is a pair of grouped counts
(documents per label, documents per label and word); scoring joins each
name's words with those counts. Nothing is collected to the driver; the only
broadcast tables are the four per-label statistics rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.text import strip
from saleslake.operators.cleaning import STANDARD_CATEGORIES, UNKNOWN
from saleslake.operators.common import attach_scalars
from saleslake.operators.enrich import prepare_dimension

HOLDOUT_MODULUS = 5


def name_words(c) -> F.Column:
    """Distinct lower-case letter runs of at least two letters (case never matters)."""
    words = F.regexp_extract_all(F.lower(c), F.lit(r"(\p{L}{2,})"), 1)
    return F.array_distinct(words)


def labelled_products(dim: DataFrame, holdout: bool = False) -> DataFrame:
    """Latest sheet rows with a standard category, as ``(product_id, product_name, label)``.

    Products whose id is divisible by 5 form the held-out set and are never
    used for training.
    """
    latest = prepare_dimension(dim)
    key = F.lower(strip(F.col("category")))
    label = F.coalesce(*[F.when(key == F.lit(c.lower()), F.lit(c)) for c in STANDARD_CATEGORIES])
    rows = latest.where(F.col("product_name").isNotNull()).select("product_id", "product_name", label.alias("label"))
    rows = rows.where(F.col("label").isNotNull())
    held = (F.col("product_id") % HOLDOUT_MODULUS) == 0
    return rows.where(held if holdout else ~held)


def train(train_rows: DataFrame):
    """Word counts per label, label priors and vocabulary size as DataFrames."""
    docs = train_rows.select("label", F.explode(name_words(F.col("product_name"))).alias("word"))
    word_counts = docs.groupBy("label", "word").agg(F.count(F.lit(1)).alias("n"))
    label_words = docs.groupBy("label").agg(F.count(F.lit(1)).alias("total"))
    priors = train_rows.groupBy("label").agg(F.count(F.lit(1)).alias("docs"))
    vocab = docs.select("word").distinct()
    return word_counts, label_words, priors, vocab


def predict(names: DataFrame, train_rows: DataFrame, name_col: str = "product_name") -> DataFrame:
    """``(name, predicted_category, confidence)`` for each distinct name."""
    word_counts, label_words, priors, vocab = train(train_rows)
    spark = names.sparkSession
    labels = spark.createDataFrame([(c,) for c in STANDARD_CATEGORIES], "label string")
    n_vocab = vocab.agg(F.count(F.lit(1)).alias("_v"))
    n_docs = priors.agg(F.sum("docs").alias("_d"))
    per_label_stats = labels.join(label_words, "label", "left").join(priors, "label", "left")
    stats = attach_scalars(attach_scalars(per_label_stats, n_vocab), n_docs).select(
        "label",
        F.coalesce("total", F.lit(0)).alias("total"),
        F.log((F.coalesce("docs", F.lit(0)) + F.lit(1)) / (F.col("_d") + F.lit(len(STANDARD_CATEGORIES)))).alias("log_prior"),
        "_v",
    )
    every_label = F.explode(F.array(*[F.lit(c) for c in STANDARD_CATEGORIES]))
    distinct_names = names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
    words = distinct_names.select("name", F.explode(name_words(F.col("name"))).alias("word")).join(vocab, "word")
    per_label = (
        words.withColumn("label", every_label)
        .join(F.broadcast(stats), "label")
        .join(word_counts, ["label", "word"], "left")
    )
    loglik = per_label.groupBy("name", "label").agg(
        F.sum(F.log((F.coalesce("n", F.lit(0)) + F.lit(1)) / (F.col("total") + F.col("_v")))).alias("_ll")
    )
    scored = (
        distinct_names.withColumn("label", every_label)
        .join(F.broadcast(stats), "label")
        .join(loglik, ["name", "label"], "left")
        .select("name", "label", (F.col("log_prior") + F.coalesce("_ll", F.lit(0.0))).alias("score"))
    )
    w = Window.partitionBy("name")
    probs = scored.select(
        "name", "label", F.exp(F.col("score") - F.max("score").over(w)).alias("_e")
    ).select("name", "label", (F.col("_e") / F.sum("_e").over(w)).alias("p"))
    best = probs.groupBy("name").agg(F.max(F.struct("p", "label")).alias("_b"))
    return best.select(
        F.col("name").alias(name_col),
        F.col("_b.label").alias("predicted_category"),
        F.col("_b.p").alias("confidence"),
    )


def suggest_unknown_categories(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """A suggested standard category for every product name of cleaned records still marked Unknown."""
    unknown = fact.where(F.col("category") == F.lit(UNKNOWN)).select("product_name")
    return predict(unknown, labelled_products(dim))


def holdout_accuracy(dim: DataFrame) -> DataFrame:
    """One row: held-out sheet rows scored and the share predicted correctly."""
    held = labelled_products(dim, holdout=True)
    pred = predict(held, labelled_products(dim))
    j = held.join(pred, "product_name")
    return j.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(F.col("predicted_category") == F.col("label"), 1.0).otherwise(0.0)).alias("accuracy"),
    )
