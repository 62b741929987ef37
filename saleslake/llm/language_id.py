"""Language identification by nearest centroid.

A text becomes a vector of TF-IDF weights over hashed three-byte n-grams of
its lower-case letters, scaled to length one. Each language has several
centroids, found by clustering vectors of its labelled texts, since one
language holds several kinds of text. A text gets the language of the centroid
with the largest cosine, and is rejected when even that one is far away.

How far is far depends on the text's length, since a short text has few of its
language's n-grams. The least cosine is therefore set for each length apart,
from pieces of the labelled texts: between what a language's own pieces reach
and what pieces of the other languages reach.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 4096
#: Texts are counted in pieces of so many characters, whole texts of any length included.
PIECE_CHARS = 1 << 18
UNDETERMINED = "und"
#: Lengths in n-grams are told apart by their power of two.
LENGTHS = 32
#: Of each sampled text, so many pieces of each of these sizes in characters show the cosines of short texts.
PIECES, PIECE_SIZES, PASSAGE = 4, [8 << i for i in range(9)], 32
#: Pieces of one language and length from which a least cosine is read; with fewer, that of the next shorter length holds.
LEAST_PIECES = 100

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's hashed n-grams; None for a text without a letter."""
    counts = np.zeros(DIMENSIONS, np.int64)
    for at in range(0, len(text or ""), PIECE_CHARS):
        # one blank stands for whatever lies between letters
        letters = _NOT_LETTERS.sub(" ", text[at:at + PIECE_CHARS].lower())
        if any(map(str.isalpha, letters)):  # signs such as ½ alone are no text
            b = np.frombuffer(f" {letters} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
            grams = (b[:-2] * np.uint32(0x01000193) + b[1:-1]) * np.uint32(0x01000193) + b[2:]
            grams = (grams * np.uint32(2654435761)) >> np.uint32(20)
            counts += np.bincount(grams, minlength=DIMENSIONS)
    return counts if counts.any() else None


def length_class(counts: np.ndarray) -> int:
    return min(LENGTHS, int(counts.sum()).bit_length()) - 1


@dataclass
class LanguageModel:
    """What identification needs: a few hundred kilobytes however large the corpus is."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    owner: np.ndarray
    least: np.ndarray  # by language and length

    def vector(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid (0 to 1), and whether the text is rejected."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0, True
        near = self.centroids @ self.vector(counts)
        best = int(near.argmax())
        cosine = float(min(1.0, max(0.0, near[best])))
        return self.languages[self.owner[best]], cosine, cosine < self.least[self.owner[best], length_class(counts)]


def _unit(v: np.ndarray) -> np.ndarray:
    return v / np.maximum(np.linalg.norm(v, axis=-1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, k: int, passes: int = 12) -> np.ndarray:
    """Centroids of unit vectors by cosine; starts from vectors that lie far from each other."""
    chosen = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors)) - 1):
        chosen.append(vectors[(vectors @ _unit(np.array(chosen)).T).max(axis=1).argmin()])
    centroids = _unit(np.array(chosen))
    for _ in range(passes):
        near = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.array([vectors[near == i].mean(axis=0) if (near == i).any() else centroids[i] for i in range(len(centroids))]))
    return centroids


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total, docs = np.zeros(DIMENSIONS, np.int64), 0
    for pdf in batches:
        for text in pdf["text"]:
            if (counts := ngram_counts(text)) is not None:
                total += counts > 0
                docs += 1
    yield pd.DataFrame({"gram": np.arange(-1, DIMENSIONS), "n": np.concatenate([[docs], total])})


def _pieces(text: str) -> Iterator[str]:
    """The text and shorter ones made from it; the longer of these are gathered from all over it, since one passage may be a quotation."""
    yield text
    rng = np.random.default_rng(len(text))
    for size in PIECE_SIZES:
        if size < len(text):
            part = min(size, PASSAGE)
            for _ in range(PIECES):
                yield " ".join(text[at:at + part] for at in rng.integers(0, len(text) - part + 1, size // part))


def _piece_cosines(model: LanguageModel):
    """Cosines of texts and their pieces to the nearest centroid of their own language and of any other."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for text, lang in zip(pdf["text"], pdf["lang"]):
                for piece in _pieces(text):
                    if (counts := ngram_counts(piece)) is not None and lang in model.languages:
                        near, own = model.centroids @ model.vector(counts), model.owner == model.languages.index(lang)
                        rows.append((lang, length_class(counts), near[own].max(), near[~own].max(initial=0)))
            yield pd.DataFrame(rows, columns=["lang", "length", "own", "other"])

    return measure


def _least_cosines(cosines: pd.DataFrame, languages: list[str], rejected_share: float) -> np.ndarray:
    """For each language and length, halfway from the least of its own pieces down to what nine tenths of foreign pieces stay under."""
    least = np.zeros((len(languages), LENGTHS))
    foreign = cosines.groupby("length")["other"].quantile(0.9)
    own = {key: x["own"] for key, x in cosines.groupby(["lang", "length"])}
    for i, lang in enumerate(languages):
        for length in range(LENGTHS):
            reached = own.get((lang, length), ())
            if len(reached) >= LEAST_PIECES:
                low = np.quantile(reached, rejected_share)
                least[i, length] = (low + min(low, foreign[length])) / 2
            elif length:
                least[i, length] = least[i, length - 1]
    return least


def fit_languages(labelled: DataFrame, centroids: int = 6, texts_per_language: int = 1500, rejected_share: float = 0.001) -> LanguageModel:
    """Learn from rows of ``text`` and ``lang``; rows without either are left out.

    The n-gram weights count every labelled text. The centroids are clustered
    from a random sample of about ``texts_per_language`` texts of each
    language. A language's least cosine at any length is at most what all but
    ``rejected_share`` of its sampled pieces of that length reach.
    """
    spark = labelled.sparkSession
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    found = labelled.mapInPandas(_document_frequencies, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(DIMENSIONS + 1)
    n[found["gram"].to_numpy() + 1] = found["n"]
    idf = np.log((1 + n[0]) / (1 + n[1:])) + 1

    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    sample = labelled.sampleBy("lang", {k: min(1.0, texts_per_language / v) for k, v in sizes.items()}, seed=11)

    def vectors(batches):
        for pdf in batches:
            rows = [(lang, _unit(np.log1p(c) * idf).astype(np.float32)) for text, lang in zip(pdf["text"], pdf["lang"]) if (c := ngram_counts(text)) is not None]
            yield pd.DataFrame({"lang": [r[0] for r in rows], "v": [r[1] for r in rows]})

    def centres(pdf):
        v = np.stack(pdf["v"].to_numpy())
        c = _cluster(v, centroids)
        return pd.DataFrame({"lang": pdf["lang"].iloc[0], "v": list(c.astype(np.float32))})

    fitted = (
        sample.mapInPandas(vectors, "lang string, v array<float>")
        .groupBy("lang").applyInPandas(centres, "lang string, v array<float>").toPandas()
    )
    languages = sorted(set(fitted["lang"]))
    model = LanguageModel(
        idf, languages, np.stack(fitted["v"].to_numpy()) if languages else np.zeros((0, DIMENSIONS)),
        np.array([languages.index(x) for x in fitted["lang"]], int), np.zeros((len(languages), LENGTHS)),
    )
    if languages:
        cosines = sample.mapInPandas(_piece_cosines(model), "lang string, length int, own double, other double").toPandas()
        model.least = _least_cosines(cosines, languages, rejected_share)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score (cosine, 0 to 1) and rejected.

    Only the text is looked at, whole. A null text or one without a letter is
    ``und`` with score 0 and rejected, as is every text when nothing was
    learned. Columns of the same names are replaced; all others stay.
    """
    fields = "lang_pred string, score double, rejected boolean"

    @F.pandas_udf(fields)
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.identify(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    rest = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "rejected")]
    return docs.select(*rest, identify("text").alias("_found")).select(*rest, "_found.*")
