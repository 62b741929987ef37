"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on toxic text, one on ordinary
text. A window of a text (a word with the blanks around it) that compresses
better with the toxic dictionary than with the ordinary one speaks for
toxicity; the bytes saved by a document's most telling window give its score,
through a threshold calibrated on labelled texts kept out of the dictionaries.

Toxic documents consist mostly of ordinary words. So the toxic dictionary is
made of the words that stand out in them: those whose share of toxic documents
exceeds what chance would give the most extreme of as many words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.storage import stored

#: Bytes of each dictionary's text.
DICTIONARY_BYTES = 1 << 17
#: Odd factors that give four independent orders of hashes.
SKETCH_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
#: Stands in both dictionaries and on both sides of each window: zstandard neither looks for matches in
#: the last bytes of its input nor compresses what saves only a few, and the words are short.
FRAME = b"the same words open every window|"
#: Saved bytes per window are kept for so many distinct windows in a task, then measured anew.
REMEMBERED = 400_000
PIECE_CHARS = 1 << 18


def windows(text: str | None) -> Iterator[bytes]:
    """The text's windows: lower-case words, each between two blanks (joined to one word across pieces)."""
    text, at = text or "", 0
    while at < len(text):
        end = at + PIECE_CHARS
        while end < len(text) and not text[end].isspace():
            end += 1
        yield from text[at:end].lower().encode("utf-8", "replace").split()
        at = end


def _compressor(words: bytes) -> zstandard.ZstdCompressor:
    # zstandard looks up every third place of a dictionary, so each word is held at three alignments
    aligned = (words + b" " * ((1 - len(words)) % 3)) * 3 + FRAME
    held = zstandard.ZstdCompressionDict(aligned, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=held, write_content_size=False, write_checksum=False, write_dict_id=False)


@dataclass
class ToxicityModel:
    """The two dictionaries and the calibrated curve from saved bytes to a score."""

    toxic: bytes
    ordinary: bytes
    slope: float = 1.0
    middle: float = 5.0
    _saved: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k[0] != "_"} | {"_saved": {}}

    def saved(self, text: str | None) -> float:
        """Bytes that the text's most telling window saves with the toxic dictionary."""
        if not self.toxic:
            return 0.0
        if "_both" not in self.__dict__:
            self._both = _compressor(self.ordinary or b" "), _compressor(self.toxic)
        plain, toxic = self._both
        if len(self._saved) > REMEMBERED:
            self._saved.clear()
        most = 0
        for w in set(windows(text)):
            if (x := self._saved.get(w)) is None:
                window = FRAME + b" " + w + b" " + FRAME
                x = self._saved[w] = len(plain.compress(window)) - len(toxic.compress(window))
            if x > most:
                most = x
        return float(most)

    def score(self, saved: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * (saved - self.middle), -30, 30))))


def _sketch(text: str | None) -> int:
    """Near copies mostly share this checksum of four smallest hashes of two neighbouring words, other texts do not."""
    w = list(windows(text))
    pairs = np.array([zlib.crc32(b, zlib.crc32(a)) for a, b in zip(w, w[1:])], np.uint32)
    if not len(pairs):
        return zlib.crc32(b" ".join(w))
    return zlib.crc32((pairs[:, None] * SKETCH_FACTORS).min(axis=0).tobytes())


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    toxic, ordinary = Counter(), Counter()
    for pdf in batches:
        for text, label in zip(pdf["text"], pdf["toxic"]):
            (toxic if label else ordinary).update({*windows(text), b""})  # the empty word counts documents
    words = list(toxic | ordinary)
    yield pd.DataFrame({"word": words, "t": [toxic[w] for w in words], "o": [ordinary[w] for w in words]})


def _standing_out(counts: DataFrame, toxic_docs: int, ordinary_docs: int, words: int) -> DataFrame:
    """Words found in toxic documents more often than chance explains (signed root of the likelihood ratio)."""
    share = toxic_docs / max(1, toxic_docs + ordinary_docs)
    both = F.col("t") + F.col("o")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    z = F.sqrt(F.greatest(F.lit(0.0), 2 * (part(F.col("t"), both * share) + part(F.col("o"), both * (1 - share)))))
    chance = float(np.sqrt(2 * np.log(max(2, words))))
    return counts.withColumn("z", z).where((F.col("z") > chance) & (F.col("t") > 2 * both * share))


def _as_text(words: list[bytes]) -> bytes:
    """Words between blanks, the most telling last, where zstandard finds them at the least cost."""
    return (b" " + b" ".join(reversed(words)) + b" ")[-DICTIONARY_BYTES:] if words else b""


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts_per_label: int = 10_000) -> ToxicityModel:
    """Learn from documents (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``: 1 or 0, others are left out).

    At most about ``texts_per_label`` randomly chosen texts of each label are
    used. Near copies among them count once. A quarter of them, chosen by
    content, calibrates the score. Without texts of both labels every score
    stays below one half.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = labels.sampleBy("toxic", {k: min(1.0, texts_per_label / v) for k, v in sizes.items()}, seed=5)
    sketch = F.pandas_udf(lambda texts: texts.map(_sketch), "long")
    # the sampled labels are few enough to go to every task, so the other texts stay where they are
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("sketch", sketch("text")).dropDuplicates(["toxic", "sketch"])
    sample = stored(sample.withColumn("calibrates", F.pmod(F.xxhash64("sketch"), F.lit(4)) == 0))
    counts = stored(
        sample.where("not calibrates").mapInPandas(_word_counts, "word binary, t long, o long")
        .groupBy("word").agg(F.sum("t").alias("t"), F.sum("o").alias("o")))
    docs_seen = counts.where(F.length("word") == 0).first()
    toxic_docs, ordinary_docs = (docs_seen["t"], docs_seen["o"]) if docs_seen else (0, 0)
    words = counts.where(F.length("word") > 0)
    # a dictionary holds DICTIONARY_BYTES, so no more words than that can matter
    toxic = _standing_out(words, toxic_docs, ordinary_docs, words.count()).orderBy(F.desc("z"), "word").limit(DICTIONARY_BYTES // 4)
    common = words.where("o > 1").orderBy(F.desc("o"), "word").limit(DICTIONARY_BYTES // 4)
    text_of = lambda df: _as_text([bytes(r["word"]) for r in df.select("word").collect()])
    model = ToxicityModel(text_of(toxic) if toxic_docs and ordinary_docs else b"", text_of(common))
    saved = F.pandas_udf(lambda texts: texts.map(model.saved), "double")
    seen = sample.where("calibrates").select("toxic", saved("text").alias("saved")).groupBy("toxic", "saved").count().toPandas()
    return _calibrated(model, seen)


def _calibrated(model: ToxicityModel, seen: pd.DataFrame) -> ToxicityModel:
    """Put the middle of the score where the fewest of the kept-out texts fall on the wrong side."""
    levels = np.arange(0.5, 1 + max([4.0, *seen["saved"]]), 1.0)
    wrong = [seen["count"][(seen["saved"] > x) != (seen["toxic"] == 1)].sum() for x in levels]
    best = np.flatnonzero(np.array(wrong) == min(wrong))
    model.middle = float(levels[best].mean()) if seen["toxic"].nunique() == 2 else 5.0
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with score (0 to 1, higher: more likely toxic) and predicted (1 from one half up).

    Whole texts are scored; null and empty ones score as texts without any
    telling window. Columns named score or predicted are replaced, all others stay.
    """
    score = F.pandas_udf(lambda texts: texts.map(lambda t: model.score(model.saved(t))), "double")
    rest = [c for c in docs.columns if c.lower() not in ("score", "predicted")]
    return docs.select(*rest, score("text").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
