"""Packing of documents into training sequences along a space-filling curve.

A document's tokens are counted into a hashed vector, which is projected to
three dimensions and numbered along a Hilbert curve. Documents are sorted by
that number across the cluster, and each range is filled into sequences in
order. So a sequence holds neighbouring documents, hardly any room is padded
(at most one short sequence per range), and no step needs a total order in one
place.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.storage import stored

#: How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
BUCKETS, AXES, BITS = 1024, 3, 10
#: A document's tokens travel in parts of at most so many, and its text is encoded in pieces of about so many characters.
PART_TOKENS, PIECE_CHARS = 1 << 18, 1 << 18

_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")


class TokenEncoder:
    """Byte-level BPE from the contents of a rank file; loads itself again in each task."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        #: Ids travel as two bytes each where the vocabulary allows.
        self.stored = "<u2" if ranks.count(b"\n") < 1 << 16 else "<u4"

    def __getstate__(self):
        return {"ranks": self.ranks, "stored": self.stored}

    def _load(self):
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.ranks.splitlines()) if a}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: max(ranks.values()) + 1})

    def encode(self, text: str | None) -> np.ndarray:
        """The text's token ids. Long texts are cut between words, where no token crosses."""
        if "encoding" not in self.__dict__:
            self._load()
        text, at, ids = text or "", 0, []
        while at < len(text):
            cut = _BETWEEN_WORDS.search(text, at + PIECE_CHARS) if len(text) - at > PIECE_CHARS else None
            end = cut.start() if cut else len(text)
            ids.append(self.encoding.encode_to_numpy(text[at:end], allowed_special="all"))
            at = end
        return np.concatenate(ids).astype("<u4") if ids else np.zeros(0, "<u4")


def hilbert_index(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of integer points (rows; each coordinate below 2**bits)."""
    x = points.T.astype(np.int64).copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):  # undo the curve's turns, from the coarsest cell inwards
        half = np.int64(1) << level
        low = half - 1
        for i in range(dims):
            upper = (x[i] & half) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        half = np.int64(1) << level
        flip ^= np.where((x[-1] & half) != 0, half - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            index = (index << 1) | ((x[i] >> level) & 1)
    return index


def _axes() -> np.ndarray:
    return np.random.default_rng(17).normal(size=(BUCKETS, AXES))


def curve_positions(documents: list[np.ndarray], axes: np.ndarray) -> np.ndarray:
    """Where on the curve documents with these token ids lie."""
    spread = np.zeros((len(documents), AXES))
    for i, ids in enumerate(documents):
        v = np.log1p(np.bincount(ids % BUCKETS, minlength=BUCKETS))
        v -= v.mean()
        spread[i] = (v @ axes) / max(np.sqrt(v @ v), 1e-9)
    cells = np.clip((1 + np.tanh(spread)) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
    return hilbert_index(cells.astype(np.int64))


def tokenized(docs: DataFrame, encoder: TokenEncoder, end_id: int = 0) -> DataFrame:
    """Token parts: doc_id, place on the curve, start, doc_tokens and ids (of type ``encoder.stored``)."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        axes = _axes()
        for pdf in batches:
            out = []
            documents = [np.append(encoder.encode(text), end_id).astype(encoder.stored) for text in pdf["text"]]
            for doc_id, place, ids in zip(pdf["doc_id"], curve_positions(documents, axes), documents):
                out += [(doc_id, place, at, len(ids), ids[at:at + PART_TOKENS].tobytes()) for at in range(0, len(ids), PART_TOKENS)]
            yield pd.DataFrame(out, columns=["doc_id", "place", "start", "doc_tokens", "ids"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        encode, "doc_id long, place long, start long, doc_tokens long, ids binary")


def pack(docs: DataFrame, encoder: TokenEncoder, sequence_tokens: int = 1024, end_id: int = 0) -> DataFrame:
    """Sequences of at most ``sequence_tokens`` tokens, as one row per piece of a document.

    Each document gives its tokens and then ``end_id``. Columns: doc_id, start
    (its tokens before the piece), length, doc_tokens, sequence_id, offset
    (place in the sequence, without gaps from 0) and ids (little-endian
    unsigned 32-bit). Null texts count as empty and give the end token alone;
    rows that repeat an id are packed each for themselves; further columns are
    left out. An empty table gives no sequences.
    """
    # the sort samples its input first, so the encoding is stored rather than done twice
    parts = stored(tokenized(docs, encoder, end_id)).repartitionByRange("place", "doc_id", "start").sortWithinPartitions("place", "doc_id", "start")

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence, used = TaskContext.get().partitionId() << 32, 0
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for pdf in batches:
            out = []
            for doc_id, start, doc_tokens, part in zip(pdf["doc_id"], pdf["start"], pdf["doc_tokens"], pdf["ids"]):
                ids = np.frombuffer(part, encoder.stored).astype("<u4").tobytes()
                at, n = 0, len(ids) // 4
                while at < n:
                    take = min(n - at, sequence_tokens - used)
                    out.append((doc_id, start + at, take, doc_tokens, sequence, used, ids[4 * at:4 * (at + take)]))
                    at, used = at + take, used + take
                    if used == sequence_tokens:
                        sequence, used = sequence + 1, 0
                if len(out) >= 4096:
                    yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})
                    out = []
            if out:
                yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    return parts.mapInPandas(fill, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
