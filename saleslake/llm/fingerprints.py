"""Short fingerprints of documents, whose likeness tells how much text two documents share.

Every byte of a text forms a triplet with two bytes further on. The triplets
are hashed into buckets and counted; the fingerprint holds the length of the
text and, for each bucket, the quartile its count falls into. Two fingerprints
are compared bucket by bucket, in proportion to how much two unrelated texts
with the same quartiles would differ.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 256
#: Places of a triplet's bytes. They span several words, so that a language's usual syllables do not make texts alike.
OFFSETS = (0, 5, 11)
#: Steps of the length code per doubling of the text, and the share of likeness that a step takes.
LENGTH_STEPS, LENGTH_COST = 4, 0.01
#: Triplets hashed at once, which bounds memory for very long texts.
PIECE_BYTES = 1 << 20

_FACTORS = [np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)]


def _bucket_counts(data: bytes) -> np.ndarray:
    """How many of a text's triplets fall into each bucket; the text is read as a ring, so each byte starts one."""
    counts = np.zeros(BUCKETS, np.int64)
    if not data:
        return counts
    text = np.frombuffer(data, np.uint8)
    ring = np.concatenate([text, np.resize(text, OFFSETS[-1])])
    for at in range(0, len(text), PIECE_BYTES):
        n = min(PIECE_BYTES, len(text) - at)
        h = np.zeros(n, np.uint32)
        for offset, factor in zip(OFFSETS, _FACTORS):
            h = (h ^ ring[at + offset:at + offset + n]) * factor
            h ^= h >> np.uint32(15)
        counts += np.bincount(h % np.uint32(BUCKETS), minlength=BUCKETS)
    return counts


def fingerprint_of(text: str | None) -> str:
    """The fingerprint of one text as hexadecimal digits: two for the length, then the quartiles of four buckets in each two."""
    data = (text or "").encode("utf-8", "replace")
    counts = _bucket_counts(data)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    level = (counts[:, None] > quartiles).sum(axis=1).reshape(-1, 4)
    length = min(int(LENGTH_STEPS * np.log2(1 + len(data))), 255)
    return bytes([length, *(level @ [64, 16, 4, 1])]).hex()


@F.pandas_udf(T.StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Fingerprint of each text; equal texts have equal ones, a null text has that of an empty one."""
    return text.map(fingerprint_of, na_action=None).astype(object)


def _levels(fingerprints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Length codes, and quartiles by bucket."""
    data = np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint8).reshape(len(fingerprints), 1 + BUCKETS // 4)
    return data[:, 0].astype(int), (data[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).reshape(len(data), BUCKETS).astype(np.int8)


def compare_fingerprints(a: pd.Series, b: pd.Series) -> np.ndarray:
    """Likeness from 0 (as different as unrelated texts) to 1 (equal fingerprints)."""
    (length_a, level_a), (length_b, level_b) = _levels(a), _levels(b)
    difference = np.abs(level_a - level_b).sum(axis=1)
    share_a, share_b = (np.stack([(x == q).sum(axis=1) for q in range(4)], axis=1) for x in (level_a, level_b))
    chance = np.einsum("ni,nj,ij->n", share_a, share_b, np.abs(np.subtract.outer(range(4), range(4)))) / BUCKETS
    score = 1 - difference / np.maximum(chance, 1e-9) - LENGTH_COST * np.abs(length_a - length_b)
    return np.where((difference == 0) & (length_a == length_b), 1.0, np.clip(score, 0, 1))


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness (0 to 1) of the texts behind two fingerprints; null if one is missing."""
    known = (a.notna() & b.notna()).to_numpy()
    out = np.full(len(a), np.nan)
    if known.any():
        out[known] = compare_fingerprints(a[known], b[known])
    return pd.Series(out).astype("Float64").where(known)
