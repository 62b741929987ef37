"""Words of a text as arrays of 64-bit hashes, without a Python object per word.

A word is a run of bytes other than blank, tab and line breaks
(``[\\x20\\x09-\\x0D]``), with A-Z in lower case. Its hash is the polynomial of
its bytes modulo 2**64, read off running sums over the whole text, then mixed.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Texts are hashed in pieces of about so many bytes, which bounds the memory of the running sums.
PIECE_BYTES = 1 << 18

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: np.uint64) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


class WordHasher:
    """Hashes the words of texts; one instance serves a whole task."""

    def __init__(self):
        self._grow(PIECE_BYTES + 1)

    def _grow(self, n: int) -> None:
        self.up = _powers(n, BASE)
        self.down = _powers(n, np.uint64(pow(int(BASE), -1, 1 << 64)))

    def _piece(self, data: bytes):
        b = np.frombuffer(data, np.uint8)
        if len(b) >= len(self.up):
            self._grow(2 * len(b))
        word = ~_BLANK[b]
        edge = np.flatnonzero(np.diff(word, prepend=False, append=False))
        start, end = edge[::2], edge[1::2]
        sums = np.zeros(len(b) + 1, np.uint64)
        np.cumsum((b.astype(np.uint64) + np.uint64(1)) * self.up[: len(b)], out=sums[1:])
        size = (end - start).astype(np.uint64)
        hashed = mix((sums[end] - sums[start]) * self.down[start] + (size << np.uint64(56)))
        return hashed, start, end, b

    def words(self, text: str | None) -> np.ndarray:
        """The hashes of a text's words, in order."""
        return self.words_and_forms(text)[0]

    def words_and_forms(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and forms (0 to 63: length up to 15 in fours, and the low bits of the last byte) of a text's words."""
        data = (text or "").encode("utf-8", "replace").lower()
        hashes, forms, at = [], [], 0
        while at < len(data):
            end = at + PIECE_BYTES
            if end < len(data):  # go on to the next blank, so that no word is cut
                tail = _BLANK[np.frombuffer(data[end:end + 4096], np.uint8)]
                while not tail.any() and end < len(data):
                    end += 4096
                    tail = _BLANK[np.frombuffer(data[end:end + 4096], np.uint8)]
                end += int(tail.argmax()) if len(tail) else 0
            h, s, e, b = self._piece(data[at:end])
            hashes.append(h)
            forms.append((np.minimum(e - s, 15) // 4 * 16 + (b[e - 1] & 15)).astype(np.int64))
            at = end
        if not hashes:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return np.concatenate(hashes), np.concatenate(forms)
