"""SentencePiece encoding and decoding of documents of any length.

The model merges pieces greedily. A row of pieces is that result exactly when
each two neighbours, merged on their own, stay apart; so encoding is a path
through a lattice whose edges score 0 where neighbours are compatible and
minus infinity elsewhere. That makes giant documents parallel: they are cut
into chunks at fixed places, each chunk gives a transfer matrix from the
pieces that may reach over its start to those that may reach over its end,
the matrices combine associatively in the max-plus sense, and with the states
at the cuts known every chunk is traced back on its own.

No piece crosses from a word into the next blank. Whole words between cuts
therefore have one encoding each, which is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.storage import stored

BLANK = "▁"
CHUNK_CHARS = 1 << 16
#: Encodings of so many distinct words are kept in a task, then built anew.
REMEMBERED = 400_000

_UNITS = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
_EDGE = re.compile(f"(?<=[^{BLANK}])(?={BLANK})")

State = tuple[int, int] | None  # characters of the piece over a cut before and after it; None where words meet
Matrix = dict[State, dict[State, float]]


def combine(first: Matrix, second: Matrix) -> Matrix:
    """Max-plus product of two transfer matrices, minus infinity left out."""
    out: Matrix = {}
    for a, row in first.items():
        for b, x in row.items():
            for c, y in second.get(b, {}).items():
                best = out.setdefault(a, {})
                best[c] = max(best.get(c, -np.inf), x + y)
    return out


def trace(matrices: list[Matrix]) -> list[tuple[State, State]]:
    """Entry and exit state of each chunk along the best path through all of them."""
    after = [{None: {None: 0.0}}]
    for m in reversed(matrices):
        after.append(combine(m, after[-1]))
    after.reverse()
    at, path = None, []
    for m, rest in zip(matrices, after[1:]):
        to = max((b for b in m[at] if None in rest.get(b, {})), key=lambda b: m[at][b] + rest[b][None])
        path.append((at, to))
        at = to
    return path


class PieceModel:
    """A SentencePiece model from its file's contents; loads itself again in each task."""

    def __init__(self, model: bytes):
        self.model = model

    def __getstate__(self):
        return {"model": self.model}

    def __getattr__(self, name: str):
        if name.startswith("__") or "sp" in self.__dict__ or name == "model":
            raise AttributeError(name)
        self._load()
        return getattr(self, name)

    def _load(self) -> None:
        import sentencepiece

        self.sp = sp = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        usual = [i for i in range(sp.vocab_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i): i for i in usual}
        self.scores = {p: sp.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        if sp.normalize(" ﬁ  x ") != f"{BLANK * 2}ﬁ{BLANK * 2}x{BLANK}" or any(_EDGE.search(p) for p in self.ids):
            raise ValueError("only models that keep texts as they are and words apart are supported")
        self.surfaces = [b""] * sp.vocab_size()
        for i in range(sp.vocab_size()):
            if sp.is_byte(i):
                self.surfaces[i] = bytes([int(sp.id_to_piece(i)[3:5], 16)])
            elif not (sp.is_control(i) or sp.is_unknown(i)):
                self.surfaces[i] = sp.id_to_piece(i).replace(BLANK, " ").encode()
        self.known: dict[str, list[int]] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    # -- whole words

    def unit(self, text: str) -> list[int]:
        """Ids of a word with the blank before it taken off."""
        found = self.known.get(text)
        if found is None:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            found = self.known[text] = self.sp.encode(text)
        return found

    def _units(self, normal: str) -> Iterator[list[int]]:
        return (self.unit(u[1:].replace(BLANK, " ")) if len(u) > 1 else [self.ids[BLANK]] for u in _UNITS.findall(normal))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text that fits one chunk."""
        if not text:
            return np.zeros(0, np.int32)
        words = text.split(" ")
        # empty words are further blanks, which may join into longer pieces
        found = map(self.unit, words) if all(words) and BLANK not in text else self._units(BLANK + text.replace(" ", BLANK))
        return np.fromiter(chain.from_iterable(found), np.int32)

    def decode(self, ids) -> str:
        """The text of a row of ids, without the blank that encoding puts first."""
        text = b"".join([self.surfaces[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text

    # -- words that a cut runs through

    def _merged(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _compatible(self, a: str | None, b: str) -> bool:
        if a is None:
            return True
        found = self.apart.get((a, b))
        if found is None:
            if len(self.apart) > REMEMBERED:
                self.apart.clear()
            found = self.apart[a, b] = self._merged(a + b) == [a, b]
        return found

    def _walk(self, text: str, at: int, last: str | None, stop: int, like: dict | None = None) -> dict[int, str | None]:
        """For each place reachable from ``at``, the piece that ends there. Stops once it goes on as ``like`` does."""
        ends, same = {at: last}, 0
        for p in range(at, stop):
            if p in ends:
                for end in range(p + 1, min(len(text), p + self.longest) + 1):
                    piece = text[p:end]
                    if (piece in self.ids or end == p + 1) and self._compatible(ends[p], piece):
                        ends[end] = piece
            same = same + 1 if like is not None and ends.get(p, 0) == like.get(p, 0) else 0
            if same > self.longest:
                return {**like, **{k: v for k, v in ends.items() if k <= p}}
        return ends

    def _states(self, text: str, cut: int) -> dict[State, str | None]:
        """What may lie over a cut: pieces that end at it or beyond and begin before it."""
        if cut in (0, len(text)) or (text[cut] == BLANK and text[cut - 1] != BLANK):
            return {None: None}
        out = {}
        for i in range(1, min(self.longest, cut) + 1):
            for j in range(0, min(self.longest - i, len(text) - cut) + 1):
                piece = text[cut - i:cut + j]
                if (piece in self.ids or len(piece) == 1) and not _EDGE.search(piece):
                    out[i, j] = piece
        return out

    def _exits(self, ends: dict[int, str | None], states: dict[State, str | None], cut: int) -> dict[State, float]:
        if None in states:
            return {None: 0.0} if cut in ends else {}
        return {(i, j): 0.0 for (i, j), piece in states.items() if ends.get(cut + j, 0) == piece and cut - i in ends}

    def _frame(self, before: str, body: str, after: str):
        text, a, b = before + body + after, len(before), len(before) + len(body)
        edges = [m.start() for m in _EDGE.finditer(text, max(0, a - 1)) if a <= m.start() <= b] if text else []
        return text, a, b, edges

    def transfer(self, before: str, body: str, after: str) -> Matrix:
        """The chunk's transfer matrix. ``before`` and ``after`` are what lies around it, as far as a piece reaches."""
        text, a, b, edges = self._frame(before, body, after)
        entries, exits = self._states(text, a), self._states(text, b)
        first = edges[0] if edges else b
        leave = self._exits(self._walk(text, edges[-1], None, b), exits, b) if edges else None
        out, like = {}, None
        for state, piece in entries.items():
            ends = self._walk(text, a + (state[1] if state else 0), piece, first, like)
            like = like or ends
            row = leave if edges and first in ends else {} if edges else self._exits(ends, exits, b)
            if row:
                out[state] = row
        return out

    def backtrace(self, before: str, body: str, after: str, entry: State, leave: State) -> np.ndarray:
        """Ids of the pieces that begin in the chunk, its states at both cuts being known."""
        text, a, b, edges = self._frame(before, body, after)
        start, last = a + (entry[1] if entry else 0), text[a - entry[0]:a + entry[1]] if entry else None
        stop = b + (leave[1] if leave else 0)

        def back(ends, begin, end, final=None):
            out = []
            while end > begin:
                piece = final or ends[end]
                out.append(piece)
                end, final = end - len(piece), None
            return out[::-1]

        final = text[b - leave[0]:stop] if leave else None
        if not edges:
            pieces = back(self._walk(text, start, last, b), start, stop, final)
            return self._as_ids(pieces)
        head = back(self._walk(text, start, last, edges[0]), start, edges[0])
        middle = self._units(text[edges[0]:edges[-1]]) if edges[-1] > edges[0] else ()
        tail = back(self._walk(text, edges[-1], None, b), edges[-1], stop, final) if stop > edges[-1] else []
        return np.concatenate([self._as_ids(head), np.fromiter(chain.from_iterable(middle), np.int32), self._as_ids(tail)])

    def _as_ids(self, pieces: list[str]) -> np.ndarray:
        spelled = ([self.ids[p]] if p in self.ids else [self.sp.piece_to_id(f"<0x{x:02X}>") for x in p.encode()] for p in pieces)
        return np.fromiter(chain.from_iterable(spelled), np.int32)


def _giant(docs: DataFrame, model: PieceModel, chunk_chars: int) -> DataFrame:
    """doc_id and ids of documents longer than a chunk."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reach = model.longest
        for pdf in batches:
            for uid, doc_id, text in zip(pdf["uid"], pdf["doc_id"], pdf["text"]):
                normal = BLANK + text.replace(" ", BLANK)
                for i, at in enumerate(range(0, len(normal), chunk_chars)):
                    end = at + chunk_chars
                    yield pd.DataFrame({"uid": uid, "doc_id": [doc_id], "i": i, "before": normal[max(0, at - reach):at],
                                        "body": normal[at:end], "after": normal[end:end + reach]}).astype({"doc_id": "Int64"})

    def transfers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [repr(model.transfer(*x)) for x in zip(pdf["before"], pdf["body"], pdf["after"])]
            yield pdf[["uid", "i"]].assign(matrix=rows)

    def path(pdf: pd.DataFrame) -> pd.DataFrame:
        import ast

        pdf = pdf.sort_values("i")
        found = trace([ast.literal_eval(m) for m in pdf["matrix"]])
        flat = lambda s: list(s) if s else None
        return pd.DataFrame({"uid": pdf["uid"], "i": pdf["i"], "entry": [flat(a) for a, _ in found], "leave": [flat(b) for _, b in found]})

    def back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = lambda s: None if s is None else tuple(map(int, s))
        for pdf in batches:
            ids = [model.backtrace(b, t, a, state(x), state(y)) for b, t, a, x, y in zip(pdf["before"], pdf["body"], pdf["after"], pdf["entry"], pdf["leave"])]
            yield pdf[["uid", "doc_id", "i"]].assign(ids=ids).astype({"doc_id": "Int64"})

    chunks = stored(docs.select(F.monotonically_increasing_id().alias("uid"), "doc_id", "text")
                    .mapInPandas(cut, "uid long, doc_id long, i int, before string, body string, after string"))
    states = (chunks.select("uid", "i", "before", "body", "after").mapInPandas(transfers, "uid long, i int, matrix string")
              .groupBy("uid").applyInPandas(path, "uid long, i int, entry array<int>, leave array<int>"))
    traced = chunks.join(states, ["uid", "i"]).mapInPandas(back, "uid long, doc_id long, i int, ids array<int>")
    in_order = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("i", "ids"))), lambda x: x["ids"]))
    return traced.groupBy("uid", "doc_id").agg(in_order.alias("ids")).select("doc_id", "ids")


def encode(docs: DataFrame, model: PieceModel, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """doc_id and ids (array of int) of every document, as the model's own library gives them.

    Null and empty texts have no ids. Rows that repeat an id are encoded each
    for themselves; other columns are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    giant = F.coalesce(F.char_length("text") > chunk_chars, F.lit(False))
    whole = F.pandas_udf(lambda texts: texts.map(model.encode), "array<int>")
    return rows.where(~giant).select("doc_id", whole("text").alias("ids")).unionByName(_giant(rows.where(giant), model, chunk_chars))


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` spell."""
    text = F.pandas_udf(lambda ids: ids.map(lambda x: None if x is None else model.decode(x)), "string")
    return encoded.withColumn("text", text("ids"))
