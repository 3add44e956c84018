"""SentencePiece encoding and decoding by a streaming Viterbi search.

A byte-pair model splits every prefix of a text in exactly one way, and a
split is the model's own if and only if it is so for each two neighbouring
pieces.  So a single path survives at each boundary: the piece that ends there
and fits the survivor where it starts.  The search looks back no further than
the longest piece, and gives out ids as soon as the paths of all boundaries in
that window run through one boundary.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.llm.rows import append_columns

SPACE = "▁"
#: Characters between two attempts to give out ids of a long stretch.
COMMIT_EVERY = 1024
#: Words whose ids a task remembers; beyond that it starts anew.
REMEMBERED = 600_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their merge scores, and what each id decodes to."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    decoded: list[bytes]

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a byte-pair model with byte fallback; only the reading of the
        file is left to the ``sentencepiece`` library."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids, scores, decoded, byte_ids = {}, {}, [], [0] * 256
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                byte_ids[value] = i
                decoded.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i):
                decoded.append(b"")
            else:
                ids[piece], scores[piece] = i, model.get_score(i)
                decoded.append(piece.replace(SPACE, " ").encode())
        return cls(ids, scores, byte_ids, decoded)


def _stretches(pieces: Iterable[str]) -> str:
    """A pattern for stretches of text that no piece reaches out of: spaces
    with the letters, or with the signs, that follow them.  Signs are digits,
    punctuation and whatever shares a piece with these."""
    signs = {chr(c) for c in range(128) if not chr(c).isalpha()}
    groups = {frozenset(p) - {SPACE} for p in pieces if len(p) > 1}
    while mixed := [g for g in groups if g & signs and not g <= signs]:
        signs.update(*mixed)
    if any(c.isascii() and c.isalpha() for c in signs) or any(SPACE in p.lstrip(SPACE) for p in pieces):
        return "(?s).+"
    own = re.escape("".join(sorted(signs)))
    return f"{SPACE}*(?:[^{own}{SPACE}]+|[{own}]+)|{SPACE}+"


class PieceCodec:
    """Encodes and decodes texts with a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.longest = max(map(len, vocabulary.ids), default=1)
        self.known: dict[str, bytes] = {}
        # For each piece, whether it fits a left neighbour; an empty one stands for the start.
        self.fits: dict[str, dict[str, bool]] = {p: {} for p in vocabulary.ids}
        self.stretches = re.compile(_stretches(vocabulary.ids))

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best-scored neighbours
        first, the leftmost of equals."""
        parts, scores = list(text), self.v.scores
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _search(self, text: str) -> bytes:
        fits = self.fits
        out: list[bytes] = []
        base, ends = 0, [""]  # ends[i]: the surviving piece that ends at boundary base + i
        for end in range(1, len(text) + 1):
            for start in range(end - 1, -1, -1):
                piece = text[start:end]
                lefts = fits.get(piece)
                if lefts is None:
                    if start == end - 1:
                        break  # a character without a piece stands alone
                    continue
                left = ends[start - base]
                fit = lefts.get(left)
                if fit is None:
                    fit = lefts[left] = self._merged(left + piece) == ([left, piece] if left else [piece])
                if fit:
                    break
            ends.append(piece)
            if end % COMMIT_EVERY == 0:
                live = set(range(end - self.longest, end + 1))
                while len(live) > 1 and (last := max(live)) > base:
                    live.discard(last)
                    live.add(last - len(ends[last - base]))
                meeting = max(live)
                if meeting > base:
                    out.append(self._path(ends, meeting - base))
                    ends, base = ends[meeting - base :], meeting
        out.append(self._path(ends, len(text) - base))
        return b"".join(out)

    def _path(self, ends: list[str], at: int) -> bytes:
        pieces = []
        while at:
            pieces.append(ends[at])
            at -= len(ends[at])
        ids = array("i")
        for p in reversed(pieces):
            i = self.v.ids.get(p)
            if i is None:
                ids.extend(self.v.byte_ids[b] for b in p.encode())
            else:
                ids.append(i)
        return ids.tobytes()

    def _word(self, word: str) -> bytes:
        found = self._search(word)
        if len(word) <= 64:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers; none for an empty text."""
        if not text:
            return b""
        known, word = self.known, self._word
        return b"".join([known.get(w) or word(w) for w in self.stretches.findall(SPACE + text.replace(" ", SPACE))])

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts first."""
        text = b"".join(map(self.v.decoded.__getitem__, ids.tolist())).decode(errors="replace")
        return text.removeprefix(" ")


def _codec(vocabulary) -> PieceCodec:
    """One codec for all tasks of a worker, with the words it remembers."""
    global _shared
    if _shared is None or _shared[0] != vocabulary.id:
        _shared = (vocabulary.id, PieceCodec(vocabulary.value))
    return _shared[1]


_shared: tuple[int, PieceCodec] | None = None


class _Shipped:
    """A vocabulary that Spark sends to each executor once."""

    def __init__(self, spark, vocabulary: Vocabulary):
        self.sent = spark.sparkContext.broadcast(vocabulary)
        self.id = hash((len(vocabulary.ids), id(self.sent)))

    @property
    def value(self) -> Vocabulary:
        return self.sent.value


def encode_texts(df: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Append ``piece_ids`` (array of int), ``n_pieces`` and ``exact``: whether
    decoding the ids gives the very text back.  Only a text that holds the
    model's own space sign (U+2581) does not come back.  A null text has null
    ids, no pieces and a null ``exact``; an empty text has an empty array."""
    shipped = _Shipped(df.sparkSession, vocabulary)

    def start():
        codec = _codec(shipped)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            ids = [None if t is None else codec.encode(t) for t in texts]
            exact = [None if t is None else codec.decode(np.frombuffer(i, np.int32)) == t for t, i in zip(texts, ids)]
            lengths = [0 if i is None else len(i) // 4 for i in ids]
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(i for i in ids if i), np.int32))
            missing = pa.array([i is None for i in ids], pa.bool_())
            return [pa.ListArray.from_arrays(pa.array(offsets), values, mask=missing), pa.array(lengths, pa.int64()), pa.array(exact, pa.bool_())]

        return compute

    return append_columns(df, "piece_ids array<int>, n_pieces long, exact boolean", start)


def count_pieces(df: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Append ``n_pieces``, the number of ids of each text (0 if null)."""
    shipped = _Shipped(df.sparkSession, vocabulary)

    def start():
        codec = _codec(shipped)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            return [pa.array([len(codec.encode(t)) // 4 if t else 0 for t in texts], pa.int64())]

        return compute

    return append_columns(df, "n_pieces long", start)
