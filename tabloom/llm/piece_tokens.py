"""SentencePiece BPE encoding and decoding of whole texts.

Encoding keeps a prefix table: for every prefix of a stretch of text, the one token that ends
the encoding of that prefix. All vocabulary pieces ending at a position come from one pass of
an Aho-Corasick automaton; of these, the last token is the piece that may follow the last
token of the prefix before it, where "may follow" means that merging the two pieces' text
gives exactly these two tokens. The ids are then read backwards from the end. The work is
linear in the text whatever its length, and no merge queue is kept.

A text is first cut where no piece of the vocabulary can cross: before a run of spaces and,
within those stretches, after a Latin letter that another kind of character follows. (Loading
checks the latter against the vocabulary and goes without it if need be.) Recurring stretches
are encoded once per worker and looked up afterwards.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_BY_SPACES = re.compile(f"{SPACE}+[^{SPACE}]*")
_BY_LETTERS = re.compile(f"{SPACE}*[^{SPACE}{_LATIN}]*[{_LATIN}]+|{SPACE}*[^{SPACE}{_LATIN}]+|{SPACE}+")
_LETTER_INSIDE = re.compile(f"[{_LATIN}][^{_LATIN}]")
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
# Stretches longer than this are encoded but not remembered; the memory is emptied when full.
REMEMBER_CHARS = 48
REMEMBER_STRETCHES = 800_000
REMEMBER_PAIRS = 600_000


class PieceCoder(dict):
    """Encoder and decoder of one SentencePiece BPE model with byte fallback.

    `encode` gives ids as packed little-endian unsigned 32-bit integers with the begin and end
    ids around them, `decode` the text of such ids. As a dict it maps stretches of text already
    met to their packed ids.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        super().__init__()
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if (proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces):
            raise ValueError("only BPE models with byte fallback and unchanged input text are supported")
        self.score: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids = [0] * 256
        self.surface: list[bytes] = []
        self.byte_at = np.zeros(len(proto.pieces), bool)
        self.spaced: set[int] = set()
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(proto.pieces):
            if piece.type == _NORMAL:
                if SPACE in piece.piece.lstrip(SPACE):
                    raise ValueError(f"piece {piece.piece!r} has a space mark after another character")
                self.ids[piece.piece], self.score[piece.piece] = i, piece.score
                self.automaton.add_word(piece.piece, piece.piece)
                self.surface.append(piece.piece.replace(SPACE, " ").encode())
                if piece.piece.startswith(SPACE):
                    self.spaced.add(i)
            elif piece.type == _BYTE:
                value = int(piece.piece[3:5], 16)
                self.byte_ids[value], self.byte_at[i] = i, True
                self.surface.append(bytes([value]))
            elif piece.type == _CONTROL:
                self.surface.append(b"")
            elif piece.type == _UNKNOWN:
                self.surface.append(proto.trainer_spec.unk_surface.encode())
            else:
                raise ValueError(f"piece {piece.piece!r} is of a kind that isn't supported")
        self.automaton.make_automaton()
        self.parts = (_BY_SPACES if any(map(_LETTER_INSIDE.search, self.ids)) else _BY_LETTERS).findall
        self.begin = self._packed([proto.trainer_spec.bos_id])
        self.end = self._packed([proto.trainer_spec.eos_id])
        self.follows: dict[tuple[str, str], bool] = {}

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours of a short text, best score first and leftmost on ties."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether `left` and `right` stay two tokens when their text is merged from scratch.

        An empty `left` stands for the start of the text.
        """
        if len(self.follows) >= REMEMBER_PAIRS:
            self.follows.clear()
        known = self.follows[left, right] = self._merged(left + right) == [left, right][not left:]
        return known

    def tokens(self, text: str) -> list[str]:
        """The pieces of a stretch of text; a character without a piece stands alone."""
        last: list[str | None] = [""] + [None] * len(text)
        follows, may_follow = self.follows.get, self.may_follow
        for at, piece in self.automaton.iter(text):
            at += 1
            if last[at] is None:
                before = last[at - len(piece)]
                if before is None:  # a character without a piece, after which the text starts anew
                    before = ""
                known = follows((before, piece))
                if known or known is None and may_follow(before, piece):
                    last[at] = piece
        out, end = [], len(text)
        while end:
            piece = last[end] or text[end - 1]
            out.append(piece)
            end -= len(piece)
        return out[::-1]

    def __missing__(self, text: str) -> bytes:
        parts = self.parts(text)
        if len(parts) > 1:
            packed = b"".join(map(self.__getitem__, parts))
        else:
            ids: list[int] = []
            for piece in self.tokens(text):
                known = self.ids.get(piece)
                ids.extend([known] if known is not None else [self.byte_ids[b] for b in piece.encode()])
            packed = self._packed(ids)
        if len(text) <= REMEMBER_CHARS:
            if len(self) >= REMEMBER_STRETCHES:
                self.clear()
            self[text] = packed
        return packed

    def encode(self, text: str) -> bytes:
        if not text:
            return self.begin + self.end
        stretches = _BY_SPACES.findall(SPACE + text.replace(" ", SPACE))
        return b"".join([self.begin, *map(self.__getitem__, stretches), self.end])

    def decode(self, packed: bytes) -> str:
        """The text of packed ids. Bytes that aren't UTF-8 become replacement characters."""
        ids = np.frombuffer(packed, "<u4")
        raw = b"".join(map(self.surface.__getitem__, ids.tolist()))
        try:
            text = raw.decode()
        except UnicodeDecodeError:
            text = self._decode_runs(ids)
        first = next((i for i in ids if self.surface[i]), None)
        return text[1:] if first in self.spaced else text  # the space put before every text

    def _decode_runs(self, ids: np.ndarray) -> str:
        """Decode each run of byte tokens by itself, one replacement character per stray byte."""
        out: list[str] = []
        cuts = np.flatnonzero(np.diff(self.byte_at[ids])) + 1
        for run in np.split(ids, cuts):
            raw = b"".join(map(self.surface.__getitem__, run.tolist()))
            while raw:
                try:
                    out.append(raw.decode())
                    break
                except UnicodeDecodeError as stray:
                    out.append(raw[: stray.start].decode() + "�")
                    raw = raw[stray.start + 1:]
        return "".join(out)


_CODERS: dict[bytes, PieceCoder] = {}


def coder(model: bytes) -> PieceCoder:
    """This process's coder of `model`, made on first use."""
    if model not in _CODERS:
        _CODERS[model] = PieceCoder(model)
    return _CODERS[model]


def coded(text: Column, model_path: str) -> Column:
    """Struct (ids binary, decoded string) of a text column; a NULL text counts as empty.

    `ids` are packed little-endian unsigned 32-bit integers, begin and end ids included (as
    `numpy.frombuffer(ids, "<u4")` reads them); `decoded` is the text read back from them. The
    model file, of fixed size, travels with the function, so executors need no copy of it.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    @F.pandas_udf("ids binary, decoded string")
    def code(texts: pd.Series) -> pd.DataFrame:
        own = coder(model)
        ids = [own.encode(text or "") for text in texts]
        return pd.DataFrame({"ids": ids, "decoded": [own.decode(x) for x in ids]})

    return code(F.coalesce(text, F.lit("")))


def encode_documents(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """`docs` with columns ids and decoded for every row (see `coded`), repeated rows included.

    The step is row by row and moves no row between tasks. Columns of the input that are named
    ids or decoded are replaced; an empty table gives an empty result.
    """
    both = docs.withColumn("ids", coded(F.col(text), model_path))
    return both.withColumn("decoded", F.col("ids.decoded")).withColumn("ids", F.col("ids.ids"))
