"""Packing token sequences by binary lengths.

Every document is cut into pieces whose lengths are powers of two: whole sequences of the
largest length, then one piece for each bit of what remains. Each piece is a sequence of its
own, so no sequence mixes documents and none needs padding; sequences of one length form a
bucket from which batches of equal shape are drawn.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Latin letters whose lower case is one letter.
_LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_PARTS = re.compile(rf"[^{_LATIN}]*[{_LATIN}]++(?![^\x00-\x7f])|.+", re.DOTALL)
_LETTERS = re.compile(f"[{_LATIN}]+")
# A task remembers the ids of so many words of up to so many characters, about 30 MB.
REMEMBER_WORDS = 200_000
REMEMBER_CHARS = 48
# Bytes of text whose words are told apart together, unless one document has more.
BLOCK_BYTES = 1_000_000


class WordCoder(dict):
    """Token ids, packed little-endian unsigned 32-bit, of words under a word-end BPE tokenizer.

    The tokenizer drops white space and never joins what stands on either side of it, nor a
    Latin letter and the ASCII character of another kind after it, so a text's ids are those of
    its words in order. As a dict it maps words already met to their ids. The tokenizer's special
    tokens count as such where a text spells them out.
    """

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer
        self.special = [str(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        self.ends = np.zeros(tokenizer.get_vocab_size(), bool)
        for token, i in tokenizer.get_vocab().items():
            self.ends[i] = token.endswith("</w>")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _parts(self, word: str) -> list[str]:
        return [word] if any(token in word for token in self.special) else _PARTS.findall(word)

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words that are new, all plain ones in one call."""
        if len(self) >= REMEMBER_WORDS:
            self.clear()
        parts = {part for word in words if word not in self and len(word) <= REMEMBER_CHARS for part in self._parts(word)}
        plain = [part for part in parts if part not in self and _LETTERS.fullmatch(part)]
        if plain:
            ids = self._ids(" ".join(plain))
            cuts = np.flatnonzero(self.ends[ids]) + 1
            packed, start = ids.tobytes(), 0
            for word, end in zip(plain, (4 * cuts).tolist(), strict=True):
                self[word] = packed[start:end]
                start = end

    def __missing__(self, word: str) -> bytes:
        parts = self._parts(word)
        packed = b"".join(map(self.__getitem__, parts)) if len(parts) > 1 else self._ids(word).tobytes()
        if len(word) <= REMEMBER_CHARS:
            self[word] = packed
        return packed

    def encode(self, texts: pa.Array, end: bytes) -> pa.Array:
        """The ids of each text, then `end`. Each different word is looked up once."""
        split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        words = split.flatten().dictionary_encode()
        different = words.dictionary.to_pylist()
        self.learn(different)
        ids = pa.array([self[word] for word in different], pa.binary()).take(words.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(pc.list_value_length(split))), pa.int32()), ids), b"")
        return pc.binary_join_element_wise(joined, end, b"")


_TOKENIZERS: dict[str, object] = {}


def _tokenizer(definition: str):
    """The tokenizer of a definition; a Python worker builds it once."""
    if definition not in _TOKENIZERS:
        # One task, one core: the library's own threads would take other tasks' time.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _TOKENIZERS.clear()
        _TOKENIZERS[definition] = Tokenizer.from_str(definition)
    return _TOKENIZERS[definition]


def token_ids(text: Column, tokenizer_path: str, end_id: int) -> Column:
    """Packed token ids of a text column with `end_id` after them; a NULL text counts as empty.

    The tokenizer's definition, of fixed size, travels with the function. The words that a task
    remembers are released when it ends.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = WordCoder(_tokenizer(definition))
        for texts in batches:
            sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_BYTES)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                yield coder.encode(texts.slice(a, b - a), end)

    return encode(F.coalesce(text, F.lit("")))


def binary_pieces(ids: Column, n: Column, capacity: int) -> Column:
    """Array of (start, length, ids) that cuts `n` packed ids into binary lengths, longest first.

    A piece of length 2^k below `capacity` starts where n's bits above k end.
    """
    whole = F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), F.floor(n / capacity)), lambda k: (k + 1) * capacity <= n),
        lambda k: F.struct((k * capacity).alias("start"), F.lit(capacity).cast("long").alias("length")),
    )
    sizes = [capacity >> k for k in range(1, capacity.bit_length())]
    rest = F.transform(
        F.filter(F.array(*[F.lit(size).cast("long") for size in sizes]), lambda size: n.bitwiseAND(size) > 0),
        lambda size: F.struct((n - n % (size * 2)).alias("start"), size.alias("length")),
    )
    return F.transform(F.concat(whole, rest), lambda piece: F.struct(
        piece["start"].alias("start"), piece["length"].alias("length"),
        F.substring(ids, (piece["start"] * 4 + 1).cast("int"), (piece["length"] * 4).cast("int")).alias("ids"),
    ))


def pack(docs: DataFrame, tokenizer_path: str, text: str = "text", end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """One row per piece: the other columns of `docs`, then start, length, ids, doc_tokens,
    sequence_id and offset.

    Each document's ids, `end_id` last, lie in exactly one piece each; every piece is one
    sequence (offset 0) of a power-of-two length up to `capacity`. `ids` are packed
    little-endian unsigned 32-bit integers. sequence_id is unique within the result. A NULL or
    empty text gives one piece holding `end_id`; repeated rows are packed each by itself. Input
    columns named like an output column are replaced. Rows are cut where they are read: nothing
    is shuffled, and a piece never depends on other documents.
    """
    if capacity < 2 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two, 2 or more")
    own = ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text and c not in own]
    coded = docs.select(*kept, token_ids(F.col(text), tokenizer_path, end_id).alias("ids"))
    counted = coded.withColumn("doc_tokens", F.floor(F.octet_length("ids") / 4).cast("long"))
    pieces = counted.select(*kept, "doc_tokens", F.inline(binary_pieces(F.col("ids"), F.col("doc_tokens"), capacity)))
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
