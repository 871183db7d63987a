"""Byte-level BPE encoding by a SentencePiece model written from the vocabulary, and decoding.

A byte-level vocabulary lists byte strings by rank, and BPE merges the pair with the lowest
rank first. A SentencePiece BPE model merges the pair with the best score first, so one with
the same pieces, each scored by its negative rank, merges alike. Its pieces are text: every
byte stands for one character. The model is written directly in its file format, without
training, and changes no character of its input.
"""

from __future__ import annotations

import base64
import struct
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: How texts are split before encoding: endings after an apostrophe, words, numbers and signs,
#: each with a space before it, and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Beyond this many characters, encoded parts are forgotten, so that memory stays bounded.
REMEMBERED_CHARACTERS = 4 << 20
_CHARACTERS = {byte: 256 + byte for byte in range(256)}


def as_characters(data: bytes) -> str:
    """One character for each byte, none of them white space."""
    return data.decode("latin-1").translate(_CHARACTERS)


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ranks of a file with one base64 text and rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def _field(number: int, value: bytes | int | float) -> bytes:
    """A field of a protocol-buffers message."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    kind, out, rest = (2, value, len(value)) if isinstance(value, bytes) else (0, b"", value)
    size = bytearray()
    while rest > 127:
        size.append(rest & 127 | 128)
        rest >>= 7
    return bytes([number << 3 | kind]) + bytes(size) + bytes([rest]) + out


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised SentencePiece BPE model whose ids are the ranks, which must have no gaps."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must be 0, 1, 2 and so on")
    pieces = [_field(1, as_characters(piece).encode()) + _field(2, float(-rank)) for piece, rank in sorted(ranks.items(), key=lambda item: item[1])]
    unknown = _field(1, b"<unk>") + _field(3, 2)  # every model has one; no byte leads to it
    trained_as = _field(3, 2)  # BPE
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # no prefix, spaces as they are
    return b"".join(_field(1, piece) for piece in [*pieces, unknown]) + _field(2, trained_as) + _field(3, identity)


@lru_cache(maxsize=1)
def letters_too_new() -> str:
    """Letters and digits of Unicode versions that the tiktoken library doesn't know yet. It
    takes them for signs, and token ids have to agree with it."""
    known = regex.findall(r"[\p{L}\p{N}]", "".join(chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000))
    ranks = {bytes([i]): i for i in range(256)}
    ranks.update((f"!{letter}".encode(), 256 + i) for i, letter in enumerate(known))
    signs = tiktoken.Encoding("signs", pat_str=r"[^\s\p{L}\p{N}]+|[\p{L}\p{N}]+", mergeable_ranks=ranks, special_tokens={})
    return "".join(letter for letter in known if len(signs.encode_ordinary("!" + letter)) == 1)


class ByteEncoder:
    """Encodes texts by the ranks of a vocabulary, and decodes ids. ``signs`` are letters that
    the pattern must take for signs."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, signs: str = ""):
        self.ranks, self.processor = ranks, SentencePieceProcessor(model_proto=piece_model(ranks))
        self.pieces = [bytes(ord(own) - 256 for own in self.processor.id_to_piece(i)) for i in range(len(ranks))]
        self.split, self.signs = regex.compile(pattern), frozenset(signs)
        self.known: dict[str, bytes] = {}
        self.held = 0

    def parts(self, text: str) -> list[str]:
        """The parts of a text that holds some of ``signs``: those of the same text with an old
        sign in their place."""
        plain = text.translate(dict.fromkeys(map(ord, self.signs), "!"))
        return [text[match.start() : match.end()] for match in self.split.finditer(plain)]

    def unknown(self, split: list[list[str]]) -> set[str]:
        return {part for part in set().union(*split) if part not in self.known}

    def learn(self, parts: set[str]) -> None:
        """Encode parts not met before. One that is itself in the vocabulary is one token,
        whether merges lead to it or not."""
        data = [part.encode() for part in parts]
        merged = [own for own in data if own not in self.ranks]
        ids = dict(zip(merged, self.processor.encode([as_characters(own) for own in merged], num_threads=1), strict=True)) if merged else {}
        for part, own in zip(parts, data, strict=True):
            self.known[part] = array("I", ids[own] if own in ids else [self.ranks[own]]).tobytes()
            self.held += len(part)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.split.findall(text) for text in texts]
        if any(not part.isascii() and not self.signs.isdisjoint(part) for part in self.unknown(split)):
            split = [own if self.signs.isdisjoint(text) else self.parts(text) for own, text in zip(split, texts, strict=True)]
        if self.held > REMEMBERED_CHARACTERS:
            self.known, self.held = {}, 0
        self.learn(self.unknown(split))
        return [b"".join(map(self.known.__getitem__, own)) for own in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=4)
def _encoder(ranks_path: str, pattern: str, signs: str) -> ByteEncoder:
    return ByteEncoder(read_ranks(ranks_path), pattern, signs)


def encode_and_decode_bytes(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, id_column: str = "doc_id",
                            text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``ids`` and ``decoded``.

    ``ids`` holds the ids of the whole text as little-endian unsigned 32-bit integers, without
    special tokens; ``decoded`` holds the bytes that they decode to. Null and empty texts have
    no ids and decode to nothing. Null or repeated ids of rows are kept, and equal texts get
    equal ids; other columns are ignored.
    """
    signs = letters_too_new()

    def coded(batches):
        encoder = _encoder(ranks_path, pattern, signs)
        for batch in batches:
            # A few texts at a time, so that ids of long texts don't pile up.
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                ids = encoder.encode([text or "" for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())],
                                                 names=["id", "ids", "decoded"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(coded, f"id {kind}, ids binary, decoded binary").withColumnRenamed("id", id_column)
