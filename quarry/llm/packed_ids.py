"""Token ids in bit-packed blocks with random access.

An id takes as many bits as the vocabulary needs. Ids are packed in groups of 64, which fill
a whole number of 64-bit words at any width, so numpy packs and unpacks all groups at once
and any id can be reached without unpacking those before it.

A token folder holds Parquet files. Each row is a block of whole documents: ``part`` and
``block`` (its place in document order), ``doc_ids``, ``offsets`` (where each document starts
among the block's ids, and the total), ``bits`` and ``packed``. Spark commits the files, so a
lost executor or a repeated task leaves no half-written block.
"""

from __future__ import annotations

import os
import struct
import zlib
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


BLOCK_IDS = 1 << 18
MEMO_ENTRIES = 800_000


def bits_for(vocabulary_size: int) -> int:
    """The fewest bits that hold every id of the vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive ``bits``-wide little-endian fields, filled up to groups of 64."""
    groups = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    groups.ravel()[: len(ids)] = ids
    words = np.zeros((len(groups), bits), np.uint64)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        words[:, word] |= groups[:, i] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= groups[:, i] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """The ids ``start:end`` of a packed block, reading only the groups that hold them."""
    first, last = start // 64, -(-end // 64)
    words = np.frombuffer(packed, "<u8", (last - first) * bits, first * bits * 8).reshape(-1, bits)
    ids = np.empty((len(words), 64), np.uint64)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        ids[:, i] = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            ids[:, i] |= words[:, word + 1] << np.uint64(64 - shift)
    ids &= np.uint64((1 << bits) - 1)
    return ids.ravel()[start - 64 * first : end - 64 * first].astype("<u4")


class WordTokenizer:
    """Encodes texts word by word, so that a repeated word is tokenized once.

    For tokenizers whose tokens never span white space or the border between a letter and a
    mark of ``MARKS``, as most pre-tokenizers that split words ensure.
    """

    MARKS = ".,;:!?"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("AbZ") == "abz"
        self.letters = self.known_letters()
        self.words: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {"": b""}

    def prepared(self, text: str) -> list[str]:
        """The pieces of a text that the tokenizer hands to its model."""
        normalizer, pieces = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in pieces.pre_tokenize_str(text)] if pieces else [text]

    def known_letters(self) -> dict[str, str]:
        """Latin letters in the form that the model gets, if any run of them is one piece."""
        forms = {letter: self.prepared(letter) for letter in map(chr, range(0x250)) if letter.isalpha()}
        letters = {letter: form[0] for letter, form in forms.items() if len(form) == 1}
        run = [*letters, *reversed(letters)]
        return letters if self.prepared("".join(run)) == ["".join(map(letters.get, run))] else {}

    def ids_of(self, parts: list[str]) -> list[list[int]]:
        """Ids of each part; runs of known letters skip the steps before the model."""
        known, tokenize, letter = self.letters.keys(), self.tokenizer.model.tokenize, self.letters.__getitem__
        plain = [known >= set(part) for part in parts]
        others = [part for part, skips in zip(parts, plain, strict=True) if not skips]
        rest = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [[token.id for token in tokenize("".join(map(letter, part)))] if skips else next(rest).ids
                for part, skips in zip(parts, plain, strict=True)]

    def ends_alone(self, letter: str) -> bool:
        """Whether the tokenizer keeps marks apart from this letter; some end in a sign that joins them."""
        normalizer = self.tokenizer.normalizer
        return letter.isalpha() and (letter.isascii() or (normalizer.normalize_str(letter) if normalizer else letter).isalpha())

    def split(self, word: str) -> tuple[str, str]:
        """The word without the marks at its end, in the case the tokenizer sees, and the marks."""
        stem = word.rstrip(self.MARKS)
        if stem[-1:] not in self.letters and not self.ends_alone(stem[-1:]):
            return word, ""
        marks = word[len(stem) :]
        return (stem.lower() if self.lowers and stem.isascii() and stem.isalpha() else stem), marks

    def learn(self, words: set[str]) -> None:
        """Make sure that all the words are known; forgets others when there are too many."""
        if len(self.words) + len(words) > MEMO_ENTRIES:
            self.words.clear()
        if len(self.stems) + 2 * len(words) > MEMO_ENTRIES:
            self.stems = {"": b""}
        parts = {word: self.split(word) for word in words if word not in self.words}
        new = list({part for both in parts.values() for part in both if part not in self.stems})
        for part, ids in zip(new, self.ids_of(new), strict=True):
            self.stems[part] = struct.pack(f"<{len(ids)}I", *ids)
        for word, (stem, marks) in parts.items():
            self.words[word] = self.stems[stem] + self.stems[marks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self.learn({word for words in split for word in words})
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=4)
def _tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    return WordTokenizer(path)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, partitions: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Tokenize every text of ``docs``, append ``end_id`` and write packed blocks to ``folder``.

    Documents follow each other by ascending id, null ids first; rows that share an id are
    ordered by their text. A null or empty text is its end id alone. An empty table writes an
    empty folder. The tokenizer must suit :class:`WordTokenizer`.
    """
    kind = docs.schema[id_column].dataType

    def packed(batches):
        tokenizer = _tokenizer(tokenizer_path)
        bits = bits_for(tokenizer.tokenizer.get_vocab_size())
        end, part, number = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), count()
        names, own, held = [], [], 0

        def block():
            offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in own])])
            row = {"part": part, "block": next(number), "doc_ids": names, "offsets": offsets, "bits": bits,
                   "packed": pack(np.frombuffer(b"".join(own), "<u4"), bits)}
            return pa.RecordBatch.from_arrays([pa.array([value], shape) for value, shape in zip(row.values(), shapes, strict=True)],
                                              names=list(row))

        for batch in batches:
            shapes = [pa.int32(), pa.int32(), pa.list_(batch.schema.field(0).type), pa.list_(pa.int64()), pa.int32(), pa.binary()]
            for at in range(0, batch.num_rows, 64):
                some = batch.slice(at, 64)
                encoded = tokenizer.encode([text or "" for text in some.column(1).to_pylist()])
                for name, ids in zip(some.column(0).to_pylist(), encoded, strict=True):
                    names.append(name)
                    own.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= BLOCK_IDS:
                        yield block()
                        names, own, held = [], [], 0
        if own:
            yield block()

    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("block", T.IntegerType()),
                           T.StructField("doc_ids", T.ArrayType(kind)), T.StructField("offsets", T.ArrayType(T.LongType())),
                           T.StructField("bits", T.IntegerType()), T.StructField("packed", T.BinaryType())])
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("tie"))
    ordered = rows.repartitionByRange(partitions, "id", "tie").sortWithinPartitions("id", "tie", "text")
    ordered.select("id", "text").mapInArrow(packed, schema).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Per document of a token folder: its id, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` over its ids as little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(folder)
    sizes = blocks.select("part", "block", F.element_at("offsets", -1).alias("size"))
    # One number for each part and one for each block of a part: running sums in two steps.
    by_part = sizes.groupBy("part").agg(F.sum("size").alias("total"))
    before_part = by_part.selectExpr("part", "sum(total) over (order by part) - total as part_start")
    before_block = sizes.selectExpr("part", "block", "sum(size) over (partition by part order by block) - size as block_start")
    starts = before_block.join(before_part, "part").selectExpr("part", "block", "part_start + block_start as first")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def unpacked(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], row["bits"], 0, row["offsets"][-1]).tobytes()
                offsets = np.array(row["offsets"])
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type), pa.array(offsets[:-1] + row["first"]),
                     pa.array(np.diff(offsets)), pa.array(sums, pa.int64())], names=["id", "start", "n_tokens", "ids_crc32"])

    return (blocks.join(starts, ["part", "block"])
            .mapInArrow(unpacked, f"id {kind}, start long, n_tokens long, ids_crc32 long")
            .withColumnRenamed("id", id_column))
