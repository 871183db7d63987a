"""SentencePiece BPE encoding through a table of last pieces, and decoding.

For each prefix of a chunk the table stores its last piece. An automaton finds the pieces
that end at the prefix, and the one that is compatible with the last piece of the shorter
prefix is the only possible choice. Reading the table backwards gives the ids, in time
linear in the text and without a merge queue.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.pieces import Memo, PieceVocabulary, load_vocabulary


class PrefixEncoder:
    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.endings = ahocorasick.Automaton()
        for piece in vocabulary.ids:
            self.endings.add_word(piece, piece)
        self.endings.make_automaton()
        self.encoded = Memo(lambda chunk: np.array(self.encode_chunk(chunk), "<u4").tobytes())

    def last_pieces(self, chunk: str) -> list[str]:
        """For each prefix of the chunk, the empty one first, its last piece."""
        compatible = self.vocabulary.compatible
        last: list[str] = [""] + [None] * len(chunk)
        for end, piece in self.endings.iter(chunk):
            start = end + 1 - len(piece)
            if last[start] is None:  # no piece ends there
                last[start] = chunk[start - 1]
            if last[end + 1] is None and compatible[last[start], piece]:
                last[end + 1] = piece
        return [piece if piece is not None else chunk[i - 1] for i, piece in enumerate(last)]

    def encode_chunk(self, chunk: str) -> list[int]:
        last, end, pieces = self.last_pieces(chunk), len(chunk), []
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return [i for piece in reversed(pieces) for i in self.vocabulary.piece_ids(piece)]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.encoded.__getitem__, self.vocabulary.chunks(text)))


@lru_cache(maxsize=4)
def _encoder(model_path: str) -> PrefixEncoder:
    return PrefixEncoder(load_vocabulary(model_path))


def encode_and_decode(docs: DataFrame, model_path: str, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``ids`` and ``decoded``.

    ``ids`` holds the ids of the whole text between the begin and end ids, as little-endian
    unsigned 32-bit integers; ``decoded`` is the text they decode to. Null and empty texts
    give the begin and end ids and an empty text. Null or repeated ids of rows are kept;
    other columns are ignored.
    """

    def coded(batches):
        encoder = _encoder(model_path)
        sp = encoder.vocabulary.processor
        begin, end = (np.array([i], "<u4").tobytes() for i in (sp.bos_id(), sp.eos_id()))
        for batch in batches:
            # A few texts at a time, so that ids of long texts don't pile up.
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                ids = [begin + encoder.encode(text or "") + end for text in part.column(1).to_pylist()]
                decoded = [sp.decode(np.frombuffer(own, "<u4").tolist()) for own in ids]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                                 names=["id", "ids", "decoded"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(coded, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_column)
