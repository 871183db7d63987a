"""Token counts from a tokenizer compiled to a finite-state transducer.

Reading a text character by character, the transducer emits on each transition how much the
token count of the prefix grows (a merge can also shrink it), so counting needs no token
list. States are made when first reached: a state holds the fragments that a later piece may
still start with, which are few because pieces are short.

A chunk starts where no piece can span the cut, so every state maps it to the same end state
and count: its state map is one number. Chunk maps then compose by addition, done for a
whole batch of texts with one running sum.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.pieces import Memo, PieceVocabulary, load_vocabulary

STATES = 200_000


class CountingTransducer:
    """Counts BPE tokens with transitions annotated by emitted tokens."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.beginnings = {piece[:n] for piece in vocabulary.ids for n in range(1, len(piece))}
        self.counts = Memo(self.run)
        self._reset()

    def _reset(self) -> None:
        #: By state: live fragments as (fragment, piece before it, tokens since its start).
        self.states, self.numbers = [(("", "", 0),)], {}
        self.transitions: list[dict[str, tuple[int, int]]] = [{}]

    def _transition(self, state: int, char: str) -> tuple[int, int]:
        compatible, known = self.vocabulary.compatible, self.vocabulary.ids
        last, live = None, []
        for fragment, before, since in self.states[state]:
            piece = fragment + char
            if last is None and (piece in known or not fragment) and compatible[before, piece]:
                last = piece
                emitted = len(self.vocabulary.piece_ids(piece)) - since
            if piece in self.beginnings:
                live.append((piece, before, since))
        reached = (*((piece, before, since + emitted) for piece, before, since in live), ("", last, 0))
        number = self.numbers.get(reached)
        if number is None:
            number = self.numbers[reached] = len(self.states)
            self.states.append(reached)
            self.transitions.append({})
        self.transitions[state][char] = number, emitted
        return number, emitted

    def run(self, chunk: str) -> int:
        """Tokens of a chunk: what its characters emit from the start state."""
        if len(self.states) > STATES:
            self._reset()
        state = total = 0
        for char in chunk:
            state, emitted = self.transitions[state].get(char) or self._transition(state, char)
            total += emitted
        return total

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        chunks = [self.vocabulary.chunks(text) for text in texts]
        emitted = np.fromiter((self.counts[c] for own in chunks for c in own), np.int64)
        running = np.concatenate([[0], np.cumsum(emitted)])
        ends = np.cumsum([len(own) for own in chunks], dtype=np.int64)
        return running[ends] - running[np.concatenate([[0], ends[:-1]]).astype(np.int64)]


@lru_cache(maxsize=4)
def _transducer(model_path: str) -> CountingTransducer:
    return CountingTransducer(load_vocabulary(model_path))


def count_tokens(docs: DataFrame, model_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    Null and empty texts have no bytes and no tokens; rows with a null or repeated id are
    counted like any other; other columns are ignored.
    """

    def counted(batches):
        transducer = _transducer(model_path)
        for batch in batches:
            texts = [text or "" for text in batch.column(2).to_pylist()]
            # Runs of texts keep the lists of chunks small.
            runs = [transducer.count(texts[i : i + 64]) for i in range(0, len(texts), 64)]
            tokens = np.concatenate(runs) if runs else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens)],
                                             names=["id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_column).alias("id"), size.alias("n_bytes"), F.col(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    return (rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_column))
