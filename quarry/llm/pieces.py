"""The merge rules of a SentencePiece BPE model, as far as encoding needs them.

BPE picks, again and again, the adjacent pair whose joined piece scores best (leftmost on a
tie). Two facts follow that the encoders here rest on. A sequence of pieces is the encoding
of its text exactly when every two neighbours are the encoding of their own joined text
(they are *compatible*), and so each prefix of a text has one possible last piece.
"""

from __future__ import annotations

import re
from functools import lru_cache

from sentencepiece import SentencePieceProcessor

SPACE = "▁"
MEMO_ENTRIES = 500_000
#: Ways to cut a text into chunks, shortest chunks first. A vocabulary takes the first one
#: that never cuts between two characters that stand side by side in some piece.
CUTS = (
    f"{SPACE}*[^\\W\\d_²]+|{SPACE}*(?:[^\\w{SPACE}\n]|[\\d_²])+|{SPACE}+|\n+",
    f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n+",
    f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+",
    "(?s:.+)",
)


class Memo(dict):
    """Remembers ``compute(key)``; forgets everything when full, so memory stays bounded
    and results never depend on it."""

    def __init__(self, compute, entries: int = MEMO_ENTRIES):
        super().__init__()
        self.compute, self.entries = compute, entries

    def __missing__(self, key):
        if len(self) >= self.entries:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class PieceVocabulary:
    """Pieces with their ids and merge scores.

    Supports BPE models whose normalisation only marks spaces, without user-defined or
    unused pieces; others raise ``ValueError``.
    """

    def __init__(self, model_path: str):
        self.processor = sp = SentencePieceProcessor(model_file=model_path)
        self.ids, self.scores = {}, {}
        for i in range(sp.get_piece_size()):
            if sp.is_unused(i):
                raise ValueError("models with unused pieces are not supported")
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)):
                piece = sp.id_to_piece(i)
                self.ids[piece], self.scores[piece] = i, sp.get_score(i)
        if sp.normalize("ﬁ A  b ") != SPACE + "ﬁ A  b ".replace(" ", SPACE):
            raise ValueError("models that rewrite characters are not supported")
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        inside = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.chunk = next(re.compile(cut) for cut in CUTS if all(re.match(cut, pair).end() == 2 for pair in inside))
        self.compatible = Memo(self._compatible)

    def chunks(self, text: str) -> list[str]:
        """The text with spaces marked, cut where no piece can span the cut."""
        return self.chunk.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def piece_ids(self, piece: str) -> list[int]:
        """The id of a piece; a character outside the vocabulary gives its bytes."""
        found = self.ids.get(piece)
        return [found] if found is not None else [self.byte_ids[b] for b in piece.encode()]

    def _compatible(self, pair: tuple[str, str]) -> bool:
        """Whether BPE leaves the joined text of the pair as these two pieces. An empty
        first piece asks whether the second stands as a whole."""
        left, right = pair
        symbols, cut = list(left + right), len(left)
        while True:
            best, at = None, -1
            for i in range(len(symbols) - 1):
                score = self.scores.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return len(symbols) == (2 if left else 1)
            if left and at == cut - 1:
                return False
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            cut -= at < cut


@lru_cache(maxsize=4)
def load_vocabulary(model_path: str) -> PieceVocabulary:
    return PieceVocabulary(model_path)
