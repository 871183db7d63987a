"""Words and word shingles of texts as 64-bit codes, computed for many texts at once.

A word is a run of bytes outside a set of separators, with A-Z lower-cased. Its code is a
polynomial hash taken from running sums over the joined bytes, so no Python object is made
for a word and memory follows the size of a slice of texts, not the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def separator_table(separators: bytes) -> np.ndarray:
    """Marks the byte values that end a word."""
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = separator_table(b" \t\n\x0b\x0c\r")
#: White space, control characters and ASCII punctuation.
NOT_ALPHANUMERIC = separator_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the information of each code over all its bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * _MIX
    return codes ^ (codes >> np.uint64(29))


def _powers(length: int, cache: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    if len(cache.get("up", ())) < length:
        size = max(length, 2 * SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            cache[name] = np.multiply.accumulate(steps)
    return cache["up"], cache["down"]


def as_bytes(column) -> list[bytes]:
    """The UTF-8 bytes of an Arrow string column; null counts as empty."""
    return [value or b"" for value in column.cast("binary").to_pylist()]


def text_slices(texts: list[bytes], size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs ``(first, end)`` of about ``size`` bytes; a longer
    text is a run of its own."""
    first = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield first, i
            first, total = i, 0
        total += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def word_codes(texts: list[bytes], separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words of the texts in order, and offsets: text ``i`` has the words
    ``offsets[i]:offsets[i + 1]``."""
    raw = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), np.uint8)
    inside = ~separators[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    up, down = _powers(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=sums[1:])
    codes = mix((sums[ends] - sums[starts]) * down[starts])
    bounds = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return codes, np.searchsorted(starts, bounds)


def shingle_codes(codes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every run of ``size`` words within a text, and offsets by text. A text with
    fewer words has its whole sequence as its only shingle; one without words has none."""
    counts = np.diff(offsets)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    at = np.arange(bounds[-1]) + np.repeat(offsets[:-1] - bounds[:-1], shingles)
    if not len(at):
        return np.zeros(0, np.uint64), bounds
    out = codes[at]
    short = np.repeat(counts < size, shingles)
    for step in range(1, size):
        here = at + step
        if short.any():
            inside = here < np.repeat(offsets[1:], shingles)
            out = np.where(inside, out * _STEP + codes[np.minimum(here, len(codes) - 1)], out * _STEP)
        else:
            out = out * _STEP + codes[here]
    return mix(out), bounds


def window_codes(words: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of every run of ``size`` word codes."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    up, down = _powers(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words) * up[: len(words)])])
    return (sums[size:] - sums[:-size]) * down[: len(words) - size + 1]
