"""A quality classifier: histogram gradient-boosted trees over statistics of a text.

Trees are complete binary trees stored as flat arrays, where node ``i`` has the children
``2i + 1`` and ``2i + 2``, so numpy walks all texts of a batch down all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import as_bytes, separator_table, text_slices, word_codes

LINE_ENDS = separator_table(b"\n\r")
#: Classes of bytes whose shares describe a text; other bytes belong to the last class.
BYTE_CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
                b".,;:!?'\"()-", b"|", b"#*%&$@^~", b"<>{}[]\\/_=+`", bytes(range(128, 256)))
FEATURES = 26


def _repetition(codes: np.ndarray) -> tuple[float, float]:
    """Share of distinct codes, and share of the most common one."""
    if not len(codes):
        return 1.0, 0.0
    ordered = np.sort(codes)
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
    return (len(starts) - 1) / len(codes), np.diff(starts).max() / len(codes)


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of ``FEATURES`` statistics for each text."""
    out = np.zeros((len(texts), FEATURES))
    table = np.full(256, len(BYTE_CLASSES), np.int64)
    for i, members in enumerate(BYTE_CLASSES):
        table[list(members)] = i
    kinds = len(BYTE_CLASSES) + 1
    for first, end in text_slices(texts):
        own, rows = texts[first:end], out[first:end]
        sizes = np.array([len(text) for text in own])
        raw = np.frombuffer(b"".join(own), np.uint8)
        counts = np.bincount(np.repeat(np.arange(len(own)) * kinds, sizes) + table[raw], minlength=len(own) * kinds)
        rows[:, :kinds] = counts.reshape(-1, kinds) / np.maximum(sizes, 1)[:, None]
        words, offsets = word_codes(own)
        lines, line_offsets = word_codes(own, LINE_ENDS)
        n, n_lines = np.diff(offsets), np.diff(line_offsets)
        same = np.concatenate([[0], np.cumsum(words[1:] == words[:-1])]) if len(words) else np.zeros(1, np.int64)
        at = np.minimum(offsets, max(len(words) - 1, 0))
        rows[:, kinds] = np.log1p(sizes)
        rows[:, kinds + 1] = np.log1p(n)
        rows[:, kinds + 2] = (sizes - n) / np.maximum(n, 1)
        rows[:, kinds + 3] = np.log1p(n_lines)
        rows[:, kinds + 4] = n / np.maximum(n_lines, 1)
        rows[:, kinds + 5] = (same[at[1:]] - same[at[:-1]]) / np.maximum(n, 1)
        pairs = words[:-1] * np.uint64(3) + words[1:] if len(words) else words
        for i in range(len(own)):
            a, b = offsets[i], offsets[i + 1]
            rows[i, kinds + 6 : kinds + 8] = _repetition(words[a:b])
            rows[i, kinds + 8 : kinds + 10] = _repetition(pairs[a : max(a, b - 1)])
            rows[i, kinds + 10 : kinds + 12] = _repetition(lines[line_offsets[i] : line_offsets[i + 1]])
            # The least varied stretch: junk in a part of a long text.
            ends = range(a, b, 64)
            rows[i, kinds + 12] = min((_repetition(words[s : min(s + 64, b)])[0] for s in ends if b - s >= 32), default=1.0)
            rows[i, kinds + 13] = np.log1p(len(own[i])) * rows[i, 6]
    return out


@dataclass(frozen=True)
class BoostedTrees:
    """``features`` and ``thresholds`` by tree and inner node, ``leaves`` by tree and leaf."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        inner = self.features.shape[1]
        margin, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            margin += leaves[node - inner]
        return 1 / (1 + np.exp(-margin))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1, bins: int = 64,
              penalty: float = 1.0, least: int = 10) -> BoostedTrees:
    """Boost trees on the logistic loss, choosing splits from histograms of gradients.

    Without rows or with one label only, the model gives every text the same score.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if len(y) == 0 or y.min() == y.max():
        return BoostedTrees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    width = x.shape[1]
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], x[:, f]) for f in range(width)], 1)
    cells = binned + np.arange(width) * bins
    margin, out = np.full(len(y), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        features, thresholds = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + cells).ravel()
            sums = [np.bincount(at, np.repeat(part, width), count * width * bins).reshape(count, width, bins).cumsum(2)
                    for part in (gradient, curvature, np.ones(len(y)))]
            g, h, n = sums
            gt, ht, nt = (part[:, :, -1:] for part in sums)
            gain = g**2 / (h + penalty) + (gt - g) ** 2 / (ht - h + penalty) - gt**2 / (ht + penalty)
            gain[(n < least) | (nt - n < least)] = 0
            best = gain.reshape(count, -1).argmax(1)
            for i in range(count):
                f, b = divmod(int(best[i]), bins)
                if gain[i, f, b] > 1e-9 and b < len(edges[f]):
                    features[first + i], thresholds[first + i] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), features[node]] > thresholds[node])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curvature, inner + 1) + penalty)
        margin += leaves[leaf]
        out.append((features, thresholds, leaves))
    return BoostedTrees(base, *(np.array(part) for part in zip(*out, strict=True)))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, id_column: str = "doc_id",
                text_column: str = "text", label_column: str = "quality") -> BoostedTrees:
    """Learn quality from labelled texts.

    ``labels`` holds an id and a label of 0 or 1; rows with a null in either are ignored, and
    so are ids without a document. At most ``sample_rows`` labels are used, taken in the order
    of a hash of their id, so the fit is small at any size of the corpus.
    """
    known = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")).dropna()
             .orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def described(batches):
        for batch in batches:
            rows = text_statistics(as_bytes(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))], names=["label", "x"])

    # The sample is bounded by sample_rows, so it can be sent to every task.
    chosen = texts.join(F.broadcast(known), "id").select("label", "text")
    rows = chosen.mapInArrow(described, "label double, x array<double>").toArrow()
    x = np.array(rows["x"].to_pylist(), float).reshape(-1, FEATURES)
    order = np.lexsort(x.T)
    return fit_trees(x[order], np.array(rows["label"].to_pylist(), float)[order])


def score_quality(docs: DataFrame, model: BoostedTrees, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good in ``score_column``.

    All columns and rows stay; a column already named ``score_column`` is replaced. A null
    text scores as an empty one.
    """
    kept = [name for name in docs.columns if name != score_column]
    schema = docs.select(*kept).schema.add(score_column, "double")
    at = kept.index(text_column)

    def scored(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                scores = model.predict(text_statistics(as_bytes(part.column(at))))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], names=[*kept, score_column])

    return docs.select(*kept).mapInArrow(scored, schema)
