"""Drawing documents so that their mix of words comes close to that of a target corpus.

Features are runs of consecutive words, hashed to buckets by their CRC. A bucket's gain is the
log of how much more frequent it is in the target than in the corpus, and a document's weight
is the mean gain of its features. The best sums of weight and Gumbel noise are drawn, which
draws in proportion to the exponentials of the weights, without replacement.

For a slice of texts, an Aho-Corasick automaton holds each distinct word between two
delimiters, with the word's CRC and length as payload. One scan emits the payloads in the order
of the words. As the CRC of joined texts follows from their CRCs and lengths, neighbouring
payloads compose to the bucket of their run without its text ever being built.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import saved
from quarry.llm.words import NOT_ALPHANUMERIC, as_bytes, text_slices
from quarry.operators.order import global_positions

#: Texts are scanned in slices of about this many bytes, each with an automaton of its own.
SLICE_BYTES = 4 << 20
#: Longer words stand in the automaton under a short name.
_LONG = re.compile(rb"[^ ]{65,}")
_CLEAN = bytes(32 if NOT_ALPHANUMERIC[b] else ord(chr(b).lower()) if b < 128 else b for b in range(256))
_END = " \n "  # stands between texts; its payload is zero, as no word has length zero


def _zeros_tables() -> list[np.ndarray]:
    """For n = 1, 2, 4, ... what n zero bytes make of each byte of a CRC."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(0xEDB88320), one >> 1).astype(np.uint32)
    places = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    tables = [places >> 8 ^ one[places & 255]]
    for _ in range(31):
        tables.append(_follow(tables[-1], tables[-1]))
    return tables


def _follow(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


_ZEROS = _zeros_tables()


def joined_crcs(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRCs of texts joined in pairs, from both CRCs and the byte length of the second text."""
    out, bits = first.copy(), int(length.max(initial=0)).bit_length()
    for bit in range(bits):
        use = np.flatnonzero(length >> bit & 1)
        out[use] = _follow(_ZEROS[bit], out[use])
    return out ^ second


def word_payloads(texts: list[bytes]) -> np.ndarray:
    """``length << 32 | CRC`` of every word in order, and a zero after each text."""
    long: dict[bytes, bytes] = {}

    def short_name(match: re.Match) -> bytes:
        return long.setdefault(match[0], b"\x01%d" % len(long))

    clean = [_LONG.sub(short_name, text.translate(_CLEAN)) for text in texts]
    words = {word: word for word in set(b" ".join(clean).split())} | {name: word for word, name in long.items()}
    dictionary = ahocorasick.Automaton()
    dictionary.add_word(_END, 0)
    for name, word in words.items():
        dictionary.add_word(f" {name.decode('latin-1')} ", len(word) << 32 | crc32(word))
    dictionary.make_automaton()
    line = f" {_END.join(text.decode('latin-1') for text in clean)}{_END}"
    return np.fromiter(map(itemgetter(1), dictionary.iter(line)), np.int64)


def feature_buckets(texts: list[bytes], longest_run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each feature, its text, and the number of words of each text."""
    payloads = word_payloads(texts)
    ends = payloads == 0
    owner = np.cumsum(ends) - ends
    words = np.flatnonzero(~ends)
    owner, crcs, lengths = owner[words], (payloads[words] & 0xFFFFFFFF).astype(np.uint32), payloads[words] >> 32
    # A word after a space, as it stands within a run.
    spaced = joined_crcs(np.full(len(words), crc32(b" "), np.uint32), crcs, lengths)
    found, owners, runs = [crcs % buckets], [owner], crcs
    for more in range(1, longest_run):
        runs = joined_crcs(runs[:-1], spaced[more:], lengths[more:] + 1)
        inside = owner[more:] == owner[: len(runs)]
        found.append(runs[inside] % buckets)
        owners.append(owner[: len(runs)][inside])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def _slices(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    texts = as_bytes(column)
    for first, end in text_slices(texts, SLICE_BYTES):
        yield first, texts[first:end]


def bucket_counts(texts: DataFrame, text_column: str, longest_run: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches):
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, part in _slices(batch.column(0)):
                totals += np.bincount(feature_buckets(part, longest_run, buckets)[0], minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    totals = texts.select(text_column).mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out[totals["bucket"].to_numpy()] = totals["n"].to_numpy()  # one row for each bucket
    return out


def rank_for_target(docs: DataFrame, target: DataFrame, percent: int = 25, longest_run: int = 2, buckets: int = 10_000, least_words: int = 20,
                    seed: int = 7, id_column: str = "doc_id", text_column: str = "text", target_text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_features``, ``weight``, ``score`` (weight and noise, in
    thousandths) and ``rank``, which numbers the drawn documents from 1 by falling score.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII, with
    A-Z lower-cased; features are all runs of up to ``longest_run`` words. Of the documents with
    at least ``least_words`` words, ``percent`` in a hundred are drawn, rounded down; ties go to
    the smaller id. Others have no rank. Null and empty texts have no features and weight 0, also
    in ``target``, and an empty target only changes the gains. The noise depends on the seed and
    the id alone, and a null id counts as an empty one, so repeated rows have equal scores and
    take neighbouring ranks. Other columns are ignored.
    """
    own, wanted = (bucket_counts(*side, longest_run, buckets) for side in ((docs, text_column), (target, target_text_column)))
    own_total, wanted_total = int(own.sum()) + buckets, int(wanted.sum()) + buckets
    gains = np.array([math.floor(1000 * math.log((t + 1) * own_total / ((s + 1) * wanted_total))) for s, t in zip(own.tolist(), wanted.tolist(), strict=True)])

    def weighed(batches):
        for batch in batches:
            for first, texts in _slices(batch.column(1)):
                found, owner, words = feature_buckets(texts, longest_run, buckets)
                features = np.bincount(owner, minlength=len(texts))
                total = np.bincount(owner, gains[found], len(texts)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))],
                                                 names=["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = saved(rows.mapInArrow(weighed, f"id {kind}, n_words bigint, n_features bigint, weight bigint")
                   .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = global_positions(scored.where(long_enough), [F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("n_features")], "rank")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("bigint")))
            .select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank"))


def draw_for_target(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``docs`` that :func:`rank_for_target` draws, with all their columns. Rows that
    share an id are drawn together."""
    ranked = rank_for_target(docs, target, id_column=id_column, **settings).where("rank is not null")
    return docs.join(ranked, docs[id_column].eqNullSafe(ranked[id_column]), "left_semi")
