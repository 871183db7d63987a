"""Benchmark passages in documents, found by greedy string tiling.

Tiling marks the longest run of words that an item and a document share, then the longest
among the words not yet marked, and so on, so a passage is found whatever the order of its
parts. Only documents that share a seed, a run of ``least_match`` words, with an item are
tiled, and of those only the words around their seeds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import saved
from quarry.llm.words import NOT_ALPHANUMERIC, as_bytes, shingle_codes, text_slices, window_codes, word_codes

#: Size of the table that says which seeds an item may have; the same for any benchmark.
SEED_SLOTS = 1 << 22


def tile(item: np.ndarray, text: np.ndarray, least_match: int) -> int:
    """How many words of ``item`` greedy tiling finds in ``text``, both given as word codes."""
    item, text = item.copy(), text.copy()
    marked, spent = 0, 0

    def shared(size: int) -> tuple[np.ndarray, np.ndarray]:
        _, i, j = np.intersect1d(window_codes(item, size), window_codes(text, size), return_indices=True)
        return i, j

    while True:
        longest, beyond = least_match - 1, min(len(item), len(text)) + 1
        while beyond - longest > 1:  # a shared run has shared runs of every smaller size
            size = (longest + beyond) // 2
            if len(shared(size)[0]):
                longest = size
            else:
                beyond = size
        if longest < least_match:
            return marked
        before = marked
        for i, j in zip(*shared(longest), strict=True):
            mine, other = item[i : i + longest], text[j : j + longest]
            if np.array_equal(mine, other):  # fails once either run is partly marked
                # Marked words become codes that match nothing.
                mine[:] = np.arange(spent, spent + longest)
                other[:] = np.arange(spent, spent + longest) + (1 << 62)
                spent += longest
                marked += longest
        if marked == before:
            return marked


def _leaks(docs: DataFrame, benchmark: DataFrame, least_match: int, least_coverage: float, id_column: str, text_column: str,
           item_id_column: str, item_text_column: str) -> DataFrame:
    """Pairs of ``doc`` and ``item`` with ``doc_key``, a hash of the document's id and text."""
    spark = docs.sparkSession

    def seeds_of(batches):
        for batch in batches:
            texts = as_bytes(batch.column(1))
            codes, at = word_codes(texts, NOT_ALPHANUMERIC)
            rows = [codes[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
            seeds = [shingle_codes(own, np.array([0, len(own)]), least_match)[0].astype(np.int64) if len(own) >= least_match else [] for own in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([own.tobytes() for own in rows], pa.binary()), pa.array(seeds, pa.list_(pa.int64()))],
                                             names=["item", "item_words", "seeds"])

    item_kind = benchmark.schema[item_id_column].dataType.simpleString()
    items = benchmark.select(F.col(item_id_column).alias("item"), F.col(item_text_column).alias("text")).distinct()
    items = saved(items.mapInArrow(seeds_of, f"item {item_kind}, item_words binary, seeds array<bigint>")
                  .where(F.size("seeds") > 0).withColumn("item_key", F.xxhash64("item", "item_words")))
    seeds = items.select("item_key", F.posexplode("seeds").alias("place", "seed"), F.size("seeds").alias("n"))
    slots = seeds.select(F.expr(f"cast(seed & {SEED_SLOTS - 1} as int)").alias("slot")).distinct().toArrow()["slot"].to_numpy()
    flags = np.zeros(SEED_SLOTS, bool)
    flags[slots] = True
    seen = spark.sparkContext.broadcast(np.packbits(flags))

    # Tiles that cover enough words share at least `needed` seeds with the item, so the item can
    # leave out one fewer of them: the most common ones.
    needed = F.ceil((F.col("n") + least_match - 1) * least_coverage / least_match)
    common = seeds.groupBy("seed").agg(F.count("*").alias("uses"))
    order = F.row_number().over(Window.partitionBy("item_key").orderBy("uses", "seed", "place"))
    posted = (seeds.join(common, "seed").withColumn("order", order).where(F.col("order") <= F.col("n") - needed + 1)
              .select("seed", "item_key").distinct())

    def near_seeds(batches):
        table = np.unpackbits(seen.value).view(bool)
        for batch in batches:
            texts, found = as_bytes(batch.column(2)), []
            for first, end in text_slices(texts):
                codes, at = word_codes(texts[first:end], NOT_ALPHANUMERIC)
                windows, bounds = shingle_codes(codes, at, least_match)
                hits = np.flatnonzero(table[(windows & np.uint64(SEED_SLOTS - 1)).astype(np.int64)])
                owner = np.searchsorted(bounds, hits, "right") - 1
                for i in np.unique(owner):
                    if at[i + 1] - at[i] < least_match:
                        continue
                    own = hits[owner == i]
                    places = np.unique((own - bounds[i])[:, None] + np.arange(least_match))
                    words = codes[at[i] + places]
                    # A zero between words that aren't neighbours keeps runs apart.
                    words = np.insert(words, np.flatnonzero(np.diff(places) > 1) + 1, 0)
                    found.append((first + int(i), words.tobytes(), np.unique(windows[own]).astype(np.int64)))
            rows = batch.take(pa.array([row for row, _, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array([words for _, words, _ in found], pa.binary()),
                                              pa.array([own for _, _, own in found], pa.list_(pa.int64()))], names=["doc", "doc_key", "words", "seeds"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("doc"), F.xxhash64(id_column, text_column).alias("doc_key"), F.col(text_column).alias("text"))
    near = saved(rows.mapInArrow(near_seeds, f"doc {kind}, doc_key bigint, words binary, seeds array<bigint>").dropDuplicates(["doc_key"]))
    pairs = near.select("doc_key", F.explode("seeds").alias("seed")).join(posted, "seed").select("doc_key", "item_key").distinct()

    def tiled(batches):
        for batch in batches:
            words = [np.frombuffer(own, np.uint64) for own in batch.column(2).to_pylist()]
            items = [np.frombuffer(own, np.uint64) for own in batch.column(3).to_pylist()]
            matched = np.array([tile(item, own, least_match) for item, own in zip(items, words, strict=True)], np.int64)
            coverage = matched / np.array([len(item) for item in items])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(matched), pa.array(coverage), batch.column(4)],
                                             names=["doc", "item", "matched_words", "coverage", "doc_key"])

    return (pairs.join(near, "doc_key").join(items, "item_key").select("doc", "item", "words", "item_words", "doc_key")
            .mapInArrow(tiled, f"doc {kind}, item {item_kind}, matched_words bigint, coverage double, doc_key bigint")
            .where(F.col("coverage") >= least_coverage))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_match: int = 4, least_coverage: float = 0.5,
               id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id",
               item_text_column: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: one row for each such pair, with both ids, the
    item's ``matched_words`` and their ``coverage`` of the item.

    Words are runs of letters and digits with A-Z lower-cased. Null and empty texts, and items
    with fewer than ``least_match`` words, match nothing. Repeated rows give one pair; rows
    with a null id are reported with it; other columns are ignored.
    """
    return (_leaks(docs, benchmark, least_match, least_coverage, id_column, text_column, item_id_column, item_text_column)
            .select(F.col("doc").alias(id_column), F.col("item").alias(item_id_column), "matched_words", "coverage"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_match: int = 4, least_coverage: float = 0.5, id_column: str = "doc_id",
               text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``docs`` without the rows that :func:`find_leaks` reports."""
    leaks = _leaks(docs, benchmark, least_match, least_coverage, id_column, text_column, item_id_column, item_text_column)
    leaked = leaks.select("doc_key").distinct()
    return docs.join(leaked, F.xxhash64(docs[id_column], docs[text_column]) == leaked["doc_key"], "left_anti")
