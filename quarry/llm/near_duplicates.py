"""Near-duplicate documents by an inverted join on MinHash signatures.

A signature has ``COORDINATES`` values, and two texts agree on each with a probability equal
to the similarity of their shingle sets. Every coordinate-value pair is a slot that lists its
documents. Pairs that agree on at least ``LEAST_MATCHES`` coordinates are compared on their
full sets; a pair with similarity 0.8 agrees on fewer once in 66,000 times.

A pair with enough matches also meets in one of the rarest ``COORDINATES - LEAST_MATCHES + 1``
slots of each document, so only that prefix is posted, and slots that common phrases fill are
skipped. A pair is compared in just one of the lists where it meets. Equal sets are joined
before, so copies of a text are one entry. Long lists are cut into blocks, which meet pairwise
in tasks of bounded size, and a task returns only as many links as connect its documents.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import saved
from quarry.llm.words import as_bytes, shingle_codes, text_slices, word_codes

COORDINATES = 20
LEAST_MATCHES = 8
PREFIX = COORDINATES - LEAST_MATCHES + 1
BLOCK = 512
_COLUMNS = 4096
_HASHES = np.random.default_rng(20).integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """The sorted distinct shingle codes of each text."""
    codes, bounds = shingle_codes(*word_codes(texts), shingle_words)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        own = np.sort(codes[a:b])
        out.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The slots of each non-empty set: its coordinate number and the smallest hash there."""
    codes, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum([len(own) for own in sets[:-1]])]).astype(np.int64)
    slots = np.empty((len(sets), COORDINATES), np.int64)
    for i, factor in enumerate(_HASHES):
        slots[:, i] = np.minimum.reduceat((codes * factor) >> np.uint64(32), starts).astype(np.int64) + (i << 32)
    return slots


def candidates(slot: int, uses: int, entries: list[dict], block_pair: tuple[int, int]) -> np.ndarray:
    """Which entries of a list have a partner to be compared with in this list."""
    n = len(entries)
    values = -np.arange(1, n + 1)[:, None] * COORDINATES - np.arange(COORDINATES)  # equal to nothing
    later = np.zeros((n, COORDINATES), bool)  # slots of the prefix that come after this one
    for row, entry in enumerate(entries):
        for place, other in enumerate(entry["slots"]):
            at = other["slot"] >> 32
            values[row, at] = other["slot"]
            later[row, at] = place < entry["prefix"] and (other["uses"], other["slot"]) > (uses, slot)
    found = np.zeros(n, bool)
    blocks = np.array([entry["block"] for entry in entries])
    for start in range(0, n, 256):
        rows = slice(start, start + 256)
        matches, elsewhere = np.zeros((2, len(values[rows]), n), np.int8)
        for i in range(COORDINATES):
            same = values[rows, i, None] == values[None, :, i]
            matches += same
            elsewhere |= same & later[rows, i, None] & later[None, :, i]
        hit = (matches >= LEAST_MATCHES) & (elsewhere == 0)
        hit[np.arange(len(hit)), start + np.arange(len(hit))] = False
        if block_pair[0] != block_pair[1]:
            hit &= blocks[rows, None] != blocks[None, :]
        found |= hit.any(0)
        found[rows] |= hit.any(1)
    return found


def links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is linked with, directly or through others."""
    n, sizes = len(sets), np.array([len(own) for own in sets])
    codes, uses = np.unique(np.concatenate(sets), return_counts=True)
    shared = codes[uses > 1]
    rows = np.repeat(np.arange(n), sizes)
    at = np.searchsorted(shared, np.concatenate(sets))
    known = np.concatenate([shared, [0]])[at] == np.concatenate(sets)
    known &= at < len(shared)
    rows, at = rows[known], at[known]
    order = np.argsort(at, kind="stable")
    rows, at = rows[order], at[order]
    common = np.zeros((n, n), np.float64)
    for start in range(0, len(shared), _COLUMNS):
        part = slice(*np.searchsorted(at, [start, start + _COLUMNS]))
        held = np.zeros((n, _COLUMNS), np.float32)
        held[rows[part], at[part] - start] = 1
        common += held @ held.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    first = np.arange(n)
    while True:
        moved = np.where(linked, first[None, :], n).min(1)
        moved = moved[moved]
        if (moved == first).all():
            return first
        first = moved


def _grouped(docs: DataFrame, shingle_words: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """For every row ``id``, ``text_key``, ``n_shingles`` and the ``root`` of its group."""
    kind = docs.schema[id_column].dataType.simpleString()

    def sketched(batches):
        for batch in batches:
            texts = as_bytes(batch.column(2))
            for first, end in text_slices(texts):
                sets = shingle_sets(texts[first:end], shingle_words)
                full = [own for own in sets if len(own)]
                slots = iter(signatures(full) if full else ())
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(own) for own in sets], pa.int64()),
                     pa.array([blake2b(own.tobytes(), digest_size=16).digest() for own in sets], pa.binary()),
                     pa.array([next(slots) if len(own) else [] for own in sets], pa.list_(pa.int64()))],
                    names=["id", "text_key", "n_shingles", "set_key", "slots"])

    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"))
    sketches = saved(texts.mapInArrow(sketched, f"id {kind}, text_key bigint, n_shingles bigint, set_key binary, slots array<bigint>"))
    sets = saved(sketches.where("n_shingles > 0").groupBy("set_key")
                 .agg(F.min(F.struct("id", "text_key")).alias("from"), F.first("slots").alias("slots")))

    posted = sets.select("set_key", F.explode("slots").alias("slot"))
    shared = posted.groupBy("slot").agg(F.count("*").alias("uses")).where("uses > 1")
    entries = (posted.join(shared, "slot").groupBy("set_key").agg(F.sort_array(F.collect_list(F.struct("uses", "slot"))).alias("slots"))
               .withColumn("prefix", F.size("slots") - (COORDINATES - PREFIX)).where("prefix > 0"))
    blocks = (entries.select("set_key", "slots", "prefix", F.explode(F.slice("slots", 1, F.col("prefix"))).alias("at"))
              .withColumn("blocks", F.ceil(F.col("at.uses") / BLOCK).cast("int"))
              .withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    lists = (blocks.groupBy("at", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .agg(F.collect_list(F.struct("set_key", "slots", "prefix", "block")).alias("entries")).where(F.size("entries") > 1))

    def compared(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                own = sorted(row["entries"], key=lambda entry: entry["set_key"])
                keys = [entry["set_key"] for entry, hit in zip(own, candidates(row["at"]["slot"], row["at"]["uses"], own, (row["low"], row["high"])), strict=True) if hit]
                if keys:
                    name = f"{row['at']['slot']}-{row['low']}-{row['high']}"
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys)), pa.array(keys, pa.binary())], names=["list", "set_key"])

    members = saved(lists.mapInArrow(compared, "list string, set_key binary"))
    wanted = members.select("set_key").distinct().join(sets, "set_key").select("set_key", "from.*")

    def full_sets(batches):
        for batch in batches:
            texts = as_bytes(batch.column(1))
            for first, end in text_slices(texts):
                own = [codes.tobytes() for codes in shingle_sets(texts[first:end], shingle_words)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(own, pa.binary())], names=["set_key", "codes"])

    w = wanted.withColumnsRenamed({"id": "wanted_id", "text_key": "wanted_text"})
    found = texts.join(w, (F.col("text_key") == F.col("wanted_text")) & F.col("id").eqNullSafe(F.col("wanted_id"))).select("set_key", "text")
    full = found.mapInArrow(full_sets, "set_key binary, codes binary")

    def linked(table: pa.Table) -> pa.Table:
        keys, at = np.unique(np.array(table["set_key"].to_pylist(), object), return_index=True)
        codes = table["codes"].to_pylist()
        first = links([np.frombuffer(codes[i], np.uint64) for i in at], percent)
        moved = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"a": pa.array(keys[first[moved]].tolist(), pa.binary()), "b": pa.array(keys[moved].tolist(), pa.binary())})

    edges = members.join(full, "set_key").groupBy("list").applyInArrow(linked, "a binary, b binary")
    roots = connected_components(edges).withColumnRenamed("node", "set_key")
    return saved(sketches.select("id", "text_key", "n_shingles", "set_key").join(roots, "set_key", "left")
                 .select("id", "text_key", "n_shingles", F.coalesce("root", "set_key").alias("root")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` % of their union in common.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased. Returns for
    every row its id, ``n_shingles`` (distinct shingles), ``component_id`` (the smallest id
    reachable over links, its own included) and ``kept`` (whether that is its own id). A text
    shorter than a shingle is one shingle; a null text or one without words has none and is
    linked with nothing. A null id is never the smallest unless a group has no other, and its
    row isn't kept. Other columns are ignored.
    """
    grouped = _grouped(docs, shingle_words, percent, id_column, text_column)
    smallest = grouped.where("n_shingles > 0").groupBy("root").agg(F.min("id").alias("smallest"))
    component = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("id"))
    return (grouped.join(smallest, "root", "left").withColumn("component_id", component)
            .select(F.col("id").alias(id_column), "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest id.

    Groups are those of :func:`near_duplicates`. Of exactly repeated rows one stays; a row with
    a null id stays only if its group has no other; texts without words all stay.
    """
    grouped = _grouped(docs, shingle_words, percent, id_column, text_column)
    first = (grouped.where("n_shingles > 0").groupBy("root").agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "text_key")).alias("first"))
             .select(F.col("first.id").alias("kept_id"), F.col("first.text_key").alias("kept_text"), F.lit(False).alias("every")))
    wordless = grouped.where("n_shingles = 0").select("id", "text_key", F.lit(True)).distinct()
    # In a struct of its own, a row keeps its columns whatever their names are.
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"))
    same = (F.col("text_key") == F.col("kept_text")) & F.col("id").eqNullSafe(F.col("kept_id"))
    copy = F.row_number().over(Window.partitionBy("kept_text", "kept_id").orderBy("kept_text"))
    return keyed.join(first.union(wordless), same).withColumn("copy", copy).where("every or copy = 1").select("row.*")
