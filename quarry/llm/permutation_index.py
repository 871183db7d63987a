"""Approximate nearest neighbours through a permutation index.

A vector is represented by the order of its nearest pivots. Vectors that are close see the
pivots in nearly the same order, so candidates are ranked by the footrule distance between
those orders and only the best share of them is compared exactly.

The index is cut into parts of bounded size. Each part keeps inverted files: for each pivot
the vectors that have it among their nearest, with its rank. Blocks of queries visit every
part and bring back their nearest vectors there; the best of all parts are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import saved


class PermutationIndex:
    """Inverted files over pivots for the vectors of one part; ``units`` are unit vectors."""

    def __init__(self, units: np.ndarray, pivots: np.ndarray, nearest: int):
        self.pivots, self.nearest = pivots, min(nearest, len(pivots))
        order = self.order(units)
        at = np.argsort(order.ravel(), kind="stable")
        self.vectors, self.ranks = np.divmod(at, self.nearest)
        self.bounds = np.searchsorted(order.ravel()[at], np.arange(len(pivots) + 1))
        self.size = len(units)

    def order(self, units: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first."""
        return np.argsort(-(units @ self.pivots.T), axis=1, kind="stable")[:, : self.nearest]

    def candidates(self, order: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` vectors with the smallest footrule distance to a pivot order; the
        first ones on ties."""
        # A pivot missing from an order has the rank `nearest`, so the distance falls by
        # 2 * (nearest - larger rank) for each shared pivot.
        shared = np.zeros(self.size, np.int64)
        for rank, pivot in enumerate(order):
            own = slice(self.bounds[pivot], self.bounds[pivot + 1])
            shared[self.vectors[own]] += self.nearest - np.maximum(self.ranks[own], rank)
        if count >= self.size:
            return np.arange(self.size)
        return np.argpartition(-(shared * self.size - np.arange(self.size)), count)[:count]


def _packed(rows: DataFrame, block: str, dimension: int) -> DataFrame:
    """One row for each block: its ids and its usable vectors as one matrix of doubles."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, vectors = table["id"].to_numpy(), np.array(table["vector"].to_pylist(), float).reshape(-1, dimension)
        return pa.table({block: table[block][:1].cast(pa.int32()), "ids": pa.array([ids.astype("<i8").tobytes()], pa.binary()),
                         "vectors": pa.array([vectors.astype("<f8").tobytes()], pa.binary())})

    return rows.groupBy(block).applyInArrow(pack, f"{block} int, ids binary, vectors binary")


def visits(blocks: DataFrame, index: DataFrame, parts: int) -> DataFrame:
    """Each block of queries beside each part of the index.

    A merge join keeps the copies of the blocks, one for each part, in the shuffle. A broadcast
    would gather them all in the driver, where they grow with the square of the table.
    """
    copies = blocks.selectExpr("ids as query_ids", "vectors as query_vectors", f"explode(sequence(0, {parts - 1})) as part")
    return copies.join(index.hint("merge"), "part")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 5, pivots: int = 512, nearest_pivots: int = 64,
                    compared_share: float = 0.2, least_compared: int = 500, part_rows: int = 8192,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``count`` nearest vectors by cosine for each query.

    ``queries`` has the columns of ``vectors``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the cosine of the original vectors in double precision; ties go
    to the smaller id. A vector with the id of the query isn't its own neighbour. Vectors that
    are null, zero or hold a null or non-finite number take no part, nor do those of another
    length than most. Pivots are distinct vectors taken in the order of a hash. In each part of
    the index the share ``compared_share`` of the vectors, but at least ``least_compared``, is
    compared exactly.
    """
    spark = vectors.sparkSession
    usable = "{0} is not null and forall({0}, v -> v is not null and not isnan(v) and abs(v) < double('inf')) and exists({0}, v -> v <> 0)"

    def usable_rows(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        return rows.where("id is not null").where(usable.format("vector"))

    rows = usable_rows(vectors)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimension, total = (common["n"], common["count"]) if common else (0, 0)
    rows, asked = (r.where(F.size("vector") == dimension) for r in (rows, usable_rows(queries)))
    chosen = rows.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(pivots).collect()  # bounded by pivots
    points = np.array([row[0] for row in chosen], float).reshape(-1, dimension or 1)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    parts = -(-total // part_rows) or 1

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["query_ids"], "<i8")
                matrix, wanted = (np.frombuffer(row[name], "<f8").reshape(-1, dimension) for name in ("vectors", "query_vectors"))
                lengths, query_lengths = np.linalg.norm(matrix, axis=1), np.linalg.norm(wanted, axis=1)
                index = PermutationIndex(matrix / lengths[:, None], points, nearest_pivots)
                out = []
                for i, order in enumerate(index.order(wanted / query_lengths[:, None])):
                    found = index.candidates(order, max(least_compared, int(compared_share * len(ids))))
                    found = found[ids[found] != query_ids[i]]
                    scores = (matrix[found] @ wanted[i]) / (lengths[found] * query_lengths[i])
                    best = np.lexsort((ids[found], -scores))[:count]
                    out += [(int(query_ids[i]), int(ids[found[b]]), float(scores[b])) for b in best]
                yield pa.RecordBatch.from_pylist([dict(zip(("query_id", "vec_id", "score"), o, strict=True)) for o in out],
                                                 pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    index = _packed(rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")), "part", dimension)
    blocks = _packed(asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(-(-parts // 16))).cast("int")), "block", dimension)
    found = saved(visits(blocks, index, parts).mapInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
