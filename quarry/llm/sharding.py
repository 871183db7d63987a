"""Sharding by Karmarkar-Karp differencing.

A partial partition spreads some groups over all shards. The two partial partitions with the
largest spread (fullest minus emptiest shard) are combined in opposite order, the fullest
shard of one with the emptiest of the other, until one is left. Each task first differences
the groups it holds down to a single partial partition; the driver combines those, one per
task.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import saved


def difference(sums: list[list[int]]) -> tuple[list[int], np.ndarray]:
    """Combine partial partitions, each given by its sizes per bin.

    Returns the final size of each bin and an array that gives for each partial partition and
    each of its bins the final bin.
    """
    bins, n = len(sums[0]), len(sums)
    heap = []
    for i, own in enumerate(sums):
        order = sorted(range(bins), key=lambda b: -own[b])
        sizes = [own[b] for b in order]
        heap.append((sizes[-1] - sizes[0], i, sizes, order))
    heapq.heapify(heap)
    # Node i is a given partial partition or, from n on, a combination of two nodes.
    joined = []
    while len(heap) > 1:
        _, i, a, first = heapq.heappop(heap)
        _, j, b, second = heapq.heappop(heap)
        sizes = [x + y for x, y in zip(a, reversed(b), strict=True)]
        order = sorted(range(bins), key=lambda s: -sizes[s])
        joined.append((i, first, j, second[::-1]))
        sizes = [sizes[s] for s in order]
        heapq.heappush(heap, (sizes[-1] - sizes[0], n + len(joined) - 1, sizes, order))
    _, _, sizes, order = heap[0]
    final = np.empty((n + len(joined), bins), np.int64)
    final[-1, order] = np.arange(bins)
    for k in range(len(joined) - 1, -1, -1):
        i, first, j, second = joined[k]
        final[i, first] = final[n + k]
        final[j, second] = final[n + k]
    return sizes, final[:n]


def balance_shards(groups: DataFrame, shards: int, groups_per_task: int = 50_000) -> DataFrame:
    """Put indivisible groups (``key``, ``size``) into ``shards`` shards of nearly equal size.

    Returns ``key`` and ``shard``. Keys must be distinct. A group larger than its fair share
    leaves the rest balanced among the other shards. An empty table gives an empty result.
    """
    spark, kind = groups.sparkSession, groups.schema["key"].dataType.simpleString()
    groups = saved(groups.select("key", "size"))
    tasks = -(-groups.count() // groups_per_task) or 1

    def local(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("key", "ascending")])
        _, bins = difference([[size] + [0] * (shards - 1) for size in table["size"].to_pylist()])
        return table.append_column("bin", pa.array(bins[:, 0], pa.int32()))

    parts = groups.select("key", "size", F.pmod(F.xxhash64("key"), F.lit(tasks)).cast("int").alias("part"))
    placed = saved(parts.groupBy("part").applyInArrow(local, f"key {kind}, size long, part int, bin int"))
    sums: dict[int, list[int]] = {}
    for part, at, size in placed.groupBy("part", "bin").agg(F.sum("size")).collect():  # shards x tasks rows
        sums.setdefault(part, [0] * shards)[at] = size
    order = sorted(sums)
    final = difference([sums[part] for part in order])[1].tolist() if order else []
    moves = spark.createDataFrame([(part, at, shard) for part, own in zip(order, final, strict=True) for at, shard in enumerate(own)],
                                  "part int, bin int, shard int")
    return placed.join(moves, ["part", "bin"]).select("key", "shard")


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text",
                    rows_per_task: int = 100_000) -> DataFrame:
    """Deal documents into ``shards`` shards of nearly equal bytes, equal texts together.

    Returns for every row its id, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and
    ``slot``, its place in the shard counted from 0 without gaps. A null text counts as an
    empty one; null and repeated ids are rows like any other; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"))
    groups = saved(rows.groupBy("key").agg(F.sum("size").alias("size"), F.count("*").alias("rows")))
    total = groups.agg(F.sum("rows")).first()[0] or 0
    placed = rows.join(balance_shards(groups, shards), "key")
    # A shard is numbered in parts: places within a part, moved on by the parts before it.
    part = F.pmod(F.xxhash64("id", "key"), F.lit(-(-total // rows_per_task) or 1))
    numbered = placed.withColumn("part", part)
    before = (numbered.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .selectExpr("shard", "part", "sum(n) over (partition by shard order by part) - n as before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "key")) - 1
    return (numbered.withColumn("place", place).join(before, ["shard", "part"])
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")))
