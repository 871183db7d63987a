"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The ``root`` of each ``node`` of the edges (``a``, ``b``); nodes of one component share
    their root.

    Each round moves every node to the smallest node around it and keeps the edges between the
    moved ones. With nodes in random order (keys that are hashes) the rounds grow with the
    logarithm of the component size.
    """
    edges = saved(edges.where("a <> b").select("a", "b").distinct())
    roots = None
    while True:
        around = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"))
        moves = saved(around.select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
        if roots is None:
            roots = moves
        else:
            later = moves.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = saved(roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        for end in ("a", "b"):
            edges = edges.join(moves.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        edges = saved(edges.where("a <> b").select("a", "b").distinct())
        if edges.isEmpty():
            return roots
