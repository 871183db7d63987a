"""Parts of bounded size for work that keeps the rows of a key together."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PART = 50_000


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` into one part for every 50,000 rows.

    Left to itself, Spark joins parts until they reach a number of bytes. Narrow rows compress so
    well that millions then meet in one task, which may sort them several times over. A table that
    would be one part is left to Spark, which may spread it over more tasks.
    """
    parts = -(-df.count() // ROWS_PER_PART)
    return df.repartition(parts, *keys) if parts > 1 else df.repartition(*keys)
