"""Per-subject history features over the daily panel.

All windows partition by the subject and order by date. A subject has at most one panel
row per calendar day, so a window partition holds at most the subject's days, however the
raw readings are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.order import global_positions


def history_mean(df: DataFrame, target: str, history: int = 3, key: str = "id",
                 order: str = "date", out: str | None = None) -> DataFrame:
    """``<target>_hist``: mean of ``target`` over the previous ``history`` rows of the same
    key (rows, not calendar days). Rows without ``history`` earlier non-null values are
    dropped; the current row is never read."""
    out = out or f"{target}_hist"
    w = Window.partitionBy(key).orderBy(order).rowsBetween(-history, -1)
    return (df.withColumn("__n", F.count(target).over(w))
            .withColumn(out, F.avg(target).over(w))
            .filter(F.col("__n") == history)
            .drop("__n"))


def sequences(df: DataFrame, features: list[str], target: str, length: int = 3,
              key: str = "id", order: str = "date") -> DataFrame:
    """For each row with ``length`` earlier rows: ``history`` = their feature vectors,
    oldest first, and ``label`` = the current ``target``."""
    w = Window.partitionBy(key).orderBy(order)
    vec = F.array(*[F.col(c).cast("double") for c in features])
    steps = [F.lag(vec, k).over(w) for k in range(length, 0, -1)]
    return (df.withColumn("__rn", F.row_number().over(w))
            .withColumn("history", F.array(*steps))
            .filter(F.col("__rn") > length)
            .select(key, order, "history", F.col(target).alias("label")))


def entity_index(df: DataFrame, key: str = "id", out: str = "subject_index") -> DataFrame:
    """Dense zero-based index of each distinct key in ascending (binary) order.

    The distinct keys are numbered with a range-partitioned global numbering, so no task
    holds all keys.
    """
    keys = df.select(key).distinct().filter(F.col(key).isNotNull())
    numbered = global_positions(keys, [F.col(key).asc()], "__pos")
    return numbered.select(key, (F.col("__pos") - 1).cast("int").alias(out))
