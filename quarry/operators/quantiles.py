"""Exact order statistics of tables of any size.

``percentile`` and ``median`` gather every value of a group in one task. Here equal values are
counted first, the counts are put in value order over range partitions, and each count learns
how many rows come before it. A quantile is then one comparison per distinct value, however many
rows a column or a group holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.profile import col
from quarry.session import checkpoint_dir


def same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """``left`` joined to ``right`` on ``keys``, where a null key equals a null key. The keys of
    ``left`` are kept."""
    renamed = right.withColumnsRenamed({k: f"__right_{k}" for k in keys})
    match = [left[k].eqNullSafe(renamed[f"__right_{k}"]) for k in keys]
    return left.join(renamed, match, how).drop(*[f"__right_{k}" for k in keys])


def running_totals(df: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """For each of ``columns`` its sum over the group's rows before this one in ``order``
    (``<column>_before``) and over the whole group (``<column>_total``).

    ``order`` must differ between the rows of a group. Rows are range partitioned, so a group may
    span any number of tasks; only sums per group and partition are brought together. The
    partitions are stored first, because a range partitioning may fall differently when it is
    computed again.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(parts, *keys, order).withColumn("__part", F.spark_partition_id()).checkpoint()
    sums = placed.groupBy(*keys, "__part").agg(*[F.sum(c).alias(c) for c in columns])
    earlier = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, "__part",
                          *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"__offset_{c}") for c in columns],
                          *[F.sum(c).over(Window.partitionBy(*keys)).alias(f"{c}_total") for c in columns])
    above = Window.partitionBy(*keys, "__part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(above), F.lit(0)) for c in columns})
    joined = same_keys(local, offsets, [*keys, "__part"], "inner")
    return (joined.withColumns({f"{c}_before": F.col(f"{c}_before") + F.col(f"__offset_{c}") for c in columns})
            .drop("__part", *[f"__offset_{c}" for c in columns]))


def ranked_values(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Each distinct non-null ``value`` of a group once, with its count ``n``, the number of
    smaller values ``n_before`` and the group's number of values ``n_total``."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("n"))
    return running_totals(counts, keys, value, ["n"])


def quantiles_of_ranked(ranked: DataFrame, keys: list[str], value: str, shares: Sequence[float]) -> DataFrame:
    """Per group the array ``quantiles``, one entry per share, from the output of
    ``ranked_values``. Between two values the result is interpolated linearly."""
    def at(position: Column) -> Column:
        inside = (F.col("n_before") <= position) & (position < F.col("n_before") + F.col("n"))
        return F.max(F.when(inside, F.col(value)))

    places = [(F.col("n_total") - 1) * F.lit(float(p)) for p in shares]
    found = ranked.groupBy(*keys).agg(
        F.max("n_total").alias("n_total"),
        *[at(F.floor(x)).alias(f"__low{i}") for i, x in enumerate(places)],
        *[at(F.ceil(x)).alias(f"__high{i}") for i, x in enumerate(places)])

    def between(i: int, place: Column) -> Column:
        low, high, part = F.col(f"__low{i}"), F.col(f"__high{i}"), place - F.floor(place)
        return F.when(low == high, low).otherwise((1 - part) * low + part * high)

    return found.select(*keys, F.array(*[between(i, x) for i, x in enumerate(places)]).alias("quantiles"))


def column_quantiles(df: DataFrame, columns: list[str], shares: Sequence[float]) -> DataFrame:
    """``column, quantiles`` for each of ``columns`` that has a value."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), col(c).cast("double").alias("value")) for c in columns]))
    ranked = ranked_values(df.select(cells.alias("cell")).select("cell.*"), ["column"], "value")
    return quantiles_of_ranked(ranked, ["column"], "value", shares)


def column_medians(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """The median of each of ``columns`` that has a value."""
    if not columns:
        return {}
    return {r["column"]: r["quantiles"][0] for r in column_quantiles(df, columns, [0.5]).collect()}
