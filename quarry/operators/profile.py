"""Profiling operators: counts, missing values, summaries, frequencies and group sizes.

Each operator computes all of its columns in one aggregate (or one aggregate per grouping)
and reshapes the single wide row with ``stack``; none runs one job per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def q(name: str) -> str:
    """Quote a column name for SQL text (names may hold dots)."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Numeric columns in table order, minus ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    return [c for c in df.columns if c.startswith(prefix)]


def stack_rows(wide: DataFrame, names: list[str], fields: list[str], key: str = "column",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Reshape a one-row frame whose columns are ``f"{i}_{field}"`` into one row per name,
    carrying the ``keep`` columns along."""
    parts = []
    for i, name in enumerate(names):
        lit = "'" + name.replace("'", "''") + "'"
        parts.append(", ".join([lit] + [q(f"{i}_{f}") for f in fields]))
    expr = f"stack({len(names)}, {', '.join(parts)}) as ({q(key)}, {', '.join(q(f) for f in fields)})"
    return wide.selectExpr(*[q(k) for k in keep], expr)


def overview(df: DataFrame, distinct_cols: dict[str, str], time_col: str | None = None) -> DataFrame:
    """Row count, column count, exact distinct counts and the time range, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")]
    aggs += [F.count_distinct(col(c)).alias(alias) for alias, c in distinct_cols.items()]
    if time_col:
        aggs += [F.min(col(time_col)).alias("first_time"), F.max(col(time_col)).alias("last_time")]
    return df.agg(*aggs)


def missing_profile(df: DataFrame, only_missing: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Null count and percentage per column: ``column, n_null, null_pct``."""
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(col(c).isNull()).alias(f"{i}_n_null") for i, c in enumerate(columns)]
    long = stack_rows(df.agg(*aggs), columns, ["n_null"], keep=("__rows",))
    out = long.select("column", "n_null",
                      F.try_divide(F.lit(100.0) * F.col("n_null"), F.col("__rows")).alias("null_pct"))
    return out.filter(F.col("n_null") > 0) if only_missing else out


def coverage(df: DataFrame, prefix: str) -> DataFrame:
    """``coverage_pct = 100 (1 - nulls / rows)`` for every column starting with ``prefix``."""
    prof = missing_profile(df, only_missing=False, columns=columns_with_prefix(df, prefix))
    return prof.select("column", (F.lit(100.0) - F.col("null_pct")).alias("coverage_pct"))


def describe_categorical(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, distinct count, most frequent value (as text; ties to the smallest value) and
    its frequency per column.

    The columns are unpivoted to ``(column, value)`` and counted once; each column's
    value counts are then reduced with ``max_by`` instead of a sort.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), col(c).cast("double").alias("value"),
                 col(c).cast("string").alias("text")) for c in columns])).alias("x")).select("x.*")
    counts = (long.filter(F.col("value").isNotNull())
              .groupBy("column", "value", "text").agg(F.count(F.lit(1)).alias("n")))
    per_col = (counts.groupBy("column")
               .agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("n_distinct"),
                    F.max_by(F.struct(F.col("text"), F.col("n")),
                             F.struct(F.col("n"), -F.col("value"))).alias("top")))
    return per_col.select("column", "count", "n_distinct", F.col("top.text").alias("top"),
                          F.col("top.n").alias("top_freq"))


def value_counts(df: DataFrame, columns: list[str], keep_null: bool = True) -> DataFrame:
    """Frequency of each value of each column, as ``column, value, n``; nulls form their own
    bucket unless ``keep_null`` is false."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), col(c).cast("double").alias("value"))
        for c in columns])).alias("x")).select("x.*")
    if not keep_null:
        long = long.filter(F.col("value").isNotNull())
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def size_distribution(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group sizes summarised: ``groups, mean, min, max, std, singles``."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(F.count(F.lit(1)).alias("groups"), F.avg("n").alias("mean"),
                     F.min("n").alias("min"), F.max("n").alias("max"),
                     F.stddev_samp("n").alias("std"), F.count_if(F.col("n") == 1).alias("singles"))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank (``TakeOrderedAndProject``)."""
    rows = df.orderBy(*order).limit(k)
    from pyspark.sql import Window

    return rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
