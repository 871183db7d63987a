"""Z-scaling and its inverse.

Column statistics come from one aggregate over all columns; the handful of numbers are
inlined into the projection as literals, so the scaling itself is a narrow map.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OBSERVED = "observed"          # mean and sample std of observed values
MEAN_FILLED = "mean_filled"    # std of the column after filling nulls with the mean
POPULATION = "population"      # mean and population std


def fit_scaler(df: DataFrame, columns: list[str], mode: str = OBSERVED,
               fit_on: DataFrame | None = None) -> dict[str, tuple[float | None, float | None]]:
    """``column -> (mean, scale)`` from one aggregate over ``fit_on`` (default ``df``)."""
    src = fit_on if fit_on is not None else df
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"m{i}"), F.count(c).alias(f"n{i}"),
                 (F.stddev_pop(c) if mode == POPULATION else F.stddev_samp(c)).alias(f"s{i}")]
    row = src.agg(*aggs).first()
    n = row["__n"]
    out = {}
    for i, c in enumerate(columns):
        m, k, s = row[f"m{i}"], row[f"n{i}"], row[f"s{i}"]
        if mode == MEAN_FILLED:
            # the filled cells add zero squared deviation but count in the divisor
            if k is not None and k >= 1 and n > 1:
                s = math.sqrt((s or 0.0) ** 2 * (k - 1) / (n - 1))
            else:
                s = None
        out[c] = (m, s)
    return out


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float | None, float | None]],
                 zero_for_constant: bool = False) -> DataFrame:
    """``z = (x - mean) / scale``; nulls stay null. A zero or unknown scale gives null, or 0
    with ``zero_for_constant`` (the population-scaled convention for constant columns)."""
    exprs = {}
    for c, (m, s) in stats.items():
        if c not in df.columns:
            continue
        if m is None:
            exprs[c] = F.lit(None).cast("double")
        elif s is None or s == 0:
            exprs[c] = (F.when(F.col(c).isNotNull(), F.lit(0.0)) if zero_for_constant
                        else F.lit(None).cast("double"))
        else:
            exprs[c] = (F.col(c) - F.lit(m)) / F.lit(s)
    return df.withColumns(exprs)


def standardize(df: DataFrame, columns: list[str], mode: str = OBSERVED,
                fit_on: DataFrame | None = None, zero_for_constant: bool | None = None):
    """Scale ``columns``; returns ``(scaled frame, statistics)``."""
    stats = fit_scaler(df, columns, mode, fit_on)
    if zero_for_constant is None:
        zero_for_constant = mode == POPULATION
    return apply_scaler(df, stats, zero_for_constant), stats


def stats_frame(spark, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """The statistics as a table ``(column, mean, std)``."""
    rows = [(c, None if m is None else float(m), None if s is None else float(s)) for c, (m, s) in stats.items()]
    return spark.createDataFrame(rows, "column string, mean double, std double")


def unstandardize(df: DataFrame, stats: DataFrame, expm1_columns: list[str] = ()) -> DataFrame:
    """``z * std + mean`` for every column found in ``stats``; then ``exp(x) - 1`` on
    ``expm1_columns``. Other columns pass unchanged."""
    rows = stats.where(F.col("column").isin(df.columns)).collect()
    exprs = {}
    for r in rows:
        c = r["column"]
        if c in df.columns and r["mean"] is not None and r["std"] is not None:
            exprs[c] = F.col(c) * F.lit(r["std"]) + F.lit(r["mean"])
    out = df.withColumns(exprs)
    return out.withColumns({c: F.expm1(F.col(c)) for c in expm1_columns if c in out.columns})


def class_edges(mean: float, std: float, z: float = 0.5) -> tuple[float, float]:
    """The three-class edges ``mean -/+ z std`` in original units."""
    return mean - z * std, mean + z * std
