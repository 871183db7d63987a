"""Imputation of daily-panel cells. No imputer ever changes an observed cell.

Rule-based fills are windows over ``partitionBy(id)`` (a subject has at most one row per
day), so every method for every column shares one exchange. Backward-looking values use a
running frame in descending date order rather than a frame ending at unbounded following,
which Spark would recompute for every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.order import seeded_uniform
from quarry.operators.quantiles import column_medians

KEY = "id"
ORDER = "date"


def _asc(key=KEY, order=ORDER):
    return Window.partitionBy(key).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _desc(key=KEY, order=ORDER):
    return Window.partitionBy(key).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def column_mean(df: DataFrame, column: str) -> float | None:
    return df.agg(F.avg(column)).first()[0]


def column_median(df: DataFrame, column: str) -> float | None:
    return column_medians(df, [column]).get(column)


def group_mean_value(x: Column | str, fallback: float | None, key: str = KEY) -> Column:
    """The subject's mean of observed values, else ``fallback``."""
    x = F.col(x) if isinstance(x, str) else x
    return F.coalesce(F.avg(x).over(Window.partitionBy(key)), F.lit(fallback))


def group_median_value(x: Column | str, fallback: float | None, key: str = KEY) -> Column:
    """The subject's median of observed values (mean of the middle two), else ``fallback``."""
    x = F.col(x) if isinstance(x, str) else x
    return F.coalesce(F.median(x).over(Window.partitionBy(key)), F.lit(fallback))


def forward_backward_value(x: Column | str, fallback: float | None, key: str = KEY, order: str = ORDER) -> Column:
    """The nearest earlier observed value, else the nearest later one, else ``fallback``."""
    x = F.col(x) if isinstance(x, str) else x
    prev = F.last(x, ignorenulls=True).over(_asc(key, order))
    nxt = F.last(x, ignorenulls=True).over(_desc(key, order))
    return F.coalesce(prev, nxt, F.lit(fallback))


def interpolated_value(x: Column | str, fallback: float | None, key: str = KEY, order: str = ORDER) -> Column:
    """Linear interpolation in elapsed days between the nearest observed neighbours; ends
    take the nearest observed value; a subject without observations takes ``fallback``."""
    x = F.col(x) if isinstance(x, str) else x
    d = F.col(order)
    seen = F.when(x.isNotNull(), F.struct(x.alias("v"), d.alias("d")))
    prev = F.last(seen, ignorenulls=True).over(_asc(key, order))
    nxt = F.last(seen, ignorenulls=True).over(_desc(key, order))
    span = F.datediff(nxt["d"], prev["d"])
    frac = F.try_divide(F.datediff(d, prev["d"]).cast("double"), span.cast("double"))
    between = prev["v"] + (nxt["v"] - prev["v"]) * F.coalesce(frac, F.lit(0.0))
    return (F.when(prev.isNotNull() & nxt.isNotNull(), between)
            .when(prev.isNotNull(), prev["v"])
            .when(nxt.isNotNull(), nxt["v"])
            .otherwise(F.lit(fallback)))


RULE_METHODS = ("time", "ffill", "mean", "median")


def rule_fill(x: Column | str, method: str, mean: float | None, median: float | None,
              key: str = KEY, order: str = ORDER) -> Column:
    """The fill value of ``method`` for every row (observed rows included)."""
    if method == "mean" or method == "group_mean":
        return group_mean_value(x, mean, key)
    if method == "median" or method == "group_median":
        return group_median_value(x, median, key)
    if method == "ffill":
        return forward_backward_value(x, mean, key, order)
    if method == "time":
        return interpolated_value(x, mean, key, order)
    raise ValueError(f"unknown rule-based method {method!r}")


def fill_column(df: DataFrame, column: str, method: str) -> DataFrame:
    """``id, date, value, filled``: the observed cell, else the method's fill."""
    mean = column_mean(df, column)
    median = column_median(df, column) if method in ("median", "group_median") else None
    fill = rule_fill(column, method, mean, median)
    return df.select(KEY, ORDER, F.coalesce(F.col(column), fill).alias("value"),
                     F.col(column).isNull().cast("int").alias("filled"))


def mask_cells(panel: DataFrame, columns: list[str], p: float = 0.2, seed: int = 42) -> DataFrame:
    """One row per observed cell: ``truth``, ``masked`` (hidden with probability ``p`` by a
    seeded hash of ``(seed, id, date, column)``) and ``corrupted`` (0 where hidden)."""
    long = panel.select(KEY, ORDER, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("truth")) for c in columns])).alias("x")
    ).select(KEY, ORDER, "x.column", "x.truth").filter(F.col("truth").isNotNull())
    hidden = (seeded_uniform(seed, KEY, ORDER, "column") < p)
    return long.select(KEY, ORDER, "column", "truth", hidden.cast("int").alias("masked"),
                       F.when(hidden, F.lit(0.0)).otherwise(F.col("truth")).alias("corrupted"))


def long_cells(panel: DataFrame, columns: list[str]) -> DataFrame:
    """``id, date, column, x`` for every panel cell (nulls kept)."""
    return panel.select(KEY, ORDER, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns])).alias("c")
    ).select(KEY, ORDER, "c.column", "c.x")


def holdout_latest(long: DataFrame, min_observed: int = 30, train_share: float = 0.8) -> DataFrame:
    """Mark, per column with at least ``min_observed`` values, the first
    ``floor(train_share n)`` observed cells in ``(date, id)`` order as training and the
    rest as test. Adds ``role`` ('train', 'test' or null for missing / unscored cells).

    The position of a cell in ``(date, id)`` order is the count of observed cells on
    earlier dates (a running sum over the small per-(column, date) count table) plus its
    rank among the cells of its date.
    """
    obs = long.filter(F.col("x").isNotNull())
    per_date = obs.groupBy("column", ORDER).agg(F.count(F.lit(1)).alias("n_d"))
    # per (column, date): bounded by columns x calendar days
    w = Window.partitionBy("column").orderBy(ORDER).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_date.withColumn("before", F.coalesce(F.sum("n_d").over(w), F.lit(0)))
               .withColumn("n_col", F.sum("n_d").over(Window.partitionBy("column"))))
    within = F.row_number().over(Window.partitionBy("column", ORDER).orderBy(KEY))
    ranked = (obs.join(offsets, ["column", ORDER])
              .withColumn("pos", F.col("before") + within)
              .withColumn("role", F.when(F.col("n_col") < min_observed, F.lit(None))
                          .when(F.col("pos") <= F.floor(F.col("n_col") * train_share), F.lit("train"))
                          .otherwise(F.lit("test")))
              .select(KEY, ORDER, "column", "role"))
    return long.join(ranked, [KEY, ORDER, "column"], "left")


def compare_rule_imputers(panel: DataFrame, columns: list[str], min_observed: int = 30,
                          methods: tuple[str, ...] = RULE_METHODS) -> DataFrame:
    """MAE, RMSE and test count per (column, method) on the held-out latest cells.

    The cells are unpivoted to ``(id, date, column, x)``; every method is a window over
    ``partitionBy(column, id)`` that sees training cells only, so all methods and columns
    share one exchange.
    """
    cells = holdout_latest(long_cells(panel, columns), min_observed)
    train_x = F.when(F.col("role") == "train", F.col("x"))
    stats = (cells.filter(F.col("role") == "train").groupBy("column")
             .agg(F.avg("x").alias("t_mean"), F.median("x").alias("t_median")))
    scored = cells.join(F.broadcast(stats), "column").withColumn("tx", train_x)
    # one row per column in ``stats``: bounded by the number of panel columns
    grp = ["column", KEY]
    wg = Window.partitionBy(*grp)
    wa = Window.partitionBy(*grp).orderBy(F.col(ORDER).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wd = Window.partitionBy(*grp).orderBy(F.col(ORDER).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tx, d = F.col("tx"), F.col(ORDER)
    seen = F.when(tx.isNotNull(), F.struct(tx.alias("v"), d.alias("d")))
    prev = F.last(seen, ignorenulls=True).over(wa)
    nxt = F.last(seen, ignorenulls=True).over(wd)
    frac = F.try_divide(F.datediff(d, prev["d"]).cast("double"), F.datediff(nxt["d"], prev["d"]).cast("double"))
    fills = {
        "time": (F.when(prev.isNotNull() & nxt.isNotNull(), prev["v"] + (nxt["v"] - prev["v"]) * F.coalesce(frac, F.lit(0.0)))
                 .when(prev.isNotNull(), prev["v"]).when(nxt.isNotNull(), nxt["v"]).otherwise(F.col("t_mean"))),
        "ffill": F.coalesce(prev["v"], nxt["v"], F.col("t_mean")),
        "mean": F.coalesce(F.avg(tx).over(wg), F.col("t_mean")),
        "median": F.coalesce(F.median(tx).over(wg), F.col("t_median")),
    }
    filled = scored.select("column", "role", "x", *[fills[m].alias(f"f_{m}") for m in methods])
    test = filled.filter(F.col("role") == "test")
    # One row holds all methods of a column, so equal errors are added up in the same order and
    # tie exactly.
    err = {m: F.col(f"f_{m}") - F.col("x") for m in methods}
    totals = test.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_test"),
        *[F.struct(F.lit(m).alias("method"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse")).alias(m)
          for m, e in err.items()])
    return (totals.select("column", "n_test", F.explode(F.array(*methods)).alias("m"))
            .select("column", "m.method", "m.mae", "m.rmse", "n_test"))


def best_method(scores: DataFrame, order: tuple[str, ...] = RULE_METHODS + ("knn", "forest")) -> DataFrame:
    """The method with the lowest RMSE per column; ties go to the earlier method in
    ``order``."""
    pos = F.create_map(*[x for i, m in enumerate(order) for x in (F.lit(m), F.lit(i))])
    return (scores.groupBy("column")
            .agg(F.min_by(F.struct("method", "rmse"),
                          F.struct(F.col("rmse"), F.element_at(pos, F.col("method")))).alias("b"))
            .select("column", "b.method", "b.rmse"))
