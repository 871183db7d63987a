"""Distribution operators: correlations, histograms, fitted curves, quantile fences."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.profile import col, stack_rows
from quarry.operators.quantiles import column_quantiles, quantiles_of_ranked, ranked_values, same_keys


def _pair_moments(columns: list[str]):
    """A ``mapInPandas`` function giving, per Arrow batch, the pairwise-complete count,
    means, centred second moments, co-moment, min and max of every column pair.

    Values are centred on the batch column means before the products, so large values with
    small spread keep their precision.
    """
    import warnings

    import numpy as np
    import pandas as pd

    k = len(columns)

    def moments(batches):
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype="float64", na_value=np.nan)
            if x.shape[0] == 0:
                continue
            m = ~np.isnan(x)
            with np.errstate(invalid="ignore", divide="ignore"):
                shift = np.nanmean(np.where(m, x, np.nan), axis=0)
            shift = np.where(np.isnan(shift), 0.0, shift)
            xc = np.where(m, x - shift, 0.0)
            mf = m.astype("float64")
            n = mf.T @ mf                       # n[a, b]: rows with both present
            sa = xc.T @ mf                      # sum of a over rows where b is present
            sb = sa.T
            saa = (xc * xc).T @ mf
            sbb = saa.T
            sab = xc.T @ xc
            with np.errstate(invalid="ignore", divide="ignore"):
                mean_a = sa / n
                mean_b = sb / n
                m2a = saa - sa * mean_a
                m2b = sbb - sb * mean_b
                cab = sab - sa * mean_b
            lo = np.full((k, k), np.inf)
            hi = np.full((k, k), -np.inf)
            for j in range(k):
                rows = m[:, j]
                if rows.any():
                    with warnings.catch_warnings():
                        warnings.simplefilter("ignore")
                        mn = np.nanmin(x[rows], axis=0)
                        mx = np.nanmax(x[rows], axis=0)
                    lo[:, j] = np.where(np.isnan(mn), np.inf, mn)
                    hi[:, j] = np.where(np.isnan(mx), -np.inf, mx)
            ia, ib = np.triu_indices(k, 1)
            keep = n[ia, ib] > 0
            ia, ib = ia[keep], ib[keep]
            yield pd.DataFrame({
                "a": ia.astype("int32"), "b": ib.astype("int32"), "n": n[ia, ib].astype("int64"),
                "mean_a": mean_a[ia, ib] + shift[ia], "mean_b": mean_b[ia, ib] + shift[ib],
                "m2a": m2a[ia, ib], "m2b": m2b[ia, ib], "cab": cab[ia, ib],
                "lo_a": lo[ia, ib], "hi_a": hi[ia, ib], "lo_b": lo[ib, ia], "hi_b": hi[ib, ia],
            })

    schema = ("a int, b int, n bigint, mean_a double, mean_b double, m2a double, m2b double, "
              "cab double, lo_a double, hi_a double, lo_b double, hi_b double")
    return moments, schema


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for each unordered pair (a before b in ``columns``), each over the rows where
    both are present; null with fewer than two such rows or a constant side.

    Each Arrow batch is reduced to per-pair moments with NumPy (a few matrix products), and
    the batch moments are merged with the parallel co-moment formula in two small
    aggregates of ``batches x pairs`` rows. The data is scanned once and never expanded per
    pair.
    """
    spark = df.sparkSession
    data = df.select(*[col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    renamed = [f"c{i}" for i in range(len(columns))]
    fn, schema = _pair_moments(renamed)
    parts = data.mapInPandas(fn, schema)
    totals = parts.groupBy("a", "b").agg(
        F.sum("n").alias("tot_n"),
        (F.sum(F.col("n") * F.col("mean_a")) / F.sum("n")).alias("mu_a"),
        (F.sum(F.col("n") * F.col("mean_b")) / F.sum("n")).alias("mu_b"))
    merged = (parts.join(totals, ["a", "b"])
              .groupBy("a", "b", "tot_n")
              .agg(F.sum(F.col("m2a") + F.col("n") * F.pow(F.col("mean_a") - F.col("mu_a"), 2)).alias("ss_a"),
                   F.sum(F.col("m2b") + F.col("n") * F.pow(F.col("mean_b") - F.col("mu_b"), 2)).alias("ss_b"),
                   F.sum(F.col("cab") + F.col("n") * (F.col("mean_a") - F.col("mu_a")) * (F.col("mean_b") - F.col("mu_b"))).alias("co"),
                   (F.min("lo_a") < F.max("hi_a")).alias("va"), (F.min("lo_b") < F.max("hi_b")).alias("vb")))
    pairs = spark.createDataFrame(
        [(i, j, a, b) for i, a in enumerate(columns) for j, b in enumerate(columns) if i < j],
        "a int, b int, column_a string, column_b string")
    # ``pairs`` is columns^2/2 rows built from the column list
    r = F.when((F.col("tot_n") >= 2) & F.col("va") & F.col("vb") & (F.col("ss_a") > 0) & (F.col("ss_b") > 0),
               F.least(F.greatest(F.col("co") / F.sqrt(F.col("ss_a") * F.col("ss_b")), F.lit(-1.0)), F.lit(1.0)))
    return (pairs.join(merged, ["a", "b"], "left")
            .select("column_a", "column_b", r.alias("r"),
                    F.coalesce(F.col("tot_n"), F.lit(0)).cast("long").alias("n_pairs")))


def high_correlations(corr: DataFrame, threshold: float = 0.6, exclude_perfect: bool = True) -> DataFrame:
    """Pairs with ``threshold < |r|`` (and ``|r| < 1`` unless disabled), ranked by ``|r|``
    descending, ties by the column names."""
    from pyspark.sql import Window

    cond = F.abs("r") > threshold
    if exclude_perfect:
        cond = cond & (F.abs("r") < 1)
    kept = corr.filter(cond)
    # the kept pairs number at most columns^2 / 2, a small table
    w = Window.orderBy(F.abs("r").desc(), "column_a", "column_b")
    return kept.select("column_a", "column_b", "r", F.row_number().over(w).cast("int").alias("rank"))


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column."""
    aggs = []
    for i, c in enumerate(columns):
        x = col(c).cast("double")
        aggs += [F.count(x).alias(f"{i}_count"), F.avg(x).alias(f"{i}_mean"), F.stddev_samp(x).alias(f"{i}_std"),
                 F.min(x).alias(f"{i}_min"), F.max(x).alias(f"{i}_max")]
    moments = stack_rows(df.agg(*aggs), columns, ["count", "mean", "std", "min", "max"])
    q = F.col("quantiles")
    return moments.join(column_quantiles(df, columns, [0.25, 0.5, 0.75]), "column", "left").select(
        "column", "count", "mean", "std", "min", q[0].alias("p25"), q[1].alias("p50"), q[2].alias("p75"), "max")


def value_bounds(df: DataFrame, value: str) -> tuple[float | None, float | None, int]:
    row = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi"), F.count(value).alias("n")).first()
    return row["lo"], row["hi"], row["n"]


def histogram(df: DataFrame, value: str, bins: int = 30, bounds: tuple[float, float] | None = None) -> DataFrame:
    """Equal-width counts over ``[lo, hi]``; the last bin is closed; empty bins appear with 0.

    ``width_bucket`` would put the maximum in an overflow bin, so the index is clamped.
    """
    spark = df.sparkSession
    if bounds is None:
        lo, hi, _ = value_bounds(df, value)
    else:
        lo, hi = bounds
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("count"))
    width = (hi - lo) / bins
    x = F.col(value)
    if width > 0:
        idx = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    else:
        idx = F.lit(0)
    counts = (df.filter(x.isNotNull() & (x >= lo) & (x <= hi)).groupBy(idx.alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    # ``bins`` rows on each side
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def normal_fit(df: DataFrame, value: str, points: int = 100, bins: int = 30) -> DataFrame:
    """Normal density with the sample mean and std on an even grid from min to max, and the
    same curve scaled so its peak equals the tallest histogram bin."""
    spark = df.sparkSession
    row = df.agg(F.avg(value).alias("m"), F.stddev_samp(value).alias("s"),
                 F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    m, s, lo, hi = row["m"], row["s"], row["lo"], row["hi"]
    tallest = histogram(df, value, bins, (lo, hi) if lo is not None else None).agg(F.max("count")).first()[0]
    step = (hi - lo) / (points - 1) if lo is not None and points > 1 else 0.0
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    x = F.lit(lo) + F.col("point") * F.lit(step)
    if not s:
        return grid.select("point", x.alias("x"), F.lit(None).cast("double").alias("density"),
                           F.lit(None).cast("double").alias("scaled"))
    kernel = F.exp(-F.pow(x - F.lit(m), 2) / F.lit(2 * s * s))
    return grid.select("point", x.alias("x"),
                       (kernel / F.lit(s * math.sqrt(2 * math.pi))).alias("density"),
                       (kernel * F.lit(float(tallest))).alias("scaled"))


def kernel_density(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from ``min - 3h`` to ``max + 3h``,
    bandwidth ``h = s n^(-1/5)``.

    Each Arrow batch adds its kernels onto the grid with NumPy, so the values are never
    expanded to ``points`` rows.
    """
    spark = df.sparkSession
    row = df.agg(F.stddev_samp(value).alias("s"), F.count(value).alias("n"),
                 F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    s, n, lo, hi = row["s"], row["n"], row["lo"], row["hi"]
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    if not s or not n:
        return grid.select("point", F.lit(None).cast("double").alias("x"),
                           F.lit(None).cast("double").alias("density"))
    h = s * n ** (-0.2)
    start, stop = lo - 3 * h, hi + 3 * h
    step = (stop - start) / (points - 1)

    def kernel_sums(batches):
        import numpy as np
        import pandas as pd

        xs = start + step * np.arange(points)
        for pdf in batches:
            v = pdf["v"].to_numpy(dtype="float64")
            v = v[~np.isnan(v)]
            if v.size == 0:
                continue
            total = np.zeros(points)
            for chunk in range(0, v.size, 4096):
                d = (xs[None, :] - v[chunk:chunk + 4096, None]) / h
                total += np.exp(-0.5 * d * d).sum(axis=0)
            yield pd.DataFrame({"point": np.arange(points, dtype="int32"), "k": total})

    # each Arrow batch yields ``points`` partial sums; the merge is a tiny aggregate
    sums = (df.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
            .mapInPandas(kernel_sums, "point int, k double")
            .groupBy("point").agg(F.sum("k").alias("k")))
    norm = n * h * math.sqrt(2 * math.pi)
    return (grid.join(sums, "point", "left")
            .select("point", (F.lit(start) + F.col("point") * F.lit(step)).alias("x"),
                    (F.coalesce(F.col("k"), F.lit(0.0)) / F.lit(norm)).alias("density")))


def grouped_distributions(df: DataFrame, group: str, names: list[str], value: str, bins: int = 30) -> DataFrame:
    """Histogram and Gaussian kernel density of each group in ``names``: ``lower``, ``upper``,
    ``count`` and the ``density`` at the middle of every bin, empty ones included.

    Bins are equal parts of the group's range. The density's bandwidth is ``s n^(-1/5)``; it is
    null for a group without spread. Groups without a value are absent. All groups take two
    passes, one for their ranges and one for all bins, and only sums are shuffled.
    """
    x = F.col(value)
    rows = df.select(group, x.cast("double").alias(value)).where(F.col(group).isin(names) & x.isNotNull())
    ranges = rows.groupBy(group).agg(F.min(value).alias("lo"), ((F.max(value) - F.min(value)) / bins).alias("width"),
                                     F.count("*").alias("n"), F.stddev_samp(value).alias("s"))
    ranges = ranges.withColumn("h", F.when(F.col("s") > 0, F.col("s") * F.pow("n", F.lit(-0.2))))
    place = F.when(F.col("width") > 0, F.least(F.floor(F.round((x - F.col("lo")) / F.col("width"), 9)), F.lit(bins - 1))).otherwise(0)

    def kernel(i: int) -> Column:
        return F.exp(F.pow((F.col("lo") + (i + 0.5) * F.col("width") - x) / F.col("h"), 2) / -2)

    # the broadcast side has at most one row per entry of ``names``
    sums = rows.join(F.broadcast(ranges), group).withColumn("place", place).groupBy(group, "lo", "width", "n", "h").agg(
        F.array(*[F.struct(F.count_if(F.col("place") == i).alias("count"), F.sum(kernel(i)).alias("kernels"))
                  for i in range(bins)]).alias("bins"))
    lower = F.col("lo") + F.col("bin") * F.col("width")
    return sums.select("*", F.posexplode("bins").alias("bin", "found")).select(
        group, "bin", F.round(lower, 9).alias("lower"), F.round(lower + F.col("width"), 9).alias("upper"), "found.count",
        F.round(F.col("found.kernels") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi)), 12).alias("density"))


def iqr_fences(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, q1, q3 (interpolated), ``fence = q3 + 1.5 (q3 - q1)`` and the number of
    values above the fence. No rows are removed.

    Values above a fence are counted on the distinct values, not on the rows.
    """
    ranked = ranked_values(df, [group], value)
    q = F.col("quantiles")
    fences = (quantiles_of_ranked(ranked, [group], value, [0.25, 0.75])
              .select(group, q[0].alias("q1"), q[1].alias("q3"))
              .withColumn("fence", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    return same_keys(ranked, fences, [group], "inner").groupBy(group, "q1", "q3", "fence").agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(F.col(value) > F.col("fence"), F.col("n"))), F.lit(0)).alias("n_above")).select(
        group, "n", "q1", "q3", "fence", "n_above")
