"""Sensor study, second half: scaling, imputation by plan, the model table and the jobs
built on it (labels, splits, folds, feature ranking, model comparison and sweeps).

Every job takes ``(spark, base_dir)``; ``base_dir`` also holds ``imputation_plan.parquet``
for the jobs that impute by plan.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.calendar import is_friday_or_saturday
from quarry.functions.labels import three_class
from quarry.models import fit as M
from quarry.operators import history as H
from quarry.operators import impute as I
from quarry.operators import scale as S
from quarry.operators.order import global_positions, seeded_hash, seeded_uniform, smallest_per_group
from quarry.operators.quantiles import column_medians
from quarry.plans import inputs, sensor
from quarry.plans.reuse import materialized, remembered
from quarry.sources.tables import save_stats, write_table

KEY = ["id", "date"]
MODEL_METHODS = ("random_forest", "nn")
RULE_PLAN_METHODS = ("group_mean", "group_median")


# ---------------------------------------------------------------- scaling and imputation


def scaled_panel(spark: SparkSession, base_dir: str):
    """The daily panel z-scaled with the mean-filled std (missing cells stay missing),
    with the statistics used: ``(frame, {column: (mean, std)}, spec)``."""
    spec = inputs.panel_spec(spark, base_dir)
    panel = sensor.daily_panel(spark, base_dir)
    stats = remembered(spark, "mean_filled_stats", base_dir,
                       lambda: S.fit_scaler(panel, spec.measures, S.MEAN_FILLED))
    return S.apply_scaler(panel, stats, zero_for_constant=True), stats, spec


def _frozen(df: DataFrame, measures: list[str]) -> DataFrame:
    """Predictor copies: each measure with nulls at the column mean (0 in z units) and its
    missing-cell indicator."""
    return df.withColumns({**{f"{c}__f": F.coalesce(F.col(c), F.lit(0.0)) for c in measures},
                           **{f"{c}__m": F.col(c).isNull().cast("double") for c in measures}})


def _masked_training_rows(df: DataFrame, target: str, others: list[str], copies: int = 3,
                          p: float = 0.2, seed: int = 7) -> DataFrame:
    """Observed-target rows repeated ``copies`` times with a seeded fifth of the other
    cells hidden (value 0, indicator 1), so the model learns to read the mask."""
    rep = df.filter(F.col(target).isNotNull()).withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    hide = {o: seeded_uniform(seed, "id", "date", "__copy", F.lit(o)) < p for o in others}
    return rep.withColumns({**{f"{o}__f": F.when(hide[o], F.lit(0.0)).otherwise(F.col(f"{o}__f")) for o in others},
                            **{f"{o}__m": F.when(hide[o], F.lit(1.0)).otherwise(F.col(f"{o}__m")) for o in others}})


def model_fill_columns(df: DataFrame, measures: list[str], targets: dict[str, str], num_trees: int = 100,
                       seed: int = 42) -> DataFrame:
    """Add ``<target>__pred`` for every target column: a forest ('random_forest') or a
    mask-aware boosted model ('nn') fitted on rows where the target is observed, reading
    the other measures' frozen values. Columns without missing cells fit nothing."""
    frozen = _frozen(df, measures).cache()
    nulls = frozen.agg(*[F.count_if(F.col(t).isNull()).alias(t) for t in targets], F.count("*").alias("__rows")).first()
    # every fit runs many jobs over the same rows, so these are held in few parts
    rows = M.right_sized(frozen, M.fit_partitions(df.sparkSession, nulls["__rows"]))
    jobs, plans = [], []
    for t, method in targets.items():
        if not nulls[t]:
            continue
        others = [c for c in measures if c != t]
        if method == "nn":
            feats = [f"{o}__f" for o in others] + [f"{o}__m" for o in others]
            train = _masked_training_rows(rows, t, others)
            est = M.boosted_regressor(t, num_trees=30, max_depth=4, step=0.2, seed=seed)
        else:
            feats = [f"{o}__f" for o in others]
            train = rows.filter(F.col(t).isNotNull())
            est = M.forest(t, num_trees=num_trees, max_depth=8, seed=seed)
        jobs.append((est, M.vectorize(train, feats, keep=[t])))
        plans.append((t, feats))
    models = M.fit_all(jobs)
    rows.unpersist()
    out = frozen
    for (t, feats), model in zip(plans, models):
        vec = f"{t}__v"
        out = M.vectorize(out, feats, out=vec)
        out = model.setFeaturesCol(vec).setPredictionCol(f"{t}__pred").transform(out).drop(vec)
    for t in targets:
        if f"{t}__pred" not in out.columns:
            out = out.withColumn(f"{t}__pred", F.lit(None).cast("double"))
    return out.drop(*[f"{c}__f" for c in measures], *[f"{c}__m" for c in measures])


def impute_by_plan(scaled: DataFrame, measures: list[str], plan: dict[str, str]) -> DataFrame:
    """Fill every measure by its planned method; adds ``<c>__fill`` (the value used where
    the cell is missing). Unlisted columns use the subject mean; an unknown method uses the
    nearest earlier or later value. All rule methods read the frozen scaled input and share
    one ``partitionBy(id)`` exchange."""
    methods = {c: plan.get(c, "group_mean") for c in measures}
    model_targets = {c: m for c, m in methods.items() if m in MODEL_METHODS}
    df = model_fill_columns(scaled, measures, model_targets) if model_targets else scaled
    by_median = [c for c, m in methods.items() if m == "group_median"]
    medians = column_medians(scaled, by_median)
    fills = {}
    for c, m in methods.items():
        if m == "group_mean":
            fills[f"{c}__fill"] = I.group_mean_value(c, 0.0)
        elif m == "group_median":
            fills[f"{c}__fill"] = I.group_median_value(c, medians.get(c, 0.0))
        elif m in MODEL_METHODS:
            fills[f"{c}__fill"] = F.coalesce(F.col(f"{c}__pred"), F.lit(0.0))
        else:
            fills[f"{c}__fill"] = I.forward_backward_value(c, 0.0)
    return df.withColumns(fills).drop(*[f"{c}__pred" for c in model_targets])


def _imputed(spark: SparkSession, base_dir: str) -> DataFrame:
    def build():
        scaled, _, spec = scaled_panel(spark, base_dir)
        plan = inputs.imputation_plan(spark, base_dir)
        return impute_by_plan(scaled, spec.measures, plan)

    return materialized(spark, "imputed_panel", base_dir, build)


def imputation_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per panel cell: the filled z-value where the panel was missing, null elsewhere."""
    spec = inputs.panel_spec(spark, base_dir)
    df = _imputed(spark, base_dir)
    return df.select(*KEY, *[F.when(F.col(c).isNull(), F.col(f"{c}__fill")).alias(c) for c in spec.measures])


def model_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled, fully imputed panel with the weekend-eve flag and the mood history; rows
    without three earlier panel rows are dropped."""
    spec = inputs.panel_spec(spark, base_dir)
    df = _imputed(spark, base_dir)
    target = spec.target_column
    filled = df.select(*KEY, *[F.coalesce(F.col(c), F.col(f"{c}__fill")).alias(c) for c in spec.measures])
    flagged = filled.withColumn("is_friday_or_saturday", is_friday_or_saturday("date"))
    return H.history_mean(flagged, target, 3)


def _model_table(spark, base_dir):
    return materialized(spark, "model_table", base_dir, lambda: model_table(spark, base_dir))


def run_model_table(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the model table, the imputation record and the scaling statistics used."""
    _, stats, _ = scaled_panel(spark, base_dir)
    save_stats(S.stats_frame(spark, stats), os.path.join(out_dir, "scaling_stats"))
    write_table(imputation_record(spark, base_dir), os.path.join(out_dir, "imputation_record"))
    write_table(_model_table(spark, base_dir), os.path.join(out_dir, "model_table"))


def predictors(spark: SparkSession, base_dir: str) -> list[str]:
    """The 23 predictors of daily mood: other measures, the weekend-eve flag, the history."""
    spec = inputs.panel_spec(spark, base_dir)
    return [c for c in spec.measures if c != spec.target_column] + ["is_friday_or_saturday", f"{spec.target_column}_hist"]


# ---------------------------------------------------------------- labels and units


def _mood_stats(spark, base_dir):
    def build():
        row = sensor.panel_column_stats(spark, base_dir).filter(F.col("column") == "mood_avg").first()
        return row["mean"], row["std"]

    return remembered(spark, "mood_stats", base_dir, build)


def mood_class_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    m, s = _mood_stats(spark, base_dir)
    low, high = S.class_edges(m, s)
    return _model_table(spark, base_dir).select(
        "id", "date", "mood_avg", three_class("mood_avg").alias("mood_class"),
        F.lit(low).alias("low_edge"), F.lit(high).alias("high_edge"))


def restore_original_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """``z * std + mean`` with the scaling statistics the model table used, then
    ``exp(x) - 1`` on the logged totals."""
    scaled, stats, spec = scaled_panel(spark, base_dir)
    table = _model_table(spark, base_dir).select(*KEY, *spec.measures)
    return S.unstandardize(table, S.stats_frame(spark, stats), spec.log_columns)


def mood_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    labels = mood_class_labels(spark, base_dir)
    counts = labels.groupBy("mood_class").agg(F.count(F.lit(1)).alias("n_class"))
    # one row per class present
    totals = counts.agg(F.sum("n_class").alias("n"), F.count(F.lit(1)).alias("k")).first()
    return counts.withColumn("weight", F.lit(float(totals["n"])) / (F.lit(float(totals["k"])) * F.col("n_class")))


# ---------------------------------------------------------------- splits and folds


def ordered_split(df: DataFrame, order: list[str], test_fraction: float = 0.1,
                  validation_fraction: float = 0.2) -> DataFrame:
    """Position 1..n in ``order``; the last ``ceil(test_fraction n)`` rows are 'test', the
    last ``ceil(validation_fraction t)`` of the rest 'validation', others 'train'."""
    n = df.count()
    n_test = math.ceil(test_fraction * n)
    t = n - n_test
    n_val = math.ceil(validation_fraction * t)
    numbered = global_positions(df, [F.col(c).asc() for c in order], "position")
    return numbered.withColumn("split", F.when(F.col("position") > t, "test")
                               .when(F.col("position") > t - n_val, "validation").otherwise("train"))


def ordered_panel_split(spark: SparkSession, base_dir: str, order: tuple[str, ...] = ("id", "date"),
                        test_fraction: float = 0.1) -> DataFrame:
    table = _model_table(spark, base_dir).select(*KEY)
    return ordered_split(table, list(order), test_fraction).select("id", "date", "position", "split")


def random_split(df: DataFrame, key: list[str], test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Exactly ``ceil(test_fraction n)`` rows with the smallest seeded hash are 'test'."""
    n = df.count()
    u = df.withColumn("__u", seeded_uniform(seed, *key)).withColumn("__all", F.lit(1))
    flagged = smallest_per_group(u, ["__all"], "__u", key, {(1,): math.ceil(test_fraction * n)}, "__test")
    return flagged.select(*df.columns, F.when(F.col("__test"), "test").otherwise("train").alias("split"))


def random_panel_split(spark: SparkSession, base_dir: str, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    return random_split(_model_table(spark, base_dir).select(*KEY), KEY, test_fraction, seed)


def assign_folds(df: DataFrame, key: list[str], k: int = 5, seed: int = 42, stratum: str | None = None) -> DataFrame:
    """Fold = position in seeded hash order (within the stratum) modulo ``k``."""
    from quarry.operators.order import grouped_positions

    h = df.withColumn("__h", seeded_hash(seed, *key))
    if stratum:
        numbered = grouped_positions(h, [stratum], [F.col("__h"), *[F.col(c) for c in key]], "__pos")
    else:
        numbered = global_positions(h, [F.col("__h"), *[F.col(c) for c in key]], "__pos")
    return numbered.withColumn("fold", ((F.col("__pos") - 1) % k).cast("int")).drop("__h", "__pos")


def fold_assignment(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42, stratify: bool = False) -> DataFrame:
    if stratify:
        rows = mood_class_labels(spark, base_dir).select("id", "date", "mood_class")
        return assign_folds(rows, KEY, k, seed, "mood_class").select("id", "date", "fold")
    return assign_folds(_model_table(spark, base_dir).select(*KEY), KEY, k, seed).select("id", "date", "fold")


# ---------------------------------------------------------------- rule-based fills


def _fill_job(method: str):
    def job(spark: SparkSession, base_dir: str, column: str = "screen") -> DataFrame:
        return I.fill_column(sensor.daily_panel(spark, base_dir), column, method)

    return job


group_mean_fill = _fill_job("mean")
group_mean_fill.__doc__ = "Subject mean of the column, else the column mean, where the cell is missing."
group_median_fill = _fill_job("median")
group_median_fill.__doc__ = "Subject median of the column, else the column median, where the cell is missing."
forward_backward_fill = _fill_job("ffill")
forward_backward_fill.__doc__ = "Previous observed value, else the next, else the column mean."
time_interpolation_fill = _fill_job("time")
time_interpolation_fill.__doc__ = "Linear interpolation in elapsed days within the subject."


def mask_cells(spark: SparkSession, base_dir: str, p: float = 0.2, seed: int = 42) -> DataFrame:
    spec = inputs.panel_spec(spark, base_dir)
    return I.mask_cells(sensor.daily_panel(spark, base_dir), spec.measures, p, seed)


def imputer_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    spec = inputs.panel_spec(spark, base_dir)
    scaled = sensor.panel_standardize_observed(spark, base_dir)
    return I.compare_rule_imputers(scaled, spec.measures)


def best_imputer(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.best_method(imputer_comparison(spark, base_dir))
