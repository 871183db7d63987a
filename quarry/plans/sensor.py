"""Sensor study jobs: raw readings -> profiles, the daily panel and panel analyses.

Every job takes ``(spark, base_dir)`` and returns a DataFrame; ``base_dir`` holds
``sensor_readings.parquet`` and ``variable_domains.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.calendar import is_weekend
from quarry.functions.labels import three_class
from quarry.functions.parse import parse_number
from quarry.operators import history as H
from quarry.operators import panel as P
from quarry.operators import profile as PR
from quarry.operators import quantiles as QU
from quarry.operators import scale as S
from quarry.operators import stats as ST
from quarry.operators.metrics import classification_report, regression_metrics
from quarry.plans import inputs
from quarry.sources.tables import save_stats, write_table

# ---------------------------------------------------------------- ingest and panel


def readings_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed readings: one row per input row whose value is a plain decimal number."""
    return inputs.parsed_readings(spark, base_dir)


def run_readings_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write the parsed readings and the quarantine of unparseable ones; return the counts."""
    raw = inputs.sensor_readings(spark, base_dir)
    counts = raw.agg(F.count(F.lit(1)).alias("input"),
                     F.count_if(parse_number("value").isNotNull()).alias("kept")).first()
    write_table(P.parse_readings(raw), os.path.join(out_dir, "readings"))
    write_table(P.quarantine_readings(raw), os.path.join(out_dir, "readings_quarantine"))
    report = {"input": counts["input"], "kept": counts["kept"],
              "quarantined": counts["input"] - counts["kept"]}
    return report


def _rollup(spark, base_dir):
    spec = inputs.panel_spec(spark, base_dir)
    return P.daily_rollup(inputs.parsed_readings(spark, base_dir), spec), spec


def panel_before_log(spark: SparkSession, base_dir: str) -> DataFrame:
    spec = inputs.panel_spec(spark, base_dir)
    return P.daily_panel(inputs.parsed_readings(spark, base_dir), spec, log=False)


def daily_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """One capped, log-transformed row per subject and day with a mood reading."""
    spec = inputs.panel_spec(spark, base_dir)
    return P.daily_panel(inputs.parsed_readings(spark, base_dir), spec)


def panel_column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample std of every panel measure before the log transform."""
    spec = inputs.panel_spec(spark, base_dir)
    return P.column_stats(panel_before_log(spark, base_dir), spec.measures)


def panel_drop_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subject-days before and after dropping days without a mood reading."""
    rollup, spec = _rollup(spark, base_dir)
    return P.drop_audit(rollup, spec.target_column)


def run_daily_panel(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write the panel, its pre-log column statistics and the quarantine; report the drop
    audit. The roll-up is computed once and reused for all three outputs."""
    spec = inputs.panel_spec(spark, base_dir)
    raw = inputs.sensor_readings(spark, base_dir)
    write_table(P.quarantine_readings(raw), os.path.join(out_dir, "readings_quarantine"))
    rollup_path = os.path.join(out_dir, "_rollup")
    write_table(P.daily_rollup(P.parse_readings(raw), spec), rollup_path)
    rollup = spark.read.parquet(rollup_path)
    audit = P.drop_audit(rollup, spec.target_column).first().asDict()
    unlogged = rollup.filter(F.col(spec.target_column).isNotNull()).select("id", "date", *spec.measures)
    save_stats(P.column_stats(unlogged, spec.measures), os.path.join(out_dir, "panel_column_stats"))
    write_table(P.log_transform(unlogged, spec.log_columns), os.path.join(out_dir, "daily_panel"))
    return audit


# ---------------------------------------------------------------- profiles of the raw log


def readings_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = inputs.sensor_readings(spark, base_dir)
    return PR.overview(raw, {"n_subjects": "id", "n_variables": "variable"}, "time")


def variable_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct variable texts as written, flagged when declared in variable_domains."""
    spec = inputs.panel_spec(spark, base_dir)
    raw = inputs.sensor_readings(spark, base_dir)
    return (raw.select("variable").distinct()
            .select("variable", F.coalesce(F.col("variable").isin(spec.names), F.lit(False)).alias("known")))


def readings_missing_by_variable(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = inputs.sensor_readings(spark, base_dir)
    return (raw.groupBy("variable")
            .agg(F.count_if(parse_number("value").isNull()).alias("n_missing"),
                 F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_missing") > 0)
            .withColumn("missing_pct", F.lit(100.0) * F.col("n_missing") / F.col("n_rows")))


def variable_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = inputs.parsed_readings(spark, base_dir)
    moments = readings.groupBy("variable").agg(
        F.count("value").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    medians = QU.quantiles_of_ranked(QU.ranked_values(readings, ["variable"], "value"), ["variable"], "value", [0.5])
    return QU.same_keys(moments, medians, ["variable"]).select(
        "variable", "n", "min", "max", "mean", F.col("quantiles")[0].alias("median"), "std")


def daily_mood_entry_counts(spark: SparkSession, base_dir: str, variable: str = "mood") -> DataFrame:
    raw = inputs.sensor_readings(spark, base_dir)
    return (raw.filter(F.col("variable") == variable)
            .groupBy("id", F.to_date("time").alias("date"))
            .agg(F.count(F.lit(1)).alias("mood_entry_count")))


def repeat_contact_days(spark: SparkSession, base_dir: str, min_count: int = 2,
                        variables: tuple[str, ...] = ("call", "sms")) -> DataFrame:
    raw = inputs.sensor_readings(spark, base_dir)
    return (raw.filter(F.col("variable").isin(*variables))
            .groupBy("variable", "id", F.to_date("time").alias("date"))
            .agg(F.count(F.lit(1)).alias("n_events"))
            .filter(F.col("n_events") >= min_count))


def subject_activity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = inputs.sensor_readings(spark, base_dir)
    d = PR.size_distribution(raw, ["id"])
    return d.select(F.col("groups").alias("n_subjects"), F.col("mean").alias("mean_rows"),
                    F.col("min").alias("min_rows"), F.col("max").alias("max_rows"),
                    F.col("std").alias("std_rows"), F.col("singles").alias("single_row_subjects"))


def hourly_reading_counts(spark: SparkSession, base_dir: str, variable: str = "mood") -> DataFrame:
    raw = inputs.sensor_readings(spark, base_dir)
    return (raw.filter(F.col("variable") == variable)
            .groupBy(F.hour("time").alias("hour")).agg(F.count(F.lit(1)).alias("n_readings")))


def daily_variable_means(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = inputs.parsed_readings(spark, base_dir)
    return readings.groupBy("id", "date", "variable").agg(
        F.avg("value").alias("mean_value"), F.count("value").alias("n_values"))


def busiest_subject_day(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = inputs.sensor_readings(spark, base_dir)
    counts = raw.groupBy("id", F.to_date("time").alias("date")).agg(F.count(F.lit(1)).alias("n_readings"))
    return counts.orderBy(F.col("n_readings").desc(), "id", "date").limit(1)


def reading_iqr_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper fence per declared variable from the quartiles of its in-range readings."""
    spec = inputs.panel_spec(spark, base_dir)
    readings = inputs.parsed_readings(spark, base_dir)
    lower = F.create_map(*[x for v in spec.variables for x in (F.lit(v.variable), F.lit(v.lower))])
    upper = F.create_map(*[x for v in spec.variables for x in (F.lit(v.variable), F.lit(v.upper))])
    in_range = readings.filter(F.col("variable").isin(spec.names)).filter(
        F.col("value").between(F.element_at(lower, F.col("variable")), F.element_at(upper, F.col("variable"))))
    return ST.iqr_fences(in_range, "variable", "value")


# ---------------------------------------------------------------- panel analyses


def panel_summary_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, min, max, mean and median (2 decimals, half to even) with descriptions."""
    spec = inputs.panel_spec(spark, base_dir)
    panel = panel_before_log(spark, base_dir)
    aggs = []
    for i, c in enumerate(spec.measures):
        aggs += [F.count(c).alias(f"{i}_n"), F.min(c).alias(f"{i}_min"), F.max(c).alias(f"{i}_max"),
                 F.avg(c).alias(f"{i}_mean")]
    long = (PR.stack_rows(panel.agg(*aggs), spec.measures, ["n", "min", "max", "mean"])
            .join(QU.column_quantiles(panel, spec.measures, [0.5]), "column", "left")
            .withColumn("median", F.col("quantiles")[0]))
    desc = F.create_map(*[x for v in spec.variables for c in v.columns
                          for x in (F.lit(c), F.lit(v.description))])
    return long.select("column", "n", *[F.bround(k, 2).alias(k) for k in ("min", "max", "mean", "median")],
                       F.element_at(desc, F.col("column")).alias("description"))


def panel_histogram(spark: SparkSession, base_dir: str, column: str = "mood_avg", bins: int = 30) -> DataFrame:
    panel = daily_panel(spark, base_dir)
    return ST.histogram(panel.select(column).filter(F.col(column).isNotNull()), column, bins)


def variable_distributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each declared variable is distributed, over single readings (``level`` reading) and
    over the daily means of each subject (``subject_day``)."""
    names = inputs.panel_spec(spark, base_dir).names
    readings = inputs.parsed_readings(spark, base_dir)
    days = readings.groupBy("id", "date", "variable").agg(F.avg("value").alias("value"))
    levels = [ST.grouped_distributions(rows, "variable", names, "value").select(F.lit(level).alias("level"), "*")
              for level, rows in (("reading", readings), ("subject_day", days))]
    return levels[0].unionByName(levels[1])


def mood_normal_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = daily_panel(spark, base_dir).select("mood_avg").filter(F.col("mood_avg").isNotNull())
    return ST.normal_fit(panel, "mood_avg", points=100, bins=30)


def mood_density(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = daily_panel(spark, base_dir).select("mood_avg").filter(F.col("mood_avg").isNotNull())
    return ST.kernel_density(panel, "mood_avg", points=200)


def panel_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    spec = inputs.panel_spec(spark, base_dir)
    return ST.correlations(daily_panel(spark, base_dir), spec.measures)


def daily_mood_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean mood per date over subjects, weekend flag, and the mean of the daily means."""
    panel = daily_panel(spark, base_dir)
    per_date = (panel.groupBy("date")
                .agg(F.avg("mood_avg").alias("mean_mood"), F.count(F.lit(1)).alias("n_subjects"))
                .withColumn("is_weekend", is_weekend("date")))
    # one row per calendar date: a bounded table, so the overall mean is a window over it
    return per_date.withColumn("overall_mean", F.avg("mean_mood").over(Window.partitionBy(F.lit(1))))


def extreme_mood_days(spark: SparkSession, base_dir: str) -> DataFrame:
    trend = daily_mood_trend(spark, base_dir)
    best = trend.agg(F.min_by(F.struct("date", "mean_mood"),
                              F.struct((-F.col("mean_mood")).alias("k"), F.col("date"))).alias("x"))
    worst = trend.agg(F.min_by(F.struct("date", "mean_mood"),
                               F.struct(F.col("mean_mood").alias("k"), F.col("date"))).alias("x"))
    return (best.select(F.lit("highest").alias("kind"), "x.date", "x.mean_mood")
            .unionByName(worst.select(F.lit("lowest").alias("kind"), "x.date", "x.mean_mood")))


def weekend_mood_contrast(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = daily_panel(spark, base_dir)
    return (panel.groupBy(is_weekend("date").alias("is_weekend"))
            .agg(F.avg("mood_avg").alias("mean_mood"), F.count(F.lit(1)).alias("n_rows")))


def panel_standardize_observed(spark: SparkSession, base_dir: str) -> DataFrame:
    spec = inputs.panel_spec(spark, base_dir)
    scaled, _ = S.standardize(daily_panel(spark, base_dir), spec.measures, S.OBSERVED)
    return scaled


def panel_standardize_mean_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    spec = inputs.panel_spec(spark, base_dir)
    scaled, _ = S.standardize(daily_panel(spark, base_dir), spec.measures, S.MEAN_FILLED)
    return scaled


# ---------------------------------------------------------------- history and sequences


def mood_history_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = daily_panel(spark, base_dir).select("id", "date", "mood_avg")
    return H.history_mean(panel, "mood_avg", 3)


def history_baseline_error(spark: SparkSession, base_dir: str) -> DataFrame:
    hist = mood_history_feature(spark, base_dir)
    return regression_metrics(hist, "mood_avg", "mood_avg_hist").select("n", "mae", "mse", "rmse", "r2")


def mood_class_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class report of 'tomorrow is like the last three days' against the actual class,
    edges at the mood mean -/+ half a std of the pre-log panel statistics."""
    stats = {r["column"]: r for r in panel_column_stats(spark, base_dir).filter(F.col("column") == "mood_avg").collect()}
    low, high = S.class_edges(stats["mood_avg"]["mean"], stats["mood_avg"]["std"])
    hist = mood_history_feature(spark, base_dir)
    labelled = hist.select(three_class("mood_avg", low, high).alias("y"),
                           three_class("mood_avg_hist", low, high).alias("p"))
    return classification_report(labelled, "y", "p", [0, 1, 2])


def subject_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.entity_index(inputs.sensor_readings(spark, base_dir), "id")


def mood_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    spec = inputs.panel_spec(spark, base_dir)
    panel = daily_panel(spark, base_dir)
    feats = [c for c in spec.measures if c != spec.target_column]
    seqs = H.sequences(panel, feats, spec.target_column, 3)
    index = H.entity_index(panel, "id")
    # one row per subject on the right
    return seqs.join(index, "id").select("id", "date", "subject_index", "history", "label")
