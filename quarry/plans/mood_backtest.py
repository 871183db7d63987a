"""Next-day mood forecasts replayed week by week, with models that know only the weeks before.

One pass over the panel reduces each week's cases to a small matrix. From these follow, week after
week, a ridge regression on everything earlier and its errors in the weeks since, which choose the
strength of the penalty.
"""

from __future__ import annotations

import datetime
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import least_squares as LS
from quarry.plans import inputs, sensor
from quarry.session import checkpoint_dir
from quarry.sources.tables import write_table

DAYS = 3
#: From strong to weak: until a week has shown which is best, forecasts stay near the mean.
PENALTIES = (10_000.0, 1_000.0, 100.0, 10.0, 1.0)
#: A subject's own level counts as much as the common model after this many cases.
SUBJECT_WEIGHT = 5.0
CASES = "id string, date date, week date, mood_avg double, prediction double, last_mood double, mean_mood double"


def forecast_cases(panel: DataFrame, measures: list[str], target: str) -> DataFrame:
    """A row for each panel row with DAYS earlier ones of its subject: its week's Monday, its mood,
    the last and the mean mood before, and ``x``, the earlier values of ``measures``. A missing
    value is 0 there, next to a flag that says so."""
    past = Window.partitionBy("id").orderBy("date")
    day = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in measures], *[F.col(c).isNull().cast("double") for c in measures])
    return panel.select("id", "date", F.date_trunc("week", "date").cast("date").alias("week"), F.col(target).alias("mood_avg"),
                        F.lag(target).over(past).alias("last_mood"), F.avg(target).over(past.rowsBetween(-DAYS, -1)).alias("mean_mood"),
                        F.flatten(F.array(*[F.lag(day, k).over(past) for k in range(1, DAYS + 1)])).alias("x"),
                        F.row_number().over(past).alias("n")).where(F.col("n") > DAYS).drop("n")


def weekly_models(factors: dict[datetime.date, np.ndarray]) -> dict[datetime.date, np.ndarray]:
    """For each week but the first the coefficients fitted on all weeks before it, under the penalty
    whose models did best in those weeks."""
    models, known, errors = {}, None, np.zeros(len(PENALTIES))
    for week in sorted(factors):
        own = factors[week]
        if known is not None:
            fits = LS.ridge_fits(known, PENALTIES)
            models[week] = fits[int(np.argmin(errors))]
            errors += [float(np.sum((own @ np.append(fit, -1)) ** 2)) for fit in fits]
        known = own if known is None else LS.reduced([known, own])
    return models


def backtest(panel: DataFrame, measures: list[str], target: str) -> DataFrame:
    """Each case with the forecast by its week's model and the subject's own level, which is the
    shrunken mean of what that model misses in the subject's cases of earlier weeks."""
    checkpoint_dir(panel.sparkSession)
    cases = forecast_cases(panel, measures, target).checkpoint()  # read for the fits and for the forecasts
    width = 2 * DAYS * len(measures)
    stored = LS.triangular_factors(cases, [*[F.get("x", F.lit(i)) for i in range(width)], "mood_avg"], "week").collect()  # one matrix a week
    models = weekly_models({r["week"]: np.array(r["factor"]).reshape(-1, width + 2) for r in stored})

    def forecast(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("date", ignore_index=True)
        x, mood = np.column_stack([np.ones(len(own)), np.stack(own["x"].to_list())]), own["mood_avg"].to_numpy()
        prediction = np.full(len(own), np.nan)
        for week, rows in own.groupby("week").indices.items():
            if week in models:
                earlier = slice(0, rows.min())
                missed = mood[earlier] - x[earlier] @ models[week]
                prediction[rows] = x[rows] @ models[week] + missed.sum() / (len(missed) + SUBJECT_WEIGHT)
        own["prediction"] = pd.Series(prediction).astype(object).where(~np.isnan(prediction), None)
        return own[["id", "date", "week", "mood_avg", "prediction", "last_mood", "mean_mood"]]

    return cases.groupBy("id").applyInPandas(forecast, CASES)  # a subject has one row a day


def mood_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    spec = inputs.panel_spec(spark, base_dir)
    return backtest(sensor.daily_panel(spark, base_dir), [c for c in spec.measures if c != spec.target_column], spec.target_column)


def weekly_errors(cases: DataFrame) -> DataFrame:
    """Per week the mean absolute error of the model and of both rules, on the cases with a forecast."""
    errors = [F.avg(F.abs(F.col("mood_avg") - F.col(c))).alias(f"{c}_mae") for c in ("prediction", "last_mood", "mean_mood")]
    return cases.where(F.col("prediction").isNotNull()).groupBy("week").agg(F.count("*").alias("n"), *errors)


def run_mood_backtest(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Store the forecasts and their errors per week."""
    path = os.path.join(out_dir, "mood_forecast_backtest")
    write_table(mood_forecast_backtest(spark, base_dir), path)
    write_table(weekly_errors(spark.read.parquet(path)), os.path.join(out_dir, "mood_forecast_errors"))
