"""How many of the top-ranked predictors of daily mood are worth keeping.

For linear regression, one pass over the model table gives all fits of all feature counts and
folds. Forests are fitted one by one.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import least_squares as LS
from quarry.operators.metrics import regression_metrics
from quarry.plans import mood_models as MM
from quarry.plans import panel_models as PM
from quarry.sources.tables import write_table

FOLDS = 5
TEST = -1
LINEAR = "k int, feature string, train_mse double, validation_mse double, is_best int, test_mse double"


def _parts(table: DataFrame) -> DataFrame:
    """``table`` with ``fold``: the last tenth in (id, date) order is TEST, the rest is dealt to
    FOLDS seeded folds of equal size."""
    split = PM.ordered_split(table, MM.KEY, 0.1, 0.0)
    folds = PM.assign_folds(split.where("split <> 'test'").drop("split", "position"), MM.KEY, FOLDS, 42)
    return folds.unionByName(split.where("split = 'test'").drop("split", "position").withColumn("fold", F.lit(TEST)))


def _mean(values: list[float | None]) -> float | None:
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def linear_sweep(parts: DataFrame, features: list[str], target: str) -> tuple[list[tuple], np.ndarray]:
    """A row per feature count, in the columns of LINEAR, and the coefficients (intercept first) of
    the best count, refitted on all training rows. ``parts`` names the rows' ``fold``."""
    stored = LS.triangular_factors(parts, [*features, target], "fold").collect()  # one small matrix per fold
    factors = {r["fold"]: np.array(r["factor"]).reshape(-1, len(features) + 2) for r in stored}
    training = {fold: factor for fold, factor in factors.items() if fold != TEST}
    if not training:
        return [], np.zeros(len(features) + 1)
    every = LS.fit(list(training.values()), range(1, len(features) + 1))
    order = sorted(range(1, len(features) + 1), key=lambda i: (-abs(every[i]), features[i - 1]))

    def errors(k: int) -> tuple[float | None, float | None]:
        fitted, held_out = [], []
        for fold, own in training.items():
            rest = [factor for other, factor in training.items() if other != fold]
            if rest:
                model = LS.fit(rest, order[:k])
                fitted.append(LS.mean_squared_error(rest, model))
                held_out.append(LS.mean_squared_error([own], model))
        return _mean(fitted), _mean(held_out)

    scores = [errors(k) for k in range(1, len(features) + 1)]
    best = min(range(len(scores)), key=lambda i: (scores[i][1] is None, scores[i][1] or 0.0, i))
    model = LS.fit(list(training.values()), order[: best + 1])
    test = LS.mean_squared_error([factors[TEST]], model) if TEST in factors else None
    return [(i + 1, features[order[i] - 1], *scores[i], int(i == best), test if i == best else None) for i in range(len(scores))], model


def mood_regression_sweep(spark: SparkSession, base_dir: str, report_path: str | None = None) -> DataFrame:
    """Errors of linear regression on the 1, 2, ... strongest predictors, over five folds, with the
    best count marked and tested on the last tenth of the rows.

    ``report_path`` receives the test MAE, MSE, RMSE and R squared of the refitted model."""
    features = PM.predictors(spark, base_dir)
    parts = _parts(PM._model_table(spark, base_dir).select(*MM.KEY, *features, MM.TARGET))
    rows, model = linear_sweep(parts, features, MM.TARGET)
    if report_path:
        prediction = F.lit(float(model[0]))
        for name, weight in zip(features, model[1:], strict=True):
            prediction += F.coalesce(F.col(name).cast("double"), F.lit(0.0)) * float(weight)
        tested = parts.where(F.col("fold") == TEST).withColumn("prediction", prediction)
        write_table(regression_metrics(tested, MM.TARGET, "prediction"), report_path)
    return spark.createDataFrame(rows, LINEAR)


def mood_class_sweep(spark: SparkSession, base_dir: str, report_path: str | None = None, num_trees: int = 100) -> DataFrame:
    """Macro F1 of forests that tell low, middle and high mood apart by the 1, 2, ... most important
    predictors, over five stratified folds, with the best count marked and tested on a tenth of
    each class. ``report_path`` receives the test precision, recall and F1 of each class."""
    def forest(column: str) -> RandomForestClassifier:
        return RandomForestClassifier(labelCol="label", featuresCol=column, numTrees=num_trees, maxDepth=5, seed=42)

    return MM.class_sweep(spark, base_dir, forest, report_path)


def run_feature_counts(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Store both sweeps and the test reports of their refitted models."""
    for name, job in (("mood_regression_sweep", mood_regression_sweep), ("mood_class_sweep", mood_class_sweep)):
        write_table(job(spark, base_dir, os.path.join(out_dir, f"{name}_test_report")), os.path.join(out_dir, name))
