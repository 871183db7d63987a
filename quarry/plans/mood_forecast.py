"""Forecasts of tomorrow's mood by a stored sequence model."""

from __future__ import annotations

import uuid

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.labels import three_class
from quarry.models import fit as M
from quarry.operators.history import entity_index
from quarry.plans import inputs
from quarry.plans import panel_models as PM
from quarry.plans.learned_models import KEY, _sequence_rows
from quarry.session import scratch_path
from quarry.sources.tables import load_model, save_model

DAYS = 3


def save_sequence_model(spark: SparkSession, base_dir: str, model_path: str, max_trees: int = 200) -> None:
    """Fit the sequence regressor on all samples and store it. Boosting stops when the last fifth
    no longer improves."""
    rows = PM.ordered_split(_sequence_rows(spark, base_dir), KEY, 0.0, 0.2).withColumn("__val", F.col("split") == "validation")
    save_model(M.boosted_regressor("target", num_trees=max_trees, validation_col="__val").fit(M.right_sized(rows)), model_path)


def forecast_from_model(spark: SparkSession, base_dir: str, model_path: str) -> DataFrame:
    """Apply a stored model to the three latest model-table rows of each subject: the mood of the
    day after, in scaled and in original units, and its class. Subjects with fewer rows are absent."""
    table, spec = PM._model_table(spark, base_dir), inputs.panel_spec(spark, base_dir)
    features = F.array(*[F.col(c).cast("double") for c in spec.measures if c != spec.target_column])
    age = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("date")))
    latest = (table.select(*KEY, features.alias("x")).withColumn("age", age).where(F.col("age") <= DAYS)
              .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("date", "x"))).alias("days")).where(F.size("days") == DAYS))
    rows = latest.join(entity_index(table, "id"), "id").select(
        "id", F.element_at("days", -1)["date"].alias("last_date"),
        array_to_vector(F.concat(F.flatten("days.x"), F.array(F.col("subject_index").cast("double")))).alias(M.FEATURES))
    mean, std = PM._mood_stats(spark, base_dir)
    return load_model(model_path).transform(rows).select(
        "id", "last_date", F.date_add("last_date", 1).alias("forecast_date"), "prediction",
        (F.col("prediction") * std + mean).alias("prediction_original"), three_class("prediction").alias("mood_class"))


def next_day_mood_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a model of all samples, then forecast from the stored model."""
    path = scratch_path(spark, f"mood-sequence-model-{uuid.uuid4().hex}")
    save_sequence_model(spark, base_dir, path)
    return forecast_from_model(spark, base_dir, path)
