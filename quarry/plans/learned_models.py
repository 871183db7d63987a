"""Learned imputers and sequence models on the scaled daily panel.

- ``forest_fill``: a forest trained where one column is observed predicts where it is not.
- ``masked_imputer_error``: hide a seeded fifth of the observed cells, train a mask-aware
  imputer on a training share of subject-days and score it on the hidden cells of the
  other rows only, against a subject-mean baseline scored the same way.
- ``sequence_mood_classifier`` / ``sequence_mood_regressor``: the three previous model-table
  rows of a subject (flattened, oldest first) and the subject index predict the current
  mood class or value. Tree ensembles stand in for recurrent networks; the regressor stops
  adding trees when the validation share stops improving.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.labels import three_class
from quarry.models import fit as M
from quarry.operators import history as H
from quarry.operators.metrics import classification_report, regression_metrics
from quarry.operators.order import seeded_uniform
from quarry.plans import inputs
from quarry.plans import panel_models as PM
from quarry.plans.reuse import materialized
from quarry.plans.search import stratified_split

KEY = ["id", "date"]


# ---------------------------------------------------------------- forest fill


def forest_fill(spark: SparkSession, base_dir: str, column: str = "mood_std", num_trees: int = 100) -> DataFrame:
    """``id, date, value, filled`` for one column of the scaled panel: observed cells keep
    their value, missing ones take the forest's prediction from the other measures (their
    nulls at the column mean). Nothing is fitted when no cell is missing."""
    scaled, _, spec = PM.scaled_panel(spark, base_dir)
    filled = PM.model_fill_columns(scaled, spec.measures, {column: "random_forest"}, num_trees=num_trees)
    return filled.select(*KEY, F.coalesce(F.col(column), F.col(f"{column}__pred")).alias("value"),
                         F.col(column).isNull().cast("int").alias("filled"))


# ---------------------------------------------------------------- masked imputer error


def masked_imputer_error(spark: SparkSession, base_dir: str, p: float = 0.2, train_share: float = 0.8,
                         seed: int = 42) -> DataFrame:
    """Per measure: hidden observed cells in held-out rows, the trained imputer's MAE and
    RMSE on them, and the RMSE of the subject-mean fill on the same cells.

    Hiding and the row split are seeded hashes of ``(id, date[, column])``, so they do not
    depend on partitioning. The imputer never reads a hidden cell or a held-out row's
    target while training.
    """
    scaled, _, spec = PM.scaled_panel(spark, base_dir)
    measures = spec.measures
    hide = {c: F.col(c).isNotNull() & (seeded_uniform(seed, "id", "date", F.lit(c)) < p) for c in measures}
    corrupted = scaled.select(
        *KEY, (seeded_uniform(seed + 1, "id", "date") < train_share).alias("__train"),
        *[F.when(hide[c], F.lit(None)).otherwise(F.col(c)).alias(c) for c in measures],
        *[F.col(c).alias(f"{c}__truth") for c in measures],
        *[hide[c].alias(f"{c}__hidden") for c in measures])
    corrupted = M.right_sized(corrupted)
    frozen = PM._frozen(corrupted, measures)
    jobs, plans = [], []
    for t in measures:
        others = [c for c in measures if c != t]
        feats = [f"{o}__f" for o in others] + [f"{o}__m" for o in others]
        train = PM._masked_training_rows(frozen.filter("__train"), t, others)
        jobs.append((M.boosted_regressor(t, num_trees=30, max_depth=4, step=0.2, seed=seed),
                     M.vectorize(train, feats, keep=[t])))
        plans.append((t, feats))
    models = M.fit_all(jobs, parallelism=22)
    held_out = frozen.filter(~F.col("__train"))
    parts = []
    for (t, feats), model in zip(plans, models):
        vec = M.vectorize(held_out.filter(F.col(f"{t}__hidden")), feats, out="__v", keep=["id", f"{t}__truth"])
        pred = model.setFeaturesCol("__v").transform(vec)
        parts.append(pred.select("id", F.lit(t).alias("column"), F.col(f"{t}__truth").alias("truth"),
                                 F.col("prediction").alias("fill")))
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    # the baseline: subject mean of the visible cells (hidden cells are null), else 0
    long = corrupted.select("id", "__train", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("x"), F.col(f"{c}__truth").alias("truth"),
                 F.col(f"{c}__hidden").alias("hidden")) for c in measures])).alias("c")
    ).select("id", "__train", "c.*")
    means = long.groupBy("id", "column").agg(F.avg("x").alias("subject_mean"))
    baseline = (long.filter(F.col("hidden") & ~F.col("__train")).join(means, ["id", "column"])
                .groupBy("column").agg(F.sqrt(F.avg((F.coalesce("subject_mean", F.lit(0.0)) - F.col("truth")) ** 2))
                                       .alias("baseline_rmse")))
    err = F.col("fill") - F.col("truth")
    model_scores = scored.groupBy("column").agg(F.count(F.lit(1)).alias("n_hidden"), F.avg(F.abs(err)).alias("mae"),
                                                F.sqrt(F.avg(err * err)).alias("rmse"))
    # one row per measure on each side
    return model_scores.join(baseline, "column", "left").select("column", "n_hidden", "mae", "rmse", "baseline_rmse")


# ---------------------------------------------------------------- sequence models


def _sequence_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-table sequences: the flattened three previous rows (the 21 measures other than
    mood), the subject index, the current mood z-value and its class, as one vector."""
    def build():
        spec = inputs.panel_spec(spark, base_dir)
        table = PM._model_table(spark, base_dir)
        feats = [c for c in spec.measures if c != spec.target_column]
        seqs = H.sequences(table, feats, spec.target_column, 3)
        index = H.entity_index(table, "id")
        # one row per subject on the right
        joined = seqs.join(index, "id")
        flat = F.concat(F.flatten("history"), F.array(F.col("subject_index").cast("double")))
        return joined.select(*KEY, F.col("label").alias("target"),
                             three_class("label").cast("double").alias("label"),
                             array_to_vector(flat).alias(M.FEATURES))

    return materialized(spark, "mood_sequence_rows", base_dir, build)


def _balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Adds ``weight`` = n / (classes x n_class)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__nc"))
    totals = counts.agg(F.sum("__nc").alias("n"), F.count(F.lit(1)).alias("k")).first()
    # one row per class
    return (df.join(F.broadcast(counts), label)
            .withColumn("weight", F.lit(float(totals["n"])) / (F.lit(float(totals["k"])) * F.col("__nc")))
            .drop("__nc"))


def _classifier_predictions(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    rows = _sequence_rows(spark, base_dir)
    split = stratified_split(rows.select(*KEY, "label"), "label", 0.1, seed, KEY)
    data = rows.join(split.select(*KEY, "split"), KEY)
    train = M.right_sized(_balanced_weights(data.filter(F.col("split") == "train"), "label"))
    est = RandomForestClassifier(labelCol="label", featuresCol=M.FEATURES, weightCol="weight",
                                 numTrees=200, maxDepth=8, seed=seed)
    model = est.fit(train)
    return model.transform(data.filter(F.col("split") == "test"))


def sequence_mood_classifier(spark: SparkSession, base_dir: str, report_path: str | None = None) -> DataFrame:
    """Per test sample: true class, predicted (most probable) class and the three class
    probabilities. ``report_path`` receives the per-class precision, recall and F1."""
    pred = _classifier_predictions(spark, base_dir)
    probs = vector_to_array("probability")
    out = pred.select(*KEY, F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"),
                      *[probs[i].alias(f"p{i}") for i in range(3)])
    if report_path:
        classification_report(out, "label", "prediction", [0, 1, 2]).write.mode("overwrite").parquet(report_path)
    return out


def sequence_classifier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification_report(sequence_mood_classifier(spark, base_dir), "label", "prediction", [0, 1, 2])


def sequence_mood_regressor(spark: SparkSession, base_dir: str, max_trees: int = 200) -> DataFrame:
    """Per test sample (last tenth in (id, date) order): the z-scaled label, the prediction
    and the prediction in original mood units. Boosting stops when the validation share
    (last fifth of the rest) no longer improves."""
    rows = _sequence_rows(spark, base_dir)
    data = PM.ordered_split(rows, KEY, 0.1, 0.2).withColumn("__val", F.col("split") == "validation")
    training = M.right_sized(data.filter(F.col("split") != "test"))
    est = M.boosted_regressor("target", num_trees=max_trees, validation_col="__val")
    model = est.fit(training)
    mean, std = PM._mood_stats(spark, base_dir)
    pred = model.transform(data.filter(F.col("split") == "test"))
    return pred.select(*KEY, F.col("target").alias("label"), "prediction",
                       (F.col("prediction") * F.lit(std) + F.lit(mean)).alias("prediction_original"))


def sequence_regressor_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test MAE, MSE and R squared of the sequence regressor."""
    return regression_metrics(sequence_mood_regressor(spark, base_dir), "label", "prediction").select(
        "n", "mae", "mse", "r2")
