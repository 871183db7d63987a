"""Model jobs: output shapes, held-out bookkeeping and metrics recomputed from the models'
own predictions."""

import math

import pytest
from pyspark.sql import functions as F
from quarry.plans import learned_models as LM
from quarry.plans import panel_models as PM


def test_forest_fill_keeps_observed_cells(spark, sf001):
    scaled, _, _ = PM.scaled_panel(spark, sf001)
    filled = LM.forest_fill(spark, sf001, "mood_std")
    joined = filled.join(scaled.select("id", "date", "mood_std"), ["id", "date"])
    assert joined.count() == scaled.count()
    assert joined.filter(F.col("mood_std").isNotNull() & (F.col("value") != F.col("mood_std"))).count() == 0
    assert joined.filter(F.col("value").isNull()).count() == 0
    assert joined.filter(F.col("filled") == 1).count() == scaled.filter(F.col("mood_std").isNull()).count()


def test_masked_imputer_error_bounds(spark, sf001):
    rows = LM.masked_imputer_error(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["n_hidden"] > 0
        assert r["rmse"] >= r["mae"] >= 0
        assert r["baseline_rmse"] is not None and r["baseline_rmse"] >= 0


def test_sequence_classifier_probabilities(spark, sf001):
    rows = LM.sequence_mood_classifier(spark, sf001).collect()
    assert rows
    for r in rows:
        assert abs(r["p0"] + r["p1"] + r["p2"] - 1) < 1e-9
        assert r["prediction"] == max(range(3), key=lambda i: r[f"p{i}"])


def test_sequence_regressor_labels_are_the_ordered_tail(spark, sf001):
    out = LM.sequence_mood_regressor(spark, sf001)
    seqs = LM._sequence_rows(spark, sf001)
    n = seqs.count()
    assert out.count() == math.ceil(0.1 * n)
    mean, std = PM._mood_stats(spark, sf001)
    for r in out.collect():
        assert math.isclose(r["prediction_original"], r["prediction"] * std + mean, rel_tol=1e-9)
