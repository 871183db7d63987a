import datetime

import pytest
from pyspark.sql import functions as F

from quarry.plans import mood_forecast, panel_models


def test_forecast_comes_from_the_stored_model(spark, sf0001, tmp_path, monkeypatch):
    path = str(tmp_path / "model")
    mood_forecast.save_sequence_model(spark, sf0001, path, max_trees=5)
    monkeypatch.setattr(mood_forecast.M, "boosted_regressor", None)  # nothing is fitted from here on
    out = mood_forecast.forecast_from_model(spark, sf0001, path).collect()
    table = panel_models._model_table(spark, sf0001).groupBy("id").agg(F.count("*").alias("n"), F.max("date").alias("last")).where("n >= 3")
    assert {row.id: row.last_date for row in out} == {row.id: row["last"] for row in table.collect()}
    mean, std = panel_models._mood_stats(spark, sf0001)
    for row in out:
        assert row.forecast_date == row.last_date + datetime.timedelta(1)
        assert row.prediction_original == pytest.approx(row.prediction * std + mean)
        assert row.mood_class == (row.prediction > -0.5) + (row.prediction > 0.5)
