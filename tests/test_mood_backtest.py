"""Replayed forecasts: what they may know, and how well they do where mood follows the panel."""

import datetime

import numpy as np
import pytest

from quarry.operators import least_squares as LS
from quarry.plans import mood_backtest as MB


def test_ridge_fits():
    draw = np.random.default_rng(1)
    x, y = draw.normal(5, 2, (50, 3)), draw.normal(size=50)
    x[:, 1] = 4.0
    factor = LS.reduced([np.column_stack([np.ones(50), x, y])])
    strong, plain = LS.ridge_fits(factor, [1e12, 0.5])
    assert strong == pytest.approx([y.mean(), 0, 0, 0], abs=1e-6)
    z = (x[:, [0, 2]] - x[:, [0, 2]].mean(0)) / x[:, [0, 2]].std(0)
    want = np.linalg.solve(z.T @ z + 0.5 * np.eye(2), z.T @ (y - y.mean())) / x[:, [0, 2]].std(0)
    assert plain[[1, 3]] == pytest.approx(want) and plain[2] == 0


def test_backtest(spark):
    """Mood made up to follow yesterday's screen time and the subject."""
    draw, start = np.random.default_rng(2), datetime.date(2025, 1, 1)
    screen = draw.normal(size=(6, 70))
    rows = [(f"s{i}", start + datetime.timedelta(d), float(6 + 0.3 * i + screen[i, d - 1] + 0.1 * draw.normal()),
             None if d % 11 == 0 else float(screen[i, d]), None) for i in range(6) for d in range(70) if (i + d) % 13]
    schema = "id string, date date, mood double, screen double, calls double"
    got = {(r.id, r.date): r for r in MB.backtest(spark.createDataFrame(rows, schema), ["screen", "calls"], "mood").collect()}
    assert len(got) == len(rows) - 6 * 3
    first = min(r.week for r in got.values())
    errors = []
    for (name, date), r in got.items():
        past = sorted((d, mood) for i, d, mood, *_ in rows if i == name and d < date)
        assert r.week == date - datetime.timedelta(date.weekday())
        assert r.last_mood == past[-1][1] and r.mean_mood == pytest.approx(np.mean([mood for _, mood in past[-3:]]))
        assert (r.prediction is None) == (r.week == first)
        if r.prediction is not None:
            errors.append((abs(r.mood_avg - r.prediction), abs(r.mood_avg - np.mean([mood for _, d, mood, *_ in rows if d < date]))))
    model, mean = np.mean(errors, 0)
    assert model < 0.6 * mean
    # What happens from a day on doesn't change the forecasts up to that day.
    cut = datetime.date(2025, 2, 12)
    changed = [(i, d, mood if d < cut else 1.0, s if d < cut else 9.0, c) for i, d, mood, s, c in rows]
    for r in MB.backtest(spark.createDataFrame(changed, schema), ["screen", "calls"], "mood").collect():
        if r.date <= cut:
            assert r.prediction == pytest.approx(got[r.id, r.date].prediction)


def test_every_case_of_the_panel(spark, sf0001, tmp_path):
    MB.run_mood_backtest(spark, sf0001, str(tmp_path))
    cases = spark.read.parquet(str(tmp_path / "mood_forecast_backtest"))
    panel = MB.sensor.daily_panel(spark, sf0001).groupBy("id").count().collect()
    assert cases.count() == sum(max(r["count"] - 3, 0) for r in panel)
    report = spark.read.parquet(str(tmp_path / "mood_forecast_errors"))
    assert report.agg({"n": "sum"}).first()[0] == cases.where("prediction is not null").count()
