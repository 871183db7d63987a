"""Scores of rule imputers on a small panel with known errors."""

import datetime as dt

import pytest

from quarry.operators.impute import best_method, compare_rule_imputers


def test_scores_and_ties_of_rule_imputers(spark):
    # The first 8 days train, the last 2 test: nothing follows them, so "time" repeats the
    # last value as "ffill" does.
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 12.0, 13.0, 15.0]
    start = dt.date(2014, 3, 1)
    panel = spark.createDataFrame([("a", start + dt.timedelta(i), x) for i, x in enumerate(values)], "id string, date date, mood double")
    scores = compare_rule_imputers(panel.repartition(5), ["mood"], min_observed=10)
    got = {row.method: (row.mae, row.rmse, row.n_test) for row in scores.collect()}
    assert got["ffill"] == got["time"] == pytest.approx((2.0, 5**0.5, 2))
    assert got["mean"] == pytest.approx((9.0, 82**0.5, 2))
    assert got["median"] == pytest.approx((9.5, 91.25**0.5, 2))
    assert [row.method for row in best_method(scores).collect()] == ["time"]
