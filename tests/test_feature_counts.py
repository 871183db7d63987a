"""Feature-count sweeps: the one-pass fits against NumPy's least squares on the same rows."""

import numpy as np
import pytest

from quarry.operators import least_squares as LS
from quarry.plans import feature_counts as FC
from quarry.plans import panel_models as PM


def test_fits_from_factors(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(300, 3))
    rows = [(i % 3, float(a), 7.0, float(b), float(2 * a - b), float(c), float(a + 3 * b + 0.1 * c)) for i, (a, b, c) in enumerate(x)]
    df = spark.createDataFrame([*rows, (None, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0)], "g int, a double, same double, b double, mix double, c double, y double").repartition(5)
    factors = {r.g: np.array(r.factor).reshape(-1, 7) for r in LS.triangular_factors(df, ["a", "same", "b", "mix", "c", "y"], "g").collect()}
    assert set(factors) == {0, 1, 2}
    every = LS.fit(list(factors.values()), [1, 2, 3, 4, 5])
    assert every == pytest.approx([0, 1, 0, 3, 0, 0.1], abs=1e-9)  # constant and mixed columns get 0
    assert every[2] == every[4] == 0
    part = LS.fit([factors[0], factors[2]], [5, 1])
    use = np.array([r for r in rows if r[0] != 1])
    want, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(use)), use[:, 5], use[:, 1]]), use[:, 6], rcond=None)
    assert part[[0, 5, 1]] == pytest.approx(want)
    held_out = np.array([r for r in rows if r[0] == 1])
    error = held_out[:, 6] - want[0] - want[1] * held_out[:, 5] - want[2] * held_out[:, 1]
    assert LS.mean_squared_error([factors[1]], part) == pytest.approx(np.mean(error**2))


def test_regression_sweep_equals_separate_fits(spark, sf001, tmp_path):
    rows = FC.mood_regression_sweep(spark, sf001, str(tmp_path / "report")).collect()
    features = PM.predictors(spark, sf001)
    assert [r.k for r in rows] == list(range(1, 24)) and sorted(r.feature for r in rows) == sorted(features)
    assert all(b.train_mse <= a.train_mse + 1e-9 for a, b in zip(rows, rows[1:]))
    best = min(rows, key=lambda r: (r.validation_mse, r.k))
    assert [r.k for r in rows if r.is_best] == [best.k] == [r.k for r in rows if r.test_mse is not None]

    table = FC._parts(PM._model_table(spark, sf001)).orderBy("id", "date").toPandas()
    names, fold, y = [r.feature for r in rows], table["fold"].to_numpy(), table["mood_avg"].to_numpy()
    sizes = np.unique(fold[fold >= 0], return_counts=True)[1]
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 1
    assert (fold[-int(np.ceil(0.1 * len(fold))):] == FC.TEST).all() and (fold == FC.TEST).sum() == np.ceil(0.1 * len(fold))

    def error(k, train, scored):
        x = np.column_stack([np.ones(len(table)), table[names[:k]].to_numpy(float)])
        model, *_ = np.linalg.lstsq(x[train], y[train], rcond=None)
        return np.mean((y[scored] - x[scored] @ model) ** 2)

    for k in (1, 6):
        assert rows[k - 1].validation_mse == pytest.approx(np.mean([error(k, (fold != f) & (fold >= 0), fold == f) for f in range(5)]))
    assert best.test_mse == pytest.approx(error(best.k, fold >= 0, fold == FC.TEST))
    assert spark.read.parquet(str(tmp_path / "report")).first()["mse"] == pytest.approx(best.test_mse)
