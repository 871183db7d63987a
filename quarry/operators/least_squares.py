"""Least squares over tables of any size, in one pass over the rows.

Each task reduces the rows of a group to the triangular factor of their matrix ``[1, x, y]``.
Factors of several tasks, stacked, reduce to one in the same way. A factor keeps all lengths and
angles between the columns, so fits of any of the columns, on any of the groups, and their errors
follow from a few small matrices. Unlike sums of products, factors lose no precision to squaring.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A column adds nothing if less than this share of its length is new.
DEPENDENT = 1e-10
_MERGES = 64


def reduced(parts: Sequence[np.ndarray]) -> np.ndarray:
    """One factor for all rows that ``parts`` stand for."""
    return np.linalg.qr(np.vstack(parts), "r")


def triangular_factors(df: DataFrame, columns: Sequence[str | Column], group: str) -> DataFrame:
    """``group, factor``: for each value of ``group`` the factor of ``[1, *columns]``, row by row.

    A null or NaN in ``columns`` counts as 0. The target goes last. A task keeps one factor for
    each group it meets, so groups should be few, such as folds or weeks.
    """
    width = len(columns) + 1
    kind = df.schema[group].dataType.simpleString()
    cells = [F.coalesce(F.nanvl((F.col(c) if isinstance(c, str) else c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in columns]
    rows = df.select(F.col(group).alias("group"), F.array(F.lit(1.0), *cells).alias("row"))

    def frame(held: dict, part: int) -> pd.DataFrame:
        return pd.DataFrame({"group": list(held), "part": part, "factor": [factor.ravel() for factor in held.values()]})

    def reduce_rows(batches):
        held = {}
        for batch in batches:
            for name, own in batch.groupby("group")["row"]:
                held[name] = reduced([*([held[name]] if name in held else []), np.stack(own.to_list())])
        if held:
            yield frame(held, TaskContext.get().partitionId() % _MERGES)

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        return frame({parts["group"].iloc[0]: reduced([own.reshape(-1, width) for own in parts["factor"]])}, 0)

    schema = f"group {kind}, part int, factor array<double>"
    factors = rows.where(F.col("group").isNotNull()).mapInPandas(reduce_rows, schema)
    for keys in (["group", "part"], ["group"]):  # in two steps, so that no task gets the factors of all others
        factors = factors.groupBy(*keys).applyInPandas(merge, schema)
    return factors.select(F.col("group").alias(group), "factor")


def fit(factors: Sequence[np.ndarray], chosen: Sequence[int]) -> np.ndarray:
    """Coefficients of ``[1, *columns]`` for the last column, fitted with an intercept and the
    ``chosen`` columns (numbered from 1) on all groups of ``factors``.

    A column that is constant or a linear combination of those chosen before it gets 0, like all
    columns not chosen.
    """
    table = reduced(factors)
    used, basis = [], np.zeros((len(table), 0))
    for i in (0, *chosen):
        left = table[:, i]
        for _ in range(2):  # once more removes what rounding left
            left = left - basis @ (basis.T @ left)
        length = np.linalg.norm(left)
        if length > DEPENDENT * np.linalg.norm(table[:, i]):
            used.append(i)
            basis = np.column_stack([basis, left / length])
    out = np.zeros(table.shape[1] - 1)
    out[used] = np.linalg.lstsq(table[:, used], table[:, -1], rcond=None)[0]
    return out


def mean_squared_error(factors: Sequence[np.ndarray], coefficients: np.ndarray) -> float | None:
    """Of the rows that ``factors`` stand for; None without rows."""
    rows = sum(float(np.sum(factor[:, 0] ** 2)) for factor in factors)
    return sum(float(np.sum((factor @ np.append(coefficients, -1)) ** 2)) for factor in factors) / rows if rows else None


def ridge_fits(factor: np.ndarray, penalties: Sequence[float]) -> list[np.ndarray]:
    """Coefficients of ``[1, *columns]`` under each penalty. Columns count as scaled to variance one,
    a penalty as that many rows; the intercept goes free and constant columns get 0."""
    rows, means, centred = factor[0, 0] ** 2, factor[0, 1:] / factor[0, 0], factor[1:, 1:]
    scale = np.linalg.norm(centred[:, :-1], axis=0) / np.sqrt(rows)
    varies = scale > DEPENDENT * (np.abs(means[:-1]) + scale)
    scale = np.where(varies, scale, 1)
    left, sizes, right = np.linalg.svd(np.where(varies, centred[:, :-1], 0) / scale, full_matrices=False)
    out = []
    for penalty in penalties:
        weights = right.T @ (sizes / (sizes**2 + penalty) * (left.T @ centred[:, -1])) / scale
        out.append(np.concatenate([[means[-1] - means[:-1] @ weights], weights]))
    return out
