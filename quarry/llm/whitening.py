"""Whitening of embeddings: projection on leading principal components, scaled to variance one.

Spark adds up the covariance of the distinct vectors from their distances to the mean. The
matrix has the size of a vector squared, whatever the number of rows, so the driver decomposes
it: Householder reflections make it tridiagonal, Sturm counts bisect its leading eigenvalues, and
inverse iteration finds their vectors, kept at right angles where eigenvalues lie close together.
The few components found are sent to all tasks, which project every row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import saved

#: Distances between eigenvalues, as a share of the largest, below which their vectors are
#: kept at right angles by force.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and side diagonal of the tridiagonal form of a symmetric matrix, and the unit
    vectors of the reflections that lead there."""
    a, mirrors = matrix.astype(float).copy(), []
    for i in range(len(a) - 2):
        mirror = np.zeros(len(a))
        mirror[i + 1 :] = a[i + 1 :, i]
        mirror[i + 1] += np.copysign(np.linalg.norm(mirror), mirror[i + 1])
        size = np.linalg.norm(mirror)
        if size > 0:
            mirror /= size
            half = a @ mirror
            half -= mirror * (mirror @ half)
            a -= 2 * (np.outer(mirror, half) + np.outer(half, mirror))
        mirrors.append(mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def count_below(diagonal: np.ndarray, side: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each point: the negative terms of its Sturm sequence."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(side).max(initial=0)) + 1e-300
    term, below = diagonal[0] - points, np.zeros(len(points), int)
    for i in range(len(diagonal)):
        if i:
            term = diagonal[i] - points - side[i - 1] ** 2 / term
        term = np.where(np.abs(term) < tiny, -tiny, term)
        below += term < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, largest first."""
    reach = np.abs(np.concatenate([[0], side])) + np.abs(np.concatenate([side, [0]]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - 1 - np.arange(count)  # this many eigenvalues are smaller
    for _ in range(120):
        middle = (low + high) / 2
        above = count_below(diagonal, side, middle) > wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, side: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve the tridiagonal system less ``shift`` by elimination with row exchanges."""
    n, out = len(diagonal), right.copy()
    main, upper, second = diagonal - shift, np.append(side, 0.0), np.zeros(n)
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(side).max(initial=0)) + 1e-300
    for i in range(n - 1):
        lower = side[i]
        if abs(lower) > abs(main[i]):
            main[i], upper[i], second[i], lower, main[i + 1], upper[i + 1] = lower, main[i + 1], upper[i + 1], main[i], upper[i], 0.0
            out[i], out[i + 1] = out[i + 1], out[i]
        elif abs(main[i]) < tiny:
            main[i] = tiny
        factor = lower / main[i]
        main[i + 1] -= factor * upper[i]
        upper[i + 1] -= factor * second[i]
        out[i + 1] -= factor * out[i]
    main[-1] = main[-1] if abs(main[-1]) > tiny else tiny
    for i in reversed(range(n)):
        rest = (upper[i] * out[i + 1] if i + 1 < n else 0.0) + (second[i] * out[i + 2] if i + 2 < n else 0.0)
        out[i] = (out[i] - rest) / main[i]
    return out / np.linalg.norm(out)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix and their unit vectors, one a row."""
    diagonal, side, mirrors = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, side, count)
    start, vectors = np.random.default_rng(1), np.zeros((count, len(matrix)))
    for i, value in enumerate(values):
        near = vectors[:i][np.abs(values[:i] - value) <= CLUSTER * np.abs(values).max()]
        vector = start.standard_normal(len(matrix))
        for _ in range(4):
            vector = solve_shifted(diagonal, side, value, vector)
            for _ in range(2 if len(near) else 0):
                vector -= near.T @ (near @ vector)
                vector /= np.linalg.norm(vector)
        vectors[i] = vector
    for mirror in reversed(mirrors):
        vectors -= 2 * np.outer(vectors @ mirror, mirror)
    return values, vectors


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column without nulls, all of one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, of_batch, size: int) -> np.ndarray:
    """The sum over all rows of the ``size`` numbers that ``of_batch`` gives for a matrix of rows."""

    def partial(batches):
        total = np.zeros(size)
        for batch in batches:
            total += of_batch(_matrix(batch.column(0))).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["at", "part"])

    out, sums = np.zeros(size), rows.mapInArrow(partial, "at bigint, part double").groupBy("at").agg(F.sum("part").alias("part")).toArrow()
    out[sums["at"].to_numpy()] = sums["part"].to_numpy()
    return out


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per row of ``vectors`` and component: the id, ``component`` (from 1, by falling variance),
    ``n`` (distinct vectors), ``deviation`` (the exact sum over dimensions of ``(n * x - S)**2``,
    with S the sums over distinct vectors), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error`` (how far the covariance of the whitened distinct vectors
    is from the identity).

    Entries count in whole steps of ``1 / steps``, rounded down, and the components are fitted on
    each distinct vector x once, so copies carry no weight. Rows whose vector is null, empty or
    holds a null or non-finite entry are left out, as are those whose length isn't the most common
    one (the longer one on a tie). Repeated and null ids are kept; other columns are ignored.
    Components without variance are left out, so a table with fewer than two distinct vectors
    gives no rows. A ``deviation`` beyond 64 bits is null.
    """
    kind = vectors.schema[id_column].dataType.simpleString()
    entries = F.transform(F.col(vector_column), lambda v: v.cast("double"))
    finite = F.forall(entries, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), entries.alias("x")).where(F.size(vector_column) > 0).where(F.coalesce(finite, F.lit(False)))
    rows = rows.withColumn("x", F.transform("x", lambda v: F.floor(v * steps).cast("bigint")))
    width = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    schema = f"id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if width is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    width = width["width"]
    rows = rows.where(F.size("x") == width)
    distinct = saved(rows.select("x").distinct())
    places = [F.sum(F.col("x")[i]).alias(str(i)) for i in range(width)]
    n, *sums = distinct.agg(F.count("*"), *places).first()
    mean = np.array([total / n for total in sums])

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _summed(distinct, products, width**2).reshape(width, width) / n
    total = float(np.trace(covariance))
    values, found = leading_components((covariance + covariance.T) / 2, min(components, width) if total else 0)
    real = values > total * width * np.finfo(float).eps
    values, found = values[real], found[real]
    scaled, k = (found / np.sqrt(values)[:, None]).T, len(values)
    identity_error = float(np.abs(_summed(distinct, lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled), k**2) / n - np.eye(k).ravel()).max()) if k else 0.0

    def deviations(x: np.ndarray) -> list[int | None]:
        far = max(int(np.abs(x).max(initial=0)) * n + max(map(abs, sums)), 1)
        if far**2 * width < 2**63:
            return ((x * n - np.array(sums)) ** 2).sum(1).tolist()
        exact = ((x.astype(object) * n - np.array(sums, object)) ** 2).sum(1)
        return [value if value < 2**63 else None for value in exact]

    def projected(batches):
        for batch in batches:
            x = _matrix(batch.column(1)) if batch.num_rows else np.zeros((0, width))
            if not len(x) or not k:
                continue
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)),
                 pa.array(deviations(x), pa.int64()).take(pa.array(each)), pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(values / total, len(x))),
                 pa.array(np.full(len(each), identity_error))], names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(projected, schema).withColumnRenamed("id", id_column)
