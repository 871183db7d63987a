"""MLlib estimators used by the studies, with their settings in one place.

Fits run on a cached DataFrame; several independent fits are submitted from driver threads
so their (small) jobs overlap on the cluster.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassifier, LogisticRegression, OneVsRest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

FEATURES = "features"
# MLlib rejects unlimited depth; this is its largest accepted depth.
MAX_TREE_DEPTH = 30
ROWS_PER_PART = 100_000


def vectorize(df: DataFrame, features: list[str], out: str = FEATURES, keep: list[str] = ()) -> DataFrame:
    """Assemble ``features`` (which must be non-null) into one vector column."""
    assembled = VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(df)
    return assembled.select(*keep, out) if keep else assembled


def forest(target: str, num_trees: int = 100, max_depth: int = 10, seed: int = 42,
           subset: str = "onethird", bootstrap: bool = True, min_instances: int = 1) -> RandomForestRegressor:
    """A forest that keeps the node of each row with the data. Otherwise every pass sends all trees
    grown so far to the tasks, which takes most of the time once trees are deep."""
    return RandomForestRegressor(labelCol=target, featuresCol=FEATURES, numTrees=num_trees, maxDepth=max_depth,
                                 seed=seed, featureSubsetStrategy=subset, bootstrap=bootstrap,
                                 minInstancesPerNode=min_instances, cacheNodeIds=True)


def randomized_forest(target: str, num_trees: int = 100, max_depth: int = 10, seed: int = 42) -> RandomForestRegressor:
    """A second, differently randomised ensemble: no bootstrap, sqrt-sized feature subsets."""
    return forest(target, num_trees, max_depth, seed + 1, subset="sqrt", bootstrap=False)


def lasso(target: str, alpha: float = 0.01) -> LinearRegression:
    """L1 least squares with penalty ``alpha`` on unstandardised inputs."""
    return LinearRegression(labelCol=target, featuresCol=FEATURES, elasticNetParam=1.0, regParam=alpha,
                            standardization=False, maxIter=200)


def boosted_regressor(target: str, num_trees: int = 100, max_depth: int = 3, step: float = 0.1,
                      seed: int = 42, validation_col: str | None = None, tol: float = 0.01) -> GBTRegressor:
    extra = {"validationIndicatorCol": validation_col, "validationTol": tol} if validation_col else {}
    return GBTRegressor(labelCol=target, featuresCol=FEATURES, maxIter=num_trees, maxDepth=max_depth,
                        stepSize=step, seed=seed, **extra)


def boosted_multiclass(target: str, num_trees: int = 100, max_depth: int = 3, step: float = 0.1,
                       seed: int = 42, weight_col: str | None = None) -> OneVsRest:
    """Three-class boosting as one binary boosted model per class (``GBTClassifier`` is
    binary only)."""
    base = GBTClassifier(maxIter=num_trees, maxDepth=max_depth, stepSize=step, seed=seed)
    ovr = OneVsRest(classifier=base, labelCol=target, featuresCol=FEATURES, parallelism=3)
    if weight_col:
        ovr = ovr.setWeightCol(weight_col)
    return ovr


def boosted_binary(target: str, num_trees: int = 50, max_depth: int = 5, step: float = 0.1,
                   seed: int = 42) -> GBTClassifier:
    return GBTClassifier(labelCol=target, featuresCol=FEATURES, maxIter=num_trees, maxDepth=max_depth,
                         stepSize=step, seed=seed)


def sparse_logistic(target: str, c: float, n: int) -> LogisticRegression:
    """L1 logistic regression matching an inverse strength ``C`` on ``n`` rows
    (``regParam = 1 / (C n)``)."""
    return LogisticRegression(labelCol=target, featuresCol=FEATURES, elasticNetParam=1.0,
                              regParam=1.0 / (c * n), standardization=False, maxIter=300)


def fit_all(jobs: list, parallelism: int = 8) -> list:
    """Run ``(estimator, frame)`` fits concurrently; results keep the input order."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
        return list(pool.map(lambda job: job[0].fit(job[1]), jobs))


def importances(model, features: list[str]) -> list[tuple[str, float]]:
    """Feature importances of a tree model, or absolute coefficients of a linear one."""
    if hasattr(model, "featureImportances"):
        vec = model.featureImportances.toArray()
    elif hasattr(model, "models"):  # one-vs-rest: mean over the per-class models
        arrays = [m.featureImportances.toArray() for m in model.models]
        vec = [sum(a[i] for a in arrays) / len(arrays) for i in range(len(features))]
    else:
        vec = [abs(x) for x in model.coefficients.toArray()]
    return [(f, float(v)) for f, v in zip(features, vec)]


def predict(model, df: DataFrame, out: str = "prediction") -> DataFrame:
    pred = model.transform(df)
    return pred.withColumnRenamed("prediction", out) if out != "prediction" else pred


def probability_column(pred: DataFrame, index: int = 1, out: str = "p") -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return pred.withColumn(out, vector_to_array(F.col("probability"))[index])


def fit_partitions(spark: SparkSession, rows: int) -> int:
    """How many parts a table of ``rows`` is fitted in: the session's ``spark.quarry.fitPartitions``
    if it is set, else one for every 100,000 rows and at least 4."""
    return int(spark.conf.get("spark.quarry.fitPartitions", None) or max(4, -(-rows // ROWS_PER_PART)))


def right_sized(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` in ``partitions`` parts, ``fit_partitions`` of its rows unless given, cached for
    repeated fits.

    Rows are dealt by a hash of their plain columns and sorted, so a seeded fit sees the same parts
    however the input was laid out. Fits run hundreds of small jobs: a small table is best held in
    few parts, and a large one in so many that each stays small.
    """
    partitions = partitions or fit_partitions(df.sparkSession, df.count())
    plain = [f.name for f in df.schema.fields if isinstance(f.dataType, AtomicType)]
    return df.repartition(partitions, *plain).sortWithinPartitions(*plain).cache()
