"""A ``foreachBatch`` sink that keeps a result table partitioned by one key (a calendar
date) exactly equal to the batch job over everything received so far.

Each micro-batch is written to a row log partitioned by ``(batch_id, key)``; then only the
key values the batch touched are recomputed from the log (a semi join whose keys prune the
folders to read) and their partitions of the result are overwritten. Both writes use dynamic
partition overwrite, so a micro-batch replayed after a failure or restart rewrites the same
partitions with the same rows: nothing is counted twice, and late rows simply re-open the
partition they belong to however late they come. Repeated rows are removed when a key is
recomputed, so copies arriving in different batches also count once.

Many small batches leave many small folders. ``fold`` writes the log anew with one folder per key
value and then records the new log as the current one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch_id"
FOLDED = -1  # stands in for the batch of folded rows


def _stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


class PartitionRecomputeSink:
    """``prepare(batch) -> rows`` turns a raw micro-batch into log rows carrying ``key``;
    ``recompute(log rows) -> result`` is the batch job restricted to some key values and
    must return rows carrying ``key``. ``source`` is the schema of a raw micro-batch. Log rows
    equal in ``key`` and the ``same`` columns are copies. ``side`` optionally maps a raw
    micro-batch to rows kept per batch in ``<state>/side`` (for example a quarantine of unusable
    input)."""

    def __init__(self, state_dir: str, key: str, prepare: Callable[[DataFrame], DataFrame],
                 recompute: Callable[[DataFrame], DataFrame],
                 source: StructType, same: list[str], side: Callable[[DataFrame], DataFrame] | None = None):
        self.state_dir = state_dir
        self.key = key
        self.prepare = prepare
        self.recompute = recompute
        self.source = source
        self.same = same
        self.side = side

    @property
    def folds_path(self) -> str:
        return os.path.join(self.state_dir, "folds")

    def log_path(self, spark: SparkSession) -> str:
        """The current log: that of the latest fold, or ``log`` before the first."""
        folds = _stored(spark, self.folds_path, "number int, folder string")
        latest = folds.agg(F.max_by("folder", "number")).first()[0] if folds else None
        return os.path.join(self.state_dir, latest or "log")

    @property
    def result_path(self) -> str:
        return os.path.join(self.state_dir, "result")

    @property
    def side_path(self) -> str:
        return os.path.join(self.state_dir, "side")

    @property
    def checkpoint_path(self) -> str:
        return os.path.join(self.state_dir, "checkpoint")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # the batch itself is not kept: reading its files again for the side rows costs less than
        # storing all of its columns
        rows = self.prepare(batch).withColumn(BATCH, F.lit(batch_id)).persist()
        try:
            if self.side is not None:
                _overwrite_partitions(self.side(batch).withColumn(BATCH, F.lit(batch_id)), self.side_path, [BATCH])
            if rows.isEmpty():
                return
            log_path = self.log_path(batch.sparkSession)
            _overwrite_partitions(rows, log_path, [BATCH, self.key])
            touched = rows.select(self.key).distinct()
            log = batch.sparkSession.read.parquet(log_path).join(touched, self.key, "left_semi")
            result = self.recompute(log.drop(BATCH))
            # without this, every task writes a file for every key value
            _overwrite_partitions(result.hint("rebalance", self.key), self.result_path, [self.key])
        finally:
            rows.unpersist()

    def result(self, spark) -> DataFrame:
        """The maintained table (empty until the first batch with rows commits)."""
        stored = _stored(spark, self.result_path)
        return self.recompute(self.prepare(spark.createDataFrame([], self.source))) if stored is None else stored

    def fold(self, spark: SparkSession) -> None:
        """Give each key value one folder in the log, with copies once. Does nothing where that is
        already so.

        Run it while the stream is stopped. The folded log counts only once it is written whole, so
        a fold that stops early changes nothing, and the stream goes on from the log it finds. The
        log it replaces stays on disk until its owner removes it.
        """
        log = _stored(spark, self.log_path(spark))
        if log is None or log.select(BATCH, self.key).distinct().groupBy(self.key).count().where("count > 1").isEmpty():
            return
        folder = f"log-{uuid.uuid4().hex}"
        rows = log.dropDuplicates([self.key, *self.same]).withColumn(BATCH, F.lit(FOLDED))
        # rebalancing keeps a quiet date in one file and splits a busy one
        rows.hint("rebalance", self.key).write.partitionBy(BATCH, self.key).parquet(os.path.join(self.state_dir, folder))
        folds = _stored(spark, self.folds_path, "number int, folder string")
        spark.createDataFrame([(folds.count() + 1 if folds else 1, folder)], "number int, folder string").coalesce(1).write.mode("append").parquet(self.folds_path)

    def log_sizes(self, spark: SparkSession) -> DataFrame:
        """Distinct ``rows`` and number of ``folders`` of each key value in the log."""
        log = _stored(spark, self.log_path(spark))
        if log is None:
            log = self.prepare(spark.createDataFrame([], self.source)).withColumn(BATCH, F.lit(0))
        return log.groupBy(self.key).agg(F.count_distinct(F.struct(*self.same)).alias("rows"),
                                         F.count_distinct(BATCH).cast("int").alias("folders"))
