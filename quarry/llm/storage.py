"""Intermediate results kept in the folder that all machines share."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from quarry.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed now and read back from the shared checkpoint folder: work
    that is used twice runs once, and a lost executor doesn't repeat it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, path: str) -> DataFrame:
    """The same rows, written to ``path`` and read back, for results that are deleted once they
    are no longer needed."""
    df.write.option("compression", "none").parquet(path)
    return df.sparkSession.read.parquet(path)


def delete_written(spark: SparkSession, path: str) -> None:
    """Deletes a folder that :func:`written` made in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def release(spark: SparkSession) -> None:
    """Lets Spark delete the shuffles that nothing refers to any more. It does so only when the
    driver collects garbage, which a loop over large tables can't wait for."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
