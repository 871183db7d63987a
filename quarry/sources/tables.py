"""Reading and writing tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.sources.exports import FORMAT
from quarry.sources.schemas import SCHEMAS


BYTES_PER_BATCH = 256 << 20


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet", columns: list[str] | None = None,
               infer: bool = False) -> DataFrame:
    """Read a table with a declared schema (inference only when asked for).

    CSV files are read with a header row; ``columns`` keeps only the named columns so the
    scan reads nothing else.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt == "csv" and not infer:
        raise ValueError("CSV input needs a declared schema (or infer=True)")
    if fmt == "csv":
        df = reader.options(inferSchema=infer, multiLine=True, **FORMAT).csv(path)
    else:
        df = reader.format(fmt).load(path)
    if columns is not None:
        df = df.select(*columns)
    return df


def load(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the schema declared for ``name``."""
    return read_table(spark, os.path.join(base_dir, f"{name}.parquet"), SCHEMAS.get(name),
                      columns=columns)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a table; CSV output carries a header and no index column. An empty text
    comes back from CSV as null."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **FORMAT).csv(path)
    else:
        writer.format(fmt).save(path)


def save_stats(stats: DataFrame, path: str) -> None:
    """Store a small keyed statistics table (for example ``column, mean, std``)."""
    write_table(stats.coalesce(1), path)


def load_stats(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def save_model(model, path: str) -> None:
    """Persist a fitted MLlib model or pipeline so another job can apply it."""
    model.write().overwrite().save(path)


def load_model(path: str):
    """Load a model saved by :func:`save_model`, choosing the class recorded in its metadata."""
    import importlib
    import json

    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    meta = json.loads(spark.read.text(os.path.join(path, "metadata")).first()[0])
    module_name, _, class_name = meta["class"].replace("org.apache.spark.ml", "pyspark.ml").rpartition(".")
    module = importlib.import_module(module_name)
    return getattr(module, class_name).load(path)


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Files of a table as a stream with a declared schema.

    A micro-batch takes up to ``max_files_per_trigger`` files or, unless that is given, files of up
    to 256 MB together. So the number of batches goes by the amount of data, not by how many files
    hold it: each batch has a fixed cost of some seconds.

    A table is normally a folder that new files arrive in; a table stored as one local
    file is streamed from its folder with a filter on its name.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))
    return reader.load(path)
