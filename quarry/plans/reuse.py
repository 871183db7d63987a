"""Reuse of expensive intermediate tables within one application.

A table such as the imputed model table feeds many jobs. It is written once to the shared
checkpoint folder (``spark.checkpoint.dir``) and read back, which also cuts its lineage:
a lost executor re-reads the files instead of refitting the imputation models.

Results are kept for the input they were made from: once a file in the input folder is added,
removed or rewritten, the next call builds anew. A job with further arguments puts them in the
name.
"""

from __future__ import annotations

import hashlib
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path

_TABLES: dict = {}
_LOCK = threading.Lock()


def _input_state(spark: SparkSession, base_dir: str) -> tuple:
    """Changes with the path, size or time of any file under ``base_dir``; reads no contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base_dir)
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def materialized(spark: SparkSession, name: str, base_dir: str, build) -> DataFrame:
    """The table ``name`` built from ``base_dir`` by ``build()``, written once per
    application and state of its input, and read back afterwards."""
    key = (spark.sparkContext.applicationId, name, base_dir, _input_state(spark, base_dir))
    with _LOCK:
        path = _TABLES.get(key)
    if path is None:
        digest = hashlib.sha1(base_dir.encode()).hexdigest()[:10]
        path = scratch_path(spark, f"{name}-{digest}-{uuid.uuid4().hex[:8]}")
        build().write.mode("overwrite").parquet(path)
        with _LOCK:
            _TABLES[key] = path
    return spark.read.parquet(path)


def remembered(spark: SparkSession, name: str, base_dir: str, build):
    """A small driver-side value (for example fitted statistics) computed once per
    application and state of its input."""
    key = (spark.sparkContext.applicationId, "value:" + name, base_dir, _input_state(spark, base_dir))
    with _LOCK:
        if key in _TABLES:
            return _TABLES[key]
    value = build()
    with _LOCK:
        _TABLES[key] = value
    return value
