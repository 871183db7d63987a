"""Both search tables from their CSV export files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.exports import read_export
from quarry.sources.schemas import IMPRESSIONS, SCORING_IMPRESSIONS
from quarry.sources.tables import write_table

SCHEMAS = {"impressions": IMPRESSIONS, "scoring_impressions": SCORING_IMPRESSIONS}


def exported_table(spark: SparkSession, name: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the table ``name`` and its broken lines. Columns go by the header's names;
    empty fields, ``NULL`` and NaN are null. Repeated lines stay."""
    schema = SCHEMAS[name]
    rows, broken = read_export(spark, path, schema, by_name=True, null_text="NULL", multi_line=False)
    numbers = {f.name: F.when(~F.isnan(f.name), F.col(f.name)) for f in schema if f.dataType.typeName() == "double"}
    return rows.withColumns(numbers), broken


def exported_searches(spark: SparkSession, paths: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Rows of both tables under one schema, and broken lines, each with the ``source`` table's
    name. ``paths`` gives the export folder of each table; columns that only the labelled searches
    have are null in the others."""
    parts = [[part.select(F.lit(name).alias("source"), "*") for part in exported_table(spark, name, paths[name])] for name in SCHEMAS]
    (rows, broken), (more_rows, more_broken) = parts
    return rows.unionByName(more_rows, allowMissingColumns=True), broken.unionByName(more_broken)


def run_search_csv_ingest(spark: SparkSession, paths: dict[str, str], out_dir: str) -> None:
    """Store the exports as the tables that all search jobs read from ``out_dir``, and their broken
    lines."""
    for name in SCHEMAS:
        rows, broken = exported_table(spark, name, paths[name])
        write_table(rows, os.path.join(out_dir, f"{name}.parquet"))
        write_table(broken, os.path.join(out_dir, f"{name}_broken"))
