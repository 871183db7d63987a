"""The sensor log from its CSV export files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import panel as P
from quarry.plans import inputs
from quarry.sources.exports import read_export
from quarry.sources.schemas import SENSOR_READINGS
from quarry.sources.tables import write_table


def exported_readings(spark: SparkSession, export_dir: str) -> tuple[DataFrame, DataFrame]:
    """Raw readings of all export files, and their broken lines."""
    return read_export(spark, export_dir, SENSOR_READINGS, keep_empty=("id", "variable"))


def panel_from_export(spark: SparkSession, export_dir: str, base_dir: str) -> DataFrame:
    """The daily panel of exported readings; ``base_dir`` holds ``variable_domains``."""
    return P.daily_panel(P.parse_readings(exported_readings(spark, export_dir)[0]), inputs.panel_spec(spark, base_dir))


def run_sensor_csv_ingest(spark: SparkSession, export_dir: str, out_dir: str) -> None:
    """Store the readings as ``sensor_readings.parquet``, which all jobs read, and the broken lines."""
    rows, broken = exported_readings(spark, export_dir)
    write_table(rows, os.path.join(out_dir, "sensor_readings.parquet"))
    write_table(broken, os.path.join(out_dir, "sensor_readings_broken"))
