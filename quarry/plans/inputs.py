"""Loading the input tables of the two studies from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.panel import PanelSpec, parse_readings, spec_from_domains
from quarry.sources.tables import load


def sensor_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "sensor_readings")


def parsed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_readings(sensor_readings(spark, base_dir))


def panel_spec(spark: SparkSession, base_dir: str) -> PanelSpec:
    return spec_from_domains(load(spark, base_dir, "variable_domains"))


def imputation_plan(spark: SparkSession, base_dir: str) -> dict[str, str]:
    """``panel column -> method`` with panel names (dots as underscores)."""
    column = F.replace("panel_column", F.lit("."), F.lit("_"))
    plan = load(spark, base_dir, "imputation_plan").select(column.alias("column"), "method")
    return dict(plan.where(F.col("column").isin(panel_spec(spark, base_dir).measures)).collect())


def impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "impressions")


def scoring_impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "scoring_impressions")
