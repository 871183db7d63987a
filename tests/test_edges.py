"""Cases at the edges of jobs: missing groups, exact counts, unexpected files, empty streams."""

import os
import types

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators.scale import unstandardize
from quarry.plans import panel_models, search
from quarry.session import checkpoint_dir
from quarry.sources.schemas import SENSOR_READINGS
from quarry.streaming import panel as panel_stream


def test_every_stored_column_is_restored(spark):
    stats = spark.createDataFrame([(f"other{i}", 1.0, 1.0) for i in range(2000)] + [("a", 10.0, 2.0), ("b", 5.0, 3.0)], "column string, mean double, std double")
    row = unstandardize(spark.createDataFrame([(1.0, -1.0)], "a double, b double"), stats).first()
    assert (row.a, row.b) == (12.0, 2.0)


def test_subject_without_values_gets_the_column_median(spark):
    rows = [("s1", 1, 1.0), ("s1", 2, 2.0), ("s1", 3, 9.0), ("s2", 1, None)]
    panel = spark.createDataFrame(rows, "id string, day int, x double").withColumn("date", F.date_add(F.lit("2025-01-01").cast("date"), "day"))
    filled = panel_models.impute_by_plan(panel.drop("day"), ["x"], {"x": "group_median"})
    assert {row.x__fill for row in filled.where("id = 's2'").collect()} == {2.0}


def test_distinct_counts_are_exact(spark, sf001):
    got = {row[0]: tuple(row)[1:] for row in search.destination_distinct_counts(spark, sf001).collect()}
    rows = [spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).select("srch_destination_id", "prop_id", "srch_id", "visitor_location_country_id").toPandas()
            for name in ("impressions", "scoring_impressions")]
    groups = pd.concat(rows).groupby("srch_destination_id")
    expected = groups.agg(n=("prop_id", "size"), a=("prop_id", "nunique"), b=("srch_id", "nunique"), c=("visitor_location_country_id", "nunique"))
    assert got == {i: tuple(map(int, row)) for i, row in zip(expected.index, expected.values, strict=True)}


def test_scoring_file_with_a_label_is_refused(spark, sf001, tmp_path):
    scoring = spark.read.parquet(os.path.join(sf001, "scoring_impressions.parquet")).limit(5)
    scoring.withColumn("booking_bool", F.lit(1)).drop("price_usd").write.parquet(str(tmp_path / "scoring_impressions.parquet"))
    with pytest.raises(ValueError, match="schema differs"):
        search.scoring_impressions_ingest(spark, str(tmp_path))


def test_empty_stream_gives_an_empty_panel(spark, sf001, tmp_path):
    for name in ("variable_domains",):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame([], SENSOR_READINGS).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    got = panel_stream.streaming_daily_panel(spark, str(tmp_path), str(tmp_path / "state"))
    assert got.columns[:2] == ["id", "date"] and got.count() == 0


def test_cluster_needs_a_shared_checkpoint_folder():
    session = types.SimpleNamespace(conf=types.SimpleNamespace(get=lambda key, default: default), sparkContext=types.SimpleNamespace(master="spark://host:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(session)
