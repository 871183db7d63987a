"""Tasks hold a bounded number of rows, however well the rows compress."""

from pyspark.sql import functions as F

from quarry.operators import panel as P
from quarry.operators import parts
from quarry.operators import search as SE


def test_parts_follow_the_number_of_rows(spark):
    assert parts.dealt(spark.range(200_001), "id").rdd.getNumPartitions() == 5
    assert parts.dealt(spark.range(0), "id").count() == 0


def test_searches_are_dealt_by_their_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_PART", 10)
    shown = spark.range(200).select((F.col("id") % 40).alias("srch_id"), F.col("id").alias("prop_id"))
    rows = SE.distinct_impressions(shown.union(shown))
    assert rows.rdd.getNumPartitions() == 40
    assert rows.count() == 200


def test_readings_are_dealt_by_their_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_PART", 10)
    spec = P.PanelSpec((P.VariableSpec("mood", 1.0, 10.0, P.MEAN_STD, False, "mood"),))
    readings = spark.range(300).select(
        F.concat(F.lit("s"), F.col("id") % 30).alias("id"), F.lit("2014-03-01").cast("date").alias("date"),
        F.timestamp_seconds(F.lit(1393632000) + F.col("id")).alias("time"), F.lit("mood").alias("variable"), F.lit(5.0).alias("value"))
    rows = P.declared_readings(readings.union(readings), spec)
    assert rows.rdd.getNumPartitions() == 60
    assert rows.count() == 300
