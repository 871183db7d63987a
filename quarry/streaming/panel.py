"""The daily panel maintained from a stream of sensor readings.

Readings are parsed as they arrive; unparseable ones go to a per-batch quarantine. Parsed
readings are logged by calendar date, and every date a batch touches is rolled up again
from all its logged readings with the same operator as the batch panel, so the streamed
table always equals the batch panel over the readings received so far.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import panel as P
from quarry.plans import inputs
from quarry.session import scratch_path
from quarry.sources.schemas import SENSOR_READINGS
from quarry.sources.tables import stream_table
from quarry.streaming.recompute import PartitionRecomputeSink

LOG_COLUMNS = ["row_no", "id", "time", "date", "variable", "value"]


def panel_sink(state_dir: str, spec: P.PanelSpec) -> PartitionRecomputeSink:
    def recompute(log: DataFrame) -> DataFrame:
        return P.daily_panel(log, spec)

    return PartitionRecomputeSink(
        state_dir, "date",
        prepare=lambda batch: P.parse_readings(batch).select(*LOG_COLUMNS).where(F.col("variable").isin(spec.names)),
        recompute=recompute, source=SENSOR_READINGS, same=["id", "time", "variable", "value"],
        side=P.quarantine_readings)


def start_panel_stream(readings: DataFrame, spec: P.PanelSpec, state_dir: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start maintaining the panel in ``<state_dir>/result`` from a streaming frame of raw
    readings (columns of ``sensor_readings``). Progress is saved in
    ``<state_dir>/checkpoint``; starting again with the same folder resumes after the last
    committed batch."""
    sink = panel_sink(state_dir, spec)
    writer = readings.writeStream.foreachBatch(sink).option("checkpointLocation", sink.checkpoint_path)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_readings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw readings files under ``path`` as a stream with the declared schema."""
    return stream_table(spark, path, SENSOR_READINGS, max_files_per_trigger)


def panel_table(spark: SparkSession, state_dir: str, spec: P.PanelSpec) -> DataFrame:
    """The maintained panel with the batch panel's columns and column order."""
    sink = panel_sink(state_dir, spec)
    return sink.result(spark).select("id", F.col("date").cast("date").alias("date"), *spec.measures)


def quarantine_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(state_dir, "side"))


def streaming_daily_panel(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume ``sensor_readings`` under ``base_dir`` as a stream until nothing is left,
    then return the maintained panel. A given ``state_dir`` resumes an earlier run."""
    spec = inputs.panel_spec(spark, base_dir)
    state_dir = state_dir or scratch_path(spark, f"streaming-daily-panel-{uuid.uuid4().hex[:8]}")
    stream = read_readings_stream(spark, os.path.join(base_dir, "sensor_readings.parquet"), max_files_per_trigger)
    start_panel_stream(stream, spec, state_dir).awaitTermination()
    return panel_table(spark, state_dir, spec)
