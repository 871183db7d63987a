"""Daily click and booking rates maintained from a stream of search impressions.

Arriving impressions are logged by search date (only the key, the date and the two labels
are kept). Each date a batch touches is recomputed over its distinct logged impressions,
so repeated rows never count twice, even when the copies arrive in different batches.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import search as SE
from quarry.session import scratch_path
from quarry.sources.schemas import SCHEMAS
from quarry.sources.tables import stream_table
from quarry.streaming.recompute import PartitionRecomputeSink

LOG_COLUMNS = ["srch_id", "prop_id", "search_date", "click_bool", "booking_bool"]


def _prepare(batch: DataFrame) -> DataFrame:
    return batch.select("srch_id", "prop_id", F.to_date("date_time").alias("search_date"),
                        "click_bool", "booking_bool")


def _recompute(log: DataFrame) -> DataFrame:
    distinct = log.withColumn("search_date", F.col("search_date").cast("date")).dropDuplicates(SE.KEY)
    return (SE.label_rates(distinct, ["search_date"])
            .select("search_date", F.col("n").alias("impressions"), "click_rate", "booking_rate"))


def rates_sink(state_dir: str) -> PartitionRecomputeSink:
    return PartitionRecomputeSink(state_dir, "search_date", prepare=_prepare, recompute=_recompute, source=SCHEMAS["impressions"],
                                  same=["srch_id", "prop_id", "click_bool", "booking_bool"])


def start_rates_stream(impressions: DataFrame, state_dir: str, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start maintaining daily rates in ``<state_dir>/result``; progress is saved in
    ``<state_dir>/checkpoint`` so a restart resumes after the last committed batch."""
    sink = rates_sink(state_dir)
    writer = impressions.writeStream.foreachBatch(sink).option("checkpointLocation", sink.checkpoint_path)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_impressions_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, path, SCHEMAS["impressions"], max_files_per_trigger)


def rates_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return (rates_sink(state_dir).result(spark)
            .select(F.col("search_date").cast("date").alias("search_date"), "impressions", "click_rate", "booking_rate"))


def streaming_search_rates(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume ``impressions`` under ``base_dir`` as a stream until nothing is left, then
    return the maintained daily rates. A given ``state_dir`` resumes an earlier run."""
    state_dir = state_dir or scratch_path(spark, f"streaming-search-rates-{uuid.uuid4().hex[:8]}")
    stream = read_impressions_stream(spark, os.path.join(base_dir, "impressions.parquet"), max_files_per_trigger)
    start_rates_stream(stream, state_dir).awaitTermination()
    return rates_table(spark, state_dir)
