"""Upkeep of the streams' row logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.panel import PanelSpec
from quarry.streaming.panel import panel_sink
from quarry.streaming.search_rates import rates_sink


def fold_stream_logs(spark: SparkSession, spec: PanelSpec, panel_state: str, rates_state: str) -> DataFrame:
    """Fold the batch folders of the readings' and the impressions' log into one folder per date;
    return the distinct ``rows`` and the ``folders`` of each ``log`` and ``date``. Both streams must
    be stopped meanwhile and go on afterwards with the same state folders."""
    sizes = []
    for name, sink in (("readings", panel_sink(panel_state, spec)), ("impressions", rates_sink(rates_state))):
        sink.fold(spark)
        sizes.append(sink.log_sizes(spark).select(F.lit(name).alias("log"), F.col(sink.key).cast("date").alias("date"), "rows", "folders"))
    return sizes[0].unionByName(sizes[1])
