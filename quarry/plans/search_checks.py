"""Guards for models of searches: popularity that was known before each search, and columns that
differ between the labelled searches and those to be scored."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import search as SE
from quarry.operators.drift import column_drift
from quarry.operators.quantiles import running_totals
from quarry.plans import inputs
from quarry.session import checkpoint_dir
from quarry.sources.schemas import SCORING_IMPRESSIONS
from quarry.sources.tables import write_table

#: Columns whose numbers are names.
CODES = ["site_id", "visitor_location_country_id", "prop_country_id", "prop_id", "srch_destination_id"]


def past_popularity(impressions: DataFrame, property_weight: float = 10.0, destination_weight: float = 20.0) -> DataFrame:
    """For each shown property, how often it and its destination were shown before the moment of
    the search, and their booking rates until then.

    Rates are drawn towards the booking rate of all earlier impressions, as if that many
    (``..._weight``) more had been seen at that rate. They are null at the first moment of all.
    Impressions of the same moment never count, so no label reaches its own search. Repeated rows
    count once.
    """
    checkpoint_dir(impressions.sparkSession)
    columns = [*SE.KEY, "srch_destination_id", "date_time", "booking_bool"]
    rows = SE.distinct_impressions(impressions.select(*columns)).checkpoint()  # read four times below

    def earlier(keys: list[str], shown: str, booked: str) -> DataFrame:
        moments = rows.groupBy(*keys, "date_time").agg(F.count("*").alias("n"), F.sum("booking_bool").alias("b"))
        totals = running_totals(moments, keys, "date_time", ["n", "b"])
        return totals.select(*keys, "date_time", F.col("n_before").alias(shown), F.col("b_before").alias(booked))

    joined = rows.drop("booking_bool")
    for keys, name in ((["prop_id"], "prop"), (["srch_destination_id"], "dest"), ([], "all")):
        joined = joined.join(earlier(keys, f"{name}_impressions", f"{name}_bookings"), [*keys, "date_time"])
    rate = F.try_divide("all_bookings", "all_impressions")

    def drawn(name: str, weight: float):
        return ((F.col(f"{name}_bookings") + weight * rate) / (F.col(f"{name}_impressions") + weight)).alias(f"{name}_popularity")

    return joined.select(*SE.KEY, "prop_impressions", drawn("prop", property_weight), "dest_impressions", drawn("dest", destination_weight))


def popularity_before_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return past_popularity(inputs.impressions(spark, base_dir))


def scoring_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null shares and distance of every column that both search tables have, except the search's
    number and time; repeated rows count once."""
    numbers = [c for c in SCORING_IMPRESSIONS.names if c not in ("srch_id", "date_time", *CODES)]
    labelled, scoring = (SE.distinct_impressions(read(spark, base_dir)) for read in (inputs.impressions, inputs.scoring_impressions))
    return column_drift(labelled, scoring, numbers, CODES).withColumnsRenamed({"left_null_share": "labelled_null_share", "right_null_share": "scoring_null_share"})


def run_search_checks(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Store the popularity features, keyed by search and property, and the drift report."""
    write_table(popularity_before_search(spark, base_dir), os.path.join(out_dir, "popularity_before_search"))
    write_table(scoring_drift(spark, base_dir), os.path.join(out_dir, "scoring_drift"))
