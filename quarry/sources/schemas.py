"""Declared schemas of the raw inputs. Jobs never infer a schema."""

from __future__ import annotations

from pyspark.sql import types as T

SENSOR_READINGS = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("variable", T.StringType()),
    T.StructField("value", T.StringType()),
])

VARIABLE_DOMAINS = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("daily_aggregate", T.StringType()),
    T.StructField("log_transform", T.BooleanType()),
    T.StructField("description", T.StringType()),
])

IMPUTATION_PLAN = T.StructType([
    T.StructField("panel_column", T.StringType()),
    T.StructField("method", T.StringType()),
])

_I, _L, _D = T.IntegerType(), T.LongType(), T.DoubleType()

# Search columns in file order, before the competitor block.
_SEARCH_HEAD = [
    ("srch_id", _L), ("date_time", T.TimestampNTZType()), ("site_id", _I),
    ("visitor_location_country_id", _I), ("visitor_hist_starrating", _D),
    ("visitor_hist_adr_usd", _D), ("prop_country_id", _I), ("prop_id", _L),
    ("prop_starrating", _I), ("prop_review_score", _D), ("prop_brand_bool", _I),
    ("prop_location_score1", _D), ("prop_location_score2", _D),
    ("prop_log_historical_price", _D), ("position", _I), ("price_usd", _D),
    ("promotion_flag", _I), ("srch_destination_id", _L), ("srch_length_of_stay", _I),
    ("srch_booking_window", _I), ("srch_adults_count", _I), ("srch_children_count", _I),
    ("srch_room_count", _I), ("srch_saturday_night_bool", _I),
    ("srch_query_affinity_score", _D), ("orig_destination_distance", _D), ("random_bool", _I),
]
# Eight competitors, three measures each.
_COMPETITORS = [(f"comp{k}_{m}", _D) for k in range(1, 9) for m in ("rate", "inv", "rate_percent_diff")]
_LABELS = [("click_bool", _I), ("gross_bookings_usd", _D), ("booking_bool", _I)]

IMPRESSIONS = T.StructType([T.StructField(n, t) for n, t in _SEARCH_HEAD + _COMPETITORS + _LABELS])

# Columns only known after the search happened: outcome labels and the shown position.
LABEL_AND_LEAK_COLUMNS = ("position", "click_bool", "gross_bookings_usd", "booking_bool")

SCORING_IMPRESSIONS = T.StructType([f for f in IMPRESSIONS.fields if f.name not in LABEL_AND_LEAK_COLUMNS])

SCHEMAS = {
    "sensor_readings": SENSOR_READINGS,
    "variable_domains": VARIABLE_DOMAINS,
    "imputation_plan": IMPUTATION_PLAN,
    "impressions": IMPRESSIONS,
    "scoring_impressions": SCORING_IMPRESSIONS,
}
