"""Sensor jobs against their DuckDB reference SQL, on the regular and the odd tables."""

import pytest

from quarry.plans import sensor, sensor_sql
from tests.oracle import assert_same, duck

CASES = [
    ("readings_ingest", sensor.readings_ingest, sensor_sql.READINGS_INGEST),
    ("daily_panel", sensor.daily_panel, sensor_sql.DAILY_PANEL),
    ("panel_column_stats", sensor.panel_column_stats, sensor_sql.PANEL_COLUMN_STATS),
    ("panel_drop_audit", sensor.panel_drop_audit, sensor_sql.PANEL_DROP_AUDIT),
    ("readings_overview", sensor.readings_overview, sensor_sql.READINGS_OVERVIEW),
    ("variable_values", sensor.variable_values, sensor_sql.VARIABLE_VALUES),
    ("readings_missing_by_variable", sensor.readings_missing_by_variable, sensor_sql.READINGS_MISSING_BY_VARIABLE),
    ("variable_summary", sensor.variable_summary, sensor_sql.VARIABLE_SUMMARY),
    ("daily_mood_entry_counts", sensor.daily_mood_entry_counts, sensor_sql.DAILY_MOOD_ENTRY_COUNTS),
    ("repeat_contact_days", sensor.repeat_contact_days, sensor_sql.REPEAT_CONTACT_DAYS),
    ("subject_activity_stats", sensor.subject_activity_stats, sensor_sql.SUBJECT_ACTIVITY_STATS),
    ("hourly_reading_counts", sensor.hourly_reading_counts, sensor_sql.HOURLY_READING_COUNTS),
    ("daily_variable_means", sensor.daily_variable_means, sensor_sql.DAILY_VARIABLE_MEANS),
    ("busiest_subject_day", sensor.busiest_subject_day, sensor_sql.BUSIEST_SUBJECT_DAY),
    ("reading_iqr_fences", sensor.reading_iqr_fences, sensor_sql.READING_IQR_FENCES),
    ("panel_summary_table", sensor.panel_summary_table, sensor_sql.PANEL_SUMMARY_TABLE),
    ("panel_histogram", sensor.panel_histogram, sensor_sql.PANEL_HISTOGRAM),
    ("mood_normal_fit", sensor.mood_normal_fit, sensor_sql.MOOD_NORMAL_FIT),
    ("mood_density", sensor.mood_density, sensor_sql.MOOD_DENSITY),
    ("variable_distributions", sensor.variable_distributions, sensor_sql.VARIABLE_DISTRIBUTIONS),
    ("panel_correlations", sensor.panel_correlations, sensor_sql.PANEL_CORRELATIONS),
    ("daily_mood_trend", sensor.daily_mood_trend, sensor_sql.DAILY_MOOD_TREND),
    ("extreme_mood_days", sensor.extreme_mood_days, sensor_sql.EXTREME_MOOD_DAYS),
    ("weekend_mood_contrast", sensor.weekend_mood_contrast, sensor_sql.WEEKEND_MOOD_CONTRAST),
    ("panel_standardize_observed", sensor.panel_standardize_observed, sensor_sql.PANEL_STANDARDIZE_OBSERVED),
    ("panel_standardize_mean_filled", sensor.panel_standardize_mean_filled, sensor_sql.PANEL_STANDARDIZE_MEAN_FILLED),
    ("mood_history_feature", sensor.mood_history_feature, sensor_sql.MOOD_HISTORY_FEATURE),
    ("history_baseline_error", sensor.history_baseline_error, sensor_sql.HISTORY_BASELINE_ERROR),
    ("subject_index", sensor.subject_index, sensor_sql.SUBJECT_INDEX),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sensor_job_matches_reference_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base), sql, rel=1e-6)
