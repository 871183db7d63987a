"""Search jobs against their DuckDB reference SQL, on the regular and the odd tables."""

import pytest

from quarry.plans import search, search_sql
from tests.oracle import assert_same, duck

CASES = [
    ("impressions_ingest", search.impressions_ingest, search_sql.IMPRESSIONS_INGEST),
    ("scoring_impressions_ingest", search.scoring_impressions_ingest, search_sql.SCORING_IMPRESSIONS_INGEST),
    ("impressions_overview", search.impressions_overview, search_sql.IMPRESSIONS_OVERVIEW),
    ("impressions_missing_profile", search.impressions_missing_profile, search_sql.IMPRESSIONS_MISSING_PROFILE),
    ("competitor_coverage", search.competitor_coverage, search_sql.COMPETITOR_COVERAGE),
    ("impressions_describe_numeric", search.impressions_describe_numeric, search_sql.IMPRESSIONS_DESCRIBE_NUMERIC),
    ("impressions_describe_categorical", search.impressions_describe_categorical, search_sql.IMPRESSIONS_DESCRIBE_CATEGORICAL),
    ("click_booking_crosstab", search.click_booking_crosstab, search_sql.CLICK_BOOKING_CROSSTAB),
    ("results_per_search_stats", search.results_per_search_stats, search_sql.RESULTS_PER_SEARCH_STATS),
    ("impression_correlations", search.impression_correlations, search_sql.IMPRESSION_CORRELATIONS),
    ("high_correlation_pairs", search.high_correlation_pairs, search_sql.HIGH_CORRELATION_PAIRS),
    ("click_booking_rates", search.click_booking_rates, search_sql.CLICK_BOOKING_RATES),
    ("daily_click_booking_rates", search.daily_click_booking_rates, search_sql.DAILY_CLICK_BOOKING_RATES),
    ("search_conversion_summary", search.search_conversion_summary, search_sql.SEARCH_CONVERSION_SUMMARY),
    ("top_visitor_countries", search.top_visitor_countries, search_sql.TOP_VISITOR_COUNTRIES),
    ("top_country_spend", search.top_country_spend, search_sql.TOP_COUNTRY_SPEND),
    ("booking_rate_by_position", search.booking_rate_by_position, search_sql.BOOKING_RATE_BY_POSITION),
    ("competitor_rate_counts", search.competitor_rate_counts, search_sql.COMPETITOR_RATE_COUNTS),
    ("labelled_impressions", search.labelled_impressions, search_sql.LABELLED_IMPRESSIONS),
    ("property_popularity", search.property_popularity, search_sql.PROPERTY_POPULARITY),
    ("destination_popularity", search.destination_popularity, search_sql.DESTINATION_POPULARITY),
    ("popularity_log_loss", search.popularity_log_loss, search_sql.POPULARITY_LOG_LOSS),
    ("location_score_booking_auc", search.location_score_booking_auc, search_sql.LOCATION_SCORE_BOOKING_AUC),
    ("candidate_features", search.candidate_features, search_sql.CANDIDATE_FEATURES),
    ("constant_fill", search.constant_fill, search_sql.CONSTANT_FILL),
    ("candidate_feature_auc", search.candidate_feature_auc, search_sql.CANDIDATE_FEATURE_AUC),
    ("global_median_fill", search.global_median_fill, search_sql.GLOBAL_MEDIAN_FILL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_search_job_matches_reference_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base), sql, rel=1e-6)
