"""Reference SQL (DuckDB dialect) stating what the search jobs return.

Queries run over the tables ``impressions`` and ``scoring_impressions`` registered under
their own names; the tests compare them with the Spark jobs.
"""

from quarry.sources.schemas import IMPRESSIONS

# Numeric impression columns in table order (every column but date_time).
_NUMERIC = [f.name for f in IMPRESSIONS.fields if f.name != "date_time"]
_CORR = [c for c in _NUMERIC if c not in ("srch_id", "prop_id")]
_COMP = [f.name for f in IMPRESSIONS.fields if f.name.startswith("comp")]

DISTINCT_CTE = "d AS (SELECT DISTINCT * FROM impressions)"

LABEL_CHECK = """CASE WHEN click_bool IS NULL OR click_bool NOT IN (0, 1) THEN 'click_bool not 0/1'
            WHEN booking_bool IS NULL OR booking_bool NOT IN (0, 1) THEN 'booking_bool not 0/1'
            WHEN booking_bool = 1 AND click_bool = 0 THEN 'booking without click'
            WHEN gross_bookings_usd IS NOT NULL AND booking_bool = 0 THEN 'booking value without booking'
            WHEN gross_bookings_usd IS NULL AND booking_bool = 1 THEN 'booking without booking value' END"""

IMPRESSIONS_INGEST = "WITH " + DISTINCT_CTE + """
SELECT * FROM d WHERE (""" + LABEL_CHECK + """) IS NULL"""

SCORING_IMPRESSIONS_INGEST = """
SELECT DISTINCT * FROM scoring_impressions s
WHERE NOT EXISTS (SELECT 1 FROM impressions i WHERE i.srch_id = s.srch_id)"""

_OVERVIEW = """SELECT '{t}' AS table_name, count(*)::BIGINT AS n_rows, {k} AS n_columns,
       count(DISTINCT srch_id)::BIGINT AS n_searches, count(DISTINCT prop_id)::BIGINT AS n_properties,
       count(DISTINCT visitor_location_country_id)::BIGINT AS n_visitor_countries,
       count(DISTINCT prop_country_id)::BIGINT AS n_property_countries,
       min(date_time) AS first_time, max(date_time) AS last_time FROM {t}"""

IMPRESSIONS_OVERVIEW = (_OVERVIEW.format(t="impressions", k=54) + "\nUNION ALL\n"
                        + _OVERVIEW.format(t="scoring_impressions", k=50))

_NULL_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS measure, {i} AS ord, count(*) FILTER (WHERE {c} IS NULL) AS n_null, count(*) AS n FROM impressions"
    for i, c in enumerate(f.name for f in IMPRESSIONS.fields))

IMPRESSIONS_MISSING_PROFILE = "WITH m AS (" + _NULL_COUNTS + """)
SELECT measure AS "column", n_null::BIGINT AS n_null, 100.0 * n_null / n AS null_pct FROM m WHERE n_null > 0"""

COMPETITOR_COVERAGE = "WITH m AS (" + _NULL_COUNTS + """)
SELECT measure AS "column", 100.0 - 100.0 * n_null / n AS coverage_pct FROM m WHERE measure LIKE 'comp%'"""

IMPRESSIONS_DESCRIBE_NUMERIC = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM impressions""" for c in _NUMERIC)

_CATEGORICAL = ["site_id", "visitor_location_country_id", "prop_country_id", "srch_destination_id",
                "promotion_flag", "prop_brand_bool", "srch_saturday_night_bool", "random_bool",
                "click_bool", "booking_bool"]

IMPRESSIONS_DESCRIBE_CATEGORICAL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (WITH v AS (SELECT {c} AS x, count(*) AS n FROM impressions WHERE {c} IS NOT NULL GROUP BY 1)
SELECT '{c}' AS "column", sum(n)::BIGINT AS count, count(*)::BIGINT AS n_distinct,
       CAST(arg_min(x, (-n, x)) AS VARCHAR) AS top, max(n)::BIGINT AS top_freq FROM v)""" for c in _CATEGORICAL)

CLICK_BOOKING_CROSSTAB = "WITH " + DISTINCT_CTE + """
SELECT click_bool, booking_bool, count(*)::BIGINT AS n FROM d GROUP BY 1, 2"""

RESULTS_PER_SEARCH_STATS = "WITH " + DISTINCT_CTE + """, c AS (SELECT srch_id, count(*) AS n FROM d GROUP BY 1)
SELECT count(*)::BIGINT AS n_searches, avg(n) AS mean_results, min(n)::BIGINT AS min_results,
       max(n)::BIGINT AS max_results, stddev_samp(n) AS std_results,
       count(*) FILTER (WHERE n = 1)::BIGINT AS single_result_searches FROM c"""

IMPRESSION_CORRELATIONS = "WITH " + DISTINCT_CTE + ",\n" + "n AS (SELECT row_number() OVER () AS rid, " + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" for c in _CORR) + """ FROM d),
long AS (SELECT * FROM n UNPIVOT (x FOR measure IN (""" + ", ".join(_CORR) + """))),
pos AS (SELECT * FROM (VALUES """ + ", ".join(f"('{c}', {i})" for i, c in enumerate(_CORR)) + """) t(measure, ord)),
pairs AS (SELECT a.measure AS column_a, b.measure AS column_b FROM pos a JOIN pos b ON a.ord < b.ord),
agg AS (
  SELECT p.column_a, p.column_b, count(*) AS n, corr(lb.x, la.x) AS r,
         min(la.x) < max(la.x) AS va, min(lb.x) < max(lb.x) AS vb
  FROM pairs p JOIN long la ON la.measure = p.column_a JOIN long lb ON lb.measure = p.column_b AND la.rid = lb.rid
  GROUP BY 1, 2
)
SELECT p.column_a, p.column_b, CASE WHEN agg.n >= 2 AND agg.va AND agg.vb THEN agg.r END AS r,
       coalesce(agg.n, 0)::BIGINT AS n_pairs
FROM pairs p LEFT JOIN agg ON p.column_a = agg.column_a AND p.column_b = agg.column_b"""

HIGH_CORRELATION_PAIRS = "WITH c AS (" + IMPRESSION_CORRELATIONS + """)
SELECT column_a, column_b, r, CAST(row_number() OVER (ORDER BY abs(r) DESC, column_a, column_b) AS INTEGER) AS rank
FROM c WHERE abs(r) > 0.6 AND abs(r) < 1"""

CLICK_BOOKING_RATES = "WITH " + DISTINCT_CTE + """
SELECT 'overall' AS dimension, CAST(NULL AS DOUBLE) AS level, count(*)::BIGINT AS n,
       avg(click_bool) AS click_rate, avg(booking_bool) AS booking_rate FROM d
UNION ALL
SELECT 'prop_starrating', CAST(prop_starrating AS DOUBLE), count(*)::BIGINT, avg(click_bool), avg(booking_bool)
FROM d WHERE prop_starrating IS NOT NULL GROUP BY prop_starrating
UNION ALL
SELECT 'prop_review_score', prop_review_score, count(*)::BIGINT, avg(click_bool), avg(booking_bool)
FROM d WHERE prop_review_score IS NOT NULL GROUP BY prop_review_score"""

DAILY_CLICK_BOOKING_RATES = "WITH " + DISTINCT_CTE + """
SELECT CAST(date_time AS DATE) AS search_date, count(*)::BIGINT AS impressions,
       avg(click_bool) AS click_rate, avg(booking_bool) AS booking_rate FROM d GROUP BY 1"""

SEARCH_CONVERSION_SUMMARY = "WITH " + DISTINCT_CTE + """, s AS (SELECT srch_id, sum(booking_bool) AS b FROM d GROUP BY 1)
SELECT count(*)::BIGINT AS n_searches, count(*) FILTER (WHERE b >= 1)::BIGINT AS with_booking,
       count(*) FILTER (WHERE b > 1)::BIGINT AS multiple_bookings, count(*) FILTER (WHERE b = 0)::BIGINT AS no_booking FROM s"""

TOP_VISITOR_COUNTRIES = "WITH " + DISTINCT_CTE + """,
c AS (SELECT visitor_location_country_id, count(*)::BIGINT AS n_impressions FROM d GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_impressions DESC, visitor_location_country_id) AS INTEGER) AS rank,
       visitor_location_country_id, n_impressions
FROM c ORDER BY n_impressions DESC, visitor_location_country_id LIMIT 10"""

TOP_COUNTRY_SPEND = "WITH " + DISTINCT_CTE + """,
c AS (SELECT visitor_location_country_id, avg(visitor_hist_adr_usd) AS mean_hist_adr,
             avg(visitor_hist_starrating) AS mean_hist_stars FROM d GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY mean_hist_adr DESC, visitor_location_country_id) AS INTEGER) AS rank,
       visitor_location_country_id, mean_hist_adr, mean_hist_stars
FROM c WHERE mean_hist_adr IS NOT NULL ORDER BY mean_hist_adr DESC, visitor_location_country_id LIMIT 5"""

BOOKING_RATE_BY_POSITION = "WITH " + DISTINCT_CTE + """
SELECT random_bool, position, count(*)::BIGINT AS n, avg(click_bool) AS click_rate, avg(booking_bool) AS booking_rate
FROM d GROUP BY 1, 2"""

COMPETITOR_RATE_COUNTS = "WITH " + DISTINCT_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, count(*)::BIGINT AS n FROM d GROUP BY {c}"
    for c in _COMP if c.endswith("_rate"))

LABELLED_IMPRESSIONS = "WITH " + DISTINCT_CTE + """
SELECT srch_id, prop_id, CAST(date_time AS DATE) AS search_date, click_bool, booking_bool,
       CASE WHEN booking_bool = 1 THEN 5 WHEN click_bool = 1 THEN 1 ELSE 0 END AS relevance FROM d"""

PROPERTY_POPULARITY = "WITH " + DISTINCT_CTE + """, g AS (SELECT avg(booking_bool) AS g FROM d)
SELECT prop_id, count(*)::BIGINT AS impressions, sum(booking_bool)::BIGINT AS bookings,
       (sum(booking_bool) + 10 * any_value(g)) / (count(*) + 10) AS prop_popularity
FROM d, g GROUP BY prop_id"""

DESTINATION_POPULARITY = "WITH " + DISTINCT_CTE + """, g AS (SELECT avg(booking_bool) AS g FROM d)
SELECT srch_destination_id, count(*)::BIGINT AS impressions, sum(booking_bool)::BIGINT AS bookings,
       (sum(booking_bool) + 20 * any_value(g)) / (count(*) + 20) AS dest_popularity
FROM d, g GROUP BY srch_destination_id"""

POPULARITY_LOG_LOSS = "WITH " + DISTINCT_CTE + """, g AS (SELECT avg(booking_bool) AS g FROM d),
p AS (SELECT prop_id, (sum(booking_bool) + 10 * any_value(g)) / (count(*) + 10) AS p FROM d, g GROUP BY prop_id),
c AS (SELECT booking_bool AS y, least(greatest(p, 1e-15), 1 - 1e-15) AS p FROM d JOIN p USING (prop_id))
SELECT count(*)::BIGINT AS n, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss FROM c"""

# Exact AUC by pair counting per distinct score: positives above negatives plus half the ties.
_AUC_TEMPLATE = """s AS (SELECT {group} score, sum(y) AS pos, count(*) - sum(y) AS neg FROM {src} GROUP BY {group} score),
r AS (SELECT {group} score, pos, neg,
             coalesce(sum(neg) OVER (PARTITION BY {part} ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
      FROM s)
SELECT {group} sum(pos)::BIGINT AS n_positive, sum(neg)::BIGINT AS n_negative,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * neg_below + 0.5 * pos * neg) / (sum(pos) * sum(neg)) END AS auc
FROM r {groupby}"""

LOCATION_SCORE_BOOKING_AUC = ("WITH " + DISTINCT_CTE + """,
src AS (SELECT prop_location_score2 AS score, booking_bool AS y FROM d WHERE prop_location_score2 IS NOT NULL),
""" + _AUC_TEMPLATE.format(group="", src="src", part="1", groupby=""))

CANDIDATE_FEATURES = "WITH " + DISTINCT_CTE + """,
g AS (SELECT avg(booking_bool) AS g FROM d),
p AS (SELECT prop_id, avg(price_usd) AS prop_price,
             (sum(booking_bool) + 10 * any_value(g)) / (count(*) + 10) AS prop_popularity FROM d, g GROUP BY prop_id),
de AS (SELECT srch_destination_id, (sum(booking_bool) + 20 * any_value(g)) / (count(*) + 20) AS dest_popularity
       FROM d, g GROUP BY srch_destination_id),
w AS (
  SELECT d.*,
    CASE WHEN price_usd IS NOT NULL THEN CAST(rank() OVER (PARTITION BY srch_id ORDER BY price_usd ASC NULLS LAST) AS DOUBLE) END AS price_rank,
    CASE WHEN prop_starrating IS NOT NULL THEN
      (rank() OVER (PARTITION BY srch_id ORDER BY prop_starrating DESC NULLS LAST)
       + (count(*) OVER (PARTITION BY srch_id, prop_starrating) - 1) / 2.0)
      / count(prop_starrating) OVER (PARTITION BY srch_id) END AS star_rank_pct,
    prop_review_score / (price_usd + 0.001) AS value_score,
    price_usd / (median(price_usd) OVER (PARTITION BY srch_id) + 0.001) AS ratio,
    prop_starrating - avg(prop_starrating) OVER (PARTITION BY srch_id) AS star_diff_search,
    prop_review_score - avg(prop_review_score) OVER (PARTITION BY srch_id) AS review_diff_search,
    prop_location_score1 - avg(prop_location_score1) OVER (PARTITION BY srch_id) AS location_score_gap,
    prop_location_score2 - avg(prop_location_score2) OVER (PARTITION BY srch_id) AS location_score2_gap,
    count(prop_id) OVER (PARTITION BY srch_id) AS search_size,
    price_usd / (srch_length_of_stay + 0.001) AS price_per_night
  FROM d
),
w2 AS (
  SELECT *,
    CASE WHEN ratio IS NOT NULL THEN
      (rank() OVER (PARTITION BY srch_id ORDER BY ratio ASC NULLS LAST)
       + (count(*) OVER (PARTITION BY srch_id, ratio) - 1) / 2.0)
      / count(ratio) OVER (PARTITION BY srch_id) END AS price_rel_search_rank,
    price_per_night / (median(price_per_night) OVER (PARTITION BY srch_id) + 0.001) AS price_per_night_rel
  FROM w
)
SELECT srch_id, prop_id, price_rank, star_rank_pct, value_score, price_rel_search_rank, star_diff_search,
       review_diff_search, price_usd - p.prop_price AS residual_price, prop_popularity, dest_popularity,
       location_score_gap, location_score2_gap, price_rank * star_diff_search AS cheap_and_good,
       search_size::BIGINT AS search_size, price_per_night, price_per_night_rel
FROM w2 LEFT JOIN p USING (prop_id) LEFT JOIN de USING (srch_destination_id)"""

_FEATURES = ["price_rank", "star_rank_pct", "value_score", "price_rel_search_rank", "star_diff_search",
             "review_diff_search", "residual_price", "prop_popularity", "dest_popularity",
             "location_score_gap", "location_score2_gap", "cheap_and_good", "search_size",
             "price_per_night", "price_per_night_rel"]

CONSTANT_FILL = "WITH c AS (" + CANDIDATE_FEATURES + """)
SELECT srch_id, prop_id, """ + ", ".join(
    f"coalesce({f}, 0)::BIGINT AS {f}" if f == "search_size" else f"coalesce({f}, 0.0) AS {f}" for f in _FEATURES) + " FROM c"

CANDIDATE_FEATURE_AUC = "WITH c AS (" + CANDIDATE_FEATURES + """),
""" + DISTINCT_CTE + """,
j AS (SELECT c.*, d.booking_bool AS y FROM c JOIN d USING (srch_id, prop_id)),
src AS (SELECT * FROM (SELECT y, """ + ", ".join(f"round_even(CAST({f} AS DOUBLE), 9) AS {f}" for f in _FEATURES) + """ FROM j)
        UNPIVOT (score FOR feature IN (""" + ", ".join(_FEATURES) + """))),
""" + _AUC_TEMPLATE.format(group="feature,", src="src", part="feature", groupby="GROUP BY feature").replace(
    "SELECT feature, sum(pos)::BIGINT AS n_positive, sum(neg)::BIGINT AS n_negative,",
    "SELECT feature, (sum(pos) + sum(neg))::BIGINT AS n_used,")

GLOBAL_MEDIAN_FILL = "WITH " + DISTINCT_CTE + ", m AS (SELECT " + ", ".join(
    f"median({c}) AS m_{c}" for c in _NUMERIC) + """ FROM d)
SELECT """ + ", ".join(
    "date_time" if f.name == "date_time" else
    f"CAST(coalesce({f.name}, {'CAST(m_' + f.name + ' AS ' + ('BIGINT' if f.dataType.simpleString() == 'bigint' else 'INTEGER' if f.dataType.simpleString() == 'int' else 'DOUBLE') + ')'}) AS {'BIGINT' if f.dataType.simpleString() == 'bigint' else 'INTEGER' if f.dataType.simpleString() == 'int' else 'DOUBLE'}) AS {f.name}"
    for f in IMPRESSIONS.fields) + " FROM d, m"
