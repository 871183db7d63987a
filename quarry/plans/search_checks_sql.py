"""Reference SQL (DuckDB) for the guards of search models."""

POPULARITY_BEFORE_SEARCH = """
WITH seen AS (
    SELECT DISTINCT srch_id, prop_id, srch_destination_id AS dest, date_time AS t, booking_bool AS b FROM impressions
), past AS (
    SELECT srch_id, prop_id,
           count(*) OVER everything AS n, coalesce(sum(b) OVER everything, 0) AS s,
           count(*) OVER property AS pn, coalesce(sum(b) OVER property, 0) AS ps,
           count(*) OVER destination AS dn, coalesce(sum(b) OVER destination, 0) AS ds
    FROM seen
    WINDOW everything AS (ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
           property AS (PARTITION BY prop_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
           destination AS (PARTITION BY dest ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT srch_id, prop_id,
       pn AS prop_impressions, CASE WHEN n > 0 THEN (ps + 10.0::DOUBLE * s / n) / (pn + 10) END AS prop_popularity,
       dn AS dest_impressions, CASE WHEN n > 0 THEN (ds + 20.0::DOUBLE * s / n) / (dn + 20) END AS dest_popularity
FROM past
"""

SCORING_DRIFT = """
WITH wide AS (
    SELECT 1 AS labelled, COLUMNS(* EXCLUDE (srch_id, date_time, position, click_bool, gross_bookings_usd, booking_bool))::DOUBLE
    FROM (SELECT DISTINCT * FROM impressions)
    UNION ALL BY NAME
    SELECT 0 AS labelled, COLUMNS(* EXCLUDE (srch_id, date_time))::DOUBLE FROM (SELECT DISTINCT * FROM scoring_impressions)
), cells AS (
    SELECT name, labelled, CASE WHEN NOT isnan(v) THEN v END AS v
    FROM wide UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (labelled))))
), totals AS (
    SELECT name, count(*) FILTER (labelled = 1) AS lr, count(*) FILTER (labelled = 0) AS sr,
           count(v) FILTER (labelled = 1) AS ln, count(v) FILTER (labelled = 0) AS sn
    FROM cells GROUP BY name
), shares AS (
    SELECT name, v, count(*) FILTER (labelled = 1) / nullif(any_value(ln), 0) AS l, count(*) FILTER (labelled = 0) / nullif(any_value(sn), 0) AS s
    FROM cells JOIN totals USING (name) WHERE v IS NOT NULL GROUP BY name, v
), gaps AS (
    SELECT name, abs(l - s) AS gap, abs(sum(l) OVER upto - sum(s) OVER upto) AS reached
    FROM shares WINDOW upto AS (PARTITION BY name ORDER BY v)
)
SELECT name AS "column", any_value(1 - ln / nullif(lr, 0)) AS labelled_null_share, any_value(1 - sn / nullif(sr, 0)) AS scoring_null_share,
       CASE WHEN name IN ('site_id', 'visitor_location_country_id', 'prop_country_id', 'prop_id', 'srch_destination_id')
            THEN sum(gap) / 2 ELSE max(reached) END AS distance
FROM totals LEFT JOIN gaps USING (name) GROUP BY name
"""
