"""Reference SQL (DuckDB dialect) stating what the sensor jobs return.

Each constant is a complete query over tables registered under their own names
(``sensor_readings``, ``variable_domains``). The tests run them in DuckDB and compare
the results with the Spark jobs.
"""

# Readings whose value text, trimmed, is a plain decimal number.
PARSED_READINGS_CTE = r"""
parsed AS (
  SELECT row_no, id, time, CAST(time AS DATE) AS date, variable,
         CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value,
         value AS raw_value
  FROM sensor_readings
)"""

# Declared variables only, repeats once, capped at the upper bound, then one row per day.
ROLLUP_CTE = PARSED_READINGS_CTE + r""",
declared AS (
  SELECT DISTINCT p.id, p.date, p.time, p.variable, p.value
  FROM parsed p JOIN variable_domains d ON p.variable = d.variable
  WHERE p.value IS NOT NULL
),
capped AS (
  SELECT c.id, c.date, c.variable,
         CASE WHEN c.value > d.upper THEN d.upper ELSE c.value END AS value
  FROM declared c JOIN variable_domains d ON c.variable = d.variable
),
rollup AS (
  SELECT id, date,
    avg(value) FILTER (WHERE variable = 'mood') AS mood_avg,
    stddev_samp(value) FILTER (WHERE variable = 'mood') AS mood_std,
    avg(value) FILTER (WHERE variable = 'circumplex.arousal') AS circumplex_arousal_avg,
    stddev_samp(value) FILTER (WHERE variable = 'circumplex.arousal') AS circumplex_arousal_std,
    avg(value) FILTER (WHERE variable = 'circumplex.valence') AS circumplex_valence_avg,
    stddev_samp(value) FILTER (WHERE variable = 'circumplex.valence') AS circumplex_valence_std,
    sum(value) FILTER (WHERE variable = 'activity') AS activity,
    sum(value) FILTER (WHERE variable = 'screen') AS screen,
    sum(value) FILTER (WHERE variable = 'call') AS call,
    sum(value) FILTER (WHERE variable = 'sms') AS sms,
    sum(value) FILTER (WHERE variable = 'appCat.builtin') AS appCat_builtin,
    sum(value) FILTER (WHERE variable = 'appCat.communication') AS appCat_communication,
    sum(value) FILTER (WHERE variable = 'appCat.entertainment') AS appCat_entertainment,
    sum(value) FILTER (WHERE variable = 'appCat.finance') AS appCat_finance,
    sum(value) FILTER (WHERE variable = 'appCat.game') AS appCat_game,
    sum(value) FILTER (WHERE variable = 'appCat.office') AS appCat_office,
    sum(value) FILTER (WHERE variable = 'appCat.other') AS appCat_other,
    sum(value) FILTER (WHERE variable = 'appCat.social') AS appCat_social,
    sum(value) FILTER (WHERE variable = 'appCat.travel') AS appCat_travel,
    sum(value) FILTER (WHERE variable = 'appCat.unknown') AS appCat_unknown,
    sum(value) FILTER (WHERE variable = 'appCat.utilities') AS appCat_utilities,
    sum(value) FILTER (WHERE variable = 'appCat.weather') AS appCat_weather
  FROM capped GROUP BY id, date
)"""

PANEL_MEASURES = ("mood_avg, mood_std, circumplex_arousal_avg, circumplex_arousal_std, circumplex_valence_avg, "
                  "circumplex_valence_std, activity, screen, call, sms, appCat_builtin, appCat_communication, "
                  "appCat_entertainment, appCat_finance, appCat_game, appCat_office, appCat_other, appCat_social, "
                  "appCat_travel, appCat_unknown, appCat_utilities, appCat_weather")

# The pre-log panel: days with a mood reading.
UNLOGGED_PANEL_CTE = ROLLUP_CTE + r""",
unlogged AS (
  SELECT id, date, """ + PANEL_MEASURES + r""" FROM rollup WHERE mood_avg IS NOT NULL
)"""

# The panel as published: daily totals of durations and counts as ln(1 + x).
PANEL_CTE = UNLOGGED_PANEL_CTE + r""",
panel AS (
  SELECT id, date, mood_avg, mood_std, circumplex_arousal_avg, circumplex_arousal_std,
       circumplex_valence_avg, circumplex_valence_std, activity,
       CASE WHEN screen > -1 THEN ln(1 + screen) END AS screen,
       CASE WHEN call > -1 THEN ln(1 + call) END AS call,
       CASE WHEN sms > -1 THEN ln(1 + sms) END AS sms,
       CASE WHEN appCat_builtin > -1 THEN ln(1 + appCat_builtin) END AS appCat_builtin,
       CASE WHEN appCat_communication > -1 THEN ln(1 + appCat_communication) END AS appCat_communication,
       CASE WHEN appCat_entertainment > -1 THEN ln(1 + appCat_entertainment) END AS appCat_entertainment,
       CASE WHEN appCat_finance > -1 THEN ln(1 + appCat_finance) END AS appCat_finance,
       CASE WHEN appCat_game > -1 THEN ln(1 + appCat_game) END AS appCat_game,
       CASE WHEN appCat_office > -1 THEN ln(1 + appCat_office) END AS appCat_office,
       CASE WHEN appCat_other > -1 THEN ln(1 + appCat_other) END AS appCat_other,
       CASE WHEN appCat_social > -1 THEN ln(1 + appCat_social) END AS appCat_social,
       CASE WHEN appCat_travel > -1 THEN ln(1 + appCat_travel) END AS appCat_travel,
       CASE WHEN appCat_unknown > -1 THEN ln(1 + appCat_unknown) END AS appCat_unknown,
       CASE WHEN appCat_utilities > -1 THEN ln(1 + appCat_utilities) END AS appCat_utilities,
       CASE WHEN appCat_weather > -1 THEN ln(1 + appCat_weather) END AS appCat_weather
  FROM unlogged
)"""

READINGS_INGEST = "WITH " + PARSED_READINGS_CTE + r"""
SELECT row_no, id, time, date, variable, value FROM parsed WHERE value IS NOT NULL"""

DAILY_PANEL = "WITH " + PANEL_CTE + r"""
SELECT * FROM panel"""

# Long form of the pre-log panel: one row per (panel row, measure), nulls kept.
_UNLOGGED_LONG = r""",
long AS (
  SELECT * FROM unlogged UNPIVOT INCLUDE NULLS (x FOR measure IN (""" + PANEL_MEASURES + r"""))
)"""

PANEL_COLUMN_STATS = "WITH " + UNLOGGED_PANEL_CTE + _UNLOGGED_LONG + r"""
SELECT measure AS "column", avg(x) AS mean, stddev_samp(x) AS std FROM long GROUP BY measure"""

PANEL_DROP_AUDIT = "WITH " + ROLLUP_CTE + r"""
SELECT count(*)::BIGINT AS rows_before, count(mood_avg)::BIGINT AS rows_after,
       (count(*) - count(mood_avg))::BIGINT AS rows_dropped
FROM rollup"""

READINGS_OVERVIEW = r"""
SELECT count(*)::BIGINT AS n_rows, 5 AS n_columns, count(DISTINCT id)::BIGINT AS n_subjects,
       count(DISTINCT variable)::BIGINT AS n_variables, min(time) AS first_time, max(time) AS last_time
FROM sensor_readings"""

VARIABLE_VALUES = r"""
SELECT DISTINCT r.variable, (d.variable IS NOT NULL) AS known
FROM sensor_readings r LEFT JOIN variable_domains d ON r.variable = d.variable"""

READINGS_MISSING_BY_VARIABLE = "WITH " + PARSED_READINGS_CTE + r"""
SELECT variable, count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows,
       100.0 * count(*) FILTER (WHERE value IS NULL) / count(*) AS missing_pct
FROM parsed GROUP BY variable HAVING count(*) FILTER (WHERE value IS NULL) > 0"""

VARIABLE_SUMMARY = "WITH " + PARSED_READINGS_CTE + r"""
SELECT variable, count(value)::BIGINT AS n, min(value) AS min, max(value) AS max, avg(value) AS mean,
       median(value) AS median, stddev_samp(value) AS std
FROM parsed WHERE value IS NOT NULL GROUP BY variable"""

DAILY_MOOD_ENTRY_COUNTS = r"""
SELECT id, CAST(time AS DATE) AS date, count(*)::BIGINT AS mood_entry_count
FROM sensor_readings WHERE variable = 'mood' GROUP BY 1, 2"""

REPEAT_CONTACT_DAYS = r"""
SELECT variable, id, CAST(time AS DATE) AS date, count(*)::BIGINT AS n_events
FROM sensor_readings WHERE variable IN ('call', 'sms') GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

SUBJECT_ACTIVITY_STATS = r"""
WITH c AS (SELECT id, count(*) AS n FROM sensor_readings GROUP BY id)
SELECT count(*)::BIGINT AS n_subjects, avg(n) AS mean_rows, min(n)::BIGINT AS min_rows, max(n)::BIGINT AS max_rows,
       stddev_samp(n) AS std_rows, count(*) FILTER (WHERE n = 1)::BIGINT AS single_row_subjects
FROM c"""

HOURLY_READING_COUNTS = r"""
SELECT CAST(hour(time) AS INTEGER) AS hour, count(*)::BIGINT AS n_readings
FROM sensor_readings WHERE variable = 'mood' GROUP BY 1"""

DAILY_VARIABLE_MEANS = "WITH " + PARSED_READINGS_CTE + r"""
SELECT id, date, variable, avg(value) AS mean_value, count(value)::BIGINT AS n_values
FROM parsed WHERE value IS NOT NULL GROUP BY 1, 2, 3"""

BUSIEST_SUBJECT_DAY = r"""
SELECT id, CAST(time AS DATE) AS date, count(*)::BIGINT AS n_readings
FROM sensor_readings GROUP BY 1, 2 ORDER BY n_readings DESC, id, date LIMIT 1"""

READING_IQR_FENCES = "WITH " + PARSED_READINGS_CTE + r""",
in_range AS (
  SELECT p.variable, p.value FROM parsed p JOIN variable_domains d ON p.variable = d.variable
  WHERE p.value BETWEEN d.lower AND d.upper
),
f AS (
  SELECT variable, count(*)::BIGINT AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM in_range GROUP BY variable
)
SELECT f.variable, f.n, f.q1, f.q3, f.q3 + 1.5 * (f.q3 - f.q1) AS fence,
       (SELECT count(*) FROM in_range i WHERE i.variable = f.variable AND i.value > f.q3 + 1.5 * (f.q3 - f.q1))::BIGINT AS n_above
FROM f"""

PANEL_SUMMARY_TABLE = "WITH " + UNLOGGED_PANEL_CTE + _UNLOGGED_LONG + r""",
s AS (
  SELECT measure, count(x)::BIGINT AS n, min(x) AS min, max(x) AS max, avg(x) AS mean, median(x) AS median
  FROM long GROUP BY measure
)
SELECT s.measure AS "column", s.n, round_even(s.min, 2) AS min, round_even(s.max, 2) AS max,
       round_even(s.mean, 2) AS mean, round_even(s.median, 2) AS median, d.description
FROM s LEFT JOIN variable_domains d
  ON replace(regexp_replace(s.measure, '_(avg|std)$', ''), '_', '.') = d.variable"""

PANEL_HISTOGRAM = "WITH " + PANEL_CTE + r""",
v AS (SELECT mood_avg AS x FROM panel WHERE mood_avg IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(30)),
c AS (
  SELECT CAST(CASE WHEN hi > lo THEN least(floor((x - lo) / ((hi - lo) / 30)), 29) ELSE 0 END AS INTEGER) AS bin,
         count(*) AS n
  FROM v, b GROUP BY 1
)
SELECT bins.bin, lo + bins.bin * ((hi - lo) / 30) AS lower, lo + (bins.bin + 1) * ((hi - lo) / 30) AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM bins CROSS JOIN b LEFT JOIN c ON bins.bin = c.bin"""

MOOD_NORMAL_FIT = "WITH " + PANEL_CTE + r""",
v AS (SELECT mood_avg AS x FROM panel WHERE mood_avg IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, avg(x) AS m, stddev_samp(x) AS s FROM v),
c AS (
  SELECT CAST(CASE WHEN hi > lo THEN least(floor((x - lo) / ((hi - lo) / 30)), 29) ELSE 0 END AS INTEGER) AS bin,
         count(*) AS n
  FROM v, b GROUP BY 1
),
t AS (SELECT max(n) AS tallest FROM c),
g AS (SELECT CAST(range AS INTEGER) AS point, lo + range * ((hi - lo) / 99) AS x, m, s FROM range(100), b)
SELECT point, x, exp(-pow(x - m, 2) / (2 * s * s)) / (s * sqrt(2 * pi())) AS density,
       exp(-pow(x - m, 2) / (2 * s * s)) * tallest AS scaled
FROM g, t"""

MOOD_DENSITY = "WITH " + PANEL_CTE + r""",
v AS (SELECT mood_avg AS x FROM panel WHERE mood_avg IS NOT NULL),
b AS (SELECT stddev_samp(x) * pow(count(x), -0.2) AS h, count(x) AS n, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(range AS INTEGER) AS point,
             (lo - 3 * h) + range * (((hi + 3 * h) - (lo - 3 * h)) / 199) AS gx, h, n FROM range(200), b)
SELECT point, gx AS x, sum(exp(-0.5 * pow((gx - v.x) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, gx, h, n"""

VARIABLE_DISTRIBUTIONS = "WITH " + PARSED_READINGS_CTE + r""",
known AS (SELECT * FROM parsed WHERE value IS NOT NULL AND variable IN (SELECT variable FROM variable_domains)),
v AS (SELECT 'reading' AS level, variable, value AS x FROM known
      UNION ALL SELECT 'subject_day', variable, avg(value) FROM known GROUP BY id, date, variable),
g AS (SELECT level, variable, min(x) AS lo, (max(x) - min(x)) / 30 AS w, count(*) AS n,
             nullif(stddev_samp(x), 0) * pow(count(*), -0.2) AS h FROM v GROUP BY ALL),
b AS (SELECT g.*, CAST(range AS INTEGER) AS bin FROM g, range(30)),
placed AS (SELECT level, variable, CASE WHEN w > 0 THEN least(floor(round((x - lo) / w, 9)), 29) ELSE 0 END AS bin,
                  count(*) AS count FROM v JOIN g USING (level, variable) GROUP BY ALL),
smooth AS (SELECT b.level, b.variable, b.bin, sum(exp(-0.5 * pow((lo + (b.bin + 0.5) * w - x) / h, 2))) / any_value(n * h * sqrt(2 * pi())) AS density
           FROM b JOIN v USING (level, variable) GROUP BY ALL)
SELECT level, variable, bin, round(lo + bin * w, 9) AS lower, round(lo + bin * w + w, 9) AS upper,
       coalesce(count, 0) AS count, round(density, 12) AS density
FROM b LEFT JOIN placed USING (level, variable, bin) JOIN smooth USING (level, variable, bin)"""

PANEL_CORRELATIONS = "WITH " + PANEL_CTE + r""",
numbered AS (SELECT row_number() OVER () AS rid, * FROM panel),
long AS (
  SELECT * FROM numbered UNPIVOT (x FOR measure IN (""" + PANEL_MEASURES + r"""))
),
pos AS (
  SELECT measure, CAST(ordinal AS INTEGER) AS ordinal
  FROM (SELECT unnest(string_split(replace('""" + PANEL_MEASURES + r"""', ' ', ''), ',')) AS measure,
               generate_subscripts(string_split(replace('""" + PANEL_MEASURES + r"""', ' ', ''), ','), 1) AS ordinal)
),
pairs AS (SELECT a.measure AS column_a, b.measure AS column_b, a.ordinal AS oa, b.ordinal AS ob
          FROM pos a JOIN pos b ON a.ordinal < b.ordinal),
both_present AS (
  SELECT p.column_a, p.column_b, la.x AS xa, lb.x AS xb
  FROM pairs p JOIN long la ON la.measure = p.column_a JOIN long lb ON lb.measure = p.column_b AND la.rid = lb.rid
),
agg AS (
  SELECT column_a, column_b, count(*) AS n, corr(xb, xa) AS r, min(xa) < max(xa) AS va, min(xb) < max(xb) AS vb
  FROM both_present GROUP BY 1, 2
)
SELECT p.column_a, p.column_b,
       CASE WHEN agg.n >= 2 AND agg.va AND agg.vb THEN agg.r END AS r,
       coalesce(agg.n, 0)::BIGINT AS n_pairs
FROM pairs p LEFT JOIN agg ON p.column_a = agg.column_a AND p.column_b = agg.column_b"""

DAILY_MOOD_TREND = "WITH " + PANEL_CTE + r""",
d AS (SELECT date, avg(mood_avg) AS mean_mood, count(*)::BIGINT AS n_subjects, isodow(date) >= 6 AS is_weekend
      FROM panel GROUP BY date)
SELECT date, mean_mood, n_subjects, is_weekend, avg(mean_mood) OVER () AS overall_mean FROM d"""

EXTREME_MOOD_DAYS = "WITH " + PANEL_CTE + r""",
d AS (SELECT date, avg(mood_avg) AS mean_mood FROM panel GROUP BY date)
SELECT * FROM (SELECT 'highest' AS kind, date, mean_mood FROM d ORDER BY mean_mood DESC, date LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'lowest' AS kind, date, mean_mood FROM d ORDER BY mean_mood ASC, date LIMIT 1)"""

WEEKEND_MOOD_CONTRAST = "WITH " + PANEL_CTE + r"""
SELECT isodow(date) >= 6 AS is_weekend, avg(mood_avg) AS mean_mood, count(*)::BIGINT AS n_rows
FROM panel GROUP BY 1"""

_STANDARDIZE_TEMPLATE = "WITH " + PANEL_CTE + r""",
long AS (SELECT * FROM panel UNPIVOT INCLUDE NULLS (x FOR measure IN (""" + PANEL_MEASURES + r"""))),
st AS (SELECT measure, avg(x) AS m, stddev_samp(x) AS s, count(x) AS k, count(*) AS n FROM long GROUP BY measure),
z AS (
  SELECT l.id, l.date, l.measure,
         CASE WHEN {scale} > 0 THEN (l.x - st.m) / {scale} END AS z
  FROM long l JOIN st ON l.measure = st.measure
)
SELECT * FROM (PIVOT z ON measure IN (""" + PANEL_MEASURES + r""") USING first(z) GROUP BY id, date)"""

PANEL_STANDARDIZE_OBSERVED = _STANDARDIZE_TEMPLATE.replace("{scale}", "st.s")

PANEL_STANDARDIZE_MEAN_FILLED = _STANDARDIZE_TEMPLATE.replace(
    "{scale}", "(CASE WHEN st.n > 1 THEN sqrt(coalesce(st.s * st.s, 0) * (st.k - 1) / (st.n - 1)) END)")

MOOD_HISTORY_FEATURE = "WITH " + PANEL_CTE + r""",
h AS (
  SELECT id, date, mood_avg,
         count(mood_avg) OVER w AS n, avg(mood_avg) OVER w AS mood_avg_hist
  FROM panel WINDOW w AS (PARTITION BY id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT id, date, mood_avg, mood_avg_hist FROM h WHERE n = 3"""

HISTORY_BASELINE_ERROR = MOOD_HISTORY_FEATURE.replace(
    "SELECT id, date, mood_avg, mood_avg_hist FROM h WHERE n = 3",
    r"""SELECT count(*)::BIGINT AS n, avg(abs(mood_avg - mood_avg_hist)) AS mae,
       avg(pow(mood_avg - mood_avg_hist, 2)) AS mse, sqrt(avg(pow(mood_avg - mood_avg_hist, 2))) AS rmse,
       CASE WHEN var_pop(mood_avg) > 0
            THEN 1 - sum(pow(mood_avg - mood_avg_hist, 2)) / (var_pop(mood_avg) * count(*)) END AS r2
FROM h WHERE n = 3""")

SUBJECT_INDEX = r"""
SELECT id, CAST(dense_rank() OVER (ORDER BY id) - 1 AS INTEGER) AS subject_index
FROM (SELECT DISTINCT id FROM sensor_readings WHERE id IS NOT NULL)"""
