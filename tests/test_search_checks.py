"""Popularity known before a search, and drift between two tables."""

import datetime

import pytest

from quarry.operators.drift import column_drift
from quarry.plans import search_checks as SC
from quarry.plans import search_checks_sql as SQL
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(SC.popularity_before_search, SQL.POPULARITY_BEFORE_SEARCH), (SC.scoring_drift, SQL.SCORING_DRIFT)])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base), sql, rel=1e-6)


def test_popularity_by_hand(spark):
    day = [datetime.datetime(2025, 1, d) for d in (1, 2, 3)]
    rows = [(1, 7, 5, day[0], 1), (1, 8, 5, day[0], 0), (2, 7, 5, day[1], 0), (3, 7, 5, day[1], 1), (4, 7, 6, day[2], 0), (4, 7, 6, day[2], 0)]
    df = spark.createDataFrame(rows, "srch_id long, prop_id long, srch_destination_id long, date_time timestamp_ntz, booking_bool int")
    got = {(r[0], r[1]): tuple(r[2:]) for r in SC.past_popularity(df).collect()}
    assert got[1, 7] == got[1, 8] == (0, None, 0, None)
    assert got[2, 7] == got[3, 7] == pytest.approx((1, (1 + 10 * 0.5) / 11, 2, (1 + 20 * 0.5) / 22))
    assert got[4, 7] == pytest.approx((3, (2 + 10 * 0.5) / 13, 0, 0.5)) and len(got) == 5


def test_drift_by_hand(spark):
    schema = "x double, code long, gone double"
    left = spark.createDataFrame([(1.0, 1, None), (2.0, 1, None), (float("nan"), 2, None), (None, 3, None)], schema)
    right = spark.createDataFrame([(2.0, 1, 1.0), (3.0, 4, 1.0)], schema)
    got = {r[0]: tuple(r[1:]) for r in column_drift(left, right, ["x", "gone"], ["code"]).collect()}
    assert got == {"x": (0.5, 0.0, 0.5), "gone": (1.0, 0.0, None), "code": (0.0, 0.0, 0.5)}
    assert {r.distance for r in column_drift(left, left, ["x"], ["code"]).collect()} == {0.0}
    assert {tuple(r[1:]) for r in column_drift(left.limit(0), right, ["x"], ["code"]).collect()} == {(None, 0.0, None)}


def test_drift_reads_each_table_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.createDataFrame([(1.0, 1), (2.0, 1), (2.0, 3)], "x double, code long")
    column_drift(rows.mapInPandas(counted, rows.schema), rows, ["x"], ["code"]).collect()
    assert seen.value == 3
