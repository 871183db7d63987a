"""Order statistics against Spark's own exact aggregates, which hold a group in one task."""

from pyspark.sql import functions as F
from quarry.operators.quantiles import column_medians, column_quantiles, quantiles_of_ranked, ranked_values, running_totals
from quarry.operators.stats import describe_numeric, grouped_distributions, iqr_fences

SHARES = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]


def _rows(spark):
    """A group with many ties that spans partitions, one without, a single value, only nulls and
    a null group."""
    rows = spark.range(6000).select(
        F.when(F.col("id") < 5000, "hot").when(F.col("id") < 5990, "wide").when(F.col("id") < 5991, "one")
        .when(F.col("id") < 5995, "empty").alias("grp"),
        F.when(F.col("id") < 5000, F.col("id") % 7 * 0.5).otherwise(F.sin("id") * 100).alias("x"))
    return rows.withColumn("x", F.when(F.coalesce(F.col("grp") != "empty", F.lit(True)) & (F.rand(3) < 0.9) | (F.col("grp") == "one"), F.col("x"))).checkpoint()


def test_quantiles_per_group_equal_percentile(spark):
    rows = _rows(spark)
    got = {r.grp: r.quantiles for r in quantiles_of_ranked(ranked_values(rows, ["grp"], "x"), ["grp"], "x", SHARES).collect()}
    want = {r.grp: r.q for r in rows.groupBy("grp").agg(F.percentile("x", F.array(*map(F.lit, SHARES))).alias("q")).collect()}
    assert want.pop("empty") is None and set(got) == {"hot", "wide", "one", None}
    for group, values in want.items():
        assert all(abs(a - b) < 1e-12 for a, b in zip(got[group], values, strict=True)), group


def test_running_totals_follow_the_order_across_partitions(spark):
    rows = spark.range(1000).select((F.col("id") % 2).alias("k"), "id", F.lit(1).alias("n"))
    for r in running_totals(rows, ["k"], "id", ["n"]).collect():
        assert (r.n_before, r.n_total) == (r.id // 2, 500)


def test_columns_without_values_have_no_median(spark):
    rows = spark.createDataFrame([(1, None, 2.0), (4, None, 3.0), (None, None, 9.0)], "`a.b` int, c double, d double")
    assert column_medians(rows, ["a.b", "c", "d"]) == {"a.b": 2.5, "d": 3.0}
    assert column_medians(rows.limit(0), ["d"]) == {} and column_medians(rows, []) == {}
    assert [r["p50"] for r in describe_numeric(rows, ["c", "d"]).orderBy("column").collect()] == [None, 3.0]
    assert column_quantiles(rows, ["d"], [1.0]).first()["quantiles"] == [9.0]


def test_fences_count_repeated_values_above(spark):
    rows = spark.createDataFrame([("v", float(x)) for x in [1, 2, 3, 4, 5, 50, 50]] + [("v", None)], "g string, x double")
    r = iqr_fences(rows, "g", "x").first()
    assert (r.n, r.q1, r.q3, r.fence, r.n_above) == (7, 2.5, 27.5, 65.0, 0)
    r = iqr_fences(rows.union(rows.filter("x < 5")), "g", "x").first()
    assert (r.n, r.n_above) == (11, 2)


def test_distributions_of_groups_without_spread(spark):
    rows = [("a", 0.0), ("a", 10.0), ("a", 10.0), ("a", None), ("same", 3.0), ("same", 3.0), ("one", 1.0), ("other", 1.0), ("none", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {}
    for r in grouped_distributions(df, "g", ["a", "same", "one", "none"], "x", bins=4).orderBy("g", "bin").collect():
        got.setdefault(r.g, []).append(r)
    assert {g: [r["count"] for r in rows] for g, rows in got.items()} == {"a": [1, 0, 0, 2], "same": [2, 0, 0, 0], "one": [1, 0, 0, 0]}
    assert [(r.lower, r.upper) for r in got["a"]] == [(0.0, 2.5), (2.5, 5.0), (5.0, 7.5), (7.5, 10.0)]
    assert all(r.density is None for g in ("same", "one") for r in got[g])
