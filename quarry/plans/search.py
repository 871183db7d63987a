"""Search study jobs: hotel search impressions -> profiles, rates, candidate features,
encoders, splits and samples.

Every job takes ``(spark, base_dir)``; ``base_dir`` holds ``impressions.parquet`` and
``scoring_impressions.parquet``. "Distinct rows" means exact repeats counted once.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.labels import relevance
from quarry.operators import profile as PR
from quarry.operators import search as SE
from quarry.operators import stats as ST
from quarry.operators.metrics import log_loss, roc_auc
from quarry.operators.order import seeded_uniform, smallest_per_group
from quarry.operators.quantiles import column_medians
from quarry.plans import inputs
from quarry.sources.schemas import IMPRESSIONS, LABEL_AND_LEAK_COLUMNS
from quarry.sources.tables import write_table

CATEGORICAL_COLUMNS = ["site_id", "visitor_location_country_id", "prop_country_id", "srch_destination_id",
                       "promotion_flag", "prop_brand_bool", "srch_saturday_night_bool", "random_bool",
                       "click_bool", "booking_bool"]


def _distinct(spark, base_dir):
    return SE.distinct_impressions(inputs.impressions(spark, base_dir))


# ---------------------------------------------------------------- ingest


def label_check() -> F.Column:
    """The first failed label rule as text, or null for a valid row."""
    c, b, g = F.col("click_bool"), F.col("booking_bool"), F.col("gross_bookings_usd")
    return (F.when(~c.isin(0, 1) | c.isNull(), F.lit("click_bool not 0/1"))
            .when(~b.isin(0, 1) | b.isNull(), F.lit("booking_bool not 0/1"))
            .when((b == 1) & (c == 0), F.lit("booking without click"))
            .when(g.isNotNull() & (b == 0), F.lit("booking value without booking"))
            .when(g.isNull() & (b == 1), F.lit("booking without booking value")))


def impressions_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct impressions that pass the label checks, all columns."""
    rows = inputs.impressions(spark, base_dir).dropDuplicates()
    return rows.filter(label_check().isNull())


def run_impressions_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write the clean impressions and the quarantine (failing rows with a reason)."""
    rows = inputs.impressions(spark, base_dir).dropDuplicates().withColumn("reason", label_check())
    return _split_write(rows, out_dir, "impressions")


def _split_write(rows: DataFrame, out_dir: str, name: str) -> dict:
    path = os.path.join(out_dir, f"_{name}_checked")
    write_table(rows, path)
    checked = rows.sparkSession.read.parquet(path)
    write_table(checked.filter(F.col("reason").isNull()).drop("reason"), os.path.join(out_dir, name))
    write_table(checked.filter(F.col("reason").isNotNull()), os.path.join(out_dir, f"{name}_quarantine"))
    c = checked.agg(F.count(F.lit(1)).alias("distinct_rows"), F.count("reason").alias("quarantined")).first()
    return {"distinct_rows": c["distinct_rows"], "kept": c["distinct_rows"] - c["quarantined"],
            "quarantined": c["quarantined"]}


def check_scoring_schema(stored: DataFrame) -> None:
    """The scoring table must have the labelled columns minus labels and leaks, in order."""
    expected = [(f.name, f.dataType) for f in IMPRESSIONS.fields if f.name not in LABEL_AND_LEAK_COLUMNS]
    got = [(f.name, f.dataType) for f in stored.schema.fields]
    if got != expected:
        raise ValueError(f"scoring_impressions schema differs from impressions: {got} vs {expected}")


def _scoring_checked(spark, base_dir):
    scoring = inputs.scoring_impressions(spark, base_dir)
    # as the file has it: reading with the declared schema would hide a missing column
    check_scoring_schema(spark.read.parquet(os.path.join(base_dir, "scoring_impressions.parquet")))
    trained = inputs.impressions(spark, base_dir).select("srch_id").distinct().withColumn("__seen", F.lit(True))
    rows = scoring.dropDuplicates()
    return (rows.join(trained, "srch_id", "left")
            .withColumn("reason", F.when(F.col("__seen"), F.lit("search in training")))
            .drop("__seen")
            .select(*scoring.columns, "reason"))


def scoring_impressions_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct scoring rows whose search is not in the labelled table, all 50 columns."""
    return _scoring_checked(spark, base_dir).filter(F.col("reason").isNull()).drop("reason")


def run_scoring_impressions_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    return _split_write(_scoring_checked(spark, base_dir), out_dir, "scoring_impressions")


# ---------------------------------------------------------------- profiles


def impressions_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = {"n_searches": "srch_id", "n_properties": "prop_id",
            "n_visitor_countries": "visitor_location_country_id", "n_property_countries": "prop_country_id"}
    parts = [PR.overview(df, cols, "date_time").select(F.lit(name).alias("table_name"), "*")
             for name, df in (("impressions", inputs.impressions(spark, base_dir)),
                              ("scoring_impressions", inputs.scoring_impressions(spark, base_dir)))]
    return parts[0].unionByName(parts[1])


def impressions_missing_profile(spark: SparkSession, base_dir: str, only_missing: bool = True) -> DataFrame:
    return PR.missing_profile(inputs.impressions(spark, base_dir), only_missing)


def competitor_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.coverage(inputs.impressions(spark, base_dir), "comp")


def impressions_describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    df = inputs.impressions(spark, base_dir)
    return ST.describe_numeric(df, PR.numeric_columns(df))


def impressions_describe_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.describe_categorical(inputs.impressions(spark, base_dir), CATEGORICAL_COLUMNS)


def click_booking_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return _distinct(spark, base_dir).groupBy("click_bool", "booking_bool").agg(F.count(F.lit(1)).alias("n"))


def results_per_search_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    d = PR.size_distribution(_distinct(spark, base_dir), ["srch_id"])
    return d.select(F.col("groups").alias("n_searches"), F.col("mean").alias("mean_results"),
                    F.col("min").alias("min_results"), F.col("max").alias("max_results"),
                    F.col("std").alias("std_results"), F.col("singles").alias("single_result_searches"))


def correlation_columns(df: DataFrame) -> list[str]:
    return PR.numeric_columns(df, exclude=("srch_id", "prop_id"))


def impression_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _distinct(spark, base_dir)
    return ST.correlations(df, correlation_columns(df))


def high_correlation_pairs(spark: SparkSession, base_dir: str, threshold: float = 0.6) -> DataFrame:
    return ST.high_correlations(impression_correlations(spark, base_dir), threshold)


def click_booking_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _distinct(spark, base_dir)
    overall = SE.label_rates(df).select(F.lit("overall").alias("dimension"), F.lit(None).cast("double").alias("level"), "*")
    parts = [overall]
    for dim in ("prop_starrating", "prop_review_score"):
        parts.append(SE.label_rates(df.filter(F.col(dim).isNotNull()), [F.col(dim).cast("double").alias("level")])
                     .select(F.lit(dim).alias("dimension"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dimension", "level", "n", "click_rate", "booking_rate")


def daily_click_booking_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _distinct(spark, base_dir)
    return (SE.label_rates(df, [F.to_date("date_time").alias("search_date")])
            .select("search_date", F.col("n").alias("impressions"), "click_rate", "booking_rate"))


def search_conversion_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    per = _distinct(spark, base_dir).groupBy("srch_id").agg(F.sum("booking_bool").alias("b"))
    return per.agg(F.count(F.lit(1)).alias("n_searches"), F.count_if(F.col("b") >= 1).alias("with_booking"),
                   F.count_if(F.col("b") > 1).alias("multiple_bookings"), F.count_if(F.col("b") == 0).alias("no_booking"))


def top_visitor_countries(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    counts = (_distinct(spark, base_dir).groupBy("visitor_location_country_id")
              .agg(F.count(F.lit(1)).alias("n_impressions")))
    top = PR.top_k(counts, [F.col("n_impressions").desc(), F.col("visitor_location_country_id").asc()], k)
    return top.select("rank", "visitor_location_country_id", "n_impressions")


def top_country_spend(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    per = (_distinct(spark, base_dir).groupBy("visitor_location_country_id")
           .agg(F.avg("visitor_hist_adr_usd").alias("mean_hist_adr"),
                F.avg("visitor_hist_starrating").alias("mean_hist_stars"))
           .filter(F.col("mean_hist_adr").isNotNull()))
    top = PR.top_k(per, [F.col("mean_hist_adr").desc(), F.col("visitor_location_country_id").asc()], k)
    return top.select("rank", "visitor_location_country_id", "mean_hist_adr", "mean_hist_stars")


def booking_rate_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.label_rates(_distinct(spark, base_dir), ["random_bool", "position"])


def competitor_rate_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.value_counts(_distinct(spark, base_dir), [f"comp{k}_rate" for k in range(1, 9)], keep_null=True)


def _both_tables(spark, base_dir, columns):
    return (inputs.impressions(spark, base_dir).select(*columns)
            .unionByName(inputs.scoring_impressions(spark, base_dir).select(*columns)))


def destination_price_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles per destination (rank error at most n / accuracy)."""
    rows = _both_tables(spark, base_dir, ["srch_destination_id", "price_usd"])
    q = F.percentile_approx("price_usd", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("srch_destination_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("srch_destination_id", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def destination_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct counts per destination: values are made distinct first, over all tasks,
    so a busy destination is only counted, never held, in one."""
    rows = _both_tables(spark, base_dir, ["srch_destination_id", "prop_id", "srch_id", "visitor_location_country_id"])
    counted = {"prop_id": "n_properties", "srch_id": "n_searches", "visitor_location_country_id": "n_countries"}
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("what"), F.col(c).cast("long").alias("value")) for c, name in counted.items()]))
    uses = rows.select("srch_destination_id", values.alias("v")).groupBy("srch_destination_id", "v.what", "v.value").agg(F.count(F.lit(1)).alias("n"))
    return uses.groupBy("srch_destination_id").agg(
        F.sum(F.when(F.col("what") == "n_properties", F.col("n"))).alias("n_rows"),
        *[F.count(F.when(F.col("what") == name, F.col("value"))).alias(name) for name in counted.values()])


# ---------------------------------------------------------------- labels, encoders, features


def labelled_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All impression columns plus ``search_date`` and ``relevance``."""
    df = _distinct(spark, base_dir)
    return df.withColumns({"search_date": F.to_date("date_time"), "relevance": relevance()})


def labelled_impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    return labelled_rows(spark, base_dir).select("srch_id", "prop_id", "search_date", "click_bool",
                                                 "booking_bool", "relevance")


def run_labelled_impressions(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    write_table(labelled_rows(spark, base_dir), os.path.join(out_dir, "labelled_impressions"))


def property_popularity(spark: SparkSession, base_dir: str, smoothing: float = 10.0) -> DataFrame:
    df = _distinct(spark, base_dir)
    return SE.smoothed_rate(df, "prop_id", "booking_bool", smoothing, SE.overall_rate(df), "prop_popularity")


def destination_popularity(spark: SparkSession, base_dir: str, smoothing: float = 20.0) -> DataFrame:
    df = _distinct(spark, base_dir)
    return SE.smoothed_rate(df, "srch_destination_id", "booking_bool", smoothing, SE.overall_rate(df), "dest_popularity")


def popularity_log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _distinct(spark, base_dir).select("prop_id", "booking_bool")
    pop = SE.smoothed_rate(df, "prop_id", "booking_bool", 10.0, SE.overall_rate(df), "prop_popularity")
    return log_loss(df.join(pop.select("prop_id", "prop_popularity"), "prop_id"), "booking_bool", "prop_popularity")


def location_score_booking_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _distinct(spark, base_dir).filter(F.col("prop_location_score2").isNotNull())
    return roc_auc(df, "booking_bool", "prop_location_score2")


def candidate_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.candidate_features(inputs.impressions(spark, base_dir))


def run_candidate_features(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    write_table(candidate_features(spark, base_dir), os.path.join(out_dir, "candidate_features"))


def constant_fill(spark: SparkSession, base_dir: str, value: float = 0.0) -> DataFrame:
    feats = candidate_features(spark, base_dir)
    return feats.fillna(value, subset=[c for c in SE.CANDIDATE_FEATURES if c != "search_size"]).fillna(
        int(value), subset=["search_size"])


def candidate_feature_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-feature ROC AUC for booking per candidate feature. Feature values are rounded
    to 9 decimals first so that values equal up to floating-point noise tie."""
    feats = candidate_features(spark, base_dir)
    labels = _distinct(spark, base_dir).select("srch_id", "prop_id", "booking_bool")
    long = (feats.join(labels, SE.KEY)
            .select("booking_bool", F.explode(F.array(*[
                F.struct(F.lit(c).alias("feature"), F.bround(F.col(c).cast("double"), 9).alias("value"))
                for c in SE.CANDIDATE_FEATURES])).alias("x"))
            .select("booking_bool", "x.feature", "x.value")
            .filter(F.col("value").isNotNull()))
    auc = roc_auc(long, "booking_bool", "value", by="feature")
    return auc.select("feature", (F.col("n_positive") + F.col("n_negative")).alias("n_used"), "auc")


def global_median_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls of every numeric column become that column's exact median; types unchanged."""
    df = _distinct(spark, base_dir)
    cols = PR.numeric_columns(df)
    medians = column_medians(df, cols)
    fills = {c: F.coalesce(PR.col(c), F.lit(m).cast(df.schema[c].dataType)) for c, m in medians.items()}
    return df.withColumns(fills).select(*df.columns)


# ---------------------------------------------------------------- splits and samples


def round_half_up(x: float) -> int:
    return int(math.floor(x + 0.5))


def stratified_booking_split(spark: SparkSession, base_dir: str, test_fraction: float = 0.3,
                             seed: int = 42) -> DataFrame:
    """Within each booking class of size c, exactly round(test_fraction c) rows are test,
    the ones with the smallest seeded hash of the key."""
    df = _distinct(spark, base_dir).select("srch_id", "prop_id", "booking_bool")
    return stratified_split(df, "booking_bool", test_fraction, seed, SE.KEY)


def stratified_split(df: DataFrame, label: str, test_fraction: float, seed: int, key: list[str]) -> DataFrame:
    sizes = {(r[label],): r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = {k: round_half_up(test_fraction * n) for k, n in sizes.items()}
    u = df.withColumn("__u", seeded_uniform(seed, *key))
    flagged = smallest_per_group(u, [label], "__u", key, wanted, "__test")
    return flagged.select(*df.columns, F.when(F.col("__test"), "test").otherwise("train").alias("split"))


def seeded_sample(df: DataFrame, size: int, seed: int, key: list[str]) -> DataFrame:
    """Exactly ``size`` rows: those with the smallest seeded hash of ``key``."""
    u = df.withColumn("__u", seeded_uniform(seed, *key)).withColumn("__all", F.lit(1))
    flagged = smallest_per_group(u, ["__all"], "__u", key, {(1,): size}, "__in")
    return flagged.filter("__in").select(*df.columns)


def booking_sample(spark: SparkSession, base_dir: str, fraction: float = 0.02, seed: int = 42) -> DataFrame:
    df = _distinct(spark, base_dir)
    n = df.count()
    return seeded_sample(df, round_half_up(fraction * n), seed, SE.KEY).select("srch_id", "prop_id", "booking_bool")
