"""Search-impression features: ranks and centring within a search, per-property and
per-destination encoders, and label rates.

All within-search windows share ``Window.partitionBy(srch_id)`` (a search shows at most a
few dozen properties), so Spark plans one exchange for all of them; windows partitioned by
``(srch_id, x)`` reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.parts import dealt

KEY = ["srch_id", "prop_id"]
# All that ``within_search_features`` reads.
COMPARED = [*KEY, "price_usd", "srch_length_of_stay", "prop_starrating", "prop_review_score", "prop_location_score1", "prop_location_score2"]

CANDIDATE_FEATURES = [
    "price_rank", "star_rank_pct", "value_score", "price_rel_search_rank", "star_diff_search",
    "review_diff_search", "residual_price", "prop_popularity", "dest_popularity",
    "location_score_gap", "location_score2_gap", "cheap_and_good", "search_size",
    "price_per_night", "price_per_night_rel",
]


def distinct_impressions(df: DataFrame) -> DataFrame:
    """Exact repeats once. Rows equal in ``(srch_id, prop_id)`` are copies, so the key
    alone decides; the rows are first hash-partitioned by ``srch_id`` so the within-search
    windows that follow need no further exchange."""
    return dealt(df, "srch_id").dropDuplicates(KEY)


def group_rank(x: Column | str, group: str, ascending: bool = True, average: bool = False) -> Column:
    """Rank of ``x`` within ``group``; ties take the minimum rank, or the average rank with
    ``average``. Nulls get a null rank and do not push other rows down."""
    x = F.col(x) if isinstance(x, str) else x
    order = x.asc_nulls_last() if ascending else x.desc_nulls_last()
    r = F.rank().over(Window.partitionBy(group).orderBy(order)).cast("double")
    if average:
        ties = F.count(F.lit(1)).over(Window.partitionBy(group, x))
        r = r + (ties - 1) / 2.0
    return F.when(x.isNotNull(), r)


def group_centre(x: str, group: str) -> Column:
    """``x`` minus its group mean (mean over non-null values)."""
    return F.col(x) - F.avg(x).over(Window.partitionBy(group))


def group_median(x: Column, group: str) -> Column:
    return F.median(x).over(Window.partitionBy(group))


def overall_rate(df: DataFrame, label: str = "booking_bool") -> float:
    return float(df.agg(F.avg(label)).first()[0] or 0.0)


def smoothed_rate(df: DataFrame, key: str, label: str, smoothing: float, prior: float,
                  out: str) -> DataFrame:
    """Per key: rows, label sum and ``(sum + m * prior) / (rows + m)``."""
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("impressions"), F.sum(label).cast("long").alias("bookings"))
            .withColumn(out, (F.col("bookings") + F.lit(smoothing * prior)) / (F.col("impressions") + F.lit(smoothing))))


def within_search_features(base: DataFrame) -> DataFrame:
    """``base`` plus the candidate features that compare a property with the others of its search.
    They need no labels."""
    g = "srch_id"
    price = F.col("price_usd")
    ppn = F.try_divide(price, F.col("srch_length_of_stay") + F.lit(0.001))
    ratio = F.try_divide(price, group_median(price, g) + F.lit(0.001))
    def nonnull(c):
        return F.count(c).over(Window.partitionBy(g))
    return (base
              .withColumn("price_per_night", ppn)
              .withColumn("__ratio", ratio)
              .withColumns({
                  "price_rank": group_rank("price_usd", g),
                  "star_rank_pct": F.try_divide(group_rank("prop_starrating", g, ascending=False, average=True),
                                                nonnull("prop_starrating")),
                  "value_score": F.try_divide(F.col("prop_review_score"), price + F.lit(0.001)),
                  "price_rel_search_rank": F.try_divide(group_rank("__ratio", g, average=True), nonnull("__ratio")),
                  "star_diff_search": group_centre("prop_starrating", g),
                  "review_diff_search": group_centre("prop_review_score", g),
                  "location_score_gap": group_centre("prop_location_score1", g),
                  "location_score2_gap": group_centre("prop_location_score2", g),
                  "search_size": F.count("prop_id").over(Window.partitionBy(g)),
              })
              .withColumn("price_per_night_rel",
                          F.try_divide(F.col("price_per_night"), group_median(F.col("price_per_night"), g) + F.lit(0.001)))
              .withColumn("cheap_and_good", F.col("price_rank") * F.col("star_diff_search"))
              .drop("__ratio"))


def candidate_features(impressions: DataFrame, prop_smoothing: float = 10.0,
                       dest_smoothing: float = 20.0) -> DataFrame:
    """The fifteen candidate features per ``(srch_id, prop_id)`` from unfilled columns."""
    base = distinct_impressions(impressions.select(
        "srch_id", "prop_id", "srch_destination_id", "price_usd", "prop_starrating",
        "prop_review_score", "prop_location_score1", "prop_location_score2",
        "srch_length_of_stay", "booking_bool"))
    within = within_search_features(base)
    prior = overall_rate(base)
    props = (base.groupBy("prop_id")
             .agg(F.avg("price_usd").alias("__prop_price"), F.count(F.lit(1)).alias("__n"),
                  F.sum("booking_bool").alias("__b"))
             .withColumn("prop_popularity", (F.col("__b") + F.lit(prop_smoothing * prior)) / (F.col("__n") + F.lit(prop_smoothing)))
             .select("prop_id", "__prop_price", "prop_popularity"))
    dests = smoothed_rate(base, "srch_destination_id", "booking_bool", dest_smoothing, prior,
                          "dest_popularity").select("srch_destination_id", "dest_popularity")
    # one row per property and per destination on the right; AQE broadcasts them when
    # their measured size allows and keeps a (skew-split) sort-merge join otherwise
    out = (within.join(props, "prop_id", "left").join(dests, "srch_destination_id", "left")
           .withColumn("residual_price", F.col("price_usd") - F.col("__prop_price")))
    return out.select("srch_id", "prop_id", *[F.col(c).cast("bigint" if c == "search_size" else "double").alias(c)
                                              for c in CANDIDATE_FEATURES])


def label_rates(df: DataFrame, by: list[Column | str] | None = None,
                labels: tuple[str, str] = ("click_bool", "booking_bool")) -> DataFrame:
    """Row count and mean of each label, overall or per group."""
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(labels[0]).alias("click_rate"), F.avg(labels[1]).alias("booking_rate")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
