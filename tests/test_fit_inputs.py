"""How the rows of model fits are dealt to tasks."""

from pyspark.sql import functions as F

from quarry.models import fit as M
from quarry.plans import panel_models as PM


def test_parts_follow_the_number_of_rows(spark):
    assert M.fit_partitions(spark, 0) == M.fit_partitions(spark, 400_000) == 4
    assert M.fit_partitions(spark, 400_001) == 5
    assert M.right_sized(spark.range(1_000_000)).rdd.getNumPartitions() == 10


def test_imputation_models_fit_a_small_panel_in_few_parts(spark, monkeypatch):
    days = spark.range(60).select(
        F.concat(F.lit("s"), F.col("id") % 3).alias("id"), F.expr("date_add(date'2014-03-01', cast(id as int))").alias("date"),
        F.when(F.col("id") % 5 > 0, F.col("id") / 10).alias("a"), (F.col("id") % 7).cast("double").alias("b")).repartition(40)
    parts, fit_all = [], M.fit_all

    def noted(jobs):
        parts.extend(frame.rdd.getNumPartitions() for _, frame in jobs)
        return fit_all(jobs)

    monkeypatch.setattr(M, "fit_all", noted)
    filled = PM.model_fill_columns(days, ["a", "b"], {"a": "random_forest"}, num_trees=3)
    assert filled.where("a__pred is not null").count() == 60
    assert parts == [4]


def test_deep_forests_do_not_ship_their_trees():
    assert M.forest("y", max_depth=M.MAX_TREE_DEPTH).getCacheNodeIds()
