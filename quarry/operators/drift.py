"""How differently the columns of two tables are distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.quantiles import running_totals
from quarry.session import checkpoint_dir


def column_drift(left: DataFrame, right: DataFrame, numbers: list[str], codes: list[str]) -> DataFrame:
    """``column, left_null_share, right_null_share, distance``, one row per named column.

    The distance lies between 0 (same shares) and 1, over the values that are not null. For
    ``numbers`` it is the largest gap between the shares of values up to any x. ``codes``, whole
    numbers without an order, are compared value by value: half of all differences in share. NaN
    counts as null. Shares of an empty table, and distances to a column without values, are null.

    Equal values are counted before anything else, so a frequent value costs no more than a rare one.
    """
    def cells(df: DataFrame, is_left: int) -> DataFrame:
        number = {c: F.col(c).cast("double") for c in numbers}
        cell = [F.struct(F.lit(c).alias("column"), F.when(~F.isnan(x), x).alias("value"), F.lit(None).cast("long").alias("code")) for c, x in number.items()]
        cell += [F.struct(F.lit(c).alias("column"), F.lit(None).cast("double").alias("value"), F.col(c).cast("long").alias("code")) for c in codes]
        return df.select(F.explode(F.array(*cell)).alias("cell")).select("cell.*", F.lit(is_left).alias("left"), F.lit(1 - is_left).alias("right"))

    checkpoint_dir(left.sparkSession)
    # stored, as they are read three times below and far fewer than the cells
    counts = (cells(left, 1).unionByName(cells(right, 0)).groupBy("column", "value", "code")
              .agg(F.sum("left").alias("left"), F.sum("right").alias("right")).checkpoint())
    missing = F.col("value").isNull() & F.col("code").isNull()
    sums = counts.groupBy("column").agg(*[F.sum(side).alias(f"{side}_rows") for side in ("left", "right")],
                                        *[F.sum(F.when(missing, F.col(side)).otherwise(0)).alias(f"{side}_nulls") for side in ("left", "right")])
    known = {side: F.col(f"{side}_rows") - F.col(f"{side}_nulls") for side in ("left", "right")}
    by_code = (counts.where(F.col("code").isNotNull()).join(F.broadcast(sums), "column")  # one row per column
               .groupBy("column").agg((F.sum(F.abs(F.try_divide("left", known["left"]) - F.try_divide("right", known["right"]))) / 2).alias("distance")))
    ranked = running_totals(counts.where(F.col("value").isNotNull()), ["column"], "value", ["left", "right"])
    reached = {side: F.try_divide(F.col(f"{side}_before") + F.col(side), F.col(f"{side}_total")) for side in ("left", "right")}
    by_value = ranked.groupBy("column").agg(F.max(F.abs(reached["left"] - reached["right"])).alias("distance"))
    names = left.sparkSession.createDataFrame([(c,) for c in [*numbers, *codes]], "column string")
    return (names.join(sums, "column", "left").join(by_code.unionByName(by_value), "column", "left")
            .select("column", F.try_divide("left_nulls", "left_rows").alias("left_null_share"),
                    F.try_divide("right_nulls", "right_rows").alias("right_null_share"), F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance")).alias("distance")))
