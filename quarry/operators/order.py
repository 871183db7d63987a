"""Global row positions without a single-partition window.

``Window.orderBy`` with no partition puts every row in one task. Instead the rows are
range-partitioned and sorted within partitions, written to the shared checkpoint folder
(so a re-run after a lost executor sees the same partitions), counted per partition, and
each row gets ``offset of its partition + its index within the partition``. Only one count
per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def seeded_hash(seed: int | str, *cols: str | Column) -> Column:
    """A 64-bit pseudo-random number from the seed and key columns, the same under any
    partitioning or row order."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]
    return F.xxhash64(*parts)


def seeded_uniform(seed: int | str, *cols: str | Column) -> Column:
    """A number in [0, 1) derived from ``seeded_hash``."""
    h = seeded_hash(seed, *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def global_positions(df: DataFrame, order: list[Column | str], position_col: str = "position",
                     num_partitions: int | None = None) -> DataFrame:
    """Number the rows 1..n in ``order`` (which should be a total order for repeatable
    results). Work and memory per task stay at one range partition."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order)
               .sortWithinPartitions(*order)
               .withColumn("__mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = (ordered.groupBy(F.shiftright("__mid", _LOCAL_BITS).alias("pid"))
              .agg(F.count(F.lit(1)).alias("n")).orderBy("pid").collect())
    offsets, running = [], 0
    for row in counts:
        offsets += [F.lit(int(row["pid"])), F.lit(running)]
        running += int(row["n"])
    if not offsets:
        return ordered.drop("__mid").withColumn(position_col, F.lit(None).cast("long"))
    offset = F.element_at(F.create_map(*offsets), F.shiftright("__mid", _LOCAL_BITS))
    local = F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return ordered.withColumn(position_col, (offset + local + 1).cast("long")).drop("__mid")


def grouped_positions(df: DataFrame, group: list[str], order: list[Column | str],
                      position_col: str = "position", size_col: str | None = None) -> DataFrame:
    """1-based position within each group in ``order``, plus optionally the group size.

    Groups may be arbitrarily large: the global numbering in ``(group, order)`` order is
    computed as in ``global_positions`` and each group's first position (a small
    per-group table) is subtracted.
    """
    numbered = global_positions(df, [*group, *order], "__gpos")
    firsts = numbered.groupBy(*group).agg(F.min("__gpos").alias("__first"),
                                          F.count(F.lit(1)).alias("__size"))
    out = (numbered.join(firsts, on=group, how="inner")  # null-safe: groups carry no nulls here
           .withColumn(position_col, F.col("__gpos") - F.col("__first") + 1))
    if size_col:
        out = out.withColumnRenamed("__size", size_col)
    else:
        out = out.drop("__size")
    return out.drop("__gpos", "__first")


def smallest_per_group(df: DataFrame, group: list[str], u: str, ties: list[str],
                       wanted: dict, flag: str = "selected", buckets: int = 4096) -> DataFrame:
    """Flag, in each group, the ``wanted[group value]`` rows with the smallest ``u``
    (a number in [0, 1)), ties broken by ``ties``.

    Exact without ordering every row: rows are counted per ``(group, bucket of u)``; the
    bucket where each group's quota runs out is found from that small table, and only the
    rows of that one bucket are numbered. ``wanted`` maps a group value tuple to a count.
    """
    b = F.floor(F.col(u) * buckets).cast("int")
    staged = df.withColumn("__b", b)
    counts = staged.groupBy(*group, "__b").agg(F.count(F.lit(1)).alias("n")).collect()
    per_group: dict = {}
    for r in counts:
        per_group.setdefault(tuple(r[g] for g in group), []).append((r["__b"], r["n"]))
    cut_rows = []
    for key, items in per_group.items():
        k = int(wanted.get(key, 0))
        running = 0
        cut, need = -1, 0
        for bucket, n in sorted(items):
            if running + n >= k:
                cut, need = bucket, k - running
                break
            running += n
        else:
            cut, need = buckets, 0
        cut_rows.append((*key, int(cut), int(need)))
    spark = df.sparkSession
    schema = ", ".join([f"`{g}` {staged.schema[g].dataType.simpleString()}" for g in group] + ["__cut int", "__need long"])
    cuts = spark.createDataFrame(cut_rows, schema)
    # one row per group: the per-group cut table is as small as the group count
    joined = staged.join(F.broadcast(cuts), group, "left")
    boundary = joined.filter(F.col("__b") == F.col("__cut"))
    numbered = grouped_positions(boundary, group, [F.col(u), *ties], "__pos")
    boundary_flags = numbered.select(*group, *ties, (F.col("__pos") <= F.col("__need")).alias("__inb"))
    out = (joined.join(boundary_flags, [*group, *ties], "left")
           .withColumn(flag, (F.col("__b") < F.col("__cut")) | F.coalesce(F.col("__inb"), F.lit(False))))
    return out.drop("__b", "__cut", "__need", "__inb")
