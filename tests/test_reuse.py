"""Stored results follow their input."""

from quarry.plans.reuse import materialized, remembered


def test_results_are_kept_until_the_input_changes(spark, tmp_path):
    folder, table, built = str(tmp_path), str(tmp_path / "numbers.parquet"), []

    def rows():
        built.append("rows")
        return spark.read.parquet(table).selectExpr("sum(id) as total")

    def value():
        built.append("value")
        return spark.read.parquet(table).count()

    def both():
        return materialized(spark, "total", folder, rows).first().total, remembered(spark, "size", folder, value)

    spark.range(4).write.parquet(table)
    assert both() == both() == (6, 4)
    assert built == ["rows", "value"]
    spark.range(5).write.mode("overwrite").parquet(table)
    assert both() == both() == (10, 5)
    assert built == ["rows", "value"] * 2
