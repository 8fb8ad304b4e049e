"""Statistics of constant data that is spread over several partitions."""

from pyspark.sql import functions as F

from shelfstats.operators import stats


def _constant(spark):
    rows = spark.range(196).repartition(4)
    return rows.select(F.lit("a").alias("k"), F.lit(0.1).alias("x"), F.col("id").cast("double").alias("y"))


def test_correlation_with_a_constant_column_is_null(spark):
    matrix = {(r["column_a"], r["column_b"]): r["correlation"] for r in stats.correlation_matrix(_constant(spark), ["x", "y"]).collect()}
    assert matrix == {("x", "x"): None, ("x", "y"): None, ("y", "x"): None, ("y", "y"): 1.0}
    grouped = stats.grouped_correlations(_constant(spark), ["k"], "x", ["y"], "name").collect()
    assert [r["correlation"] for r in grouped] == [None]


def test_density_of_equal_values_has_no_rows(spark):
    assert stats.density(_constant(spark), ["k"], "x").count() == 0
