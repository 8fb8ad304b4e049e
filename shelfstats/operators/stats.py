"""Outlier-resistant summaries, histograms, densities and correlations.

All statistics are computed per group with grouped aggregates; no group is
collected to the driver.  Exact quartiles hold one group's values in memory,
which is safe for the ZIP-level dataset (a group is at most all ZIPs of one
category); for raw observations use the approximate operators.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICE_FIELDS = ("avg_price", "min_price", "max_price", "median_price")
DESCRIBE_COLUMNS = ["count", "mean", "std", "min", "q1", "median", "q3", "max"]


def long_values(
    df: DataFrame,
    ids: Sequence[str],
    fields: Sequence[str],
    field_col: str = "field",
    value_col: str = "value",
) -> DataFrame:
    """Unpivot ``fields`` into (ids..., field, value) rows, nulls dropped."""
    out = df.select(*ids, *[F.col(f).cast("double").alias(f) for f in fields]).unpivot(
        list(ids), list(fields), field_col, value_col
    )
    return out.where(F.col(value_col).isNotNull())


def describe(values: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Count, mean, sample std, min, linearly interpolated quartiles and max."""
    v = F.col(value)
    agg = values.groupBy(*keys).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("_q"),
        F.max(v).alias("max"),
    )
    return agg.select(
        *keys, "count", "mean", "std", "min",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        "max",
    )


def iqr_fences(values: DataFrame, keys: Sequence[str], value: str = "value", k: float = 1.5) -> DataFrame:
    """Per group: q1 - k*iqr and q3 + k*iqr of the non-null values."""
    q = values.groupBy(*keys).agg(F.percentile(F.col(value), [0.25, 0.75]).alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return q.select(
        *keys,
        (q1 - F.lit(k) * (q3 - q1)).alias("lower_fence"),
        (q3 + F.lit(k) * (q3 - q1)).alias("upper_fence"),
    )


def iqr_filter(values: DataFrame, keys: Sequence[str], value: str = "value", k: float = 1.5) -> DataFrame:
    """Keep values within the group's fences, bounds included; one pass.

    The fence table has one row per group and is joined back by key; with
    no keys the fences are one scalar subquery over the whole input.
    """
    if not keys:
        fences = iqr_fences(values.withColumn("_all", F.lit(1)), ["_all"], value, k)
        both = fences.select(F.struct("lower_fence", "upper_fence")).scalar()
        return values.where(F.col(value).isNotNull() & F.col(value).between(both["lower_fence"], both["upper_fence"]))
    fences = iqr_fences(values, keys, value, k)
    kept = values.where(F.col(value).isNotNull()).join(fences, list(keys)).where(
        F.col(value).between(F.col("lower_fence"), F.col("upper_fence"))
    )
    return kept.drop("lower_fence", "upper_fence")


def iqr_outliers(values: DataFrame, keys: Sequence[str], value: str = "value", k: float = 1.5) -> DataFrame:
    """Values strictly outside the group's fences, with the fences."""
    fences = iqr_fences(values, keys, value, k)
    return values.where(F.col(value).isNotNull()).join(fences, list(keys)).where(
        (F.col(value) < F.col("lower_fence")) | (F.col(value) > F.col("upper_fence"))
    )


def histogram(values: DataFrame, keys: Sequence[str], value: str = "value", bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the group's min to max.

    Bin k covers [low + (k-1)w, low + kw); the maximum falls in the last bin
    and a constant group spans value -/+ 0.5.  Values on an edge go to the
    upper bin, checked against the computed edges so float rounding cannot
    move them.  Every bin is returned, empty ones with count 0.
    """
    v = F.col(value)
    ranges = values.groupBy(*keys).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    ranges = ranges.select(
        *keys,
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_low"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_high"),
    ).withColumn("_w", (F.col("_high") - F.col("_low")) / bins)

    def edge(i: F.Column) -> F.Column:
        return F.when(i >= bins, F.col("_high")).otherwise(F.col("_low") + i * F.col("_w"))

    located = values.join(ranges, list(keys))
    guess = F.floor((v - F.col("_low")) * (F.lit(float(bins)) / (F.col("_high") - F.col("_low"))))
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    located = located.withColumn("_i", guess.cast("int"))
    i = F.col("_i")
    located = located.withColumn("_i", F.when(v < edge(i), i - 1).otherwise(i))
    located = located.withColumn(
        "_i", F.when((v >= edge(i + 1)) & (i != bins - 1), i + 1).otherwise(i)
    )
    counts = located.groupBy(*keys, (F.col("_i") + 1).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select(*keys, "_low", "_high", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    b = F.col("bin")
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        b.cast("int").alias("bin"),
        edge(b - 1).alias("bin_low"),
        edge(b).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count"),
    )


def density(
    values: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    grid: int = 200,
    cut: float = 3.0,
) -> DataFrame:
    """Gaussian kernel density on ``grid`` points per group.

    Bandwidth h = s * n^(-1/5) with s the sample standard deviation; the grid
    runs from min - cut*h to max + cut*h.  Each value contributes to every
    grid point of its group; contributions are summed with a partial
    aggregation, so a group's values are never gathered in one place.
    Groups with fewer than two values or no spread give no rows.
    """
    v = F.col(value)
    params = values.groupBy(*keys).agg(
        F.count(v).alias("_n"), F.stddev_samp(v).alias("_s"), F.min(v).alias("_min"), F.max(v).alias("_max")
    ).where((F.col("_n") >= 2) & (F.col("_min") < F.col("_max")) & (F.col("_s") > 0))
    params = params.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    params = params.withColumns(
        {
            "_start": F.col("_min") - cut * F.col("_h"),
            "_stop": F.col("_max") + cut * F.col("_h"),
        }
    ).withColumn("_step", (F.col("_stop") - F.col("_start")) / (grid - 1))
    point = F.col("point")
    x = F.when(point == grid, F.col("_stop")).otherwise(F.col("_start") + (point - 1) * F.col("_step"))
    contributions = (
        values.join(params, list(keys))
        .withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(grid))))
        .withColumn("x", x)
        .withColumn("_z", (F.col("x") - v) / F.col("_h"))
        .withColumn("_k", F.exp(-F.col("_z") * F.col("_z") / 2))
    )
    norm = F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    summed = contributions.groupBy(*keys, "point", "x", "_n", "_h").agg(F.sum("_k").alias("_sum"))
    return summed.select(
        *keys,
        F.col("point").cast("int").alias("point"),
        "x",
        (F.col("_sum") / F.col("_n") / norm).alias("density"),
    )


def _varies(value: F.Column, other: F.Column) -> F.Column:
    """Whether ``value`` has two different values where ``other`` is non-null.

    Merged partial sums of squares can leave a rounding residue on constant
    data; extremes cannot.
    """
    paired = F.when(other.isNotNull(), value)
    return F.min(paired) < F.max(paired)


def _pearson(a: str, b: str) -> F.Column:
    """Pearson correlation over rows where both columns are non-null; null for
    fewer than two rows or a constant column (never an error)."""
    ca, cb = F.col(a).cast("double"), F.col(b).cast("double")
    sxy, sxx, syy = F.regr_sxy(cb, ca), F.regr_sxx(cb, ca), F.regr_syy(cb, ca)
    return F.when(_varies(ca, cb) & _varies(cb, ca) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson matrix as long rows (column_a, column_b,
    correlation), every ordered pair; symmetric by construction.

    Each row is expanded into one (pair, x, y) row per unordered pair and the
    pairs are aggregated by key, so the plan stays the same size whatever
    the number of columns and the sums combine partially before the shuffle.
    """
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    entries = F.array(
        *[
            F.struct(
                F.lit(a).alias("a"), F.lit(b).alias("b"),
                F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"),
            )
            for a, b in pairs
        ]
    )
    long = df.select(F.explode(entries).alias("p")).select("p.*")
    agg = long.groupBy("a", "b").agg(
        F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
        (_varies(F.col("x"), F.col("y")) & _varies(F.col("y"), F.col("x"))).alias("varies"),
    )
    r = F.when(
        F.col("varies") & (F.col("sxx") > 0) & (F.col("syy") > 0),
        F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))),
    )
    upper = agg.select(F.col("a").alias("column_a"), F.col("b").alias("column_b"), r.alias("correlation"))
    lower = upper.where(F.col("column_a") != F.col("column_b")).select(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "correlation"
    )
    # Pairs that never meet a complete row still get a (null) entry.
    grid = df.sparkSession.createDataFrame(
        [(a, b) for a in cols for b in cols], "column_a string, column_b string"
    )
    return grid.join(upper.unionByName(lower), ["column_a", "column_b"], "left")


def grouped_correlations(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    ys: Sequence[str],
    y_name: str,
) -> DataFrame:
    """Pearson correlation of ``x`` with each of ``ys`` per group, long form."""
    agg = df.groupBy(*keys).agg(*[_pearson(x, y).alias(f"_r{i}") for i, y in enumerate(ys)])
    entries = [
        F.struct(F.lit(y).alias(y_name), F.col(f"_r{i}").alias("correlation")) for i, y in enumerate(ys)
    ]
    return agg.select(*keys, F.explode(F.array(*entries)).alias("e")).select(*keys, "e.*")


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Exact row count and approximate quantiles per group.

    ``percentile_approx`` keeps a mergeable sketch per task, so a hot group is
    summarised where it lies; relative rank error is 1/accuracy.
    """
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(value, list(probabilities), accuracy).alias("_q"),
    )
    return agg.select(*keys, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
