"""Store-search planning over census ZIPs.

Discovery searches every third ZIP of the ordered census list, skipping
ZIPs already searched, a batch at a time, with a radius that shrinks as the
population grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions import search_radius, strip_ws
from shelfstats.operators.census import census_counts


def searched_zip_set(lines: DataFrame) -> DataFrame:
    """Searched-ZIP log as a set: trimmed, blanks dropped, short digit-only
    values zero-padded to five."""
    z = strip_ws(F.col("line"))
    padded = F.when(z.rlike("^[0-9]{1,4}$"), F.lpad(z, 5, "0")).otherwise(z)
    return lines.select(padded.alias("zip_code")).where(F.col("zip_code") != "").distinct()


def ordered_positions(df: DataFrame, key: str, prefix_len: int = 3, out: str = "position") -> DataFrame:
    """0-based position of each row in ascending ``key`` order, computed
    without a single-task global window.

    Rows are bucketed by a fixed-length prefix of the key, whose order agrees
    with the key order.  A small table of bucket sizes gives each bucket its
    offset; a window inside each bucket gives the rest.  Keys are expected to
    be distinct.
    """
    bucket = F.substring(F.col(key), 1, prefix_len)
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: at most (alphabet size)^prefix_len rows.
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    ranked = keyed.withColumn("_inside", inside).join(offsets, "_bucket")
    return ranked.withColumn(out, (F.col("_offset") + F.col("_inside")).cast("long")).drop(
        "_bucket", "_inside", "_offset"
    )


def search_candidates(estimates: DataFrame, searched: DataFrame, stride: int = 3) -> DataFrame:
    """Every ``stride``-th census ZIP in ascending order (from the first),
    then with searched ZIPs removed; population carried along."""
    zips = census_counts(estimates).groupBy("zip_code").agg(
        F.max("total_population").alias("total_population")
    )
    positioned = ordered_positions(zips, "zip_code")
    sampled = positioned.where(F.col("position") % stride == 0).drop("position")
    return sampled.join(searched_zip_set(searched), "zip_code", "left_anti")


def plan_store_search(estimates: DataFrame, searched: DataFrame, stride: int = 3, n: int = 2000) -> DataFrame:
    """The next ``n`` ZIPs to search, in ZIP order, each with its radius."""
    candidates = search_candidates(estimates, searched, stride)
    ranked = ordered_positions(candidates, "zip_code", out="_pos")
    planned = ranked.where(F.col("_pos") < n)
    return planned.select(
        "zip_code",
        (F.col("_pos") + 1).cast("int").alias("plan_rank"),
        "total_population",
        search_radius("total_population").alias("radius"),
    )


def discovery_rounds(estimates: DataFrame, searched: DataFrame, stride: int = 3, n: int = 2000) -> DataFrame:
    """The round in which repeated planning picks each ZIP.

    Each round marks its ZIPs searched, so round r takes candidates
    (r-1)*n .. r*n-1 of the ordered candidate list; no loop is needed.
    """
    candidates = search_candidates(estimates, searched, stride)
    ranked = ordered_positions(candidates, "zip_code", out="_pos")
    return ranked.select(
        "zip_code",
        (F.floor(F.col("_pos") / n) + 1).cast("int").alias("round"),
        search_radius("total_population").alias("radius"),
    )


def store_coverage_gaps(rates: DataFrame, geocoded_stores: DataFrame) -> DataFrame:
    """Populated census ZIPs that no geocoded store lies in, with a radius."""
    covered = geocoded_stores.select("zip_code").where(F.col("zip_code").isNotNull()).distinct()
    gaps = rates.where(F.col("total_population") > 0).join(covered, "zip_code", "left_anti")
    return gaps.select("zip_code", "total_population", search_radius("total_population").alias("radius"))
