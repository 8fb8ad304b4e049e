"""ZIP figures rolled up to states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def attach_state(zips: DataFrame, zip_states: DataFrame) -> DataFrame:
    """Add each ZIP's state; ZIPs without one are "Unknown"."""
    return zips.join(zip_states.select("zip_code", "state"), "zip_code", "left").withColumn("state", F.coalesce("state", F.lit(UNKNOWN)))


def search_coverage(rates: DataFrame, geocoded_stores: DataFrame, zip_states: DataFrame) -> DataFrame:
    """Per state, how many of its populated ZIPs have a known store."""
    populated = rates.where("total_population > 0").select("zip_code").distinct()
    covered = geocoded_stores.select("zip_code", F.lit(1).alias("_covered")).distinct()
    zips = attach_state(populated.join(covered, "zip_code", "left"), zip_states)
    states = zips.groupBy("state").agg(F.count("*").alias("zips"), F.count("_covered").alias("covered_zips"))
    return states.withColumn("coverage", F.col("covered_zips") / F.col("zips"))


def state_prices(zip_prices: DataFrame, zip_states: DataFrame) -> DataFrame:
    """Prices per state and product category; every ZIP weighs the same."""
    return attach_state(zip_prices, zip_states).groupBy("state", "product_category").agg(
        F.count("*").alias("zips"),
        F.avg("avg_price").alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.avg("promo_frequency").alias("promo_frequency"),
    )
