"""Price rollups: product, then store, then ZIP.

Each level aggregates the output of the one below, so the ZIP numbers are
unweighted means of per-store, per-unit means (not a rollup of raw rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.functions import promo_frequency

PRODUCT_KEYS = [
    "product_id", "location_id", "quantity", "uom", "brand", "product_category", "description",
]
STORE_KEYS = ["location_id", "product_category", "uom"]
ZIP_KEYS = ["zip_code", "product_category"]


def _not_null(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def product_stats(clean: DataFrame) -> DataFrame:
    """Per product and store (with its size, brand, category and description):
    latest date, last loaded unit price, mean and spread of unit prices and
    promotion statistics.  Rows with a null key are dropped."""
    promo_unit = F.col("promo_price_per_unit")
    stats = (
        clean.where(_not_null(PRODUCT_KEYS))
        .groupBy(*PRODUCT_KEYS)
        .agg(
            F.max("date_retrieved").alias("most_recent_date"),
            F.coalesce(F.max_by("price_per_unit", "ingest_seq"), F.lit(0.0)).alias("most_recent_price"),
            F.avg("price_per_unit").alias("avg_price"),
            F.coalesce(F.avg(F.when(promo_unit > 0, promo_unit)), F.lit(0.0)).alias("promo_price_avg"),
            F.coalesce(F.stddev_samp("price_per_unit"), F.lit(0.0)).alias("price_volatility"),
            F.count_if(F.col("promo_price") > 0).alias("promo_observations"),
            F.count("date_retrieved").alias("total_observations"),
        )
    )
    return stats.withColumn(
        "promo_frequency", promo_frequency("promo_observations", "total_observations")
    )


def store_summary(stats: DataFrame) -> DataFrame:
    """Per store, product category and unit of measure: product count, most
    observations of one product, and mean, min, max and exact median of the
    products' mean unit prices, with mean volatility and promotion share."""
    return stats.groupBy(*STORE_KEYS).agg(
        F.count(F.lit(1)).alias("product_count"),
        F.max("total_observations").alias("stock_observations"),
        F.avg("avg_price").alias("avg_price"),
        F.min("avg_price").alias("min_price"),
        F.max("avg_price").alias("max_price"),
        F.median("avg_price").alias("median_price"),
        F.avg("price_volatility").alias("price_volatility"),
        F.avg("promo_frequency").alias("promo_frequency"),
    )


def attach_zip(df: DataFrame, geocoded_stores: DataFrame) -> DataFrame:
    """Add each store's geocoded ZIP; rows of stores without a ZIP are dropped.

    The store table is a dimension; adaptive execution broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    zips = geocoded_stores.select("location_id", "zip_code").where(F.col("zip_code").isNotNull())
    return df.join(zips, "location_id")


def zip_prices(summary: DataFrame, geocoded_stores: DataFrame) -> DataFrame:
    """Store summaries rolled up to ZIP and category; every unit row weighs the same."""
    return (
        attach_zip(summary, geocoded_stores)
        .groupBy(*ZIP_KEYS)
        .agg(
            F.avg("avg_price").alias("avg_price"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.avg("median_price").alias("median_price"),
            F.avg("price_volatility").alias("price_volatility"),
            F.avg("promo_frequency").alias("promo_frequency"),
            F.avg("product_count").alias("avg_product_count"),
        )
    )


def frequency_map(df: DataFrame, keys, key_col: str, count_col: str, out: str) -> DataFrame:
    """Collapse long (keys, key, count) rows into one sorted map per key group.

    A map holds one entry per distinct key value, so its size is bounded by
    the key vocabulary, not by the number of input rows.
    """
    return df.groupBy(*keys).agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct(F.col(key_col), F.col(count_col))))
        ).alias(out)
    )


def zip_stores(geocoded_stores: DataFrame) -> DataFrame:
    """Per geocoded ZIP: store count, chain to store count, mean coordinates."""
    stores = geocoded_stores.where(F.col("zip_code").isNotNull())
    per_chain = (
        stores.groupBy("zip_code", F.coalesce(F.col("chain_name"), F.lit("unknown")).alias("chain"))
        .agg(F.count("location_id").alias("n"))
    )
    chains = frequency_map(per_chain, ["zip_code"], "chain", "n", "store_chain_distribution")
    coords = stores.groupBy("zip_code").agg(
        F.count("location_id").alias("store_count"),
        F.avg("latitude").alias("avg_latitude"),
        F.avg("longitude").alias("avg_longitude"),
    )
    return coords.join(chains, "zip_code").select(
        "zip_code", "store_count", "store_chain_distribution", "avg_latitude", "avg_longitude"
    )
