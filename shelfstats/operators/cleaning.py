"""Cleaning of the observation log.

The log holds one row per product found in a store fetch.  Cleaning pads
store ids, coerces prices, classifies products, parses sizes, drops inactive
rows and keeps one row per product, store and day: the first loaded one.
The order matters: an inactive first row must not hide an active duplicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfstats.functions import (
    classify,
    pad_id,
    size_quantity,
    size_uom,
    to_number,
    unit_price,
)

OBSERVATION_COLUMNS = [
    "product_id", "upc", "brand", "description", "category", "location_id",
    "regular_price", "promo_price", "stock_level", "size", "sold_by",
    "date_retrieved", "ingest_seq",
]
DERIVED_COLUMNS = ["product_category", "quantity", "uom", "price_per_unit", "promo_price_per_unit"]
CLEAN_COLUMNS = OBSERVATION_COLUMNS + DERIVED_COLUMNS
DEDUP_KEYS = ["product_id", "location_id", "date_retrieved"]
# Hash-partitioning the fact table once on the product-store pair satisfies
# both the per-day deduplication and the per-product statistics, and spreads
# a store that holds a large share of all rows over many tasks.
PAIR_KEYS = ["product_id", "location_id"]


def _price(raw: DataFrame, name: str) -> F.Column:
    """A price as a double: raw text is coerced (unreadable gives 0); a log
    written by ingest already holds doubles, where only null becomes 0."""
    if isinstance(raw.schema[name].dataType, StringType):
        return to_number(name, 0.0)
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def padded_ids(raw: DataFrame) -> DataFrame:
    """The raw rows with store ids zero-padded, the only change needed
    before the rows are partitioned by product and store."""
    return raw.withColumn("location_id", pad_id("location_id"))


def standardize_observations(raw: DataFrame, padded: bool = False) -> DataFrame:
    """Pad ids, coerce prices to doubles (unreadable gives 0) and derive
    category, quantity, unit of measure and unit prices.  Row count is kept."""
    location = F.col("location_id") if padded else pad_id("location_id")
    base = raw.select(
        "product_id", "upc", "brand", "description", "category",
        location.alias("location_id"),
        _price(raw, "regular_price").alias("regular_price"),
        _price(raw, "promo_price").alias("promo_price"),
        "stock_level", "size", "sold_by", "date_retrieved", "ingest_seq",
        classify("description").alias("product_category"),
        size_quantity("size").alias("quantity"),
        size_uom("size").alias("uom"),
    )
    return base.withColumns(
        {
            "price_per_unit": unit_price("regular_price", "quantity"),
            "promo_price_per_unit": unit_price("promo_price", "quantity"),
        }
    )


def inactive_condition() -> F.Column:
    """Stock reported as unknown (any case) and both prices zero."""
    return (
        F.lower(F.col("stock_level")).eqNullSafe("unknown")
        & (F.col("regular_price") == 0)
        & (F.col("promo_price") == 0)
    )


def drop_inactive(df: DataFrame) -> DataFrame:
    """Drop inactive listings; a null stock level is kept."""
    return df.where(~inactive_condition())


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "ingest_seq") -> DataFrame:
    """First row per key by ``order``; null key values group together."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keep_last(df: DataFrame, keys: Sequence[str], order: str = "ingest_seq") -> DataFrame:
    """Last row per key by ``order``."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def active_observations(raw: DataFrame) -> DataFrame:
    """Standardized observations with inactive rows dropped, before deduplication."""
    return drop_inactive(standardize_observations(raw))


def clean_observations(raw: DataFrame, partition_pairs: bool = True) -> DataFrame:
    """The cleaned observation table: one row per product, store and day.

    With ``partition_pairs`` the raw rows are hash-partitioned on the
    product-store pair right after padding, so the deduplication window and
    any later per-product aggregation share that single shuffle.  Category,
    size parsing and unit prices are derived after the shuffle: the derived
    columns never travel over the network and the per-row work is spread
    over all shuffle partitions.  (Catalyst still applies the inactive-row
    filter before the shuffle.)
    """
    if not partition_pairs:
        return keep_first(active_observations(raw), DEDUP_KEYS).select(*CLEAN_COLUMNS)
    shuffled = padded_ids(raw).repartition(*PAIR_KEYS)
    active = drop_inactive(standardize_observations(shuffled, padded=True))
    return keep_first(active, DEDUP_KEYS).select(*CLEAN_COLUMNS)
