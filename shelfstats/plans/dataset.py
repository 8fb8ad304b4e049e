"""The ZIP-by-category dataset, composed as one lazy plan.

raw observations -> clean -> product stats -+-> store summary -> ZIP prices -+
                                            +-> store keywords -> ZIP maps --+
stores + geocodes -> geocoded stores -> ZIP store summary -+                  |
census export -> counts -> rates --------------------------+-> ZIP profile --+-> dataset
ZIP boundaries --------------------------------------------+
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.operators.census import census_counts, census_rates
from shelfstats.operators.cleaning import clean_observations
from shelfstats.operators.keywords import (
    empty_keyword_map,
    store_keywords,
    zip_keyword_maps,
)
from shelfstats.operators.rollups import product_stats, store_summary, zip_prices, zip_stores
from shelfstats.operators.stores import geocode_stores, zip_profile

FINAL_COLUMNS = [
    "zip_code", "store_count", "store_chain_distribution", "avg_latitude", "avg_longitude",
    "total_population", "median_household_income", "poverty_rate", "snap_rate", "white_rate",
    "black_rate", "american_indian_rate", "asian_rate", "other_race_rate",
    "two_or_more_races_rate", "high_school_rate", "bachelors_rate", "masters_rate",
    "doctorate_rate", "geoid20", "geometry", "srid", "aland20", "awater20",
    "product_category", "avg_price", "min_price", "max_price", "median_price",
    "price_volatility", "promo_frequency", "avg_product_count", "zip_keyword_frequency",
]


BOUNDARY_COLUMNS = ["geoid20", "geometry", "srid", "aland20", "awater20"]


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column.

    Written as an AND of ``isNotNull`` so that Catalyst can turn the outer
    joins feeding it into inner joins.
    """
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


@dataclass
class DatasetStages:
    """Intermediate tables of one dataset build, all lazy."""

    clean: DataFrame
    product_stats: DataFrame
    store_summary: DataFrame
    store_keywords: DataFrame
    geocoded_stores: DataFrame
    zip_stores: DataFrame
    census_rates: DataFrame
    zip_profile: DataFrame
    zip_prices: DataFrame
    zip_keyword_maps: DataFrame
    final: DataFrame


def build_stages(
    observations: DataFrame,
    stores: DataFrame,
    geocodes: DataFrame,
    census_estimates: DataFrame,
    boundaries: DataFrame | None,
    weight_by_uom: bool = True,
    materialize: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DatasetStages:
    """Every stage of the dataset over the raw inputs."""
    return stages_from_clean(
        clean_observations(observations), geocode_stores(stores, geocodes), census_estimates, boundaries, weight_by_uom, materialize
    )


def stages_from_clean(
    clean: DataFrame,
    geocoded: DataFrame,
    census_estimates: DataFrame,
    boundaries: DataFrame | None,
    weight_by_uom: bool = True,
    materialize: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DatasetStages:
    """The stages after the cleaned log and the geocoded stores.

    Without ``boundaries`` the dataset has no boundary columns, and ZIPs that
    lack a polygon stay.

    Product statistics feed three branches (store summary, unit weights and
    keywords) that need different columns, so a lazy plan would scan and
    shuffle the fact table once per branch.  ``materialize(df, name)``, when
    given, stores the product statistics and the geocoded stores once (for
    instance as tables in the shared folder) and returns the stored tables;
    without it every stage stays lazy.
    """
    stats = product_stats(clean)
    if materialize is not None:
        stats = materialize(stats, "product_stats")
        geocoded = materialize(geocoded, "geocoded_stores")
    summary = store_summary(stats)
    keywords = store_keywords(stats)
    zstores = zip_stores(geocoded)
    rates = census_rates(census_counts(census_estimates))
    profile = zip_profile(zstores, rates, boundaries)
    prices = zip_prices(summary, geocoded)
    maps = zip_keyword_maps(keywords, summary, geocoded, weight_by_uom=weight_by_uom)
    final = final_dataset(profile, prices, maps)
    return DatasetStages(clean, stats, summary, keywords, geocoded, zstores, rates, profile, prices, maps, final)


def final_dataset(profile: DataFrame, prices: DataFrame, maps: DataFrame) -> DataFrame:
    """ZIP profile x category prices and keyword map; incomplete rows dropped.

    Polygons are joined last of the dimensions (in the profile) and the
    result has one row per ZIP and category.
    """
    joined = profile.join(prices, "zip_code", "left").join(
        maps, ["zip_code", "product_category"], "left"
    )
    filled = joined.withColumn(
        "zip_keyword_frequency",
        F.when(
            F.col("product_category").isNotNull(),
            F.coalesce(F.col("zip_keyword_frequency"), empty_keyword_map()),
        ),
    )
    return drop_incomplete(filled.select(*(c for c in FINAL_COLUMNS if c in filled.columns)))
