"""Jobs of the processing pipeline, each reading the raw tables of a folder.

Every job takes ``(spark, folder)`` and returns a DataFrame.  Jobs whose
purpose includes storing a table write it under the session's shared folder
and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstats.operators import census as census_ops
from shelfstats.operators import cleaning as cleaning_ops
from shelfstats.operators import keywords as keyword_ops
from shelfstats.operators import rollups as rollup_ops
from shelfstats.operators import stores as store_ops
from shelfstats.plans.dataset import build_stages
from shelfstats.session import output_path
from shelfstats.sources.sinks import write_and_reload
from shelfstats.sources.tables import read_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a stage under the shared folder and return the written table."""
    return write_and_reload(df, output_path(df.sparkSession, name))


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned observation log as a lazy plan."""
    return cleaning_ops.clean_observations(read_table(spark, folder, "price_observations"))


def dataset_stages(spark: SparkSession, folder: str, weight_by_uom: bool = True, lazy: bool = False):
    """Dataset stages over a folder's raw tables; unless ``lazy``, product
    statistics and geocoded stores are stored once and shared."""
    return build_stages(
        read_table(spark, folder, "price_observations"),
        read_table(spark, folder, "stores"),
        read_table(spark, folder, "geocodes"),
        read_table(spark, folder, "census_estimates"),
        read_table(spark, folder, "zip_boundaries"),
        weight_by_uom=weight_by_uom,
        materialize=None if lazy else stored,
    )


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the observation log and store it as the cleaned observation table."""
    clean = cleaning_ops.clean_observations(read_table(spark, folder, "price_observations"))
    return write_and_reload(clean, output_path(spark, "clean_observations"))


def product_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product, per-store unit price and promotion statistics."""
    return rollup_ops.product_stats(clean_table(spark, folder))


def store_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Price statistics per store, category and unit of measure."""
    return rollup_ops.store_summary(rollup_ops.product_stats(clean_table(spark, folder)))


def store_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Description keyword counts per store and category."""
    return keyword_ops.store_keywords(rollup_ops.product_stats(clean_table(spark, folder)))


def geocode_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stores with geocoded coordinates and ZIP, stored as a table."""
    geocoded = store_ops.geocode_stores(read_table(spark, folder, "stores"), read_table(spark, folder, "geocodes"))
    return write_and_reload(geocoded, output_path(spark, "geocoded_stores"))


def zip_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Store count, chain mix and mean coordinates per geocoded ZIP."""
    return dataset_stages(spark, folder, lazy=True).zip_stores


def zip_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Store price summaries rolled up to ZIP and category."""
    return dataset_stages(spark, folder, lazy=True).zip_prices


def zip_keyword_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword frequency map per ZIP and category, weighted by units sold."""
    stages = dataset_stages(spark, folder)
    return keyword_ops.zip_keyword_frequency(stages.zip_prices, stages.zip_keyword_maps)


def zip_keyword_frequency_unweighted(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword frequency map per ZIP and category, each store counting once."""
    stages = dataset_stages(spark, folder, weight_by_uom=False)
    return keyword_ops.zip_keyword_frequency(stages.zip_prices, stages.zip_keyword_maps)


def zip_profile(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP store summary joined to census rates and boundary polygons."""
    return dataset_stages(spark, folder, lazy=True).zip_profile


def census_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed per-ZIP census counts, stored as a table."""
    counts = census_ops.census_counts(read_table(spark, folder, "census_estimates"))
    return write_and_reload(counts, output_path(spark, "census_counts"))


def process_census(spark: SparkSession, folder: str) -> DataFrame:
    """Per-ZIP census population shares, stored as a table."""
    rates = census_ops.census_rates(census_ops.census_counts(read_table(spark, folder, "census_estimates")))
    return write_and_reload(rates, output_path(spark, "census_rates"))


def final_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The ZIP-by-category dataset as a lazy plan (not stored)."""
    return dataset_stages(spark, folder).final


def build_final_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ZIP-by-category dataset and store it as a table."""
    return write_and_reload(final_dataset(spark, folder), output_path(spark, "final_dataset"))




__all__ = [
    "build_final_dataset", "census_counts", "clean_observations", "final_dataset",
    "geocode_stores", "process_census", "product_stats", "store_keywords", "store_summary",
    "zip_keyword_frequency", "zip_keyword_frequency_unweighted",
    "zip_prices", "zip_profile", "zip_stores",
]
