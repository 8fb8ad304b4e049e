"""Data-quality jobs over the raw observation log and the refresh ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstats.operators import quality as quality_ops
from shelfstats.session import output_path
from shelfstats.sources.sinks import write_and_reload
from shelfstats.sources.tables import read_table


def _observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_observations")


def validate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine raw rows that cleaning would silently change, with reasons.

    The quarantine table is written alongside; the log itself is untouched
    and passes on to cleaning unchanged.
    """
    flagged = quality_ops.validate_observations(_observations(spark, folder))
    return write_and_reload(flagged, output_path(spark, "quarantine"))


def store_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct store-product pairs among active rows."""
    return quality_ops.store_product_pairs(_observations(spark, folder))


def repeat_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of rows per store-product pair among active rows."""
    return quality_ops.repeat_profile(_observations(spark, folder))


def id_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per stored store-id length."""
    return quality_ops.id_length_profile(_observations(spark, folder))


def cleaning_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts through the cleaning stages."""
    return quality_ops.cleaning_stage_counts(_observations(spark, folder))


def duplicate_fetch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Product-store-day groups fetched more than once."""
    return quality_ops.duplicate_fetch_report(_observations(spark, folder))


def late_observation_report(spark: SparkSession, folder: str, lateness_days: int = 7) -> DataFrame:
    """Rows loaded well after later-dated rows."""
    return quality_ops.late_observation_report(_observations(spark, folder), lateness_days)


def ledger_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows with date problems, unknown stores or newer entries."""
    return quality_ops.ledger_anomalies(read_table(spark, folder, "fetch_ledger"), read_table(spark, folder, "stores"))
