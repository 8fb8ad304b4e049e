"""Store list operators: geocoding by address, discovery of new stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.functions import full_address, pad_id
from shelfstats.sources.responses import flatten_geocodes

STORE_COLUMNS = [
    "location_id", "store_name", "store_number", "chain_name", "division_number",
    "address", "city", "state", "zip_code",
]
GEOCODED_COLUMNS = [*STORE_COLUMNS, "full_address", "latitude", "longitude"]


def distinct_stores(stores: DataFrame) -> DataFrame:
    """One row per zero-padded store id.

    Rows of one store are expected to agree; when they do not, the row with
    the fewest missing fields wins, then the smallest, so the choice is
    deterministic and prefers complete addresses.
    """
    padded = stores.withColumn("location_id", pad_id("location_id"))
    rest = [c for c in STORE_COLUMNS if c != "location_id"]
    missing = sum(F.col(c).isNull().cast("int") for c in rest)
    picked = padded.groupBy("location_id").agg(F.min(F.struct(missing.alias("_missing"), *rest)).alias("_s"))
    return picked.select("location_id", *[F.col(f"_s.{c}").alias(c) for c in rest])


def with_full_address(stores: DataFrame) -> DataFrame:
    return stores.withColumn("full_address", full_address("address", "city", "state"))


def stores_needing_geocodes(stores: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Distinct stores whose full address has no geocoder answer yet."""
    pending = with_full_address(distinct_stores(stores))
    return pending.join(geocodes.select("full_address"), "full_address", "left_anti").select(
        "location_id", "full_address"
    )


def _located(stores: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Stores, one row each, with coordinates and the geocoder's ZIP."""
    located = flatten_geocodes(geocodes).withColumnRenamed("zip_code", "_geo_zip")
    joined = with_full_address(stores).drop("zip_code").join(located, "full_address", "left")
    return joined.withColumnRenamed("_geo_zip", "zip_code").select(*GEOCODED_COLUMNS)


def geocode_stores(stores: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Distinct stores with coordinates and the geocoder's ZIP, matched on the
    full address.  The searched ZIP of the store list is replaced, by null
    when there is no answer or no postal code."""
    return _located(distinct_stores(stores), geocodes)


def first_sightings(sightings: DataFrame, key: F.Column) -> DataFrame:
    """First sighting per store key, by request number then position.

    ``min`` over a struct led by the order fields combines partially before
    the shuffle, so a store seen in many responses costs one row per task.
    """
    fields = [c for c in STORE_COLUMNS if c not in ("location_id", "zip_code")]
    ordered = F.struct(
        "request_seq", "position", F.col("location_id").alias("_id"),
        *fields, F.col("search_zip").alias("_zip"),
    )
    picked = sightings.withColumn("_key", key).where(F.col("_key").isNotNull()).groupBy("_key").agg(
        F.min(ordered).alias("_s")
    )
    return picked.select(
        F.col("_s._id").alias("location_id"),
        *[F.col(f"_s.{c}").alias(c) for c in fields],
        F.col("_s._zip").alias("zip_code"),
        F.col("_key"),
    )


def discover_stores(sightings: DataFrame, stores: DataFrame, padded: bool = False) -> DataFrame:
    """Stores found in search responses that the store list lacks.

    One candidate per raw store id, or with ``padded`` per zero-padded one, first
    sighting winning; ids compare zero-padded, and the new store keeps the id as
    found.
    """
    candidates = first_sightings(sightings, pad_id("location_id") if padded else F.col("location_id"))
    known = stores.select(pad_id("location_id").alias("_padded")).distinct()
    return (
        candidates.withColumn("_padded", pad_id("location_id"))
        .join(known, "_padded", "left_anti")
        .select(*STORE_COLUMNS)
    )


def zip_profile(zip_store_summary: DataFrame, rates: DataFrame, boundaries: DataFrame | None) -> DataFrame:
    """ZIP store summary with census rates and, if there are any, boundary polygons (left joins)."""
    if boundaries is None:
        return zip_store_summary.join(rates, "zip_code", "left")
    bounds = boundaries.select(
        F.col("zcta5ce20").alias("zip_code"), "geoid20", "geometry", "srid", "aland20", "awater20"
    )
    return zip_store_summary.join(rates, "zip_code", "left").join(bounds, "zip_code", "left")


def pending_geocodes(stores: DataFrame, geocoded: DataFrame, geocodes: DataFrame) -> DataFrame:
    """The stores that the geocoded table lacks, with their coordinates and ZIP."""
    pending = distinct_stores(stores).join(geocoded.select("location_id"), "location_id", "left_anti")
    return _located(pending, geocodes)


def update_geocoded_stores(
    stores: DataFrame, geocoded: DataFrame | None, geocodes: DataFrame
) -> DataFrame:
    """The geocoded store table after geocoding only the stores it lacks.

    Stores already in ``geocoded`` (by zero-padded id) keep their row, also a
    failed lookup; the pending ones are matched to ``geocodes`` and appended.
    With no table yet every store is pending.
    """
    if geocoded is None:
        return geocode_stores(stores, geocodes)
    return geocoded.select(*GEOCODED_COLUMNS).unionByName(pending_geocodes(stores, geocoded, geocodes))


def select_category(df: DataFrame, name: str) -> DataFrame:
    """Rows of one product category, matched ignoring case."""
    return df.where(F.lower(F.col("product_category")) == name.lower())
