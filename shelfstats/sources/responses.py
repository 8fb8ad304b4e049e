"""Flatten landed JSON responses (product search, store search, geocoder).

Responses are nested structs; each flattener keeps only landed, successful
responses and turns every array element into a row with ``posexplode``.
Flattening is a narrow transformation: no shuffle, one pass over the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.functions import join_categories

UNKNOWN = "Unknown"


def _landed(df: DataFrame) -> DataFrame:
    return df.where((F.col("status") == 200) & F.col("body").isNotNull())


def _text(c: Column, default: str) -> Column:
    return F.coalesce(c, F.lit(default))


def flatten_product_pages(pages: DataFrame) -> DataFrame:
    """One row per product of every successful product search page.

    Text fields default to "Unknown", prices come from the first item (else 0)
    and categories are joined with ", ".  A page that landed twice yields its
    products under both request numbers.
    """
    exploded = _landed(pages).select(
        "request_seq", "location_id", "term", "page", "date_retrieved",
        F.posexplode("body.data").alias("position", "p"),
    )
    item = F.get(F.col("p.items"), 0)
    return exploded.select(
        "request_seq",
        F.col("position").cast("int").alias("position"),
        "location_id",
        "term",
        "page",
        "date_retrieved",
        _text(F.col("p.productId"), UNKNOWN).alias("product_id"),
        _text(F.col("p.upc"), UNKNOWN).alias("upc"),
        _text(F.col("p.brand"), UNKNOWN).alias("brand"),
        _text(F.col("p.description"), UNKNOWN).alias("description"),
        join_categories(F.col("p.categories")).alias("category"),
        F.coalesce(item["price"]["regular"], F.lit(0.0)).alias("regular_price"),
        F.coalesce(item["price"]["promo"], F.lit(0.0)).alias("promo_price"),
        _text(item["inventory"]["stockLevel"], UNKNOWN).alias("stock_level"),
        _text(item["size"], UNKNOWN).alias("size"),
        _text(item["soldBy"], UNKNOWN).alias("sold_by"),
    )


def flatten_location_pages(pages: DataFrame) -> DataFrame:
    """One row per store sighting in successful store search responses.

    Name, number, chain and division default to "unknown"; address parts to
    "Unknown".  Coordinates come from the response's geolocation.
    """
    exploded = _landed(pages).select(
        "request_seq", "search_zip", F.posexplode("body.data").alias("position", "s")
    )
    return exploded.select(
        "request_seq",
        F.col("position").cast("int").alias("position"),
        "search_zip",
        F.col("s.locationId").alias("location_id"),
        _text(F.col("s.name"), "unknown").alias("store_name"),
        _text(F.col("s.storeNumber"), "unknown").alias("store_number"),
        _text(F.col("s.chain"), "unknown").alias("chain_name"),
        _text(F.col("s.divisionNumber"), "unknown").alias("division_number"),
        _text(F.col("s.address.addressLine1"), UNKNOWN).alias("address"),
        _text(F.col("s.address.city"), UNKNOWN).alias("city"),
        _text(F.col("s.address.state"), UNKNOWN).alias("state"),
        F.col("s.geolocation.latitude").alias("latitude"),
        F.col("s.geolocation.longitude").alias("longitude"),
    )


def flatten_geocodes(geocodes: DataFrame) -> DataFrame:
    """Coordinates and postal code from the first result of each geocoder answer.

    Null or empty results give three nulls; a first result without a
    ``postal_code`` component gives coordinates with a null ZIP.
    """
    first = F.get(F.col("results"), 0)
    postal = F.get(
        F.filter(first["address_components"], lambda comp: F.array_contains(comp["types"], "postal_code")),
        0,
    )
    return geocodes.select(
        "full_address",
        first["geometry"]["location"]["lat"].alias("latitude"),
        first["geometry"]["location"]["lng"].alias("longitude"),
        postal["long_name"].alias("zip_code"),
    )
