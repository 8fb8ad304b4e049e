"""Declared schemas of the raw tables.

Reading with a declared schema keeps ids as text (leading zeros matter),
binds columns by name and lets Parquet prune nested fields that no operator
reads.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


PRICE_OBSERVATIONS = StructType(
    _strings(
        "product_id", "upc", "brand", "description", "category", "location_id",
        "regular_price", "promo_price", "stock_level", "size", "sold_by",
    )
    + [StructField("date_retrieved", DateType()), StructField("ingest_seq", LongType())]
)

_ITEM = StructType(
    [
        StructField(
            "price",
            StructType([StructField("regular", DoubleType()), StructField("promo", DoubleType())]),
        ),
        StructField("inventory", StructType([StructField("stockLevel", StringType())])),
        StructField("size", StringType()),
        StructField("soldBy", StringType()),
    ]
)

_PRODUCT = StructType(
    _strings("productId", "upc", "brand", "description")
    + [
        StructField("categories", ArrayType(StringType())),
        StructField("items", ArrayType(_ITEM)),
    ]
)

PRODUCT_PAGES = StructType(
    [
        StructField("request_seq", LongType()),
        StructField("location_id", StringType()),
        StructField("term", StringType()),
        StructField("page", IntegerType()),
        StructField("status", IntegerType()),
        StructField("date_retrieved", DateType()),
        StructField(
            "body",
            StructType(
                [
                    StructField("data", ArrayType(_PRODUCT)),
                    StructField(
                        "meta",
                        StructType(
                            [
                                StructField(
                                    "pagination",
                                    StructType([StructField("total", LongType())]),
                                )
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

_LOCATION = StructType(
    _strings("locationId", "name", "storeNumber", "chain", "divisionNumber")
    + [
        StructField(
            "address", StructType(_strings("addressLine1", "city", "state", "zipCode"))
        ),
        StructField(
            "geolocation",
            StructType(
                [StructField("latitude", DoubleType()), StructField("longitude", DoubleType())]
            ),
        ),
    ]
)

LOCATION_PAGES = StructType(
    [
        StructField("request_seq", LongType()),
        StructField("search_zip", StringType()),
        StructField("status", IntegerType()),
        StructField("body", StructType([StructField("data", ArrayType(_LOCATION))])),
    ]
)

STORES = StructType(
    _strings(
        "location_id", "store_name", "store_number", "chain_name", "division_number",
        "address", "city", "state", "zip_code",
    )
)

GEOCODES = StructType(
    [
        StructField("full_address", StringType()),
        StructField(
            "results",
            ArrayType(
                StructType(
                    [
                        StructField(
                            "geometry",
                            StructType(
                                [
                                    StructField(
                                        "location",
                                        StructType(
                                            [
                                                StructField("lat", DoubleType()),
                                                StructField("lng", DoubleType()),
                                            ]
                                        ),
                                    )
                                ]
                            ),
                        ),
                        StructField(
                            "address_components",
                            ArrayType(
                                StructType(
                                    [
                                        StructField("long_name", StringType()),
                                        StructField("types", ArrayType(StringType())),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

FETCH_LEDGER = StructType(
    [
        StructField("location_id", StringType()),
        StructField("last_retrieved_date", StringType()),
        StructField("successful_calls", LongType()),
        StructField("needs_data", BooleanType()),
        StructField("ingest_seq", LongType()),
    ]
)

# Survey export columns: geography id, area name and the raw estimates, all text.
CENSUS_ESTIMATE_COLUMNS = (
    "b01003_001e", "b19013_001e", "b17001_002e", "b22010_002e",
    "b02001_002e", "b02001_003e", "b02001_004e", "b02001_005e",
    "b02001_006e", "b02001_007e", "b02001_008e",
    "b15003_017e", "b15003_022e", "b15003_023e", "b15003_025e",
)
CENSUS_ESTIMATES = StructType(_strings("geo_id", "name", *CENSUS_ESTIMATE_COLUMNS))

ZIP_BOUNDARIES = StructType(
    _strings("zcta5ce20", "geoid20", "geometry")
    + [
        StructField("srid", IntegerType()),
        StructField("aland20", LongType()),
        StructField("awater20", LongType()),
    ]
)

SEARCHED_ZIPS = StructType(_strings("line"))

ZIP_STATES = StructType(_strings("zip_code", "state"))

TABLE_SCHEMAS = {
    "price_observations": PRICE_OBSERVATIONS,
    "product_pages": PRODUCT_PAGES,
    "location_pages": LOCATION_PAGES,
    "stores": STORES,
    "geocodes": GEOCODES,
    "fetch_ledger": FETCH_LEDGER,
    "census_estimates": CENSUS_ESTIMATES,
    "zip_boundaries": ZIP_BOUNDARIES,
    "searched_zips": SEARCHED_ZIPS,
    "zip_states": ZIP_STATES,
}
