"""How far the people of a ZIP are from known stores.

Places are points on a sphere.  Space around it is cut into cubes; whatever lies
within a cube's width of a point is in the point's cube or in one next to it.
Stores are therefore joined to ZIPs by cube, not every store to every ZIP, and
neither the poles nor the date line need special care.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.functions import search_radius
from shelfstats.session import output_path
from shelfstats.sources.sinks import write_and_reload

EARTH_RADIUS = 3958.8  # miles
SPHERE = 2 * EARTH_RADIUS  # no two places are further apart in a straight line
WIDENING = 4  # how much wider the cubes of each further search are
_MARGIN = 1 + 1e-9  # keeps rounding from moving a place on the radius out of reach
_POINT = r"(-?[0-9.]+(?:[eE][-+]?[0-9]+)?)\s+(-?[0-9.]+(?:[eE][-+]?[0-9]+)?)"


def polygon_centres(boundaries: DataFrame) -> DataFrame:
    """Per ZIP, the middle of its polygon's extent in both directions."""

    def middle(group: int) -> Column:
        values = F.transform(F.regexp_extract_all("geometry", F.lit(_POINT), F.lit(group)), lambda x: x.cast("double"))
        return (F.array_min(values) + F.array_max(values)) / 2

    return boundaries.select(F.col("zcta5ce20").alias("zip_code"), middle(2).alias("latitude"), middle(1).alias("longitude"))


def miles_between(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance in miles (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    inner = half(latitude, other_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(inner, F.lit(1.0))))


def _cube(width: Column) -> list[Column]:
    """The cube that a row's place lies in, by its three whole coordinates."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    along = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return [F.floor(EARTH_RADIUS * x / (width * _MARGIN)) for x in along]


def _near(places: DataFrame, stores: DataFrame, widths: list[float]) -> DataFrame:
    """Each place joined to the stores in the cubes around it, with ``miles``.

    ``places`` has a ``width``, one of ``widths``; every store within that many
    miles is found, and some beyond.
    """
    around = F.sequence(F.lit(-1), F.lit(1))
    cubes = places.withColumns(dict(zip(("_x", "_y", "_z"), _cube(F.col("width")))))
    for axis in ("_x", "_y", "_z"):
        cubes = cubes.withColumn("_step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    sized = stores.withColumn("width", F.explode(F.array(*(F.lit(float(w)) for w in widths))))
    x, y, z = _cube(F.col("width"))
    located = sized.select(
        "width", x.alias("_x"), y.alias("_y"), z.alias("_z"),
        "location_id", F.col("latitude").alias("_latitude"), F.col("longitude").alias("_longitude"),
    )
    miles = miles_between(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude"))
    return cubes.join(located, ["width", "_x", "_y", "_z"]).withColumn("miles", miles)


def _nearest() -> Column:
    return F.min(F.struct("miles", "location_id")).alias("nearest")


def store_access(rates: DataFrame, boundaries: DataFrame, geocoded_stores: DataFrame) -> DataFrame:
    """Per populated ZIP with a boundary: stores within its search radius, and the nearest store.

    The first search covers each ZIP's radius.  ZIPs without a store in it are
    searched again in ever wider cubes; few are left after the first.  Of equally
    near stores the one of smallest id counts.  Both nearest columns are null only
    if no store has coordinates.
    """
    spark = rates.sparkSession
    populated = rates.where("total_population > 0").select("zip_code", search_radius("total_population").alias("radius"))
    places = populated.join(polygon_centres(boundaries), "zip_code").withColumn("width", F.col("radius").cast("double"))
    places = write_and_reload(places, output_path(spark, "zip_centres"))
    stores = geocoded_stores.where("latitude is not null and longitude is not null").select("location_id", "latitude", "longitude")
    stores = write_and_reload(stores, output_path(spark, "store_places"))
    widths = [r[0] for r in places.select("width").distinct().collect()]  # at most the four search radii

    within = _near(places, stores, widths or [1.0]).where(F.col("miles") <= F.col("radius"))
    counted = within.groupBy("zip_code").agg(F.count("*").alias("stores_in_radius"), _nearest())
    counted = write_and_reload(counted, output_path(spark, "stores_in_radius"))
    found, width = [counted.select("zip_code", "nearest")], max(widths, default=SPHERE)
    pending = places.join(counted, "zip_code", "left_anti")
    while width < SPHERE and not pending.isEmpty():
        width = min(width * WIDENING, SPHERE)
        best = _near(pending.withColumn("width", F.lit(float(width))), stores, [width]).groupBy("zip_code").agg(_nearest())
        # A store beyond the width may have a nearer one in a cube not searched.
        sure = best if width == SPHERE else best.where(F.col("nearest.miles") <= width)
        found.append(write_and_reload(sure, output_path(spark, "nearest_stores")))
        pending = pending.join(found[-1], "zip_code", "left_anti")
    nearest = reduce(DataFrame.unionAll, found)
    return places.join(counted.drop("nearest"), "zip_code", "left").join(nearest, "zip_code", "left").select(
        "zip_code", "radius",
        F.coalesce("stores_in_radius", F.lit(0)).cast("bigint").alias("stores_in_radius"),
        F.col("nearest.location_id").alias("nearest_location_id"),
        F.col("nearest.miles").alias("nearest_miles"),
    )
