"""Store access and least squares against brute force on made-up places and prices."""

import math
import random

import numpy as np

from shelfstats.operators.access import EARTH_RADIUS, polygon_centres, store_access
from shelfstats.operators.regression import least_squares
from shelfstats.operators.states import search_coverage, state_prices
from shelfstats.sources import schemas


def miles(a, b):
    (p, l), (q, m) = ((math.radians(x), math.radians(y)) for x, y in (a, b))
    inner = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(math.sqrt(min(inner, 1.0)))


def access(spark, zips, stores):
    """Run store_access on {zip: (population, latitude, longitude)} and {id: place}."""
    square = lambda lat, lon: f"POLYGON (({lon - 0.1} {lat - 0.1}, {lon + 0.1} {lat}, {lon} {lat + 0.1}, {lon - 0.1} {lat - 0.1}))"
    rates = spark.createDataFrame([(z, float(p)) for z, (p, *_) in zips.items()], "zip_code string, total_population double")
    bounds = spark.createDataFrame([(z, z, square(*place), 4269, 1, 1) for z, (_, *place) in zips.items() if z != "no-shape"], schemas.ZIP_BOUNDARIES)
    listed = spark.createDataFrame([(i, *(p or (None, None))) for i, p in stores.items()], "location_id string, latitude double, longitude double")
    return {r["zip_code"]: tuple(r)[1:] for r in store_access(rates, bounds, listed).collect()}


def test_access_equals_brute_force(spark):
    pick = random.Random(3)
    place = lambda: (pick.uniform(-89, 89), pick.uniform(-180, 180))
    near = lambda: (pick.uniform(39, 42), pick.uniform(-80, -76))
    zips = {f"z{i}": (pick.choice([1, 20_001, 50_001, 100_001]), *(near() if i % 3 else place())) for i in range(60)}
    zips |= {"east": (1, 10.0, 179.9), "pole": (1, 89.8, 0.0), "empty": (0, 40.0, -78.0), "no-shape": (9, 40.0, -78.0)}
    stores = {f"s{i}": near() for i in range(80)} | {"b": (10.0, -179.9), "a": (10.0, -179.9), "north": (89.8, 180.0), "unknown": None}
    found = access(spark, zips, stores)
    assert set(found) == set(zips) - {"empty", "no-shape"}
    for z, (radius, count, store, distance) in found.items():
        population, *centre = zips[z]
        apart = sorted((miles(centre, p), i) for i, p in stores.items() if p)
        assert radius == next(r for limit, r in ((100_000, 15), (50_000, 25), (20_000, 50), (-1, 100)) if population > limit)
        assert count == sum(d <= radius for d, _ in apart)
        assert math.isclose(distance, apart[0][0], rel_tol=1e-9) and store == apart[0][1]
    assert found["east"][2] == "a" and found["pole"][2] == "north"


def test_access_without_stores(spark):
    assert access(spark, {"z": (5, 40.0, -78.0)}, {"s": None}) == {"z": (100, 0, None, None)}
    assert access(spark, {"z": (0, 40.0, -78.0)}, {"s": (1.0, 1.0)}) == {}


def test_centre_of_polygons_with_several_rings(spark):
    text = "MULTIPOLYGON (((-80 40, -79.5 41.25, -80 40)), ((-70 30.5, -71 31, -70 30.5)))"
    row = polygon_centres(spark.createDataFrame([("z", "z", text, 4269, 1, 1)], schemas.ZIP_BOUNDARIES)).first()
    assert (row["latitude"], row["longitude"]) == (35.875, -75.0)


def test_fit_equals_lstsq_and_tells_when_there_is_none(spark):
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.normal(50_000, 9_000, 40), rng.uniform(0, 0.01, 40), rng.normal(size=40)])
    y = 3 + x @ [2e-5, 40, -0.5] + rng.normal(0, 0.1, 40)
    rows = [("good", v, *r) for v, r in zip(y, x.tolist())]
    rows += [("flat", 2.5, *r) for r in x.tolist()]
    rows += [("dependent", v, r[0], r[1], 2 * r[0] - 3e6 * r[1] + 1) for v, r in zip(y, x.tolist())]
    rows += [("constant", v, r[0], r[1], 0.1) for v, r in zip(y, x.tolist())]
    rows += [("few", v, *r) for v, r in zip(y[:3], x.tolist())]
    rows += [("exact", v, *r) for v, r in zip(y[:4], x.tolist())]
    df = spark.createDataFrame([(g, float(v), *map(float, r)) for g, v, *r in rows], "g string, y double, a double, b double, c double").repartition(7)
    found = {}
    for r in least_squares(df, "g", "y", ["a", "b", "c"]).collect():
        found.setdefault(r["g"], {})[r["term"]] = (r["coefficient"], r["r_squared"], r["rows"])
    full = np.column_stack([np.ones(40), x])
    expected = np.linalg.lstsq(full, y, rcond=None)[0]
    assert np.allclose([found["good"][t][0] for t in ("intercept", "a", "b", "c")], expected, rtol=1e-8)
    share = 1 - ((y - full @ expected) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert all(math.isclose(r2, share, rel_tol=1e-9) and n == 40 for _, r2, n in found["good"].values())
    assert math.isclose(found["flat"]["intercept"][0], 2.5) and abs(found["flat"]["b"][0]) < 1e-9 and found["flat"]["a"][1] is None
    for group, n in (("dependent", 40), ("constant", 40), ("few", 3)):
        assert set(found[group].values()) == {(None, None, n)} and len(found[group]) == 4
    assert math.isclose(found["exact"]["a"][1], 1.0)


def test_states(spark):
    states = spark.createDataFrame([("1", "MA"), ("2", "MA")], schemas.ZIP_STATES)
    rates = spark.createDataFrame([("1", 5.0), ("2", 6.0), ("3", 7.0), ("4", 0.0)], "zip_code string, total_population double")
    stores = spark.createDataFrame([("1",), ("1",), ("4",), (None,)], "zip_code string")
    assert {tuple(r) for r in search_coverage(rates, stores, states).collect()} == {("MA", 2, 1, 0.5), ("Unknown", 1, 0, 0.0)}
    prices = [("1", "Egg", 1.0, 0.5, 3.0, 0.2), ("2", "Egg", None, None, None, 0.4), ("9", "Egg", 4.0, 4.0, 4.0, 0.0)]
    table = spark.createDataFrame(prices, "zip_code string, product_category string, avg_price double, min_price double, max_price double, promo_frequency double")
    rows = {r["state"]: tuple(r)[2:] for r in state_prices(table, states).collect()}
    assert rows["Unknown"] == (1, 4.0, 4.0, 4.0, 0.0) and rows["MA"][:4] == (2, 1.0, 0.5, 3.0) and math.isclose(rows["MA"][4], 0.3)
