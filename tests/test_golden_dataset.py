"""The ZIP-by-category dataset on a small hand-computed case."""

import datetime as dt

import pytest

from shelfstats.operators.census import CENSUS_MEASURES
from shelfstats.plans.dataset import build_stages
from shelfstats.sources import schemas

D1, D8 = dt.date(2025, 3, 1), dt.date(2025, 3, 8)


def observations(spark):
    rows = [
        # seq, product, store, description, size, regular, promo, date, stock
        (1, "p1", "1", "Large Eggs", "12 ct", "0", "0", D1, "Unknown"),
        (2, "p1", "1", "Large Eggs", "12 ct", "3", "0", D1, "HIGH"),
        (3, "p1", "00000001", "Large Eggs", "12 ct", "99", "0", D1, "HIGH"),
        (4, "p1", "1", "Large Eggs", "12 ct", "9", "6", D8, "HIGH"),
        (5, "p2", "1", "Liquid Egg", "16 oz", "4", "0", D1, "HIGH"),
        (6, "p1", "2", "Large Eggs", "12 ct", "9", "0", D1, "HIGH"),
        (7, "p3", "2", "Bread", "20 oz", "5", "0", D1, "HIGH"),
    ]
    data = [
        (p, "upc", "Brand", d, "Dairy", s, r, pr, st, size, "UNIT", date, seq)
        for seq, p, s, d, size, r, pr, date, st in rows
    ]
    return spark.createDataFrame(data, schemas.PRICE_OBSERVATIONS)


def stores(spark):
    base = [("00000001", "A"), ("00000002", "B"), ("00000003", "C")]
    return spark.createDataFrame(
        [(i, f"Store {i}", i[-1], chain, "1", f"{i[-1]} Main St", "Town", "MA", "99999") for i, chain in base],
        schemas.STORES,
    )


def geocodes(spark):
    def answer(lat, lng, zip_code):
        return [((( lat, lng),), [(zip_code, ["postal_code"])])]

    return spark.createDataFrame(
        [
            ("1 Main St, Town, MA, USA", answer(40.0, -80.0, "01001")),
            ("2 Main St, Town, MA, USA", answer(42.0, -82.0, "01001")),
            ("3 Main St, Town, MA, USA", answer(41.0, -81.0, "01002")),
        ],
        schemas.GEOCODES,
    )


def census(spark):
    labels = ("Geography", "Geographic Area Name", *["label"] * len(CENSUS_MEASURES))
    values = ["1000", "50000", *["100"] * (len(CENSUS_MEASURES) - 2)]
    rows = [labels] + [(f"860Z200US{z}", f"ZCTA5 {z}", *values) for z in ("01001", "01002")]
    return spark.createDataFrame(rows, schemas.CENSUS_ESTIMATES)


def boundaries(spark):
    return spark.createDataFrame(
        [(z, z, "POLYGON ((0 0, 1 0, 1 1, 0 0))", 4269, 10, 1) for z in ("01001", "01002")],
        schemas.ZIP_BOUNDARIES,
    )


@pytest.mark.parametrize("weighted,egg_keywords", [(True, {"large": 3, "liquid": 2}), (False, {"large": 2, "liquid": 1})])
def test_golden_case(spark, weighted, egg_keywords):
    stages = build_stages(
        observations(spark), stores(spark), geocodes(spark), census(spark), boundaries(spark), weight_by_uom=weighted
    )
    rows = {r["product_category"]: r for r in stages.final.collect()}
    assert set(rows) == {"Egg", "Bread"}
    egg, bread = rows["Egg"], rows["Bread"]
    for r in (egg, bread):
        assert r["zip_code"] == "01001"
        assert r["store_count"] == 2
        assert dict(r["store_chain_distribution"]) == {"A": 1, "B": 1}
        assert (r["avg_latitude"], r["avg_longitude"]) == (41.0, -81.0)
        assert r["poverty_rate"] == pytest.approx(0.1)
    assert egg["avg_price"] == pytest.approx(0.5)
    assert (egg["min_price"], egg["max_price"]) == (0.25, 0.75)
    assert egg["median_price"] == pytest.approx(0.5)
    assert egg["price_volatility"] == pytest.approx(0.117851, abs=1e-6)
    assert egg["promo_frequency"] == pytest.approx(0.166667, abs=1e-6)
    assert egg["avg_product_count"] == 1.0
    assert dict(egg["zip_keyword_frequency"]) == egg_keywords
    assert (bread["avg_price"], bread["min_price"], bread["max_price"], bread["median_price"]) == (0.25,) * 4
    assert (bread["price_volatility"], bread["promo_frequency"]) == (0.0, 0.0)
    assert dict(bread["zip_keyword_frequency"]) == {"other": 1}


def test_latest_price_follows_load_order_not_date(spark):
    rows = [
        ("p1", "u", "B", "Egg", "Dairy", "00000001", "2", "0", "HIGH", "1 ct", "UNIT", D8, 1),
        ("p1", "u", "B", "Egg", "Dairy", "00000001", "4", "0", "HIGH", "1 ct", "UNIT", D1, 2),
    ]
    stages = build_stages(
        spark.createDataFrame(rows, schemas.PRICE_OBSERVATIONS), stores(spark), geocodes(spark), census(spark), boundaries(spark)
    )
    r = stages.product_stats.first()
    assert r["most_recent_price"] == 4.0
    assert r["most_recent_date"] == D8


def test_inactive_first_row_does_not_hide_active_duplicate(spark):
    stages = build_stages(observations(spark), stores(spark), geocodes(spark), census(spark), boundaries(spark))
    kept = {r["ingest_seq"] for r in stages.clean.collect()}
    assert kept == {2, 4, 5, 6, 7}
