"""Column functions on hand-computed edge cases."""

import pytest
from pyspark.sql import functions as F

from shelfstats.functions import (
    classify,
    clean_token,
    extract_zip,
    full_address,
    pad_id,
    parse_ymd,
    promo_frequency,
    search_radius,
    size_quantity,
    size_uom,
    to_number,
    tokenize,
    unit_price,
    week_start,
)


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [("1200345", "01200345"), ("123456789", "123456789"), (None, None)])
def test_pad_id_pads_and_never_truncates(spark, value, expected):
    assert one(spark, pad_id("x"), value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [("Veggie Bread", "Egg"), ("Rye BREAD", "Bread"), ("Milk", "Other"), ("Eggnog", "Egg"), (None, "Other")],
)
def test_classify_first_matching_rule_wins(spark, value, expected):
    assert one(spark, classify("x"), value) == expected


@pytest.mark.parametrize(
    "size,quantity,uom",
    [
        ("12 ct", 12.0, "ct"),
        ("1/2 gal", 1.0, "gal"),
        ("6 ct / 2 oz", 6.0, "ct / 2 oz"),
        ("each", -1.0, "each"),
        ("12", 12.0, "unit"),
        ("fl. oz 8", -1.0, "fl. oz 8"),
        (None, -1.0, None),
        ("", -1.0, None),
        ("  ", -1.0, None),
        (".", -1.0, "unit"),
        ("1.2.3 lb", -1.0, "lb"),
        ("12 oz ", 12.0, "oz"),
    ],
)
def test_size_parsing(spark, size, quantity, uom):
    row = spark.createDataFrame([(size,)], "x string").select(
        size_quantity("x").alias("q"), size_uom("x").alias("u")
    ).first()
    assert row["q"] == quantity
    assert row["u"] == uom


@pytest.mark.parametrize(
    "text,default,expected",
    [
        ("3.49", 0.0, 3.49), (" 4 ", 0.0, 4.0), ("abc", 0.0, 0.0), ("N/A", 0.0, 0.0), ("$4.19", 0.0, 0.0),
        ("", 0.0, 0.0), (None, 0.0, 0.0), ("250,000+", None, None), ("-", None, None), ("2,500-", None, None),
        ("NaN", None, None), ("1e3", None, None), (".5", None, 0.5),
    ],
)
def test_to_number(spark, text, default, expected):
    assert one(spark, to_number("x", default), text) == expected


def test_unit_price_divides_and_nulls_zero_quantity(spark):
    df = spark.createDataFrame([(3.0, -1.0), (3.0, 0.0), (3.0, 12.0)], "p double, q double")
    assert [r[0] for r in df.select(unit_price("p", "q")).collect()] == [-3.0, None, 0.25]


def test_full_address_prints_missing_parts_as_nan(spark):
    df = spark.createDataFrame([("1 Main St", None, "OH")], "a string, c string, s string")
    assert df.select(full_address("a", "c", "s")).first()[0] == "1 Main St, nan, OH, USA"


@pytest.mark.parametrize("name,expected", [("ZCTA5 01001", "01001"), ("Geographic Area Name", None), ("ZCTA5 123456", "12345")])
def test_extract_zip(spark, name, expected):
    assert one(spark, extract_zip("x"), name) == expected


@pytest.mark.parametrize("pop,expected", [(100001.0, 15), (100000.0, 25), (50000.0, 50), (20000.0, 100), (None, 100)])
def test_search_radius(spark, pop, expected):
    assert one(spark, search_radius("x"), pop, "x double") == expected


def test_keyword_tokens(spark):
    df = spark.createDataFrame([("Farm™ Cage-Free 12 EGGS Breads",)], "d string")
    tokens = df.select(F.explode(tokenize("d")).alias("t")).select(clean_token("t").alias("k"))
    words = [r["k"] for r in tokens.collect() if r["k"] and r["k"] not in ("egg", "eggs", "bread")]
    assert words == ["farm", "cagefree", "breads"]


@pytest.mark.parametrize("n,total,expected", [(1, 8, 0.12), (23, 40, 0.57), (0, 0, 0.0), (1, 3, 0.33)])
def test_promo_frequency_rounds_half_to_even(spark, n, total, expected):
    df = spark.createDataFrame([(n, total)], "n bigint, t bigint")
    assert df.select(promo_frequency("n", "t")).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [("2025-03-04", "2025-03-04"), ("2025-3-4", "2025-03-04"), ("03/04/2025", None), ("2025-02-30", None),
     ("", None), ("nan", None), (None, None)],
)
def test_parse_ymd(spark, text, expected):
    value = one(spark, parse_ymd("x"), text)
    assert (value.isoformat() if value else None) == expected


@pytest.mark.parametrize("day,monday", [("2025-03-10", "2025-03-10"), ("2025-03-16", "2025-03-10"), ("2025-03-12", "2025-03-10")])
def test_week_start_is_monday(spark, day, monday):
    assert one(spark, week_start(F.col("x").cast("date")), day).isoformat() == monday
