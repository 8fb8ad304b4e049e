"""Availability by income band on rows small enough to work out by hand."""

from shelfstats.operators.trends import availability_by_income


def test_choice_is_averaged_over_stores_and_stock_outs_over_rows(spark):
    out = " temporarily_out_of_stock "
    rows = [
        ("s1", "egg", "p1", "A", "HIGH"), ("s1", "egg", "p1", "A", out), ("s1", "egg", "p2", "a", None), ("s1", "egg", "p3", None, "LOW"),
        ("s2", "egg", "p1", None, out), ("s3", "egg", "p1", "A", "HIGH"), ("s3", "bread", "p9", "B", out),
        ("no zip", "egg", "p1", "A", "LOW"), ("no census", "egg", "p1", "A", "LOW"),
    ]
    clean = spark.createDataFrame(rows, "location_id string, product_category string, product_id string, brand string, stock_level string")
    stores = spark.createDataFrame(
        [("s1", "00001"), ("s2", "00002"), ("s3", "00003"), ("no zip", None), ("no census", "99999")], "location_id string, zip_code string"
    )
    rates = spark.createDataFrame([("00001", 39999.0), ("00002", 0.0), ("00003", 100000.0)], "zip_code string, median_household_income double")
    found = {tuple(r) for r in availability_by_income(clean, stores, rates).collect()}
    assert found == {("egg", "under_40k", 2, 2.0, 1.0, 0.4), ("egg", "100k_plus", 1, 1.0, 1.0, 0.0), ("bread", "100k_plus", 1, 1.0, 1.0, 1.0)}


def test_no_observations_give_no_rows(spark):
    clean = spark.createDataFrame([], "location_id string, product_category string, product_id string, brand string, stock_level string")
    stores = spark.createDataFrame([], "location_id string, zip_code string")
    rates = spark.createDataFrame([], "zip_code string, median_household_income double")
    assert availability_by_income(clean, stores, rates).count() == 0
