"""Ledger, search planning, flattening and cycle bookkeeping on small cases."""

import datetime as dt

from pyspark.sql import functions as F

from shelfstats.operators import ingest, ledger, search, stores
from shelfstats.plans.acquisition import run_refresh_cycle
from shelfstats.sources import responses, schemas
from shelfstats.sources.tables import read_table

AS_OF = "2025-03-10"


def ledger_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.FETCH_LEDGER)


def test_staleness_follows_dates(spark):
    rows = [
        ("1", "2025-03-03", 1, False, 1),
        ("2", "2025-03-04", 1, True, 2),
        ("3", "2025-3-5", 1, True, 3),
        ("4", "2025-02-30", 1, False, 4),
        ("5", None, 1, False, 5),
        ("6", "03/04/2025", 1, False, 6),
        ("7", "nan", 1, False, 7),
        ("8", "2025-03-20", 1, True, 8),
    ]
    out = {r["location_id"]: r["needs_data"] for r in ledger.refresh_ledger(ledger_rows(spark, rows), AS_OF).collect()}
    assert out == {
        "00000001": True, "00000002": False, "00000003": False, "00000004": True,
        "00000005": True, "00000006": True, "00000007": True, "00000008": False,
    }


def test_last_row_per_store_wins_and_seeding_adds_unknown_stores(spark):
    rows = [("1", "2025-03-09", 5, False, 2), ("00000001", "2025-01-01", 1, True, 1), ("999", "2025-03-09", 1, False, 3)]
    refreshed = ledger.refresh_ledger(ledger_rows(spark, rows), AS_OF)
    listed = spark.createDataFrame([("1",), ("2",)], "location_id string")
    seeded = {r["location_id"]: r for r in ledger.seed_ledger(refreshed, listed).collect()}
    assert seeded["00000001"]["successful_calls"] == 5 and not seeded["00000001"]["needs_data"]
    assert seeded["00000002"]["needs_data"] and seeded["00000002"]["successful_calls"] == 0
    assert seeded["00000002"]["ingest_seq"] is None
    assert "00000999" in seeded


def test_refresh_batch_orders_seeded_rows_last(spark):
    rows = [("3", None, 0, True, 9), ("1", None, 0, True, 4), ("2", "2025-03-09", 0, False, 1)]
    refreshed = ledger.refresh_ledger(ledger_rows(spark, rows), AS_OF)
    listed = spark.createDataFrame([("5",), ("4",)], "location_id string")
    batch = ledger.refresh_batch(ledger.seed_ledger(refreshed, listed), n=3).orderBy("batch_rank").collect()
    assert [r["location_id"] for r in batch] == ["00000001", "00000003", "00000004"]
    assert {r["backlog"] for r in batch} == {4}


def test_record_fetches_counts_distinct_successful_days(spark):
    refreshed = ledger.refresh_ledger(ledger_rows(spark, [("1", "2025-01-01", 2, True, 1)]), AS_OF)
    d1, d2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    pages = spark.createDataFrame(
        [(1, "1", "eggs", 1, 200, d1, None), (2, "1", "eggs", 2, 200, d1, None),
         (3, "00000001", "bread", 1, 200, d2, None), (4, "1", "eggs", 1, 500, dt.date(2025, 3, 5), None),
         (5, "7", "eggs", 1, 200, d2, None)],
        schemas.PRODUCT_PAGES,
    )
    r = ledger.record_fetches(refreshed, pages).first()
    assert (r["location_id"], r["successful_calls"], r["last_retrieved_date"]) == ("00000001", 4, "2025-03-02")


def test_search_plan_takes_every_third_then_drops_searched(spark):
    labels = [("Geography", "Geographic Area Name", *["label"] * 15)]
    zips = [(f"860Z200US{z:05d}", f"ZCTA5 {z:05d}", str(z * 30000), *["1"] * 14) for z in range(1, 8)]
    census = spark.createDataFrame(labels + zips, schemas.CENSUS_ESTIMATES)
    searched = spark.createDataFrame([(" 4 ",), ("",)], schemas.SEARCHED_ZIPS)
    plan = search.plan_store_search(census, searched).orderBy("plan_rank").collect()
    assert [(r["zip_code"], r["plan_rank"], r["radius"]) for r in plan] == [("00001", 1, 50), ("00007", 2, 15)]
    rounds = search.discovery_rounds(census, searched, n=1).orderBy("zip_code").collect()
    assert [(r["zip_code"], r["round"]) for r in rounds] == [("00001", 1), ("00007", 2)]


def test_ordered_positions_match_a_global_sort(spark, small):
    zips = search.census_counts(read_table(spark, small, "census_estimates")).select("zip_code").distinct()
    got = {r["zip_code"]: r["position"] for r in search.ordered_positions(zips, "zip_code").collect()}
    ordered = sorted(got)
    assert [got[z] for z in ordered] == list(range(len(ordered)))


def test_product_flattening_defaults_and_first_item(spark):
    item = ((3.0, 2.0), ("LOW",), "12 ct", "UNIT")
    second = ((9.0, 9.0), ("HIGH",), "6 ct", "UNIT")
    products = [
        ("p1", None, None, "Large Eggs", ["Dairy", "Breakfast"], [item, second]),
        ("p2", "u", "B", "Rye Bread", None, []),
        ("p3", "u", "B", "Milk", ["Dairy"], None),
    ]
    pages = spark.createDataFrame(
        [(10, "1", "eggs", 1, 200, dt.date(2025, 3, 1), (products, ((3,),))),
         (11, "1", "eggs", 2, 429, dt.date(2025, 3, 1), None)],
        schemas.PRODUCT_PAGES,
    )
    rows = {r["product_id"]: r for r in responses.flatten_product_pages(pages).collect()}
    assert rows["p1"]["brand"] == "Unknown" and rows["p1"]["category"] == "Dairy, Breakfast"
    assert (rows["p1"]["regular_price"], rows["p1"]["promo_price"], rows["p1"]["size"]) == (3.0, 2.0, "12 ct")
    assert (rows["p2"]["regular_price"], rows["p2"]["stock_level"], rows["p2"]["category"]) == (0.0, "Unknown", "")
    assert [r["position"] for r in responses.flatten_product_pages(pages).orderBy("position").collect()] == [0, 1, 2]
    kept = ingest.observation_rows(pages).collect()
    assert [r["product_id"] for r in kept] == ["p1"]


def test_relevance_filter_is_case_sensitive_on_category(spark):
    df = spark.createDataFrame(
        [("Breakfast, Dairy", "EGGS"), ("dairy", "eggs"), ("Bakery", "Rye Bread"), ("Bakery", "Bagels")],
        "category string, description string",
    )
    kept = [tuple(r) for r in ingest.filter_relevant(df).collect()]
    assert kept == [("Breakfast, Dairy", "EGGS"), ("Bakery", "Rye Bread")]


def test_geocoder_answers(spark):
    rows = [
        ("a", []),
        ("b", [(((1.0, 2.0),), [("Main", ["route"])])]),
        ("c", [(((3.0, 4.0),), [("01001", ["postal_code"])]), (((9.0, 9.0),), [("99999", ["postal_code"])])]),
        ("d", None),
    ]
    out = {r["full_address"]: tuple(r)[1:] for r in responses.flatten_geocodes(spark.createDataFrame(rows, schemas.GEOCODES)).collect()}
    assert out == {"a": (None, None, None), "b": (1.0, 2.0, None), "c": (3.0, 4.0, "01001"), "d": (None, None, None)}


def test_discovery_keeps_first_sighting_and_skips_known_ids(spark, small):
    sightings = responses.flatten_location_pages(read_table(spark, small, "location_pages"))
    known = read_table(spark, small, "stores")
    new = stores.discover_stores(sightings, known)
    padded_known = {r[0] for r in known.select(stores.pad_id("location_id")).collect()}
    assert not {r[0] for r in new.select(stores.pad_id("location_id")).collect()} & padded_known
    assert new.count() == new.select("location_id").distinct().count()


def test_page_coverage_first_landing_counts(spark):
    d = dt.date(2025, 3, 1)
    full = ([("p", "u", "b", "d", ["Dairy"], [])] * 50, ((120,),))
    short = ([("p", "u", "b", "d", ["Dairy"], [])] * 20, ((120,),))
    pages = spark.createDataFrame(
        [(1, "1", "eggs", 1, 200, d, full), (2, "1", "eggs", 2, 503, d, None), (3, "1", "eggs", 2, 200, d, short),
         (4, "1", "bread", 1, 200, d, short)],
        schemas.PRODUCT_PAGES,
    )
    out = {r["term"]: r for r in ingest.page_coverage(pages).collect()}
    eggs, bread = out["eggs"], out["bread"]
    assert (eggs["pages_ok"], eggs["products"], eggs["failed"], eggs["complete"]) == (1, 50, True, False)
    assert (bread["pages_ok"], bread["products"], bread["reported_total"], bread["complete"]) == (1, 20, 120, True)


def test_refresh_cycle_rerun_changes_nothing(spark, small, tmp_path):
    pages = read_table(spark, small, "product_pages")
    as_of = pages.agg(F.date_format(F.max("date_retrieved"), "yyyy-MM-dd")).first()[0]
    args = (read_table(spark, small, "fetch_ledger"), read_table(spark, small, "stores"), pages, as_of, "run-1",
            str(tmp_path / "obs"), str(tmp_path / "ledger"))
    first = sorted(tuple(r) for r in run_refresh_cycle(*args).collect())
    observed = spark.read.parquet(str(tmp_path / "obs")).count()
    second = sorted(tuple(r) for r in run_refresh_cycle(*args).collect())
    assert first == second
    assert spark.read.parquet(str(tmp_path / "obs")).count() == observed
    batch = [r for r in first if r[-1]]
    assert 0 < len(batch) <= 10
    assert all(r[1] == as_of for r in batch)
