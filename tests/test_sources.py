"""CSV reading, key logs, incremental geocoding and census assembly."""

from shelfstats.operators.census import assemble_census
from shelfstats.operators.stores import geocode_stores, update_geocoded_stores
from shelfstats.sources import schemas
from shelfstats.sources.sinks import append_rows
from shelfstats.sources.tables import append_keys, read_csv_table, read_keys, read_table
from tests.frames import assert_same_rows, rows_of_spark


def test_csv_reader_keeps_zeros_and_nulls_na_tokens(spark, tmp_path):
    path = tmp_path / "obs.csv"
    path.write_text(
        'Product ID,Location ID,Regular Price,Date\n'
        '0001,00012345,3.49,2025-03-01\n'
        '0002,N/A,"1,5",\n'
    )
    schema = "product_id string, location_id string, regular_price double, date_retrieved date"
    from pyspark.sql.types import _parse_datatype_string

    df = read_csv_table(
        spark, str(path), _parse_datatype_string(schema),
        header_names={"product_id": "Product ID", "location_id": "Location ID",
                      "regular_price": "Regular Price", "date_retrieved": "Date"},
    )
    rows = sorted(tuple(r) for r in df.collect())
    assert rows[0][:3] == ("0001", "00012345", 3.49)
    assert rows[1][1:] == (None, None, None)


def test_one_large_csv_file_is_read_by_several_tasks(spark, tmp_path):
    path, limit = tmp_path / "stores.csv", "spark.sql.files.maxPartitionBytes"
    lines = ["location_id,store_name", *(f'"{n:08}","Store ""{n}"", north"' for n in range(20_000))]
    path.write_text("\n".join(lines) + "\n")
    before = spark.conf.get(limit)
    spark.conf.set(limit, "50000")
    try:
        df = read_csv_table(spark, str(path), schemas.STORES)
        assert df.rdd.getNumPartitions() > 5
        assert sorted(tuple(r) for r in df.select("location_id", "store_name").collect()) == [(f"{n:08}", f'Store "{n}", north') for n in range(20_000)]
    finally:
        spark.conf.set(limit, before)


def test_missing_csv_is_empty(spark, tmp_path):
    assert read_csv_table(spark, str(tmp_path / "absent"), schemas.STORES).count() == 0


def test_key_log_round_trip(spark, tmp_path):
    log = str(tmp_path / "searched")
    assert read_keys(spark, log).count() == 0
    append_keys(spark.createDataFrame([("01001",), ("00501",)], "zip_code string"), log)
    append_keys(spark.createDataFrame([("02002",)], "zip_code string"), log)
    assert sorted(r["line"] for r in read_keys(spark, log).collect()) == ["00501", "01001", "02002"]


def test_incremental_geocoding_equals_full(spark, small):
    stores, geocodes = read_table(spark, small, "stores"), read_table(spark, small, "geocodes")
    full = geocode_stores(stores, geocodes)
    first_half = geocode_stores(stores.where("location_id < '5'"), geocodes)
    updated = update_geocoded_stores(stores, first_half, geocodes)
    assert_same_rows(rows_of_spark(updated), rows_of_spark(full))


def test_assemble_and_append(spark):
    a = spark.createDataFrame([("01001", 1.0), ("01002", 2.0)], "zip_code string, total_population double")
    b = spark.createDataFrame([("01001", 5.0)], "zip_code string, poverty_count double")
    wide = {r["zip_code"]: tuple(r) for r in assemble_census([a, b]).collect()}
    assert wide == {"01001": ("01001", 1.0, 5.0), "01002": ("01002", 2.0, None)}
    both = append_rows(a, b).collect()
    assert len(both) == 3 and set(both[0].asDict()) == {"zip_code", "total_population", "poverty_count"}


def test_json_responses_read_with_declared_schema(spark, tiny, tmp_path):
    from shelfstats.sources.responses import flatten_product_pages
    from shelfstats.sources.tables import read_json_table

    pages = read_table(spark, tiny, "product_pages")
    pages.write.json(str(tmp_path / "pages"))
    back = read_json_table(spark, str(tmp_path / "pages"), "product_pages")
    assert_same_rows(rows_of_spark(flatten_product_pages(back)), rows_of_spark(flatten_product_pages(pages)))


def test_census_export_csv_reaches_counts(spark, tmp_path):
    from shelfstats.operators.census import census_counts
    from shelfstats.sources.schemas import CENSUS_ESTIMATE_COLUMNS
    from shelfstats.sources.tables import read_census_export

    header = ["GEO_ID", "NAME", *[c.upper() for c in CENSUS_ESTIMATE_COLUMNS]]
    label = ["Geography", "Geographic Area Name", *["Estimate!!Total"] * 15]
    row = ["860Z200US00501", "ZCTA5 00501", "1200", "250,000+", *["10"] * 13]
    (tmp_path / "census.csv").write_text("\n".join(",".join(f'"{v}"' for v in r) for r in (header, label, row)) + "\n")
    counts = census_counts(read_census_export(spark, str(tmp_path / "census.csv"))).collect()
    assert len(counts) == 1
    assert (counts[0]["zip_code"], counts[0]["total_population"], counts[0]["median_household_income"]) == ("00501", 1200.0, None)
