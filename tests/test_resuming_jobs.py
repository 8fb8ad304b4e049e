"""Jobs that keep state continue from it when they run again."""

import datetime as dt

from pyspark.sql import functions as F

from shelfstats.operators.cleaning import clean_observations
from shelfstats.plans import acquisition
from shelfstats.sources.schemas import PRICE_OBSERVATIONS
from shelfstats.sources.tables import read_table
from shelfstats.streaming import product_stats


def observation(day, seq, brand="B"):
    return ("p1", "u", brand, "Large Eggs", "Dairy", "00000001", "3.00", "0", "HIGH", "12 ct", "UNIT", day, seq)


def land(spark, rows, folder):
    spark.createDataFrame(rows, PRICE_OBSERVATIONS).coalesce(1).write.mode("append").parquet(f"{folder}/price_observations.parquet")


def test_statistics_that_vanish_hide_the_older_ones(spark, tmp_path):
    table, log, day = str(tmp_path / "clean"), str(tmp_path / "log"), dt.date(2025, 3, 1)
    later = spark.createDataFrame([observation(day, 5)], PRICE_OBSERVATIONS)
    earlier = spark.createDataFrame([observation(day, 1, brand=None)], PRICE_OBSERVATIONS)
    product_stats.update_product_stats(later, table, log, 0)
    assert product_stats.read_product_stats(spark, log).count() == 1
    product_stats.update_product_stats(earlier, table, log, 1)
    assert product_stats.read_product_stats(spark, log).count() == 0


def test_ingested_rows_sort_after_the_log(spark, tiny, tmp_path):
    state = str(tmp_path / "state")
    first = acquisition.ingest_product_pages(spark, tiny, state)
    top, rows = first.agg(F.max("ingest_seq")).first()[0], first.count()
    second = acquisition.ingest_product_pages(spark, tiny, state)
    assert second.count() == rows
    assert second.agg(F.min("ingest_seq")).first()[0] > top


def test_discovery_and_cycles_continue(spark, small, tmp_path):
    state, folder = str(tmp_path / "state"), str(tmp_path / "raw")
    read_table(spark, small, "stores").limit(1).write.parquet(f"{folder}/stores.parquet")
    read_table(spark, small, "location_pages").write.parquet(f"{folder}/location_pages.parquet")
    assert acquisition.discover_stores(spark, folder, state).count() > 0
    assert acquisition.discover_stores(spark, folder, state).count() == 0
    days = [r[0] for r in read_table(spark, small, "product_pages").select(F.date_format("date_retrieved", "yyyy-MM-dd")).distinct().collect()]
    before, last = sorted(days)[-2:]
    fetched = {r[0] for r in acquisition.refresh_cycle(spark, small, before, state=state).where("in_batch").select("location_id").collect()}
    after = acquisition.refresh_cycle(spark, small, last, state=state)
    assert fetched
    assert {r[0] for r in after.where(F.col("last_retrieved_date") >= before).select("location_id").collect()} >= fetched
