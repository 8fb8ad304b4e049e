"""The per-store refresh ledger: which stores need new product data.

The ledger is an append-only log of rows per store; the last row of a store
(largest ingest_seq) is its state.  Every operator here returns a new ledger
snapshot and never rewrites its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions import pad_id, parse_ymd
from shelfstats.operators.cleaning import keep_last

LEDGER_COLUMNS = ["location_id", "last_retrieved_date", "successful_calls", "needs_data", "ingest_seq"]
REFRESH_DAYS = 7


def is_stale(date_text: F.Column, as_of: str, days: int = REFRESH_DAYS) -> F.Column:
    """True when the date is missing, not a real year-month-day date, or at
    least ``days`` before ``as_of``; a date after ``as_of`` is fresh."""
    parsed = parse_ymd(date_text)
    return parsed.isNull() | (F.datediff(F.lit(as_of).cast("date"), parsed) >= days)


def refresh_ledger(ledger: DataFrame, as_of: str, days: int = REFRESH_DAYS) -> DataFrame:
    """Last row per zero-padded store id with needs_data recomputed."""
    padded = ledger.withColumn("location_id", pad_id("location_id"))
    last = keep_last(padded, ["location_id"], "ingest_seq")
    return last.withColumn("needs_data", is_stale(F.col("last_retrieved_date"), as_of, days)).select(
        *LEDGER_COLUMNS
    )


def seed_ledger(refreshed: DataFrame, stores: DataFrame) -> DataFrame:
    """Add a row for every listed store the ledger lacks, marked as needing
    data; existing rows, also of unknown stores, stay as they are."""
    listed = stores.select(pad_id("location_id").alias("location_id")).where(
        F.col("location_id").isNotNull()
    ).distinct()
    new = listed.join(refreshed.select("location_id"), "location_id", "left_anti").select(
        "location_id",
        F.lit(None).cast("string").alias("last_retrieved_date"),
        F.lit(0).cast("bigint").alias("successful_calls"),
        F.lit(True).alias("needs_data"),
        F.lit(None).cast("bigint").alias("ingest_seq"),
    )
    return refreshed.unionByName(new)


def ledger_order() -> list[F.Column]:
    """Ledger order: existing rows by ingest_seq, then seeded rows by id."""
    return [F.col("ingest_seq").asc_nulls_last(), F.col("location_id").asc()]


def ranked_batch(stale: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in ledger order and their rank from 1."""
    first = stale.orderBy(*ledger_order()).limit(n)
    # The window ranks at most n rows.
    rank = F.row_number().over(Window.orderBy(*ledger_order())).cast("int")
    return first.select("location_id", rank.alias("batch_rank"))


def refresh_batch(seeded: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` stale stores in ledger order, and the stale backlog.

    The top-n is taken with an ordered limit; the backlog is a scalar
    subquery over all stale rows, so no single task sees the whole ledger.
    """
    stale = seeded.where(F.col("needs_data"))
    backlog = stale.agg(F.count(F.lit(1))).scalar()
    return ranked_batch(stale, n).withColumn("backlog", backlog)


def successful_fetches(pages: DataFrame) -> DataFrame:
    """(padded store id, day) pairs with at least one status-200 product page."""
    return (
        pages.where(F.col("status") == 200)
        .select(pad_id("location_id").alias("location_id"), "date_retrieved")
        .distinct()
    )


def record_fetches(refreshed: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each store's number of successful fetch days to its call count and
    set its last date to the latest fetch; other stores are unchanged."""
    per_store = successful_fetches(pages).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("_fetches"), F.max("date_retrieved").alias("_last")
    )
    joined = refreshed.join(per_store, "location_id", "left")
    return joined.select(
        "location_id",
        F.when(F.col("_fetches") > 0, F.date_format("_last", "yyyy-MM-dd"))
        .otherwise(F.col("last_retrieved_date"))
        .alias("last_retrieved_date"),
        (F.col("successful_calls") + F.coalesce(F.col("_fetches"), F.lit(0))).cast("bigint").alias("successful_calls"),
        "needs_data",
        "ingest_seq",
    )


def cycle_batch(seeded: DataFrame, pages: DataFrame, as_of: str, n: int = 10) -> DataFrame:
    """Stale stores, first ``n`` in ledger order, that have a successful page
    landed on ``as_of``; a stale store without one does not take a slot."""
    landed = successful_fetches(pages.where(F.col("date_retrieved") == F.lit(as_of).cast("date")))
    candidates = seeded.where(F.col("needs_data")).join(
        landed.select("location_id"), "location_id", "left_semi"
    )
    return candidates.orderBy(*ledger_order()).limit(n).select("location_id")


def apply_cycle(seeded: DataFrame, batch: DataFrame, as_of: str) -> DataFrame:
    """Ledger after a cycle: batch stores get ``as_of`` and one more call."""
    flagged = seeded.join(batch.withColumn("in_batch", F.lit(True)), "location_id", "left").withColumn(
        "in_batch", F.coalesce(F.col("in_batch"), F.lit(False))
    )
    return flagged.select(
        "location_id",
        F.when(F.col("in_batch"), F.date_format(F.lit(as_of).cast("date"), "yyyy-MM-dd")).otherwise(F.col("last_retrieved_date")).alias("last_retrieved_date"),
        (F.col("successful_calls") + F.col("in_batch").cast("bigint")).alias("successful_calls"),
        "needs_data",
        "ingest_seq",
        "in_batch",
    )
