"""Data-quality reports on the raw observation log and the refresh ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions import is_decimal, pad_id, parse_ymd, strip_ws
from shelfstats.operators.cleaning import DEDUP_KEYS, active_observations, standardize_observations
from shelfstats.operators.stats import describe
from shelfstats.session import output_path
from shelfstats.sources.sinks import write_and_reload


def _blank(c: F.Column) -> F.Column:
    return c.isNull() | (strip_ws(c) == "")


def _bad_number(c: F.Column) -> F.Column:
    return c.isNotNull() & (strip_ws(c) != "") & ~is_decimal(c)


def validate_observations(raw: DataFrame) -> DataFrame:
    """One row per raw row and reason the cleaning would silently change it:
    bad_price, missing_price, missing_date or no_quantity."""
    reasons = F.array(
        F.when(_bad_number(F.col("regular_price")) | _bad_number(F.col("promo_price")), F.lit("bad_price")),
        F.when(_blank(F.col("regular_price")), F.lit("missing_price")),
        F.when(F.col("date_retrieved").isNull(), F.lit("missing_date")),
        F.when(_blank(F.col("size")) | ~F.col("size").rlike("[0-9]"), F.lit("no_quantity")),
    )
    flagged = raw.select("ingest_seq", "location_id", F.explode(F.array_compact(reasons)).alias("reason"))
    # Rows equal in ingest_seq are copies of one load; report them once.
    return flagged.dropDuplicates(["ingest_seq", "reason"])


def store_product_pairs(raw: DataFrame) -> DataFrame:
    """Distinct (padded store, product) pairs among active rows; a null
    product id counts as one value."""
    pairs = active_observations(raw).select("location_id", "product_id").distinct()
    return pairs.agg(F.count(F.lit(1)).alias("pair_count"))


def repeat_profile(raw: DataFrame) -> DataFrame:
    """How often each product repeats per store among active rows.

    The exact quartiles keep one count per distinct repeat count, which is
    bounded by the number of fetch days, not by the number of pairs.
    """
    per_pair = active_observations(raw).groupBy("location_id", "product_id").agg(
        F.count(F.lit(1)).cast("double").alias("n")
    )
    d = describe(per_pair.withColumn("_all", F.lit(1)), ["_all"], "n")
    return d.select(
        F.col("count").alias("pairs"), "mean", "std", "min", "q1", "median", "q3", "max"
    )


def id_length_profile(raw: DataFrame) -> DataFrame:
    """Rows per stored store-id length; a null id counts as length 3."""
    length = F.length(F.coalesce(F.col("location_id"), F.lit("nan"))).cast("int")
    return raw.groupBy(length.alias("id_length")).agg(F.count(F.lit(1)).alias("row_count"))


def cleaning_stage_counts(raw: DataFrame) -> DataFrame:
    """Rows in, after dropping inactive rows and after deduplication."""
    active = active_observations(raw)
    deduped = active.select(*DEDUP_KEYS).distinct().agg(F.count(F.lit(1)))
    counts = standardize_observations(raw).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(
            ~(
                F.lower(F.col("stock_level")).eqNullSafe("unknown")
                & (F.col("regular_price") == 0)
                & (F.col("promo_price") == 0)
            )
        ).alias("rows_after_inactive"),
    )
    return counts.withColumn("rows_after_dedup", deduped.scalar()).withColumn(
        "duplicate_rows", F.col("rows_after_inactive") - F.col("rows_after_dedup")
    )


def duplicate_fetch_report(raw: DataFrame) -> DataFrame:
    """Product, store and day groups seen more than once among active rows:
    rows, distinct regular prices and the row cleaning keeps."""
    groups = active_observations(raw).groupBy(*DEDUP_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("regular_price").alias("n_prices"),
        F.min("ingest_seq").alias("kept_ingest_seq"),
    )
    return groups.where(F.col("n_rows") > 1)


def late_observation_report(raw: DataFrame, lateness_days: int = 7, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Rows loaded at least ``lateness_days`` after a later-dated row.

    prior_max_date is a running maximum over load order.  Instead of one
    global ordered window, load order is cut into contiguous slices of about
    ``rows_per_bucket`` rows, stored with their number: a small table of
    per-slice maxima gives each slice the maximum of all earlier ones, and a
    window inside each slice does the rest.  The slices follow sampled row
    counts, so gaps in ingest_seq do not make some of them larger.
    """
    rows = raw.select("ingest_seq", pad_id("location_id").alias("location_id"), "date_retrieved")
    slices = rows.repartitionByRange(1 + raw.count() // rows_per_bucket, "ingest_seq")
    numbered = slices.withColumn("_b", F.spark_partition_id())
    bucketed = write_and_reload(numbered, output_path(raw.sparkSession, "load_order"))
    bucket_max = bucketed.groupBy("_b").agg(F.max("date_retrieved").alias("_bmax"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = bucket_max.select("_b", F.max("_bmax").over(before).alias("_prefix"))
    inside = Window.partitionBy("_b").orderBy("ingest_seq").rangeBetween(Window.unboundedPreceding, -1)
    running = bucketed.withColumn("_inside", F.max("date_retrieved").over(inside))
    joined = running.join(prefix, "_b", "left").withColumn(
        "prior_max_date", F.greatest(F.col("_inside"), F.col("_prefix"))
    )
    late = joined.where(F.col("date_retrieved").isNotNull()).withColumn(
        "days_late", F.datediff(F.col("prior_max_date"), F.col("date_retrieved"))
    ).where(F.col("days_late") >= lateness_days)
    # Copies of one load share an ingest_seq and are reported once.
    return late.select(
        "ingest_seq", "location_id", "date_retrieved", "prior_max_date", F.col("days_late").cast("int")
    ).dropDuplicates(["ingest_seq"])


def ledger_anomalies(ledger: DataFrame, stores: DataFrame) -> DataFrame:
    """Ledger rows with a missing or unreadable date, an unknown store, or a
    later row for the same store; one row per ledger row and issue."""
    rows = ledger.withColumn("location_id", pad_id("location_id")).dropDuplicates(["ingest_seq"])
    latest = rows.groupBy("location_id").agg(F.max("ingest_seq").alias("_latest"))
    known = stores.select(pad_id("location_id").alias("location_id")).distinct().withColumn("_known", F.lit(True))
    d = F.col("last_retrieved_date")
    missing = d.isNull() | (strip_ws(d) == "") | (d == "nan")
    issues = F.array(
        F.when(missing, F.lit("missing_date")),
        F.when(~missing & parse_ymd(d).isNull(), F.lit("bad_date")),
        F.when(F.col("_known").isNull(), F.lit("unknown_store")),
        F.when(F.col("ingest_seq") < F.col("_latest"), F.lit("superseded")),
    )
    joined = rows.join(latest, "location_id", "left").join(known, "location_id", "left")
    return joined.select(
        "ingest_seq", "location_id", F.explode(F.array_compact(issues)).alias("issue")
    )
