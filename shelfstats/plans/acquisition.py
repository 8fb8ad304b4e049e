"""Acquisition jobs: landed responses, the refresh ledger and store discovery.

Jobs that need a reference day default to one derived from the landed data:
the day after the latest landed product page for ledger staleness, and the
latest landed day itself for a refresh cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.functions import pad_id
from shelfstats.operators import ingest as ingest_ops
from shelfstats.operators import ledger as ledger_ops
from shelfstats.operators import search as search_ops
from shelfstats.operators import stores as store_ops
from shelfstats.operators.census import census_counts, census_rates
from shelfstats.session import day_after_latest, folder_names, latest_day, output_path, path_exists
from shelfstats.sources import responses
from shelfstats.sources.schemas import STORES
from shelfstats.sources.sinks import append_new_stores, append_observations, last_ingest_seq, write_and_reload, write_table
from shelfstats.sources.tables import read_keys, read_table


def _as_of(spark: SparkSession, folder: str, as_of: str | None) -> str:
    return as_of or day_after_latest(read_table(spark, folder, "product_pages"))


def flatten_product_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product of every successful product search page."""
    return responses.flatten_product_pages(read_table(spark, folder, "product_pages"))


def flatten_location_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per store sighting of every successful store search response."""
    return responses.flatten_location_pages(read_table(spark, folder, "location_pages"))


def flatten_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates and postal code of each stored geocoder answer."""
    return responses.flatten_geocodes(read_table(spark, folder, "geocodes"))


def page_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Products landed against the reported total, per product search."""
    return ingest_ops.page_coverage(read_table(spark, folder, "product_pages"))


def refreshed_ledger(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    return ledger_ops.refresh_ledger(read_table(spark, folder, "fetch_ledger"), _as_of(spark, folder, as_of))


def seeded_ledger(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    return ledger_ops.seed_ledger(refreshed_ledger(spark, folder, as_of), read_table(spark, folder, "stores"))


def refresh_ledger(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Last ledger row per store with staleness recomputed, as a new snapshot."""
    return write_and_reload(refreshed_ledger(spark, folder, as_of), output_path(spark, "ledger"))


def seed_ledger(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """The refreshed ledger plus a stale row for every unknown listed store,
    as a new snapshot."""
    return write_and_reload(seeded_ledger(spark, folder, as_of), output_path(spark, "ledger"))


def refresh_batch(spark: SparkSession, folder: str, as_of: str | None = None, n: int = 10) -> DataFrame:
    """The next ``n`` stale stores in ledger order, with the backlog size."""
    return ledger_ops.refresh_batch(seeded_ledger(spark, folder, as_of), n)


def record_fetches(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """The refreshed ledger updated with successful fetches, as a new snapshot."""
    updated = ledger_ops.record_fetches(
        refreshed_ledger(spark, folder, as_of), read_table(spark, folder, "product_pages")
    )
    return write_and_reload(updated, output_path(spark, "ledger"))


def ingest_product_pages(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Append egg and bread rows of landed pages to the observation log in
    ``state`` (by default a new one) and return the appended rows.

    Their ingest_seq continues that of the log.
    """
    path = f"{(state or output_path(spark, 'observations')).rstrip('/')}/observations"
    after = last_ingest_seq(spark, path)
    rows = ingest_ops.observation_rows(read_table(spark, folder, "product_pages"), after)
    append_observations(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns).where(F.col("ingest_seq") > after)


def run_refresh_cycle(
    ledger: DataFrame,
    stores: DataFrame,
    pages: DataFrame,
    as_of: str,
    run_id: str,
    observations_path: str,
    ledger_path: str,
    n: int = 10,
) -> DataFrame:
    """One acquisition cycle; a rerun with the same ``run_id`` changes nothing.

    The ledger snapshot is written last under ``run_id``; when it exists the
    cycle has completed and is returned as written.  Otherwise the batch's
    observation rows replace the run's own partition of the log (so a retry
    after a failure does not append twice) and the snapshot is written.
    """
    spark = ledger.sparkSession
    snapshot = f"{ledger_path.rstrip('/')}/run_id={run_id}"
    schema_cols = [*ledger_ops.LEDGER_COLUMNS, "in_batch"]
    if path_exists(spark, f"{snapshot}/_SUCCESS"):
        return spark.read.parquet(snapshot).select(*schema_cols)
    seeded = ledger_ops.seed_ledger(ledger_ops.refresh_ledger(ledger, as_of), stores)
    batch_path = f"{ledger_path.rstrip('/')}/_batches/run_id={run_id}"
    write_table(ledger_ops.cycle_batch(seeded, pages, as_of, n), batch_path)
    batch = spark.read.parquet(batch_path)
    day_pages = pages.where(F.col("date_retrieved") == F.lit(as_of).cast("date")).withColumn(
        "_padded", pad_id("location_id")
    )
    batch_pages = day_pages.join(
        batch.withColumnRenamed("location_id", "_padded"), "_padded", "left_semi"
    ).drop("_padded")
    after = last_ingest_seq(spark, observations_path, run_id)
    append_observations(ingest_ops.observation_rows(batch_pages, after), observations_path, run_id=run_id)
    write_table(ledger_ops.apply_cycle(seeded, batch, as_of), snapshot)
    return spark.read.parquet(snapshot).select(*schema_cols)


def _ledger_before(spark: SparkSession, folder: str, snapshots: str, run_id: str) -> DataFrame:
    """The ledger that the last completed run before ``run_id`` left."""
    earlier = [n for n in folder_names(spark, snapshots) if n.startswith("run_id=") and n < f"run_id={run_id}"]
    for name in sorted(earlier, reverse=True):
        if path_exists(spark, f"{snapshots}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{snapshots}/{name}").select(*ledger_ops.LEDGER_COLUMNS)
    return read_table(spark, folder, "fetch_ledger")


def refresh_cycle(
    spark: SparkSession,
    folder: str,
    as_of: str | None = None,
    run_id: str | None = None,
    n: int = 10,
    state: str | None = None,
) -> DataFrame:
    """One daily cycle on the latest landed day: ledger after the cycle.

    ``state`` keeps the observation log and the ledgers.  A later run on the
    same folder continues from the ledger before it; run ids must sort in the
    order of the runs, as the default ones do.
    """
    pages = read_table(spark, folder, "product_pages")
    as_of = as_of or latest_day(pages)
    run_id = run_id or f"cycle-{as_of}"
    base = (state or output_path(spark, "refresh_cycle")).rstrip("/")
    return run_refresh_cycle(
        _ledger_before(spark, folder, f"{base}/ledger", run_id),
        read_table(spark, folder, "stores"),
        pages,
        as_of,
        run_id,
        f"{base}/observations",
        f"{base}/ledger",
        n,
    )


def stores_needing_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    """Stores whose address has no geocoder answer yet."""
    return store_ops.stores_needing_geocodes(read_table(spark, folder, "stores"), read_table(spark, folder, "geocodes"))


def discover_stores(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """New stores from landed store searches, appended to the store list in
    ``state``; returns the appended stores.

    The list starts as a copy of the folder's own.
    """
    sightings = responses.flatten_location_pages(read_table(spark, folder, "location_pages"))
    path = f"{(state or output_path(spark, 'stores')).rstrip('/')}/stores"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_table(read_table(spark, folder, "stores"), path, mode="append")
    new = store_ops.discover_stores(sightings, spark.read.schema(STORES).parquet(path))
    new_path = output_path(spark, "new_stores")
    write_table(new, new_path)
    appended = spark.read.schema(STORES).parquet(new_path)
    append_new_stores(appended, path)
    return appended


def searched_zip_set(spark: SparkSession, folder: str) -> DataFrame:
    """The searched-ZIP log as a clean set."""
    return search_ops.searched_zip_set(read_table(spark, folder, "searched_zips"))


def searched_lines(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The folder's log of searched ZIPs and what runs that keep ``state`` added."""
    lines = read_table(spark, folder, "searched_zips")
    return lines.unionAll(read_keys(spark, f"{state.rstrip('/')}/searched_zips")) if state else lines


def plan_store_search(spark: SparkSession, folder: str, n: int = 2000, state: str | None = None) -> DataFrame:
    """The next batch of ZIPs to search for stores, with radii.

    ZIPs that ``refresh.record_store_searches`` marked in ``state`` are skipped too.
    """
    return search_ops.plan_store_search(
        read_table(spark, folder, "census_estimates"), searched_lines(spark, folder, state), n=n
    )


def discovery_rounds(spark: SparkSession, folder: str, n: int = 2000) -> DataFrame:
    """The planning round in which each ZIP would be searched."""
    return search_ops.discovery_rounds(
        read_table(spark, folder, "census_estimates"), read_table(spark, folder, "searched_zips"), n=n
    )


def store_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Populated ZIPs without a known store, with a search radius."""
    rates = census_rates(census_counts(read_table(spark, folder, "census_estimates")))
    geocoded = store_ops.geocode_stores(read_table(spark, folder, "stores"), read_table(spark, folder, "geocodes"))
    return search_ops.store_coverage_gaps(rates, geocoded)

