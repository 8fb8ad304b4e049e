"""What each store carried, and at what price, over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions import pad_id

PAIR = ["product_id", "location_id"]
STATE = ["regular_price", "promo_price", "stock_level"]


def product_history(clean: DataFrame) -> DataFrame:
    """Periods of unchanged prices and stock per product and store.

    A period starts with the first observation that differs from the one before
    and ends the day before the next period; the last one is open.  Two nulls are
    the same value.  Observations without a date are left out.  Both windows and
    the aggregation share the pair's partitioning, so rows are shuffled once.
    """
    by_date = Window.partitionBy(*PAIR).orderBy("date_retrieved")
    state = F.struct(*STATE)
    changed = ~F.lag(state).over(by_date).eqNullSafe(state)
    numbered = clean.where("date_retrieved is not null").withColumn("_changed", changed.cast("int")).withColumn(
        "_period", F.sum("_changed").over(by_date)
    )
    periods = numbered.groupBy(*PAIR, "_period").agg(
        F.min("date_retrieved").alias("valid_from"), *(F.any_value(c).alias(c) for c in STATE), F.count("*").alias("observations")
    )
    following = F.lead("valid_from").over(Window.partitionBy(*PAIR).orderBy("_period"))
    return periods.withColumn("valid_to", F.date_sub(following, 1)).select(*PAIR, "valid_from", "valid_to", *STATE, "observations")


def store_assortment(log: DataFrame, landed: DataFrame) -> DataFrame:
    """Every product that a store was seen to carry, with its first and last day.

    ``landed`` has observation rows that the ``log`` lacks, loaded after it.  Text
    comes from a pair's last sighting, nulls included.  A pair is new if the log
    has no row of it.  Rows are shuffled by pair before they are grouped: choosing a
    text sorts the rows of a task, which would otherwise be those of a whole file split.
    """
    text = ["brand", "description", "size"]
    columns = ["product_id", pad_id("location_id").alias("location_id"), *text, "date_retrieved", "ingest_seq"]
    rows = log.select(*columns, F.lit(False).alias("_landed")).unionAll(landed.select(*columns, F.lit(True).alias("_landed")))
    order = F.struct("_landed", "ingest_seq")
    pairs = rows.repartition("location_id", "product_id").groupBy("location_id", "product_id").agg(
        F.max_by(F.struct(*text), order).alias("_last"),
        F.min("date_retrieved").alias("first_seen"),
        F.max("date_retrieved").alias("last_seen"),
        F.count("*").alias("sightings"),
        F.min("_landed").alias("is_new"),
    )
    return pairs.select("location_id", "product_id", "_last.*", "first_seen", "last_seen", "sightings", "is_new")
