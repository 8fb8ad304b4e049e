"""Per-product, per-store price statistics maintained as observations arrive.

Each micro-batch is upserted into the cleaned observation table (see
``merge``), which always equals a full clean of everything loaded so far,
including days whose earlier-loaded row arrives late.  Statistics are then
recomputed, with the batch operators, from the folders that hold the
product-store pairs the micro-batch touched, and stored for those pairs in a
changelog under the micro-batch id.  A touched pair that has no statistics is recorded with nulls.  The
current statistics are each pair's rows from its latest micro-batch, so
statistics that disappeared hide the older ones.

Every step is idempotent, so a micro-batch replayed after a restart
rewrites the same files and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.functions import pad_id
from shelfstats.operators.cleaning import PAIR_KEYS
from shelfstats.operators.rollups import PRODUCT_KEYS, product_stats
from shelfstats.streaming.changelog import read_latest
from shelfstats.streaming.merge import merge_clean_batch, pair_bucket, read_clean_table

OUTPUT_COLUMNS = [
    *PRODUCT_KEYS, "most_recent_date", "most_recent_price", "avg_price", "promo_price_avg",
    "price_volatility", "promo_observations", "total_observations", "promo_frequency",
]


def update_product_stats(batch: DataFrame, clean_table: str, changelog_path: str, batch_id: int) -> None:
    """Merge one raw micro-batch and store the touched pairs' statistics."""
    spark = batch.sparkSession
    merge_clean_batch(batch, clean_table)
    touched = batch.select("product_id", pad_id("location_id").alias("location_id")).distinct()
    buckets = [r[0] for r in touched.select(pair_bucket()).distinct().collect()]
    current = product_stats(read_clean_table(spark, clean_table, buckets))
    stats = touched.join(current, PAIR_KEYS, "left").select(*OUTPUT_COLUMNS)
    stats.write.mode("overwrite").parquet(f"{changelog_path.rstrip('/')}/batch_id={batch_id}")


def read_product_stats(spark: SparkSession, changelog_path: str) -> DataFrame:
    """The current statistics of all pairs that have any."""
    return read_latest(spark, changelog_path, PAIR_KEYS, OUTPUT_COLUMNS).where(F.col("total_observations").isNotNull())


def start_product_stats(raw: DataFrame, clean_table: str, changelog_path: str, checkpoint: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        update_product_stats(batch, clean_table, changelog_path, batch_id)

    return (
        raw.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
