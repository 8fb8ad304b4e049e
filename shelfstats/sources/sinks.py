"""Table writers.

Written tables also cut lineage: a job that reads its written output back
starts its next stage from files, not from a recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.session import path_exists


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as Parquet at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` at ``path`` and return the written table, columns in the
    original order and types."""
    write_table(df, path, partition_by)
    reloaded = df.sparkSession.read.schema(df.schema).parquet(path)
    return reloaded.select(*df.columns)


def append_observations(df: DataFrame, path: str, run_id: str | Column | None = None) -> None:
    """Append observation rows to the log at ``path``, partitioned by day.

    With ``run_id`` the rows go to that run's own partition, which a retry of
    the same run replaces instead of adding to, so a rerun changes nothing; a
    column gives each row its run.  Empty input writes no rows and no data file.
    """
    # Rebalancing by day gives each day few files and splits a large day.
    df = df.hint("rebalance", F.col("date_retrieved"))
    if run_id is None:
        write_table(df, path, ["date_retrieved"], mode="append")
        return
    tagged = df.withColumn("run_id", F.lit(run_id))
    (
        tagged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id", "date_retrieved")
        .parquet(path)
    )


def last_ingest_seq(spark: SparkSession, path: str, run_id: str | None = None) -> int:
    """The largest ingest_seq of the log at ``path`` without that run's own
    rows; 0 if there is none."""
    if not path_exists(spark, path):
        return 0
    log = spark.read.schema("ingest_seq bigint, run_id string").parquet(path)
    others = log.where(~F.col("run_id").eqNullSafe(F.lit(run_id))) if run_id is not None else log
    return others.agg(F.max("ingest_seq")).first()[0] or 0


def read_observations(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an observation log written by :func:`append_observations`."""
    return spark.read.schema(schema).parquet(path)


def append_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns missing on one side become null."""
    return old.unionByName(new, allowMissingColumns=True)


def append_new_stores(new_stores: DataFrame, path: str) -> None:
    """Append discovered stores to the store list at ``path``; callers pass
    only stores the list lacks (see ``operators.stores.discover_stores``)."""
    write_table(new_stores, path, mode="append")
