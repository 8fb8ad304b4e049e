"""Shared steps of the corpus operators: stored tables and global row numbers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstats.session import output_path

_INDEX_BITS = 33  # monotonically_increasing_id() keeps the partition above these bits
_BITMAP_BITS = 32_768  # what one value of bitmap_construct_agg() holds
_BITS_PER_ID = 16
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Send rows to Python in Arrow batches of about ``size``, whatever their number.

    Thousands of long texts in one batch take memory several times over, in the
    executor as well as in its Python workers.  The session's setting comes back
    at the end.
    """
    before = spark.conf.get(_BATCH_BYTES, None)
    spark.conf.set(_BATCH_BYTES, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_BATCH_BYTES)
        else:
            spark.conf.set(_BATCH_BYTES, before)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the cluster's shared folder and read it back.

    The copy cuts lineage and survives lost executors.
    """
    spark = frame.sparkSession
    path = output_path(spark, name)
    with small_batches(spark):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``doc_id`` may be among ``ids``, and rows whose id is not.

    Every task gets the ids as bitmaps of their hashes, two bytes an id, so texts
    are told apart where they lie.  About one in sixteen other rows counts as
    possible; a join of the possible rows alone then gives the exact answer and
    shuffles few texts.  Rows without ``doc_id`` are in neither part.
    """
    bitmaps = 1 + ids.count() * _BITS_PER_ID // _BITMAP_BITS
    code = F.xxhash64("doc_id")
    bitmap, bit = F.pmod(code, F.lit(bitmaps)), F.pmod(F.shiftright(code, 32), F.lit(_BITMAP_BITS))
    sketch = ids.groupBy(bitmap.alias("_bitmap")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    possible = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    marked = docs.where("doc_id is not null").join(F.broadcast(sketch), bitmap == F.col("_bitmap"), "left")
    return marked.where(possible).select(*docs.columns), marked.where(~possible).select(*docs.columns)


def number_rows(frame: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``row``, the gapless position from 0 in the given order.

    Rows are range-partitioned and counted per partition, so no task sees the
    whole table.  Rows equal in every order column are spread by their input
    position; they differ in nothing that the order can tell.
    """
    keyed = frame.withColumn("_tie", F.monotonically_increasing_id())
    order = [*order, F.col("_tie")]
    ranged = keyed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie")
    placed = stored(ranged.withColumn("_place", F.monotonically_increasing_id()), name)
    part = F.shiftright("_place", _INDEX_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(part.alias("_part"))
        .count()
        .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    )
    index = F.col("_place").bitwiseAND((1 << _INDEX_BITS) - 1)
    return (
        placed.withColumn("_part", part)
        .join(offsets, "_part")
        .withColumn("row", F.col("_before") + index)
        .drop("_part", "_place", "_before")
    )
