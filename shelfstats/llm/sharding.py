"""Reproducible shuffle of a corpus into shards of equal row counts.

Every document gets a global row number.  A Feistel network over the numbers
0..n-1 permutes them; images outside the range are mapped again until they
fall inside (cycle walking).  Shard and slot follow from the image alone, so
any reader can compute where row ``i`` lies without a lookup table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.llm.tables import number_rows

ROUNDS = 4


def _mapped(name: str, left_size: int, right_size: int, seed: int) -> Column:
    """The Feistel image of column ``name`` in 0 .. left_size * right_size - 1."""
    left, right = F.expr(f"{name} div {right_size}"), F.expr(f"{name} % {right_size}")
    for turn in range(ROUNDS):
        key = F.lit(seed * ROUNDS + turn)
        if turn % 2:
            right = (right + F.pmod(F.xxhash64(left, key), F.lit(right_size))) % right_size
        else:
            left = (left + F.pmod(F.xxhash64(right, key), F.lit(left_size))) % left_size
    return left * right_size + right


def _walks(spark: SparkSession, total: int, left_size: int, right_size: int, seed: int) -> int:
    """How often an image can need mapping again before it falls below ``total``.

    Only the few numbers from ``total`` up can prolong a walk.  Those that are
    left once the set stops shrinking lie on cycles that no row enters.
    """
    outside = spark.range(total, left_size * right_size).withColumn("_image", F.col("id"))
    walks, left = 1, left_size * right_size - total
    while left:
        outside = outside.withColumn("_image", _mapped("_image", left_size, right_size, seed))
        outside = outside.where(F.col("_image") >= total)
        remaining = outside.count()
        if remaining == left:
            break
        walks, left = walks + 1, remaining
    return walks


def permute_rows(frame: DataFrame, total: int, seed: int = 0) -> DataFrame:
    """Add ``permuted``: a keyed permutation of column ``row`` (0 .. total - 1)."""
    left_size = max(1, math.isqrt(max(total, 1) - 1) + 1)
    right_size = max(1, -(-total // left_size))
    walks = _walks(frame.sparkSession, total, left_size, right_size, seed)
    frame = frame.withColumn("permuted", _mapped("row", left_size, right_size, seed))
    for _ in range(walks):
        again = _mapped("permuted", left_size, right_size, seed)
        frame = frame.withColumn("permuted", F.when(F.col("permuted") >= total, again).otherwise(F.col("permuted")))
    return frame


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """One row per document with its shard and its gapless slot in the shard.

    Shard sizes differ by one row at most.  Row numbers follow ``doc_id`` (nulls
    first), then text checksum and size, so the result does not depend on how
    the input is split.  A null text counts as no bytes.  Repeated rows each get
    a slot of their own; an empty table gives no rows.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    listed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    numbered = number_rows(listed, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], "shard-rows")
    total = numbered.count()
    return permute_rows(numbered, total, seed).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        (F.col("permuted") % shards).cast("int").alias("shard"),
        F.expr(f"permuted div {shards}").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
