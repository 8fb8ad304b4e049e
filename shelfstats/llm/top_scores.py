"""Exact top-k search by distributed histogram selection.

All scores of a block of queries are computed against all rows.  A histogram of
the scores, summed over the cluster, shows in which bin each query's kth best
score lies; the bin is divided again until few rows lie at or above it.  Only
those rows are then ranked, ties going to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.llm.tables import stored
from shelfstats.llm.vectors import matrix

BINS = 256
_EXACT = 2.0**53


class ScoreBlock:
    """Integer inner products of a bounded block of queries with batches of rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, scale: int):
        self.ids, self.scale = ids, scale
        self.vectors = np.floor(scale * vectors)

    def scores(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row ids, their scores (rows x queries), and which scores count.

        Products are summed as doubles where that is exact, else as integers.
        """
        found, rows = matrix(batch["embedding"], self.vectors.shape[1])
        found = np.floor(self.scale * found)
        ids = batch["vec_id"].to_numpy(zero_copy_only=False)[rows]
        largest = np.abs(found).max(initial=0) * np.abs(self.vectors).max(initial=0) * self.vectors.shape[1]
        if largest < _EXACT:
            scores = (found @ self.vectors.T).astype(np.int64)
        else:
            scores = found.astype(np.int64) @ self.vectors.T.astype(np.int64)
        return ids, scores, ids[:, None] != self.ids[None, :]


def _histogram(rows: DataFrame, block: ScoreBlock, low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Counts of scores in each query's BINS bins from ``low`` up; the last is open."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(low) * BINS, np.int64)
        for batch in batches:
            _, scores, counts = block.scores(batch)
            bins = np.minimum((scores - low) // width, BINS - 1)
            keys = np.arange(len(low)) * BINS + bins
            total += np.bincount(keys[counts & (bins >= 0)], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["slot", "rows"])

    summed = rows.mapInArrow(counted, "slot bigint, rows bigint").groupBy("slot").agg(F.sum("rows").alias("rows"))
    table = summed.toPandas()
    out = np.zeros(len(low) * BINS, np.int64)
    out[table["slot"]] = table["rows"]
    return out.reshape(-1, BINS)


def _thresholds(rows: DataFrame, block: ScoreBlock, bound: np.ndarray, k: int) -> np.ndarray:
    """A score for each query that at least k rows reach (all, if fewer), and few more."""
    low, width = -bound, 2 * bound // BINS + 1
    while True:
        histogram = _histogram(rows, block, low, width)
        above = histogram[:, ::-1].cumsum(axis=1)[:, ::-1]
        enough = above >= k
        chosen = np.where(enough.any(axis=1), BINS - 1 - enough[:, ::-1].argmax(axis=1), 0)
        reached = above[np.arange(len(low)), chosen]
        settled = (width == 1) | (reached <= 4 * k)
        low = low + chosen * width
        if settled.all():
            return low
        width = np.where(settled, width, -(-width // (BINS - 1)))


def _ranked(rows: DataFrame, block: ScoreBlock, least: np.ndarray, k: int) -> DataFrame:
    """The k best rows of each query from those that reach its threshold."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A partition's k best per query: all that can be among the k best of all."""
        kept = np.zeros((0, 3), np.int64)
        for batch in batches:
            ids, scores, counts = block.scores(batch)
            row, query = np.nonzero(counts & (scores >= least))
            kept = np.concatenate((kept, np.stack((query, -scores[row, query], ids[row]), axis=1)))
            kept = kept[np.lexsort(kept.T[::-1])]
            first = np.searchsorted(kept[:, 0], kept[:, 0])
            kept = kept[np.arange(len(kept)) - first < k]
        yield pa.record_batch(
            [pa.array(block.ids[kept[:, 0]]), pa.array(kept[:, 2]), pa.array(-kept[:, 1])], ["query_id", "vec_id", "score"]
        )

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = rows.mapInArrow(best, "query_id bigint, vec_id bigint, score bigint")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, block_size: int = 1024) -> DataFrame:
    """The k rows of ``vectors`` with the highest scores for each query.

    Both tables have ``vec_id`` and ``embedding``; a score is the inner product
    of the components floor(scale * x).  A query never finds rows of its own id.
    Vectors that are null, hold null or non-finite components or differ in
    length from the longest query take no part.  A repeated query id counts
    once, with its smallest vector; repeated rows are found repeatedly.  Queries
    go through in blocks of ``block_size``, which bounds what is sent to tasks.
    """
    rows = vectors.select("vec_id", "embedding")
    asked = queries.where("vec_id is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    norm = lambda c: F.sqrt(F.aggregate(c, F.lit(0.0), lambda a, x: a + F.pow(F.floor(F.abs(x.cast("double")) * scale) + 1, F.lit(2))))
    usable = rows.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    width, longest = usable.agg(F.max(F.size("embedding")), F.max(norm(F.col("embedding")))).first()
    results = []
    for block in batched(asked.toLocalIterator(), block_size):
        listed = pa.array([r["embedding"] for r in block], pa.list_(pa.float64()))
        found, used = matrix(listed, width or 0)
        if not len(used):
            continue
        scored = ScoreBlock(np.array([block[i]["vec_id"] for i in used], np.int64), found, scale)
        bound = np.ceil(np.linalg.norm(scored.vectors, axis=1) * longest).astype(np.int64) + 1
        results.append(stored(_ranked(rows, scored, _thresholds(rows, scored, bound, k), k), "top-scores"))
    if not results:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    return reduce(DataFrame.unionAll, results)
