"""Compress embeddings into short codes by product quantization.

A vector is cut into equal parts, and each part is replaced by the index of the
nearest entry in that part's codebook.  All arithmetic is on integers, so codes
do not depend on how the table is split.

The nearest entry is found by slicing: along every dimension the entries are
sorted, and each sorted position carries a mask of the entries before it.  The
distance to one entry gives a radius.  In each dimension the entries within that
radius form a range, whose mask is the difference of two prefix masks.  Entries
that are in range everywhere remain, the nearest among them, and only these are
measured.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.llm.vectors import matrix

MOST_ENTRIES = 64  # a mask has one bit for each entry
# Squared distances between scaled components stay within a long below this.
_LARGEST = 2.0**26


class Slices:
    """One codebook's entries, sorted along every dimension, with prefix masks."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        none = np.zeros((1, entries.shape[1]), np.uint64)
        self.prefix = np.concatenate((none, np.bitwise_or.accumulate(bits, axis=0)))
        self.widest = int(np.argmax(self.sorted[-1] - self.sorted[0]))
        self.along_widest = order[:, self.widest]

    def _distances(self, points: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        apart = points - self.entries[entry]
        return (apart * apart).sum(axis=1)

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """A mask for each point of the entries that can be nearest to it."""
        near = np.searchsorted(self.sorted[:, self.widest], points[:, self.widest])
        first = self.along_widest[np.minimum(near, len(self.entries) - 1)]
        radius = np.sqrt(self._distances(points, first)).astype(np.int64) + 1
        masks = np.full(len(points), ~np.uint64(0))
        for i in range(points.shape[1]):
            below = np.searchsorted(self.sorted[:, i], points[:, i] - radius, "left")
            upto = np.searchsorted(self.sorted[:, i], points[:, i] + radius, "right")
            masks &= self.prefix[upto, i] & ~self.prefix[below, i]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the first of equally near ones, and its squared distance."""
        masks = self.candidates(points)
        best, least = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(masks >> np.uint64(entry) & np.uint64(1))
            distances = self._distances(points[rows], entry)
            closer = distances < least[rows]
            best[rows[closer]], least[rows[closer]] = entry, distances[closer]
        return best, least


def _scaled(vectors: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors as whole numbers, and which rows they came from."""
    found, rows = matrix(vectors, width)
    found = np.floor(scale * found)
    if np.abs(found).max(initial=0) >= _LARGEST:
        raise ValueError(f"embedding components must be below {_LARGEST / scale:g}")
    return found.astype(np.int64), rows


def _usable(vector: Column) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _nearest_parts(points: np.ndarray, slices: Sequence[Slices]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each part of the points with its nearest entries and their distances."""
    for part, index in zip(np.split(points, len(slices), axis=1), slices):
        yield part, *index.nearest(part)


def _improved(vectors: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """Codebooks with every entry moved to the mean of its parts, rounded down."""
    parts, entries, size = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(c) for c in codebooks]
        total = np.zeros((parts, entries, size + 1), np.int64)  # sums, then the count
        for batch in batches:
            points, _ = _scaled(batch["embedding"], parts * size, scale)
            for p, (part, nearest, _) in enumerate(_nearest_parts(points, slices)):
                for entry in np.unique(nearest):
                    mine = part[nearest == entry]
                    total[p, entry, :size] += mine.sum(axis=0)
                    total[p, entry, size] += len(mine)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total.ravel()[used])], ["slot", "value"])

    sums = vectors.select("embedding").mapInArrow(summed, "slot bigint, value bigint")
    table = sums.groupBy("slot").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(parts * entries * (size + 1), np.int64)
    total[table["slot"]] = table["value"]
    total = total.reshape(parts, entries, size + 1)
    count = total[:, :, size:]
    return np.where(count > 0, total[:, :, :size] // np.maximum(count, 1), codebooks)


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> np.ndarray:
    """Codebooks of ``vectors`` as whole numbers: parts x entries x part length.

    They start from the vectors of smallest ``vec_id`` and improve for a fixed
    number of rounds over all vectors; an entry without parts stays as it is.  A
    component x counts as floor(scale * x).  Vectors that are null, hold null or
    non-finite components or are shorter than the longest take no part.  With
    fewer vectors than entries the codebooks are as short; without any, empty.
    """
    if not 0 < entries <= MOST_ENTRIES:
        raise ValueError(f"a codebook holds 1 to {MOST_ENTRIES} entries")
    rows = vectors.select("vec_id", "embedding").where(_usable(F.col("embedding")))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    if width % parts:
        raise ValueError(f"vectors of length {width} cannot be cut into {parts} equal parts")
    first = rows.where(F.size("embedding") == width).orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    listed = pa.array([r["embedding"] for r in first], pa.list_(pa.float64()))
    start, _ = _scaled(listed, width, scale)
    codebooks = np.ascontiguousarray(start.reshape(len(start), parts, -1 if len(start) else 0).transpose(1, 0, 2))
    for _ in range(rounds if len(start) else 0):
        codebooks = _improved(vectors, codebooks, scale)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, scale: int = 4096, keep: Sequence[str] = ("vec_id",)) -> DataFrame:
    """The columns ``keep`` of every usable vector with its ``code`` and ``error``.

    A code has two hexadecimal digits for each part, the index of the nearest
    entry; the error is the squared distance to the entries.  Vectors that
    :func:`fit_codebooks` ignores are left out.
    """
    fields = [vectors.schema[name] for name in keep]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "code string", "error bigint"])
    parts, entries, size = codebooks.shape
    if not entries:
        return vectors.sparkSession.createDataFrame([], schema)
    digits = np.array([f"{i:02x}" for i in range(entries)])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(c) for c in codebooks]
        for batch in batches:
            points, rows = _scaled(batch["embedding"], parts * size, scale)
            code, error = np.full(len(points), "", f"<U{2 * parts}"), np.zeros(len(points), np.int64)
            for _, nearest, distances in _nearest_parts(points, slices):
                code, error = np.char.add(code, digits[nearest]), error + distances
            kept = [batch[name].take(pa.array(rows)) for name in keep]
            yield pa.record_batch([*kept, pa.array(code.tolist(), pa.string()), pa.array(error)], [*keep, "code", "error"])

    return vectors.select(*keep, "embedding").mapInArrow(encoded, schema)


def decode_vectors(codes: DataFrame, codebooks: np.ndarray, scale: int = 4096) -> DataFrame:
    """``vec_id`` and the ``embedding`` that each ``code`` stands for.

    Components come back as the middle of the step that they were rounded down to.
    """
    parts = len(codebooks)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = np.array([list(bytes.fromhex(c)) for c in batch["code"].to_pylist()], np.int64).reshape(-1, parts)
            found = (codebooks[np.arange(parts), index].reshape(len(index), -1) + 0.5) / scale
            yield pa.record_batch([batch["vec_id"], pa.array(list(found), pa.list_(pa.float64()))], ["vec_id", "embedding"])

    return codes.select("vec_id", "code").mapInArrow(decoded, "vec_id bigint, embedding array<double>")
