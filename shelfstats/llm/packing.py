"""Send keyed values and texts through a shuffle in packed form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def packed(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """A row for each distinct bucket with the bytes of its values."""
    order = np.argsort(bucket, kind="stable")
    buckets, starts = np.unique(bucket[order], return_index=True)
    ends = [*starts[1:], len(order)]
    cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
    return pa.record_batch([pa.array(buckets.astype(np.int64)), *(cut(c[order]) for c in columns.values())], ["bucket", *columns])


def unpacked(batch: pa.RecordBatch, types: dict[str, type]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The values of packed rows and the bucket of each."""
    values = {n: [np.frombuffer(x.as_buffer(), t) for x in batch[n]] for n, t in types.items()}
    lengths = [len(x) for x in next(iter(values.values()))]
    joined = {n: np.concatenate(v) if v else np.zeros(0, types[n]) for n, v in values.items()}
    return np.repeat(batch["bucket"].to_numpy(), lengths), joined


def pack_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the compressed ``text`` of documents, with its ``size`` in bytes.

    Shuffles compress texts less well than this does.  No text may be null.
    """

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            texts = [x.as_buffer() for x in batch["text"]]
            columns = [batch["doc_id"], pa.array([t.size for t in texts], pa.int64()), pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "size", "text"])

    return docs.select("doc_id", "text").mapInArrow(compressed, "doc_id bigint, size bigint, text binary")


def unpack_texts(rows: pa.Table) -> pa.Array:
    """The texts of rows of ``pack_texts``."""
    codec = pa.Codec("zstd")
    texts = (codec.decompress(t.as_buffer(), n, asbytes=True) if n else b"" for t, n in zip(rows["text"], rows["size"].to_pylist()))
    return pa.array(texts, pa.binary()).view(pa.string())
