"""Embedding batches as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors as doubles, and which rows they came from.

    A vector is usable if it has ``width`` components, none null or non-finite.
    """
    starts = np.asarray(vectors.offsets, dtype=np.int64)
    sized = np.flatnonzero((np.diff(starts) == width) & np.asarray(vectors.is_valid()))
    values = vectors.values.to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes NaN
    found = values[starts[sized][:, None] + np.arange(width)]
    finite = np.isfinite(found).all(axis=1)
    return found[finite], sized[finite]
