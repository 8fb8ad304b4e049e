"""Words and shingles of Arrow text batches as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MIX = np.uint64(0x9E3779B97F4A7C15)


def parts(batches: Iterator[pa.RecordBatch], texts: int = 1000, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batches in slices, which bounds the memory that their words take.

    A slice has at most ``texts`` rows, and ends with the row that takes its
    texts to ``size`` bytes.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            full = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size)) + 1
            end = min(at + texts, full, batch.num_rows)
            yield batch.slice(at, end - at)
            at = end
        pa.default_memory_pool().release_unused()


class Words:
    """The words of a batch of texts: stretches without ASCII white space.

    ``starts[i]:starts[i + 1]`` are text i's positions in ``index``, which
    points into the distinct words ``vocabulary``.  Null texts have no words.
    """

    def __init__(self, texts: pa.Array, lower: bool = True):
        texts = pc.fill_null(texts, "")
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        flat, starts = lists.flatten(), np.asarray(lists.offsets, dtype=np.int64)
        real = np.asarray(pc.binary_length(flat)) > 0
        if not real.all():
            flat = flat.filter(pa.array(real))
            starts = np.concatenate(([0], np.cumsum(real)))[starts]
        coded = flat.dictionary_encode()
        self.starts = starts
        self.index = np.asarray(coded.indices)
        self.vocabulary = coded.dictionary

    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word in order."""
        return self.vocabulary_hashes()[self.index]

    def vocabulary_hashes(self) -> np.ndarray:
        if not len(self.vocabulary):
            return np.zeros(0, np.uint64)
        return pd.util.hash_array(self.vocabulary.to_numpy(zero_copy_only=False), categorize=False)


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values; different salts give independent hashes."""
    x = values + np.uint64((salt * 0xD1B54A32D192ED03 + 0x2545F4914F6CDD1D) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all stretches of ``width`` words; one of the whole if shorter."""
    if not len(words):
        return words
    width = min(width, len(words))
    size = len(words) - width + 1
    total = np.zeros(size, np.uint64)
    for i in range(width):
        total = total * _MIX + words[i : i + size]
    return mixed(total, width)


def letters(texts: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    return np.asarray(pc.match_substring_regex(texts, r"\p{L}"), dtype=bool)
