"""Find and remove passages that several documents share.

A document is a sequence of word shingles.  For a hash function, each shingle
is the minimum of all stretches inside one window, bounded by the nearest
smaller hashes on both sides: the node intervals of a Cartesian tree.  These
compact windows stand for every stretch of the text, yet there are only about
two for each least length.

The windows of several hash functions are joined where they overlap by the least
length.  Each overlap has one minimum per function, the signature of all stretches
that begin in it.  Two functions together find passages with edits; there are
several such pairs, as an edit may change one.  All functions together tell
passages apart that merely contain the same frequent line.

The first document of a signature stands for all others that have it: each is
compared with that one, shingle by shingle, so pairs grow with the documents and
not with the square of a group.  A passage repeated word for word has a signature
of all functions, which few texts without most of the passage have.  Of passages
with the least length and similarity, about one in sixty shares no pair of minima.
An edited copy is also missed if earlier documents without the passage come first
for every signature that it shares.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.llm.packing import pack_texts, packed, unpack_texts, unpacked
from shelfstats.llm.tables import split_by_ids, stored
from shelfstats.llm.text import Words, mixed, parts, rolling

_PAIRS_PER_BLOCK = 1_000
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SPANS = "doc_id bigint, first_word int, end_word int, first_id bigint, similarity double"


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeated passage: least words, similarity over shingles.

    ``hashes`` is the number of hash functions, taken in twos.
    """

    least_words: int = 50
    shingle: int = 5
    similarity: float = 0.8
    hashes: int = 8

    @property
    def width(self) -> int:
        return self.least_words - self.shingle + 1

    @property
    def standing(self) -> float:
        """Share of shingles that two equally long passages must have in common."""
        return 2 * self.similarity / (1 + self.similarity)


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        values, step = choose(values[:-step], values[step:]), 2 * step
    rest = width - step
    return choose(values[:-rest], values[rest:]) if rest else values


def compact_windows(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum, first and last position of all windows of at least ``width``.

    Zeros divide the sequence.  A value is the minimum of a wide window if it
    is that of some stretch of exactly ``width``; any value that bounds such a
    window is one too, so the tree is built over those alone.
    """
    none = np.zeros(0, np.int64)
    if len(values) < width:
        return none, none, none
    edge = np.zeros(width - 1, values.dtype)
    lowest = np.concatenate((edge, _sliding(np.minimum, values, width), edge))
    at = np.flatnonzero((_sliding(np.maximum, lowest, width) == values) | (values == 0))
    before, after, open_nodes = [-1] * len(at), [len(at)] * len(at), []
    kept = values[at].tolist()
    for k, value in enumerate(kept):
        while open_nodes and kept[open_nodes[-1]] > value:
            after[open_nodes.pop()] = k
        if open_nodes:
            before[k] = open_nodes[-1]
        open_nodes.append(k)
    bounds = np.concatenate(([-1], at, [len(values)]))
    first, last = bounds[np.array(before, np.int64) + 1] + 1, bounds[np.array(after, np.int64) + 1] - 1
    wide = (last - first + 1 >= width) & (values[at] > 0)
    return at[wide], first[wide], last[wide]


def _shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Shingle hashes of each text; none for texts shorter than a shingle."""
    words = Words(texts)
    hashes = words.hashes()
    return [rolling(hashes[a:b], width) if b - a >= width else hashes[:0] for a, b in zip(words.starts[:-1], words.starts[1:])]


def signatures(shingles: np.ndarray, kind: Repeats) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all stretches of the least length, and where the first of each begins.

    Zeros divide texts.  The stretches whose minimum is that of one window begin
    side by side, so the windows of several functions overlap between the
    beginnings of any of them.
    """
    begins, lowest = [], []
    for salt in range(kind.hashes):
        values = np.where(shingles > 0, mixed(shingles, salt + 3) | np.uint64(1), np.uint64(0))
        at, first, _ = compact_windows(values, kind.width)
        begins.append(np.maximum(first, at - kind.width + 1))
        lowest.append(values[at])
    keys, starts = [], []
    for joined in (*(range(i, min(i + 2, kind.hashes)) for i in range(0, kind.hashes, 2)), range(kind.hashes)):
        start = np.unique(np.concatenate([begins[i] for i in joined]))
        key = np.full(len(start), len(joined), np.uint64)
        for i in joined:
            key = mixed(key * np.uint64(3) + lowest[i][np.searchsorted(begins[i], start, "right") - 1], i)
        keys.append(key)
        starts.append(start)
    return np.concatenate(keys), np.concatenate(starts)


def _by_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Each ``bucket`` alone in a partition, in order of ``least``."""
    return rows.repartitionById(buckets, F.col("bucket").cast("int")).sortWithinPartitions("least")


def _sharing(docs: DataFrame, kind: Repeats, buckets: int) -> DataFrame:
    """Documents with a signature that the document ``first_id`` has too.

    Each bucket of signatures has a partition of its own, is read in order of
    documents and keeps the smallest ``doc_id`` of each signature only, however
    many documents have it.
    """

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            texts, gap = _shingles(batch["text"], kind.shingle), np.zeros(1, np.uint64)
            key, start = signatures(np.concatenate([x for t in texts for x in (t, gap)]), kind)
            row = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, "right")
            _, once = np.unique(mixed(key + row.astype(np.uint64)), return_index=True)
            key, owner = key[once], batch["doc_id"].to_numpy()[row[once]]
            rows = packed(key % np.uint64(buckets), {"keys": (key >> np.uint64(32)).astype(np.uint32), "docs": owner})
            yield rows.append_column("least", pa.array(np.full(rows.num_rows, batch["doc_id"].to_numpy().min())))

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            bucket, columns = unpacked(batch, {"keys": np.uint32, "docs": np.int64})
            keys, owners = np.concatenate((known, (bucket << 32) + columns["keys"])), np.concatenate((first, columns["docs"]))
            order = np.lexsort((owners, keys))
            keys, owners = keys[order], owners[order]
            known, begin, uses = np.unique(keys, return_index=True, return_counts=True)
            first = owners[begin]
            others = np.repeat(first, uses)
            later = owners != others
            pairs = pd.DataFrame({"doc_id": owners[later], "first_id": others[later]}).drop_duplicates()
            yield pa.RecordBatch.from_pandas(pairs, preserve_index=False)

    keyed = docs.mapInArrow(sent, "bucket bigint, keys binary, docs binary, least bigint")
    return _by_bucket(keyed, buckets).mapInArrow(met, "doc_id bigint, first_id bigint").distinct()


def _spans(text: np.ndarray, other: np.ndarray, kind: Repeats) -> list[tuple[int, int, float]]:
    """Longest stretches of ``text`` that stand in ``other``: first word, end, similarity.

    A stretch reaches the share of standing shingles if these, counted up to its
    end less the share of the positions there, are no fewer than at its start.
    """
    standing = np.isin(text, other)
    starts, ends = np.flatnonzero(np.diff(standing, prepend=False, append=False)).reshape(-1, 2).T
    count = np.concatenate(([0], np.cumsum(standing)))
    excess = count - kind.standing * np.arange(len(count))
    best_after = np.maximum.accumulate(excess[ends][::-1])
    last = len(ends) - 1 - np.searchsorted(best_after, excess[starts] - 1e-9)
    longest = last > np.concatenate(([-1], np.maximum.accumulate(last)))[:-1]
    found = zip(starts[longest].tolist(), ends[last[longest]].tolist())
    return [(a, b + kind.shingle - 1, float(n / (2 * (b - a) - n))) for a, b in found if b - a >= kind.width for n in [count[b] - count[a]]]


def _widest(spans: list[tuple]) -> list[tuple]:
    """The spans of one document that lie in no other; of equal ones, that of the first document."""
    kept, reach = [], -1
    for span in sorted(spans, key=lambda s: (s[1], -s[2], s[3])):
        if span[2] > reach:
            kept.append(span)
            reach = span[2]
    return kept


def _blocks(pairs: DataFrame) -> DataFrame:
    """Pairs with the ``block`` that verifies them, one for all pairs of a document.

    Documents that repeat the same first one come together, so that its text is
    sent once; where they are too many, they are split.
    """
    blocks = 1 + pairs.count() // _PAIRS_PER_BLOCK
    homes = pairs.groupBy("doc_id").agg(F.min("first_id").alias("home"), F.count("*").alias("pairs"))
    sizes = homes.groupBy("home").agg(F.ceil(F.sum("pairs") / _PAIRS_PER_BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    block = F.pmod(F.xxhash64("home", part), F.lit(blocks)).alias("block")
    return pairs.join(homes.join(sizes, "home").select("doc_id", block), "doc_id")


def _verified(docs: DataFrame, pairs: DataFrame, kind: Repeats) -> DataFrame:
    """The passages of each pair's ``doc_id`` that its ``first_id`` has too.

    Texts are shuffled twice, to find their blocks and to meet there, so they
    travel compressed.
    """
    placed = stored(_blocks(pairs), "passage-blocks")
    needed = placed.select(F.col("block").alias("side"), F.explode(F.array("doc_id", "first_id")).alias("doc_id")).distinct()

    def verified(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        shingles = dict(zip(texts["doc_id"].to_pylist(), _shingles(unpack_texts(texts), kind.shingle)))
        found: dict[int, list[tuple]] = {}
        for doc, other in zip(pairs["doc_id"].to_pylist(), pairs["first_id"].to_pylist()):
            found.setdefault(doc, []).extend((doc, a, b, other, share) for a, b, share in _spans(shingles[doc], shingles[other], kind))
        rows = [span for spans in found.values() for span in _widest(spans)]
        names, types = ["doc_id", "first_word", "end_word", "first_id", "similarity"], [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)], names)

    possible, _ = split_by_ids(docs, needed.select("doc_id"))
    texts = pack_texts(possible).join(needed, "doc_id").select("side", "doc_id", "size", "text")
    return stored(texts.groupBy("side").cogroup(placed.groupBy("block")).applyInArrow(verified, _SPANS), "passages")


def repeated_passages(docs: DataFrame, kind: Repeats = Repeats()) -> DataFrame:
    """The passages of each document that a document of smaller ``doc_id`` has too.

    Words are counted from 0 and ``end_word`` is the one after the passage;
    ``first_id`` names a document that has it before.  Passages of one document
    may overlap.  Documents without repeats have no row, nor have null texts and
    rows without ``doc_id``.  Repeated rows count once; other columns are ignored.
    """
    known = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    buckets = 16 + (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 20_000_000
    return _verified(known, stored(_sharing(known, kind, buckets), "passage-pairs"), kind)


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and the white space after them."""
    words = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for first, end in sorted(spans):
        kept.append(text[at : max(at, words[first])])
        at = max(at, words[end])
    return "".join(kept) + text[at:]


def _cut_texts(texts: pd.Series, spans: pd.Series) -> pd.Series:
    cuts = ([(x["first_word"], x["end_word"]) for x in s] if s is not None else [] for s in spans)
    return pd.Series([None if t is None else cut_words(t, c) for t, c in zip(texts, cuts)], dtype=object)


def remove_passages(docs: DataFrame, kind: Repeats = Repeats()) -> DataFrame:
    """Documents with repeated passages cut out of all texts but the first.

    Other documents come back as they are.  A document of which nothing but
    white space is left goes; ``n_chars`` follows the new text.
    """
    spans = repeated_passages(docs, kind).groupBy(F.col("doc_id").alias("_doc_id")).agg(
        F.collect_set(F.struct("first_word", "end_word")).alias("_spans")
    )
    joined = docs.join(spans, F.col("doc_id") == F.col("_doc_id"), "left")
    cut = F.when(F.col("_spans").isNotNull(), F.col("text"))
    edited = joined.withColumn("_cut", F.pandas_udf(_cut_texts, "string")(cut, F.col("_spans")))
    text = F.coalesce("_cut", "text")
    left = edited.where(F.col("_cut").isNull() | F.col("_cut").rlike(_WORD.pattern))
    changes = {"text": text, "n_chars": F.when(F.col("_cut").isNull(), F.col("n_chars")).otherwise(F.length(text).cast("long"))}
    return left.select(*(changes[c].alias(c) if c in changes else F.col(c) for c in docs.columns))
