"""Join documents whose sets of word n-grams have a high Jaccard similarity.

N-grams are ordered by hash, and this global order is cut into fragments:

* Two sets above the threshold differ in so few n-grams that, with more
  fragments than that, at least one fragment holds the same n-grams in both.
  Sets that share a fragment's content form families; no link is missed.
* Within a family, the overlaps of all pairs are counted in each fragment of a
  coarser cut on its own and summed per pair.  Large families are compared in
  square tiles, and only links that connect something leave a tile.

Equal sets are one node from the start.  N-grams, sets and fragments are told
apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.llm.components import connected_components
from shelfstats.llm.packing import packed, unpacked
from shelfstats.llm.tables import split_by_ids, stored
from shelfstats.llm.text import Words, mixed, parts, rolling

FRAGMENTS = 16
_SIZE_CLASSES = sorted({math.ceil(2 ** (k / 2)) for k in range(80)})
_NODES_PER_TILE = 1000
_LAST = np.iinfo(np.int64).max
_SHINGLES_PER_BUCKET = 5_000_000


@dataclass(frozen=True)
class Threshold:
    """Sets link if ``whole`` * intersection >= ``part`` * union, over n-grams of ``words``."""

    words: int = 5
    part: int = 80
    whole: int = 100

    def differing(self, total: int) -> int:
        """N-grams in which linked sets of ``total`` members together can differ."""
        return total * (self.whole - self.part) // (self.whole + self.part)


def _sets(texts: pa.Array, width: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Each text's sorted set of n-gram hashes and the hash of the set."""
    words = Words(texts)
    hashes = words.hashes()
    sets = [np.unique(rolling(hashes[a:b], width)) for a, b in zip(words.starts[:-1], words.starts[1:])]
    nodes = np.array([mixed(s, 1).sum(dtype=np.uint64) for s in sets], np.uint64)
    return sets, nodes.view(np.int64)


def _described(docs: DataFrame, threshold: Threshold) -> DataFrame:
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sets, nodes = _sets(batch["text"], threshold.words)
            yield pa.record_batch([batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(nodes)], ["doc_id", "n_shingles", "node"])

    return docs.select("doc_id", "text").mapInArrow(described, "doc_id bigint, n_shingles bigint, node bigint")


def _fragment_keys(members: np.ndarray, threshold: Threshold) -> np.ndarray:
    """Hashes of the contents of one set's fragments.

    Sets are compared within a class of similar sizes, and join the next classes
    as far as linked sets may reach.  Fragments of few n-grams, which unrelated
    texts may share, count only where the others are too few to be sure of an
    equal one; the same rule on both sides of a link leaves one in common.
    """
    size, keys = len(members), []
    own = bisect_right(_SIZE_CLASSES, size) - 1
    for first, following in zip(_SIZE_CLASSES[own:], _SIZE_CLASSES[own + 1 :]):
        if threshold.whole * size < threshold.part * first:
            break
        last = following - 1
        most = threshold.differing(size + min(last, threshold.whole * size // threshold.part))
        if not threshold.differing(2 * last):
            continue
        count = threshold.differing(2 * last) * 13 // 10 + 2
        fragment = ((members >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        filled = np.bincount(fragment.astype(np.int64), minlength=count)
        least = next((n for n in (3, 2, 1) if np.count_nonzero(filled >= n) > most), 0)
        content = np.zeros(count, np.uint64)
        starts = np.flatnonzero(np.diff(fragment, prepend=np.uint64(count)))
        content[fragment[starts]] = np.add.reduceat(mixed(members, 2), starts)
        place = np.flatnonzero(filled >= least)
        keys.append(mixed(content[place] + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), first))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _shared_fragments(docs: DataFrame, threshold: Threshold, buckets: int) -> DataFrame:
    """``key`` and ``node`` of all fragments that several nodes have.

    Keys travel as packed columns, a row per batch and bucket.  A bucket's task
    holds one node for each key; further nodes pass through, however many.
    """

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sets, nodes = _sets(batch["text"], threshold.words)
            first = [i for i in np.unique(nodes, return_index=True)[1] if len(sets[i])]
            keys = [_fragment_keys(sets[i], threshold) for i in first]
            owners = np.repeat(nodes[first], [len(k) for k in keys])
            keys = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
            short = (keys >> np.uint64(32)).astype(np.uint32)
            yield packed(keys % np.uint64(buckets), {"keys": short, "nodes": owners})

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, holder = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            bucket, columns = unpacked(batch, {"keys": np.uint32, "nodes": np.int64})
            keys, nodes = (bucket << 32) + columns["keys"], columns["nodes"]
            everyone, where = np.unique(np.concatenate((known, keys)), return_index=True)
            known, holder = everyone, np.concatenate((holder, nodes))[where]
            at = np.searchsorted(known, keys)
            other = holder[at] != nodes
            held = np.unique(at[other])
            yield pa.record_batch(
                [pa.array(np.concatenate((keys[other], known[held]))), pa.array(np.concatenate((nodes[other], holder[held])))], ["key", "node"]
            )

    keyed = docs.select("text").mapInArrow(sent, "bucket bigint, keys binary, nodes binary")
    return keyed.repartition(buckets, "bucket").mapInArrow(shared, "key bigint, node bigint")


def _members(docs: DataFrame, threshold: Threshold) -> DataFrame:
    """Each document's node with its n-grams."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sets, nodes = _sets(batch["text"], threshold.words)
            yield pa.record_batch([pa.array(nodes), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "members"])

    return docs.select("text").mapInArrow(listed, "node bigint, members binary")


def _overlap(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Common n-grams of all pairs of sets, summed over fragments of their order."""
    edges = (np.arange(1, FRAGMENTS, dtype=np.uint64) << np.uint64(32)) // np.uint64(FRAGMENTS) << np.uint64(32)
    cuts = [[(0, *np.searchsorted(s, edges), len(s)) for s in side] for side in (left, right)]
    total = np.zeros((len(left), len(right)), np.float32)
    for fragment in range(FRAGMENTS):
        pieces = [[s[c[fragment] : c[fragment + 1]] for s, c in zip(side, cut)] for side, cut in zip((left, right), cuts)]
        flat = [np.concatenate(p) for p in pieces]
        common = np.intersect1d(*(np.unique(f) for f in flat), assume_unique=True)
        present = []
        for part, values in zip(pieces, flat):
            own = np.repeat(np.arange(len(part)), [len(x) for x in part])
            place = np.minimum(np.searchsorted(common, values), max(len(common) - 1, 0))
            hit = common[place] == values if len(common) else np.zeros(len(values), bool)
            present.append(np.zeros((len(part), len(common)), np.float32))
            present[-1][own[hit], place[hit]] = 1
        total += present[0] @ present[1].T
    return total


def _connections(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few pairs of nodes that connect what a matrix of links connects."""
    label = np.minimum.reduce([np.where(linked, right, _LAST).min(axis=1), left])
    while True:
        across = np.minimum(np.where(linked, label[:, None], _LAST).min(axis=0), right)
        lower = np.minimum(np.where(linked, across, _LAST).min(axis=1), label)
        if (lower == label).all():
            return np.concatenate((left, right)), np.concatenate((label, across))
        label = lower


def _tile_links(threshold: Threshold):
    def linked(tile: pa.Table) -> pa.Table:
        """Links of the families of one tile, between its first and second part."""
        first, second = tile["low"][0].as_py(), tile["high"][0].as_py()
        nodes, where = np.unique(tile["node"].to_numpy(), return_index=True)
        families, side = tile["family"].to_numpy()[where], tile["part"].to_numpy()[where]
        sets = [np.frombuffer(tile["members"][int(i)].as_buffer(), np.uint64) for i in where]
        order = np.argsort(families, kind="stable")
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for family in np.split(order, np.flatnonzero(np.diff(families[order])) + 1):
            left, right = family[side[family] == first], family[side[family] == second]
            if not len(left) or not len(right):
                continue
            overlap = _overlap([sets[i] for i in left], [sets[i] for i in right])
            sizes = [np.array([len(sets[i]) for i in side]) for side in (left, right)]
            union = sizes[0][:, None] + sizes[1] - overlap.astype(np.int64)
            above = threshold.whole * overlap.astype(np.int64) >= threshold.part * union
            found.append(_connections(above, nodes[left], nodes[right]))
        a, b = (np.concatenate(x) for x in zip(*found))
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return linked


def _links(members: DataFrame, families: DataFrame, threshold: Threshold) -> DataFrame:
    """Links that connect the nodes of every family, compared tile by tile.

    Families beyond the size of a tile are split by hash and compared part
    against part; small ones share tiles.
    """
    sizes = families.groupBy("family").agg(F.count("*").alias("size"))
    tiles = 1 + families.count() // _NODES_PER_TILE
    split = families.join(sizes, "family").withColumn("parts", F.ceil(F.col("size") / _NODES_PER_TILE))
    split = split.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    placed = members.join(split, "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tile = F.when(F.col("parts") > 1, F.col("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(tiles)))
    placed = placed.select(
        tile.alias("tile"), F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "family", "node", "part", "members"
    )
    return placed.groupBy("tile", "low", "high").applyInArrow(_tile_links(threshold), "a bigint, b bigint")


def join_similar(docs: DataFrame, threshold: Threshold = Threshold()) -> DataFrame:
    """One row per document with its number of n-grams and its component.

    ``component_id`` is the smallest ``doc_id`` reachable over links.  A text
    shorter than an n-gram counts as one n-gram; null and wordless texts have
    none and link with nothing.  Rows without ``doc_id`` are not compared and
    have no component.  Repeated rows are equal texts; other columns are ignored.
    """
    known = docs.where("doc_id is not null")
    described = stored(_described(docs, threshold), "described")
    sets = described.where("doc_id is not null and n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    buckets = 16 + (described.agg(F.sum("n_shingles")).first()[0] or 0) // _SHINGLES_PER_BUCKET
    shared = stored(_shared_fragments(known, threshold, buckets), "shared-fragments")
    chosen = sets.join(shared.select("node").distinct(), "node").select(F.col("first_id").alias("doc_id"))
    chosen = stored(chosen.distinct(), "compared-documents")
    first = shared.groupBy("key").agg(F.min("node").alias("b"))
    families = connected_components(shared.join(first, "key").select(F.col("node").alias("a"), "b"))
    families = stored(families.withColumnRenamed("component", "family"), "families")
    possible, _ = split_by_ids(known.select("doc_id", "text"), chosen)
    members = _members(possible.join(chosen, "doc_id"), threshold)
    components = connected_components(_links(members, families, threshold))
    grouped = stored(
        sets.join(components, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("component")), "grouped"
    )
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least, "component").select("node", "component_id")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return described.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id")
    )
