"""Find near-duplicate embeddings by searching a pruned neighbour graph.

Vectors go to the shards of their nearest cluster centres, several each, so
that shards overlap.  Each shard links its vectors by robust pruning: a
neighbour is kept unless a closer one already leads there.  The lists of all
shards are united.  A greedy search then walks from the shard's medoid towards
each vector and, once there, spreads over everything within range.  Found
vectors are verified by their exact cosine.  An audit against brute force on a
sample of queries widens the overlap until recall is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.llm.components import connected_components
from shelfstats.llm.tables import stored
from shelfstats.llm.vectors import matrix

SHARD_SIZE = 4000
MOST_CENTRES = 1024
_SAMPLE = 20_000
_AUDITED = 1000
_NEAR, _FAR, _DEGREE = 32, 16, 24
_SLACK = 1.2
_BEAM = 32
_QUERIES_AT_ONCE = 256


def cluster_centres(sample: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Unit centres of a spherical k-means over a sample of unit vectors."""
    rng = np.random.default_rng(0)
    centres = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def pruned_neighbours(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """Up to _DEGREE neighbours of each unit vector by robust pruning; -1 pads.

    Candidates are the nearest vectors of the shard and some random ones, which
    keep far parts of the graph in reach.
    """
    size, rng = len(vectors), np.random.default_rng(seed)
    near = min(_NEAR, size - 1)
    out = np.full((size, _DEGREE), -1)
    for at in range(0, size if near > 0 else 0, _QUERIES_AT_ONCE):
        own = np.arange(at, min(at + _QUERIES_AT_ONCE, size))
        likeness = vectors[own] @ vectors.T
        likeness[np.arange(len(own)), own] = -2
        candidates = np.concatenate((np.argpartition(-likeness, near - 1, axis=1)[:, :near], rng.integers(0, size, (len(own), _FAR))), axis=1)
        close = np.take_along_axis(likeness, candidates, axis=1)
        order = np.argsort(-close, axis=1)
        candidates, close = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(close, order, axis=1)
        among = vectors[candidates] @ vectors[candidates].transpose(0, 2, 1)
        distance, apart = np.sqrt(np.maximum(2 - 2 * close, 0)), np.sqrt(np.maximum(2 - 2 * among, 0))
        open_, rows = close > -2, np.arange(len(own))
        for slot in range(_DEGREE):
            best = open_.argmax(axis=1)
            some = open_[rows, best]
            out[own[some], slot] = candidates[rows, best][some]
            open_ &= (_SLACK * apart[rows, best] > distance) & some[:, None]
            open_[rows, best] = False
    return out


def search_range(vectors: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) of cosine ``least`` or more that the graph leads to."""
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    found_queries, found_vectors = [], []
    for at in range(0, len(queries), _QUERIES_AT_ONCE):
        asked = queries[at : at + _QUERIES_AT_ONCE]
        rows = np.arange(len(asked))
        seen, done = np.zeros((len(asked), len(vectors)), bool), np.zeros((len(asked), len(vectors)), bool)
        seen[:, medoid] = True
        beam, close = np.full((len(asked), 1), medoid), (asked @ vectors[medoid])[:, None]

        def opened(query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Unseen neighbours of the nodes, for their queries, with cosines."""
            done[query, node] = True
            query, ahead = np.repeat(query, neighbours.shape[1]), neighbours[node].ravel()
            fresh = np.flatnonzero((ahead >= 0) & ~seen[query, ahead])
            keys = np.unique(query[fresh] * len(vectors) + ahead[fresh])
            query, ahead = keys // len(vectors), keys % len(vectors)
            seen[query, ahead] = True
            return query, ahead, np.einsum("ij,ij->i", asked[query], vectors[ahead])

        reached = [(rows[close[:, 0] >= least], beam[close[:, 0] >= least, 0])]
        while True:
            waiting = (beam >= 0) & ~done[rows[:, None], np.maximum(beam, 0)]
            active = np.flatnonzero(waiting.any(axis=1))
            if not len(active):
                break
            query, ahead, likeness = opened(active, beam[active, waiting[active].argmax(axis=1)])
            place = np.arange(len(query)) - np.searchsorted(query, query)
            more, nearer = np.full((len(asked), neighbours.shape[1]), -1), np.full((len(asked), neighbours.shape[1]), -2.0)
            more[query, place], nearer[query, place] = ahead, likeness
            reached.append((query[likeness >= least], ahead[likeness >= least]))
            beam, close = np.concatenate((beam, more), axis=1), np.concatenate((close, nearer), axis=1)
            order = np.argsort(-close, axis=1)[:, :_BEAM]
            beam, close = np.take_along_axis(beam, order, axis=1), np.take_along_axis(close, order, axis=1)
        frontier = tuple(np.concatenate(x) for x in zip(*reached))
        while len(frontier[0]):
            found_queries.append(frontier[0] + at)
            found_vectors.append(frontier[1])
            todo = ~done[frontier]
            query, ahead, likeness = opened(frontier[0][todo], frontier[1][todo])
            frontier = query[likeness >= least], ahead[likeness >= least]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found_queries]), np.concatenate([none, *found_vectors])


def _placed(nodes: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """``nodes`` in the shards of their ``overlap`` nearest centres, as unit vectors."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = matrix(batch["embedding"], centres.shape[1])
            unit = found / np.linalg.norm(found, axis=1, keepdims=True)
            order = np.sort(np.argsort(-(unit @ centres.T), axis=1, kind="stable")[:, :overlap], axis=1)
            again = np.repeat(np.arange(len(rows)), order.shape[1])
            take = pa.array(rows[again])
            yield pa.record_batch(
                [
                    pa.array(order.ravel().astype(np.int64)),
                    batch["node"].take(take),
                    batch["weight"].take(take),
                    pa.array(order[again].tolist(), pa.list_(pa.int64())),
                    pa.array([unit[i].tobytes() for i in again], pa.binary()),
                ],
                ["shard", "node", "weight", "shards", "unit"],
            )

    return nodes.select("node", "weight", "embedding").mapInArrow(placed, "shard bigint, node bigint, weight bigint, shards array<bigint>, unit binary")


def _units(group: pa.Table) -> np.ndarray:
    return np.stack([np.frombuffer(x.as_py()) for x in group["unit"]])


def _adjacency(group: pa.Table) -> pa.Table:
    """The neighbour lists of one part of a shard, in both directions."""
    nodes, lists = group["node"].to_numpy(), pruned_neighbours(_units(group))
    own, slot = np.nonzero(lists >= 0)
    other = lists[own, slot]
    return pa.table({"node": np.concatenate((nodes[own], nodes[other])), "neighbour": np.concatenate((nodes[other], nodes[own]))})


def _links_of(least: float):
    """The search of one part of a shard for all vectors of the shard."""

    def linked(members: pa.Table, asked: pa.Table) -> pa.Table:
        nodes, units = members["node"].to_numpy(), _units(members)
        order = np.argsort(nodes)
        lists = [np.asarray(x.as_py() or [], np.int64) for x in members["neighbours"]]
        lists = [order[np.minimum(np.searchsorted(nodes, x, sorter=order), len(nodes) - 1)][np.isin(x, nodes)] for x in lists]
        neighbours = np.full((len(nodes), max(1, *map(len, lists))), -1)
        for row, found in enumerate(lists):
            neighbours[row, : len(found)] = found
        query, vector = search_range(units, neighbours, _units(asked), least)
        ids, shard = asked["node"].to_numpy(), asked["shard"][0].as_py()
        shards_a = np.array(asked["shards"].to_pylist())[query].reshape(len(query), -1)
        shards_b = np.array(members["shards"].to_pylist())[vector].reshape(len(query), -1)
        common = np.where((shards_a[:, :, None] == shards_b[:, None, :]).any(axis=2), shards_a, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        mine = (common == shard) & (ids[query] != nodes[vector])
        a, b, weight = ids[query[mine]], nodes[vector[mine]], members["weight"].to_numpy()[vector[mine]]
        each, at, where = np.unique(a, return_index=True, return_inverse=True)
        return pa.table({"node": each, "links": np.bincount(where, weight, len(each)).astype(np.int64), "neighbours": pa.array([x.tolist() for x in _spanning(each, where, b)], pa.list_(pa.int64()))})

    return linked


def _spanning(each: np.ndarray, where: np.ndarray, other: np.ndarray) -> list[np.ndarray]:
    """For each node few links that connect all that the found ones connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept: list[list[int]] = [[] for _ in each]
    for row, b in zip(where.tolist(), other.tolist()):
        x, y = root(int(each[row])), root(b)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept[row].append(b)
    return [np.array(k, np.int64) for k in kept]


def _brute_force(nodes: DataFrame, ids: np.ndarray, units: np.ndarray, least: float) -> dict[int, int]:
    """The true number of linked vectors of a bounded set of queries."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            found, rows = matrix(batch["embedding"], units.shape[1])
            close = (found / np.linalg.norm(found, axis=1, keepdims=True)) @ units.T >= least
            close &= batch["node"].to_numpy()[rows][:, None] != ids
            total += batch["weight"].to_numpy()[rows] @ close
        yield pa.record_batch([pa.array(ids), pa.array(total)], ["node", "links"])

    rows = nodes.select("node", "weight", "embedding").mapInArrow(counted, "node bigint, links bigint")
    return {r["node"]: r["links"] for r in rows.groupBy("node").agg(F.sum("links").alias("links")).collect()}


def _search(nodes: DataFrame, centres: np.ndarray, overlap: int, least: float) -> DataFrame:
    """Links of every node, found in its shards; large shards are searched in parts."""
    placed = stored(_placed(nodes, centres, overlap), "vector-shards")
    parts = placed.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_SIZE).alias("parts"))
    split = placed.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    split = stored(split, "vector-parts")
    edges = split.groupBy("shard", "part").applyInArrow(_adjacency, "node bigint, neighbour bigint")
    united = stored(edges.groupBy("node").agg(F.collect_set("neighbour").alias("neighbours")), "vector-graph")
    members = split.join(united, "node", "left").select(F.col("shard").alias("home"), F.col("part").alias("piece"), "node", "weight", "shards", "unit", "neighbours")
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    asked = split.select(every_part, *(F.col(c).alias(c) for c in ("shard", "node", "shards", "unit")))  # new columns for the cogroup
    found = members.groupBy("home", "piece").cogroup(asked.groupBy("shard", "part"))
    return stored(found.applyInArrow(_links_of(least), "node bigint, links bigint, neighbours array<bigint>"), "vector-links")


def near_duplicates(vectors: DataFrame, least: float = 0.95, recall: float = 0.98) -> DataFrame:
    """One row per vector with its links, its component and whether it is kept.

    Vectors link at a cosine of ``least`` or more.  Equal vectors are one node
    of the graph and link with each other.  Vectors that are null, zero, of
    another length than the longest, or hold null or non-finite components link
    with nothing.  ``component_id`` is the smallest ``vec_id`` of the component.
    Repeated rows are vectors of their own; other columns are ignored.
    """
    rows = vectors.select("vec_id", "embedding")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    width = rows.where(sound).agg(F.max(F.size("embedding"))).first()[0]
    keyed = rows.withColumn("node", F.when(sound & (F.size("embedding") == F.lit(width)), F.xxhash64("embedding")))
    nodes = keyed.where("node is not null").groupBy("node").agg(
        F.count("*").alias("weight"), F.min("vec_id").alias("first_id"), F.first("embedding").alias("embedding")
    )
    nodes = stored(nodes, "vectors")
    total = nodes.count()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    chosen = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < 1_000_000 * min(1.0, _SAMPLE / total)).select("node", "embedding").toArrow()
    if not chosen.num_rows:
        chosen = nodes.select("node", "embedding").limit(1).toArrow()
    sample, _ = matrix(chosen["embedding"].combine_chunks(), width)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    centres = cluster_centres(sample, min(MOST_CENTRES, 1 + total // SHARD_SIZE))
    audited = chosen["node"].to_numpy()[:_AUDITED]
    truth = _brute_force(nodes, audited, sample[:_AUDITED], least)
    overlap = min(2, len(centres))
    while True:
        found = _search(nodes, centres, overlap, least)
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        got = {r["node"]: r["links"] for r in links.where(F.col("node").isin([n for n, t in truth.items() if t])).collect()}
        shares = [min(1.0, got.get(n, 0) / t) for n, t in truth.items() if t]
        if overlap == len(centres) or np.mean(shares or [1.0]) >= recall:
            break
        overlap = min(2 * overlap, len(centres))
    components = connected_components(found.select(F.col("node").alias("a"), F.explode("neighbours").alias("b")))
    grouped = nodes.select("node", "weight", "first_id").join(components, "node", "left").join(links, "node", "left")
    grouped = stored(grouped.withColumn("component", F.coalesce("component", "node")), "vector-groups")
    least_id = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least_id, "component").select("node", "component_id", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return keyed.join(named, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
