"""Score texts with a hidden Markov language model trained on the corpus.

A latent state follows the text from word to word and chooses the class of each
word, which is given by the word's ending; the class then chooses the word in
proportion to its count in the training texts.  Baum-Welch training sums
expected counts over all partitions in every round.  A text's score is its exact
likelihood by the scaled forward recursion.

Texts are encoded once into blocks with a vocabulary of their own.  Word counts
of the whole corpus reach a block through its vocabulary, so no task needs the
whole vocabulary and no word travels more than once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.llm.packing import packed, unpacked
from shelfstats.llm.tables import small_batches, stored
from shelfstats.llm.text import Words

CLASSES = 8192  # the end of a text is one class more
_ENDING = 4
_STRETCH = 32
_STRETCHES_AT_ONCE = 8192
_TEXTS_PER_BLOCK = 2500
_WORDS_PER_BUCKET = 5_000_000  # a task holds the words of one bucket several times over
_UNSEEN = 0.1
_BLOCK = "block bigint, doc_ids array<bigint>, training binary, lengths binary, words binary, classes binary, hashes binary"


@dataclass(frozen=True)
class MarkovModel:
    """First-state, transition and class probabilities of the latent states."""

    first: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @staticmethod
    def from_counts(counts: np.ndarray, usual: np.ndarray) -> MarkovModel:
        """Smoothed rates of expected counts: classes, moves and first states stacked."""
        states = counts.shape[1]
        emits, moves, first = counts[: CLASSES + 1] + usual[:, None], counts[CLASSES + 1 : -1] + 0.1, counts[-1] + 0.1
        return MarkovModel(first / first.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def encode_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts as positions in the block's vocabulary.

    ``docs`` has ``doc_id``, ``text`` and ``training``.  Null texts are empty.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_PER_BLOCK):
                part = batch.slice(at, _TEXTS_PER_BLOCK)
                words = Words(part["text"])
                endings = pc.utf8_slice_codeunits(words.vocabulary, -_ENDING).to_numpy(zero_copy_only=False)
                classes = pd.util.hash_array(endings, categorize=True) % np.uint64(CLASSES) if len(endings) else np.zeros(0)
                arrays = (
                    np.asarray(part["training"].to_numpy(zero_copy_only=False), np.uint8),
                    words.counts().astype(np.int32),
                    words.index.astype(np.uint32),
                    classes.astype(np.uint16),
                    words.vocabulary_hashes(),
                )
                columns = [pa.array([a.tobytes()], pa.binary()) for a in arrays]
                yield pa.record_batch(
                    [pa.array([block]), pa.array([part["doc_id"].to_pylist()], pa.list_(pa.int64())), *columns],
                    ["block", "doc_ids", "training", "lengths", "words", "classes", "hashes"],
                )
                block += 1

    return docs.select("doc_id", "text", "training").mapInArrow(encoded, _BLOCK)


class Block:
    """One encoded block: for each text its words and their classes, end included."""

    def __init__(self, row: dict):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.doc_ids, self.training = row["doc_ids"], read("training", np.uint8).astype(bool)
        self.lengths, self.words = read("lengths", np.int32).astype(np.int64), read("words", np.uint32)
        self.vocabulary_classes, self.hashes = read("classes", np.uint16), read("hashes", np.uint64)
        ends = np.cumsum(self.lengths)
        self.classes = np.insert(self.vocabulary_classes[self.words], ends, CLASSES).astype(np.int64)
        self.starts = ends - self.lengths + np.arange(len(ends))

    def uses(self) -> np.ndarray:
        """How often the training texts use each word of the vocabulary."""
        return np.bincount(self.words[np.repeat(self.training, self.lengths)], minlength=len(self.hashes))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["block"], Block(row)


def _buckets(words: int) -> int:
    """The number of buckets that count so many words."""
    return 8 + words // _WORDS_PER_BUCKET


def word_counts(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block its words (``slots``) with their counts in all training texts.

    Rows without a block tell for a class how many distinct words were counted.
    """

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in _blocks(batches):
            slots = np.arange(len(block.hashes), dtype=np.uint32)
            columns = {"hashes": block.hashes, "slots": slots, "uses": block.uses().astype(np.uint32), "classes": block.vocabulary_classes}
            rows = packed(block.hashes % np.uint64(buckets), columns)
            yield rows.append_column("block", pa.array(np.full(rows.num_rows, number)))

    def counted(group: pa.Table) -> pa.Table:
        rows = group.combine_chunks().to_batches()[0]
        _, columns = unpacked(rows, {"hashes": np.uint64, "slots": np.uint32, "uses": np.uint32, "classes": np.uint16})
        _, first, word = np.unique(columns["hashes"], return_index=True, return_inverse=True)
        totals = np.bincount(word, columns["uses"]).astype(np.int64)
        known = np.bincount(columns["classes"][first][totals > 0], minlength=CLASSES).astype(np.int64)
        counts, ends = totals[word], np.cumsum([len(x.as_buffer()) // 4 for x in rows["slots"]])
        parts = [c.tobytes() for c in np.split(counts, ends[:-1])]
        slots = [x.as_py() for x in rows["slots"]]
        classes = np.arange(CLASSES, dtype=np.uint32)
        return pa.table({
            "block": pa.array([*rows["block"].to_pylist(), None], pa.int64()),
            "slots": pa.array([*slots, classes.tobytes()], pa.binary()),
            "counts": pa.array([*parts, known.tobytes()], pa.binary()),
        })

    keyed = blocks.mapInArrow(sent, "bucket bigint, hashes binary, slots binary, uses binary, classes binary, block bigint")
    return keyed.groupBy("bucket").applyInArrow(counted, "block bigint, slots binary, counts binary")


def _forward(model: MarkovModel, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, keep: bool = False):
    """Log likelihood of sequences sorted from long to short; all steps if kept."""
    total, steps, state = np.zeros(len(starts)), [], None
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    for step, count in enumerate(active):
        before = model.first if state is None else state[:count] @ model.moves
        state = before * model.emits[classes[starts[:count] + step]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:count] += np.log(scale)
        if keep:
            steps.append((state, scale))
    return total, steps


def expected_counts(model: MarkovModel, block: Block) -> np.ndarray:
    """Baum-Welch counts of a block's training texts, taken in short stretches."""
    states = len(model.first)
    counts = np.zeros((CLASSES + 1 + states + 1, states))
    lengths = (block.lengths + 1)[block.training]
    pieces = -(-lengths // _STRETCH)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(block.starts[block.training], pieces) + nth * _STRETCH
    sizes = np.minimum(_STRETCH, np.repeat(lengths, pieces) - nth * _STRETCH)
    order = np.argsort(-sizes, kind="stable")
    for at in range(0, len(order), _STRETCHES_AT_ONCE):
        some = order[at : at + _STRETCHES_AT_ONCE]
        _add_stretches(counts, model, block.classes, starts[some], sizes[some])
    return counts


def _add_stretches(counts: np.ndarray, model: MarkovModel, classes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
    """Add the expected counts of stretches sorted from long to short."""
    _, steps = _forward(model, classes, starts, sizes, keep=True)
    seen_classes, shares, after = [], [], None
    for step in range(len(steps) - 1, -1, -1):
        state, scale = steps[step]
        back = np.ones_like(state)
        if after is not None:
            ahead, next_scale = after
            count = len(ahead)
            seen = ahead * model.emits[classes[starts[:count] + step + 1]] / next_scale[:, None]
            back[:count] = seen @ model.moves.T
            counts[CLASSES + 1 : -1] += state[:count].T @ seen * model.moves
        seen_classes.append(classes[starts[: len(state)] + step])
        shares.append(state * back)
        after = (back, scale)
    counts[-1] += shares[-1].sum(axis=0)
    drawn, shared = np.concatenate(seen_classes), np.concatenate(shares)
    for state in range(shared.shape[1]):
        counts[: CLASSES + 1, state] += np.bincount(drawn, shared[:, state], CLASSES + 1)


def _summed(blocks: DataFrame, height: int, states: int, count) -> np.ndarray:
    """The sum over all blocks of a matrix of counts, one row per line of it."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((height, states))
        for _, block in _blocks(batches):
            total += count(block)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([pa.array(used), *(pa.array(c) for c in total[used].T)], ["line", *(f"c{k}" for k in range(states))])

    names = [f"c{k}" for k in range(states)]
    rows = blocks.mapInArrow(partial, ", ".join(["line bigint", *(f"{n} double" for n in names)]))
    with small_batches(blocks.sparkSession):
        table = rows.groupBy("line").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
    out = np.zeros((height, states))
    out[table["line"]] = table[names]
    return out


def train_model(blocks: DataFrame, used: np.ndarray, states: int, rounds: int, seed: int = 0) -> MarkovModel:
    """Baum-Welch from scattered class rates; ``used`` holds the class counts."""
    usual = (used + 1) / (used + 1).sum()
    noise = np.random.default_rng(seed).normal(0, 1, (CLASSES + 1, states))
    emits = usual[:, None] * np.exp(noise)
    moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    model = MarkovModel(np.full(states, 1 / states), moves, emits / emits.sum(axis=0))
    for _ in range(rounds):
        height = CLASSES + 1 + states + 1
        model = MarkovModel.from_counts(_summed(blocks, height, states, lambda b: expected_counts(model, b)), usual)
    return model


def score_documents(docs: DataFrame, states: int = 8, rounds: int = 6) -> DataFrame:
    """One row per document with its scores as log10 probabilities.

    ``docs`` has ``doc_id``, ``text`` and ``training``, which marks the texts
    to learn from.  ``base_score`` comes from word counts alone, ``score`` from
    the model.  Every text ends with one end token, so null and empty texts
    have one token.  Without any training text all words are unseen.  Repeated
    rows are scored, and learned from, repeatedly; other columns are ignored.
    """
    blocks = stored(encode_blocks(docs), "text-blocks")
    used = _summed(blocks, CLASSES + 1, 1, lambda b: np.bincount(b.classes[np.repeat(b.training, b.lengths + 1)], minlength=CLASSES + 1)[:, None])[:, 0]
    seen, ends = int(used.sum()), int(used[CLASSES])
    counts = stored(word_counts(blocks, _buckets(seen)), "word-counts")
    known = np.zeros(CLASSES)
    for row in counts.where("block is null").select("counts").toLocalIterator():
        known += np.frombuffer(row["counts"], np.int64)
    model = train_model(blocks, used, states, rounds)
    distinct = known.sum() + (ends > 0)
    whole = seen + _UNSEEN * (distinct + 1)
    by_class = used[:CLASSES] + _UNSEEN * (known + 1)

    def scored(block_rows: pa.Table, count_rows: pa.Table) -> pa.Table:
        block = Block(block_rows.to_pylist()[0])
        count = np.zeros(len(block.hashes), np.int64)
        for row in count_rows.to_pylist():
            count[np.frombuffer(row["slots"], np.uint32)] = np.frombuffer(row["counts"], np.int64)
        base, inner = np.log(count + _UNSEEN) - np.log(whole), np.log(count + _UNSEEN) - np.log(by_class[block.vocabulary_classes])
        text = np.repeat(np.arange(len(block.lengths)), block.lengths)
        sums = lambda values: np.bincount(text, values[block.words], len(block.lengths))
        order = np.argsort(-block.lengths, kind="stable")
        likelihood = np.zeros(len(order))
        likelihood[order] = _forward(model, block.classes, block.starts[order], block.lengths[order] + 1)[0]
        end = np.log(ends + _UNSEEN) - np.log(whole)
        return pa.table({
            "doc_id": pa.array(block.doc_ids, pa.int64()),
            "held_out": ~block.training,
            "n_tokens": block.lengths + 1,
            "n_known": sums((count > 0).astype(float)).astype(np.int64) + (ends > 0),
            "train_tokens": np.full(len(order), seen),
            "base_score": (sums(base) + end) / np.log(10),
            "score": (sums(inner) + likelihood) / np.log(10),
        })

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return blocks.groupBy("block").cogroup(counts.where("block is not null").groupBy("block")).applyInArrow(scored, schema)
