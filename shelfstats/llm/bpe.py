"""Encode texts with a trained BPE tokenizer and decode them again.

White space always separates tokens of the supported vocabularies, so each
distinct word of a batch is encoded once.  Words too long for that are encoded
as a tree: their pieces side by side, then joined pairwise by encoding a
growing window around each join until it agrees with both sides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfstats.llm.text import Words, parts

LONG_WORD = 4096
_PIECE = 1024
_WORDS_AT_ONCE = 5_000
_TEXTS_AT_ONCE = 200
_TEXTS_PER_VOCABULARY = 2000

Token = tuple[int, int, int]  # id, first character, character after the last


def _tokens(tokenizer: Tokenizer, texts: list[str], starts: list[int]) -> list[list[Token]]:
    found = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [[(i, a + s, b + s) for i, (a, b) in zip(e.ids, e.offsets)] for e, s in zip(found, starts)]


def _anchors(tokens: list[Token], cut: float = float("inf")) -> dict[Token, int]:
    """Tokens of whole characters that end before the cut, and where they stand."""
    ends = [0, *(b for _, _, b in tokens)]
    nexts = [*(a for _, a, _ in tokens[1:]), float("inf")]
    return {t: k for k, t in enumerate(tokens) if ends[k] <= t[1] and t[2] <= nexts[k] and t[2] < cut}


def _joined(tokenizer: Tokenizer, text: str, left: list[Token], right: list[Token]) -> list[Token]:
    """The encoding of a stretch of ``text`` from those of its two halves.

    A token that window and side share, away from the ends that only the cut
    made, fixes everything beyond it, as BPE validity depends on neighbouring
    tokens alone.
    """
    width = 8
    while True:
        low, high = max(0, len(left) - width), min(width, len(right))
        start, end = left[low][1] if low else left[0][1], right[high - 1][2]
        window = _tokens(tokenizer, [text[start:end]], [start])[0]
        from_left, until_right = 0, len(window)
        keep_left, keep_right = 0, len(right)
        inside = _anchors(window, end if high < len(right) else float("inf"))
        if low:
            shared = [(k, inside[t]) for t, k in _anchors(left, left[-1][2]).items() if k >= low and t in inside]
            keep_left, from_left = min(shared, default=(None, 0))
        if high < len(right):
            shared = [(k, inside[t]) for t, k in _anchors(right).items() if k < high and t in inside]
            keep_right, until_right = max(shared, default=(None, 0))
        if keep_left is not None and keep_right is not None and from_left <= until_right:
            return left[:keep_left] + window[from_left:until_right] + right[keep_right:]
        width *= 4


def encode_long(tokenizer: Tokenizer, text: str, piece: int = _PIECE) -> list[int]:
    """Token ids of one long text without white space.

    Special tokens written in the text divide it, as nothing merges across them.
    """
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    pieces = re.split("(" + "|".join(map(re.escape, special)) + ")", text) if special else [text]
    return [i for part in pieces for i in ([special[part]] if part in special else _tree_encoded(tokenizer, part, piece))]


def _tree_encoded(tokenizer: Tokenizer, text: str, piece: int) -> list[int]:
    if tokenizer.normalizer:  # first, as it may compose characters across a cut
        text = tokenizer.normalizer.normalize_str(text)
    starts = list(range(0, len(text), piece))
    level = [t for t in _tokens(tokenizer, [text[s : s + piece] for s in starts], starts) if t]
    while len(level) > 1:
        pairs = [_joined(tokenizer, text, a, b) for a, b in zip(level[::2], level[1::2])]
        level = pairs + level[len(level) - len(level) % 2 :]
    return [i for i, _, _ in level[0]] if level else []


def encode_words(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All words' token ids in one array, and each word's first position in it."""
    lengths, ids = [], []
    for at in range(0, len(words), _WORDS_AT_ONCE):
        some = words[at : at + _WORDS_AT_ONCE]
        short = [w if len(w) <= LONG_WORD else "" for w in some]
        found = [e.ids for e in tokenizer.encode_batch_fast(short, add_special_tokens=False)]
        for k, word in enumerate(some):
            if len(word) > LONG_WORD:
                found[k] = encode_long(tokenizer, word)
        lengths += map(len, found)
        ids.append(np.fromiter((i for each in found for i in each), np.uint32))
    starts = np.concatenate(([0], np.cumsum(np.array(lengths, dtype=np.int64))))
    return (np.concatenate(ids) if ids else np.zeros(0, np.uint32)), starts


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per document with its token ids and the text they decode to.

    ``ids`` holds the ids as little-endian unsigned 32-bit integers.  The result
    equals the tokenizer's own over the whole text, without special tokens
    added.  A null text is encoded as an empty one, with no ids and an empty
    decoded text.  Repeated rows give repeated rows; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in parts(batches, _TEXTS_PER_VOCABULARY):
            words = Words(batch["text"], lower=False)
            ids, starts = encode_words(tokenizer, words.vocabulary.to_pylist())
            lengths = np.diff(starts)
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                bounds = words.starts[at : at + _TEXTS_AT_ONCE + 1]
                index = words.index[bounds[0] : bounds[-1]]
                each = lengths[index]
                before = np.concatenate(([0], np.cumsum(each)))
                flat = ids[np.repeat(starts[index] - before[:-1], each) + np.arange(before[-1])]
                cuts = before[bounds - bounds[0]]
                texts = [flat[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
                decoded = tokenizer.decode_batch([t.tolist() for t in texts], skip_special_tokens=False)
                yield pa.record_batch(
                    [batch["doc_id"][at : at + _TEXTS_AT_ONCE], pa.array([t.astype("<u4").tobytes() for t in texts], pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id bigint, ids binary, decoded string")
