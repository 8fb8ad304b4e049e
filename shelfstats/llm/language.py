"""Identify the language of texts with error-correcting output codes.

Each language gets a codeword.  For every bit, a linear classifier on character
n-grams tells the languages with a 1 from those with a 0.  A text's language is
the one whose codeword loses least against the bits' margins, each bit weighted
by how well it separates the training texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.llm.text import Words, letters, parts

SLOTS = 2**16
LONGEST = 4
UNKNOWN = "und"
_WORDS_AT_ONCE = 10_000
_TEXTS_AT_ONCE = 500
_EXHAUSTIVE = 5
_CERTAINTY = 40.0


@dataclass(frozen=True)
class LanguageModel:
    """Codewords (languages x bits of -1 and 1), n-gram and bit weights."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all n-grams inside the words, edges marked, and their words."""
    text = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    edge = text == 32
    word = np.cumsum(edge) - 1
    slots, owners = [], []
    for size in range(1, LONGEST + 1):
        spots = np.arange(len(text) - size + 1)
        inside = ~edge[spots] if size == 1 else np.ones(len(spots), bool)
        code = np.zeros(len(spots), np.uint64)
        for k in range(size):
            code = (code + text[k : k + len(spots)] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
            if 0 < k < size - 1:
                inside &= ~edge[k : k + len(spots)]
        if size == 2:
            inside &= ~(edge[spots] & edge[spots + 1])
        slots.append((code >> np.uint64(48))[inside].astype(np.int64) % SLOTS)
        owners.append((word[spots] + (edge[spots + size - 1] & ~edge[spots]) * 0)[inside])
    return np.concatenate(slots), np.concatenate(owners)


def _lowered(words: Words) -> list[str]:
    return pc.replace_substring(pc.utf8_lower(words.vocabulary), " ", "").to_pylist()


def count_grams(docs: DataFrame) -> DataFrame:
    """N-gram counts by language: a row per language and partition of (text, lang)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in parts(batches):
            words = Words(batch["text"])
            langs = np.repeat(np.array(batch["lang"].to_pylist(), dtype=object), words.counts())
            vocabulary = _lowered(words)
            for lang in set(langs.tolist()):
                uses = np.bincount(words.index[langs == lang], minlength=len(vocabulary))
                total = totals.setdefault(lang, np.zeros(SLOTS))
                used = np.flatnonzero(uses)
                for at in range(0, len(used), _WORDS_AT_ONCE):
                    some = used[at : at + _WORDS_AT_ONCE]
                    slots, owners = _grams([vocabulary[i] for i in some])
                    total += np.bincount(slots, weights=uses[some][owners], minlength=SLOTS)
        if totals:
            yield pa.record_batch([pa.array(list(totals)), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["lang", "counts"])

    return docs.mapInArrow(counted, "lang string, counts binary")


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language; all distinct splits if few, else chosen by spread."""
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= _EXHAUSTIVE:
        columns = [c for c in itertools.product((-1, 1), repeat=languages) if c[0] == 1 and -1 in c]
        return np.array(columns, dtype=float).T
    bits = int(np.ceil(10 * np.log2(languages)))
    choices = [np.random.default_rng(seed).choice((-1.0, 1.0), (languages, bits)) for seed in range(200)]
    nearest = lambda code: min(np.sum(a != b) for a, b in itertools.combinations(code, 2))
    split = [c for c in choices if (np.abs(c.sum(axis=0)) < languages).all()]
    return max(split or choices, key=nearest)


def fit_languages(docs: DataFrame, most_texts: int = 50_000) -> LanguageModel:
    """Fit on the documents with text and lang; at most about ``most_texts``.

    The sample is chosen by a hash of the text.  It bounds the fit alone, which
    gains nothing from more; every text is classified with it.
    """
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    share = min(1.0, most_texts / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).repartition(16)
    totals: dict[str, np.ndarray] = {}
    for row in count_grams(chosen).toLocalIterator():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.frombuffer(row["counts"])
    languages = sorted(k for k, v in totals.items() if v.sum())
    code = codewords(len(languages))
    shares = np.array([(totals[k] + 0.5) / (totals[k] + 0.5).sum() for k in languages]).reshape(-1, SLOTS)
    weights = np.zeros((SLOTS, code.shape[1]), np.float32)
    for bit in range(code.shape[1]):
        ones = code[:, bit] > 0
        weights[:, bit] = np.log(shares[ones].mean(axis=0)) - np.log(shares[~ones].mean(axis=0))
    expected = (shares @ weights) * code if len(languages) > 1 else np.ones(code.shape)
    apart = np.clip(expected.min(axis=0), 1e-3, None) if code.size else np.ones(0)
    return LanguageModel(languages, code, weights, apart / apart.sum() if len(apart) else apart)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document with ``lang_pred``, ``score`` and ``ambiguous``.

    ``lang_pred`` is ``und`` with score 0 for a text that is null or has no
    letter, or if the model knows no language.  ``score`` is the winner's share
    against all codewords; ``ambiguous`` marks texts where it is below 0.6.
    Other columns are ignored; repeated rows are classified alike.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def scored(vocabulary: list[str]) -> np.ndarray:
        """Summed bit margins and number of n-grams of each word."""
        out = np.zeros((len(vocabulary), model.code.shape[1] + 1), np.float32)
        for at in range(0, len(vocabulary), _WORDS_AT_ONCE):
            some = vocabulary[at : at + _WORDS_AT_ONCE]
            slots, owners = _grams(some)
            for bit in range(model.code.shape[1]):
                out[at : at + len(some), bit] = np.bincount(owners, model.weights[slots, bit], len(some))[: len(some)]
            out[at : at + len(some), -1] = np.bincount(owners, minlength=len(some))[: len(some)]
        return out

    def chosen(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        margins = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
        sure = _CERTAINTY * np.minimum(1, sums[:, -1:] / 100)
        loss = np.logaddexp(0, -margins[:, None, :] * model.code[None] * sure[:, :, None]) @ model.bit_weights
        odds = np.exp(-(loss - loss.min(axis=1, keepdims=True)))
        return loss.argmin(axis=1), odds.max(axis=1) / odds.sum(axis=1)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            words = Words(batch["text"])
            if model.languages and len(words.index):
                by_word, real = scored(_lowered(words)), letters(words.vocabulary)
                for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                    bounds = words.starts[at : at + _TEXTS_AT_ONCE + 1]
                    full = np.flatnonzero(np.diff(bounds))
                    if not len(full):
                        continue
                    index, first = words.index[bounds[0] : bounds[-1]], (bounds[:-1] - bounds[0])[full]
                    lang, odds = chosen(np.add.reduceat(by_word[index], first, axis=0, dtype=np.float64))
                    known = np.logical_or.reduceat(real[index], first)
                    best[at + full[known]], score[at + full[known]] = lang[known], odds[known]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(names[best], pa.string()), pa.array(score), pa.array((score < 0.6) & (best < len(names) - 1))],
                ["doc_id", "lang_pred", "score", "ambiguous"],
            )

    return docs.select("doc_id", "text").mapInArrow(identified, "doc_id bigint, lang_pred string, score double, ambiguous boolean")
