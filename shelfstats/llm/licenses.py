"""Scan for software licences with a positional index of their rare words.

Every licence has notices: a stretch of words with a key phrase that must
stand in full.  The index keeps, for each key phrase, its word of highest
inverse document frequency in the scanned corpus.  Where a text has such a
word, its position minus the word's position in the notice gives the only
place where the notice can start; the key phrase is then verified there, and
the share of the notice's words that stand in place is its score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence, key phrase, notice text around it.  Words are lower-case letters and digits.
BASE_NOTICES = (
    ("mit", "mit license", "mit license"),
    ("apache", "apache license", "apache license"),
    ("gpl", "general public license", "general public license"),
)
MORE_NOTICES = (
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license", "licensed under the apache license version 2 0"),
    ("lgpl", "lesser general public license", "gnu lesser general public license"),
    ("agpl", "affero general public license", "gnu affero general public license"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "bsd license", "bsd license"),
    ("isc", "isc license", "isc license"),
    ("epl", "eclipse public license", "eclipse public license"),
    ("boost", "boost software license", "boost software license version 1 0"),
    ("unlicense", "unencumbered software released into the public domain", "this is free and unencumbered software released into the public domain"),
    ("creative commons", "creative commons attribution", "licensed under a creative commons attribution"),
)

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """The words of a text: ASCII letters and digits and all other characters.

    ``lower`` also changes letters beyond ASCII, which neither splits words
    nor turns them into words of the notices.
    """
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def word_weights(docs: DataFrame, words: list[str]) -> dict[str, float]:
    """Inverse document frequency of the notices' words over all documents."""
    found = F.array_intersect(license_words(F.col("text")), F.array(*map(F.lit, words)))
    total = docs.count()
    seen = {r["word"]: r["count"] for r in docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()}
    return {w: _idf(total, seen.get(w, 0)) for w in words}


def _idf(total: int, seen: int) -> float:
    from math import log

    return log((total + 1) / (seen + 1)) + 1


def scan_licenses(docs: DataFrame, notices: tuple = BASE_NOTICES + MORE_NOTICES) -> DataFrame:
    """One row per document with the licences it names and where.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the
    places of the base phrases, ``labels`` all notices; ``score`` is the largest
    weighted share of a notice standing in place, 0 without any.  A null text
    is an empty one; repeated rows are scanned alike; other columns are ignored.
    """
    split = [(label, key.split(), notice.split()) for label, key, notice in notices]
    weights = word_weights(docs, sorted({w for _, _, notice in split for w in notice}))
    index: dict[str, list[Column]] = {}
    for label, key, notice in split:
        rare = max(key, key=lambda w: (weights[w], w))
        inside = next(i for i in range(len(notice)) if notice[i : i + len(key)] == key)
        total = sum(weights[w] for w in notice)
        entry = F.struct(
            F.lit(label).alias("label"),
            F.lit((label, " ".join(key), " ".join(notice)) in BASE_NOTICES).alias("base"),
            F.array(*map(F.lit, key)).alias("key"),
            F.array(*map(F.lit, notice)).alias("notice"),
            F.array(*(F.lit(weights[w] / total) for w in notice)).alias("weights"),
            F.lit(key.index(rare)).alias("rare_at"),
            F.lit(inside).alias("key_at"),
        )
        index.setdefault(rare, []).append(entry)
    rare_words = [F.lit(w) for w in sorted(index)]
    postings = F.create_map(*(c for w in sorted(index) for c in (F.lit(w), F.array(*index[w]))))

    def placed(at: Column) -> Column:
        """The notices whose key phrase stands around the rare word at ``at``."""
        entries = F.element_at(postings, F.get("words", at))
        verified = F.filter(
            entries,
            lambda e: (at >= e["rare_at"])
            & (F.slice(F.col("words"), F.greatest(at - e["rare_at"], F.lit(0)) + 1, F.size(e["key"])) == e["key"]),
        )
        return F.transform(verified, lambda e: place(e, at - e["rare_at"]))

    def place(entry: Column, start: Column) -> Column:
        first = start - entry["key_at"]
        standing = F.transform(
            entry["notice"],
            lambda w, i: F.when(F.get("words", first + i) == w, F.get(entry["weights"], i)).otherwise(F.lit(0.0)),
        )
        return F.struct(
            entry["label"].alias("label"),
            entry["base"].alias("base"),
            start.cast("long").alias("start"),
            F.aggregate(standing, F.lit(0.0), lambda a, b: a + b).alias("share"),
        )

    spots = F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(*rare_words), i)), lambda i: i.isNotNull()
    )
    scanned = (
        docs.select("doc_id", license_words(F.col("text")).alias("words"))
        .withColumn("spots", spots)
        .select("doc_id", F.size("words").cast("long").alias("n_words"), F.flatten(F.transform("spots", placed)).alias("places"))
    )
    base = F.filter("places", lambda p: p["base"])
    labels = lambda places: F.array_join(F.sort_array(F.array_distinct(places["label"])), ",")
    return scanned.select("doc_id", "n_words", "places", base.alias("base")).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["start"]).alias("first_word"),
        F.array_max(F.col("base")["start"]).alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max(F.col("places")["share"]), F.lit(0.0))).alias("score"),
    )
