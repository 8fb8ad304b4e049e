"""How the sources of a corpus differ in their words, language by language.

A source's word rates are compared with those of every other source and of the
whole language.  Equal texts of a language are collapsed first: each distinct
text is split into words once, and its counts are weighted by how many documents
of each source hold it.

Rates are whole parts of 10^9, so every value is exact and reruns agree.  With V
kept terms and N occurrences of them, a term seen c times has the rate
``1 + floor(10^9 * (c + 1) / (N + V))``.  A term adds ``floor((p - q)^2 / q)`` to
the divergence of rates p from rates q.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.llm.tables import stored

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")  # ASCII letters and all characters beyond ASCII
UNIT = 1_000_000_000
_HELD = 400_000  # sums of terms that a task holds before it passes them on


def _div(number: Column, by: Column) -> Column:
    return F.call_function("div", number, by)


def _rate(count: Column, total: Column, terms: Column) -> Column:
    """A term's rate; products that a long cannot hold are taken as decimals."""
    by = F.greatest(total + terms, F.lit(1).cast("long"))
    large = _div((count + 1).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)"), by.cast("decimal(20,0)"))
    return F.when(count < UNIT, _div((count + 1) * UNIT, by)).otherwise(large) + 1


def _added(p: Column, q: Column) -> Column:
    """What a term with the rates p and q adds to the divergence."""
    return _div((p - q) * (p - q), q)


def _filled(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Each distinct ``text`` of a ``lang`` with ``copies``, its documents per source.

    Copies are counted on digests.  The texts themselves are shuffled once, after
    every task has dropped its own repeats.
    """
    keyed = _filled(docs).withColumn("digest", F.sha2("text", 256))
    per_source = keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("documents"))
    copies = per_source.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "documents")).alias("copies"))
    texts = keyed.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "copies")


def _listed(held: dict) -> pa.RecordBatch:
    """A row for each (language, term) with the sums of its sources."""
    sums = [(source, *numbers) for sources in held.values() for source, numbers in sources.items()]
    names = ["source", "documents", "occurrences"]
    entries = pa.StructArray.from_arrays([pa.array(column) for column in zip(*sums)], names)
    ends = pa.array([0, *accumulate(map(len, held.values()))], pa.int32())
    langs, terms = zip(*held)
    return pa.record_batch([pa.array(langs), pa.array(terms), pa.ListArray.from_arrays(ends, entries)], ["lang", "term", "sums"])


def _weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences of each term per language and source."""
    held, size = defaultdict(dict), 0
    for batch in batches:
        for lang, text, copies in zip(batch["lang"].to_pylist(), pc.ascii_lower(batch["text"]), batch["copies"].to_pylist()):
            for term, times in Counter(TERM.findall(text.as_py())).items():
                sources = held[lang, term]
                size -= len(sources)
                for copy in copies:
                    documents, occurrences = sources.get(copy["source"], (0, 0))
                    sources[copy["source"]] = documents + copy["documents"], occurrences + copy["documents"] * times
                size += len(sources)
            if size >= _HELD:
                yield _listed(held)
                held, size = defaultdict(dict), 0
    if size:
        yield _listed(held)


def term_counts(docs: DataFrame, least: int = 3) -> DataFrame:
    """Terms in at least ``least`` documents of their ``lang``, with ``total``
    occurrences and ``counts``, an array of (source, occurrences) in source order."""
    sums = "array<struct<source: string, documents: bigint, occurrences: bigint>>"
    counted = distinct_texts(docs).mapInArrow(_weighted, f"lang string, term string, sums {sums}")
    # Both aggregations keep to the partitions by language and term.
    parted = counted.repartition("lang", "term").select("lang", "term", F.inline("sums"))
    in_source = parted.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
    in_lang = in_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"),
        F.sum("occurrences").alias("total"),
        F.array_sort(F.collect_list(F.struct("source", "occurrences"))).alias("counts"),
    )
    return in_lang.where(F.col("documents") >= least).select("lang", "term", "total", "counts")


def _groups(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every (lang, source) that occurs, with its occurrences of kept terms
    (``size``), those of its language (``lang_size``) and the language's terms."""
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    sizes = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("occurrences").alias("size"))
    listed = _filled(docs).select("lang", "source").distinct().join(langs, "lang", "left").join(sizes, ["lang", "source"], "left")
    return listed.na.fill(0, ["terms", "lang_size", "size"])


def _ranked(rows: DataFrame, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    return ranked if most is None else ranked.where(F.col("rank") <= most)


def _over_used(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` of each term (``item``) that a source uses more than its language."""
    counts = terms.select("lang", F.col("term").alias("item"), "total", F.inline("counts")).join(groups, ["lang", "source"])
    rates = counts.select(
        "lang", "source", "item",
        _rate(F.col("occurrences"), F.col("size"), F.col("terms")).alias("p"),
        _rate(F.col("total"), F.col("lang_size"), F.col("terms")).alias("q"),
    )
    return rates.where("p > q").select("lang", "source", "item", _added(F.col("p"), F.col("q")).alias("value"))


def _apart(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` of each source against every other one (``item``) of its language.

    Only counts matter, so terms are first reduced to how many have which counts.
    A pair starts as if both sources lacked every term.  Each source's own terms
    then replace their share of that, and terms that both have replace what their
    two sources added for them.
    """
    rates = groups.withColumn("p0", _rate(F.lit(0).cast("long"), F.col("size"), F.col("terms")))
    alike = terms.groupBy("lang", "counts").agg(F.count("*").alias("n"), F.min("term").alias("term"))
    entries = alike.select("lang", "term", "n", F.inline("counts")).join(rates, ["lang", "source"]).select(
        "lang", "term", "n", "source", _rate(F.col("occurrences"), F.col("size"), F.col("terms")).alias("p"), "p0"
    )
    vectors = entries.groupBy("lang", "term", "n").agg(F.collect_list(F.struct("source", "p", "p0")).alias("rates"))
    first = vectors.select("lang", "n", "rates", F.inline("rates"))
    both = first.select("lang", "n", "source", "p", "p0", F.inline("rates").alias("item", "q", "q0")).where("source <> item")

    other = rates.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    pairs = rates.join(other, "lang").where("source <> item").select("lang", "source", "item", "terms", "p0", "q0")
    own = entries.groupBy("lang", "source", "p").agg(F.sum("n").alias("n"))
    others = own.select("lang", F.col("source").alias("item"), F.col("p").alias("q"), "n")

    n, p, q, p0, q0 = (F.col(c) for c in ("n", "p", "q", "p0", "q0"))
    lacking = _added(p0, q0)
    values = [
        (pairs, F.col("terms") * lacking),
        (pairs.join(own, ["lang", "source"]), n * (_added(p, q0) - lacking)),
        (pairs.join(others, ["lang", "item"]), n * (_added(p0, q) - lacking)),
        (both, n * (_added(p, q) - _added(p, q0) - _added(p0, q) + lacking)),
    ]
    summed = [rows.groupBy("lang", "source", "item").agg(F.sum(value).alias("value")) for rows, value in values]
    return reduce(DataFrame.unionAll, summed).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least: int = 3, top: int = 200) -> DataFrame:
    """How far each source's words are from other sources and from its language.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty.  Rows of
    part ``pair`` rank every other source of the language by the divergence over
    all kept terms; rows of part ``term`` rank the ``top`` terms (``item``) that the
    source uses more often than its language does.  Terms in fewer than ``least``
    documents of a language are not kept.  A source without terms has pairs but no
    terms, a language's only source no pairs; an empty table gives no rows.  Ties
    go to the smaller item in UTF-8 order.  Repeated rows count as often as they
    occur; other columns are ignored.
    """
    terms = stored(term_counts(docs, least), "source-terms")
    groups = stored(_groups(docs, terms), "source-groups")
    pair, term = _ranked(_apart(terms, groups)), _ranked(_over_used(terms, groups), top)
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pair.select(*columns("pair")).unionAll(term.select(*columns("term")))
