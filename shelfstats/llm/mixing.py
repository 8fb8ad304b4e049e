"""Mix the sources of a corpus to target weights by entropy balancing.

Each source has a target number of words.  Among all document rates between 0
and ``MOST`` copies that meet the targets, those closest in entropy to the
corpus as it is are exponential tilts of the document size, with one multiplier
per source.  Newton steps on the dual problem find the multipliers; each step
is one aggregate over the (source, size) histogram.  Rates then become whole
copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.llm.tables import number_rows, stored

WEIGHTS = (3, 1, 2)
MOST = 2
_TOLERANCE = 1e-7
_STEPS = 60


def word_count(text):
    """The number of stretches without white space in a text; 0 for null."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.size(F.array_remove(parts, "")).cast("long")


def source_targets(sources: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5) -> DataFrame:
    """Add ``target`` to a table of sources with ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn.  A target
    stops at MOST times its source's size and the excess is shared again.
    """
    ranked = number_rows(sources, [F.col("source").asc_nulls_last()], "mix-sources")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("row") % len(weights) + 1).cast("int"))
    ranked = stored(ranked.withColumn("_weight", weight).withColumn("_cap", (MOST * F.col("source_size")).cast("double")).drop("row"), "mix-weights")
    first = ranked.agg(F.sum("source_size"), F.sum("_weight")).first()
    wanted, level = share * (first[0] or 0), share * (first[0] or 0) / (first[1] or 1)
    while True:
        full = F.col("_cap") <= F.col("_weight") * level
        capped, free = ranked.agg(F.sum(F.when(full, F.col("_cap"))), F.sum(F.when(~full, F.col("_weight")))).first()
        higher = (wanted - (capped or 0)) / free if free else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return ranked.withColumn("target", F.least("_cap", F.col("_weight") * level)).drop("_weight", "_cap")


def _rate():
    """Copies of a document at the current multiplier, between 0 and MOST."""
    tilt = F.exp(-F.col("_tilt") * F.col("size") / F.col("_mean"))
    inner = MOST / (1 + tilt)
    return F.when(F.col("target") >= MOST * F.col("source_size"), F.lit(float(MOST))).when(F.col("target") <= 0, F.lit(0.0)).otherwise(inner)


def balanced_rates(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``rate`` to each (source, size) cell of ``n`` documents.

    Newton steps are kept inside a bracket that every step narrows.  Sums are
    decimal, so that reruns agree to the last digit.
    """
    state = targets.select(
        "source", "source_size", "target", (F.col("source_size") / F.col("_docs")).alias("_mean"),
        F.lit(0.0).alias("_tilt"), F.lit(None).cast("double").alias("_low"), F.lit(None).cast("double").alias("_high"),
    )
    exact = lambda c: F.sum(c.cast("decimal(38,9)")).cast("double")
    for _ in range(_STEPS):
        joined = cells.join(state.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        words = F.col("n") * F.col("size") * F.col("_rate")
        slope = words * (1 - F.col("_rate") / MOST) * F.col("size") / F.col("_mean")
        met = (
            joined.withColumn("_rate", _rate())
            .groupBy("source", "source_size", "target", "_mean", "_tilt", "_low", "_high")
            .agg(exact(words).alias("_words"), exact(slope).alias("_slope"))
        )
        gap = F.col("_words") - F.col("target")
        low = F.when(gap < 0, F.col("_tilt")).otherwise(F.col("_low"))
        high = F.when(gap > 0, F.col("_tilt")).otherwise(F.col("_high"))
        newton = F.col("_tilt") - gap / F.col("_slope")
        inside = (F.col("_slope") > 0) & (newton > F.coalesce("_low", newton - 1)) & (newton < F.coalesce("_high", newton + 1))
        middle = (F.coalesce("_low", F.col("_high") - 1 - F.abs("_high")) + F.coalesce("_high", F.col("_low") + 1 + F.abs("_low"))) / 2
        done = F.abs(gap) <= _TOLERANCE * F.col("target")
        state = stored(
            met.withColumn("_low", low).withColumn("_high", high).withColumn("_done", done)
            .withColumn("_tilt", F.when(done, F.col("_tilt")).when(inside, newton).otherwise(middle)),
            "mix-tilts",
        )
        if not state.where(~F.col("_done")).limit(1).count():
            break
        state = state.drop("_done", "_words", "_slope")
    joined = cells.join(
        state.select(F.col("source").alias("_source"), "source_size", "target", "_mean", "_tilt"),
        F.col("source").eqNullSafe(F.col("_source")),
    )
    return joined.withColumn("rate", _rate()).drop("_source", "_mean", "_tilt")


def cell_copies(rated: DataFrame) -> DataFrame:
    """Round rates to ``copies`` per cell so that each source meets its target.

    Running sums from the largest size down leave at most half of the largest
    document; the smallest documents then make up the rest.  A source has as
    many cells as distinct sizes, at most the root of twice its words.
    """
    down = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    up = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    sums = F.sum(F.col("n") * F.col("rate")).over(down)
    rounded = rated.withColumn("_sum", F.round(sums, 6)).withColumn(
        "_copies", F.round("_sum") - F.coalesce(F.round(F.lag("_sum").over(Window.partitionBy("source").orderBy(F.desc("size")))), F.lit(0.0))
    )
    rounded = rounded.withColumn("_missing", F.col("target") - F.sum(F.col("_copies") * F.col("size")).over(Window.partitionBy("source")))
    room = F.when(F.col("_missing") > 0, MOST * F.col("n") - F.col("_copies")).otherwise(F.col("_copies"))
    filled = rounded.withColumn("_room", room).withColumn("_upto", F.sum(F.col("_room") * F.col("size")).over(up))
    left = F.abs("_missing") - (F.col("_upto") - F.col("_room") * F.col("size"))
    change = F.when(F.col("size") > 0, F.least(F.col("_room"), F.greatest(F.lit(0.0), F.floor(left / F.col("size"))))).otherwise(0.0)
    copies = F.col("_copies") + F.signum("_missing") * change
    return filled.withColumn("copies", copies.cast("long")).select("source", "size", "first_row", "n", "source_size", "target", "copies")


def mix_documents(docs: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5, seed: int = 0) -> DataFrame:
    """One row per document with the ``copies`` and words (``taken``) the mix takes.

    Documents of a source and size differ by one copy at most; a seeded hash of
    ``doc_id`` decides who gets it.  A null text has size 0 and counts for
    nothing; null is a source of its own.  Repeated rows are mixed as documents
    of their own.  An empty table gives no rows; other columns are ignored.
    """
    sized = docs.select("doc_id", word_count(F.col("text")).alias("size"), "source")
    order = [F.col("source").asc_nulls_last(), F.desc("size"), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    numbered = stored(number_rows(sized, order, "mix-rows"), "mix-numbered")
    cells = stored(numbered.groupBy("source", "size").agg(F.count("*").alias("n"), F.min("row").alias("first_row")), "mix-cells")
    sources = cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("_docs"))
    copies = stored(cell_copies(balanced_rates(cells, source_targets(sources, weights, share))), "mix-copies")
    here = copies.select(F.col("source").alias("_source"), F.col("size").alias("_size"), "first_row", "n", "source_size", "target", F.col("copies").alias("_copies"))
    joined = numbered.join(here, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
    extra = (F.col("row") - F.col("first_row") < F.col("_copies") % F.col("n")).cast("long")
    return joined.withColumn("copies", F.expr("_copies div n") + extra).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
