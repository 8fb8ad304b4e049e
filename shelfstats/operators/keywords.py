"""Description keywords per store, per ZIP and per category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions import clean_token, tokenize
from shelfstats.operators.rollups import attach_zip, frequency_map

# The category words themselves say nothing about a product; they are dropped.
DEFAULT_STOP_WORDS: tuple[str, ...] = ("egg", "eggs", "bread")
FALLBACK_KEYWORD = "other"
KEYWORD_MAP_TYPE = "map<string,bigint>"


def store_keywords(stats: DataFrame, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Keyword counts per store and category from each product-stats row's
    description.  A store and category without any keyword gets ("other", 1).

    Tokens are exploded before cleaning so that the cleaning runs as generated
    code rather than as an interpreted array lambda, and counts are combined
    map-side before the shuffle.
    """
    tokens = stats.select(
        "location_id", "product_category",
        F.explode_outer(tokenize("description")).alias("token"),
    )
    word = clean_token("token")
    keywords = tokens.select(
        "location_id", "product_category",
        F.when((word != "") & ~word.isin(*stop_words), word).alias("keyword"),
    )
    counts = keywords.groupBy("location_id", "product_category", "keyword").agg(
        F.count("keyword").alias("count")
    )
    has_any = F.max(F.col("keyword").isNotNull()).over(
        Window.partitionBy("location_id", "product_category")
    )
    flagged = counts.withColumn("_has", has_any)
    return flagged.where(F.col("keyword").isNotNull() | ~F.col("_has")).select(
        "location_id",
        "product_category",
        F.coalesce(F.col("keyword"), F.lit(FALLBACK_KEYWORD)).alias("keyword"),
        F.when(F.col("keyword").isNull(), F.lit(1).cast("bigint")).otherwise(F.col("count")).alias("count"),
    )


def empty_keyword_map() -> F.Column:
    return F.create_map().cast(KEYWORD_MAP_TYPE)


def zip_keyword_maps(
    keywords: DataFrame,
    summary: DataFrame,
    geocoded_stores: DataFrame,
    weight_by_uom: bool = True,
) -> DataFrame:
    """Keyword to frequency per ZIP and category (only pairs with keywords).

    With ``weight_by_uom`` a store's keyword counts once per store-summary row
    of its category, i.e. once per unit of measure it sells that category in.
    """
    if weight_by_uom:
        units = summary.groupBy("location_id", "product_category").agg(
            F.count(F.lit(1)).alias("_units")
        )
        weighted = keywords.join(units, ["location_id", "product_category"]).withColumn(
            "_n", F.col("count") * F.col("_units")
        )
    else:
        weighted = keywords.withColumn("_n", F.col("count"))
    per_zip = (
        attach_zip(weighted, geocoded_stores)
        .groupBy("zip_code", "product_category", "keyword")
        .agg(F.sum("_n").cast("bigint").alias("_n"))
    )
    return frequency_map(per_zip, ["zip_code", "product_category"], "keyword", "_n", "zip_keyword_frequency")


def zip_keyword_frequency(prices: DataFrame, maps: DataFrame) -> DataFrame:
    """One map per ZIP and category of the ZIP prices; empty when none matches."""
    return prices.select("zip_code", "product_category").join(
        maps, ["zip_code", "product_category"], "left"
    ).select(
        "zip_code",
        "product_category",
        F.coalesce(F.col("zip_keyword_frequency"), empty_keyword_map()).alias("zip_keyword_frequency"),
    )


def keyword_totals(dataset: DataFrame) -> DataFrame:
    """Sum of each keyword's frequency over a category's rows."""
    exploded = dataset.select(
        "product_category", F.explode("zip_keyword_frequency").alias("keyword", "value")
    )
    return exploded.groupBy("product_category", "keyword").agg(F.sum("value").cast("bigint").alias("total"))


def top_keywords(totals: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` keywords with the largest totals per category; ties go to the
    keyword first in binary order, so partitioning cannot change the result."""
    w = Window.partitionBy("product_category").orderBy(F.col("total").desc(), F.col("keyword").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "product_category", F.col("rank").cast("int"), "keyword", "total"
    )


def keyword_features(dataset: DataFrame, top: DataFrame, categories: Sequence[str] = ("Egg", "Bread")) -> DataFrame:
    """Per dataset row and top keyword of its category, the keyword's count in
    the row's map (0 when absent)."""
    rows = dataset.where(F.col("product_category").isin(*categories))
    joined = rows.join(top.select("product_category", "keyword"), "product_category")
    return joined.select(
        "zip_code",
        "product_category",
        "keyword",
        F.coalesce(
            F.try_element_at("zip_keyword_frequency", F.col("keyword")), F.lit(0).cast("bigint")
        ).alias("count"),
    )


def keyword_feature_matrix(features: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Wide form of ``keyword_features``: one row per ZIP and category, one
    column per keyword (0 when absent).  ``keywords`` names the columns, so
    the pivot needs no extra pass to discover them; pass the top keywords,
    a list bounded by ``n`` per category."""
    wide = features.groupBy("zip_code", "product_category").pivot("keyword", list(keywords)).agg(F.sum("count"))
    return wide.fillna(0, subset=list(keywords))


def keyword_price_premium(stats: DataFrame, n: int = 20, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Mean unit price of products whose description carries a keyword
    against those of the same category that do not, for the ``n`` keywords
    found in the most product-statistics rows of each category.

    Each row counts a keyword once, however often its description repeats
    it.  Sums and counts are combined partially per (category, keyword), and
    the category totals give the "without" side by subtraction, so no row is
    ever paired with another.
    """
    words = F.filter(
        F.transform(tokenize("description"), lambda t: clean_token(t)),
        lambda w: (w != "") & ~w.isin(*stop_words),
    )
    tokens = stats.where(F.col("description").isNotNull()).select(
        "product_category", "avg_price", F.explode(F.array_distinct(words)).alias("keyword")
    )
    per_keyword = tokens.groupBy("product_category", "keyword").agg(
        F.count(F.lit(1)).alias("rows_with"),
        F.sum("avg_price").alias("_sum_with"),
        F.count("avg_price").alias("_n_with"),
    )
    rank = F.row_number().over(
        Window.partitionBy("product_category").orderBy(F.col("rows_with").desc(), F.col("keyword").asc())
    )
    top = per_keyword.withColumn("rank", rank).where(F.col("rank") <= n)
    totals = stats.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("avg_price").alias("_sum"), F.count("avg_price").alias("_n")
    )
    joined = top.join(totals, "product_category")
    with_avg = F.try_divide(F.col("_sum_with"), F.col("_n_with"))
    without_avg = F.try_divide(F.col("_sum") - F.coalesce(F.col("_sum_with"), F.lit(0.0)), F.col("_n") - F.col("_n_with"))
    return joined.select(
        "product_category",
        F.col("rank").cast("int").alias("rank"),
        "keyword",
        "rows_with",
        (F.col("_rows") - F.col("rows_with")).alias("rows_without"),
        with_avg.alias("avg_price_with"),
        without_avg.alias("avg_price_without"),
        (with_avg - without_avg).alias("premium"),
    )
