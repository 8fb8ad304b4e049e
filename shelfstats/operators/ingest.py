"""From landed product pages to observation rows, and search coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.operators.cleaning import OBSERVATION_COLUMNS
from shelfstats.sources.responses import flatten_product_pages

# Relevant products: category contains one of these (case-sensitive) ...
DEFAULT_CATEGORIES: tuple[str, ...] = ("Dairy", "Bakery")
# ... and the lowercased description contains one of these.
DEFAULT_KEYWORDS: tuple[str, ...] = ("egg", "bread")
# ingest_seq grows by request_seq * 2^20 + position: unique and ordered by request,
# then position, for pages of up to a million products.
POSITION_BITS = 20
PAGE_SIZE = 50


def filter_relevant(
    df: DataFrame,
    categories: Sequence[str] = DEFAULT_CATEGORIES,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Keep egg and bread products of the dairy and bakery categories."""
    in_category = F.lit(False)
    for c in categories:
        in_category = in_category | F.col("category").contains(c)
    described = F.lit(False)
    for k in keywords:
        described = described | F.lower(F.col("description")).contains(k)
    return df.where(in_category & described)


def observation_rows(pages: DataFrame, after: int = 0) -> DataFrame:
    """Relevant observation-log rows from landed product pages, numbered to
    follow a log whose largest ingest_seq is ``after``."""
    products = filter_relevant(flatten_product_pages(pages))
    seq = F.shiftleft(F.col("request_seq"), POSITION_BITS) + F.col("position") + F.lit(after + 1)
    return products.withColumn("ingest_seq", seq).select(*OBSERVATION_COLUMNS)


def page_coverage(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per search (store, term, day): pages and products landed against the
    reported total, whether a page failed and whether the search is complete.

    Only the first landing of each page number counts.  The window and the
    aggregation share the search key, so the pages are shuffled once.
    """
    search = ["location_id", "term", "date_retrieved"]
    w = Window.partitionBy(*search).orderBy("page", "request_seq")
    first = pages.select(
        *search, "page", "request_seq", "status",
        F.when(F.col("body.data").isNull(), F.lit(0)).otherwise(F.size(F.col("body.data"))).alias("_n"),
        F.col("body.meta.pagination.total").alias("_total"),
        F.col("body").isNull().alias("_no_body"),
    ).withColumn("_prev_page", F.lag("page").over(w))
    counted = first.where(F.col("_prev_page").isNull() | (F.col("_prev_page") != F.col("page")))
    ok = F.col("status") == 200
    agg = counted.groupBy(*search).agg(
        F.count_if(ok).alias("pages_ok"),
        F.coalesce(F.sum(F.when(ok, F.col("_n"))), F.lit(0)).cast("bigint").alias("products"),
        F.max(F.when(ok, F.col("_total"))).alias("reported_total"),
        F.max(~ok).alias("failed"),
        F.coalesce(F.max(ok & (F.col("_n") < page_size)), F.lit(False)).alias("_short"),
    )
    complete = ~F.col("failed") & (
        F.coalesce(F.col("products") >= F.col("reported_total"), F.lit(False)) | F.col("_short")
    )
    return agg.select(*search, "pages_ok", "products", "reported_total", "failed", complete.alias("complete"))
