"""Price trends, rankings and comparisons over cleaned observations and
store summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions import week_start
from shelfstats.operators.rollups import attach_zip


def weekly_category_prices(clean: DataFrame) -> DataFrame:
    """Per category and week (Monday start): rows, mean unit price, promotion
    share and distinct stores."""
    dated = clean.where(F.col("date_retrieved").isNotNull()).withColumn(
        "week_start", week_start("date_retrieved")
    )
    return dated.groupBy("product_category", "week_start").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("price_per_unit").alias("avg_unit_price"),
        F.avg(F.when(F.col("promo_price") > 0, 1.0).otherwise(0.0)).alias("promo_share"),
        F.count_distinct("location_id").alias("stores"),
    )


def promo_depth_by_category(clean: DataFrame) -> DataFrame:
    """Per category and week: promoted rows and mean relative discount."""
    promoted = clean.where(
        F.col("date_retrieved").isNotNull() & (F.col("regular_price") > 0) & (F.col("promo_price") > 0)
    ).withColumn("week_start", week_start("date_retrieved"))
    return promoted.groupBy("product_category", "week_start").agg(
        F.count(F.lit(1)).alias("promo_rows"),
        F.avg((F.col("regular_price") - F.col("promo_price")) / F.col("regular_price")).alias("avg_discount"),
    )


def price_change_events(clean: DataFrame) -> DataFrame:
    """Every change of a product's regular price at a store between
    consecutive dated observations (by date, then load order)."""
    w = Window.partitionBy("product_id", "location_id").orderBy("date_retrieved", "ingest_seq")
    dated = clean.where(F.col("date_retrieved").isNotNull()).withColumn(
        "previous_price", F.lag("regular_price").over(w)
    )
    changed = dated.where(
        F.col("previous_price").isNotNull() & (F.col("regular_price") != F.col("previous_price"))
    )
    return changed.select(
        "product_id", "location_id", "date_retrieved", "ingest_seq", "previous_price", "regular_price",
        (F.col("regular_price") - F.col("previous_price")).alias("change"),
    )


def store_price_rank(summary: DataFrame, geocoded_stores: DataFrame) -> DataFrame:
    """Dense rank of stores by mean unit price within ZIP, category and unit."""
    rows = attach_zip(summary, geocoded_stores).where(F.col("avg_price").isNotNull())
    w = Window.partitionBy("zip_code", "product_category", "uom").orderBy("avg_price")
    return rows.select(
        "zip_code", "product_category", "uom", "location_id", "avg_price",
        F.dense_rank().over(w).cast("int").alias("price_rank"),
    )


def chain_price_comparison(summary: DataFrame, geocoded_stores: DataFrame) -> DataFrame:
    """Per chain, category and unit: stores and price level."""
    chains = geocoded_stores.select("location_id", "chain_name")
    rows = summary.join(chains, "location_id", "left").withColumn(
        "chain_name", F.coalesce(F.col("chain_name"), F.lit("unknown"))
    )
    return rows.groupBy("chain_name", "product_category", "uom").agg(
        F.count_distinct("location_id").alias("stores"),
        F.avg("avg_price").alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def stock_availability_by_store(clean: DataFrame) -> DataFrame:
    """Per store and category: rows, low-stock rows and out-of-stock rows."""
    level = F.upper(F.trim(F.col("stock_level")))
    agg = clean.groupBy("location_id", "product_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(level == "LOW").alias("low_rows"),
        F.count_if(level == "TEMPORARILY_OUT_OF_STOCK").alias("out_of_stock_rows"),
    )
    return agg.withColumn("out_of_stock_share", F.col("out_of_stock_rows") / F.col("rows"))


def brand_share_by_category(clean: DataFrame) -> DataFrame:
    """Per category and brand (null brand its own group): rows, distinct
    products and share of the category's rows."""
    per_brand = clean.groupBy("product_category", "brand").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("product_id").alias("products")
    )
    totals = per_brand.groupBy("product_category").agg(F.sum("rows").alias("_total"))
    return per_brand.join(totals, "product_category").select(
        "product_category", "brand", "rows", "products", (F.col("rows") / F.col("_total")).alias("row_share")
    )


def observation_freshness_by_store(clean: DataFrame, as_of: str) -> DataFrame:
    """Per store: latest date, days since then, rows and distinct products."""
    agg = clean.groupBy("location_id").agg(
        F.max("date_retrieved").alias("last_date"),
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("product_id").alias("products"),
    )
    return agg.select(
        "location_id", "last_date",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_date")).alias("days_since"),
        "observations", "products",
    )


# Household income bands: upper bound (exclusive) and label, lowest first.
INCOME_BANDS: tuple[tuple[float, str], ...] = (
    (40000.0, "under_40k"),
    (60000.0, "40k_60k"),
    (80000.0, "60k_80k"),
    (100000.0, "80k_100k"),
)
TOP_INCOME_BAND = "100k_plus"


def income_band(income: F.Column) -> F.Column:
    expr = None
    for bound, label in INCOME_BANDS:
        expr = F.when(income < bound, label) if expr is None else expr.when(income < bound, label)
    return expr.otherwise(TOP_INCOME_BAND)


def income_band_prices(dataset: DataFrame) -> DataFrame:
    """ZIP prices per category and household income band."""
    banded = dataset.withColumn("income_band", income_band(F.col("median_household_income")))
    return banded.groupBy("product_category", "income_band").agg(
        F.count(F.lit(1)).alias("zips"),
        F.avg("avg_price").alias("avg_price"),
        F.avg("promo_frequency").alias("avg_promo_frequency"),
    )


def availability_by_income(clean: DataFrame, geocoded_stores: DataFrame, rates: DataFrame) -> DataFrame:
    """Product choice and stock-outs per category and household income band.

    Rows are reduced to stores before they meet ZIPs and incomes.  Choice is the
    mean over stores, whatever their number of rows; the out-of-stock share is
    over rows.  Stores without a ZIP or census row are left out, and an unknown
    income counts as 0.
    """
    out = F.upper(F.trim("stock_level")) == "TEMPORARILY_OUT_OF_STOCK"
    stores = clean.groupBy("location_id", "product_category").agg(
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("brand").alias("brands"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(out).alias("out_rows"),
    )
    incomes = rates.select("zip_code", income_band(F.coalesce("median_household_income", F.lit(0))).alias("income_band"))
    return attach_zip(stores, geocoded_stores).join(incomes, "zip_code").groupBy("product_category", "income_band").agg(
        F.count_distinct("location_id").alias("stores"),
        F.avg("products").alias("products_per_store"),
        F.avg("brands").alias("brands_per_store"),
        (F.sum("out_rows") / F.sum("rows")).alias("out_of_stock_share"),
    )


def promo_runs(clean: DataFrame) -> DataFrame:
    """Runs of consecutive promoted observations of a product at a store.

    Dated rows of a product-store pair are ordered by date, then load order;
    a run starts at a promoted row whose predecessor was not promoted.  One
    row per run: its 1-based number within the pair, first and last day,
    rows, mean promotional price and mean discount off the regular price
    (rows with a positive regular price only).  Both windows share one sort
    and the grouping reuses the pair partitioning.
    """
    w = Window.partitionBy("product_id", "location_id").orderBy("date_retrieved", "ingest_seq")
    promoted = F.col("promo_price") > 0
    dated = clean.where(F.col("date_retrieved").isNotNull()).withColumn("_promo", promoted)
    starts = dated.withColumn(
        "_start", F.col("_promo") & ~F.coalesce(F.lag("_promo").over(w), F.lit(False))
    )
    numbered = starts.withColumn(
        "run", F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    discount = F.when(
        F.col("regular_price") > 0, (F.col("regular_price") - F.col("promo_price")) / F.col("regular_price")
    )
    return (
        numbered.where(F.col("_promo"))
        .groupBy("product_id", "location_id", F.col("run").cast("int").alias("run"))
        .agg(
            F.min("date_retrieved").alias("start_date"),
            F.max("date_retrieved").alias("end_date"),
            F.count(F.lit(1)).alias("observations"),
            F.avg("promo_price").alias("avg_promo_price"),
            F.avg(discount).alias("avg_discount"),
        )
    )


def price_index_by_zip(clean: DataFrame, geocoded_stores: DataFrame) -> DataFrame:
    """Weekly chained unit-price index per ZIP and category.

    A product at a store gets one weekly price, the mean of its positive unit
    prices that week.  Between consecutive weeks, the pairs priced in both
    give price relatives; their geometric mean is the week's link, and the
    index chains the links from 1.0 in the first week the ZIP and category
    are observed (a week without matched pairs carries the index over).
    Windows run per product-store pair and per ZIP and category, so no task
    sees more than one pair's or one ZIP's weeks.
    """
    dated = clean.where(F.col("date_retrieved").isNotNull() & (F.col("price_per_unit") > 0))
    weekly = dated.groupBy(
        "product_id", "location_id", "product_category", week_start("date_retrieved").alias("week_start")
    ).agg(F.avg("price_per_unit").alias("_price"))
    pair = Window.partitionBy("product_id", "location_id", "product_category").orderBy("week_start")
    linked = weekly.withColumns(
        {"_prev_price": F.lag("_price").over(pair), "_prev_week": F.lag("week_start").over(pair)}
    )
    matched = F.col("_prev_week") == F.date_sub(F.col("week_start"), 7)
    linked = linked.withColumn("_log_relative", F.when(matched, F.log(F.col("_price") / F.col("_prev_price"))))
    per_week = (
        attach_zip(linked, geocoded_stores)
        .groupBy("zip_code", "product_category", "week_start")
        .agg(F.count("_log_relative").alias("matched_pairs"), F.avg("_log_relative").alias("_link"))
    )
    chain = Window.partitionBy("zip_code", "product_category").orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first_week = F.row_number().over(Window.partitionBy("zip_code", "product_category").orderBy("week_start")) == 1
    link = F.when(first_week, F.lit(0.0)).otherwise(F.coalesce(F.col("_link"), F.lit(0.0)))
    return per_week.withColumn("_l", link).select(
        "zip_code", "product_category", "week_start", "matched_pairs",
        F.exp(F.sum("_l").over(chain)).alias("price_index"),
    )
