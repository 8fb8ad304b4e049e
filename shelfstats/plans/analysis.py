"""Analysis jobs over the ZIP-by-category dataset and the cleaned log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.functions import keyword_count
from shelfstats.operators import keywords as keyword_ops
from shelfstats.operators import states as state_ops
from shelfstats.operators import stats as stats_ops
from shelfstats.operators import trends as trend_ops
from shelfstats.operators.access import store_access
from shelfstats.operators.census import DEMOGRAPHIC_COLUMNS, RATE_COLUMNS, census_counts, census_rates
from shelfstats.operators.history import product_history as history_periods
from shelfstats.operators.regression import least_squares
from shelfstats.operators.rollups import attach_zip, product_stats
from shelfstats.operators.stores import geocode_stores, select_category
from shelfstats.plans.pipeline import clean_table, dataset_stages, final_dataset, stored
from shelfstats.session import day_after_latest, output_path
from shelfstats.sources.export import export_csv, import_csv
from shelfstats.sources.sinks import write_and_reload
from shelfstats.sources.tables import read_table

PRICE_KEYS = ["product_category", "field"]
EGG_CORRELATION_COLUMNS = ["avg_price", "median_household_income", *RATE_COLUMNS]
KEYWORD_CATEGORIES = ("bread", "egg")
# The shares of the races sum to about 1, so one of them is left out.
REGRESSION_COLUMNS = ["median_household_income", *(c for c in RATE_COLUMNS if c != "white_rate")]


def _price_values(dataset: DataFrame) -> DataFrame:
    return stats_ops.long_values(dataset, ["zip_code", "product_category"], stats_ops.PRICE_FIELDS)


def _filtered_prices(dataset: DataFrame) -> DataFrame:
    """Price values within their fences; stored first, as both need them."""
    return stats_ops.iqr_filter(stored(_price_values(dataset), "price_values"), PRICE_KEYS)


def _keyword_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The dataset without boundaries, stored for jobs that read it twice."""
    return stored(final_dataset(spark, folder).drop("geometry"), "keyword_dataset")


def category_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product categories of the final dataset."""
    return final_dataset(spark, folder).select("product_category").where(
        F.col("product_category").isNotNull()
    ).distinct()


def describe_prices_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, spread and quartiles of each category's ZIP price fields."""
    return stats_ops.describe(_price_values(final_dataset(spark, folder)), PRICE_KEYS)


def iqr_filtered_prices(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP price values within 1.5 IQR of their category's and field's quartiles."""
    return _filtered_prices(final_dataset(spark, folder)).select("zip_code", *PRICE_KEYS, "value")


def robust_describe_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Description of each category's price fields after outlier removal."""
    return stats_ops.describe(_filtered_prices(final_dataset(spark, folder)), PRICE_KEYS)


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """30-bin histograms of the outlier-filtered ZIP price fields."""
    return stats_ops.histogram(_filtered_prices(final_dataset(spark, folder)), PRICE_KEYS, bins=30)


def price_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel densities of the outlier-filtered ZIP price fields."""
    return stats_ops.density(_filtered_prices(final_dataset(spark, folder)), PRICE_KEYS, grid=200)


def egg_price_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlations of fenced egg prices with income and demographic rates."""
    eggs = final_dataset(spark, folder).where(F.lower(F.col("product_category")) == "egg")
    kept = stats_ops.iqr_filter(stored(eggs.select(*EGG_CORRELATION_COLUMNS), "egg_prices"), [], "avg_price")
    return stats_ops.correlation_matrix(kept, EGG_CORRELATION_COLUMNS)


def keyword_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total frequency of each keyword over a category's ZIPs."""
    return keyword_ops.keyword_totals(final_dataset(spark, folder))


def top_keywords(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The most frequent keywords of each category."""
    return keyword_ops.top_keywords(keyword_ops.keyword_totals(final_dataset(spark, folder)), n)


def keyword_features(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Per egg or bread ZIP row, the count of each top keyword of its category."""
    dataset = _keyword_dataset(spark, folder)
    top = keyword_ops.top_keywords(keyword_ops.keyword_totals(dataset), n)
    return keyword_ops.keyword_features(dataset, top)


def keyword_demographic_correlations(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Correlations of bread and egg top keyword counts with demographics."""
    dataset = _keyword_dataset(spark, folder)
    top = keyword_ops.top_keywords(keyword_ops.keyword_totals(dataset), n)
    rows = dataset.where(F.lower(F.col("product_category")).isin(*KEYWORD_CATEGORIES))
    features = rows.join(top.select("product_category", "keyword"), "product_category").withColumn(
        "count", keyword_count("zip_keyword_frequency", F.col("keyword"))
    )
    return stats_ops.grouped_correlations(
        features, ["product_category", "keyword"], "count", DEMOGRAPHIC_COLUMNS, "demographic"
    )


def price_map_layer(spark: SparkSession, folder: str, category: str = "Egg") -> DataFrame:
    """ZIP polygons with one category's mean unit price, outliers kept."""
    rows = select_category(final_dataset(spark, folder), category)
    return rows.select("zip_code", "geometry", "srid", "avg_price")


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """ZIPs whose mean unit price lies outside its category's IQR fences."""
    dataset = final_dataset(spark, folder).select("zip_code", "product_category", "avg_price")
    out = stats_ops.iqr_outliers(dataset, ["product_category"], "avg_price")
    return out.select("zip_code", "product_category", "avg_price", "lower_fence", "upper_fence")


def approx_category_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of unit prices per category."""
    clean = clean_table(spark, folder)
    return stats_ops.approx_quantiles(
        clean, ["product_category"], "price_per_unit", [0.25, 0.5, 0.75, 0.9], ["q1", "median", "q3", "p90"]
    )


def approx_zip_price_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median unit price and distinct products per ZIP and category,
    straight from cleaned observations."""
    stages = dataset_stages(spark, folder, lazy=True)
    rows = attach_zip(stages.clean, stages.geocoded_stores).where(F.col("price_per_unit").isNotNull())
    return rows.groupBy("zip_code", "product_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("price_per_unit", 0.5, 10000).alias("median_unit_price"),
        F.approx_count_distinct("product_id", 0.01).alias("distinct_products"),
    )


def income_band_prices(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP prices by household income band."""
    return trend_ops.income_band_prices(final_dataset(spark, folder))


def export_final_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Export the final dataset as CSV and return it read back."""
    dataset = final_dataset(spark, folder)
    path = output_path(spark, "final_dataset_csv")
    export_csv(dataset, path)
    return import_csv(spark, path, dataset.schema)


def weekly_category_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly price level, promotion share and store coverage per category."""
    return trend_ops.weekly_category_prices(clean_table(spark, folder))


def promo_depth_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly mean promotional discount per category."""
    return trend_ops.promo_depth_by_category(clean_table(spark, folder))


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every regular-price change of a product at a store."""
    return trend_ops.price_change_events(clean_table(spark, folder))


def store_price_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Stores of each ZIP ranked by price per category and unit."""
    stages = dataset_stages(spark, folder, lazy=True)
    return trend_ops.store_price_rank(stages.store_summary, stages.geocoded_stores)


def chain_price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Price level per chain, category and unit."""
    stages = dataset_stages(spark, folder, lazy=True)
    return trend_ops.chain_price_comparison(stages.store_summary, stages.geocoded_stores)


def stock_availability_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Low and out-of-stock shares per store and category."""
    return trend_ops.stock_availability_by_store(clean_table(spark, folder))


def brand_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Brand shares of rows and products within each category."""
    return trend_ops.brand_share_by_category(clean_table(spark, folder))


def observation_freshness_by_store(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """How recent and how rich each store's cleaned price history is, as of
    ``as_of`` (default: the day after the latest observation)."""
    clean = clean_table(spark, folder)
    if as_of is None:
        as_of = day_after_latest(read_table(spark, folder, "price_observations"))
    return trend_ops.observation_freshness_by_store(clean, as_of)


def promo_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive promoted observations per product and store."""
    return trend_ops.promo_runs(clean_table(spark, folder))


def keyword_price_premium(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Price premium of products whose description carries each top keyword."""
    return keyword_ops.keyword_price_premium(product_stats(clean_table(spark, folder)), n)


def price_index_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly chained unit-price index per ZIP and category."""
    stages = dataset_stages(spark, folder, lazy=True)
    return trend_ops.price_index_by_zip(stages.clean, stages.geocoded_stores)


def _census(spark: SparkSession, folder: str) -> DataFrame:
    return census_rates(census_counts(read_table(spark, folder, "census_estimates")))


def _geocoded(spark: SparkSession, folder: str) -> DataFrame:
    return geocode_stores(read_table(spark, folder, "stores"), read_table(spark, folder, "geocodes"))


def store_access_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Stores within each populated ZIP's search radius, and the nearest one."""
    return store_access(_census(spark, folder), read_table(spark, folder, "zip_boundaries"), _geocoded(spark, folder))


def search_coverage_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each state's populated ZIPs that have a known store."""
    return state_ops.search_coverage(_census(spark, folder), _geocoded(spark, folder), read_table(spark, folder, "zip_states"))


def state_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Egg and bread prices of each state."""
    return state_ops.state_prices(dataset_stages(spark, folder, lazy=True).zip_prices, read_table(spark, folder, "zip_states"))


def availability_by_income(spark: SparkSession, folder: str) -> DataFrame:
    """Product choice and stock-outs of stores in poorer and richer ZIPs."""
    return trend_ops.availability_by_income(clean_table(spark, folder), _geocoded(spark, folder), _census(spark, folder))


def price_demographics_regression(spark: SparkSession, folder: str) -> DataFrame:
    """How ZIP prices vary with income, poverty, race and education together."""
    columns = ["product_category", "avg_price", *REGRESSION_COLUMNS]
    dataset = stored(final_dataset(spark, folder).select(*columns), "regression_dataset")
    return least_squares(dataset, "product_category", "avg_price", REGRESSION_COLUMNS).withColumnRenamed("rows", "zips")


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's periods of unchanged price and stock at a store, as a table."""
    return write_and_reload(history_periods(clean_table(spark, folder)), output_path(spark, "product_history"))
