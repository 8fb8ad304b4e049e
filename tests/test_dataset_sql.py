"""The dataset and its analyses agree with the reference SQL."""

import pytest

from shelfstats.plans import analysis, oracle, pipeline
from tests.frames import assert_matches_sql, duck

CASES = [
    (pipeline.store_keywords, oracle.STORE_KEYWORDS_SQL),
    (pipeline.zip_stores, oracle.ZIP_STORES_SQL),
    (pipeline.zip_keyword_frequency, oracle.ZIP_KEYWORD_FREQUENCY_SQL),
    (pipeline.zip_keyword_frequency_unweighted, oracle.ZIP_KEYWORD_FREQUENCY_UNWEIGHTED_SQL),
    (pipeline.zip_profile, oracle.ZIP_PROFILE_SQL),
    (pipeline.build_final_dataset, oracle.BUILD_FINAL_DATASET_SQL),
    (analysis.export_final_dataset, oracle.EXPORT_FINAL_DATASET_SQL),
    (analysis.category_values, oracle.CATEGORY_VALUES_SQL),
    (analysis.describe_prices_by_category, oracle.DESCRIBE_PRICES_BY_CATEGORY_SQL),
    (analysis.robust_describe_prices, oracle.ROBUST_DESCRIBE_PRICES_SQL),
    (analysis.iqr_filtered_prices, oracle.IQR_FILTERED_PRICES_SQL),
    (analysis.price_outliers, oracle.PRICE_OUTLIERS_SQL),
    (analysis.keyword_totals, oracle.KEYWORD_TOTALS_SQL),
    (analysis.top_keywords, oracle.TOP_KEYWORDS_SQL),
    (analysis.keyword_features, oracle.KEYWORD_FEATURES_SQL),
    (analysis.price_map_layer, oracle.PRICE_MAP_LAYER_SQL),
    (analysis.income_band_prices, oracle.INCOME_BAND_PRICES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_egg_correlations_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(analysis.egg_price_correlations(spark, folder), duck(folder), oracle.EGG_PRICE_CORRELATIONS_SQL)


def test_histogram_matches_sql(spark, small):
    # Bin assignment is discontinuous: two engines whose mean prices differ
    # in the last bit can put a value lying exactly on an edge in different
    # bins, so this comparison runs on a table without such values; the
    # NumPy comparisons check edges on every table.
    assert_matches_sql(analysis.price_histogram(spark, small), duck(small), oracle.PRICE_HISTOGRAM_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_keyword_premium_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(analysis.keyword_price_premium(spark, folder), duck(folder), oracle.KEYWORD_PRICE_PREMIUM_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_price_index_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(analysis.price_index_by_zip(spark, folder), duck(folder), oracle.PRICE_INDEX_BY_ZIP_SQL)
