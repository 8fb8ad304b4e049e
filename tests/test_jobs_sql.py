"""Acquisition, quality and trend jobs agree with the reference SQL."""

import pytest

from shelfstats.plans import acquisition, analysis, oracle, quality
from tests.frames import assert_matches_sql, duck

CASES = [
    (acquisition.flatten_product_pages, oracle.FLATTEN_PRODUCT_PAGES_SQL),
    (acquisition.flatten_location_pages, oracle.FLATTEN_LOCATION_PAGES_SQL),
    (acquisition.flatten_geocodes, oracle.FLATTEN_GEOCODES_SQL),
    (acquisition.stores_needing_geocodes, oracle.STORES_NEEDING_GEOCODES_SQL),
    (acquisition.page_coverage, oracle.PAGE_COVERAGE_SQL),
    (acquisition.refresh_ledger, oracle.REFRESH_LEDGER_SQL),
    (acquisition.seed_ledger, oracle.SEED_LEDGER_SQL),
    (acquisition.refresh_batch, oracle.REFRESH_BATCH_SQL),
    (acquisition.record_fetches, oracle.RECORD_FETCHES_SQL),
    (acquisition.plan_store_search, oracle.PLAN_STORE_SEARCH_SQL),
    (acquisition.discovery_rounds, oracle.DISCOVERY_ROUNDS_SQL),
    (acquisition.searched_zip_set, oracle.SEARCHED_ZIP_SET_SQL),
    (acquisition.store_coverage_gaps, oracle.STORE_COVERAGE_GAPS_SQL),
    (quality.id_length_profile, oracle.ID_LENGTH_PROFILE_SQL),
    (quality.store_product_pairs, oracle.STORE_PRODUCT_PAIRS_SQL),
    (quality.repeat_profile, oracle.REPEAT_PROFILE_SQL),
    (quality.cleaning_stage_counts, oracle.CLEANING_STAGE_COUNTS_SQL),
    (quality.duplicate_fetch_report, oracle.DUPLICATE_FETCH_REPORT_SQL),
    (quality.validate_observations, oracle.VALIDATE_OBSERVATIONS_SQL),
    (quality.late_observation_report, oracle.LATE_OBSERVATION_REPORT_SQL),
    (quality.ledger_anomalies, oracle.LEDGER_ANOMALIES_SQL),
    (analysis.weekly_category_prices, oracle.WEEKLY_CATEGORY_PRICES_SQL),
    (analysis.promo_depth_by_category, oracle.PROMO_DEPTH_BY_CATEGORY_SQL),
    (analysis.price_change_events, oracle.PRICE_CHANGE_EVENTS_SQL),
    (analysis.stock_availability_by_store, oracle.STOCK_AVAILABILITY_BY_STORE_SQL),
    (analysis.brand_share_by_category, oracle.BRAND_SHARE_BY_CATEGORY_SQL),
    (analysis.observation_freshness_by_store, oracle.OBSERVATION_FRESHNESS_BY_STORE_SQL),
    (analysis.store_price_rank, oracle.STORE_PRICE_RANK_SQL),
    (analysis.chain_price_comparison, oracle.CHAIN_PRICE_COMPARISON_SQL),
    (analysis.promo_runs, oracle.PROMO_RUNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), duck(folder), sql)
