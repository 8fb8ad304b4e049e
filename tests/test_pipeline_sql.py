"""The pipeline jobs agree with the reference SQL on the sample tables."""

import pytest

from shelfstats.plans import oracle, pipeline
from tests.frames import assert_matches_sql, duck

CASES = [
    ("clean_observations", oracle.CLEAN_OBSERVATIONS_SQL),
    ("product_stats", oracle.PRODUCT_STATS_SQL),
    ("store_summary", oracle.STORE_SUMMARY_SQL),
    ("geocode_stores", oracle.GEOCODE_STORES_SQL),
    ("zip_prices", oracle.ZIP_PRICES_SQL),
    ("census_counts", oracle.CENSUS_COUNTS_SQL),
    ("process_census", oracle.PROCESS_CENSUS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(getattr(pipeline, name)(spark, folder), duck(folder), sql)
