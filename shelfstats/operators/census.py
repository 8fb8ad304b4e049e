"""Census survey export to per-ZIP counts and population shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.functions import extract_zip, to_number

# Survey estimate column and the name it gets: population, income, poverty,
# SNAP, seven race groups and four education levels.
CENSUS_MEASURES: tuple[tuple[str, str], ...] = (
    ("b01003_001e", "total_population"),
    ("b19013_001e", "median_household_income"),
    ("b17001_002e", "poverty_count"),
    ("b22010_002e", "snap_households"),
    ("b02001_002e", "white_population"),
    ("b02001_003e", "black_population"),
    ("b02001_004e", "american_indian_population"),
    ("b02001_005e", "asian_population"),
    ("b02001_006e", "pacific_islander_population"),
    ("b02001_007e", "other_race_population"),
    ("b02001_008e", "two_or_more_races_population"),
    ("b15003_017e", "high_school_graduate"),
    ("b15003_022e", "bachelors_degree"),
    ("b15003_023e", "masters_degree"),
    ("b15003_025e", "doctorate_degree"),
)

# Rate name and the counts added up for it; every rate is a share of total population.
RATE_SOURCES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("poverty_rate", ("poverty_count",)),
    ("snap_rate", ("snap_households",)),
    ("white_rate", ("white_population",)),
    ("black_rate", ("black_population",)),
    ("american_indian_rate", ("american_indian_population",)),
    ("asian_rate", ("asian_population",)),
    ("other_race_rate", ("pacific_islander_population", "other_race_population")),
    ("two_or_more_races_rate", ("two_or_more_races_population",)),
    ("high_school_rate", ("high_school_graduate",)),
    ("bachelors_rate", ("bachelors_degree",)),
    ("masters_rate", ("masters_degree",)),
    ("doctorate_rate", ("doctorate_degree",)),
)
RATE_COLUMNS = [name for name, _ in RATE_SOURCES]
CENSUS_RATE_COLUMNS = ["total_population", "median_household_income", *RATE_COLUMNS]
DEMOGRAPHIC_COLUMNS = CENSUS_RATE_COLUMNS


def census_counts(estimates: DataFrame) -> DataFrame:
    """One typed row per ZIP row of the export.

    Rows whose area name holds no five-digit run (the label row) are skipped;
    values that are not plain numbers ("-", "250,000+") become null.
    """
    rows = estimates.where(F.col("name").rlike("[0-9]{5}"))
    return rows.select(
        extract_zip("name").alias("zip_code"),
        *[to_number(src).alias(dst) for src, dst in CENSUS_MEASURES],
    )


def census_rates(counts: DataFrame, fill: float = 0.0) -> DataFrame:
    """Population and income (null becomes ``fill``) and twelve shares of
    total population; a share is ``fill`` when a count is missing or the
    population is null or zero."""
    cols = [
        F.col("zip_code"),
        F.coalesce(F.col("total_population"), F.lit(fill)).alias("total_population"),
        F.coalesce(F.col("median_household_income"), F.lit(fill)).alias("median_household_income"),
    ]
    for rate, sources in RATE_SOURCES:
        numerator = F.col(sources[0])
        for extra in sources[1:]:
            numerator = numerator + F.col(extra)
        cols.append(
            F.coalesce(F.try_divide(numerator, F.col("total_population")), F.lit(fill)).alias(rate)
        )
    return counts.select(*cols)


def assemble_census(tables: list[DataFrame]) -> DataFrame:
    """Join per-measure census tables (each ``zip_code`` plus measures) into
    one wide row per ZIP: the first table left-joined to the others."""
    wide = tables[0]
    for extra in tables[1:]:
        wide = wide.join(extra, "zip_code", "left")
    return wide
