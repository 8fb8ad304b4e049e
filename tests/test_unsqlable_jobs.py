"""Jobs without an exact SQL statement, checked against brute force on the
sample tables."""

import math

import numpy as np
from pyspark.sql import functions as F

from shelfstats.plans import acquisition, analysis, oracle
from shelfstats.sources.tables import read_table
from tests.frames import duck


def _rank_ok(sorted_values, value, q, tolerance):
    n = len(sorted_values)
    target = math.ceil(q * n)
    lo, hi = np.searchsorted(sorted_values, value, "left") + 1, np.searchsorted(sorted_values, value, "right")
    return lo <= hi and (abs(lo - target) <= tolerance * n or abs(hi - target) <= tolerance * n or lo <= target <= hi)


def test_approx_category_quantiles_within_one_percent(spark, small):
    con = duck(small)
    clean = con.execute(f"WITH {oracle.STANDARD_OBSERVATIONS_CTE} SELECT product_category, price_per_unit FROM clean").df()
    clean = clean.dropna(subset=["price_per_unit"])
    for r in analysis.approx_category_quantiles(spark, small).collect():
        values = np.sort(clean.loc[clean["product_category"] == r["product_category"], "price_per_unit"].to_numpy())
        assert r["rows"] == len(values)
        for q, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3"), (0.9, "p90")]:
            assert _rank_ok(values, r[name], q, 0.01), (r["product_category"], name)


def test_approx_zip_price_profile_bounds(spark, small):
    con = duck(small)
    rows = con.execute(
        f"""WITH {oracle.STANDARD_OBSERVATIONS_CTE},{oracle.GEOCODED_STORES_CTE}
        SELECT g.zip_code, c.product_category, c.price_per_unit, c.product_id
        FROM clean c JOIN gstores g ON g.location_id = c.location_id
        WHERE g.zip_code IS NOT NULL AND c.price_per_unit IS NOT NULL"""
    ).df()
    got = analysis.approx_zip_price_profile(spark, small).collect()
    assert len(got) == rows.groupby(["zip_code", "product_category"]).ngroups
    for r in got:
        part = rows[(rows["zip_code"] == r["zip_code"]) & (rows["product_category"] == r["product_category"])]
        assert r["rows"] == len(part)
        assert _rank_ok(np.sort(part["price_per_unit"].to_numpy()), r["median_unit_price"], 0.5, 0.01)
        exact = part["product_id"].nunique()
        assert abs(r["distinct_products"] - exact) <= 0.05 * exact


def test_ingest_rows_are_the_relevant_flattened_products(spark, small):
    got = acquisition.ingest_product_pages(spark, small)
    assert got.select("ingest_seq").distinct().count() == got.count()
    flat = duck(small).execute(
        f"""SELECT product_id, upc, brand, description, category, location_id, regular_price, promo_price,
          stock_level, size, sold_by, date_retrieved, request_seq, position
        FROM ({oracle.FLATTEN_PRODUCT_PAGES_SQL})
        WHERE (contains(category, 'Dairy') OR contains(category, 'Bakery'))
          AND (contains(lower(description), 'egg') OR contains(lower(description), 'bread'))"""
    ).df()
    mine = got.toPandas().sort_values("ingest_seq").reset_index(drop=True)
    expected = flat.sort_values(["request_seq", "position"]).reset_index(drop=True)
    assert len(mine) == len(expected)
    cols = ["product_id", "location_id", "description", "regular_price", "date_retrieved"]
    assert mine[cols].astype(str).equals(expected[cols].astype(str))


def test_refresh_cycle_batch_matches_brute_force(spark, small):
    out = acquisition.refresh_cycle(spark, small).toPandas()
    seeded = acquisition.seeded_ledger(spark, small, "2025-04-27").toPandas()
    pages = read_table(spark, small, "product_pages").where(
        (F.col("status") == 200) & (F.col("date_retrieved") == F.lit("2025-04-27").cast("date"))
    ).toPandas()
    landed = {lid if len(lid) >= 8 else lid.zfill(8) for lid in pages["location_id"]}
    stale = seeded[seeded["needs_data"] & seeded["location_id"].isin(landed)].copy()
    stale["_seq"] = stale["ingest_seq"].fillna(np.inf)
    expected = stale.sort_values(["_seq", "location_id"]).head(10)["location_id"].tolist()
    assert sorted(out.loc[out["in_batch"], "location_id"]) == sorted(expected)
    assert len(out) == len(seeded)


def test_price_histogram_and_density_on_the_dataset(spark, small):
    kept = analysis.iqr_filtered_prices(spark, small).toPandas()
    hist = analysis.price_histogram(spark, small).toPandas()
    dens = analysis.price_density(spark, small).toPandas()
    for (cat, field), group in kept.groupby(["product_category", "field"]):
        values = group["value"].to_numpy()
        lo, hi = values.min(), values.max()
        rng = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
        counts, _ = np.histogram(values, bins=30, range=rng)
        mine = hist[(hist["product_category"] == cat) & (hist["field"] == field)].sort_values("bin")["count"]
        assert list(mine) == list(counts)
        mine_d = dens[(dens["product_category"] == cat) & (dens["field"] == field)].sort_values("point")
        if len(values) < 2 or np.std(values, ddof=1) == 0:
            assert mine_d.empty
            continue
        h = np.std(values, ddof=1) * len(values) ** -0.2
        xs = np.linspace(lo - 3 * h, hi + 3 * h, 200)
        expected = [np.mean(np.exp(-(((x - values) / h) ** 2) / 2)) / (h * math.sqrt(2 * math.pi)) for x in xs]
        assert np.allclose(mine_d["density"].to_numpy(), expected, rtol=1e-9)
