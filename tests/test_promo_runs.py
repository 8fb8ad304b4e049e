"""Promotion runs on a hand-built log against a brute-force walk."""

import datetime as dt

from shelfstats.operators.trends import promo_runs


def brute_force(rows):
    runs, by_pair = [], {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        by_pair.setdefault((r[0], r[1]), []).append(r)
    for (product, store), items in by_pair.items():
        n, current = 0, None
        for _, _, day, _, regular, promo in items:
            if promo > 0:
                if current is None:
                    n += 1
                    current = [day, day, 0, []]
                    runs.append((product, store, n, current))
                current[1] = day
                current[2] += 1
                current[3].append(promo)
            else:
                current = None
    return sorted((p, s, n, c[0], c[1], c[2], sum(c[3]) / len(c[3])) for p, s, n, c in runs)


def test_promo_runs_match_brute_force(spark):
    d = [dt.date(2025, 3, i) for i in range(1, 9)]
    rows = [
        ("p1", "s1", d[0], 1, 4.0, 0.0), ("p1", "s1", d[1], 2, 4.0, 3.0), ("p1", "s1", d[2], 3, 4.0, 3.5),
        ("p1", "s1", d[3], 4, 4.0, 0.0), ("p1", "s1", d[4], 5, 4.0, 2.0), ("p1", "s2", d[0], 6, 2.0, 1.0),
        ("p2", "s1", d[5], 8, 0.0, 1.0), ("p2", "s1", d[4], 7, 3.0, 0.0),
    ]
    df = spark.createDataFrame(
        rows, "product_id string, location_id string, date_retrieved date, ingest_seq bigint, "
        "regular_price double, promo_price double"
    )
    got = sorted(
        (r["product_id"], r["location_id"], r["run"], r["start_date"], r["end_date"], r["observations"], r["avg_promo_price"])
        for r in promo_runs(df).collect()
    )
    assert got == brute_force(rows)
    p2 = [r for r in promo_runs(df).collect() if r["product_id"] == "p2"][0]
    assert p2["avg_discount"] is None



def test_price_index_chains_geometric_links(spark):
    import math

    from shelfstats.operators.trends import price_index_by_zip

    w1, w2, w4 = dt.date(2025, 3, 3), dt.date(2025, 3, 10), dt.date(2025, 3, 24)
    rows = [
        ("a", "00000001", w1, 1.0), ("a", "00000001", w2, 2.0),      # doubles
        ("b", "00000001", w1, 4.0), ("b", "00000001", w2, 2.0),      # halves
        ("c", "00000001", w2, 1.0), ("c", "00000001", w4, 3.0),      # not consecutive
        ("a", "00000001", w4, 8.0),
    ]
    clean = spark.createDataFrame(
        [(p, s, d, "Egg", v, i) for i, (p, s, d, v) in enumerate(rows)],
        "product_id string, location_id string, date_retrieved date, product_category string, price_per_unit double, ingest_seq bigint",
    )
    stores = spark.createDataFrame([("00000001", "01001")], "location_id string, zip_code string")
    got = {r["week_start"]: (r["matched_pairs"], r["price_index"]) for r in price_index_by_zip(clean, stores).collect()}
    assert got[w1] == (0, 1.0)
    assert got[w2][0] == 2 and math.isclose(got[w2][1], 1.0)
    assert got[w4][0] == 0 and math.isclose(got[w4][1], 1.0)
