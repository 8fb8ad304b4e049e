"""Keyword operators on small hand-built inputs."""


def test_keyword_feature_matrix_pivots_with_zero_fill(spark):
    from shelfstats.operators.keywords import keyword_feature_matrix

    features = spark.createDataFrame(
        [("01001", "Egg", "large", 3), ("01001", "Egg", "brown", 0), ("01002", "Egg", "large", 1)],
        "zip_code string, product_category string, keyword string, count bigint",
    )
    wide = {r["zip_code"]: (r["large"], r["brown"], r["organic"])
            for r in keyword_feature_matrix(features, ["large", "brown", "organic"]).collect()}
    assert wide == {"01001": (3, 0, 0), "01002": (1, 0, 0)}


def test_keyword_price_premium_against_brute_force(spark, small):
    import pandas as pd
    import re as _re

    from shelfstats.operators.cleaning import clean_observations
    from shelfstats.operators.keywords import keyword_price_premium
    from shelfstats.operators.rollups import product_stats
    from shelfstats.sources.tables import read_table

    stats = product_stats(clean_observations(read_table(spark, small, "price_observations")))
    rows = stats.select("product_category", "description", "avg_price").toPandas()
    rows["words"] = rows["description"].map(
        lambda d: {w for w in (_re.sub("[^a-z]", "", t) for t in _re.split(r"\s+", d.lower())) if w and w not in ("egg", "eggs", "bread")}
    )
    got = {(r["product_category"], r["keyword"]): r for r in keyword_price_premium(stats).collect()}
    for cat, part in rows.groupby("product_category"):
        counts = pd.Series([w for ws in part["words"] for w in ws]).value_counts()
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        for rank, (word, n) in enumerate(ranked, 1):
            r = got[(cat, word)]
            has = part["words"].map(lambda ws: word in ws)
            assert (r["rank"], r["rows_with"], r["rows_without"]) == (rank, n, len(part) - n)
            assert abs(r["avg_price_with"] - part.loc[has, "avg_price"].mean()) < 1e-9
            if (~has).any():
                assert abs(r["avg_price_without"] - part.loc[~has, "avg_price"].mean()) < 1e-9
    assert len(got) == sum(min(20, len({w for ws in p["words"] for w in ws})) for _, p in rows.groupby("product_category"))
