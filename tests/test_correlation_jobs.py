"""Correlation jobs against pandas on the sample tables."""

import math

import numpy as np
import pandas as pd

from shelfstats.operators.census import DEMOGRAPHIC_COLUMNS
from shelfstats.plans import analysis, pipeline


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not math.isnan(b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_egg_price_correlations_match_pandas(spark, small):
    rows = pipeline.final_dataset(spark, small).where("lower(product_category) = 'egg'")
    pdf = pd.DataFrame([r.asDict() for r in rows.collect()])
    q1, q3 = np.percentile(pdf["avg_price"], [25, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    kept = pdf[(pdf["avg_price"] >= lo) & (pdf["avg_price"] <= hi)]
    cols = analysis.EGG_CORRELATION_COLUMNS
    expected = kept[cols].astype(float).corr()
    got = analysis.egg_price_correlations(spark, small).collect()
    assert len(got) == 196
    for r in got:
        assert _same(r["correlation"], float(expected.loc[r["column_a"], r["column_b"]])), r


def test_keyword_demographic_correlations_match_pandas(spark, small):
    dataset = pipeline.final_dataset(spark, small)
    top = analysis.top_keywords(spark, small).collect()
    got = {(r["product_category"], r["keyword"], r["demographic"]): r["correlation"]
           for r in analysis.keyword_demographic_correlations(spark, small).collect()}
    rows = [r.asDict() for r in dataset.where("lower(product_category) in ('egg', 'bread')").collect()]
    checked = 0
    for t in top:
        cat, kw = t["product_category"], t["keyword"]
        if cat.lower() not in ("egg", "bread"):
            continue
        part = [r for r in rows if r["product_category"] == cat]
        counts = pd.Series([float(dict(r["zip_keyword_frequency"]).get(kw, 0)) for r in part])
        for demo in DEMOGRAPHIC_COLUMNS:
            expected = counts.corr(pd.Series([float(r[demo]) for r in part]))
            assert _same(got[(cat, kw, demo)], float(expected)), (cat, kw, demo)
            checked += 1
    assert checked == len(got)
