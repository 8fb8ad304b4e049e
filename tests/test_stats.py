"""Statistics operators against NumPy on small inputs."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfstats.operators import stats


def values_df(spark, groups):
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs]
    return spark.createDataFrame(rows, "g string, value double")


def test_describe_and_fences_on_hand_case(spark):
    df = values_df(spark, {"a": [1, 2, 3, 10]})
    d = stats.describe(df, ["g"]).first()
    assert (d["q1"], d["median"], d["q3"]) == (1.75, 2.5, 4.75)
    assert d["std"] == pytest.approx(np.std([1, 2, 3, 10], ddof=1))
    f = stats.iqr_fences(df, ["g"]).first()
    assert (f["lower_fence"], f["upper_fence"]) == (-2.75, 9.25)
    kept = sorted(r["value"] for r in stats.iqr_filter(df, ["g"]).collect())
    assert kept == [1.0, 2.0, 3.0]


def test_describe_single_value_has_null_std(spark):
    d = stats.describe(values_df(spark, {"a": [5]}), ["g"]).first()
    assert d["std"] is None and d["q1"] == 5.0


def test_histogram_hand_case(spark):
    h = stats.histogram(values_df(spark, {"a": [0, 1, 2, 3]}), ["g"], bins=3).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 1, 2]
    assert h[0]["bin_low"] == 0.0 and h[-1]["bin_high"] == 3.0


def test_histogram_constant_group(spark):
    h = stats.histogram(values_df(spark, {"a": [2, 2, 2]}), ["g"], bins=30).orderBy("bin").collect()
    assert len(h) == 30 and sum(r["count"] for r in h) == 3
    assert h[0]["bin_low"] == 1.5 and h[-1]["bin_high"] == 2.5


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-100, max_value=100, allow_nan=False).map(lambda x: round(x, 2)), min_size=2, max_size=40))
def test_histogram_matches_numpy(spark, values):
    counts = [r["count"] for r in stats.histogram(values_df(spark, {"a": values}), ["g"], bins=30).orderBy("bin").collect()]
    lo, hi = min(values), max(values)
    rng = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
    expected, _ = np.histogram(values, bins=30, range=rng)
    assert counts == list(expected)
    assert sum(counts) == len(values)


def test_density_matches_formula_and_integrates_to_one(spark):
    vals = [0.3, 0.5, 0.55, 0.9, 1.2, 0.7]
    rows = stats.density(values_df(spark, {"a": vals}), ["g"], grid=200).orderBy("point").collect()
    assert len(rows) == 200
    n, s = len(vals), np.std(vals, ddof=1)
    h = s * n ** (-0.2)
    xs = np.linspace(min(vals) - 3 * h, max(vals) + 3 * h, 200)
    expected = [np.mean(np.exp(-(((x - np.array(vals)) / h) ** 2) / 2)) / (h * math.sqrt(2 * math.pi)) for x in xs]
    assert [r["x"] for r in rows] == pytest.approx(list(xs), rel=1e-12)
    assert [r["density"] for r in rows] == pytest.approx(expected, rel=1e-9)
    assert np.trapezoid([r["density"] for r in rows], xs) == pytest.approx(1.0, abs=0.01)


def test_density_skips_groups_without_spread(spark):
    assert stats.density(values_df(spark, {"a": [1, 1, 1], "b": [2]}), ["g"]).count() == 0


def test_correlation_matrix_matches_numpy_and_is_symmetric(spark):
    rng = np.random.default_rng(7)
    data = rng.normal(size=(30, 3))
    df = spark.createDataFrame([tuple(map(float, r)) + (1.0,) for r in data], "a double, b double, c double, k double")
    out = {(r["column_a"], r["column_b"]): r["correlation"] for r in stats.correlation_matrix(df, ["a", "b", "c", "k"]).collect()}
    expected = np.corrcoef(data.T)
    for i, x in enumerate("abc"):
        for j, y in enumerate("abc"):
            assert out[(x, y)] == pytest.approx(expected[i, j], rel=1e-9)
            assert out[(x, y)] == out[(y, x)]
    assert out[("a", "k")] is None and out[("k", "k")] is None


def test_correlation_of_one_row_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    out = {(r["column_a"], r["column_b"]): r["correlation"] for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert set(out.values()) == {None}


def test_approx_quantiles_within_rank_error(spark):
    vals = list(range(1, 1001))
    df = spark.createDataFrame([("a", float(v)) for v in vals], "g string, value double")
    r = stats.approx_quantiles(df, ["g"], "value", [0.25, 0.5, 0.9], ["q1", "median", "p90"]).first()
    assert r["rows"] == 1000
    for q, name in [(0.25, "q1"), (0.5, "median"), (0.9, "p90")]:
        assert abs(vals.index(r[name]) + 1 - math.ceil(q * 1000)) <= 10
