"""Least-squares fits from sums that are collected over the cluster.

The rows are read twice: once for each column's mean and spread, once for the
products of the standardized columns.  What is left to solve is one small system
of equations per group, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"
# Standardized columns whose smallest direction is below this are taken as dependent.
DEPENDENT = 1e-10


def _solved(sums: pd.DataFrame, key: str, target: str, columns: list[str]) -> pd.DataFrame:
    """The fit of one group from its means, spreads and products."""
    one = sums.iloc[0]
    names = [target, *columns]
    products = np.zeros((len(names), len(names)))
    products[sums["i"], sums["j"]] = products[sums["j"], sums["i"]] = sums["product"]
    mean = np.array([one[f"mean_{n}"] for n in range(len(names))])
    spread = np.array([one[f"spread_{n}"] for n in range(len(names))])
    inner, outer = products[1:, 1:], products[1:, 0]
    coefficients, r_squared = np.full(len(names), np.nan), np.nan
    if (spread[1:] > 0).all() and np.linalg.eigvalsh(inner)[0] > DEPENDENT * one["rows"]:
        slopes = np.linalg.solve(inner, outer)
        coefficients[1:] = slopes * spread[0] / spread[1:]
        coefficients[0] = mean[0] - coefficients[1:] @ mean[1:]
        if spread[0] > 0:
            r_squared = slopes @ outer / products[0, 0]
    terms = pd.DataFrame({key: one[key], "term": [INTERCEPT, *columns], "coefficient": coefficients, "r_squared": r_squared, "rows": one["rows"]})
    return terms.astype(object).where(terms.notna(), None)


def least_squares(df: DataFrame, key: str, target: str, columns: Sequence[str]) -> DataFrame:
    """Per group, the fit of ``target`` on ``columns`` with an intercept.

    One row per term, with the group's share of explained variation and number of
    rows.  If no single fit is best, because rows are too few or a column is
    constant or follows from others, coefficients and share are null; the share
    alone is null if the target is constant.  Rows with a null in any used column
    are left out.
    """
    names = [target, *columns]
    rows = df.select(key, *(F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(names))).na.drop()
    value = [F.col(f"v{i}") for i in range(len(names))]
    # Extremes tell a constant column exactly; its computed spread may not be 0.
    spread = [F.when(F.min(v) < F.max(v), F.stddev_pop(v)).otherwise(0.0).alias(f"spread_{i}") for i, v in enumerate(value)]
    moments = rows.groupBy(key).agg(F.count("*").alias("rows"), *(F.avg(v).alias(f"mean_{i}") for i, v in enumerate(value)), *spread)
    scaled = [F.coalesce(F.try_divide(v - F.col(f"mean_{i}"), F.col(f"spread_{i}")), F.lit(0.0)) for i, v in enumerate(value)]
    standard = rows.join(moments, key).select(key, *(s.alias(f"z{i}") for i, s in enumerate(scaled)))
    pairs = [
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), (F.col(f"z{i}") * F.col(f"z{j}")).alias("product"))
        for i in range(len(names)) for j in range(i, len(names))
    ]
    products = standard.select(key, F.inline(F.array(*pairs))).groupBy(key, "i", "j").agg(F.sum("product").alias("product"))
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, term string, coefficient double, r_squared double, rows bigint"
    solve = lambda sums: _solved(sums, key, target, list(columns))
    # A group has one row for each pair of columns.
    return products.join(moments, key).groupBy(key).applyInPandas(solve, schema)
