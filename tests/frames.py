"""Helpers that compare Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = (
    "price_observations", "product_pages", "location_pages", "stores", "geocodes",
    "fetch_ledger", "census_estimates", "zip_boundaries", "searched_zips",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row
    )


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(left, right, rel=1e-9):
    assert len(left) == len(right), f"{len(left)} rows != {len(right)} rows"
    for i, (a, b) in enumerate(zip(left, right)):
        assert close(a, b, rel), f"row {i}: {a} != {b}"


def assert_matches_sql(df, con, sql, rel=1e-9):
    duck_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == duck_cols, f"{df.columns} != {duck_cols}"
    assert_same_rows(rows_of_spark(df), rows_of_sql(con, sql), rel)
