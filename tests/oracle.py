"""Compare a Spark result with the same question asked of DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = [
    "trips",
    "meta_catalogs",
    "meta_schemas",
    "meta_tables",
    "meta_columns",
    "meta_tables_later",
    "meta_columns_later",
    "lineitem",
    "orders",
    "customer",
    "supplier",
    "part",
    "events",
    "nation",
    "region",
    "documents",
    "pages",
    "embeddings",
]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, result.fetchall()


def _norm(value):
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else repr(v)) for v in row)


def _close(got, want, tolerance: float) -> bool:
    if isinstance(got, tuple) and isinstance(want, tuple):
        return len(got) == len(want) and all(_close(g, w, tolerance) for g, w in zip(got, want))
    if isinstance(got, float) and isinstance(want, (float, int)) and not isinstance(want, bool):
        if math.isnan(got) or math.isnan(want):
            return math.isnan(got) and math.isnan(want)
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=max(tolerance, 1e-12))
    return got == want


def assert_same(
    df: DataFrame,
    source_dir: str,
    sql: str,
    ordered: bool = False,
    rounding_tolerance: float = 0.0,
) -> None:
    """Assert ``df`` equals the DuckDB result of ``sql``: names, rows, and order if asked.

    Floats agree to nine significant digits.  ``rounding_tolerance`` admits one
    unit of the last kept decimal where a mean rounded at a half may round
    either way, as summation order decides.
    """
    names, expected = duckdb_rows(source_dir, sql)
    assert df.columns == names, (df.columns, names)
    got = [_norm(tuple(r)) for r in df.collect()]
    want = [_norm(tuple(r)) for r in expected]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w, rounding_tolerance), (g, w)
