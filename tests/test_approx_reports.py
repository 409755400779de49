"""Estimates checked against exact answers computed by DuckDB, within their error bounds."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tablekit.plans import approx_reports as ar


def _con(source: str):
    con = duckdb.connect()
    con.execute(
        f"CREATE VIEW trips AS SELECT * FROM read_parquet('{os.path.join(source, 'trips.parquet')}')"
    )
    return con


def test_estimates_of_an_empty_table(spark, sf01, tmp_path):
    spark.read.parquet(os.path.join(sf01, "trips.parquet")).limit(0).write.parquet(f"{tmp_path}/trips.parquet")
    for report in (ar.approx_distinct_zips_by_vendor, ar.approx_unique_trips_by_year, ar.approx_zip_ranking, ar.distance_quantiles_by_year):
        assert report(spark, str(tmp_path)).collect() == []


def test_sketches_are_merged_in_parts_first(spark, sf01):
    for report in (ar.approx_distinct_zips_by_vendor, ar.approx_unique_trips_by_year, ar.approx_zip_ranking, ar.distance_quantiles_by_year):
        plan = report(spark, sf01)._jdf.queryExecution().sparkPlan().toString()
        assert "_part" in plan and plan.count("Aggregate(") >= 4


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_zips_within_bound(spark, request, folder):
    source = request.getfixturevalue(folder)
    exact = dict(
        _con(source).execute(
            "SELECT vendor_id, count(DISTINCT pickup_zip) FROM trips GROUP BY 1"
        ).fetchall()
    )
    got = {r["vendor_id"]: r["n_pickup_zips"] for r in ar.approx_distinct_zips_by_vendor(spark, source).collect()}
    assert got.keys() == exact.keys()
    for vendor, n in exact.items():
        if n < 100:
            assert got[vendor] == n
        else:
            assert abs(got[vendor] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_unique_trips_within_bound(spark, request, folder):
    source = request.getfixturevalue(folder)
    exact = {
        y: (rows, trips)
        for y, rows, trips in _con(source).execute(
            "SELECT CAST(year(tpep_pickup_datetime) AS INTEGER), count(*), count(DISTINCT trip_id) "
            "FROM trips GROUP BY 1"
        ).fetchall()
    }
    got = {r["trip_year"]: (r["n_rows"], r["n_trips"]) for r in ar.approx_unique_trips_by_year(spark, source).collect()}
    assert got.keys() == exact.keys()
    for year, (rows, trips) in exact.items():
        assert got[year][0] == rows
        assert got[year][1] <= rows
        assert abs(got[year][1] - trips) <= 0.02 * trips


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_zip_ranking_within_bound(spark, request, folder):
    source = request.getfixturevalue(folder)
    con = _con(source)
    counts = dict(
        con.execute("SELECT pickup_zip, count(*) FROM trips WHERE pickup_zip IS NOT NULL GROUP BY 1").fetchall()
    )
    n = sum(counts.values())
    k = 20
    rows = ar.approx_zip_ranking(spark, source, k=k).collect()
    assert len(rows) <= k
    assert [r["trips"] for r in rows] == sorted((r["trips"] for r in rows), reverse=True)
    for r in rows:
        assert abs(r["trips"] - counts[r["pickup_zip"]]) <= 0.001 * n
    kth = sorted(counts.values(), reverse=True)[min(k, len(counts)) - 1]
    returned = {r["pickup_zip"] for r in rows}
    for z, c in counts.items():
        if c > kth + 0.002 * n:
            assert z in returned


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_quantiles_within_rank_bound(spark, request, folder):
    source = request.getfixturevalue(folder)
    con = _con(source)
    values = {}
    for y, d in con.execute(
        "SELECT CAST(year(tpep_pickup_datetime) AS INTEGER), trip_distance FROM trips "
        "WHERE trip_distance IS NOT NULL"
    ).fetchall():
        values.setdefault(y, []).append(d)
    years = {r[0] for r in con.execute("SELECT DISTINCT CAST(year(tpep_pickup_datetime) AS INTEGER) FROM trips").fetchall()}
    got = {r["trip_year"]: r for r in ar.distance_quantiles_by_year(spark, source).collect()}
    assert got.keys() == years
    for year in years:
        data = sorted(values.get(year, []))
        n = len(data)
        row = got[year]
        assert row["n_values"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            if n == 0:
                assert row[name] is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(data) if v == row[name]]
            assert ranks, (year, name)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n
