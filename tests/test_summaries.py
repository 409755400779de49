"""Summary operators on hand-made trips: NULL keys and measures, year edges, rounding, duplicates."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tablekit.operators.summaries import count_rows, share_within
from tablekit.plans.trip_reports import trips_by_vendor, trips_by_year_and_vendor, zip_ranking

SCHEMA = "tpep_pickup_datetime timestamp_ntz, vendor_id bigint, pickup_zip bigint, trip_distance double"

# Edge cases: year boundaries, a NULL distance, an exact rounding half, a duplicated row,
# NULL keys with a mean that rounds differently across engines, and a NULL pickup time.
ROWS = [
    (dt.datetime(2019, 12, 31, 23, 59, 59), 1, 10001, 1.0),
    (dt.datetime(2020, 1, 1, 0, 0, 0), 1, 10001, 2.0),
    (dt.datetime(2020, 2, 29, 12, 0, 0), 1, 10001, None),
    (dt.datetime(2020, 6, 1, 8, 0, 0), 2, 10002, 0.125),
    (dt.datetime(2020, 6, 1, 8, 0, 0), 2, 10002, 0.125),
    (dt.datetime(2020, 7, 1, 9, 0, 0), None, None, 1.005),
    (None, 3, 10003, None),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_yearly_summary_in_order(edge):
    got = [tuple(r) for r in trips_by_year_and_vendor(edge).collect()]
    assert got == [
        (None, 3, 1, None),
        (2019, 1, 1, 1.0),
        (2020, None, 1, 1.005),
        (2020, 1, 2, 2.0),
        (2020, 2, 2, 0.125),
    ]


def test_vendor_summary(edge):
    got = sorted((tuple(r) for r in trips_by_vendor(edge).collect()), key=repr)
    assert got == sorted([(None, 1, 1.005), (1, 3, 1.5), (2, 2, 0.125), (3, 1, None)], key=repr)


def test_zip_ranking_in_order(edge):
    got = [tuple(r) for r in zip_ranking(edge).collect()]
    assert got == [(10001, 3, 1.5), (10002, 2, 0.13), (None, 1, 1.01), (10003, 1, None)]


def test_counts_and_empty_input(spark, edge):
    assert count_rows(edge).first()["n"] == 7
    empty = spark.createDataFrame([], SCHEMA)
    assert count_rows(empty).first()["n"] == 0
    for summary in (trips_by_year_and_vendor, trips_by_vendor, zip_ranking):
        result = summary(empty)
        assert result.count() == 0
        assert result.columns == summary(edge).columns


def test_groups_sum_to_rows_and_ignore_partitioning(spark, sf01):
    trips = spark.read.parquet(f"{sf01}/trips.parquet")
    total = trips.count()
    summary = trips_by_year_and_vendor(trips)
    assert summary.agg(F.sum("total_trips")).first()[0] == total
    shuffled = trips_by_year_and_vendor(trips.repartition(7, "trip_id")).collect()
    expected = summary.collect()
    assert [tuple(r)[:3] for r in shuffled] == [tuple(r)[:3] for r in expected]
    for got, want in zip(shuffled, expected):
        if want["avg_distance"] is None:
            assert got["avg_distance"] is None
        else:
            assert math.isclose(got["avg_distance"], want["avg_distance"], rel_tol=1e-12)


def test_yearly_plan_reads_three_columns_without_python(spark, sf01):
    trips = spark.read.parquet(f"{sf01}/trips.parquet")
    plan = trips_by_year_and_vendor(trips)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<vendor_id:bigint,tpep_pickup_datetime:timestamp_ntz,trip_distance:double>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_shares_with_hot_and_null_groups(spark):
    # One group holds most rows; NULL is a group of its own.
    rows = [("hot", "a", 90), ("hot", "b", 10), (None, "a", 3), (None, "b", 1), ("cold", "a", 5)]
    counts = spark.createDataFrame(rows, "grp string, item string, n bigint")
    got = {(r.grp, r.item): r.share for r in share_within(counts, ["grp"], "n").collect()}
    assert got == {
        ("hot", "a"): 0.9,
        ("hot", "b"): 0.1,
        (None, "a"): 0.75,
        (None, "b"): 0.25,
        ("cold", "a"): 1.0,
    }
