"""Gaps, overlaps, waits and unusual fares against their SQL statements and small hand-made feeds."""

from __future__ import annotations

import datetime as dt

import pytest

from tablekit.plans import trip_analysis as ta
from tablekit.sources.trips import TRIP_COLUMNS, TRIPS_SCHEMA
from tests.oracle import assert_same

CASES = [
    ("arrival_gaps", ta.arrival_gaps, ta.ARRIVAL_GAPS_SQL),
    ("peak_trips_under_way", ta.peak_trips_under_way, ta.PEAK_TRIPS_UNDER_WAY_SQL),
    ("next_pickup_wait", ta.next_pickup_wait, ta.NEXT_PICKUP_WAIT_SQL),
    ("fare_outliers", ta.fare_outliers, ta.FARE_OUTLIERS_SQL),
    ("trips_lost_in_gaps", ta.trips_lost_in_gaps, ta.TRIPS_LOST_IN_GAPS_SQL),
    ("fare_percentiles", ta.fare_percentiles, ta.FARE_PERCENTILES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, name, query, sql):
    source = request.getfixturevalue(folder)
    assert_same(query(spark, source), source, sql)


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2019, 5, day, hour, minute)


def feed(spark, folder, trips: list[dict]) -> str:
    """Store a feed of made-up trips, with NULL for what isn't given."""
    rows = [tuple(trip.get(c, k if c == "trip_id" else None) for c in TRIP_COLUMNS) for k, trip in enumerate(trips)]
    spark.createDataFrame(rows, TRIPS_SCHEMA).write.parquet(f"{folder}/trips.parquet")
    return str(folder)


def test_gap_of_exactly_the_limit_is_none(spark, tmp_path):
    times = [at(1, 6), at(2, 6), at(3, 6, 1), at(3, 7), at(9)]
    source = feed(spark, tmp_path, [{"vendor_id": 1, "ingested_at": t} for t in times])
    found = {(r.gap_start, r.gap_end, r.gap_seconds) for r in ta.arrival_gaps(spark, source).collect()}
    assert found == {(at(2, 6), at(3, 6, 1), 86_460), (at(3, 7), at(9), 493_200)}
    with pytest.raises(ValueError):
        ta.arrival_gaps(spark, source, dt.timedelta(0))


def test_long_trip_counts_on_every_day_it_touches(spark, tmp_path):
    spans = [(at(1, 23), at(4)), (at(1, 22), at(1, 23)), (at(3, 8), at(3, 9)), (at(3, 9), at(3, 10))]
    trips = [{"vendor_id": None, ta.PICKUP: p, ta.DROPOFF: d} for p, d in spans]
    found = {r.day.day: (r.peak_trips, r.peak_at) for r in ta.peak_trips_under_way(spark, feed(spark, tmp_path, trips)).collect()}
    # The long trip ends at midnight, so it isn't under way on the fourth day.
    assert found == {1: (1, at(1, 22)), 2: (1, at(2)), 3: (2, at(3, 8))}


def test_next_pickup_may_lie_in_the_following_day(spark, tmp_path):
    trips = [
        {ta.PICKUP: at(1, 22), ta.DROPOFF: at(1, 23), "dropoff_zip": 7},
        {ta.PICKUP: at(2, 1), "pickup_zip": 7},
        {ta.PICKUP: at(2, 0), ta.DROPOFF: at(2, 1), "dropoff_zip": 7},  # followed at once
        {ta.PICKUP: at(5, 0), ta.DROPOFF: at(5, 1), "dropoff_zip": 7},  # never followed
        {ta.PICKUP: at(5, 2), ta.DROPOFF: at(5, 1), "dropoff_zip": 8},  # ends before it begins
    ]
    found = ta.next_pickup_wait(spark, feed(spark, tmp_path, trips)).collect()
    assert [tuple(r) for r in found] == [(7, 3, 2, 3600.0)]


def test_waits_are_measured_across_any_midnight_and_odd_rows(spark, tmp_path):
    """Made-up trips before and after 1970, delivered twice, with shared ids and missing values."""
    zero = dt.datetime(1969, 12, 28)
    trips = [
        {ta.PICKUP: zero + dt.timedelta(hours=7 * k), ta.DROPOFF: zero + dt.timedelta(hours=7 * k + k % 5), "pickup_zip": k % 3, "dropoff_zip": k % 4}
        for k in range(40)
    ]
    days = [{ta.PICKUP: zero + dt.timedelta(days=k), ta.DROPOFF: zero + dt.timedelta(days=k, seconds=1), "dropoff_zip": 8} for k in range(8)]
    trips += days + [{ta.PICKUP: zero + dt.timedelta(days=k, seconds=1 + (k % 4 > 1)), "pickup_zip": 8} for k in range(1, 9)]
    trips += [trip | {"trip_id": k} for k, trip in enumerate(trips[:20])]  # copies
    trips += [trip | {"trip_id": 1, "pickup_zip": None} for trip in trips[:9]]
    trips += [trip | {"trip_id": None} for trip in trips[5:9] * 2]
    trips += [trips[3] | {missing: None} for missing in (ta.PICKUP, ta.DROPOFF, "dropoff_zip")] + [{}]
    assert_same(ta.next_pickup_wait(spark, feed(spark, tmp_path, trips)), str(tmp_path), ta.NEXT_PICKUP_WAIT_SQL)


def test_waits_need_one_shuffle_to_drop_copies_and_one_to_order_trips(spark, sf001):
    plan = ta.next_pickup_wait(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == 3  # the third adds up the zips


def test_route_with_one_usual_fare_reports_every_other(spark, tmp_path):
    trips = [{"pickup_zip": 1, "dropoff_zip": 2, "fare_amount": f} for f in [8.0] * 9 + [8.5, float("nan"), -8.0]]
    trips += [{"pickup_zip": 2, "dropoff_zip": 1, "fare_amount": f} for f in [8.0] * 8 + [80.0]]  # too few
    found = ta.fare_outliers(spark, feed(spark, tmp_path, trips)).collect()
    assert [tuple(r) for r in found] == [(9, 1, 2, 8.5, 8.0, 0.0)]


def test_trips_of_a_gap_are_those_of_its_vendor_that_came_later(spark, tmp_path):
    arrivals = [(at(1), None), (at(4), at(2)), (at(4), at(4)), (at(4, 1), at(3, 23)), (at(4, 2), at(1)), (at(9), at(5)), (at(9), None)]
    trips = [{"vendor_id": None, "ingested_at": t, ta.PICKUP: p} for t, p in arrivals]
    trips += [{"vendor_id": 1, "ingested_at": t, ta.PICKUP: at(2)} for t in (at(1), at(2), at(3), at(4))]
    found = ta.trips_lost_in_gaps(spark, feed(spark, tmp_path, [*trips, trips[1] | {"trip_id": 1}])).collect()
    assert {(r.trip_id, r.gap_start, r.gap_end) for r in found} == {(1, at(1), at(4)), (3, at(1), at(4)), (5, at(4, 2), at(9))}
    assert len(found) == 3


def test_equal_fares_share_a_rank(spark, tmp_path):
    fares = [7.0, 7.0, -3.0, 7.0, 0.0, -0.0, float("inf"), float("nan"), None]
    source = feed(spark, tmp_path, [{"fare_amount": f} for f in fares] + [{"trip_id": 2, "fare_amount": -3.0}])
    found = {r.trip_id: (r.fare_rank, round(r.percentile, 6)) for r in ta.fare_percentiles(spark, source).collect()}
    assert found == {2: (1, 14.285714), 4: (2, 42.857143), 5: (2, 42.857143), 0: (4, 85.714286), 1: (4, 85.714286), 3: (4, 85.714286), 6: (7, 100.0)}


def test_peaks_are_counted_without_gathering_moments_first(spark, sf001):
    """Only trips and days are aggregated; the changes themselves go straight into the window."""
    plan = ta.peak_trips_under_way(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any(", at#" in line.split("]")[0] for line in grouped)
