"""Random small trip feeds: summaries and the quality profile against plain-Python brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablekit.plans.trip_jobs import quality_checks
from tablekit.plans.trip_reports import trips_by_vendor, trips_by_year_and_vendor, zip_ranking
from tablekit.sources.trips import TRIPS_SCHEMA

times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2015, 12, 31, 23), max_value=dt.datetime(2020, 1, 1, 1)),
)
trip = st.tuples(
    st.integers(1, 30),
    st.one_of(st.none(), st.sampled_from([1, 2, 4])),
    times,
    times,
    st.one_of(st.none(), st.sampled_from([-1.5, 0.0, 0.125, 2.5, 10000.0])),
    st.one_of(st.none(), st.sampled_from([-5.0, 0.0, 12.5])),
    st.one_of(st.none(), st.sampled_from([0, 10001, 10002])),
    st.one_of(st.none(), st.sampled_from([10001, 10003])),
    st.one_of(st.none(), st.sampled_from(["N", "Y", " Y", "n"])),
    st.datetimes(min_value=dt.datetime(2016, 1, 1), max_value=dt.datetime(2020, 6, 1)),
)
# Re-deliveries are exact copies of a row, so duplicate some rows whole.
feeds = st.lists(trip, max_size=30).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=10).map(lambda extra: rows + extra)
    if rows
    else st.just(rows)
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _unique_ids(rows):
    first = {}
    for row in rows:
        first.setdefault(row[0], row)
    return [first[row[0]] for row in rows]


def _mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


@SETTINGS
@given(rows=feeds)
def test_summaries_match_brute_force(spark, rows):
    rows = _unique_ids(rows)
    df = spark.createDataFrame(rows, TRIPS_SCHEMA)
    groups = defaultdict(list)
    for r in rows:
        groups[(r[2].year if r[2] else None, r[1])].append(r[4])
    got = {(r.trip_year, r.vendor_id): (r.total_trips, r.avg_distance) for r in trips_by_year_and_vendor(df).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        assert got[key][0] == len(values) and _close(got[key][1], _mean(values))
    by_vendor = defaultdict(list)
    for r in rows:
        by_vendor[r[1]].append(r[4])
    got_vendor = {r.vendor_id: (r.trips, r.avg_dist) for r in trips_by_vendor(df).collect()}
    assert {k: v[0] for k, v in got_vendor.items()} == {k: len(v) for k, v in by_vendor.items()}
    ranked = zip_ranking(df).collect()
    keys = [(-r.trips, r.pickup_zip is not None, r.pickup_zip or 0) for r in ranked]
    assert keys == sorted(keys)
    assert sum(r.trips for r in ranked) == len(rows)


@SETTINGS
@given(rows=feeds)
def test_quality_profile_matches_brute_force(spark, rows):
    rows = _unique_ids(rows)
    df = spark.createDataFrame(rows, TRIPS_SCHEMA)
    got = {r.check: r.n_rows for r in quality_checks(df).collect()}
    names = [f.name for f in TRIPS_SCHEMA.fields]
    want = {"rows": len(rows), "repeated_rows": len(rows) - len(set(rows))}
    for i, name in enumerate(names):
        want[f"null_{name}"] = sum(r[i] is None for r in rows)
    want["dropoff_before_pickup"] = sum(r[2] is not None and r[3] is not None and r[3] < r[2] for r in rows)
    want["nonpositive_distance"] = sum(r[4] is not None and r[4] <= 0 for r in rows)
    want["negative_fare"] = sum(r[5] is not None and r[5] < 0 for r in rows)
    want["flag_not_yn"] = sum(r[8] is not None and r[8] not in ("Y", "N") for r in rows)
    assert got == want
