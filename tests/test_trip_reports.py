"""Trip reports against their SQL statements, at two scales and on the odd-rows copy."""

from __future__ import annotations

import pytest

from tablekit.plans import trip_jobs, trip_reports
from tests.oracle import assert_same

ORDERED = True
CASES = [
    ("yearly_zip_summary", trip_reports.yearly_zip_summary, trip_reports.YEARLY_ZIP_SUMMARY_SQL, ORDERED),
    ("monthly_vendor_summary", trip_reports.monthly_vendor_summary, trip_reports.MONTHLY_VENDOR_SUMMARY_SQL, ORDERED),
    ("yearly_duration_summary", trip_reports.yearly_duration_summary, trip_reports.YEARLY_DURATION_SUMMARY_SQL, ORDERED),
    ("vendor_fare_per_mile", trip_reports.vendor_fare_per_mile, trip_reports.VENDOR_FARE_PER_MILE_SQL, False),
    ("vendor_share_by_year", trip_reports.vendor_share_by_year, trip_reports.VENDOR_SHARE_BY_YEAR_SQL, False),
    ("yearly_top_zips", trip_reports.yearly_top_zips, trip_reports.YEARLY_TOP_ZIPS_SQL, False),
    ("zip_pair_ranking", trip_reports.zip_pair_ranking, trip_reports.ZIP_PAIR_RANKING_SQL, ORDERED),
    ("late_arrival_report", trip_reports.late_arrival_report, trip_reports.LATE_ARRIVAL_REPORT_SQL, False),
    ("vendor_daily_activity", trip_reports.vendor_daily_activity, trip_reports.VENDOR_DAILY_ACTIVITY_SQL, ORDERED),
    ("vendor_hourly_profile", trip_reports.vendor_hourly_profile, trip_reports.VENDOR_HOURLY_PROFILE_SQL, ORDERED),
    ("yearly_zip_flows", trip_reports.yearly_zip_flows, trip_reports.YEARLY_ZIP_FLOWS_SQL, False),
    ("held_record_lateness", trip_reports.held_record_lateness, trip_reports.HELD_RECORD_LATENESS_SQL, False),
    ("trip_totals_by_level", trip_reports.trip_totals_by_level, trip_reports.TRIP_TOTALS_BY_LEVEL_SQL, False),
    ("trips_quality_report", trip_jobs.trips_quality_report, trip_jobs.TRIPS_QUALITY_REPORT_SQL, False),
    ("trips_schema_drift", trip_jobs.trips_schema_drift, trip_jobs.TRIPS_SCHEMA_DRIFT_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, name, query, sql, ordered):
    source = request.getfixturevalue(folder)
    tolerance = 0.01 + 1e-9 if name == "zip_pair_ranking" else 0.0
    assert_same(query(spark, source), source, sql, ordered, tolerance)
