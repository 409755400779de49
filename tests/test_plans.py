"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import pytest

from tablekit.operators.catalog import column_changes
from tablekit.plans import approx_reports, catalog_reports, trip_jobs, trip_reports
from tablekit.sources.listing import read_listing
from tablekit.sources.trips import read_trips


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

TRIP_REPORTS = [
    trip_reports.yearly_zip_summary,
    trip_reports.monthly_vendor_summary,
    trip_reports.yearly_duration_summary,
    trip_reports.vendor_fare_per_mile,
    trip_reports.vendor_share_by_year,
    trip_reports.yearly_top_zips,
    trip_reports.zip_pair_ranking,
    trip_reports.late_arrival_report,
    trip_reports.vendor_daily_activity,
    trip_reports.vendor_hourly_profile,
    trip_reports.held_record_lateness,
    trip_reports.yearly_zip_flows,
    trip_jobs.trips_quality_report,
    approx_reports.approx_distinct_zips_by_vendor,
    approx_reports.approx_unique_trips_by_year,
    approx_reports.approx_zip_ranking,
    approx_reports.distance_quantiles_by_year,
]

CATALOG_REPORTS = [
    catalog_reports.catalog_overview,
    catalog_reports.owner_inventory,
    catalog_reports.case_colliding_columns,
    catalog_reports.tables_created_by_month,
    catalog_reports.catalog_column_inventory,
    catalog_reports.schema_table_counts,
    catalog_reports.undocumented_tables,
    catalog_reports.column_search,
    catalog_reports.column_type_census,
    catalog_reports.widest_tables,
    catalog_reports.stale_tables,
    catalog_reports.catalog_growth_by_schema,
    catalog_reports.column_documentation_by_schema,
    catalog_reports.schema_ownership_spread,
]


@pytest.mark.parametrize("report", TRIP_REPORTS + CATALOG_REPORTS, ids=lambda f: f.__name__)
def test_no_python_and_no_sort_aggregate(spark, sf01, report):
    plan = plan_of(report(spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("report", TRIP_REPORTS, ids=lambda f: f.__name__)
def test_trip_reports_aggregate_before_shuffling(spark, sf01, report):
    plan = plan_of(report(spark, sf01))
    assert "partial_" in plan


def test_dedup_is_hash_distinct(spark, sf01):
    plan = plan_of(trip_jobs.dedupe_trips(read_trips(spark, sf01)))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_top_k_plans(spark, sf01):
    assert "TakeOrderedAndProject" in plan_of(trip_reports.zip_pair_ranking(spark, sf01))
    assert "TakeOrderedAndProject" in plan_of(catalog_reports.widest_tables(spark, sf01))
    assert "WindowGroupLimit" in plan_of(trip_reports.yearly_top_zips(spark, sf01))


@pytest.fixture
def full_metadata(spark):
    key = "spark.sql.maxMetadataStringLength"
    previous = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield
    spark.conf.set(key, previous)


def test_lookup_filters_reach_the_scan(spark, sf01, full_metadata):
    plan = plan_of(catalog_reports.describe_table(spark, sf01, "main.taxi.trips"))
    assert "EqualTo(catalog_name,main)" in plan and "EqualTo(table_name,trips)" in plan
    assert "EqualTo(table_id," in plan or "In(table_id," in plan
    listed = plan_of(catalog_reports.list_tables(spark, sf01, "main", "default"))
    assert "EqualTo(schema_name,default)" in listed


def test_reports_read_only_needed_columns(spark, sf01, full_metadata):
    plan = plan_of(trip_reports.vendor_fare_per_mile(spark, sf01))
    assert "ReadSchema: struct<vendor_id:bigint,trip_distance:double,fare_amount:double>" in plan
    assert "GreaterThan(trip_distance,0.0)" in plan


def test_column_changes_join_reuses_the_grouping_shuffle(spark, sf01):
    listing = read_listing(spark, sf01)
    plan = plan_of(column_changes(listing, listing))
    assert "FullOuter" in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert not any("coalesce(" in line or "isnull(" in line for line in exchanges)


@pytest.mark.parametrize("report", TRIP_REPORTS + CATALOG_REPORTS, ids=lambda f: f.__name__)
def test_reports_need_no_row_expansion(spark, sf01, report):
    assert "Expand" not in plan_of(report(spark, sf01))
