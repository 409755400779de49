"""Command line: run a report, a SQL statement, or a catalog lookup and print the result.

    python -m tablekit run trips_yearly_etl /data/tables
    python -m tablekit sql "SELECT count(*) FROM trips" --data /data/tables
    python -m tablekit catalogs [--listing /data/tables] [--limit N | --all]
    python -m tablekit schemas main [--listing /data/tables]
    python -m tablekit tables main taxi [--listing /data/tables]
    python -m tablekit describe main.taxi.trips [--listing /data/tables]
    python -m tablekit changes /exports/before /exports/after

Catalog lookups read the listing export in ``--listing`` when given, else the
session's own catalog.  The session comes from ``SparkSession.builder``, so
``spark-submit`` settings apply.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablekit.operators import catalog
from tablekit.plans import approx_reports, catalog_reports, trip_analysis, trip_jobs, trip_reports, user_events
from tablekit.plans.sql_commands import present_tables, register_folder, sql_command
from tablekit.sources.listing import CATALOGS, COLUMNS, SCHEMAS, TABLES, read_listing
from tablekit.sources.session_catalog import listing_from_session
from tablekit.streaming.incremental import incremental_yearly_refresh

# Reports and jobs runnable by name, each a function of (spark, data folder).
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "trips_yearly_etl": trip_jobs.trips_yearly_etl,
    "vendor_trip_report": trip_jobs.vendor_trip_report,
    "zip_ranking_report": trip_jobs.zip_ranking_report,
    "trips_dedup": trip_jobs.trips_dedup,
    "trips_clean_load": trip_jobs.trips_clean_load,
    "trips_quality_report": trip_jobs.trips_quality_report,
    "trips_schema_drift": trip_jobs.trips_schema_drift,
    "yearly_zip_summary": trip_reports.yearly_zip_summary,
    "monthly_vendor_summary": trip_reports.monthly_vendor_summary,
    "yearly_duration_summary": trip_reports.yearly_duration_summary,
    "vendor_fare_per_mile": trip_reports.vendor_fare_per_mile,
    "vendor_share_by_year": trip_reports.vendor_share_by_year,
    "yearly_top_zips": trip_reports.yearly_top_zips,
    "zip_pair_ranking": trip_reports.zip_pair_ranking,
    "late_arrival_report": trip_reports.late_arrival_report,
    "vendor_daily_activity": trip_reports.vendor_daily_activity,
    "vendor_hourly_profile": trip_reports.vendor_hourly_profile,
    "held_record_lateness": trip_reports.held_record_lateness,
    "yearly_zip_flows": trip_reports.yearly_zip_flows,
    "trip_totals_by_level": trip_reports.trip_totals_by_level,
    "trips_lost_in_gaps": trip_analysis.trips_lost_in_gaps,
    "fare_percentiles": trip_analysis.fare_percentiles,
    "load_reconciliation": trip_jobs.load_reconciliation,
    "user_sessions": user_events.user_sessions,
    "event_funnel": user_events.event_funnel,
    "approx_distinct_zips_by_vendor": approx_reports.approx_distinct_zips_by_vendor,
    "approx_unique_trips_by_year": approx_reports.approx_unique_trips_by_year,
    "approx_zip_ranking": approx_reports.approx_zip_ranking,
    "distance_quantiles_by_year": approx_reports.distance_quantiles_by_year,
    "incremental_yearly_refresh": incremental_yearly_refresh,
    "catalog_overview": catalog_reports.catalog_overview,
    "owner_inventory": catalog_reports.owner_inventory,
    "case_colliding_columns": catalog_reports.case_colliding_columns,
    "tables_created_by_month": catalog_reports.tables_created_by_month,
    "catalog_column_inventory": catalog_reports.catalog_column_inventory,
    "schema_table_counts": catalog_reports.schema_table_counts,
    "undocumented_tables": catalog_reports.undocumented_tables,
    "column_search": catalog_reports.column_search,
    "column_type_census": catalog_reports.column_type_census,
    "widest_tables": catalog_reports.widest_tables,
    "stale_tables": catalog_reports.stale_tables,
    "catalog_growth_by_schema": catalog_reports.catalog_growth_by_schema,
    "column_documentation_by_schema": catalog_reports.column_documentation_by_schema,
    "schema_ownership_spread": catalog_reports.schema_ownership_spread,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tablekit", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser("run", help="run a report or job by name")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data", help="folder holding <table>.parquet files")
    run.add_argument("--rows", type=int, default=20, help="rows to print")

    sql = commands.add_parser("sql", help="run one SQL statement and print every row")
    sql.add_argument("statement")
    sql.add_argument("--data", help="register this folder's tables and make them the current schema")

    def listing_args(sub: argparse.ArgumentParser, limited: bool = True) -> None:
        sub.add_argument("--listing", help="folder holding the listing export (meta_*.parquet)")
        if limited:
            sub.add_argument("--limit", type=int, default=catalog.DEFAULT_LIMIT)
            sub.add_argument("--all", action="store_true", help="no row limit")

    listing_args(commands.add_parser("catalogs", help="list catalogs"))
    schemas = commands.add_parser("schemas", help="list the schemas of a catalog")
    schemas.add_argument("catalog")
    listing_args(schemas)
    tables = commands.add_parser("tables", help="list the tables of a schema")
    tables.add_argument("catalog")
    tables.add_argument("schema")
    listing_args(tables)
    describe = commands.add_parser("describe", help="describe a table by its three-part name")
    describe.add_argument("name")
    listing_args(describe, limited=False)
    changes = commands.add_parser(
        "changes", help="print every column added, dropped or retyped between two listing exports"
    )
    changes.add_argument("before", help="folder holding the earlier listing export")
    changes.add_argument("after", help="folder holding the later listing export")
    return parser


def _listing(spark: SparkSession, folder: str | None, depth: str, *names: str):
    """The export in ``folder``, or as much of the live catalog as the question needs."""
    if folder:
        return read_listing(spark, folder)
    catalog_name, *below = names or [None]
    return listing_from_session(spark, catalog_name and [catalog_name], *below, depth=depth)


def _name_parts(name: str) -> list[str]:
    """Catalog, schema and table; nothing if dots within a part leave them open."""
    parts = name.split(".")
    return parts if len(parts) == 3 else []


def _show(rows) -> None:
    """Print every row, however many there are."""
    rows.show(max(1, rows.count()), truncate=False)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("tablekit").getOrCreate()
    limit = None if getattr(args, "all", False) else getattr(args, "limit", None)
    if args.command == "run":
        JOBS[args.job](spark, args.data).show(args.rows, truncate=False)
    elif args.command == "sql":
        if args.data:
            spark.catalog.setCurrentDatabase(register_folder(spark, args.data, present_tables(spark, args.data)))
        sql_command(spark, args.statement)
    elif args.command == "catalogs":
        _show(catalog.list_catalogs(_listing(spark, args.listing, CATALOGS), limit))
    elif args.command == "schemas":
        rows = catalog.list_schemas(_listing(spark, args.listing, SCHEMAS, args.catalog), args.catalog, limit)
        _show(rows)
    elif args.command == "tables":
        listing = _listing(spark, args.listing, TABLES, args.catalog, args.schema)
        _show(catalog.list_tables(listing, args.catalog, args.schema, limit))
    elif args.command == "describe":
        listing = _listing(spark, args.listing, COLUMNS, *_name_parts(args.name))
        for described in catalog.describe_table(listing, args.name).toLocalIterator():
            print(f"{described['name']}  {described['table_type']}  {described['comment']}")
            for column in described["columns"]:
                print(f"  {column['name']:30s} {column['type']}  {column['comment']}")
    elif args.command == "changes":
        rows = catalog_reports.table_column_changes(spark, args.before, args.after)
        for row in rows.orderBy("full_name", "column_name").toLocalIterator():
            print(f"{row['change']:8s} {row['full_name']}.{row['column_name']}  "
                  f"{row['before_type']} -> {row['after_type']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
