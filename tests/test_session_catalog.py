"""Catalog questions asked of the live session catalog, on objects the test creates."""

from __future__ import annotations

import os

import pytest

from tablekit.operators import catalog
from tablekit.plans.catalog_export import described_columns, export_session_catalog
from tablekit.sources import session_catalog
from tablekit.sources.listing import CATALOGS, TABLES
from tablekit.sources.session_catalog import catalog_rows, listing_from_session
from tablekit.sources.tables import results_schema


@pytest.fixture(scope="module")
def live(spark, sf001):
    spark.sql("CREATE SCHEMA IF NOT EXISTS catalog_demo COMMENT 'fixture schema'")
    spark.sql("CREATE SCHEMA IF NOT EXISTS catalog_empty")
    spark.sql("CREATE SCHEMA IF NOT EXISTS catalog_wide")
    spark.sql(
        "CREATE TABLE IF NOT EXISTS catalog_demo.managed_kinds ("
        "id BIGINT COMMENT 'row id', amount DECIMAL(9,2), tags ARRAY<STRING>, "
        "counts MAP<STRING,INT>, point STRUCT<x: DOUBLE, y: DOUBLE>) USING parquet "
        "COMMENT 'every kind of column'"
    )
    trips = os.path.join(sf001, "trips.parquet")
    spark.sql(f"CREATE TABLE IF NOT EXISTS catalog_demo.trips_external USING parquet LOCATION '{trips}'")
    spark.sql("CREATE OR REPLACE VIEW catalog_demo.trip_view AS SELECT trip_id FROM catalog_demo.trips_external")
    spark.sql("CREATE OR REPLACE TEMPORARY VIEW session_only AS SELECT 1 AS one")
    for i in range(51):
        spark.sql(f"CREATE TABLE IF NOT EXISTS catalog_wide.t{i:02d} (x INT) USING parquet")
    return listing_from_session(spark, ["spark_catalog"])


def test_catalogs_and_schemas(live):
    assert [r.asDict() for r in catalog.list_catalogs(live).collect()] == [
        {"name": "spark_catalog", "comment": ""}
    ]
    schemas = {r.name: r.comment for r in catalog.list_schemas(live, "spark_catalog", None).collect()}
    assert schemas["catalog_demo"] == "fixture schema"
    assert schemas["catalog_empty"] == ""
    with pytest.raises(catalog.CatalogObjectNotFound):
        catalog.list_schemas(live, "no_such_catalog")


def test_tables_and_limits(live):
    rows = catalog.list_tables(live, "spark_catalog", "catalog_demo", None).collect()
    kinds = {r.name: r.table_type for r in rows}
    assert kinds == {"managed_kinds": "MANAGED", "trips_external": "EXTERNAL", "trip_view": "VIEW"}
    assert "session_only" not in kinds
    assert catalog.list_tables(live, "spark_catalog", "catalog_empty").count() == 0
    assert catalog.list_tables(live, "spark_catalog", "catalog_wide").count() == 50
    assert catalog.list_tables(live, "spark_catalog", "catalog_wide", 0).count() == 0
    assert catalog.list_tables(live, "spark_catalog", "catalog_wide", None).count() == 51
    with pytest.raises(ValueError):
        catalog.list_tables(live, "spark_catalog", "catalog_wide", -1)
    with pytest.raises(catalog.CatalogObjectNotFound):
        catalog.list_tables(live, "spark_catalog", "no_such_schema")


def test_describe_managed_table(live):
    row = catalog.describe_table(live, "spark_catalog.catalog_demo.managed_kinds").first()
    assert row["name"] == "spark_catalog.catalog_demo.managed_kinds"
    assert row["table_type"] == "MANAGED"
    assert row["comment"] == "every kind of column"
    columns = [(c["name"], c["type"], c["comment"]) for c in row["columns"]]
    assert columns == [
        ("id", "bigint", "row id"),
        ("amount", "decimal(9,2)", ""),
        ("tags", "array<string>", ""),
        ("counts", "map<string,int>", ""),
        ("point", "struct<x:double,y:double>", ""),
    ]
    with pytest.raises(catalog.CatalogObjectNotFound):
        catalog.describe_table(live, "spark_catalog.catalog_demo.missing")


def test_questions_run_on_live_catalog(live):
    overview = {r.catalog_name: r for r in catalog.catalog_overview(live).collect()}
    assert overview["spark_catalog"].n_views >= 1
    census = {r.type_family: r.n_columns for r in catalog.column_type_census(live).collect()}
    assert census["decimal"] >= 1 and census["map"] >= 1
    assert catalog.column_search(live, "AMOUNT").count() >= 1


def test_questions_look_at_no_more_than_they_need(spark, live, monkeypatch):
    asked = []
    describe = session_catalog._table
    monkeypatch.setattr(session_catalog, "_table", lambda *args: asked.append(args[1:]) or describe(*args))
    assert "spark_catalog" in {row[0] for _, row in catalog_rows(spark, depth=CATALOGS)}
    assert asked == []
    found = listing_from_session(spark, ["spark_catalog"], "catalog_demo", depth=TABLES)
    assert catalog.list_tables(found, "spark_catalog", "catalog_demo").count() == 3
    assert len(asked) == 3 and not any(with_columns for _, with_columns in asked)
    assert list(catalog_rows(spark, ["no_such_catalog"])) == []


def test_tables_dropped_meanwhile_are_left_out(spark, live, monkeypatch):
    describe = session_catalog._table
    spark.sql("CREATE SCHEMA IF NOT EXISTS catalog_moving")
    for name in ("stays", "goes"):
        spark.sql(f"CREATE TABLE catalog_moving.{name} (x INT) USING parquet")

    def drop_first(spark, qualified, with_columns):
        if "goes" in qualified:
            spark.sql(f"DROP TABLE {qualified}")
        return describe(spark, qualified, with_columns)

    monkeypatch.setattr(session_catalog, "_table", drop_first)
    found = listing_from_session(spark, ["spark_catalog"], "catalog_moving")
    assert [r.table_name for r in found.raw_tables.collect()] == ["stays"]


def test_export_stores_every_column_with_the_comment_of_its_schema(spark, live):
    schema = results_schema(spark)
    for batch_rows in (5, 100_000):  # also as a second export, which replaces the first
        listing = export_session_catalog(spark, schema, batch_rows=batch_rows)
    stored = spark.sql(f"SELECT count(*) FROM {schema}.meta_tables WHERE schema_name = 'catalog_wide'").first()[0]
    assert stored == 51
    rows = described_columns(listing).filter("schema_name = 'catalog_demo' AND table_name = 'managed_kinds'").orderBy("ordinal_position")
    assert [tuple(r)[2:] for r in rows.collect()] == [
        ("fixture schema", "managed_kinds", 0, "id", "bigint", "row id"),
        ("fixture schema", "managed_kinds", 1, "amount", "decimal(9,2)", ""),
        ("fixture schema", "managed_kinds", 2, "tags", "array<string>", ""),
        ("fixture schema", "managed_kinds", 3, "counts", "map<string,int>", ""),
        ("fixture schema", "managed_kinds", 4, "point", "struct<x:double,y:double>", ""),
    ]
