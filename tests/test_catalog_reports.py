"""Catalog reports against their SQL statements, at two scales and on the odd-rows copy."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from tablekit.operators.catalog import CatalogObjectNotFound, schema_ownership_spread
from tablekit.plans import catalog_reports as cr
from tablekit.sources.listing import CATALOGS, COLUMNS, LISTING_SCHEMAS, SCHEMAS, TABLES, Listing
from tests.oracle import assert_same

CASES = [
    ("list_catalogs", cr.list_catalogs, cr.LIST_CATALOGS_SQL, True),
    ("list_schemas", cr.list_schemas, cr.LIST_SCHEMAS_SQL, True),
    ("list_tables", cr.list_tables, cr.LIST_TABLES_SQL, True),
    ("describe_table", cr.describe_table, cr.DESCRIBE_TABLE_SQL, False),
    ("catalog_overview", cr.catalog_overview, cr.CATALOG_OVERVIEW_SQL, False),
    ("owner_inventory", cr.owner_inventory, cr.OWNER_INVENTORY_SQL, False),
    ("case_colliding_columns", cr.case_colliding_columns, cr.CASE_COLLIDING_COLUMNS_SQL, False),
    ("tables_created_by_month", cr.tables_created_by_month, cr.TABLES_CREATED_BY_MONTH_SQL, True),
    ("catalog_column_inventory", cr.catalog_column_inventory, cr.CATALOG_COLUMN_INVENTORY_SQL, False),
    ("schema_table_counts", cr.schema_table_counts, cr.SCHEMA_TABLE_COUNTS_SQL, False),
    ("undocumented_tables", cr.undocumented_tables, cr.UNDOCUMENTED_TABLES_SQL, False),
    ("column_search", cr.column_search, cr.COLUMN_SEARCH_SQL, False),
    ("column_type_census", cr.column_type_census, cr.COLUMN_TYPE_CENSUS_SQL, False),
    ("widest_tables", cr.widest_tables, cr.WIDEST_TABLES_SQL, True),
    ("stale_tables", cr.stale_tables, cr.STALE_TABLES_SQL, False),
    ("catalog_growth_by_schema", cr.catalog_growth_by_schema, cr.CATALOG_GROWTH_BY_SCHEMA_SQL, False),
    ("column_documentation_by_schema", cr.column_documentation_by_schema, cr.COLUMN_DOCUMENTATION_BY_SCHEMA_SQL, False),
    ("schema_ownership_spread", cr.schema_ownership_spread, cr.SCHEMA_OWNERSHIP_SPREAD_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, name, query, sql, ordered):
    source = request.getfixturevalue(folder)
    assert_same(query(spark, source), source, sql, ordered)


def test_lookups_raise_and_limits(spark, sf01):
    with pytest.raises(CatalogObjectNotFound):
        cr.list_schemas(spark, sf01, "no_such_catalog")
    with pytest.raises(CatalogObjectNotFound):
        cr.list_tables(spark, sf01, "main", "no_such_schema")
    with pytest.raises(CatalogObjectNotFound):
        cr.describe_table(spark, sf01, "main.taxi.no_such_table")
    with pytest.raises(ValueError):
        cr.list_catalogs(spark, sf01, -1)
    assert cr.list_catalogs(spark, sf01, 0).count() == 0
    assert cr.list_catalogs(spark, sf01, None).count() == 9
    assert cr.list_catalogs(spark, sf01, 3).count() == 3
    with pytest.raises(ValueError):
        cr.column_search(spark, sf01, "")


def test_table_without_columns_is_described(spark, sf01):
    con = duckdb.connect()
    name = con.execute(
        f"SELECT t.catalog_name || '.' || t.schema_name || '.' || t.table_name "
        f"FROM '{sf01}/meta_tables.parquet' t "
        f"WHERE t.table_id NOT IN (SELECT table_id FROM '{sf01}/meta_columns.parquet') "
        "AND t.catalog_name NOT LIKE '%.%' AND t.schema_name NOT LIKE '%.%' AND t.table_name NOT LIKE '%.%' "
        "ORDER BY t.table_id LIMIT 1"
    ).fetchone()[0]
    rows = cr.describe_table(spark, sf01, name).collect()
    assert rows and all(r["columns"] == [] for r in rows)
    assert all(r["name"] == name for r in rows)


def test_ownership_spread_on_hand_built_listing(spark):
    when = dt.datetime(2024, 1, 1)
    schemas = [
        (1, "main", "taxi", None, "ann", when),
        (2, "main", "empty", None, "bob", when),  # holds no table
        (3, "main", "unowned", None, None, when),
    ]

    def table(table_id, schema_id, owner):
        return (table_id, schema_id, "main", "s", f"t{table_id}", "MANAGED", None, owner, None, when, when)

    tables = [
        table(10, 1, "ann"),
        table(10, 1, "ann"),  # listed twice, identically
        table(11, 1, "cy"),
        table(12, 1, None),
        table(13, 3, None),  # NULL owner under a NULL-owned schema matches
        table(14, 3, "dee"),
        table(15, 9, "eve"),  # its schema is not listed
    ]
    listing = Listing(
        catalogs=spark.createDataFrame([], LISTING_SCHEMAS[CATALOGS]),
        schemas=spark.createDataFrame(schemas, LISTING_SCHEMAS[SCHEMAS]),
        raw_tables=spark.createDataFrame(tables, LISTING_SCHEMAS[TABLES]),
        raw_columns=spark.createDataFrame([], LISTING_SCHEMAS[COLUMNS]),
    )
    got = {tuple(r) for r in schema_ownership_spread(listing).collect()}
    assert got == {
        (1, "main", "taxi", "ann", 3, 2, 2),
        (2, "main", "empty", "bob", 0, 0, 0),
        (3, "main", "unowned", None, 2, 1, 1),
    }
