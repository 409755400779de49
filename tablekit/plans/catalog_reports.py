"""Catalog reports over a listing export stored as Parquet in ``source_dir``.

Each function reads the listing tables it needs and answers one question;
the ``*_SQL`` constants state the same answers in SQL over the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tablekit.operators import catalog
from tablekit.sources.listing import read_listing

# Unicode White_Space as a regular-expression class (see tablekit.functions.columns).
_WS = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

LIST_CATALOGS_SQL = """
SELECT catalog_name AS name, coalesce(comment, '') AS comment
FROM meta_catalogs ORDER BY catalog_name LIMIT 50
"""


def list_catalogs(spark: SparkSession, source_dir: str, limit: int | None = 50) -> DataFrame:
    """Name and comment of each catalog, by name, up to ``limit`` rows."""
    return catalog.list_catalogs(read_listing(spark, source_dir), limit)


LIST_SCHEMAS_SQL = """
SELECT schema_name AS name, coalesce(comment, '') AS comment
FROM meta_schemas WHERE catalog_name = 'main' ORDER BY schema_name, schema_id LIMIT 50
"""


def list_schemas(
    spark: SparkSession, source_dir: str, catalog_name: str = "main", limit: int | None = 50
) -> DataFrame:
    """Name and comment of each schema in ``catalog_name``, by name, up to ``limit`` rows."""
    return catalog.list_schemas(read_listing(spark, source_dir), catalog_name, limit)


LIST_TABLES_SQL = """
SELECT table_name AS name, coalesce(table_type, '') AS table_type
FROM (SELECT DISTINCT * FROM meta_tables) t
WHERE catalog_name = 'main' AND schema_name = 'default'
ORDER BY table_name, table_id LIMIT 50
"""


def list_tables(
    spark: SparkSession,
    source_dir: str,
    catalog_name: str = "main",
    schema_name: str = "default",
    limit: int | None = 50,
) -> DataFrame:
    """Name and type of each table in one schema, by name, up to ``limit`` rows."""
    return catalog.list_tables(read_listing(spark, source_dir), catalog_name, schema_name, limit)


DESCRIBE_TABLE_SQL = """
SELECT t.catalog_name || '.' || t.schema_name || '.' || t.table_name AS name,
       coalesce(t.table_type, '') AS table_type, coalesce(t.comment, '') AS comment,
       coalesce((SELECT list({'name': c.column_name, 'type': c.type_text,
                              'comment': coalesce(c.comment, '')} ORDER BY c.ordinal_position)
                 FROM (SELECT DISTINCT * FROM meta_columns) c WHERE c.table_id = t.table_id),
                []) AS columns
FROM (SELECT DISTINCT * FROM meta_tables) t
WHERE t.catalog_name = 'main' AND t.schema_name = 'taxi' AND t.table_name = 'trips'
"""


def describe_table(
    spark: SparkSession, source_dir: str, name: str = "main.taxi.trips"
) -> DataFrame:
    """Full name, type, comment and ordered columns of the table called ``name``."""
    return catalog.describe_table(read_listing(spark, source_dir), name)


CATALOG_OVERVIEW_SQL = """
WITH t AS (SELECT DISTINCT table_id, catalog_name, table_type FROM meta_tables),
     c AS (SELECT DISTINCT table_id, ordinal_position FROM meta_columns)
SELECT k.catalog_name,
       (SELECT count(DISTINCT schema_id) FROM meta_schemas s
        WHERE s.catalog_name = k.catalog_name) AS n_schemas,
       (SELECT count(*) FROM t WHERE t.catalog_name = k.catalog_name) AS n_tables,
       (SELECT count(*) FROM t WHERE t.catalog_name = k.catalog_name
          AND upper(t.table_type) IN ('VIEW', 'MATERIALIZED_VIEW')) AS n_views,
       (SELECT count(*) FROM c JOIN t USING (table_id)
        WHERE t.catalog_name = k.catalog_name) AS n_columns
FROM meta_catalogs k
"""


def catalog_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schemas, tables, views and columns held by every catalog."""
    return catalog.catalog_overview(read_listing(spark, source_dir))


OWNER_INVENTORY_SQL = f"""
SELECT owner, count(*) AS n_tables,
       count(*) FILTER (WHERE comment IS NULL OR regexp_matches(comment, '^{_WS}*$'))
         AS n_undocumented
FROM (SELECT DISTINCT * FROM meta_tables) t GROUP BY owner
"""


def owner_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables owned per owner and how many of them lack a comment."""
    return catalog.owner_inventory(read_listing(spark, source_dir))


CASE_COLLIDING_COLUMNS_SQL = """
WITH t AS (SELECT DISTINCT table_id, catalog_name, schema_name, table_name FROM meta_tables),
     c AS (SELECT DISTINCT table_id, ordinal_position, column_name FROM meta_columns)
SELECT c.table_id, t.catalog_name || '.' || t.schema_name || '.' || t.table_name AS full_name,
       lower(c.column_name) AS folded_name, count(*) AS n_columns,
       list(c.ordinal_position ORDER BY c.ordinal_position) AS positions
FROM c JOIN t USING (table_id) GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def case_colliding_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables with column names that differ only in case."""
    return catalog.case_colliding_columns(read_listing(spark, source_dir))


TABLES_CREATED_BY_MONTH_SQL = """
SELECT catalog_name, CAST(year(created_at) AS INTEGER) AS created_year,
       CAST(month(created_at) AS INTEGER) AS created_month, count(DISTINCT table_id) AS n_tables
FROM meta_tables GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def tables_created_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables created per catalog and calendar month."""
    return catalog.tables_created_by_month(read_listing(spark, source_dir))


CATALOG_COLUMN_INVENTORY_SQL = """
WITH t AS (SELECT DISTINCT table_id, catalog_name, schema_name, table_name FROM meta_tables)
SELECT c.table_id, t.catalog_name || '.' || t.schema_name || '.' || t.table_name AS full_name,
       c.ordinal_position, c.column_name, c.type_text, coalesce(c.comment, '') AS comment,
       c.nullable
FROM (SELECT DISTINCT * FROM meta_columns) c JOIN t USING (table_id)
"""


def catalog_column_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listed column of every listed table, one row each."""
    return catalog.column_inventory(read_listing(spark, source_dir))


SCHEMA_TABLE_COUNTS_SQL = """
SELECT catalog_name, schema_name, upper(table_type) AS table_type,
       count(DISTINCT table_id) AS n_tables
FROM meta_tables GROUP BY 1, 2, 3
"""


def schema_table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct tables of each type in every schema."""
    return catalog.schema_table_counts(read_listing(spark, source_dir))


UNDOCUMENTED_TABLES_SQL = f"""
SELECT DISTINCT table_id, catalog_name || '.' || schema_name || '.' || table_name AS full_name,
       table_type, owner
FROM meta_tables WHERE comment IS NULL OR regexp_matches(comment, '^{_WS}*$')
"""


def undocumented_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables and views without a real comment, with their owners."""
    return catalog.undocumented_tables(read_listing(spark, source_dir))


COLUMN_SEARCH_SQL = """
WITH t AS (SELECT DISTINCT table_id, catalog_name, schema_name, table_name FROM meta_tables)
SELECT DISTINCT c.table_id, t.catalog_name || '.' || t.schema_name || '.' || t.table_name AS full_name,
       c.ordinal_position, c.column_name, c.type_text
FROM meta_columns c JOIN t USING (table_id)
WHERE contains(lower(c.column_name), 'fare')
"""


def column_search(spark: SparkSession, source_dir: str, needle: str = "fare") -> DataFrame:
    """Columns anywhere in the catalog whose name contains ``needle``, ignoring case."""
    return catalog.column_search(read_listing(spark, source_dir), needle)


COLUMN_TYPE_CENSUS_SQL = f"""
SELECT type_family, count(*) AS n_columns, count(DISTINCT table_id) AS n_tables
FROM (SELECT DISTINCT table_id, ordinal_position,
             regexp_extract(lower(regexp_replace(type_text, '^{_WS}+|{_WS}+$', '', 'g')),
                            '^[^(<]*', 0) AS type_family
      FROM meta_columns) c
GROUP BY 1
"""


def column_type_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns and tables per declared type family."""
    return catalog.column_type_census(read_listing(spark, source_dir))


WIDEST_TABLES_SQL = """
WITH t AS (SELECT DISTINCT table_id, catalog_name, schema_name, table_name FROM meta_tables),
     c AS (SELECT table_id, count(DISTINCT ordinal_position) AS n FROM meta_columns GROUP BY 1)
SELECT t.table_id, t.catalog_name || '.' || t.schema_name || '.' || t.table_name AS full_name,
       coalesce(c.n, 0) AS n_columns
FROM t LEFT JOIN c USING (table_id)
ORDER BY n_columns DESC, full_name, t.table_id LIMIT 20
"""


def widest_tables(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` tables with most columns."""
    return catalog.widest_tables(read_listing(spark, source_dir), k)


# As-of time and idle period of the stale-table review run by default.
STALE_AS_OF = dt.datetime(2020, 1, 1)
STALE_DAYS = 365

STALE_TABLES_SQL = """
SELECT DISTINCT table_id, catalog_name || '.' || schema_name || '.' || table_name AS full_name,
       table_type, owner, coalesce(updated_at, created_at) AS last_change,
       CAST(trunc((epoch_us(TIMESTAMP '2020-01-01 00:00:00')
                   - epoch_us(coalesce(updated_at, created_at))) / 86400000000.0::DOUBLE)
            AS BIGINT) AS idle_days
FROM meta_tables
WHERE coalesce(updated_at, created_at) < TIMESTAMP '2020-01-01 00:00:00' - INTERVAL 365 DAY
"""


def stale_tables(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.datetime | str = STALE_AS_OF,
    days: int = STALE_DAYS,
) -> DataFrame:
    """Tables not changed for ``days`` days before ``as_of``, for cleanup reviews."""
    return catalog.stale_tables(read_listing(spark, source_dir), as_of, days)


CATALOG_GROWTH_BY_SCHEMA_SQL = """
SELECT catalog_name, schema_name, created_year, created_month, n_created,
       CAST(sum(n_created) OVER (PARTITION BY catalog_name, schema_name
                                 ORDER BY created_year, created_month
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_total
FROM (SELECT catalog_name, schema_name, CAST(year(created_at) AS INTEGER) AS created_year,
             CAST(month(created_at) AS INTEGER) AS created_month,
             count(DISTINCT table_id) AS n_created
      FROM meta_tables GROUP BY 1, 2, 3, 4) m
"""


def catalog_growth_by_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables created per schema and month, with each schema's running total."""
    return catalog.catalog_growth_by_schema(read_listing(spark, source_dir))


COLUMN_DOCUMENTATION_BY_SCHEMA_SQL = f"""
WITH t AS (SELECT DISTINCT table_id, catalog_name, schema_name FROM meta_tables),
     c AS (SELECT DISTINCT table_id, ordinal_position, comment FROM meta_columns)
SELECT t.catalog_name, t.schema_name, count(*) AS n_columns,
       count(*) FILTER (WHERE c.comment IS NOT NULL AND NOT regexp_matches(c.comment, '^{_WS}*$'))
         AS n_documented,
       CAST(count(*) FILTER (WHERE c.comment IS NOT NULL AND NOT regexp_matches(c.comment, '^{_WS}*$'))
            AS DOUBLE) / count(*) AS documented_share
FROM c JOIN t USING (table_id) GROUP BY 1, 2
"""


def column_documentation_by_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns per schema and how many of them are documented."""
    return catalog.column_documentation_by_schema(read_listing(spark, source_dir))


def table_column_changes(spark: SparkSession, before_dir: str, after_dir: str) -> DataFrame:
    """Columns added, dropped or retyped between the listing exports in two folders."""
    return catalog.column_changes(read_listing(spark, before_dir), read_listing(spark, after_dir))


def column_changes_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns added, dropped or retyped between a folder's listing and its later export."""
    return catalog.column_changes(read_listing(spark, source_dir), read_listing(spark, source_dir, "_later"))


SCHEMA_OWNERSHIP_SPREAD_SQL = """
WITH t AS (SELECT DISTINCT table_id, schema_id, owner FROM meta_tables),
     per AS (SELECT schema_id, owner, count(*) AS n FROM t GROUP BY 1, 2)
SELECT s.schema_id, s.catalog_name, s.schema_name, s.owner AS schema_owner,
       CAST(coalesce(sum(per.n), 0) AS BIGINT) AS n_tables,
       CAST(coalesce(sum(per.n) FILTER (WHERE per.owner IS DISTINCT FROM s.owner), 0) AS BIGINT)
         AS n_foreign_owned,
       count(per.owner) AS n_table_owners
FROM meta_schemas s LEFT JOIN per USING (schema_id)
GROUP BY 1, 2, 3, 4
"""


def schema_ownership_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables per schema, how many another principal owns, and how many owners, for access review."""
    return catalog.schema_ownership_spread(read_listing(spark, source_dir))
