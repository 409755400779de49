"""The session's own catalogs as a listing: catalogs, schemas, tables and columns as DataFrames.

Spark's catalog API answers on the driver, one object at a time, so this walks it there and
hands the metadata -- names, types and comments, never table data -- to Spark, shaped like
the listing export.  Every catalog question in ``tablekit.operators.catalog`` then runs on
the live catalogs unchanged.  A question asks only for what it needs: the names of catalogs
cost no look at any table.  Temporary views belong to the session, not to a catalog, and
are left out.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tablekit.sources.listing import CATALOGS, COLUMNS, LISTING_SCHEMAS, SCHEMAS, TABLES, Listing
from tablekit.sources.tables import quote

_CONFIGURED = re.compile(r"spark\.sql\.catalog\.([^.]+)")
# A catalog mostly waits for its metadata service, so several tables are described at a time.
_AT_A_TIME = 8


def catalog_comments(spark: SparkSession) -> dict[str, str | None]:
    """The comment of every catalog; those configured but not used yet are included."""
    configured = (_CONFIGURED.fullmatch(key) for key in spark.conf.getAll)
    found = {match[1]: None for match in configured if match}
    return found | {c.name: c.description for c in spark.catalog.listCatalogs()}


def _schema_details(spark: SparkSession, catalog: str, schema: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE SCHEMA EXTENDED {quote(catalog)}.{quote(schema)}").collect()
    return {row[0]: row[1] for row in rows}


def _table(spark: SparkSession, qualified: str, with_columns: bool):
    """A table's description and columns; None if it was dropped since it was listed."""
    try:
        return spark.catalog.getTable(qualified), spark.catalog.listColumns(qualified) if with_columns else []
    except AnalysisException as error:
        if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
            return None
        raise


def catalog_rows(
    spark: SparkSession,
    catalogs: list[str] | None = None,
    schema: str | None = None,
    table: str | None = None,
    depth: str = COLUMNS,
) -> Iterator[tuple[str, tuple]]:
    """Walk the catalogs; yield (listing table, row) for each object found.

    ``catalogs``, ``schema`` and ``table`` narrow the walk to objects of these names, and
    ``depth`` names the listing table to stop at.  Unknown names yield nothing.
    """
    schema_ids, table_ids = itertools.count(1), itertools.count(1)
    known = catalog_comments(spark)
    for catalog in known if catalogs is None else [c for c in catalogs if c in known]:
        yield CATALOGS, (catalog, known[catalog], None, None)
        if depth == CATALOGS:
            continue
        for (found,) in spark.sql(f"SHOW SCHEMAS IN {quote(catalog)}").collect():
            if schema not in (None, found):
                continue
            details, schema_id = _schema_details(spark, catalog, found), next(schema_ids)
            yield SCHEMAS, (schema_id, catalog, found, details.get("Comment"), details.get("Owner"), None)
            if depth == SCHEMAS:
                continue
            listed = spark.sql(f"SHOW TABLES IN {quote(catalog)}.{quote(found)}").collect()
            names = [t["tableName"] for t in listed if not t["isTemporary"] and table in (None, t["tableName"])]
            qualified = [f"{quote(catalog)}.{quote(found)}.{quote(name)}" for name in names]
            with ThreadPoolExecutor(_AT_A_TIME) as pool:
                described = pool.map(lambda name: _table(spark, name, depth == COLUMNS), qualified)
                for name, detail in zip(names, described):
                    if detail is None:
                        continue
                    table_id, (info, columns) = next(table_ids), detail
                    kind = (info.tableType or "").upper() or None
                    yield TABLES, (table_id, schema_id, catalog, found, name, kind, info.description, *[None] * 4)
                    for position, c in enumerate(columns):
                        yield COLUMNS, (table_id, position, c.name, c.dataType, c.description, c.nullable)


def listing_from_session(
    spark: SparkSession,
    catalogs: list[str] | None = None,
    schema: str | None = None,
    table: str | None = None,
    depth: str = COLUMNS,
) -> Listing:
    """What ``catalog_rows`` finds, as a ``Listing``."""
    rows = {name: [] for name in LISTING_SCHEMAS}
    for name, row in catalog_rows(spark, catalogs, schema, table, depth):
        rows[name].append(row)
    return Listing(*(spark.createDataFrame(rows[name], LISTING_SCHEMAS[name]) for name in (CATALOGS, SCHEMAS, TABLES, COLUMNS)))
