"""Store the session's live catalogs as tables, so that they can be searched with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import workspace
from tablekit.functions.columns import empty_if_null
from tablekit.plans.trip_jobs import point_table
from tablekit.sources.listing import LISTING_SCHEMAS, Listing, read_stored_listing
from tablekit.sources.session_catalog import catalog_rows
from tablekit.sources.tables import quote


def export_session_catalog(
    spark: SparkSession, schema: str, catalogs: list[str] | None = None, batch_rows: int = 100_000
) -> Listing:
    """Write the catalogs (all, or those named), their schemas, tables and columns as tables.

    The tables ``meta_catalogs``, ``meta_schemas``, ``meta_tables`` and ``meta_columns`` of
    ``schema`` are pointed at a new export once it is complete, so readers never see half
    of one.  Rows are stored in batches of ``batch_rows``, which bounds the driver's memory
    however large the catalogs are.
    """
    folder = workspace.fresh_folder(spark, "catalog-export")
    waiting: dict[str, list[tuple]] = {name: [] for name in LISTING_SCHEMAS}

    def store(name: str) -> None:
        rows = spark.createDataFrame(waiting[name], LISTING_SCHEMAS[name])
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
        waiting[name] = []

    for name, row in catalog_rows(spark, catalogs):
        waiting[name].append(row)
        if len(waiting[name]) >= batch_rows:
            store(name)
    for name, columns in LISTING_SCHEMAS.items():
        store(name)
        point_table(spark, f"{quote(schema)}.{quote(name)}", f"{folder}/{name}", columns)
    return read_stored_listing(spark, schema)


def described_columns(listing: Listing) -> DataFrame:
    """Every listed column with its type and comment, and the comment of its schema.

    Missing comments are empty.  Positions count from 0 within a table.
    """
    schemas = listing.schemas.select("schema_id", empty_if_null("comment").alias("schema_comment"))
    tables = listing.tables_with("schema_id", "catalog_name", "schema_name", "table_name").join(schemas, "schema_id")
    columns = listing.columns_with("column_name", F.lower("type_text").alias("type_text"), empty_if_null("comment").alias("comment"))
    return tables.join(columns, "table_id").select(
        "catalog_name",
        "schema_name",
        "schema_comment",
        "table_name",
        "ordinal_position",
        "column_name",
        "type_text",
        "comment",
    )
