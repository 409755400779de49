"""The catalog listing export: catalogs, schemas, tables and columns as tables.

The listing service pages overlap, so tables and columns can be listed twice,
identically.  ``tables_with`` and ``columns_with`` return one row per table id
and per (table id, position); every catalog query starts from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.sources.tables import quote, read_parquet

CATALOGS = "meta_catalogs"
SCHEMAS = "meta_schemas"
TABLES = "meta_tables"
COLUMNS = "meta_columns"

_NTZ = T.TimestampNTZType()

# Columns and types of the four listing tables, declared so reads skip footer inference.
LISTING_SCHEMAS = {
    CATALOGS: T.StructType(
        [
            T.StructField("catalog_name", T.StringType()),
            T.StructField("comment", T.StringType()),
            T.StructField("owner", T.StringType()),
            T.StructField("created_at", _NTZ),
        ]
    ),
    SCHEMAS: T.StructType(
        [
            T.StructField("schema_id", T.LongType()),
            T.StructField("catalog_name", T.StringType()),
            T.StructField("schema_name", T.StringType()),
            T.StructField("comment", T.StringType()),
            T.StructField("owner", T.StringType()),
            T.StructField("created_at", _NTZ),
        ]
    ),
    TABLES: T.StructType(
        [
            T.StructField("table_id", T.LongType()),
            T.StructField("schema_id", T.LongType()),
            T.StructField("catalog_name", T.StringType()),
            T.StructField("schema_name", T.StringType()),
            T.StructField("table_name", T.StringType()),
            T.StructField("table_type", T.StringType()),
            T.StructField("comment", T.StringType()),
            T.StructField("owner", T.StringType()),
            T.StructField("storage_location", T.StringType()),
            T.StructField("created_at", _NTZ),
            T.StructField("updated_at", _NTZ),
        ]
    ),
    COLUMNS: T.StructType(
        [
            T.StructField("table_id", T.LongType()),
            T.StructField("ordinal_position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("type_text", T.StringType()),
            T.StructField("comment", T.StringType()),
            T.StructField("nullable", T.BooleanType()),
        ]
    ),
}


@dataclass(frozen=True)
class Listing:
    """The four listing tables, as lazily read DataFrames."""

    catalogs: DataFrame
    schemas: DataFrame
    raw_tables: DataFrame
    raw_columns: DataFrame

    def tables_with(self, *cols: str, where: Column | None = None) -> DataFrame:
        """``table_id`` and ``cols`` of every listed table (matching ``where``), once each.

        Copies of a listed table are identical rows, so a distinct over the
        chosen columns keeps one per table id.  It is planned as a hash
        aggregate on just those columns, with ``where`` applied first so plain
        comparisons reach the Parquet scan.
        """
        rows = self.raw_tables if where is None else self.raw_tables.filter(where)
        return rows.select("table_id", *cols).distinct()

    def columns_with(self, *cols: str, where: Column | None = None) -> DataFrame:
        """``table_id``, ``ordinal_position`` and ``cols`` of every listed column, once each."""
        rows = self.raw_columns if where is None else self.raw_columns.filter(where)
        return rows.select("table_id", "ordinal_position", *cols).distinct()

    def columns_of(self, table_ids: list[int], *cols: str) -> DataFrame:
        """Listed columns of the given tables; the ids become an ``IN`` filter on the scan."""
        return self.columns_with(*cols, where=F.col("table_id").isin(table_ids))


def name_condition(full_name: str) -> Column:
    """Match a three-part name ``catalog.schema.table`` against the listed names.

    A name of exactly three dot-separated parts becomes three equality tests,
    which Parquet can use to skip data; any other name is compared whole.
    """
    parts = full_name.split(".")
    if len(parts) == 3:
        return (
            (F.col("catalog_name") == F.lit(parts[0]))
            & (F.col("schema_name") == F.lit(parts[1]))
            & (F.col("table_name") == F.lit(parts[2]))
        )
    joined = F.concat(F.col("catalog_name"), F.lit("."), F.col("schema_name"), F.lit("."), F.col("table_name"))
    return joined == F.lit(full_name)


def read_listing(spark: SparkSession, source_dir: str, suffix: str = "") -> Listing:
    """Read the listing export stored as Parquet files in ``source_dir``.

    ``suffix`` ends the names of the tables and columns files of another export of
    the same catalogs and schemas.
    """
    return Listing(
        catalogs=read_parquet(spark, source_dir, CATALOGS, LISTING_SCHEMAS[CATALOGS]),
        schemas=read_parquet(spark, source_dir, SCHEMAS, LISTING_SCHEMAS[SCHEMAS]),
        raw_tables=read_parquet(spark, source_dir, f"{TABLES}{suffix}", LISTING_SCHEMAS[TABLES]),
        raw_columns=read_parquet(spark, source_dir, f"{COLUMNS}{suffix}", LISTING_SCHEMAS[COLUMNS]),
    )


def store_listing(
    spark: SparkSession, listing: Listing, schema: str, buckets: int = 64
) -> None:
    """Store a listing as catalog tables in ``schema``, tables and columns bucketed by id.

    Bucketing ``meta_tables`` and ``meta_columns`` by ``table_id`` into the same
    number of buckets co-locates every table with its columns: dropping
    listed copies and joining columns to tables then need no shuffle.  Each
    table is replaced if it exists.
    """
    def name(table: str) -> str:
        return f"{quote(schema)}.{quote(table)}"

    listing.catalogs.write.format("parquet").mode("overwrite").saveAsTable(name(CATALOGS))
    listing.schemas.write.format("parquet").mode("overwrite").saveAsTable(name(SCHEMAS))
    for frame, table in ((listing.raw_tables, TABLES), (listing.raw_columns, COLUMNS)):
        frame.write.format("parquet").mode("overwrite").bucketBy(buckets, "table_id").sortBy(
            "table_id"
        ).saveAsTable(name(table))


def read_stored_listing(spark: SparkSession, schema: str) -> Listing:
    """The listing stored by ``store_listing`` in ``schema``."""
    def table(name: str) -> DataFrame:
        return spark.read.table(f"{quote(schema)}.{quote(name)}")

    return Listing(table(CATALOGS), table(SCHEMAS), table(TABLES), table(COLUMNS))
