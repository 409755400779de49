"""Read tables by path or by name, register Parquet data in the catalog, store results.

Reads stay lazy so Catalyst can prune columns and push filters into the
Parquet scan; nothing here collects rows.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablekit import workspace


def parquet_path(source_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder holding ``<name>.parquet`` files."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_parquet(
    spark: SparkSession, source_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Lazily read table ``name`` from ``source_dir``.

    With a declared ``schema`` the read skips inferring it from file footers,
    which otherwise costs a Spark job per read.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(parquet_path(source_dir, name))


def quote(identifier: str) -> str:
    """Quote one name part for Spark SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def source_schema_name(source_dir: str) -> str:
    """A schema name tied to one data folder, so two folders never mix in one session."""
    absolute = os.path.abspath(source_dir.rstrip("/"))
    stem = re.sub(r"[^0-9a-zA-Z]+", "_", os.path.basename(absolute)).strip("_").lower()
    digest = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:8]
    return f"src_{stem or 'data'}_{digest}"


def create_schema(spark: SparkSession, schema: str, comment: str | None = None) -> str:
    """Create ``schema`` in the session catalog if absent, located under the shared folder."""
    location = f"{workspace.session_folder(spark)}/{schema}.db"
    statement = f"CREATE SCHEMA IF NOT EXISTS {quote(schema)}"
    if comment is not None:
        statement += " COMMENT '" + comment.replace("\\", "\\\\").replace("'", "\\'") + "'"
    statement += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(statement)
    return schema


def register_parquet(
    spark: SparkSession, source_dir: str, names: Iterable[str], schema: str | None = None
) -> str:
    """Register ``<source_dir>/<name>.parquet`` files as external tables without copying.

    Returns the schema that holds them; tables are then read as ``schema.name``.  A table
    registered earlier is defined anew if its files have other columns by now.
    """
    schema = schema or source_schema_name(source_dir)
    create_schema(spark, schema)
    for name in names:
        table, path = f"{quote(schema)}.{quote(name)}", parquet_path(source_dir, name)
        if spark.catalog.tableExists(table):
            if spark.read.table(table).schema == spark.read.parquet(path).schema:
                # The session keeps a table's file list; files may have landed since its first use.
                spark.catalog.refreshTable(table)
                continue
            spark.sql(f"DROP TABLE {table}")  # an external table's files stay
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{location}'")
    return schema


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Lazily read a catalog table or view by its (possibly qualified) name."""
    return spark.read.table(name)


def write_table(df: DataFrame, name: str, mode: str = "errorifexists") -> None:
    """Store ``df`` as a Parquet table named ``name``; ``mode="overwrite"`` replaces it."""
    df.write.format("parquet").mode(mode).saveAsTable(name)


def records(df: DataFrame) -> Iterator[dict]:
    """Yield each result row as a dict keyed by column name, nested rows converted too.

    Rows arrive one partition at a time, so the driver never holds the whole result.
    Duplicate column names are rejected, since a dict could keep only one of them.
    """
    names = df.columns
    if len(set(names)) != len(names):
        raise ValueError(f"duplicate column names cannot form records: {names}")
    for row in df.toLocalIterator():
        yield row.asDict(recursive=True)


RESULTS_SCHEMA = "tablekit_results"


def results_schema(spark: SparkSession) -> str:
    """The session's schema for job output, created on first use."""
    return create_schema(spark, RESULTS_SCHEMA, "Tables written by tablekit jobs")
