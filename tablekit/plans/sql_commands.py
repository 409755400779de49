"""Run caller-supplied SQL against the catalog and hand back every row as a record."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablekit.plans.trip_jobs import deliver
from tablekit.sources.tables import parquet_path, quote, register_parquet

# Tables a data folder may hold; those present are registered for SQL.
FOLDER_TABLES = (
    "trips",
    "meta_catalogs",
    "meta_schemas",
    "meta_tables",
    "meta_columns",
    "meta_tables_later",
    "meta_columns_later",
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
)


def run_sql(spark: SparkSession, statement: str) -> DataFrame:
    """Run one Spark SQL statement unchanged; queries stay lazy, DDL and DML run at once."""
    return spark.sql(statement)


def present_tables(spark: SparkSession, source_dir: str) -> list[str]:
    """Those of ``FOLDER_TABLES`` that the folder holds."""

    def readable(name: str) -> bool:
        try:
            return bool(spark.read.parquet(parquet_path(source_dir, name)).columns)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise

    return [name for name in FOLDER_TABLES if readable(name)]


def register_folder(
    spark: SparkSession, source_dir: str, names: Iterable[str] = ("trips",)
) -> str:
    """Register tables of ``source_dir`` in the catalog; return their schema name."""
    return register_parquet(spark, source_dir, names)


def sql_command(
    spark: SparkSession,
    statement: str,
    on_record: Callable[[dict], object] = print,
) -> DataFrame:
    """Run ``statement`` and deliver every result row to ``on_record`` as a dict.

    The result is materialized once in the shared folder; the returned
    DataFrame reads those stored rows.
    """
    return deliver(run_sql(spark, statement), on_record)


FLAG_COUNTS_SQL = """
SELECT store_and_fwd_flag, count(*) AS n FROM trips GROUP BY store_and_fwd_flag
"""


def flag_counts_command(spark: SparkSession, source_dir: str) -> DataFrame:
    """A caller's statement -- trips per raw store-and-forward flag -- run as a command."""
    schema = register_folder(spark, source_dir)
    statement = (
        "SELECT store_and_fwd_flag, count(*) AS n "
        f"FROM {quote(schema)}.trips GROUP BY store_and_fwd_flag"
    )
    return sql_command(spark, statement)
