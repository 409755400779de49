"""Keep all trips as a table divided by pickup month, and merge late ones into it.

Stored files are never changed.  A merge writes the months it touches anew, in a folder of
its own, and then points the table's partitions there one by one.  Each month is therefore
either as before or complete, also after a stop halfway, and running the merge again
finishes it.  The data of all other months stays where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import workspace
from tablekit.functions.columns import calendar_month, calendar_year
from tablekit.sources.tables import quote
from tablekit.sources.trips import TRIP_COLUMNS, TRIPS_SCHEMA

YEAR, MONTH = "trip_year", "trip_month"
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # the folder of a partition without a value


def _create(spark: SparkSession, table: str) -> None:
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in TRIPS_SCHEMA.fields)
    location = workspace.fresh_folder(spark, "trip-history").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {YEAR} INT, {MONTH} INT) "
        f"USING parquet PARTITIONED BY ({YEAR}, {MONTH}) LOCATION '{location}'"
    )


def _counts(trips: DataFrame) -> dict[tuple[int | None, int | None], int]:
    """Rows per month.  There are no more months than the calendar has, so they fit anywhere."""
    return {(r[YEAR], r[MONTH]): r["count"] for r in trips.groupBy(YEAR, MONTH).count().collect()}


def _point_month(spark: SparkSession, table: str, month: tuple[int | None, int | None], folder: str) -> None:
    """Make ``table`` read the month from where ``folder`` has it."""
    parts = list(zip((YEAR, MONTH), month))
    values = ", ".join(f"{name} = {'null' if value is None else value}" for name, value in parts)
    path = "/".join([folder, *(f"{name}={_NO_MONTH if value is None else value}" for name, value in parts)])
    location = "'" + path.replace("'", "\\'") + "'"
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({values}) LOCATION {location}")
    spark.sql(f"ALTER TABLE {table} PARTITION ({values}) SET LOCATION {location}")


def merge(spark: SparkSession, trips: DataFrame, table: str) -> DataFrame:
    """Add ``trips`` to the history in ``table``, which is created if it doesn't exist.

    Returns, for each pickup month of ``trips``, how many trips the history held before
    (n_before) and how many were new to it (n_added).  Trips without a pickup time form a
    month of their own.  Repeated deliveries count once, and merging trips again adds
    nothing.  Only the months that ``trips`` touch are read and written.
    """
    _create(spark, table)
    trips = trips.select(*TRIP_COLUMNS, calendar_year("tpep_pickup_datetime").alias(YEAR), calendar_month("tpep_pickup_datetime").alias(MONTH))
    months = list(_counts(trips))
    number = F.coalesce(F.col(YEAR) * 12 + F.col(MONTH), F.lit(-1))
    touched = number.isin([-1 if year is None else year * 12 + month for year, month in months])
    stored = spark.read.table(table).filter(touched)
    before = _counts(stored)

    folder = workspace.fresh_folder(spark, "trip-months")
    merged = stored.unionByName(trips).distinct().hint("rebalance", YEAR, MONTH)
    merged.write.partitionBy(YEAR, MONTH).parquet(folder)
    after = _counts(spark.read.schema(merged.schema).parquet(folder)) if months else {}
    for month in months:
        if after[month] > before.get(month, 0):
            _point_month(spark, table, month, folder)
    spark.catalog.refreshTable(table)
    rows = [(*month, before.get(month, 0), after[month] - before.get(month, 0)) for month in months]
    return spark.createDataFrame(rows, f"{YEAR} int, {MONTH} int, n_before bigint, n_added bigint")
