"""The trip feed: its expected columns and a check that a table still has them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablekit.sources.tables import read_parquet

TRIPS = "trips"

# Columns and types of one delivered trip record.
TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("pickup_zip", T.LongType()),
        T.StructField("dropoff_zip", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

TRIP_COLUMNS = [field.name for field in TRIPS_SCHEMA.fields]


class SchemaMismatch(ValueError):
    """A table's columns or types differ from what a job expects."""


def check_schema(df: DataFrame, expected: T.StructType = TRIPS_SCHEMA) -> None:
    """Raise ``SchemaMismatch`` unless ``df`` has every expected column with its type.

    Only the schema is inspected, so no rows are read.
    """
    actual = {field.name: field.dataType for field in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


def read_trips(spark: SparkSession, source_dir: str, declared: bool = True) -> DataFrame:
    """Lazily read the trip feed from ``source_dir``.

    ``declared`` reads with the known schema instead of inferring it; a job
    that must validate the files' own schema passes ``declared=False``.
    """
    return read_parquet(spark, source_dir, TRIPS, TRIPS_SCHEMA if declared else None)
