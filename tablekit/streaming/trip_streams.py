"""Trip summaries kept current from the arriving feed: per year and vendor, per vendor, per zip.

Every row counts however late it arrives, so these aggregates keep their
groups in state without a watermark; their keys (years, vendors, zip codes)
are few and do not grow with the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.columns import calendar_year
from tablekit.streaming.arrivals import DEFAULT_FILES_PER_BATCH, read_arrivals, stream_session
from tablekit.streaming.running import current_result, run_running_aggregate

PICKUP = "tpep_pickup_datetime"


def yearly_summary_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    state_partitions: int | None = None,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Trips and mean distance per pickup year and vendor, kept current; returns the result."""
    stream = read_arrivals(stream_session(spark, state_partitions), landing, files_per_batch=files_per_batch).select(
        calendar_year(PICKUP).alias("trip_year"), "vendor_id", "trip_distance"
    )
    run_running_aggregate(
        stream,
        ["trip_year", "vendor_id"],
        [F.count(F.lit(1)).alias("total_trips"), F.avg("trip_distance").alias("avg_distance")],
        output,
        checkpoint,
    )
    return current_result(spark, output, ["trip_year", "vendor_id"])


def vendor_summary_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    state_partitions: int | None = None,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Trips and mean distance per vendor, kept current; returns the result."""
    stream = read_arrivals(stream_session(spark, state_partitions), landing, files_per_batch=files_per_batch).select("vendor_id", "trip_distance")
    run_running_aggregate(
        stream,
        ["vendor_id"],
        [F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("avg_dist")],
        output,
        checkpoint,
    )
    return current_result(spark, output, ["vendor_id"])


def zip_ranking_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    state_partitions: int | None = None,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Trips and rounded mean distance per pickup zip, kept current; returns the result.

    The stored result is unordered; readers rank it by trips, then zip.
    """
    stream = read_arrivals(stream_session(spark, state_partitions), landing, files_per_batch=files_per_batch).select("pickup_zip", "trip_distance")
    run_running_aggregate(
        stream,
        ["pickup_zip"],
        [F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("mean")],
        output,
        checkpoint,
        finish=[F.col("pickup_zip"), F.col("trips"), F.round("mean", 2).alias("avg_dist")],
    )
    return current_result(spark, output, ["pickup_zip"])
