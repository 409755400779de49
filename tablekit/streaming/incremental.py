"""A stored yearly summary refreshed day by day from new arrivals, not rebuilt from history.

The store holds versions of the summary and a progress log.  Each run reads
only the arrivals of days after the last processed day (a filter on
``ingested_at`` that reaches the Parquet scan) and sums them per arrival day,
trip_year and vendor_id.  Added up over the days, on top of the last totals,
they give each group's totals after every day on which it changed.  One job
does that for any number of days, and the summary after each of them can be
read.  The totals are written as a new version; then one progress record is
appended that names the version and its last day.  A run that stops
before its progress record is written leaves the previous version current,
so the next run redoes the same days; a day already processed is skipped.
Files are only ever added: old versions stay until an operator prunes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit import workspace
from tablekit.functions.columns import calendar_year
from tablekit.sources.trips import read_trips

PICKUP = "tpep_pickup_datetime"
KEYS = ["trip_year", "vendor_id"]
TOTALS = ["total_trips", "sum_distance", "n_distance"]

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("last_day", T.DateType()),
        T.StructField("summary", T.StringType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("trip_year", T.IntegerType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("sum_distance", T.DoubleType()),
        T.StructField("n_distance", T.LongType()),
    ]
)


# The stored summary once every day has been processed, in SQL over the trips table.
INCREMENTAL_YEARLY_REFRESH_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year, vendor_id,
       count(*) AS total_trips, sum(trip_distance) AS sum_distance,
       count(trip_distance) AS n_distance, avg(trip_distance) AS avg_distance
FROM trips GROUP BY 1, 2
"""


@dataclass(frozen=True)
class Progress:
    version: int
    last_day: dt.date | None
    summary: str | None


def read_progress(spark: SparkSession, store: str, day: dt.date | None = None) -> Progress:
    """The latest committed progress record of the store, or an empty one.

    Given a ``day``, the record of the run that processed it, if any has.
    """
    log = spark.read.schema(PROGRESS_SCHEMA).json(f"{store}/progress")
    order = [F.desc("version")]
    if day is not None:
        order = [F.desc(F.col("last_day") >= F.lit(day)), F.when(F.col("last_day") >= F.lit(day), F.col("version")), *order]
    latest = log.orderBy(*order).limit(1).collect()
    if not latest:
        return Progress(0, None, None)
    row = latest[0]
    return Progress(row["version"], row["last_day"], row["summary"])


def _ensure_store(spark: SparkSession, store: str) -> None:
    spark.createDataFrame([], PROGRESS_SCHEMA).write.mode("append").json(f"{store}/progress")


def day_partials(arrivals: DataFrame) -> DataFrame:
    """Sums per arrival day, trip_year and vendor_id of a set of arrivals."""
    day = F.to_date("ingested_at").alias("day")
    return (
        arrivals.select(day, calendar_year(PICKUP).alias("trip_year"), "vendor_id", "trip_distance")
        .groupBy("day", *KEYS)
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.sum("trip_distance").alias("sum_distance"),
            F.count("trip_distance").alias("n_distance"),
        )
    )


def running_totals(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Each group's totals after every day in ``changes``, on top of the ``stored`` ones.

    A group has one row per day, so its running total is over few rows.  NULL keys are groups.
    """
    so_far = Window.partitionBy(*KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return stored.unionByName(changes).select("day", *KEYS, *[F.sum(c).over(so_far).alias(c) for c in TOTALS])


def totals_after(spark: SparkSession, progress: Progress, day: dt.date | None) -> DataFrame:
    """The last totals of each group, up to ``day``, in the version that ``progress`` names."""
    if progress.summary is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA).drop("day")
    rows = spark.read.schema(SUMMARY_SCHEMA).parquet(progress.summary)
    if day is not None:
        rows = rows.filter(F.col("day") <= F.lit(day))
    latest = rows.groupBy(*KEYS).agg(F.max_by(F.struct(*TOTALS), "day").alias("latest"))
    return latest.select(*KEYS, "latest.*")


def with_average(summary: DataFrame) -> DataFrame:
    return summary.withColumn(
        "avg_distance",
        F.when(F.col("n_distance") > 0, F.col("sum_distance") / F.col("n_distance")),
    )


def refresh(
    spark: SparkSession, trips: DataFrame, store: str, through: dt.date | None = None
) -> Progress:
    """Fold every whole day of arrivals after the last processed one, up to ``through``.

    ``through`` defaults to the day before the newest arrival, as that day may still
    get more.  A day given as ``through`` must be over.  Returns the new progress; when there is nothing new, the store is left as it is.
    """
    _ensure_store(spark, store)
    progress = read_progress(spark, store)
    arrival_day = F.to_date("ingested_at")
    if through is None:
        newest = trips.agg(F.max(arrival_day)).first()[0]
        if newest is None:
            return progress
        through = newest - dt.timedelta(days=1)
    if progress.last_day is not None and through <= progress.last_day:
        return progress
    new = trips.filter(F.col("ingested_at") < F.lit(through + dt.timedelta(days=1)).cast("timestamp_ntz"))
    if progress.last_day is not None:
        new = new.filter(
            F.col("ingested_at") >= F.lit(progress.last_day + dt.timedelta(days=1)).cast("timestamp_ntz")
        )
    stored = totals_after(spark, progress, None).withColumn("day", F.lit(progress.last_day).cast("date"))
    version = progress.version + 1
    target = f"{store}/summary/v{version:08d}-{uuid.uuid4().hex[:8]}"
    running_totals(stored, day_partials(new)).write.mode("errorifexists").parquet(target)
    progress = Progress(version, through, target)
    commit_progress(spark, store, progress)
    return progress


def commit_progress(spark: SparkSession, store: str, progress: Progress) -> None:
    """Append one progress record; the version it names becomes current."""
    spark.createDataFrame(
        [(progress.version, progress.last_day, progress.summary)], PROGRESS_SCHEMA
    ).write.mode("append").json(f"{store}/progress")


def stored_summary(spark: SparkSession, store: str, day: dt.date | None = None) -> DataFrame:
    """The yearly summary of the store, with the mean distance: the current one, or that after ``day``."""
    _ensure_store(spark, store)
    return with_average(totals_after(spark, read_progress(spark, store, day), day))


def arrival_days(trips: DataFrame) -> DataFrame:
    """The distinct calendar days of ``ingested_at``, ascending."""
    return trips.select(F.to_date("ingested_at").alias("day")).distinct().orderBy("day")


def incremental_yearly_refresh(
    spark: SparkSession, source_dir: str, store: str | None = None
) -> DataFrame:
    """Bring the store up to the newest arrival day, which must be over; return its summary.

    A store that is behind by any number of days catches up in one job.  A run
    repeated for processed days changes nothing.
    """
    store = store or workspace.fresh_folder(spark, "yearly-refresh")
    trips = read_trips(spark, source_dir)
    newest = trips.agg(F.to_date(F.max("ingested_at"))).first()[0]
    if newest is not None:
        refresh(spark, trips, store, newest)
    return stored_summary(spark, store)
