"""Summaries of the trip feed: per year, vendor, month, zip code and zip pair.

Every report reads the whole feed, repeated deliveries included, and keeps
NULL keys as groups of their own.  Each is one scan, a partial aggregate per
input split, a shuffle of the partial rows by group key and a final
aggregate; windows and sorts run only on the aggregated rows.

The ``*_SQL`` constants state each report's result in plain SQL over the same
tables; the tests compare the reports with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.columns import (
    MICROS_PER_SECOND,
    calendar_month,
    calendar_year,
    micros_between,
    minutes_between,
    strip_white_space,
)
from tablekit.operators.summaries import (
    ranked_summary,
    share_within,
    summarize,
    top_k_per_group,
    yearly_summary,
)
from tablekit.sources.trips import read_trips

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def trips_by_year_and_vendor(trips: DataFrame) -> DataFrame:
    """Trips and mean distance per pickup year and vendor, ordered by both."""
    return yearly_summary(trips, PICKUP, "vendor_id", "trip_distance")


def trips_by_vendor(trips: DataFrame) -> DataFrame:
    """Trips and mean distance per vendor, unordered."""
    return summarize(trips, ["vendor_id"], "trip_distance", "trips", "avg_dist")


def zip_ranking(trips: DataFrame, k: int | None = None) -> DataFrame:
    """Pickup zips busiest first with the mean distance rounded to two decimals."""
    return ranked_summary(trips, "pickup_zip", "trip_distance", decimals=2, k=k)


YEARLY_ZIP_SUMMARY_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year, pickup_zip,
       count(*) AS total_trips, avg(trip_distance) AS avg_distance
FROM trips GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def yearly_zip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean distance per pickup year and pickup zip, ordered by both."""
    trips = read_trips(spark, source_dir)
    return yearly_summary(trips, PICKUP, "pickup_zip", "trip_distance")


MONTHLY_VENDOR_SUMMARY_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS trip_month, vendor_id,
       count(*) AS total_trips, avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare
FROM trips GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
"""


def monthly_vendor_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, mean distance and mean fare per pickup year, month and vendor."""
    trips = read_trips(spark, source_dir)
    keys = ["trip_year", "trip_month", "vendor_id"]
    return (
        trips.select(
            calendar_year(PICKUP).alias("trip_year"),
            calendar_month(PICKUP).alias("trip_month"),
            "vendor_id",
            "trip_distance",
            "fare_amount",
        )
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg("fare_amount").alias("avg_fare"),
        )
        .orderBy(*[F.asc_nulls_first(k) for k in keys])
    )


YEARLY_DURATION_SUMMARY_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year, count(*) AS n_rows,
       count(minutes) AS n_timed, avg(minutes) AS avg_minutes, max(minutes) AS max_minutes
FROM (SELECT tpep_pickup_datetime,
             (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0::DOUBLE
               AS minutes
      FROM trips) t
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def yearly_duration_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip duration in minutes (dropoff minus pickup) summarized per pickup year.

    Zero and negative durations are kept: they are what the meters reported.
    """
    trips = read_trips(spark, source_dir)
    return (
        trips.select(
            calendar_year(PICKUP).alias("trip_year"),
            minutes_between(PICKUP, DROPOFF).alias("minutes"),
        )
        .groupBy("trip_year")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("minutes").alias("n_timed"),
            F.avg("minutes").alias("avg_minutes"),
            F.max("minutes").alias("max_minutes"),
        )
        .orderBy(F.asc_nulls_first("trip_year"))
    )


VENDOR_FARE_PER_MILE_SQL = """
SELECT vendor_id, count(*) AS n_trips, sum(trip_distance) AS miles, sum(fare_amount) AS fare,
       sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM trips WHERE trip_distance > 0 AND fare_amount IS NOT NULL GROUP BY vendor_id
"""


def vendor_fare_per_mile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare charged per mile per vendor, over trips with a positive distance and a fare."""
    trips = read_trips(spark, source_dir)
    return (
        trips.filter((F.col("trip_distance") > 0) & F.col("fare_amount").isNotNull())
        .groupBy("vendor_id")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.sum("trip_distance").alias("miles"),
            F.sum("fare_amount").alias("fare"),
        )
        .withColumn("fare_per_mile", F.col("fare") / F.col("miles"))
    )


VENDOR_SHARE_BY_YEAR_SQL = """
SELECT trip_year, vendor_id, trips,
       CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY trip_year) AS share
FROM (SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year, vendor_id,
             count(*) AS trips
      FROM trips GROUP BY 1, 2) t
"""


def vendor_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vendor's trips per pickup year and its share of that year's trips.

    The share is computed over the aggregated (year, vendor) rows, so the
    window shuffles a few rows per year, not trips.
    """
    trips = read_trips(spark, source_dir)
    counts = (
        trips.select(calendar_year(PICKUP).alias("trip_year"), "vendor_id")
        .groupBy("trip_year", "vendor_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return share_within(counts, ["trip_year"], "trips")


YEARLY_TOP_ZIPS_SQL = """
SELECT trip_year, zip_rank, pickup_zip, trips FROM (
  SELECT trip_year, pickup_zip, trips,
         CAST(row_number() OVER (PARTITION BY trip_year
                                 ORDER BY trips DESC, pickup_zip NULLS FIRST) AS INTEGER) AS zip_rank
  FROM (SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year, pickup_zip,
               count(*) AS trips
        FROM trips GROUP BY 1, 2) c) r
WHERE zip_rank <= 10
"""


def yearly_top_zips(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Per pickup year, the ``k`` pickup zips with most trips, ranked from 1 without ties."""
    trips = read_trips(spark, source_dir)
    counts = (
        trips.select(calendar_year(PICKUP).alias("trip_year"), "pickup_zip")
        .groupBy("trip_year", "pickup_zip")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    ranked = top_k_per_group(
        counts,
        ["trip_year"],
        [F.desc("trips"), F.asc_nulls_first("pickup_zip")],
        k,
        rank_name="zip_rank",
    )
    return ranked.select("trip_year", F.col("zip_rank").cast("int"), "pickup_zip", "trips")


ZIP_PAIR_RANKING_SQL = """
SELECT pickup_zip, dropoff_zip, count(*) AS trips, round(avg(trip_distance), 2) AS avg_dist
FROM trips GROUP BY 1, 2
ORDER BY trips DESC, pickup_zip NULLS FIRST, dropoff_zip NULLS FIRST LIMIT 50
"""


def zip_pair_ranking(spark: SparkSession, source_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` busiest ordered (pickup zip, dropoff zip) pairs, mean distance rounded."""
    trips = read_trips(spark, source_dir)
    return (
        summarize(trips, ["pickup_zip", "dropoff_zip"], "trip_distance", "trips", "avg_dist", 2)
        .orderBy(F.desc("trips"), F.asc_nulls_first("pickup_zip"), F.asc_nulls_first("dropoff_zip"))
        .limit(k)
    )


LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year, count(*) AS n_rows,
       count(*) FILTER (WHERE lag_us > 86400000000) AS n_late,
       CAST(trunc(max(lag_us) / 1000000.0::DOUBLE) AS BIGINT) AS max_lag_seconds
FROM (SELECT tpep_pickup_datetime,
             epoch_us(ingested_at) - epoch_us(coalesce(tpep_dropoff_datetime, tpep_pickup_datetime))
               AS lag_us
      FROM trips) t
GROUP BY 1
"""


def late_arrival_report(
    spark: SparkSession, source_dir: str, lateness_seconds: int = 86_400
) -> DataFrame:
    """How late records reach the platform, per pickup year.

    A record's lag is its arrival time minus its dropoff time (its pickup time
    when the dropoff is missing); ``n_late`` counts lags above ``lateness_seconds``.
    """
    trips = read_trips(spark, source_dir)
    lag = micros_between(F.coalesce(F.col(DROPOFF), F.col(PICKUP)), F.col("ingested_at"))
    lateness_micros = lateness_seconds * MICROS_PER_SECOND
    return (
        trips.select(calendar_year(PICKUP).alias("trip_year"), lag.alias("lag_us"))
        .groupBy("trip_year")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("lag_us") > F.lit(lateness_micros), True)).alias("n_late"),
            F.max("lag_us").alias("max_lag_us"),
        )
        .select(
            "trip_year",
            "n_rows",
            "n_late",
            F.expr(f"max_lag_us div {MICROS_PER_SECOND}").cast("bigint").alias("max_lag_seconds"),
        )
    )



VENDOR_DAILY_ACTIVITY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, vendor_id, count(*) AS trips,
       sum(trip_distance) AS miles, sum(fare_amount) AS fares
FROM trips GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def vendor_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, miles and fares per pickup day and vendor, for operations dashboards.

    Every row counts, repeated deliveries included; sums skip NULLs.
    """
    trips = read_trips(spark, source_dir)
    return (
        trips.select(F.to_date(PICKUP).alias("pickup_date"), "vendor_id", "trip_distance", "fare_amount")
        .groupBy("pickup_date", "vendor_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("trip_distance").alias("miles"),
            F.sum("fare_amount").alias("fares"),
        )
        .orderBy(F.asc_nulls_first("pickup_date"), F.asc_nulls_first("vendor_id"))
    )


VENDOR_HOURLY_PROFILE_SQL = """
SELECT vendor_id, hour(tpep_pickup_datetime) AS pickup_hour, count(*) AS trips,
       avg(fare_amount) AS avg_fare
FROM trips GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def vendor_hourly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean fare per vendor and hour of day over the whole feed, for shift planning.

    ``pickup_hour`` is 0-23 on the pickup wall clock (NULL without a pickup
    time).  Every row counts, repeated deliveries included; the mean skips
    NULL fares.
    """
    trips = read_trips(spark, source_dir)
    return (
        trips.select("vendor_id", F.hour(PICKUP).alias("pickup_hour"), "fare_amount")
        .groupBy("vendor_id", "pickup_hour")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare"))
        .orderBy(F.asc_nulls_first("vendor_id"), F.asc_nulls_first("pickup_hour"))
    )


HELD_RECORD_LATENESS_SQL = """
SELECT vendor_id, upper(trim(store_and_fwd_flag)) = 'Y' AS held, count(*) AS n_rows,
       avg(lag_us) / 3600000000.0::DOUBLE AS avg_lag_hours,
       max(lag_us) / 3600000000.0::DOUBLE AS max_lag_hours
FROM (SELECT vendor_id, store_and_fwd_flag,
             epoch_us(ingested_at) - epoch_us(coalesce(tpep_dropoff_datetime, tpep_pickup_datetime))
               AS lag_us
      FROM trips) t
GROUP BY 1, 2
"""


def held_record_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late held (store-and-forward) records arrive compared with live ones, per vendor.

    ``held`` is the flag trimmed and upper-cased equal to Y (NULL when the flag
    is missing).  A record's lag is its arrival minus its dropoff time, or
    pickup time when the dropoff is missing; the hours are means and maxima of
    those lags.  This is the figure to size a stream's watermark delay with.
    """
    trips = read_trips(spark, source_dir)
    lag = micros_between(F.coalesce(F.col(DROPOFF), F.col(PICKUP)), F.col("ingested_at"))
    hours = F.lit(3_600_000_000.0)
    return (
        trips.select(
            "vendor_id",
            (F.upper(strip_white_space("store_and_fwd_flag")) == F.lit("Y")).alias("held"),
            lag.alias("lag_us"),
        )
        .groupBy("vendor_id", "held")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            (F.avg("lag_us") / hours).alias("avg_lag_hours"),
            (F.max("lag_us") / hours).alias("max_lag_hours"),
        )
    )


YEARLY_ZIP_FLOWS_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year, pickup_zip, dropoff_zip,
       count(*) AS trips, avg(trip_distance) AS avg_distance
FROM trips GROUP BY 1, 2, 3
"""


def yearly_zip_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean distance per pickup year and ordered (pickup, dropoff) zip pair.

    Every pair that occurs is returned, NULL zips included as values; pairs
    that never occur are not invented.
    """
    trips = read_trips(spark, source_dir).withColumn("trip_year", calendar_year(PICKUP))
    return summarize(
        trips, ["trip_year", "pickup_zip", "dropoff_zip"], "trip_distance", "trips", "avg_distance"
    )


TRIP_TOTALS_BY_LEVEL_SQL = """
WITH t AS (SELECT DISTINCT trip_id, CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year,
                  CAST(month(tpep_pickup_datetime) AS INTEGER) AS trip_month, vendor_id, fare_amount FROM trips)
SELECT 0 AS level, NULL::INTEGER AS trip_year, NULL::INTEGER AS trip_month, NULL::BIGINT AS vendor_id,
       count(*) AS trips, sum(fare_amount) AS fares FROM t
UNION ALL SELECT 1, trip_year, NULL, NULL, count(*), sum(fare_amount) FROM t GROUP BY trip_year
UNION ALL SELECT 2, trip_year, trip_month, NULL, count(*), sum(fare_amount) FROM t GROUP BY trip_year, trip_month
UNION ALL SELECT 3, trip_year, trip_month, vendor_id, count(*), sum(fare_amount) FROM t GROUP BY trip_year, trip_month, vendor_id
"""


def trip_totals_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and fares in total, per pickup year, per month, and per month and vendor.

    The finest groups are summed first, and the subtotals are made of those few rows.
    ``level`` counts the columns that a row is grouped by, which tells the subtotal over all
    vendors from the trips without one.
    """
    keys = ["trip_year", "trip_month", "vendor_id"]
    year, month = calendar_year(PICKUP).alias("trip_year"), calendar_month(PICKUP).alias("trip_month")
    trips = read_trips(spark, source_dir).select("trip_id", year, month, "vendor_id", "fare_amount").distinct()
    finest = trips.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fares"))
    level = F.lit(len(keys)) - F.bit_count(F.grouping_id())
    totals = finest.rollup(*keys).agg(level.cast("int").alias("level"), F.sum("trips").alias("trips"), F.sum("fares").alias("fares"))
    return totals.select("level", *keys, "trips", "fares")
