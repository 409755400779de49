"""Single-step operations on the trip feed: read by name, project, count, group, sort, limit.

These are the building blocks the reports combine, each runnable on its own
over a data folder.  Each ``*_SQL`` constant states the same result in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.columns import calendar_year
from tablekit.operators.summaries import count_rows, summarize
from tablekit.plans.sql_commands import register_folder, run_sql
from tablekit.plans.trip_jobs import deliver
from tablekit.plans.trip_reports import PICKUP, trips_by_vendor, trips_by_year_and_vendor, zip_ranking
from tablekit.sources.tables import quote, read_table, results_schema, write_table
from tablekit.sources.trips import read_trips


def _trips_name(spark: SparkSession, source_dir: str) -> str:
    return f"{quote(register_folder(spark, source_dir))}.trips"


TABLE_SCAN_SQL = "SELECT * FROM trips"


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trip table read lazily by its catalog name."""
    return read_table(spark, _trips_name(spark, source_dir))


SQL_QUERY_SQL = """
SELECT vendor_id, count(*) AS trips, avg(trip_distance) AS avg_dist FROM trips GROUP BY vendor_id
"""


def sql_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """A SQL statement over the registered trip table, run unchanged."""
    return run_sql(
        spark,
        "SELECT vendor_id, COUNT(*) AS trips, AVG(trip_distance) AS avg_dist "
        f"FROM {_trips_name(spark, source_dir)} GROUP BY vendor_id",
    )


COLLECT_RECORDS_SQL = "SELECT vendor_id, count(*) AS n FROM trips GROUP BY vendor_id"


def collect_records(spark: SparkSession, source_dir: str, on_record=print) -> DataFrame:
    """Trips per vendor, each result row handed to ``on_record`` as a name-keyed dict."""
    counts = read_trips(spark, source_dir).groupBy("vendor_id").agg(F.count(F.lit(1)).alias("n"))
    return deliver(counts, on_record)


TABLE_SINK_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year, count(*) AS n FROM trips GROUP BY 1
"""


def table_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per pickup year stored as a table, then read back from it."""
    name = f"{quote(results_schema(spark))}.trips_per_year"
    counts = read_trips(spark, source_dir).groupBy(calendar_year(PICKUP).alias("trip_year")).agg(
        F.count(F.lit(1)).alias("n")
    )
    write_table(counts, name, mode="overwrite")
    return read_table(spark, name)


DERIVE_COLUMN_SQL = """
SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year FROM trips
"""


def derive_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip with its pickup year added as a column."""
    return read_trips(spark, source_dir).withColumn("trip_year", calendar_year(PICKUP))


PROJECT_ALIAS_SQL = "SELECT trip_id AS id, trip_distance AS distance_miles FROM trips"


def project_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two trip columns chosen and renamed; only they are read from the files."""
    return read_trips(spark, source_dir).select(
        F.col("trip_id").alias("id"), F.col("trip_distance").alias("distance_miles")
    )


ROW_COUNT_SQL = "SELECT count(*) AS n FROM trips"


def row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of trip rows, repeated deliveries included."""
    return count_rows(read_trips(spark, source_dir))


GROUP_COUNT_SQL = "SELECT vendor_id, count(*) AS n FROM trips GROUP BY vendor_id"


def group_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per vendor; the NULL vendor is one group."""
    return read_trips(spark, source_dir).groupBy("vendor_id").agg(F.count(F.lit(1)).alias("n"))


GROUP_AVG_SQL = "SELECT vendor_id, avg(trip_distance) AS mean FROM trips GROUP BY vendor_id"


def group_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean distance per vendor over non-NULL distances."""
    return read_trips(spark, source_dir).groupBy("vendor_id").agg(F.avg("trip_distance").alias("mean"))


GROUP_MULTI_KEY_SQL = """
SELECT vendor_id, store_and_fwd_flag, count(*) AS n, avg(trip_distance) AS mean
FROM trips GROUP BY 1, 2
"""


def group_multi_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and mean distance per vendor and raw flag, in one aggregation."""
    return summarize(read_trips(spark, source_dir), ["vendor_id", "store_and_fwd_flag"], "trip_distance", "n", "mean")


SORT_ASCENDING_SQL = """
SELECT tpep_pickup_datetime, trip_id FROM trips ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def sort_ascending(spark: SparkSession, source_dir: str) -> DataFrame:
    """All trips' pickup time and id, sorted ascending on both, NULLs first."""
    return read_trips(spark, source_dir).select(PICKUP, "trip_id").orderBy(
        F.asc_nulls_first(PICKUP), F.asc_nulls_first("trip_id")
    )


SORT_DESCENDING_SQL = """
SELECT vendor_id, count(*) AS n FROM trips GROUP BY 1 ORDER BY n DESC, vendor_id NULLS FIRST
"""


def sort_descending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendors by number of trips, most first, ties by vendor."""
    counts = read_trips(spark, source_dir).groupBy("vendor_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc_nulls_first("vendor_id"))


def limit_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """A preview of ``n`` trips; which rows is not defined."""
    return read_trips(spark, source_dir).limit(n)


TOP_K_SQL = """
SELECT pickup_zip, count(*) AS n FROM trips GROUP BY 1 ORDER BY n DESC, pickup_zip NULLS FIRST LIMIT 20
"""


def top_k(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest pickup zips, planned as a top-k rather than a full sort."""
    counts = read_trips(spark, source_dir).groupBy("pickup_zip").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc_nulls_first("pickup_zip")).limit(k)


DATE_YEAR_SQL = """
SELECT trip_id, CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year FROM trips
"""


def date_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trip's pickup calendar year; NULL pickups give NULL."""
    return read_trips(spark, source_dir).select("trip_id", calendar_year(PICKUP).alias("trip_year"))


MATH_ROUND_SQL = """
SELECT vendor_id, round(avg(trip_distance), 2) AS mean FROM trips GROUP BY 1
"""


def math_round(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean distance per vendor rounded to two decimals, halves away from zero."""
    return read_trips(spark, source_dir).groupBy("vendor_id").agg(
        F.round(F.avg("trip_distance"), 2).alias("mean")
    )


QUERY_TIMESTAMP_SQL = """
SELECT count(ts) AS stamped, count(DISTINCT ts) AS instants
FROM (SELECT current_timestamp AS ts FROM trips) t
"""


def query_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip stamped with the query's start time: one instant across all rows.

    Rows are counted per instant first, then the counts summed and the
    instants counted, so no row is copied for the distinct count.
    """
    stamped = read_trips(spark, source_dir).select(F.current_timestamp().alias("ts"))
    per_instant = stamped.groupBy("ts").agg(F.count("ts").alias("n"))
    return per_instant.agg(
        F.coalesce(F.sum("n"), F.lit(0).cast("bigint")).alias("stamped"),
        F.count("ts").alias("instants"),
    )


YEARLY_SUMMARY_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year, vendor_id,
       count(*) AS total_trips, avg(trip_distance) AS avg_distance
FROM trips GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def yearly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean distance per pickup year and vendor, ordered by both."""
    return trips_by_year_and_vendor(read_trips(spark, source_dir))


GROUP_SUMMARY_SQL = """
SELECT vendor_id, count(*) AS trips, avg(trip_distance) AS avg_dist FROM trips GROUP BY vendor_id
"""


def group_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean distance per vendor."""
    return trips_by_vendor(read_trips(spark, source_dir))


RANKED_SUMMARY_SQL = """
SELECT pickup_zip, count(*) AS trips, round(avg(trip_distance), 2) AS avg_dist
FROM trips GROUP BY pickup_zip ORDER BY trips DESC, pickup_zip NULLS FIRST
"""


def ranked_summary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup zips busiest first with the rounded mean distance."""
    return zip_ranking(read_trips(spark, source_dir))

