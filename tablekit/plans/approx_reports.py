"""Estimates over the whole trip feed in one bounded-memory pass.

Distinct counts use HLL sketches, the zip ranking a frequent-items sketch and
the distance percentiles a quantile summary; each keeps fixed-size state per
group and input split, merged in two steps.  Repeated
deliveries cannot inflate a distinct count, since a sketch sees a value once
however often it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.columns import calendar_year
from tablekit.operators.sketches import (
    approx_distinct,
    approx_quantiles,
    distinct_sketch,
    heavy_hitters,
    in_two_steps,
    quantile_sketch,
)
from tablekit.sources.trips import read_trips

PICKUP = "tpep_pickup_datetime"


def approx_distinct_zips_by_vendor(
    spark: SparkSession, source_dir: str, relative_error: float = 0.05
) -> DataFrame:
    """Estimated number of distinct pickup zips per vendor (NULL vendor is a group)."""
    trips = read_trips(spark, source_dir)
    return in_two_steps(
        trips.select("vendor_id", "pickup_zip"),
        ["vendor_id"],
        [distinct_sketch("pickup_zip", relative_error).alias("zips")],
        [approx_distinct("zips").cast("bigint").alias("n_pickup_zips")],
    )


def approx_unique_trips_by_year(
    spark: SparkSession, source_dir: str, relative_error: float = 0.02
) -> DataFrame:
    """Rows per pickup year and the estimated number of distinct trips among them."""
    trips = read_trips(spark, source_dir)
    counted = in_two_steps(
        trips.select(calendar_year(PICKUP).alias("trip_year"), "trip_id"),
        ["trip_year"],
        [F.count(F.lit(1)).alias("n"), distinct_sketch("trip_id", relative_error).alias("trips")],
        [F.sum("n").alias("n_rows"), approx_distinct("trips").cast("bigint").alias("estimate")],
    )
    return counted.select(
        "trip_year", "n_rows", F.least("estimate", "n_rows").alias("n_trips")
    )


def approx_zip_ranking(
    spark: SparkSession, source_dir: str, k: int = 20, max_items_tracked: int = 65_536
) -> DataFrame:
    """The ``k`` busiest pickup zips with approximate trip counts, busiest first."""
    trips = read_trips(spark, source_dir).filter(F.col("pickup_zip").isNotNull())
    return heavy_hitters(trips, "pickup_zip", k, max_items_tracked).select(
        "pickup_zip", F.col("count").cast("bigint").alias("trips")
    )


def distance_quantiles_by_year(
    spark: SparkSession, source_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trip distance per pickup year."""
    trips = read_trips(spark, source_dir)
    summary = in_two_steps(
        trips.select(calendar_year(PICKUP).alias("trip_year"), "trip_distance"),
        ["trip_year"],
        [F.count("trip_distance").alias("n"), quantile_sketch("trip_distance", rank_error).alias("distances")],
        [F.sum("n").alias("n_values"), F.kll_merge_agg_double("distances").alias("distances")],
    )
    quantiles = F.when(F.col("n_values") > 0, approx_quantiles("distances", [0.5, 0.9, 0.99]))
    return summary.withColumn("q", quantiles).select(
        "trip_year",
        "n_values",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
