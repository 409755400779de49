"""Questions about the order and spread of trips: gaps, overlaps, waits and unusual fares.

Each would need all trips of a vendor or zip in time order.  As one vendor can hold half
of the feed, time is cut into stretches first, so that a sort never spans more than one
stretch of one vendor or zip; what crosses a border is carried over by a small summary,
or entered on both sides.

The ``*_SQL`` constants state each result in plain SQL over the same table; the tests
compare the reports with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit import workspace
from tablekit.functions.columns import MICROS_PER_SECOND, epoch_ntz, micros_between
from tablekit.sources.trips import read_trips

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def _stretch(at: str, length: dt.timedelta) -> Column:
    """Number of the stretch of time, each ``length`` long, that holds ``at``."""
    micros = length // dt.timedelta(microseconds=1)
    if micros <= 0:
        raise ValueError(f"a stretch of time must be longer than 0: {length}")
    return F.floor(micros_between(epoch_ntz(), at) / F.lit(micros))


ARRIVAL_GAPS_SQL = """
SELECT vendor_id, gap_start, gap_end, date_sub('second', gap_start, gap_end) AS gap_seconds
FROM (SELECT vendor_id, ingested_at AS gap_start,
             lead(ingested_at) OVER (PARTITION BY vendor_id ORDER BY ingested_at) AS gap_end
      FROM trips WHERE ingested_at IS NOT NULL) t
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 86400000000
"""


def arrival_gaps(
    spark: SparkSession, source_dir: str, min_gap: dt.timedelta = dt.timedelta(days=1)
) -> DataFrame:
    """Times of more than ``min_gap`` in which no record of a vendor arrived.

    Two arrivals in one stretch of length ``min_gap`` can't be that far apart, so the
    first and last arrival of each stretch are enough.
    """
    arrivals = read_trips(spark, source_dir).filter("ingested_at IS NOT NULL")
    ends = arrivals.groupBy("vendor_id", _stretch("ingested_at", min_gap).alias("stretch")).agg(
        F.min("ingested_at").alias("first"), F.max("ingested_at").alias("gap_start")
    )
    following = F.lead("first").over(Window.partitionBy("vendor_id").orderBy("stretch"))
    gap = micros_between("gap_start", "gap_end")
    return (
        ends.withColumn("gap_end", following)
        .filter(gap > min_gap // dt.timedelta(microseconds=1))
        .select(
            "vendor_id",
            "gap_start",
            "gap_end",
            F.floor(gap / F.lit(MICROS_PER_SECOND)).alias("gap_seconds"),
        )
    )


TRIPS_LOST_IN_GAPS_SQL = """
WITH gaps AS (SELECT * FROM (
       SELECT vendor_id, ingested_at AS gap_start,
              lead(ingested_at) OVER (PARTITION BY vendor_id ORDER BY ingested_at) AS gap_end
       FROM trips) t WHERE epoch_us(gap_end) - epoch_us(gap_start) > 86400000000)
SELECT DISTINCT t.trip_id, t.vendor_id, t.tpep_pickup_datetime, t.ingested_at, gap_start, gap_end
FROM trips t JOIN gaps g ON t.vendor_id IS NOT DISTINCT FROM g.vendor_id
  AND tpep_pickup_datetime > gap_start AND tpep_pickup_datetime < gap_end AND ingested_at >= gap_end
"""


def trips_lost_in_gaps(
    spark: SparkSession, source_dir: str, min_gap: dt.timedelta = dt.timedelta(days=1)
) -> DataFrame:
    """Trips picked up while no record of their vendor arrived, and delivered afterwards.

    A gap is entered in every stretch of length ``min_gap`` that it touches, so a pickup is
    compared only with the gaps of its own stretch, two at most.
    """
    gaps = arrival_gaps(spark, source_dir, min_gap).select(
        F.col("vendor_id").alias("gap_vendor"),
        "gap_start",
        "gap_end",
        F.explode(F.sequence(_stretch("gap_start", min_gap), _stretch("gap_end", min_gap))).alias("gap_stretch"),
    )
    trips = read_trips(spark, source_dir).filter(F.col("ingested_at") > F.col(PICKUP))
    inside = (F.col(PICKUP) > F.col("gap_start")) & (F.col(PICKUP) < F.col("gap_end"))
    same = F.col("vendor_id").eqNullSafe(F.col("gap_vendor")) & (_stretch(PICKUP, min_gap) == F.col("gap_stretch"))
    return (
        trips.join(gaps, same & inside & (F.col("ingested_at") >= F.col("gap_end")))
        .select("trip_id", "vendor_id", PICKUP, "ingested_at", "gap_start", "gap_end")
        .distinct()
    )


PEAK_TRIPS_UNDER_WAY_SQL = """
WITH t AS (SELECT DISTINCT trip_id, vendor_id, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d
           FROM trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
     moments AS (SELECT vendor_id, unnest(generate_series(date_trunc('day', p),
                        d - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS m FROM t
                 UNION SELECT vendor_id, p FROM t),
     counts AS (SELECT m.vendor_id, m.m, count(*) AS n
                FROM moments m JOIN t ON t.vendor_id IS NOT DISTINCT FROM m.vendor_id
                  AND t.p <= m.m AND t.d > m.m GROUP BY 1, 2)
SELECT vendor_id, CAST(m AS DATE) AS day, n AS peak_trips, m AS peak_at FROM counts
QUALIFY row_number() OVER (PARTITION BY vendor_id, CAST(m AS DATE) ORDER BY n DESC, m) = 1
"""


def peak_trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most trips that each vendor had under way at one moment, per calendar day.

    A pickup adds one and a dropoff takes one away.  How many are under way when a day
    begins comes from the days' totals, so each day is counted through on its own.  Changes
    at the same moment count together, so no task has to hold all moments to add them up.
    """
    # With a number, partitions stay as they are: else Spark merges them until a task holds many times as much.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    trips = (
        read_trips(spark, source_dir)
        .filter(F.col(DROPOFF) > F.col(PICKUP))
        .select("trip_id", "vendor_id", PICKUP, DROPOFF)
        .repartition(parts, "trip_id", "vendor_id", PICKUP, DROPOFF)
        .distinct()
    )
    turns = F.array(
        F.struct(F.col(PICKUP).alias("at"), F.lit(1).cast("long").alias("change")),
        F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).cast("long").alias("change")),
    )
    changes = trips.select("vendor_id", F.explode(turns).alias("turn")).select(
        "vendor_id", F.to_date("turn.at").alias("day"), "turn.at", "turn.change"
    )

    by_day = Window.partitionBy("vendor_id").orderBy("day")
    days = (
        changes.groupBy("vendor_id", "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("after", F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next_day", F.lead("day").over(by_day))
    )
    # Days without pickups and dropoffs count too while trips are under way.
    last = F.when(F.col("after") > 0, F.date_sub("next_day", 1)).otherwise(F.col("day"))
    begins = days.select(
        "vendor_id", F.explode(F.sequence("day", last)).alias("begun"), "day", "change", "after"
    ).select(
        "vendor_id",
        F.col("begun").alias("day"),
        F.col("begun").cast("timestamp_ntz").alias("at"),
        F.when(F.col("begun") == F.col("day"), F.col("after") - F.col("change"))
        .otherwise(F.col("after"))
        .alias("change"),
    )

    # By range, so that a moment's total has all changes of that moment.
    up_to = Window.partitionBy("vendor_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    under_way = F.sum("change").over(up_to)
    return (
        changes.union(begins)
        .repartition(parts, "vendor_id", "day")
        .withColumn("n", under_way)
        .groupBy("vendor_id", "day")
        .agg(F.min(F.struct((-F.col("n")).alias("less"), "at")).alias("peak"))
        .filter("peak.less < 0")
        .select("vendor_id", "day", (-F.col("peak.less")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))
    )


NEXT_PICKUP_WAIT_SQL = """
WITH t AS (SELECT DISTINCT trip_id, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d,
                  pickup_zip, dropoff_zip FROM trips),
     pickups AS (SELECT DISTINCT pickup_zip AS zip, p FROM t WHERE p IS NOT NULL AND pickup_zip IS NOT NULL),
     waits AS (SELECT t.dropoff_zip AS zip, epoch_us(n.p) - epoch_us(t.d) AS wait
               FROM (SELECT * FROM t WHERE dropoff_zip IS NOT NULL AND d > p) t
               ASOF LEFT JOIN pickups n ON t.dropoff_zip = n.zip AND t.d <= n.p)
SELECT zip, count(*) AS n_dropoffs, count(*) FILTER (wait <= 86400000000) AS n_followed,
       avg(wait) FILTER (wait <= 86400000000) / 1000000 AS mean_wait_seconds
FROM waits GROUP BY zip
"""


def next_pickup_wait(
    spark: SparkSession, source_dir: str, max_wait: dt.timedelta = dt.timedelta(days=1)
) -> DataFrame:
    """Per zip, the mean time from a dropoff to the next pickup there, up to ``max_wait``.

    Trips are put in order within stretches of twice ``max_wait``.  A pickup in the first
    half of one can also be the next after a dropoff of the stretch before, so it is
    entered in both.
    """
    trips = read_trips(spark, source_dir).select("trip_id", PICKUP, DROPOFF, "pickup_zip", "dropoff_zip").distinct()

    def turn(zip_code: Column, half: Column, at: str, picked: bool) -> Column:
        return F.struct(zip_code.alias("zip"), F.floor(half / 2).alias("stretch"), F.col(at).alias("at"), F.lit(picked).alias("picked"))

    picked_up, dropped = _stretch(PICKUP, max_wait), _stretch(DROPOFF, max_wait)
    turns = F.array(
        turn(F.col("pickup_zip"), picked_up, PICKUP, True),
        turn(F.when(picked_up % 2 == 0, F.col("pickup_zip")), picked_up - 1, PICKUP, True),
        turn(F.when(F.col(DROPOFF) > F.col(PICKUP), F.col("dropoff_zip")), dropped, DROPOFF, False),
    )
    moments = trips.select(F.explode(turns).alias("turn")).select("turn.*").filter("zip IS NOT NULL AND at IS NOT NULL")

    # Latest first, so that the pickups at or after a moment are those before its row.
    onwards = Window.partitionBy("zip", "stretch").orderBy(F.desc("at"))
    wait = micros_between("at", F.min(F.when(F.col("picked"), F.col("at"))).over(onwards))
    followed = F.when(F.col("wait") <= max_wait // dt.timedelta(microseconds=1), F.col("wait"))
    return (
        moments.withColumn("wait", wait)
        .filter("NOT picked")
        .groupBy("zip")
        .agg(
            F.count(F.lit(1)).alias("n_dropoffs"),
            F.count(followed).alias("n_followed"),
            (F.avg(followed) / F.lit(MICROS_PER_SECOND)).alias("mean_wait_seconds"),
        )
    )


FARE_OUTLIERS_SQL = """
WITH t AS (SELECT DISTINCT trip_id, pickup_zip, dropoff_zip, fare_amount FROM trips
           WHERE fare_amount > 0 AND isfinite(fare_amount)
             AND pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL),
     usual AS (SELECT pickup_zip, dropoff_zip, median(fare_amount) AS usual_fare
               FROM t GROUP BY ALL HAVING count(*) >= 10),
     spread AS (SELECT pickup_zip, dropoff_zip, usual_fare, median(abs(fare_amount - usual_fare)) AS usual_deviation
                FROM t JOIN usual USING (pickup_zip, dropoff_zip) GROUP BY ALL)
SELECT trip_id, pickup_zip, dropoff_zip, fare_amount, usual_fare, usual_deviation
FROM t JOIN spread USING (pickup_zip, dropoff_zip)
WHERE abs(fare_amount - usual_fare) > 5 * usual_deviation
"""


def fare_outliers(spark: SparkSession, source_dir: str, min_trips: int = 10, factor: float = 5.0) -> DataFrame:
    """Trips whose fare is far from the median of their route, measured by its median deviation.

    Both medians are taken over the distinct fares of a route and how often each occurs,
    so a busy route costs no more than its number of different fares.
    """
    route = ["pickup_zip", "dropoff_zip"]
    trips = (
        read_trips(spark, source_dir)
        .filter((F.col("fare_amount") > 0) & (F.col("fare_amount") < float("inf")))
        .dropna(subset=route)
        .select("trip_id", *route, "fare_amount")
        .distinct()
    )
    fares = trips.groupBy(*route, "fare_amount").agg(F.count(F.lit(1)).alias("n"))
    usual = (
        fares.groupBy(*route)
        .agg(F.percentile("fare_amount", 0.5, F.col("n")).alias("usual_fare"), F.sum("n").alias("trips"))
        .filter(F.col("trips") >= min_trips)
        .drop("trips")
    )
    deviation = F.abs(F.col("fare_amount") - F.col("usual_fare"))
    spread = fares.join(usual, route).groupBy(*route, "usual_fare").agg(
        F.percentile(deviation, 0.5, F.col("n")).alias("usual_deviation")
    )
    return (
        trips.join(spread, route)
        .filter(deviation > factor * F.col("usual_deviation"))
        .select("trip_id", *route, "fare_amount", "usual_fare", "usual_deviation")
    )


FARE_PERCENTILES_SQL = """
SELECT trip_id, fare_amount, rank() OVER (ORDER BY fare_amount) AS fare_rank,
       100 * cume_dist() OVER (ORDER BY fare_amount) AS percentile
FROM (SELECT DISTINCT trip_id, fare_amount FROM trips WHERE fare_amount IS NOT NULL AND NOT isnan(fare_amount)) t
"""


def fare_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trip's exact rank by fare over the whole feed, and the share of fares up to its own.

    Only the distinct fares are put in order.  They are dealt into ranges; each is counted
    through on its own and begins with the total of the ranges below.
    """
    workspace.ensure_checkpoint_dir(spark)
    known = read_trips(spark, source_dir).filter("fare_amount IS NOT NULL AND NOT isnan(fare_amount)")
    trips = known.select("trip_id", "fare_amount").distinct().checkpoint()
    fares = trips.groupBy(F.col("fare_amount").alias("fare")).agg(F.count(F.lit(1)).alias("n"))
    ranges = fares.repartitionByRange("fare").withColumn("range", F.spark_partition_id()).checkpoint()

    totals = ranges.groupBy("range").agg(F.sum("n").alias("total"))
    below = F.sum("total").over(Window.orderBy("range")) - F.col("total")  # one row per range
    begins = totals.select("range", below.alias("below"), F.sum("total").over(Window.partitionBy()).alias("trips"))
    up_to = F.sum("n").over(Window.partitionBy("range").orderBy("fare")) + F.col("below")
    ranked = ranges.join(F.broadcast(begins), "range").select(
        "fare", (up_to - F.col("n") + 1).alias("fare_rank"), (100 * up_to / F.col("trips")).alias("percentile")
    )
    return trips.join(ranked, F.col("fare_amount") == F.col("fare")).select("trip_id", "fare_amount", "fare_rank", "percentile")
