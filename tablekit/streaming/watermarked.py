"""Trips per pickup hour from the arriving feed, each hour closed once late data can be ignored.

Records are in arrival order; an hour is closed when the largest pickup time
seen so far, minus the allowed delay, passes its end.  Closed hours go to an
append-only Parquet sink whose commit log, with the checkpoint, keeps them
closed across restarts.  Hours still open are held in the state store and
read from there when the current picture is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.columns import instant_wall_clock, wall_clock_instant
from tablekit.streaming.arrivals import DEFAULT_FILES_PER_BATCH, read_arrivals, stream_session

PICKUP = "tpep_pickup_datetime"


def hourly_pickup_counts(arrivals: DataFrame, delay: str = "1 day") -> DataFrame:
    """Streaming hourly trip counts with an event-time watermark of ``delay``.

    Rows without a pickup time, or picked up after they arrived (a broken
    clock), are ignored.
    """
    kept = arrivals.filter(F.col(PICKUP).isNotNull() & (F.col(PICKUP) <= F.col("ingested_at")))
    events = kept.select(wall_clock_instant(PICKUP).alias("event_time"))
    counts = (
        events.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return counts.select(instant_wall_clock("window.start").alias("window_start"), "trips")


def run_hourly_pickups(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    delay: str = "1 day",
    until_caught_up: bool = True,
    state_partitions: int | None = None,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
):
    """Emit each closed hour's count to the Parquet sink at ``output``."""
    arrivals = read_arrivals(
        stream_session(spark, state_partitions), landing, files_per_batch=files_per_batch
    )
    writer = (
        hourly_pickup_counts(arrivals, delay)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def open_hours(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Hours not yet closed, with their counts so far, read from the query's state store."""
    state = spark.read.format("statestore").load(checkpoint)
    value_field = state.select("value.*").columns[0]
    return state.select(
        instant_wall_clock(F.col("key.window.start")).alias("window_start"),
        F.col("value")[value_field].cast("bigint").alias("trips"),
    )


def hourly_pickups(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """Closed hours from the sink together with the hours still open."""
    closed = spark.read.parquet(output).select("window_start", "trips")
    return closed.unionByName(open_hours(spark, checkpoint))


def hourly_pickups_watermarked(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    delay: str = "1 day",
    state_partitions: int | None = None,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Run the hourly count over everything that has arrived; return all hours counted."""
    run_hourly_pickups(
        spark,
        landing,
        output,
        checkpoint,
        delay,
        state_partitions=state_partitions,
        files_per_batch=files_per_batch,
    )
    return hourly_pickups(spark, output, checkpoint)
