"""The trip feed without repeated deliveries, while it arrives.

Copies of a trip are equal, so they carry the same arrival time.  A trip is therefore
remembered only until the feed has passed its arrival time by ``delay``, and the state
holds no more trips than arrive in that time, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.functions.columns import wall_clock_instant
from tablekit.sources.trips import TRIPS_SCHEMA
from tablekit.streaming.arrivals import DEFAULT_FILES_PER_BATCH, read_arrivals, stream_session


def without_copies(arrivals: DataFrame, delay: str = "1 hour") -> DataFrame:
    """The first copy of each trip of a stream of ``arrivals``.

    ``delay`` is how far records may be out of order by ``ingested_at``; one that comes
    later than that is taken for a copy and left out.  When the trip took place doesn't
    matter.
    """
    timed = arrivals.withColumn("_arrived", wall_clock_instant("ingested_at"))
    return timed.withWatermark("_arrived", delay).dropDuplicates(["trip_id", "_arrived"]).drop("_arrived")


def trips_dedup_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    delay: str = "1 hour",
    state_partitions: int | None = None,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Add all new trips in ``landing`` to the table at ``output``; return the whole table.

    Progress is kept in ``checkpoint``, and the table lists the files of completed batches
    only, so a restart neither loses nor repeats a trip.  If records were left out for
    coming too late, their number is printed.
    """
    arrivals = read_arrivals(stream_session(spark, state_partitions), landing, files_per_batch=files_per_batch)
    writer = without_copies(arrivals, delay).writeStream.format("parquet").outputMode("append")
    query = writer.option("path", output).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    late = sum(state.numRowsDroppedByWatermark for progress in query.recentProgress for state in progress.stateOperators)
    if late:
        print(f"records left out for coming more than {delay} late: {late}")
    return spark.read.schema(TRIPS_SCHEMA).parquet(output)
