"""The trip feed as a stream: Parquet files landing in a folder, read in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablekit.sources.trips import TRIPS_SCHEMA

# Files read per micro-batch unless the caller says otherwise.
DEFAULT_FILES_PER_BATCH = 1000


def stream_session(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """The session to run a stateful stream in.

    A stream fixes its number of state partitions, from
    ``spark.sql.shuffle.partitions``, when its checkpoint is first written.
    Given ``state_partitions``, the stream runs in a sibling session (same
    cluster, own SQL settings) with that many, and the caller's session is
    left unchanged.  Keep the number the same across restarts of one checkpoint.
    """
    if state_partitions is None:
        return spark
    if state_partitions < 1:
        raise ValueError("state_partitions must be positive")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return session


def read_arrivals(
    spark: SparkSession,
    landing: str,
    schema: T.StructType = TRIPS_SCHEMA,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files under ``landing`` (a folder or glob), oldest first.

    ``files_per_batch`` bounds each micro-batch, so a backlog is worked off in
    arrival order in several batches rather than one.  Summaries do not depend
    on the order within a batch, and a watermark only gets more cautious with
    larger batches, so the bound trades latency for per-batch overhead.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    # Files older than this, next to the newest one, are skipped; a file may be late by any time.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)
