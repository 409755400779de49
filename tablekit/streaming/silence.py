"""Report vendors whose trip records have stopped arriving, while the silence still lasts.

The feed is its own clock: a silence is noticed as soon as a record of any vendor arrives
late enough.  Between batches, only each vendor's last arrival is kept.  Every batch reads
what the one before it left and adds its alerts and its own state under its number.  A
batch that is repeated after a stop adds equal rows, which count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.columns import epoch_ntz, micros_between
from tablekit.streaming.arrivals import DEFAULT_FILES_PER_BATCH, read_arrivals

_ALERTS = "vendor_id bigint, silent_since timestamp_ntz, due_at timestamp_ntz"
_LAST = "vendor_id bigint, at bigint"


def _moment(micros: str) -> Column:
    return F.timestamp_add("MICROSECOND", F.col(micros), epoch_ntz())


def silences(arrivals: DataFrame, silence: int, before: int | None, now: int) -> DataFrame:
    """Silences of ``arrivals`` (vendor_id, at) that have fallen due since ``before``; times in microseconds.

    Two arrivals in one stretch of length ``silence`` are never that far apart, so the
    first and last of each stretch are enough.
    """
    ends = arrivals.groupBy("vendor_id", F.floor(F.col("at") / F.lit(silence)).alias("stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    following = F.lead("first").over(Window.partitionBy("vendor_id").orderBy("stretch"))
    due = F.col("last") + silence
    ended = F.col("next").isNull() | (F.col("next") > due)
    new = F.lit(True) if before is None else due >= before
    return ends.withColumn("next", following).filter(ended & new & (due < now)).select("vendor_id", "last", due.alias("due"))


def _watch(output: str, silence: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrivals = batch.select("vendor_id", micros_between(epoch_ntz(), "ingested_at").alias("at"))
        before = None
        if batch_id:
            known = spark.read.schema(_LAST).parquet(f"{output}/_last/batch_id={batch_id - 1}")
            before = known.agg(F.max("at")).first()[0]
            arrivals = arrivals.union(known)
        now = arrivals.agg(F.max("at")).first()[0]
        alerts = silences(arrivals, silence, before, now)
        alerts = alerts.select("vendor_id", _moment("last").alias("silent_since"), _moment("due").alias("due_at"))
        alerts.coalesce(1).write.mode("append").parquet(output)
        last = arrivals.groupBy("vendor_id").agg(F.max("at").alias("at"))
        last.coalesce(1).write.mode("append").parquet(f"{output}/_last/batch_id={batch_id}")

    return run


def vendor_silence_alerts(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    silence: dt.timedelta = dt.timedelta(days=1),
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Add an alert to the table at ``output`` for each vendor silent for ``silence``; return all alerts.

    Records are read from ``landing`` in order of arrival.  An alert is due once the feed has
    passed the vendor's last arrival by more than ``silence``.  Each silence is reported once,
    however long it lasts, and records without a vendor count as those of one vendor.
    """
    micros = silence // dt.timedelta(microseconds=1)
    if micros <= 0:
        raise ValueError(f"silence must be positive, got {silence}")
    writer = read_arrivals(spark, landing, files_per_batch=files_per_batch).writeStream.foreachBatch(_watch(output, micros))
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(_ALERTS).parquet(output).distinct()
