"""Running aggregates kept current while records stream in, surviving restarts.

The aggregate's state lives in Spark's state store under the checkpoint
folder.  Each micro-batch appends the groups it changed, tagged with the batch
id, to an append-only output table; the current result is the latest row of
each group.  A batch replayed after a failure appends identical rows under
the same id, so it can never double-count, and nothing is ever deleted.

So that reads do not grow with the stream's age, ``compact`` stores the
current result as a snapshot in ``<output>/_snapshots/upto=<batch>`` (hidden
from readers of the table itself).  Readers take the latest snapshot plus the
log rows of later batches; each batch's files hold one batch id, so the
filter on it skips older files by their statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ID = "batch_id"
SNAPSHOTS = "_snapshots"
UPTO = "upto"


def _append_changes(output: str):
    def write(changes: DataFrame, batch_id: int) -> None:
        changes.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(
            output
        )

    return write


def run_running_aggregate(
    stream: DataFrame,
    keys: Sequence[str | Column],
    aggregates: Sequence[Column],
    output: str,
    checkpoint: str,
    finish: Sequence[Column] | None = None,
    until_caught_up: bool = True,
):
    """Keep ``aggregates`` per ``keys`` of ``stream`` current in the table at ``output``.

    ``finish`` optionally projects the aggregated columns (rounding, say)
    before they are stored.  With ``until_caught_up`` the query processes what
    has arrived and stops; otherwise it keeps running and is returned.
    """
    aggregated = stream.groupBy(*keys).agg(*aggregates)
    if finish is not None:
        aggregated = aggregated.select(*finish)
    spark = stream.sparkSession
    spark.createDataFrame([], aggregated.schema).withColumn(
        BATCH_ID, F.lit(None).cast("bigint")
    ).write.mode("append").parquet(output)
    spark.createDataFrame([], aggregated.schema).write.mode("append").parquet(
        f"{output}/{SNAPSHOTS}/upto=-1"
    )
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_changes(output))
    )
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _latest_snapshot(spark: SparkSession, output: str) -> tuple[int, DataFrame]:
    snapshots = spark.read.parquet(f"{output}/{SNAPSHOTS}")
    upto = snapshots.agg(F.max(UPTO)).first()[0]
    upto = -1 if upto is None else upto
    return upto, snapshots.filter(F.col(UPTO) == upto).drop(UPTO)


def _latest_rows(
    spark: SparkSession, output: str, keys: Sequence[str], through: int | None = None
) -> DataFrame:
    upto, snapshot = _latest_snapshot(spark, output)
    log = spark.read.parquet(output).filter(F.col(BATCH_ID) > upto)
    if through is not None:
        log = log.filter(F.col(BATCH_ID) <= through)
    rows = log.unionByName(snapshot.withColumn(BATCH_ID, F.lit(upto).cast("bigint")))
    values = [c for c in rows.columns if c not in keys and c != BATCH_ID]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_ID).alias("latest"))
    return latest.select(*keys, *[F.col("latest")[c].alias(c) for c in values])


def current_result(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    """The latest stored row of every group in a running-aggregate table."""
    return _latest_rows(spark, output, keys)


def last_committed(spark: SparkSession, checkpoint: str) -> int | None:
    """The last batch that a stream finished; its commit log has one file per batch."""
    commits = spark.read.format("binaryFile").load(f"{checkpoint}/commits").select("path")
    return commits.agg(F.max(F.regexp_extract("path", r"/(\d+)$", 1).try_cast("bigint"))).first()[0]


def compact(spark: SparkSession, output: str, checkpoint: str, keys: Sequence[str]) -> int:
    """Snapshot the current result so later reads skip the log up to now.

    Safe while the stream runs: the snapshot covers batches up to the last
    one committed in ``checkpoint``.  A batch that is still being written, or
    stopped half-way, stays in the log with all later ones.  Returns the
    last batch id the snapshot covers (-1 when nothing was committed yet).
    """
    through = last_committed(spark, checkpoint)
    if through is None:
        return -1
    upto, _ = _latest_snapshot(spark, output)
    if through <= upto:
        return upto
    _latest_rows(spark, output, keys, through).write.mode("errorifexists").parquet(
        f"{output}/{SNAPSHOTS}/upto={through}"
    )
    return through
