"""Mix sources to target weights that change over the course of training.

Every source has a weight schedule: a curve of straight lines over training
progress from 0 to 1.  The area under it is the source's weight in the whole mix.
A source's documents, in a fixed random order, form a stream of words, repeated as
often as its target needs.  The schedule tells how many of those words training has
asked for at any progress; the inverse gives each document the progress at which its
turn comes.  Sorting by it puts all sources in training order.

The order within a source is a running total of document sizes.  It is taken in
buckets of a bounded number of documents, so no task gets a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Schedule = Sequence[tuple[float, float]]

_DOCS_PER_BUCKET = 5_000


def weight(schedule: Schedule) -> float:
    """Area under a schedule of (progress, weight) points, the first at 0 and the last at 1."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def progress_at(schedule: Schedule, share: Column) -> Column:
    """Progress at which the ``share`` (0 to 1) of a source's words has been asked for."""
    asked, end, found = share * weight(schedule), weight(schedule), F.lit(1.0)
    for (t0, w0), (t1, w1) in reversed(list(zip(schedule, schedule[1:]))):
        start = end - (t1 - t0) * (w0 + w1) / 2
        # Solve w0 * x + slope * x^2 / 2 = area for x, in the form that also holds for slope 0.
        area, slope = F.greatest(asked - start, F.lit(0.0)), (w1 - w0) / (t1 - t0)
        root = F.sqrt(F.greatest(w0 * w0 + 2 * slope * area, F.lit(0.0)))
        x = F.coalesce(F.try_divide(2 * area, w0 + root), F.lit(0.0))
        found = F.when(asked < end, F.least(t0 + x, F.lit(t1))).otherwise(found)
        end = start
    return found


def targets(sources: DataFrame, schedules: Sequence[Schedule], most_passes: int) -> DataFrame:
    """Add ``target``, the words each source gives, to one row per source and its ``source_size``.

    Sources in code point order, NULL last, take the schedules in turn
    (``schedule`` is its number).  All targets together equal all sizes.  A target
    stops at ``most_passes`` times its source's size; what is over goes to the
    other sources by weight.  The level at which this comes out even is found
    from running totals over the sources in the order in which they fill up.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    number = (F.row_number().over(in_order) - 1) % len(schedules)
    weights = F.array(*[F.lit(float(weight(s))) for s in schedules])
    limited = (
        sources.withColumn("schedule", number)
        .withColumn("_weight", F.get(weights, F.col("schedule")))
        .withColumn("_most", F.lit(float(most_passes)) * F.col("source_size"))
    )
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("_most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("_weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full) / rest
    # Sources fill up one after the other; the first that doesn't, with the highest level, sets it.
    return (
        limited.withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level"))).over(everything))
        .withColumn("target", F.least(F.col("_most"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_most"))))
        .select("source", "source_size", "target", "schedule")
    )


def assign(docs: DataFrame, size: Column, schedules: Sequence[Schedule], most_passes: int = 3) -> DataFrame:
    """Give each of ``docs`` (doc_id, source) its words in the mix and its places in training order.

    Columns: doc_id, source, size, source_size, target (its source's), taken (words
    that the mix takes from it, repeats counted) and positions (ascending progress at
    which each pass over the document begins; empty if it isn't taken).  Where a
    source's target ends within a document, only the words before are taken, so that
    every source gives its target to the word.  Rows come sorted by first position.

    A document without words takes none.  NULL is a source of its own.  Equal rows are
    kept, each with its own place.  An empty table gives no rows.
    """
    sized = docs.select("doc_id", "source", size.cast("long").alias("size")).checkpoint()
    place = (F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 40)) / F.lit(1 << 40)).alias("_place")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    totals = totals.checkpoint()
    goals = targets(totals, schedules, most_passes).join(
        totals.select(F.col("source").alias("_s"), F.ceil(F.col("_docs") / _DOCS_PER_BUCKET).alias("_buckets")),
        F.col("source").eqNullSafe(F.col("_s")),
    )
    goals = goals.drop("_s").withColumnRenamed("source", "_source").checkpoint()

    placed = sized.select("*", place).join(goals, F.col("source").eqNullSafe(F.col("_source")))
    placed = placed.withColumn("_bucket", F.floor(F.col("_place") * F.col("_buckets")))
    buckets = placed.groupBy("source", "_bucket").agg(F.sum("size").alias("_bucket_size"))
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        F.col("source").alias("_source"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_bucket_size").over(before), F.lit(0)).alias("_before")
    )
    placed = placed.drop("_source").join(buckets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b")))
    within = Window.partitionBy("source", "_bucket").orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0))

    goal = F.round("target").cast("long")
    begins = [F.col("_start") + k * F.col("source_size") for k in range(most_passes)]
    taken = sum((F.greatest(F.least(goal - b, F.col("size")), F.lit(0)) for b in begins), F.lit(0).cast("long"))
    position = F.lit(None).cast("double")
    turns = []
    for begin in begins:
        for number, schedule in enumerate(schedules):
            position = F.when(F.col("schedule") == number, progress_at(schedule, F.try_divide(begin, F.col("target")))).otherwise(position)
        turns.append(F.when((begin < goal) & (F.col("size") > 0), position))
    return (
        placed.withColumn("_start", start)
        .select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), F.array_compact(F.array(*turns)).alias("positions"))
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
    )
