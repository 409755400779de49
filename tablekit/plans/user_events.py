"""What users do over time: visits, and the steps on their way to a purchase.

One user can be behind a large part of all events, so time is cut into stretches first.
What happens within one is summed or searched on its own, and no task needs all events of
a user.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.columns import epoch_ntz, micros_between
from tablekit.sources.tables import read_parquet

EVENTS = "events"
_MICROSECOND = dt.timedelta(microseconds=1)


USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
     marked AS (SELECT user_id, ts, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 1800000000, true) AS first
                FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
     numbered AS (SELECT *, count(*) FILTER (first) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS n_events
FROM numbered GROUP BY user_id, visit
"""


def visits(events: DataFrame, idle: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Group each user's events (user_id, ts) into visits that pauses of ``idle`` or more separate.

    Two events in one stretch of length ``idle`` are always of the same visit.  So events
    are first summed per user and stretch, and only these sums are put in order.
    """
    if idle < _MICROSECOND:
        raise ValueError(f"idle must be positive, got {idle}")
    micros = idle // _MICROSECOND
    stretch = F.floor(micros_between(epoch_ntz(), "ts") / F.lit(micros))
    sums = (
        events.filter("user_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy("user_id", stretch.alias("stretch"))
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    pause = micros_between(F.lag("last").over(in_order), "first")
    begun = F.when(pause < micros, 0).otherwise(1)
    return (
        sums.withColumn("begun", begun)
        .withColumn("visit", F.sum("begun").over(in_order))
        .groupBy("user_id", "visit")
        .agg(F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("n").alias("n_events"))
        .drop("visit")
    )


def user_sessions(spark: SparkSession, source_dir: str, idle: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Every user's visits; repeated events count once."""
    return visits(read_parquet(spark, source_dir, EVENTS).distinct(), idle)


EVENT_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
     one AS (SELECT * FROM e WHERE event_type = 'view'),
     two AS (SELECT a.user_id, a.ts AS begun, b.ts FROM one a JOIN e b ON a.user_id = b.user_id AND b.event_type = 'click'
               AND b.ts > a.ts AND epoch_us(b.ts) - epoch_us(a.ts) <= 86400000000),
     three AS (SELECT a.user_id FROM two a JOIN e b ON a.user_id = b.user_id AND b.event_type = 'purchase'
               AND b.ts > a.ts AND epoch_us(b.ts) - epoch_us(a.begun) <= 86400000000)
SELECT 1 AS step, 'view' AS event_type, count(DISTINCT user_id) AS n_users FROM one
UNION ALL SELECT 2, 'click', count(DISTINCT user_id) FROM two
UNION ALL SELECT 3, 'purchase', count(DISTINCT user_id) FROM three
ORDER BY step
"""


def steps_reached(events: DataFrame, steps: Sequence[str], limit: dt.timedelta) -> DataFrame:
    """How many of ``steps`` each user takes in order within ``limit`` (user_id, reached; none: no row).

    What begins within ``limit`` before an event lies in the event's own stretch of that
    length or in the one before.  So each stretch is searched together with the one before.
    At every step, the latest possible beginning is kept: no other can lead further.
    """
    if not steps:
        raise ValueError("a funnel needs at least one step")
    micros = max(1, limit // _MICROSECOND)
    moments = (
        events.filter("user_id IS NOT NULL AND ts IS NOT NULL")
        .filter(F.col("event_type").isin(list(steps)))
        .select("user_id", micros_between(epoch_ntz(), "ts").alias("at"), "event_type")
        .distinct()
    )
    stretch = F.floor(F.col("at") / F.lit(micros))
    both = moments.withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
    earlier = Window.partitionBy("user_id", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    both = both.withColumn("begun_1", F.when(F.col("event_type") == steps[0], F.col("at")))
    for k, step in enumerate(steps[1:], 2):
        both = both.withColumn("before", F.max(f"begun_{k - 1}").over(earlier))
        in_time = (F.col("event_type") == step) & (F.col("at") - F.col("before") <= limit // _MICROSECOND)
        both = both.withColumn(f"begun_{k}", F.when(in_time, F.col("before")))
    taken = F.greatest(F.lit(0), *(F.when(F.col(f"begun_{k}").isNotNull(), k) for k in range(1, len(steps) + 1)))
    return both.groupBy("user_id").agg(F.max(taken).alias("reached")).filter("reached > 0")


def event_funnel(
    spark: SparkSession,
    source_dir: str,
    steps: Sequence[str] = ("view", "click", "purchase"),
    limit: dt.timedelta = dt.timedelta(days=1),
) -> DataFrame:
    """Count the users who go through ``steps``, kinds of event, in order within ``limit``."""
    reached = steps_reached(read_parquet(spark, source_dir, EVENTS), steps, limit)
    last = reached.groupBy("reached").agg(F.count(F.lit(1)).alias("n"))
    named = spark.createDataFrame(list(enumerate(steps, 1)), "step int, event_type string")
    passed = last.select(F.explode(F.sequence(F.lit(1), "reached")).alias("step"), "n")
    counts = named.join(passed, "step", "left").groupBy("step", "event_type")
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_users")).orderBy("step")
