"""Run several tasks as one job: in order, each after the previous succeeds, or all at once.

A task is a Python callable taking the session, or the path of a Python
script run with ``spark`` in its globals.  This is in-session chaining of
Spark work; triggering jobs on a timetable is left to the caller's scheduler.
"""

from __future__ import annotations

import runpy
import threading
import time
import traceback
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablekit.plans import trip_jobs

Task = Callable[[SparkSession], object] | str

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("task", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)


def _run_one(spark: SparkSession, name: str, task: Task) -> tuple[str, float, str | None]:
    tag = "task-" + (name.replace(",", "_") or "unnamed")
    spark.addTag(tag)
    started = time.monotonic()
    try:
        if isinstance(task, str):
            runpy.run_path(task, init_globals={"spark": spark}, run_name="__main__")
        else:
            task(spark)
        return "succeeded", time.monotonic() - started, None
    except Exception:
        return "failed", time.monotonic() - started, traceback.format_exc(limit=3)
    finally:
        spark.removeTag(tag)


def run_tasks(
    spark: SparkSession,
    tasks: Sequence[tuple[str, Task]],
    parallel: bool = False,
) -> DataFrame:
    """Run named ``tasks``; return one outcome row per task.

    In order, a failed task stops the chain and the rest are ``skipped``.  In
    parallel, every task starts at once on its own thread; Spark schedules
    their jobs side by side.
    """
    outcomes: list[tuple] = []
    if parallel:
        lock = threading.Lock()

        def work(item):
            position, (name, task) = item
            status, seconds, error = _run_one(spark, name, task)
            with lock:
                outcomes.append((name, position, status, seconds, error))

        with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
            list(pool.map(work, enumerate(tasks)))
    else:
        failed = False
        for position, (name, task) in enumerate(tasks):
            if failed:
                outcomes.append((name, position, "skipped", 0.0, None))
                continue
            status, seconds, error = _run_one(spark, name, task)
            outcomes.append((name, position, status, seconds, error))
            failed = status != "succeeded"
    outcomes.sort(key=lambda o: o[1])
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)


def trips_load_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trip loads as one chained job: deduplicate, clean, then summarize per year."""
    tasks = [
        ("dedup", lambda s: trip_jobs.trips_dedup(s, source_dir)),
        ("clean_load", lambda s: trip_jobs.trips_clean_load(s, source_dir)),
        ("yearly_etl", lambda s: trip_jobs.trips_yearly_etl(s, source_dir)),
    ]
    outcomes = run_tasks(spark, tasks)
    unfinished = [f"{r.task} {r.status}" for r in outcomes.filter("status != 'succeeded'").collect()]
    if unfinished:
        raise RuntimeError(f"trip loads did not finish: {', '.join(unfinished)}")
    return outcomes
