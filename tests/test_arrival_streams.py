"""Streams that remember little: copies between batches, and vendors that fall silent."""

from __future__ import annotations

import datetime as dt

import pytest

from tablekit.sources.trips import TRIPS_SCHEMA
from tablekit.streaming import dedup, silence


def at(hours: float) -> dt.datetime:
    return dt.datetime(2019, 3, 1) + dt.timedelta(hours=hours)


def land(spark, folder, rows):
    """Let made-up records (trip, vendor, hour of arrival) land as the next file; the trips took place long ago."""
    records = [(trip, vendor, dt.datetime(2001, 1, 1), *[None] * 6, at(hour)) for trip, vendor, hour in rows]
    spark.createDataFrame(records, TRIPS_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def test_copies_in_later_batches_are_left_out(spark, tmp_path, capsys):
    landing, output, checkpoint = (str(tmp_path / name) for name in ("landing", "output", "checkpoint"))

    def run():
        return sorted(r.trip_id for r in dedup.trips_dedup_stream(spark, landing, output, checkpoint, state_partitions=2).collect())

    land(spark, landing, [(1, 1, 0), (2, 1, 5), (2, 1, 5), (3, 1, 5)])
    assert run() == [1, 2, 3]
    land(spark, landing, [(3, 1, 5), (4, 1, 5), (5, None, 50)])  # a copy and a new trip of the last moment
    assert run() == [1, 2, 3, 4, 5] and run() == [1, 2, 3, 4, 5]
    state = spark.read.format("statestore").load(checkpoint)
    assert state.count() == 1, "only the trip of the last hour is remembered"
    assert "late" not in capsys.readouterr().out
    land(spark, landing, [(6, 1, 7)])
    assert run() == [1, 2, 3, 4, 5] and "more than 1 hour late: 1" in capsys.readouterr().out


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_each_silence_is_reported_once_however_the_feed_is_cut(spark, tmp_path, batches):
    records = [(1, 1, 0), (2, 2, 1), (3, None, 2), (4, 1, 24), (5, 1, 25), (6, 1, 25), (7, 2, 26.5), (8, 1, 49), (9, 1, 80), (10, 2, 104)]
    landing, output, checkpoint = (str(tmp_path / name) for name in ("landing", "output", "checkpoint"))
    for k in range(batches):
        land(spark, landing, records[len(records) * k // batches : len(records) * (k + 1) // batches])
        found = silence.vendor_silence_alerts(spark, landing, output, checkpoint).collect()
    # Exactly a day of vendor 1, from 0 to 24 and from 25 to 49, is no silence, nor is its last one up to the end.
    expected = {(2, at(1)), (None, at(2)), (2, at(26.5)), (1, at(49))}
    assert {(r.vendor_id, r.silent_since) for r in found} == expected and len(found) == 4
    assert all(r.due_at - r.silent_since == dt.timedelta(days=1) for r in found)


def test_a_repeated_batch_adds_nothing(spark, tmp_path):
    output = str(tmp_path / "output")
    records = spark.createDataFrame([(1, at(0)), (2, at(30))], "vendor_id long, ingested_at timestamp_ntz")
    watch = silence._watch(output, 24 * 3600 * 1_000_000)
    for batch_id in (0, 0, 1, 1):
        watch(records if batch_id == 0 else records.filter("false"), batch_id)
    found = spark.read.schema(silence._ALERTS).parquet(output).distinct().collect()
    assert [(r.vendor_id, r.silent_since) for r in found] == [(1, at(0))]
