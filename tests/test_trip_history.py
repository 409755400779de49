"""Late trips merged into a history kept by pickup month, also after a stop halfway."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from tablekit.plans import trip_history
from tablekit.sources.tables import results_schema
from tablekit.sources.trips import TRIP_COLUMNS, TRIPS_SCHEMA, read_trips


def trips(spark, *months):
    """Made-up trips (id, year, month); without a month, without a pickup time."""
    rows = [(i, 1, year and dt.datetime(year, month, 3), *[None] * 7) for i, year, month in months]
    return spark.createDataFrame(rows, TRIPS_SCHEMA)


@pytest.fixture
def table(spark):
    return f"{results_schema(spark)}.history_{uuid.uuid4().hex}"


def files(spark, table, year):
    return {r[0] for r in spark.read.table(table).filter(f"trip_year = {year}").selectExpr("input_file_name()").collect()}


def test_only_months_with_new_trips_are_rewritten(spark, table):
    first = trips(spark, (1, 2019, 1), (2, 2019, 2), (2, 2019, 2), (3, None, None), (4, 2088, 1))
    assert {tuple(r) for r in trip_history.merge(spark, first, table).collect()} == {(2019, 1, 0, 1), (2019, 2, 0, 1), (None, None, 0, 1), (2088, 1, 0, 1)}
    before = files(spark, table, 2088)
    late = trips(spark, (2, 2019, 2), (5, 2019, 2), (6, None, None), (7, 2018, 12), (4, 2088, 1))
    expected = {(2019, 2, 1, 1), (None, None, 1, 1), (2018, 12, 0, 1), (2088, 1, 1, 0)}
    assert {tuple(r) for r in trip_history.merge(spark, late, table).collect()} == expected
    assert files(spark, table, 2088) == before
    assert sorted(r.trip_id for r in spark.read.table(table).collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert trip_history.merge(spark, late.filter("false"), table).count() == 0


def test_a_merge_stopped_halfway_is_finished_by_the_next(spark, table, monkeypatch):
    trip_history.merge(spark, trips(spark, (1, 2019, 1), (2, 2019, 2)), table)
    late, point = trips(spark, (3, 2019, 1), (4, 2019, 2), (5, 2019, 3)), trip_history._point_month
    done = []

    def stop_after_one(*args):
        if done:
            raise RuntimeError("stopped")
        done.append(point(*args))

    monkeypatch.setattr(trip_history, "_point_month", stop_after_one)
    with pytest.raises(RuntimeError):
        trip_history.merge(spark, late, table)
    monkeypatch.setattr(trip_history, "_point_month", point)
    spark.catalog.refreshTable(table)
    assert spark.read.table(table).count() == 3
    added = sum(r.n_added for r in trip_history.merge(spark, late, table).collect())
    assert added == 2 and sorted(r.trip_id for r in spark.read.table(table).collect()) == [1, 2, 3, 4, 5]


def test_the_history_holds_every_trip_of_the_feed_unchanged(spark, table, odd):
    feed = read_trips(spark, odd)
    late = "ingested_at >= TIMESTAMP_NTZ '2019-06-01'"
    for part in (feed.filter(f"NOT {late}"), feed.filter(late), feed.filter(late)):
        trip_history.merge(spark, part, table)
    stored = spark.read.table(table).select(*TRIP_COLUMNS)
    assert stored.exceptAll(feed.distinct()).isEmpty() and stored.count() == feed.distinct().count()
