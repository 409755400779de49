"""Visits and funnels against SQL and small hand-made histories."""

from __future__ import annotations

import datetime as dt

import pytest

from tablekit.plans import user_events
from tests.oracle import assert_same

CASES = [
    ("user_sessions", user_events.user_sessions, user_events.USER_SESSIONS_SQL),
    ("event_funnel", user_events.event_funnel, user_events.EVENT_FUNNEL_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, name, query, sql):
    source = request.getfixturevalue(folder)
    assert_same(query(spark, source), source, sql)


def at(hour: float) -> dt.datetime:
    return dt.datetime(2024, 2, 28) + dt.timedelta(hours=hour)


def test_a_pause_of_exactly_the_limit_begins_a_new_visit(spark):
    moments = [(1, at(0)), (1, at(0.4)), (1, at(0.4)), (1, at(0.9)), (1, at(23.9)), (1, at(24.2)), (2, at(0.5)), (None, at(0)), (2, None)]
    found = user_events.visits(spark.createDataFrame(moments, "user_id long, ts timestamp_ntz")).collect()
    assert {tuple(r) for r in found} == {(1, at(0), at(0.4), 3), (1, at(0.9), at(0.9), 1), (1, at(23.9), at(24.2), 2), (2, at(0.5), at(0.5), 1)}
    with pytest.raises(ValueError):
        user_events.visits(spark.createDataFrame(moments, "user_id long, ts timestamp_ntz"), dt.timedelta(0))


def reached(spark, history, steps="abc"):
    rows = [(user, at(hour), kind) for user, moments in history.items() for hour, kind in moments]
    events = spark.createDataFrame(rows, "user_id int, ts timestamp_ntz, event_type string")
    return {r.user_id: r.reached for r in user_events.steps_reached(events, list(steps), dt.timedelta(days=1)).collect()}


def test_steps_count_in_order_and_within_the_limit(spark):
    history = {
        1: [(0, "a"), (12, "b"), (24, "c")],  # exactly the limit
        2: [(0, "a"), (12, "b"), (24.1, "c")],
        3: [(0, "a"), (11, "a"), (12, "b"), (30, "c")],  # a later beginning leads further
        4: [(0, "a"), (12, "b"), (13, "a"), (30, "c")],
        5: [(5, "a"), (5, "b"), (6, "c")],  # at the same time isn't later
        6: [(1, "b"), (2, "c")],
        7: [(23, "a"), (23.5, "x"), (25, "b"), (26, "b"), (46.9, "c")],  # over midnight
    }
    assert reached(spark, history) == {1: 3, 2: 2, 3: 3, 4: 2, 5: 1, 7: 3}
    assert reached(spark, {1: [(1, "a"), (2, "a")], 2: [(1, "a")]}, "aa") == {1: 2, 2: 1}
