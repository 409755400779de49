"""Fare predictions: every later trip once, and better than the plain median."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablekit.plans import fare_model
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_scores_every_later_trip_once(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = fare_model.fare_prediction(spark, source).collect()
    _, later = duckdb_rows(
        source, "SELECT count(*) FROM (SELECT DISTINCT * FROM trips) t WHERE tpep_pickup_datetime >= TIMESTAMP '2019-01-01'"
    )
    assert len(rows) == later[0][0]
    assert all(0 <= r.predicted_fare < float("inf") for r in rows)


def test_beats_the_median_fare(spark, sf01):
    scored = fare_model.fare_prediction(spark, sf01)
    _, median = duckdb_rows(
        sf01,
        "SELECT median(fare_amount) FROM trips "
        "WHERE tpep_pickup_datetime < TIMESTAMP '2019-01-01' AND fare_amount > 0 AND isfinite(fare_amount)",
    )
    plain = fare_model.mean_absolute_error(scored.withColumn("predicted_fare", F.lit(median[0][0])))
    assert fare_model.mean_absolute_error(scored) <= 0.7 * plain


def test_without_trips_to_learn_from(spark):
    trips = spark.createDataFrame([(1, None, 9.5), (2, -3.0, None), (3, 1e9, 5.0), (4, 2.2, 5.0)], "trip_id long, trip_distance double, fare_amount double")
    model = fare_model.learn_fares(trips.filter("false"))
    assert {tuple(r) for r in fare_model.predict_fares(trips, model).select("trip_id", "predicted_fare").collect()} == {(k, 0.0) for k in (1, 2, 3, 4)}
