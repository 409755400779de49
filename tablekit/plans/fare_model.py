"""Predict fares from past trips: learn a small table of usual fares, store it, score later trips.

The model is the median fare of each half mile of distance.  It has a row for every
class of distance, those of missing and absurd distances included, so every trip gets a
prediction and the table that scoring joins has a fixed size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import workspace
from tablekit.sources.trips import read_trips

PICKUP = "tpep_pickup_datetime"
_MISSING, _NOT_POSITIVE, _FAR = -2, -1, 200  # classes of distance beside the half miles below 100


def _distance_class() -> Column:
    distance = F.col("trip_distance")
    return (
        F.when(distance.isNull() | F.isnan(distance), _MISSING)
        .when(distance <= 0, _NOT_POSITIVE)
        .when(distance >= _FAR / 2, _FAR)
        .otherwise(F.floor(distance * 2))
        .cast("long")
    )


def _sound_fare() -> Column:
    return (F.col("fare_amount") > 0) & (F.col("fare_amount") < float("inf"))


def learn_fares(trips: DataFrame) -> DataFrame:
    """The usual fare per class of distance, from the ``trips`` with a finite, positive fare.

    Classes without trips get the median of all; without any trips, that is 0.
    """
    sound = trips.filter(_sound_fare())
    median = F.percentile_approx("fare_amount", 0.5, 10_000)
    overall = sound.agg(median).first()[0] or 0.0
    found = sound.groupBy(_distance_class().alias("distance_class")).agg(median.alias("fare"))
    classes = trips.sparkSession.range(_MISSING, _FAR + 1).toDF("distance_class")
    return classes.join(found, "distance_class", "left").select(
        "distance_class", F.coalesce("fare", F.lit(overall)).alias("predicted_fare")
    )


def predict_fares(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_fare`` to ``trips`` by a model of ``learn_fares``."""
    scored = trips.withColumn("distance_class", _distance_class())
    return scored.join(F.broadcast(model), "distance_class").drop("distance_class")


def mean_absolute_error(scored: DataFrame) -> float | None:
    """Mean distance between fare and prediction over finite, positive fares; None without any."""
    return scored.filter(_sound_fare()).agg(F.avg(F.abs(F.col("fare_amount") - F.col("predicted_fare")))).first()[0]


def fare_prediction(
    spark: SparkSession, source_dir: str, split: dt.datetime = dt.datetime(2019, 1, 1)
) -> DataFrame:
    """Predicted fares of the trips from ``split`` on, learnt from those before.

    The model is stored in the session's shared folder.  The folder and the mean absolute
    error on the later trips are printed.
    """
    trips = read_trips(spark, source_dir).select("trip_id", PICKUP, "trip_distance", "fare_amount")
    border = F.lit(split.isoformat(sep=" ")).cast("timestamp_ntz")
    folder = workspace.fresh_folder(spark, "fare-model")
    learn_fares(trips.filter(F.col(PICKUP) < border).distinct()).coalesce(1).write.parquet(folder)

    model = spark.read.schema("distance_class long, predicted_fare double").parquet(folder)
    scored = predict_fares(trips.filter(F.col(PICKUP) >= border).distinct(), model)
    print(f"fare model {folder}: mean absolute error {mean_absolute_error(scored)}")
    return scored.select("trip_id", "fare_amount", "predicted_fare")
