"""Trip duration in minutes, predicted by boosted trees from what is known at pickup."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INPUTS = ("vendorid", "lpep_pickup_datetime", "pulocationid", "dolocationid", "trip_distance")
# Missing values are -1, which trees can split off; so is a distance that is no number.
FEATURES = {
    "f_vendor": "coalesce(vendorid, -1)",
    "f_from": "coalesce(pulocationid, -1)",
    "f_to": "coalesce(dolocationid, -1)",
    "f_distance": "CASE WHEN abs(trip_distance) < 1e6 THEN trip_distance ELSE -1 END",
    "f_hour": "coalesce(hour(lpep_pickup_datetime), -1)",
    "f_weekday": "coalesce(weekday(lpep_pickup_datetime), -1)",
}
LONGEST = 180.0


def timed_trips(green: DataFrame) -> DataFrame:
    """The model's inputs of each trip and its duration in minutes."""
    minutes = (F.unix_micros("lpep_dropoff_datetime") - F.unix_micros("lpep_pickup_datetime")) / 60e6
    return green.select(*[F.col(c).alias(c) for c in INPUTS], minutes.alias("duration_minutes"))


def fit_durations(trips: DataFrame, trees: int = 30, depth: int = 5) -> PipelineModel:
    """Boosted trees over the logarithm of the duration, so that a few very long trips do not rule them.

    Trips of no, negative or over ``LONGEST`` minutes are left out as faulty.
    """
    steps = [SQLTransformer(statement="SELECT *, " + ", ".join(f"{sql} AS {name}" for name, sql in FEATURES.items()) + " FROM __THIS__"),
             VectorAssembler(inputCols=[*FEATURES], outputCol="features"),
             GBTRegressor(labelCol="label", maxIter=trees, maxDepth=depth, stepSize=0.2, seed=1),
             SQLTransformer(statement="SELECT *, exp(prediction) - 1 AS predicted_duration FROM __THIS__")]
    sound = trips.where((F.col("duration_minutes") > 0) & (F.col("duration_minutes") <= LONGEST))
    return Pipeline(stages=steps).fit(sound.withColumn("label", F.log1p("duration_minutes")))
