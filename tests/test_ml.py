"""Tip model: planted coefficients, reloaded models, metric laws."""

import math
import random

import duckdb
import pandas as pd
import pytest


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up trips whose tip is exactly 3 x log(1 + fare) + 0.5 x log(1 + tolls) + 1.
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        fare = round(rng.uniform(3, 60), 2)
        tolls = rng.choice([0.0, 0.0, 5.76])
        rows.append((1, round(rng.uniform(0.3, 12), 2), "140", "236", "1", fare, tolls,
                     3 * math.log1p(fare) + 0.5 * math.log1p(tolls) + 1.0))
    schema = ("passenger_count int, trip_distance double, pulocationid string, dolocationid string, "
              "payment_type string, fare_amount double, tolls_amount double, tip_amount double")
    return spark.createDataFrame(rows, schema)


def test_exact_quantile_matches_pandas(spark):
    from cabmeter.operators.quantiles import exact_quantile

    values = [float(v) for v in [5, 1, 1, 1, 9, 3, 3, 7, 2, 8, 8, 8, 8]] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    s = pd.Series([v for v in values if v is not None])
    for p in (0.0, 0.1, 0.5, 0.9, 0.97, 1.0):
        assert exact_quantile(df, "v", p, partitions=3) == pytest.approx(s.quantile(p))
