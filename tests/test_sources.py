"""Readers and writers on small files written here: CSV, seeds, external tables,
JDBC round trips, paged APIs and converted months."""

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T
from cabmeter.sources import api, files
from cabmeter.sources.tables import read_table


def _write(path, text):
    with open(path, "w", newline="") as f:
        f.write(text)
    return str(path)


def test_even_files(spark, tmp_path):
    df = spark.range(0, 1000).withColumn("x", F.col("id") * 2)
    files.repartition_write(df, 4, str(tmp_path / "even"))
    sizes = spark.read.parquet(str(tmp_path / "even")).groupBy(F.input_file_name()).count().collect()
    counts = [r[1] for r in sizes]
    # Round-robin split: each input partition starts at its own offset, so
    # files differ by at most one row per input partition.
    assert len(counts) == 4 and sum(counts) == 1000 and max(counts) - min(counts) <= 8


def test_snake_case():
    assert api.snake_case("Trip_Pickup_DateTime") == "trip_pickup_date_time"
    assert api.snake_case("vendor_name") == "vendor_name"
    assert api.snake_case("Start_Lat") == "start_lat"
    assert api.snake_case("Fare_Amt") == "fare_amt"
