"""Data checks find planted faults; the model build reports every model."""

import datetime as dt

from cabmeter.jobs import models, reports
from cabmeter.operators import quality


def test_checks_find_planted_faults(spark):
    # Made-up staged rows: a repeated id, a missing id, an unknown zone, a bad payment code.
    rows = [("a", 1, 1, 1), ("a", 1, 2, 2), (None, 2, 1, 7), ("c", 999, None, None)]
    df = spark.createDataFrame(rows, "tripid string, pickup_locationid int, dropoff_locationid int, "
                                     "payment_type int")
    zones = spark.createDataFrame([(1,), (2,)], "LocationID int")
    report = {r["test_name"]: (r["failures"], r["status"]) for r in
              quality.staging_test_report({"stg_green_tripdata": df}, zones).collect()}
    assert report == {"unique_tripid": (1, "warn"), "not_null_tripid": (1, "warn"),
                      "relationships_pickup_locationid": (1, "warn"),
                      "relationships_dropoff_locationid": (0, "pass"),
                      "accepted_values_payment_type": (1, "warn")}
    failing = quality.staging_failing_records(df, zones)
    assert failing["unique_tripid"].count() == 2
    assert failing["accepted_values_payment_type"].first()["payment_type"] == 7


def test_freshness(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0),), (dt.datetime(2024, 1, 1, 3),)], "t timestamp")
    assert quality.check_freshness(df, "t", "2024-01-01 08:00:00", 6, 24).first()["status"] == "pass"
    assert quality.check_freshness(df, "t", "2024-01-01 10:00:00", 6, 24).first()["status"] == "warn"
    assert quality.check_freshness(df, "t", "2024-01-03 10:00:00", 6, 24).first()["status"] == "error"


def test_trip_freshness_check_reports_both_tables(spark, odd_dir):
    rows = reports.trip_freshness_check(spark, odd_dir, as_of="2100-01-01 00:00:00").collect()
    assert {r["table_name"] for r in rows} == {"green_trips", "yellow_trips"}
    assert all(r["status"] == "error" for r in rows)


def test_full_build_counts_every_model(spark, odd_dir):
    counts = {r["model"]: r["rows"] for r in models.full_model_build(spark, odd_dir).collect()}
    assert list(counts) == list(models.MODEL_ORDER)
    assert counts["dim_zones"] == 265
    assert counts["stg_green_tripdata"] == models.stage_green_trips(spark, odd_dir).count()
    assert counts["dm_monthly_zone_revenue"] == models.monthly_zone_revenue(spark, odd_dir).count()
