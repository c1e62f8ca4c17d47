"""Trip tables stored by period, id range or load, parallel database reads and the duration model."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabmeter.jobs import  periods, reports
from cabmeter.plans import demand
from cabmeter.sources.tables import read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_grain_changes_neither_totals_nor_the_stored_rows(spark, odd_dir, tmp_path):
    trips = read_table(spark, odd_dir, "yellow_trips").where("tpep_pickup_datetime < '2019-07-10' OR tpep_pickup_datetime > '2020-12-30'")
    totals = []
    for grain in ("hour", "day", "month", "year"):
        path = str(tmp_path / grain)
        periods.store_trips_by_period(trips, path, grain)
        assert bag(spark.read.parquet(path).select(trips.columns[:-1])) == bag(trips.drop("source_file"))
        report = periods.vendor_activity(spark, path, grain, "2019-06-17", "2019-07-03")
        totals.append({r.vendorid: r.trips for r in report.groupBy("vendorid").agg(F.sum("trips").alias("trips")).collect()})
        assert "PartitionFilters: [isnotnull(pickup_period" in plan_of(report)
    assert totals[0] and all(t == totals[0] for t in totals)


def test_id_ranges_read_only_what_overlaps(spark, odd_dir, tmp_path):
    trips = read_table(spark, odd_dir, "yellow_trips")
    for strange in (None, -7, 9999):
        trips = trips.unionByName(trips.limit(1).withColumn("PULocationID", F.lit(strange).cast("int")))
    reports = []
    for width in (1, 20, 1000):
        path = str(tmp_path / str(width))
        periods.store_trips_by_location(trips, path, width)
        assert spark.read.parquet(path).count() == trips.count()
        reports.append(periods.location_takings(spark, path, width, 100, 149))
        assert "PartitionFilters: [isnotnull(first_id" in plan_of(reports[-1])
    rows = [Counter((r.pulocationid, r.pickup_month, r.trips) for r in report.collect()) for report in reports]
    assert rows[0] and rows[0] == rows[1] == rows[2]


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_forecast_beats_the_last_same_weekday(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = reports.zone_demand_forecast(spark, data_dir).collect()
    before = {(r.locationid, r.day.weekday()): r.total_count
              for r in reports.daily_zone_demand(spark, data_dir, "2020-11-24", "2020-11-30").collect()}
    assert len(rows) == 31 * len({r.locationid for r in rows}) and all(0 <= r.forecast_count < 1e9 for r in rows)
    naive = sum((before[r.locationid, r.day.weekday()] - r.actual_count) ** 2 for r in rows)
    assert sum((r.forecast_count - r.actual_count) ** 2 for r in rows) < naive


def test_forecast_without_earlier_trips_is_zero(spark):
    counts = spark.sql("SELECT 1 AS locationid, explode(sequence(DATE'2020-11-20', DATE'2020-12-02')) AS day").withColumn(
        "total_count", F.when(F.col("day") > "2020-11-30", 9).otherwise(0).cast("long"))
    got = demand.forecast_demand(counts, "2020-12-01").collect()
    assert [(r.actual_count, r.forecast_count) for r in got] == [(9, 0.0), (9, 0.0)]
