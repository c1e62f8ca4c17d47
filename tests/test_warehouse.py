"""Warehouse runs over made-up trips: only touched months are renewed, and lost places leave the mart."""

import glob

import pytest
from pyspark.sql import functions as F

from cabmeter.jobs import warehouse
from cabmeter.operators.versions import read_versions, replace_partitions
from cabmeter.schemas import GREEN, YELLOW

TIMES = {"green": "lpep", "yellow": "tpep"}


def trips(spark, service, file, rows):
    """Raw trips of one file from (vendor, pickup, pickup zone, fare); all other fields are NULL or fixed."""
    schema, prefix = {"green": GREEN, "yellow": YELLOW}[service], TIMES[service]
    made = spark.createDataFrame(rows, "VendorID int, pickup string, PULocationID int, fare_amount double")
    made = made.withColumns({f"{prefix}_pickup_datetime": F.col("pickup").cast("timestamp"), "DOLocationID": F.lit(1),
                             "total_amount": F.col("fare_amount") + 1})
    return made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schema.fields], F.lit(file).alias("source_file"))


@pytest.fixture(scope="module")
def zones(spark):
    rows = [(1, "Queens", "Park"), (2, "Bronx", "Hill"), (3, "Unknown", "Nowhere"), (4, "Queens", None)]
    return spark.createDataFrame(rows, "LocationID int, Borough string, Zone string").withColumn("service_zone", F.lit(""))


def mart(df):
    return {(r.revenue_zone, str(r.revenue_month)[:7], r.service_type): (float(r.revenue_monthly_fare), r.total_monthly_trips, r.changed)
            for r in df.collect()}


def test_run_renews_only_what_new_files_touch(spark, zones, tmp_path):
    none = trips(spark, "yellow", "y", []).limit(0)
    first = trips(spark, "green", "green_tripdata_2020-01.csv", [
        (1, "2020-01-05 10:00:00", 1, 9.0), (1, "2020-01-06 10:00:00", 4, 3.0), (1, "2019-12-31 23:00:00", 2, 7.0),
        (1, "2020-02-01 00:00:00", 2, 5.0)])
    got = warehouse.add_trips(spark, {"green": first, "yellow": none}, zones, str(tmp_path))
    before = {("Park", "2020-01", "Green"): (9.0, 1, True), (None, "2020-01", "Green"): (3.0, 1, True),
              ("Hill", "2019-12", "Green"): (7.0, 1, True), ("Hill", "2020-02", "Green"): (5.0, 1, True)}
    assert mart(got) == before
    # Copies of a trip are ordered by pickup zone here.  The copy of 5 January comes second and changes nothing; that of
    # 1 February comes first, but ends in no known borough, so its month is left without trips.
    second = trips(spark, "green", "green_tripdata_2020-02.csv", [
        (1, "2020-01-05 10:00:00", 2, 9.0), (2, "2020-01-07 10:00:00", 4, 1.0), (1, "2020-02-01 00:00:00", 1, 5.0)])
    second = second.withColumn("DOLocationID", F.when(F.month("lpep_pickup_datetime") == 2, 3).otherwise(F.col("DOLocationID")))
    folder = str(tmp_path / "landed")
    second.drop("source_file").coalesce(1).write.option("header", "true").csv(folder)
    name = glob.glob(f"{folder}/part-*.csv")[0]
    for changed in (True, False):  # the second run loads the same files again
        files = {"green": name, "yellow": empty_csv(none, tmp_path / f"none-{changed}")}
        got = warehouse.monthly_warehouse_run(spark, files, zones, str(tmp_path))
        assert mart(got) == {("Park", "2020-01", "Green"): (9.0, 1, False), (None, "2020-01", "Green"): (4.0, 2, changed),
                             ("Hill", "2019-12", "Green"): (7.0, 1, False)}


def empty_csv(rows, folder):
    rows.drop("source_file").write.option("header", "true").csv(str(folder))
    return str(folder)


def test_failed_replacement_is_not_seen(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "x long"

    def rows(*pairs):
        return spark.createDataFrame(pairs, "x long, month string")

    def now(upto=None):
        return sorted(tuple(r) for r in read_versions(spark, path, schema, "month", upto).collect())

    assert now() == []
    replace_partitions(rows((1, "2020-01"), (2, "2020-02"), (3, None)), path, "month", ["2020-01", "2020-02", None])
    # Rows of a run that ended before it wrote its log entry.
    rows((9, "2020-01")).withColumn("version", F.lit("v2-lost")).write.mode("append").partitionBy("version", "month").parquet(
        f"{path}/rows")
    assert now() == [(1, "2020-01"), (2, "2020-02"), (3, None)]
    replace_partitions(rows((4, "2020-01")), path, "month", ["2020-01", "2020-02"])
    assert now() == [(3, None), (4, "2020-01")]
    assert now(upto=1) == [(1, "2020-01"), (2, "2020-02"), (3, None)]


def test_dealt_rows_replace_partitions_too(spark, tmp_path):
    path = str(tmp_path / "dealt")
    rows = spark.createDataFrame([(1, "2020-01"), (2, "2020-02"), (3, "2020-03")], "n int, month string")
    replace_partitions(rows.repartition("month"), path, "month", ["2020-01", "2020-02"], dealt=True)
    assert sorted(tuple(r) for r in read_versions(spark, path, "n int", "month").collect()) == [(1, "2020-01"), (2, "2020-02")]
