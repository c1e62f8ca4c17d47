"""Trip tables partitioned by period, id range or load time, and reports that read only what they need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.operators import layout
from cabmeter.schemas import YELLOW
from cabmeter.session import run_folder, use_utc
from cabmeter.sources.tables import read_table

PICKUP = "tpep_pickup_datetime"
# Partition texts by grain; they sort like the times they stand for.
GRAINS = {"hour": "yyyy-MM-dd-HH", "day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}
COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in YELLOW.fields)


def store_trips_by_period(trips: DataFrame, path: str, grain: str) -> None:
    """Write yellow trips with one folder per hour, day, month or year of pickup."""
    rows = trips.select(*[f.name for f in YELLOW.fields], F.date_format(PICKUP, GRAINS[grain]).alias("pickup_period"))
    layout.write_partitioned(rows, path, "pickup_period")


def vendor_activity(spark: SparkSession, path: str, grain: str, first: str, last: str) -> DataFrame:
    """Trips and takings per period and vendor between two dates, from a table stored at that grain.

    Only the folders of periods in the range are read; those that the range cuts
    are filtered by pickup time.
    """
    start, end = F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp") + F.expr("INTERVAL 1 DAY")
    periods = [F.date_format(edge, GRAINS[grain]) for edge in (start, end - F.expr("INTERVAL 1 MICROSECOND"))]
    table = use_utc(spark).read.schema(f"{COLUMNS}, pickup_period string").parquet(path)
    rows = table.where(F.col("pickup_period").between(*periods) & (F.col(PICKUP) >= start) & (F.col(PICKUP) < end))
    return rows.groupBy(F.date_trunc(grain, PICKUP).alias("period_start"), F.col("VendorID").alias("vendorid")).agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("total_amount"))


def vendor_activity_by_period(spark: SparkSession, data_dir: str, grain: str = "month", first: str = "2019-06-01",
                              last: str = "2020-12-31", table_path: str | None = None) -> DataFrame:
    """Trips and takings per vendor and period; without the path of a stored table it is stored first."""
    if table_path is None:
        table_path = f"{run_folder(use_utc(spark), 'vendor_activity')}/yellow_by_{grain}"
        store_trips_by_period(read_table(spark, data_dir, "yellow_trips"), table_path, grain)
    return vendor_activity(spark, table_path, grain, first, last)


def store_trips_by_location(trips: DataFrame, path: str, width: int) -> None:
    """Write yellow trips with one folder per ``width`` pickup location ids, named by the first id."""
    rows = trips.select(*[f.name for f in YELLOW.fields], layout.range_start("PULocationID", width).alias("first_id"))
    layout.write_partitioned(rows, path, "first_id")


def location_takings(spark: SparkSession, path: str, width: int, first: int, last: int) -> DataFrame:
    """Monthly trips and takings of the pickup locations ``first`` to ``last``, from a table of that width."""
    table = use_utc(spark).read.schema(f"{COLUMNS}, first_id int").parquet(path)
    rows = table.where(layout.in_ranges("PULocationID", "first_id", width, first, last))
    return rows.groupBy(F.col("PULocationID").alias("pulocationid"), F.trunc(PICKUP, "month").alias("pickup_month")).agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("total_amount"))


def location_range_takings(spark: SparkSession, data_dir: str, first: int = 100, last: int = 149, width: int = 20,
                           table_path: str | None = None) -> DataFrame:
    """Monthly takings of an id range; without the path of a stored table it is stored first."""
    if table_path is None:
        table_path = f"{run_folder(use_utc(spark), 'location_takings')}/yellow_by_location"
        store_trips_by_location(read_table(spark, data_dir, "yellow_trips"), table_path, width)
    return location_takings(spark, table_path, width, first, last)


# Reference SQL with the default parameters.
VENDOR_ACTIVITY_BY_PERIOD_SQL = """
SELECT date_trunc('month', timezone('UTC', tpep_pickup_datetime)) AS period_start, VendorID AS vendorid,
       count(*) AS trips, sum(total_amount) AS total_amount
FROM yellow_trips
WHERE CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2020-12-31'
GROUP BY 1, 2
"""

LOCATION_RANGE_TAKINGS_SQL = """
SELECT PULocationID AS pulocationid, CAST(date_trunc('month', timezone('UTC', tpep_pickup_datetime)) AS DATE) AS pickup_month,
       count(*) AS trips, sum(total_amount) AS total_amount
FROM yellow_trips WHERE PULocationID BETWEEN 100 AND 149 GROUP BY 1, 2
"""
