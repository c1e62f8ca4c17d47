"""Batch reports over the raw service files."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.functions.columns import dispatch_base_label
from cabmeter.operators.transforms import attach_zone, union_common_columns
from cabmeter.schemas import SERVICE_TIMES
from cabmeter.session import ship_package


def align_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Green and yellow rows on their common columns, times renamed, service tagged."""
    renamed = {}
    for service, df in (("green", green), ("yellow", yellow)):
        pickup, dropoff = SERVICE_TIMES[service]
        renamed[service] = df.withColumnsRenamed({pickup: "pickup_datetime", dropoff: "dropoff_datetime"})
    common = union_common_columns([renamed["green"], renamed["yellow"]]).columns
    return (renamed["green"].select(*common).withColumn("service_type", F.lit("green"))
            .unionByName(renamed["yellow"].select(*common).withColumn("service_type", F.lit("yellow"))))


LOCATION_REVENUE_SUMS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
}


def monthly_location_revenue(trips: DataFrame) -> DataFrame:
    """Revenue per pickup location id, pickup month and service over aligned raw rows."""
    return trips.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        F.date_trunc("month", "pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        *[F.sum(F.col(src).cast("double")).alias(dst) for dst, src in LOCATION_REVENUE_SUMS.items()],
        F.avg(F.col("passenger_count").cast("double")).alias("avg_monthly_passenger_count"),
        F.avg(F.col("trip_distance").cast("double")).alias("avg_monthly_trip_distance"),
    )


def hourly_zone_revenue(trips: DataFrame, pickup: str, since: str) -> DataFrame:
    """Total amount and row count per pickup hour and pickup location."""
    return (trips.where(F.col(pickup) >= F.lit(since).cast("timestamp"))
            .groupBy(F.date_trunc("hour", pickup).alias("hour"), F.col("PULocationID").alias("zone"))
            .agg(F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("number_records")))


def hourly_service_comparison(green_hourly: DataFrame, yellow_hourly: DataFrame,
                              zones: DataFrame) -> DataFrame:
    """Green and yellow hourly figures side by side, with zone attributes.

    A full outer join on (hour, zone) keeps keys present in either side; the
    zone key is compared NULL-safely so a NULL zone is a key of its own.
    """
    g = green_hourly.select(F.col("hour").alias("_gh"), F.col("zone").alias("_gz"),
                            F.col("amount").alias("green_amount"),
                            F.col("number_records").alias("green_number_records"))
    y = yellow_hourly.select(F.col("hour").alias("_yh"), F.col("zone").alias("_yz"),
                             F.col("amount").alias("yellow_amount"),
                             F.col("number_records").alias("yellow_number_records"))
    both = g.join(y, (g._gh == y._yh) & g._gz.eqNullSafe(y._yz), "full")
    both = both.select(F.coalesce("_gh", "_yh").alias("hour"), F.coalesce("_gz", "_yz").alias("zone"),
                       "green_amount", "green_number_records", "yellow_amount", "yellow_number_records")
    attrs = {"Zone": "zone_name", "Borough": "borough", "service_zone": "service_zone"}
    return attach_zone(both, zones, "zone", "", attrs)


def dispatch_base_labels(fhv: DataFrame) -> DataFrame:
    """Label each for-hire trip's dispatching base (see ``dispatch_base_label``)."""
    return fhv.where(F.col("Dispatching_base_num").isNotNull()).select(
        F.col("Dispatching_base_num").alias("dispatching_base_num"),
        F.col("Pickup_datetime").alias("pickup_datetime"),
        dispatch_base_label("Dispatching_base_num").alias("base_label"))


def score_batches(df: DataFrame, predict: Callable[[pd.DataFrame], pd.Series],
                  output_col: str, output_type: T.DataType = T.DoubleType()) -> DataFrame:
    """Apply a pandas model to Arrow batches of each partition.

    ``predict`` gets a pandas frame of ``df``'s columns and returns one value
    per row; the result is ``df`` plus ``output_col``.  Select only the
    columns the model needs before calling, so the scan stays pruned.
    """
    ship_package(df.sparkSession)
    schema = T.StructType(df.schema.fields + [T.StructField(output_col, output_type, True)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pdf.reset_index(drop=True)
            out[output_col] = pd.Series(predict(out)).reset_index(drop=True)
            yield out

    return df.mapInPandas(run, schema)


def duration_stand_in(pdf: pd.DataFrame) -> pd.Series:
    """Stand-in duration model: five times the distance."""
    return pdf["trip_distance"].astype("float64") * 5.0


def duration_batch_scoring(green: DataFrame) -> DataFrame:
    """Score green trips in batches with the stand-in duration model."""
    rows = green.select(F.col("VendorID").alias("vendorid"), "lpep_pickup_datetime",
                        F.col("PULocationID").alias("pulocationid"),
                        F.col("DOLocationID").alias("dolocationid"), "trip_distance")
    return score_batches(rows, duration_stand_in, "predicted_duration")


def hvfhv_base_trip_dates(hvfhv: DataFrame, license_num: str | None = None) -> DataFrame:
    """High-volume for-hire trips with pickup/drop-off dates and the base label.

    Optionally only one licence's trips (e.g. ``HV0003``).
    """
    rows = hvfhv if license_num is None else hvfhv.where(F.col("hvfhs_license_num") == license_num)
    return rows.select(
        dispatch_base_label("dispatching_base_num").alias("base_id"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.to_date("dropoff_datetime").alias("dropoff_date"),
        F.col("PULocationID").alias("pulocationid"),
        F.col("DOLocationID").alias("dolocationid"))
