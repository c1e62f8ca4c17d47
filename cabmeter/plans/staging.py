"""Staging models: cleaned green, yellow and for-hire trips, and the zone dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.functions.columns import decode_payment_type, surrogate_key
from cabmeter.operators.transforms import dedupe
from cabmeter.schemas import SERVICE_TIMES

MONEY = T.DecimalType(18, 2)
MONEY_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "ehail_fee", "improvement_surcharge", "total_amount")

STAGED_COLUMNS = (
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", *MONEY_COLUMNS, "payment_type", "payment_type_description",
)


def _stage_taxi(raw: DataFrame, service: str) -> DataFrame:
    pickup, dropoff = SERVICE_TIMES[service]
    if service == "yellow":
        raw = raw.withColumns({"trip_type": F.lit(1), "ehail_fee": F.lit(0.0)})
    present = raw.where(F.col("VendorID").isNotNull())
    # One row per vendor and pickup time: the first by every other raw column.
    kept = dedupe(present, ["VendorID", pickup])
    staged = kept.select(
        surrogate_key(kept, ["VendorID", pickup]).alias("tripid"),
        F.col("VendorID").cast("int").alias("vendorid"),
        F.col("RatecodeID").cast("int").alias("ratecodeid"),
        F.col("PULocationID").cast("int").alias("pickup_locationid"),
        F.col("DOLocationID").cast("int").alias("dropoff_locationid"),
        F.col(pickup).cast("timestamp").alias("pickup_datetime"),
        F.col(dropoff).cast("timestamp").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast(MONEY).alias("trip_distance"),
        F.col("trip_type").cast("int").alias("trip_type"),
        *[F.col(c).cast(MONEY).alias(c) for c in MONEY_COLUMNS],
        F.coalesce(F.col("payment_type").cast("int"), F.lit(0)).alias("payment_type"),
    )
    return staged.withColumn("payment_type_description", decode_payment_type("payment_type"))


def stage_green(raw: DataFrame) -> DataFrame:
    """Green trips in the staged 21-column form.

    Drops rows without a vendor, keeps one row per vendor and pickup time,
    adds the trip id, casts money and distance to decimal(18,2), defaults a
    missing payment type to 0 and describes it.
    """
    return _stage_taxi(raw, "green")


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Yellow trips in the staged form; trip type is 1 and the e-hail fee 0."""
    return _stage_taxi(raw, "yellow")


def stage_fhv(raw: DataFrame) -> DataFrame:
    """For-hire trips without a dispatching base dropped; copies deliberately kept."""
    return raw.where(F.col("Dispatching_base_num").isNotNull()).select(
        F.col("Dispatching_base_num").alias("dispatching_base_num"),
        F.col("Pickup_datetime").alias("pickup_datetime"),
        F.col("DropOff_datetime").alias("dropoff_datetime"),
        F.col("PULocationID").alias("pulocationid"),
        F.col("DOLocationID").alias("dolocationid"),
        F.col("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
        F.col("source_file"),
    )


def zone_dimension(lookup: DataFrame) -> DataFrame:
    """Zone lookup with ``Boro`` renamed ``Green`` in the service zone."""
    return lookup.select(
        F.col("LocationID").cast("int").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )
