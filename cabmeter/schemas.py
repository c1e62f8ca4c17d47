"""Declared schemas of the raw trip files, every field nullable."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _D, _TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Yellow taxi trip file columns, in file order.
YELLOW = _struct(
    ("VendorID", _I), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _I), ("trip_distance", _D), ("RatecodeID", _I),
    ("store_and_fwd_flag", _S), ("PULocationID", _I), ("DOLocationID", _I),
    ("payment_type", _I), ("fare_amount", _D), ("extra", _D), ("mta_tax", _D),
    ("tip_amount", _D), ("tolls_amount", _D), ("improvement_surcharge", _D),
    ("total_amount", _D), ("congestion_surcharge", _D),
)

# Green taxi trip file columns, in file order.
GREEN = _struct(
    ("VendorID", _I), ("lpep_pickup_datetime", _TS), ("lpep_dropoff_datetime", _TS),
    ("store_and_fwd_flag", _S), ("RatecodeID", _I), ("PULocationID", _I),
    ("DOLocationID", _I), ("passenger_count", _I), ("trip_distance", _D),
    ("fare_amount", _D), ("extra", _D), ("mta_tax", _D), ("tip_amount", _D),
    ("tolls_amount", _D), ("ehail_fee", _D), ("improvement_surcharge", _D),
    ("total_amount", _D), ("payment_type", _I), ("trip_type", _I),
    ("congestion_surcharge", _D),
)

# For-hire vehicle trip file columns; location ids arrive as text.
FHV = _struct(
    ("Dispatching_base_num", _S), ("Pickup_datetime", _TS), ("DropOff_datetime", _TS),
    ("PULocationID", _S), ("DOLocationID", _S), ("SR_Flag", _I),
    ("Affiliated_base_number", _S),
)

# High-volume for-hire trip file columns.
HVFHV = _struct(
    ("hvfhs_license_num", _S), ("dispatching_base_num", _S), ("pickup_datetime", _TS),
    ("dropoff_datetime", _TS), ("PULocationID", _I), ("DOLocationID", _I), ("SR_Flag", _S),
)

# Zone lookup columns.
ZONES = _struct(("LocationID", _I), ("Borough", _S), ("Zone", _S), ("service_zone", _S))

# Pickup and drop-off column names of each taxi service.
SERVICE_TIMES = {
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
}

SERVICE_SCHEMAS = {"green": GREEN, "yellow": YELLOW}


def lower_names(schema: T.StructType) -> list[str]:
    return [f.name.lower() for f in schema.fields]
