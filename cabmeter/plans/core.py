"""Core models: the trip fact table and the for-hire trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.columns import year_quarter
from cabmeter.operators.transforms import attach_zone, union_tagged

FACT_COLUMNS = (
    "tripid", "vendorid", "service_type", "ratecodeid",
    "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    "pickup_datetime", "pickup_year", "pickup_quarter", "year_quarter", "pickup_month",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "payment_type_description",
)


def trip_facts(green: DataFrame, yellow: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """Staged green and yellow trips whose both ends lie in a known borough.

    Adds the service label, each end's borough and zone, and calendar parts
    of the pickup.  The zone dimension is filtered first, so the inner joins
    drop orphan ids and the ``Unknown`` borough in one step.
    """
    trips = union_tagged({"Green": green, "Yellow": yellow}, "service_type")
    known = dim_zones.where(F.col("borough") != "Unknown")
    attrs = {"borough": "borough", "zone": "zone"}
    trips = attach_zone(trips, known, "pickup_locationid", "pickup_", attrs,
                        how="inner", zone_key="locationid")
    trips = attach_zone(trips, known, "dropoff_locationid", "dropoff_", attrs,
                        how="inner", zone_key="locationid")
    ts = F.col("pickup_datetime")
    trips = trips.withColumns({
        "pickup_year": F.year(ts),
        "pickup_quarter": F.quarter(ts),
        "year_quarter": year_quarter(ts),
        "pickup_month": F.month(ts),
    })
    return trips.select(*FACT_COLUMNS)


FHV_FACT_COLUMNS = (
    "dispatching_base_num", "pickup_datetime", "dropoff_datetime", "pulocationid",
    "dolocationid", "sr_flag", "affiliated_base_number", "source_file", "yr", "mo",
    "pu_borough", "pu_zone", "pu_service_zone", "do_borough", "do_zone", "do_service_zone",
)


def fhv_trip_facts(staged_fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged for-hire trips with both ends' zone attributes, year and month.

    Location ids arrive as text; a trip is kept only when each id is exactly
    the decimal text of a zone id ('140.0', ' 141', '' and NULL drop the
    row).  The ``Unknown`` borough is kept.
    """
    dim = zones.select(F.col("LocationID").cast("string").alias("_loc_text"),
                       F.col("LocationID").cast("int").alias("_loc_id"),
                       "Borough", "Zone", "service_zone")
    attrs = {"_loc_id": "locationid_int", "Borough": "borough", "Zone": "zone",
             "service_zone": "service_zone"}
    trips = attach_zone(staged_fhv, dim, "pulocationid", "pu_", attrs,
                        how="inner", zone_key="_loc_text")
    trips = attach_zone(trips, dim, "dolocationid", "do_", attrs,
                        how="inner", zone_key="_loc_text")
    trips = trips.withColumns({
        "pulocationid": F.col("pu_locationid_int"),
        "dolocationid": F.col("do_locationid_int"),
        "yr": F.year("pickup_datetime"),
        "mo": F.month("pickup_datetime"),
    })
    return trips.select(*FHV_FACT_COLUMNS)
