"""Analytical reports over raw trip tables and the zone lookup.

Each report takes DataFrames and parameters (dates, names, limits) and
returns a DataFrame; dates are UTC calendar dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.columns import (bucketize, concat_label, elapsed_hours, iso_year,
                                        minute_boundaries)
from cabmeter.operators.transforms import attach_zone, recent_rows, top_k


def _day_bounds(day: str):
    lo = F.to_date(F.lit(day)).cast("timestamp")
    return lo, F.timestamp_add("DAY", F.lit(1), lo)


def on_day(ts: str, day: str):
    """Pickup on a UTC date, as a range on the raw timestamp so Parquet can skip row groups."""
    lo, hi = _day_bounds(day)
    return (F.col(ts) >= lo) & (F.col(ts) < hi)


def trips_on_day(trips: DataFrame, ts: str, day: str) -> DataFrame:
    """Number of trips that started on ``day``."""
    return trips.where(on_day(ts, day)).agg(F.count(F.lit(1)).alias("trips"))


def largest_tip_by_day(trips: DataFrame, ts: str, k: int = 1) -> DataFrame:
    """The ``k`` pickup dates with the largest single tip; ties go to the earlier date."""
    daily = (trips.where(F.col("tip_amount").isNotNull())
             .groupBy(F.to_date(ts).alias("pickup_date"))
             .agg(F.max("tip_amount").alias("max_tip")))
    return top_k(daily, [F.col("max_tip").desc(), F.col("pickup_date").asc()], k)


def top_destination_from_zone(trips: DataFrame, zones: DataFrame, ts: str, day: str,
                              pattern: str = "%park%") -> DataFrame:
    """Commonest drop-off zone of trips picked up on ``day`` in zones matching ``pattern``.

    The pattern is a case-insensitive LIKE; a drop-off id missing from the
    lookup counts as ``Unknown``, while a known zone without a name stays NULL.
    """
    pickup_ids = zones.where(F.col("Zone").ilike(pattern)).select(F.col("LocationID").alias("_pu"))
    picked = trips.where(on_day(ts, day)).join(pickup_ids,
                                               F.col("PULocationID") == F.col("_pu"), "left_semi")
    named = attach_zone(picked, zones, "DOLocationID", "dropoff_", {"Zone": "zone", "LocationID": "id"})
    name = F.when(F.col("dropoff_id").isNull(), "Unknown").otherwise(F.col("dropoff_zone"))
    counts = (named.groupBy(name.alias("dropoff_zone"))
              .agg(F.count(F.lit(1)).alias("trips")))
    return top_k(counts, [F.col("trips").desc(), F.col("dropoff_zone").asc()], 1)


def priciest_route(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup/drop-off zone-name pair with the highest mean total amount."""
    named = attach_zone(trips, zones, "PULocationID", "pickup_", {"Zone": "zone"})
    named = attach_zone(named, zones, "DOLocationID", "dropoff_", {"Zone": "zone"})
    pairs = named.groupBy("pickup_zone", "dropoff_zone").agg(F.avg("total_amount").alias("avg_total"))
    return top_k(pairs, [F.col("avg_total").desc_nulls_last(), F.col("pickup_zone").asc_nulls_last(),
                         F.col("dropoff_zone").asc_nulls_last()], 1)


# Distance band upper edges in miles and the band labels.
DISTANCE_EDGES = (1, 3, 7, 10)
DISTANCE_LABELS = ("Up to 1 mile", "between 1 and 3 miles", "between 3 and 7 miles",
                   "between 7 and 10 miles", "Over 10 miles")


def distance_bands(trips: DataFrame, pickup: str, dropoff: str, lo: str, hi: str) -> DataFrame:
    """Trips per distance band for pickups at or after ``lo`` and drop-offs before ``hi``."""
    rows = trips.where((F.col(pickup) >= F.lit(lo).cast("timestamp"))
                       & (F.col(dropoff) < F.lit(hi).cast("timestamp")))
    band = bucketize("trip_distance", DISTANCE_EDGES, DISTANCE_LABELS).alias("trip_category")
    return rows.groupBy(band).agg(F.count(F.lit(1)).alias("trips"))


def longest_distance_day(trips: DataFrame, ts: str) -> DataFrame:
    """Pickup dates holding a trip with the largest distance."""
    longest = trips.agg(F.max("trip_distance").alias("_max"))
    hits = trips.join(longest, F.col("trip_distance") == F.col("_max"), "inner")
    return hits.select(F.to_date(ts).alias("pickup_date"), "trip_distance").distinct()


def top_pickup_zones_on_day(trips: DataFrame, zones: DataFrame, ts: str, day: str, k: int = 3,
                            min_total: float | None = None) -> DataFrame:
    """Pickup zones with the highest takings on ``day``; optionally above ``min_total``."""
    named = attach_zone(trips.where(on_day(ts, day)), zones, "PULocationID", "pickup_", {"Zone": "zone"})
    totals = named.groupBy("pickup_zone").agg(F.sum("total_amount").alias("total_amount"))
    if min_total is not None:
        totals = totals.where(F.col("total_amount") > min_total)
    return top_k(totals, [F.col("total_amount").desc_nulls_last(), F.col("pickup_zone").asc_nulls_last()], k)


def largest_tips_from_zone(trips: DataFrame, zones: DataFrame, ts: str, zone_name: str,
                           month: str) -> DataFrame:
    """One pickup zone's trips in a month with their drop-off zone, by tip."""
    lo = F.to_date(F.lit(f"{month}-01")).cast("timestamp")
    hi = F.timestamp_add("MONTH", F.lit(1), lo)
    ids = zones.where(F.col("Zone") == zone_name).select(F.col("LocationID").alias("_pu"))
    rows = (trips.where((F.col(ts) >= lo) & (F.col(ts) < hi))
            .join(ids, F.col("PULocationID") == F.col("_pu"), "left_semi"))
    named = attach_zone(rows, zones, "DOLocationID", "dropoff_", {"Zone": "zone"})
    return named.select(F.col(ts).alias("pickup_datetime"), "dropoff_zone", "tip_amount")


def labelled_trips(trips: DataFrame, zones: DataFrame, pickup: str, dropoff: str,
                   how: str = "left") -> DataFrame:
    """Trip times and total with a ``Borough / Zone`` label for each end.

    ``how`` is ``left`` (every trip), ``inner`` (both ids known) or
    ``implicit``: the inner form written as a comma join with the equalities
    in the filter, which Catalyst plans as the same equi-join.
    """
    attrs = {"Borough": "borough", "Zone": "zone"}
    if how == "implicit":
        pu = zones.select(F.col("LocationID").alias("_pu"), F.col("Borough").alias("pu_borough"),
                          F.col("Zone").alias("pu_zone"))
        do = zones.select(F.col("LocationID").alias("_do"), F.col("Borough").alias("do_borough"),
                          F.col("Zone").alias("do_zone"))
        named = (trips.crossJoin(pu).crossJoin(do)
                 .where((F.col("PULocationID") == F.col("_pu")) & (F.col("DOLocationID") == F.col("_do"))))
    else:
        named = attach_zone(trips, zones, "PULocationID", "pu_", attrs, how=how)
        named = attach_zone(named, zones, "DOLocationID", "do_", attrs, how=how)
    return named.select(pickup, dropoff, "total_amount",
                        concat_label(["pu_borough", "pu_zone"]).alias("pickup_loc"),
                        concat_label(["do_borough", "do_zone"]).alias("dropoff_loc"))


def daily_dropoffs(trips: DataFrame, dropoff: str) -> DataFrame:
    """Trips per drop-off date, busiest first."""
    return (trips.groupBy(F.to_date(dropoff).alias("dropoff_date"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(F.col("trips").desc(), F.col("dropoff_date").asc()))


def daily_location_maxima(trips: DataFrame, dropoff: str) -> DataFrame:
    """Per drop-off date and location: trips, largest total, most passengers."""
    return trips.groupBy(F.to_date(dropoff).alias("dropoff_date"),
                         F.col("DOLocationID").alias("dolocationid")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.max("total_amount").alias("max_total"),
        F.max("passenger_count").alias("max_passengers"))


def dropoffs_by_zone(trips: DataFrame, zones: DataFrame, include_empty_zones: bool = False) -> DataFrame:
    """Trips per drop-off borough and zone name (both NULL for unknown ids).

    With ``include_empty_zones`` the zones are right-joined to per-id counts,
    so zones without trips appear with 0.
    """
    if include_empty_zones:
        per_id = trips.groupBy("DOLocationID").agg(F.count(F.lit(1)).alias("_n"))
        dim = zones.select(F.col("LocationID").alias("_id"), F.col("Borough").alias("dropoff_borough"),
                           F.col("Zone").alias("dropoff_zone"))
        named = per_id.join(dim, per_id.DOLocationID == dim._id, "right")
        return named.groupBy("dropoff_borough", "dropoff_zone").agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("trips"))
    named = attach_zone(trips, zones, "DOLocationID", "dropoff_", {"Borough": "borough", "Zone": "zone"})
    return named.groupBy("dropoff_borough", "dropoff_zone").agg(F.count(F.lit(1)).alias("trips"))


def trips_by_iso_year(frames: dict[str, tuple[DataFrame, str]], lo: str, hi: str,
                      by_month: bool = False) -> DataFrame:
    """Trips per service and ISO week-numbering year of pickup (optionally per month).

    ``frames`` maps a service label to its trips and pickup column; the
    bounds are exclusive.
    """
    out = None
    for service, (trips, ts) in frames.items():
        rows = trips.where((F.col(ts) > F.lit(lo).cast("timestamp")) & (F.col(ts) < F.lit(hi).cast("timestamp")))
        month = F.month(ts) if by_month else F.lit(None).cast("int")
        one = rows.select(F.lit(service).alias("service_type"), iso_year(ts).cast("int").alias("iso_year"),
                          month.alias("month"))
        out = one if out is None else out.unionByName(one)
    return out.groupBy("service_type", "iso_year", "month").agg(F.count(F.lit(1)).alias("trips"))


def zero_fare_trips(trips: DataFrame) -> DataFrame:
    """Number of trips with a fare of exactly zero."""
    return trips.agg(F.count_if(F.col("fare_amount") == 0).alias("trips"))


def distinct_pickup_locations(trips: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL pickup location ids."""
    return trips.agg(F.count_distinct("PULocationID").alias("locations"))


def approx_distinct(trips: DataFrame, col: str, rsd: float = 0.02, name: str = "approx") -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-NULL values of ``col``."""
    return trips.agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def longest_trip_hours(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Longest duration in fractional hours."""
    return trips.agg(F.max(elapsed_hours(pickup, dropoff)).alias("max_hours"))


def least_frequent_pickup_zones(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Zone names with the fewest pickups, counting only ids in the lookup."""
    named = attach_zone(trips, zones, "PULocationID", "pickup_", {"Zone": "zone"}, how="inner")
    counts = named.groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("trips"))
    return top_k(counts, [F.col("trips").asc(), F.col("pickup_zone").asc_nulls_last()], k)


def zones_without_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Zones that no trip starts in."""
    used = trips.where(F.col("PULocationID").isNotNull()).select(F.col("PULocationID").alias("_pu")).distinct()
    return (zones.join(used, zones.LocationID == used._pu, "left_anti")
            .select(F.col("LocationID").alias("locationid"), F.col("Borough").alias("borough"),
                    F.col("Zone").alias("zone")))


def recent_trips(trips: DataFrame, ts: str, as_of: str, days_back: int = 30) -> DataFrame:
    """Trips picked up at or after midnight of ``as_of`` minus ``days_back`` days."""
    return recent_rows(trips, ts, as_of, days_back)


def invalid_trip_rows(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Failing records of the custom check: drop-off before pickup."""
    return trips.where(F.col(dropoff) < F.col(pickup))


def failing_rows_per_file(failing: DataFrame) -> DataFrame:
    return failing.groupBy("source_file").agg(F.count(F.lit(1)).alias("failing_rows"))


def mean_trip_minutes(rides: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Mean number of minute boundaries crossed per ride; rides missing a time are skipped."""
    rows = rides.where(F.col(pickup).isNotNull() & F.col(dropoff).isNotNull())
    return rows.agg(F.avg(minute_boundaries(pickup, dropoff).cast("double")).alias("avg_minutes"))
