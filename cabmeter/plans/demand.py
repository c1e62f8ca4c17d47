"""Daily pickups per zone: a calendar for every zone, filled with counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERVICES = ("green", "yellow", "for_hire")


def day_number(day: str) -> Column:
    return F.unix_date(F.col(day)).cast("long")


def daily_pickups(trips: DataFrame, zones: DataFrame, pickup: str, service: str) -> DataFrame:
    """Trips per pickup zone and day of one service, for ids that are exactly those of a zone.

    Text ids must be the decimal digits of the zone id.
    """
    counts = trips.groupBy(F.col("PULocationID").cast("string").alias("_id"), F.to_date(pickup).alias("day")).agg(
        F.count("*").alias("trips"))
    ids = zones.select(F.col("LocationID").cast("int").alias("locationid"), F.col("LocationID").cast("string").alias("_id"))
    return counts.join(ids, "_id").select("locationid", "day", "trips", F.lit(service).alias("service"))


def daily_zone_demand(zones: DataFrame, pickups: DataFrame, first: str, last: str) -> DataFrame:
    """One row per zone and day from ``first`` to ``last``, quiet days included.

    ``pickups`` has (locationid, day, trips, service).  The history columns are
    NULL on the first seven days.  Windows go over days, not rows, and hold one
    zone's calendar each.
    """
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    calendar = zones.select(F.col("LocationID").cast("int").alias("locationid"), F.explode(F.sequence(start, end)).alias("day"))
    counts = pickups.where(F.col("day").between(start, end)).groupBy("locationid", "day").agg(
        *[F.sum(F.when(F.col("service") == s, F.col("trips"))).alias(f"{s}_count") for s in SERVICES])
    names = [f"{s}_count" for s in SERVICES]
    rows = calendar.join(counts, ["locationid", "day"], "left").fillna(0, names)
    rows = rows.withColumn("total_count", sum((F.col(c) for c in names[1:]), F.col(names[0])))
    days = Window.partitionBy("locationid").orderBy(day_number("day"))
    week = days.rangeBetween(-7, -1)
    return rows.select("locationid", "day", *names, "total_count",
                       F.max("total_count").over(days.rangeBetween(-7, -7)).alias("count_week_before"),
                       F.when(F.date_sub("day", 7) >= start, F.avg("total_count").over(week)).alias("mean_previous_week"))


def forecast_demand(counts: DataFrame, first_day: str, weeks: int = 8) -> DataFrame:
    """Expected pickups per zone and day from ``first_day`` on, beside the actual ones.

    The forecast is the zone's mean over the last ``weeks`` weeks times the share
    that this weekday has in the pickups of all zones in that time.  A zone alone
    has too few trips to show its own week.
    """
    start, weekday = F.lit(first_day).cast("date"), F.weekday("day")
    recent = counts.where((F.col("day") < start) & (F.col("day") >= F.date_sub(start, 7 * weeks)))
    level = recent.groupBy("locationid").agg(F.avg("total_count").alias("level"))
    week = recent.groupBy(weekday.alias("weekday")).agg(F.avg("total_count").alias("typical"))
    overall = Window.partitionBy(F.lit(0))  # seven rows
    week = week.select("weekday", F.coalesce(F.try_divide("typical", F.avg("typical").over(overall)), F.lit(1.0)).alias("factor"))
    rows = counts.where(F.col("day") >= start).withColumn("weekday", weekday)
    forecast = F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0))
    return rows.join(level, "locationid", "left").join(week, "weekday", "left").select(
        "locationid", "day", F.col("total_count").alias("actual_count"), forecast.alias("forecast_count"))
