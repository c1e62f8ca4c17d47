"""Marts over the trip facts and the for-hire trip table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.columns import elapsed_seconds, growth_ratio
from cabmeter.operators.transforms import nth_per_group, rank_extremes

REVENUE_SUMS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_ehail_fee": "ehail_fee",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
}


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone name and service.

    Sums of the eight money columns (decimal, NULLs skipped), the trip count
    and the mean passenger count and distance.  One hash aggregation with a
    map-side partial step, so only one row per group and task is shuffled.
    """
    month = F.date_trunc("month", F.col("pickup_datetime")).alias("revenue_month")
    return facts.groupBy(F.col("pickup_zone").alias("revenue_zone"), month, "service_type").agg(
        *[F.sum(src).alias(dst) for dst, src in REVENUE_SUMS.items()],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.avg(F.col("passenger_count").cast("double")).alias("avg_monthly_passenger_count"),
        F.avg(F.col("trip_distance").cast("double")).alias("avg_monthly_trip_distance"),
    )


def quarterly_revenue_yoy(facts: DataFrame, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Revenue per service and quarter next to the same quarter a year earlier.

    The comparison is matched by calendar, not by position: a window over
    (service, quarter) ordered by year with a frame of exactly one year back
    finds the same quarter of the previous year, or nothing when that
    quarter is missing.  The quarterly aggregate is computed once.
    """
    from pyspark.sql import Window

    quarters = (facts.where(F.col("pickup_year").isin(list(years)))
                .groupBy("service_type", "year_quarter", "pickup_year", "pickup_quarter")
                .agg(F.sum("total_amount").alias("quarterly_revenue")))
    year_back = (Window.partitionBy("service_type", "pickup_quarter").orderBy("pickup_year")
                 .rangeBetween(-1, -1))
    compared = quarters.select(
        "service_type", "year_quarter", "quarterly_revenue",
        F.first("year_quarter").over(year_back).alias("yoy_comparison"),
        F.first("quarterly_revenue").over(year_back).alias("yoy_comparison_rev"))
    return compared.withColumn("yoy_rev_growth", growth_ratio("quarterly_revenue", "yoy_comparison_rev"))


def best_worst_quarters(yoy: DataFrame, year: int = 2020) -> DataFrame:
    """Highest and lowest growth quarter of ``year`` per service, ties kept."""
    rows = yoy.where(F.col("year_quarter").startswith(f"{year}/") & F.col("yoy_rev_growth").isNotNull())
    out = rank_extremes(rows.select("service_type", "year_quarter", "yoy_rev_growth"),
                        ["service_type"], "yoy_rev_growth")
    return out.select("service_type", "year_quarter", "extreme", "yoy_rev_growth")


def monthly_fare_percentiles(facts: DataFrame, period: tuple[int, int] | None = None) -> DataFrame:
    """p97, p95 and p90 fare per service and month over valid cash and card trips.

    Exact percentiles in one grouped aggregate; each group keeps a count per
    distinct fare, and fares repeat heavily, so the state stays small.
    """
    valid = facts.where(
        (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
        & F.lower(F.col("payment_type_description")).isin("cash", "credit card"))
    if period is not None:
        valid = valid.where((F.col("pickup_year") == period[0]) & (F.col("pickup_month") == period[1]))
    fare = F.col("fare_amount").cast("double")
    pct = F.percentile(fare, F.array(F.lit(0.97), F.lit(0.95), F.lit(0.90)))
    out = valid.groupBy("service_type", "pickup_year", "pickup_month").agg(pct.alias("_p"))
    return out.select("service_type", "pickup_year", "pickup_month",
                      F.col("_p")[0].alias("percentile_97"),
                      F.col("_p")[1].alias("percentile_95"),
                      F.col("_p")[2].alias("percentile_90"))


def _route_durations(fhv_facts: DataFrame, period: tuple[int, int] | None) -> DataFrame:
    """Distinct whole-second durations per route and month with their counts."""
    rows = fhv_facts.where(F.col("dropoff_datetime").isNotNull())
    if period is not None:
        rows = rows.where((F.col("yr") == period[0]) & (F.col("mo") == period[1]))
    rows = rows.withColumn("trip_duration", elapsed_seconds("pickup_datetime", "dropoff_datetime"))
    return rows.groupBy("yr", "mo", "pulocationid", "dolocationid", "trip_duration").agg(
        F.count(F.lit(1)).alias("_n"), F.first("pu_zone").alias("pu_zone"),
        F.first("do_zone").alias("do_zone"))


def route_travel_time_p90(fhv_facts: DataFrame, period: tuple[int, int] | None = None) -> DataFrame:
    """90th percentile trip seconds per month and pickup/drop-off location pair.

    Durations are first counted per distinct value (a map-side reduced
    aggregate), then the percentile is taken over the weighted values, so a
    busy route never ships its raw rows to one task.
    """
    counted = _route_durations(fhv_facts, period)
    p90 = F.percentile(F.col("trip_duration").cast("double"), F.lit(0.9), F.col("_n"))
    return counted.groupBy("yr", "mo", "pulocationid", "dolocationid").agg(
        F.first("pu_zone").alias("pu_zone"), F.first("do_zone").alias("do_zone"),
        p90.alias("percentile_90_trip_duration"))


def route_duration_p90_rows(fhv_facts: DataFrame, period: tuple[int, int] | None = None) -> DataFrame:
    """Every distinct duration of a route and month with that route-month's p90."""
    from pyspark.sql import Window

    counted = _route_durations(fhv_facts, period)
    w = Window.partitionBy("yr", "mo", "pulocationid", "dolocationid")
    p90 = F.percentile(F.col("trip_duration").cast("double"), F.lit(0.9), F.col("_n")).over(w)
    return counted.select("yr", "mo", "pulocationid", "dolocationid", "trip_duration",
                          p90.alias("percentile_90_trip_duration"))


def nth_slowest_destination(p90: DataFrame, year: int = 2019, month: int = 11, n: int = 2,
                            pickup_zones: Sequence[str] | None = None) -> DataFrame:
    """Per pickup zone name, the drop-off zones whose p90 ranks n-th longest."""
    rows = p90.where((F.col("yr") == year) & (F.col("mo") == month))
    if pickup_zones is not None:
        rows = rows.where(F.col("pu_zone").isin(list(pickup_zones)))
    ranked = nth_per_group(rows, ["pu_zone"], "percentile_90_trip_duration", n)
    return ranked.select("pu_zone", "pulocationid", "dolocationid", "do_zone",
                         "percentile_90_trip_duration")
