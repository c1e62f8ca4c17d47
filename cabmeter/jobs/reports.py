"""Report jobs over the raw trip tables.

Each ``*_SQL`` constant states the same report in plain SQL (default
parameters, tables named as in the data folder, times read in UTC); the
tests run it in DuckDB and compare.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.plans import batch, demand, reports
from cabmeter.session import run_folder, use_utc
from cabmeter.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(use_utc(spark), data_dir, name)


def trips_on_day(spark: SparkSession, data_dir: str, day: str = "2019-10-15") -> DataFrame:
    """Yellow trips that started on ``day``."""
    return reports.trips_on_day(_t(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime", day)


TRIPS_ON_DAY_SQL = """
SELECT count(*) AS trips FROM yellow_trips
WHERE CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) = DATE '2019-10-15'
"""


def largest_tip_by_day(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Pickup dates with the largest single yellow-trip tip."""
    return reports.largest_tip_by_day(_t(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime", k)


LARGEST_TIP_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS pickup_date, max(tip_amount) AS max_tip
FROM yellow_trips WHERE tip_amount IS NOT NULL
GROUP BY 1 ORDER BY max_tip DESC, pickup_date ASC LIMIT 1
"""


def top_destination_from_zone(spark: SparkSession, data_dir: str, day: str = "2019-01-14",
                              pattern: str = "%park%") -> DataFrame:
    """Commonest drop-off zone of one day's pickups in zones matching a pattern."""
    return reports.top_destination_from_zone(_t(spark, data_dir, "yellow_trips"),
                                             _t(spark, data_dir, "taxi_zones"),
                                             "tpep_pickup_datetime", day, pattern)


TOP_DESTINATION_FROM_ZONE_SQL = """
SELECT CASE WHEN d.LocationID IS NULL THEN 'Unknown' ELSE d.Zone END AS dropoff_zone, count(*) AS trips
FROM yellow_trips t
JOIN taxi_zones p ON t.PULocationID = p.LocationID
LEFT JOIN taxi_zones d ON t.DOLocationID = d.LocationID
WHERE CAST(timezone('UTC', t.tpep_pickup_datetime) AS DATE) = DATE '2019-01-14'
  AND p.Zone ILIKE '%park%'
GROUP BY 1 ORDER BY trips DESC, dropoff_zone ASC LIMIT 1
"""


def priciest_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-name pair with the highest mean yellow-trip total."""
    return reports.priciest_route(_t(spark, data_dir, "yellow_trips"), _t(spark, data_dir, "taxi_zones"))


PRICIEST_ROUTE_SQL = """
SELECT p.Zone AS pickup_zone, d.Zone AS dropoff_zone, avg(t.total_amount) AS avg_total
FROM yellow_trips t
LEFT JOIN taxi_zones p ON t.PULocationID = p.LocationID
LEFT JOIN taxi_zones d ON t.DOLocationID = d.LocationID
GROUP BY 1, 2 ORDER BY avg_total DESC NULLS LAST, pickup_zone ASC NULLS LAST, dropoff_zone ASC NULLS LAST
LIMIT 1
"""


def distance_bands(spark: SparkSession, data_dir: str, lo: str = "2019-10-01 00:00:00",
                   hi: str = "2019-11-01 00:00:00") -> DataFrame:
    """Green trips per distance band in a period."""
    return reports.distance_bands(_t(spark, data_dir, "green_trips"), "lpep_pickup_datetime",
                                  "lpep_dropoff_datetime", lo, hi)


DISTANCE_BANDS_SQL = """
SELECT CASE WHEN trip_distance <= 1 THEN 'Up to 1 mile'
            WHEN trip_distance <= 3 THEN 'between 1 and 3 miles'
            WHEN trip_distance <= 7 THEN 'between 3 and 7 miles'
            WHEN trip_distance <= 10 THEN 'between 7 and 10 miles'
            WHEN trip_distance > 10 THEN 'Over 10 miles' END AS trip_category,
       count(*) AS trips
FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMPTZ '2019-10-01 00:00:00+00'
  AND lpep_dropoff_datetime < TIMESTAMPTZ '2019-11-01 00:00:00+00'
GROUP BY 1
"""


def longest_distance_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup date of the longest green trip by distance."""
    return reports.longest_distance_day(_t(spark, data_dir, "green_trips"), "lpep_pickup_datetime")


LONGEST_DISTANCE_DAY_SQL = """
SELECT DISTINCT CAST(timezone('UTC', lpep_pickup_datetime) AS DATE) AS pickup_date, trip_distance
FROM green_trips WHERE trip_distance = (SELECT max(trip_distance) FROM green_trips)
"""


def top_pickup_zones_on_day(spark: SparkSession, data_dir: str, day: str = "2019-10-18", k: int = 3,
                            min_total: float | None = None) -> DataFrame:
    """Green pickup zones with the highest takings on a day."""
    return reports.top_pickup_zones_on_day(_t(spark, data_dir, "green_trips"),
                                           _t(spark, data_dir, "taxi_zones"),
                                           "lpep_pickup_datetime", day, k, min_total)


TOP_PICKUP_ZONES_ON_DAY_SQL = """
SELECT z.Zone AS pickup_zone, sum(t.total_amount) AS total_amount
FROM green_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE CAST(timezone('UTC', t.lpep_pickup_datetime) AS DATE) = DATE '2019-10-18'
GROUP BY 1 ORDER BY total_amount DESC NULLS LAST, pickup_zone ASC NULLS LAST LIMIT 3
"""


def largest_tips_from_zone(spark: SparkSession, data_dir: str, zone_name: str | None = None,
                           month: str = "2019-10") -> DataFrame:
    """One pickup zone's green trips in a month with drop-off zones, by tip.

    ``zone_name`` defaults to the zone name of location 75.
    """
    zones = _t(spark, data_dir, "taxi_zones")
    if zone_name is None:
        zone_name = zones.where(F.col("LocationID") == 75).select("Zone").first()[0]
    rows = reports.largest_tips_from_zone(_t(spark, data_dir, "green_trips"), zones,
                                          "lpep_pickup_datetime", zone_name, month)
    return rows.orderBy(F.col("tip_amount").desc_nulls_last())


LARGEST_TIPS_FROM_ZONE_SQL = """
SELECT t.lpep_pickup_datetime AS pickup_datetime, d.Zone AS dropoff_zone, t.tip_amount
FROM green_trips t
JOIN taxi_zones p ON t.PULocationID = p.LocationID
LEFT JOIN taxi_zones d ON t.DOLocationID = d.LocationID
WHERE p.Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = 75)
  AND t.lpep_pickup_datetime >= TIMESTAMPTZ '2019-10-01 00:00:00+00'
  AND t.lpep_pickup_datetime < TIMESTAMPTZ '2019-11-01 00:00:00+00'
"""


def labelled_trips(spark: SparkSession, data_dir: str, how: str = "left") -> DataFrame:
    """Yellow trips with ``Borough / Zone`` labels for both ends."""
    return reports.labelled_trips(_t(spark, data_dir, "yellow_trips"), _t(spark, data_dir, "taxi_zones"),
                                  "tpep_pickup_datetime", "tpep_dropoff_datetime", how)


LABELLED_TRIPS_SQL = """
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.total_amount,
       coalesce(p.Borough, '') || ' / ' || coalesce(p.Zone, '') AS pickup_loc,
       coalesce(d.Borough, '') || ' / ' || coalesce(d.Zone, '') AS dropoff_loc
FROM yellow_trips t
LEFT JOIN taxi_zones p ON t.PULocationID = p.LocationID
LEFT JOIN taxi_zones d ON t.DOLocationID = d.LocationID
"""


def daily_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips per drop-off date, busiest first."""
    return reports.daily_dropoffs(_t(spark, data_dir, "yellow_trips"), "tpep_dropoff_datetime")


DAILY_DROPOFFS_SQL = """
SELECT CAST(timezone('UTC', tpep_dropoff_datetime) AS DATE) AS dropoff_date, count(*) AS trips
FROM yellow_trips GROUP BY 1
"""


def daily_location_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop-off date and location: trips, largest total, most passengers."""
    return reports.daily_location_maxima(_t(spark, data_dir, "yellow_trips"), "tpep_dropoff_datetime")


DAILY_LOCATION_MAXIMA_SQL = """
SELECT CAST(timezone('UTC', tpep_dropoff_datetime) AS DATE) AS dropoff_date, DOLocationID AS dolocationid,
       count(*) AS trips, max(total_amount) AS max_total, max(passenger_count) AS max_passengers
FROM yellow_trips GROUP BY 1, 2
"""


def dropoffs_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips per drop-off borough and zone."""
    return reports.dropoffs_by_zone(_t(spark, data_dir, "yellow_trips"), _t(spark, data_dir, "taxi_zones"))


DROPOFFS_BY_ZONE_SQL = """
SELECT z.Borough AS dropoff_borough, z.Zone AS dropoff_zone, count(*) AS trips
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.DOLocationID = z.LocationID
GROUP BY 1, 2
"""


def trips_by_iso_year(spark: SparkSession, data_dir: str, lo: str = "2020-01-01 00:00:00",
                      hi: str = "2021-01-01 00:00:00", by_month: bool = False) -> DataFrame:
    """Green and yellow trips per ISO week-numbering year of pickup."""
    frames = {"green": (_t(spark, data_dir, "green_trips"), "lpep_pickup_datetime"),
              "yellow": (_t(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime")}
    return reports.trips_by_iso_year(frames, lo, hi, by_month)


TRIPS_BY_ISO_YEAR_SQL = """
SELECT service_type, CAST(isoyear(timezone('UTC', ts)) AS INTEGER) AS iso_year,
       CAST(NULL AS INTEGER) AS month, count(*) AS trips
FROM (SELECT 'green' AS service_type, lpep_pickup_datetime AS ts FROM green_trips
      UNION ALL SELECT 'yellow', tpep_pickup_datetime FROM yellow_trips)
WHERE ts > TIMESTAMPTZ '2020-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2021-01-01 00:00:00+00'
GROUP BY 1, 2, 3
"""


def zero_fare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips with a zero fare."""
    return reports.zero_fare_trips(_t(spark, data_dir, "yellow_trips"))


ZERO_FARE_TRIPS_SQL = "SELECT count(*) FILTER (WHERE fare_amount = 0) AS trips FROM yellow_trips"


def distinct_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct yellow pickup locations."""
    return reports.distinct_pickup_locations(_t(spark, data_dir, "yellow_trips"))


DISTINCT_PICKUP_LOCATIONS_SQL = "SELECT count(DISTINCT PULocationID) AS locations FROM yellow_trips"


def approx_distinct_pickup_times(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct yellow pickup instants."""
    return reports.approx_distinct(_t(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime", rsd,
                                   "approx_pickup_times")


def longest_trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest yellow trip in fractional hours."""
    return reports.longest_trip_hours(_t(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime",
                                      "tpep_dropoff_datetime")


LONGEST_TRIP_HOURS_SQL = """
SELECT max((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3600000000.0) AS max_hours
FROM yellow_trips
"""


def least_frequent_pickup_zones(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Zone names with the fewest yellow pickups."""
    return reports.least_frequent_pickup_zones(_t(spark, data_dir, "yellow_trips"),
                                               _t(spark, data_dir, "taxi_zones"), k)


LEAST_FREQUENT_PICKUP_ZONES_SQL = """
SELECT z.Zone AS pickup_zone, count(*) AS trips
FROM yellow_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY 1 ORDER BY trips ASC, pickup_zone ASC NULLS LAST LIMIT 10
"""


def zones_without_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones no yellow trip starts in."""
    return reports.zones_without_trips(_t(spark, data_dir, "yellow_trips"), _t(spark, data_dir, "taxi_zones"))


ZONES_WITHOUT_TRIPS_SQL = """
SELECT LocationID AS locationid, Borough AS borough, Zone AS zone FROM taxi_zones z
WHERE NOT EXISTS (SELECT 1 FROM yellow_trips t WHERE t.PULocationID = z.LocationID)
"""


def recent_trips(spark: SparkSession, data_dir: str, as_of: str = "2020-12-31", days_back: int = 30) -> DataFrame:
    """Yellow trips in the trailing ``days_back`` days before ``as_of``."""
    rows = reports.recent_trips(_t(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime", as_of, days_back)
    return rows.select(*[F.col(c).alias(c.lower()) for c in rows.columns if c != "source_file"])


RECENT_TRIPS_SQL = """
SELECT VendorID AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID AS ratecodeid, store_and_fwd_flag, PULocationID AS pulocationid,
       DOLocationID AS dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge
FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2020-12-01 00:00:00+00'
"""


def invalid_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file, green and yellow trips that end before they start.

    The failing records are written to the run folder for inspection and
    the counts are taken from the written records.
    """
    folder = run_folder(spark, "invalid_trip_rows")
    checks = {"green": ("green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
              "yellow": ("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime")}
    kept = None
    for service, (table, pickup, dropoff) in checks.items():
        path = f"{folder}/failing_{service}"
        reports.invalid_trip_rows(_t(spark, data_dir, table), pickup, dropoff).write.parquet(path)
        files = spark.read.parquet(path).select("source_file")
        kept = files if kept is None else kept.unionByName(files)
    return reports.failing_rows_per_file(kept)


INVALID_TRIP_ROWS_SQL = """
SELECT source_file, count(*) AS failing_rows FROM (
  SELECT source_file FROM green_trips WHERE lpep_dropoff_datetime < lpep_pickup_datetime
  UNION ALL
  SELECT source_file FROM yellow_trips WHERE tpep_dropoff_datetime < tpep_pickup_datetime)
GROUP BY 1
"""


def dispatch_base_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips with their dispatching base label."""
    return batch.dispatch_base_labels(_t(spark, data_dir, "fhv_trips"))


DISPATCH_BASE_LABELS_SQL = """
WITH b AS (SELECT Dispatching_base_num, Pickup_datetime, trim(substr(Dispatching_base_num, 2)) AS rest
           FROM fhv_trips WHERE Dispatching_base_num IS NOT NULL),
n AS (SELECT *, CASE WHEN regexp_full_match(rest, '[0-9]+') THEN TRY_CAST(rest AS BIGINT) END AS n FROM b)
SELECT Dispatching_base_num AS dispatching_base_num, Pickup_datetime AS pickup_datetime,
       CASE WHEN n IS NOT NULL THEN (CASE WHEN n % 7 = 0 THEN 's/' ELSE 'e/' END)
            || CASE WHEN length(lower(hex(n))) < 3 THEN lpad(lower(hex(n)), 3, '0') ELSE lower(hex(n)) END
       END AS base_label
FROM n
"""


def duration_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips scored in Arrow batches by the stand-in duration model."""
    return batch.duration_batch_scoring(_t(spark, data_dir, "green_trips"))


DURATION_BATCH_SCORING_SQL = """
SELECT VendorID AS vendorid, lpep_pickup_datetime, PULocationID AS pulocationid,
       DOLocationID AS dolocationid, trip_distance, 5 * trip_distance AS predicted_duration
FROM green_trips
"""


def monthly_location_revenue(spark: SparkSession, data_dir: str, output: str | None = None,
                             publish_table: str | None = None) -> DataFrame:
    """Revenue per pickup location, month and service from the raw files.

    Reads the two services from their locations, writes the report as
    Parquet to ``output`` (overwriting) and optionally publishes it as a
    catalog table; returns the written report.
    """
    from cabmeter.sources.files import write_table

    spark = use_utc(spark)
    green = spark.read.parquet(f"{data_dir.rstrip('/')}/green_trips.parquet")
    yellow = spark.read.parquet(f"{data_dir.rstrip('/')}/yellow_trips.parquet")
    report = batch.monthly_location_revenue(batch.align_services(green, yellow))
    output = output or run_folder(spark, "monthly_location_revenue")
    report.write.mode("overwrite").parquet(output)
    written = spark.read.parquet(output)
    if publish_table:
        write_table(written, publish_table, "parquet")
    return written


MONTHLY_LOCATION_REVENUE_SQL = """
WITH t AS (
  SELECT PULocationID, lpep_pickup_datetime AS pickup_datetime, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, improvement_surcharge, total_amount, passenger_count, trip_distance, 'green' AS service_type
  FROM green_trips
  UNION ALL
  SELECT PULocationID, tpep_pickup_datetime, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, improvement_surcharge, total_amount, passenger_count, trip_distance, 'yellow'
  FROM yellow_trips)
SELECT PULocationID AS revenue_zone, date_trunc('month', timezone('UTC', pickup_datetime)) AS revenue_month,
       service_type,
       sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra,
       sum(mta_tax) AS revenue_monthly_mta_tax, sum(tip_amount) AS revenue_monthly_tip_amount,
       sum(tolls_amount) AS revenue_monthly_tolls_amount,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       sum(total_amount) AS revenue_monthly_total_amount,
       avg(passenger_count) AS avg_monthly_passenger_count, avg(trip_distance) AS avg_monthly_trip_distance
FROM t GROUP BY 1, 2, 3
"""


def hourly_service_comparison(spark: SparkSession, data_dir: str, since: str = "2020-01-01 00:00:00") -> DataFrame:
    """Green and yellow hourly revenue and counts per pickup zone side by side.

    Each service's hourly aggregate is written once and read back for the
    join.
    """
    folder = run_folder(spark, "hourly_service_comparison")
    green = batch.hourly_zone_revenue(_t(spark, data_dir, "green_trips"), "lpep_pickup_datetime", since)
    yellow = batch.hourly_zone_revenue(_t(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime", since)
    green.write.mode("overwrite").parquet(f"{folder}/green_hourly")
    yellow.write.mode("overwrite").parquet(f"{folder}/yellow_hourly")
    return batch.hourly_service_comparison(spark.read.parquet(f"{folder}/green_hourly"),
                                           spark.read.parquet(f"{folder}/yellow_hourly"),
                                           _t(spark, data_dir, "taxi_zones"))


HOURLY_SERVICE_COMPARISON_SQL = """
WITH g AS (SELECT date_trunc('hour', timezone('UTC', lpep_pickup_datetime)) AS hour, PULocationID AS zone,
                  sum(total_amount) AS amount, count(*) AS n
           FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMPTZ '2020-01-01 00:00:00+00' GROUP BY 1, 2),
y AS (SELECT date_trunc('hour', timezone('UTC', tpep_pickup_datetime)) AS hour, PULocationID AS zone,
             sum(total_amount) AS amount, count(*) AS n
      FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2020-01-01 00:00:00+00' GROUP BY 1, 2),
j AS (SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone,
             g.amount AS green_amount, g.n AS green_number_records,
             y.amount AS yellow_amount, y.n AS yellow_number_records
      FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone IS NOT DISTINCT FROM y.zone)
SELECT j.*, z.Zone AS zone_name, z.Borough AS borough, z.service_zone
FROM j LEFT JOIN taxi_zones z ON j.zone = z.LocationID
"""


def trip_freshness_check(spark: SparkSession, data_dir: str, as_of: str | None = None,
                         warn_after_hours: float = 6.0, error_after_hours: float = 24.0) -> DataFrame:
    """Age of the newest load of each trip table: ``pass``, ``warn`` or ``error``.

    A table's newest load is the latest modification time of its landed
    files, read from file metadata (no data columns are scanned).  ``as_of``
    defaults to now.
    """
    from cabmeter.operators.quality import check_freshness

    out = None
    for table in ("green_trips", "yellow_trips"):
        loaded = _t(spark, data_dir, table).select(F.col("_metadata.file_modification_time").alias("loaded_at"))
        now = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
        one = check_freshness(loaded, "loaded_at", now, warn_after_hours, error_after_hours)
        one = one.select(F.lit(table).alias("table_name"), "newest_load", "age_hours", "status")
        out = one if out is None else out.unionByName(one)
    return out


def hvfhv_base_trip_dates(spark: SparkSession, data_dir: str, license_num: str | None = None) -> DataFrame:
    """High-volume for-hire trips with dates and dispatch-base labels."""
    return batch.hvfhv_base_trip_dates(_t(spark, data_dir, "hvfhv_trips"), license_num)


HVFHV_BASE_TRIP_DATES_SQL = """
WITH n AS (SELECT *, CASE WHEN regexp_full_match(trim(substr(dispatching_base_num, 2)), '[0-9]+')
                          THEN TRY_CAST(trim(substr(dispatching_base_num, 2)) AS BIGINT) END AS n
           FROM hvfhv_trips)
SELECT CASE WHEN n IS NOT NULL THEN (CASE WHEN n % 7 = 0 THEN 's/' ELSE 'e/' END)
            || CASE WHEN length(lower(hex(n))) < 3 THEN lpad(lower(hex(n)), 3, '0') ELSE lower(hex(n)) END
       END AS base_id,
       CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date,
       CAST(timezone('UTC', dropoff_datetime) AS DATE) AS dropoff_date,
       PULocationID AS pulocationid, DOLocationID AS dolocationid
FROM n
"""


def hourly_zone_revenue(spark: SparkSession, data_dir: str, service: str = "green",
                        since: str = "2020-01-01 00:00:00") -> DataFrame:
    """Total amount and trip count per pickup hour and pickup location of one service.

    A grouped aggregate with a map-side partial step: the key-value reduce of
    (hour, zone) → (amount, count) without leaving the JVM.
    """
    from cabmeter.schemas import SERVICE_TIMES

    return batch.hourly_zone_revenue(_t(spark, data_dir, f"{service}_trips"), SERVICE_TIMES[service][0], since)


HOURLY_ZONE_REVENUE_SQL = """
SELECT date_trunc('hour', timezone('UTC', lpep_pickup_datetime)) AS hour, PULocationID AS zone,
       sum(total_amount) AS amount, count(*) AS number_records
FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
GROUP BY 1, 2
"""


def daily_zone_demand(spark: SparkSession, data_dir: str, first: str = "2019-01-01", last: str = "2020-12-31") -> DataFrame:
    """Pickups per zone and day over all services, quiet days included, with the week before."""
    zones = read_table(spark, data_dir, "taxi_zones")
    tables = {"green": ("green_trips", "lpep_pickup_datetime"), "yellow": ("yellow_trips", "tpep_pickup_datetime"),
              "for_hire": ("fhv_trips", "Pickup_datetime")}
    pickups = [demand.daily_pickups(read_table(spark, data_dir, name), zones, pickup, service)
               for service, (name, pickup) in tables.items()]
    return demand.daily_zone_demand(zones, pickups[0].unionByName(pickups[1]).unionByName(pickups[2]), first, last)


def zone_demand_forecast(spark: SparkSession, data_dir: str, first_day: str = "2020-12-01", days: int = 31) -> DataFrame:
    """Daily pickups of every zone from ``first_day`` on: what earlier trips let expect, beside what happened."""
    last = (date.fromisoformat(first_day) + timedelta(days - 1)).isoformat()
    counts = daily_zone_demand(spark, data_dir, "2019-01-01", last).select("locationid", "day", "total_count")
    return demand.forecast_demand(counts, first_day)


DAILY_ZONE_DEMAND_SQL = """
WITH p AS (
  SELECT CAST(PULocationID AS VARCHAR) AS id, CAST(timezone('UTC', lpep_pickup_datetime) AS DATE) AS day, 'g' AS s FROM green_trips
  UNION ALL SELECT CAST(PULocationID AS VARCHAR), CAST(timezone('UTC', tpep_pickup_datetime) AS DATE), 'y' FROM yellow_trips
  UNION ALL SELECT PULocationID, CAST(timezone('UTC', Pickup_datetime) AS DATE), 'f' FROM fhv_trips),
c AS (
  SELECT LocationID AS locationid, CAST(d AS DATE) AS day, count(*) FILTER (WHERE s = 'g') AS green_count,
         count(*) FILTER (WHERE s = 'y') AS yellow_count, count(*) FILTER (WHERE s = 'f') AS for_hire_count, count(s) AS total_count
  FROM taxi_zones CROSS JOIN generate_series(DATE '2019-01-01', DATE '2020-12-31', INTERVAL 1 DAY) AS days(d)
  LEFT JOIN p ON p.id = CAST(LocationID AS VARCHAR) AND p.day = CAST(d AS DATE) GROUP BY 1, 2)
SELECT *, lag(total_count, 7) OVER w AS count_week_before,
       CASE WHEN row_number() OVER w > 7 THEN
         avg(total_count) OVER (PARTITION BY locationid ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS mean_previous_week
FROM c WINDOW w AS (PARTITION BY locationid ORDER BY day)
"""
