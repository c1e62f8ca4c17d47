"""Build the staging, core and mart models from the raw trip tables.

Staging models are views (lazy DataFrames); core models and marts are stored
as Parquet tables in one folder per run, each written once and read back by
the models that depend on it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.operators import quality
from cabmeter.plans import core, marts, staging
from cabmeter.session import run_folder, use_utc
from cabmeter.sources.tables import read_table


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as a Parquet table at ``path`` and return the stored table.

    With ``partition_by`` the table is split into folders by those columns
    (rebalanced so a large value spreads over several files), and filters on
    them read only the matching folders.  Columns keep their order.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class ModelRun:
    """The models of one build, each table written at most once per run."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str | None = None,
                 facts: dict[str, str | None] | None = None):
        """``facts`` names core models that only feed one mart.

        One with a path is stored there already and is read; one without is
        computed within the mart, not written.
        """
        self.spark = use_utc(spark)
        self.data_dir = data_dir
        self.folder = folder or run_folder(spark, "models")
        self._tables: dict[str, DataFrame] = {
            name: self.spark.read.parquet(path) for name, path in (facts or {}).items() if path}
        self._inline = {"dim_zones", *facts} if facts else set()

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _table(self, name: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
        if name in self._inline and name not in self._tables:
            return build()
        if name not in self._tables:
            self._tables[name] = materialize(build(), f"{self.folder}/{name}", partition_by)
        return self._tables[name]

    # staging: views
    def stg_green_tripdata(self) -> DataFrame:
        return staging.stage_green(self.raw("green_trips"))

    def stg_yellow_tripdata(self) -> DataFrame:
        return staging.stage_yellow(self.raw("yellow_trips"))

    def stg_fhv(self) -> DataFrame:
        return staging.stage_fhv(self.raw("fhv_trips"))

    # core: tables
    def dim_zones(self) -> DataFrame:
        return self._table("dim_zones", lambda: staging.zone_dimension(self.raw("taxi_zones")))

    def fact_trips(self) -> DataFrame:
        """Trip facts, partitioned by pickup year: the marts filter on years."""
        return self._table("fact_trips", lambda: core.trip_facts(
            self.stg_green_tripdata(), self.stg_yellow_tripdata(), self.dim_zones()), ["pickup_year"])

    def dim_fhv_trips(self) -> DataFrame:
        """For-hire trip facts, partitioned by pickup year: the p90 marts filter on it."""
        return self._table("dim_fhv_trips", lambda: core.fhv_trip_facts(
            self.stg_fhv(), self.raw("taxi_zones")), ["yr"])

    # marts: tables
    def dm_monthly_zone_revenue(self) -> DataFrame:
        return self._table("dm_monthly_zone_revenue",
                           lambda: marts.monthly_zone_revenue(self.fact_trips()))

    def fct_taxi_trips_quarterly_revenue(self, years: Sequence[int] = (2019, 2020)) -> DataFrame:
        return self._table(f"fct_taxi_trips_quarterly_revenue_{'_'.join(map(str, years))}",
                           lambda: marts.quarterly_revenue_yoy(self.fact_trips(), years))

    def fct_taxi_trips_monthly_fare_p95(self, period: tuple[int, int] | None = None) -> DataFrame:
        suffix = "all" if period is None else f"{period[0]}_{period[1]}"
        return self._table(f"fct_taxi_trips_monthly_fare_p95_{suffix}",
                           lambda: marts.monthly_fare_percentiles(self.fact_trips(), period))

    def fct_fhv_monthly_zone_traveltime_p90(self, period: tuple[int, int] | None = None) -> DataFrame:
        suffix = "all" if period is None else f"{period[0]}_{period[1]}"
        return self._table(f"fct_fhv_monthly_zone_traveltime_p90_{suffix}",
                           lambda: marts.route_travel_time_p90(self.dim_fhv_trips(), period))


MODEL_ORDER = (
    "stg_green_tripdata", "stg_yellow_tripdata", "stg_fhv", "dim_zones", "fact_trips",
    "dim_fhv_trips", "dm_monthly_zone_revenue", "fct_taxi_trips_quarterly_revenue",
    "fct_taxi_trips_monthly_fare_p95", "fct_fhv_monthly_zone_traveltime_p90",
)


class DataTestFailure(RuntimeError):
    """A data test of severity ``error`` failed."""


# jobs ---------------------------------------------------------------------

def stage_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips cleaned into the staged 21-column form."""
    return ModelRun(spark, data_dir).stg_green_tripdata()


def stage_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips cleaned into the staged 21-column form."""
    return ModelRun(spark, data_dir).stg_yellow_tripdata()


def stage_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips with a dispatching base, copies included."""
    return ModelRun(spark, data_dir).stg_fhv()


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension."""
    return ModelRun(spark, data_dir).dim_zones()


def trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow trips between known boroughs, stored as a table."""
    return ModelRun(spark, data_dir).fact_trips()


def fhv_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips with zone attributes, stored as a table."""
    return ModelRun(spark, data_dir).dim_fhv_trips()


def monthly_zone_revenue(spark: SparkSession, data_dir: str, facts: str | None = None) -> DataFrame:
    """Monthly revenue per pickup zone and service, stored as a table.

    ``facts`` is the path of stored trip facts; without it the raw trips are read.
    """
    run = ModelRun(spark, data_dir, facts={"fact_trips": facts})
    return run.dm_monthly_zone_revenue()


def quarterly_revenue_yoy(spark: SparkSession, data_dir: str,
                          years: Sequence[int] = (2019, 2020), facts: str | None = None) -> DataFrame:
    """Quarterly revenue with the same quarter a year earlier and the growth.

    ``facts`` is the path of stored trip facts; without it the raw trips are read.
    """
    run = ModelRun(spark, data_dir, facts={"fact_trips": facts})
    return run.fct_taxi_trips_quarterly_revenue(tuple(years))


def best_worst_quarters(spark: SparkSession, data_dir: str, year: int = 2020, facts: str | None = None) -> DataFrame:
    """Best and worst growth quarter of ``year`` per service, from trip facts stored at ``facts`` or the raw trips."""
    run = ModelRun(spark, data_dir, facts={"fact_trips": facts})
    return marts.best_worst_quarters(run.fct_taxi_trips_quarterly_revenue((year - 1, year)), year)


def monthly_fare_percentiles(spark: SparkSession, data_dir: str,
                             period: tuple[int, int] | None = None, facts: str | None = None) -> DataFrame:
    """p97/p95/p90 fare per service and month.

    ``facts`` is the path of stored trip facts; without it the raw trips are read.
    """
    run = ModelRun(spark, data_dir, facts={"fact_trips": facts})
    return run.fct_taxi_trips_monthly_fare_p95(period)


def route_travel_time_p90(spark: SparkSession, data_dir: str,
                          period: tuple[int, int] | None = None, facts: str | None = None) -> DataFrame:
    """p90 for-hire trip seconds per month and route.

    ``facts`` is the path of stored for-hire trip facts; without it the raw trips are read.
    """
    run = ModelRun(spark, data_dir, facts={"dim_fhv_trips": facts})
    return run.fct_fhv_monthly_zone_traveltime_p90(period)


def route_duration_p90_rows(spark: SparkSession, data_dir: str,
                            period: tuple[int, int] | None = None, facts: str | None = None) -> DataFrame:
    """Each distinct route-month duration with the route-month's p90; ``facts`` as in ``route_travel_time_p90``."""
    run = ModelRun(spark, data_dir, facts={"dim_fhv_trips": facts})
    return marts.route_duration_p90_rows(run.dim_fhv_trips(), period)


def nth_slowest_destination(spark: SparkSession, data_dir: str, year: int = 2019, month: int = 11,
                            n: int = 2, pickup_zones: Sequence[str] | None = None, facts: str | None = None) -> DataFrame:
    """Drop-off zones whose p90 for-hire time ranks n-th from each pickup zone; ``facts`` as in ``route_travel_time_p90``."""
    p90 = ModelRun(spark, data_dir, facts={"dim_fhv_trips": facts}).fct_fhv_monthly_zone_traveltime_p90((year, month))
    return marts.nth_slowest_destination(p90, year, month, n, pickup_zones)


def staging_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten declared data tests on staged green and yellow trips."""
    run = ModelRun(spark, data_dir)
    return quality.staging_test_report(
        {"stg_green_tripdata": run.stg_green_tripdata(), "stg_yellow_tripdata": run.stg_yellow_tripdata()},
        run.raw("taxi_zones"))


def staging_test_failures(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the failing records of the declared data tests, a row per test and record, and return them.

    Stored below ``path`` by model and test, so one test's records can be read
    alone.  ``failing_value`` is the zone id or payment code at fault; the tests
    of the trip id have none.
    """
    run = ModelRun(spark, data_dir)
    models = {"stg_green_tripdata": run.stg_green_tripdata(), "stg_yellow_tripdata": run.stg_yellow_tripdata()}
    failures = quality.staging_failures(models, run.raw("taxi_zones"))
    return materialize(failures, path or f"{run.folder}/staging_test_failures", ["model", "test_name"])


def full_model_build(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Build every model in dependency order, run the data tests, count each model.

    Staging stays as views; core models and marts are written as tables.  The
    data tests run right after staging.  A failing ``error`` test stops
    nothing already built; it is logged, and raised at the end when
    ``fail_on_error`` is set.
    """
    import logging

    from pyspark import StorageLevel

    run = ModelRun(spark, data_dir)
    staged = {"stg_green_tripdata": run.stg_green_tripdata(),
              "stg_yellow_tripdata": run.stg_yellow_tripdata()}
    # The staged views feed both the data tests and the facts: keep them for
    # the build (spilling to disk; a lost block is recomputed from lineage).
    for name, view in staged.items():
        staged[name] = view.persist(StorageLevel.MEMORY_AND_DISK)
    run.stg_green_tripdata = lambda: staged["stg_green_tripdata"]
    run.stg_yellow_tripdata = lambda: staged["stg_yellow_tripdata"]
    # One pass per staged trip model gives both its row count and its tests.
    profiles = materialize(quality.staging_profiles(staged, run.raw("taxi_zones")), f"{run.folder}/_profiles")
    tests = materialize(quality.report_from_profiles(profiles), f"{run.folder}/_data_tests")
    built = {
        "dim_zones": run.dim_zones(),
        "fact_trips": run.fact_trips(),
        "dim_fhv_trips": run.dim_fhv_trips(),
        "dm_monthly_zone_revenue": run.dm_monthly_zone_revenue(),
        "fct_taxi_trips_quarterly_revenue": run.fct_taxi_trips_quarterly_revenue(),
        "fct_taxi_trips_monthly_fare_p95": run.fct_taxi_trips_monthly_fare_p95(),
        "fct_fhv_monthly_zone_traveltime_p90": run.fct_fhv_monthly_zone_traveltime_p90(),
    }
    counts = profiles.select("model", "rows")
    counts = counts.unionByName(run.stg_fhv().agg(F.count(F.lit(1)).alias("rows"))
                                .select(F.lit("stg_fhv").alias("model"), "rows"))
    for name, table in built.items():
        counts = counts.unionByName(table.agg(F.count(F.lit(1)).alias("rows"))
                                    .select(F.lit(name).alias("model"), "rows"))
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    counts = materialize(counts, f"{run.folder}/_model_rows").orderBy(order)
    for view in staged.values():
        view.unpersist()
    errors = tests.where(F.col("status") == "error").select("model", "test_name").collect()
    if errors:
        logging.getLogger(__name__).error("data tests failed at error severity: %s", errors)
        if fail_on_error:
            raise DataTestFailure(f"data tests failed: {errors}")
    return counts


# Plain-SQL statements of the models (default parameters, raw tables by name,
# times in UTC).  The tests run them in DuckDB and compare.

def _staging_sql(service: str) -> str:
    from cabmeter.schemas import SERVICE_SCHEMAS, SERVICE_TIMES

    pickup, dropoff = SERVICE_TIMES[service]
    table = f"{service}_trips"
    others = [f.name for f in SERVICE_SCHEMAS[service].fields if f.name not in ("VendorID", pickup)]
    order = ", ".join(f"{c} ASC NULLS LAST" for c in others + ["source_file"])
    trip_type = "1" if service == "yellow" else "trip_type"
    ehail = "0" if service == "yellow" else "ehail_fee"
    return f"""
SELECT md5(length(CAST(VendorID AS VARCHAR)) || ':' || CAST(VendorID AS VARCHAR)
           || length(CAST(epoch_us({pickup}) AS VARCHAR)) || ':' || CAST(epoch_us({pickup}) AS VARCHAR)) AS tripid,
       CAST(VendorID AS INTEGER) AS vendorid, CAST(RatecodeID AS INTEGER) AS ratecodeid,
       CAST(PULocationID AS INTEGER) AS pickup_locationid, CAST(DOLocationID AS INTEGER) AS dropoff_locationid,
       {pickup} AS pickup_datetime, {dropoff} AS dropoff_datetime, store_and_fwd_flag,
       CAST(passenger_count AS INTEGER) AS passenger_count, CAST(trip_distance AS DECIMAL(18,2)) AS trip_distance,
       CAST({trip_type} AS INTEGER) AS trip_type,
       CAST(fare_amount AS DECIMAL(18,2)) AS fare_amount, CAST(extra AS DECIMAL(18,2)) AS extra,
       CAST(mta_tax AS DECIMAL(18,2)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,2)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,2)) AS tolls_amount, CAST({ehail} AS DECIMAL(18,2)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(18,2)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
       CAST(coalesce(payment_type, 0) AS INTEGER) AS payment_type,
       CASE coalesce(payment_type, 0) WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END
         AS payment_type_description
FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, {pickup} ORDER BY {order}) AS _rn
      FROM {table} WHERE VendorID IS NOT NULL)
WHERE _rn = 1"""


STAGE_GREEN_SQL = _staging_sql("green")
STAGE_YELLOW_SQL = _staging_sql("yellow")

STAGE_FHV_SQL = """
SELECT Dispatching_base_num AS dispatching_base_num, Pickup_datetime AS pickup_datetime,
       DropOff_datetime AS dropoff_datetime, PULocationID AS pulocationid, DOLocationID AS dolocationid,
       SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_number, source_file
FROM fhv_trips WHERE Dispatching_base_num IS NOT NULL
"""

ZONE_DIMENSION_SQL = """
SELECT LocationID AS locationid, Borough AS borough, Zone AS zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones
"""

TRIP_FACTS_SQL = f"""
WITH trips AS (
  SELECT *, 'Green' AS service_type FROM ({STAGE_GREEN_SQL})
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM ({STAGE_YELLOW_SQL})),
zones AS (SELECT * FROM taxi_zones WHERE Borough <> 'Unknown')
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
       t.pickup_locationid, p.Borough AS pickup_borough, p.Zone AS pickup_zone,
       t.dropoff_locationid, d.Borough AS dropoff_borough, d.Zone AS dropoff_zone,
       t.pickup_datetime,
       CAST(year(timezone('UTC', t.pickup_datetime)) AS INTEGER) AS pickup_year,
       CAST(quarter(timezone('UTC', t.pickup_datetime)) AS INTEGER) AS pickup_quarter,
       year(timezone('UTC', t.pickup_datetime)) || '/Q' || quarter(timezone('UTC', t.pickup_datetime))
         AS year_quarter,
       CAST(month(timezone('UTC', t.pickup_datetime)) AS INTEGER) AS pickup_month,
       t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count, t.trip_distance, t.trip_type,
       t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee,
       t.improvement_surcharge, t.total_amount, t.payment_type, t.payment_type_description
FROM trips t
JOIN zones p ON t.pickup_locationid = p.LocationID
JOIN zones d ON t.dropoff_locationid = d.LocationID
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT pickup_zone AS revenue_zone, date_trunc('month', timezone('UTC', pickup_datetime)) AS revenue_month,
       service_type,
       CAST(sum(fare_amount) AS DECIMAL(28,2)) AS revenue_monthly_fare,
       CAST(sum(extra) AS DECIMAL(28,2)) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DECIMAL(28,2)) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DECIMAL(28,2)) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(28,2)) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DECIMAL(28,2)) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DECIMAL(28,2)) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue_monthly_total_amount,
       count(*) AS total_monthly_trips,
       avg(passenger_count) AS avg_monthly_passenger_count,
       avg(CAST(trip_distance AS DOUBLE)) AS avg_monthly_trip_distance
FROM ({TRIP_FACTS_SQL}) GROUP BY 1, 2, 3
"""

QUARTERLY_REVENUE_YOY_SQL = f"""
WITH q AS (
  SELECT service_type, year_quarter, pickup_year, pickup_quarter,
         CAST(sum(total_amount) AS DECIMAL(28,2)) AS quarterly_revenue
  FROM ({TRIP_FACTS_SQL}) WHERE pickup_year IN (2019, 2020) GROUP BY 1, 2, 3, 4)
SELECT c.service_type, c.year_quarter, c.quarterly_revenue, p.year_quarter AS yoy_comparison,
       p.quarterly_revenue AS yoy_comparison_rev,
       CASE WHEN p.quarterly_revenue <> 0
            THEN CAST(c.quarterly_revenue AS DOUBLE) / CAST(p.quarterly_revenue AS DOUBLE) - 1 END
         AS yoy_rev_growth
FROM q c LEFT JOIN q p ON c.service_type = p.service_type AND p.pickup_year = c.pickup_year - 1
                      AND p.pickup_quarter = c.pickup_quarter
"""

BEST_WORST_QUARTERS_SQL = f"""
WITH y AS (SELECT * FROM ({QUARTERLY_REVENUE_YOY_SQL})
           WHERE year_quarter LIKE '2020/%' AND yoy_rev_growth IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY service_type ORDER BY yoy_rev_growth DESC) AS hi,
             rank() OVER (PARTITION BY service_type ORDER BY yoy_rev_growth ASC) AS lo FROM y)
SELECT service_type, year_quarter, 'best' AS extreme, yoy_rev_growth FROM r WHERE hi = 1
UNION ALL
SELECT service_type, year_quarter, 'worst' AS extreme, yoy_rev_growth FROM r WHERE lo = 1
"""

MONTHLY_FARE_PERCENTILES_SQL = f"""
SELECT service_type, pickup_year, pickup_month,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.97) AS percentile_97,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.95) AS percentile_95,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.90) AS percentile_90
FROM ({TRIP_FACTS_SQL})
WHERE fare_amount > 0 AND trip_distance > 0 AND lower(payment_type_description) IN ('cash', 'credit card')
GROUP BY 1, 2, 3
"""

FHV_TRIP_FACTS_SQL = f"""
SELECT f.dispatching_base_num, f.pickup_datetime, f.dropoff_datetime,
       p.LocationID AS pulocationid, d.LocationID AS dolocationid, f.sr_flag, f.affiliated_base_number,
       f.source_file,
       CAST(year(timezone('UTC', f.pickup_datetime)) AS INTEGER) AS yr,
       CAST(month(timezone('UTC', f.pickup_datetime)) AS INTEGER) AS mo,
       p.Borough AS pu_borough, p.Zone AS pu_zone, p.service_zone AS pu_service_zone,
       d.Borough AS do_borough, d.Zone AS do_zone, d.service_zone AS do_service_zone
FROM ({STAGE_FHV_SQL}) f
JOIN taxi_zones p ON f.pulocationid = CAST(p.LocationID AS VARCHAR)
JOIN taxi_zones d ON f.dolocationid = CAST(d.LocationID AS VARCHAR)
"""

_ROUTE_DURATIONS_SQL = f"""
SELECT *, CAST(trunc((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1000000) AS BIGINT)
            AS trip_duration
FROM ({FHV_TRIP_FACTS_SQL}) WHERE dropoff_datetime IS NOT NULL
"""

ROUTE_TRAVEL_TIME_P90_SQL = f"""
SELECT yr, mo, pulocationid, dolocationid, any_value(pu_zone) AS pu_zone, any_value(do_zone) AS do_zone,
       quantile_cont(CAST(trip_duration AS DOUBLE), 0.9) AS percentile_90_trip_duration
FROM ({_ROUTE_DURATIONS_SQL}) GROUP BY 1, 2, 3, 4
"""

ROUTE_DURATION_P90_ROWS_SQL = f"""
SELECT DISTINCT yr, mo, pulocationid, dolocationid, trip_duration,
       quantile_cont(CAST(trip_duration AS DOUBLE), 0.9)
         OVER (PARTITION BY yr, mo, pulocationid, dolocationid) AS percentile_90_trip_duration
FROM ({_ROUTE_DURATIONS_SQL})
"""

NTH_SLOWEST_DESTINATION_SQL = f"""
SELECT pu_zone, pulocationid, dolocationid, do_zone, percentile_90_trip_duration FROM (
  SELECT *, dense_rank() OVER (PARTITION BY pu_zone ORDER BY percentile_90_trip_duration DESC) AS dr
  FROM ({ROUTE_TRAVEL_TIME_P90_SQL}) WHERE yr = 2019 AND mo = 11)
WHERE dr = 2
"""

STAGING_DATA_TESTS_SQL = f"""
WITH g AS ({STAGE_GREEN_SQL}), y AS ({STAGE_YELLOW_SQL}),
s AS (SELECT 'stg_green_tripdata' AS model, * FROM g UNION ALL SELECT 'stg_yellow_tripdata', * FROM y),
c AS (
  SELECT model, 'not_null_tripid' AS test_name, count(*) FILTER (WHERE tripid IS NULL) AS failures FROM s GROUP BY 1
  UNION ALL
  SELECT model, 'relationships_pickup_locationid', count(*) FILTER (
    WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones))
  FROM s GROUP BY 1
  UNION ALL
  SELECT model, 'relationships_dropoff_locationid', count(*) FILTER (
    WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT LocationID FROM taxi_zones))
  FROM s GROUP BY 1
  UNION ALL
  SELECT model, 'accepted_values_payment_type', count(*) FILTER (
    WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)) FROM s GROUP BY 1
  UNION ALL
  SELECT model, 'unique_tripid', (SELECT count(*) FROM (SELECT tripid FROM s s2 WHERE s2.model = s.model
         AND tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1)) FROM s GROUP BY 1)
SELECT model, test_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass'
            WHEN model = 'stg_green_tripdata' AND test_name = 'relationships_dropoff_locationid' THEN 'error'
            ELSE 'warn' END AS status
FROM c
"""
