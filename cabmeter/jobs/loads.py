"""Loading jobs: idempotent monthly loads, backfills, reconciliation, table layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.operators import layout
from cabmeter.operators.loading import (FILE, KEY, ensure_table, insert_earliest_unseen,
                                        merge_insert_only, month_of, with_fingerprint)
from cabmeter.schemas import FHV, SERVICE_SCHEMAS, SERVICE_TIMES, YELLOW
from cabmeter.session import run_folder, use_utc
from cabmeter.sources.tables import read_table

PARTITION = "pickup_month"


def taxi_fingerprint_columns(service: str) -> tuple[str, ...]:
    """Columns whose values identify a taxi trip row for loading."""
    pickup, dropoff = SERVICE_TIMES[service]
    return ("vendorid", pickup, dropoff, "pulocationid", "dolocationid", "fare_amount", "trip_distance")


# Columns whose values identify a for-hire trip row for loading.
FHV_FINGERPRINT_COLUMNS = ("dispatching_base_num", "pickup_datetime", "dropoff_datetime",
                           "pulocationid", "dolocationid")


def month_file(service: str, month: str) -> str:
    """Name of a service's monthly file, e.g. ``green_tripdata_2019-10.csv``."""
    return f"{service}_tripdata_{month}.csv"


def months_between(start: str, end: str) -> list[str]:
    y, m = map(int, start.split("-"))
    ey, em = map(int, end.split("-"))
    out = []
    while (y, m) <= (ey, em):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def declared_rows(raw: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Raw rows in the declared schema with lower-case names, tagged with their file."""
    renames = renames or {}
    cols = [F.col(f.name).cast(f.dataType).alias(renames.get(f.name, f.name.lower())) for f in schema.fields]
    return raw.select(F.col("source_file").alias(FILE), *cols)


def _prepare(rows: DataFrame, key_cols: Sequence[str], pickup: str) -> DataFrame:
    keyed = with_fingerprint(rows, key_cols)
    return keyed.withColumn(PARTITION, month_of(pickup))


def _read_target(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(PARTITION)


def load_batch(spark: SparkSession, rows: DataFrame, target_path: str, key_cols: Sequence[str],
               pickup: str, staging_path: str | None = None) -> None:
    """Stage one batch, fingerprint it and insert its unseen rows into the target.

    The staging copy (when a path is given) is overwritten on every load,
    like a truncated staging table.
    """
    if staging_path:
        rows.write.mode("overwrite").parquet(staging_path)
        rows = spark.read.parquet(staging_path)
    prepared = _prepare(rows, key_cols, pickup)
    ensure_table(spark, target_path, prepared, [PARTITION])
    merge_insert_only(spark, target_path, prepared, KEY, PARTITION)


def monthly_trip_load(spark: SparkSession, data_dir: str, service: str = "green", month: str = "2019-10",
                      target: str | None = None) -> DataFrame:
    """Load one month's file of a service twice into its target; return the target.

    The batch is every row that arrived in the month's file, whatever its
    pickup date.  The second load inserts nothing.
    """
    spark = use_utc(spark)
    folder = run_folder(spark, f"monthly_trip_load_{service}")
    target = target or f"{folder}/{service}_tripdata"
    raw = read_table(spark, data_dir, f"{service}_trips")
    batch = declared_rows(raw.where(F.col("source_file") == month_file(service, month)),
                          SERVICE_SCHEMAS[service])
    pickup = SERVICE_TIMES[service][0]
    for _ in range(2):
        load_batch(spark, batch, target, taxi_fingerprint_columns(service), pickup,
                   staging_path=f"{folder}/{service}_tripdata_staging")
    return _read_target(spark, target)


def backfill(spark: SparkSession, rows: DataFrame, target_path: str, key_cols: Sequence[str],
             pickup: str, months: Sequence[str | None] | None = None) -> list[str | None]:
    """Load many monthly files in one scan, as if loaded month by month in order.

    A row enters when no earlier file (by file name, i.e. month) holds its
    fingerprint: every copy from the earliest file is kept, later copies
    are dropped, and keys already in the target are skipped.  Returns the
    pickup months of the rows; pass them as ``months`` to load the same rows again.
    """
    prepared = _prepare(rows, key_cols, pickup)
    ensure_table(spark, target_path, prepared, [PARTITION])
    return insert_earliest_unseen(spark, prepared, target_path, PARTITION, touched=months)


def _backfill_targets(spark: SparkSession, data_dir: str, services: Sequence[str], start: str | None,
                      end: str | None, folder: str, runs: int = 2) -> dict[str, str]:
    """Backfill each service into ``folder``; ``start``/``end`` None means every file."""
    targets = {}
    for service in services:
        raw = read_table(spark, data_dir, f"{service}_trips")
        if start is not None:
            files = [month_file(service, m) for m in months_between(start, end)]
            raw = raw.where(F.col("source_file").isin(files))
        rows = declared_rows(raw, SERVICE_SCHEMAS[service])
        targets[service], months = f"{folder}/{service}_tripdata", None
        for _ in range(runs):
            months = backfill(spark, rows, targets[service], taxi_fingerprint_columns(service),
                              SERVICE_TIMES[service][0], months)
    return targets


def trip_backfill(spark: SparkSession, data_dir: str, services: Sequence[str] = ("green", "yellow"),
                  start: str = "2019-01", end: str = "2020-12") -> DataFrame:
    """Backfill a month range of green and yellow files, twice; return both targets."""
    spark = use_utc(spark)
    targets = _backfill_targets(spark, data_dir, services, start, end, run_folder(spark, "trip_backfill"))
    out = None
    for service, path in targets.items():
        pickup, dropoff = SERVICE_TIMES[service]
        one = _read_target(spark, path).select(
            KEY, FILE, F.lit(service).alias("service_type"), "vendorid",
            F.col(pickup).alias("pickup_datetime"), F.col(dropoff).alias("dropoff_datetime"),
            "pulocationid", "dolocationid", "fare_amount", "trip_distance", "total_amount")
        out = one if out is None else out.unionByName(one)
    return out


def fhv_monthly_load(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Load the for-hire monthly files of 2019 into one target, twice; return it."""
    spark = use_utc(spark)
    months = list(months) if months else months_between("2019-01", "2019-12")
    files = [f"fhv_tripdata_{m}.csv" for m in months]
    raw = read_table(spark, data_dir, "fhv_trips").where(F.col("source_file").isin(files))
    rows = declared_rows(raw, FHV)
    target = f"{run_folder(spark, 'fhv_monthly_load')}/fhv_tripdata"
    for _ in range(2):
        backfill(spark, rows, target, FHV_FINGERPRINT_COLUMNS, "pickup_datetime")
    return _read_target(spark, target)


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source file against the rows each file contributed after a full backfill."""
    spark = use_utc(spark)
    folder = run_folder(spark, "row_count_reconciliation")
    targets = _backfill_targets(spark, data_dir, ("green", "yellow"), None, None, folder, runs=1)
    source = None
    loaded = None
    for service, path in targets.items():
        s = read_table(spark, data_dir, f"{service}_trips").groupBy("source_file").agg(
            F.count(F.lit(1)).alias("source_rows"))
        t = _read_target(spark, path).groupBy(F.col(FILE).alias("source_file")).agg(
            F.count(F.lit(1)).alias("loaded_rows"))
        source = s if source is None else source.unionByName(s)
        loaded = t if loaded is None else loaded.unionByName(t)
    both = source.join(loaded, "source_file", "left").fillna(0, ["loaded_rows"])
    missing = F.greatest(F.col("source_rows") - F.col("loaded_rows"), F.lit(0))
    return both.select("source_file", "source_rows", "loaded_rows", missing.alias("missing_rows"),
                       F.when(missing == 0, F.lit("pass")).otherwise(F.lit("warn")).alias("status"))


# -- partitioned and clustered trip table ------------------------------------

YELLOW_COLUMNS = [f.name.lower() for f in YELLOW.fields]


def write_partitioned_trips(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Yellow trips partitioned by pickup date, each file sorted by vendor."""
    raw = read_table(use_utc(spark), data_dir, "yellow_trips")
    rows = raw.select(*[F.col(f.name).alias(f.name.lower()) for f in YELLOW.fields],
                      F.to_date("tpep_pickup_datetime").alias("pickup_date"))
    layout.write_clustered(rows, path, "pickup_date", ["vendorid"], tiebreak=["tpep_pickup_datetime"])
    return spark.read.parquet(path)


def partitioned_trip_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rewrite yellow trips partitioned by pickup date and clustered by vendor."""
    path = path or f"{run_folder(spark, 'partitioned_trip_table')}/yellow_by_day"
    return write_partitioned_trips(spark, data_dir, path).select(*YELLOW_COLUMNS, "pickup_date")


def date_range(table: DataFrame, first: str, last: str, col: str = "pickup_date") -> DataFrame:
    """Rows of partitions ``first`` to ``last`` inclusive (a partition filter)."""
    return table.where(F.col(col).between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))


def active_vendors(table: DataFrame, first: str, last: str) -> DataFrame:
    """Distinct vendors (NULL included) with trips in the date range."""
    return date_range(table, first, last).select("vendorid").distinct()


def vendor_trips(table: DataFrame, vendor: int, first: str, last: str) -> DataFrame:
    """One vendor's number of trips in the date range."""
    rows = date_range(table, first, last).where(F.col("vendorid") == vendor)
    return rows.agg(F.count(F.lit(1)).alias("trips"))


def _stored_trips(spark: SparkSession, data_dir: str, table_path: str | None) -> DataFrame:
    """The date-partitioned trip table at ``table_path``; without a path it is built first."""
    return use_utc(spark).read.parquet(table_path) if table_path else partitioned_trip_table(spark, data_dir)


def active_vendors_in_period(spark: SparkSession, data_dir: str, first: str = "2020-03-01",
                             last: str = "2020-03-15", table_path: str | None = None) -> DataFrame:
    """Distinct vendors in a date range, read from the date-partitioned table."""
    table = _stored_trips(spark, data_dir, table_path)
    return active_vendors(table, first, last)


def vendor_trip_count(spark: SparkSession, data_dir: str, vendor: int = 1, first: str = "2019-06-01",
                      last: str = "2020-12-31", table_path: str | None = None) -> DataFrame:
    """One vendor's trips in a date range, read from the partitioned, clustered table."""
    table = _stored_trips(spark, data_dir, table_path)
    return vendor_trips(table, vendor, first, last)


def partition_row_stats(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Rows per pickup-date partition of the partitioned trip table, largest first."""
    table = _stored_trips(spark, data_dir, table_path)
    return layout.partition_stats(table, "pickup_date")


# -- plain-SQL statements of the loads (default parameters) ------------------

ACTIVE_VENDORS_IN_PERIOD_SQL = """
SELECT DISTINCT VendorID AS vendorid FROM yellow_trips
WHERE CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) BETWEEN DATE '2020-03-01' AND DATE '2020-03-15'
"""

VENDOR_TRIP_COUNT_SQL = """
SELECT count(*) AS trips FROM yellow_trips
WHERE VendorID = 1
  AND CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2020-12-31'
"""

PARTITION_ROW_STATS_SQL = """
SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS pickup_date, count(*) AS rows
FROM yellow_trips GROUP BY 1
"""

PARTITIONED_TRIP_TABLE_SQL = """
SELECT VendorID AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID AS ratecodeid, store_and_fwd_flag, PULocationID AS pulocationid,
       DOLocationID AS dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge,
       CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS pickup_date
FROM yellow_trips
"""

ROW_COUNT_RECONCILIATION_SQL = """
WITH raw AS (
  SELECT source_file, VendorID, lpep_pickup_datetime AS pu, lpep_dropoff_datetime AS dro, PULocationID,
         DOLocationID, fare_amount, trip_distance FROM green_trips
  UNION ALL
  SELECT source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID,
         DOLocationID, fare_amount, trip_distance FROM yellow_trips),
keyed AS (
  SELECT source_file, split_part(source_file, '_', 1) AS service,
         min(source_file) OVER (PARTITION BY split_part(source_file, '_', 1), VendorID, pu, dro, PULocationID,
                                DOLocationID, CASE WHEN fare_amount = 0 THEN 0.0 ELSE fare_amount END,
                                CASE WHEN trip_distance = 0 THEN 0.0 ELSE trip_distance END) AS first_file
  FROM raw),
counts AS (SELECT source_file, count(*) AS source_rows,
                  count(*) FILTER (WHERE source_file = first_file) AS loaded_rows
           FROM keyed GROUP BY 1)
SELECT source_file, source_rows, loaded_rows, greatest(source_rows - loaded_rows, 0) AS missing_rows,
       CASE WHEN source_rows - loaded_rows <= 0 THEN 'pass' ELSE 'warn' END AS status
FROM counts
"""


def load_month_file(spark: SparkSession, csv_path: str, service: str, target: str,
                    staging_path: str | None = None) -> DataFrame:
    """Load one landed monthly CSV file of a service into its target table.

    The file is read with the service's declared schema, each row is tagged
    with the file's name, staged, fingerprinted and inserted only when its
    fingerprint is new.  Returns the target.
    """
    from cabmeter.sources.files import read_csv_typed

    use_utc(spark)
    raw = read_csv_typed(spark, csv_path, SERVICE_SCHEMAS[service])
    raw = raw.withColumn("source_file", F.col("_metadata.file_name"))
    batch = declared_rows(raw, SERVICE_SCHEMAS[service])
    load_batch(spark, batch, target, taxi_fingerprint_columns(service), SERVICE_TIMES[service][0], staging_path)
    return _read_target(spark, target)
