"""The scheduled warehouse run: load new trip files, then renew the facts and the mart they touch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.jobs.loads import PARTITION, backfill, declared_rows, taxi_fingerprint_columns
from cabmeter.operators.loading import FILE, month_of
from cabmeter.operators.versions import latest_number, read_versions, replace_partitions, within
from cabmeter.plans import core, marts, staging
from cabmeter.schemas import SERVICE_SCHEMAS, SERVICE_TIMES
from cabmeter.session import use_utc
from cabmeter.sources.files import read_csv_typed

MONTH = "trip_month"
MART_KEY = ("revenue_zone", "revenue_month", "service_type")
# Exact measures by which a mart row counts as changed; means can differ in their last digit.
WATCHED = ("revenue_monthly_fare", "revenue_monthly_total_amount", "total_monthly_trips")
STAGES = {"green": staging.stage_green, "yellow": staging.stage_yellow}


def _columns(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes if name != MONTH)


def _loaded(spark: SparkSession, folder: str, service: str, months: Sequence[str | None]) -> DataFrame:
    """The loaded rows of some pickup months, shaped like the raw files."""
    fields = SERVICE_SCHEMAS[service].fields
    schema = ", ".join([f"{FILE} string", *[f"{f.name} {f.dataType.simpleString()}" for f in fields], f"{PARTITION} string"])
    rows = spark.read.schema(schema).parquet(f"{folder}/{service}_tripdata")
    return rows.where(within(PARTITION, months)).select(*[f.name for f in fields], F.col(FILE).alias("source_file"))


def add_trips(spark: SparkSession, trips: Mapping[str, DataFrame], zones: DataFrame, folder: str) -> DataFrame:
    """Load raw green and yellow trips into the warehouse in ``folder``; return the zone revenue mart.

    Rows that an earlier file brought are left out.  Trip facts depend only on
    loaded rows of the same pickup month, and a mart row only on facts of its
    month.  So just the months that the new files hold are read, built anew and
    replaced, which also drops facts that lose their place to a new trip.  A run
    that failed can be repeated; one that is repeated without need changes nothing.

    ``changed`` tells mart rows that are new or have another fare, total or number
    of trips than before.
    """
    spark, months = use_utc(spark), set()
    for service, (pickup, _) in SERVICE_TIMES.items():
        rows = declared_rows(trips[service], SERVICE_SCHEMAS[service])
        months |= {*backfill(spark, rows, f"{folder}/{service}_tripdata", taxi_fingerprint_columns(service), pickup)}
    months = sorted(months, key=str)
    # Dealt by month before the zones' names widen the rows.
    staged = [stage(_loaded(spark, folder, service, months)).withColumn(MONTH, month_of("pickup_datetime"))
              .hint("rebalance", MONTH).drop(MONTH) for service, stage in STAGES.items()]
    facts = core.trip_facts(*staged, staging.zone_dimension(zones)).withColumn(MONTH, month_of("pickup_datetime"))
    replace_partitions(facts, f"{folder}/trip_facts", MONTH, months, dealt=True)
    stored = read_versions(spark, f"{folder}/trip_facts", _columns(facts), MONTH)
    revenue = marts.monthly_zone_revenue(stored.where(within(MONTH, months))).withColumn(MONTH, month_of("revenue_month"))
    mart = f"{folder}/monthly_zone_revenue"
    before = latest_number(spark, mart)
    replace_partitions(revenue, mart, MONTH, months)
    new, old = (read_versions(spark, mart, _columns(revenue), MONTH, upto) for upto in (None, before))
    old = old.where(within(MONTH, months)).select(*[F.col(c).alias(f"old_{c}") for c in MART_KEY],
                                                  F.struct(*WATCHED).alias("old"))
    same_key = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in MART_KEY]
    touched = new.where(within(MONTH, months)).join(old, same_key, "left")
    touched = touched.withColumn("changed", ~F.struct(*WATCHED).eqNullSafe(F.col("old")))
    rest = new.where(~F.coalesce(within(MONTH, months), F.lit(False))).withColumn("changed", F.lit(False))
    return touched.select(rest.columns).unionByName(rest).drop(MONTH)


def monthly_warehouse_run(spark: SparkSession, files: Mapping[str, str | Sequence[str]], zones: DataFrame,
                          folder: str) -> DataFrame:
    """Add newly landed monthly CSV files (paths by service) to the warehouse in ``folder``; see ``add_trips``."""
    use_utc(spark)
    trips = {service: read_csv_typed(spark, paths, SERVICE_SCHEMAS[service]).withColumn(
        "source_file", F.col("_metadata.file_name")) for service, paths in files.items()}
    return add_trips(spark, trips, zones, folder)
