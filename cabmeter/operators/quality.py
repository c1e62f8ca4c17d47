"""Data-quality checks.  A check is a query returning the failing records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once, with their count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).count()
              .where(F.col("count") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` is not a ``key`` of the parent."""
    keys = parent.select(F.col(key).alias("_parent_key")).distinct()
    return (child.where(F.col(col).isNotNull())
                 .join(keys, F.col(col) == F.col("_parent_key"), "left_anti"))


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose non-NULL ``col`` is outside ``values``."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def check_custom(df: DataFrame, failing_when: str | Column) -> DataFrame:
    """Rows matching an arbitrary failure condition."""
    return df.where(failing_when)


def check_freshness(df: DataFrame, loaded_at: str | Column, as_of: str | Column,
                    warn_after_hours: float = 6.0, error_after_hours: float | None = None) -> DataFrame:
    """Age of the newest load against ``as_of``: one row with a pass/warn/error status."""
    loaded = F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at
    as_of_c = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    newest = df.agg(F.max(loaded).alias("newest_load"))
    age = (F.unix_micros(as_of_c) - F.unix_micros(F.col("newest_load"))) / F.lit(3_600_000_000.0)
    status = F.when(F.col("newest_load").isNull(), F.lit("error"))
    if error_after_hours is not None:
        status = status.when(F.col("age_hours") > error_after_hours, F.lit("error"))
    status = status.when(F.col("age_hours") > warn_after_hours, F.lit("warn")).otherwise(F.lit("pass"))
    return newest.withColumn("age_hours", age).withColumn("status", status)


def status_of(failures: Column, severity: Column | str) -> Column:
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return F.when(failures == 0, F.lit("pass")).otherwise(sev)


# Payment codes the staged tables accept.
ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)

STAGING_TESTS = ("unique_tripid", "not_null_tripid", "relationships_pickup_locationid",
                 "relationships_dropoff_locationid", "accepted_values_payment_type")


def staging_profile(model: str, df: DataFrame, zone_ids: DataFrame) -> DataFrame:
    """Row count and the failures of the five staging tests, in one pass.

    Rows are first counted per trip id (one shuffle of small partial
    counts); the zone foreign keys are checked against the broadcast zone
    ids on the way.  One row per model.
    """
    pu = zone_ids.select(F.col("_zone_id").alias("_pu_id"), F.lit(True).alias("_pu_ok"))
    do = zone_ids.select(F.col("_zone_id").alias("_do_id"), F.lit(True).alias("_do_ok"))
    flagged = (df.select("tripid", "pickup_locationid", "dropoff_locationid", "payment_type")
                 .join(pu, F.col("pickup_locationid") == F.col("_pu_id"), "left")
                 .join(do, F.col("dropoff_locationid") == F.col("_do_id"), "left"))
    per_id = flagged.groupBy("tripid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("pickup_locationid").isNotNull() & F.col("_pu_ok").isNull()).alias("pu_bad"),
        F.count_if(F.col("dropoff_locationid").isNotNull() & F.col("_do_ok").isNull()).alias("do_bad"),
        F.count_if(F.col("payment_type").isNotNull()
                   & ~F.col("payment_type").isin(list(ACCEPTED_PAYMENT_TYPES))).alias("pay_bad"))
    return per_id.agg(
        F.sum("n").cast("long").alias("rows"),
        F.count_if(F.col("tripid").isNotNull() & (F.col("n") > 1)).cast("long").alias("unique_tripid"),
        F.coalesce(F.sum(F.when(F.col("tripid").isNull(), F.col("n"))), F.lit(0)).cast("long")
         .alias("not_null_tripid"),
        F.coalesce(F.sum("pu_bad"), F.lit(0)).cast("long").alias("relationships_pickup_locationid"),
        F.coalesce(F.sum("do_bad"), F.lit(0)).cast("long").alias("relationships_dropoff_locationid"),
        F.coalesce(F.sum("pay_bad"), F.lit(0)).cast("long").alias("accepted_values_payment_type"),
    ).withColumn("model", F.lit(model))


def zone_ids_of(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("LocationID").cast("int").alias("_zone_id")).distinct()


def staging_profiles(models: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """``staging_profile`` of every staged model, one row each."""
    zone_ids = zone_ids_of(zones)
    out = None
    for model, df in models.items():
        one = staging_profile(model, df, zone_ids)
        out = one if out is None else out.unionByName(one)
    return out


def report_from_profiles(profiles: DataFrame,
                         error_tests: Sequence[tuple[str, str]] = (
                             ("stg_green_tripdata", "relationships_dropoff_locationid"),)) -> DataFrame:
    """One row per (model, test) with failures and pass/warn/error status."""
    report = profiles.unpivot("model", list(STAGING_TESTS), "test_name", "failures")
    severity = F.lit("warn")
    for model, test in error_tests:
        severity = F.when((F.col("model") == model) & (F.col("test_name") == test),
                          F.lit("error")).otherwise(severity)
    return report.select("model", "test_name", F.col("failures").cast("long").alias("failures"),
                         status_of(F.col("failures"), severity).alias("status"))


def staging_test_report(models: dict[str, DataFrame], zones: DataFrame,
                        error_tests: Sequence[tuple[str, str]] = (
                            ("stg_green_tripdata", "relationships_dropoff_locationid"),)) -> DataFrame:
    """Failure count and status of the declared tests of each staged trip model.

    Tests: unique and non-NULL trip id, both zone foreign keys, and accepted
    payment types.  Status is ``pass`` without failures, otherwise ``error``
    for the tests listed in ``error_tests`` and ``warn`` for the rest.  All
    five tests of a model share one pass over it.
    """
    return report_from_profiles(staging_profiles(models, zones), error_tests)


def staging_failing_records(df: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """The failing records of each staging test, for inspection."""
    return {
        "unique_tripid": df.join(check_unique(df, "tripid").select("tripid"), "tripid", "left_semi"),
        "not_null_tripid": check_not_null(df, "tripid"),
        "relationships_pickup_locationid":
            check_relationship(df, "pickup_locationid", zones, "LocationID"),
        "relationships_dropoff_locationid":
            check_relationship(df, "dropoff_locationid", zones, "LocationID"),
        "accepted_values_payment_type":
            check_accepted_values(df, "payment_type", ACCEPTED_PAYMENT_TYPES),
    }


def staging_failures(models: dict[str, DataFrame], zones: DataFrame,
                     error_tests: Sequence[tuple[str, str]] = (
                         ("stg_green_tripdata", "relationships_dropoff_locationid"),)) -> DataFrame:
    """One row per declared test and staged record that fails it, with the value at fault."""
    values = {"relationships_pickup_locationid": "pickup_locationid",
              "relationships_dropoff_locationid": "dropoff_locationid", "accepted_values_payment_type": "payment_type"}
    found = []
    for model, rows in models.items():
        for test, failing in staging_failing_records(rows, zones).items():
            value = F.col(values[test]) if test in values else F.lit(None)
            found.append(failing.select(
                F.lit(model).alias("model"), F.lit(test).alias("test_name"),
                F.lit("error" if (model, test) in error_tests else "warn").alias("severity"), "vendorid",
                "pickup_datetime", value.cast("int").alias("failing_value")))
    return reduce(DataFrame.unionByName, found)


def check_row_counts(counts: DataFrame, expected: dict[str, int], name_col: str = "name",
                     rows_col: str = "rows") -> DataFrame:
    """Loaded counts against expected counts: one row per name with the difference."""
    spark = counts.sparkSession
    want = spark.createDataFrame(list(expected.items()), f"{name_col} string, expected_rows long")
    both = want.join(counts.select(name_col, rows_col), name_col, "full")
    diff = F.coalesce(F.col(rows_col), F.lit(0)) - F.coalesce(F.col("expected_rows"), F.lit(0))
    return both.select(name_col, F.col(rows_col).alias("loaded_rows"), "expected_rows", diff.alias("difference"),
                       F.when(diff == 0, F.lit("pass")).otherwise(F.lit("warn")).alias("status"))
