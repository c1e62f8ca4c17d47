"""Tables whose partitions are replaced by new versions, all at once.

Parquet folders cannot swap several partitions in one step, and overwriting one
leaves it as it was where it should become empty.  So a table here is two
folders: ``rows`` holds every version of every partition, and ``log`` says which
versions count.  Readers see a replacement once its log entry is written, and a
run that fails before that changes nothing.  One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"


def touched_values(rows: DataFrame, col: str) -> list:
    """The distinct values of a partition column: a short list, such as months."""
    return [r[0] for r in rows.select(col).distinct().collect()]


def within(col: str, values: Sequence) -> Column:
    """Whether ``col`` is one of ``values``, NULL included, as a filter that prunes partitions."""
    found = F.col(col).isin([v for v in values if v is not None])
    return found | F.col(col).isNull() if None in values else found


def _log(spark: SparkSession, path: str, upto: int | None) -> DataFrame | None:
    try:
        log = spark.read.parquet(f"{path}/log")
    except AnalysisException:
        return None
    return log if upto is None else log.where(F.col("number") <= upto)


def latest_number(spark: SparkSession, path: str) -> int:
    """The number of the last replacement; 0 before the first."""
    log = _log(spark, path, None)
    return log.agg(F.max("number")).first()[0] if log is not None else 0


def replace_partitions(rows: DataFrame, path: str, col: str, values: Sequence, dealt: bool = False) -> None:
    """Make ``rows`` the whole content of the partitions ``values`` of the text column ``col``.

    A listed partition without rows becomes empty; the others stay.  Rows are
    shuffled by ``col``, unless they are ``dealt`` by it already.
    """
    spark = rows.sparkSession
    number = latest_number(spark, path) + 1
    version = f"v{number}-{uuid.uuid4().hex[:8]}"
    rows = rows.where(within(col, values)).withColumn(VERSION, F.lit(version))
    ((rows if dealt else rows.hint("rebalance", col))
     .write.mode("append").partitionBy(VERSION, col).parquet(f"{path}/rows"))
    entries = [(number, version, value) for value in values]
    spark.createDataFrame(entries, "number long, version string, value string").coalesce(1).write.mode("append").parquet(
        f"{path}/log")


def read_versions(spark: SparkSession, path: str, schema: str, col: str, upto: int | None = None) -> DataFrame:
    """The table after its last replacement, or after replacement number ``upto``.

    ``schema`` has the columns without ``col``, which comes last.
    """
    log = _log(spark, path, upto)
    latest = [] if log is None else log.groupBy("value").agg(F.max_by(VERSION, "number")).collect()
    by_version: dict[str, list] = {}
    for value, version in latest:
        by_version.setdefault(version, []).append(value)
    if not by_version:
        return spark.createDataFrame([], f"{schema}, {col} string")
    table = spark.read.schema(f"{schema}, {VERSION} string, {col} string").parquet(f"{path}/rows")
    current = reduce(Column.__or__, [(F.col(VERSION) == v) & within(col, values) for v, values in by_version.items()])
    return table.where(current).drop(VERSION)
