"""Raw input tables kept as one Parquet dataset per name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmeter.session import use_utc

RAW_TABLES = (
    "taxi_zones", "yellow_trips", "green_trips", "fhv_trips", "hvfhv_trips",
    "trip_topic", "hit_topic", "api_rides",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or many Parquet folders or globs as one DataFrame."""
    return spark.read.parquet(*paths)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet, failing on existing output unless ``mode`` says otherwise."""
    df.write.mode(mode).parquet(path)
