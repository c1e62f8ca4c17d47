"""File readers and writers: CSV with declared, text-only or inferred schemas,
Parquet layouts, and catalog tables over files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_typed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                   **options: str) -> DataFrame:
    """Headered (optionally gzipped) CSV read with a declared schema."""
    reader = spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def read_csv_strings(spark: SparkSession, paths: str | Sequence[str], **options: str) -> DataFrame:
    """Headered CSV with every column read as text."""
    reader = spark.read.option("header", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def infer_csv_schema(spark: SparkSession, path: str, sample: float = 0.1,
                     overrides: dict[str, T.DataType] | None = None) -> T.StructType:
    """Infer column types from a sample of the file, then apply corrections."""
    sampled = (spark.read.option("header", "true").option("inferSchema", "true")
               .option("samplingRatio", str(sample)).csv(path))
    overrides = {k.lower(): v for k, v in (overrides or {}).items()}
    return T.StructType([T.StructField(f.name, overrides.get(f.name.lower(), f.dataType), True)
                         for f in sampled.schema.fields])


def read_csv_inferred(spark: SparkSession, path: str, sample: float = 0.1,
                      overrides: dict[str, T.DataType] | None = None) -> DataFrame:
    """Sampled inference, corrections, then a full read with the corrected schema."""
    return read_csv_typed(spark, path, infer_csv_schema(spark, path, sample, overrides))


def tag_source_file(df: DataFrame, name: str = "filename") -> DataFrame:
    """Tag each row with the name of the file it was read from."""
    return df.withColumn(name, F.col("_metadata.file_name"))


def repartition_write(df: DataFrame, n: int, path: str, mode: str = "overwrite") -> None:
    """Write ``n`` Parquet files of nearly equal row counts (round-robin split)."""
    df.repartition(n).write.mode(mode).parquet(path)


def write_table(df: DataFrame, table: str, fmt: str = "parquet", mode: str = "overwrite",
                path: str | None = None, **options: str) -> None:
    """Publish a DataFrame as a catalog table through a table connector."""
    writer = df.write.format(fmt).mode(mode).options(**options)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def external_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   fmt: str = "csv", **options: str) -> DataFrame:
    """Declare a catalog table over files left in place and return it.

    For CSV the header line is skipped and surplus trailing fields are
    ignored (permissive parsing against the declared schema).
    """
    opts = {"header": "true", "mode": "PERMISSIVE"} if fmt == "csv" else {}
    opts.update(options)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **opts)
    return spark.table(name)


def load_seed(spark: SparkSession, path: str, column_types: dict[str, T.DataType],
              null_tokens: Sequence[str] = ()) -> DataFrame:
    """Load a small lookup CSV as text, then cast the listed columns.

    Only the given ``null_tokens`` become NULL; texts such as ``NA`` stay
    text by default, and blanks inside quotes are kept.
    """
    raw = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .csv(path))
    cols = []
    for name in raw.columns:
        c = F.col(f"`{name}`")
        if null_tokens:
            c = F.when(~c.isin(list(null_tokens)), c)
        kind = column_types.get(name)
        cols.append((c.cast(kind) if kind is not None else c).alias(name))
    return raw.select(*cols)


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL (chained CTEs included) over DataFrames registered under the given names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
