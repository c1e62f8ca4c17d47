"""Idempotent loading: fingerprint rows, tag their file, insert only unseen keys.

Targets are Parquet folders.  Parquet has no MERGE, so the insert-only merge
is an anti-join against the target followed by an append; it is safe for one
writer at a time.  Appends go through Spark's commit protocol, so a failed
or retried task never leaves half a batch behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.functions.columns import row_fingerprint
from cabmeter.operators.versions import touched_values, within

KEY = "unique_row_id"
FILE = "filename"
KEY_SHARES = 16  # tasks, and so files, that a load can spread one partition over


def with_fingerprint(df: DataFrame, cols: Sequence[str], key: str = KEY) -> DataFrame:
    """Add the row fingerprint of ``cols`` as the first column."""
    return df.select(row_fingerprint(df, cols).alias(key), *df.columns)


def ensure_table(spark: SparkSession, path: str, template: DataFrame,
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Create an empty Parquet table shaped like ``template`` at ``path`` once; return it."""
    schema = template.schema
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        empty = template.limit(0)
        writer = empty.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return spark.read.schema(schema).parquet(path)


def merge_insert_only(spark: SparkSession, target_path: str, batch: DataFrame, key: str = KEY,
                      prune_col: str | None = None) -> None:
    """Append the batch rows whose key is absent from the target.

    Copies inside the batch all go in.  With ``prune_col`` (a partition
    column derived from the key's own values, e.g. the pickup month), only
    the target partitions the batch touches are read for the anti-join.
    """
    batch = batch.persist()
    try:
        target = spark.read.schema(batch.schema).parquet(target_path)
        if prune_col is not None:
            target = target.where(within(prune_col, touched_values(batch, prune_col)))
        seen = target.select(key)
        new = batch.join(seen, key, "left_anti")
        if prune_col is not None:
            writer = new.hint("rebalance", prune_col).write.mode("append").partitionBy(prune_col)
        else:
            writer = new.write.mode("append")
        writer.parquet(target_path)
    finally:
        batch.unpersist()


def month_of(ts: str) -> F.Column:
    """Pickup month text (``yyyy-MM``) used to partition load targets."""
    return F.date_format(F.col(ts), "yyyy-MM")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Create or replace a Parquet table from a query; return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_as(df: DataFrame, name: str, kind: str, folder: str | None = None,
                   key: str = KEY) -> DataFrame:
    """Store a model as a ``view``, ``table``, ``ephemeral`` (inlined) or ``incremental`` table.

    Tables live in ``folder/name``; an incremental table appends only rows
    whose ``key`` it does not hold yet.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "ephemeral":
        return df
    path = f"{folder}/{name}"
    if kind == "table":
        return replace_table(df, path)
    if kind == "incremental":
        ensure_table(spark, path, df)
        merge_insert_only(spark, path, df, key)
        return spark.read.parquet(path)
    raise ValueError(f"unknown materialization {kind!r}")


def insert_earliest_unseen(spark: SparkSession, rows: DataFrame, target_path: str, partition_col: str,
                           key: str = KEY, file_col: str = FILE, touched: Sequence | None = None) -> list:
    """Append every row from the earliest file holding its key, unless the target has the key.

    The same result as loading the files one by one in name order with
    ``merge_insert_only``, in one scan of the source: keys of the target rank
    before all files, and rows that rank first within their key stay.
    ``partition_col`` must follow from the key's own values, like the pickup
    month: only the partitions that ``rows`` touch are read.  Rows are dealt by
    it and a share of the keys, so the one shuffle that brings copies together
    also serves the write.  Returns the values of ``partition_col``; a caller
    that loads the same rows again can pass them as ``touched``.
    """
    target = spark.read.schema(rows.schema).parquet(target_path)
    new = touched is None and target.isEmpty()
    if touched is None:
        touched = [] if new else touched_values(rows, partition_col)
    held = target.where(within(partition_col, touched)).where(F.col(key).isNotNull()).select(key, partition_col)
    both = rows.withColumn("_held", F.lit(False)).unionByName(held.withColumn("_held", F.lit(True)), allowMissingColumns=True)
    dealt = both.withColumn("_share", F.pmod(F.xxhash64(key), F.lit(KEY_SHARES))).repartition(partition_col, "_share")
    copies = Window.partitionBy(partition_col, "_share", key).orderBy(F.desc("_held"), file_col)
    first = dealt.withColumn("_rank", F.rank().over(copies)).where("_rank = 1 AND NOT _held").select(*rows.columns)
    written = Observation()
    if new:  # every value gets a row, so the write shows them all and the source needs no scan for them
        first = first.observe(written, F.collect_set(F.struct(partition_col)).alias("touched"))
    first.write.mode("append").partitionBy(partition_col).parquet(target_path)
    return [value[0] for value in written.get["touched"]] if new else touched


# Descriptions of the columns the loads add to every target table.
LOAD_COLUMN_COMMENTS = {
    KEY: "fingerprint of the columns that identify a trip row (hex MD5)",
    FILE: "name of the monthly file the row was loaded from",
}


def register_table(spark: SparkSession, name: str, path: str, comments: dict[str, str] | None = None) -> DataFrame:
    """Name a Parquet table folder in the catalog, with column descriptions.

    The files stay where they are; partition folders are discovered.
    """
    from pyspark.sql import types as T

    comments = {**LOAD_COLUMN_COMMENTS, **(comments or {})}
    stored = spark.read.parquet(path)
    fields = [T.StructField(f.name, f.dataType, f.nullable,
                            {"comment": comments[f.name]} if f.name in comments else {})
              for f in stored.schema.fields]
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=T.StructType(fields))
    return spark.table(name)
