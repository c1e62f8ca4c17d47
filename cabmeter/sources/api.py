"""Paged JSON APIs: fetch every page on the executors, land the records, load them.

A page is fetched by a plain Python callable ``fetch_page(n) -> list[str]``
(JSON records; an empty list past the last page).  Pages are fetched in
waves of growing size by ``mapInPandas`` tasks, so many pages download in
parallel and no record passes through the driver.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.session import ship_package

PAGE_SCHEMA = T.StructType([T.StructField("page", T.LongType(), False),
                            T.StructField("record", T.StringType(), True)])


def _fetcher(fetch_page: Callable[[int], list[str]]):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for page in pdf["id"].tolist():
                records = list(fetch_page(int(page)))
                # An empty page is kept as one marker row with a NULL record.
                rows = records if records else [None]
                yield pd.DataFrame({"page": [int(page)] * len(rows), "record": rows})
    return fetch


def read_paged_json(spark: SparkSession, fetch_page: Callable[[int], list[str]], landing: str,
                first_page: int = 1, first_wave: int = 8, max_wave: int = 1024) -> DataFrame:
    """Fetch pages from ``first_page`` until the first empty one; return the records.

    Each wave is written to ``landing`` before the next starts, so a lost
    task only refetches its own pages and the driver only reads the number
    of the first empty page.
    """
    ship_package(spark)
    page, wave, first_empty = first_page, first_wave, None
    while first_empty is None:
        ids = spark.range(page, page + wave, numPartitions=min(wave, 64))
        ids.mapInPandas(_fetcher(fetch_page), PAGE_SCHEMA).write.mode("append").parquet(landing)
        written = spark.read.parquet(landing)
        first_empty = (written.where(F.col("record").isNull() & (F.col("page") >= page))
                       .agg(F.min("page")).first()[0])
        page, wave = page + wave, min(wave * 2, max_wave)
    records = spark.read.parquet(landing)
    return records.where(F.col("record").isNotNull() & (F.col("page") < first_empty))


def snake_case(name: str) -> str:
    """Lower snake case: ``Trip_Pickup_DateTime`` → ``trip_pickup_date_time``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s)
    return re.sub(r"_+", "_", s).strip("_").lower()


def normalize_records(spark: SparkSession, records: DataFrame, landing: str,
                      hints: dict[str, str] | None = None,
                      time_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Schemaless JSON records as a typed table.

    The records are written as JSON lines and read back with Spark's
    distributed schema inference; field names become lower snake case,
    fields seen only in some records become nullable columns, and ``hints``
    (column → type) fix the types the inference cannot know, such as
    timestamps written as text.
    """
    records.select("record").write.mode("overwrite").text(landing)
    raw = spark.read.json(landing)
    hints = hints or {}
    cols = []
    for field in raw.schema.fields:
        name = snake_case(field.name)
        c = F.col(f"`{field.name}`")
        kind = hints.get(name)
        if kind == "timestamp":
            c = F.try_to_timestamp(c.cast("string"), F.lit(time_format))
        elif kind is not None:
            c = c.try_cast(kind)
        cols.append(c.alias(name))
    return raw.select(*cols)


def load_records(spark: SparkSession, table: DataFrame, path: str, log_path: str, table_name: str) -> int:
    """Append a normalized table to ``path`` and one row to the load log.

    The log row holds a load id, the table name, the row count and the load
    time.  Returns the row count.
    """
    from pyspark.sql import Observation

    seen = Observation(f"load_{uuid.uuid4().hex[:8]}")
    table.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").option(
        "mergeSchema", "true").parquet(path)
    rows = int(seen.get["rows"])
    log = spark.createDataFrame(
        [(uuid.uuid4().hex, table_name, rows)], "load_id string, table_name string, rows long"
    ).withColumn("loaded_at", F.current_timestamp())
    log.write.mode("append").parquet(log_path)
    return rows
