"""Exact quantiles of a whole column without gathering it in one task.

``F.percentile`` keeps every distinct value of a group in one aggregation
buffer; for a global quantile over a continuous column that is the whole
column in one task.  Here values are first counted per distinct value
(reduced map-side), range-partitioned, and only the one or two partitions
holding the wanted ranks are scanned in order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantile(df: DataFrame, col: str, p: float, partitions: int | None = None) -> float | None:
    """Continuous quantile with linear interpolation (position ``p * (n - 1)``)."""
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    counted = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counted.repartitionByRange(parts, "v").withColumn("pid", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("pid").agg(F.sum("c").alias("n")).orderBy("pid").collect()
    total = sum(r["n"] for r in sizes)
    if total == 0:
        return None
    pos = p * (total - 1)
    lo_rank, hi_rank = math.floor(pos), math.ceil(pos)

    def value_at(rank: int) -> float:
        before = 0
        for r in sizes:
            if rank < before + r["n"]:
                part = ranged.where(F.col("pid") == r["pid"])
                w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
                hit = (part.withColumn("cum", F.sum("c").over(w) + F.lit(before))
                       .where(F.col("cum") > rank).orderBy("v").select("v").first())
                return hit[0]
            before += r["n"]
        raise ValueError("rank out of range")

    lo = value_at(lo_rank)
    hi = lo if hi_rank == lo_rank else value_at(hi_rank)
    return lo + (hi - lo) * (pos - lo_rank)
