"""Generic DataFrame transforms: dedupe, unions, dimension joins, rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the first by ``order_by`` ascending, NULLs last.

    ``order_by`` defaults to every other column, so the survivor does not
    depend on partitioning.  Written as ``row_number() == 1``: Catalyst
    plans a partial group limit before the shuffle, so each map task already
    keeps one row per key and a key holding a large share of the rows never
    arrives whole in one task.
    """
    lower_keys = {k.lower() for k in keys}
    order = list(order_by) if order_by is not None else [c for c in df.columns if c.lower() not in lower_keys]
    return first_per_key(df, keys, [F.col(c).asc_nulls_last() for c in order])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Window form of a dedupe: ``row_number() == 1`` per key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def union_tagged(frames: dict[str, DataFrame], tag_col: str) -> DataFrame:
    """UNION ALL of like-shaped inputs, each labelled with its key in ``frames``."""
    out = None
    for tag, df in frames.items():
        tagged = df.withColumn(tag_col, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def union_common_columns(frames: Sequence[DataFrame]) -> DataFrame:
    """Union on the columns every input has, in the first input's order."""
    common = [c for c in frames[0].columns if all(c in f.columns for f in frames[1:])]
    out = frames[0].select(*common)
    for f in frames[1:]:
        out = out.unionByName(f.select(*common))
    return out


def attach_zone(trips: DataFrame, zones: DataFrame, id_col: str, prefix: str,
                attrs: dict[str, str], how: str = "left", zone_key: str = "LocationID") -> DataFrame:
    """Join one role (pickup or drop-off) of the zone dimension.

    ``attrs`` maps zone columns to their names in the output, prefixed by
    ``prefix``.  Spark broadcasts a small zone table, so the trip side is not
    shuffled for this join.
    """
    key = f"_{prefix}zone_key"
    dim = zones.select(F.col(zone_key).alias(key),
                       *[F.col(src).alias(f"{prefix}{dst}") for src, dst in attrs.items()])
    joined = trips.join(dim, trips[id_col] == dim[key], how)
    return joined.drop(key)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a per-task top-k, then a merge."""
    return df.orderBy(*order).limit(k)


def rank_extremes(df: DataFrame, keys: Sequence[str], value: str,
                  labels: tuple[str, str] = ("best", "worst"), label_col: str = "extreme") -> DataFrame:
    """Rows holding the largest and the smallest ``value`` per key, ties kept.

    A row that is both appears twice, once under each label.
    """
    hi = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    lo = Window.partitionBy(*keys).orderBy(F.col(value).asc())
    ranked = df.withColumn("_hi", F.rank().over(hi)).withColumn("_lo", F.rank().over(lo))
    best = ranked.where("_hi = 1").withColumn(label_col, F.lit(labels[0]))
    worst = ranked.where("_lo = 1").withColumn(label_col, F.lit(labels[1]))
    return best.unionByName(worst).drop("_hi", "_lo")


def nth_per_group(df: DataFrame, keys: Sequence[str], value: str, n: int) -> DataFrame:
    """Rows holding the n-th largest distinct ``value`` of their group."""
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return df.withColumn("_dr", F.dense_rank().over(w)).where(F.col("_dr") == n).drop("_dr")


def lag_periods(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                cols: Sequence[str], n: int = 4) -> DataFrame:
    """Add ``<col>_lag<n>``: the value ``n`` rows earlier within each key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    for c in cols:
        df = df.withColumn(f"{c}_lag{n}", F.lag(c, n).over(w))
    return df


def percentile_over(df: DataFrame, keys: Sequence[str], value: str,
                    ps: dict[str, float]) -> DataFrame:
    """Exact, linearly interpolated percentiles of each group on every row."""
    w = Window.partitionBy(*keys)
    for name, p in ps.items():
        df = df.withColumn(name, F.percentile(F.col(value).cast("double"), F.lit(p)).over(w))
    return df


def recent_rows(df: DataFrame, ts: str, as_of: str, days_back: int = 30) -> DataFrame:
    """Rows at or after midnight of ``as_of`` minus ``days_back`` days."""
    start = F.date_sub(F.to_date(F.lit(as_of)), days_back).cast("timestamp")
    return df.where(F.col(ts) >= start)
