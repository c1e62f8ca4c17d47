"""Stateful aggregates of streams: tumbling hourly counts, keyed sessions and first messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def with_event_time(stream: DataFrame, ts: str, delay: str) -> DataFrame:
    """Declare ``ts`` as event time with a watermark of ``delay``."""
    return stream.withWatermark(ts, delay)


def tumbling_count(stream: DataFrame, ts: str, size: str = "1 hour", delay: str = "1 second",
                   start_col: str = "event_hour", count_col: str = "num_hits") -> DataFrame:
    """Rows per tumbling event-time window, keyed by the window start.

    Rows arriving after their window closed (older than the watermark) are
    dropped by Spark and counted in the query's progress as
    ``numRowsDroppedByWatermark``.
    """
    timed = with_event_time(stream.where(F.col(ts).isNotNull()), ts, delay)
    counts = timed.groupBy(F.window(ts, size).alias("_w")).agg(F.count(F.lit(1)).alias(count_col))
    return counts.select(F.col("_w.start").alias(start_col), count_col)


def session_count(stream: DataFrame, keys: Sequence[str], ts: str, gap: str = "5 minutes",
                  delay: str = "5 seconds") -> DataFrame:
    """Sessions per key: events at most ``gap`` apart form one session.

    ``window_start`` is the first event, ``window_end`` the last event plus
    the gap.  Sessions are emitted once closed by the watermark (append).
    """
    timed = with_event_time(stream.where(F.col(ts).isNotNull()), ts, delay)
    sessions = timed.groupBy(*keys, F.session_window(ts, gap).alias("_s")).agg(
        F.count(F.lit(1)).alias("total_trips_in_session"))
    return sessions.select(*keys, F.col("_s.start").alias("window_start"),
                           F.col("_s.end").alias("window_end"), "total_trips_in_session")


def open_sessions(spark: SparkSession, checkpoint: str, keys: Sequence[str]) -> DataFrame | None:
    """The sessions that a stopped ``session_count`` query still holds open; None if it never ran a batch.

    They are read from the query's state, which stays as it is: a resumed query
    goes on with them.
    """
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except AnalysisException as error:
        if "OFFSET_LOG_UNAVAILABLE" in str(error) or "NO_COMMITTED_BATCH" in str(error):
            return None
        raise
    return state.select(*[F.col(f"value.{k}").alias(k) for k in keys],
                        F.col("value.session_window.start").alias("window_start"),
                        F.col("value.session_window.end").alias("window_end"),
                        F.col("value.count").alias("total_trips_in_session"))


def first_messages(stream: DataFrame, fields: Sequence[str], offset: str = "msg_offset") -> DataFrame:
    """Rows whose ``fields`` no earlier row had, each with its lowest ``offset`` (update mode).

    The state keeps one entry for each distinct row without a time limit.  A row
    comes out in the micro-batch that brought it first, and once more only if a
    later batch brings it with a lower offset.
    """
    now = F.current_timestamp()  # one value for a whole micro-batch, also when it is repeated
    first = stream.withColumn("_now", now).groupBy(*fields).agg(F.min(F.struct(offset, "_now")).alias("_first"))
    return first.where(F.col("_first._now") == now).select(F.col(f"_first.{offset}").alias(offset), *fields)


def longest_sessions(sessions: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` sessions with the largest span; ties by trips, then key and start."""
    span = (F.unix_micros("window_end") - F.unix_micros("window_start")) / F.lit(1_000_000)
    rows = sessions.withColumn("span_seconds", span.cast("long"))
    return rows.orderBy(F.col("span_seconds").desc(), F.col("total_trips_in_session").desc(),
                        "pulocationid", "dolocationid", "window_start").limit(k)
