"""Streaming jobs: a drained stream equals the batch result, restarts add nothing."""

import datetime as dt

import pytest
from cabmeter.sources.tables import read_table
from cabmeter.streaming import windows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def _write_topic(spark, folder, name, payloads, order):
    rows = [(i, 0, None, p, dt.datetime(2024, 1, 1)) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "msg_offset long, msg_partition int, msg_key string, payload string, "
                                     "publish_ts timestamp")
    df.coalesce(1).write.parquet(f"{folder}/{name}")
    import glob
    import os
    part = glob.glob(f"{folder}/{name}/part-*.parquet")[0]
    dest = f"{folder}/topic/{order:03d}.parquet"
    os.makedirs(os.path.dirname(dest), exist_ok=True)
    os.rename(part, dest)
    os.utime(dest, (1_000_000 + order, 1_000_000 + order))


def test_longest_sessions_order(spark):
    rows = [(1, 2, dt.datetime(2019, 1, 1, 0), dt.datetime(2019, 1, 1, 0, 30), 3),
            (1, 3, dt.datetime(2019, 1, 1, 0), dt.datetime(2019, 1, 1, 0, 30), 5),
            (4, 4, dt.datetime(2019, 1, 1, 1), dt.datetime(2019, 1, 1, 1, 5), 9)]
    df = spark.createDataFrame(rows, "pulocationid int, dolocationid int, window_start timestamp, "
                                     "window_end timestamp, total_trips_in_session long")
    got = [(r[0], r[1], r[5]) for r in windows.longest_sessions(df, 2).collect()]
    assert got == [(1, 3, 1800), (1, 2, 1800)]
