"""Edge cases of the column expressions and small operators, on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from cabmeter.functions import columns as C
from cabmeter.operators.transforms import dedupe, rank_extremes
from cabmeter.plans.reports import DISTANCE_EDGES, DISTANCE_LABELS


def test_fingerprint_keeps_columns_apart(spark):
    df = spark.createDataFrame([(1, 23), (12, 3), (None, 123), (123, None), (1, 23)], "a int, b int")
    prints = [r[0] for r in df.select(C.row_fingerprint(df, ["a", "b"])).collect()]
    assert prints[0] == prints[4]
    assert len(set(prints[:4])) == 4


def test_fingerprint_treats_negative_zero_as_zero(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (None,)], "x double")
    prints = [r[0] for r in df.select(C.row_fingerprint(df, ["x"])).collect()]
    assert prints[0] == prints[1] != prints[2]


def test_payment_descriptions(spark):
    df = spark.createDataFrame([(None,), (7,), (1,), (6,), (0,)], "p int")
    staged = df.select(F.coalesce("p", F.lit(0)).alias("p"))
    got = [tuple(r) for r in staged.select("p", C.decode_payment_type("p")).collect()]
    assert got == [(0, "EMPTY"), (7, "EMPTY"), (1, "Credit card"), (6, "Voided trip"), (0, "EMPTY")]


def test_iso_year_of_new_year(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 12),), (dt.datetime(2020, 12, 28),)], "t timestamp")
    assert [r[0] for r in df.select(C.iso_year("t")).collect()] == [2020, 2020]


def test_minute_boundaries_and_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 0, 0, 59), dt.datetime(2020, 1, 1, 0, 1, 1))],
                               "a timestamp, b timestamp")
    row = df.select(C.minute_boundaries("a", "b"), C.elapsed_seconds("a", "b"), C.elapsed_hours("b", "a")).first()
    assert row[0] == 1 and row[1] == 2 and abs(row[2] + 2 / 3600) < 1e-12


def test_text_decoders(spark):
    # Values as they arrive in message payloads: digit text, empty text,
    # a zero fraction, a real fraction and fractional epoch milliseconds.
    df = spark.createDataFrame([("74",), ("",), ("1.0",), ("1.5",), ("1700000000000.25",)], "s string")
    got = df.select(C.text_to_int("s"), C.from_epoch_millis("s")).collect()
    assert [r[0] for r in got] == [74, None, 1, None, None]
    assert got[4][1] == dt.datetime(2023, 11, 14, 22, 13, 20)


def test_distance_band_edges(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (7.0,), (10.0,), (None,), (10.01,), (0.0,)], "d double")
    got = [r[0] for r in df.select(C.bucketize("d", DISTANCE_EDGES, DISTANCE_LABELS)).collect()]
    assert got == ["Up to 1 mile", "between 1 and 3 miles", "between 3 and 7 miles",
                   "between 7 and 10 miles", None, "Over 10 miles", "Up to 1 mile"]


def test_percentiles_interpolate(spark):
    df = spark.createDataFrame([(1.01,), (2.02,)], "f double")
    row = df.agg(F.percentile("f", F.lit(0.97)), F.percentile("f", F.lit(0.9))).first()
    assert abs(row[0] - 1.9897) < 1e-9 and abs(row[1] - 1.919) < 1e-9


def test_dispatch_base_labels(spark):
    df = spark.createDataFrame([("B02884",), ("B00001",), ("B04097",), ("b00007",), ("Bx1",), ("B 12 ",)], "b string")
    got = [r[0] for r in df.select(C.dispatch_base_label("b")).collect()]
    assert got == ["s/b44", "e/001", "e/1001", "s/007", None, "e/00c"]


def test_growth_ratio(spark):
    df = spark.createDataFrame([(110.0, 100.0), (5.0, 0.0), (5.0, None)], "c double, p double")
    got = [r[0] for r in df.select(C.growth_ratio("c", "p")).collect()]
    assert abs(got[0] - 0.1) < 1e-12 and got[1] is None and got[2] is None


def test_round_half_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,)], "x double")
    assert [r[0] for r in df.select(C.round_to_int("x")).collect()] == [2, 4, -2]


def test_concat_label_skips_nulls(spark):
    df = spark.createDataFrame([("A", None), (None, None)], "b string, z string")
    assert [r[0] for r in df.select(C.concat_label(["b", "z"])).collect()] == ["A / ", " / "]


def test_dedupe_is_deterministic_under_any_partitioning(spark):
    rows = [(1, 10, 5.0, "f2"), (1, 10, 4.0, "f3"), (1, 10, None, "f1"), (2, 10, 1.0, "f1"), (1, 11, 9.0, "f1")]
    df = spark.createDataFrame(rows, "v int, t int, fare double, f string")
    want = sorted([(1, 10, 4.0, "f3"), (2, 10, 1.0, "f1"), (1, 11, 9.0, "f1")])
    for n in (1, 3, 7):
        got = sorted(tuple(r) for r in dedupe(df.repartition(n), ["v", "t"]).collect())
        assert got == want


def test_rank_extremes_keeps_ties_and_doubles(spark):
    df = spark.createDataFrame([("g", "q1", 0.5), ("g", "q2", 0.5), ("g", "q3", 0.1), ("y", "q1", 0.2)],
                               "s string, q string, v double")
    got = sorted(tuple(r) for r in rank_extremes(df, ["s"], "v").select("s", "q", "extreme").collect())
    assert got == [("g", "q1", "best"), ("g", "q2", "best"), ("g", "q3", "worst"),
                   ("y", "q1", "best"), ("y", "q1", "worst")]
