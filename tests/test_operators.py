"""Operators on rows built here: materializations, SQL over views, joins, counts."""

from pyspark.sql import functions as F

from cabmeter.functions.columns import cast_columns, safe_cast_columns
from cabmeter.jobs import reports
from cabmeter.operators import loading, quality
from cabmeter.operators.transforms import union_common_columns, union_tagged
from cabmeter.plans import reports as plans_reports
from cabmeter.sources.files import sql_over_views
from cabmeter.sources.tables import read_table


def test_materializations(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "unique_row_id string, v int")
    assert loading.materialize_as(df, "m_view", "view").count() == 2
    assert spark.table("m_view").count() == 2
    assert loading.materialize_as(df, "m_eph", "ephemeral") is df
    assert loading.materialize_as(df, "m_tab", "table", str(tmp_path)).count() == 2
    more = spark.createDataFrame([("b", 9), ("c", 3)], "unique_row_id string, v int")
    loading.materialize_as(df, "m_inc", "incremental", str(tmp_path))
    got = loading.materialize_as(more, "m_inc", "incremental", str(tmp_path))
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_sql_over_views_with_ctes(spark):
    a = spark.createDataFrame([(1, 10.0), (1, 5.0), (2, 1.0)], "k int, v double")
    out = sql_over_views(spark, "WITH s AS (SELECT k, sum(v) AS t FROM a GROUP BY k) SELECT * FROM s WHERE t > 2",
                         a=a)
    assert [tuple(r) for r in out.collect()] == [(1, 15.0)]


def test_casts(spark):
    df = spark.createDataFrame([("1", "x")], "a string, b string")
    assert safe_cast_columns(df, {"a": "int", "b": "int"}).first() == (1, None)
    assert cast_columns(df, {"a": "int"}).first()[0] == 1


def test_row_count_check(spark):
    counts = spark.createDataFrame([("green", 10), ("yellow", 7)], "name string, rows long")
    got = {r["name"]: (r["difference"], r["status"]) for r in
           quality.check_row_counts(counts, {"green": 10, "yellow": 8, "fhv": 1}).collect()}
    assert got == {"green": (0, "pass"), "yellow": (-1, "warn"), "fhv": (-1, "warn")}


def test_unions(spark):
    a = spark.createDataFrame([(1, "x", 2.0)], "k int, s string, only_a double")
    b = spark.createDataFrame([("y", 3)], "s string, k int")
    assert union_common_columns([a, b]).columns == ["k", "s"]
    tagged = union_tagged({"Green": a.select("k"), "Yellow": b.select("k")}, "service_type")
    assert sorted(tuple(r) for r in tagged.collect()) == [(1, "Green"), (3, "Yellow")]


def test_implicit_join_equals_inner_join(spark, odd_dir):
    inner = reports.labelled_trips(spark, odd_dir, how="inner")
    implicit = reports.labelled_trips(spark, odd_dir, how="implicit")
    def key(r):
        return tuple(str(v) for v in r)
    assert sorted(map(key, inner.collect())) == sorted(map(key, implicit.collect()))


def test_right_join_keeps_zones_without_trips(spark, odd_dir):
    trips = read_table(spark, odd_dir, "yellow_trips")
    zones = read_table(spark, odd_dir, "taxi_zones")
    with_empty = plans_reports.dropoffs_by_zone(trips, zones, include_empty_zones=True)
    named = zones.select("Borough", "Zone").distinct().count()
    assert with_empty.count() == named
    used = trips.select("DOLocationID").distinct()
    idle = zones.join(used, zones["LocationID"] == used["DOLocationID"], "left_anti")
    busy = zones.join(used, zones["LocationID"] == used["DOLocationID"], "left_semi").select("Borough", "Zone").distinct()
    empty = idle.select("Borough", "Zone").distinct().exceptAll(busy.intersect(idle.select("Borough", "Zone")))
    assert with_empty.where(F.col("trips") == 0).count() == empty.count()
    known = plans_reports.dropoffs_by_zone(trips, zones).where(F.col("dropoff_zone").isNotNull() |
                                                                F.col("dropoff_borough").isNotNull())
    total_known = known.agg(F.sum("trips")).first()[0]
    assert with_empty.agg(F.sum("trips")).first()[0] == total_known


def test_command_line_runner_writes_a_job_result(spark, odd_dir, tmp_path):
    from cabmeter.__main__ import _value, main

    assert (_value("3"), _value("0.5"), _value("true"), _value("2019-10-18")) == (3, 0.5, True, "2019-10-18")
    out = str(tmp_path / "out")
    main(["reports.trips_on_day", odd_dir, "--param", "day=2019-10-15", "--out", out])
    assert spark.read.parquet(out).first()["trips"] == reports.trips_on_day(spark, odd_dir, "2019-10-15").first()[0]


def test_unnamed_zone_is_not_unknown(spark):
    # Made-up zones and trips: zone 2 has no name, and 9 is no zone.
    zones = spark.createDataFrame([(1, "Park"), (2, None)], "LocationID int, Zone string")
    trips = spark.createDataFrame([(1, 2), (1, 2), (1, 9)], "PULocationID int, DOLocationID int").withColumn(
        "at", F.lit("2019-01-14 10:00:00").cast("timestamp"))
    assert tuple(plans_reports.top_destination_from_zone(trips, zones, "at", "2019-01-14").first()) == (None, 2)
    mostly = trips.union(trips.where("DOLocationID = 9")).union(trips.where("DOLocationID = 9"))
    assert tuple(plans_reports.top_destination_from_zone(mostly, zones, "at", "2019-01-14").first()) == ("Unknown", 3)
