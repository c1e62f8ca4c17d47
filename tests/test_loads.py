"""Idempotent loads: reruns add nothing, backfills equal month-by-month loads."""

import os

import duckdb
from pyspark.sql import functions as F

from cabmeter.jobs import loads
from cabmeter.operators import loading
from cabmeter.schemas import SERVICE_SCHEMAS, SERVICE_TIMES
from cabmeter.session import run_folder
from cabmeter.sources.tables import read_table


def _rows(spark, data_dir, service):
    return loads.declared_rows(read_table(spark, data_dir, f"{service}_trips"), SERVICE_SCHEMAS[service])


def test_monthly_load_keeps_every_batch_row_once(spark, odd_dir):
    target = loads.monthly_trip_load(spark, odd_dir, "green", "2019-10")
    batch = read_table(spark, odd_dir, "green_trips").where(F.col("source_file") == "green_tripdata_2019-10.csv")
    assert target.count() == batch.count() > 0
    assert target.columns[:3] == ["unique_row_id", "filename", "vendorid"]
    assert target.select("filename").distinct().collect()[0][0] == "green_tripdata_2019-10.csv"


def test_fingerprints_match_exactly_equal_key_columns(spark, odd_dir):
    target = loads.monthly_trip_load(spark, odd_dir, "yellow", "2019-03")
    keys = list(loads.taxi_fingerprint_columns("yellow"))
    by_print = target.groupBy("unique_row_id").agg(F.count_distinct(F.struct(*keys)).alias("n"))
    assert by_print.where("n > 1").count() == 0
    by_keys = target.groupBy(*keys).agg(F.count_distinct("unique_row_id").alias("n"))
    assert by_keys.where("n > 1").count() == 0


def test_backfill_equals_month_by_month_loads(spark, odd_dir):
    service = "green"
    rows = _rows(spark, odd_dir, service)
    pickup = SERVICE_TIMES[service][0]
    cols = loads.taxi_fingerprint_columns(service)
    folder = run_folder(spark, "test_backfill")
    loads.backfill(spark, rows, f"{folder}/all", cols, pickup)
    loads.backfill(spark, rows, f"{folder}/all", cols, pickup)
    files = sorted(r[0] for r in rows.select("filename").distinct().collect())
    for f in files:
        loads.load_batch(spark, rows.where(F.col("filename") == f), f"{folder}/monthly", cols, pickup)
    one = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/all").select("unique_row_id", "filename").collect())
    many = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/monthly")
                  .select("unique_row_id", "filename").collect())
    assert one == many


def test_backfill_keeps_copies_of_the_earliest_file_only(spark, odd_dir):
    out = loads.trip_backfill(spark, odd_dir, services=("yellow",))
    con = duckdb.connect()
    path = os.path.join(odd_dir, "yellow_trips.parquet")
    # Brute force: rows whose file is the first file holding their key values.
    want = con.execute(f"""
        SELECT count(*) FROM (
          SELECT source_file, min(source_file) OVER (PARTITION BY VendorID, tpep_pickup_datetime,
                 tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, trip_distance) AS first_file
          FROM '{path}') WHERE source_file = first_file""").fetchone()[0]
    assert out.count() == want


def test_row_count_reconciliation_flags_dropped_copies(spark, odd_dir):
    report = loads.row_count_reconciliation(spark, odd_dir)
    rows = report.collect()
    assert all(r["missing_rows"] >= 0 for r in rows)
    assert all((r["status"] == "pass") == (r["missing_rows"] == 0) for r in rows)
    raw = read_table(spark, odd_dir, "green_trips").count() + read_table(spark, odd_dir, "yellow_trips").count()
    assert sum(r["source_rows"] for r in rows) == raw


def test_partition_filter_reaches_the_scan(spark, odd_dir):
    table = loads.partitioned_trip_table(spark, odd_dir)
    plan = loads.active_vendors(table, "2020-03-01", "2020-03-15")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan and "2020-03-01" in plan


def test_clustered_files_are_sorted_by_vendor(spark, odd_dir):
    table = loads.partitioned_trip_table(spark, odd_dir)
    per_file = table.withColumn("f", F.input_file_name()).groupBy("f").agg(
        F.collect_list("vendorid").alias("v"))
    for row in per_file.collect():
        present = [v for v in row["v"] if v is not None]
        assert present == sorted(present)


def test_fhv_load_keeps_copies_of_the_earliest_file_only(spark, odd_dir):
    out = loads.fhv_monthly_load(spark, odd_dir)
    con = duckdb.connect()
    path = os.path.join(odd_dir, "fhv_trips.parquet")
    # Brute force over exact texts: rows whose file is the first holding their key values.
    want = con.execute(f"""
        SELECT count(*) FROM (
          SELECT source_file, min(source_file) OVER (PARTITION BY Dispatching_base_num, Pickup_datetime,
                 DropOff_datetime, PULocationID, DOLocationID) AS first_file
          FROM '{path}' WHERE source_file LIKE 'fhv_tripdata_2019-%') WHERE source_file = first_file""").fetchone()[0]
    assert out.count() == want
    assert out.columns == ["unique_row_id", "filename", "dispatching_base_num", "pickup_datetime",
                           "dropoff_datetime", "pulocationid", "dolocationid", "sr_flag", "affiliated_base_number"]


def test_loading_a_landed_csv_twice_adds_nothing(spark, odd_dir, tmp_path):
    rows = read_table(spark, odd_dir, "green_trips").where(F.col("source_file") == "green_tripdata_2019-10.csv")
    staging = tmp_path / "csv"
    rows.drop("source_file").coalesce(1).write.option("header", "true").csv(str(staging))
    part = next(staging.glob("part-*.csv"))
    landed = tmp_path / "green_tripdata_2019-10.csv"
    part.rename(landed)
    target = str(tmp_path / "target")
    first = loads.load_month_file(spark, str(landed), "green", target).count()
    again = loads.load_month_file(spark, str(landed), "green", target, str(tmp_path / "stage")).count()
    assert first == again == rows.count()
    names = {r[0] for r in loads.load_month_file(spark, str(landed), "green", target).select("filename").distinct().collect()}
    assert names == {"green_tripdata_2019-10.csv"}


def test_load_target_registers_with_column_descriptions(spark, odd_dir):
    from cabmeter.operators.loading import register_table

    folder = run_folder(spark, "test_register")
    loads.monthly_trip_load(spark, odd_dir, "green", "2019-10", target=f"{folder}/green_tripdata")
    table = register_table(spark, "green_tripdata_loaded", f"{folder}/green_tripdata")
    assert table.count() == loads.monthly_trip_load(spark, odd_dir, "green", "2019-10").count()
    described = {r["col_name"]: r["comment"] for r in spark.sql("DESCRIBE TABLE green_tripdata_loaded").collect()}
    assert described["unique_row_id"].startswith("fingerprint")
    assert described["filename"].startswith("name of the monthly file")


def test_partition_queries_read_a_stored_table(spark, odd_dir, tmp_path):
    path = str(tmp_path / "by_day")
    loads.write_partitioned_trips(spark, odd_dir, path)
    df = loads.vendor_trip_count(spark, "unused", table_path=path)
    assert df.first()[0] == loads.vendor_trip_count(spark, odd_dir).first()[0]


def test_marts_read_stored_facts(spark, odd_dir, tmp_path):
    from cabmeter.jobs import models

    path = str(tmp_path / "facts")
    models.trip_facts(spark, odd_dir).write.parquet(path)
    stored = models.monthly_zone_revenue(spark, "unused", facts=path)
    assert stored.exceptAll(models.monthly_zone_revenue(spark, odd_dir)).count() == 0


def test_failing_records_match_the_report(spark, odd_dir):
    from cabmeter.jobs import models

    stored = models.staging_test_failures(spark, odd_dir)
    counts = {(r["model"], r["test_name"]): r["count"] for r in stored.groupBy("model", "test_name").count().collect()}
    report = {(r["model"], r["test_name"]): r["failures"] for r in models.staging_data_tests(spark, odd_dir).collect()}
    assert counts == {test: n for test, n in report.items() if n}


def test_first_load_finds_its_months_without_a_scan_of_their_own(spark, tmp_path, monkeypatch):
    scans, find = [], loading.touched_values
    monkeypatch.setattr(loading, "touched_values", lambda rows, col: scans.append(col) or find(rows, col))
    # Made-up trips: one sent again in a later file, one without a month, two without a key.
    rows = spark.createDataFrame([("a", "1.csv", "2020-01"), ("a", "2.csv", "2020-01"), ("b", "2.csv", None),
                                  (None, "2.csv", "2020-03"), (None, "2.csv", "2020-03")],
                                 "unique_row_id string, filename string, pickup_month string")
    path = str(tmp_path / "target")
    loading.ensure_table(spark, path, rows, ["pickup_month"])

    def load(batch):
        months = loading.insert_earliest_unseen(spark, batch, path, "pickup_month")
        kept = spark.read.schema(rows.schema).parquet(path).select("unique_row_id", "filename").collect()
        return sorted(months, key=str), sorted(map(tuple, kept), key=str)

    assert load(rows.limit(0)) == ([], [])
    first = (["2020-01", "2020-03", None], [("a", "1.csv"), ("b", "2.csv"), (None, "2.csv"), (None, "2.csv")])
    assert load(rows) == first and not scans
    assert load(rows.where("unique_row_id IS NOT NULL")) == (["2020-01", None], first[1]) and len(scans) == 1


def test_repeated_backfill_does_not_look_for_its_months_again(spark, odd_dir, monkeypatch):
    scans, find = [], loading.touched_values
    monkeypatch.setattr(loading, "touched_values", lambda rows, col: scans.append(col) or find(rows, col))
    folder = run_folder(spark, "test_repeated_backfill")
    kept = [spark.read.parquet(loads._backfill_targets(spark, odd_dir, ["green"], None, None, f"{folder}/{runs}", runs)["green"])
            for runs in (1, 2)]
    assert not scans
    assert kept[0].count() == kept[1].count() > 0 and kept[0].exceptAll(kept[1]).isEmpty()
