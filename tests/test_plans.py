"""Physical plans: broadcast dimension joins, pruned scans, no Python in SQL paths."""

from cabmeter.jobs import models, reports
from cabmeter.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_facts_broadcast_the_zone_dimension(spark, odd_dir):
    run = models.ModelRun(spark, odd_dir)
    from cabmeter.plans import core

    facts = core.trip_facts(run.stg_green_tripdata(), run.stg_yellow_tripdata(), run.dim_zones())
    plan = facts._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_reports_read_only_needed_columns(spark, odd_dir):
    plan = _plan(reports.daily_dropoffs(spark, odd_dir))
    assert "ReadSchema: struct<tpep_dropoff_datetime:timestamp>" in plan


def test_day_filter_is_pushed_to_the_scan(spark, odd_dir):
    plan = _plan(reports.trips_on_day(spark, odd_dir, "2019-10-15"))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan


def test_no_python_in_sql_jobs(spark, odd_dir):
    for df in (models.monthly_zone_revenue(spark, odd_dir), reports.labelled_trips(spark, odd_dir),
               models.staging_data_tests(spark, odd_dir)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_dedupe_reduces_before_the_shuffle(spark, odd_dir):
    plan = models.stage_yellow_trips(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    below_exchange = plan.split("Exchange hashpartitioning(VendorID", 1)[1]
    assert "WindowGroupLimit" in below_exchange


def test_year_filtered_marts_prune_fact_partitions(spark, odd_dir):
    from cabmeter.plans import marts

    facts = models.ModelRun(spark, odd_dir).fact_trips()
    plan = _plan(marts.quarterly_revenue_yoy(facts, (2019, 2020)))
    assert "PartitionFilters: [pickup_year" in plan and "IN (2019,2020)" in plan


def test_single_mart_writes_only_itself(spark, odd_dir, monkeypatch):
    written = []
    store = models.materialize
    monkeypatch.setattr(models, "materialize", lambda df, path, *rest: written.append(path) or store(df, path, *rest))
    facts = models.trip_facts(spark, odd_dir)
    path = written[-1]
    del written[:]
    alone = models.best_worst_quarters(spark, odd_dir)
    assert [p.rsplit("/", 1)[1] for p in written] == ["fct_taxi_trips_quarterly_revenue_2019_2020"]
    assert sorted(alone.collect()) == sorted(models.best_worst_quarters(spark, odd_dir, facts=path).collect())
    assert facts.count() > 0
