"""Physical plans: no Python in the hot path, pruned scans, broadcast only bounded sides."""

from __future__ import annotations

from skylag.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_OPERATORS = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                    "MapInPandas"]


def test_reports_and_ingest_run_without_python(spark, small):
    for name in ["airline_performance", "airport_performance", "stage_flights",
                 "parse_snapshot_states", "first_sightings", "validate_requests",
                 "delay_prior", "run_data_tests"]:
        plan = _plan(getattr(jobs, name)(spark, small))
        assert not any(op in plan for op in PYTHON_OPERATORS), name


def test_flagship_scan_is_pruned_and_aggregated_partially(spark, small):
    plan = _plan(jobs.airline_performance(spark, small))
    assert "PushedFilters: [IsNotNull(flight_number)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ["airline_name", "origin_city", "delay_reason", "created_at"]:
        assert unused not in read_schema
    assert "partial_count" in plan


def test_carrier_profiles_are_broadcast(spark, small):
    plan = _plan(jobs.delay_prior(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_nearest_airport_needs_no_join(spark, small):
    plan = _plan(jobs.nearest_airport(spark, small))
    assert "Join" not in plan and "Exchange" not in plan
