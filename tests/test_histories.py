"""Outcome versions and carrier reports: equal to reference SQL, and built again only where inputs changed."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skylag import schemas
from skylag.operators import reports
from skylag.operators import warehouse as wh
from skylag.plans import carrier_reports, column_profile, jobs, outcome_history, storage
from skylag.sources.tables import read_table
from tests.conftest import duck_for, same_rows
from tests.test_late_feed import body


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_equals_reference_sql(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip("no such tables next to the test data")
    got = jobs.flight_outcome_history(spark, folder).collect()
    assert same_rows(got, duck_for(folder).sql(outcome_history.OUTCOME_HISTORY_SQL).fetchall()) and got


def test_a_late_report_changes_the_history_of_its_date_only(spark, tmp_path):
    day, other = dt.date(2026, 6, 1), dt.date(2026, 6, 2)
    blank = dict.fromkeys(schemas.RAW_FLIGHTS.fieldNames())
    flights = spark.createDataFrame([tuple((blank | row).values()) for row in [
        {"id": 1, "flight_date": day, "flight_number": "ZZ1", "arrival_delay": 5},
        {"id": 2, "flight_date": day, "flight_number": "ZZ1", "arrival_delay": 7},
        {"id": 3, "flight_date": day}, {"id": 4, "flight_date": other, "flight_number": "ZZ1"}]], schemas.RAW_FLIGHTS)

    def report(hour, minutes, date=day):
        return ("ZZ1", date, None, None, minutes, None, dt.datetime(2026, 6, 3, hour))

    made = [report(1, 5), report(4, 9), report(4, 8), report(6, 9), report(9, None)]
    history = outcome_history.OutcomeHistory(spark, str(tmp_path / "history"))
    assert history.update(flights, spark.createDataFrame(made, schemas.OUTCOMES)) == [day, other]

    def versions():
        rows = history.read().where("id < 3").orderBy("id", "version").collect()
        return [(r.id, r.version, r.valid_from and r.valid_from.hour, r.valid_to and r.valid_to.hour, r.arrival_delay)
                for r in rows]

    assert versions() == [(1, 1, None, 4, 5), (1, 2, 4, 9, 9), (1, 3, 9, None, None),
                          (2, 1, None, 1, 7), (2, 2, 1, 4, 5), (2, 3, 4, 9, 9), (2, 4, 9, None, None)]
    files = set(history.read().where(F.col("id") == 4).inputFiles())
    # This report was made between two that are known already.
    assert history.update(flights, spark.createDataFrame([*made, report(5, 20)], schemas.OUTCOMES)) == [day]
    assert versions()[:5] == [(1, 1, None, 4, 5), (1, 2, 4, 5, 9), (1, 3, 5, 6, 20), (1, 4, 6, 9, 9), (1, 5, 9, None, None)]
    assert len(files & set(history.read().inputFiles())) >= 1
    assert history.update(flights, spark.createDataFrame([*made, report(5, 20)], schemas.OUTCOMES)) == []


def test_carriers_are_reported_after_every_load(spark, small):
    at = dt.datetime(2026, 6, 24)
    feed = spark.createDataFrame([body(1, at.replace(minute=30), at, "ZZ1"), body(2, at.replace(hour=12), at, "ZZ2"),
                                  body(3, at + dt.timedelta(days=1), at, "ZZ3")], schemas.SNAPSHOTS)
    airports = read_table(spark, small, "airports")
    known = read_table(spark, small, "outcomes")
    late = spark.createDataFrame([("ZZ1", at.date(), "DEL", 30, 40, None, at.replace(hour=5)),
                                  ("ZZ1", at.date(), "DEL", 30, 2, None, at.replace(hour=20))], schemas.OUTCOMES)
    outcomes = known.unionByName(late)
    stored = read_table(spark, small, "raw_flights")
    root = storage.RawFlightStore.create(spark, stored).root
    plain = storage.RawFlightStore.create(spark, stored)
    nothing = outcomes.limit(0)
    first = carrier_reports.report_scheduled_loads(spark, root, feed.where("snapshot_id = 1"), airports, outcomes)
    assert {r.run_at for r in first.select("run_at").distinct().collect()} == {at.replace(minute=30)}
    got = carrier_reports.report_scheduled_loads(spark, root, feed, airports, outcomes).collect()
    runs = [at.replace(minute=30), at.replace(hour=12, minute=30), at.replace(day=25, minute=30)]
    assert sorted({r.run_at for r in got}) == runs
    for run_at in runs:
        # Inserted without outcomes, then all reports made so far: the long way to the same table.
        storage.ingest_snapshots(plain, storage.landed_for(feed, run_at), airports, nothing, run_at)
        storage.merge_late_outcomes(plain, outcomes.where(F.col("reported_at") <= F.lit(run_at)))
        expected = reports.airline_performance(wh.fact_from_raw(plain.read())).collect()
        assert same_rows([tuple(r)[1:] for r in got if r.run_at == run_at], expected)
    assert carrier_reports.CarrierTotals(spark, f"{root}/totals").update(storage.RawFlightStore.open(spark, root)) == []


def test_outcome_reports_are_searched_once_for_all_loads(spark, small, tmp_path, monkeypatch):
    at = dt.datetime(2026, 6, 24)
    feed = spark.createDataFrame([body(n, at + n * storage.HALF_DAY, at, f"ZZ{n}") for n in range(3)], schemas.SNAPSHOTS)
    run = at.replace(minute=30)
    # Made just in time for the first load, just too late for it, and too late for any.
    made = [(minutes, run + late) for minutes, late in
            [(5, dt.timedelta(hours=-1)), (9, dt.timedelta(0)), (7, dt.timedelta(microseconds=1)), (3, dt.timedelta(days=3))]]
    spark.createDataFrame([("ZZ0", at.date(), "DEL", None, minutes, None, when) for minutes, when in made],
                          schemas.OUTCOMES).write.parquet(str(tmp_path / "outcomes"))
    outcomes, merge, used = spark.read.parquet(str(tmp_path / "outcomes")), storage.merge_late_outcomes, []

    def merge_noted(store, reports):
        used.append((sorted(r.arrival_delay for r in reports.collect()), reports.inputFiles()))
        return merge(store, reports)

    monkeypatch.setattr(storage, "merge_late_outcomes", merge_noted)
    root = storage.RawFlightStore.create(spark, read_table(spark, small, "raw_flights")).root
    carrier_reports.report_scheduled_loads(spark, root, feed, read_table(spark, small, "airports"), outcomes)
    assert [minutes for minutes, _ in used] == [[9], [7], []]
    assert not set(outcomes.inputFiles()) & {name for _, files in used for name in files}
    assert [r.arrival_delay for r in storage.RawFlightStore.open(spark, root).read().where("flight_number = 'ZZ0'").collect()] == [7]


def test_only_changed_dates_are_counted_again(spark, small, tmp_path):
    stored = read_table(spark, small, "raw_flights")
    store = storage.RawFlightStore.create(spark, stored)
    counts = column_profile.ValueCounts(spark, str(tmp_path / "counts"))
    assert counts.update(store) == sorted(store.partition_dates())
    day = max(store.partition_dates())
    store.append(stored.where(F.col("flight_date") == F.lit(day)).limit(1).withColumn("airline_name", F.lit("Zephyr")))
    assert counts.update(store) == [day] and counts.update(store) == []
    profile = {r.column: r for r in column_profile.column_profile(counts.read()).where(
        F.col("flight_date") == F.lit(day)).collect()}
    assert profile["airline_name"].new_values >= 1
    assert profile["airline_name"].row_count == stored.where(F.col("flight_date") == F.lit(day)).count() + 1
