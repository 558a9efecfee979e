"""Compaction, shared changes and the indexed fact table: rows stay the same, readers open less."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skylag.operators import warehouse as wh
from skylag.plans import indexed_fact, jobs, storage
from skylag.plans.versions import Manifests
from skylag.sources.tables import read_table


def _rows(table) -> Counter:
    return Counter(map(repr, table.collect()))


def test_compaction_keeps_rows_and_later_loads_append(spark, small):
    raw = read_table(spark, small, "raw_flights").withColumn(
        "created_at", F.when(F.col("id") % 50 > 0, F.col("created_at")))
    store = storage.RawFlightStore(spark, storage.work_folder(spark, "test-loads"))
    store.append(raw, F.to_date("created_at"))
    loads = Counter(tuple(r) for r in raw.select("flight_date", F.to_date("created_at")).distinct().collect())
    files = {r.flight_date: r.files for r in store.files_by_date().collect()}
    assert all(files[day] >= n for day, n in Counter(day for day, _ in loads).items())
    reader, before = store.read(), _rows(raw)
    assert _rows(reader) == before
    assert len(store.compact()) > 1
    # A reader that started earlier still finds its files.
    assert _rows(reader) == before == _rows(store.read())
    assert {r.files for r in store.files_by_date().collect()} == {1}
    assert store.compact() == []
    store.append(raw.limit(5))
    reopened = storage.RawFlightStore.open(spark, store.root)
    assert reopened.read().count() == sum(before.values()) + 5


def test_large_dates_keep_several_files(spark, small):
    store = storage.RawFlightStore.create(spark, read_table(spark, small, "raw_flights"))
    store.append(store.read())
    sizes = {r[0]: r[1] for r in store.read().groupBy("flight_date").count().collect()}
    store.compact(file_rows=40)
    assert all(r.files <= -(-sizes[r.flight_date] // 40) for r in store.files_by_date().collect())
    assert store.read().count() == sum(sizes.values()) and store.compact(file_rows=40) == []


def test_a_change_made_meanwhile_is_never_lost(spark, small, tmp_path):
    raw = read_table(spark, small, "raw_flights")
    store = storage.RawFlightStore.create(spark, raw.limit(10))
    since, folders = store.manifests.latest(), store._current()
    store.append(raw.limit(10))
    with pytest.raises(RuntimeError):
        store._commit(folders, since)
    assert store.read().count() == 20
    numbered = Manifests(spark, str(tmp_path / "m"))
    for number in (1, 999, 1000, 1001):
        numbered.add(number, f"text {number}")
        assert (numbered.latest(), numbered.read()) == (number, f"text {number}")


def test_filters_leave_files_of_the_indexed_table_unread(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(indexed_fact, "CELL_ROWS", 20)
    fact = wh.fact_from_raw(read_table(spark, small, "raw_flights"))
    path = str(tmp_path / "fact")
    indexed_fact.write_indexed(fact, path)
    assert _rows(storage.read_fact(spark, path)) == _rows(fact.select(*storage.schemas.FACT_COLUMNS))
    bounds = [r.asDict() for r in spark.read.parquet(path).withColumn("file", F.col("_metadata.file_path")).collect()]
    files: dict = {}
    for r in bounds:
        files.setdefault(r["file"], []).append(r)

    def text(value):
        return str(value).lower() if isinstance(value, bool) else value

    skipped, other = Counter(), Counter()
    for r in indexed_fact.rows_read(spark, path).collect():
        read = matching = 0
        for rows in files.values():
            held = [text(f[r.column]) for f in rows if f[r.column] is not None]
            matching += held.count(r.value)
            read += len(rows) if held and min(held) <= r.value <= max(held) else 0
        assert (r.table_rows, r.matching_rows, r.rows_read) == (len(bounds), matching, read)
        skipped[r.column] += r.table_rows - r.rows_read
        other[r.column] += r.table_rows - r.matching_rows
    assert len(skipped) == 5 and all(skipped[c] >= 0.3 * other[c] for c in other)


def test_checked_rows_are_stored_by_verdict(spark, small):
    verdicts = set()
    for found, key in ((jobs.conform_raw_flights(spark, small), "reasons"),
                       (jobs.validate_requests(spark, small), "failed")):
        assert found.where(F.col("valid") != (F.size(key) == 0)).count() == 0
        verdicts |= {r.valid for r in found.select("valid").distinct().collect()}
        assert all("valid=" in path for path in found.inputFiles())
    assert verdicts == {True, False}


def test_dates_without_rows_are_no_part_of_the_store(spark):
    store = storage.RawFlightStore.create(spark, spark.createDataFrame([], storage.schemas.RAW_FLIGHTS))
    assert store.read().count() == 0 and store.compact() == [] and store.expire(dt.datetime(2026, 1, 1)) == 0


def test_late_outcomes_are_corrections_until_compaction(spark, small):
    raw = read_table(spark, small, "raw_flights").where("flight_number IS NOT NULL")
    store = storage.RawFlightStore.create(spark, raw)
    flight = raw.orderBy("id").first()
    others = store.read().where(F.col("id") != flight.id)
    expected, files = _rows(others), set(store.read().inputFiles())

    def report(minutes, hour):
        return spark.createDataFrame(
            [(flight.flight_number, flight.flight_date, None, 5, minutes, None, dt.datetime(2026, 6, 1, hour))],
            storage.schemas.OUTCOMES)

    def outcomes():
        return [(r.destination_airport, r.departure_delay, r.arrival_delay, r.delay_reason)
                for r in store.read().where(F.col("id") == flight.id).collect()]

    assert storage.merge_late_outcomes(store, report(40, 1)).changed_dates == [flight.flight_date]
    assert outcomes() == [(None, 5, 40, None)]
    written = set(store.read().inputFiles()) - files
    assert len(written) == 1 and spark.read.parquet(*written).count() == 1
    storage.merge_late_outcomes(store, report(-3, 2))
    assert outcomes() == [(None, 5, -3, None)]
    # The same flight loaded once more keeps its own outcome.
    store.append(raw.where(F.col("id") == flight.id).withColumn("arrival_delay", F.lit(77)))
    assert sorted(o[2] for o in outcomes()) == [-3, 77]
    before = _rows(store.read())
    assert flight.flight_date in store.compact() and store.compact() == []
    assert _rows(store.read()) == before
    assert _rows(store.read().where(F.col("id") != flight.id)) == expected
