"""Late bodies: which sighting a flight keeps, which rows a watermark drops, what each load logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skylag import schemas
from skylag.plans import jobs, storage
from skylag.sources import snapshots as snap
from skylag.sources.tables import read_table
from skylag.streaming import streams
from tests.conftest import duck_for


def body(number: int, landed: dt.datetime, seen: dt.datetime, callsign: str) -> tuple:
    """A snapshot row made up for these tests."""
    epoch = int(seen.replace(tzinfo=dt.timezone.utc).timestamp())
    return number, landed, f'{{"time":{epoch},"states":[["a","{callsign}","X",1,1,80,20,1,false,9]]}}'


def test_a_flight_keeps_the_sighting_that_landed_first(spark, small, tmp_path):
    t = {n: read_table(spark, small, n) for n in ("late_snapshots", "raw_flights", "airports", "outcomes")}
    store = storage.RawFlightStore.create(spark, t["raw_flights"])
    for day in sorted(r[0] for r in t["late_snapshots"].select(F.to_date("fetched_at")).distinct().collect()):
        (t["late_snapshots"].where(F.to_date("fetched_at") == F.lit(day)).coalesce(1)
         .write.mode("append").parquet(str(tmp_path / "landed")))
    for _ in range(2):
        streams.stream_ingest_snapshots(spark, str(tmp_path / "landed"), store, t["airports"], t["outcomes"],
                                        str(tmp_path / "checkpoint"), jobs.DEFAULT_AS_OF, landed_first=True)
    duck = duck_for(small)
    duck.sql(f"CREATE OR REPLACE VIEW snapshots AS SELECT * FROM '{small}/late_snapshots.parquet'")
    expected = duck.sql(f"""
        SELECT callsign, CAST(snapshot_ts AS DATE) AS d,
               strftime(arg_min(snapshot_ts, (fetched_at, snapshot_id, seq)), '%H:%M:%S')
        FROM ({snap.PARSE_SNAPSHOT_STATES_SQL}) JOIN snapshots USING (snapshot_id)
        WHERE NOT EXISTS (SELECT 1 FROM raw_flights r WHERE r.flight_number = callsign
                          AND r.flight_date = CAST(snapshot_ts AS DATE))
        GROUP BY ALL""").fetchall()
    new = store.read().join(t["raw_flights"].select("id"), "id", "left_anti")
    got = [tuple(r) for r in new.select("flight_number", "flight_date", "scheduled_departure").collect()]
    assert sorted(got) == sorted(expected) and got


def test_rows_older_than_the_watermark_of_earlier_batches_are_dropped(spark, tmp_path):
    start = dt.datetime(2026, 6, 10)
    for number, day, name in [(1, 10, "NEW1"), (2, 5, "OLD1"), (3, 9, "LATE1")]:
        spark.createDataFrame([body(number, start, dt.datetime(2026, 6, day), name)], schemas.SNAPSHOTS) \
            .coalesce(1).write.mode("append").parquet(str(tmp_path / "landed"))
    for _ in range(2):
        streams.stream_dedup_flights(spark, str(tmp_path / "landed"), str(tmp_path / "out"),
                                     str(tmp_path / "checkpoint"))
    got = sorted(r[0] for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == ["LATE1", "NEW1"]


def test_scheduled_loads_log_what_they_did_and_continue(spark, small):
    at = dt.datetime(2026, 6, 24)
    feed = [body(1, at.replace(minute=30), at, "ZZ1"), body(2, at.replace(minute=31), at, "ZZ1"),
            body(3, at.replace(hour=12), at, "ZZ2"), body(4, at.replace(hour=13), at, " ")]
    feed.append(body(5, at + dt.timedelta(days=1), at, "ZZ3"))
    stored = read_table(spark, small, "raw_flights")
    root = storage.RawFlightStore.create(spark, stored).root
    airports, outcomes = read_table(spark, small, "airports"), read_table(spark, small, "outcomes")
    old = stored.where("flight_date < '2026-04-25'").count()
    left = stored.count() - old
    older = stored.where("flight_date = '2026-04-25'").count()
    expected = [(at.replace(minute=30), 1, 1, old, left + 1),
                (at.replace(hour=12, minute=30), 2, 1, 0, left + 2),
                (at.replace(day=25, minute=30), 1, 1, older, left + 3 - older)]
    for upto in (3, 5, 5):
        log = storage.replay_scheduled_loads(
            spark, root, spark.createDataFrame(feed[:upto], schemas.SNAPSHOTS), airports, outcomes)
        assert sorted(map(tuple, log.collect())) == expected[:2 if upto == 3 else 3]


def test_bodies_are_read_once_for_all_loads(spark, small, monkeypatch):
    at, parse, calls = dt.datetime(2026, 6, 24), snap.parse_snapshot_states, []
    monkeypatch.setattr(snap, "parse_snapshot_states", lambda *a, **k: calls.append(1) or parse(*a, **k))
    feed = [body(n, at + n * storage.HALF_DAY, at, f"ZZ{n}") for n in range(3)]
    log = storage.replay_scheduled_loads(
        spark, storage.RawFlightStore.create(spark, read_table(spark, small, "raw_flights")).root,
        spark.createDataFrame(feed, schemas.SNAPSHOTS), read_table(spark, small, "airports"),
        read_table(spark, small, "outcomes"))
    assert [r.inserted for r in log.orderBy("run_at").collect()] == [1, 1, 1] and len(calls) == 1


def test_loads_read_neither_all_reports_nor_the_whole_store_for_their_log(spark, small, tmp_path, monkeypatch):
    at, ingest, read, used, whole = dt.datetime(2026, 6, 24), storage.ingest_states, storage.RawFlightStore.read, [], []
    feed = spark.createDataFrame([body(n, at + n * storage.HALF_DAY, at, f"ZZ{n}") for n in range(3)], schemas.SNAPSHOTS)
    spark.createDataFrame([(f"ZZ{n}", at.date() - dt.timedelta(days=n // 2), "DEL", late, late, None,
                            at + dt.timedelta(hours=late)) for n in (0, 1, 2) for late in (5, 9)], schemas.OUTCOMES).write.parquet(str(tmp_path / "outcomes"))

    def ingest_noted(store, states, airports, reports, run_at):
        used.append((sorted(map(tuple, reports.select("flight_number", "arrival_delay").collect())), reports.inputFiles()))
        return ingest(store, states, airports, reports, run_at)

    def read_noted(store, days=None, **options):
        whole.append(days is None)
        return read(store, days, **options)

    monkeypatch.setattr(storage, "ingest_states", ingest_noted)
    monkeypatch.setattr(storage.RawFlightStore, "read", read_noted)
    outcomes = spark.read.parquet(str(tmp_path / "outcomes"))
    root = storage.RawFlightStore.create(spark, read_table(spark, small, "raw_flights")).root
    storage.replay_scheduled_loads(spark, root, feed, read_table(spark, small, "airports"), outcomes)
    assert [reports for reports, _ in used] == [[("ZZ0", 9), ("ZZ1", 9)]] * 3
    assert not set(outcomes.inputFiles()) & {name for _, files in used for name in files}
    assert sum(whole) == 1 + 3  # Before the first load, and in each for the flights stored already.
    stored = storage.RawFlightStore.open(spark, root).read().where("flight_number LIKE 'ZZ_'").orderBy("flight_number")
    assert [r.arrival_delay for r in stored.collect()] == [9, 9, None]


def test_a_load_stopped_before_its_log_counts_its_flights(spark, small):
    at = dt.datetime(2026, 6, 24)
    feed = spark.createDataFrame([body(n, at + n * storage.HALF_DAY, at, f"ZZ{n}") for n in range(2)], schemas.SNAPSHOTS)
    t = {n: read_table(spark, small, n) for n in ("raw_flights", "airports", "outcomes")}
    store, run_at = storage.RawFlightStore.create(spark, t["raw_flights"]), at.replace(minute=30)
    storage.ingest_snapshots(store, storage.landed_for(feed, run_at), t["airports"], t["outcomes"], run_at)
    stored = store.read().count()
    log = storage.replay_scheduled_loads(spark, store.root, feed, t["airports"], t["outcomes"])
    assert sorted(map(tuple, log.collect())) == [
        (run_at, 1, 1, 0, stored), (run_at + storage.HALF_DAY, 1, 1, 0, stored + 1)]


def test_bodies_of_one_file_are_parsed_by_all_cores(spark, tmp_path, monkeypatch):
    at = dt.datetime(2026, 6, 24)
    spark.createDataFrame([body(n, at, at, f"ZZ{n}") for n in range(40)], schemas.SNAPSHOTS) \
        .coalesce(1).write.parquet(str(tmp_path / "feed"))
    parts, parse = [], snap.parse_snapshot_states

    def parse_counted(bodies, **options):
        parts.append(bodies.rdd.getNumPartitions())
        return parse(bodies, **options)

    monkeypatch.setattr(snap, "parse_snapshot_states", parse_counted)
    states = storage.states_by_run(spark.read.parquet(str(tmp_path / "feed")))
    assert parts[0] >= spark.sparkContext.defaultParallelism
    assert sorted(r[0] for r in states.select("callsign").collect()) == sorted(f"ZZ{n}" for n in range(40))


def test_corrected_rows_of_listed_flights(spark, small):
    store = storage.RawFlightStore.create(spark, read_table(spark, small, "raw_flights"))
    keys = store.read().where("flight_number IS NOT NULL").select("flight_number", "flight_date").distinct()
    listed = keys.orderBy("flight_date", "flight_number").limit(30).localCheckpoint()
    store.correct(listed.limit(10).selectExpr("*", "'QQQ' AS destination_airport", "7 AS departure_delay",
                                              "8 AS arrival_delay", "'late' AS delay_reason"))
    expected = store.read().join(listed, ["flight_number", "flight_date"], "left_semi")
    got = store.read(flights=listed)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.select(*got.columns).collect()))
    assert got.where("destination_airport = 'QQQ'").count() >= 10
