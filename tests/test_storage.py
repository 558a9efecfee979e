"""Stored tables: loads are idempotent, retention keeps the boundary day, merges repeat safely."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F

from skylag import schemas
from skylag.operators import features as feat
from skylag.operators import warehouse as wh
from skylag.plans import storage
from skylag.sources.tables import read_table

AS_OF = dt.datetime(2026, 6, 24, 23, 59, 59)


def _tables(spark, small):
    return {n: read_table(spark, small, n) for n in
            ["raw_flights", "snapshots", "airports", "outcomes"]}


def test_ingest_twice_inserts_once(spark, small):
    t = _tables(spark, small)
    store = storage.RawFlightStore.create(spark, t["raw_flights"])
    first = storage.ingest_snapshots(store, t["snapshots"], t["airports"], t["outcomes"], AS_OF)
    assert first.inserted > 0 and first.attempted >= first.inserted
    second = storage.ingest_snapshots(store, t["snapshots"], t["airports"], t["outcomes"], AS_OF)
    assert second.inserted == 0
    keys = store.read().groupBy("flight_number", "flight_date").count()
    new_keys = first.inserted_rows.select("flight_number", "flight_date")
    assert keys.join(new_keys, ["flight_number", "flight_date"]).where("count > 1").count() == 0


def test_retention_keeps_boundary_day_and_drops_partitions(spark, small):
    store = storage.RawFlightStore.create(spark, read_table(spark, small, "raw_flights"))
    before = store.partition_dates()
    dropped = store.expire(AS_OF)
    after = store.partition_dates()
    cutoff = dt.date(2026, 4, 25)
    assert min(after) >= cutoff
    assert dropped == len([d for d in before if d < cutoff])
    assert store.expire(AS_OF) == 0
    kept = store.read().count()
    expected = read_table(spark, small, "raw_flights").where(
        F.col("flight_date") >= F.lit(cutoff)).count()
    assert kept == expected


def test_merge_late_outcomes_is_repeatable(spark, small):
    store = storage.RawFlightStore.create(spark, read_table(spark, small, "raw_flights"))
    outcomes = read_table(spark, small, "outcomes")
    n = store.read().count()
    first = storage.merge_late_outcomes(store, outcomes)
    once = sorted(map(repr, store.read().collect()))
    second = storage.merge_late_outcomes(store, outcomes)
    assert store.read().count() == n
    assert second.updated == 0 and second.changed_dates == []
    assert sorted(map(repr, store.read().collect())) == once
    assert first.matched >= first.updated


def test_warehouse_refresh_is_repeatable(spark, small, tmp_path):
    raw = read_table(spark, small, "raw_flights")
    root = str(tmp_path / "wh")
    storage.refresh_warehouse(spark, raw, root)
    a = sorted(map(repr, storage.read_fact(spark, storage.open_warehouse(spark, root).fact_path).collect()))
    storage.refresh_warehouse(spark, raw, root)
    b = sorted(map(repr, storage.read_fact(spark, storage.open_warehouse(spark, root).fact_path).collect()))
    assert a == b and len(a) == wh.fact_from_raw(raw).count()
    assert spark.read.parquet(storage.open_warehouse(spark, root).insights_path).count() == 1
    assert spark.table("stg_flights").count() == wh.stage_flights(raw).count()


def test_clustered_fact_is_partitioned_and_prunes(spark, small, tmp_path):
    fact = wh.fact_from_raw(read_table(spark, small, "raw_flights"))
    path = str(tmp_path / "fact")
    storage.write_clustered(fact, path)
    assert any(name.startswith("flight_date=") for name in os.listdir(path))
    stored = storage.read_fact(spark, path)
    day = fact.select(F.max("flight_date")).first()[0]
    filtered = stored.where((F.col("flight_date") == F.lit(day)) & (F.col("airline_code") == "Q7"))
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(flight_date" in plan
    assert filtered.count() == fact.where((F.col("flight_date") == F.lit(day))
                                          & (F.col("airline_code") == "Q7")).count()


def test_empty_features_keep_the_old_table(spark, small, tmp_path):
    fact = wh.fact_from_raw(read_table(spark, small, "raw_flights"))
    features = feat.engineer_features(fact)
    path = str(tmp_path / "features")
    written = storage.write_features(features, path)
    assert written.written and written.rows == features.count()
    empty = storage.write_features(features.limit(0), path)
    assert not empty.written
    assert storage.read_features(spark, path).count() == written.rows
    stored = storage.read_features(spark, path)
    assert stored.columns == feat.STORED_FEATURE_COLUMNS
    assert stored.where(F.col("avg_carrier_delay_intl").isNotNull()).count() == 0


def test_store_schema_is_the_declared_one(spark, small):
    store = storage.RawFlightStore.create(spark, read_table(spark, small, "raw_flights"))
    assert store.read().schema == schemas.RAW_FLIGHTS


def test_jobs_never_replace_data_they_did_not_write(spark, small, tmp_path):
    import pytest
    from skylag.session import claim_output
    foreign = tmp_path / "foreign"
    foreign.mkdir()
    (foreign / "keep.txt").write_text("someone else's file")
    with pytest.raises(FileExistsError):
        claim_output(spark, str(foreign))
    with pytest.raises(FileExistsError):
        storage.write_features(feat.engineer_features(
            wh.fact_from_raw(read_table(spark, small, "raw_flights"))), str(foreign))
    assert (foreign / "keep.txt").read_text() == "someone else's file"
    with pytest.raises(FileNotFoundError):
        storage.RawFlightStore.open(spark, str(foreign))


LATER_PROCESS = """
import datetime as dt, sys
from skylag.plans import storage
from skylag.session import build_session
from skylag.sources.tables import read_table

spark = build_session("local[2]", shuffle_partitions=4)
folder, root = sys.argv[1:]
as_of = dt.datetime(2026, 6, 24, 23, 59, 59)
t = {n: read_table(spark, folder, n) for n in ("snapshots", "airports", "outcomes")}
store = storage.RawFlightStore.open(spark, root + "/store")
before = store.read().count()
report = storage.ingest_snapshots(store, t["snapshots"], t["airports"], t["outcomes"], as_of)
assert report.inserted == 0 and store.read().count() == before, report.inserted
assert storage.merge_late_outcomes(store, t["outcomes"]).matched > 0
assert store.read().count() == before
assert store.expire(as_of, days=30) > 0 and store.read().count() < before
storage.refresh_warehouse(spark, store.read(), root + "/warehouse")
"""


def test_a_later_process_loads_prunes_merges_and_refreshes(spark, small, tmp_path):
    t = _tables(spark, small)
    store = storage.RawFlightStore.create(spark, t["raw_flights"], root=str(tmp_path / "store"))
    storage.ingest_snapshots(store, t["snapshots"], t["airports"], t["outcomes"], AS_OF)
    first = storage.refresh_warehouse(spark, store.read(), str(tmp_path / "warehouse"))
    done = subprocess.run([sys.executable, "-c", LATER_PROCESS, small, str(tmp_path)],
                          capture_output=True, text=True, timeout=300,
                          env=os.environ | {"PYTHONPATH": os.getcwd()})
    assert done.returncode == 0, done.stderr[-2000:]
    assert storage.open_warehouse(spark, str(tmp_path / "warehouse")).root > first.root


def test_small_dates_get_one_file_each(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        store = storage.RawFlightStore.create(spark, read_table(spark, small, "raw_flights"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(store.read().inputFiles()) <= 1.2 * len(store.partition_dates())
