"""Stream jobs equal their batch counterparts and survive a restart."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from skylag.operators import ingest, reports
from skylag.operators import warehouse as wh
from skylag.operators.boosting import BoostingParams
from skylag.plans import storage
from skylag.plans.versions import latest_version
from skylag.sources import snapshots as snap
from skylag.sources.tables import read_table
from skylag.streaming import streams

AS_OF = dt.datetime(2026, 6, 24, 23, 59, 59)


def _land(table, group_col, path):
    """Write one file per group value, oldest first, as a landing folder."""
    groups = [r[0] for r in table.select(group_col).distinct().orderBy(group_col).collect()]
    for g in groups:
        table.where(F.col(group_col) == F.lit(g)).coalesce(1).write.mode("append").parquet(path)


def _batches(checkpoint) -> int:
    """Micro-batches that a stream has finished."""
    return len(list((Path(checkpoint) / "commits").glob("[0-9]*")))


def test_stream_dedup_emits_each_key_once(spark, small, tmp_path):
    bodies = read_table(spark, small, "snapshots")
    landing = str(tmp_path / "landing")
    _land(bodies, "snapshot_id", landing)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    streams.stream_dedup_flights(spark, landing, out, ckpt)
    streams.stream_dedup_flights(spark, landing, out, ckpt)
    keys = [(r[0], r[1]) for r in spark.read.parquet(out).collect()]
    assert len(keys) == len(set(keys))
    batch = {(r[0], r[1]) for r in
             ingest.first_sightings(snap.parse_snapshot_states(bodies)).collect()}
    assert set(keys) <= batch
    assert len(keys) >= 0.9 * len(batch)


def test_rows_exactly_at_the_watermark_are_kept(spark, tmp_path):
    # Bodies made up for this test: the newest, one two days older, one a second older still.
    newest = 1781577600
    bodies = [(i, dt.datetime(2026, 6, 16, i), f'{{"time": {t}, "states": [["a","AB{i}","X",1,1,80,20,1,false,9]]}}')
              for i, t in enumerate([newest, newest - 172_800, newest - 172_801])]
    table = spark.createDataFrame(bodies, "snapshot_id long, fetched_at timestamp_ntz, payload string")
    _land(table, "snapshot_id", str(tmp_path / "landing"))
    streams.stream_dedup_flights(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert {r[0] for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {"AB0", "AB1"}


def test_a_backlog_of_bodies_is_one_batch_with_the_result_of_single_ones(spark, tmp_path):
    # Bodies made up for this test, a day apart but for one that lands four days late.
    days = [1, 2, 3, 4, 5, 1, 6]
    bodies = [(i, dt.datetime(2026, 6, 16, i), f'{{"time": {1781500000 + 86400 * day}, "states": '
               f'[["a","AB{i}","X",1,1,80,20,1,false,9],["a","ZZ{day}","X",1,1,80,20,1,false,9]]}}')
              for i, day in enumerate(days)]
    table = spark.createDataFrame(bodies, "snapshot_id long, fetched_at timestamp_ntz, payload string")
    _land(table, "snapshot_id", str(tmp_path / "landing"))
    found = {}
    for name, options in (("single", {"files_per_batch": 1}), ("all", {})):
        out, checkpoint = str(tmp_path / name), tmp_path / f"{name}-checkpoint"
        streams.stream_dedup_flights(spark, str(tmp_path / "landing"), out, str(checkpoint), **options)
        assert _batches(checkpoint) == (len(days) if options else 1)
        # As after a stop between a batch's output and its commit: the last batch runs again.
        last = _batches(checkpoint) - 1
        for name_of_last in (str(last), f".{last}.crc"):
            (checkpoint / "commits" / name_of_last).unlink()
        streams.stream_dedup_flights(spark, str(tmp_path / "landing"), out, str(checkpoint), **options)
        found[name] = sorted(r[0] for r in spark.read.parquet(out).collect())
    assert found["all"] == found["single"] == sorted(
        [f"AB{i}" for i in (0, 1, 2, 3, 4, 6)] + [f"ZZ{day}" for day in range(1, 7)])


def test_stream_carrier_report_equals_batch(spark, small, tmp_path):
    raw = read_table(spark, small, "raw_flights").withColumn("_day", F.to_date("created_at"))
    landing = str(tmp_path / "raw")
    _land(raw, "_day", landing)
    out, ckpt = str(tmp_path / "report"), str(tmp_path / "ckpt")
    streams.stream_airline_performance(spark, landing, out, ckpt, files_per_batch=10)
    streams.stream_airline_performance(spark, landing, out, ckpt, files_per_batch=10)
    streamed = spark.read.parquet(f"{latest_version(spark, out)}/report").orderBy(F.col("delay_rate_pct").desc_nulls_last(),
                                               F.col("airline_code").asc_nulls_first())
    batch = reports.airline_performance(wh.fact_from_raw(read_table(spark, small, "raw_flights")))
    assert streamed.collect() == batch.collect()


def test_landed_flights_of_many_files_are_reported_once(spark, small, tmp_path):
    raw = read_table(spark, small, "raw_flights").withColumn("_part", F.pmod("id", F.lit(12)))
    raw.repartition(12, "_part").drop("_part").write.parquet(str(tmp_path / "raw"))
    out, ckpt = str(tmp_path / "report"), str(tmp_path / "ckpt")
    streams.stream_airline_performance(spark, str(tmp_path / "raw"), out, ckpt)
    assert _batches(ckpt) == 1
    batch = reports.airline_performance(wh.fact_from_raw(read_table(spark, small, "raw_flights")))
    assert sorted(spark.read.parquet(f"{latest_version(spark, out)}/report").collect(), key=str) == sorted(
        batch.collect(), key=str)


def test_stream_ingest_equals_batch_ingest(spark, small, tmp_path):
    bodies = read_table(spark, small, "snapshots")
    landing = str(tmp_path / "bodies")
    _land(bodies, "snapshot_id", landing)
    airports = read_table(spark, small, "airports")
    outcomes = read_table(spark, small, "outcomes")
    raw = read_table(spark, small, "raw_flights")
    streamed_store = storage.RawFlightStore.create(spark, raw)
    ckpt = str(tmp_path / "ckpt")
    for _ in range(2):
        streams.stream_ingest_snapshots(spark, landing, streamed_store, airports, outcomes, ckpt,
                                        AS_OF)
    assert _batches(ckpt) == 1
    batch_store = storage.RawFlightStore.create(spark, raw)
    storage.ingest_snapshots(batch_store, bodies, airports, outcomes, AS_OF)
    key = ["flight_number", "flight_date"]
    a = {tuple(r) for r in streamed_store.read().select(*key).collect()}
    b = {tuple(r) for r in batch_store.read().select(*key).collect()}
    assert a == b
    assert streamed_store.read().count() == batch_store.read().count()


def test_stream_scores_equal_batch_scores(spark, small, tmp_path):
    from skylag.operators import features
    from skylag.plans import jobs, training
    from skylag.plans.scoring_plan import score_requests
    matrix = jobs.keyed_matrix(spark, small)
    vocab = features.category_codes(jobs.fact(spark, small))
    run = training.retrain_delay_model(matrix, vocab, str(tmp_path / "bundle"),
                                       str(tmp_path / "log"), training.TrainingParams(BoostingParams(trees=5)))
    requests = read_table(spark, small, "predict_requests").withColumn(
        "_day", F.to_date("received_at"))
    landing = str(tmp_path / "requests")
    _land(requests, "_day", landing)
    out, ckpt = str(tmp_path / "responses"), str(tmp_path / "ckpt")
    for _ in range(2):
        streams.stream_score_requests(spark, landing, run.bundle, out, ckpt)
    assert _batches(ckpt) == 1
    streamed = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    batch = sorted(tuple(r) for r in score_requests(
        read_table(spark, small, "predict_requests"), run.bundle).collect())
    assert streamed == batch and len(batch) > 0
