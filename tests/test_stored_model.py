"""Stored trees score as a plain walk does; the daily run and the rejects add up."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag import schemas
from skylag.operators.stored_trees import StoredTrees
from skylag.plans import jobs, storage
from skylag.sources import snapshots
from skylag.sources.tables import read_table
from tests.conftest import same_rows


def walk(nodes: dict, row) -> float:
    total = 0.0
    for tree in nodes.values():
        at = 1
        while tree[at][0] != "leaf":
            at = 2 * at + (0 if row[tree[at][0]] < tree[at][1] else 1)
        total += tree[at][1]
    return 1 / (1 + math.exp(-total))


@pytest.fixture(scope="module")
def nodes(spark, small):
    trees = defaultdict(dict)
    for r in read_table(spark, small, "model_nodes").collect():
        trees[r.tree][r.position] = (r.feature, r.value)
    return trees


def test_requests_score_as_a_plain_walk(spark, small, nodes):
    expected = {r.request_id: walk(nodes, r) for r in jobs.encode_requests(spark, small).collect()}
    got = jobs.score_requests_fixed_model(spark, small).collect()
    assert len(got) == len(expected) > 0
    for r in got:
        p = expected[r.request_id]
        assert abs(r.delay_probability - p) <= 0.00005 + 1e-9
        assert r.is_delayed == (p >= 0.3)


def test_without_a_stored_model_scoring_fails(spark):
    with pytest.raises(ValueError):
        StoredTrees.load(spark.createDataFrame([], schemas.MODEL_NODES))


def test_backtest_uses_earlier_dates_only(spark, small, nodes):
    codes = {(r.column, r.value): r.code for r in read_table(spark, small, "vocabulary").collect()}
    flights = [r for r in jobs.keyed_fact(spark, small).collect()
               if r.flight_status is not None and r.flight_status != "cancelled"]
    past = {"route": defaultdict(list), "airline_code": defaultdict(list)}
    days = defaultdict(list)
    for r in flights:
        days[r.flight_date].append(r)
    expected = {}
    for day in sorted(days):
        scored = []
        for r in days[day]:
            mean = {k: sum(v) / len(v) if r[k] is not None and (v := past[k].get(r[k])) else 0.0 for k in past}
            scored.append((walk(nodes, {
                "airline_encoded": codes.get(("airline", r.airline_code), 99),
                "origin_encoded": codes.get(("airport", r.origin_airport), 99),
                "destination_encoded": codes.get(("airport", r.destination_airport), 99),
                "route_encoded": codes.get(("route", r.route), 99),
                "is_international": int(r.flight_type == "international"),
                "departure_hour": r.staged_hour or 0, "day_of_week": r.day_of_week,
                "is_weekend": int(r.is_weekend), "is_monsoon_season": int(r.is_monsoon_season),
                "avg_route_delay": mean["route"], "avg_carrier_delay": mean["airline_code"]}), r.is_delayed))
        for r in days[day]:
            for k in past:
                past[k][r[k]].append(r.arrival_delay)
        late, fine = [p for p, y in scored if y], [p for p, y in scored if not y]
        wins = sum((a > b + 1e-12) + 0.5 * (abs(a - b) <= 1e-12) for a in late for b in fine)
        right = sum((p >= 0.3) == y for p, y in scored)
        expected[day] = (len(scored), len(late), sum(p >= 0.3 for p, _ in scored), right / len(scored),
                         wins / (len(late) * len(fine)) if late and fine else 0.0)
    got = {r.flight_date: (r.flights, r.delayed, r.predicted, r.accuracy, r.auc)
           for r in jobs.backtest_saved_model(spark, small).collect()}
    assert got.keys() == expected.keys()
    for day in got:
        assert got[day] == pytest.approx(expected[day], abs=1e-9), day


def test_enforcing_the_key_again_removes_nothing(spark, small):
    store = storage.RawFlightStore.create(spark, read_table(spark, small, "raw_flights"))
    before = store.read().count()
    removed = storage.enforce_flight_key(store)
    assert removed > 0 and store.read().count() == before - removed
    assert storage.enforce_flight_key(store) == 0


def test_enforcing_the_key_replaces_rows_in_one_pass(spark, small, monkeypatch):
    some = read_table(spark, small, "raw_flights").where("flight_number IS NOT NULL").orderBy("id").limit(2)
    nameless = some.withColumn("flight_number", F.lit(None).cast("string"))
    # Made up for this test: whole copies, equal ids with other values, and rows without a number, also copied.
    rows = [some, some, some.withColumn("airline_name", F.lit("~")), some.withColumn("id", F.col("id") + 1000),
            nameless, nameless, nameless.withColumn("airline_name", F.lit("~"))]
    store = storage.RawFlightStore.create(spark, reduce(DataFrame.unionByName, rows))
    written, replace = [], storage.RawFlightStore.replace_partitions
    monkeypatch.setattr(storage.RawFlightStore, "replace_partitions",
                        lambda self, kept: written.append(kept) or replace(self, kept))
    assert storage.enforce_flight_key(store) == 6
    assert written[0]._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    expected = reduce(DataFrame.unionByName, [some, *rows[4:]])
    assert same_rows(store.read().collect(), expected.select(*store.read().columns).collect())


def test_faulty_feed_records_are_set_aside(spark):
    # Bodies made up for this test.
    good = '["a","AB1  ","X",1,1,80,20,1,false,9]'
    bodies = {1: f'{{"time":1,"states":[{good},["a"],7,null,["a"," ","X",1,1,null,"x",1,false,9]]}}',
              2: '{"time":1,"states":[', 3: '[1]', 4: '{"time":1,"states":null}', 5: None, 6: '{"time":1}'}
    table = spark.createDataFrame([(k, None, v) for k, v in bodies.items()], schemas.SNAPSHOTS)
    got = {(r.snapshot_id, r.position): r.reasons for r in snapshots.rejected_states(table).collect()}
    assert got == {(1, 1): ["vector"], (1, 2): ["vector"], (1, 3): ["vector"],
                   (1, 4): ["callsign", "latitude", "longitude"],
                   (2, None): ["body"], (3, None): ["body"], (5, None): ["body"]}


def test_rejects_are_those_the_checks_find(spark, small):
    found = jobs.quarantine_rejects(spark, small)
    counts = {r.source: r["count"] for r in found.groupBy("source").count().collect()}
    assert counts.get("raw_flights", 0) == jobs.conform_raw_flights(spark, small).where("not valid").count()
    assert counts.get("predict_requests", 0) == jobs.validate_requests(spark, small).where("not valid").count()
    accepted = jobs.parse_snapshot_states(spark, small).selectExpr("snapshot_id as record_id", "seq as position")
    assert found.where("source = 'snapshots'").join(accepted, ["record_id", "position"]).count() == 0
