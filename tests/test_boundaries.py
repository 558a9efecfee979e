"""Boundary cases of the column expressions and small operators, on rows built here."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skylag.functions import flight as fl
from skylag.functions import ratios as rt
from skylag.functions import text as tx
from skylag.operators import ingest, prior
from skylag.session import ensure_checkpoint_dir
from skylag.sources import snapshots as snap


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_title_case(spark):
    got = one_col(spark, [" guinea-BISSAU ", "côte d'ivoire", "1st place", None, ""],
                  lambda c: tx.title_case(tx.trim_spaces(c)))
    assert got == ["Guinea-Bissau", "Côte D'Ivoire", "1st Place", None, ""]


def test_strip_whitespace_handles_tabs(spark):
    assert one_col(spark, ["\tAB12  ", "  ", "X"], tx.strip_whitespace) == ["AB12", "", "X"]


def test_airline_from_callsign(spark):
    assert one_col(spark, ["IGO123", "Z", "AB"], tx.airline_from_callsign) == ["IG", "XX", "AB"]


def test_route_key_null_when_an_end_is_null(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None)], "o string, d string")
    assert [r[0] for r in df.select(tx.route_key("o", "d")).collect()] == ["A-B", None]


def test_position_label(spark):
    df = spark.createDataFrame([(19.1, 72.871), (8.0, 76.5)], "lat double, lon double")
    got = [r[0] for r in df.select(tx.position_label("lat", "lon")).collect()]
    assert got == ["19.1,72.87", "8.0,76.5"]


def test_delay_classes(spark):
    values = [0, 1, 15, 16, 60, 61, -5]
    assert one_col(spark, values, fl.delay_category, "int") == [
        "no delay", "minor", "minor", "moderate", "moderate", "severe", "no delay"]
    assert one_col(spark, values, fl.is_delayed, "int") == [
        False, False, False, True, True, True, False]


def test_time_of_day_and_hour(spark):
    hours = [4, 21, None, 5, 11, 12, 16, 17, 20]
    assert one_col(spark, hours, fl.time_of_day, "int") == [
        "night", "night", "night", "morning", "morning", "afternoon", "afternoon", "evening",
        "evening"]
    assert one_col(spark, ["7:05:00", "23:59:59", "24:00:00", "07:5:00", None],
                   fl.departure_hour) == [7, 23, None, None, None]


def test_calendar_flags(spark):
    days = [dt.date(2024, 1, 7), dt.date(2024, 1, 8), dt.date(2024, 6, 1),
            dt.date(2024, 9, 30), dt.date(2024, 5, 31), dt.date(2024, 10, 1)]
    assert one_col(spark, days, fl.day_of_week, "date") == [0, 1, 6, 1, 5, 2]
    assert one_col(spark, days, fl.is_weekend, "date")[:2] == [True, False]
    assert one_col(spark, days, fl.is_monsoon_season, "date") == [
        False, False, True, True, False, False]


def test_flight_type_and_status(spark):
    df = spark.createDataFrame(
        [("India", 6.0, 65.0), ("India", 38.0, 100.0), ("India", 5.99, 65.0),
         ("india", 20.0, 80.0)], "c string, lat double, lon double")
    got = [r[0] for r in df.select(fl.classify_flight_type("c", "lat", "lon")).collect()]
    assert got == ["domestic", "domestic", "international", "international"]
    st = spark.createDataFrame([(True, 200.0), (False, 50.0), (None, None), (False, 50.1)],
                               "g boolean, v double")
    got = [r[0] for r in st.select(fl.derive_flight_status("g", "v")).collect()]
    assert got == ["on_ground", "unknown", "unknown", "active"]


def test_exact_and_even_rounding(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (201, 200), (0, 0)], "a long, b long")
    exact = [r[0] for r in df.select(rt.exact_mean("a", "b")).collect()]
    assert exact == [0.13, -0.13, 1.01, None]
    even = [r[0] for r in df.select(rt.even_round(F.try_divide("a", "b"))).collect()][:2]
    assert even == [0.12, -0.12]


def test_risk_bands(spark):
    df = spark.createDataFrame([(1, 0.3), (2, 0.6), (3, 0.29996), (4, 0.15)],
                               "id long, prior_probability double")
    got = [tuple(r) for r in prior.risk_bands(df).orderBy("id").collect()]
    assert got[0][1:4] == (0.3, True, "medium")
    assert got[1][3] == "high"
    assert got[2][1:4] == (0.3, False, "low")
    assert got[3][1:4] == (0.15, False, "low")


def test_delay_prior_examples(spark):
    profiles = spark.createDataFrame([("SG", 0.35)], "airline_code string, delay_probability double")
    stg = spark.createDataFrame(
        [(1, "SG", "domestic", 16, dt.date(2024, 1, 8)),
         (2, "ZZ", "international", 5, dt.date(2024, 1, 7))],
        "id long, airline_code string, flight_type string, departure_hour int, flight_date date")
    got = {r["id"]: r["prior_probability"] for r in prior.delay_prior(stg, profiles).collect()}
    assert got[1] == pytest.approx(0.525)
    assert got[2] == pytest.approx(0.11475)


# A made-up payload set for the test: a good vector, a blank callsign, a short
# vector, a latitude sent as a string, an empty country and a truncated body.
PAYLOADS = [
    (1, '{"time": 1781577515, "states": ['
        '["a1", "AB123   ", "India", 0, 0, 72.87, 19.1, 1000, false, 200.0, 0],'
        '["a2", "   ", "India", 0, 0, 72.0, 19.0, 1000, false, 10.0, 0],'
        '["a3", "CD1", "India", 0, 0, 72.0, 19.0, 1000, false],'
        '["a4", "EF2", "", 0, 0, 80.5, "12.25", 1000, null, null, 0],'
        '["a5", "GH3", "India", 0, 0, 150.0, 19.0, 1000, false, 1.0, 0]]}'),
    (2, '{"time": 1781577600, "states": [["b1", "AB123", "India", 0, 0'),
    (3, '{"time": 1781577600, "states": null}'),
]


def test_parse_snapshot_states(spark):
    bodies = spark.createDataFrame(
        [(i, dt.datetime(2026, 6, 16), p) for i, p in PAYLOADS],
        "snapshot_id long, fetched_at timestamp_ntz, payload string")
    rows = {r["callsign"]: r for r in snap.parse_snapshot_states(bodies).collect()}
    assert sorted(rows) == ["AB123", "EF2"]
    assert rows["AB123"]["seq"] == 0 and rows["AB123"]["velocity"] == 200.0
    assert rows["EF2"]["latitude"] == 12.25 and rows["EF2"]["origin_country"] == "Unknown"
    assert rows["EF2"]["on_ground"] is None
    assert rows["AB123"]["snapshot_ts"] == dt.datetime(2026, 6, 16, 2, 38, 35)


def test_an_absurd_time_costs_only_its_own_body(spark):
    # Bodies made up for this test.
    state = '["a","AB1","X",1,1,80,20,1,false,9]'
    times = {1: "1781577600", 2: "1e300", 3: "100000000000000000", 4: '"soon"', 5: "null", 6: "-1e18"}
    bodies = [(i, dt.datetime(2026, 6, 16), f'{{"time": {t}, "states": [{state}]}}') for i, t in times.items()]
    bodies.append((7, dt.datetime(2026, 6, 16), f'{{"states": [{state}]}}'))
    bodies.append((8, dt.datetime(2026, 6, 16), f'{{"time": 1, "time": 2, "states": [{state}]}}'))
    table = spark.createDataFrame(bodies, "snapshot_id long, fetched_at timestamp_ntz, payload string")
    found = {r.snapshot_id: r.snapshot_ts for r in snap.parse_snapshot_states(table).collect()}
    assert found.pop(1) == dt.datetime(2026, 6, 16, 2, 40) and found.pop(8) is not None
    assert set(found.values()) <= {None}
    assert snap.rejected_states(table).count() == 0


def test_first_sighting_and_latest_outcome_tie_breaks(spark):
    states = spark.createDataFrame(
        [(2, 5, dt.datetime(2026, 6, 16, 3), "AB1", "India", 10.0, 70.0, False, 1.0),
         (1, 9, dt.datetime(2026, 6, 16, 3), "AB1", "India", 11.0, 71.0, False, 1.0),
         (1, 1, dt.datetime(2026, 6, 16, 4), "AB1", "India", 12.0, 72.0, False, 1.0)],
        "snapshot_id long, seq long, snapshot_ts timestamp_ntz, callsign string, "
        "origin_country string, latitude double, longitude double, on_ground boolean, "
        "velocity double")
    first = ingest.first_sightings(states).collect()
    assert len(first) == 1 and (first[0]["snapshot_id"], first[0]["seq"]) == (1, 9)
    t = dt.datetime(2026, 6, 17)
    outcomes = spark.createDataFrame(
        [("AB1", dt.date(2026, 6, 16), "X", 1, None, None, t),
         ("AB1", dt.date(2026, 6, 16), "Y", 1, 5, None, t),
         ("AB1", dt.date(2026, 6, 16), "Y", 1, 5, None, t),
         ("AB1", dt.date(2026, 6, 16), "Z", 1, 9, None, t - dt.timedelta(days=1))],
        "flight_number string, flight_date date, destination_airport string, "
        "departure_delay int, arrival_delay int, delay_reason string, reported_at timestamp_ntz")
    latest = ingest.latest_outcomes(outcomes).collect()
    assert len(latest) == 1 and latest[0]["destination_airport"] == "Y"


def test_a_cluster_needs_a_shared_checkpoint_folder():
    # Stands in for the session of a cluster.
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default: default))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session)
