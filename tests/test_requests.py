"""Scoring requests: field validation, encoding with a vocabulary, unseen codes."""

from __future__ import annotations

import datetime as dt
import json

from skylag.operators import scoring

T0 = dt.datetime(2026, 6, 16)


def _requests(spark, bodies):
    return spark.createDataFrame([(i, T0, b) for i, b in enumerate(bodies)],
                                 "request_id long, received_at timestamp_ntz, body string")


def _body(**fields):
    base = {"airline_code": "ZK", "origin_airport": "QAA", "destination_airport": "QBB",
            "flight_type": "domestic", "departure_hour": 9, "day_of_week": 2,
            "is_weekend": False, "is_monsoon_season": True, "avg_route_delay": 4.25,
            "avg_carrier_delay": 31.5}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


# Codes made up for the tests.
VOCAB = [("airline", "ZK", 3), ("airline", "ZL", 5), ("airport", "QAA", 2), ("airport", "QBB", 4),
         ("airport", "QCC", 7), ("route", "QAA-QBB", 6), ("route", "QCC-QBB", 9)]


def test_responses_band_before_rounding(spark):
    df = spark.createDataFrame(
        [(1, "ZK", "QAA", "QBB", 0.4), (2, "ZK", "QAA", "QBB", 0.15), (3, "ZL", "X", "Y", 0.75),
         (4, "ZL", "X", "Y", 0.29996)],
        "request_id long, airline_code string, origin_airport string, "
        "destination_airport string, probability double")
    rows = {r["request_id"]: r for r in scoring.responses(df).collect()}
    assert rows[1]["flight"] == "ZK QAA-QBB" and rows[1]["is_delayed"]
    assert rows[1]["risk_level"] == "medium" and not rows[2]["is_delayed"]
    assert rows[3]["risk_level"] == "high"
    assert rows[4]["delay_probability"] == 0.3 and rows[4]["risk_level"] == "low"
