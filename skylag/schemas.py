"""Declared schemas for every stored table and message.

Schemas are declared at every boundary and never inferred, so a malformed
file fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_FLIGHTS = _struct(
    ("id", _L), ("flight_date", _DATE), ("flight_number", _S), ("airline_code", _S),
    ("airline_name", _S), ("origin_airport", _S), ("origin_city", _S),
    ("origin_country", _S), ("destination_airport", _S), ("destination_city", _S),
    ("destination_country", _S), ("flight_type", _S), ("scheduled_departure", _S),
    ("actual_departure", _S), ("scheduled_arrival", _S), ("actual_arrival", _S),
    ("departure_delay", _I), ("arrival_delay", _I), ("delay_reason", _S),
    ("flight_status", _S), ("created_at", _TS),
)

SNAPSHOTS = _struct(("snapshot_id", _L), ("fetched_at", _TS), ("payload", _S))

OUTCOMES = _struct(
    ("flight_number", _S), ("flight_date", _DATE), ("destination_airport", _S),
    ("departure_delay", _I), ("arrival_delay", _I), ("delay_reason", _S),
    ("reported_at", _TS),
)

PREDICT_REQUESTS = _struct(("request_id", _L), ("received_at", _TS), ("body", _S))

AIRPORTS = _struct(
    ("ordinal", _I), ("code", _S), ("latitude", _D), ("longitude", _D), ("is_domestic", _B),
)

CARRIER_PROFILES = _struct(("airline_code", _S), ("delay_probability", _D))

VOCABULARY = _struct(("column", _S), ("value", _S), ("code", _I))

# A stored delay model: one row per node of its decision trees.
MODEL_NODES = _struct(("node_id", _L), ("tree", _I), ("position", _I), ("feature", _S), ("value", _D))

TABLES: dict[str, T.StructType] = {
    "raw_flights": RAW_FLIGHTS,
    "snapshots": SNAPSHOTS,
    "late_snapshots": SNAPSHOTS,
    "outcomes": OUTCOMES,
    "predict_requests": PREDICT_REQUESTS,
    "airports": AIRPORTS,
    "carrier_profiles": CARRIER_PROFILES,
    "vocabulary": VOCABULARY,
    "model_nodes": MODEL_NODES,
}

# Snapshot body as landed: epoch seconds and positional state vectors.  Every
# element is read as a string so that mixed-type arrays survive parsing.
SNAPSHOT_BODY = T.StructType([
    T.StructField("time", _S, True),
    T.StructField("states", T.ArrayType(_S, True), True),
])

FACT_COLUMNS = [
    "flight_date", "flight_number", "airline_code", "airline_name", "origin_airport",
    "origin_country", "destination_airport", "destination_country", "flight_type",
    "route", "departure_delay", "arrival_delay", "delay_reason", "flight_status",
    "is_delayed", "delay_category", "time_of_day", "day_of_week", "is_weekend",
    "is_monsoon_season", "created_at",
]

# Declared maximum lengths of raw text columns, in characters.
RAW_TEXT_LIMITS = {
    "flight_number": 20, "airline_code": 10, "airline_name": 100, "origin_airport": 10,
    "origin_city": 100, "origin_country": 100, "destination_airport": 10,
    "destination_city": 100, "destination_country": 100, "flight_type": 20,
    "delay_reason": 50, "flight_status": 20,
}

RAW_TIME_COLUMNS = ["scheduled_departure", "actual_departure", "scheduled_arrival",
                    "actual_arrival"]

# Declared maximum lengths of the stored feature table's text columns.
FEATURE_TEXT_LIMITS = {
    "flight_number": 20, "airline_code": 10, "origin_airport": 10,
    "destination_airport": 10, "flight_type": 20, "route": 20,
}

# Fields of a scoring request, in model input order of the text then numbers.
REQUEST_TEXT_FIELDS = ["airline_code", "origin_airport", "destination_airport", "flight_type"]
REQUEST_INT_FIELDS = ["departure_hour", "day_of_week"]
REQUEST_BOOL_FIELDS = ["is_weekend", "is_monsoon_season"]
REQUEST_DOUBLE_FIELDS = ["avg_route_delay", "avg_carrier_delay"]
REQUEST_FIELDS = (REQUEST_TEXT_FIELDS + REQUEST_INT_FIELDS + REQUEST_BOOL_FIELDS
                  + REQUEST_DOUBLE_FIELDS)

# The eleven model inputs, in the order the classifier sees them.
MODEL_FEATURES = [
    "airline_encoded", "origin_encoded", "destination_encoded", "route_encoded",
    "is_international", "departure_hour", "day_of_week", "is_weekend",
    "is_monsoon_season", "avg_route_delay", "avg_carrier_delay",
]
