"""Landed position snapshots -> one typed row per valid state vector.

A snapshot body is JSON ``{"time": epoch seconds, "states": [[...], ...]}``
whose state vectors are positional arrays of mixed types.  The body is parsed
with a declared schema in which every element is a string, so numbers,
booleans and numbers sent as strings all survive; typed values are then read
with ``try_cast``.  Unreadable bodies and missing, null or empty ``states``
yield no rows.  Parsing is a narrow per-row projection plus ``posexplode``:
no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag import schemas
from skylag.functions import flight as fl
from skylag.functions import text as tx

# Positions read from a state vector.
CALLSIGN, COUNTRY, LONGITUDE, LATITUDE, ON_GROUND, VELOCITY = 1, 2, 5, 6, 8, 9
MIN_VECTOR_LENGTH = 10
#: First and last second of the years 1 to 9999, from 1970 on.
TIME_RANGE = (-62_135_596_800, 253_402_300_799)

_NUMBER = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
STATE_COLUMNS = ["snapshot_id", "seq", "snapshot_ts", "callsign", "origin_country",
                 "longitude", "latitude", "on_ground", "velocity"]


def epoch_to_utc(seconds: Column) -> Column:
    """Epoch seconds as a UTC wall-clock timestamp, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", seconds, epoch)


def number(text: Column | str) -> Column:
    """Text in JSON's or a plain decimal notation as a double, anything else as null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def explode_states(snapshots: DataFrame) -> DataFrame:
    """Parse bodies and emit ``(snapshot_id, fetched_at, snapshot_ts, seq, state, v)`` per vector.

    Each state is parsed on its own, so one that is not an array (its ``v`` is
    null) does not cost the others of its body.  A time that is no second of the
    years 1 to 9999 counts as missing.
    """
    body = F.from_json(F.col("payload"), schemas.SNAPSHOT_BODY, {"mode": "PERMISSIVE"})
    parsed = snapshots.select("snapshot_id", "fetched_at", body.alias("b"))
    seconds = number("b.time")
    known = F.when(seconds.between(*TIME_RANGE), seconds).cast("long")
    states = parsed.select(
        "snapshot_id", "fetched_at", epoch_to_utc(known).alias("snapshot_ts"),
        F.posexplode(F.col("b.states")).alias("seq", "state"))
    # Made by a generator, the parsed state is kept; as a plain column, filters would parse it again.
    return states.select("snapshot_id", "fetched_at", "snapshot_ts", F.col("seq").cast("long").alias("seq"), "state",
                         F.explode(F.array(F.from_json("state", "array<string>"))).alias("v"))


def parse_snapshot_states(snapshots: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """One typed row per valid state vector inside the area of interest.

    A vector counts when it has at least ten elements, a callsign that is not
    blank after stripping edge white space, and latitude and longitude that
    read as numbers within the area (inclusive bounds).
    """
    v = F.col("v")
    lat = number(F.get(v, LATITUDE))
    lon = number(F.get(v, LONGITUDE))
    callsign = tx.strip_whitespace(F.get(v, CALLSIGN))
    country = F.get(v, COUNTRY)
    rows = explode_states(snapshots).select(
        "snapshot_id", "seq", "snapshot_ts", "fetched_at", v.alias("v"),
        callsign.alias("callsign"),
        F.when(country.isNull() | (country == ""), F.lit("Unknown"))
        .otherwise(country).alias("origin_country"),
        lon.alias("longitude"), lat.alias("latitude"),
        F.when(F.get(v, ON_GROUND).isin("true", "false"), F.get(v, ON_GROUND) == "true").alias("on_ground"),
        number(F.get(v, VELOCITY)).alias("velocity"),
    )
    valid = ((F.size("v") >= MIN_VECTOR_LENGTH)
             & F.col("callsign").isNotNull() & (F.length("callsign") > 0)
             & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
             & fl.in_area("latitude", "longitude"))
    cols = STATE_COLUMNS + (["fetched_at"] if keep_fetched_at else [])
    return rows.where(valid).select(*cols)


def rejected_states(snapshots: DataFrame) -> DataFrame:
    """``(snapshot_id, position, reasons, record)`` of unreadable bodies and faulty vectors.

    A body that is no JSON object fails as ``body`` and has no position; one
    without states is no fault.  An element of ``states`` fails as ``vector``
    when it is not a list of at least ten elements, otherwise for a blank
    callsign or a latitude or longitude that does not read as a number.
    """
    v = F.col("v")
    callsign = tx.strip_whitespace(F.get(v, CALLSIGN))
    faults = F.array_compact(F.array(
        F.when(callsign.isNull() | (callsign == ""), F.lit("callsign")),
        F.when(number(F.get(v, LATITUDE)).isNull(), F.lit("latitude")),
        F.when(number(F.get(v, LONGITUDE)).isNull(), F.lit("longitude"))))
    whole = F.coalesce(F.size(v) >= MIN_VECTOR_LENGTH, F.lit(False))
    vectors = explode_states(snapshots).select(
        "snapshot_id", F.col("seq").alias("position"),
        F.when(whole, faults).otherwise(F.array(F.lit("vector"))).alias("reasons"),
        F.col("state").alias("record")).where(F.size("reasons") > 0)
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json("payload")).startswith("OBJECT"), F.lit(False))
    # A body that some reader accepts is no reject, so states found in it count.
    states = F.from_json("payload", schemas.SNAPSHOT_BODY)["states"]
    bodies = snapshots.where(~is_object & states.isNull()).select(
        "snapshot_id", F.lit(None).cast("long"), F.array(F.lit("body")), "payload")
    return vectors.unionAll(bodies)


# Reference SQL (DuckDB) for parse_snapshot_states over the view snapshots.
PARSE_SNAPSHOT_STATES_SQL = r"""
WITH bodies AS (
  SELECT snapshot_id, CAST(json_extract(payload, '$.time') AS BIGINT) AS t,
         json_extract(payload, '$.states') AS states
  FROM snapshots WHERE json_valid(payload)
), vectors AS (
  SELECT snapshot_id, t, unnest(CAST(states AS JSON[])) AS vec,
         unnest(range(CAST(json_array_length(states) AS BIGINT))) AS seq
  FROM bodies WHERE json_type(states) = 'ARRAY'
), typed AS (
  SELECT snapshot_id, CAST(seq AS BIGINT) AS seq,
         CAST(to_timestamp(t) AT TIME ZONE 'UTC' AS TIMESTAMP) AS snapshot_ts,
         regexp_replace(json_extract_string(vec, '$[1]'),
           '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')
           AS callsign,
         json_extract_string(vec, '$[2]') AS country,
         TRY_CAST(json_extract_string(vec, '$[5]') AS DOUBLE) AS longitude,
         TRY_CAST(json_extract_string(vec, '$[6]') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract_string(vec, '$[8]') AS BOOLEAN) AS on_ground,
         TRY_CAST(json_extract_string(vec, '$[9]') AS DOUBLE) AS velocity,
         json_array_length(vec) AS n
  FROM vectors WHERE json_type(vec) = 'ARRAY'
)
SELECT snapshot_id, seq, snapshot_ts, callsign,
       CASE WHEN country IS NULL OR country = '' THEN 'Unknown' ELSE country END
         AS origin_country,
       longitude, latitude, on_ground, velocity
FROM typed
WHERE n >= 10 AND callsign IS NOT NULL AND length(callsign) > 0
  AND latitude BETWEEN -10 AND 45 AND longitude BETWEEN 45 AND 120
"""
