"""From typed state rows to raw flight records.

* ``first_sightings`` keeps the earliest sighting of each flight per UTC day.
  It is a grouped ``min`` of a struct ordered by (time, snapshot, position), so
  Spark combines sightings map-side before the shuffle; a flight seen in
  thousands of polls costs one partial row per task.
* ``latest_outcomes`` reduces delay reports to one per flight and day the same
  way (a grouped ``max``), and ``attach_outcomes`` left-joins it on the key.
* ``new_flights`` is a left anti join against the stored keys, restricted to
  the dates present in the batch so a partitioned store is pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions import flight as fl
from skylag.functions import text as tx
from skylag.operators.airports import nearest_airport

KEY = ["flight_number", "flight_date"]
OUTCOME_VALUES = ["destination_airport", "departure_delay", "arrival_delay", "delay_reason"]


def first_sightings(states: DataFrame, landed_first: bool = False) -> DataFrame:
    """The first sighting per (callsign, UTC day): earliest time, then snapshot, then position.

    With ``landed_first`` the time is that at which the body landed
    (``fetched_at``), whatever the time of the sighting itself.
    The result carries the chosen sighting's state columns for enrichment.
    """
    order = ["fetched_at", "snapshot_id", "seq", "snapshot_ts"] if landed_first else [
        "snapshot_ts", "snapshot_id", "seq"]
    keyed = states.select(
        F.col("callsign").alias("flight_number"),
        F.to_date("snapshot_ts").alias("flight_date"),
        F.struct(*order, "origin_country", "latitude",
                 "longitude", "on_ground", "velocity").alias("s"))
    first = keyed.groupBy(*KEY).agg(F.min("s").alias("s"))
    return first.select(
        "flight_number", "flight_date", "s.snapshot_id", "s.seq", "s.snapshot_ts",
        tx.airline_from_callsign("flight_number").alias("airline_code"),
        "s.origin_country", "s.latitude", "s.longitude", "s.on_ground", "s.velocity")


FIRST_SIGHTING_COLUMNS = ["flight_number", "flight_date", "snapshot_id", "seq", "snapshot_ts",
                          "airline_code"]


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """One report per (flight_number, flight_date): latest ``reported_at``.

    Ties go to the larger arrival delay (NULL last); identical repeats
    collapse.  Remaining ties are broken by the other values so the choice is
    deterministic.
    """
    return latest_reports(outcomes).select(*KEY, *OUTCOME_VALUES)


def latest_reports(outcomes: DataFrame, *periods: str) -> DataFrame:
    """``latest_outcomes`` with ``reported_at``, of each flight in each of the ``periods`` columns."""
    ordered = F.struct(
        F.col("reported_at"),
        F.col("arrival_delay").isNotNull().alias("has_arrival"),
        F.col("arrival_delay"), F.col("departure_delay"),
        F.col("destination_airport"), F.col("delay_reason"))
    latest = outcomes.groupBy(*periods, *KEY).agg(F.max(ordered).alias("o"))
    return latest.select(*periods, *KEY, *[F.col(f"o.{c}").alias(c) for c in [*OUTCOME_VALUES, "reported_at"]])


def attach_outcomes(sightings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Destination, delays and reason from the latest report; NULLs when unreported."""
    return sightings.join(latest_outcomes(outcomes), KEY, "left")


def batch_date_range(batch: DataFrame) -> tuple | None:
    """Least and greatest ``flight_date`` of a batch (one tiny aggregate)."""
    row = batch.agg(F.min("flight_date").alias("lo"), F.max("flight_date").alias("hi")).first()
    if row is None or row.lo is None:
        return None
    return row.lo, row.hi


def new_flights(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows whose exact (flight_number, flight_date) is not stored yet.

    Only the stored dates the batch covers are read, which prunes a store
    partitioned by ``flight_date``.  NULL stored keys never match.
    """
    bounds = batch_date_range(batch)
    stored_keys = stored.select(*KEY).where(F.col("flight_number").isNotNull())
    if bounds is not None:
        stored_keys = stored_keys.where(F.col("flight_date").between(F.lit(bounds[0]),
                                                                     F.lit(bounds[1])))
    return batch.join(stored_keys, KEY, "left_anti")


def build_raw_flights(states: DataFrame, airports: DataFrame, outcomes: DataFrame,
                      created_at=None, landed_first: bool = False) -> DataFrame:
    """The full raw record for each first sighting.

    Country fills ``airline_name``, ``origin_city`` and ``origin_country``;
    ``destination_city`` is the position label; both departure times are the
    sighting's UTC time and arrival times are unknown.  ``created_at`` is the
    load time (the current timestamp unless given).
    """
    return complete_sightings(first_sightings(states, landed_first), airports, outcomes, created_at)


def complete_sightings(first: DataFrame, airports: DataFrame, outcomes: DataFrame,
                       created_at=None) -> DataFrame:
    """Raw records of sightings that are already one per flight and day."""
    enriched = nearest_airport(
        first, airports,
        keep=first.columns + ["flight_type", "origin_airport"])
    with_outcome = attach_outcomes(enriched, outcomes)
    clock = F.date_format("snapshot_ts", "HH:mm:ss")
    load_time = (F.lit(created_at.isoformat(sep=" ")).cast("timestamp_ntz")
                 if created_at is not None
                 else F.localtimestamp())
    return with_outcome.select(
        "flight_date", "flight_number", "airline_code",
        F.col("origin_country").alias("airline_name"), "origin_airport",
        F.col("origin_country").alias("origin_city"), "origin_country",
        "destination_airport",
        tx.position_label("latitude", "longitude").alias("destination_city"),
        F.lit("Unknown").alias("destination_country"), "flight_type",
        clock.alias("scheduled_departure"), clock.alias("actual_departure"),
        F.lit(None).cast("string").alias("scheduled_arrival"),
        F.lit(None).cast("string").alias("actual_arrival"),
        "departure_delay", "arrival_delay", "delay_reason",
        fl.derive_flight_status("on_ground", "velocity").alias("flight_status"),
        load_time.alias("created_at"),
    )


def ingest_summary(states: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per snapshot: domestic, international and late-departing states, distinct flights.

    Counted before deduplication.  The late-departure flag comes from the
    latest report of the state's (callsign, UTC day).  States are first
    reduced map-side to one row per (snapshot, callsign, day), so the join
    with the reports moves counts rather than every state of a busy callsign.
    """
    per_flight = states.groupBy(
        "snapshot_id", F.col("callsign").alias("flight_number"),
        F.to_date("snapshot_ts").alias("flight_date"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(fl.classify_flight_type("origin_country", "latitude", "longitude")
                   == "domestic").alias("dom"))
    reports = latest_outcomes(outcomes).select(*KEY, "departure_delay")
    joined = per_flight.join(reports, KEY, "left")
    late = F.coalesce(F.col("departure_delay") > 15, F.lit(False))
    return joined.groupBy("snapshot_id").agg(
        F.sum("dom").alias("domestic"),
        F.sum(F.col("n") - F.col("dom")).alias("international"),
        F.sum(F.when(late, F.col("n")).otherwise(F.lit(0))).alias("delayed_departures"),
        F.count(F.lit(1)).alias("unique_flights"))


def first_sightings_sql(states_sql: str) -> str:
    """Reference SQL (DuckDB): first sighting per (callsign, UTC day) over ``states_sql``."""
    return f"""
WITH states AS ({states_sql}),
ranked AS (
  SELECT callsign AS flight_number, CAST(snapshot_ts AS DATE) AS flight_date, snapshot_id, seq,
         snapshot_ts,
         row_number() OVER (PARTITION BY callsign, CAST(snapshot_ts AS DATE)
                            ORDER BY snapshot_ts, snapshot_id, seq) AS r
  FROM states)
SELECT flight_number, flight_date, snapshot_id, seq, snapshot_ts,
       CASE WHEN length(flight_number) >= 2 THEN substr(flight_number, 1, 2) ELSE 'XX' END
         AS airline_code
FROM ranked WHERE r = 1
"""


# Reference SQL (DuckDB): the latest outcome report per flight and day.
LATEST_OUTCOMES_SQL = """
SELECT flight_number, flight_date, destination_airport, departure_delay, arrival_delay,
       delay_reason
FROM (SELECT *, row_number() OVER (PARTITION BY flight_number, flight_date
        ORDER BY reported_at DESC, arrival_delay DESC NULLS LAST, departure_delay DESC NULLS LAST,
                 destination_airport DESC NULLS LAST, delay_reason DESC NULLS LAST) AS r
      FROM outcomes) WHERE r = 1
"""


def attach_outcomes_sql(first_sql: str) -> str:
    return f"""
WITH f AS ({first_sql}), o AS ({LATEST_OUTCOMES_SQL})
SELECT f.flight_number, f.flight_date, o.destination_airport, o.departure_delay,
       o.arrival_delay, o.delay_reason
FROM f LEFT JOIN o USING (flight_number, flight_date)
"""


def new_flights_sql(first_sql: str) -> str:
    return f"""
WITH f AS ({first_sql})
SELECT flight_number, flight_date FROM f
WHERE NOT EXISTS (SELECT 1 FROM raw_flights r
                  WHERE r.flight_number = f.flight_number AND r.flight_date = f.flight_date)
"""


def ingest_summary_sql(states_sql: str) -> str:
    return f"""
WITH s AS ({states_sql}), o AS ({LATEST_OUTCOMES_SQL}),
j AS (
  SELECT s.snapshot_id, s.callsign,
         CASE WHEN s.origin_country = 'India' AND s.latitude BETWEEN 6 AND 38
               AND s.longitude BETWEEN 65 AND 100 THEN 'domestic' ELSE 'international' END
           AS flight_type,
         o.departure_delay
  FROM s LEFT JOIN o ON o.flight_number = s.callsign
                    AND o.flight_date = CAST(s.snapshot_ts AS DATE))
SELECT snapshot_id,
       CAST(count(*) FILTER (WHERE flight_type = 'domestic') AS BIGINT) AS domestic,
       CAST(count(*) FILTER (WHERE flight_type = 'international') AS BIGINT) AS international,
       CAST(count(*) FILTER (WHERE departure_delay > 15) AS BIGINT) AS delayed_departures,
       CAST(count(DISTINCT callsign) AS BIGINT) AS unique_flights
FROM j GROUP BY snapshot_id
"""


def build_raw_flights_sql(states_sql: str, airports_sql: str, created_at: str) -> str:
    """Reference SQL (DuckDB) for ``build_raw_flights``; ``airports_sql`` is nearest-airport SQL."""
    return f"""
WITH s AS ({states_sql}),
first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY callsign, CAST(snapshot_ts AS DATE)
                                 ORDER BY snapshot_ts, snapshot_id, seq) AS r FROM s)
  WHERE r = 1),
near AS ({airports_sql}),
o AS ({LATEST_OUTCOMES_SQL})
SELECT CAST(f.snapshot_ts AS DATE) AS flight_date, f.callsign AS flight_number,
       CASE WHEN length(f.callsign) >= 2 THEN substr(f.callsign, 1, 2) ELSE 'XX' END
         AS airline_code,
       f.origin_country AS airline_name, n.origin_airport, f.origin_country AS origin_city,
       f.origin_country, o.destination_airport,
       CAST(round_even(f.latitude * 100, 0) / 100 AS VARCHAR) || ',' ||
         CAST(round_even(f.longitude * 100, 0) / 100 AS VARCHAR) AS destination_city,
       'Unknown' AS destination_country, n.flight_type,
       strftime(f.snapshot_ts, '%H:%M:%S') AS scheduled_departure,
       strftime(f.snapshot_ts, '%H:%M:%S') AS actual_departure,
       CAST(NULL AS VARCHAR) AS scheduled_arrival, CAST(NULL AS VARCHAR) AS actual_arrival,
       o.departure_delay, o.arrival_delay, o.delay_reason,
       CASE WHEN coalesce(f.on_ground, false) THEN 'on_ground'
            WHEN coalesce(f.velocity > 50, false) THEN 'active' ELSE 'unknown' END
         AS flight_status,
       TIMESTAMP '{created_at}' AS created_at
FROM first f
JOIN near n ON n.snapshot_id = f.snapshot_id AND n.seq = f.seq
LEFT JOIN o ON o.flight_number = f.callsign AND o.flight_date = CAST(f.snapshot_ts AS DATE)
"""
