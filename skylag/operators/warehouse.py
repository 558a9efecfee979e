"""Staging and fact layers over the raw flight table.

``stage_flights`` cleans raw rows (drop incomplete rows, normalise text,
default missing delays, add hour and route); ``fact_flights`` adds the delay
class, time of day and calendar flags.  Both are single narrow projections:
no shuffle, and only the columns a later report needs survive pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions import flight as fl
from skylag.functions import text as tx

REQUIRED_RAW = ["flight_number", "flight_date", "origin_airport", "destination_airport"]


def stage_flights(raw: DataFrame) -> DataFrame:
    """Clean raw flight rows into the staging layer.

    Rows missing a flight number, date, origin or destination are dropped
    (empty strings stay).  Text is trimmed; codes upper-cased; type and status
    lower-cased; the airline name title-cased.  NULL delays become 0 and a
    NULL reason ``unknown``.  ``departure_hour`` is the hour of a valid
    scheduled departure time and ``route`` joins the cleaned airports.
    """
    kept = raw.where(" AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_RAW))
    origin = F.upper(tx.trim_spaces("origin_airport"))
    destination = F.upper(tx.trim_spaces("destination_airport"))
    return kept.select(
        F.col("id"),
        F.col("flight_date"),
        F.upper(tx.trim_spaces("flight_number")).alias("flight_number"),
        F.upper(tx.trim_spaces("airline_code")).alias("airline_code"),
        tx.title_case(tx.trim_spaces("airline_name")).alias("airline_name"),
        origin.alias("origin_airport"),
        tx.trim_spaces("origin_city").alias("origin_city"),
        tx.trim_spaces("origin_country").alias("origin_country"),
        destination.alias("destination_airport"),
        tx.trim_spaces("destination_city").alias("destination_city"),
        tx.trim_spaces("destination_country").alias("destination_country"),
        F.lower(tx.trim_spaces("flight_type")).alias("flight_type"),
        F.col("scheduled_departure"),
        F.col("actual_departure"),
        F.col("scheduled_arrival"),
        F.col("actual_arrival"),
        F.coalesce(F.col("departure_delay"), F.lit(0)).alias("departure_delay"),
        F.coalesce(F.col("arrival_delay"), F.lit(0)).alias("arrival_delay"),
        F.coalesce(tx.trim_spaces("delay_reason"), F.lit("unknown")).alias("delay_reason"),
        F.lower(tx.trim_spaces("flight_status")).alias("flight_status"),
        fl.departure_hour("scheduled_departure").alias("departure_hour"),
        tx.route_key(origin, destination).alias("route"),
        F.col("created_at"),
    )


def fact_flights(stg: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Build fact rows from staged rows: delay class, time of day, calendar flags.

    ``keep`` carries extra staged columns (such as ``id`` or
    ``departure_hour``) through for jobs that need a row key; the published
    fact layer has none.
    """
    extra = [F.col(c) for c in (keep or [])]
    return stg.select(
        *extra,
        "flight_date", "flight_number", "airline_code", "airline_name", "origin_airport",
        "origin_country", "destination_airport", "destination_country", "flight_type",
        "route", "departure_delay", "arrival_delay", "delay_reason", "flight_status",
        fl.is_delayed("arrival_delay").alias("is_delayed"),
        fl.delay_category("arrival_delay").alias("delay_category"),
        fl.time_of_day("departure_hour").alias("time_of_day"),
        fl.day_of_week("flight_date").alias("day_of_week"),
        fl.is_weekend("flight_date").alias("is_weekend"),
        fl.is_monsoon_season("flight_date").alias("is_monsoon_season"),
        "created_at",
    )


def fact_from_raw(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``fact_flights(stage_flights(raw))`` as one lazy plan."""
    return fact_flights(stage_flights(raw), keep=keep)


# Reference SQL (DuckDB) for the staging layer over the view raw_flights.
# Title case is spelled out: split into runs of non-alphanumerics followed by
# alphanumerics and upper-case the first alphanumeric of each run.
STAGE_FLIGHTS_SQL = r"""
SELECT
  id,
  flight_date,
  upper(trim(flight_number)) AS flight_number,
  upper(trim(airline_code)) AS airline_code,
  CASE WHEN airline_name IS NULL THEN NULL ELSE array_to_string(list_transform(
      regexp_extract_all(lower(trim(airline_name)), '[^\p{L}\p{N}]*[\p{L}\p{N}]*'),
      lambda t: regexp_extract(t, '^[^\p{L}\p{N}]*')
           || upper(substr(t, length(regexp_extract(t, '^[^\p{L}\p{N}]*')) + 1, 1))
           || substr(t, length(regexp_extract(t, '^[^\p{L}\p{N}]*')) + 2)), '') END
    AS airline_name,
  upper(trim(origin_airport)) AS origin_airport,
  trim(origin_city) AS origin_city,
  trim(origin_country) AS origin_country,
  upper(trim(destination_airport)) AS destination_airport,
  trim(destination_city) AS destination_city,
  trim(destination_country) AS destination_country,
  lower(trim(flight_type)) AS flight_type,
  scheduled_departure, actual_departure, scheduled_arrival, actual_arrival,
  coalesce(departure_delay, 0) AS departure_delay,
  coalesce(arrival_delay, 0) AS arrival_delay,
  coalesce(delay_reason, 'unknown') AS delay_reason,
  lower(trim(flight_status)) AS flight_status,
  CASE WHEN regexp_full_match(scheduled_departure, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
       THEN CAST(split_part(scheduled_departure, ':', 1) AS INTEGER) END AS departure_hour,
  upper(trim(origin_airport)) || '-' || upper(trim(destination_airport)) AS route,
  created_at
FROM raw_flights
WHERE flight_number IS NOT NULL AND flight_date IS NOT NULL
  AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
"""

# Reference SQL (DuckDB) for the fact layer over a relation named stg.
FACT_OVER_STAGE_SQL = """
SELECT
  flight_date, flight_number, airline_code, airline_name, origin_airport, origin_country,
  destination_airport, destination_country, flight_type, route, departure_delay,
  arrival_delay, delay_reason, flight_status,
  coalesce(arrival_delay > 15, false) AS is_delayed,
  CASE WHEN arrival_delay <= 0 THEN 'no delay' WHEN arrival_delay <= 15 THEN 'minor'
       WHEN arrival_delay <= 60 THEN 'moderate' ELSE 'severe' END AS delay_category,
  CASE WHEN departure_hour BETWEEN 5 AND 11 THEN 'morning'
       WHEN departure_hour BETWEEN 12 AND 16 THEN 'afternoon'
       WHEN departure_hour BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END AS time_of_day,
  CAST(dayofweek(flight_date) AS INTEGER) AS day_of_week,
  dayofweek(flight_date) IN (0, 6) AS is_weekend,
  month(flight_date) BETWEEN 6 AND 9 AS is_monsoon_season,
  created_at
FROM stg
"""

# Common table expressions that define stg and fact for report SQL.
FACT_CTE_SQL = f"WITH stg AS ({STAGE_FLIGHTS_SQL}), fact AS ({FACT_OVER_STAGE_SQL})\n"

FACT_FLIGHTS_SQL = FACT_CTE_SQL + "SELECT * FROM fact"
