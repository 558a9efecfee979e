"""Every version of each stored flight's outcome, with its period of validity.

Version 1 is the outcome stored with the flight; each report that changes it
adds one.  The history is stored per flight date, in folders named after a
fingerprint of the flights and reports they come from.  An update compares the
fingerprints and rebuilds only dates whose flights or reports changed, also when
reports arrive late, out of order or twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag import schemas
from skylag.operators.ingest import KEY, OUTCOME_VALUES
from skylag.plans.dated import PARTITION_COLUMN, DerivedTable

#: Of reports made at the same time the largest counts, compared in this order, NULL least.
PRECEDENCE = ["arrival_delay", "departure_delay", "destination_airport", "delay_reason"]

HISTORY = T.StructType([
    schemas.RAW_FLIGHTS["id"], T.StructField("version", T.IntegerType()),
    T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType()),
    *[schemas.RAW_FLIGHTS[c] for c in OUTCOME_VALUES]])


def outcome_changes(reports: DataFrame) -> DataFrame:
    """Reports that differ from the one before: ``known`` values, ``place`` from 1, and time of the ``next``.

    Reports are compared hour by hour and the hours then joined up, so a flight
    with very many reports is shared by many tasks.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    hour = [*KEY, "hour"]
    within, across = Window.partitionBy(*hour).orderBy("reported_at"), Window.partitionBy(*KEY).orderBy("hour")
    single = (reports.groupBy(*KEY, "reported_at").agg(F.max(F.struct(*PRECEDENCE)).alias("known"))
              .withColumn("hour", F.timestamp_diff("HOUR", epoch, F.col("reported_at"))))
    last = single.groupBy(*hour).agg(F.max(F.struct("reported_at", "known")).alias("last"))
    before = last.select(*hour, F.lag("last.known").over(across).alias("before"))
    changes = (single.withColumn("previous", F.lag("known").over(within)).join(before, hour)
               .where(~F.col("known").eqNullSafe(F.coalesce("previous", "before"))).drop("previous", "before"))
    counts = changes.groupBy(*hour).agg(F.count("*").alias("n"), F.min("reported_at").alias("first"))
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*hour, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
                            F.lead("first").over(across).alias("next_hour"))
    return changes.select("*", F.row_number().over(within).alias("row"),
                          F.lead("reported_at").over(within).alias("next_row")).join(offsets, hour).select(
        *KEY, "reported_at", "known", (F.col("offset") + F.col("row")).cast("int").alias("place"),
        F.coalesce("next_row", "next_hour").alias("next"))


def outcome_history(flights: DataFrame, reports: DataFrame) -> DataFrame:
    """All versions of the flights' outcomes, with their ``flight_date``.

    ``flights`` have an ``id``, key and outcome.  Repeated keys have a history
    each, flights without a number one version.
    """
    changes = outcome_changes(reports)
    first = changes.where("place = 1").select(*KEY, F.col("known").alias("first"), F.col("reported_at").alias("first_at"),
                                              F.col("next").alias("second_at"))
    stored = flights.select("id", *KEY, F.struct(*PRECEDENCE).alias("stored")).join(first, KEY, "left")
    confirmed = F.coalesce(F.col("stored").eqNullSafe(F.col("first")), F.lit(False))
    outcome = [F.col(f"known.{c}").alias(c) for c in OUTCOME_VALUES]
    original = stored.select(
        PARTITION_COLUMN, "id", F.lit(1).alias("version"), F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.when(confirmed, F.col("second_at")).otherwise(F.col("first_at")).alias("valid_to"),
        F.col("stored").alias("known"))
    # A first report that confirms the stored outcome makes no version of its own.
    later = stored.withColumn("skipped", confirmed.cast("int")).join(changes, KEY).where("place > skipped").select(
        PARTITION_COLUMN, "id", (F.col("place") + 1 - F.col("skipped")).alias("version"),
        F.col("reported_at").alias("valid_from"), F.col("next").alias("valid_to"), "known")
    return original.unionByName(later).select(PARTITION_COLUMN, "id", "version", "valid_from", "valid_to", *outcome)


class OutcomeHistory(DerivedTable):
    """The stored history under ``root``, a new folder or one that holds a history."""

    name = "outcome_history"
    schema = HISTORY

    def update(self, flights: DataFrame, reports: DataFrame) -> list[dt.date]:
        """Bring the history in line with these whole tables; returns the dates built again."""
        def build(days: list[dt.date]) -> DataFrame:
            affected = F.col(PARTITION_COLUMN).isin(days)
            return outcome_history(flights.where(affected), reports.where(affected))

        return self.refresh(_fingerprints(flights, reports), build)


def _fingerprints(flights: DataFrame, reports: DataFrame) -> dict[dt.date, str]:
    """For each date with flights, a text that changes with its flights or their reports."""
    def by_date(rows: DataFrame, *columns: str) -> dict[dt.date, str]:
        total = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
        found = rows.groupBy(PARTITION_COLUMN).agg(F.count("*").alias("n"), total.alias("total")).collect()
        return {r[PARTITION_COLUMN]: f"{r['n']}.{r['total']}" for r in found}

    reported = by_date(reports, *KEY, "reported_at", *OUTCOME_VALUES)
    stored = by_date(flights, "id", *KEY, *OUTCOME_VALUES)
    return {day: f"{mark}_{reported.get(day, 'none')}" for day, mark in stored.items()}


# Reference SQL (DuckDB): the versions of every stored flight's outcome.
OUTCOME_HISTORY_SQL = """
WITH single AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY flight_number, flight_date, reported_at
      ORDER BY arrival_delay DESC NULLS LAST, departure_delay DESC NULLS LAST,
               destination_airport DESC NULLS LAST, delay_reason DESC NULLS LAST) AS r FROM outcomes)
  WHERE r = 1),
known AS (
  SELECT id, NULL AS valid_from, destination_airport, departure_delay, arrival_delay, delay_reason FROM raw_flights
  UNION ALL
  SELECT f.id, o.reported_at, o.destination_airport, o.departure_delay, o.arrival_delay, o.delay_reason
  FROM raw_flights f JOIN single o USING (flight_number, flight_date)),
compared AS (
  SELECT *, lag((destination_airport, departure_delay, arrival_delay, delay_reason)) OVER w IS DISTINCT FROM
            (destination_airport, departure_delay, arrival_delay, delay_reason) AS changed
  FROM known WINDOW w AS (PARTITION BY id ORDER BY valid_from NULLS FIRST))
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       destination_airport, departure_delay, arrival_delay, delay_reason
FROM compared WHERE changed OR valid_from IS NULL
WINDOW w AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
"""
