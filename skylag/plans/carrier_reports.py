"""The carrier delay report after every scheduled load, kept current from what a load changed.

Totals per carrier are stored by flight date.  After a load only the dates that
it changed are read and totalled again; the report adds up the stored totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.operators import reports
from skylag.operators import warehouse as wh
from skylag.plans import storage
from skylag.plans.dated import DerivedTable
from skylag.plans.versions import children

REPORTS = ("run_at timestamp_ntz, airline_code string, total_flights long, delayed_flights long, "
           "avg_delay_mins double, delay_rate_pct double")
SUMS = ["total_flights", "delayed_flights", "delay_sum", "delay_n"]


class CarrierTotals(DerivedTable):
    """Totals per flight date and carrier under ``root``."""

    name = "carrier_totals"
    schema = T.StructType([T.StructField("airline_code", T.StringType()),
                           *[T.StructField(c, T.LongType()) for c in SUMS]])

    def update(self, store: storage.RawFlightStore) -> list[dt.date]:
        """Total the dates that changed since the last update; returns them."""
        return self.refresh(store.contents(), lambda days: reports.airline_totals(
            wh.fact_from_raw(store.read(days)), "flight_date"))

    def report(self) -> DataFrame:
        return reports.finish_airline_report(
            self.read().groupBy("airline_code").agg(*[F.sum(c).alias(c) for c in SUMS]))


def report_scheduled_loads(spark: SparkSession, root: str, snapshots: DataFrame, airports: DataFrame,
                           outcomes: DataFrame) -> DataFrame:
    """Run the loads at 00:30 and 12:30 UTC on the store at ``root`` and report carriers after each.

    A load removes old flights, adds the new ones and applies the outcome
    reports made since the load before.  Its report is added to those beside the
    store; loads already reported are skipped, so a later process continues the
    sequence, also after one that was stopped.  Returns all reports.
    """
    path = f"{root}/carrier_reports"
    done = spark.read.schema(REPORTS).parquet(path).agg(F.max("run_at")).first()[0] if children(spark, path) else None
    totals = CarrierTotals(spark, f"{root}/totals")
    states, made = storage.states_by_run(snapshots, done), storage.reports_by_run(outcomes)
    for run_at, _ in storage.scheduled_runs(states):
        store = storage.RawFlightStore.open(spark, root)
        storage.ingest_states(store, storage.landed_states(states, run_at), airports,
                              storage.reports_between(made, None, run_at), run_at)
        storage.merge_late_outcomes(store, storage.reports_between(made, done, run_at))
        totals.update(store)
        totals.report().select(F.lit(run_at).alias("run_at"), "*").coalesce(1).write.mode("append").parquet(path)
        done = run_at
    return spark.read.schema(REPORTS).parquet(path) if children(spark, path) else spark.createDataFrame([], REPORTS)
