"""Structured Streaming jobs over landed files.

* ``stream_ingest_snapshots``: each micro-batch of landed snapshot bodies is
  loaded into the raw flight store by the batch ingest rules.  The store is
  the state: a key already stored is never inserted again, so replaying a
  body or restarting from the checkpoint adds nothing.
* ``stream_dedup_flights``: emits each (flight, UTC day) once; a two-day
  watermark over the times of the bodies bounds what is compared.
* ``stream_airline_performance``: a stateful carrier aggregate kept current
  as raw flights land; ratios are finished from the running sums.
* ``stream_score_requests``: scores requests as they land with a saved model
  bundle, giving the same answers as batch scoring.

All jobs run with ``trigger(availableNow=True)`` by default: they process
everything landed so far, commit their checkpoint and stop, which is how a
scheduled run uses them.  Pass ``processing_time`` for a continuous stream.
A backlog is read in large micro-batches, since each has a fixed cost; no result
depends on how files are grouped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylag import schemas
from skylag.operators import reports
from skylag.operators import warehouse as wh
from skylag.plans import storage
from skylag.plans.scoring_plan import score_requests
from skylag.plans.training import ModelBundle
from skylag.plans.versions import Manifests, children, next_version, publish as publish_version
from skylag.session import cut_lineage
from skylag.sources import snapshots as snap

#: Most landed files of one micro-batch.
FILES_PER_BATCH = 10_000
#: How much older than the newest body before it a body may be.
DEDUP_DELAY = "2 days"
_FLIGHTS = "flight_number string, flight_date date"


def _source(spark: SparkSession, path: str, name: str, files_per_batch: int | None
            ) -> DataFrame:
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(writer, checkpoint: str, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query


def stream_ingest_snapshots(spark: SparkSession, landing: str, store: storage.RawFlightStore,
                            airports: DataFrame, outcomes: DataFrame, checkpoint: str,
                            as_of: dt.datetime, files_per_batch: int | None = FILES_PER_BATCH,
                            processing_time: str | None = None,
                            landed_first: bool = False) -> StreamingQuery:
    """Load landed snapshot bodies into ``store`` batch by batch, in landing order.

    With ``landed_first`` the grouping into batches never changes which
    sighting a new flight keeps.
    """
    bodies = _source(spark, landing, "snapshots", files_per_batch)

    def load(batch: DataFrame, batch_id: int) -> None:
        storage.ingest_snapshots(store, batch, airports, outcomes, as_of, landed_first=landed_first)

    return _run(bodies.writeStream.foreachBatch(load), checkpoint, processing_time)


def timely_flights(states: DataFrame, newest: str | None, delay: str = DEDUP_DELAY) -> DataFrame:
    """Each (callsign, UTC day) with a state that is not late, once.

    Bodies are judged one by one in landing order: a body is late when it is
    older than the newest time of all before it, or than ``newest``, by more
    than ``delay``.
    """
    bodies = states.groupBy(F.col("snapshot_id").alias("body")).agg(
        F.min("fetched_at").alias("landed"), F.max("snapshot_ts").alias("latest"))
    # One row per body of a micro-batch.
    before = Window.partitionBy().orderBy("landed", "body").rowsBetween(Window.unboundedPreceding, -1)
    limits = bodies.select("body", (F.greatest(F.max("latest").over(before), F.lit(newest).cast("timestamp_ntz"))
                                    - F.expr(f"INTERVAL {delay}")).alias("oldest"))
    late = F.coalesce(F.col("snapshot_ts") < F.col("oldest"), F.lit(False))
    return (states.join(limits, F.col("snapshot_id").eqNullSafe(F.col("body"))).where(~late)
            .select(F.col("callsign").alias("flight_number"), F.to_date("snapshot_ts").alias("flight_date")).distinct())


def stream_dedup_flights(spark: SparkSession, landing: str, output: str, checkpoint: str,
                         delay: str = DEDUP_DELAY, files_per_batch: int | None = FILES_PER_BATCH,
                         processing_time: str | None = None) -> StreamingQuery:
    """Write each flight and day once to ``output``, partitioned by day.

    The newest time seen is kept beside the checkpoint.  Only days that a timely
    body can still have are compared with a batch, so what is read stays bounded.
    A batch that was stopped and runs again adds just the flights it still lacks.
    """
    seen = Manifests(spark, f"{checkpoint}/newest")

    def emit(batch: DataFrame, batch_id: int) -> None:
        newest = (seen.read(batch_id) or None) if batch_id else None
        states = cut_lineage(snap.parse_snapshot_states(batch, keep_fetched_at=True).select(
            "snapshot_id", "fetched_at", "snapshot_ts", "callsign"))
        flights = timely_flights(states, newest, delay)
        if children(spark, output):
            oldest = F.to_date(F.lit(newest).cast("timestamp_ntz") - F.expr(f"INTERVAL {delay}"))
            written = spark.read.schema(_FLIGHTS).parquet(output).where(
                F.coalesce(F.col("flight_date") >= oldest, F.lit(True))).alias("written")
            flights = flights.alias("found").join(
                written, (F.col("found.flight_number") == F.col("written.flight_number"))
                & F.col("found.flight_date").eqNullSafe(F.col("written.flight_date")), "left_anti")
        flights.repartition("flight_date").write.mode("append").partitionBy("flight_date").parquet(output)
        if seen.latest() <= batch_id:
            latest = states.agg(F.greatest(F.max("snapshot_ts"), F.lit(newest).cast("timestamp_ntz"))
                                .cast("string")).first()[0]
            seen.add(batch_id + 1, latest or "")

    bodies = _source(spark, landing, "snapshots", files_per_batch)
    return _run(bodies.writeStream.foreachBatch(emit), checkpoint, processing_time)


def stream_airline_performance(spark: SparkSession, landing: str, output: str,
                               checkpoint: str, files_per_batch: int | None = FILES_PER_BATCH,
                               processing_time: str | None = None) -> StreamingQuery:
    """Keep the carrier delay report at ``output`` current as raw flights land.

    Each batch writes a new version of the report, so readers always find one.
    """
    raw = _source(spark, landing, "raw_flights", files_per_batch)
    fact = wh.fact_from_raw(raw)
    totals = reports.airline_totals(fact)

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = next_version(spark, output)
        reports.finish_airline_report(batch).coalesce(1).write.parquet(f"{version}/report")
        publish_version(spark, version)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish)
    return _run(writer, checkpoint, processing_time)


def stream_score_requests(spark: SparkSession, landing: str, bundle: ModelBundle, output: str,
                          checkpoint: str, files_per_batch: int | None = FILES_PER_BATCH,
                          processing_time: str | None = None) -> StreamingQuery:
    """Score requests as they land; responses go to an exactly-once file sink."""
    requests = _source(spark, landing, "predict_requests", files_per_batch)
    responses = score_requests(requests, bundle)
    writer = responses.writeStream.format("parquet").option("path", output) \
        .outputMode("append")
    return _run(writer, checkpoint, processing_time)
