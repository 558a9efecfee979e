"""Named jobs: each reads the stored tables in a folder and returns a DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds one Parquet table
per name (``raw_flights.parquet``, ``snapshots.parquet`` ...).  Jobs are thin:
they read with declared schemas and compose operators; all the work is in
the operator modules.  Jobs with ``options`` pass these filters and limits on
to the report of the same name.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.operators import airports as airports_op
from skylag.operators import evaluation, features, ingest, prior, quality, scoring
from skylag.operators import reconcile, reports, stored_trees
from skylag.operators import warehouse as wh
from skylag.plans import (carrier_reports, column_profile, indexed_fact, outcome_history, rejects, scoring_plan,
                          storage, training)
from skylag.operators.boosting import NODES
from skylag.session import cut_lineage, work_folder
from skylag.sources import requests as requests_src
from skylag.sources import snapshots as snap
from skylag.sources.tables import read_table

_LOG = logging.getLogger(__name__)


def raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_flights")


def fact(spark: SparkSession, folder: str) -> DataFrame:
    return wh.fact_from_raw(raw(spark, folder))


# -- warehouse layers ---------------------------------------------------------

def stage_flights(spark: SparkSession, folder: str) -> DataFrame:
    return wh.stage_flights(raw(spark, folder))


def fact_flights(spark: SparkSession, folder: str) -> DataFrame:
    return fact(spark, folder)


# -- reports over the fact layer ----------------------------------------------

def flight_insights(spark: SparkSession, folder: str) -> DataFrame:
    return reports.flight_insights(fact(spark, folder))


def airline_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.airline_summary(fact(spark, folder))


def route_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.route_summary(fact(spark, folder))


def time_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.time_summary(fact(spark, folder))


def flight_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.flight_stats(fact(spark, folder))


def airline_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.airline_performance(fact(spark, folder))


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overview_kpis(fact(spark, folder))


def delay_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_category_counts(fact(spark, folder))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_counts(fact(spark, folder))


def airline_type_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.airline_type_stats(fact(spark, folder))


def route_type_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.route_type_stats(fact(spark, folder))


def daily_delay_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_delay_rate(fact(spark, folder))


def time_of_day_delay_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.time_of_day_delay_rate(fact(spark, folder))


def weekday_delay_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_delay_rate(fact(spark, folder))


def season_delay_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.season_delay_rate(fact(spark, folder))


def airport_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.airport_performance(fact(spark, folder))


def filter_flights(spark: SparkSession, folder: str, **options) -> DataFrame:
    return reports.filter_flights(fact(spark, folder), **options)


def recent_flights(spark: SparkSession, folder: str, **options) -> DataFrame:
    return reports.recent_flights(fact(spark, folder), **options)


def most_delayed_routes(spark: SparkSession, folder: str, **options) -> DataFrame:
    return reports.most_delayed_routes(fact(spark, folder), **options)


def top_airlines_by_rate(spark: SparkSession, folder: str, **options) -> DataFrame:
    return reports.top_airlines_by_rate(fact(spark, folder), **options)


def top_airlines_by_avg_delay(spark: SparkSession, folder: str, **options) -> DataFrame:
    return reports.top_airlines_by_avg_delay(fact(spark, folder), **options)


def top_routes_by_avg_delay(spark: SparkSession, folder: str, **options) -> DataFrame:
    return reports.top_routes_by_avg_delay(fact(spark, folder), **options)


# -- reports over the raw table as stored --------------------------------------

def raw_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.raw_totals(raw(spark, folder))


def raw_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.raw_type_counts(raw(spark, folder))


def raw_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.raw_status_counts(raw(spark, folder))


def approx_unique_flights(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_unique_flights(raw(spark, folder))


def top_airline_names(spark: SparkSession, folder: str, **options) -> DataFrame:
    return reports.top_airline_names(raw(spark, folder), **options)


def sample_flights(spark: SparkSession, folder: str, **options) -> DataFrame:
    return reports.sample_flights(raw(spark, folder), **options)


# -- ingest: snapshots to raw flight records ------------------------------------

def _states(spark: SparkSession, folder: str) -> DataFrame:
    return snap.parse_snapshot_states(read_table(spark, folder, "snapshots"))


def parse_snapshot_states(spark: SparkSession, folder: str) -> DataFrame:
    return _states(spark, folder)


def nearest_airport(spark: SparkSession, folder: str) -> DataFrame:
    return airports_op.nearest_airport(_states(spark, folder),
                                       read_table(spark, folder, "airports"))


def first_sightings(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.first_sightings(_states(spark, folder)).select(*ingest.FIRST_SIGHTING_COLUMNS)


def attach_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    first = ingest.first_sightings(_states(spark, folder)).select(*ingest.KEY)
    return ingest.attach_outcomes(first, read_table(spark, folder, "outcomes"))


def new_flights(spark: SparkSession, folder: str) -> DataFrame:
    first = ingest.first_sightings(_states(spark, folder)).select(*ingest.KEY)
    return ingest.new_flights(first, raw(spark, folder))


def build_raw_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of the first sightings, stamped with the scheduled load time."""
    return ingest.build_raw_flights(_states(spark, folder), read_table(spark, folder, "airports"),
                                    read_table(spark, folder, "outcomes"),
                                    created_at=DEFAULT_AS_OF)


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_summary(_states(spark, folder), read_table(spark, folder, "outcomes"))


# -- rule-based prior, features and score quality ---------------------------------

def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "carrier_profiles")


def delay_prior(spark: SparkSession, folder: str) -> DataFrame:
    return prior.delay_prior(stage_flights(spark, folder), _profiles(spark, folder))


def prior_risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    return prior.risk_bands(delay_prior(spark, folder))


def keyed_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows that keep the raw row ``id`` and the staged hour for row-level joins."""
    stg = wh.stage_flights(raw(spark, folder)).withColumn("staged_hour", F.col("departure_hour"))
    return wh.fact_flights(stg, keep=["id", "staged_hour"])


def keyed_features(spark: SparkSession, folder: str, with_route_code: bool = False,
                   stats: DataFrame | None = None) -> DataFrame:
    return features.engineer_features(keyed_fact(spark, folder), keep=["id"],
                                      with_route_code=with_route_code, stats=stats)


def engineer_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.engineer_features(fact(spark, folder))


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    return features.category_codes(fact(spark, folder))


def keyed_matrix(spark: SparkSession, folder: str, stats: DataFrame | None = None) -> DataFrame:
    return features.training_matrix(keyed_features(spark, folder, with_route_code=True, stats=stats),
                                     keep=["id"])


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_matrix(spark, folder).drop("id")


def keyed_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``id`` and ``label`` of every training row, without the model inputs."""
    return features.exclude_cancelled(keyed_fact(spark, folder)).select("id", features.delay_label())


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return features.label_distribution(keyed_labels(spark, folder))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return features.split_counts(features.stratified_split(cut_lineage(keyed_labels(spark, folder))))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    split = features.stratified_split(cut_lineage(keyed_labels(spark, folder)))
    return features.class_weights(split.where(F.col("side") == "train"))


def prior_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows (non-cancelled fact rows) with label ``is_delayed`` and the prior as score.

    Only the label and score are needed, so the feature columns themselves
    (means and codes) are not computed.
    """
    fk = keyed_fact(spark, folder)
    scored = prior.delay_prior(features.exclude_cancelled(fk), _profiles(spark, folder),
                               keep=["id", "is_delayed"], hour_col="staged_hour")
    return scored.select("id", F.when(F.col("is_delayed"), 1.0).otherwise(0.0).alias("label"),
                         F.col("prior_probability").alias("score"))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.classification_metrics(prior_scored(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.confusion_matrix(prior_scored(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_auc(prior_scored(spark, folder))


def roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_auc_binned(prior_scored(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.threshold_sweep(prior_scored(spark, folder))


# -- data quality ---------------------------------------------------------------------

# Default clock of the scheduled jobs: the end of the last day the feed covers, UTC.
DEFAULT_AS_OF = dt.datetime(2026, 6, 24, 23, 59, 59)


def run_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    stg = stage_flights(spark, folder)
    return quality.run_data_tests(stg, wh.fact_flights(stg))


def health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of the tables; features are one row per flight not cancelled, so those are counted."""
    flights = fact(spark, folder)
    return quality.health_report(raw(spark, folder), flights, features.exclude_cancelled(flights),
                                 DEFAULT_AS_OF)


def conform_raw_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with its verdict; valid and rejected rows are also written apart."""
    return rejects.write_conforming(raw(spark, folder)).select("id", "valid", "reasons")


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected feed record, stored row and request, with the reasons."""
    return rejects.quarantine_rejects(read_table(spark, folder, "snapshots"), raw(spark, folder),
                                      _requests(spark, folder)).drop("record")


def feature_length_report(spark: SparkSession, folder: str) -> DataFrame:
    """Feature values longer than the feature table allows, per text column."""
    return features.length_report(features.exclude_cancelled(fact(spark, folder)))


def training_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the current raw table gives enough feature rows (one per flight not cancelled)."""
    return features.training_gate(features.exclude_cancelled(fact(spark, folder)))


# -- scoring requests -------------------------------------------------------------------

def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "predict_requests")


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every request; invalid ones are also set aside."""
    return rejects.write_validated(_requests(spark, folder)).select("request_id", "valid", "failed")


def encode_requests(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.encode_with_vocabulary(requests_src.valid_requests(_requests(spark, folder)),
                                          read_table(spark, folder, "vocabulary"))


def score_requests_fixed_model(spark: SparkSession, folder: str) -> DataFrame:
    """Valid requests scored with the stored trees; invalid ones are set aside."""
    trees = stored_trees.StoredTrees.load(read_table(spark, folder, "model_nodes"))
    rejects.set_requests_aside(_requests(spark, folder))
    encoded = scoring.encode_with_vocabulary(
        requests_src.valid_requests(_requests(spark, folder)), read_table(spark, folder, "vocabulary"),
        keep=["request_id", *scoring_plan.REQUEST_TEXT])
    return scoring.responses(trees.score(encoded))


def backtest_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the stored trees on each past flight date, from delays known before it."""
    trees = stored_trees.StoredTrees.load(read_table(spark, folder, "model_nodes"))
    return stored_trees.backtest(keyed_fact(spark, folder), read_table(spark, folder, "vocabulary"), trees)


# -- stored tables: loads, retention, merges, layers ---------------------------------

INGEST_COLUMNS = ["flight_number", "flight_date", "airline_code", "origin_airport",
                  "destination_airport", "flight_type", "arrival_delay"]


def _store(spark: SparkSession, folder: str) -> storage.RawFlightStore:
    """A private copy of the stored raw table, so the input folder is never modified."""
    return storage.RawFlightStore.create(spark, raw(spark, folder))


def ingest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    report = storage.ingest_snapshots(
        store, read_table(spark, folder, "snapshots"), read_table(spark, folder, "airports"),
        read_table(spark, folder, "outcomes"), DEFAULT_AS_OF)
    return report.inserted_rows.select(*INGEST_COLUMNS)


def expire_old_flights(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    store.expire(DEFAULT_AS_OF)
    return store.read()


def merge_late_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    storage.merge_late_outcomes(store, read_table(spark, folder, "outcomes"))
    return store.read()


def enforce_flight_key(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after repeated loads of a flight are removed."""
    store = _store(spark, folder)
    removed = storage.enforce_flight_key(store)
    _LOG.info("%d repeated rows removed", removed)
    return store.read()


def replay_scheduled_loads(spark: SparkSession, folder: str) -> DataFrame:
    """What each twice-daily load of the landed feed did to the stored table."""
    return storage.replay_scheduled_loads(
        spark, _store(spark, folder).root, read_table(spark, folder, "snapshots"),
        read_table(spark, folder, "airports"), read_table(spark, folder, "outcomes"))


def carrier_report_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """The carrier delay report as it stood after each twice-daily load."""
    return carrier_reports.report_scheduled_loads(
        spark, _store(spark, folder).root, read_table(spark, folder, "snapshots"),
        read_table(spark, folder, "airports"), read_table(spark, folder, "outcomes"))


def flight_outcome_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each stored flight's outcome, with its period of validity."""
    history = outcome_history.OutcomeHistory(spark, work_folder(spark, "outcome-history"))
    history.update(raw(spark, folder), read_table(spark, folder, "outcomes"))
    return history.read()


def profile_columns_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """What every stored column holds per flight date, to find the day a feed or loader changed."""
    root = work_folder(spark, "column-profile")
    counts = column_profile.ValueCounts(spark, f"{root}/counts")
    counts.update(_store(spark, folder))
    column_profile.column_profile(counts.read()).write.parquet(f"{root}/profile")
    return spark.read.parquet(f"{root}/profile")


def reconcile_flight_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What feed, stored flights and outcome reports hold of each flight."""
    sightings = ingest.first_sightings(snap.parse_snapshot_states(read_table(spark, folder, "snapshots")))
    return reconcile.reconcile_sources(sightings, raw(spark, folder), read_table(spark, folder, "outcomes"))


def daily_update(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after a whole daily run on the stored tables."""
    built = storage.daily_update(
        _store(spark, folder), read_table(spark, folder, "snapshots"), read_table(spark, folder, "airports"),
        read_table(spark, folder, "outcomes"), work_folder(spark, "daily-update"), DEFAULT_AS_OF)
    return storage.read_fact(spark, built.fact_path).drop("created_at")


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    built = storage.refresh_warehouse(spark, raw(spark, folder))
    return storage.read_fact(spark, built.fact_path)


def cluster_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{work_folder(spark, 'clustered-fact')}/fact_flights"
    storage.write_clustered(fact(spark, folder), path)
    return storage.read_fact(spark, path)


def index_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per filter value, how many rows of the indexed fact table a reader has to read."""
    path = f"{work_folder(spark, 'indexed-fact')}/fact_flights"
    indexed_fact.write_indexed(fact(spark, folder), path)
    return indexed_fact.rows_read(spark, path)


def compact_flight_store(spark: SparkSession, folder: str) -> DataFrame:
    """Files a reader opens per date before and after compaction of a store filled load by load."""
    flights = raw(spark, folder)
    store = storage.RawFlightStore(spark, work_folder(spark, "flights-by-load"))
    store.append(flights, F.to_date("created_at"))
    before = store.files_by_date()
    loads = flights.groupBy("flight_date").agg(
        (F.count_distinct(F.to_date("created_at")) + F.max(F.col("created_at").isNull().cast("int"))).alias("loads"),
        F.count("*").alias("flights"))
    store.compact()
    return (loads.join(before.withColumnRenamed("files", "files_before"), "flight_date")
            .join(store.files_by_date().withColumnRenamed("files", "files_after"), "flight_date"))


def refresh_features(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{work_folder(spark, 'features')}/features"
    storage.write_features(features.engineer_features(fact(spark, folder)), path)
    return storage.read_features(spark, path).select(*features.STORED_FEATURE_COLUMNS)


# -- delay model: train, save, reload, score ---------------------------------------------

# Training runs of this process, by session and by contents of the raw table.
_TRAINED: dict[tuple, training.TrainingRun] = {}


def _train(spark: SparkSession, folder: str, reuse: bool) -> training.TrainingRun | None:
    """Train on the current tables; with ``reuse``, only if this session has not done so yet."""
    flights = raw(spark, folder)
    contents = flights.agg(F.count("*"), F.sum(F.xxhash64(*flights.columns).cast("decimal(38,0)"))).first()
    key = (spark.sparkContext.applicationId, *contents)
    if reuse and key in _TRAINED:
        return _TRAINED[key]
    root = work_folder(spark, "delay-model")
    flights = fact(spark, folder)
    # The inputs are coded with the very vocabularies that the model is saved with.
    stats = features.dimension_stats(features.exclude_cancelled(flights))
    run = training.retrain_delay_model(keyed_matrix(spark, folder, stats), features.category_codes(flights, stats),
                                       f"{root}/bundle", f"{root}/run_log")
    if run is not None:
        _TRAINED[key] = run
    return run


def retrain_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of the new model; no row when there are too few features to train one."""
    run = _train(spark, folder, reuse=False)
    return spark.createDataFrame([], training.METRICS_SCHEMA) if run is None else run.metrics


def publish_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """The trees of a newly trained model, one row per node; none when there are too few features."""
    run = _train(spark, folder, reuse=False)
    return spark.createDataFrame([], NODES) if run is None else run.bundle.nodes


def model_bundle_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    run = _train(spark, folder, reuse=True)
    if run is None:
        raise RuntimeError("too few features to train a delay model")
    path = f"{work_folder(spark, 'bundle-copy')}/bundle"
    return training.bundle_roundtrip(run.bundle, run.test_rows, path)


def saved_bundle(spark: SparkSession, folder: str) -> training.ModelBundle | None:
    """The delay model saved for these tables, loaded from storage (trained first if needed)."""
    run = _train(spark, folder, reuse=True)
    return None if run is None else training.ModelBundle.load(spark, run.bundle_path)


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    rejects.set_requests_aside(_requests(spark, folder))
    return scoring_plan.score_requests(_requests(spark, folder), saved_bundle(spark, folder))


def delay_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_reason_summary(fact(spark, folder))


def airport_daily_delay_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.airport_daily_delay_rate(fact(spark, folder))
