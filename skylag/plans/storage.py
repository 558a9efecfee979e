"""Stored tables: the raw flight store, warehouse layers, clustered fact, features.

The raw store is Parquet partitioned by ``flight_date``.  A manifest names the
folders that hold the current rows of each date.  Loads, corrections, retention
and compaction write new folders first and then one new manifest, so readers
see the table before or after a change, and a stopped one changes nothing.  Late
outcomes are small correction files, laid over the rows of their date on reading
until compaction folds them in.  Any later process can continue, and none of
them deletes a file; folders that no recent manifest names may be removed by the
storage's own lifecycle rules.
Other layers are replaced as whole versions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag import schemas
from skylag.operators import features as feat
from skylag.operators import ingest, quality, reports
from skylag.operators import warehouse as wh
from skylag.plans.dated import PARTITION_COLUMN, DatedTable
from skylag.plans.versions import children, latest_version, next_version, publish
from skylag.session import claim_output, work_folder
from skylag.sources import snapshots as snap

RETENTION_DAYS = 60
#: Rows of one file after compaction.
FILE_ROWS = 1_000_000
#: Name of a load that needs none; it sorts before dates and numbers.
ONE_LOAD = "-"
#: Part of a revision that holds corrected outcomes instead of flights.
CORRECTIONS = "kind=corrections"


def layout_by_date(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Deal rows by date into tasks of even size, so small dates get one file each.

    Adaptive execution splits heavy dates and joins light ones by their bytes,
    whatever the number of shuffle partitions.
    """
    keys = [PARTITION_COLUMN, *(sort_cols or ("flight_number",))]
    return df.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(*keys)


class RawFlightStore(DatedTable):
    """A raw flight table under ``root``, partitioned by revision and ``flight_date``."""

    name = "raw_flights"

    @classmethod
    def create(cls, spark: SparkSession, rows: DataFrame, purpose: str = "raw-flights",
               root: str | None = None) -> "RawFlightStore":
        """Write ``rows`` as a new store, in a fresh work folder unless ``root`` is given."""
        store = cls(spark, claim_output(spark, root) if root else work_folder(spark, purpose))
        store.append(rows)
        return store

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "RawFlightStore":
        """The store that an earlier process created at ``root``."""
        store = cls(spark, root)
        if not store.manifests.latest():
            raise FileNotFoundError(f"no raw flight store at {root}")
        return store

    def read(self, days: list[dt.date] | None = None, corrected: bool = True,
             flights: DataFrame | None = None) -> DataFrame:
        """All current rows, or those of some dates, or of the ``flights`` listed by number and date.

        Only dates with corrections are joined with them.  Readers that need no
        outcomes save that join with ``corrected=False``.
        """
        def wanted(rows: DataFrame) -> DataFrame:
            return rows if flights is None else rows.join(flights.select(*ingest.KEY), ingest.KEY, "left_semi")

        current = {day: held for day, held in self._current().items() if days is None or day in days}
        changes = {day: [f for f in held if _is_correction(f)] for day, held in current.items()} if corrected else {}
        plain = [f for day, held in current.items() if not changes.get(day) for f in held if not _is_correction(f)]
        rows = wanted(self._load(plain, schemas.RAW_FLIGHTS)).select(*schemas.RAW_FLIGHTS.fieldNames())
        changed = [day for day, found in changes.items() if found]
        if not changed:
            return rows
        merged = _lay_over(wanted(self._load([f for day in changed for f in current[day] if not _is_correction(f)],
                                             schemas.RAW_FLIGHTS)),
                           wanted(self._load([f for day in changed for f in changes[day]], CORRECTED_OUTCOMES)))
        return rows.unionByName(merged) if plain else merged

    def expire(self, as_of: dt.datetime, days: int = RETENTION_DAYS) -> int:
        """Remove dates older than ``as_of`` minus ``days`` from the table; returns how many."""
        since, cutoff, current = self.manifests.latest(), retention_cutoff(as_of, days), self._current()
        kept = {day: held for day, held in current.items() if day >= cutoff}
        if len(kept) < len(current):
            self._commit(kept, since)
        return len(current) - len(kept)

    def append(self, rows: DataFrame, load: Column | None = None) -> None:
        """Add rows to the table.

        A backlog of several loads is added in one pass: ``load`` tells them
        apart, and each gets files of its own, those without a value first.  All
        become visible together.
        """
        self._add(_by_load(rows, load))

    def correct(self, outcomes: DataFrame) -> None:
        """Give flights stored so far new outcomes: one row per flight number and date.

        Only these rows are written.  They replace all four outcome values,
        NULLs included; flights added later keep their own.
        """
        name, value = CORRECTIONS.split("=")
        self._add(outcomes.select(*ingest.KEY, *ingest.OUTCOME_VALUES, F.lit(value).alias(name))
                  .hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(PARTITION_COLUMN, "flight_number"), name)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Replace exactly the dates present in ``rows``."""
        since = self.manifests.latest()
        self._commit(self._current() | self._write(_by_load(rows), since), since)

    def contents(self) -> dict[dt.date, str]:
        """For each date, a text that changes with its rows."""
        return {day: "\n".join(held) for day, held in self._current().items()}

    def files_by_date(self) -> DataFrame:
        """``(flight_date, files)``: how many data files a reader of each date opens."""
        rows = [(day, sum(name.endswith(".parquet") for folder in held for name in children(self.spark, folder)))
                for day, held in self._current().items()]
        return self.spark.createDataFrame(rows, "flight_date date, files long")

    def compact(self, file_rows: int = FILE_ROWS) -> list[dt.date]:
        """Merge the files of dates that have more than one per started ``file_rows`` rows; returns these dates.

        Corrections are folded into the rows of their date.  What readers see
        stays as it is.  Compacting again finds nothing to merge.
        """
        since, folders = self.manifests.latest(), self._current()
        files = {r["flight_date"]: r["files"] for r in self.files_by_date().collect()}
        several = [day for day, n in files.items() if n > 1]
        if not several:
            return []
        sizes = {r[0]: -(-r[1] // file_rows) for r in
                 self.read(several, corrected=False).groupBy(PARTITION_COLUMN).count().collect()}
        scattered = {day: n for day, n in sizes.items() if files[day] > n or any(map(_is_correction, folders[day]))}
        if scattered:
            # All rows of a part go to one task, which writes one file for them.
            parts = F.create_map(*[F.lit(x) for item in scattered.items() for x in item])[F.col(PARTITION_COLUMN)]
            rows = self.read(list(scattered))
            placed = rows.withColumn("part", F.pmod(F.xxhash64("id"), parts))
            merged = (placed.repartition(sum(scattered.values()), PARTITION_COLUMN, "part")
                      .sortWithinPartitions(PARTITION_COLUMN, "part", "flight_number").drop("part")
                      .withColumn("load", F.lit(ONE_LOAD)))
            self._commit(folders | self._write(merged, since), since)
        return sorted(scattered)


CORRECTED_OUTCOMES = T.StructType([schemas.RAW_FLIGHTS[c] for c in [*ingest.KEY, *ingest.OUTCOME_VALUES]])


def _is_correction(folder: str) -> bool:
    return f"/{CORRECTIONS}/" in folder


def _lay_over(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Rows with the newest correction of their flight that is younger than they are."""
    newest = corrections.groupBy(*ingest.KEY).agg(
        F.max(F.struct("revision", *ingest.OUTCOME_VALUES)).alias("newest"))
    applies = F.coalesce(F.col("newest.revision") > F.col("revision"), F.lit(False))
    return rows.join(newest, ingest.KEY, "left").select(*[
        F.when(applies, F.col(f"newest.{c}")).otherwise(F.col(c)).alias(c) if c in ingest.OUTCOME_VALUES else F.col(c)
        for c in schemas.RAW_FLIGHTS.fieldNames()])


def _by_load(rows: DataFrame, load: Column | None = None) -> DataFrame:
    """Raw flight rows with the name of their load, laid out by load and date."""
    name = F.lit(ONE_LOAD) if load is None else F.coalesce(load.cast("string"), F.lit(ONE_LOAD))
    return (rows.select(*schemas.RAW_FLIGHTS.fieldNames(), name.alias("load"))
            .hint("rebalance", "load", PARTITION_COLUMN)
            .sortWithinPartitions("load", PARTITION_COLUMN, "flight_number"))


def retention_cutoff(as_of: dt.datetime, days: int = RETENTION_DAYS) -> dt.date:
    """First date kept: the date of ``as_of`` minus ``days`` (the boundary day stays)."""
    return as_of.date() - dt.timedelta(days=days)


def apply_retention(raw: DataFrame, as_of: dt.datetime, days: int = RETENTION_DAYS
                    ) -> DataFrame:
    """Rows dated on or after the cutoff; a partition filter on a stored table."""
    return raw.where(F.col(PARTITION_COLUMN) >= F.lit(retention_cutoff(as_of, days)))


def _stage(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a fresh folder and read them back (a materialised batch)."""
    path = work_folder(spark, purpose)
    rows.write.mode("overwrite").parquet(f"{path}/rows")
    return spark.read.parquet(f"{path}/rows")


def flight_ids(rows: DataFrame) -> DataFrame:
    """Row ids derived from the flight key, so a reload of the same key gets the same id."""
    return rows.withColumn("id", _flight_id())


def _flight_id() -> Column:
    return F.xxhash64("flight_number", "flight_date").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


@dataclass
class IngestReport:
    attempted: int
    inserted: int
    rejected: int
    expired_partitions: int
    inserted_rows: DataFrame


def ingest_snapshots(store: RawFlightStore, snapshots: DataFrame, airports: DataFrame,
                     outcomes: DataFrame, as_of: dt.datetime,
                     strict: bool = False, days: int = RETENTION_DAYS,
                     landed_first: bool = False) -> IngestReport:
    """Load new flights from landed snapshots into the store.

    Retention runs first.  Each (flight_number, flight_date) is inserted once,
    from its first sighting; stored rows win.  Rows that break the declared
    schema are set aside in a quarantine folder with their reasons (or raise
    with ``strict``).  Rerunning the same snapshots inserts nothing.  With
    ``landed_first`` a flight keeps the sighting that landed first.
    """
    states = snap.parse_snapshot_states(snapshots, keep_fetched_at=landed_first)
    return ingest_states(store, states, airports, outcomes, as_of, strict, days, landed_first)


def ingest_states(store: RawFlightStore, states: DataFrame, airports: DataFrame, outcomes: DataFrame,
                  as_of: dt.datetime, strict: bool = False, days: int = RETENTION_DAYS,
                  landed_first: bool = False) -> IngestReport:
    """``ingest_snapshots`` for sightings that have been read from their bodies already."""
    spark = store.spark
    expired = store.expire(as_of, days)
    batch = _stage(spark, apply_retention(ingest.first_sightings(states, landed_first), as_of, days),
                   "ingest-batch")
    attempted = batch.count()
    # Only flights not stored yet are completed, from their own reports.
    unseen = _stage(spark, ingest.new_flights(batch, store.read(corrected=False)), "ingest-unseen")
    dates = ingest.batch_date_range(unseen)
    if dates is None:
        return IngestReport(attempted, 0, 0, expired, spark.createDataFrame([], schemas.RAW_FLIGHTS))
    reports_of_unseen = (outcomes.where(F.col(PARTITION_COLUMN).between(*map(F.lit, dates)))
                         .join(unseen.select(*ingest.KEY), ingest.KEY, "left_semi"))
    fresh = _stage(spark, flight_ids(ingest.complete_sightings(unseen, airports, reports_of_unseen, created_at=as_of)),
                   "ingest-new")
    if strict:
        quality.assert_conforming(fresh)
    valid, rejected = quality.split_conforming(fresh)
    valid = valid.select(*schemas.RAW_FLIGHTS.fieldNames())
    rejected.write.parquet(f"{work_folder(spark, 'ingest-quarantine')}/rejected")
    inserted = valid.count()
    if inserted:
        store.append(valid)
    return IngestReport(attempted, inserted, fresh.count() - inserted, expired, valid)


LOAD_LOG = "run_at timestamp_ntz, attempted long, inserted long, expired long, stored_rows long"


def replay_scheduled_loads(spark: SparkSession, root: str, snapshots: DataFrame, airports: DataFrame,
                           outcomes: DataFrame) -> DataFrame:
    """Load landed bodies into the store at ``root`` as the runs at 00:30 and 12:30 UTC would have.

    Each run takes the bodies that landed since the run before, reopens the
    store and adds a row to the log beside it; runs already logged are skipped,
    so a later process continues the sequence.  Runs without a valid sighting
    change nothing.  Flights that a run stored before it was stopped count as its
    own when it is repeated.  Returns the log.
    """
    log = f"{root}/load_log"
    done = spark.read.schema(LOAD_LOG).parquet(log).agg(F.max("run_at")).first()[0] if children(spark, log) else None
    states = states_by_run(snapshots, done)
    runs, reports = scheduled_runs(states), reports_by_date(outcomes, states)
    flights = RawFlightStore.open(spark, root).read(corrected=False)
    stored = flights.count()
    # Files tell their range of times, so few of them are opened.
    own = F.col("created_at").isin([run_at for run_at, _ in runs]) & (F.col("id") == _flight_id())
    repeated = {r["created_at"]: r["count"] for r in flights.where(own).groupBy("created_at").count().collect()}
    for run_at, attempted in runs:
        store = RawFlightStore.open(spark, root)
        old = [day for day in store.partition_dates() if day < retention_cutoff(run_at)]
        expired = store.read(old, corrected=False).count() if old else 0
        inserted = ingest_states(store, landed_states(states, run_at), airports, reports, run_at).inserted
        stored += inserted - expired
        row = (run_at, attempted, inserted + repeated.get(run_at, 0), expired, stored)
        spark.createDataFrame([row], LOAD_LOG).coalesce(1).write.mode("append").parquet(log)
    return spark.read.schema(LOAD_LOG).parquet(log) if children(spark, log) else spark.createDataFrame([], LOAD_LOG)


FIRST_RUN = dt.datetime(1970, 1, 1, 0, 30)
HALF_DAY = dt.timedelta(hours=12)


def _run_after(moment: str) -> Column:
    """The first run at or after a time, in half days since 1970."""
    since = F.timestamp_diff("MICROSECOND", F.lit(FIRST_RUN), F.col(moment))
    return F.ceil(since / (HALF_DAY // dt.timedelta(microseconds=1))).cast("int")


def _store_by(column: str, rows: DataFrame, purpose: str) -> DataFrame:
    """Rows stored by ``run`` or date, so that each run opens only the files it needs."""
    path = f"{work_folder(rows.sparkSession, purpose)}/rows"
    rows.hint("rebalance", column).write.partitionBy(column).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def states_by_run(snapshots: DataFrame, done: dt.datetime | None = None) -> DataFrame:
    """Valid sightings for the runs after ``done``, stored by ``run``: half days since 1970.

    All bodies are read once, and each run then opens only its own files.  Bodies
    are large and parsing them takes long, so they are dealt to all cores first: a
    file may hold thousands in a part that only one task can read.
    """
    later = F.col("fetched_at").isNotNull() if done is None else F.col("fetched_at") > F.lit(done)
    bodies = snapshots.where(later)
    tasks = max(bodies.rdd.getNumPartitions(), 3 * snapshots.sparkSession.sparkContext.defaultParallelism)
    states = snap.parse_snapshot_states(bodies.repartition(tasks, "snapshot_id"), keep_fetched_at=True)
    return _store_by("run", states.withColumn("run", _run_after("fetched_at")), "landed-states")


def reports_by_run(outcomes: DataFrame) -> DataFrame:
    """Latest outcome report of each flight in the half day up to each run, stored by ``run``."""
    made = outcomes.where("reported_at IS NOT NULL").withColumn("run", _run_after("reported_at"))
    return _store_by("run", ingest.latest_reports(made, "run"), "reports-by-run")


def reports_by_date(outcomes: DataFrame, states: DataFrame) -> DataFrame:
    """Latest outcome report of each flight on the dates of ``states``, stored by date."""
    days = [r[0] for r in states.where("snapshot_ts IS NOT NULL").select(F.to_date("snapshot_ts")).distinct().collect()]
    return _store_by(PARTITION_COLUMN, ingest.latest_reports(outcomes.where(F.col(PARTITION_COLUMN).isin(days))),
                     "reports-by-date")


def reports_between(reports: DataFrame, after: dt.datetime | None, run_at: dt.datetime) -> DataFrame:
    """Those ``reports_by_run`` made after one run, or ever, and up to another."""
    first = F.lit(True) if after is None else F.col("run") > (after - FIRST_RUN) // HALF_DAY
    return reports.where(first & (F.col("run") <= (run_at - FIRST_RUN) // HALF_DAY)).drop("run")


def scheduled_runs(states: DataFrame) -> list[tuple[dt.datetime, int]]:
    """Time of each run that has sightings and the number of their flights, in order."""
    flights = states.groupBy("run", "callsign", F.to_date("snapshot_ts")).agg(F.lit(1))
    # One row per half day of landed bodies.
    return [(FIRST_RUN + r["run"] * HALF_DAY, r["count"])
            for r in flights.groupBy("run").count().orderBy("run").collect()]


def landed_states(states: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Sightings from the bodies that landed in the half day up to a run."""
    return states.where(F.col("run") == (run_at - FIRST_RUN) // HALF_DAY).drop("run", "fetched_at")


def landed_for(snapshots: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Bodies that landed in the half day up to a run."""
    return snapshots.where((F.col("fetched_at") > F.lit(run_at - dt.timedelta(hours=12)))
                           & (F.col("fetched_at") <= F.lit(run_at)))


@dataclass
class MergeReport:
    matched: int
    updated: int
    changed_dates: list


def merge_late_outcomes(store: RawFlightStore, outcomes: DataFrame) -> MergeReport:
    """Apply the latest outcome report of each stored flight.

    A row is updated when its destination, delays or reason differ from the
    report (NULLs compared as values).  Keys and these values alone are read,
    of the dates that the reports cover, and one correction is written per
    flight that changes; no stored file is rewritten.
    """
    latest = _stage(store.spark, ingest.latest_outcomes(outcomes), "latest-outcomes")
    days = [r[0] for r in latest.select(PARTITION_COLUMN).distinct().collect()]
    if not days:
        return MergeReport(0, 0, [])
    changed = ~F.expr(" AND ".join(f"(stored.{c} <=> report.{c})" for c in ingest.OUTCOME_VALUES))
    # Flights without a report are left out before corrections are laid over the others.
    stored = store.read(days, flights=latest)
    flights = _stage(store.spark, stored.alias("stored").join(latest.alias("report"), ingest.KEY)
                     .groupBy(*ingest.KEY, *[F.col(f"report.{c}").alias(c) for c in ingest.OUTCOME_VALUES])
                     .agg(F.count("*").alias("matched"), F.count_if(changed).alias("updated")), "matched-outcomes")
    by_date = (flights.groupBy(PARTITION_COLUMN)
               .agg(F.sum("matched").alias("matched"), F.sum("updated").alias("updated")).collect())
    dates = sorted(r[PARTITION_COLUMN] for r in by_date if r["updated"])
    if dates:
        store.correct(flights.where("updated > 0"))
    return MergeReport(sum(r["matched"] for r in by_date), sum(r["updated"] for r in by_date), dates)


def enforce_flight_key(store: RawFlightStore) -> int:
    """Keep one stored row per flight number and date, the one with the lowest id; returns rows removed.

    Keys are compared exactly, and rows without a number are all kept.  Only
    dates that hold repeats are rewritten, so a second run changes nothing.
    """
    numbered = F.col("flight_number").isNotNull()
    repeats = (store.read().where(numbered).groupBy(*ingest.KEY).agg((F.count("*") - 1).alias("n"))
               .where("n > 0").groupBy(PARTITION_COLUMN).agg(F.sum("n").alias("n")).collect())
    if repeats:
        rows = store.read().where(F.col(PARTITION_COLUMN).isin([r[PARTITION_COLUMN] for r in repeats]))
        # Rows without a number only meet their exact copies, which all return, so one pass serves both kinds.
        row = F.struct(*schemas.RAW_FLIGHTS.fieldNames())
        first = rows.groupBy(*ingest.KEY, F.when(~numbered, row).alias("unnumbered")).agg(
            F.min(row).alias("first"), F.count("*").cast("int").alias("copies"))
        kept = F.array_repeat("first", F.when(numbered, 1).otherwise(F.col("copies")))
        store.replace_partitions(first.select(F.inline(kept)))
    return sum(r["n"] for r in repeats)


# -- warehouse layers -------------------------------------------------------------

@dataclass
class Warehouse:
    root: str
    staging_view: str = "stg_flights"

    @property
    def fact_path(self) -> str:
        return f"{self.root}/fact_flights"

    @property
    def insights_path(self) -> str:
        return f"{self.root}/flight_insights"


def refresh_warehouse(spark: SparkSession, raw: DataFrame, root: str | None = None
                      ) -> Warehouse:
    """Full refresh: staging as a view, fact partitioned by date, one-row insights.

    Every layer is rebuilt from the whole raw table, so a rerun on the same
    input gives identical tables.  The refresh is a new version of ``root``;
    ``open_warehouse`` finds the newest.
    """
    wh_root = next_version(spark, root or work_folder(spark, "warehouse"))
    stg = wh.stage_flights(raw)
    stg.createOrReplaceTempView("stg_flights")
    fact = wh.fact_flights(stg)
    layout_by_date(fact, "airline_code", "flight_number") \
        .write.partitionBy(PARTITION_COLUMN).parquet(f"{wh_root}/fact_flights")
    stored_fact = spark.read.parquet(f"{wh_root}/fact_flights")
    reports.flight_insights(stored_fact).coalesce(1).write \
        .parquet(f"{wh_root}/flight_insights")
    publish(spark, wh_root)
    return Warehouse(wh_root)


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The newest complete refresh under ``root``."""
    return Warehouse(latest_version(spark, root))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*schemas.FACT_COLUMNS)


CLUSTER_COLUMNS = ["airline_code", "flight_type", "origin_airport", "destination_airport",
                   "is_delayed"]


def write_clustered(fact: DataFrame, path: str) -> None:
    """Lay out fact rows so filters on date, carrier, type, airport and delay skip data.

    Partitioned by ``flight_date``; within each file rows are sorted by
    carrier, type, airports and delay flag, so Parquet row-group min/max
    statistics bound those columns.
    """
    claim_output(fact.sparkSession, path)
    layout_by_date(fact, *CLUSTER_COLUMNS).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(path)


# -- features -------------------------------------------------------------------------

@dataclass
class FeatureWrite:
    written: bool
    rows: int
    over_length: dict


def feature_length_violations(rows: DataFrame) -> dict:
    """Count of values longer than the feature table allows, per column."""
    return {r["column"]: r["too_long"] for r in feat.length_report(rows).collect() if r["too_long"]}


def write_features(features: DataFrame, path: str, strict: bool = False) -> FeatureWrite:
    """Write the saved columns as the new version of the feature table.

    Empty input keeps the old version.

    Lengths are validated first: ``strict`` raises on an over-long value,
    otherwise the counts are reported with the write.
    """
    rows = feat.stored_features(features)
    spark = rows.sparkSession
    version = next_version(spark, path)
    staged = _stage(spark, rows, "features-batch")
    n = staged.count()
    if n == 0:
        return FeatureWrite(False, 0, {})
    over = feature_length_violations(staged)
    if strict and over:
        raise quality.ConformanceError(f"feature values too long: {over}")
    staged.write.parquet(f"{version}/rows")
    publish(spark, version)
    return FeatureWrite(True, n, over)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the feature table."""
    return spark.read.parquet(f"{latest_version(spark, path)}/rows")


# -- the daily run -----------------------------------------------------------------------

def daily_update(store: RawFlightStore, snapshots: DataFrame, airports: DataFrame, outcomes: DataFrame,
                 root: str, as_of: dt.datetime) -> Warehouse:
    """Expire, ingest, merge late outcomes, then replace every layer under ``root``.

    The results of the data tests on the new layers are kept as
    ``root/data_tests``.  A repeated run, also by a later process, inserts
    nothing and builds the same layers.
    """
    spark = store.spark
    ingest_snapshots(store, snapshots, airports, outcomes, as_of)
    merge_late_outcomes(store, outcomes)
    built = refresh_warehouse(spark, store.read(), f"{root}/warehouse")
    fact = read_fact(spark, built.fact_path)
    write_features(feat.engineer_features(fact), f"{root}/features")
    tested = next_version(spark, f"{root}/data_tests")
    quality.run_data_tests(wh.stage_flights(store.read()), fact).write.parquet(f"{tested}/results")
    publish(spark, tested)
    return built


# -- reference SQL (DuckDB) over the given tables ----------------------------------

def expire_old_flights_sql(as_of: dt.datetime, days: int = RETENTION_DAYS) -> str:
    return (f"SELECT * FROM raw_flights WHERE flight_date >= "
            f"DATE '{retention_cutoff(as_of, days).isoformat()}'")


# Stored rows left once every flight and date is stored once.
ENFORCE_FLIGHT_KEY_SQL = """
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_number, flight_date ORDER BY id) AS r FROM raw_flights)
WHERE r = 1 OR flight_number IS NULL
"""


def merge_late_outcomes_sql(latest_sql: str) -> str:
    cols = []
    for c in schemas.RAW_FLIGHTS.fieldNames():
        if c in ingest.OUTCOME_VALUES:
            cols.append(f"CASE WHEN o.flight_number IS NOT NULL THEN o.{c} ELSE r.{c} END AS {c}")
        else:
            cols.append(f"r.{c}")
    return (f"WITH o AS ({latest_sql}) SELECT {', '.join(cols)} FROM raw_flights r "
            f"LEFT JOIN o ON o.flight_number = r.flight_number AND o.flight_date = r.flight_date")


def ingest_snapshots_sql(states_sql: str, latest_sql: str, as_of: dt.datetime,
                         days: int = RETENTION_DAYS) -> str:
    cutoff = retention_cutoff(as_of, days).isoformat()
    return f"""
WITH s AS ({states_sql}),
first AS (
  SELECT * FROM (
    SELECT callsign AS flight_number, CAST(snapshot_ts AS DATE) AS flight_date, origin_country,
           latitude, longitude,
           row_number() OVER (PARTITION BY callsign, CAST(snapshot_ts AS DATE)
                              ORDER BY snapshot_ts, snapshot_id, seq) AS r
    FROM s) WHERE r = 1),
typed AS (
  SELECT *, CASE WHEN origin_country = 'India' AND latitude BETWEEN 6 AND 38
                  AND longitude BETWEEN 65 AND 100 THEN 'domestic' ELSE 'international' END
            AS flight_type FROM first),
near AS (
  SELECT * FROM (
    SELECT t.flight_number, t.flight_date, t.flight_type, a.code AS origin_airport,
           row_number() OVER (PARTITION BY t.flight_number, t.flight_date ORDER BY
             sqrt((t.latitude - a.latitude) * (t.latitude - a.latitude)
                  + (t.longitude - a.longitude) * (t.longitude - a.longitude)), a.ordinal) AS r
    FROM typed t JOIN airports a ON (t.flight_type <> 'domestic' OR a.is_domestic))
  WHERE r = 1),
o AS ({latest_sql})
SELECT n.flight_number, n.flight_date,
       CASE WHEN length(n.flight_number) >= 2 THEN substr(n.flight_number, 1, 2) ELSE 'XX' END
         AS airline_code,
       n.origin_airport, o.destination_airport, n.flight_type, o.arrival_delay
FROM near n LEFT JOIN o USING (flight_number, flight_date)
WHERE n.flight_date >= DATE '{cutoff}'
  AND NOT EXISTS (SELECT 1 FROM raw_flights r WHERE r.flight_number = n.flight_number
                  AND r.flight_date = n.flight_date)
"""
